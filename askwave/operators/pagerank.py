"""Personalized PageRank by power iteration (Page, Brin, Motwani and Winograd, 1999).

Up to ``RUNS_PER_PASS`` runs are batched as columns of one table, and each stops independently. The ranks
from the previous two steps are carried through each aggregation, so convergence metrics can be observed
without a join. The state is checkpointed every few steps, superseding the previous checkpoint, and a run
restarted with the same ``progress_path`` resumes from the latest one.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from copy import deepcopy
from dataclasses import dataclass
from functools import reduce
from itertools import batched, count
from posixpath import basename, dirname

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, zeroifnull

from askwave.operators import rank_steps
from askwave.operators.graph import LinkGraph
from askwave.plans.link_loop import LinkLoop, link_loop
from askwave.plans.scratch import materialize_with_metrics, new_scratch_path
from askwave.sources.versions import Version, find_latest_version, new_version

DAMPING = 0.85
RUNS_PER_PASS = 16
STEPS_PER_SAVE = 10
# Number of previous steps whose ranks are kept in the state alongside the current ranks, indexed by lag.
EARLIER_STEPS = 2

TRACE_SCHEMA = pa.schema(
    {
        "source_page": pa.string(),
        "damping": pa.float64(),
        "step": pa.int32(),
        "max_change": pa.float64(),
        "total_rank": pa.float64(),
        "n_reached": pa.int64(),
        "converged": pa.bool_(),
    }
)
RANKS_SCHEMA = "source_page string, damping double, page string, rank double, iterations int, converged boolean, total_rank double"


@dataclass(frozen=True)
class Run:
    """Parameters for one PageRank run. All ranks are 0 if the source is ``None`` or not in the graph."""

    source_page: str | None
    damping: float = DAMPING

    def __post_init__(self) -> None:
        if not 0 <= self.damping <= 1:
            raise ValueError(f"damping must lie between 0 and 1, not {self.damping}")


@dataclass(frozen=True)
class StoppingCriteria:
    """Stop once the ranks differ by less than ``tolerance`` from those ``lag`` steps earlier.

    ``measure`` is ``max_change`` (L-infinity norm) or ``total_change`` (L1 norm).
    A lag of 2 converges sooner when rank oscillates between two pages; 1 is the standard test.
    Reaching ``max_steps`` does not raise an error.
    """

    max_steps: int = 100
    tolerance: float = 1e-6
    lag: int = 2
    measure: str = "max_change"

    def __post_init__(self) -> None:
        if not 1 <= self.lag <= EARLIER_STEPS:
            raise ValueError(
                f"lag must lie between 1 and {EARLIER_STEPS}, not {self.lag}"
            )

    @classmethod
    def within(cls, total_error: float, damping: float = DAMPING) -> StoppingCriteria:
        """Create criteria that bound the L1 distance to the exact ranks by ``total_error``.

        Each step shrinks the L1 change by the damping factor, so the remaining changes
        sum to at most ``damping / (1 - damping)`` times the latest one.
        """
        return cls(
            max_steps=10_000,
            tolerance=total_error * (1 - damping) / damping,
            lag=1,
            measure="total_change",
        )


@dataclass(frozen=True)
class Ranking:
    """PageRank results. ``ranks`` has one row per run and page, including zeros; ``trace`` has one per run and step."""

    ranks: DataFrame
    trace: DataFrame


def rank_pages(
    graph: LinkGraph,
    runs: Iterable[Run],
    stopping: StoppingCriteria = StoppingCriteria(),
    progress_path: str | None = None,
) -> Ranking:
    """Rank all pages once per run. Runs are independent: adding one never changes another."""
    progress_path = progress_path or new_scratch_path(graph.spark, "ranking")
    results = []
    for batch in batched(runs, RUNS_PER_PASS):
        sources = {_run_column_name(i): run.source_page for i, run in enumerate(batch)}
        restarts = rank_steps.initialize_ranks(graph.pages, sources)
        fingerprint = hashlib.sha256(
            repr((graph.stored.folder, batch, stopping)).encode()
        ).hexdigest()[:16]
        results.append(
            _iterate(graph, batch, restarts, stopping, f"{progress_path}/{fingerprint}")
        )
    if not results:
        return Ranking(
            graph.spark.createDataFrame([], RANKS_SCHEMA),
            graph.spark.createDataFrame(TRACE_SCHEMA.empty_table()),
        )
    return reduce(
        lambda a, b: Ranking(a.ranks.union(b.ranks), a.trace.union(b.trace)), results
    )


def rank_by_demand(
    graph: LinkGraph,
    demand: DataFrame,
    damping: float = DAMPING,
    stopping: StoppingCriteria = StoppingCriteria(),
) -> DataFrame:
    """Compute a single ranking with restart weights proportional to the ``page, demand`` input.

    The ``weight`` column holds each page's share of total demand. Pages not in the graph are ignored.
    """
    demand, metrics = materialize_with_metrics(
        _join_values_to_nodes(graph, demand, "demand"), "demand", demand=F.sum("demand")
    )
    restarts = demand.withColumn(
        _run_column_name(0), col("demand") / (metrics["demand"] or 1)
    )
    ranks = _iterate(
        graph,
        [Run(None, damping)],
        restarts,
        stopping,
        new_scratch_path(graph.spark, "ranking"),
    ).ranks
    return ranks.join(
        restarts.select("page", col(_run_column_name(0)).alias("weight")), "page"
    )


def rank_with_warm_start(
    graph: LinkGraph, run: Run, previous_ranks: DataFrame, total_error: float
) -> Ranking:
    """Recompute ranks after links are added, starting from the previous ``page, rank`` to converge faster."""
    restarts = rank_steps.initialize_ranks(
        _join_values_to_nodes(graph, previous_ranks, "rank"),
        {_run_column_name(0): run.source_page},
    )
    stopping = StoppingCriteria.within(total_error, run.damping)
    return _iterate(
        graph,
        [run],
        restarts,
        stopping,
        new_scratch_path(graph.spark, "ranking"),
        start="rank",
    )


def _run_column_name(place: int) -> str:
    """Return the name of a run's restart weight column. Its ranks are in ``<column>_<lag>``."""
    return f"run{place}"


def _join_values_to_nodes(graph: LinkGraph, values: DataFrame, name: str) -> DataFrame:
    positive_values = values.filter(col(name) > 0).select(
        "page", col(name).cast("double")
    )
    return graph.pages.join(positive_values, "page", "left").select(
        "node", "page", zeroifnull(name).alias(name)
    )


def _iterate(
    graph: LinkGraph,
    runs: Sequence[Run],
    restarts: DataFrame,
    stopping: StoppingCriteria,
    path: str,
    start: str | None = None,
) -> Ranking:
    """Iterate until all runs have stopped, resuming from the latest checkpoint under ``path``.

    ``restarts`` must contain every node. Initial ranks come from its ``start`` column if given, otherwise from
    the restart weights. A checkpoint's ``facts`` hold the state ``table`` name, plus each run's ``trace`` so far
    and its ``home``: the version, table and column containing its latest ranks.
    """
    dampings = {_run_column_name(i): float(run.damping) for i, run in enumerate(runs)}
    saved = find_latest_version(graph.spark, path) or _save_initial_state(
        restarts, list(dampings), start, path
    )
    if graph.size["n_links"]:
        with link_loop(graph.stored, with_stays=True) as loop:
            while active_runs := {
                name: d
                for name, d in dampings.items()
                if _should_continue(saved.facts["trace"][name], stopping)
            }:
                previous = saved.in_session(loop.spark)
                saved = _advance(
                    loop, previous, active_runs, stopping, graph.size["n_pages"]
                )
                _remove_superseded_state(previous, saved)
    return _build_ranking(graph, runs, saved, path)


def _should_continue(trace: list[dict], stopping: StoppingCriteria) -> bool:
    return len(trace) < stopping.max_steps and not (trace and trace[-1]["converged"])


def _steps_to_take(trace: list[dict], stopping: StoppingCriteria) -> int:
    """Return the step count until the next checkpoint, at most one past convergence as projected at the current rate."""
    n_steps = STEPS_PER_SAVE
    if len(trace) < stopping.lag + EARLIER_STEPS:
        n_steps = stopping.lag + EARLIER_STEPS - len(trace)
    elif 0 < stopping.tolerance <= trace[-1]["change"] < trace[-3]["change"]:
        rate = math.sqrt(trace[-1]["change"] / trace[-3]["change"])
        n_steps = (
            math.ceil(
                math.log(stopping.tolerance / trace[-1]["change"], min(rate, 0.999))
            )
            + 1
        )
    return min(n_steps, STEPS_PER_SAVE, stopping.max_steps - len(trace))


def _save_initial_state(
    restarts: DataFrame, names: list[str], start: str | None, path: str
) -> Version:
    rank_exprs = (
        f"{start or name} AS {name}_{lag}"
        for name in names
        for lag in range(EARLIER_STEPS + 1)
    )
    with new_version(restarts.sparkSession, path) as version:
        version.write("state0", restarts.selectExpr("node", *names, *rank_exprs))
        rank_locations = {
            name: [basename(version.folder), "state0", f"{name}_0"] for name in names
        }
        version.facts.update(
            step=0,
            table="state0",
            trace={name: [] for name in names},
            home=rank_locations,
        )
    return version


def _advance(
    loop: LinkLoop,
    saved: Version,
    dampings: dict[str, float],
    stopping: StoppingCriteria,
    n_pages: int,
) -> Version:
    """Advance each run by several steps, checkpoint the state and record the step at which each run stopped.

    Retries with fewer steps if a run stopped before the oldest ranks retained in the state, or if a step's
    metrics double-counted pages, which happens when Spark recomputes lost partitions.
    """
    completed_steps = {name: len(saved.facts["trace"][name]) for name in dampings}
    steps = {
        name: _steps_to_take(saved.facts["trace"][name], stopping) for name in dampings
    }
    with new_version(loop.spark, dirname(saved.folder)) as version:
        for attempt in count():
            table, metadata = f"state{attempt}", deepcopy(saved.facts)
            state, observations = _advance_state(
                loop, saved.read(saved.facts["table"]), dampings, steps, stopping
            )
            version.write(table, state)

            metrics = [
                list(observation.get["measures"]) for observation in observations
            ]
            if len(metrics) > 1 and any(n_rows != n_pages for n_rows, *_ in metrics):
                steps = {
                    name: min(n_steps, len(metrics) // 2)
                    for name, n_steps in steps.items()
                }
                continue
            for step_index, (_, *values) in enumerate(metrics):
                for name, run_metrics in zip(
                    dampings, batched(values, len(values) // len(dampings))
                ):
                    if step_index < steps[name] and _should_continue(
                        trace := metadata["trace"][name], stopping
                    ):
                        trace.append(
                            _build_trace_entry(len(trace) + 1, run_metrics, stopping)
                        )
            lags = {
                name: completed_steps[name] + steps[name] - len(metadata["trace"][name])
                for name in dampings
            }
            if max(lags.values()) <= EARLIER_STEPS:
                break
            steps = {name: steps[name] - lag for name, lag in lags.items()}

        metadata["home"] |= {
            name: [basename(version.folder), table, f"{name}_{lag}"]
            for name, lag in lags.items()
        }
        version.facts.update(
            metadata, table=table, step=max(map(len, metadata["trace"].values()))
        )
    return version


def _advance_state(
    loop: LinkLoop,
    state: DataFrame,
    dampings: dict[str, float],
    steps: dict[str, int],
    stopping: StoppingCriteria,
) -> tuple[DataFrame, list[Observation]]:
    """Return the state after advancing each run by its ``steps``, and one metrics observation per step."""
    metrics = _step_metrics(dampings, stopping)
    observations = []
    for target_step in sorted(set(steps.values())):
        columns = (
            _next_ranks_sql(name, d if steps[name] >= target_step else None)
            for name, d in dampings.items()
        )
        update = expr(f"struct({', '.join(columns)}) AS next")
        while len(observations) < target_step:
            observations.append(Observation())
            state = (
                loop.follow(state)
                .groupBy("dst")
                .agg(update)
                .selectExpr("dst AS node", "next.*")
            )
            state = state.observe(observations[-1], metrics)
    return state, observations


def _next_ranks_sql(name: str, damping: float | None) -> str:
    """Build SQL that advances a run's columns by one step, or passes them through if ``damping`` is ``None``.

    The new rank is ``damping * inflow + (1 - damping) * restart weight``; rank at dangling nodes is lost.
    """
    restart, *ranks = (
        f"sum(if(share IS NULL, {column}, NULL))"
        for column in (name, *(f"{name}_{lag}" for lag in range(EARLIER_STEPS + 1)))
    )
    if damping is not None:
        ranks = [
            f"sum(coalesce({name}_0 * share * {damping!r}D, {name} * {1 - damping!r}D))",
            *ranks[:-1],
        ]
    return ", ".join(
        [
            f"{restart} AS {name}",
            *(f"{rank} AS {name}_{lag}" for lag, rank in enumerate(ranks)),
        ]
    )


def _step_metrics(names: Iterable[str], stopping: StoppingCriteria) -> Column:
    """Aggregate the page count and each run's max change, total change, total rank and reached page count."""
    metrics = ["count(*)"]
    for name in names:
        change = f"abs({name}_0 - {name}_{stopping.lag})"
        metrics += [
            f"max({change})",
            f"sum({change})",
            f"sum({name}_0)",
            f"count_if({name}_0 > 0)",
        ]
    return expr(f"array({', '.join(metrics)}) AS measures")


def _build_trace_entry(
    step: int, metrics: Sequence[float], stopping: StoppingCriteria
) -> dict:
    max_change, total_change, total_rank, n_reached = metrics
    has_history = step >= stopping.lag
    change = {"max_change": max_change, "total_change": total_change}[stopping.measure]
    return {
        "step": step,
        "change": change,
        "max_change": (
            (max_change if max_change >= rank_steps.NOISE_FLOOR else 0.0)
            if has_history
            else None
        ),
        "total_rank": total_rank,
        "n_reached": int(n_reached),
        "converged": has_history and change < stopping.tolerance,
    }


def _remove_superseded_state(previous: Version, saved: Version) -> None:
    """Delete the previous checkpoint if this execution created it and it holds no run's final ranks."""
    if previous.created and basename(previous.folder) not in {
        location[0] for location in saved.facts["home"].values()
    }:
        previous.created.remove()


def _build_ranking(
    graph: LinkGraph, runs: Sequence[Run], saved: Version, path: str
) -> Ranking:
    """Read each run's final ranks and unpivot the run columns into rows."""
    results_by_path, trace = defaultdict(list), []
    for i, run in enumerate(runs):
        entries, (folder, table, column) = (
            saved.facts[key][_run_column_name(i)] for key in ("trace", "home")
        )
        last_entry = (
            entries[-1]
            if entries
            else {"step": 0, "converged": False, "total_rank": None}
        )
        result = struct(
            lit(run.source_page).cast("string").alias("source_page"),
            lit(float(run.damping)).alias("damping"),
            col(column).alias("rank"),
            lit(last_entry["step"]).alias("iterations"),
            lit(last_entry["converged"]).alias("converged"),
            lit(last_entry["total_rank"]).cast("double").alias("total_rank"),
        )
        results_by_path[f"{path}/{folder}/{table}"].append((column, result))
        trace += [
            {"source_page": run.source_page, "damping": run.damping, **entry}
            for entry in entries
        ]

    def read_final_ranks(table_path: str) -> DataFrame:
        columns, ranks = zip(*results_by_path[table_path])
        reader = graph.spark.read.schema(
            ", ".join(["node bigint", *(f"{name} double" for name in columns)])
        )
        return reader.parquet(table_path).select("node", array(*ranks).alias("ranks"))

    page_ranks = reduce(DataFrame.union, map(read_final_ranks, results_by_path)).join(
        graph.pages, "node"
    )
    ranks = page_ranks.select("page", inline("ranks")).select(
        *(field.split()[0] for field in RANKS_SCHEMA.split(", "))
    )
    return Ranking(
        ranks, graph.spark.createDataFrame(pa.Table.from_pylist(trace, TRACE_SCHEMA))
    )
