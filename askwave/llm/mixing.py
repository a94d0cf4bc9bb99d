"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), using built-in Spark functions.

A source whose target is 1.4 times its size first contributes one guaranteed copy of every document. For
the remaining 0.4, each document gets an inclusion probability proportional to its importance, and those
whose probability reaches 1 are always selected. The rest are ranked by random odds divided by inclusion
odds, and selected in that order until the sample reaches its fixed size.

The sampling plan is computed without the text column and reduces to a few values per source, so the
documents themselves are only scanned. No source is ever sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    struct,
    try_divide,
    when,
)

from askwave.llm.columns import uniform
from askwave.plans.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)
from askwave.plans.skew import with_running_aggregates, with_row_index

ALLOCATION_COLUMNS = ("size", "source_size", "target", "inclusion", "copies", "taken")


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    The output is ``scale`` times the size of the corpus, with at most ``max_copies`` of any document.
    Each sample size is fixed in the same unit as the document sizes, so a source misses its target by
    at most half a document. With ``fixed_count``, the document count is fixed instead at the rounded
    sum of the inclusion probabilities, which meets the target on average.
    """

    scale: float = 1.0
    max_copies: int = 4
    fixed_count: bool = False
    seed: int = 0


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return ``source, weight``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = (
        docs.select(col(source_col).alias("source"))
        .distinct()
        .withColumn("is_null", isnull("source"))
    )
    indexed = with_row_index(sources, [], ["is_null", "source"], "number")
    weights = lit([float(weight) for weight in cycle])
    return indexed.select(
        "source", weights[(col("number") % len(cycle)).cast("int")].alias("weight")
    )


def allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    settings: MixSettings = MixSettings(),
    importance: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add ``size, source_size, target, inclusion, copies, taken`` to each row, given per-source ``weights``.

    ``importance`` defaults to the bit length of the size, which slightly favors whole articles over
    fragments. Null is treated as a regular source. A source without a positive weight contributes
    nothing; if a source has several weights, the largest is used. A row whose size is null or not
    positive gets size 0 and is never selected, and one whose importance is not a positive number gets
    only the guaranteed copies. Rows with the same id, source, size and importance are counted separately
    but tie in rank, so either all or none of them are sampled.
    """
    allocation = _compute_allocation(
        docs, weights, size, settings, importance, id_col, source_col
    )
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ALLOCATION_COLUMNS
    ]
    return allocation.withColumn("taken", col("copies") * col("size")).select(
        *passthrough_cols, *ALLOCATION_COLUMNS
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    settings: MixSettings = MixSettings(),
    importance: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return each input row unchanged, repeated the number of times computed by ``allocate_copies``."""
    allocation = _compute_allocation(
        docs, weights, size, settings, importance, id_col, source_col
    )
    return allocation.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def compute_source_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add a ``target`` size proportional to weight to rows with ``source_size, weight``.

    Any excess over a source's cap is redistributed to the others (water-filling). Sources reach their
    caps in order of cap per unit weight. Capping each prefix of that order gives a candidate size per
    unit weight for the remaining sources, and the largest candidate is the solution.
    """
    cap = (settings.max_copies * col("source_size")).cast("double")
    sources, totals = materialize_with_metrics(
        sources.withColumns({"limit": cap, "headroom": try_divide(cap, "weight")}),
        "sources",
        size=F.sum("source_size"),
        weight=F.sum("weight"),
    )
    weighted = sources.filter(col("weight") > 0)
    prefix_sums = {"limits_before": col("limit"), "weight_before": col("weight")}
    remaining_size = settings.scale * (totals["size"] or 0) - col("limits_before")
    size_per_weight = F.max(
        try_divide(remaining_size, (totals["weight"] or 0.0) - col("weight_before"))
    )
    multiplier = (
        with_running_aggregates(weighted, [], ["headroom", "weight"], prefix_sums)
        .agg(size_per_weight)
        .first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target", least("limit", multiplier * col("weight"))
    ).drop("limit", "headroom")


def _compute_allocation(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    settings: MixSettings,
    importance: Column | None,
    id_col: str,
    source_col: str,
) -> DataFrame:
    sized_docs = docs.select(
        struct("*").alias("row"),
        col(id_col).alias("doc_id"),
        _source_key(source_col),
        greatest(size.cast("long"), lit(0)).alias("size"),
        (lit(None) if importance is None else importance)
        .cast("double")
        .alias("importance"),
    )
    raw_importance = length(F.bin("size")) if importance is None else col("importance")
    random_value = uniform(settings.seed, col("doc_id"), col("size"))
    rows = sized_docs.withColumns(
        {
            "importance": _positive_or_zero(raw_importance),
            "odds": random_value / (1 - random_value),
        }
    )

    def build_sampling_plan() -> DataFrame:
        doc_stats = materialize(
            rows.select("source", "size", "importance", "odds"), "sizes"
        )
        source_weights = weights.groupBy(_source_key("source")).agg(
            F.max(_positive_or_zero(col("weight"))).alias("weight")
        )
        sources = (
            doc_stats.groupBy("source")
            .agg(F.sum("size").alias("source_size"))
            .join(source_weights, "source", "left")
        )
        quotas = _with_sampling_rates(
            doc_stats, compute_source_targets(sources.fillna({"weight": 0.0}), settings)
        )
        return quotas.join(
            _compute_rank_cutoffs(doc_stats.join(quotas, "source"), settings),
            "source",
            "left",
        )

    rows_with_plan = rows.join(
        materialize_result(docs.sparkSession, "mix", build_sampling_plan), "source"
    )
    is_sampled = (_inclusion_probability() >= 1) | coalesce(
        _pareto_rank() <= col("cutoff"), lit(False)
    )
    copies = when(
        col("size") > 0, col("certain_copies") + is_sampled.cast("long")
    ).otherwise(0)
    return rows_with_plan.withColumns(
        {"inclusion": _inclusion_probability(), "copies": copies}
    )


def _source_key(source_col: str) -> Column:
    """Encode the source as a non-null string join key, so that equi-joins keep the null source."""
    return coalesce(concat(lit("="), col(source_col).cast("string")), lit("")).alias(
        "source"
    )


def _positive_or_zero(value: Column) -> Column:
    number = value.cast("double")
    return when((number > 0) & (number < float("inf")), number).otherwise(0.0)


def _inclusion_probability() -> Column:
    return when(
        col("size") > 0, least(col("rate") * col("importance"), lit(1.0))
    ).otherwise(0.0)


def _pareto_rank() -> Column:
    """Return random odds divided by inclusion odds, or null if the inclusion probability is 0."""
    return try_divide(
        col("odds") * (1 - _inclusion_probability()), _inclusion_probability()
    )


def _with_sampling_rates(doc_stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``certain_copies`` and the sampling ``rate`` needed to fill the remainder of each target.

    ``rate`` is the inclusion probability per unit of importance. Each iteration excludes documents whose
    probability has reached 1 and raises the rate for the rest, until no more reach 1. ``size_wanted``
    and ``count_wanted`` are the expected size and count sampled from the remaining documents.
    """
    guaranteed_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    quotas = targets.withColumns(
        {"certain_copies": guaranteed_copies, "rate": lit(0.0)}
    )
    is_uncapped = (_inclusion_probability() < 1) & (col("size") > 0)
    uncapped_importance = when(is_uncapped, col("importance")).otherwise(0.0)
    remaining_size = (
        col("target") - col("certain_copies") * col("source_size") - col("certain_size")
    )
    rate = greatest("rate", try_divide(remaining_size, "open_mass"))
    while True:
        quotas = quotas.select(
            "source", "source_size", "target", "certain_copies", "rate"
        )
        totals = (
            doc_stats.join(quotas, "source")
            .groupBy(*quotas.columns)
            .agg(
                F.sum(when(is_uncapped, 0).otherwise(col("size"))).alias(
                    "certain_size"
                ),
                F.sum(uncapped_importance * col("size")).alias("open_mass"),
                F.sum(uncapped_importance).alias("open_importance"),
                F.max(uncapped_importance).alias("top_importance"),
            )
        )
        updated_quotas = totals.withColumns(
            {
                "size_wanted": remaining_size,
                "count_wanted": rate * col("open_importance"),
                "rate": rate,
            }
        )
        n_unconverged = count_if(col("rate") * col("top_importance") >= 1)
        quotas, metrics = materialize_with_metrics(
            updated_quotas, "rates", unsettled=n_unconverged
        )
        if not metrics["unsettled"]:
            return quotas


def _compute_rank_cutoffs(
    docs_with_rates: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return ``source, cutoff``, where ``cutoff`` is the last rank that moves the sample closer to its target size."""
    amount, target_col = (
        (lit(1), "count_wanted")
        if settings.fixed_count
        else (col("size"), "size_wanted")
    )
    candidates = docs_with_rates.filter(
        (_inclusion_probability() > 0) & (_inclusion_probability() < 1)
    )
    ranks = candidates.groupBy("source", target_col, _pareto_rank().alias("rank")).agg(
        F.sum(amount).alias("amount")
    )
    running_totals = with_running_aggregates(
        ranks, ["source"], ["rank"], {"amount_before": col("amount")}
    )
    selected = running_totals.filter(
        col("amount_before") + col("amount") / 2 < col(target_col)
    )
    return selected.groupBy("source").agg(F.max("rank").alias("cutoff"))
