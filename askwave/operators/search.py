"""Exact cosine similarity search between two tables of sparse vectors.

A naive join on terms pairs a query with every stored vector that shares a common word, which is
most of them. Instead, the search finds a lower bound on the score and uses it to prune candidates:

1. *Seeding.* The query's highest-weighted terms, alone and in pairs, are joined to the few stored vectors
   that weight them highest. The k-th best exact score among these seeds is the query's lower bound, ``floor``.
2. *Candidate generation.* A vector's *suffix norm* at a term is the L2 norm of its weights from that term on.
   All vectors use the same term order, rarest first, so the shared terms from any point on contribute
   at most the product of the two suffix norms. A term's postings are sorted by suffix norm, and a query
   reads only those for which that product is a significant fraction of its lower bound.
   Common terms come last and have small suffix norms, so their long posting lists are mostly skipped.
3. *Verification.* The postings give partial scores. A pair is scored in full only if the skipped
   postings could still raise it to the lower bound.

Even with pruning, the candidate pairs grow faster than the tables, so they are never shuffled or written.
Queries are partitioned into blocks and stored vectors into slices, both of bounded size. A task runs steps
2 and 3 for a block and a slice, and emits only the matches that reach the lower bound.

The pruning is lossless: the result equals that of scoring every pair. It follows Turtle and Flood,
"Query evaluation: strategies and optimizations" (1995), with the norm bounds of Anastasiu and Karypis,
"L2AP: fast cosine similarity search with prefix L-2 norm bounds" (2014).

Both sides have parallel arrays ``terms`` and positive ``weights``. Tasks L2-normalize the vectors, so
pass them unnormalized: raw weights repeat and take far less space in a block. If both sides also have
a ``label``, a query never matches a vector with the same label.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    get,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from askwave.functions import sparse
from askwave.functions.scores import SCORE_DECIMALS, is_confident, round_score
from askwave.plans.blocks import (
    TILES_PER_CORE,
    compare_blocks,
    left_join_blocks,
    pack_into_blocks,
)
from askwave.plans.parallel import run_concurrently, compute_task_count
from askwave.plans.scratch import (
    TableWriter,
    in_scratch,
    in_tidy,
    materialize,
    materialize_with_metrics,
    materialize_result,
)
from askwave.plans.skew import top_per_key

# Tolerance subtracted from lower bounds so that floating-point error and rounding cannot drop a tie.
SLACK = 1e-8
# Skip postings whose combined contribution is less than this fraction of the lower bound.
UNREAD_SHARE = 0.6
# Approximate maximum number of postings in a slice, per term and in total.
SLICE_POSTINGS = 20_000
SLICE_TERMS = 1_500_000
PAIRED_TERMS = 4
SEEDS_PER_KEY = 12
LEAST_TERMS_PER_TASK = 20_000
MOST_TERMS_PER_TASK = 1_000_000
ENTRIES = ("terms", "weights")

# Takes a query block and a slice, and yields (query indices, vector indices, scores) for a subset of their pairs.
Scorer = Callable[
    [pa.Table, pa.Table], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
]


@dataclass(frozen=True)
class SearchTables:
    """Stored vectors, indexed for search.

    ``vectors`` has ``id, terms, weights`` and any other input columns, and ``slices`` holds the vectors
    in blocks. ``long_lists`` has ``term, n_slices`` for the terms whose postings need more than one slice,
    and ``seeds`` has ``seed_key, ids``, with the IDs in descending order of weight.
    """

    vectors: DataFrame
    slices: DataFrame
    long_lists: DataFrame
    seeds: DataFrame


@dataclass(frozen=True)
class _MaterializedQueries:
    """Queries materialized as ``rows`` and ``blocks``. ``query`` is a surrogate key; only ``rows`` has ``name``."""

    rows: DataFrame
    blocks: DataFrame
    n_blocks: int

    def blocks_with(self, per_query: DataFrame) -> DataFrame:
        return materialize(
            left_join_blocks(self.blocks, per_query, "query", self.n_blocks),
            "query-blocks",
        )

    def named(self, matches: DataFrame) -> DataFrame:
        joined = self.rows.select("query", "name").join(matches, "query")
        return joined.drop("query").withColumnRenamed("name", "query")


def build_tables(
    vectors: DataFrame,
    slice_postings: int = SLICE_POSTINGS,
    writer: TableWriter = in_scratch,
) -> SearchTables:
    """Build and write the search tables for vectors with a unique ``id``."""
    vectors, metrics = materialize_with_metrics(
        vectors, "vectors", writer, terms=_total_term_count()
    )

    def build_slices() -> tuple[DataFrame, DataFrame]:
        postings = vectors.select(explode("terms").alias("term"))
        slice_counts = postings.groupBy("term").agg(
            ceil(count("*") / slice_postings).alias("n_slices")
        )
        long_lists, slice_metrics = materialize_with_metrics(
            slice_counts.filter("n_slices > 1"),
            "long_lists",
            writer,
            n=F.max("n_slices"),
        )
        n_slices = max(
            slice_metrics["n"] or 1, math.ceil(metrics["terms"] / SLICE_TERMS)
        )
        return (
            writer(
                "slices",
                pack_into_blocks(
                    _select_search_columns(vectors, "id"), "id", n_slices, ENTRIES
                ),
            ),
            long_lists,
        )

    def build_seeds() -> DataFrame:
        keys = _build_seed_keys(vectors, "id", n_alone="size(terms)")
        top_vectors = top_per_key(
            keys, ["seed_key"], [desc("mass"), "id"], SEEDS_PER_KEY
        )
        ids = sort_array(collect_list(struct("position", "id")))["id"]
        return writer("seeds", top_vectors.groupBy("seed_key").agg(ids.alias("ids")))

    (slices, long_lists), seeds = run_concurrently(
        vectors.sparkSession, build_slices, build_seeds
    )
    return SearchTables(vectors, slices, long_lists, seeds)


def nearest(
    queries: DataFrame, tables: SearchTables, k: int, min_score: float = 0.0
) -> DataFrame:
    """Return ``query, id, score, position`` for the top ``k`` stored vectors that share a term with each query.

    ``queries`` has a unique ``query`` column of any type. Ties are broken by lowest ``id``. Matches below
    ``min_score`` are pruned, which saves most of the work, since low-scoring matches cost the most to find.
    """

    def find_matches(materialized: _MaterializedQueries) -> DataFrame:
        kth_best = get(sort_array(collect_list("score"), asc=False), k - 1)
        blocks = materialized.blocks_with(
            _find_seed_matches(materialized, tables, k, k + 2)
            .groupBy("query")
            .agg(kth_best.alias("floor"))
        )
        matches = _score_blocks(
            blocks, tables, partial(_score_candidates, min_score=min_score), k
        )
        return _top_k_per_query(matches, k).filter(is_confident("score", min_score))

    return _search(queries, find_matches)


def find_approx_nearest(queries: DataFrame, tables: SearchTables) -> DataFrame:
    """Return ``query, id, score`` for each query's best seed. The seed count does not grow with the corpus."""
    return _search(
        queries,
        lambda materialized: _top_k_per_query(
            _find_seed_matches(materialized, tables, 1, SEEDS_PER_KEY), 1
        ).drop("position"),
    )


def cosine_join(
    queries: DataFrame, tables: SearchTables, min_score: float
) -> DataFrame:
    """Return ``query, id, score`` for every pair that shares a term and scores at least ``min_score``."""
    scorer = partial(_score_candidates, min_score=min_score)
    return _search(
        queries,
        lambda materialized: _score_blocks(materialized.blocks, tables, scorer).filter(
            is_confident("score", min_score)
        ),
    )


def _search(
    queries: DataFrame, find_matches: Callable[[_MaterializedQueries], DataFrame]
) -> DataFrame:
    """Materialize the output of ``find_matches`` with the original query keys, then clean up the query blocks."""

    def run_search() -> DataFrame:
        materialized = _written(queries)
        return materialized.named(find_matches(materialized))

    return materialize_result(queries.sparkSession, "matches", run_search)


def _total_term_count() -> Column:
    return zeroifnull(F.sum(size("terms")))


def _select_search_columns(vectors: DataFrame, key: str) -> DataFrame:
    return vectors.select(
        *(name for name in (key, *ENTRIES, "label") if name in vectors.columns)
    )


def _written(queries: DataFrame) -> _MaterializedQueries:
    """Materialize queries in blocks sized by term count, since byte size greatly underestimates their cost."""
    rows = _select_search_columns(queries, "query").withColumnRenamed("query", "name")
    rows, metrics = materialize_with_metrics(
        rows.withColumn("query", monotonically_increasing_id()),
        "queries",
        in_tidy,
        terms=_total_term_count(),
    )
    n_blocks = compute_task_count(
        rows.sparkSession, metrics["terms"], LEAST_TERMS_PER_TASK, MOST_TERMS_PER_TASK
    )
    blocks = materialize(
        pack_into_blocks(rows.drop("name"), "query", n_blocks, ENTRIES), "query-blocks"
    )
    return _MaterializedQueries(rows, blocks, n_blocks)


def _build_seed_keys(vectors: DataFrame, key: str, n_alone: int | str) -> DataFrame:
    """Build ``seed_key, mass`` for pairs of top-weighted terms, the top ``n_alone`` terms and the lowest-weighted."""
    normalized_weight = "(weights[i] / sqrt(squares))"
    squared_weights = f"transform(terms, (term, i) -> struct({normalized_weight} * {normalized_weight} AS mass, xxhash64(term) AS seed_key))"
    entries = f"aggregate(weights, 0D, (squares, weight) -> squares + weight * weight, squares -> {squared_weights})"
    pairs = ", ".join(
        f"struct(get(ranked, {a}).mass + get(ranked, {b}).mass AS mass, "
        f"get(ranked, {a}).seed_key ^ get(ranked, {b}).seed_key AS seed_key)"
        for a, b in combinations(range(PAIRED_TERMS), 2)
    )
    min_weight_entry = f"if(size(terms) > {n_alone}, element_at(ranked, -1), NULL)"
    return (
        vectors.selectExpr(key, "terms", f"sort_array({entries}, false) AS ranked")
        .selectExpr(
            key,
            f"inline(concat(slice(ranked, 1, {n_alone}), array({pairs}, {min_weight_entry})))",
        )
        .filter("seed_key IS NOT NULL")
    )


def _find_seed_matches(
    queries: _MaterializedQueries, tables: SearchTables, k: int, seeds_per_key: int
) -> DataFrame:
    top_seeds = tables.seeds.select(
        "seed_key", F.slice("ids", 1, seeds_per_key).alias("ids")
    )
    candidates = _build_seed_keys(queries.rows, "query", n_alone=k + 3).join(
        top_seeds, "seed_key"
    )
    seeds = candidates.groupBy("query").agg(
        array_distinct(flatten(collect_list("ids"))).alias("seeds")
    )
    return _score_blocks(
        queries.blocks_with(seeds), tables, _score_seeds, k, tiles_per_core=1
    )


def _score_blocks(
    blocks: DataFrame,
    tables: SearchTables,
    score: Scorer,
    k: int | None = None,
    tiles_per_core: int = TILES_PER_CORE,
) -> DataFrame:
    """Return ``query, id, score`` for the pairs from ``score``, limited to the top ``k`` per query and slice if set."""

    def compare(block: pa.Table, part: pa.Table) -> Iterator[pa.Table]:
        for rows, columns, scores in score(block, part):
            if "label" in block.column_names and "label" in part.column_names:
                same_label = pc.equal(
                    block["label"].take(rows), part["label"].take(columns)
                ).fill_null(False)
                scores = np.where(same_label.to_numpy(), 0, scores)
            indices = np.flatnonzero(scores > 0)
            if k is not None:
                indices = indices[
                    np.lexsort(
                        (
                            columns[indices],
                            -scores[indices].round(SCORE_DECIMALS),
                            rows[indices],
                        )
                    )
                ]
                indices = indices[
                    np.arange(len(indices))
                    - np.searchsorted(rows[indices], rows[indices])
                    < k
                ]
            if len(indices):
                arrays = (
                    block["query"].take(rows[indices]),
                    part["id"].take(columns[indices]),
                    scores[indices],
                )
                yield pa.table(list(arrays), ["query", "id", "score"])

    schema = f"query bigint, id {dict(tables.vectors.dtypes)['id']}, score double"
    return compare_blocks(blocks, tables.slices, compare, schema, tiles_per_core)


def _score_seeds(
    block: pa.Table, part: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Score each query against those of its ``seeds`` that are in the slice."""
    seeds = block["seeds"].combine_chunks()
    indices = pc.index_in(seeds.flatten(), part["id"].combine_chunks())
    rows = pc.list_parent_indices(seeds).filter(indices.is_valid()).to_numpy()
    columns = indices.drop_null().to_numpy()
    yield rows, columns, sparse.dot_products(
        *sparse.align_on_shared_terms(block, part), rows, columns
    )


def _score_candidates(
    block: pa.Table, part: pa.Table, min_score: float = 0.0
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield scores for all pairs that reach both ``min_score`` and the query's ``floor``, if it has one."""
    query_vectors, stored_vectors = sparse.align_on_shared_terms(block, part)
    lower_bounds = (
        block["floor"].fill_null(0).to_numpy()
        if "floor" in block.column_names
        else np.zeros(len(block))
    )
    lower_bounds = (lower_bounds.clip(min_score) - SLACK).clip(0)
    for rows, columns in sparse.generate_candidate_pairs(
        query_vectors, stored_vectors, lower_bounds, UNREAD_SHARE
    ):
        scores = sparse.dot_products(query_vectors, stored_vectors, rows, columns)
        meets_bound = scores >= lower_bounds[rows]
        yield rows[meets_bound], columns[meets_bound], scores[meets_bound]


def _top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    return top_per_key(scored, ["query"], [round_score("score").desc(), "id"], k)
