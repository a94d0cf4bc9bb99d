"""Exact top-k inner product search with pivot-based pruning (LAESA; Micó, Oncina and Vidal, 1994).

Each vector's distances to the pivots are computed once. By the triangle inequality, the largest
difference between two vectors' distances to any pivot is a lower bound on the distance between them,
and ``dot(q, x) = (|q|^2 + |x|^2 - distance^2) / 2`` turns that into an upper bound on their score. Each query
scores candidates in descending bound order and stops once no remaining bound reaches its k-th best score.

Queries and candidates are hash-partitioned into blocks of bounded size. Each pair of blocks is one unit
of work and emits only its top matches per query. Pruning depends on the data: it removes most candidates
when the intrinsic dimensionality is low, and hardly any when it is high.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from askwave.llm.text_arrays import to_list_array, group_indices, ranges
from askwave.plans.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)
from askwave.plans.skew import top_per_key

TILE_QUERIES = 16
MAX_SCAN_BATCH_SIZE = 512
DISTANCE_STEPS = np.iinfo(np.int16).max
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PivotSettings:
    """Pivots are chosen from the ``pivot_sample`` candidates with the lowest hashes. Block sizes are approximate."""

    n_pivots: int = 32
    pivot_sample: int = 2_048
    block_candidates: int = 8_192
    block_queries: int = 1_024


class VectorBlock(NamedTuple):
    """A block of vectors and their pivot distances, with one row per vector."""

    vectors: np.ndarray
    distances: np.ndarray


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    settings: PivotSettings = PivotSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` candidates, excluding its own id.

    Ranks start at 1 and ties go to the smaller id. Scores are doubles, so integers are exact up to
    ``2 ** 53``. Rows are skipped if the id or vector is null, or any component is null or non-finite.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search() -> DataFrame:
        query_vectors, query_metrics = _materialize_valid_vectors(
            queries, id_col, vector_col
        )
        candidate_vectors, candidate_metrics = _materialize_valid_vectors(
            candidates, id_col, vector_col
        )
        pivots = choose_pivots(
            candidate_vectors,
            max(query_metrics["width"] or 1, candidate_metrics["width"] or 1),
            settings,
        )
        n_query_blocks = (
            math.ceil(query_metrics["n_rows"] / settings.block_queries) or 1
        )
        n_candidate_blocks = (
            math.ceil(candidate_metrics["n_rows"] / settings.block_candidates) or 1
        )
        left = _replicate_across_grid(
            pivot_table(query_vectors, pivots),
            "across",
            n_query_blocks,
            "down",
            n_candidate_blocks,
        )
        right = _replicate_across_grid(
            pivot_table(candidate_vectors, pivots),
            "down",
            n_candidate_blocks,
            "across",
            n_query_blocks,
        )

        def search_cell(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
            return _top_k_in_cell(
                query_rows, candidate_rows.sort_by("id"), k, pivots.shape[1]
            )

        schema = query_vectors.select(col("id").alias("query_id")).schema.add(
            "vec_id", candidate_vectors.schema["id"].dataType
        )
        cells = left.groupBy("across", "down").cogroup(right.groupBy("across", "down"))
        matches = cells.applyInArrow(search_cell, schema.add("score", "double")).filter(
            "query_id != vec_id"
        )
        top_k = top_per_key(matches, ["query_id"], [desc("score"), "vec_id"], k)
        return top_k.select(
            "query_id", col("position").alias("rank"), "vec_id", "score"
        )

    return materialize_result(queries.sparkSession, "neighbours", search)


def choose_pivots(
    vectors: DataFrame, width: int, settings: PivotSettings
) -> np.ndarray:
    """Select pivots from a sample of the vectors by farthest-first traversal, starting at the origin."""
    sampled_vectors = (
        vectors.orderBy(xxhash64("id"), "id")
        .limit(settings.pivot_sample)
        .toArrow()["vector"]
    )
    sample = np.vstack(
        [np.zeros(width), _to_matrix(sampled_vectors.combine_chunks(), width)]
    )
    pivot_indices = []
    min_distances = np.full(len(sample), np.inf)
    for _ in range(settings.n_pivots):
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - sample[pivot_indices[-1]], axis=1)
        )
    return sample[np.unique(pivot_indices)]


def pivot_table(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Compute each vector's pivot distances once and materialize them as ``id, vector, distances``."""

    def add_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(batch["vector"], pivots.shape[1])
            sq_distances = (
                _squared_norms(matrix)[:, None]
                + _squared_norms(pivots)
                - 2 * matrix @ pivots.T
            )
            distances = to_list_array(
                np.sqrt(sq_distances.clip(0)).reshape(-1),
                np.full(len(matrix), len(pivots)),
            )
            yield batch.append_column("distances", distances)

    schema = vectors.withColumn("distances", lit(None).cast("array<double>")).schema
    return materialize(vectors.mapInArrow(add_distances, schema), "pivot-table")


def scan_in_bound_order(
    queries: VectorBlock, candidates: VectorBlock, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query tile, yield candidate indices by descending upper bound and their scores (``-inf`` if pruned)."""
    blocks = queries, candidates
    step = max(*(block.distances.max() for block in blocks), 1e-150) / DISTANCE_STEPS
    query_quantized, candidate_quantized = (
        (block.distances.T / step).astype(np.int16, order="C") for block in blocks
    )
    query_sq_norms = _squared_norms(queries.vectors)
    candidate_sq_norms = _squared_norms(candidates.vectors)
    # Single precision is exact for small integers and halves the memory traffic during scoring.
    is_integral = all(
        np.array_equal(block.vectors, block.vectors.round()) for block in blocks
    )
    dtype = (
        np.float32
        if is_integral and max(query_sq_norms.max(), candidate_sq_norms.max()) < 2**24
        else np.float64
    )
    query_vectors = queries.vectors.astype(dtype)
    candidate_vectors = candidates.vectors.astype(dtype)

    for start in range(0, len(query_vectors), TILE_QUERIES):
        tile = slice(start, start + TILE_QUERIES)
        max_diffs = np.zeros(
            (len(query_vectors[tile]), len(candidate_vectors)), np.int16
        )
        for query_distances, candidate_distances in zip(
            query_quantized[:, tile], candidate_quantized
        ):
            np.maximum(
                max_diffs,
                np.abs(query_distances[:, None] - candidate_distances),
                out=max_diffs,
            )
        # Subtract two steps to allow for quantization error in the distances.
        min_distances = np.maximum(max_diffs - 2, 0) * step
        upper_bounds = (query_sq_norms[tile, None] + candidate_sq_norms) * (
            0.5 + ROUNDING_TOLERANCE
        ) - 0.5 * min_distances**2
        order = np.argsort(-upper_bounds, axis=1)
        yield order, _score_with_early_termination(
            query_vectors[tile], candidate_vectors, order, upper_bounds, k
        )


def _score_with_early_termination(
    queries: np.ndarray,
    candidates: np.ndarray,
    order: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
) -> np.ndarray:
    """Score in growing batches, stopping each query once its next upper bound is below its k-th best score."""
    scores = np.full(order.shape, -np.inf, queries.dtype)
    top_scores = np.full((len(queries), k), -np.inf, queries.dtype)
    active, n_scanned = np.arange(len(queries)), 0
    while len(active) and n_scanned < len(candidates):
        batch = slice(
            n_scanned, n_scanned + max(k, min(n_scanned, MAX_SCAN_BATCH_SIZE))
        )
        active = active[
            upper_bounds[active, order[active, n_scanned]] >= top_scores[active, 0]
        ]
        batch_scores = (
            candidates.take(order[active, batch], axis=0) @ queries[active, :, None]
        )[:, :, 0]
        scores[active, batch] = batch_scores
        top_scores[active] = np.partition(
            np.hstack([top_scores[active], batch_scores]), -k, axis=1
        )[:, -k:]
        n_scanned = batch.stop
    return scores


def _top_k_in_cell(
    queries: pa.Table, candidates: pa.Table, k: int, width: int
) -> pa.Table:
    """Return the top ``k + 1`` matches per query to allow for a self-match. Candidates must be sorted by id."""
    limit = min(k + 1, len(candidates))
    top_indices = [np.empty(0, np.intp)]
    top_scores = [np.empty(0)]
    if limit and len(queries):
        for order, scores in scan_in_bound_order(
            _to_vector_block(queries, width), _to_vector_block(candidates, width), limit
        ):
            is_top = scores >= np.partition(scores, -limit, axis=1)[:, [-limit]]
            counts = is_top.sum(axis=1)
            ranked = np.lexsort(
                (order[is_top], -scores[is_top], group_indices(counts))
            )[ranges(0, counts) < limit]
            top_indices.append(order[is_top][ranked])
            top_scores.append(scores[is_top][ranked])
    query_ids = queries["id"].take(np.arange(len(queries)).repeat(limit))
    columns = [
        query_ids,
        candidates["id"].take(np.concatenate(top_indices)),
        np.concatenate(top_scores),
    ]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def _materialize_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str
) -> tuple[DataFrame, dict]:
    vectors = df.select(
        col(id_col).alias("id"), col(vector_col).cast("array<double>").alias("vector")
    )
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    deduplicated = (
        vectors.filter(col("id").isNotNull() & is_finite)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    return materialize_with_metrics(
        deduplicated, "vectors", n_rows=count("*"), width=F.max(size("vector"))
    )


def _replicate_across_grid(
    df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
) -> DataFrame:
    block_id = pmod(xxhash64("id"), lit(n_blocks)).cast("int").alias(block_col)
    return df.select(
        "*", block_id, explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col)
    )


def _to_vector_block(table: pa.Table, width: int) -> VectorBlock:
    distances = (
        table["distances"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    return VectorBlock(_to_matrix(table["vector"].combine_chunks(), width), distances)


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)
