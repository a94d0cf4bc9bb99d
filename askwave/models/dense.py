"""A compact vector index of the stored questions, using 256 bytes per question.

Embeddings come from latent semantic analysis (Deerwester et al., 1990) over hashed TF-IDF vectors. Feature
hashing makes the model size independent of the vocabulary, so it can be fitted from a single Gram matrix
and sent to every task. Search uses a two-level inverted file (IVF) index that assigns each vector to its
nearest centroid. For ``n`` vectors, ``cbrt(n)`` learned centroids define the *regions*, and each
region has about as many *cells* around sampled leader vectors.

The search is exact. Probing a query's nearest cells gives an initial match. Then every region is searched in
which, by the triangle inequality for angles, some cell could hold a match at least as good. If the vectors are
not tightly clustered, little is pruned and the cost grows with queries times vectors. This step multiplies
blocks of queries by blocks of vectors, emitting only candidates at least as good as the initial match.

Features and vectors are integer-valued. Their sums are exact in any order, so the model and the
matches are deterministic regardless of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    rint,
    sequence,
    shiftright,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from askwave.functions.scores import SCORE_DECIMALS, round_score
from askwave.functions.text import text_key
from askwave.operators import tfidf
from askwave.operators.index import Index
from askwave.operators.matching import build_question_vectors
from askwave.plans.blocks import compare_blocks, pack_into_blocks
from askwave.plans.parallel import compute_task_count
from askwave.plans.scratch import materialize, materialize_with_metrics
from askwave.plans.skew import lookup, top_per_key
from askwave.sources.versions import get_current_version, new_version

BUCKETS = 1_024
DIMENSIONS = 256
FEATURE_SCALE = 1_024
BYTE_SCALE = 127

REGION_PASSES = 2
# Number of regions and cells probed for the initial match. These affect performance, never the result.
PROBED_REGIONS = 6
PROBED_CELLS = 16
# In radians; exceeds the largest angle difference between two cosines that tie after rounding.
ANGLE_TOLERANCE = 1e-4
# Exceeds the floating-point error of a single-precision cosine.
COSINE_TOLERANCE = 1e-4
# Approximate maximum number of vectors per side of one comparison (a tile), and per block.
TILE_ROWS = 2_048
BLOCK_ROWS = 32_768
MAX_PARTIAL_SUMS = 2_048


@dataclass(frozen=True)
class DenseIndex:
    """A two-level IVF index. ``vectors`` has ``id, key, cell, vector``, one row per distinct cleaned question.

    ``centres`` holds the region centroids, 10 MB for a trillion vectors. ``leaders`` has ``id, cell, vector``
    for the representative vector of each cell, with its region in ``cell``, plus ``radius``, the maximum
    angle to any vector assigned to it.
    """

    projection: np.ndarray
    centres: np.ndarray
    leaders: DataFrame
    vectors: DataFrame


def fit_dense_index(index: Index) -> DenseIndex:
    """Fit the projection and centroids on the indexed questions, and assign each question to a cell."""
    features = _hash_features(index.questions.vectors, "id", "key")
    gram = _sum_batch_matrices(
        features.drop("id", "key"), _gram_matrix, BUCKETS, BUCKETS
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    projection = (eigenvectors * (eigenvalues > 1e-9 * eigenvalues[-1]))[
        :, -DIMENSIONS:
    ]
    vectors = features.select("id", "key", _embed_features(projection))
    vectors, metrics = materialize_with_metrics(vectors, "dense-vectors", n=count("*"))

    n_regions = math.ceil(math.cbrt(metrics["n"]))
    centroids = _to_matrix(vectors.orderBy("key").limit(n_regions).toArrow()["vector"])
    for _ in range(REGION_PASSES if n_regions else 0):
        sums = _sum_batch_matrices(
            vectors.select("vector"),
            _make_cell_aggregator(centroids),
            n_regions,
            DIMENSIONS,
        )
        centroids = np.where(
            sums.any(axis=1, keepdims=True), _quantize_to_int8(sums), centroids
        )

    assigned = materialize(
        vectors.withColumn("cell", _nearest_cells(centroids, 1)[0]), "regions"
    )
    first_ids = assigned.groupBy("cell").agg(F.min("id").alias("first_id"))
    is_leader = (pmod(xxhash64("key"), lit(n_regions or 1)) == 0) | (
        col("id") == col("first_id")
    )
    leaders = materialize(
        lookup(assigned, first_ids, "cell")
        .filter(is_leader)
        .select("id", "cell", "vector"),
        "leaders",
    )
    cells = _search_probed_cells(assigned.withColumnRenamed("key", "query"), leaders, 1)
    cells = materialize(
        cells.selectExpr("query AS key", "id AS cell", "score"), "cells"
    )
    radii = cells.groupBy(col("cell").alias("id")).agg(
        acos(F.min("score")).alias("radius")
    )
    return DenseIndex(
        projection,
        centroids,
        leaders.join(radii, "id"),
        vectors.join(cells.drop("score"), "key"),
    )


def find_dense_matches(
    questions: DataFrame, text_col: str, index: Index, dense_index: DenseIndex
) -> DataFrame:
    """Add the nearest neighbour's ``matched_qa_id`` and cosine ``score``; null and 0 for a text with no known terms."""
    queries = _hash_features(
        build_question_vectors(questions, index, text_col), "query"
    ).select("query", _embed_features(dense_index.projection))
    queries = materialize(
        queries.withColumn(
            "regions", _nearest_cells(dense_index.centres, PROBED_REGIONS)
        ),
        "asked",
    )
    cells = _search_probed_cells(
        queries.withColumn("cell", explode("regions")),
        dense_index.leaders,
        PROBED_CELLS,
    )
    probes = materialize(
        queries.join(cells.selectExpr("query", "id AS cell"), "query").drop("regions"),
        "probes",
    )
    search_radii = _search_probed_cells(probes, dense_index.vectors, 1).select(
        "query", acos("score").alias("reach")
    )
    queries_with_radius = materialize(
        queries.drop("regions").join(search_radii, "query"), "reaching"
    )
    best_matches = _find_nearest_within_radius(
        queries_with_radius, dense_index
    ).withColumnRenamed("id", "matched_qa_id")
    return (
        lookup(questions.withColumn("query", text_key(text_col)), best_matches, "query")
        .drop("query")
        .fillna(0.0, ["score"])
    )


def save_dense_index(dense_index: DenseIndex, index: Index, path: str) -> None:
    """Save the model and vectors, plus a ``members`` table that maps each training row to its ``key``."""
    spark = dense_index.vectors.sparkSession
    model = pa.table(
        {
            "projection": [dense_index.projection.ravel()],
            "centres": [dense_index.centres.ravel().astype(np.float32)],
        }
    )
    with new_version(spark, path) as version:
        version.write("model", spark.createDataFrame(model))
        version.write("leaders", dense_index.leaders)
        version.write("vectors", dense_index.vectors)
        version.write("members", index.rows.select("qa_id", "key"))


def load_dense_index(spark: SparkSession, path: str) -> DenseIndex:
    version = get_current_version(spark, path)
    version.require_intact("model", "leaders", "vectors")
    model = version.read("model").toArrow()
    projection = _to_matrix(model["projection"], np.float64)
    centroids = _to_matrix(model["centres"])
    return DenseIndex(
        projection, centroids, version.read("leaders"), version.read("vectors")
    )


def _find_nearest_within_radius(asked: DataFrame, dense_index: DenseIndex) -> DataFrame:
    """Return ``query, id, score`` for each query's nearest vector, assuming one lies within the angle ``reach``.

    Regions are split into parts, each with a copy of the region's leaders (the rows with a non-null ``radius``).
    """
    cell_to_region = dense_index.leaders.selectExpr("id AS cell", "cell AS region")
    candidates = lookup(dense_index.vectors, cell_to_region, "cell").selectExpr(
        "id", "region AS cell", "vector"
    )
    sizes = candidates.groupBy("cell").agg(
        ceil(count("*") / TILE_ROWS).alias("n_parts")
    )
    sizes, metrics = materialize_with_metrics(
        sizes, "region-sizes", n=zeroifnull(F.sum("n_parts"))
    )
    members = candidates.join(sizes, "cell").withColumn(
        "part", expr("pmod(hash(id), n_parts)")
    )
    leaders = dense_index.leaders.join(sizes, "cell").withColumn(
        "part", expr("explode(sequence(0, n_parts - 1))")
    )
    parts = members.unionByName(leaders, allowMissingColumns=True)
    parts = parts.select(
        xxhash64("cell", "part").alias("part"), "id", "vector", "radius"
    )

    def build_blocks(df: DataFrame, key: str, n_rows: int) -> DataFrame:
        return materialize(
            pack_into_blocks(
                df,
                key,
                compute_task_count(df.sparkSession, n_rows, TILE_ROWS, BLOCK_ROWS),
            ),
            "blocks",
        )

    block_dfs = build_blocks(asked, "query", asked.count()), build_blocks(
        parts, "part", metrics["n"] * TILE_ROWS
    )
    matches = compare_blocks(
        *block_dfs, _find_nearest_in_blocks, "query binary, id bigint, score double"
    )
    return top_per_key(matches, ["query"], [round_score("score").desc(), "id"], 1).drop(
        "position"
    )


def _find_nearest_in_blocks(asked: pa.Table, parts: pa.Table) -> Iterator[pa.Table]:
    """Yield each query's nearest vector in each part, if it lies within the query's search radius (``reach``)."""
    _, starts, sizes = np.unique(
        parts["part"].to_numpy(), return_index=True, return_counts=True
    )
    leaders_and_members = [
        (part.drop_null(), part.filter(part["radius"].is_null()))
        for part in map(parts.slice, starts, sizes)
    ]
    vectors_by_part = [
        _to_unit_vectors(members["vector"]) for _, members in leaders_and_members
    ]
    for start in range(0, asked.num_rows, TILE_ROWS):
        tile = asked.slice(start, TILE_ROWS)
        query_vectors = _to_unit_vectors(tile["vector"])
        min_scores = np.cos(tile["reach"].to_numpy()) - COSINE_TOLERANCE
        tile = tile.append_column("row", pa.array(np.arange(tile.num_rows)))
        for (leaders, members), member_vectors in zip(
            leaders_and_members, vectors_by_part
        ):
            row_idx = _filter_queries_in_radius(tile, leaders)["row"].to_numpy()
            row_idx = row_idx[
                (query_vectors[row_idx] @ member_vectors.T).max(axis=1, initial=-np.inf)
                >= min_scores[row_idx]
            ]
            yield _find_nearest_in_tile(tile.take(row_idx), members)


def _search_probed_cells(probes: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return ``query, id, score`` for the ``k`` nearest candidates in the cells that each query probes."""

    def search_tile(asked: pa.Table, tile: pa.Table) -> pa.Table:
        return _find_nearest_in_tile(asked, tile, k)

    probes = probes.select("query", "cell", "vector")
    candidates = candidates.select("id", "cell", "vector")
    matches = _apply_by_tile(
        probes, candidates, search_tile, "query binary, id bigint, score double"
    )
    return top_per_key(matches, ["query"], [round_score("score").desc(), "id"], k).drop(
        "position"
    )


def _apply_by_tile(
    probes: DataFrame,
    candidates: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup probes and candidates by cell and apply ``compare`` to each group.

    Large cells are split into tiles on both sides.
    """
    n_tiles = ceil(count("*") / TILE_ROWS).cast("int")
    grid_heights, grid_widths = (
        side.groupBy("cell").agg(n_tiles) for side in (probes, candidates)
    )
    tiling = materialize(
        grid_heights.join(grid_widths, "cell").toDF("cell", "n_rows", "n_columns"),
        "tiling",
    )
    left = _group_by_tile(
        probes.join(tiling, "cell"), "query", own="row", every="column"
    )
    right = _group_by_tile(
        candidates.join(tiling, "cell"), "id", own="column", every="row"
    )
    return left.cogroup(right).applyInArrow(compare, schema)


def _hash_features(vectors: DataFrame, *id_cols: str) -> DataFrame:
    """Hash TF-IDF vectors into ``buckets, values``. Signed hashing makes collisions cancel on average."""

    def to_signed_weight(term: Column, weight: Column) -> Column:
        return rint(weight * FEATURE_SCALE) * when(F.hash(term) < 0, -1).otherwise(1)

    buckets = transform("terms", lambda term: pmod(xxhash64(term), lit(BUCKETS)))
    values = zip_with(
        "terms", tfidf.normalized_weights(tfidf.QUERY_IDF_POWER), to_signed_weight
    )
    return materialize(
        vectors.select(*id_cols, buckets.alias("buckets"), values.alias("values")),
        "features",
    )


def _to_feature_matrix(buckets: pa.Array, values: pa.Array) -> np.ndarray:
    row_idx = np.repeat(
        np.arange(len(buckets)), pc.list_value_length(buckets).to_numpy()
    )
    matrix = np.zeros((len(buckets), BUCKETS))
    np.add.at(
        matrix,
        (row_idx, pc.list_flatten(buckets).to_numpy()),
        pc.list_flatten(values).to_numpy(),
    )
    return matrix


def _gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
    matrix = _to_feature_matrix(batch["buckets"], batch["values"])
    return matrix.T @ matrix


def _embed_features(projection: np.ndarray) -> Column:
    def embed(buckets: pa.Array, values: pa.Array) -> pa.Array:
        return _matrix_to_list_array(
            _quantize_to_int8(_to_feature_matrix(buckets, values) @ projection)
        )

    return arrow_udf(embed, "array<tinyint>")("buckets", "values").alias("vector")


def _make_cell_aggregator(
    centroids: np.ndarray,
) -> Callable[[pa.RecordBatch], np.ndarray]:
    def sum_by_cell(batch: pa.RecordBatch) -> np.ndarray:
        vectors = _to_matrix(batch["vector"])
        sums = np.zeros(centroids.shape)
        np.add.at(
            sums, _cosine_similarities(vectors, centroids).argmax(axis=1), vectors
        )
        return sums

    return sum_by_cell


def _nearest_cells(centroids: np.ndarray, k: int) -> Column:
    def find_nearest(vectors: pa.Array) -> pa.Array:
        return _matrix_to_list_array(
            np.argsort(
                -_cosine_similarities(_to_matrix(vectors), centroids),
                axis=1,
                kind="stable",
            )[:, :k].astype(np.int32)
        )

    return arrow_udf(find_nearest, "array<int>")("vector")


def _sum_batch_matrices(
    df: DataFrame,
    batch_to_matrix: Callable[[pa.RecordBatch], np.ndarray],
    height: int,
    width: int,
) -> np.ndarray:
    """Sum per-batch matrices, first within each partition, then row by row across the cluster."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_to_matrix, batches), np.zeros((height, width)))
        yield pa.record_batch(
            {"line": np.arange(height), "values": _matrix_to_list_array(total)}
        )

    def merge_partial_sums(parts: pa.Table) -> pa.Table:
        row_idx, inverse_idx = np.unique(parts["line"].to_numpy(), return_inverse=True)
        total = np.zeros((len(row_idx), width))
        np.add.at(total, inverse_idx, _to_matrix(parts["values"], np.float64, width))
        return pa.table({"line": row_idx, "values": _matrix_to_list_array(total)})

    schema = "line bigint, values array<double>"
    partial_sums = df.coalesce(MAX_PARTIAL_SUMS).mapInArrow(sum_partition, schema)
    summed_rows = (
        partial_sums.groupBy(shiftright("line", 4))
        .applyInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    total = np.zeros((height, width))
    total[summed_rows["line"].to_numpy()] = _to_matrix(
        summed_rows["values"], np.float64, width
    )
    return total


def _group_by_tile(vectors: DataFrame, key: str, own: str, every: str) -> GroupedData:
    """Group vectors by tile, hash-partitioning along the ``own`` axis and replicating along the ``every`` axis."""
    tiled = vectors.withColumn(own, pmod(F.hash(key), col(f"n_{own}s")))
    tiled = tiled.withColumn(every, explode(sequence(lit(0), col(f"n_{every}s") - 1)))
    return tiled.drop("n_rows", "n_columns").groupBy("cell", "row", "column")


def _find_nearest_in_tile(
    asked: pa.Table, candidates: pa.Table, k: int = 1
) -> pa.Table:
    if not asked.num_rows or not candidates.num_rows:
        return pa.table(
            {
                "query": asked["query"][:0],
                "id": candidates["id"][:0],
                "score": np.empty(0),
            }
        )
    candidates = candidates.sort_by("id")
    cosines = _cosine_similarities(
        _to_matrix(asked["vector"]), _to_matrix(candidates["vector"])
    )
    rounded = cosines.round(SCORE_DECIMALS)
    nearest = (
        rounded.argmax(axis=1, keepdims=True)
        if k == 1
        else np.argsort(-rounded, axis=1, kind="stable")[:, :k]
    )
    scores = np.take_along_axis(cosines, nearest, axis=1).clip(-1, 1)
    queries = asked["query"].take(np.arange(asked.num_rows).repeat(nearest.shape[1]))
    return pa.table(
        {
            "query": queries,
            "id": candidates["id"].take(nearest.ravel()),
            "score": scores.ravel(),
        }
    )


def _filter_queries_in_radius(asked: pa.Table, leaders: pa.Table) -> pa.Table:
    """Return the queries whose search radius (``reach``) overlaps at least one leader's cell."""
    angles = np.arccos(
        _cosine_similarities(
            _to_matrix(asked["vector"]), _to_matrix(leaders["vector"])
        ).clip(-1, 1)
    )
    lower_bounds = (angles - leaders["radius"].to_numpy()).min(axis=1, initial=np.inf)
    return asked.filter(lower_bounds <= asked["reach"].to_numpy() + ANGLE_TOLERANCE)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left_norms, right_norms = (
        np.sqrt(np.vecdot(side, side), dtype=np.float64).clip(1)
        for side in (left, right)
    )
    return left @ right.T / left_norms[:, None] / right_norms


def _to_unit_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    matrix = _to_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(1)


def _quantize_to_int8(matrix: np.ndarray) -> np.ndarray:
    """Quantize each row to the full int8 range; cosine similarity is scale-invariant."""
    return np.rint(
        matrix * (BYTE_SCALE / np.abs(matrix).max(axis=1, keepdims=True).clip(1e-9))
    ).astype(np.int8)


def _to_matrix(
    rows: pa.Array | pa.ChunkedArray, dtype: type = np.float32, width: int = DIMENSIONS
) -> np.ndarray:
    return pc.list_flatten(rows).to_numpy().reshape(-1, width).astype(dtype)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
