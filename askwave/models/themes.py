"""Cluster questions into themes with spherical k-means on TF-IDF vectors (Dhillon and Modha, 2001).

Centroids have one dimension per vocabulary term, so they are stored as a table with a row per term and a
column per cluster, and only the frequent terms are broadcast. Duplicate questions become one weighted point.
Centroids are initialized from the most frequent questions, which takes about half as many iterations as
random initialization and makes runs deterministic. Each iteration cleans up its shuffle files and the
previous iteration's tables, so disk usage does not grow with the number of iterations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    rint,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from askwave.functions.scores import SCORE_DECIMALS
from askwave.functions.text import clean_text, text_key, tokenize
from askwave.operators import tfidf
from askwave.plans.scratch import (
    TableWriter,
    in_scratch,
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)
from askwave.plans.skew import join_by_frequency, top_per_key
from askwave.session import get_shuffle_cleanup_session
from askwave.sources.versions import new_version

N_CLUSTERS = 20
# Clustering converges when at most this fraction of questions is closer to another centroid by more than MARGIN.
MAX_UNCONVERGED_FRACTION = 0.02
MARGIN = 0.01


@dataclass(frozen=True)
class Themes:
    """``members`` has ``query_id, cluster, similarity``; ``centres`` has ``cluster, term, weight``."""

    members: DataFrame
    centres: DataFrame

    def summary(self, n_terms: int = 10) -> DataFrame:
        """Return ``cluster, n_questions, top_terms`` to help an editor label each theme."""
        top_terms = top_per_key(
            self.centres, ["cluster"], [desc("weight"), "term"], n_terms
        )
        sorted_terms = sort_array(collect_list(struct("position", "term")))["term"]
        cluster_terms = top_terms.groupBy("cluster").agg(
            sorted_terms.alias("top_terms")
        )
        return (
            self.members.groupBy("cluster")
            .agg(count("*").alias("n_questions"))
            .join(cluster_terms, "cluster")
        )


def find_themes(questions: DataFrame, n_clusters: int = N_CLUSTERS) -> Themes:
    """Cluster the ``query_id, text`` rows that have at least one term, using a vocabulary fitted on them."""
    cleaned = questions.select("query_id", clean_text("text").alias("cleaned")).filter(
        size(tokenize("cleaned")) > 0
    )
    cleaned, metrics = materialize_with_metrics(cleaned, "questions", n=count("*"))
    points = _vectorize_texts(cleaned, metrics["n"], n_clusters)

    seeds = [
        row.key
        for row in points.select("key", "copies")
        .orderBy(desc("copies"), "key")
        .take(n_clusters)
    ]
    seeded = points.withColumn(
        "cluster", array_position(lit(seeds).cast("array<binary>"), col("key")) - 1
    )
    points, _ = _assign_nearest_centroids(
        points, _compute_centroids(seeded.filter(col("cluster") >= 0), n_clusters)
    )
    path = new_scratch_path(points.sparkSession, "passes")
    previous_version = None
    # Each extra iteration raises the mean similarity by MARGIN times the unconverged fraction, so the loop terminates.
    while True:
        with new_version(points.sparkSession, path) as version:
            points = points.withColumn("cluster", col("nearest"))
            centroids = _compute_centroids(points, n_clusters, version.write)
            points, n_unconverged = _assign_nearest_centroids(
                points, centroids, version.write
            )
        if previous_version:
            previous_version.remove()
        previous_version = version.created
        if n_unconverged <= MAX_UNCONVERGED_FRACTION * metrics["n"]:
            break

    assigned = cleaned.withColumn("key", text_key("cleaned")).join(points, "key")
    members = assigned.select("query_id", "cluster", "similarity")
    weights = centroids.select(
        "term", posexplode(array(*centroids.columns[2:])).alias("cluster", "weight")
    )
    return Themes(members, weights.filter(col("weight") > 0))


def _vectorize_texts(
    cleaned: DataFrame, n_questions: int, n_clusters: int
) -> DataFrame:
    """Build one unit vector per distinct text. Its default ``cluster`` applies until a centroid shares a term with it."""
    vocabulary = materialize(
        tfidf.fit_vocabulary(cleaned, "cleaned", n_questions), "vocabulary"
    )
    texts = tfidf.deduplicate_texts(cleaned, "cleaned", count("*").alias("copies"))
    vectors = tfidf.build_term_vectors(
        texts, ["key", "copies"], tokenize("text"), vocabulary
    )
    entries = arrays_zip(
        col("terms").alias("term"),
        tfidf.normalized_weights(tfidf.QUERY_IDF_POWER).alias("weight"),
    )
    default_cluster = pmod(F.hash("terms"), lit(n_clusters))
    points = vectors.select(
        "key", "copies", entries.alias("entries"), default_cluster.alias("cluster")
    )
    return materialize(
        points, "points", get_shuffle_cleanup_session(cleaned.sparkSession)
    )


def _compute_centroids(
    points: DataFrame, n_clusters: int, writer: TableWriter = in_scratch
) -> DataFrame:
    """Return ``term, n_points`` and one column per cluster holding the L2-normalized sum of its points."""
    centroid_cols = [f"centre{cluster}" for cluster in range(n_clusters)]
    sum_exprs = (
        expr(f"sum(if(cluster = {cluster}, copies * weight, 0)) AS {name}")
        for cluster, name in enumerate(centroid_cols)
    )
    entries = points.select("cluster", "copies", inline("entries"))
    sums = entries.groupBy("term").agg(count("*").alias("n_points"), *sum_exprs)
    norm_exprs = {name: expr(f"sqrt(sum({name} * {name}))") for name in centroid_cols}
    sums, norms = materialize_with_metrics(sums, "centres", writer, **norm_exprs)
    # An array literal keeps the norms out of the generated code, so every iteration reuses the same compiled plan.
    divisors = lit([norms[name] or 1.0 for name in centroid_cols])
    unit_weights = zip_with(
        array(*centroid_cols), divisors, lambda total, norm: total / norm
    )
    normalized = sums.select("term", "n_points", unit_weights.alias("unit"))
    return normalized.selectExpr(
        "term",
        "n_points",
        *(f"unit[{cluster}] AS {name}" for cluster, name in enumerate(centroid_cols)),
    )


def _assign_nearest_centroids(
    points: DataFrame, centroids: DataFrame, writer: TableWriter = in_scratch
) -> tuple[DataFrame, int]:
    """Add each point's ``nearest`` centroid and ``similarity`` to its current one, and count unconverged questions."""
    dot_products = (
        join_by_frequency(
            points.select("key", inline("entries")), centroids, "term", "n_points"
        )
        .groupBy("key")
        .agg(
            array(
                *(expr(f"sum(weight * {name})") for name in centroids.columns[2:])
            ).alias("dots")
        )
    )
    rounded = transform("dots", lambda dot: rint(dot * 10**SCORE_DECIMALS))
    similarity = get("dots", col("cluster"))
    assigned = points.join(dot_products, "key", "left").select(
        "key",
        "copies",
        "entries",
        "cluster",
        similarity.alias("similarity"),
        (array_max("dots") - similarity).alias("shortfall"),
        coalesce(
            (array_position(rounded, array_max(rounded)) - 1).cast("int"), "cluster"
        ).alias("nearest"),
    )
    n_unconverged = F.sum(when(col("shortfall") > MARGIN, col("copies")))
    assigned, metrics = materialize_with_metrics(
        assigned, "points", writer, unsettled=n_unconverged
    )
    return assigned, metrics["unsettled"] or 0
