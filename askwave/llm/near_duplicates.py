"""Near-duplicate detection using similarity sketches, LSH banding and exact Jaccard verification.

Documents whose sketches match in a band share a bucket. Only the connected components are needed,
not every edge within them, so a bucket is never expanded into all of its pairs:

1. Deduplicate documents with identical shingle sets, keeping one representative per set.
2. Compare each bucket's members with its first member, which resolves nearly all buckets.
3. Re-bucket the documents in buckets that still span multiple components, keyed by the rarest
   shingles they share with other components (positional prefix filtering; Xiao et al., 2008). This
   loses no edges and separates documents that only share boilerplate or a distant common source.
4. In the new buckets, compare a few probes at a time with members of other components, then remove
   the probes, until each bucket holds one component. No candidate is dropped without being checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from askwave.llm.columns import uniform
from askwave.llm.components import connected_components
from askwave.llm.sketches import (
    compute_band_keys,
    exact_shingles,
    hash_shingles,
    compute_set_fingerprints,
    sketch,
)
from askwave.llm.text_arrays import (
    to_list_array,
    map_texts,
    materialize_in_small_batches,
)
from askwave.plans.scratch import materialize, materialize_with_metrics
from askwave.plans.skew import latest_per_key, lookup
from askwave.sources.tables import spread

FIRST_PROBES = 32
PROBE_GROWTH = 16
SLICE_PAIRS = 2_000


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if the Jaccard similarity of their ``width``-word shingles is at least ``percent``.

    With the defaults, the LSH false negative rate is about 1 in 200,000 at exactly 75% similarity and
    1 in 20 billion at 85%. Only lower the threshold if you also use more or narrower bands.
    """

    width: int = 5
    percent: int = 75
    n_bands: int = 32
    bins_per_band: int = 4

    def is_reached(
        self, overlap: Column | int, size_a: Column | int, size_b: Column | int
    ) -> Column | bool:
        return 100 * overlap >= self.percent * (size_a + size_b - overlap)


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near duplicates and return ``doc_id, n_shingles, component_id, kept, n_rows`` for each id.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width
    yields one shingle; a null or blank text yields none and matches nothing. ``component_id`` is the
    smallest id in the connected component, and that document is marked ``kept``. The ``n_rows`` rows
    sharing an id count as one document, with the matches of all their texts and the largest shingle
    count. Rows with a null id cannot be referenced by an edge and are excluded.
    """
    texts = docs.select(
        col(id_col).alias("doc_id"), col(text_col).cast("string").alias("text")
    )
    texts = texts.filter(col("doc_id").isNotNull())
    return materialize_in_small_batches(
        docs.sparkSession,
        "near-duplicates",
        lambda: _build_duplicate_groups(texts, settings),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, breaking ties by greatest text.

    All rows with a null id are kept, as is one row for each id whose text has no words.
    """
    groups = find_near_duplicate_groups(docs, settings, id_col, text_col)
    is_repeated = col("n_rows") > 1
    affected_ids = materialize(
        groups.filter(~col("kept") | is_repeated).select("doc_id"), "affected"
    )
    repeated_ids = materialize(
        groups.filter(col("kept") & is_repeated).select("doc_id"), "repeated"
    )
    rows = docs.select(col(id_col).alias("doc_id"), struct("*").alias("row"))
    order_cols = [col("row")[text_col], to_json("row")]
    deduplicated = latest_per_key(
        rows.join(repeated_ids, "doc_id", "left_semi"), ["doc_id"], order_cols
    )
    return (
        rows.join(affected_ids, "doc_id", "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def join_texts_with_salting(
    pairs: DataFrame, texts: DataFrame, slice_pairs: int = SLICE_PAIRS
) -> DataFrame:
    """Join pairs ``a, b`` with texts ``node, text`` to add ``text_b``, salting skewed values of ``b``.

    A hot key's pairs are split across salt values, and its text is replicated for each one. Spark would
    not split these partitions itself, as they stay small until the join repeats the text for every pair.
    """
    pairs = materialize(pairs, "pairs")
    hot_keys = (
        pairs.groupBy("b")
        .agg(ceil(count("*") / slice_pairs).alias("n_slices"))
        .filter("n_slices > 1")
    )
    hot_keys, n_salts = materialize(hot_keys, "hubs"), coalesce("n_slices", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, "b", "left").withColumn("slice", salt).drop("n_slices")

    salted_pairs = add_salt(pairs, pmod(xxhash64("a"), n_salts))
    salted_texts = add_salt(
        texts.toDF("b", "text_b"), explode(sequence(lit(0), n_salts - 1))
    )
    return salted_pairs.join(salted_texts, ["b", "slice"]).drop("slice")


def _build_duplicate_groups(
    texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    sketches = materialize(_compute_sketches(spread(texts), settings), "sketches")
    fingerprint_cols = ["size", "sum_1", "sum_2"]
    non_empty = sketches.filter(col("size") > 0)
    unique_sets = non_empty.groupBy(*fingerprint_cols).agg(
        F.min("doc_id").alias("node"), first("buckets").alias("buckets")
    )
    unique_sets = materialize(unique_sets, "sets")
    exact_edges = (
        non_empty.join(unique_sets.drop("buckets"), fingerprint_cols)
        .select("doc_id", "node")
        .toDF("a", "b")
    )

    members = _find_shared_buckets(unique_sets)
    candidates = texts.toDF("node", "text").join(
        members.select("node").distinct(), "node", "left_semi"
    )
    candidates = materialize(candidates.filter(col("text").isNotNull()), "candidates")
    other_members = members.filter(col("node") != col("first"))
    star_pairs = other_members.select("node", "first").toDF("a", "b").distinct()
    components = connected_components(
        exact_edges.unionByName(_verify_pairs(star_pairs, candidates, settings))
    )
    components = _merge_components(
        other_members.drop("first"), components, candidates, settings
    )

    doc_stats = sketches.groupBy("doc_id").agg(
        F.max("size").alias("n_shingles"), count("*").alias("n_rows")
    )
    component = coalesce("component", "doc_id")
    return doc_stats.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
        "n_rows",
    )


def _compute_sketches(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list:
        shingles, sizes = hash_shingles(batch, settings.width)
        band_keys = compute_band_keys(
            sketch(shingles, sizes, settings.n_bands * settings.bins_per_band),
            settings.n_bands,
        )
        buckets = to_list_array(
            band_keys.reshape(-1), np.full(len(sizes), settings.n_bands)
        )
        return [sizes, *compute_set_fingerprints(shingles, sizes), buckets]

    return map_texts(
        texts,
        sketch_batch,
        "size bigint, sum_1 bigint, sum_2 bigint, buckets array<bigint>",
    )


def _find_shared_buckets(unique_sets: DataFrame) -> DataFrame:
    """Return ``bucket, node, first`` for each node in a bucket with more than one member."""
    entries = unique_sets.select(explode("buckets").alias("bucket"), "node")
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("n_members"), F.min("node").alias("first")
    )
    shared_buckets = buckets.filter(col("n_members") > 1).drop("n_members")
    return materialize(lookup(entries, shared_buckets, "bucket", "inner"), "members")


def _merge_components(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    settings: SimilaritySettings,
) -> DataFrame:
    """Return ``components`` updated with every verified edge between components that share a bucket."""
    members, max_minority_count = _find_unresolved_buckets(
        _with_components(members, components)
    )
    if max_minority_count:
        members, max_minority_count = _find_unresolved_buckets(
            materialize(_build_prefix_buckets(members, texts, settings), "prefixes")
        )
    n_probes = FIRST_PROBES
    while max_minority_count:
        is_sampled = uniform(n_probes, col("node")) * col("n_outsiders") < n_probes
        is_probe = (col("component") != col("largest")) & is_sampled
        members = materialize(members.withColumn("is_probe", is_probe), "members")
        edges = _verify_pairs(_generate_probe_pairs(members, settings), texts, settings)
        merges = connected_components(
            edges.select("component_a", "component_b").toDF("a", "b")
        )
        remapped = components.join(
            merges.toDF("component", "merged"), "component", "left"
        )
        components = remapped.select(
            "node", coalesce("merged", "component").alias("component")
        ).unionByName(merges)
        if max_minority_count <= n_probes:
            break
        components = materialize(components, "components")
        remaining = members.filter(~col("is_probe")).select(
            "bucket", "node", "size", "shared"
        )
        members, max_minority_count = _find_unresolved_buckets(
            _with_components(remaining, components)
        )
        n_probes *= PROBE_GROWTH
    return components


def _with_components(members: DataFrame, components: DataFrame) -> DataFrame:
    return members.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _find_unresolved_buckets(members: DataFrame) -> tuple[DataFrame, int | None]:
    """Return the members of buckets that span multiple components, and the maximum ``n_outsiders``.

    Each row gains its bucket's ``largest`` component and ``n_outsiders``, the member count of all others.
    """
    component_sizes = members.groupBy("bucket", "component").agg(count("*").alias("n"))
    buckets = component_sizes.groupBy("bucket").agg(
        max_by("component", "n").alias("largest"),
        (F.sum("n") - F.max("n")).alias("n_outsiders"),
    )
    buckets, metrics = materialize_with_metrics(
        buckets.filter("n_outsiders > 0"), "contested", most=F.max("n_outsiders")
    )
    return members.join(buckets, "bucket"), metrics["most"]


def _build_prefix_buckets(
    members: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return ``bucket, node, component, size, shared`` for each shingle that could be the rarest in a new match.

    ``shared`` is an upper bound on the pair's overlap when that shingle is the rarest one they share.
    """
    nodes = texts.join(members.select("node", "component").distinct(), "node")
    shingle_sets = map_texts(
        nodes,
        partial(_shingle_lists, width=settings.width),
        "size bigint, shingles array<bigint>",
    )
    shingles = materialize(shingle_sets, "shingles").withColumn(
        "bucket", explode("shingles")
    )
    spans_groups = (F.min("component") != F.max("component")).alias("spans_groups")
    shared_shingles = (
        shingles.groupBy("bucket")
        .agg(count("*").alias("uses"), spans_groups)
        .filter("spans_groups")
    )
    frequency_window = Window.partitionBy("node", "size").orderBy(
        desc("uses"), "bucket"
    )
    return (
        lookup(shingles.drop("shingles"), shared_shingles, "bucket", "inner")
        .withColumn("shared", least(row_number().over(frequency_window), "size"))
        .drop("uses", "spans_groups")
        .filter(settings.is_reached(col("shared"), col("size"), col("shared")))
    )


def _shingle_lists(texts: pa.Array, width: int) -> list:
    shingles, sizes = hash_shingles(texts, width)
    return [sizes, to_list_array(shingles.view(np.int64), sizes)]


def _generate_probe_pairs(
    members: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Pair each probe with the members of its bucket that are in another component and could match it.

    Probes are first joined with the bucket's distinct sizes, so oversized members are pruned before pairing.
    """
    probes = members.filter("is_probe").select(
        "bucket", struct("node", "component", "size", "shared").alias("probe")
    )

    def can_match(*bound_cols: str) -> Column:
        return settings.is_reached(least(*bound_cols), col("probe.size"), col("size"))

    return (
        probes.join(members.select("bucket", "size").distinct(), "bucket")
        .filter(can_match("probe.shared", "size"))
        .join(members, ["bucket", "size"])
        .filter(
            can_match("probe.shared", "shared")
            & (col("probe.component") != col("component"))
        )
        .filter(~col("is_probe") | (col("probe.node") < col("node")))
        .select("node", "probe.node", "component", "probe.component")
        .toDF("a", "b", "component_a", "component_b")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Keep pairs ``a, b`` whose exact Jaccard similarity meets the threshold. Shuffling by ``a`` balances the load."""
    binary_texts = texts.select("node", col("text").cast("binary"))
    text_pairs = (
        join_texts_with_salting(pairs, binary_texts)
        .hint("merge")
        .join(binary_texts.toDF("a", "text_a"), "a")
    )
    pair_cols = pairs.columns

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A small cache is enough because each document's pairs are consecutive.
        get_shingles = lru_cache(maxsize=4)(
            partial(exact_shingles, width=settings.width)
        )

        def is_match(text_a: pa.Scalar, text_b: pa.Scalar) -> bool:
            a = get_shingles(text_a.as_py())
            b = get_shingles(text_b.as_py())
            return bool(a) and settings.is_reached(len(a & b), len(a), len(b))

        for batch in batches:
            yield batch.select(pair_cols).filter(
                pa.array(map(is_match, batch["text_a"], batch["text_b"]), pa.bool_())
            )

    return text_pairs.mapInArrow(verify_batches, text_pairs.select(*pair_cols).schema)
