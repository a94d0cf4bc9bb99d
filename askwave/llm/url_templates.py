"""Classify URLs with explicit rules and a learned tree of path templates, using built-in Spark functions.

Each host has a tree with one level per path segment, built top-down:

1. Numbers and long hexadecimal ids within a segment are normalized to ``{n}`` and ``{id}``.
2. A branch keeps its literal segment if it holds nearly all of its parent's URLs, or if its bad-page rate
   differs significantly from that of its siblings. All other branches merge into the wildcard ``*``, so
   their subtrees pool their counts on the next level.
3. A leaf is a template such as ``/forum/*/page-{n}``. Its bad-page rate is smoothed towards its host's,
   and the host's towards the global rate. A template is blocked if its rate reaches the threshold.

Only per-branch counts are shuffled, and all joins read materialized tables, so a skewed host is split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_max,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from askwave.llm.columns import ascii_lower
from askwave.plans.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)
from askwave.plans.skew import lookup

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Template tree settings. A branch grows while it has at least ``min_labelled`` labelled URLs with more segments.

    With fewer, it still grows to depth ``levels``. At the last level, the remaining path is treated as one segment.

    A branch is not merged if it has at least ``constant_share`` of its parent's URLs, or at least ``min_labelled``
    labels and a two-proportion z-score of ``min_z`` or more. Smoothing adds ``prior_weight`` pseudo-counts at the
    host's rate for a template, and at the global rate for a host.
    """

    levels: int = 6
    constant_share: float = 0.9
    min_labelled: int = 5
    min_z: float = 3.0
    prior_weight: float = 3.0
    block_purity: float = 0.6


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, template, purity`` per row; ``is_bad`` is null if unlabelled.

    The longest matching rule applies; ties go to a block rule, then to the last by name. If no rule matches,
    the template sets the verdict. The host follows the first ``://`` and is ASCII-lowercased; a URL that is
    null or has no ``://`` has an empty host and path. Every row is counted and classified, including
    duplicates and rows with a null id. If no page is labelled bad, no template is blocked.
    """
    url = coalesce(col(url_col).cast("string"), lit(""))
    path = regexp_extract(url, HOST_AND_PATH, 2)
    parsed = pages.select(
        col(id_col).alias("page_id"),
        ascii_lower(regexp_extract(url, HOST_AND_PATH, 1)).alias("host"),
        path.alias("path"),
        is_bad.cast("boolean").alias("is_bad"),
    ).withColumn("shape", path_shape(col("path")))
    templates = materialize_result(
        pages.sparkSession, "templates", lambda: learn_templates(parsed, settings)
    )

    template_verdict = when(col("purity") >= settings.block_purity, BLOCK).otherwise(
        ALLOW
    )
    with_rules = parsed.join(templates, ["host", "shape"]).withColumn(
        "best", _longest_matching_rule(rules)
    )
    verdict = coalesce("best.verdict", template_verdict).alias("verdict")
    return with_rules.select(
        "page_id", "host", "path", "best.rule", verdict, "template", "purity"
    )


def path_shape(path: Column) -> Column:
    """Normalize a path by replacing hexadecimal ids with ``{id}`` and numbers with ``{n}``."""
    return regexp_replace(
        regexp_replace(path, r"\b\p{XDigit}[\p{XDigit}-]{15,}+\b", "{id}"),
        r"\d+",
        "{n}",
    )


def learn_templates(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn templates from ``host, shape, is_bad`` rows and return ``host, shape, template, purity`` per path shape."""
    shape_counts = urls.groupBy("host", "shape").agg(
        count("*").alias("n_urls"),
        count("is_bad").alias("n_labelled"),
        count_if("is_bad").alias("n_bad"),
    )
    segments = split(btrim("shape", lit("/")), "/+")
    shapes, metrics = materialize_with_metrics(
        shape_counts.withColumns({"segments": segments, "template": lit("")}),
        "shapes",
        depth=F.max(size("segments")),
        bad_share=try_divide(F.sum("n_bad"), F.sum("n_labelled")),
    )
    depth = metrics["depth"] or 0
    for _ in range(min(depth, settings.levels - 1)):
        shapes = materialize(
            _descend(shapes.withColumn("stride", lit(1)), settings), "shapes"
        )
    if depth >= settings.levels:
        has_segments = size("segments") > 0
        shapes = shapes.filter(~has_segments).unionByName(
            _descend_to_leaves(shapes.filter(has_segments), settings)
        )

    def smooth_bad_rate(prior: Column) -> Column:
        return (col("n_bad") + settings.prior_weight * prior) / (
            col("n_labelled") + settings.prior_weight
        )

    host_priors = _sum_counts(shapes, "host").select(
        "host", smooth_bad_rate(lit(metrics["bad_share"] or 0.0)).alias("prior")
    )
    leaves = lookup(_sum_counts(shapes, "host", "template"), host_priors, "host")
    purities = leaves.select(
        "host", "template", smooth_bad_rate(col("prior")).alias("purity")
    )
    return lookup(
        shapes.select("host", "shape", "template"), purities, ["host", "template"]
    )


def _sum_counts(df: DataFrame, *keys: str, prefix: str = "") -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(prefix + name) for name in COUNT_COLUMNS)
    )


def _descend_to_leaves(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Consume all remaining ``segments``. A branch's common prefix takes one step, as does a suffix with few labels."""
    parent_keys = ["host", "template"]
    # The common prefix of the lexicographically first and last paths is shared by every path between them.
    segment_matches = zip_with(
        F.min("segments"), F.max("segments"), lambda first, last: first.eqNullSafe(last)
    )
    prefix_length = array_position(array_append(segment_matches, False), False) - 1
    has_enough_labels = F.sum("n_labelled") >= settings.min_labelled
    stride = when(has_enough_labels, greatest(prefix_length, lit(1))).otherwise(
        F.max(size("segments"))
    )
    while True:
        strides = (
            shapes.filter(size("segments") > 0)
            .groupBy(*parent_keys)
            .agg(stride.cast("int").alias("stride"))
        )
        next_level = _descend(lookup(shapes, strides, parent_keys), settings)
        shapes, metrics = materialize_with_metrics(
            next_level, "shapes", depth=F.max(size("segments"))
        )
        if not metrics["depth"]:
            return shapes


def _descend(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Consume the first ``stride`` of each shape's ``segments`` and append them, or a wildcard, to its ``template``."""
    parent_keys = ["host", "template"]
    branch_keys = ["host", "template", "segment"]
    n_remaining = size("segments")
    stride = zeroifnull("stride")
    with_segment = shapes.withColumn(
        "segment",
        when(n_remaining > 0, array_join(F.slice("segments", 1, stride), "/")),
    )
    with_segment = with_segment.withColumn(
        "segments", F.slice("segments", stride + 1, n_remaining)
    )
    active = with_segment.filter(col("segment").isNotNull())
    branches = lookup(
        _sum_counts(active, *branch_keys),
        _sum_counts(active, *parent_keys, prefix="all_"),
        parent_keys,
    )

    n_labels = col("n_labelled")
    n_sibling_labels = col("all_n_labelled") - col("n_labelled")
    pooled_rate = try_divide("all_n_bad", "all_n_labelled")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * n_labels
        * try_divide(n_sibling_labels, "all_n_labelled")
    )
    z_score = try_divide(F.abs(col("n_bad") - n_labels * pooled_rate), sqrt(variance))
    is_significant = (n_labels >= settings.min_labelled) & (z_score >= settings.min_z)
    is_constant = col("n_urls") >= settings.constant_share * col("all_n_urls")
    literal_branches = branches.filter(is_significant | is_constant).select(
        *branch_keys, col("segment").alias("name")
    )

    suffix = when(col("segment").isNotNull(), coalesce("name", lit("*")))
    extended = lookup(with_segment, literal_branches, branch_keys).withColumn(
        "template", concat_ws("/", "template", suffix)
    )
    return extended.select(*shapes.columns).drop("stride")


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return ``struct<length, verdict, rule>`` for the longest matching rule, or null if none matches."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")

    def match_rule(rule: UrlRule) -> Column:
        name = rule.host + rule.path
        matches_host = concat(lit("."), "host").endswith(
            ascii_lower(lit(f".{rule.host}"))
        )
        candidate = struct(*map(lit, (len(name), rule.verdict, name)))
        return when(matches_host & col("path").startswith(rule.path), candidate)

    return array_max(array(*map(match_rule, rules))).cast(
        "struct<length: int, verdict: string, rule: string>"
    )
