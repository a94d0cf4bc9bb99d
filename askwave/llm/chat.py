"""Format conversations of typed content parts as training text using built-in Spark functions.

A turn is ``<|im_start|>role<|im_sep|>content<|im_end|>``. The content concatenates the parts in order: text
is inlined, while images, audio and documents become placeholders such as ``<|image|>``. Each placeholder
is listed with its URI and the number of tokens that the model's encoder will expand it to.

All special tokens begin with ``<|``. In roles and text, an escape character is inserted between ``<`` and
``|``, and literal escape characters are doubled. This prevents turn injection and is fully reversible.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    format_string,
    isnull,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from askwave.plans.scratch import materialize
from askwave.plans.skew import with_running_aggregates

TURN_START = "<|im_start|>"
TURN_BODY = "<|im_sep|>"
TURN_END = "<|im_end|>"
ESCAPE = "\N{SYMBOL FOR ESCAPE}"
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


class RenderedPart(NamedTuple):
    """The rendered text and token count of a content part."""

    text: Column
    n_tokens: Column


@dataclass(frozen=True)
class PartVisitor:
    """Renders each part type with its ``visit_<type>`` method. Subclass to override or add a type.

    An attachment with a missing or invalid size counts as one patch, second or page. Parts with a null
    or unknown type are treated as text.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def count_tokens(self, text: Column) -> Column:
        """Estimate tokens without a tokenizer: one per word and one per other non-whitespace character."""
        return regexp_count(text, lit(r"[\p{L}\p{M}\p{N}]+|\S"))

    def visit_text(self, part: Column) -> RenderedPart:
        text = coalesce(part["text"], lit(""))
        return RenderedPart(escape(text), self.count_tokens(text))

    def visit_image(self, part: Column) -> RenderedPart:
        patches_x, patches_y = (
            ceil(_size_or_default(part[dim]) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return RenderedPart(lit("<|image|>"), patches_x * patches_y)

    def visit_audio(self, part: Column) -> RenderedPart:
        return RenderedPart(
            lit("<|audio|>"),
            ceil(_size_or_default(part["seconds"]) * self.tokens_per_second),
        )

    def visit_document(self, part: Column) -> RenderedPart:
        return RenderedPart(
            lit("<|document|>"), _size_or_default(part["pages"]) * self.tokens_per_page
        )

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type and return ``struct<text, n_tokens, is_attachment>``."""

        def render_as(part_type: str) -> Column:
            text, n_tokens = getattr(self, f"visit_{part_type}")(part)
            is_attachment = lit(part_type != "text").alias("is_attachment")
            return struct(
                text.alias("text"),
                n_tokens.cast("long").alias("n_tokens"),
                is_attachment,
            )

        part_types = [
            name.removeprefix("visit_")
            for name in dir(self)
            if name.startswith("visit_")
        ]
        attachments = (
            when(part["type"] == part_type, render_as(part_type))
            for part_type in part_types
            if part_type != "text"
        )
        return coalesce(*attachments, render_as("text"))


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct with the ``PART_FIELDS`` schema. Omitted fields are null."""
    fields = {"type": lit(part_type), **fields}
    return struct(
        *(
            fields.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def escape(text: Column) -> Column:
    """Escape special tokens. A leading ``|`` is also escaped because the previous part may end in ``<``."""
    return regexp_replace(text, rf"{ESCAPE}|\|(?<![^<]\|)", f"{ESCAPE}$0")


def unescape(text: Column) -> Column:
    return regexp_replace(text, f"{ESCAPE}(.)", "$1")


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_roles: tuple[str, ...] = ("assistant",),
    segment_bytes: int = 1 << 17,
) -> DataFrame:
    """Apply the chat template to messages ``conv_id, turn, role, parts`` (an array of ``content_part``).

    Returns ``conv_id, segment, is_whole, text, n_turns, n_tokens, loss_spans, attachments``. Loss spans cover
    the text parts of ``loss_roles`` and have a zero-based ``start`` and a ``length``, in code points of ``text``.
    Attachments have ``start, turn, type, uri, n_tokens`` and are listed in placeholder order.

    A conversation usually produces one row with ``is_whole`` set. Conversations larger than ``segment_bytes``
    are split at turn boundaries into segments of about that size, so no task has to hold one in full.
    Concatenating the segments in ``segment`` order gives the full text.

    Null roles, texts and part arrays are treated as empty. Null turn numbers sort last, ties are broken by
    role and content, and duplicate rows are kept. Messages with a null ``conv_id`` form one conversation.
    """
    turns = messages.select(
        "conv_id",
        isnull("turn").alias("is_last"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        "parts",
    )
    order_cols = ["is_last", "turn", "role", "parts"]
    segment_keys = ["conv_id", "segment", "is_whole"]
    position = row_number().over(Window.partitionBy(*segment_keys).orderBy(*order_cols))
    numbered_turns = _with_segments(turns, order_cols, segment_bytes).withColumn(
        "position", position
    )

    preceding_window = (
        Window.partitionBy(*segment_keys)
        .orderBy("position", "part_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = zeroifnull(F.sum(length("fragment")).over(preceding_window)) + col(
        "header_length"
    )
    fragments = _render_fragments(numbered_turns, visitor).withColumn("start", start)

    is_loss_span = (
        col("role").isin(list(loss_roles)) & ~col("is_attachment") & (col("length") > 0)
    )
    attachment = struct("start", "turn", "type", "uri", "n_tokens")
    return fragments.groupBy(*segment_keys).agg(
        array_join(
            _collect_sorted(struct("position", "part_no", "fragment"))["fragment"], ""
        ).alias("text"),
        F.max("position").cast("long").alias("n_turns"),
        F.sum(col("n_tokens") + col("template_tokens")).alias("n_tokens"),
        _collect_sorted(when(is_loss_span, struct("start", "length"))).alias(
            "loss_spans"
        ),
        _collect_sorted(when(col("is_attachment"), attachment)).alias("attachments"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of unescaped ``role, text`` structs. Placeholders are preserved."""
    start, body, end = map(re.escape, (TURN_START, TURN_BODY, TURN_END))
    roles, texts = (
        regexp_extract_all(text, lit(f"(?s){left}(.*?){right}"), 1)
        for left, right in ((start, body), (body, end))
    )
    return arrays_zip(
        transform(roles, unescape).alias("role"),
        transform(texts, unescape).alias("text"),
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by ``loss_spans``, concatenated without a separator."""
    return unescape(
        array_join(
            transform(
                loss_spans, lambda span: text.substr(span.start + 1, span.length)
            ),
            "",
        )
    )


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Compute counts and checksums from the formatted text for reconciliation with the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256`` covers the
    text in the loss spans. Partial SHA-256 digests cannot be merged, so this function does collect all
    segments of a split conversation in a single task.
    """
    lines = transform(
        parse_turns(col("text")),
        lambda turn: format_string("%s\n%s\n", turn.role, turn.text),
    )
    parsed = formatted.withColumns(
        {"lines": lines, "loss": extract_loss_text(col("text"), col("loss_spans"))}
    )

    def compute_digest(text: Column) -> Column:
        digest_or_text = (
            when(col("is_whole"), sha2(text, 256)).otherwise(text).alias("piece")
        )
        concatenated = array_join(
            _collect_sorted(struct("segment", digest_or_text))["piece"], ""
        )
        return when(col("is_whole"), concatenated).otherwise(sha2(concatenated, 256))

    audited = parsed.groupBy("conv_id", "is_whole").agg(
        F.sum(size("lines")).alias("n_turns"),
        compute_digest(array_join("lines", "")).alias("turns_sha256"),
        F.sum(length("loss")).alias("loss_chars"),
        compute_digest(col("loss")).alias("loss_sha256"),
        F.sum(length("text")).alias("formatted_chars"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(size("attachments")).alias("n_attachments"),
    )
    return audited.drop("is_whole")


def _size_or_default(value: Column) -> Column:
    return when((value > 0) & (value < 2**31), value.cast("double")).otherwise(1.0)


def _collect_sorted(value: Column) -> Column:
    return sort_array(collect_list(value))


def _with_segments(
    turns: DataFrame, order_cols: list[str], segment_bytes: int
) -> DataFrame:
    """Add ``segment`` and ``is_whole``. The costly running total is computed only for oversized conversations."""
    overhead = lit(len(TURN_START + TURN_BODY + TURN_END)).cast("long")
    body_bytes = aggregate(
        "parts",
        overhead,
        lambda acc, part: acc + coalesce(octet_length(part.text), overhead),
    )
    n_bytes = coalesce(body_bytes, overhead) + octet_length("role")
    conv_sizes = turns.groupBy(col("conv_id").alias("long_id")).agg(
        F.sum(n_bytes).alias("n_bytes")
    )
    oversized = materialize(
        conv_sizes.filter(col("n_bytes") > segment_bytes).select("long_id"), "oversized"
    )
    join_cond = col("conv_id").eqNullSafe(col("long_id"))

    unsplit_turns = turns.join(oversized, join_cond, "left_anti").withColumns(
        {"segment": lit(0), "is_whole": lit(True)}
    )
    with_offsets = with_running_aggregates(
        turns.join(oversized, join_cond, "left_semi"),
        ["conv_id"],
        order_cols,
        {"offset": n_bytes},
    )
    split_turns = with_offsets.withColumns(
        {"segment": floor(col("offset") / segment_bytes), "is_whole": lit(False)}
    )
    return unsplit_turns.unionByName(split_turns.drop("offset"))


def _render_fragments(turns: DataFrame, visitor: PartVisitor) -> DataFrame:
    """Render one row per part, adding the header to a turn's first part and the end token to its last."""
    turn_cols = turns.drop("parts").columns
    parts = turns.select(
        *turn_cols,
        array_size("parts").alias("n"),
        posexplode_outer("parts").alias("part_no", "part"),
    )
    is_first_part = coalesce(col("part_no") == 0, lit(True))
    is_last_part = coalesce(col("part_no") == col("n") - 1, lit(True))
    header = when(
        is_first_part, concat(lit(TURN_START), escape(col("role")), lit(TURN_BODY))
    ).otherwise("")
    header_tokens = when(
        is_first_part, visitor.count_tokens(col("role")) + 2
    ).otherwise(0)
    return parts.withColumns(
        {"shown": visitor.visit(col("part")), "header": header}
    ).select(
        *turn_cols,
        "part_no",
        "part.type",
        "part.uri",
        "shown.n_tokens",
        "shown.is_attachment",
        concat(
            "header", "shown.text", when(is_last_part, TURN_END).otherwise("")
        ).alias("fragment"),
        length("header").alias("header_length"),
        length("shown.text").cast("long").alias("length"),
        (header_tokens + is_last_part.cast("int")).alias("template_tokens"),
    )
