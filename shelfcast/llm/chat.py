"""Format conversations as training examples using only built-in Spark functions.

Each turn contains typed parts: text, images, audio and documents. A visitor maps each part to a
transcript fragment (a numbered placeholder for attachments) and estimates its expanded token count.
Delimiters inside text are escaped, so a transcript can be parsed back losslessly::

    <turn>user<says>What is this? <part:image:0></turn>
    <turn>assistant<says>A shelf.</turn>
"""

import re
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

TURN_START = "<turn>"
CONTENT_START = "<says>"
TURN_END = "</turn>"
PLACEHOLDER_START = "<part:"

# Escape sequence for each delimiter. The backslash must be escaped first.
_ESCAPES = {
    "\\": "\\b",
    TURN_START: "\\t",
    CONTENT_START: "\\s",
    TURN_END: "\\e",
    PLACEHOLDER_START: "\\p",
}

_PAGE_CHARACTERS = 512


def escape(text: Column) -> Column:
    """Escape backslashes and transcript delimiters in ``text``. See :func:`unescape`."""
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), _ESCAPES.items(), text
    )


def unescape(text: Column) -> Column:
    """Reverse :func:`escape` to restore the original text."""
    pairs = reversed(_ESCAPES.items())
    return reduce(
        lambda acc, pair: F.replace(acc, F.lit(pair[1]), F.lit(pair[0])), pairs, text
    )


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a part struct of the given type. Omitted ``PART_FIELDS`` default to null."""
    values = (
        dict.fromkeys(PART_FIELDS, F.lit(None)) | {"type": F.lit(part_type)} | fields
    )
    return F.struct(
        *(value.cast(PART_FIELDS[name]).alias(name) for name, value in values.items())
    )


class FlattenedPart(NamedTuple):
    """A part's token count and text. ``text`` is None for parts rendered as placeholders."""

    tokens: Column
    text: Column | None = None


def _count_units(amount: Column, per_unit: float) -> Column:
    """Return ``ceil(amount / per_unit)``, or 1 if the ratio is null, non-positive or too large."""
    units = F.try_divide(amount, F.lit(per_unit))
    return F.when((units > 0) & (units < 2**31), F.ceil(units)).otherwise(1)


@dataclass(frozen=True)
class PartVisitor:
    """Flattens content parts by type. To support a new type, subclass with a ``visit_`` method."""

    bytes_per_token: float = 4.0
    patch_pixels: int = 28
    seconds_per_token: float = 0.04
    tokens_per_page: int = 768

    def visit_text(self, part: Column) -> FlattenedPart:
        """Return the text with a token count estimated from its byte length."""
        text = F.coalesce(part["text"], F.lit(""))
        return FlattenedPart(F.ceil(F.octet_length(text) / self.bytes_per_token), text)

    def visit_image(self, part: Column) -> FlattenedPart:
        """Count one token per square image patch."""
        n_cols, n_rows = (
            _count_units(part[dim], self.patch_pixels) for dim in ("width", "height")
        )
        return FlattenedPart(n_cols * n_rows)

    def visit_audio(self, part: Column) -> FlattenedPart:
        """Count one token per audio frame."""
        return FlattenedPart(_count_units(part["seconds"], self.seconds_per_token))

    def visit_document(self, part: Column) -> FlattenedPart:
        """Count a fixed number of tokens per page."""
        return FlattenedPart(_count_units(part["pages"], 1) * self.tokens_per_page)

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type and return a struct of ``kind``, ``tokens`` and ``text``.

        A null type is treated as text. Unsupported types get kind ``unknown`` and one token.
        """

        def to_struct(kind: str, flat: FlattenedPart) -> Column:
            tokens = flat.tokens.cast("long")
            text = F.lit(flat.text).cast("string")
            return F.struct(
                F.lit(kind).alias("kind"), tokens.alias("tokens"), text.alias("text")
            )

        result = to_struct("unknown", FlattenedPart(F.lit(1)))
        part_type = F.coalesce(part["type"], F.lit("text"))
        for method_name in (name for name in dir(self) if name.startswith("visit_")):
            kind = method_name.removeprefix("visit_")
            flat = to_struct(kind, getattr(self, method_name)(part))
            result = F.when(part_type == kind, flat).otherwise(result)
        return result


def _explode_parts(turns: DataFrame, visitor: PartVisitor) -> DataFrame:
    """Explode turns into one row per part, with its transcript fragment and content offset."""
    window = Window.partitionBy("conversation", "segment")
    turn_window = window.orderBy(F.asc_nulls_last("turn"), "role", "parts")
    running = window.orderBy("turn_index", "part_index").rowsBetween(
        Window.unboundedPreceding, 0
    )
    parts = turns.withColumn("turn_index", F.row_number().over(turn_window) - 1).select(
        *("conversation", "segment", "turn_index", "role"),
        F.size("parts").alias("n_parts"),
        F.posexplode_outer("parts").alias("part_index", "part"),
    )
    parts = parts.withColumns(
        {"flat": visitor.visit(F.col("part")), "uri": F.col("part.uri")}
    )
    is_attachment = F.col("flat.text").isNull()
    parts = parts.drop("part").withColumn(
        "index", F.count_if(is_attachment).over(running) - 1
    )

    placeholder = F.format_string(f"{PLACEHOLDER_START}%s:%d>", "flat.kind", "index")
    turn_header = F.concat(
        F.lit(TURN_START), escape(F.col("role")), F.lit(CONTENT_START)
    )
    fragment_cols = {
        "opening": F.when(F.col("part_index") > 0, "").otherwise(turn_header),
        "content": F.when(is_attachment, placeholder).otherwise(
            escape(F.col("flat.text"))
        ),
        "closing": F.when(F.expr("part_index < n_parts - 1"), "").otherwise(
            f"{TURN_END}\n"
        ),
    }
    parts = parts.withColumns(fragment_cols).select(
        *(
            "conversation",
            "segment",
            "turn_index",
            "part_index",
            "role",
            "index",
            "uri",
        ),
        *("flat.kind", "flat.tokens", is_attachment.alias("is_attachment")),
        F.concat(*fragment_cols).alias("piece"),
        F.length("content").alias("length"),
        F.expr("length(content) + length(closing) AS to_end"),
    )
    return parts.withColumn(
        "start", F.sum(F.length("piece")).over(running) - F.col("to_end")
    )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    parts: Column | str = "parts",
    id_col: str = "conv_id",
    *,
    learned_role: str = "assistant",
    segment_turns: int | None = None,
) -> DataFrame:
    """Build one training example per conversation from rows of ``turn``, ``role`` and ``parts``.

    Returns ``id_col``, ``segment``, ``formatted``, ``loss_spans`` (``start`` and ``length``, in
    code points, of each text part from ``learned_role``), ``attachments`` (in placeholder order)
    and ``n_tokens`` (the total for all parts after expansion). Each example is a single row and
    must fit in one task. To support conversations of any length, set ``segment_turns``: they are
    then split at every multiple of that turn number, and each segment is formatted independently.

    Null turn numbers sort last, and ties are broken by role and content. Duplicate rows are kept
    as separate turns. A null role, text, part or parts array is treated as empty. Rows with a null
    id form a single conversation. Other columns are ignored.
    """
    segment = (
        F.floor(F.col("turn") / segment_turns)
        if segment_turns
        else F.lit(0).cast("long")
    )
    df = turns.select(
        F.col(id_col).alias("conversation"),
        segment.alias("segment"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        (F.col(parts) if isinstance(parts, str) else parts).alias("parts"),
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.struct(*fields))))

    is_attachment = F.col("is_attachment")
    is_loss_target = (
        (F.col("role") == learned_role) & ~is_attachment & (F.col("length") > 0)
    )
    fragments = collect_sorted(F.lit(True), "turn_index", "part_index", "piece")[
        "piece"
    ]
    attachment_fields = (
        "index",
        "kind",
        "uri",
        "tokens",
        "turn_index",
        "start",
        "length",
    )
    examples = _explode_parts(df, visitor).groupBy(
        F.col("conversation").alias(id_col), "segment"
    )
    return examples.agg(
        F.array_join(fragments, "").alias("formatted"),
        collect_sorted(is_loss_target, "start", "length").alias("loss_spans"),
        collect_sorted(is_attachment, *attachment_fields).alias("attachments"),
        F.sum("tokens").alias("n_tokens"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a transcript into each turn's ``role`` and ``text``, leaving placeholders intact."""

    def parse(turn: Column) -> Column:
        role = F.substring_index(
            F.substring_index(turn, CONTENT_START, 1), TURN_START, -1
        )
        text = F.substring_index(turn, CONTENT_START, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END) + "\n"), ""), parse
    )


def with_loss_text(examples: DataFrame) -> DataFrame:
    """Add ``learned_text``, the unescaped text of all loss spans concatenated with no separator.

    Seeking to a code point requires a linear scan, so the transcript is split into fixed-size
    pages and each span is extracted from only the pages it overlaps.
    """

    def slice_span(pages: Column, span: Column) -> Column:
        offset = (span["start"] % _PAGE_CHARACTERS).cast("int")
        first_page = F.floor(span["start"] / _PAGE_CHARACTERS).cast("int")
        n_pages = F.ceil((offset + span["length"]) / _PAGE_CHARACTERS).cast("int")
        page_text = F.array_join(F.slice(pages, first_page + 1, n_pages), "")
        return F.substring(page_text, offset + 1, span["length"])

    def join_spans(pages: Column) -> Column:
        return F.array_join(
            F.transform("loss_spans", lambda span: slice_span(pages, span)), ""
        )

    # Pass the pages as a lambda argument so they are computed once. As a column, Spark would
    # inline the expression and re-evaluate it for every span.
    paged = F.regexp_extract_all(
        "formatted", F.lit(f"(?s).{{1,{_PAGE_CHARACTERS}}}"), 0
    )
    return examples.withColumn(
        "learned_text", unescape(F.transform(F.array(paged), join_spans)[0])
    )
