"""Format conversations as training text, with typed content parts and a loss mask.

Each turn is rendered as ``<|im_start|>role``, a newline, its newline-separated parts, and
``<|im_end|>`` followed by a newline. Text parts are rendered inline. Images, audio and documents
become placeholders, and are listed in order with their URIs and the number of tokens that the
model's encoders will substitute for them.

Every control token begins with ``<|``. Text and roles are escaped by inserting a backslash between
these two characters, even if backslashes are already there. Message content therefore cannot end a
turn or spoof an attachment, and escaping is fully reversible. Everything runs in the JVM.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    expr,
    flatten,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from vanehouse.llm.columns import let, null_to_empty
from vanehouse.operators.series import OrderedSeries, running_sum

PART_SCHEMA = (
    "struct<type: string, text: string, uri: string, "
    "width: int, height: int, seconds: double, pages: int>"
)
ATTACHMENT_TYPES = ("image", "audio", "document")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
_ROLE_NEWLINE_TOKEN = "<|newline|>"


class PartVisitor(ABC):
    """Build an expression for a ``PART_SCHEMA`` struct, treating unknown or null types as text."""

    def visit(self, part: Column) -> Column:
        """Dispatch to the method for the part's type."""
        return (
            when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """Handle a text part, which has a ``text`` field."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """Handle an image part, which has ``uri``, ``width`` and ``height`` fields."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """Handle an audio part, which has ``uri`` and ``seconds`` fields."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Handle a document part, which has ``uri`` and ``pages`` fields."""


class PartRenderer(PartVisitor):
    """Render a part as escaped text or an attachment placeholder."""

    def text(self, part: Column) -> Column:
        return escape(null_to_empty(part["text"]))

    def image(self, part: Column) -> Column:
        return lit("<|image|>")

    def audio(self, part: Column) -> Column:
        return lit("<|audio|>")

    def document(self, part: Column) -> Column:
        return lit("<|document|>")


@dataclass(frozen=True)
class TokenCounter(PartVisitor):
    """Count the tokens a placeholder expands to. A missing or invalid size counts as one unit."""

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        return lit(0)

    def image(self, part: Column) -> Column:
        n_cols, n_rows = (
            _unit_count(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return n_cols * n_rows

    def audio(self, part: Column) -> Column:
        return _unit_count(F.round(part["seconds"] * self.tokens_per_second, 6))

    def document(self, part: Column) -> Column:
        return _unit_count(part["pages"]) * self.tokens_per_page


def escape(text: Column) -> Column:
    """Escape text so that it cannot contain a control token."""
    return regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return regexp_replace(text, r"<\\(?=\\*\|)", "<")


def text_parts(text: Column | str) -> Column:
    """Build the ``parts`` array for a plain-text turn."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_SCHEMA))


def format_conversations(
    turns: DataFrame,
    counter: PartVisitor = TokenCounter(),
    trained_roles: Collection[str] = ("assistant",),
    segment_chars: int = 1 << 18,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts``; other columns are ignored.

    Returns one row per ``conv_id`` and ``segment``. A segment contains the complete turns that
    start in the same range of ``segment_chars`` characters, so a typical conversation fits in
    segment 0 and a very long one is never collected in a single task. The output columns are
    ``text``, ``n_turns``, ``loss_spans`` (the ``start`` and ``length`` of text from
    ``trained_roles``, excluding placeholders), ``attachments`` and ``n_attachment_tokens``.
    Offsets are zero-based and measured in code points.

    Null roles, parts and texts are treated as empty. Null ids are grouped into one conversation.
    Null turn numbers sort first, and turns with the same number are all kept, ordered by role and
    content. Turns are never split, regardless of length. Empty input produces no rows.
    """
    role = replace(escape(null_to_empty("role")), lit("\n"), lit(_ROLE_NEWLINE_TOKEN))
    parts = coalesce("parts", array())
    rendered_df = turns.select(
        "conv_id",
        "turn",
        concat(lit(TURN_START), role, lit("\n")).alias("opening"),
        transform(parts, lambda part: PartRenderer().visit(part)).alias("lines"),
        transform(parts, lambda part: _attachment_metadata(part, counter)).alias(
            "attached"
        ),
        null_to_empty("role").isin(*trained_roles).alias("is_trained"),
    )
    turn_text = concat("opening", array_join("lines", "\n"), lit(TURN_END))
    formatted_df = rendered_df.select(
        *("conv_id", "turn", "is_trained"),
        turn_text.alias("text"),
        _part_offsets(F.length("opening"), col("lines"), col("attached")).alias(
            "places"
        ),
        xxhash64("attached").alias("tie_break"),
    )
    order_cols = ["turn", "text", "tie_break"]
    sort_keys_df = turns.selectExpr("conv_id", "turn", "'' AS text", "0L AS tie_break")
    offsets_df = (
        OrderedSeries(sort_keys_df, ["conv_id"], order_cols)
        .annotate(formatted_df, end=running_sum(F.length("text")))
        .withColumn("start", col("end") - F.length("text"))
    )
    turn = struct("start", "turn", "text", "is_trained", "places")
    segments = offsets_df.groupBy(
        "conv_id", expr(f"start div {segment_chars:d}").alias("segment")
    )
    return _assemble_segments(
        segments.agg(sort_array(collect_list(turn)).alias("turns"))
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into the unescaped ``role`` and ``text`` of each turn."""

    def parse_turn(header_and_body: Column) -> Column:
        role = substr(header_and_body[0], lit(len(TURN_START) + 1))
        role = unescape(replace(role, lit(_ROLE_NEWLINE_TOKEN), lit("\n")))
        return struct(role.alias("role"), unescape(header_and_body[1]).alias("text"))

    turns = array_remove(split(text, re.escape(TURN_END)), "")
    return transform(turns, lambda turn: let(split(turn, "\n", 2), parse_turn))


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Extract, unescape and concatenate the spans of formatted text covered by the loss mask."""

    # UTF-32 uses four bytes per code point, so a span can be located without scanning the text.
    # Decode from the preceding newline so a leading U+FEFF is not read as a byte order mark.
    def decode_span(utf32: Column, span: Column) -> Column:
        line = decode(
            substr(utf32, 4 * span["start"] - 3, 4 * span["length"] + 4), "UTF-32"
        )
        return unescape(substr(line, lit(2)))

    def concat_spans(utf32: Column) -> Column:
        return array_join(
            transform(loss_spans, lambda span: decode_span(utf32, span)), ""
        )

    return let(encode(text, "UTF-32"), concat_spans)


def _unit_count(amount: Column) -> Column:
    return when(amount.between(1, 2**31), ceil(amount)).otherwise(1)


def _attachment_metadata(part: Column, counter: PartVisitor) -> Column:
    """Return an attachment's type, URI and token count, or null for a text part."""
    ref_fields = (part[field].alias(field) for field in ("type", "uri"))
    metadata = struct(*ref_fields, counter.visit(part).cast("long").alias("n_tokens"))
    return when(part["type"].isin(*ATTACHMENT_TYPES), metadata)


def _part_offsets(base_offset: Column, lines: Column, attachments: Column) -> Column:
    """Return each part's offset within its turn, its length and its attachment metadata."""

    def build_spans(lengths: Column) -> Column:
        def build_span(length: Column, index: Column) -> Column:
            start = aggregate(
                F.slice(lengths, 1, index), base_offset, lambda acc, n: acc + n + 1
            )
            attachment = attachments[index].alias("attachment")
            return struct(start.alias("start"), length.alias("length"), attachment)

        return transform(lengths, build_span)

    return let(transform(lines, lambda line: F.length(line)), build_spans)


def _assemble_segments(segments_df: DataFrame) -> DataFrame:
    """Concatenate each segment's sorted ``turns`` and make part offsets relative to the segment."""

    def map_parts(func) -> Column:
        def map_turn(turn: Column) -> Column:
            turn_offset = (turn["start"] - col("turns")[0]["start"]).cast("int")
            return transform(
                turn["places"], lambda p: func(turn, p, p["start"] + turn_offset)
            )

        return array_compact(flatten(transform("turns", map_turn)))

    def build_loss_span(turn: Column, part: Column, start: Column) -> Column:
        span = struct(start.alias("start"), part["length"].alias("length"))
        return when(turn["is_trained"] & part["attachment"].isNull(), span)

    def build_attachment(turn: Column, part: Column, start: Column) -> Column:
        return (
            part["attachment"].withField("turn", turn["turn"]).withField("start", start)
        )

    n_tokens = aggregate(
        "attachments.n_tokens", lit(0).cast("long"), lambda acc, n: acc + n
    )
    return segments_df.select(
        "conv_id",
        "segment",
        array_join("turns.text", "").alias("text"),
        size("turns").cast("long").alias("n_turns"),
        map_parts(build_loss_span).alias("loss_spans"),
        map_parts(build_attachment).alias("attachments"),
    ).withColumn("n_attachment_tokens", n_tokens)
