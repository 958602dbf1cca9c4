"""Format conversations with typed content parts as training text, in built-in functions only.

A turn is written as ``<|im_start|>role``, a line feed, its parts in order, and ``<|im_end|>`` with
a line feed. Text stands for itself, and every attachment for a placeholder such as ``<|image|>``.
Inside texts and roles, a backslash follows each ``<`` that could begin a control string, so no
content can forge a turn or a placeholder, and ``read_turns`` restores it exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    arrays_zip,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    flatten,
    floor,
    greatest,
    length,
    lit,
    nanvl,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_add,
    try_multiply,
    when,
)

from vinculo.llm.expressions import let
from vinculo.operators.numbering import exclusive_prefix_sum

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
_LINE_FEED_IN_ROLE = "<|line_feed|>"

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


@dataclass(frozen=True)
class PartVisitor:
    """What each type of part becomes: its ``content``, and the ``tokens`` that it expands to.

    Change the rates, or override a method, to suit a model. An attachment without its measures
    counts as the smallest of its type, and a part of a null or unknown type as text. Tokens are
    null if they don't fit in 64 bits, and so is then the conversation's total.
    """

    bytes_per_text_token: float = 4.0
    image_tile_pixels: int = 512
    tokens_per_image_tile: int = 256
    tokens_per_audio_second: float = 25.0
    tokens_per_page: int = 1_024

    def visit(self, part: Column) -> Column:
        return (
            when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        text = coalesce(part["text"], lit(""))
        estimate = ceil(octet_length(text) / self.bytes_per_text_token)
        return _make_part_struct("text", escape(text), lit(None), estimate)

    def visit_image(self, part: Column) -> Column:
        across, down = (
            _ceil_to_positive_int(part[side] / self.image_tile_pixels)
            for side in ("width", "height")
        )
        tiles = try_multiply(across, down)
        return make_placeholder(
            "image", part, try_multiply(tiles, lit(self.tokens_per_image_tile))
        )

    def visit_audio(self, part: Column) -> Column:
        return make_placeholder(
            "audio",
            part,
            _ceil_to_positive_int(part["seconds"] * self.tokens_per_audio_second),
        )

    def visit_document(self, part: Column) -> Column:
        tokens = try_multiply(
            _ceil_to_positive_int(part["pages"]), lit(self.tokens_per_page)
        )
        return make_placeholder("document", part, tokens)


def make_placeholder(kind: str, part: Column, tokens: Column) -> Column:
    """A visitor's result for an attachment."""
    return _make_part_struct(kind, lit(f"<|{kind}|>"), part["uri"], tokens)


def text_to_parts(text: Column) -> Column:
    """A plain text as a list of one part."""
    given = {"type": lit("text"), "text": text}
    fields = (
        given.get(n, lit(None)).cast(kind).alias(n) for n, kind in PART_FIELDS.items()
    )
    return array(struct(*fields))


def escape(text: Column) -> Column:
    """Put a backslash after each ``<`` before a bar, a backslash, or whatever part comes next."""
    return regexp_replace(text, r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    *,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_row: int | None = None,
) -> DataFrame:
    """Turn ``messages`` (``conv_id``, ``turn``, ``role``, ``parts``) into a row per conversation.

    The result has ``n_turns``, the ``formatted`` text, its ``content_tokens`` with all attachments
    expanded, the ``attachments`` in the order of their placeholders, and the ``loss_spans`` that
    cover the text parts of ``trained_roles``. Places count from 0, in code points and in bytes.

    A conversation is one value and must fit in a task. Where it may not, ``turns_per_row`` cuts it
    into rows of that many turns, which are told apart by ``segment``.

    A null role or text is empty, null parts are none, and a field that parts lack is null. A null
    id is an id like any other. Null turns come last, equal turns go by role and then content, and
    repeated rows are all kept. Other columns are ignored.
    """
    role = coalesce("role", lit(""))
    named = replace(escape(role), lit("\n"), lit(_LINE_FEED_IN_ROLE))
    flattened = messages.select(
        "conv_id",
        "turn",
        role.alias("role"),
        concat(lit(TURN_START), named, lit("\n")).alias("header"),
        transform(_normalize_parts(messages), visitor.visit).alias("parts"),
    )
    body = array_join("parts.content", "")
    in_turn = (asc_nulls_last("turn"), "role", "parts")
    earlier = row_number().over(Window.partitionBy("conv_id").orderBy(*in_turn)) - 1
    segment = floor(earlier / turns_per_row) if turns_per_row else lit(0).cast("bigint")
    order = Window.partitionBy("conv_id", "segment").orderBy(*in_turn)
    text = concat("header", body, lit(TURN_END))
    placed = flattened.withColumns({"segment": segment, "text": text}).withColumns(
        {
            "start": exclusive_prefix_sum(length("text"), order),
            "byte_start": exclusive_prefix_sum(octet_length("text"), order),
        }
    )
    turn = struct("start", "text", _parts_with_offsets(trained_roles).alias("parts"))
    gathered = placed.groupBy("conv_id", "segment").agg(
        sort_array(collect_list(turn)).alias("turns")
    )

    parts = flatten("turns.parts")
    attachments = F.filter(parts, lambda part: part["type"] != "text")
    return gathered.select(
        "conv_id",
        "segment",
        F.size("turns").cast("bigint").alias("n_turns"),
        array_join("turns.text", "").alias("formatted"),
        _try_sum_array(parts["tokens"]).alias("content_tokens"),
        transform(attachments, lambda part: part.dropFields("trained")).alias(
            "attachments"
        ),
        F.filter(parts, lambda part: part["trained"])["span"].alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted conversation, unescaped."""

    def read(turn: Column) -> Column:
        halves = split(substr(turn, lit(len(TURN_START) + 1)), "\n", 2)
        role = replace(halves[0], lit(_LINE_FEED_IN_ROLE), lit("\n"))
        return struct(unescape(role).alias("role"), unescape(halves[1]).alias("text"))

    return transform(array_remove(split(formatted, re.escape(TURN_END)), ""), read)


def extract_span_text(formatted: Column, spans: Column) -> Column:
    """All text that some spans of a formatted conversation cover, unescaped and in order."""

    def pieces(encoded: Column) -> Column:
        def piece(span: Column) -> Column:
            start = (span["byte_start"] + 1).cast("int")
            return unescape(
                substring(encoded, start, span["byte_length"]).cast("string")
            )

        return array_join(transform(spans, piece), "")

    return let(formatted.cast("binary"), pieces)


def compute_audit_digests(conversations: DataFrame) -> DataFrame:
    """Digests of what formatted conversations really hold, to audit them against their source.

    ``turns_sha256`` covers each turn's role and text, with a line feed after both. ``loss_chars``
    and ``loss_sha256`` cover the text under the loss spans, with nothing between them.
    """
    recovered = conversations.select(
        "conv_id",
        parse_turns(col("formatted")).alias("turns"),
        extract_span_text(col("formatted"), col("loss_spans")).alias("trained"),
        length("formatted").cast("bigint").alias("formatted_chars"),
        "content_tokens",
    )
    lines = transform(
        "turns", lambda it: concat_ws("\n", it["role"], it["text"], lit(""))
    )
    return recovered.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "content_tokens",
    )


def _normalize_parts(messages: DataFrame) -> Column:
    """The parts with all ``PART_FIELDS``, beside any others that a visitor may read."""
    given = {
        name.lower() for name in messages.schema["parts"].dataType.elementType.names
    }

    def complete(part: Column) -> Column:
        for name, kind in PART_FIELDS.items():
            part = part if name in given else part.withField(name, lit(None).cast(kind))
        return part

    return transform(coalesce("parts", array()), complete)


def _make_part_struct(
    kind: str, content: Column, uri: Column, tokens: Column
) -> Column:
    return struct(
        content.alias("content"),
        lit(kind).alias("type"),
        uri.cast("string").alias("uri"),
        tokens.cast("bigint").alias("tokens"),
    )


def _parts_with_offsets(trained_roles: Sequence[str]) -> Column:
    def advance(known: Column, size: Column) -> Column:
        return concat(known, array(element_at(known, -1) + size))

    def starts(turn_start: str, measure: Callable[[Column], Column]) -> Column:
        sizes = transform("parts.content", measure)
        first = array(col(turn_start) + measure(col("header")))
        return aggregate(sizes, first, advance)

    def locate(placed: Column) -> Column:
        part = placed["part"]
        span = struct(
            placed["start"].alias("start"),
            length(part["content"]).alias("length"),
            placed["byte_start"].alias("byte_start"),
            octet_length(part["content"]).alias("byte_length"),
        )
        trained = col("role").isin(*trained_roles) & (part["type"] == "text")
        kept = (part[name].alias(name) for name in ("type", "uri", "tokens"))
        return struct("turn", *kept, span.alias("span"), trained.alias("trained"))

    placed = arrays_zip(
        col("parts").alias("part"),
        starts("start", length).alias("start"),
        starts("byte_start", octet_length).alias("byte_start"),
    )
    return transform(F.slice(placed, 1, F.size("parts")), locate)


def _ceil_to_positive_int(amount: Column) -> Column:
    """Rounded up to at least 1, which a missing amount gets too; null beyond 64 bits."""
    known = greatest(nanvl(amount, lit(1.0)), lit(1.0))
    return when(known < 2.0**63, ceil(known))


def _try_sum_array(values: Column) -> Column:
    return aggregate(
        values, lit(0).cast("bigint"), lambda total, it: try_add(total, it)
    )
