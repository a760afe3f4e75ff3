"""Format conversations as training text with loss masks and attachments, using only Spark SQL.

A message is a list of typed parts. A visitor renders text parts as escaped text, and images, audio
and documents as placeholders, each with a URI and the number of tokens it will expand to::

    <turn role="user">What is in <image/>? Is 1 &lt; 2?</turn>
    <turn role="assistant">A cat. Yes.</turn>

Angle brackets in text and roles are escaped, so neither can inject a turn or placeholder tag.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from mealmart.llm.expressions import coalesce_empty
from mealmart.session import materialize, shuffle_partitions

PART_TYPE = "struct<type string, text string, uri string, width int, height int, seconds double, pages int>"
TURN_START = '<turn role="'
ROLE_END = '">'
TURN_END = "</turn>\n"
# Order matters: the ampersand must be escaped first and unescaped last.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
TURNS_PER_SEGMENT, ROWS_PER_BLOCK = 256, 1024
_BLOCK_KEY = ("conv_id", "segment", "block")
_TURN_ORDER = ("turn", "role", "parts")


def escape(text: Column) -> Column:
    for char, entity in ESCAPES:
        text = replace(text, lit(char), lit(entity))
    return text


def unescape(text: Column) -> Column:
    for char, entity in reversed(ESCAPES):
        text = replace(text, lit(entity), lit(char))
    return text


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role`` and ``text`` rows to messages with one text part."""
    part = struct(lit("text"), "text", *[lit(None)] * 5).cast(PART_TYPE)
    return turns.select("conv_id", "turn", "role", array(part).alias("parts"))


@dataclass(frozen=True)
class PartVisitor:
    """Renders a part as a struct of ``text`` and an attachment's ``kind``, ``uri`` and ``tokens``.

    The fields describe the model's encoders. To support a new part type, subclass this visitor,
    add the type to ``kinds`` and define a matching ``visit_`` method. A null type defaults to text,
    a null part becomes empty text, and an unknown type becomes a one-token ``attachment``.
    """

    patch_pixels: int = 28
    max_image_side: int = 1344
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 768
    kinds: tuple[str, ...] = ("text", "image", "audio", "document")

    def visit(self, part: Column) -> Column:
        part_type = lower(coalesce(part["type"], lit("text")))
        result = self.placeholder("attachment", part, lit(1))
        for kind in self.kinds:
            result = when(
                part_type == kind, getattr(self, f"visit_{kind}")(part)
            ).otherwise(result)
        return result

    def visit_text(self, part: Column) -> Column:
        return self._piece(
            escape(coalesce_empty(part["text"])), lit(None), lit(None), lit(0)
        )

    def visit_image(self, part: Column) -> Column:
        """Count one token per patch after downscaling. Unknown sides use ``max_image_side``."""
        width, height = (
            when(part[side] > 0, part[side])
            .otherwise(self.max_image_side)
            .cast("double")
            for side in ("width", "height")
        )
        longest_side = greatest(width, height, lit(self.max_image_side))
        patch_cols, patch_rows = (
            ceil(side * self.max_image_side / (longest_side * self.patch_pixels))
            for side in (width, height)
        )
        return self.placeholder("image", part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        seconds = part["seconds"].try_cast("decimal(12, 3)")
        rate = lit(self.audio_tokens_per_second).cast("decimal(9, 3)")
        return self.placeholder("audio", part, ceil(seconds * rate))

    def visit_document(self, part: Column) -> Column:
        pages = greatest(part["pages"], lit(1)).cast("long")
        return self.placeholder("document", part, pages * self.tokens_per_page)

    def placeholder(self, kind: str, part: Column, tokens: Column) -> Column:
        """Render an attachment placeholder with a token count of at least one."""
        tokens = greatest(tokens, lit(1))
        return self._piece(lit(f"<{kind}/>"), lit(kind), part["uri"], tokens)

    @staticmethod
    def _piece(*fields: Column) -> Column:
        return struct(*fields).cast(
            "struct<text string, kind string, uri string, tokens long>"
        )


def _add_piece_offsets(pieces: Column, start: Column) -> Column:
    """Replace the text of each rendered part in a turn with its ``start`` offset and ``length``."""
    offsets = aggregate(
        pieces,
        array(start),
        lambda acc, piece: concat(
            acc, array(element_at(acc, -1) + F.length(piece["text"]))
        ),
    )

    def with_offset(piece: Column, start: Column) -> Column:
        fields = [piece[name].alias(name) for name in ("kind", "uri", "tokens")]
        return struct(
            *fields, start.alias("start"), F.length(piece["text"]).alias("length")
        )

    return zip_with(pieces, F.slice(offsets, 1, size(pieces)), with_offset)


def _running_sum(
    value: Column, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Sum ``value`` over the preceding rows of the window partition, excluding the current row."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value).over(window) - value


def _split_oversized_segments(turns: DataFrame, block_size: int) -> DataFrame:
    """Split oversized segments into numbered blocks without sorting a whole segment in one task.

    Duplicates are collapsed into counts and the distinct rows are range-partitioned. Exact row
    counts then give each partition's start offset. The partitions are materialized so that a task
    retry cannot change their boundaries.
    """
    sort_cols = "place", *_TURN_ORDER
    deduplicated = (
        turns.groupBy(*sort_cols)
        .agg(count("*").alias("copies"))
        .repartitionByRange(*sort_cols)
    )
    partitioned = materialize(deduplicated.withColumn("slice", spark_partition_id()))
    partition_keys = ["place", "slice"]
    copies = col("copies")
    first_row = col("first")
    partition_offsets = (
        partitioned.groupBy(partition_keys)
        .agg(F.sum(copies).alias("copies"))
        .select(
            *partition_keys, _running_sum(copies, ["place"], ["slice"]).alias("start")
        )
    )
    last_row = first_row + copies - 1
    block_start = col("block") * block_size
    positions = sequence(
        greatest(first_row, block_start), least(last_row, block_start + block_size - 1)
    )
    return (
        partitioned.join(partition_offsets, partition_keys)
        .withColumn(
            "first", col("start") + _running_sum(copies, partition_keys, _TURN_ORDER)
        )
        .withColumn(
            "block",
            explode(
                sequence(floor(first_row / block_size), floor(last_row / block_size))
            ),
        )
        .repartition(shuffle_partitions(turns.sparkSession), "place", "block")
        .withColumn("position", explode(positions))
        .select("place.*", "block", *_TURN_ORDER)
    )


def _assign_blocks(turns: DataFrame, block_size: int) -> DataFrame:
    """Add a ``block`` index that splits each segment's sorted rows into ``block_size`` chunks."""
    segment_key = struct("conv_id", "segment").alias("place")
    counts = turns.groupBy("conv_id", "segment").count()
    oversized_keys = materialize(
        counts.filter(col("count") > block_size).select(segment_key)
    )
    turns = turns.withColumn("block", lit(0).cast("long"))
    if oversized_keys.isEmpty():
        return turns
    keyed = turns.select("*", segment_key)
    regular, oversized = (
        keyed.join(oversized_keys, "place", how) for how in ("anti", "semi")
    )
    return regular.drop("place").unionByName(
        _split_oversized_segments(oversized, block_size)
    )


def format_chats(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = TURNS_PER_SEGMENT,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART_TYPE``).

    Conversations are split into segments of ``turns_per_segment`` turn numbers so that none has to
    fit in a single task. If duplicate or null turn numbers push a segment past ``rows_per_block``
    rows, it is split into blocks of that size, numbered from 0. The output has one row per
    ``conv_id``, ``segment`` and ``block``; concatenating the text in that order gives the full
    conversation. Each row also has ``n_turns``, ``text``, and:

    - ``loss_spans``: ``start`` and ``length`` of each non-empty text part from ``loss_roles``,
      in code points of ``text``, with zero-based offsets;
    - ``attachments``: ``kind``, ``uri``, ``tokens``, ``start`` and ``length`` of each placeholder;
    - ``attachment_tokens``: the total token count of all placeholders.

    Null roles and null ``parts`` are treated as empty. Every input row is a turn, including
    duplicates; ties on turn number are broken by role, then by the raw parts. Rows with a null turn
    number come last, in a null segment. Rows with a null ``conv_id`` form one conversation.
    """
    pieces = transform(coalesce("parts", array()), lambda part: visitor.visit(part))
    header = concat(lit(TURN_START), escape(coalesce_empty("role")), lit(ROLE_END))
    turns = messages.select(
        "conv_id",
        floor(col("turn") / turns_per_segment).alias("segment"),
        "turn",
        coalesce_empty("role").alias("role"),
        "parts",
    )
    text = concat(header, array_join("pieces.text", ""), lit(TURN_END))
    # Raw parts break ties. Render before and after the shuffle to avoid shuffling both forms.
    length = F.length(header) + F.length(array_join(pieces["text"], "")) + len(TURN_END)
    turns_with_offsets = (
        _assign_blocks(turns, rows_per_block)
        .withColumn("length", length)
        .withColumn("start", _running_sum(col("length"), _BLOCK_KEY, _TURN_ORDER))
        .withColumn("pieces", pieces)
    )

    spans = _add_piece_offsets(col("pieces"), col("start") + F.length(header))
    is_loss_role = col("role").isin(*loss_roles)
    loss_spans = F.filter(
        spans, lambda p: is_loss_role & p["kind"].isNull() & (p["length"] > 0)
    )
    turn = struct(
        "start",
        text.alias("text"),
        transform(loss_spans, lambda p: p.dropFields("kind", "uri", "tokens")).alias(
            "spans"
        ),
        F.filter(spans, lambda piece: piece["kind"].isNotNull()).alias("attachments"),
    )
    attachments = flatten("turns.attachments")
    tokens = aggregate(
        attachments, lit(0).cast("long"), lambda acc, x: acc + x["tokens"]
    )
    return (
        turns_with_offsets.groupBy(*_BLOCK_KEY)
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .select(
            *_BLOCK_KEY,
            size("turns").cast("long").alias("n_turns"),
            array_join("turns.text", "").alias("text"),
            flatten("turns.spans").alias("loss_spans"),
            attachments.alias("attachments"),
            tokens.alias("attachment_tokens"),
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into the ``role`` and ``text`` of each turn, dropping placeholders."""

    def parse_turn(turn: Column) -> Column:
        role = regexp_extract(turn, f"^{TURN_START}([^>]*){ROLE_END}", 1)
        body = regexp_replace(turn, "<[^>]*>", "")
        return struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return transform(
        F.filter(split(text, TURN_END), lambda turn: turn != ""), parse_turn
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Concatenate the text of all loss spans, without a separator, and unescape it."""
    span_texts = transform(
        loss_spans, lambda s: substring(text, s["start"] + 1, s["length"])
    )
    return unescape(array_join(span_texts, ""))
