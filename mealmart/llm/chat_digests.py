"""Compute round-trip digests of formatted conversations, using only Spark SQL functions.

Comparing these with digests of the source rows verifies that formatting neither dropped nor
injected content, and that the loss mask covers exactly the assistant's text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from mealmart.llm import chat
from mealmart.operators.skew import find_hot_keys


def _concat_in_segment_order(text_col: str) -> Column:
    chunk = struct(
        col("segment").isNull(), "segment", "block", col(text_col).alias("text")
    )
    return array_join(sort_array(collect_list(chunk))["text"], "")


def _compute_digests(turns: DataFrame) -> DataFrame:
    text, newline = col("text"), lit("\n")
    lines = transform(
        chat.parse_turns(text), lambda t: concat(t["role"], newline, t["text"], newline)
    )
    segments = chat.format_chats(chat.turns_to_messages(turns)).select(
        "conv_id",
        "segment",
        "block",
        lines.alias("lines"),
        chat.extract_loss_text(text, col("loss_spans")).alias("loss"),
        length(text).alias("characters"),
    )
    return (
        segments.withColumn("whole", array_join("lines", ""))
        .groupBy("conv_id")
        .agg(
            F.sum(size("lines")).alias("n_turns"),
            sha2(_concat_in_segment_order("whole"), 256).alias("turns_sha256"),
            F.sum(length("loss")).alias("loss_chars"),
            sha2(_concat_in_segment_order("loss"), 256).alias("loss_sha256"),
            F.sum("characters").alias("formatted_chars"),
        )
    )


def compute_round_trip_digests(turns: DataFrame) -> DataFrame:
    """Format ``conv_id``, ``turn``, ``role`` and ``text`` rows, parse them back and hash them.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over each turn's role and text, each
    followed by a newline), ``loss_chars`` and ``loss_sha256`` (over the text in the loss spans),
    and ``formatted_chars``. Nulls, ties, duplicates and empty input behave as in ``format_chats``.

    SHA-256 has no partial aggregation, so here each conversation must fit in one row. Formatting
    and hashing share a single shuffle on ``conv_id``. Only hot keys are formatted segment by
    segment across all tasks and then shuffled again for hashing.
    """
    hot_keys = [key for key in find_hot_keys(turns, "conv_id") if key is not None]
    is_hot = col("conv_id").isNull() | col("conv_id").isin(hot_keys)
    regular_turns = turns.filter(~is_hot).repartition("conv_id")
    return _compute_digests(regular_turns).union(_compute_digests(turns.filter(is_hot)))
