"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import asc_nulls_last, col, lit

from mealmart.llm import chat
from mealmart.llm.chat_digests import compute_round_trip_digests
from tests.llm.support import make_edge_case_texts
from tests.support import make_df, values

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGES_SCHEMA = f"conv_id long, turn long, role string, parts array<{chat.PART_TYPE}>"


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small inputs span multiple partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def format_turns(spark, rows, **options):
    turns_df = make_df(spark, TURNS_SCHEMA, rows).withColumns(
        {"segment": lit("x"), "parts": lit("x")}
    )
    return chat.format_chats(chat.turns_to_messages(turns_df), **options)


def test_attachments_render_as_ordered_placeholders(spark):
    question = [
        {"type": "text", "text": "Is 🙂 < "},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "Audio", "uri": "b.wav", "seconds": 2.2},
        {"text": "<image/>?"},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        None,
    ]
    answer = [
        {"text": "Yes"},
        {"type": "image", "width": 2688, "height": 56},
        {"text": " & no"},
    ]
    rows = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (1, 2, "assistant", None),
    ]
    rows.append(
        (1, 3, "user", [{"type": "video"}, {"type": "image"}, {"type": "audio"}])
    )
    (row,) = chat.format_chats(make_df(spark, MESSAGES_SCHEMA, rows)).collect()
    assert row.text == (
        '<turn role="user">Is 🙂 &lt; <image/><audio/>&lt;image/&gt;?<document/></turn>\n'
        '<turn role="assistant">Yes<image/> &amp; no</turn>\n'
        '<turn role="assistant"></turn>\n'
        '<turn role="user"><attachment/><image/><audio/></turn>\n'
    )
    assert [a.uri for a in row.attachments] == ["a.png", "b.wav", "c.pdf", *[None] * 4]
    assert [a.tokens for a in row.attachments] == [6, 55, 1536, 48, 1, 2304, 1]
    assert (row.n_turns, row.attachment_tokens) == (4, 3951)
    assert all(
        row.text[a.start :][: a.length] == f"<{a.kind}/>" for a in row.attachments
    )
    assert [row.text[s.start :][: s.length] for s in row.loss_spans] == [
        "Yes",
        " &amp; no",
    ]


def test_escaping_prevents_template_injection_via_text_or_role(spark):
    rng = random.Random(10)
    fragments = [
        '<turn role="',
        '">',
        "</turn>\n",
        "<image/>",
        "&",
        "lt;",
        "&amp;",
        "\\",
        '"',
        "\n",
    ]
    texts = make_edge_case_texts() + [
        "".join(rng.choices(fragments, k=5)) for _ in range(100)
    ]
    roles = ["user", "assistant", "assistant", None, 'a"', *texts[-3:]]
    rows = [(n % 7, n, rng.choice(roles), text) for n, text in enumerate(texts)]
    text_col = col("text")
    parsed_df = format_turns(spark, rows).select(
        "conv_id",
        chat.parse_turns(text_col),
        chat.extract_loss_text(text_col, col("loss_spans")),
    )
    for conv_id, turns, loss_text in parsed_df.collect():
        expected_turns = [
            (role or "", text or "") for cid, _, role, text in rows if cid == conv_id
        ]
        assert [tuple(turn) for turn in turns] == expected_turns
        assert loss_text == "".join(
            text for role, text in expected_turns if role == "assistant"
        )


def test_ties_duplicates_and_nulls_sort_deterministically_across_segment_sizes(spark):
    sorted_turns = [
        (-1, "b", "0"),
        (0, "a", "2"),
        (0, "b", "1"),
        (0, "b", "1"),
        (0, "b", "3"),
    ]
    sorted_turns += [(5, "a", "4"), (6, "a", "5"), (None, "a", "6")]
    expected = "".join(
        f'<turn role="{role}">{text}</turn>\n' for _, role, text in sorted_turns
    )
    for size, n_segments in ((2, 5), (100, 3)):
        segments_df = format_turns(
            spark,
            [(None, *turn) for turn in sorted_turns[::-1]],
            turns_per_segment=size,
        )
        texts = values(segments_df.orderBy(asc_nulls_last("segment")), "text")
        assert (len(texts), "".join(texts)) == (n_segments, expected)


def test_ties_are_broken_by_unescaped_text(spark):
    (text,) = values(
        format_turns(spark, [(1, 0, "user", ">"), (1, 0, "user", "0")]), "text"
    )
    assert text.index("0") < text.index("&gt;")


def test_oversized_segment_is_split_into_ordered_blocks(
    spark, either_size, many_partitions
):
    tied_rows = [(None, 3, "assistant", f"answer {n:03d}") for n in range(150)]
    null_turn_rows = [(1, None, "user", f"question {n:02d}") for n in range(21)]
    rows = [
        *tied_rows,
        *[tied_rows[70]] * 95,
        *null_turn_rows,
        *[(2, 0, "user", "hello")] * 20,
    ]
    blocks_df = format_turns(
        spark, random.Random(1).sample(rows, len(rows)), rows_per_block=20
    )
    text_col = col("text")
    spans_col = col("loss_spans")
    actual_df = blocks_df.orderBy("conv_id", "block").select(
        "conv_id",
        "block",
        chat.parse_turns(text_col)["text"],
        chat.extract_loss_text(text_col, spans_col),
    )
    expected = []
    for conv_id in (None, 1, 2):
        conv_texts = sorted(row[3] for row in rows if row[0] == conv_id)
        for block, start in enumerate(range(0, len(conv_texts), 20)):
            texts = conv_texts[start : start + 20]
            expected.append((conv_id, block, texts, "" if conv_id else "".join(texts)))
    assert [tuple(row) for row in actual_df.collect()] == expected


def test_digests_handle_skewed_regular_and_null_conversation_ids(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], f"<{n}>") for n in range(2000)]
    rows += [
        (2, 0, None, "a & b"),
        (2, 1, "assistant", None),
        *[(None, 0, "assistant", "🙂")] * 2,
    ]
    expected = set()
    for conv_id in (1, 2, None):
        turns = [
            (role or "", text or "") for cid, _, role, text in rows if cid == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected.add(
            (conv_id, len(turns), transcript_digest, len(loss_text), loss_digest)
        )
    actual = values(
        compute_round_trip_digests(make_df(spark, TURNS_SCHEMA, rows[::-1])).drop(
            "formatted_chars"
        )
    )
    assert len(actual) == 3 and set(actual) == expected


def test_handles_empty_input(spark):
    assert format_turns(spark, []).count() == 0
    assert compute_round_trip_digests(make_df(spark, TURNS_SCHEMA, [])).count() == 0
