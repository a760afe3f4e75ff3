from __future__ import annotations

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mealmart.llm import queries
from mealmart.llm.pieces import resolve_tokenizer_path
from mealmart.llm.token_files import (
    TokenFileLayout,
    TokenFile,
    read_documents,
    write_token_files,
)
from mealmart.llm.tokenizing import Encoder, tokenize
from tests.llm.support import documents, make_edge_case_texts, table
from tests.support import make_df, values

ENCODED_SCHEMA = "doc_id long, ids array<int>"
EDGE_CASE_FRAGMENTS = [
    *"aJS'.,1~ \n\x0b\x1c\u030c\u00a0Σé",
    "<|endoftext|>",
    "<|Endoftext|>",
]
TINY_LAYOUT = TokenFileLayout(end_id=1, sequence_length=4, sequences_per_batch=2)


def reference_layout(rows) -> list[tuple]:
    offset, result = 0, []
    for doc_id, ids in rows:
        result.append((doc_id, offset, [*(ids or []), 1]))
        offset += len(result[-1][2])
    return result


@pytest.mark.parametrize("by_word", [False, True])
def test_token_ids_match_reference_tokenizer(spark, by_word):
    path = resolve_tokenizer_path(queries.WORD_VOCABULARY)
    rows = [*enumerate(make_edge_case_texts()), (None, "x")]
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (n, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for n, text in rows
    ]
    assert values(tokenize(documents(spark, rows), path, by_word=by_word)) == expected


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(resolve_tokenizer_path(queries.WORD_VOCABULARY)).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json, by_word=True), Encoder(tokenizer_json, by_word=False)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    per_word_ids, full_text_ids = (
        enc.encode(pa.array(texts, pa.string())).to_pylist() for enc in encoders
    )
    assert per_word_ids == full_text_ids


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenize(
            documents(spark, []),
            resolve_tokenizer_path(queries.BYTE_VOCABULARY),
            by_word=True,
        )


@pytest.mark.parametrize("shards", [1, 11])
def test_documents_round_trip_in_sorted_order(spark, tmp_path, shards):
    rng = random.Random(7)
    rows = [(None, [9]), (-5, None), (-4, []), (-3, [2]), (-3, [2]), (-3, [3])]
    rows += [
        (n * 2**50, rng.choices([0, 1, 65535], k=rng.choice([3, 7, 50])))
        for n in range(60)
    ]
    output_dir = str(tmp_path / "with space")
    write_token_files(
        make_df(spark, ENCODED_SCHEMA, rng.sample(rows, len(rows))),
        output_dir,
        TINY_LAYOUT,
        shards,
    )
    assert sorted(
        values(read_documents(spark, output_dir)), key=lambda row: row[1]
    ) == reference_layout(rows)


def test_sequences_support_zero_copy_random_access(spark, tmp_path):
    rows = [(1, [5, 6, 7, 8, 9]), (2, [70_000, 3, 4])]
    layout = TokenFileLayout(
        1, sequence_length=4, sequences_per_batch=2, id_type="uint32"
    )
    (shard,) = write_token_files(
        make_df(spark, ENCODED_SCHEMA, rows), str(tmp_path), layout, 1
    ).collect()
    assert (shard.n_documents, shard.n_tokens, shard.n_sequences) == (2, 10, 3)

    token_file = TokenFile(str(tmp_path / shard.file))
    bytes_before = pa.total_allocated_bytes()
    ids, mask = token_file[2]
    assert pa.total_allocated_bytes() <= bytes_before and not ids.flags.owndata
    assert (ids.tolist(), mask.to_pylist()) == (
        [4, 1, 0, 0],
        [True, True, False, False],
    )
    assert len(token_file) == len(list(token_file)) == 3 and token_file[1][
        0
    ].tolist() == [9, 1, 70_000, 3]
    after_magic_bytes = (tmp_path / shard.file).read_bytes()[8:]
    assert len(pa.ipc.open_stream(after_magic_bytes).read_all()) == 3


def test_ignores_orphaned_files_from_failed_task_attempts(spark, tmp_path):
    (tmp_path / "shard-000000-lost.arrow").write_bytes(b"ARROW1 cut off on purpose")
    write_token_files(
        make_df(spark, ENCODED_SCHEMA, [(1, [2])]), str(tmp_path), TINY_LAYOUT
    )
    assert values(read_documents(spark, str(tmp_path))) == [(1, 0, [2, 1])]


def test_handles_empty_input_and_rejects_token_id_overflow(spark, tmp_path):
    assert (
        write_token_files(
            make_df(spark, ENCODED_SCHEMA, []), f"{tmp_path}/none", TINY_LAYOUT
        ).count()
        == 0
    )
    assert read_documents(spark, f"{tmp_path}/none").count() == 0
    with pytest.raises(Exception, match="does not fit uint16"):
        write_token_files(
            make_df(spark, ENCODED_SCHEMA, [(1, [65_536])]),
            f"{tmp_path}/wide",
            TINY_LAYOUT,
        )


def test_query_matches_reference_on_sample_data(spark, small_extract):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_VOCABULARY))
    rows = sorted(
        (
            doc["doc_id"],
            tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids,
        )
        for doc in table(small_extract, "documents")
    )
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, offset, ids in reference_layout(rows)
    ]
    assert sorted(values(queries.token_file_export(spark, small_extract))) == expected
