from __future__ import annotations

import json
from hashlib import sha256
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mealmart.llm import bpe, pieces, queries
from mealmart.llm.pieces import resolve_tokenizer_path
from tests.llm.support import documents, make_edge_case_texts, table
from tests.support import make_df, values


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(resolve_tokenizer_path(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_VOCABULARY))


def encode_reference(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None, database=None)
@given(st.text() | st.text("aab  's\n\t0.=-é"))
def test_encoding_matches_reference_and_round_trips(vocabulary, library, text):
    ids = vocabulary.encode(pa.array([text]))
    assert ids.to_pylist() == [encode_reference(library, text)]
    assert vocabulary.decode(ids).to_pylist() == [text]


def test_tied_and_unreachable_merges(tmp_path):
    # Synthetic vocabulary: two merge rules produce "abc", and the first is unreachable.
    merges = [
        pair.split() for pair in ("a a", "b c", "a b", "ab c", "aa a", "a bc", "aa aa")
    ]
    spec = json.loads(
        Path(resolve_tokenizer_path(queries.BYTE_VOCABULARY)).read_text(
            encoding="utf-8"
        )
    )
    tokens = [*list(spec["model"]["vocab"])[:256], *dict.fromkeys(map("".join, merges))]
    spec["model"] |= {
        "vocab": {token: n for n, token in enumerate(tokens)},
        "merges": merges,
    }
    path = tmp_path / "vocabulary.json"
    path.write_text(json.dumps(spec | {"added_tokens": []}))
    texts = list(map("".join, product("abc", repeat=7)))
    tokenizer = Tokenizer.from_file(str(path))
    encoded = bpe.Vocabulary(path).encode(pa.array(texts))
    assert encoded.to_pylist() == [encode_reference(tokenizer, text) for text in texts]


def test_cache_overflow_does_not_affect_encoding(vocabulary, library, monkeypatch):
    monkeypatch.setattr(pieces, "MAX_CACHED_PIECES", 2)
    for text in ("one two three four", "four five one"):
        assert vocabulary.encode(pa.array([text])).to_pylist() == [
            encode_reference(library, text)
        ]


def test_special_token_matching_can_be_disabled():
    plain_vocabulary = bpe.Vocabulary(
        resolve_tokenizer_path(queries.BYTE_VOCABULARY), match_special=False
    )
    assert len(plain_vocabulary.encode(pa.array(["<|endoftext|>"]))[0]) == 7


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(resolve_tokenizer_path(queries.WORD_VOCABULARY))


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    rows = [
        *enumerate(make_edge_case_texts()),
        (1, "again"),
        (1, "again"),
        (None, "no id"),
    ]
    decoded = bpe.decode(bpe.encode(documents(spark, rows), vocabulary), vocabulary)
    assert values(decoded) == [
        (n, encode_reference(library, text), text or "") for n, text in rows
    ]
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).count()
        == 0
    )


def test_decode_handles_invalid_token_ids(spark, vocabulary, library):
    truncated_ids = encode_reference(library, "a🙂")[:-1]
    rows = [
        (None, "x"),
        ([], "x"),
        (truncated_ids, "x"),
        ([64, None, -1, 99_999, 65], "x"),
    ]
    decoded = bpe.decode(
        make_df(spark, "ids array<int>, text string", rows), vocabulary
    )
    assert values(decoded, "text") == ["", "", library.decode(truncated_ids), "ab"]


def test_round_trip_query_matches_reference_on_sample_data(
    spark, small_extract, library
):
    expected = []
    for doc in table(small_extract, "documents"):
        ids = encode_reference(library, doc["text"])
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert sorted(values(queries.bpe_round_trip(spark, small_extract))) == sorted(
        expected
    )
