"""Encode text as token ids using any vocabulary supported by the tokenizers library."""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from mealmart.llm.batches import map_texts
from mealmart.llm.pieces import PieceCache
from mealmart.llm.words import get_bytes_and_offsets, strings_from_offsets

# The overhead of a tokenizer call equals encoding two words, so uncached words are batched.
WORDS_PER_CALL = 100
_PROBE_TEXT = " It's 42 \t degrees,\r\nisn't  it? Yes. "


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _split_normalized_words(texts: pa.Array) -> pa.ListArray:
    """Split on whitespace and normalize so that "Word", "word." and "word," all yield "word".

    Only ASCII characters with ASCII neighbours are touched, so Unicode normalization is unaffected.
    """
    data, text_offsets = get_bytes_and_offsets(texts)
    is_space = (data == ord(" ")) | (data - ord("\t") < 5)
    is_letter = (data | 0x20) - ord("a") < 26
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] != is_space[:-1]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[text_offsets] = True

    normalized = data.copy()
    normalized[:-1] |= (is_boundary[:-2] & is_letter[:-1] & is_letter[1:]) * np.uint8(
        0x20
    )
    boundaries = np.flatnonzero(is_boundary)
    is_word = ~is_space[boundaries[:-1]]
    list_offsets = np.searchsorted(boundaries[:-1][is_word], text_offsets).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        list_offsets, strings_from_offsets(normalized, boundaries).filter(is_word)
    )


def _supports_word_level_encoding(tokenizer: Tokenizer) -> bool:
    words = _split_normalized_words(pa.array([_PROBE_TEXT]))[0].as_py()
    word_level_ids = [
        token_id for word in words for token_id in _encode_text(tokenizer, word)
    ]
    has_word_suffix = bool(getattr(tokenizer.model, "end_of_word_suffix", None))
    return has_word_suffix and word_level_ids == _encode_text(tokenizer, _PROBE_TEXT)


class Encoder:
    """Text encoder that lazily loads its tokenizer from JSON on each worker."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._spec = tokenizer_json
        self._by_word = by_word
        self._cache = PieceCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._by_word:
            return self._cache.encode(
                _split_normalized_words(texts), self._encode_words
            )
        ids = [_encode_text(self._tokenizer, text) for text in texts.to_pylist()]
        return pa.array(ids, pa.list_(pa.int32()))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        alpha_words = [word for word in words if word.isalpha()]
        encoded = {}
        for batch_start in range(0, len(alpha_words), WORDS_PER_CALL):
            batch = alpha_words[batch_start : batch_start + WORDS_PER_CALL]
            ids = self._array(" ".join(batch))
            end_offsets = 4 * np.flatnonzero(self._ends_word[ids]) + 4
            # Each word has at least one end-of-word token, so equal counts imply exactly one each.
            if len(end_offsets) == len(batch):
                data, spans = ids.tobytes(), pairwise([0, *end_offsets.tolist()])
                encoded.update(zip(batch, [data[start:end] for start, end in spans]))
        return [encoded.get(word) or self._array(word).tobytes() for word in words]

    def _array(self, text: str) -> np.ndarray:
        return np.array(_encode_text(self._tokenizer, text), np.int32)

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Boolean mask of end-of-word tokens, indexed by token id."""
        vocab = self._tokenizer.get_vocab()
        suffix = self._tokenizer.model.end_of_word_suffix
        end_of_word_ids = [
            token_id for token, token_id in vocab.items() if token.endswith(suffix)
        ]
        return np.isin(np.arange(max(vocab.values()) + 1), end_of_word_ids)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return _load_tokenizer(self._spec)


def tokenize(
    docs: DataFrame, tokenizer_path: str, *, by_word: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids``, without special tokens, truncation or padding.

    There is one row per input row, and a null or empty text has no ids. Pass ``by_word`` for a
    tokenizer that marks word ends, ignores case, drops whitespace and splits punctuation from
    letters: each distinct word is then encoded once, which gives the same ids several times faster.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if by_word and not _supports_word_level_encoding(_load_tokenizer(tokenizer_json)):
        raise ValueError(
            f"{tokenizer_path} encodes white space or case, so it cannot go by word."
        )
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_json, by_word))
    ids = map_texts("text", lambda texts: encoder.value.encode(texts), "array<int>")
    return docs.select("doc_id", ids.alias("ids"))
