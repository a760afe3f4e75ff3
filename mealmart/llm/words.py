"""Vectorized word tokenization for chunks of texts."""

from __future__ import annotations

import unicodedata
from enum import IntEnum
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from mealmart.llm.batches import lengths_to_offsets

PROSE_PUNCTUATION = ".,;:'\"()-‘’“”«»–—¿¡。、，"
# An odd 64-bit multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class CharClass(IntEnum):
    """Character classes. The first four are word characters."""

    LETTER = 0
    CAPITAL = 1
    DIGIT = 2
    IDEOGRAPH = 3
    SPACE = 4
    LINE_BREAK = 5
    PUNCTUATION = 6
    SYMBOL = 7


def _classify_char(character: str) -> CharClass:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.name(character, "").startswith("CJK"):
        return CharClass.IDEOGRAPH
    if category[0] in "LM":
        return CharClass.CAPITAL if category == "Lu" else CharClass.LETTER
    if category[0] == "N":
        return CharClass.DIGIT
    if character.isspace():
        return CharClass.LINE_BREAK if character == "\n" else CharClass.SPACE
    return CharClass.PUNCTUATION if character in PROSE_PUNCTUATION else CharClass.SYMBOL


_BYTE_CHAR_CLASSES = bytes(_classify_char(chr(byte)) for byte in range(256))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a non-null string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from UTF-8 bytes and value offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _kinds(data: np.ndarray) -> np.ndarray:
    """Return the ``CharClass`` of the character that each UTF-8 byte belongs to."""
    classes = np.frombuffer(bytearray(data).translate(_BYTE_CHAR_CLASSES), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_points, inverse = np.unique(code_points, return_inverse=True)
    class_lookup = np.array(
        [_classify_char(chr(point)) for point in unique_points.tolist()], np.uint8
    )
    classes[non_ascii] = np.repeat(
        class_lookup[inverse], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return classes


class TokenizedTexts:
    """Texts split into lowercase words: runs of letters and digits, and single ideographs.

    ``codes`` lists all words in order, as indices into ``vocabulary``. The words of text ``i`` are
    ``codes[bounds[i]:bounds[i + 1]]``, and ``owner`` holds each word's text index.
    """

    def __init__(self, texts: pa.Array):
        data, self._text_bounds = get_bytes_and_offsets(texts)
        self._kinds = _kinds(data)
        self._leads = (data & 0xC0) != 0x80
        in_word = self._kinds <= CharClass.IDEOGRAPH.value
        is_ideograph = self._kinds == CharClass.IDEOGRAPH.value

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (in_word[1:] != in_word[:-1]) | (
            self._leads[1:] & (is_ideograph[1:] | is_ideograph[:-1])
        )
        is_boundary[self._text_bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = in_word[boundaries[:-1]]
        self._starts = boundaries[:-1][is_word]
        self._ends = boundaries[1:][is_word]

        encoded = pc.utf8_lower(
            strings_from_offsets(data, boundaries).filter(is_word)
        ).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary.cast(pa.string())
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.bounds = np.searchsorted(self._starts, self._text_bounds)
        self.counts = np.diff(self.bounds)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word. Unlike codes, hashes are stable across chunks."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return vocab_hashes[self.codes]

    def grams(self, offsets) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of n-grams within each text, for ascending ``offsets``."""
        n_positions = max(len(self.codes) - offsets[-1], 0)
        gram_hashes = np.full(
            n_positions, sum(1 << offset for offset in offsets), np.uint64
        )
        for offset in offsets:
            gram_hashes += self.hashes[offset : offset + n_positions]
            gram_hashes *= _HASH_MULTIPLIER
        in_same_text = self.owner[:n_positions] == self.owner[offsets[-1] :]
        return np.flatnonzero(in_same_text), gram_hashes[in_same_text]

    def tally(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word code and term frequency of each distinct word per text."""
        pairs, counts = np.unique(self.owner << 32 | self.codes, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def characters_by_kind(self) -> np.ndarray:
        """Return character counts with one row per text and one column per ``CharClass``."""
        row_offsets = np.arange(len(self.counts), dtype=np.int32) * len(CharClass)
        flat_indices = np.repeat(row_offsets, np.diff(self._text_bounds)) + self._kinds
        counts = np.bincount(
            flat_indices[self._leads], minlength=len(row_offsets) * len(CharClass)
        )
        return counts.reshape(len(row_offsets), len(CharClass))

    def character_span(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the 0-based start and end code point offsets of word spans within their texts."""
        char_offsets = lengths_to_offsets(self._leads)
        text_start = char_offsets[self._text_bounds[self.owner[first]]]
        return (
            char_offsets[self._starts[first]] - text_start,
            char_offsets[self._ends[last]] - text_start,
        )
