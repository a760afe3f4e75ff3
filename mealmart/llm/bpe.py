"""Byte-level BPE encoding and decoding. Encoding uses dynamic programming over prefixes.

Any slice of a BPE encoding is also the encoding of that slice's bytes. Each prefix of a piece
(pre-token) therefore has one possible last token: the suffix that is compatible with the last
token of the preceding prefix. An Aho-Corasick automaton finds the candidates, the compatible one
is stored, and backtracking from the end recovers the ids in time linear in the piece length.

Both operations run row by row without a shuffle, so duplicate rows are preserved and empty input
gives empty output. Null or empty text encodes to no ids, and a null or empty list decodes to "".
"""

from __future__ import annotations

import json
import math
import re
import sys
from array import array
from functools import cache, cached_property, lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col
from tokenizers import Regex, pre_tokenizers

from mealmart.llm.batches import iter_chunk_slices, prepare_workers, sanitize_text
from mealmart.llm.pieces import PieceCache

# Byte-level BPE pre-tokenization regex over Unicode letters (L), numbers (N) and whitespace (S).
SPLIT_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# Bytes that map to themselves in a byte-level vocabulary file. The rest map to U+0100 onward.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
MAX_CACHED_PAIRS = 1 << 17
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")


@cache
def _build_split_pattern(last_code_point: int) -> str:
    """Fill in ``SPLIT_PATTERN`` character classes using the tokenizers library's Unicode version."""
    characters = (
        "".join(map(chr, range(last_code_point + 1))).encode(errors="replace").decode()
    )

    def expand_class(char_class: str) -> str:
        splitter = pre_tokenizers.Split(Regex(f"{char_class}+"), "removed", invert=True)
        runs = (run for run, _ in splitter.pre_tokenize_str(characters))
        return "".join(f"\\U{ord(run[0]):08x}-\\U{ord(run[-1]):08x}" for run in runs)

    return SPLIT_PATTERN.format(
        L=expand_class(r"\p{L}"), N=expand_class(r"\p{N}"), S=expand_class(r"\s")
    )


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, options),
    ]
    for token in spec["added_tokens"]:
        unsupported += [token["single_word"], token["lstrip"], token["rstrip"]]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if model["type"] != "BPE" or not is_byte_level or any(unsupported):
        raise ValueError("Only plain byte-level BPE vocabularies are supported.")


class Merges:
    """Reachable BPE merges: those whose token pair is not preempted by an earlier merge."""

    def __init__(self, byte_tokens: list[int], merges: list[tuple[int, int, int]]):
        # Map each reachable token to (merge rank, left token, right token).
        self.origins = {token: (-1, token, token) for token in byte_tokens}
        self._ranks: dict[tuple[int, int], int] = {}
        known_tokens = set(byte_tokens)
        for rank, (left, right, token) in enumerate(merges):
            if not {left, right} <= known_tokens:
                raise ValueError(
                    f"Merge {rank} uses a token that no earlier merge makes."
                )
            known_tokens.add(token)
            if (
                left in self.origins
                and right in self.origins
                and self.compatible(left, right)
            ):
                self._ranks[left, right] = rank
                self.origins[token] = rank, left, right

    def compatible(self, left: int, right: int) -> bool:
        """Check whether encoding two tokens' concatenated bytes yields the same two tokens.

        Undoes their merges in reverse order. The pair is incompatible if, at any step, the tokens
        at the boundary could have merged before the merge that was just undone.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self.origins[left]
            right_rank, right_head, _ = self.origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the boundary merge takes precedence.
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False


class Vocabulary:
    """Tokens and merges loaded from a ``tokenizers`` JSON file, which is read only on the driver.

    With ``match_special``, special token strings in the input encode to their token ids, matching
    the tokenizers library's default. Otherwise they are encoded as ordinary text.
    """

    def __init__(self, path: str, match_special: bool = True):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(spec)
        vocab = spec["model"]["vocab"]
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        non_printable_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        byte_decoder = {
            0x100 + index: byte for index, byte in enumerate(non_printable_bytes)
        }

        self._bytes = [b""] * (1 + max([*vocab.values(), *special_tokens.values()]))
        for token_text, token in vocab.items():
            if token_text not in special_tokens:
                self._bytes[token] = token_text.translate(byte_decoder).encode(
                    "latin-1"
                )
        byte_tokens = [
            token for token, data in enumerate(self._bytes) if len(data) == 1
        ]
        if len(byte_tokens) != 256:
            raise ValueError("The vocabulary lacks a token for some byte.")
        for content, token in special_tokens.items():
            self._bytes[token] = content.encode()

        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        self._merges = Merges(
            byte_tokens, [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        self._special = special_tokens if match_special else {}
        self._split_patterns = _build_split_pattern(0xFFFF), _build_split_pattern(
            sys.maxunicode
        )

    def encode_piece(self, piece: str) -> list[int]:
        """Encode one pre-tokenized piece as token ids. Merges never cross piece boundaries."""
        if piece in self._special:
            return [self._special[piece]]
        data = piece.encode().decode("latin-1")
        is_compatible = self._compatible
        last_token: list[int] = []
        for end, (token, length) in self._suffix_matcher.iter(data):
            is_unresolved = end == len(last_token)
            if is_unresolved and (
                length > end or is_compatible(last_token[end - length], token)
            ):
                last_token.append(token)

        ids, end = [], len(data) - 1
        while end >= 0:
            ids.append(last_token[end])
            end -= len(self._bytes[ids[-1]])
        return ids[::-1]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces = [self._split(text) for text in texts.to_pylist()]
        return self._cache.encode(
            pa.array(pieces, pa.list_(pa.string())), self._encode_pieces
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode token ids, skipping null and unknown ids. Invalid UTF-8 is replaced with U+FFFD."""
        flat_ids = ids.values.fill_null(-1).to_numpy()
        indices = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._bytes)), flat_ids, len(self._bytes)
        )
        tokens = pa.ListArray.from_arrays(
            ids.offsets, self._bytes_or_nothing.take(indices)
        )
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        return [array("i", self.encode_piece(piece)).tobytes() for piece in pieces]

    def _split(self, text: str) -> list[str]:
        # BMP-only character classes compile to bitmaps, which match many times faster.
        pattern = self._split_patterns[_NON_BMP_PATTERN.search(text) is not None]
        pieces = []
        for index, part in enumerate(
            self._at_special.split(text) if self._special else [text]
        ):
            pieces += [part] if index % 2 else re.findall(pattern, part)
        return pieces

    @cached_property
    def _at_special(self) -> re.Pattern:
        longest_first = sorted(self._special, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first))})")

    @cached_property
    def _suffix_matcher(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token in self._merges.origins:
            data = self._bytes[token]
            automaton.add_word(data.decode("latin-1"), (token, len(data)))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _compatible(self):
        return lru_cache(MAX_CACHED_PAIRS)(self._merges.compatible)

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache()

    @cached_property
    def _bytes_or_nothing(self) -> pa.Array:
        return pa.array([*self._bytes, b""], pa.binary())

    def __getstate__(self) -> dict:
        """Exclude cached properties from pickling; each worker rebuilds them."""
        return {
            name: value
            for name, value in vars(self).items()
            if name not in vars(Vocabulary)
        }


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize each document's full text and return its ``doc_id`` and token ``ids``.

    ``round_trip`` also adds the decoded ``text``. This is equivalent to calling ``decode`` on the
    result, but uses one Python worker per task instead of two.
    """
    prepare_workers(docs.sparkSession)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batches(batches):
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                ids = broadcast_vocab.value.encode(batch["text"][chunk])
                decoded = (
                    {"text": broadcast_vocab.value.decode(ids)} if round_trip else {}
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk], "ids": ids, **decoded}
                )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    schema = "doc_id long, ids array<int>"
    return texts.mapInArrow(
        encode_batches, f"{schema}, text string" if round_trip else schema
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into ``text``, replacing any existing column with that name."""
    prepare_workers(encoded.sparkSession)
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(ids)

    return encoded.withColumn("text", decode_ids(coalesce("ids", F.array())))
