"""Cache token ids of pre-tokenized pieces so frequent words are encoded only once per worker."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from mealmart.llm.batches import lengths_to_offsets
from mealmart.llm.words import get_bytes_and_offsets

# These limits cap the cache at about 130 MB per Python worker.
MAX_CACHED_PIECES = 1_000_000
MAX_CACHED_CHARACTERS = 16_000_000

# Returns each piece's token ids as packed 32-bit integers.
PieceEncoder = Callable[[list[str]], Iterable[bytes]]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(directory, name)


class PieceCache:
    """Caches token ids by piece. The cache is cleared when full, which does not affect results."""

    def __init__(self):
        self._known: dict[str, bytes] = {}
        self._characters = 0

    def encode(self, texts: pa.ListArray, encoder: PieceEncoder) -> pa.ListArray:
        """Encode pre-tokenized texts as token ids, calling ``encoder`` for cache misses."""
        pieces = texts.flatten().dictionary_encode()
        encoded = self._look_up(
            pieces.dictionary.to_numpy(zero_copy_only=False), encoder
        )
        data, piece_offsets = get_bytes_and_offsets(
            pa.array(encoded, pa.large_binary()).take(pieces.indices)
        )
        text_offsets = (
            piece_offsets[lengths_to_offsets(texts.value_lengths().to_numpy())] // 4
        )
        return pa.ListArray.from_arrays(
            pa.array(text_offsets, pa.int32()), data.view(np.int32)
        )

    def _look_up(self, pieces: np.ndarray, encoder: PieceEncoder) -> np.ndarray:
        cache = self._known
        if len(cache) > MAX_CACHED_PIECES or self._characters > MAX_CACHED_CHARACTERS:
            cache.clear()
            self._characters = 0
        token_ids = np.fromiter(map(cache.get, pieces), object, len(pieces))
        is_miss = np.equal(token_ids, None)
        misses = pieces[is_miss].tolist()
        token_ids[is_miss] = encoded = np.fromiter(encoder(misses), object, len(misses))
        cache.update(zip(misses, encoded))
        self._characters += sum(map(len, misses))
        return token_ids
