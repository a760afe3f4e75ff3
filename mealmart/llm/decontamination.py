"""Detect benchmark contamination in training text, allowing for word substitutions.

A document overlaps a benchmark item if ``window`` consecutive words match with at most
``substitutions`` mismatches, ignoring case, punctuation and whitespace. Both sides are hashed with
spaced seeds: masks that skip positions, chosen so that at least one avoids the substituted words
wherever they occur. The two sides are joined on hash, and each hit is verified against its context.

A Bloom filter of the benchmark hashes (at most 32 MB) prunes nearly all of the corpus before the
join. Benchmarks of any size are supported: a fuller filter only raises the false positive rate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    expr,
    least,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from mealmart.llm.batches import (
    iter_chunk_slices,
    prepare_workers,
    to_list_array,
    sanitize_text,
)
from mealmart.llm.words import TokenizedTexts
from mealmart.operators.skew import skew_join
from mealmart.session import materialize

MAX_FILTER_CELLS = 1 << 22
FILTER_CELLS_PER_SEED = 4
_CELL_SHIFT, _BIT_SHIFTS = 16, (40, 46, 52, 58)
_NO_WORD = -1
_POSTING_BITS = 56


@dataclass(frozen=True)
class SeedConfig:
    """Overlap thresholds and spaced-seed masks, validated to detect every qualifying overlap.

    Items shorter than ``window - substitutions`` words must match exactly and in full. Items
    shorter than ``min_words`` are not evidence of leakage and never match.
    """

    masks: tuple[str, ...] = ("1111101", "1011000111")
    window: int = 13
    substitutions: int = 2
    min_words: int = 8

    def __post_init__(self):
        if self.window > 32 or min(map(len, self.masks)) > self.min_words:
            raise ValueError(
                "The window holds at most 32 words, and a mask must fit min_words."
            )
        shifted_masks = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(mismatches) for positions in shifted_masks):
                raise ValueError(
                    f"The masks miss overlaps that differ at words {mismatches}."
                )

    @property
    def offsets(self) -> list[list[int]]:
        return [[i for i, bit in enumerate(mask) if bit == "1"] for mask in self.masks]

    @property
    def lead(self) -> int:
        """Maximum number of words by which a window can start before its hit."""
        return self.window - 1 - min(offsets[-1] for offsets in self.offsets)


def _probe_bloom_filter(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return indices of hashes that may be in the blocked Bloom filter (one cell per hash)."""
    hash_cells = cells[hashes >> _CELL_SHIFT & len(cells) - 1]
    indices = np.flatnonzero(hash_cells)
    for shift in _BIT_SHIFTS:
        indices = indices[
            hash_cells[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
        ]
    return indices


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    num_cells = min(
        1 << (FILTER_CELLS_PER_SEED * seeds.count()).bit_length(), MAX_FILTER_CELLS
    )
    bits_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {s}) & 63))" for s in _BIT_SHIFTS
    )
    cell_index = shiftright("seed", _CELL_SHIFT).bitwiseAND(num_cells - 1).alias("cell")
    populated = (
        seeds.groupBy(cell_index).agg(bit_or(expr(bits_sql)).alias("bits")).toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[populated["cell"].to_numpy()] = populated["bits"].to_numpy()
    return cells.view(np.uint64)


def _hash_chunk(
    batch: pa.RecordBatch, config: SeedConfig, hash_filter: Callable
) -> Iterator[pa.RecordBatch]:
    words = TokenizedTexts(batch["text"])
    for offsets in config.offsets:
        positions, hashes = words.grams(offsets)
        selected = hash_filter(hashes)
        positions, row_idx = positions[selected], words.owner[positions[selected]]
        context_idx = positions[:, None] + np.arange(-config.lead, config.window)
        in_bounds = (context_idx >= words.bounds[row_idx, None]) & (
            context_idx < words.bounds[row_idx + 1, None]
        )
        context_hashes = (words.hashes.take(context_idx, mode="clip") >> 33).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "id": batch["id"].take(row_idx),
                "length": words.counts[row_idx],
                "place": positions - words.bounds[row_idx],
                "seed": hashes[selected].view(np.int64),
                "context": to_list_array(np.where(in_bounds, context_hashes, _NO_WORD)),
            }
        )


def _compute_seed_hashes(
    texts: DataFrame, key: str, config: SeedConfig, hash_filter: Callable
) -> DataFrame:
    """Return one row per seed hash passing ``hash_filter``, with truncated context word hashes."""

    def hash_batches(batches):
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"]):
                yield from _hash_chunk(batch[chunk_slice], config, hash_filter)

    sanitized = texts.select(
        col(key).cast("long").alias("id"), sanitize_text("text").alias("text")
    )
    schema = "id long, length long, place long, seed long, context array<int>"
    return sanitized.mapInArrow(hash_batches, schema)


def _context_match_mask(config: SeedConfig) -> Column:
    """Build a bitmask of the context positions where the document and item words match."""
    doc_context = col("context")
    item_context = col("item_context")
    bits = [
        when((doc_context[i] == item_context[i]) & (doc_context[i] != _NO_WORD), 1 << i)
        .otherwise(0)
        .cast("long")
        for i in range(config.lead + config.window)
    ]
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def _compute_match_bounds(hits: DataFrame, config: SeedConfig) -> DataFrame:
    """Find each hit's first and last matching word across windows that meet the match threshold."""
    min_matches = least("item_length", lit(config.window - config.substitutions))
    verified_mask = lit(0).cast("long")
    for shift in range(config.lead + 1):
        window = col("agreement").bitwiseAND((1 << config.window) - 1 << shift)
        verified_mask = verified_mask.bitwiseOR(
            when(bit_count(window) >= min_matches, window).otherwise(0)
        )
    bits = col("verified")
    origin = col("place") - config.lead - 1
    return (
        hits.withColumn("agreement", _context_match_mask(config))
        .withColumn("verified", verified_mask)
        .select(
            "doc_id",
            "place",
            "seed",
            "posting",
            "item_id",
            (col("place") - col("item_place")).alias("alignment"),
            when(bits > 0, origin + length(F.bin(bits.bitwiseAND(-bits)))).alias(
                "first_word"
            ),
            when(bits > 0, origin + length(F.bin(bits))).alias("last_word"),
        )
    )


def _find_and_verify_hits(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig
) -> DataFrame:
    """Join documents to items on seed hash. ``first_word`` is null for hits that fail verification.

    For a given seed, ``posting`` increases with item id, then with position in the item.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    item_seeds = materialize(
        _compute_seed_hashes(
            items.orderBy("item_id", "text"),
            "item_id",
            config,
            lambda hashes: slice(None),
        )
        .filter(col("length") >= config.min_words)
        .toDF("item_id", "item_length", "item_place", "seed", "item_context")
        .withColumn("posting", monotonically_increasing_id())
    )
    bloom_filter = spark.sparkContext.broadcast(_build_bloom_filter(item_seeds))
    doc_seeds = _compute_seed_hashes(
        docs,
        "doc_id",
        config,
        lambda hashes: _probe_bloom_filter(bloom_filter.value, hashes),
    )
    doc_seeds = materialize(doc_seeds.withColumnRenamed("id", "doc_id").drop("length"))
    hits = skew_join(doc_seeds, item_seeds, "seed", spread_by=["doc_id", "place"])
    return _compute_match_bounds(hits, config)


def _select_best_hits(hits: DataFrame) -> DataFrame:
    """Keep the hit with the longest span for each document seed, breaking ties by lowest item id.

    Many items can share a passage, such as an instruction. Packing the rank into one integer lets
    the join task reduce their hits with a hash aggregate, so they are never sorted or shuffled.
    """
    rank = shiftleft(col("first_word") - col("last_word"), _POSTING_BITS) + col(
        "posting"
    )
    cols = "item_id", "alignment", "first_word", "last_word"
    return hits.groupBy("doc_id", "place", "seed").agg(
        *[min_by(c, rank).alias(c) for c in cols]
    )


def _aggregate_overlaps(hits: DataFrame) -> DataFrame:
    return (
        hits.groupBy("doc_id", "item_id", "alignment")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
        )
        .filter(col("first_word").isNotNull())
        .withColumn("item_first_word", col("first_word") - col("alignment"))
        .drop("alignment")
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return one row per overlapping document, benchmark item and alignment.

    ``benchmark`` must have ``item_id`` and ``text`` columns. The output has ``doc_id``,
    ``item_id``, the overlap's ``first_word`` and ``last_word`` in the document, and its
    ``item_first_word``; word positions are zero-based. Items are deduplicated by text, keeping the
    smallest id. Null and empty texts never overlap, duplicate rows count once, and rows with the
    same id (including null) are treated as one document.
    """
    return _aggregate_overlaps(_find_and_verify_hits(docs, benchmark, config))


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_overlaps`` and the longest overlap for every row.

    The longest overlap is reported as ``item_id``, ``first_word`` and ``last_word``, all null for a
    clean document. Ties are broken by smallest item id, then earliest position. A passage shared by
    several items counts once, under the smallest id; ``find_overlaps`` lists it for every item.
    """
    overlap_cols = "item_id", "first_word", "last_word"
    longest = F.min(struct(col("first_word") - col("last_word"), *overlap_cols))
    stats = materialize(
        _aggregate_overlaps(
            _select_best_hits(_find_and_verify_hits(docs, benchmark, config))
        )
        .groupBy(col("doc_id").alias("found_id"))
        .agg(count("*").alias("n_overlaps"), longest.alias("longest"))
    )
    flagged = docs.select("doc_id").join(
        stats, col("doc_id").eqNullSafe(stats.found_id), "left"
    )
    return flagged.select(
        "doc_id",
        col("n_overlaps").isNotNull().alias("contaminated"),
        zeroifnull("n_overlaps").alias("n_overlaps"),
        *[col("longest")[name].alias(name) for name in overlap_cols],
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all input columns."""
    hits = _find_and_verify_hits(docs, benchmark, config)
    verified_counts = hits.groupBy("doc_id").agg(count("first_word").alias("count"))
    contaminated = materialize(verified_counts.filter("count > 0").select("doc_id"))
    return docs.join(
        contaminated, docs["doc_id"].eqNullSafe(contaminated["doc_id"]), "anti"
    )
