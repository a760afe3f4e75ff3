"""SimHash near-duplicate detection using exact search over sharded vantage-point trees.

Fingerprints are deduplicated first, so exact copies collapse to one point. The upper tree levels
partition the points into overlapping shards of bounded size, and a task builds the lower levels of
each shard. Each task emits a spanning forest of the edges it finds instead of all pairs in a group.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from mealmart.llm import vantage_trees
from mealmart.llm.batches import lengths_to_offsets, map_texts, prepare_workers
from mealmart.llm.components import connected_components, with_component
from mealmart.llm.words import get_bytes_and_offsets
from mealmart.operators.skew import skew_join
from mealmart.session import materialize, shuffle_partitions

SHINGLE_WORDS, MAX_DISTANCE, HASH_SEED = 4, 4, 42
SHARD_SIZE = 20_000
# An oversized shard is split by a tree built from a sample of about GUIDE_SIZE of its points. The
# sample affects only shard assignment, never which pairs are found.
GUIDE_SIZE, MIN_GUIDE_LEAF = 2000, 32
GUIDE_COPIES_PER_RUN = 1024


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash and source text index of every shingle."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(word_lists.flatten(), "")
    text_indices = word_lists.value_parent_indices().filter(is_word).to_numpy()
    words = word_lists.flatten().filter(is_word).cast(pa.string())
    word_bytes, word_offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(words, "", " ")
    )

    text_offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    positions = np.arange(len(words))
    text_end = text_offsets[text_indices + 1]
    is_shingle_start = (positions + width <= text_end) | (
        positions == text_offsets[text_indices]
    )
    starts = word_offsets[positions[is_shingle_start]]
    ends = word_offsets[np.minimum(positions + width, text_end)[is_shingle_start]] - 1
    shingles = map(
        word_bytes.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    return np.fromiter(hashes, "<u8", len(starts)), text_indices[is_shingle_start]


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    hashes, text_indices = _hash_shingles(texts, width)
    nonempty_indices, starts, counts = np.unique(
        text_indices, return_index=True, return_counts=True
    )
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in np.arange(64, dtype=np.uint64):
        votes = np.add.reduceat(hashes >> bit & 1, starts)
        fingerprints[nonempty_indices] |= (2 * votes > counts).astype(np.uint64) << bit
    return pa.array(fingerprints.view(np.int64))


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint by strict bitwise majority vote over the shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Text shorter than ``shingle_words``
    words is treated as a single shingle, and null or blank text has fingerprint 0.
    """
    return map_texts(
        text, lambda texts: _compute_fingerprints(texts, shingle_words), "long"
    )


def _to_uint64(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _split_shard_part(points: pa.Table, plan: pa.Table, max_distance: int) -> pa.Table:
    """Assign one part of an oversized shard to the leaves of a tree built from the shard's sample."""
    if not len(points):
        return points.append_column("leaf", pa.array([], pa.int64()))
    mask = vantage_trees.block_masks(max_distance)[points["tree"][0].as_py()]
    sample = np.sort(_to_uint64(plan["guide"][0].values))
    n_parts = plan["parts"][0].as_py()
    leaf_size = max(MIN_GUIDE_LEAF, len(sample) // (2 * n_parts))
    leaves = list(
        vantage_trees.iter_leaves(
            _to_uint64(points["fingerprint"]), mask, sample, leaf_size
        )
    )
    if len(leaves) == 1:
        # No vantage point separates these points, so create one shard per pair of hash buckets.
        buckets = points["draw"].to_numpy() % (3 * n_parts)
        leaves = [
            np.flatnonzero(np.isin(buckets, pair))
            for pair in combinations(range(3 * n_parts), 2)
        ]
    leaf_ids = np.repeat(np.arange(len(leaves)), [len(members) for members in leaves])
    return points.take(np.concatenate(leaves)).append_column("leaf", pa.array(leaf_ids))


def _build_split_plans(sized_points: DataFrame) -> DataFrame:
    """Sample each oversized shard and replicate the sample for each of its parts.

    The initial shards contain the whole corpus, so ranges of parts are repartitioned across tasks
    before the sample is replicated per part.
    """
    is_sampled = pmod(xxhash64("draw"), col("count")) < GUIDE_SIZE
    first = col("first")
    last = col("parts") - 1
    step = lit(GUIDE_COPIES_PER_RUN)
    return (
        sized_points.groupBy("shard", "parts")
        .agg(collect_list(when(is_sampled, col("fingerprint"))).alias("guide"))
        .withColumn("first", explode(sequence(lit(0), last, step)))
        .repartition(shuffle_partitions(sized_points.sparkSession), "shard", "first")
        .withColumn("part", explode(sequence(first, least(first + step - 1, last))))
        .withColumnRenamed("shard", "parent")
    )


def _split(
    points: DataFrame, shard_counts: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Split the shards listed in ``shard_counts``, using about ``shard_size`` points per task."""
    sized_points = skew_join(
        points, shard_counts, "shard", spread_by=["node"]
    ).withColumns(
        {
            "draw": xxhash64("shard", "fingerprint"),
            "parts": ceil(col("count") / shard_size),
        }
    )
    parts = sized_points.select(
        *points.columns, "draw", pmod("draw", "parts").alias("part")
    )
    output_schema = parts.withColumn("leaf", lit(None).cast("long")).schema.toNullable()
    return (
        parts.groupBy("shard", "part")
        .cogroup(_build_split_plans(sized_points).groupBy("parent", "part"))
        .applyInArrow(
            lambda part, plan: _split_shard_part(part, plan, max_distance),
            output_schema,
        )
        .withColumn("shard", xxhash64("shard", "leaf"))
        .select(*points.columns)
    )


def _assign_shards(points: DataFrame, max_distance: int, shard_size: int) -> DataFrame:
    """Replicate points into shards of at most ``shard_size``, co-locating each near-duplicate pair."""
    tree_ids = lit(list(range(len(vantage_trees.block_masks(max_distance)))))
    pending = points.withColumn("tree", explode(tree_ids)).withColumn(
        "shard", xxhash64("tree")
    )
    assigned = pending.limit(0)
    while True:
        oversized = materialize(
            pending.groupBy("shard").count().filter(col("count") > shard_size)
        )
        if oversized.isEmpty():
            return assigned.unionByName(pending)
        within_limit = skew_join(
            pending, oversized, "shard", "anti", spread_by=["node"]
        )
        assigned = assigned.unionByName(within_limit)
        pending = materialize(_split(pending, oversized, max_distance, shard_size))


def _find_shard_edges(shard: pa.Table, max_distance: int) -> pa.Table:
    shard = shard.sort_by("node")
    mask = vantage_trees.block_masks(max_distance)[shard["tree"][0].as_py()]
    nodes = shard["node"].to_numpy()
    roots = nodes[
        vantage_trees.find_tree_components(
            _to_uint64(shard["fingerprint"]), mask, max_distance
        )
    ]
    return pa.table({"node": nodes, "leader": roots}).filter(nodes != roots)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and a 64-bit ``fingerprint``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Duplicate rows are
    preserved. Rows with a null id create no edges and get a null component. Rows with the same id
    but different fingerprints may merge their components.
    ``shard_size`` limits the points a task holds in memory and does not affect the result.
    """
    if not 0 <= max_distance < 64 or shard_size < 16:
        raise ValueError(
            "max_distance must be from 0 to 63, and shard_size at least 16."
        )
    prepare_workers(fingerprints.sparkSession)
    doc_fingerprints = materialize(
        fingerprints.select(col("doc_id").cast("long"), "fingerprint")
    )
    points = materialize(
        doc_fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    edges = (
        _assign_shards(points, max_distance, shard_size)
        .groupBy("tree", "shard")
        .applyInArrow(
            lambda shard: _find_shard_edges(shard, max_distance),
            "node long, leader long",
        )
    )
    components = connected_components(edges)
    groups = with_component(
        points, "node", components, "component", spread_by="fingerprint"
    )
    component_id = when(col("doc_id").isNotNull(), col("component")).alias(
        "component_id"
    )
    grouped = skew_join(
        doc_fingerprints, groups, "fingerprint", "left", spread_by=["doc_id"]
    )
    return grouped.select("doc_id", "fingerprint", component_id)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Null and blank texts form one group. See ``simhash`` and ``group_fingerprints`` for details.
    """
    fingerprints = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(fingerprints, max_distance, shard_size)


def _deduplicate_repeated_ids(
    docs: DataFrame, duplicate_ids: DataFrame, shingle_words: int
) -> DataFrame:
    """Keep the first row matching the ``leading`` fingerprint for each id in ``duplicate_ids``."""
    candidates = docs.select("doc_id", struct("*").alias("row")).join(
        duplicate_ids, "doc_id"
    )
    is_mismatch = simhash("row.text", shingle_words) != col("leading")
    ranked = candidates.withColumn(
        "rank", struct(is_mismatch, "row.text", to_json("row"))
    )
    return (
        ranked.groupBy("doc_id").agg(min_by("row", "rank").alias("row")).select("row.*")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep the full row with the smallest id in each ``find_near_duplicate_groups`` group.

    Ties are broken by lowest fingerprint, then by lowest text. Rows with a null id belong to no
    group and are kept. Documents are joined only against dropped or duplicate ids, so the text is
    not shuffled as long as Spark can broadcast those ids.
    """
    groups = find_near_duplicate_groups(
        docs, shingle_words, max_distance, shard_size
    ).dropna()
    root_fingerprint = when(col("doc_id") == col("component_id"), col("fingerprint"))
    id_stats = groups.groupBy("doc_id").agg(
        count("*").alias("n"), F.min(root_fingerprint).alias("leading")
    )
    flagged_ids = materialize(id_stats.filter("n > 1 OR leading IS NULL").drop("n"))

    has_id = docs["doc_id"].isNotNull()
    unflagged_docs = docs.filter(has_id).join(
        flagged_ids, docs["doc_id"] == flagged_ids["doc_id"], "anti"
    )
    retained = unflagged_docs.union(docs.filter(~has_id))
    duplicate_ids = flagged_ids.dropna()
    return (
        retained
        if duplicate_ids.isEmpty()
        else retained.union(
            _deduplicate_repeated_ids(docs, duplicate_ids, shingle_words)
        )
    )
