"""SpotSigs fingerprints (Theobald et al., 2008), using only built-in Spark SQL functions.

Articles and auxiliary verbs are common in prose but rare in boilerplate such as menus and ads. A
signature is one such anchor word plus a chain of the content words after it, and a text's
fingerprint is its set of signatures. Sets of very different sizes cannot be similar, so they are
partitioned by size, and Jaccard similarity is computed only for the same or adjacent partitions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_prepend,
    ceil,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from mealmart.llm.components import connected_components, with_component
from mealmart.llm.expressions import evaluate_once, coalesce_empty
from mealmart.operators.skew import skew_join
from mealmart.session import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Articles and auxiliary verbs of English, German, Spanish and French.
ANCHOR_WORDS = """
    a an the this that is are was were be been has have had can will do does did
    der die das den dem ein eine ist sind war hat wird
    el la los las un una es son está fue
    le les une des du est sont était
""".split()
# Conjunctions, prepositions and pronouns of the same languages, skipped when building chains.
STOP_WORDS = """
    and or but not of to in on at by for with from as it
    und oder nicht von zu im mit auf für als sich
    y o no de del en con por para que se su al
    et ou pas à au dans sur avec pour par qui
""".split()
# Tolerance on pruning bounds, so that rounding errors never drop a pair exactly at the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class ChainConfig:
    """Chain settings: take every ``spacing``-th content word after an anchor, ``length`` times.

    In a run of more than ``max_gap`` consecutive content words, such as a table or a passage in
    another language, every word is treated as an anchor.
    """

    length: int = 3
    spacing: int = 2
    max_gap: int = 32
    anchors: tuple[str, ...] = tuple(ANCHOR_WORDS)
    fillers: tuple[str, ...] = tuple(STOP_WORDS)


def compute_signatures(
    text: Column | str, config: ChainConfig = ChainConfig()
) -> Column:
    """Return the sorted, distinct 64-bit signatures of a text.

    Chains truncated by the end of the text are included. If a text yields no chains, every word is
    treated as an anchor, so the result is empty only for text that is null or has no words.
    """
    stop_words = sorted({*config.anchors, *config.fillers})

    def hash_chain(anchor: Column, words: Column, start: Column) -> Column:
        offsets = range(0, config.length * config.spacing, config.spacing)
        return xxhash64(anchor, *[get(words, start + offset) for offset in offsets])

    def hash_anchor_chains(
        words: Column, stop_positions: Column, content_words: Column
    ) -> Column:
        def hash_if_anchor(pos: Column, n_preceding_stop_words: Column) -> Column:
            content_index = pos - n_preceding_stop_words
            has_chain = words[pos].isin(*config.anchors) & (
                content_index < F.size(content_words)
            )
            return when(has_chain, hash_chain(words[pos], content_words, content_index))

        return array_compact(transform(stop_positions, hash_if_anchor))

    def hash_chains_in_range(words: Column, first: Column, last: Column) -> Column:
        return transform(
            sequence(first, last), lambda pos: hash_chain(words[pos], words, pos + 1)
        )

    def hash_long_gaps(words: Column, stop_positions: Column) -> Column:
        def hash_gap(prev_pos: Column, next_pos: Column) -> Column:
            is_long = next_pos - prev_pos - 1 > config.max_gap
            return when(
                is_long, hash_chains_in_range(words, prev_pos + 1, next_pos - 1)
            )

        gap_bounds = array_prepend(stop_positions, -1), array_append(
            stop_positions, F.size(words)
        )
        return flatten(array_compact(zip_with(*gap_bounds, hash_gap)))

    def extract_signatures(words: Column) -> Column:
        content_words = F.filter(words, lambda word: ~word.isin(stop_words))
        stop_positions = array_compact(
            transform(words, lambda w, pos: when(w.isin(stop_words), pos))
        )

        def combine_signatures(stop_positions: Column) -> Column:
            anchor_signatures = evaluate_once(
                content_words,
                lambda content: hash_anchor_chains(words, stop_positions, content),
            )
            return concat(anchor_signatures, hash_long_gaps(words, stop_positions))

        def apply_fallback(signatures: Column) -> Column:
            fallback = hash_chains_in_range(words, lit(0), F.size(words) - 1)
            return when(
                (F.size(signatures) == 0) & (F.size(words) > 0), fallback
            ).otherwise(signatures)

        return evaluate_once(
            evaluate_once(stop_positions, combine_signatures), apply_fallback
        )

    words = regexp_extract_all(lower(coalesce_empty(text)), lit(WORD_PATTERN), 0)
    return sort_array(array_distinct(evaluate_once(words, extract_signatures)))


def hash_signature_set(signature_set: Column) -> Column:
    """Return a SHA-256 digest that uniquely identifies a signature set."""
    return sha2(concat_ws(",", signature_set.cast("array<string>")), 256)


def size_partition(size: Column, threshold: float) -> Column:
    """Partition by size so sets meeting ``threshold`` fall in the same or adjacent partitions."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    return floor(log(greatest(size, lit(1))) / (_EPSILON - math.log(threshold)))


def pruned_jaccard(left: Column, right: Column, threshold: float) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if it is below ``threshold``.

    The intersection is computed only for pairs that pass the partition and size ratio checks. Two
    empty sets are equal, so their similarity is 1.
    """
    sizes = F.size(left), F.size(right)
    min_size = least(*sizes)
    max_size = greatest(*sizes)
    jaccard = evaluate_once(
        F.size(array_intersect(left, right)), lambda n: n / (min_size + max_size - n)
    )
    return (
        when(max_size == 0, 1.0)
        .when(
            size_partition(max_size, threshold)
            > size_partition(min_size, threshold) + 1,
            0.0,
        )
        .when(min_size / max_size < threshold, 0.0)
        .otherwise(
            evaluate_once(
                jaccard, lambda value: when(value >= threshold, value).otherwise(0.0)
            )
        )
    )


def fingerprint(docs: DataFrame, config: ChainConfig = ChainConfig()) -> DataFrame:
    """Return ``doc_id``, ``signatures`` and their ``fingerprint`` digest for every input row."""
    signature_sets = docs.select(
        "doc_id", compute_signatures("text", config).alias("signatures")
    )
    return signature_sets.withColumn(
        "fingerprint", hash_signature_set(col("signatures"))
    )


def compare_texts(
    df: DataFrame,
    other_cols: list[str],
    threshold: float,
    config: ChainConfig = ChainConfig(),
) -> DataFrame:
    """Compare each row's ``text`` with the text in each of ``other_cols``.

    Adds ``fingerprint`` and, for each compared column, ``<name>_fingerprint`` and the similarity
    ``near_<name>``, replacing existing columns with those names. Similarities below ``threshold``
    are reported as 0.
    """

    def compare_sets(signature_sets: Column) -> Column:
        fields = [hash_signature_set(signature_sets[0]).alias("fingerprint")]
        for index, name in enumerate(other_cols, start=1):
            fields.append(
                hash_signature_set(signature_sets[index]).alias(f"{name}_fingerprint")
            )
            fields.append(
                pruned_jaccard(
                    signature_sets[0], signature_sets[index], threshold
                ).alias(f"near_{name}")
            )
        return struct(*fields)

    signature_sets = transform(
        array("text", *other_cols), lambda text: compute_signatures(text, config)
    )
    result_cols = inline(array(evaluate_once(signature_sets, compare_sets)))
    return df.drop(*df.select(result_cols).columns).select("*", result_cols)


def _build_prefix_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Index each set by its rarest signatures, in its own size partition and the next.

    Any two sets that meet the threshold share a prefix signature, and therefore a ``bucket``.
    """
    size = F.size("signatures").alias("size")
    postings = signature_sets.select(
        "node", size, explode("signatures").alias("signature")
    )
    frequencies = postings.groupBy("signature").count()
    postings_with_counts = skew_join(
        postings, frequencies, "signature", spread_by=["node"]
    )
    frequency_rank = row_number().over(
        Window.partitionBy("node").orderBy("count", "signature")
    )
    prefix_length = col("size") - ceil(col("size") * (threshold - _EPSILON)) + 1
    partition = size_partition(col("size"), threshold)
    return (
        postings_with_counts.withColumn("rarity", frequency_rank)
        .filter((col("rarity") <= prefix_length) & (col("count") > 1))
        .withColumn("partition", explode(array(partition, partition + 1)))
        .select("node", "size", xxhash64("signature", "partition").alias("bucket"))
    )


def _filter_similar_pairs(
    candidates: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose Jaccard similarity meets ``threshold``."""
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    pairs = materialize(
        candidates.filter("node != other").select(*endpoints).distinct()
    )
    right_sets = signature_sets.select(
        col("node").alias("other"), col("signatures").alias("theirs")
    )
    pairs_with_left = skew_join(
        pairs, signature_sets.select("node", "signatures"), "node", spread_by=["other"]
    )
    pairs_with_sets = skew_join(
        pairs_with_left, right_sets, "other", spread_by=["node"], sample_from=pairs
    )
    is_similar = pruned_jaccard(col("signatures"), col("theirs"), threshold) > 0
    return materialize(pairs_with_sets.filter(is_similar).select("node", "other"))


def _find_similarity_edges(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Return enough edges between distinct sets to connect every similar pair.

    Each set is first compared with the smallest node in each of its buckets, which connects a large
    cluster of near duplicates at linear cost. Only sets outside a bucket's largest component then
    probe that bucket.
    """
    index = materialize(_build_prefix_index(signature_sets, threshold))
    leaders = index.groupBy("bucket").agg(F.min("node").alias("other"))
    leader_edges = _filter_similar_pairs(
        skew_join(index, leaders, "bucket", spread_by=["node"]),
        signature_sets,
        threshold,
    )

    components = connected_components(leader_edges)
    index = materialize(
        with_component(index, "node", components, "group", spread_by="bucket")
    )
    largest_groups = index.groupBy("bucket", "group").count().groupBy("bucket")
    largest_groups = largest_groups.agg(
        F.max(struct("count", "group"))["group"].alias("crowd")
    )
    minority_postings = skew_join(
        index, largest_groups, "bucket", spread_by=["node"]
    ).filter("`group` != crowd")
    probes = minority_postings.select("bucket", "node", "size", "group")
    probes = probes.toDF("bucket", "other", "other_size", "other_group")
    size_ratio = least("size", "other_size") / greatest("size", "other_size")
    bucket_pairs = skew_join(index, probes, "bucket", spread_by=["node"])
    candidates = bucket_pairs.filter(
        (col("group") != col("other_group")) & (size_ratio >= threshold)
    )
    return leader_edges.union(
        _filter_similar_pairs(candidates, signature_sets, threshold)
    )


def find_similar_groups(
    docs: DataFrame, threshold: float = 0.8, config: ChainConfig = ChainConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``group_id`` for every row of ``docs``.

    Documents are connected if the Jaccard similarity of their signatures is at least ``threshold``,
    and ``group_id`` is the smallest ``doc_id`` in the connected component. Texts without words form
    one group. Duplicate rows are preserved. Rows with a null id create no edges and get a null group.
    """
    doc_fingerprints = materialize(fingerprint(docs, config))
    signature_sets = materialize(
        doc_fingerprints.filter(col("doc_id").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), F.first("signatures").alias("signatures"))
    )
    components = connected_components(_find_similarity_edges(signature_sets, threshold))
    nodes = signature_sets.select("fingerprint", "node")
    groups = with_component(nodes, "node", components, "group", spread_by="fingerprint")
    grouped = skew_join(
        doc_fingerprints.drop("signatures"),
        groups,
        "fingerprint",
        "left",
        spread_by=["doc_id"],
    )
    group_id = when(col("doc_id").isNotNull(), col("group")).alias("group_id")
    return grouped.select("doc_id", "fingerprint", group_id)
