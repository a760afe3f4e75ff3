from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from mealmart.llm import queries, simhash, vantage_trees
from mealmart.llm.components import connected_components
from tests.llm.support import (
    documents,
    make_edge_case_texts,
    generate_text,
    find_connected_components,
    table,
)
from tests.support import collect_by_key, make_df, values


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[pos : pos + 4])
        for pos in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    majority_bits = ["01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)]
    return int("".join(majority_bits) or "0", 2)


def reference_groups(fingerprints: list[int], max_distance: int = 4) -> dict[int, int]:
    bits = np.array(fingerprints, np.uint64)
    edges = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance).tolist()
    return find_connected_components(range(len(bits)), edges)


def generate_near_duplicate_fingerprints(count: int, seed: int) -> list[int]:
    """Generate random fingerprints and variants within a small Hamming distance of earlier ones."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 7)))
        fingerprints.append(
            rng.getrandbits(64)
            if rng.random() < 0.4
            else rng.choice(fingerprints) ^ flip_mask
        )
    return fingerprints


def run_grouping(spark, fingerprints: list[int], **options) -> dict[int, int]:
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = make_df(spark, "doc_id long, fingerprint long", enumerate(signed))
    return collect_by_key(
        simhash.group_fingerprints(fingerprints_df, **options), "doc_id", "component_id"
    )


def test_fingerprints_and_groups_match_reference_on_edge_case_texts(spark):
    text = generate_text(random.Random(2), 2000)
    texts = [*make_edge_case_texts(), text, text.upper(), f"{text} more"]
    expected = [reference_simhash(text) for text in texts]
    rows = sorted(simhash.find_near_duplicate_groups(documents(spark, texts)).collect())
    assert [row.fingerprint % 2**64 for row in rows] == expected
    assert {row.doc_id: row.component_id for row in rows} == reference_groups(expected)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 7])
def test_vantage_trees_match_all_pairs_comparison(max_distance):
    fingerprints = generate_near_duplicate_fingerprints(5000, seed=max_distance)
    points = np.array(fingerprints, np.uint64)
    edges = []
    for mask in vantage_trees.block_masks(max_distance):
        edges += enumerate(
            vantage_trees.find_tree_components(points, mask, max_distance).tolist()
        )
    assert find_connected_components(range(5000), edges) == reference_groups(
        fingerprints, max_distance
    )


def test_vantage_tree_prunes_most_comparisons():
    points = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    leaves = vantage_trees.iter_leaves(
        points, vantage_trees.block_masks(4)[0], points, 768
    )
    assert sum(len(leaf) ** 2 for leaf in leaves) < 0.05 * len(points) ** 2


def test_groups_match_reference_with_small_shards(spark, large_tables):
    fingerprints = generate_near_duplicate_fingerprints(3000, seed=9) + [12345] * 1500
    assert run_grouping(spark, fingerprints, shard_size=200) == reference_groups(
        fingerprints
    )


def test_finds_near_duplicates_when_tree_cannot_split_points(spark):
    rng = random.Random(3)
    first_block_mask = int(vantage_trees.block_masks(4)[0])
    same_first_block = [rng.getrandbits(64) & ~first_block_mask for _ in range(60)]
    # Flip two bits in each of the other blocks so only the first tree is required to find these pairs.
    fingerprints = same_first_block + [bits ^ 0b110110 for bits in same_first_block]
    assert run_grouping(spark, fingerprints, shard_size=40) == reference_groups(
        fingerprints
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rng = random.Random(4)
    text_a = generate_text(rng, 50)
    text_b = generate_text(rng, 50)
    rows = [
        (7, text_a),
        (3, text_a),
        (3, text_a),
        (5, text_b),
        (None, text_b),
        (8, None),
        (9, ""),
    ]
    docs_df = documents(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(values(deduped_df, "doc_id"), key=str) == [3, 5, 8, None]
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0


def test_duplicate_id_keeps_group_representative_text(spark, either_size):
    rng = random.Random(8)
    text_a, text_b, text_c = sorted(generate_text(rng, 50) for _ in range(3))
    rows = [
        (1, text_a),
        (5, text_a),
        (5, text_b),
        (7, text_c),
        (7, text_c.upper()),
        (7, text_a),
    ]
    deduped_df = simhash.drop_near_duplicates(documents(spark, rows, 1))
    assert sorted(values(deduped_df, "doc_id", "text")) == [
        (1, text_a),
        (5, text_b),
        (7, text_c.upper()),
    ]


def test_dropping_few_duplicates_does_not_shuffle_text(spark, small_extract, capsys):
    simhash.drop_near_duplicates(
        queries.read_table(spark, small_extract, "documents")
    ).explain()
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "partitioning" not in plan and "Sort" not in plan


def test_connected_components_of_chains_stars_and_cliques(spark, large_tables):
    shuffled_nodes = random.Random(5).sample(range(100, 160), 60)
    edges = [(n, n + 1) for n in range(40)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(9000, n) for n in range(1000, 3000)] + list(
        combinations(range(200, 206), 2)
    )
    degenerate_edges = [(1, 1), (None, 5), (None, None), (1, 0)]
    components_df = connected_components(
        make_df(spark, "one long, other long", edges + degenerate_edges)
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_by_key(components_df, "node", "component") == {
        n: c for n, c in expected.items() if n != c
    }


def test_query_matches_reference_on_sample_data(spark, medium_extract):
    docs = sorted(table(medium_extract, "documents"), key=lambda doc: doc["doc_id"])
    fingerprints = [reference_simhash(doc["text"]) for doc in docs]
    expected = [
        (
            docs[index]["doc_id"],
            f"{fingerprints[index]:016x}",
            docs[root_index]["doc_id"],
        )
        for index, root_index in reference_groups(fingerprints).items()
    ]
    assert sorted(values(queries.simhash_groups(spark, medium_extract))) == expected


def test_guide_points_are_replicated_to_all_partitions_in_batches(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GUIDE_COPIES_PER_RUN", 2)
    rng = random.Random(3)
    originals = [rng.getrandbits(63) for _ in range(250)]
    variants = [original ^ (0b1111 << rng.randrange(59)) for original in originals]
    fingerprints_df = make_df(
        spark, "doc_id long, fingerprint long", list(enumerate(originals + variants))
    )
    groups_df = simhash.group_fingerprints(fingerprints_df, shard_size=200)
    assert sorted(values(groups_df, "doc_id", "component_id")) == [
        (n, n % 250) for n in range(500)
    ]
