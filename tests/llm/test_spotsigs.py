from __future__ import annotations

import random
from itertools import combinations, groupby

import pytest
import regex

from mealmart.llm import spotsigs
from tests.llm.support import (
    documents,
    make_edge_case_texts,
    generate_text,
    find_connected_components,
)
from tests.support import collect_by_key, make_df, values

COMMON = {*spotsigs.ANCHOR_WORDS, *spotsigs.STOP_WORDS}


def plain_signatures(text: str | None) -> set[tuple]:
    words = regex.findall(spotsigs.WORD_PATTERN, (text or "").lower())
    anchor_chains = {
        (
            word,
            *[
                next_word
                for next_word in words[pos + 1 : pos + 60]
                if next_word not in COMMON
            ][:6:2],
        )
        for pos, word in enumerate(words)
        if word in spotsigs.ANCHOR_WORDS
    }
    signatures = {chain for chain in anchor_chains if len(chain) > 1}
    fallback_chains = [
        (word, *words[pos + 1 : pos + 7 : 2]) for pos, word in enumerate(words)
    ]
    for is_common, run in groupby(fallback_chains, lambda chain: chain[0] in COMMON):
        if len(run_chains := list(run)) > 32 and not is_common:
            signatures.update(run_chains)
    return signatures or set(fallback_chains)


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


def generate_text_variants(rng: random.Random, count: int) -> list[str]:
    """Generate random texts and deliberately truncated or corrupted copies of earlier ones."""
    texts = [generate_text(rng, 200)]
    while len(texts) < count:
        words = rng.choice(texts).split()
        truncated = words[: rng.randint(len(words) * 4 // 5, len(words))]
        variant = " ".join(
            "other" if rng.random() < 0.02 else word for word in truncated
        )
        texts.append(
            variant if rng.random() < 0.85 else generate_text(rng, rng.randint(10, 300))
        )
    return texts


def test_signature_counts_match_reference_on_edge_case_texts(spark):
    texts = [
        text for text in make_edge_case_texts() if "\u088f" not in (text or "")
    ] + ["the of the", "a b"]
    signatures = collect_by_key(
        spotsigs.fingerprint(documents(spark, texts)), "doc_id", "signatures"
    )
    assert [len(signatures[n]) for n in range(len(texts))] == [
        len(plain_signatures(t)) for t in texts
    ]


def test_fingerprint_ignores_navigation_boilerplate(spark):
    article = "The ferry was late again, leaving forty commuters stranded outside town yesterday."
    texts = [
        article,
        f"Home | News | Login\n{article.upper()}\nShare Print",
        f"A dog. {article}",
    ]
    fingerprints = values(spotsigs.fingerprint(documents(spark, texts)), "fingerprint")
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]


def test_long_span_without_common_words_produces_signatures(spark):
    table_text = " | ".join(f"cell{i}" for i in range(100))
    pairs = [
        (table_text, f"{table_text[:length]} is the end")
        for length in (250, 280, 290, 500)
    ]
    similarity_df = spotsigs.compare_texts(
        make_df(spark, "text string, cut string", pairs), ["cut"], 0.01
    )
    expected = [jaccard(*map(plain_signatures, pair)) for pair in pairs]
    assert (
        values(similarity_df, "near_cut") == expected
        and expected[0] == 0 < expected[-1]
    )


@pytest.mark.parametrize("threshold", [0.05, 0.5, 1.0])
def test_pruning_keeps_all_pairs_at_or_above_threshold(spark, threshold):
    pairs = list(
        combinations(
            [None, "", "x", "x", *generate_text_variants(random.Random(8), 20)], 2
        )
    )
    pairs_df = make_df(
        spark, "text string, other string, near_other int", [(*p, 7) for p in pairs]
    )
    for row in spotsigs.compare_texts(pairs_df, ["other"], threshold).collect():
        similarity = jaccard(plain_signatures(row.text), plain_signatures(row.other))
        assert row.near_other == (similarity if similarity >= threshold else 0)
        assert (row.fingerprint == row.other_fingerprint) == (similarity == 1)


def test_groups_match_all_pairs_comparison(spark):
    texts = [None, "?", *generate_text_variants(random.Random(9), 150)]
    signatures = [plain_signatures(text) for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if jaccard(signatures[a], signatures[b]) >= 0.8
    ]
    expected = [*find_connected_components(ids, edges).items(), (2, 2), (None, None)]
    docs_df = documents(spark, [*enumerate(texts), (2, texts[2]), (None, texts[2])])
    actual = values(spotsigs.find_similar_groups(docs_df), "doc_id", "group_id")
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_handles_empty_input(spark):
    assert spotsigs.find_similar_groups(documents(spark, [])).count() == 0
