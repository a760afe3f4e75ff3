from __future__ import annotations

import math
import random
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mealmart.llm import queries, toxicity
from tests.llm.support import documents, make_edge_case_texts, generate_text, table
from tests.support import make_df, values

LABELS_SCHEMA = "doc_id long, label int"
# Synthetic insults.
INSULTS = ["grobble", "snarf", "blërg", "wazzock"]


def insert_insults(rng: random.Random, text: str) -> str:
    words = text.split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(13)
    clean_texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(1000)]
    return [
        text if i % 8 else insert_insults(rng, text)
        for i, text in enumerate(clean_texts)
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    duplicates = [(n, f"{texts[0]} harmless bystander") for n in range(2000, 2400)]
    labels = [(n, int(n % 8 == 0)) for n in range(800)] + [
        (n, 1) for n, _ in duplicates
    ]
    docs_df = documents(spark, [*enumerate(texts), *duplicates])
    return toxicity.fit_toxicity_model(docs_df, make_df(spark, LABELS_SCHEMA, labels))


def reference_best_segments(
    cumsum: list[int], start: int, stop: int
) -> list[tuple[int, int]]:
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = combinations(range(start, stop + 1), 2)
    candidates = [
        (cumsum[high] - cumsum[low], low - high, low, high) for low, high in spans
    ]
    score, _, low, high = max(candidates, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    return [
        *reference_best_segments(cumsum, start, low),
        (low, high - 1),
        *reference_best_segments(cumsum, high, stop),
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    cumsum = list(accumulate(scores, initial=0))
    positive_idx = [i for i, score in enumerate(scores) if score > 0]
    start_sums = [cumsum[i] for i in positive_idx]
    end_sums = [cumsum[i + 1] for i in positive_idx]
    segments = toxicity.find_maximal_segments(start_sums, end_sums)
    assert [
        (positive_idx[a], positive_idx[b]) for a, b in segments
    ] == reference_best_segments(cumsum, 0, len(scores))


def test_segment_surprisal_decreases_with_text_length():
    null_dist = toxicity.NullDistribution(rate=0.01, decay=1.0)
    short, long, extreme = null_dist.surprise(
        np.array([5, 5, 5000]), np.array([100, 10_000, 100])
    )
    assert short == pytest.approx(-math.log(1 - math.exp(-math.exp(-5))))
    assert 0 < long < short and extreme == pytest.approx(5000)


def test_classifies_held_out_texts(spark, model, texts):
    docs_df = documents(spark, list(enumerate(texts))[800:])
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id") == [n for n in range(800, 1000) if n % 8]


def test_finds_all_toxic_passages_in_long_text(spark, model):
    filler = "é the of and " * 3000
    toxic_passages = ["Grobble, snarf and BLËRG", "wazzock of a snarf"]
    text = f"{filler}{toxic_passages[0]}! {filler}{toxic_passages[1]}"
    _, row = toxicity.score_toxicity(
        documents(spark, ["🙂 first", text], 1), model
    ).collect()
    assert [
        text[passage.start : passage.end] for passage in row.passages
    ] == toxic_passages
    assert row.score >= toxicity.THRESHOLD


def test_duplicate_toxic_texts_do_not_add_benign_words_to_lexicon(model):
    assert (
        set(INSULTS) <= set(model.lexicon.words)
        and "bystander" not in model.lexicon.words
    )


def test_scores_all_edge_case_rows(spark, model):
    rows = [*enumerate(make_edge_case_texts()), *[(None, "snarf " * 50_000)] * 2]
    scores = values(toxicity.score_toxicity(documents(spark, rows), model), "score")
    assert scores[:3] == [0, 0, 0] and max(scores[:-2]) < toxicity.THRESHOLD
    assert toxicity.THRESHOLD < scores[-2] == scores[-1] <= 1
    assert toxicity.score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1), (2, 1)]])
def test_scores_are_zero_with_empty_or_single_class_labels(spark, labels):
    docs_df = documents(spark, ["some words", "?!", None])
    model = toxicity.fit_toxicity_model(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    assert values(toxicity.score_toxicity(docs_df, model), "score") == [0, 0, 0]


def test_held_out_accuracy_on_sample_data(spark, medium_extract):
    labels = {row["doc_id"]: row["toxic"] for row in table(medium_extract, "labels")}
    rows = queries.toxicity_scores(spark, medium_extract).collect()
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row[0] in labels
    ]
    assert (
        len(rows) == len(table(medium_extract, "documents"))
        and np.mean(is_correct) > 0.95
    )
