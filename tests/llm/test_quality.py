from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from mealmart.llm import quality, queries
from mealmart.llm.training import get_labelled_texts
from tests.llm.support import documents, make_edge_case_texts, generate_text, table
from tests.support import make_df, values

LABELS_SCHEMA = "doc_id long, label int"


def corrupt_text(rng: random.Random, text: str) -> str:
    """Simulate low-quality text by uppercasing, inserting symbols or repeating words."""
    words = text.split()
    return rng.choice(
        [text.upper(), "$$$ ".join(words), " ".join(words[:2] * len(words))]
    )


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(12)
    clean_texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(300)]
    return [
        text if i % 3 else corrupt_text(rng, text) for i, text in enumerate(clean_texts)
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, int(n % 3 > 0)) for n in range(200)])
    return quality.fit_quality_model(documents(spark, texts), labels_df)


def test_text_statistics_match_known_values():
    row = quality.compute_text_statistics(
        pa.array(["other", "Go go go go, élan!", ""])
    )[1]
    stats = dict(zip(quality.STATISTICS, row, strict=True))
    assert stats["log_words"] == pytest.approx(np.log(5))
    assert (stats["short_words"], stats["commonest_word"]) == (0.8, 0.6)
    assert (stats["doubled_words"], stats["repeated_trigrams"]) == (0.6, 0.2)
    assert (
        stats["symbol_characters"]
        == stats["capital_characters"]
        == pytest.approx(18**-0.5)
    )


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    features = quality.FourierFeatures(
        np.zeros(3), np.ones(3), rng.normal(size=(3, 5000))
    )
    points = rng.normal(size=(20, 3))
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert features(points) @ features(points).T == pytest.approx(1 + kernel, abs=0.05)


def test_distributed_fit_matches_single_node_ridge_solution(model, texts):
    design_matrix = model.features(
        quality.compute_text_statistics(pa.array(texts[:200]))
    )
    residuals = (np.arange(200) % 3 > 0) - design_matrix @ model.weights
    assert design_matrix.T @ residuals == pytest.approx(0.1 * model.weights, abs=1e-8)
    assert (np.diff(model.probabilities) >= 0).all()


def test_classifies_held_out_texts(spark, model, texts):
    docs_df = documents(spark, list(enumerate(texts))[200:])
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id") == [n for n in range(200, 300) if n % 3]


def test_scores_all_edge_case_rows(spark, model):
    rows = [
        *enumerate(make_edge_case_texts()),
        (None, "same text"),
        (5, "same text"),
        (5, "same text"),
    ]
    scores = values(quality.score_quality(documents(spark, rows), model), "score")
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert scores[:3] == [0, 0, 0] and len(set(scores[-3:])) == 1
    assert quality.score_quality(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "labels, kept", [([], 2), ([(0, 1)], 2), ([(0, 0), (1, 0)], 0)]
)
def test_handles_empty_or_single_class_labels(spark, labels, kept):
    docs_df = documents(spark, ["some words", "other words here"])
    model = quality.fit_quality_model(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    assert quality.drop_low_quality(docs_df, model).count() == kept


def test_training_set_handles_edge_case_labels_and_respects_max_rows(spark):
    docs_df = documents(spark, [None, *["text"] * 99])
    edge_case_labels = [
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (4, 0),
        (4, 0),
        (500, 1),
    ]
    labelled_df = get_labelled_texts(
        docs_df, make_df(spark, LABELS_SCHEMA, edge_case_labels), max_rows=10
    )
    assert sorted(values(labelled_df, "doc_id", "label")) == [(1, 1), (4, 0)]
    all_labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in range(1, 100)]
    )
    assert get_labelled_texts(docs_df, all_labels_df, max_rows=30).count() == 30


def test_held_out_accuracy_on_sample_data(spark, medium_extract):
    labels = {row["doc_id"]: row["quality"] for row in table(medium_extract, "labels")}
    rows = queries.quality_scores(spark, medium_extract).collect()
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row[0] in labels
    ]
    assert (
        len(rows) == len(table(medium_extract, "documents"))
        and np.mean(is_correct) > 0.96
    )
    train_ids = values(
        queries.read_training_labels(spark, medium_extract, "quality"), "doc_id"
    )
    assert not {row.doc_id for row in rows if row.held_out} & set(train_ids)
