"""Text quality classifier: kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training reduces
to one linear system whose normal equations are aggregated across partitions. Isotonic regression
then maps scores to probabilities. It is fitted on leave-one-out scores, which have a closed form
for ridge regression, so no separate calibration set is needed.

A score depends only on the text. Null or blank text scores 0.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, stddev_pop, zeroifnull

from mealmart.llm.batches import map_texts, to_list_array, to_matrix
from mealmart.llm.training import MAX_TRAINING_ROWS, get_labelled_texts
from mealmart.llm.words import CharClass, TokenizedTexts
from mealmart.session import materialize, short_lived_intermediates

THRESHOLD = 0.5
STATISTICS = (
    "log_words",
    "log_word_length",
    "short_words",
    "vocabulary_growth",
    "commonest_word",
    "doubled_words",
    "repeated_trigrams",
    *(f"{kind.name.lower()}_characters" for kind in CharClass),
)
# Clip standardized statistics so that outliers stay close to the range seen in training.
MAX_DEVIATIONS = 6.0
CALIBRATION_STEPS = 200
# Weight of the raw ridge score, blended in to preserve ranking where the isotonic curve is flat.
TIE_BREAK = 1e-3


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of language-independent ``STATISTICS`` for each text."""
    words = TokenizedTexts(texts)
    n_words = np.maximum(words.counts, 1)

    def mean_per_word(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, minlength=len(texts)) / n_words

    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    text_indices, _, term_counts = words.tally()
    max_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_repeats, text_indices, term_counts - 1)
    is_consecutive_repeat = (np.diff(words.codes) == 0) & (np.diff(words.owner) == 0)

    # Pack the text index into the high bits, so one sort groups duplicate trigrams within each text.
    positions, hashes = words.grams(range(3))
    trigram_keys = np.sort(words.owner[positions] << 40 | (hashes >> 24).view(np.int64))
    char_counts = words.characters_by_kind()
    return np.column_stack(
        [
            np.log(n_words),
            np.log1p(mean_per_word(words.owner, word_lengths)),
            mean_per_word(words.owner[word_lengths <= 3]),
            np.log1p(np.bincount(text_indices, minlength=len(texts)))
            / np.log1p(n_words),
            max_word_repeats / n_words,
            mean_per_word(words.owner[1:][is_consecutive_repeat]),
            mean_per_word(trigram_keys[1:][np.diff(trigram_keys) == 0] >> 40),
            np.sqrt(
                char_counts / np.maximum(char_counts.sum(axis=1, keepdims=True), 1)
            ),
        ]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map whose dot products approximate a Gaussian kernel plus one."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = ((statistics - self.mean) / self.deviation).clip(
            -MAX_DEVIATIONS, MAX_DEVIATIONS
        )
        angles = z_scores @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Fitted quality classifier. It takes tens of kilobytes regardless of training set size."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is high quality."""
        return map_texts(text, self._score_chunk, "double")

    def _score_chunk(self, texts: pa.Array) -> pa.Array:
        raw_scores = self.features(compute_text_statistics(texts)) @ self.weights
        calibrated = np.interp(raw_scores, self.ridge_scores, self.probabilities)
        scores = (1 - TIE_BREAK) * calibrated + TIE_BREAK * raw_scores.clip(0, 1)
        is_blank = pc.equal(pc.ascii_trim_whitespace(texts), "")
        return pc.if_else(is_blank, 0.0, scores.clip(0, 1).round(9))


def _sample_fourier_features(
    train_df: DataFrame, n_frequencies: int, bandwidth: float, seed: int
) -> FourierFeatures:
    columns = [col("statistics")[index] for index in range(len(STATISTICS))]
    moments = [
        array(*[zeroifnull(agg_fn(c)) for c in columns]) for agg_fn in (avg, stddev_pop)
    ]
    mean, stddev = map(np.array, train_df.agg(*moments).first())
    frequencies = (
        np.random.default_rng(seed).normal(size=(len(columns), n_frequencies))
        / bandwidth
    )
    # Floor the standard deviation so a near-constant statistic does not make unseen texts outliers.
    return FourierFeatures(mean, np.maximum(stddev, 0.05), frequencies)


def _build_design_matrix(
    batch: pa.RecordBatch, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    return (
        features(to_matrix(batch["statistics"], len(STATISTICS))),
        batch["label"].to_numpy(),
    )


def _compute_normal_equations(
    train_df: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute X'X and X'y per partition, then sum them element-wise across partitions."""
    shape = features.size, features.size + 1

    def compute_partial_sums(batches):
        total = np.zeros(shape)
        for batch in batches:
            design, labels = _build_design_matrix(batch, features)
            total += design.T @ np.column_stack([design, labels])
        flat_indices = np.flatnonzero(np.triu(total))
        yield pa.record_batch(
            {"cell": flat_indices, "value": total.ravel()[flat_indices]}
        )

    partial_sums = train_df.mapInArrow(compute_partial_sums, "cell long, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    upper = np.zeros(shape)
    upper.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return upper[:, :-1] + np.triu(upper[:, :-1], 1).T, upper[:, -1]


def _fit_isotonic_calibration(
    train_df: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the breakpoints of an isotonic fit from leave-one-out ridge scores to positive rates."""

    def compute_leave_one_out_scores(batches):
        for batch in batches:
            design, labels = _build_design_matrix(batch, features)
            leverage = (design @ gram_inverse * design).sum(axis=1)
            scores = (design @ weights - leverage * labels) / (1 - leverage)
            yield pa.record_batch({"score": scores.clip(-1, 2), "label": labels})

    score_bin = F.round(col("score") * CALIBRATION_STEPS) / CALIBRATION_STEPS
    binned_scores = materialize(
        train_df.mapInArrow(compute_leave_one_out_scores, "score double, label int")
        .groupBy(score_bin.alias("features"))
        .agg(avg("label").alias("label"), count("*").alias("weight"))
    )
    calibrator = IsotonicRegression(weightCol="weight").fit(binned_scores)
    return calibrator.boundaries.toArray(), calibrator.predictions.toArray()


@short_lived_intermediates()
def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    frequencies: int = 128,
    bandwidth: float = 5.0,
    penalty: float = 0.1,
    max_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> QualityModel:
    """Fit a classifier on at most ``max_rows`` documents labelled high (1) or low (0) quality.

    ``bandwidth`` is the kernel width in standard deviations, and ``penalty`` is the L2
    regularization strength. If ``labels`` has only one class, the model predicts that class.
    With no labelled documents, every non-blank text passes.
    """
    statistics = map_texts(
        "text",
        lambda texts: to_list_array(compute_text_statistics(texts)),
        "array<double>",
    )
    labelled = get_labelled_texts(docs, labels, max_rows)
    train_df = materialize(labelled.select(statistics.alias("statistics"), "label"))
    features = _sample_fourier_features(train_df, frequencies, bandwidth, seed)
    if train_df.isEmpty():
        return QualityModel(features, np.zeros(features.size), np.zeros(1), np.ones(1))

    gram, moments = _compute_normal_equations(train_df, features)
    # Avoid ``inv``: OpenBLAS's threaded LU can deadlock in a process that has forked the JVM.
    gram_inverse = np.linalg.pinv(
        gram + penalty * np.eye(features.size), hermitian=True
    )
    weights = gram_inverse @ moments
    return QualityModel(
        features,
        weights,
        *_fit_isotonic_calibration(train_df, features, weights, gram_inverse),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, including duplicates and null ids."""
    return docs.select("doc_id", model.score("text").alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
):
    """Keep rows scoring at least ``threshold``, with all their columns. Requires no shuffle."""
    return docs.filter(model.score("text") >= threshold)
