"""Detect toxic passages using maximal-scoring segments and extreme-value statistics.

1. Each word is scored by its log-odds in toxic versus clean documents, under a Dirichlet
   prior. Words with low log-odds are pooled and share one slightly negative score.
2. One pass over a text finds all its maximal-scoring segments (Ruzzo and Tompa, 1999).
3. In ``n`` clean words, about ``K n exp(-lambda s)`` segments reach a score ``s`` by chance
   (Karlin and Altschul, 1990). With both constants fitted on clean documents, this gives each
   segment a p-value adjusted for text length.
4. A text's p-values are combined into an evidence score, which Platt scaling maps to a probability.

Steps 3 and 4 are fitted on leave-one-out scores, which exclude each training document's own counts.
A score depends only on the text. Null texts and texts without words score 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    greatest,
    length,
    lit,
    log1p,
    size,
    xxhash64,
    zeroifnull,
)

from mealmart.llm.batches import (
    lengths_to_offsets,
    iter_chunk_slices,
    map_texts,
    sanitize_text,
)
from mealmart.llm.training import MAX_TRAINING_ROWS, get_labelled_texts
from mealmart.llm.words import TokenizedTexts
from mealmart.session import materialize, short_lived_intermediates

THRESHOLD = 0.7
SIGNIFICANCE = 0.05
# The pooled score must be negative, or a single segment would span each text.
MAX_POOLED_SCORE = -0.005
EVIDENCE_STEPS = 50
# Longer tokens are treated as data rather than words. Pooling them bounds the model size.
MAX_WORD_LENGTH = 64
PASSAGE_TYPE = "struct<start long, end long, score double, p_value double>"


def find_maximal_segments(
    start_sums: Sequence[float], end_sums: Sequence[float]
) -> list[tuple[int, int]]:
    """Return the first and last index of every maximal-scoring segment, in linear time.

    The inputs are the cumulative sums before and after each item with a positive score.
    """
    # Each segment also points to the nearest previous one with a lower starting sum.
    segments: list[tuple[int, int, int]] = []
    for last in range(len(start_sums)):
        first, previous = last, len(segments) - 1
        while True:
            while (
                previous >= 0 and start_sums[segments[previous][0]] >= start_sums[first]
            ):
                previous = segments[previous][2]
            if previous < 0 or end_sums[segments[previous][1]] >= end_sums[last]:
                break
            merge_from = previous
            first, _, previous = segments[merge_from]
            del segments[merge_from:]
        segments.append((first, last, previous))
    return [(first, last) for first, last, _ in segments]


class Segments(NamedTuple):
    """Ordered segments of a chunk of texts; ``first`` and ``last`` index the chunk's words."""

    owner: np.ndarray
    first: np.ndarray
    last: np.ndarray
    scores: np.ndarray


@dataclass
class Lexicon:
    """Toxic and clean document frequencies of each discriminative word, with their priors."""

    words: list[str]
    toxic: np.ndarray
    clean: np.ndarray
    toxic_prior: float
    clean_prior: float
    min_log_odds: float
    pooled_score: float

    @cached_property
    def _index(self) -> dict[str, int]:
        return {word: index for index, word in enumerate(self.words)}

    def word_scores(
        self, words: TokenizedTexts, training_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Score each word. Pass ``training_labels`` for leave-one-out scores on training texts."""
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        lexicon_ids = np.fromiter(
            map(self._index.get, vocabulary, repeat(-1)), np.int64
        )[words.codes]
        matched = np.flatnonzero(lexicon_ids >= 0)
        toxic = self.toxic[lexicon_ids[matched]]
        clean = self.clean[lexicon_ids[matched]]
        if training_labels is not None:
            word_labels = training_labels[words.owner[matched]]
            toxic = toxic - word_labels
            clean = clean - (1 - word_labels)
        log_odds = np.log1p(toxic / self.toxic_prior) - np.log1p(
            clean / self.clean_prior
        )
        scores = np.full(len(lexicon_ids), self.pooled_score)
        scores[matched] = np.where(
            log_odds >= self.min_log_odds, log_odds, self.pooled_score
        )
        return scores

    def segments(
        self, words: TokenizedTexts, training_labels: np.ndarray | None = None
    ) -> Segments:
        scores = self.word_scores(words, training_labels)
        prefix_sums = np.concatenate([[0], np.cumsum(scores)])
        positive = np.flatnonzero(scores > 0)
        start_sums = prefix_sums[positive].tolist()
        end_sums = prefix_sums[positive + 1].tolist()
        spans = [
            (start + first, start + last)
            for start, stop in pairwise(
                np.unique(np.searchsorted(positive, words.bounds)).tolist()
            )
            for first, last in find_maximal_segments(
                start_sums[start:stop], end_sums[start:stop]
            )
        ]
        first, last = positive[np.array(spans, np.int64).reshape(-1, 2).T]
        return Segments(
            words.owner[first], first, last, prefix_sums[last + 1] - prefix_sums[first]
        )


@dataclass(frozen=True)
class NullDistribution:
    """Segment distribution in clean text: the rate per word (K) and score decay (lambda)."""

    rate: float
    decay: float

    def surprise(self, scores: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return each score's negative log Gumbel p-value for a clean text of the given length."""
        log_expected = np.log(self.rate * n_words) - self.decay * scores
        exact = -np.log(-np.expm1(-np.exp(np.maximum(log_expected, -30))))
        return np.maximum(exact, -log_expected)

    def evidence(
        self, scores: np.ndarray, text_indices: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        """Return ``log1p`` of the total segment surprisal for each text."""
        surprisal = self.surprise(scores, n_words[text_indices])
        return np.log1p(np.bincount(text_indices, surprisal, minlength=len(n_words)))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    chance: NullDistribution
    slope: float
    intercept: float

    def assess(self, text: Column | str) -> Column:
        """Return a struct column with a text's toxicity probability and significant passages."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return_type = f"struct<score double, passages array<{PASSAGE_TYPE}>>"
        return map_texts(
            text, lambda texts: broadcast_model.value.assess_chunk(texts), return_type
        )

    def assess_chunk(self, texts: pa.Array) -> pa.StructArray:
        words = TokenizedTexts(texts)
        segments = self.lexicon.segments(words)
        evidence = self.chance.evidence(segments.scores, segments.owner, words.counts)
        scores = np.where(
            words.counts > 0, _sigmoid(self.slope * evidence + self.intercept), 0.0
        )

        p_values = np.exp(
            -self.chance.surprise(segments.scores, words.counts[segments.owner])
        )
        fields = (
            *words.character_span(segments.first, segments.last),
            segments.scores.round(6),
            p_values,
        )
        is_significant = p_values <= SIGNIFICANCE
        passages = pa.ListArray.from_arrays(
            lengths_to_offsets(
                np.bincount(segments.owner[is_significant], minlength=len(texts))
            ).astype(np.int32),
            pa.StructArray.from_arrays(
                fields, ["start", "end", "score", "p_value"]
            ).filter(is_significant),
        )
        return pa.StructArray.from_arrays(
            [scores.round(9), passages], ["score", "passages"]
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _map_training_chunks(training_df: DataFrame, map_chunk, schema: str) -> DataFrame:
    """Build a DataFrame from the columns ``map_chunk(words, labels)`` returns for each chunk."""

    def map_batches(batches):
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                words = TokenizedTexts(batch["text"][chunk])
                labels = batch["label"][chunk].to_numpy()
                yield pa.record_batch(map_chunk(words, labels))

    return training_df.mapInArrow(map_batches, schema)


def _compute_minhash(texts: pa.Array) -> pa.Array:
    """Return the MinHash of each text's word trigrams, which near-duplicates usually share."""
    words = TokenizedTexts(texts)
    positions, hashes = words.grams(range(3))
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, words.owner[positions], hashes.view(np.int64))
    return pa.array(min_hashes, mask=words.counts < 3)


def _deduplicate_training_texts(labelled_df: DataFrame) -> DataFrame:
    """Keep one text per MinHash and label, or every word of a duplicated insult would look toxic.

    The selected ids are bounded by the cap on labelled rows, so they are safe to broadcast.
    """
    dedup_key = coalesce(
        map_texts("text", _compute_minhash, "long"), xxhash64("text")
    ).alias("family")
    duplicate_groups = labelled_df.select("doc_id", "label", dedup_key).groupBy(
        "family", "label"
    )
    selected_ids = materialize(
        duplicate_groups.agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    )
    texts = labelled_df.join(broadcast(selected_ids), "doc_id", "semi")
    return texts.select(sanitize_text("text").alias("text"), "label")


def _count_words(words: TokenizedTexts, labels: np.ndarray) -> dict:
    text_indices, codes, _ = words.tally()
    vocab_size = len(words.vocabulary)
    toxic, clean = (
        np.bincount(codes[labels[text_indices] == label], minlength=vocab_size)
        for label in (1, 0)
    )
    return {"word": words.vocabulary, "toxic": toxic, "clean": clean}


def _fit_lexicon(
    training_df: DataFrame, prior: float, min_log_odds: float, max_words: int
) -> Lexicon:
    sums = [zeroifnull(F.sum(name)).alias(name) for name in ("toxic", "clean")]
    partial_counts = _map_training_chunks(
        training_df, _count_words, "word string, toxic long, clean long"
    )
    counts = materialize(partial_counts.groupBy("word").agg(*sums))
    total_toxic, total_clean = (total + 1 for total in counts.agg(*sums).first())

    # Split the prior in proportion to the class word counts, so unseen words have zero log-odds.
    toxic_prior = prior * total_toxic / (total_toxic + total_clean)
    clean_prior = prior - toxic_prior
    # Include words that reach the threshold with one clean document left out, as in calibration.
    leave_one_out_clean = greatest(col("clean") - 1, lit(0))
    log_odds = log1p(col("toxic") / toxic_prior) - log1p(
        leave_one_out_clean / clean_prior
    )
    is_discriminative = (log_odds >= min_log_odds) & (length("word") <= MAX_WORD_LENGTH)
    top_words = (
        counts.filter(is_discriminative)
        .orderBy(log_odds.desc(), "word")
        .limit(max_words)
    )
    words, toxic, clean = (column.to_numpy() for column in top_words.toArrow().columns)

    pooled_score = math.log1p(-toxic.sum() / total_toxic) - math.log1p(
        -clean.sum() / total_clean
    )
    pooled_score = min(pooled_score, MAX_POOLED_SCORE)
    return Lexicon(
        words.tolist(),
        toxic,
        clean,
        toxic_prior,
        clean_prior,
        min_log_odds,
        pooled_score,
    )


def _fit_null_distribution(scored_df: DataFrame, min_score: float) -> NullDistribution:
    """Fit an exponential tail to the segment scores of clean texts.

    One pseudo-observation with an excess of 1 gives the theoretical decay for log-odds scores when
    no segments are observed. Steeper estimates are unreliable, so the decay is capped at that value.
    """
    excess = aggregate("scores", lit(0.0), lambda acc, score: acc + score - min_score)
    sums = [
        zeroifnull(F.sum(value)) + 1 for value in (size("scores"), excess, "n_words")
    ]
    n_segments, total_excess, n_words = scored_df.filter("label = 0").agg(*sums).first()
    decay = min(n_segments / total_excess, 1.0)
    return NullDistribution(n_segments / n_words * math.exp(decay * min_score), decay)


def _fit_platt_scaling(
    scored_df: DataFrame, null_dist: NullDistribution
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept from label counts per evidence bin."""

    @arrow_udf("double")
    def compute_evidence(scores: pa.Array, n_words: pa.Array) -> pa.Array:
        text_indices = np.repeat(
            np.arange(len(scores)), scores.value_lengths().to_numpy()
        )
        return pa.array(
            null_dist.evidence(
                scores.flatten().to_numpy(), text_indices, n_words.to_numpy()
            )
        )

    evidence_bin = (
        F.round(compute_evidence("scores", "n_words") * EVIDENCE_STEPS) / EVIDENCE_STEPS
    ).alias("step")
    histogram = (
        scored_df.select(evidence_bin, "label")
        .groupBy("step", "label")
        .count()
        .toArrow()
    )
    bins, labels, counts = (column.to_numpy() for column in histogram.columns)
    n_toxic = counts @ labels
    n_clean = counts @ (1 - labels)
    if not n_toxic or not n_clean:
        return 0.0, -math.inf

    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([bins, np.ones(len(bins))])
    # A fixed upper bound on the Hessian guarantees descent, even if the classes are separable.
    inv_hessian_bound = np.linalg.pinv(features.T @ (features * counts[:, None]) / 4)
    weights = np.zeros(2)
    for _ in range(5000):
        weights += inv_hessian_bound @ (
            features.T @ (counts * (targets - _sigmoid(features @ weights)))
        )
    return float(weights[0]), float(weights[1])


@short_lived_intermediates()
def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    prior: float = 3.0,
    min_log_odds: float = 2.0,
    max_words: int = 200_000,
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` documents that ``labels`` marks toxic (1) or clean (0).

    ``prior`` is the Dirichlet pseudo-count of each word. The model keeps individual scores for
    the ``max_words`` most discriminative words that reach ``min_log_odds``. If either class has
    no labelled documents, every text scores 0.
    """
    training_df = _deduplicate_training_texts(
        get_labelled_texts(docs, labels, max_rows)
    )
    lexicon = _fit_lexicon(training_df, prior, min_log_odds, max_words)
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)

    def score_segments(words: TokenizedTexts, labels: np.ndarray) -> dict:
        segments = broadcast_lexicon.value.segments(words, labels)
        list_offsets = np.searchsorted(segments.first, words.bounds).astype(np.int32)
        scores = pa.ListArray.from_arrays(list_offsets, segments.scores)
        return {"label": labels, "n_words": words.counts, "scores": scores}

    schema = "label int, n_words long, scores array<double>"
    scored_df = materialize(_map_training_chunks(training_df, score_segments, schema))
    null_dist = _fit_null_distribution(scored_df, min_log_odds)
    return ToxicityModel(lexicon, null_dist, *_fit_platt_scaling(scored_df, null_dist))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``passages`` per row, including duplicates and null ids.

    Each passage has 0-based ``start`` and ``end`` code point offsets, a ``score`` and a ``p_value``.
    """
    scored_df = docs.select("doc_id", model.assess("text").alias("assessment"))
    return scored_df.select("doc_id", "assessment.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all columns and without a shuffle."""
    return docs.filter(model.assess("text")["score"] < threshold)
