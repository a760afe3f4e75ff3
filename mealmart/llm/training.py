"""Select labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from mealmart.session import materialize

MAX_TRAINING_ROWS = 500_000


def get_labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``. Blank texts and labels other than 0 or 1 are skipped,
    and conflicting labels resolve to 1. Above ``max_rows``, documents are sampled by a hash of
    their id. This cap allows the labels to be broadcast, which avoids shuffling the texts.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    deduplicated = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    training_labels = materialize(
        deduplicated.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    label_count = training_labels.count()
    if label_count > max_rows:
        sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
        candidates = training_labels.filter(sample_key < 2 * max_rows / label_count)
        training_labels = materialize(
            candidates.orderBy(sample_key, "doc_id").limit(max_rows)
        )
    texts = docs.select("doc_id", "text").filter(col("text").rlike(r"\S"))
    return texts.join(broadcast(training_labels), "doc_id")
