"""Corpus pipeline: quality and toxicity filtering, deduplication, decontamination, BPE encoding.

Each stage takes the session, the output of the previous stage, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. The four filter stages preserve their input
columns. The first stage drops null and blank texts, and the third drops duplicate rows.
Every stage returns an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py DATA_FOLDER TARGET_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from mealmart.llm import bpe, decontamination, quality, simhash, toxicity
from mealmart.llm.pieces import resolve_tokenizer_path
from mealmart.llm.queries import BYTE_VOCABULARY, read_table, read_training_labels
from mealmart.session import get_session, short_lived_intermediates, new_work_dir

# Row groups cannot be split across tasks, so keep them small to balance the expensive stages.
ROW_GROUP_BYTES = 4 << 20


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    corpus = read_table(spark, sf_dir, "documents")
    model = quality.fit_quality_model(
        corpus, read_training_labels(spark, sf_dir, "quality")
    )
    return quality.drop_low_quality(docs, model)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Training includes labelled documents dropped by earlier stages."""
    corpus = read_table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity_model(
        corpus, read_training_labels(spark, sf_dir, "toxic")
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, the BPE ``ids`` and the SHA-256 of the decoded text."""
    vocabulary = bpe.Vocabulary(resolve_tokenizer_path(BYTE_VOCABULARY))
    return bpe.encode(docs, vocabulary, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to a new subdirectory of ``target``.

    ``target`` defaults to a new directory under the shared working directory.
    """
    target = target or new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        stage_dir = f"{target}/{stage_number}-{name}"
        with short_lived_intermediates():
            result = stage(spark, docs, sf_dir)
            result.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
                stage_dir
            )
        docs = spark.read.parquet(stage_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("target", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(get_session(), arguments.data, arguments.target)
