"""Predefined corpus queries over a directory of ``<table>.parquet`` files.

The input tables are ``documents``, ``labels``, ``benchmark`` and ``pages``. Each query applies one
operator to a whole table and returns one row per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    btrim,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    to_json,
)

from mealmart.llm import (
    bpe,
    decontamination,
    quality,
    simhash,
    token_files,
    toxicity,
    url_filter,
)
from mealmart.llm.licenses import scan_licenses
from mealmart.llm.pieces import resolve_tokenizer_path
from mealmart.llm.tokenizing import tokenize
from mealmart.session import apply_defaults, new_work_dir

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 1
# Each URL rule is an (action, host, path) tuple.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    apply_defaults(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate selecting the third of the documents held out from training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (aliased to ``label``), excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the license phrases and notices found in each document."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    base_matches = F.filter("matches", lambda match: match["is_base"])
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).cast("long").alias("first_word"),
        array_max(base_matches["word"]).cast("long").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and locate the longest match in each."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
):
    """Return SHA-256 digests of each document's byte-level BPE token ids and decoded text."""
    vocabulary = bpe.Vocabulary(resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    return bpe.encode(
        read_table(spark, data_dir, "documents"), vocabulary, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Export all documents to Arrow token files and return each one's token offset and checksum.

    ``output_dir`` defaults to a new directory under the shared working directory.
    """
    docs = read_table(spark, data_dir, "documents")
    output_dir = output_dir or new_work_dir(spark, "tokens")
    encoded = tokenize(
        docs, resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir), by_word=True
    )
    token_files.write_token_files(
        encoded, output_dir, token_files.TokenFileLayout(END_ID)
    )
    return token_files.read_documents(spark, output_dir, as_bytes=True).select(
        "doc_id",
        "start",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def _with_prediction(
    scored: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model and return the probability that each document is high quality."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        docs, read_training_labels(spark, data_dir, "quality")
    )
    return _with_prediction(quality.score_quality(docs, model), quality.THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and number of significant passages."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(
        docs, read_training_labels(spark, data_dir, "toxic")
    )
    scored = toxicity.score_toxicity(docs, model).withColumn(
        "n_passages", size("passages")
    )
    return _with_prediction(scored, toxicity.THRESHOLD, "n_passages")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the rule matching its URL or an alias."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.classify_urls(
        pages, url_filter.create_rule_table(spark, URL_RULES)
    )
