"""Streaming file sources with exactly-once micro-batch commits to a warehouse."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from mealmart.session import short_lived_intermediates
from mealmart.sources import files
from mealmart.sources.warehouse import Transaction, Warehouse

# Cap the micro-batch size so that little progress is lost if a query stops during a backlog.
BYTES_PER_BATCH = 64 * 2**30

BatchJob = Callable[[Transaction, DataFrame], object]


def read_feed(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of incoming Parquet files, or a single Parquet file, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    if files.is_file(spark, location):
        # The file source accepts only directories and globs; braces turn the file name into a glob.
        location = re.sub(r"[^/]+$", r"{\g<0>}", location)
    return reader.parquet(location)


def start_feed_query(
    feed: DataFrame,
    warehouse: Warehouse,
    name: str,
    job: BatchJob,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that runs ``job`` on each micro-batch in a separate transaction.

    The batch ID is committed with its changes, so batches replayed after a restart are skipped.
    The checkpoint is stored inside the warehouse under ``name`` because the two must stay in sync.
    The query stops after processing all available data, unless ``trigger_interval`` (for example
    ``"1 minute"``) is set, in which case it keeps polling at that interval.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_intermediates(), warehouse.transaction() as tx:
            if tx.claim(f"stream:{name}", batch_id):
                job(tx, batch_df)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        feed.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
