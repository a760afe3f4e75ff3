"""Spark session configuration, the shared working directory, and execution helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from mealmart.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

SQL_DEFAULTS = {
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let tasks write partitioned output without sorting their rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Allow duplicate keys in JSON objects; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
}
STARTUP_SETTINGS = {
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job over twelve tables generates far more than the 100 classes Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
MAX_CONCURRENT_JOBS = 8

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` to use the one from ``spark-submit``."""
    settings = STARTUP_SETTINGS | dict(conf or {})
    builder = SparkSession.builder.appName("mealmart").config(map=settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply ``SQL_DEFAULTS`` without overriding values already set on the session."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """An unused path below ``spark.checkpoint.dir``, which every executor can reach."""
    return f"{_shared_root(spark).rstrip('/')}/mealmart/{prefix}-{uuid.uuid4().hex}"


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mealmart-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read the result back.

    Unlike a cache, the files survive executor loss and give Spark accurate sizes for join
    planning. They are deleted when the application or the enclosing ``short_lived_intermediates``
    exits. ``compression`` overrides the session's Parquet codec.
    """
    spark = rows.sparkSession
    work_dir = new_work_dir(spark, "intermediate")
    rows.write.parquet(work_dir, compression=compression)
    filesystem, path = files.resolve_path(spark, work_dir)
    if cleanup := _cleanup.get():
        cleanup.callback(filesystem.delete, path, True)
    else:
        filesystem.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(work_dir)


@contextmanager
def short_lived_intermediates() -> Iterator[None]:
    """Delete data materialized in a block or function on exit. Results must not depend on it."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast join threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark job per item concurrently to improve cluster utilization."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
