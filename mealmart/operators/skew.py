"""Skew-aware joins and deduplication for tables with hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from mealmart.session import is_small, shuffle_partitions

SAMPLE_FRACTION = 0.01
# Keys beyond this limit each hold under 0.1% of the rows and are joined without salting.
MAX_SALTED_KEYS = 1000
SALTS_PER_PARTITION = 4
# Up to this many ids are inlined in an IN filter for predicate pushdown. Larger sets are joined.
MAX_LISTED_IDS = 10_000
# Sorting and grouping this many narrow rows uses a few hundred megabytes per task.
ROWS_PER_TASK = 500_000
_SALT = "_salt"


def estimate_num_partitions(df: DataFrame) -> int | None:
    """Return a partition count for at most about ``ROWS_PER_TASK`` rows each, or None if small.

    Spark sizes partitions by compressed bytes. Key-only rows compress so well that one task could
    receive many millions of them. This triggers a count; pass a table or a materialized DataFrame.
    """
    if is_small(df):
        return None
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(df.count() / ROWS_PER_TASK))


def find_hot_keys(df: DataFrame, column: str) -> list:
    """Return the keys that each exceed half an average shuffle partition, most frequent first.

    Frequencies are estimated from a sample. This only affects partitioning, never join results.
    """
    top_counts = (
        df.select(column)
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup(column)
        .agg(count("*").alias("rows"), grouping(column).alias("is_total"))
        .orderBy(desc("is_total"), desc("rows"))
        .take(1 + MAX_SALTED_KEYS)
    )
    if not top_counts:
        return []
    threshold = top_counts[0]["rows"] / shuffle_partitions(df.sparkSession) / 2
    return [row[column] for row in top_counts[1:] if row["rows"] > threshold]


def deduplicate_partitioned_by(
    df: DataFrame, column: str, sample_from: DataFrame | None = None
) -> DataFrame:
    """Drop exact duplicates ahead of an aggregation or join on ``column``.

    Duplicates share that column's value, so one shuffle on it serves both steps. If there is a hot
    key, rows are instead deduplicated map-side and shuffled on all columns. See ``skew_join`` for
    ``sample_from``.
    """
    sample_source = (df if sample_from is None else sample_from).select(column)
    is_balanced = is_small(sample_source) or not find_hot_keys(sample_source, column)
    return (df.repartition(column) if is_balanced else df).distinct()


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each duplicated ``key`` value with its row ``count``.

    The partition count scales with the table to bound task size. Hot keys are aggregated map-side.
    """
    keys = df.select(*key)
    if num_partitions := estimate_num_partitions(df):
        key_hash = xxhash64(*key)
        is_hot = key_hash.isin(find_hot_keys(keys.select(key_hash.alias("key")), "key"))
        repartitioned = keys.filter(~is_hot).repartition(num_partitions, *key)
        counts = (
            repartitioned.groupBy(*key)
            .count()
            .union(keys.filter(is_hot).groupBy(*key).count())
        )
    else:
        counts = keys.groupBy(*key).count()
    return counts.filter("count > 1")


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, tasks: int | None
) -> DataFrame:
    if tasks:
        tasks = max(tasks, shuffle_partitions(left.sparkSession))
        left = left.repartition(tasks, *keys)
        right = right.repartition(tasks, *keys)
    return left.join(right, keys, how)


def skew_join(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    sample_from: DataFrame | None = None,
    merge_copies: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup ``table`` with one row per key, salting any hot keys.

    If either side is small this is a plain join, which Spark broadcasts. Otherwise hot keys are
    salted with a hash of ``spread_by``, and only the lookup rows for those keys are replicated.
    Unlike a random salt, a hash is deterministic across task retries. Exact duplicates get the
    same salt: if they only need to count once, pass ``merge_copies`` to deduplicate hot-key rows
    before the shuffle.

    ``how`` is inner, left, semi or anti. If ``facts`` is expensive to compute, pass the source
    table of its keys as ``sample_from`` to detect hot keys there instead. ``tasks`` is the minimum
    number of partitions for a non-broadcast join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key = col(keys[0]) if len(keys) == 1 else xxhash64(*keys)
    sample_source = (facts if sample_from is None else sample_from).select(
        key.alias("key")
    )
    if is_small(sample_source) or is_small(table):
        return facts.join(table, keys, how)
    if not (hot_keys := find_hot_keys(sample_source, "key")):
        return _join(facts, table, keys, how, tasks)

    num_salts = SALTS_PER_PARTITION * shuffle_partitions(facts.sparkSession)
    is_hot = key.isNull() | key.isin([value for value in hot_keys if value is not None])
    if merge_copies:
        facts = facts.filter(~is_hot).union(facts.filter(is_hot).distinct())
    row_salt = when(is_hot, pmod(xxhash64(*spread_by), lit(num_salts))).otherwise(0)
    all_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    salted = facts.withColumn(_SALT, row_salt.cast("int"))
    replicated = table.withColumn(_SALT, explode(all_salts))
    return _join(salted, replicated, [*keys, _SALT], how, tasks).drop(_SALT)


def filter_by_ids(df: DataFrame, ids: DataFrame, column: str, **options) -> DataFrame:
    """Keep rows whose integer ``column`` is in ``ids``, which must be distinct and cheap to read.

    Small id sets use an IN filter to avoid a shuffle. Larger ones use a semi ``skew_join`` with
    the given options.
    """
    non_null_ids = ids.select(column).dropna()
    collected_ids = non_null_ids.take(MAX_LISTED_IDS + 1)
    if len(collected_ids) > MAX_LISTED_IDS:
        return skew_join(df, non_null_ids, column, "semi", **options).select(
            *df.columns
        )
    literals = ", ".join(f"{value:d}L" for (value,) in collected_ids)
    return df.filter(f"`{column}` IN ({literals})" if collected_ids else "false")
