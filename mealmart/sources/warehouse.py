"""Parquet tables with atomic multi-table transactions.

An order, its lines and its payment must become visible atomically, which plain Parquet cannot
guarantee. The warehouse writes each change to new folders, then commits a small manifest listing
each table's current folders. A job that fails before the commit has no effect. Each folder holds a
key range and is replaced copy-on-write, never modified or deleted, so old versions stay readable.

A warehouse supports one writer at a time; a writer with a stale snapshot fails on commit.
"""

from __future__ import annotations

import math
import posixpath
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    isnull,
    lit,
    regexp_replace,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from mealmart.operators.frames import (
    MissingInputError,
    conform_to_schema,
    create_empty_df,
    union_all,
)
from mealmart.operators.merge import upsert_increments, prune_by_batch_keys, update_rows
from mealmart.operators.skew import skew_join
from mealmart.session import apply_defaults, is_small, shuffle_partitions
from mealmart.sources import files

# Approximate upper bound on output folders per write, regardless of the number of tasks.
FOLDERS_PER_WRITE = 256
_PART = "part"


def _find_affected_locations(
    df: DataFrame, keys: DataFrame, locations: Sequence[str]
) -> set[str]:
    """Return the full paths of the table locations that may contain any of the distinct keys."""
    folder = regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("_folder")
    stored_keys = prune_by_batch_keys(
        df.select(*keys.columns, folder), keys, keys.columns[0]
    ).distinct()
    affected = set()
    for (uri,) in (
        stored_keys.join(keys, keys.columns, "semi")
        .select("_folder")
        .distinct()
        .collect()
    ):
        folder_path = files.qualify_path(df.sparkSession, unquote(uri))
        enclosing_dirs = [
            path for path in locations if f"{folder_path}/".startswith(f"{path}/")
        ]
        single_files = [
            path for path in locations if posixpath.dirname(path) == folder_path
        ]
        if not enclosing_dirs and not single_files:
            raise RuntimeError(f"{folder_path} is not among the locations of its table")
        affected.update(enclosing_dirs, single_files)
    return affected


@dataclass
class StoredTable:
    schema: StructType
    key: list[str]
    folders: list[str] = field(default_factory=list)

    def to_record(self) -> dict:
        return {
            "schema": self.schema.jsonValue(),
            "key": self.key,
            "locations": self.folders,
        }

    @classmethod
    def from_record(cls, record: dict) -> StoredTable:
        return cls(
            StructType.fromJson(record["schema"]), record["key"], record["locations"]
        )


class Snapshot:
    """The tables at one version, keyed by name. ``marks`` holds counters committed with them."""

    def __init__(self, spark: SparkSession, root: str, version: int, record: dict):
        self.spark = spark
        self.version = version
        self.marks: dict[str, int] = record.get("marks", {})
        self._root = root
        self._frames: dict[tuple, DataFrame] = {}
        self._tables = {
            name: StoredTable.from_record(table)
            for name, table in record.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __getitem__(self, name: str) -> DataFrame:
        table = self._table(name)
        return self._read(table.schema, table.folders)

    def folders(self) -> set[str]:
        """Return the data locations of all tables in this version."""
        return {
            self._location(f) for table in self._tables.values() for f in table.folders
        }

    def _table(self, name: str) -> StoredTable:
        if name not in self._tables:
            raise MissingInputError(
                f"The warehouse at {self._root} has no table {name}"
            )
        return self._tables[name]

    def _location(self, folder: str) -> str:
        """Resolve a path. Managed folders are relative to the root; external ones are full URIs."""
        return folder if ":/" in folder else f"{self._root}/{folder}"

    def _read(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        """Read the folders, memoizing the DataFrame to avoid repeated file listings."""
        if not folders:
            return create_empty_df(self.spark, schema)
        if (cache_key := (schema.json(), *folders)) not in self._frames:
            locations = map(self._location, folders)
            self._frames[cache_key] = self.spark.read.schema(schema).parquet(*locations)
        return self._frames[cache_key]


class Transaction(Snapshot):
    """A writable snapshot whose changes are visible only to itself until committed.

    Input DataFrames are evaluated more than once, so materialize any that are expensive to compute.
    Different tables may be modified from different threads.
    """

    def to_record(self) -> dict:
        tables = {name: table.to_record() for name, table in self._tables.items()}
        return {"tables": tables, "marks": self.marks}

    def claim(self, feed: str, batch_id: int = 0) -> bool:
        """Mark a feed's batch as applied by this transaction; return False if already applied."""
        if self.marks.get(feed, -1) >= batch_id:
            return False
        self.marks[feed] = batch_id
        return True

    def clear(self) -> None:
        """Drop all tables. ``marks`` is retained, so applied batches are not reprocessed."""
        self._tables.clear()

    def create(self, name: str, schema: StructType, key: Sequence[str]) -> None:
        """Create an empty table, replacing any existing table with that name."""
        self._tables[name] = StoredTable(schema, list(key))

    def attach(self, name: str, location: str) -> None:
        """Register existing Parquet data with a table. The data is never copied or modified."""
        folder = files.qualify_path(self.spark, location).removeprefix(f"{self._root}/")
        if folder not in self._table(name).folders:
            self._table(name).folders.append(folder)

    def replace(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        self.create(name, df.schema, key)
        return self.append(name, df)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows and return a DataFrame backed by the newly written files."""
        return self._add(
            name, self._write(name, conform_to_schema(df, self._table(name).schema))
        )

    def append_where(self, name: str, df: DataFrame, condition: Column) -> DataFrame:
        """Append rows matching ``condition`` and return the rest, writing both in one pass."""
        casts = {
            column.name: col(column.name).cast(column.dataType)
            for column in self._table(name).schema
        }
        df = df.withColumns(casts)
        folder = self._write(
            name, df.withColumn("added", condition.eqNullSafe(True)), "added"
        )
        self._add(name, f"{folder}/added=true")
        return self._read(df.schema, self._parts(f"{folder}/added=false"))

    def unseen(self, df: DataFrame, *names: str) -> DataFrame:
        """Return deduplicated rows whose key is not in any of the named tables.

        The tables must have the same key columns. Rows sharing a key are assumed to be identical.
        """
        key = self._table(names[0]).key
        stored_keys = prune_by_batch_keys(
            union_all(self[name].select(*key) for name in names), df, key[0]
        )
        return df.dropDuplicates(key).join(stored_keys.distinct(), key, "anti")

    def update(
        self, name: str, changes: DataFrame, assignments: Mapping[str, Column]
    ) -> None:
        """Apply ``update_rows`` to the rows whose primary key is in ``changes``."""
        key = self._table(name).key
        if (existing_df := self._take_out(name, changes.select(*key))) is not None:
            updated_df = update_rows(existing_df, changes, key, assignments)
            self.append(name, self._in_key_order(name, updated_df, [changes]))

    def delete(self, name: str, keys: DataFrame) -> DataFrame:
        """Delete and return rows that match the distinct ``keys`` on every column of ``keys``."""
        table = self._table(name)
        tombstones = keys.withColumn("_deleted", lit(True))
        if (existing_df := self._take_out(name, keys)) is None:
            return create_empty_df(self.spark, table.schema)
        flagged_df = skew_join(
            existing_df,
            tombstones,
            keys.columns,
            "left",
            spread_by=table.key,
            merge_copies=True,
        )
        clustered_df = self._in_key_order(name, flagged_df, [keys])
        return self.append_where(name, clustered_df, isnull("_deleted")).select(
            *table.schema.names
        )

    def accumulate(
        self,
        name: str,
        increments: DataFrame,
        derived: Mapping[str, Column] | None = None,
    ) -> None:
        """Upsert by adding ``increments`` to the stored totals, then recompute ``derived``."""
        key = self._table(name).key
        existing_df = self._take_out(name, increments.select(*key))
        inputs = [increments] if existing_df is None else [increments, existing_df]
        totals = (
            increments
            if existing_df is None
            else upsert_increments(existing_df, increments, key)
        )
        self.append(
            name,
            self._in_key_order(name, totals.withColumns(dict(derived or {})), inputs),
        )

    def rewrite(self, name: str) -> None:
        """Compact a table's small batch folders by rewriting it, range-partitioned by key."""
        key = self._table(name).key
        self.replace(name, self[name].repartitionByRange(*key), key)

    def _write(self, name: str, df: DataFrame, *partition_by: str) -> str:
        """Write to a new folder where adjacent tasks, and thus key ranges, share a partition."""
        folder = f"{name}/rows-{uuid.uuid4().hex}"
        tasks_per_part = math.ceil(shuffle_partitions(self.spark) / FOLDERS_PER_WRITE)
        output_df = df.withColumn(_PART, floor(spark_partition_id() / tasks_per_part))
        output_df.write.parquet(
            self._location(folder), partitionBy=[*partition_by, _PART]
        )
        return folder

    def _parts(self, folder: str) -> list[str]:
        names = files.list_names(self.spark, self._location(folder), f"{_PART}=")
        return [f"{folder}/{name}" for name in names]

    def _add(self, name: str, folder: str) -> DataFrame:
        table = self._table(name)
        partitions = self._parts(folder)
        table.folders.extend(partitions)
        return self._read(table.schema, partitions)

    def _take_out(self, name: str, keys: DataFrame) -> DataFrame | None:
        """Detach the folders containing any of ``keys`` and return their rows, or None if none do.

        The other folders of a large table are untouched. A small table is detached in full, since
        pruning is not worth the extra scan.
        """
        table, df = self._table(name), self[name]
        detached = table.folders
        if detached and not is_small(df):
            affected = _find_affected_locations(
                df, keys, [self._location(folder) for folder in detached]
            )
            detached = [
                folder for folder in detached if self._location(folder) in affected
            ]
        table.folders = [folder for folder in table.folders if folder not in detached]
        return self._read(table.schema, detached) if detached else None

    def _in_key_order(
        self, name: str, df: DataFrame, inputs: list[DataFrame]
    ) -> DataFrame:
        """Repartition modified rows by key range if a large input caused a shuffle.

        This keeps keys clustered so that the next batch also touches few folders.
        """
        was_shuffled = not all(map(is_small, inputs))
        return df.repartitionByRange(*self._table(name).key) if was_shuffled else df


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        apply_defaults(spark)
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._log = files.CommitLog(spark, self.root)

    def exists(self) -> bool:
        return self._log.has(1)

    def stage(self, name: str, df: DataFrame) -> str:
        """Write rows outside a transaction and return their path for a later ``attach``."""
        folder = f"{self.root}/{name}/rows-{uuid.uuid4().hex}"
        df.write.parquet(folder)
        return folder

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest commit."""
        version = self._log.latest_version() if version is None else version
        return Snapshot(self.spark, self.root, version, self._record(version))

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and commit its changes on exit, unless the block raises."""
        version = self._log.latest_version()
        transaction = Transaction(self.spark, self.root, version, self._record(version))
        yield transaction
        if transaction.to_record() != self._record(version):
            self._log.commit(version + 1, transaction.to_record())

    def _record(self, version: int) -> dict:
        return self._log.read(version) if version else {"tables": {}, "marks": {}}
