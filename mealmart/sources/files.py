"""Utilities for small files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first. Nothing was published; retry the job."""


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = resolve_path(spark, location)
    return filesystem.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    filesystem, path = resolve_path(spark, location)
    return filesystem.isFile(path)


def list_names(spark: SparkSession, directory: str, prefix: str) -> list[str]:
    """Return sorted entry names starting with ``prefix``, or ``[]`` if the directory is missing."""
    filesystem, path = resolve_path(spark, directory)
    entries = filesystem.listStatus(path) if filesystem.exists(path) else []
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if name.startswith(prefix))


def fingerprint_files(spark: SparkSession, locations: Collection[str]) -> int:
    """Hash the paths, sizes and modification times of all files, without opening them."""
    if not locations:
        return 0
    files_df = spark.read.load(list(locations), "binaryFile", recursiveFileLookup=True)
    fingerprint = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(fingerprint).first()[0] or 0


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file, failing if the destination already exists."""
    (filesystem, src_path), (_, dst_path) = resolve_path(spark, source), resolve_path(
        spark, destination
    )
    filesystem.mkdirs(dst_path.getParent())
    if filesystem.exists(dst_path) or not filesystem.rename(src_path, dst_path):
        raise ConcurrentWriteError(f"{destination} exists already")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.makeQualified(path).toString()


def write_new_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a new file, failing if it already exists."""
    filesystem, path = resolve_path(spark, location)
    stream = filesystem.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


class CommitLog:
    """Versioned JSON commit records under ``root`` that track the current data files.

    Data is always written to new directories and becomes visible once a commit references it.
    Each commit is published with a single rename, so changes are atomic for readers.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = f"{root}/_commits"

    def _location(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"

    def has(self, version: int) -> bool:
        return exists(self._spark, self._location(version))

    def latest_version(self) -> int:
        """Return the latest version, or 0 before the first commit.

        Versions are contiguous, so an exponential search needs few existence checks.
        """
        version, step = 0, 1
        while step:
            if self.has(version + step):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def read(self, version: int) -> dict:
        filesystem, path = resolve_path(self._spark, self._location(version))
        stream = filesystem.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def commit(self, version: int, record: dict) -> None:
        staging_path = f"{self._folder}/draft-{uuid.uuid4().hex}"
        write_new_file(self._spark, staging_path, json.dumps(record, indent=1).encode())
        move(self._spark, staging_path, self._location(version))
