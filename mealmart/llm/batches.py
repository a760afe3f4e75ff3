"""Process text with NumPy and Arrow in bounded-size chunks inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from mealmart.session import apply_defaults, new_work_dir
from mealmart.sources import files

# Keep chunks small: intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 1 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured."""
    apply_defaults(spark)
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    zip_path = files.qualify_path(spark, f"{new_work_dir(spark, 'package')}.zip")
    files.write_new_file(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _prepared_contexts.add(spark.sparkContext)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with the replacement character."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at row boundaries into chunks of at most ``CHUNK_BYTES`` plus one row."""
    start_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(start_offsets // CHUNK_BYTES)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to chunks of non-null text in an Arrow UDF that returns ``return_type``."""
    prepare_workers(SparkSession.active())

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    return arrow_udf(apply_in_chunks, return_type)(sanitize_text(text))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_matrix(list_array: pa.ListArray, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), width)
