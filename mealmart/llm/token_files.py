"""Store token ids as fixed-length sequences in Arrow files that training jobs can memory-map.

Documents are concatenated in ascending ``doc_id`` order, each followed by an end-of-document (EOD)
token, and split into sequences. Each shard holds a range of documents in an Arrow IPC file (an
Arrow stream with a footer that indexes its batches). Each row is one sequence:

- ``input_ids`` and ``attention_mask`` are fixed-size lists. Only a shard's last row is padded.
- ``doc_ids`` and ``doc_offsets`` hold the ids and offsets of the documents that start in the row.

The ``manifest`` table lists the shards. Each task attempt writes its own file and Spark commits the
manifest rows of only one attempt, so orphaned files from lost executors are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, zeroifnull

from mealmart.llm.batches import lengths_to_offsets, prepare_workers
from mealmart.llm.words import get_bytes_and_offsets
from mealmart.operators.ranking import with_range_id
from mealmart.session import shuffle_partitions
from mealmart.sources import files

MANIFEST_SCHEMA = (
    "shard int, file string, n_documents long, n_tokens long, n_sequences long"
)


@dataclass(frozen=True)
class TokenFileLayout:
    """Token storage layout. ``id_type`` is ``uint16``, or ``uint32`` for larger vocabularies."""

    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    sequences_per_batch: int = 256
    id_type: str = "uint16"

    @property
    def batch_tokens(self) -> int:
        return self.sequence_length * self.sequences_per_batch

    @property
    def schema(self) -> pa.Schema:
        columns = {
            "input_ids": pa.list_(
                pa.type_for_alias(self.id_type), self.sequence_length
            ),
            "attention_mask": pa.list_(pa.bool_(), self.sequence_length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_offsets": pa.list_(pa.int32()),
        }
        return pa.schema(
            columns, {"sequences_per_batch": str(self.sequences_per_batch)}
        )


def _resolve_filesystem(location: str) -> tuple[pa.fs.FileSystem, str]:
    is_uri = ":/" in location
    return pa.fs.FileSystem.from_uri(
        quote(location, safe=":/@") if is_uri else location
    )


def _as_binary(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets * token_ids.itemsize),
        pa.py_buffer(token_ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _pack_token_ids(ids_col: str, layout: TokenFileLayout) -> Column:
    """Append the EOD token and pack the ids as ``layout.id_type`` bytes to reduce shuffle size."""

    @arrow_udf("binary")
    def pack(token_lists: pa.Array) -> pa.Array:
        lengths = token_lists.value_lengths().fill_null(0).to_numpy()
        values = token_lists.flatten()
        ids_with_eod = np.insert(
            values.fill_null(-1).to_numpy(), np.cumsum(lengths), layout.end_id
        )
        cast_ids = ids_with_eod.astype(layout.id_type)
        if (cast_ids != ids_with_eod).any():
            raise ValueError(f"A token id is null or does not fit {layout.id_type}.")
        return _as_binary(cast_ids, lengths_to_offsets(lengths + 1))

    return pack(ids_col)


def _build_sequence_batch(
    token_ids: np.ndarray,
    doc_ids: list,
    doc_starts: np.ndarray,
    layout: TokenFileLayout,
):
    """Build a record batch of sequences from ``token_ids``, with documents at ``doc_starts``."""
    seq_len = layout.sequence_length
    padded = np.pad(
        token_ids, (0, -len(token_ids) % seq_len), constant_values=layout.pad_id
    )
    list_offsets = np.searchsorted(
        doc_starts, np.arange(0, len(padded) + 1, seq_len)
    ).astype(np.int32)
    columns = [
        pa.FixedSizeListArray.from_arrays(padded, seq_len),
        pa.FixedSizeListArray.from_arrays(
            np.arange(len(padded)) < len(token_ids), seq_len
        ),
        pa.ListArray.from_arrays(list_offsets, pa.array(doc_ids, pa.int64())),
        pa.ListArray.from_arrays(
            list_offsets, pa.array(doc_starts % seq_len, pa.int32())
        ),
    ]
    return pa.record_batch(columns, schema=layout.schema)


def _iter_sequence_batches(
    doc_batches: Iterable[pa.RecordBatch], layout: TokenFileLayout
) -> Iterator[pa.RecordBatch]:
    """Pack sorted documents into batches of sequences. Only the last batch may be partial."""
    batch_tokens = layout.batch_tokens
    token_ids = np.empty(0, layout.id_type)
    doc_ids = []
    doc_starts = np.empty(0, np.int64)
    for batch in doc_batches:
        data, byte_offsets = get_bytes_and_offsets(batch["packed"])
        doc_starts = np.concatenate(
            [doc_starts, len(token_ids) + byte_offsets[:-1] // token_ids.itemsize]
        )
        token_ids = np.concatenate([token_ids, data.view(layout.id_type)])
        doc_ids += batch["doc_id"].to_pylist()
        while len(token_ids) >= batch_tokens:
            n_docs = np.searchsorted(doc_starts, batch_tokens)
            yield _build_sequence_batch(
                token_ids[:batch_tokens], doc_ids[:n_docs], doc_starts[:n_docs], layout
            )
            token_ids = token_ids[batch_tokens:]
            doc_ids = doc_ids[n_docs:]
            doc_starts = doc_starts[n_docs:] - batch_tokens
    if len(token_ids):
        yield _build_sequence_batch(token_ids, doc_ids, doc_starts, layout)


def _write_shard(
    doc_batches: Iterator[pa.RecordBatch], output_dir: str, layout: TokenFileLayout
):
    first_batch = next(doc_batches, None)
    if first_batch is None:
        return
    shard = first_batch["shard"][0].as_py()
    filename = f"shard-{shard:06d}-{uuid.uuid4().hex}.arrow"
    filesystem, path = _resolve_filesystem(f"{output_dir}/{filename}")
    n_documents = n_tokens = n_sequences = 0
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, layout.schema
    ) as writer:
        for batch in _iter_sequence_batches(chain([first_batch], doc_batches), layout):
            writer.write_batch(batch)
            n_documents += len(batch["doc_ids"].values)
            n_tokens += batch["attention_mask"].values.true_count
            n_sequences += len(batch)
    counts = {
        "n_documents": [n_documents],
        "n_tokens": [n_tokens],
        "n_sequences": [n_sequences],
    }
    yield pa.record_batch(
        {"shard": first_batch["shard"][:1], "file": [filename], **counts}
    )


def write_token_files(
    encoded: DataFrame,
    output_dir: str,
    layout: TokenFileLayout,
    n_shards: int | None = None,
) -> DataFrame:
    """Write rows of ``doc_id`` and ``ids`` to a shared directory and return the manifest.

    Writes at most ``n_shards`` files, by default one per shuffle partition. A null or empty list is
    stored as just the EOD token. Rows with duplicate ``doc_id`` values are all written, ordered by
    their packed bytes; null ``doc_id`` values sort first. Empty input produces an empty manifest.
    Fails if a token id is null or out of range, or if the directory already has a manifest.
    """
    spark = encoded.sparkSession
    prepare_workers(spark)
    output_dir, n_shards = files.qualify_path(
        spark, output_dir
    ), n_shards or shuffle_partitions(spark)
    packed = encoded.select(
        col("doc_id").cast("long"), _pack_token_ids("ids", layout).alias("packed")
    )
    (
        with_range_id(packed, "doc_id", "shard", n_shards)
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("doc_id", "packed")
        .mapInArrow(
            lambda batches: _write_shard(iter(batches), output_dir, layout),
            MANIFEST_SCHEMA,
        )
        .write.parquet(f"{output_dir}/manifest")
    )
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the manifest, adding each shard's global token and sequence offsets."""
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
    return manifest.select(
        "*",
        zeroifnull(F.sum("n_tokens").over(preceding_shards)).alias("first_token"),
        zeroifnull(F.sum("n_sequences").over(preceding_shards)).alias("first_sequence"),
    )


class TokenFile:
    """Shard reader. Local files are memory-mapped; remote files are fetched one batch at a time."""

    def __init__(self, location: str):
        filesystem, path = _resolve_filesystem(location)
        is_local = isinstance(filesystem, pa.fs.LocalFileSystem)
        source = pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        self._reader = pa.ipc.open_file(source)
        self._batch_rows = int(self._reader.schema.metadata[b"sequences_per_batch"])

    def __len__(self) -> int:
        last_batch_index = self._reader.num_record_batches - 1
        return last_batch_index * self._batch_rows + len(
            self._reader.get_batch(last_batch_index)
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return zero-copy views of a sequence's token ids and attention mask in constant time."""
        batch_index, row_index = divmod(index, self._batch_rows)
        if not 0 <= batch_index < self._reader.num_record_batches:
            raise IndexError(index)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def documents(self) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
        """Yield batches of complete documents as (doc ids, token offsets in the file, tokens)."""
        tokens = np.empty(0, "<u4")
        doc_ids = []
        offsets = np.empty(0, np.int64)
        n_tokens_read = 0
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            input_ids = batch["input_ids"]
            doc_offsets = batch["doc_offsets"]
            row_starts = (
                doc_offsets.value_parent_indices().to_numpy() * input_ids.type.list_size
            )
            offsets = np.concatenate(
                [offsets, n_tokens_read + row_starts + doc_offsets.values.to_numpy()]
            )
            doc_ids += batch["doc_ids"].values.to_pylist()
            n_tokens = batch["attention_mask"].values.true_count
            tokens = np.concatenate([tokens, input_ids.values.to_numpy()[:n_tokens]])
            n_tokens_read = n_tokens_read + n_tokens

            # Buffer the last document, since it may continue in the next batch.
            n_complete_tokens = offsets[-1] - offsets[0]
            if n_complete_tokens:
                yield doc_ids[:-1], offsets, tokens[:n_complete_tokens]
            tokens = tokens[n_complete_tokens:]
            doc_ids = doc_ids[-1:]
            offsets = offsets[-1:]
        yield doc_ids, np.append(offsets, n_tokens_read), tokens


def read_documents(
    spark: SparkSession, input_dir: str, *, as_bytes: bool = False
) -> DataFrame:
    """Reconstruct ``doc_id``, ``start`` and ``ids`` for every document from the token files.

    ``start`` is the document's global token offset, excluding padding. ``ids`` includes the EOD
    token and is an array or, with ``as_bytes``, packed little-endian unsigned 32-bit integers.
    """
    prepare_workers(spark)
    input_dir = files.qualify_path(spark, input_dir)

    def read_shards(batches):
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            for doc_ids, offsets, tokens in TokenFile(
                f"{input_dir}/{shard['file']}"
            ).documents():
                relative_offsets = offsets - offsets[0]
                if as_bytes:
                    token_ids = _as_binary(tokens, relative_offsets)
                else:
                    token_ids = pa.ListArray.from_arrays(
                        relative_offsets.astype(np.int32), tokens.view("<i4")
                    )
                columns = [
                    pa.array(doc_ids, pa.int64()),
                    shard["first_token"] + offsets[:-1],
                    token_ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "ids"])

    manifest = read_manifest(spark, input_dir).repartitionById(
        shuffle_partitions(spark), "shard"
    )
    id_type = "binary" if as_bytes else "array<int>"
    return manifest.mapInArrow(read_shards, f"doc_id long, start long, ids {id_type}")
