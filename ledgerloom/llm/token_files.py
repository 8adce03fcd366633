"""Read and write token ids as flat binary files that a trainer can memory-map.

A folder contains shards in ascending `doc_id` order, and a Parquet table `manifest` with one row per shard.
All numbers are little-endian, and the files have no headers:

    shard-000000.tokens    concatenated token ids of all documents: uint16 if the vocabulary fits, else uint32
    shard-000000.offsets   uint64: each document's start offset in the shard, followed by the final end offset
    shard-000000.docs      int64: each document's `doc_id`; the minimum int64 value is the null sentinel

The manifest records each shard's `base`, the total token count of all preceding shards. It is written last, so
its presence marks the folder as complete.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain
from urllib.parse import urlparse
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerloom.llm.batches import slice_by_size, select_id_and_text, split_batches
from ledgerloom.llm.ranges import KeyRanges
from ledgerloom.llm.vocabulary import AS_LIST, DocumentEncoder, IdFormat, pack_ids
from ledgerloom.storage.files import Files

_SHARD_EXTENSIONS = ("tokens", "offsets", "docs")
_NULL_ID = -(2**63)
_IDS_PER_BATCH = 2 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
) -> DataFrame:
    """Encode every document, append `end_id`, write the token ids to `folder` and return the manifest.

    `folder` must be new or empty and accessible from every executor. `shards` defaults to the session's shuffle
    partition count. An empty text is stored as just `end_id`. Null ids sort first, and rows with duplicate ids
    are all kept, ordered by their encoded bytes.
    """
    spark = docs.sparkSession
    files = Files(spark, folder)
    if files.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(folder)
    folder_uri = files.qualified(folder)
    encoder = DocumentEncoder(spark, tokenizer_path, end_id)
    id_bytes = encoder.id_type.itemsize

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": pack_ids(*encoder(batch["text"]))}
            )

    texts_df = select_id_and_text(docs)
    shard_stats_df = (
        KeyRanges(texts_df, ["doc_id"], shards)
        .deal(texts_df.mapInArrow(encode_batches, "doc_id long, ids binary"), "shard")
        .sortWithinPartitions("doc_id", "ids")
        .mapInArrow(
            lambda batches: _write_shard(batches, folder_uri, id_bytes),
            "shard long, n_docs long, n_tokens long",
        )
    )
    # An unpartitioned window is safe here: there is only one row per shard.
    cumulative_window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    base = F.sum("n_tokens").over(cumulative_window) - col("n_tokens")
    shard_stats_df.withColumns({"base": base, "id_bytes": lit(id_bytes)}).write.parquet(
        f"{folder}/manifest"
    )
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, id_format: IdFormat = AS_LIST
) -> DataFrame:
    """Return one row per stored document: `doc_id`, `start` (its global token offset), `n_tokens` and `ids`."""
    folder_uri = Files(spark, folder).qualified(folder)
    manifest_df = spark.read.parquet(f"{folder}/manifest")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_shard(
                    folder_uri,
                    entry["shard"],
                    entry["base"],
                    entry["id_bytes"],
                    id_format,
                )

    partitioned_df = manifest_df.repartitionById(
        max(manifest_df.count(), 1), col("shard").cast("int")
    )
    return partitioned_df.mapInArrow(
        read_shards, f"doc_id long, start long, n_tokens long, ids {id_format.sql_type}"
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, id_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Stream one range partition to its shard files.

    Data is written to hidden temporary files that are then renamed, so a failed attempt leaves no partial shard.
    Retries are idempotent: they write the same bytes to the same paths.
    """
    batches = split_batches(batches, "ids")
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard = first_batch["shard"][0].as_py()
    n_docs = 0
    n_tokens = 0
    file_system, root = _resolve_file_system(folder)
    temp_paths = [
        f"{root}/.{uuid4().hex}.{extension}" for extension in _SHARD_EXTENSIONS
    ]
    with ExitStack() as stack:
        token_file, offset_file, doc_file = (
            stack.enter_context(file_system.open_output_stream(path))
            for path in temp_paths
        )
        offset_file.write(bytes(8))
        for batch in chain([first_batch], batches):
            end_offsets = n_tokens + np.cumsum(
                pc.binary_length(batch["ids"]).to_numpy() // id_bytes, dtype=np.int64
            )
            token_file.write(b"".join(batch["ids"].to_pylist()))
            offset_file.write(end_offsets.astype("<u8").tobytes())
            doc_file.write(
                batch["doc_id"].fill_null(_NULL_ID).to_numpy().astype("<i8").tobytes()
            )
            n_docs, n_tokens = n_docs + len(batch), int(end_offsets[-1])
    for temp_path, final_path in zip(
        temp_paths, _shard_paths(root, shard), strict=True
    ):
        file_system.move(temp_path, final_path)
    yield pa.record_batch(
        {"shard": [shard], "n_docs": [n_docs], "n_tokens": [n_tokens]}
    )


def _read_shard(
    folder: str, shard: int, base: int, id_bytes: int, id_format: IdFormat
) -> Iterator[pa.RecordBatch]:
    """Read one shard in batches, using memory mapping for mounted storage and range reads for remote stores."""
    file_system, root = _resolve_file_system(folder)
    open_file = (
        pa.memory_map
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system.open_input_file
    )
    with ExitStack() as stack:
        token_file, offset_file, doc_file = (
            stack.enter_context(open_file(path)) for path in _shard_paths(root, shard)
        )
        offsets = np.frombuffer(offset_file.read_buffer(), "<i8")
        doc_ids = np.frombuffer(doc_file.read_buffer(), "<i8")
        if (
            len(offsets) != len(doc_ids) + 1
            or token_file.size() != offsets[-1] * id_bytes
        ):
            raise OSError(f"the files of shard {shard} in {folder} do not fit together")
        for rows in slice_by_size(np.diff(offsets), _IDS_PER_BATCH):
            batch_offsets = offsets[rows.start : rows.stop + 1]
            ids = np.frombuffer(
                token_file.read_buffer(
                    int(batch_offsets[-1] - batch_offsets[0]) * id_bytes
                ),
                f"<u{id_bytes}",
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids[rows], mask=doc_ids[rows] == _NULL_ID),
                    "start": base + batch_offsets[:-1],
                    "n_tokens": np.diff(batch_offsets),
                    "ids": id_format.build(ids, batch_offsets - batch_offsets[0]),
                }
            )


def _shard_paths(root: str, shard: int) -> list[str]:
    return [f"{root}/shard-{shard:06d}.{extension}" for extension in _SHARD_EXTENSIONS]


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-qualified folder URI to an Arrow file system and path."""
    if urlparse(folder).scheme == "file":
        return fs.LocalFileSystem(), os.path.normpath(folder.removeprefix("file:"))
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
