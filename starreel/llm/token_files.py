"""Read and write a tokenized corpus as seekable zstandard files, directly from the executors.

::

    <folder>/tokens-<partition>-<number>-<attempt>.zst
    <folder>/manifest/   Parquet: one row per file, with its doc_id range and corpus offset

Each task attempt uses unique file names, and the manifest, written last, lists only files from
attempts that Spark accepted. A lost executor can leave an orphan file but not corrupt the corpus.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from starreel.llm.arrays import sizes_to_offsets, to_utf8_bytes
from starreel.llm.seekable import FrameReader, FrameWriter
from starreel.llm.tasks import (
    Batches,
    Columns,
    bounded_slices,
    map_batches,
    iter_text_blocks,
)
from starreel.llm.vocabularies import TextEncoder, read_tokenizer_json, shared_encoder
from starreel.operators.numbering import compute_running_offsets
from starreel.sources.filesystem import Folder
from starreel.sources.scratch import materialize
from starreel.sources.tables import write_table

MANIFEST = "manifest"

TOKENS_PER_FILE = 2**27
ENCODE_BATCH_BYTES = 8 * 2**20
READ_BATCH_TOKENS = 2**20

# A file's position packs its partition id (high bits) and its number in that partition (low bits).
PARTITION_BITS = 24
FILE_NUMBER_BITS = 24

_FILES_SCHEMA = "position long, file string, first_id long, last_id long, n_documents long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and write the token ids in ``doc_id`` order.

    Returns the manifest. Output rolls over to a new file after the document that reaches
    ``file_tokens``. ``folder`` must be on a file system that PyArrow can access. Raises
    ``FileExistsError`` if it already contains a manifest.

    Null or empty text is encoded as just ``end_id``, and long text is never truncated or split.
    Every row is a document: null ids sort first, and duplicate ids are ordered by text. Other
    columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.has(MANIFEST):
        raise FileExistsError(f"{folder} already holds a corpus.")
    target.create()

    tokenizer_json = spark.sparkContext.broadcast(read_tokenizer_json(tokenizer_path))
    sorted_docs = (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id", substring("text", 1, 32))
        .sortWithinPartitions("doc_id", "text")
    )
    write = partial(_write_partition, target.uri, tokenizer_json, end_id, file_tokens)
    files = materialize(map_batches(sorted_docs, write, _FILES_SCHEMA))
    starts = compute_running_offsets(
        files, "position", "n_tokens", "start", PARTITION_BITS + FILE_NUMBER_BITS
    )
    return write_table(files.join(starts, "position"), f"{target.location}/{MANIFEST}")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. If ``doc_ids`` is given, files are pruned
    by their id range and only the requested documents are decompressed. A frame checksum mismatch
    fails the job.
    """
    source = Folder(spark, folder)
    files = spark.read.schema(f"{_FILES_SCHEMA}, start long").parquet(
        f"{source.location}/{MANIFEST}"
    )
    wanted = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)
    partition_count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    read = partial(_read_files, source.uri, wanted)
    return map_batches(
        files.repartition(partition_count, "position"), read, _DOCUMENTS_SCHEMA
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _iter_encoded_documents(
    encoder: TextEncoder, end_id: int, batches: Batches
) -> Iterator[tuple[int | None, np.ndarray]]:
    for block in iter_text_blocks(batches, ENCODE_BATCH_BYTES):
        encoded = encoder.encode(to_utf8_bytes(block["text"]))
        token_ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()
        for row, doc_id in enumerate(block["doc_id"].to_pylist()):
            yield doc_id, np.append(token_ids[offsets[row] : offsets[row + 1]], end_id)


def _write_partition(
    uri: str, tokenizer_json: Broadcast, end_id: int, file_tokens: int, batches: Batches
) -> Iterator[Columns]:
    fs, folder = _resolve_filesystem(uri)
    partition_id = TaskContext.get().partitionId()
    encoder = shared_encoder(tokenizer_json.value)
    id_bytes = 2 if max(encoder.largest_id, end_id) < 2**16 else 4
    documents = _iter_encoded_documents(encoder, end_id, batches)
    for file_number, first_doc in enumerate(documents):
        name = f"tokens-{partition_id:06d}-{file_number:04d}-{uuid4().hex}.zst"
        path = f"{folder}/{name}"
        with fs.open_output_stream(path, compression=None, buffer_size=2**20) as sink:
            writer = FrameWriter(sink, id_bytes)
            for doc_id, token_ids in chain([first_doc], documents):
                writer.add(doc_id, token_ids)
                if writer.n_tokens >= file_tokens:
                    break
            writer.finish()
        non_null_ids = [doc_id for doc_id in writer.doc_ids if doc_id is not None] or [
            None
        ]
        yield {
            "position": [partition_id << FILE_NUMBER_BITS | file_number],
            "file": [name],
            "first_id": non_null_ids[:1],
            "last_id": non_null_ids[-1:],
            "n_documents": [len(writer.doc_ids)],
            "n_tokens": [writer.n_tokens],
        }


def _read_files(
    uri: str, wanted: np.ndarray | None, batches: Batches
) -> Iterator[Columns]:
    fs, folder = _resolve_filesystem(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        if wanted is not None and not _may_contain_ids(
            entry["first_id"], entry["last_id"], wanted
        ):
            continue
        with fs.open_input_file(f"{folder}/{entry['file']}") as source:
            reader = FrameReader(source)
            frames, starts = np.arange(len(reader.sizes)), sizes_to_offsets(
                reader.sizes
            )
            if wanted is not None:
                frames = np.flatnonzero(pc.is_in(reader.doc_ids, pa.array(wanted)))
            for batch_slice in bounded_slices(reader.sizes[frames], READ_BATCH_TOKENS):
                batch_frames = frames[batch_slice]
                yield {
                    "doc_id": reader.doc_ids.take(batch_frames),
                    "start": entry["start"] + starts[batch_frames],
                    "n_tokens": reader.sizes[batch_frames],
                    "ids": [
                        reader.read(frame).astype("<u4").tobytes()
                        for frame in batch_frames
                    ],
                }


def _may_contain_ids(
    first_id: int | None, last_id: int | None, wanted: np.ndarray
) -> bool:
    if first_id is None:
        return False
    return wanted.searchsorted(first_id) < wanted.searchsorted(last_id, side="right")
