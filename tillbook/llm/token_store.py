"""Compressed token id storage with random access to individual documents.

Short documents compress poorly on their own, so all documents share a zstandard dictionary trained
on serialised id arrays. A store is a folder containing:

- ``<sha256>.dictionary``: the compression dictionary.
- ``<random name>.shard``: a header (magic, bytes per id, the dictionary's SHA-256), one frame per
  document, an index of ``INDEX_ENTRY_DTYPE`` records, and a footer with the record count. Numbers
  are little-endian.
- ``manifest/``: Parquet, one row per shard. It is written last and lists only shards from
  successful tasks, so orphaned files from a lost executor are never read.
"""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length

from tillbook.files import Folder
from tillbook.llm.batches import SLICE_BYTES, sizes_to_offsets, iter_batch_bounds
from tillbook.llm.compression import sample_for_dictionary, train_compression_dictionary
from tillbook.llm.corpus import read_table, text_or_empty
from tillbook.llm.tokens import (
    BYTE_BPE,
    ID_DTYPE,
    TextEncoder,
    serialise_ids,
    get_tokenizer_path,
)
from tillbook.operators.joins import spread
from tillbook.operators.running import with_running_columns
from tillbook.session import materialize, create_scratch_folder

END_ID = 2
MAGIC = b"TOKZSTD1"
HEADER_DTYPE = np.dtype([("magic", "S8"), ("id_bytes", "u1"), ("dictionary", "V32")])
FOOTER_DTYPE = np.dtype("<u8")
INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<u8"),
        ("size", "<u4"),
        ("tokens", "<u4"),
    ]
)

_MANIFEST_SCHEMA = "task int, part int, file string, first_id long, last_id long, docs long, tokens long"


def train_dictionary(docs: DataFrame, encoder: TextEncoder, **limits: int) -> bytes:
    """Train a dictionary on serialised ids, passing ``limits`` to :func:`sample_for_dictionary`."""
    encoded = (
        encoder.encode(sample_for_dictionary(docs, **limits))
        .toArrow()["ids"]
        .to_pylist()
    )
    return train_compression_dictionary(
        [_downcast_ids(ids, encoder) for ids in encoded]
    )


def write_token_store(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    dictionary: bytes | None = None,
    level: int = 3,
    shard_bytes: int = 256 << 20,
) -> None:
    """Tokenize every row of ``docs`` and write it to a new store in ascending ``doc_id`` order.

    Null ids sort first and ties are broken by text; null text is stored as an empty string.
    ``folder`` must not already contain a store and must be accessible to PyArrow on every executor.
    If no dictionary is given, one is trained on these documents.
    """
    spark = docs.sparkSession
    folder = Folder(spark, folder).uri
    if Folder(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds a token store")
    dictionary = dictionary or train_dictionary(docs, encoder)
    fs, path = _resolve_file_system(folder)
    fs.create_dir(path)
    digest = hashlib.sha256(dictionary).digest()
    with fs.open_output_stream(f"{path}/{digest.hex()}.dictionary") as out:
        out.write(dictionary)
    header = np.array((MAGIC, encoder.id_bytes, digest), HEADER_DTYPE).tobytes()

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(level, zstd_dict, write_checksum=True)
        frames = (
            (
                doc_id,
                len(ids) // ID_DTYPE.itemsize,
                compressor.compress(_downcast_ids(ids, encoder)),
            )
            for batch in encoder.batches(batches)
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), batch["ids"].to_pylist()
            )
        )
        for part, first_frame in enumerate(frames):
            yield _write_shard(
                folder, part, header, chain([first_frame], frames), shard_bytes
            )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = materialize(ordered.mapInArrow(write_shards, _MANIFEST_SCHEMA))
    totals = with_running_columns(
        shards, [], ["task", "part"], sums={"start": col("tokens")}
    )
    manifest = totals.withColumn("start", col("start") - col("tokens")).drop(
        "task", "part"
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset) and serialised ``ids``."""
    folder = Folder(spark, folder).uri

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open_shard(folder, manifest_row["file"]) as shard:
                offsets = manifest_row["start"] + sizes_to_offsets(
                    shard.index["tokens"]
                )
                for start, end in iter_batch_bounds(shard.index["tokens"], SLICE_BYTES):
                    entries = shard.index[start:end]
                    doc_ids = pa.array(
                        entries["doc_id"].copy(), mask=~entries["has_id"]
                    )
                    ids = serialise_ids(
                        shard.read(entries), sizes_to_offsets(entries["tokens"])
                    )
                    columns = {
                        "doc_id": doc_ids,
                        "start": offsets[start:end],
                        "ids": ids,
                    }
                    yield pa.record_batch(columns)

    shards = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    return spread(shards, "file").mapInArrow(
        read_shards, "doc_id long, start long, ids binary"
    )


def read_document(folder: str, doc_id: int) -> np.ndarray:
    """Read the token ids of the first document with ``doc_id``, without using Spark.

    Raises ``KeyError`` if no document matches.
    """
    fs, path = _resolve_file_system(folder)
    in_id_range = (pc.field("first_id") <= doc_id) & (pc.field("last_id") >= doc_id)
    manifest = pq.read_table(f"{path}/manifest", filesystem=fs, filters=in_id_range)
    for name in manifest.sort_by("start")["file"].to_pylist():
        with _open_shard(folder, name) as shard:
            entries = shard.index[
                shard.index["has_id"] & (shard.index["doc_id"] == doc_id)
            ]
            if len(entries):
                return shard.read(entries[:1])
    raise KeyError(doc_id)


def summarize_token_store_round_trip(
    spark: SparkSession, location: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a scratch store and read back each document's offset, token count and CRC-32."""
    folder = f"{create_scratch_folder(spark)}/tokens"
    encoder = TextEncoder(get_tokenizer_path(BYTE_BPE, tokenizer_dir), END_ID)
    write_token_store(read_table(spark, location, "documents"), folder, encoder)
    return read_token_store(spark, folder).select(
        "doc_id",
        "start",
        (octet_length("ids") / ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def _downcast_ids(ids: bytes, encoder: TextEncoder) -> bytes:
    return np.frombuffer(ids, ID_DTYPE).astype(f"<u{encoder.id_bytes}").tobytes()


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path, which is not URL-encoded, to a PyArrow file system and path."""
    uri = folder if folder.startswith("/") else quote(folder, safe="/:@")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_shard(
    folder: str,
    part: int,
    header: bytes,
    frames: Iterator[tuple[int | None, int, bytes]],
    shard_bytes: int,
) -> pa.RecordBatch:
    """Write a shard until it is full or ``frames`` is exhausted, and return its manifest row."""
    fs, path = _resolve_file_system(folder)
    name = f"{uuid4().hex}.shard"
    entries = bytearray()
    offset = len(header)
    with fs.open_output_stream(f"{path}/{name}", buffer_size=SLICE_BYTES) as out:
        out.write(header)
        for doc_id, token_count, frame in frames:
            entry = (doc_id or 0, doc_id is not None, offset, len(frame), token_count)
            entries += np.array(entry, INDEX_ENTRY_DTYPE).tobytes()
            offset += out.write(frame)
            if offset + len(entries) >= shard_bytes:
                break
        index = np.frombuffer(entries, INDEX_ENTRY_DTYPE)
        out.write(entries + np.array(len(index), FOOTER_DTYPE).tobytes())
    id_range = pc.min_max(index["doc_id"][index["has_id"]])
    return pa.record_batch(
        {
            "task": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "part": pa.array([part], pa.int32()),
            "file": [name],
            "first_id": pa.array([id_range["min"]]),
            "last_id": pa.array([id_range["max"]]),
            "docs": [len(index)],
            "tokens": [int(index["tokens"].sum())],
        }
    )


class _Shard:
    """Shard reader that validates the dictionary against the checksum in the shard header."""

    def __init__(self, file: pa.NativeFile, fs: FileSystem, path: str):
        header = np.frombuffer(file.read_at(HEADER_DTYPE.itemsize, 0), HEADER_DTYPE)
        magic, self._id_bytes, digest = header.item()
        if magic != MAGIC:
            raise ValueError(f"a file in {path} is not a token shard")
        with fs.open_input_stream(f"{path}/{digest.hex()}.dictionary") as stream:
            dictionary = stream.readall()
        if hashlib.sha256(dictionary).digest() != digest:
            raise ValueError(f"the dictionary in {path} does not match its shards")
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        index_end = file.size() - FOOTER_DTYPE.itemsize
        count = np.frombuffer(
            file.read_at(FOOTER_DTYPE.itemsize, index_end), FOOTER_DTYPE
        ).item()
        index_size = count * INDEX_ENTRY_DTYPE.itemsize
        self.index = np.frombuffer(
            file.read_at(index_size, index_end - index_size), INDEX_ENTRY_DTYPE
        )

    def read(self, entries: np.ndarray) -> np.ndarray:
        """Return the concatenated token ids of consecutive index entries using a single read."""
        bounds = sizes_to_offsets(entries["size"]).tolist()
        data = self._file.read_at(bounds[-1], int(entries["offset"][0]))
        frames = (
            self._decompressor.decompress(data[a:b]) for a, b in zip(bounds, bounds[1:])
        )
        return np.frombuffer(b"".join(frames), f"<u{self._id_bytes}").astype(ID_DTYPE)


@contextmanager
def _open_shard(folder: str, name: str) -> Iterator[_Shard]:
    fs, path = _resolve_file_system(folder)
    with fs.open_input_file(f"{path}/{name}") as file:
        yield _Shard(file, fs, path)
