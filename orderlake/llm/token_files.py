"""Token streams in Arrow files of equal-length sequences with masks, readable at any position.

Documents are encoded in key order. Every task writes one Arrow IPC file whose record batches hold
fixed-size lists: ``tokens`` (sequences of equal length) and ``mask`` (true where a token is real, false
where the last sequence is filled up). A Parquet index beside the files tells where each document lies.
Batches have equal shapes, so any token is found by division, and a memory-mapped file is read without
copying.

Null texts are taken as empty: such a document holds the end token alone. Repeated keys keep a row each.
An empty table gives an index without rows.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.ipc as ipc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.encoding import byte_level_store, token_ids
from orderlake.llm.pieces import blocks

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
INDEX_SCHEMA = "doc_id bigint, file string, file_start bigint, n_tokens bigint"


def open_store(folder: str, mapped: bool = False) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder; local files can be memory-mapped."""
    store, path = pafs.FileSystem.from_uri(folder)
    if mapped and isinstance(store, pafs.LocalFileSystem):
        store = pafs.LocalFileSystem(use_mmap=True)
    return store, path


class SequenceFile:
    """Writes a token stream as record batches of equal-length sequences with their masks."""

    def __init__(self, store: pafs.FileSystem, path: str, width: np.dtype, length: int, rows: int):
        self.width, self.length, self.size = width, length, length * rows
        self.waiting: list[np.ndarray] = []
        self.held = 0
        self.schema = pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(width), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.out = store.open_output_stream(path)
        self.writer = ipc.new_file(self.out, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.width))
        self.held += len(ids)
        if self.held >= self.size:
            stream = np.concatenate(self.waiting)
            full = len(stream) // self.size * self.size
            for at in range(0, full, self.size):
                self._write(stream[at:at + self.size], self.size)
            self.waiting, self.held = [stream[full:].copy()], len(stream) - full

    def _write(self, stream: np.ndarray, real: int) -> None:
        mask = pa.array(np.arange(len(stream)) < real)
        self.writer.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(stream), self.length),
            pa.FixedSizeListArray.from_arrays(mask, self.length)], schema=self.schema))

    def close(self) -> None:
        if self.held:
            stream = np.concatenate(self.waiting)
            padded = np.zeros(-(-len(stream) // self.length) * self.length, self.width)
            padded[:len(stream)] = stream
            self._write(padded, len(stream))
        self.writer.close()
        self.out.close()


class SequenceReader:
    """Reads any range of a written token stream; whole batches are views of the mapped file."""

    def __init__(self, store: pafs.FileSystem, path: str):
        self.reader = ipc.open_file(store.open_input_file(path))
        self.at, self.batch, self.size = -1, np.empty(0, np.uint32), 0
        if self.reader.num_record_batches:
            first = self.reader.get_batch(0)
            self.size = first.num_rows * first.schema.field("tokens").type.list_size

    def tokens(self, start: int, length: int) -> Iterator[np.ndarray]:
        """The tokens of a range, in consecutive parts."""
        end = start + length
        while start < end:
            k = start // self.size
            if k != self.at:
                self.at, self.batch = k, self.reader.get_batch(k)["tokens"].flatten().to_numpy()
            part = self.batch[start - k * self.size:end - k * self.size]
            yield part
            start += len(part)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      doc_id: str = "doc_id", text: str = "text", length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode documents in key order into ``folder`` and return the stored index, one row per document.

    A task that runs again writes a new file under a new name, and the index names only files of tasks
    that succeeded, so lost executors and speculative copies do no harm.
    """
    def write(batches):
        texts_store = byte_level_store(tokenizer_path)
        widest = max([end_id, *(i for i in special_ids(tokenizer_path))])
        width = np.dtype("<u2" if widest < 1 << 16 else "<u4")
        name, out, total = f"tokens-{uuid.uuid4().hex}.arrow", None, 0
        for batch in batches:
            for part in split_rows(batch):
                if out is None:
                    store, path = open_store(folder)
                    store.create_dir(path, recursive=True)
                    out = SequenceFile(store, f"{path}/{name}", width, length, SEQUENCES_PER_BATCH)
                ids, ends = token_ids(texts_store, part.column(1))
                stream = np.insert(ids, ends[1:], end_id)
                out.add(stream)
                counts = np.diff(ends) + 1
                yield pa.record_batch([part.column(0), pa.array([name] * len(counts), pa.string()),
                                       pa.array(total + np.cumsum(counts) - counts), pa.array(counts)],
                                      names=["doc_id", "file", "file_start", "n_tokens"])
                total += len(stream)
        if out is not None:
            out.close()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX_SCHEMA).write.mode("overwrite").parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def special_ids(tokenizer_path: str) -> range:
    """All ids a tokenizer file can give."""
    from orderlake.llm.encoding import load_tokenizer
    return range(load_tokenizer(tokenizer_path).get_vocab_size())


def split_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch of (key, text) rows that hold a bounded amount of text."""
    at = 0
    for part in blocks(batch.column(1)):
        yield batch.slice(at, len(part))
        at += len(part)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files of a folder back: one row per document with its place, length and checksum.

    ``start`` counts the tokens of all documents before it in key order.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    # one row per file, so this window over files stays small
    files = index.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n"))
    order = Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("file", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("files_before"))

    def read(batches):
        store, path = open_store(folder, mapped=True)
        name, reader = None, None
        for batch in batches:
            sums = np.empty(batch.num_rows, np.int64)
            columns = (batch.column(c).to_pylist() for c in ("file", "file_start", "n_tokens"))
            for row, (file, start, count) in enumerate(zip(*columns, strict=True)):
                if file != name:
                    name, reader = file, SequenceReader(store, f"{path}/{file}")
                crc = 0
                for part in reader.tokens(start, count):
                    crc = zlib.crc32(part.astype("<u4").tobytes(), crc)
                sums[row] = crc
            yield pa.record_batch([*batch.columns, pa.array(sums)], names=[*batch.schema.names, "ids_crc32"])

    found = index.mapInArrow(read, f"{INDEX_SCHEMA}, ids_crc32 bigint")
    return found.join(F.broadcast(before), "file").select(
        "doc_id", (F.col("files_before") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32", "file", "file_start")
