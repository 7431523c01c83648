"""Token ids of documents in seekable compressed files.

A file is a run of independent zstandard frames, of a fixed size before
compression, that hold the ids of successive documents as little-endian unsigned
32-bit integers. One more frame lists the documents (an Arrow stream of key and
number of ids). The file ends with a seek table in zstandard's seekable format: a
skippable frame with each frame's sizes and checksum. Any zstandard reader can
decompress the file as a whole; ``TokenFile`` decompresses what a document needs.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderfeed.llm.tokens import encoder, tokenizer_definition
from orderfeed.llm.words import runs
from orderfeed.sources.landing import arrow_location

FRAME_BYTES = 1 << 20
SKIPPABLE, SEEKABLE, CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
ENTRY, FOOTER = struct.Struct("<III"), struct.Struct("<IBI")


class TokenFileWriter:
    """Writes documents to an open stream; holds one frame and the list of documents."""

    def __init__(self, out, key_type: pa.DataType):
        self.out, self.key_type = out, key_type
        self.pending, self.frames = bytearray(), []
        self.keys: list = []
        self.counts: list[int] = []

    def add(self, key, ids: bytes) -> None:
        self.keys.append(key)
        self.counts.append(len(ids) // 4)
        self.pending += ids
        while len(self.pending) >= FRAME_BYTES:
            self._frame(bytes(self.pending[:FRAME_BYTES]))
            del self.pending[:FRAME_BYTES]

    def _frame(self, data: bytes) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(data)
        self.out.write(packed)
        self.frames.append(ENTRY.pack(len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        if self.pending:
            self._frame(bytes(self.pending))
        listed = pa.table({"key": pa.array(self.keys, self.key_type), "n_tokens": pa.array(self.counts, pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, listed.schema) as stream:
            stream.write_table(listed)
        self._frame(sink.getvalue().to_pybytes())
        table = b"".join(self.frames) + FOOTER.pack(len(self.frames), CHECKSUMS, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        count, flags, magic = FOOTER.unpack(self._at(size - FOOTER.size, FOOTER.size))
        if magic != SEEKABLE or not flags & CHECKSUMS:
            raise ValueError("the file does not end with a seek table")
        table = self._at(size - FOOTER.size - count * ENTRY.size, count * ENTRY.size)
        self.entries = list(ENTRY.iter_unpack(table))
        self.starts = [0, *np.cumsum([packed for packed, _, _ in self.entries]).tolist()]
        listed = pa.ipc.open_stream(self.frame(count - 1)).read_all()
        self.keys, self.counts = listed["key"], listed["n_tokens"].to_numpy()
        self.first = np.concatenate([[0], np.cumsum(self.counts)])
        self.held = (-1, b"")

    def _at(self, start: int, size: int) -> bytes:
        self.source.seek(start)
        return self.source.read(size)

    def frame(self, i: int) -> bytes:
        packed, size, checksum = self.entries[i]
        data = zstandard.ZstdDecompressor().decompress(self._at(self.starts[i], packed), max_output_size=size)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {i} does not match its checksum")
        return data

    def ids(self, document: int) -> bytes:
        """Ids of the file's n-th document; only the frames that hold them are read."""
        low, high = 4 * int(self.first[document]), 4 * int(self.first[document + 1])
        parts = []
        for i in range(low // FRAME_BYTES, -(-high // FRAME_BYTES)):
            if self.held[0] != i:
                self.held = (i, self.frame(i))
            parts.append(self.held[1][max(0, low - i * FRAME_BYTES) : high - i * FRAME_BYTES])
        return b"".join(parts)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, key: str = "doc_id",
                      text: str = "text") -> None:
    """Write all documents in ascending order of ``key``, as files under ``path`` and a table ``files`` that lists them.

    Each task writes one file under a name of its own, and only those that Spark
    commits are listed, so the remains of a lost executor are never read. Null and
    empty texts hold ``end_id`` alone; repeated rows are written as often as they
    occur; rows without a key come first.
    """
    definition, location = tokenizer_definition(docs.sparkSession, tokenizer), arrow_location(docs.sparkSession, path)
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(definition.value), TaskContext.get().partitionId()
        store, folder = fs.FileSystem.from_uri(location)
        out = name = None
        for batch, texts in runs(batches, "text"):
            if out is None:
                name = f"tokens-{part:06d}-{uuid.uuid4().hex}.zst"
                store.create_dir(folder, recursive=True)
                stream = store.open_output_stream(f"{folder}/{name}", compression=None)
                out = TokenFileWriter(stream, batch.column("key").type)
            ids, ends = encode(texts)
            for value, first, last in zip(batch.column("key").to_pylist(), ends, ends[1:]):
                out.add(value, bytes(ids[first:last]) + end)
        if out is not None:
            out.close()
            stream.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "n_tokens": [sum(out.counts)]})

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(write, "part long, file string, n_tokens long").write.parquet(f"{path}/files")


def read_token_files(spark: SparkSession, path: str, key_type: str = "long", keys: list | None = None) -> DataFrame:
    """Documents of ``write_token_files``: ``key``, ``start`` (ids of all documents before it) and ``ids``.

    With ``keys``, only the frames that hold these documents are decompressed.
    """
    files = spark.read.parquet(f"{path}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    wanted, location = None if keys is None else set(keys), arrow_location(spark, path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(location)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{folder}/{row['file']}") as source:
                    tokens = TokenFile(source)
                    chosen = [i for i, k in enumerate(tokens.keys.to_pylist()) if wanted is None or k in wanted]
                    run, size = [], 0
                    for n, i in enumerate(chosen):
                        run.append((i, tokens.ids(i)))
                        size += len(run[-1][1])
                        if size >= FRAME_BYTES or n + 1 == len(chosen):
                            of = [i for i, _ in run]
                            yield pa.RecordBatch.from_arrays([
                                tokens.keys.take(pa.array(of)).combine_chunks(),
                                pa.array(row["before"] + tokens.first[of], pa.int64()),
                                pa.array([ids for _, ids in run], pa.binary())], ["key", "start", "ids"])
                            run, size = [], 0

    return listed.repartition(max(1, files.count())).mapInArrow(read, f"key {key_type}, start long, ids binary")
