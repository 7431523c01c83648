"""Move judged files out of the landing folder once their import has committed."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderfeed.sources.landing import arrow_location, dealt
from orderfeed.sources.tables import spread


def with_spare_names(dispositions: DataFrame) -> DataFrame:
    """Add ``spare``, the name that a file judged in ``batch_id`` gets in its log if an earlier copy has taken ``target``.

    It has a digest of batch and source in it, so each copy has its own, also if a move
    is repeated, and no partner sends a file of that name.
    """
    digest = F.substring(F.sha2(F.concat_ws(":", "batch_id", "source"), 256), 1, 16)
    return dispositions.withColumn("spare", F.concat_ws(".", "target", digest, F.lit("copy")))


def move_files(dispositions: DataFrame, root: str) -> None:
    """Move each ``source`` to its ``target``, or to its spare name if that is taken; all are relative to ``root``.

    Only the very file that was judged moves: a source that is gone was moved before,
    and one with another ``modification_time`` was sent since and waits for its own
    verdict. So an interrupted move is finished by running it again, a task that Spark
    repeats does no harm, and no file replaces another.
    """
    base = arrow_location(dispositions.sparkSession, root)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(base)
        for batch in batches:
            moved = 0
            for source, target, spare, changed in zip(*(batch.column(c).to_pylist() for c in ("source", "target", "spare", "changed"))):
                here, there = store.get_file_info([f"{folder}/{source}", f"{folder}/{target}"])
                if here.type == fs.FileType.NotFound or here.mtime_ns // 1000 != changed:
                    continue
                place = there.path if there.type == fs.FileType.NotFound else f"{folder}/{spare}"
                store.create_dir(posixpath.dirname(place), recursive=True)
                try:
                    store.move(here.path, place)
                    moved += 1
                except FileNotFoundError:  # a second attempt of this task was faster
                    if store.get_file_info(place).type == fs.FileType.NotFound:
                        raise
            yield pa.RecordBatch.from_pydict({"moved": [moved]})

    changed = F.unix_micros(F.col("modification_time").cast("timestamp")).alias("changed")
    spread(with_spare_names(dispositions).select("source", "target", "spare", changed)).mapInArrow(move, "moved long").agg(F.sum("moved")).collect()


def locate_files(files: DataFrame, dispositions: DataFrame, root: str) -> DataFrame:
    """Where each file (``path``) is now, with its size and digest: ``source``, ``location``, ``length``, ``sha256``.

    A file is looked for at its own path and in its log, under its spare name first;
    one found at both gives two rows, and a lost one a row without location.
    """
    base = arrow_location(files.sparkSession, root)
    places = files.select(F.col("path").alias("source")).join(
        with_spare_names(dispositions).select("source", "target", "spare"), "source", "left")

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(base)
        for batch in batches:
            rows = []
            for source, target, spare in zip(*(batch.column(c).to_pylist() for c in ("source", "target", "spare"))):
                infos = [(p, store.get_file_info(f"{folder}/{p}")) for p in (source, spare, target) if p is not None]
                found = [(p, info) for p, info in infos if info.type == fs.FileType.File]
                if spare in [p for p, _ in found]:  # then the target is an earlier copy
                    found = [(p, info) for p, info in found if p != target]
                for place, info in found:
                    digest = sha256()
                    with store.open_input_stream(info.path, compression=None) as stream:
                        while block := stream.read(1 << 20):
                            digest.update(block)
                    rows.append((source, place, info.size, digest.hexdigest()))
                if not found:
                    rows.append((source, None, None, None))
            types = [("source", pa.string()), ("location", pa.string()), ("length", pa.int64()), ("sha256", pa.string())]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, types)], [n for n, _ in types])

    return dealt(places, "source").mapInArrow(look, "source string, location string, length bigint, sha256 string")
