"""Landed order files: listing from a folder tree, and the catalog partner of each file.

A landed file is one row ``(path, modification_time, length, content)``, the
shape Spark's ``binaryFile`` source gives. Paths are relative to the landing
root: ``dropshipper/<folder>/orders/<file_name>``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDING_PATH = r"^dropshipper/([^/]+)/orders/([^/]+)\z"
"""Form of a landed order file's path: partner folder and file name."""


def arrow_location(spark: SparkSession, root: str) -> str:
    """``root`` as Arrow's file systems name it: an absolute path on a local disk, else a URI."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root.rstrip("/"))
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else uri.toString().replace("s3a://", "s3://", 1)


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root/dropshipper/*/orders/``: ``(path, modification_time, length)``.

    The driver lists the partner folders, and a task for each lists the files in it.
    Unlike Spark's file sources this keeps zero-byte files and names starting with '_'
    or '.'; only the checksum files that Hadoop keeps beside others are left out.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/dropshipper/*/orders")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = [(s.getPath().getParent().getName(),) for s in found if s.isDirectory()]
    base = arrow_location(spark, root)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(base)
        for batch in batches:
            for folder in batch.column("folder").to_pylist():
                infos = [i for i in store.get_file_info(fs.FileSelector(f"{top}/dropshipper/{folder}/orders")) if i.type == fs.FileType.File]
                sums = {f".{i.base_name}.crc" for i in infos}
                infos = [i for i in infos if i.base_name not in sums]
                yield pa.RecordBatch.from_pydict({
                    "path": pa.array([f"dropshipper/{folder}/orders/{i.base_name}" for i in infos], pa.string()),
                    "changed": pa.array([i.mtime_ns // 1000 for i in infos], pa.int64()),
                    "length": pa.array([i.size for i in infos], pa.int64())})

    names = spark.createDataFrame(folders, "folder string").repartition(max(1, len(folders)), "folder")
    listing = names.mapInArrow(look, "path string, changed long, length long")
    return listing.select("path", F.timestamp_micros("changed").cast("timestamp_ntz").alias("modification_time"), "length")


def dealt(files: DataFrame, path: str) -> DataFrame:
    """A table of files, by the column ``path``, over enough tasks to read what is in them.

    The table itself is small, so unless their number is given, few tasks would read all contents.
    """
    session = files.sparkSession
    tasks = max(4 * session.sparkContext.defaultParallelism, int(session.conf.get("spark.sql.shuffle.partitions")))
    return files.repartition(tasks, path)


def read_files(listing: DataFrame, root: str) -> DataFrame:
    """``listing`` with each file's ``content``; a file that is no longer there gives no row.

    Tasks read through Arrow's file systems, one file at a time, and take all kinds of
    files alike.
    """
    base = arrow_location(listing.sparkSession, root)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(base)
        for batch in batches:
            for i, path in enumerate(batch.column("path").to_pylist()):
                try:
                    with store.open_input_file(f"{folder}/{path}") as file:
                        content = pa.array([file.read()], pa.binary())
                except FileNotFoundError:
                    continue
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, content], [*batch.schema.names, "content"])

    files = dealt(listing.select("path", "modification_time", "length"), "path")
    return files.mapInArrow(read, "path string, modification_time timestamp_ntz, length bigint, content binary")


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """Landed-file rows of every file under ``root/dropshipper/*/orders/``, paths relative to ``root``."""
    return read_files(list_landing(spark, root), root)


def landing_files(inbound: DataFrame, partners: DataFrame) -> DataFrame:
    """Files in a catalog partner's landing folder, with folder, name and partner.

    Zero-byte files and names starting with '_' or '.' are listed like any
    other; files of other folders or sub-folders are not. ``partners`` is the
    size-checked partner catalog. Content columns pass through.
    """
    p = partners.select(
        F.col("ftp_folder_name").alias("folder"), F.col("id").alias("dropshipper_id"),
        F.col("name").alias("partner_name"), F.col("headers").alias("template"), "po_header_name",
        *[c for c in partners.columns if c == "template_columns"],
    )
    files = inbound.withColumn("folder", F.regexp_extract("path", LANDING_PATH, 1)).withColumn(
        "file_name", F.regexp_extract("path", LANDING_PATH, 2)
    ).filter(F.col("path").rlike(LANDING_PATH))
    return files.join(p, "folder")
