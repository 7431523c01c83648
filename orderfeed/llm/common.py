"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderfeed.session import ensure_checkpoint_dir

BATCH_BYTES = 1 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_path(spark: SparkSession, name: str) -> str:
    """A path not used before, in the folder that the driver and all executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Work before it is done once, and a lost executor costs only a reread.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(key: Column, modulus: int) -> Column:
    """crc32 of a document id's text, modulo ``modulus``; 0 to 1 of it is a fixed share of all documents."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % modulus


def numbered(df: DataFrame, groups: list[str], order: list[str], name: str, chunks: int = 1024) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``name``.

    A group is dealt over ``chunks`` chunks by the hash of ``order``; rows are
    numbered inside a chunk and shifted by the rows in earlier chunks, so a group
    that holds most rows is still shared by many tasks. Rows equal in ``order``
    take successive numbers.
    """
    chunk = "_chunk"
    keys = [*groups, chunk]
    dealt = df.withColumn(chunk, F.pmod(F.xxhash64(*order), F.lit(chunks)))
    before = Window.partitionBy(*groups).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(*keys).agg(F.count("*").alias("_rows"))
    shifts = sizes.select(
        *[F.col(k).alias(f"_of_{k}") for k in keys],
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
    )
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    joined = dealt.withColumn("_inside", inside).join(shifts, same)
    return joined.select(*df.columns, (F.col("_before") + F.col("_inside") - 1).alias(name))


def ranked(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number all rows from 1 in ``order``, in column ``name``; each task sorts one stretch of the order.

    Rows equal in ``order`` take successive numbers.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    marked = df.withColumn("_tie", F.monotonically_increasing_id())  # so that many equal rows can be parted
    dealt = stored(marked.repartitionByRange(parts, *order, F.asc("_tie")).withColumn("_part", F.spark_partition_id()), "ranked")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each part
    sizes = dealt.groupBy("_part").agg(F.count("*").alias("_rows"))
    shifts = sizes.select(F.col("_part").alias("_of"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(*order, F.asc("_tie")))
    joined = dealt.withColumn("_inside", inside).join(F.broadcast(shifts), F.col("_part") == F.col("_of"))
    return joined.select(*df.columns, (F.col("_before") + F.col("_inside")).alias(name))


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = BATCH_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into runs of rows holding about ``limit`` bytes of text; null texts are empty."""
    for batch in batches:
        texts = batch.column(text).cast(pa.large_binary())
        start = size = 0
        run: list[bytes] = []
        for i in range(batch.num_rows):
            value = texts[i].as_py() or b""
            run.append(value)
            size += len(value)
            if size >= limit or i + 1 == batch.num_rows:
                yield batch.slice(start, i + 1 - start), run
                start, size, run = i + 1, 0, []
