"""One loader for configuration and history tables, from Parquet or a relational store.

Types are declared here and never inferred from values. A caller's filter is
applied as a DataFrame filter, so Catalyst pushes it into the Parquet scan or
into the JDBC query.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_COLUMNS = [
    "purchase_order_number",
    "purchase_order_date",
    "customer_first_name",
    "customer_last_name",
    "address_1",
    "address_2",
    "city",
    "country",
    "state",
    "zip",
    "phone",
    "sku",
    "quantity",
]
"""The thirteen canonical order-line columns, in their canonical order."""

SCHEMAS: dict[str, str] = {
    "dropshippers": "id int, name string, code string, use_our_shipping_account boolean, "
    "ftp_folder_name string, po_header_format_detail_id int",
    "file_formats": "id int, name string, type string",
    "dropshipper_file_formats": "dropshipper_id int, format_id int",
    "file_format_details": "id int, format_id int, header_name string, header_order int, header_mapping_id int",
    "header_mappings": "id int, normalized_name string",
    "countries": "id int, name string, two_letter_code string, three_letter_code string",
    "states": "id int, country_id int, code string, name string",
    "excluded_shipping_states": "state_id int",
    "store_date_formats": "id bigint, pattern string",
    "inbound_files": "path string, modification_time timestamp_ntz, length bigint, content binary",
    "staged_lines": "partner_folder string, file_name string, received_at timestamp_ntz, row_no int, "
    + ", ".join(f"{c} string" for c in LINE_COLUMNS),
    "purchase_order_files": "id bigint, dropshipper_id int, file_name string, date timestamp_ntz",
    "purchase_orders": "id bigint, purchase_order_number string, purchase_order_date timestamp_ntz, "
    "date_added timestamp_ntz, customer_first_name string, customer_last_name string, address string, "
    "city string, state int, zip string, country int, phone bigint, dropshipper_id int",
}
"""Declared schema of every input table."""

GROWING_TABLES = {"inbound_files", "staged_lines", "purchase_order_files", "purchase_orders"}
"""Tables that grow with the data (the others are fixed-size configuration)."""


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least as many partitions as the cluster has task slots.

    A small input stored as one Parquet row group is read by a single task,
    which would run every narrow step after it (parsing, cleansing) on one
    core. Such an input is redistributed round-robin; an input that already
    has enough splits (any large one) is returned unchanged, so no shuffle is
    added at scale. The check reads only the planned split count.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism) if few_splits(df) else df


def few_splits(df: DataFrame) -> bool:
    """Whether a scan of ``df`` has fewer tasks than can run at once."""
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


@dataclass
class Tables:
    """Where the input tables live.

    ``kind`` is ``"parquet"`` (``root`` is a folder holding ``<name>.parquet``)
    or ``"jdbc"`` (``root`` is the JDBC URL; ``options`` carries driver, user,
    password and the like).
    """

    spark: SparkSession
    root: str
    kind: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def load(self, name: str, where: Column | str | None = None) -> DataFrame:
        """Read table ``name`` with its declared columns and types.

        Every stored row is returned unchanged (repeats and NULLs kept); ``where``
        keeps exactly the rows that satisfy it.
        """
        schema = SCHEMAS[name]
        if self.kind == "parquet":
            df = self.spark.read.schema(schema).parquet(self.path(name))
        elif self.kind == "jdbc":
            df = (
                self.spark.read.format("jdbc")
                .option("url", self.root)
                .option("dbtable", self.options.get(f"table.{name}", name))
                .option("customSchema", schema)
                .options(**{k: v for k, v in self.options.items() if not k.startswith("table.")})
                .load()
            )
            names = [f.split()[0] for f in schema.split(", ")]
            types = [" ".join(f.split()[1:]) for f in schema.split(", ")]
            df = df.select(*[F.col(n).cast(t).alias(n) for n, t in zip(names, types)])
        else:
            raise ValueError(f"unknown table source kind: {self.kind}")
        if where is not None:
            df = df.filter(where)
        if name in GROWING_TABLES:
            df = spread(df)
        return df


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The partner table read through the common loader, every row unchanged."""
    return Tables(spark, tables_dir).load("dropshippers")


TABLE_SCAN_SQL = "SELECT * FROM dropshippers"
"""Every stored partner row, unchanged."""
