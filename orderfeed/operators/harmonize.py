"""Header renaming to canonical column names, and the canonical line table of parsed files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderfeed.sources import csv_feed as P
from orderfeed.sources.tables import LINE_COLUMNS


def standardize_headers(headers: DataFrame, keys: Sequence[str], aliases: DataFrame) -> DataFrame:
    """Rename header positions to canonical names.

    ``headers`` has ``keys``, ``position`` and ``header``. For each canonical
    name, the first of its variants present among a key's headers renames
    that header; a header claimed by two names goes to the lower mapping id.
    Adds ``column_name`` (the header itself when nothing renames it).
    ``aliases`` is the size-checked alias lookup.
    """
    keys = list(keys)
    variants = aliases.select(
        "mapping_id", "normalized_name", F.posexplode("variants").alias("vidx", "variant")
    )
    hits = headers.join(variants, headers.header == variants.variant)
    chosen = hits.groupBy(*keys, "mapping_id").agg(F.min("vidx").alias("vidx"))
    renames = hits.join(chosen, [*keys, "mapping_id", "vidx"])
    best = renames.groupBy(*keys, "position").agg(F.min_by("normalized_name", "mapping_id").alias("_name"))
    return (
        headers.join(best, [*keys, "position"], "left")
        .withColumn("column_name", F.coalesce("_name", "header"))
        .drop("_name")
    )


def template_columns(partners: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``template_columns`` to the partner catalog: its template's headers renamed."""
    headers = partners.select("ftp_folder_name", F.posexplode("headers").alias("position", "header"))
    renamed = standardize_headers(headers, ["ftp_folder_name"], aliases)
    cols = renamed.groupBy("ftp_folder_name").agg(
        F.sort_array(F.collect_list(F.struct("position", "column_name"))).alias("_c")
    ).select("ftp_folder_name", F.transform("_c", lambda c: c["column_name"]).alias("template_columns"))
    return partners.join(cols, "ftp_folder_name", "left")


def canonical_lines(files: DataFrame, keep: Sequence[str] = (), with_file_po: bool = False) -> DataFrame:
    """One row per data record of each parsed file, in canonical columns.

    ``files`` carries ``rows`` and ``template_columns`` (the file's renamed
    headers). Records whose cells are all NULL are dropped; a NULL cell or a
    column the file lacks gives ''. ``row_no`` counts data records from 1.
    ``with_file_po`` adds ``file_po``: the cell under the partner's PO-number
    header (space-stripped header equal to ``po_header_name``), for the ledger.
    """
    extra = ["header", "po_header_name"] if with_file_po else []
    exploded = files.select(
        "path", *keep, "template_columns", *extra, F.posexplode("rows").alias("_pos", "_row")
    ).filter(F.exists("_row", lambda c: c.isNotNull()))
    cols = [
        F.coalesce(
            P.cell(F.col("_row"), F.array_position("template_columns", F.lit(c)).cast("int")), F.lit("")
        ).alias(c)
        for c in LINE_COLUMNS
    ]
    if with_file_po:
        cols.append(P.cell(F.col("_row"), F.array_position("header", F.col("po_header_name")).cast("int")).alias("file_po"))
    return exploded.select("path", (F.col("_pos") + 1).cast("int").alias("row_no"), *keep, *cols)
