"""Jobs over landed files: listing, encodings, parse, file rules, verdicts and file-level outputs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderfeed import DEFAULT_RUN_TS
from orderfeed.operators import file_rules as R
from orderfeed.operators.harmonize import canonical_lines, standardize_headers
from orderfeed.operators.lookup import bounded_broadcast
from orderfeed.plans.config_jobs import PARTNER_CATALOG_SQL
from orderfeed.plans.context import Run
from orderfeed.session import scratch_dir
from orderfeed.sources import csv_feed as P
from orderfeed.sources.landing import landing_files as list_landing
from orderfeed.sources.landing import read_landing

META = ["path", "folder", "file_name", "dropshipper_id", "partner_name", "length", "modification_time"]
ORDER_LOG, ERROR_LOG = "dropshipper_logs/order_logs", "dropshipper_logs/error_logs"
"""Archive folders for valid and invalid files."""

MAX_BROADCAST_FILES = 500_000
"""Largest set of valid paths shipped whole to every task when selecting valid files."""


class FileRun(Run):
    """A run over landed files (``inbound``; by default the ``inbound_files`` table)."""

    def __init__(self, spark: SparkSession, tables_dir, run_ts: str = DEFAULT_RUN_TS,
                 inbound: DataFrame | None = None, ledger: DataFrame | None = None,
                 extra_rules: Sequence[tuple[str, Column]] = (), arrival_order: bool = False, **kw):
        super().__init__(spark, tables_dir, run_ts, **kw)
        self._inbound = inbound
        self._ledger = ledger
        self.extra_rules = list(extra_rules)
        self.arrival_order = arrival_order

    def inbound(self) -> DataFrame:
        return self._inbound if self._inbound is not None else self.tables.load("inbound_files")

    def ledger(self) -> DataFrame:
        return self._ledger if self._ledger is not None else self.tables.load("purchase_order_files")

    @cached_property
    def landing(self) -> DataFrame:
        """Listed files of catalog partners, with content and the partner's template."""
        return list_landing(self.inbound(), self.catalog.small("partners_with_columns"))

    @cached_property
    def parsed(self) -> DataFrame:
        """Listed files with their parse (only files passing the cheap rules are parsed)."""
        return R.parse_gated(self.landing)

    def parse_once(self) -> FileRun:
        """Store the parse of all files, without their contents, for runs that need it for verdicts and for lines."""
        path = f"{scratch_dir(self.spark, 'parsed')}/files"
        parsed = self.parsed.drop("content")
        parsed.write.parquet(path)
        self.parsed = self.spark.read.schema(parsed.schema).parquet(path)
        return self

    @cached_property
    def checked(self) -> DataFrame:
        """Per-file results of the content rules, without content: one small row per file."""
        return self.parsed.select(
            *META, "encoding", "raw_header", "header", "template", "template_columns", "po_header_name",
            R.matches_template().alias("_r_template"),
            R.required_content().alias("_r_required"),
            F.when(F.col("po_header_name").isNotNull(), F.size(F.filter(
                "rows",
                lambda r: P.cell(r, F.array_position("header", F.col("po_header_name")).cast("int")).isNotNull(),
            ))).otherwise(F.lit(0)).alias("po_numbers"),
            F.size("rows").cast("bigint").alias("records"),
        )

    def rules(self) -> list[tuple[str, Column]]:
        """The ordered file rules over ``checked`` rows; extra rules are tried last."""
        return [
            ("file_not_empty", R.not_empty()),
            ("file_is_csv", R.is_csv()),
            ("file_matches_template", F.col("_r_template")),
            ("file_not_duplicate", R.not_duplicate()),
            ("file_required_content", F.col("_r_required")),
            *self.extra_rules,
        ]

    @cached_property
    def ruled(self) -> DataFrame:
        """One row per listed file with the first failing rule's ``reason`` (NULL if none), before name clashes.

        In arrival order also ``pre_dup_reason``, that of the rules up to the duplicate rule.
        """
        rules = self.rules()
        ruled = R.apply_rules(R.mark_in_ledger(self.checked, self.ledger()), rules)
        if self.arrival_order:
            ruled = ruled.withColumn("pre_dup_reason", F.coalesce(*[r for _, r in rules[:3]], R.not_duplicate()))
        return ruled

    @cached_property
    def verdicts(self) -> DataFrame:
        """One row per listed file: the first failing rule's reason (NULL when valid), then name clashes."""
        if self.arrival_order:
            settled = R.settle_by_arrival(self.ruled).drop("pre_dup_reason")
        else:
            settled = R.settle_name_clashes(self.ruled)
        return settled.withColumn("valid", F.col("reason").isNull())

    def valid_parsed(self) -> DataFrame:
        """Parsed valid files (content-bearing rows stay where they are; the valid-path set is broadcast
        when small enough, else joined by shuffle)."""
        valid = self.verdicts.filter("valid").select("path")
        return self.parsed.join(bounded_broadcast(valid, MAX_BROADCAST_FILES), "path", "left_semi")

    def feed_lines(self, with_file_po: bool = False, more: Sequence[str] = ()) -> DataFrame:
        """Canonical line table of all valid files, with the file columns ``more``."""
        return canonical_lines(
            self.valid_parsed(), keep=["dropshipper_id", "partner_name", "file_name", *more], with_file_po=with_file_po
        )


def _run(spark, tables_dir) -> FileRun:
    return FileRun(spark, tables_dir)


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order files waiting in each catalog partner's landing folder."""
    return _run(spark, tables_dir).landing.select(
        "path", "folder", "file_name", "dropshipper_id", "length", "modification_time"
    )


def csv_encoding_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoding each landed file is read with."""
    return _run(spark, tables_dir).landing.select("path", P.encoding(F.col("content")).alias("encoding"))


def _rule(df: DataFrame, reason: Column) -> DataFrame:
    return df.select("path", reason.isNull().alias("ok"), reason.alias("reason"))


def file_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First file rule: at least one byte."""
    return _rule(_run(spark, tables_dir).landing, R.not_empty())


def file_is_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second file rule: name ends in '.csv'."""
    return _run(spark, tables_dir).landing.transform(lambda d: _rule(d, R.is_csv()))


def file_matches_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Third file rule: header equals the partner's template."""
    checked = _run(spark, tables_dir).checked
    return _rule(checked.filter(R.cheap_ok()), F.col("_r_template"))


def file_not_duplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fourth file rule: the name is not in the file ledger."""
    run = _run(spark, tables_dir)
    marked = R.mark_in_ledger(run.landing.select(*META), run.ledger())
    return _rule(marked, R.not_duplicate())


def file_required_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifth file rule: every required column holds a value."""
    checked = _run(spark, tables_dir).checked
    return _rule(checked.filter(R.cheap_ok() & F.col("_r_template").isNull()), F.col("_r_required"))


def file_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed file's verdict and reason."""
    return _run(spark, tables_dir).verdicts.select("path", "dropshipper_id", "file_name", "valid", "reason")


def hidden_landing_files(spark: SparkSession, tables_dir: str, landing_root: str) -> DataFrame:
    """Verdicts of the files in a landing folder whose names begin with '_' or '.', with their data records."""
    verdicts = FileRun(spark, tables_dir, inbound=read_landing(spark, landing_root)).verdicts
    return verdicts.filter(F.col("file_name").rlike("^[_.]")).select(
        "path", "length", "valid", "reason", F.when(F.col("valid"), F.col("records")).alias("records"))


def strip_header_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header of each readable file, spaces removed."""
    checked = _run(spark, tables_dir).checked
    return checked.filter(R.cheap_ok() & R.has_header()).select("path", "header")


def standardize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each readable file's headers renamed to canonical names."""
    run = _run(spark, tables_dir)
    headers = run.checked.filter(R.cheap_ok() & R.has_header()).select(
        "path", F.posexplode("header").alias("position", "header")
    ).withColumn("position", F.col("position") + 1)
    return standardize_headers(headers, ["path"], run.catalog.small("aliases")).select(
        "path", "position", "header", "column_name"
    )


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of every accepted file in long form: file, line, header position and value."""
    files = _run(spark, tables_dir).parse_once().valid_parsed()
    records = files.select("path", "raw_header", F.posexplode("rows").alias("_pos", "_row"))
    return records.select(
        "path",
        (F.col("_pos") + 1).cast("int").alias("row_no"),
        F.posexplode("raw_header").alias("_hpos", "header"),
        "_row",
    ).select(
        "path", "row_no", (F.col("_hpos") + 1).cast("int").alias("position"), "header",
        F.get("_row", F.col("_hpos")).alias("value"),
    )


def union_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of all valid files stacked into one canonical, all-text table."""
    from orderfeed.sources.tables import LINE_COLUMNS

    return _run(spark, tables_dir).parse_once().feed_lines().select("path", "row_no", "dropshipper_id", *LINE_COLUMNS)


def po_numbers(files: DataFrame) -> DataFrame:
    """Non-blank values of each file's PO-number column, one row per data record."""
    pos = F.array_position("header", F.col("po_header_name")).cast("int")
    records = files.select("path", "file_name", pos.alias("_p"), F.posexplode("rows").alias("_pos", "_row"))
    return records.select(
        "path", "file_name", (F.col("_pos") + 1).cast("int").alias("row_no"),
        P.cell(F.col("_row"), F.col("_p")).alias("purchase_order_number"),
    ).filter(F.col("purchase_order_number").isNotNull())


def file_po_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PO numbers carried by each valid file, for the file ledger."""
    return po_numbers(_run(spark, tables_dir).parse_once().valid_parsed())


def dispositions(verdicts: DataFrame, *more: str) -> DataFrame:
    """Archive target and reason for every listed file, and the columns ``more``."""
    target = F.concat_ws(
        "/", F.when(F.col("valid"), F.lit(ORDER_LOG)).otherwise(F.lit(ERROR_LOG)), "folder", "file_name"
    )
    return verdicts.select(F.col("path").alias("source"), target.alias("target"), "reason", *more)


def file_disposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each landed file is archived."""
    return dispositions(_run(spark, tables_dir).verdicts)


def ledger_rows(verdicts: DataFrame, run_ts: str) -> DataFrame:
    """File-ledger rows of the valid files."""
    return verdicts.filter("valid").select(
        "file_name", "dropshipper_id", F.lit(run_ts).cast("timestamp_ntz").alias("date"),
        F.col("po_numbers").cast("bigint").alias("po_numbers"),
    )


def file_ledger(spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Ledger rows registering every valid file."""
    return ledger_rows(FileRun(spark, tables_dir, run_ts).verdicts, run_ts)


def partner_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per folder and verdict reason."""
    return _run(spark, tables_dir).verdicts.groupBy("folder", "reason").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")
    )


def layout_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header layouts sent that differ from the registered template."""
    checked = _run(spark, tables_dir).checked
    return (
        checked.filter(R.cheap_ok() & R.has_header() & ~(F.col("header") == F.col("template")))
        .groupBy("folder", "header")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.min("modification_time").alias("first_seen"),
            F.max("modification_time").alias("last_seen"),
        )
    )


def po_file_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files carrying each PO number."""
    return file_po_numbers(spark, tables_dir).groupBy("purchase_order_number").agg(
        F.count_distinct("path").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.sort_array(F.collect_set("file_name")).alias("file_names"),
    )


LANDING_FILES_CTE_SQL = f"""
cat AS ({PARTNER_CATALOG_SQL}),
lf AS (
  SELECT i.path, regexp_extract(i.path, '^dropshipper/([^/]+)/orders/([^/]+)$', 1) AS folder,
         regexp_extract(i.path, '^dropshipper/([^/]+)/orders/([^/]+)$', 2) AS file_name,
         c.id AS dropshipper_id, i.length, i.modification_time
  FROM inbound_files i
  JOIN cat c ON c.ftp_folder_name = regexp_extract(i.path, '^dropshipper/([^/]+)/orders/([^/]+)$', 1)
  WHERE regexp_matches(i.path, '^dropshipper/[^/]+/orders/[^/]+$')
)
"""
"""Listed files of catalog partners, as CTEs ending in ``lf``."""

LANDING_FILES_SQL = f"WITH {LANDING_FILES_CTE_SQL} SELECT * FROM lf"
"""Order files in catalog partners' landing folders."""

FILE_NOT_EMPTY_SQL = f"""
WITH {LANDING_FILES_CTE_SQL}
SELECT path, length > 0 AS ok, CASE WHEN NOT length > 0 THEN 'File is empty' END AS reason FROM lf
"""
"""First file rule."""

FILE_IS_CSV_SQL = f"""
WITH {LANDING_FILES_CTE_SQL}
SELECT path, ends_with(file_name, '.csv') AS ok,
       CASE WHEN NOT ends_with(file_name, '.csv') THEN 'File is not a csv' END AS reason
FROM lf
"""
"""Second file rule."""

FILE_NOT_DUPLICATE_SQL = f"""
WITH {LANDING_FILES_CTE_SQL},
names AS (SELECT DISTINCT lower(file_name) AS n FROM purchase_order_files)
SELECT lf.path, names.n IS NULL AS ok, CASE WHEN names.n IS NOT NULL THEN 'File is a duplicate' END AS reason
FROM lf LEFT JOIN names ON names.n = lower(lf.file_name)
"""
"""Fourth file rule."""


def layout_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order formats whose header equals that of a file rejected for its header, and whether its partner has the format."""
    run = _run(spark, tables_dir)
    t = run.tables
    orders = t.load("file_formats").filter(F.lower("type") == "order").select(
        F.col("id").alias("format_id"), F.col("name").alias("format_name"))
    layouts = (
        t.load("file_format_details")
        .groupBy("format_id").agg(F.array_sort(F.collect_list(F.struct("header_order", "id", "header_name"))).alias("details"))
        .select("format_id", F.col("details.header_name").alias("layout")).join(orders, "format_id")
    )
    links = t.load("dropshipper_file_formats").select(
        F.col("dropshipper_id").alias("link_partner"), F.col("format_id").alias("link_format")).distinct()
    rejected = run.verdicts.filter(F.col("reason") == R.NOT_TEMPLATE).select("path", "dropshipper_id", "header")
    linked = (F.col("dropshipper_id") == F.col("link_partner")) & (F.col("format_id") == F.col("link_format"))
    return rejected.join(layouts, F.col("header") == F.col("layout"), "left").join(links, linked, "left").select(
        "path", "dropshipper_id", "format_id", "format_name", F.col("link_partner").isNotNull().alias("linked"))
