"""Reports over staged lines, assembled orders and stored history.

All are grouped aggregates whose partial aggregation runs map-side, so a hot
partner or SKU is pre-combined in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderfeed.functions.cleanse import date_by_pattern
from orderfeed.operators import orders as O
from orderfeed.operators.lines import accepted
from orderfeed.plans.context import Run
from orderfeed.plans.line_jobs import SPLIT_CTES_SQL
from orderfeed.plans.order_jobs import ORDER_CTES_SQL, STORABLE_DATE_SQL, units

TOP_SKUS = 5
"""How many SKUs the top-SKU report keeps per partner."""

LATE_AFTER_DAYS = 30
"""An order received more than this many days after its order date is late."""

HEAVY_SKU_SHARE = 0.01
"""Share of accepted lines at which a SKU counts as heavy."""


def partner_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and rejected lines per partner, and the accepted share."""
    ok = F.col("reason").isNull()
    return (
        Run(spark, tables_dir).split_lines.groupBy("dropshipper_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(ok, 1)).alias("accepted"),
            F.count(F.when(~ok, 1)).alias("rejected"),
        )
        .withColumn("accepted_share", F.col("accepted") / F.col("lines"))
    )


def _accepted_distinct(run: Run) -> DataFrame:
    return accepted(run.split_lines)


def reused_po_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PO numbers sent by several partners, with the partner that owns the merged order."""
    lines = _accepted_distinct(Run(spark, tables_dir))
    seq = F.struct(*O.STAGED_LINE_ORDER)
    return (
        lines.groupBy("purchase_order_number")
        .agg(
            F.min_by("dropshipper_id", seq).alias("owner_dropshipper_id"),
            F.sort_array(F.collect_set("dropshipper_id")).alias("partners"),
            F.count(F.lit(1)).alias("lines"),
        )
        .filter(F.size("partners") >= 2)
    )


def conflicting_order_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose accepted lines disagree on header fields."""
    lines = _accepted_distinct(Run(spark, tables_dir))
    return (
        lines.groupBy("purchase_order_number")
        .agg(
            F.count_distinct(F.struct(*O.HEADER_COLUMNS)).alias("variants"),
            F.count(F.lit(1)).alias("lines"),
        )
        .filter(F.col("variants") >= 2)
    )


def overwritten_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items sent on several lines: the kept quantity against what was dropped."""
    lines = _accepted_distinct(Run(spark, tables_dir))
    seq = F.struct(*O.STAGED_LINE_ORDER)
    return (
        lines.groupBy("purchase_order_number", "sku")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.max_by("quantity", seq).alias("kept_quantity"),
            F.sum(F.col("quantity").cast("bigint")).alias("summed_quantity"),
            F.count_distinct("quantity").alias("distinct_quantities"),
        )
        .filter(F.col("lines") >= 2)
    )


def unmatched_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw country and state spellings that normalization cannot resolve, with line counts."""
    run = Run(spark, tables_dir)
    known = run.catalog.small("state_codes").withColumnRenamed("geo_country_id", "known_country_id")
    lines = run.split_lines.join(
        known, (F.col("geo_country_id") == F.col("known_country_id")) & (F.col("state") == F.col("known_state")),
        "left",
    )
    outcome = (
        F.when(F.col("country").isNull(), F.lit("unknown_country"))
        .when(F.col("known_state").isNull(), F.lit("unknown_state"))
    )
    return (
        lines.withColumn("outcome", outcome)
        .filter(F.col("outcome").isNotNull())
        .groupBy("country_raw", "state_raw", "outcome")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def sku_units_by_partner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and units per partner and SKU."""
    run = Run(spark, tables_dir)
    return _sku_units(run)


def _sku_units(run: Run) -> DataFrame:
    return (
        run.nested.select("dropshipper_id", F.explode("items").alias("sku", "quantity"))
        .groupBy("dropshipper_id", "sku")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum(F.col("quantity").cast("bigint")).alias("units"))
    )


def top_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SKUs with the most units per partner (ties by SKU)."""
    w = Window.partitionBy("dropshipper_id").orderBy(F.col("units").desc(), F.col("sku").asc())
    return (
        _sku_units(Run(spark, tables_dir))
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= TOP_SKUS)
        .select("dropshipper_id", "rank", "sku", "units")
    )


def daily_order_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, items and units per partner and day received."""
    return (
        Run(spark, tables_dir).nested.groupBy("dropshipper_id", F.to_date("received_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.size("items").cast("bigint")).alias("items"),
            F.sum(units()).alias("units"),
        )
    )


def order_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of orders by number of distinct SKUs."""
    return (
        Run(spark, tables_dir).nested.groupBy(F.size("items").cast("bigint").alias("items"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def late_orders(spark: SparkSession, tables_dir: str, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Orders received more than ``days`` days after their supplied order date."""
    orders = Run(spark, tables_dir).nested.filter(F.col("date_supplied")).withColumn(
        "order_date", O.storable_date("purchase_order_date")
    )
    lag = F.expr("timestampdiff(MICROSECOND, order_date, received_at)")
    day_us = 86_400 * 1_000_000
    return (
        orders.filter(F.col("order_date").isNotNull() & (lag > F.lit(days * day_us)))
        .select(
            "purchase_order_number", "dropshipper_id", "order_date", "received_at",
            F.floor(lag / F.lit(day_us)).cast("int").alias("days_late"),
        )
    )


def duplicate_staged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged receipts holding some line more than once."""
    return (
        Run(spark, tables_dir).staged().groupBy("partner_folder", "file_name", "received_at")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("row_no").alias("distinct_lines"))
        .filter(F.col("rows") > F.col("distinct_lines"))
    )


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files a partner sent again under the same name."""
    return (
        Run(spark, tables_dir).staged().groupBy("partner_folder", "file_name")
        .agg(
            F.count_distinct("received_at").alias("receipts"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("receipts") >= 2)
    )


def known_order_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assembled orders per partner, split into new and already stored."""
    run = Run(spark, tables_dir)
    marked = O.mark_stored(run.headers, run.tables.load("purchase_orders"))
    return marked.groupBy("dropshipper_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("already_stored"), 1)).alias("already_stored"),
        F.count(F.when(~F.col("already_stored"), 1)).alias("new_orders"),
    )


def stored_orders_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored order rows and distinct PO numbers per partner and month added."""
    po = Run(spark, tables_dir).tables.load("purchase_orders")
    return po.groupBy("dropshipper_id", F.trunc(F.to_date("date_added"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.count_distinct(F.lower("purchase_order_number")).alias("distinct_pos"),
    )


def stored_duplicate_pos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PO numbers stored more than once, ignoring case."""
    po = Run(spark, tables_dir).tables.load("purchase_orders")
    return (
        po.groupBy(F.lower("purchase_order_number").alias("po_key"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.sort_array(F.collect_list("id")).alias("ids"),
            F.sort_array(F.collect_set("dropshipper_id")).alias("dropshipper_ids"),
        )
        .filter(F.col("copies") >= 2)
    )


def approx_distinct_pos_by_partner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct PO numbers per landing folder."""
    return (
        Run(spark, tables_dir).staged().groupBy("partner_folder")
        .agg(F.approx_count_distinct("purchase_order_number", 0.01).cast("double").alias("distinct_pos_estimate"))
    )


def approx_quantity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of accepted line quantities per partner."""
    q = F.percentile_approx("quantity", [0.5, 0.99], 10_000)
    return (
        _accepted_distinct(Run(spark, tables_dir)).groupBy("dropshipper_id")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select("dropshipper_id", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))
    )


def blocked_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that cannot ship under their own account, per excluded state code and partner.

    Counts rerouted and unable-to-ship orders (and their units) by the order's
    state and original partner, to show where the carrier's excluded states
    cost orders and which partners lack an international account.
    """
    routed = Run(spark, tables_dir).routed.filter(F.col("status") != O.SHIPPABLE)
    return routed.groupBy("state", "original_dropshipper_id", "status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(units()).alias("units")
    )


def unstorable_date_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order dates that cannot be stored, grouped by shape (digits as 9, letters as a).

    Over the orders set aside as unstorable: how many orders and partners send
    each shape, with the smallest example, to show which formats to accept next.
    """
    orders = Run(spark, tables_dir).unstorable()
    shape = F.regexp_replace(F.regexp_replace("purchase_order_date", "[0-9]", "9"), "[A-Za-z]", "a")
    return orders.groupBy(shape.alias("shape")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("dropshipper_id").alias("partners"),
        F.min("purchase_order_date").alias("example"),
    )


def approx_heavy_skus(spark: SparkSession, tables_dir: str, share: float = HEAVY_SKU_SHARE) -> DataFrame:
    """SKUs on at least ``share`` of accepted lines, with their line counts.

    Per-SKU counts are combined map-side; the total is a scalar subquery over
    those counts, evaluated once when the query runs.
    """
    counts = _accepted_distinct(Run(spark, tables_dir)).groupBy("sku").agg(
        F.count(F.lit(1)).alias("lines_estimate")
    )
    total = counts.agg(F.sum("lines_estimate")).scalar()
    return counts.filter(F.col("lines_estimate") >= F.lit(share) * total)


PARTNER_LINE_QUALITY_SQL = f"""
WITH {SPLIT_CTES_SQL}
SELECT dropshipper_id, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       (count(*) FILTER (WHERE reason IS NULL))::DOUBLE / count(*) AS accepted_share
FROM split GROUP BY dropshipper_id
"""
"""Accepted share of lines per partner."""

REUSED_PO_NUMBERS_SQL = f"""
WITH {ORDER_CTES_SQL}
SELECT a.purchase_order_number, h.dropshipper_id AS owner_dropshipper_id,
       list(DISTINCT a.dropshipper_id ORDER BY a.dropshipper_id) AS partners, count(*) AS lines
FROM acc a JOIN hdr h USING (purchase_order_number)
GROUP BY a.purchase_order_number, h.dropshipper_id
HAVING count(DISTINCT a.dropshipper_id) >= 2
"""
"""PO numbers sent by several partners."""

CONFLICTING_ORDER_HEADERS_SQL = f"""
WITH {ORDER_CTES_SQL}
SELECT purchase_order_number,
       count(DISTINCT (purchase_order_date, customer_first_name, customer_last_name, address, city, country,
                       state, zip, phone, dropshipper_id)) AS variants,
       count(*) AS lines
FROM acc GROUP BY purchase_order_number HAVING variants >= 2
"""
"""Orders whose lines disagree on header fields."""

OVERWRITTEN_QUANTITIES_SQL = f"""
WITH {ORDER_CTES_SQL}
SELECT a.purchase_order_number, a.sku, count(*) AS lines, i.quantity AS kept_quantity,
       sum(a.quantity)::BIGINT AS summed_quantity, count(DISTINCT a.quantity) AS distinct_quantities
FROM acc a JOIN items i USING (purchase_order_number, sku)
GROUP BY a.purchase_order_number, a.sku, i.quantity HAVING count(*) >= 2
"""
"""Items sent on several lines."""

UNMATCHED_GEOGRAPHY_SQL = f"""
WITH {SPLIT_CTES_SQL},
raw AS (
  SELECT s.*, coalesce(l.country, '') AS country_raw, coalesce(l.state, '') AS state_raw, c.geo_country_id
  FROM split s
  JOIN (SELECT DISTINCT * FROM staged_lines) l USING (partner_folder, file_name, received_at, row_no)
  JOIN cl c USING (partner_folder, file_name, received_at, row_no)
),
o AS (
  SELECT country_raw, state_raw,
    CASE WHEN country IS NULL THEN 'unknown_country'
         WHEN NOT EXISTS (SELECT 1 FROM geo g WHERE g.country_id = raw.geo_country_id AND g.state_code = raw.state)
           THEN 'unknown_state' END AS outcome
  FROM raw
)
SELECT country_raw, state_raw, outcome, count(*) AS lines FROM o WHERE outcome IS NOT NULL GROUP BY ALL
"""
"""Unresolved raw country and state spellings."""

SKU_UNITS_BY_PARTNER_SQL = f"""
WITH {ORDER_CTES_SQL}
SELECT h.dropshipper_id, i.sku, count(*) AS orders, sum(i.quantity)::BIGINT AS units
FROM items i JOIN hdr h USING (purchase_order_number) GROUP BY ALL
"""
"""Orders and units per partner and SKU."""

TOP_SKUS_SQL = f"""
WITH {ORDER_CTES_SQL},
u AS (SELECT h.dropshipper_id, i.sku, sum(i.quantity)::BIGINT AS units
      FROM items i JOIN hdr h USING (purchase_order_number) GROUP BY ALL)
SELECT dropshipper_id, rank, sku, units FROM (
  SELECT *, row_number() OVER (PARTITION BY dropshipper_id ORDER BY units DESC, sku) AS rank FROM u
) WHERE rank <= 5
"""
"""Five SKUs with most units per partner."""

DAILY_ORDER_VOLUME_SQL = f"""
WITH {ORDER_CTES_SQL}
SELECT dropshipper_id, CAST(received_at AS DATE) AS day, count(*) AS orders, sum(n_items)::BIGINT AS items,
       sum(units)::BIGINT AS units
FROM nested GROUP BY ALL
"""
"""Orders, items and units per partner and day."""

ORDER_SIZE_HISTOGRAM_SQL = f"""
WITH {ORDER_CTES_SQL}
SELECT n_items AS items, count(*) AS orders FROM nested GROUP BY 1
"""
"""Orders by number of distinct SKUs."""

LATE_ORDERS_SQL = f"""
WITH {ORDER_CTES_SQL},
d AS (SELECT n.*, (SELECT {STORABLE_DATE_SQL} FROM (SELECT n.purchase_order_date AS d)) AS order_date
      FROM nested n WHERE date_supplied)
SELECT purchase_order_number, dropshipper_id, order_date, received_at,
       CAST(floor(epoch_us(received_at - order_date) / 86400000000) AS INTEGER) AS days_late
FROM d WHERE order_date IS NOT NULL AND epoch_us(received_at - order_date) > 30 * 86400000000
"""
"""Orders received over 30 days after their order date."""

DUPLICATE_STAGED_LINES_SQL = """
SELECT partner_folder, file_name, received_at, count(*) AS rows, count(DISTINCT row_no) AS distinct_lines
FROM staged_lines GROUP BY ALL HAVING count(*) > count(DISTINCT row_no)
"""
"""Receipts holding a line more than once."""

RESENT_FILES_SQL = """
SELECT partner_folder, file_name, count(DISTINCT received_at) AS receipts, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM staged_lines GROUP BY ALL HAVING count(DISTINCT received_at) >= 2
"""
"""Files sent again under the same name."""

KNOWN_ORDER_RATE_SQL = f"""
WITH {ORDER_CTES_SQL},
m AS (SELECT h.dropshipper_id, sk.k IS NOT NULL AS st FROM hdr h
      LEFT JOIN stored_keys sk ON sk.k = lower(h.purchase_order_number))
SELECT dropshipper_id, count(*) AS orders, count(*) FILTER (WHERE st) AS already_stored,
       count(*) FILTER (WHERE NOT st) AS new_orders
FROM m GROUP BY 1
"""
"""New and already stored orders per partner."""

STORED_ORDERS_MONTHLY_SQL = """
SELECT dropshipper_id, CAST(date_trunc('month', date_added) AS DATE) AS month, count(*) AS stored_rows,
       count(DISTINCT lower(purchase_order_number)) AS distinct_pos
FROM purchase_orders GROUP BY ALL
"""
"""Stored rows and distinct PO numbers per partner and month."""

STORED_DUPLICATE_POS_SQL = """
SELECT lower(purchase_order_number) AS po_key, count(*) AS copies, list(id ORDER BY id) AS ids,
       list(DISTINCT dropshipper_id ORDER BY dropshipper_id) AS dropshipper_ids
FROM purchase_orders GROUP BY 1 HAVING count(*) >= 2
"""
"""PO numbers stored more than once, ignoring case."""

BLOCKED_STATES_SQL = f"""
WITH {ORDER_CTES_SQL}
SELECT state, original_dropshipper_id, status, count(*) AS orders, sum(units)::BIGINT AS units
FROM routed WHERE status <> 'shippable' GROUP BY ALL
"""
"""Rerouted and unable-to-ship orders per state and partner."""

UNSTORABLE_DATE_SHAPES_SQL = f"""
WITH {ORDER_CTES_SQL}
SELECT regexp_replace(regexp_replace(purchase_order_date, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
       count(*) AS orders, count(DISTINCT routed_id) AS partners, min(purchase_order_date) AS example
FROM cands WHERE stored_date IS NULL GROUP BY 1
"""
"""Unstorable order dates by shape."""

REFERENCE_SQL = {
    "unstorable_date_shapes": UNSTORABLE_DATE_SHAPES_SQL,
    "blocked_states": BLOCKED_STATES_SQL,
    "partner_line_quality": PARTNER_LINE_QUALITY_SQL,
    "reused_po_numbers": REUSED_PO_NUMBERS_SQL,
    "conflicting_order_headers": CONFLICTING_ORDER_HEADERS_SQL,
    "overwritten_quantities": OVERWRITTEN_QUANTITIES_SQL,
    "unmatched_geography": UNMATCHED_GEOGRAPHY_SQL,
    "sku_units_by_partner": SKU_UNITS_BY_PARTNER_SQL,
    "top_skus": TOP_SKUS_SQL,
    "daily_order_volume": DAILY_ORDER_VOLUME_SQL,
    "order_size_histogram": ORDER_SIZE_HISTOGRAM_SQL,
    "late_orders": LATE_ORDERS_SQL,
    "duplicate_staged_lines": DUPLICATE_STAGED_LINES_SQL,
    "resent_files": RESENT_FILES_SQL,
    "known_order_rate": KNOWN_ORDER_RATE_SQL,
    "stored_orders_monthly": STORED_ORDERS_MONTHLY_SQL,
    "stored_duplicate_pos": STORED_DUPLICATE_POS_SQL,
}
"""Reference SQL of the reports that have one."""


def order_date_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose date fits each format that the order store accepts, and those that fit none."""
    run = Run(spark, tables_dir)
    formats = run.tables.load("store_date_formats")
    listed = sorted(formats.collect())  # one row for each format the store knows
    text = F.col("purchase_order_date")
    read = [F.when(date_by_pattern(text, f["pattern"]).isNotNull(), F.struct(
        F.lit(f["id"]).cast("bigint").alias("id"), date_by_pattern(text, f["pattern"]).alias("date"))) for f in listed]
    fit = F.coalesce(*read, F.lit(None).cast("struct<id: bigint, date: timestamp_ntz>"))
    counted = run.headers.select(fit.alias("fit")).groupBy(F.col("fit.id").alias("fit_id")).agg(
        F.count("*").alias("n"), F.min("fit.date").alias("first_date"), F.max("fit.date").alias("last_date"))
    rows = formats.select(F.col("id").alias("format_id"), "pattern").union(
        spark.range(1).select(F.lit(None).cast("bigint"), F.lit(None).cast("string")))
    return rows.join(counted, F.col("format_id").eqNullSafe(F.col("fit_id")), "left").select(
        "format_id", "pattern", F.coalesce("n", F.lit(0)).alias("orders"), "first_date", "last_date")
