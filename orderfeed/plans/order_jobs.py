"""Jobs that assemble staged lines into orders, check, route and store them."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderfeed import DEFAULT_RUN_TS
from orderfeed.operators import orders as O
from orderfeed.plans.config_jobs import EXCLUDED_STATES_SQL, INTERNATIONAL_ACCOUNTS_SQL
from orderfeed.plans.line_jobs import SPLIT_CTES_SQL
from orderfeed.plans.context import ORDER_KEY, Run

STORED_COLUMNS = [
    "id", "purchase_order_number", "purchase_order_date", "date_added", "customer_first_name",
    "customer_last_name", "address", "city", "state", "zip", "country", "phone", "dropshipper_id",
]
"""Columns of the stored purchase-order table, in order."""

UNABLE_SUBJECT = "Orders Unable to Ship"
STORE_ERROR_SUBJECT = "Error Storing Orders"
LEDGER_ERROR_SUBJECT = "Error Uploading Files to Database"
"""Alert subjects."""


def order_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One order per PO number, header fields from its first accepted line."""
    return Run(spark, tables_dir).headers.select(*O.ORDER_COLUMNS)


def order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One item per PO number and SKU; the last quantity wins."""
    return Run(spark, tables_dir).items.select("purchase_order_number", "sku", "quantity")


def nested_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order header plus a SKU -> quantity map."""
    return Run(spark, tables_dir).nested.select(*O.ORDER_COLUMNS, "items")


def new_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each assembled order's PO number is already stored."""
    run = Run(spark, tables_dir)
    return O.mark_stored(run.headers, run.tables.load("purchase_orders")).select(
        "purchase_order_number", "dropshipper_id", "already_stored"
    )


def allowed_skus(spark: SparkSession, tables_dir: str, allow_list: DataFrame | None = None) -> DataFrame:
    """Orders after the optional per-partner SKU allow-list."""
    run = Run(spark, tables_dir, allow_list=allow_list)
    return O.allowed_skus(run.nested, allow_list).select("purchase_order_number", "dropshipper_id", "items")


def route_shipping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routing status and routed partner of each order."""
    return Run(spark, tables_dir).routed.select(
        "purchase_order_number", "original_dropshipper_id", "dropshipper_id", "status"
    )


def resolve_geo_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Database ids of each order's country and state."""
    run = Run(spark, tables_dir)
    return O.resolve_geo_ids(run.nested, run.catalog).select("purchase_order_number", "country_id", "state_id")


def unstorable_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, shippable orders whose order date cannot be stored."""
    return Run(spark, tables_dir).unstorable().select("purchase_order_number", "dropshipper_id", "purchase_order_date")


def stored_rows(stored: DataFrame, run_ts: str, keys: list[str] = ORDER_KEY) -> DataFrame:
    """Stored-order rows of the orders to store."""
    return stored.select(
        O.order_id(keys).alias("id"),
        "purchase_order_number",
        F.col("stored_date").alias("purchase_order_date"),
        F.lit(run_ts).cast("timestamp_ntz").alias("date_added"),
        "customer_first_name",
        "customer_last_name",
        "address",
        "city",
        F.col("state_id").alias("state"),
        "zip",
        F.col("country_id").alias("country"),
        "phone",
        "dropshipper_id",
    )


def item_rows(stored: DataFrame, keys: list[str] = ORDER_KEY) -> DataFrame:
    """One item row per SKU of each stored order, linked by the order's id."""
    return stored.select(
        O.order_id(keys).alias("purchase_order_id"), "purchase_order_number", F.explode("items").alias("sku", "quantity")
    )


def alert_rows(orders: DataFrame) -> DataFrame:
    """Outbox rows of routed orders: those unable to ship, and new ones whose date cannot be stored."""
    new = F.col("status").isin(O.SHIPPABLE, O.REROUTED) & ~F.col("already_stored")
    subject = F.when(F.col("status") == O.UNABLE, UNABLE_SUBJECT).when(new & F.col("stored_date").isNull(), STORE_ERROR_SUBJECT)
    detail = F.to_json(F.struct(
        "purchase_order_number", "dropshipper_id", "purchase_order_date", "customer_first_name",
        "customer_last_name", "state", "country", "items",
    ))
    return orders.select(subject.alias("subject"), F.col("purchase_order_number").alias("key"), detail.alias("detail")).filter(
        F.col("subject").isNotNull())


def ledger_alert_rows(refused: DataFrame) -> DataFrame:
    """Outbox rows of valid files that the file ledger did not take."""
    detail = F.to_json(F.struct("path", "dropshipper_id", "refused_number"))
    return refused.select(F.lit(LEDGER_ERROR_SUBJECT).alias("subject"), F.col("file_name").alias("key"), detail.alias("detail"))


def store_orders(spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """New, shippable, storable orders as stored-order rows."""
    return stored_rows(Run(spark, tables_dir, run_ts).stored(), run_ts)


def store_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item rows of the stored orders."""
    return item_rows(Run(spark, tables_dir).stored())


def alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's alert outbox rows."""
    return alert_rows(Run(spark, tables_dir).routed)


def units(items_col: str = "items"):
    """Sum of an items map's quantities, as bigint."""
    return F.aggregate(F.map_values(items_col), F.lit(0).cast("bigint"), lambda acc, q: acc + q.cast("bigint"))


def shipping_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, items and units per routed account and status."""
    return (
        Run(spark, tables_dir).routed.groupBy("dropshipper_id", "status")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.size("items").cast("bigint")).alias("items"),
            F.sum(units()).alias("units"),
        )
    )




_SEQ = "partner_name, file_name, received_at, row_no"
_HDR = ("purchase_order_number, purchase_order_date, customer_first_name, customer_last_name, address, city, "
        "country, state, zip, phone, dropshipper_id")

STORABLE_DATE_SQL = """CASE
  WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(d, '%Y-%m-%d')
  WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(d, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?$')
    THEN try_strptime(rtrim(d, 'Z'), '%Y-%m-%dT%H:%M:%S')
  WHEN regexp_matches(d, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(d, '%m/%d/%Y')
  WHEN regexp_matches(d, '^[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}$') THEN try_strptime(d, '%m.%d.%Y')
END"""
"""Storable order date of text ``d`` (NULL when its shape or calendar value is invalid)."""

ORDER_CTES_SQL = f"""
{SPLIT_CTES_SQL},
acc AS (SELECT * FROM split WHERE reason IS NULL),
hdr AS (SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY purchase_order_number ORDER BY {_SEQ}) = 1),
items AS (
  SELECT purchase_order_number, sku, quantity FROM acc
  QUALIFY row_number() OVER (PARTITION BY purchase_order_number, sku
                             ORDER BY partner_name DESC, file_name DESC, received_at DESC, row_no DESC) = 1
),
nested AS (
  SELECT h.*, m.items, m.n_items, m.units FROM hdr h JOIN (
    SELECT purchase_order_number, map_from_entries(list((sku, quantity) ORDER BY sku)) AS items,
           count(*) AS n_items, sum(quantity)::BIGINT AS units
    FROM items GROUP BY 1) m USING (purchase_order_number)
),
stored_keys AS (SELECT DISTINCT lower(purchase_order_number) AS k FROM purchase_orders),
excl AS ({EXCLUDED_STATES_SQL}),
intl AS ({INTERNATIONAL_ACCOUNTS_SQL}),
routed AS (
  SELECT n.*, n.dropshipper_id AS original_dropshipper_id,
    CASE WHEN e.code IS NULL THEN 'shippable' WHEN i.base_id IS NOT NULL THEN 'rerouted' ELSE 'unable_to_ship' END
      AS status,
    CASE WHEN e.code IS NOT NULL AND i.base_id IS NOT NULL THEN i.international_id ELSE n.dropshipper_id END
      AS routed_id,
    sk.k IS NOT NULL AS already_stored,
    (SELECT min(id) FROM countries c WHERE c.two_letter_code = n.country) AS country_id
  FROM nested n
  LEFT JOIN excl e ON e.code = n.state
  LEFT JOIN intl i ON i.base_id = n.dropshipper_id
  LEFT JOIN stored_keys sk ON sk.k = lower(n.purchase_order_number)
),
geo_ids AS (
  SELECT r.*, (SELECT min(id) FROM states s WHERE s.country_id = r.country_id AND s.code = r.state) AS state_id,
         (SELECT {STORABLE_DATE_SQL} FROM (SELECT r.purchase_order_date AS d)) AS stored_date
  FROM routed r
),
cands AS (SELECT * FROM geo_ids WHERE status IN ('shippable', 'rerouted') AND NOT already_stored)
"""
"""Orders assembled, routed, marked and resolved, as CTEs."""

ORDER_HEADERS_SQL = f"WITH {ORDER_CTES_SQL} SELECT {_HDR} FROM hdr"
"""First accepted line per PO number."""

ORDER_ITEMS_SQL = f"WITH {ORDER_CTES_SQL} SELECT * FROM items"
"""Last quantity per PO number and SKU."""

NESTED_ORDERS_SQL = f"WITH {ORDER_CTES_SQL} SELECT {_HDR}, items FROM nested"
"""Order header plus SKU map."""

ALLOWED_SKUS_SQL = f"WITH {ORDER_CTES_SQL} SELECT purchase_order_number, dropshipper_id, items FROM nested"
"""Orders unchanged without an allow-list."""

NEW_ORDERS_SQL = f"""
WITH {ORDER_CTES_SQL}
SELECT h.purchase_order_number, h.dropshipper_id, sk.k IS NOT NULL AS already_stored
FROM hdr h LEFT JOIN stored_keys sk ON sk.k = lower(h.purchase_order_number)
"""
"""Whether each order is already stored."""

ROUTE_SHIPPING_SQL = f"""
WITH {ORDER_CTES_SQL}
SELECT purchase_order_number, original_dropshipper_id, routed_id AS dropshipper_id, status FROM routed
"""
"""Routing of each order."""

RESOLVE_GEO_IDS_SQL = f"WITH {ORDER_CTES_SQL} SELECT purchase_order_number, country_id, state_id FROM geo_ids"
"""Country and state ids of each order."""

UNSTORABLE_ORDERS_SQL = f"""
WITH {ORDER_CTES_SQL}
SELECT purchase_order_number, routed_id AS dropshipper_id, purchase_order_date FROM cands WHERE stored_date IS NULL
"""
"""Candidates whose order date cannot be stored."""

STORE_ORDERS_SQL = f"""
WITH {ORDER_CTES_SQL}
SELECT sha256(purchase_order_number) AS id, purchase_order_number, stored_date AS purchase_order_date,
       TIMESTAMP '2027-01-01 00:00:00' AS date_added, customer_first_name, customer_last_name, address, city,
       state_id AS state, zip, country_id AS country, phone, routed_id AS dropshipper_id
FROM cands WHERE stored_date IS NOT NULL
"""
"""Stored-order rows (id is the SHA-256 of the PO number)."""

STORE_ORDER_ITEMS_SQL = f"""
WITH {ORDER_CTES_SQL}
SELECT sha256(c.purchase_order_number) AS purchase_order_id, i.purchase_order_number, i.sku, i.quantity
FROM cands c JOIN items i USING (purchase_order_number) WHERE c.stored_date IS NOT NULL
"""
"""Item rows of stored orders."""

SHIPPING_SUMMARY_SQL = f"""
WITH {ORDER_CTES_SQL}
SELECT routed_id AS dropshipper_id, status, count(*) AS orders, sum(n_items)::BIGINT AS items,
       sum(units)::BIGINT AS units
FROM routed GROUP BY ALL
"""
"""Orders, items and units per routed account and status."""

