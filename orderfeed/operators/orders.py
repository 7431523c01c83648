"""Order assembly, duplicate checks, routing and storability.

Lines are grouped into orders by ``keys`` (the PO number for a batch import;
file and PO number when each file is its own run). ``line_order`` is the list
of columns that define line order; the first line of an order gives its
header and the last line of a SKU gives its quantity. Both picks are
``min_by`` / ``max_by`` aggregates, which Spark combines map-side before the
shuffle, so a hot PO number never gathers its raw lines in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderfeed.operators.catalog import Catalog

HEADER_COLUMNS = [
    "purchase_order_date",
    "customer_first_name",
    "customer_last_name",
    "address",
    "city",
    "country",
    "state",
    "zip",
    "phone",
    "dropshipper_id",
]
"""Order header fields, taken from an order's first accepted line."""

ORDER_COLUMNS = ["purchase_order_number"] + HEADER_COLUMNS[:-1] + ["dropshipper_id"]

SHIPPABLE, REROUTED, UNABLE = "shippable", "rerouted", "unable_to_ship"
"""Routing statuses."""

STAGED_LINE_ORDER = ["partner_name", "file_name", "received_at", "row_no"]
"""Line order of staged lines: partner name, then file, receipt time and row."""


def item_picks(lines: DataFrame, keys: list[str], line_order: list[str], extra: list[str] = ()) -> DataFrame:
    """One row per order and SKU: the SKU's last quantity, plus the header of its first line.

    This is the only pass over lines. Carrying each item's first header (and
    where it sits in line order) lets :func:`assemble_orders` pick the order's
    first line from item rows alone, so headers and items come from one scan
    and two map-side-combined shuffles, with no join between them.
    """
    seq = F.struct(*line_order)
    picked = list(HEADER_COLUMNS) + [c for c in extra if c not in HEADER_COLUMNS]
    return lines.groupBy(*keys, "sku").agg(
        F.max_by("quantity", seq).alias("quantity"),
        F.min(seq).alias("first_seq"),
        F.min_by(F.struct(*picked), seq).alias("first_header"),
    )


def assemble_orders(picks: DataFrame, keys: list[str]) -> DataFrame:
    """One row per order: header fields of its first line and ``items`` (SKU -> quantity)."""
    return picks.groupBy(*keys).agg(
        F.min_by("first_header", "first_seq").alias("h"),
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("sku", "quantity")))).alias("items"),
    ).select(*keys, "h.*", "items")


def nested_orders(lines: DataFrame, keys: list[str], line_order: list[str], extra: list[str] = ()) -> DataFrame:
    """One row per order: header fields (and ``extra`` columns) of its first line and ``items``, from stored lines.

    As :func:`assemble_orders` over :func:`item_picks`, for lines that are cheap to read
    twice: each header is shuffled once for its order, not with every item. No key may be NULL.
    """
    headers = lines.groupBy(*keys).agg(F.min_by(F.struct(*HEADER_COLUMNS, *extra), F.struct(*line_order)).alias("h"))
    items = order_items(lines, keys, line_order).groupBy(*keys).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("sku", "quantity")))).alias("items"))
    return headers.join(items, keys).select(*keys, "h.*", "items")


def order_headers(lines: DataFrame, keys: list[str], line_order: list[str], extra: list[str] = ()) -> DataFrame:
    """One row per order: header fields (and ``extra`` columns) of its first line."""
    return assemble_orders(item_picks(lines, keys, line_order, extra), keys).drop("items")


def order_items(lines: DataFrame, keys: list[str], line_order: list[str]) -> DataFrame:
    """One row per order and SKU; the quantity of the SKU's last line wins."""
    seq = F.struct(*line_order)
    return lines.groupBy(*keys, "sku").agg(F.max_by("quantity", seq).alias("quantity"))


def stored_keys(purchase_orders: DataFrame) -> DataFrame:
    """Distinct lower-cased PO numbers of stored orders."""
    return purchase_orders.select(F.lower("purchase_order_number").alias("stored_key")).distinct()


def mark_stored(orders: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Add ``already_stored``: the PO number, lower-cased, is among the stored ones."""
    keys = stored_keys(purchase_orders)
    joined = orders.join(keys, F.lower(orders.purchase_order_number) == keys.stored_key, "left")
    return joined.withColumn("already_stored", F.col("stored_key").isNotNull()).drop("stored_key")


def allowed_skus(orders: DataFrame, allow_list: DataFrame | None = None) -> DataFrame:
    """Keep only allowed items; drop orders left without items. Identity without a list.

    ``allow_list`` holds ``(dropshipper_id, sku)`` pairs, matched exactly.
    """
    if allow_list is None:
        return orders
    allowed = allow_list.select("dropshipper_id", "sku").distinct()
    entries = orders.select("purchase_order_number", "dropshipper_id", F.explode("items").alias("sku", "quantity"))
    kept = entries.join(allowed, ["dropshipper_id", "sku"], "left_semi")
    maps = kept.groupBy("purchase_order_number").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("sku", "quantity")))).alias("_items")
    )
    return orders.join(maps, "purchase_order_number").withColumn("items", F.col("_items")).drop("_items")


def route_shipping(orders: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``status`` and the routed ``dropshipper_id``; keep ``original_dropshipper_id``.

    A state that is NULL or not excluded ships. An excluded state ships under
    the partner's international account when there is one, else the order is
    unable to ship. Excluded codes hold whatever the country.
    """
    excluded = catalog.small("excluded").select(F.col("code").alias("_excluded"))
    intl = catalog.small("international").select(
        F.col("base_id").alias("original_dropshipper_id"), F.col("international_id").alias("_intl")
    )
    o = orders.withColumnRenamed("dropshipper_id", "original_dropshipper_id")
    o = o.join(excluded, o.state == excluded._excluded, "left").join(intl, "original_dropshipper_id", "left")
    status = (
        F.when(F.col("_excluded").isNull(), F.lit(SHIPPABLE))
        .when(F.col("_intl").isNotNull(), F.lit(REROUTED))
        .otherwise(F.lit(UNABLE))
    )
    return (
        o.withColumn("status", status)
        .withColumn(
            "dropshipper_id",
            F.when(F.col("status") == REROUTED, F.col("_intl")).otherwise(F.col("original_dropshipper_id")),
        )
        .drop("_excluded", "_intl")
    )


def resolve_geo_ids(orders: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``country_id`` and ``state_id``; a state code is matched within its country."""
    with_country = orders.join(catalog.small("country_ids"), "country", "left")
    return with_country.join(catalog.small("state_ids"), ["country_id", "state"], "left")


_D = "([0-9]{4})-([0-9]{2})-([0-9]{2})"
DATE_FORMATS = [
    (f"^{_D}\\z", (1, 2, 3, None, None, None)),
    (f"^{_D} ([0-9]{{2}}):([0-9]{{2}}):([0-9]{{2}})\\z", (1, 2, 3, 4, 5, 6)),
    (f"^{_D}T([0-9]{{2}}):([0-9]{{2}}):([0-9]{{2}})Z?\\z", (1, 2, 3, 4, 5, 6)),
    ("^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\\z", (3, 1, 2, None, None, None)),
    ("^([0-9]{1,2})\\.([0-9]{1,2})\\.([0-9]{4})\\z", (3, 1, 2, None, None, None)),
]
"""Storable order-date shapes: yyyy-MM-dd, yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm:ss[Z],
M/d/yyyy and M.d.yyyy. Each entry gives the capture groups of year, month, day,
hour, minute and second (None means 0)."""


def storable_date(c: Column | str) -> Column:
    """The date text as a timestamp_ntz when it has a storable shape and names a real time, else NULL."""
    text = F.col(c) if isinstance(c, str) else c
    out = None
    for pattern, groups in DATE_FORMATS:
        parts = [
            F.lit(0) if g is None else F.regexp_extract(text, pattern, g).cast("int") for g in groups
        ]
        y, mo, d, h, mi, s = parts
        value = F.when(
            (y >= 1) & (s < 60),
            F.try_make_timestamp_ntz(y, mo, d, h, mi, s),
        )
        branch = F.when(text.rlike(pattern), value)
        out = branch if out is None else F.coalesce(out, branch)
    return out


def shipping_candidates(routed: DataFrame) -> DataFrame:
    """Routed orders that ship and are not stored yet."""
    return routed.filter(F.col("status").isin(SHIPPABLE, REROUTED) & ~F.col("already_stored"))


def order_id(keys: list[str]) -> Column:
    """Stable order id: the same natural key gives the same id on every run."""
    return F.sha2(F.concat_ws("\u0000", *[F.col(k) for k in keys]), 256)
