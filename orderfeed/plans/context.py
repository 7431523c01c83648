"""The shared inputs of one run: tables, configuration lookups and run time."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderfeed import DEFAULT_RUN_TS
from orderfeed.operators import lines as L
from orderfeed.operators import orders as O
from orderfeed.operators.catalog import Catalog
from orderfeed.sources.tables import Tables

ORDER_KEY = ["purchase_order_number"]


class Run:
    """Inputs of one run over staged lines, with the derived frames jobs share."""

    def __init__(self, spark: SparkSession, tables_dir: str | Tables, run_ts: str = DEFAULT_RUN_TS,
                 allow_list: DataFrame | None = None, catalog: Catalog | None = None):
        self.spark = spark
        self.tables = tables_dir if isinstance(tables_dir, Tables) else Tables(spark, tables_dir)
        self.catalog = catalog or Catalog(self.tables)
        self.run_ts = run_ts
        self.allow_list = allow_list

    def staged(self) -> DataFrame:
        return self.tables.load("staged_lines")

    def distinct_staged(self) -> DataFrame:
        return L.distinct_lines(self.staged())

    @cached_property
    def split_lines(self) -> DataFrame:
        """Distinct staged lines of catalog folders, cleaned, with their reason."""
        return L.prepared_lines(self.staged(), self.catalog, self.run_ts, distinct=True)

    @cached_property
    def order_lines(self) -> DataFrame:
        """Accepted lines for order assembly (copies of a line do not change any pick)."""
        return L.accepted(L.prepared_lines(self.staged(), self.catalog, self.run_ts, distinct=False))

    @cached_property
    def picks(self) -> DataFrame:
        """Per order and SKU: last quantity and first-line header."""
        return O.item_picks(
            self.order_lines, ORDER_KEY, O.STAGED_LINE_ORDER, extra=["partner_name", "received_at", "date_supplied"]
        )

    @cached_property
    def nested(self) -> DataFrame:
        """Assembled orders: first-line header and SKU -> quantity map."""
        return O.assemble_orders(self.picks, ORDER_KEY)

    @cached_property
    def headers(self) -> DataFrame:
        return self.nested.drop("items")

    @cached_property
    def items(self) -> DataFrame:
        return self.picks.select(*ORDER_KEY, "sku", "quantity")

    @cached_property
    def routed(self) -> DataFrame:
        """Allowed, routed orders marked already-stored, with storable date and geography ids."""
        allowed = O.allowed_skus(self.nested, self.allow_list)
        routed = O.route_shipping(allowed, self.catalog)
        marked = O.mark_stored(routed, self.tables.load("purchase_orders"))
        geo = O.resolve_geo_ids(marked, self.catalog)
        return geo.withColumn("stored_date", O.storable_date("purchase_order_date"))

    def unstorable(self) -> DataFrame:
        return O.shipping_candidates(self.routed).filter(F.col("stored_date").isNull())

    def stored(self) -> DataFrame:
        return O.shipping_candidates(self.routed).filter(F.col("stored_date").isNotNull())
