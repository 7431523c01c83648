"""The import's steps stay cheap: one parse a file, one pass over lines, files read by many tasks."""

from pyspark.sql import Row
from pyspark.sql import functions as F

from orderfeed.functions import cleanse as C
from orderfeed.operators import lines as L
from orderfeed.operators import orders as O
from orderfeed.sinks.archive import locate_files
from orderfeed.sources import csv_feed as P
from orderfeed.sources.landing import read_files
from orderfeed.sources.tables import LINE_COLUMNS


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_filter_on_parsed_columns_does_not_repeat_the_parse(spark):
    files = spark.createDataFrame([("a", bytearray(b'x,y\n1,"2,3"\n4,\n')), ("b", bytearray(b"z\n"))], "path string, content binary")
    parsed = P.parse_files(files.repartition(2))
    kept = parsed.filter(~F.col("malformed") & (F.size("header") == 2) & F.exists("rows", lambda r: F.size(r) == 2))
    assert plan(kept).count("regexp_extract_all") == plan(parsed).count("regexp_extract_all")
    assert [(r.path, r.rows) for r in kept.collect()] == [("a", [["1", "2,3"], ["4", None]])]


def test_files_are_read_by_many_tasks(spark, tmp_path):
    (tmp_path / "f").write_bytes(b"x")
    listing = spark.createDataFrame([("f", None, 1)], "path string, modification_time timestamp_ntz, length bigint")
    read = read_files(listing, str(tmp_path))
    assert read.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert [bytes(r.content) for r in read.collect()] == [b"x"]


def test_headers_are_not_shuffled_with_every_item(spark):
    rows = [Row(purchase_order_number=po, row_no=i, sku=sku, quantity=i, **{c: f"{c}{i}" for c in O.HEADER_COLUMNS})
            for i, (po, sku) in enumerate([("p", "b"), ("p", "a"), ("p", "b"), ("q", "a")])]
    lines = spark.createDataFrame(rows)
    keys, order = ["purchase_order_number"], ["row_no"]
    orders = O.nested_orders(lines, keys, order)
    assert plan(orders).count("min_by") == 1 and "sku" not in next(l for l in plan(orders).splitlines() if "min_by" in l)
    old = O.assemble_orders(O.item_picks(lines, keys, order), keys)
    assert sorted(map(str, orders.collect())) == sorted(map(str, old.select(orders.columns).collect()))
    assert {r.purchase_order_number: (r.items, r.city) for r in orders.collect()} == {
        "p": ({"a": 1, "b": 2}, "city0"), "q": ({"a": 3}, "city3")}


class Geography:
    """The two lookups that cleansing needs, with one country."""

    def __init__(self, spark):
        self.tables = {
            "country_keys": spark.createDataFrame([("US", 1, "US")], "country_key string, geo_country_id int, geo_country string"),
            "state_names": spark.createDataFrame([(1, "TEXAS", "TX")], "geo_country_id int, state_key string, geo_state_by_name string")}

    def small(self, name):
        return self.tables[name]


def test_a_line_is_checked_by_its_cleaned_values(spark):
    full = dict.fromkeys(LINE_COLUMNS, "x") | {"country": "US", "state": "Texas", "quantity": "2"}
    rows = [full, full | {"city": "12", "sku": "", "address_1": ""}, full | {"country": "Nowhere"}]
    lines = spark.createDataFrame([Row(row_no=i, dropshipper_id=1, partner_name="p", **r) for i, r in enumerate(rows)])
    cleaned = L.clean_values(lines, Geography(spark), "2027-01-01 00:00:00")
    assert plan(cleaned).count("[^A-Za-z ]") == plan(lines.select(C.clean_city("city").alias("city"))).count("[^A-Za-z ]")
    found = {r.row_no: (r.missing_columns, r.reason) for r in cleaned.collect()}
    assert found == {0: ([], None), 1: (["address_1", "city", "sku"], L.MISSING_REQUIRED), 2: ([], None)}


def test_archived_files_are_read_by_many_tasks(spark, tmp_path):
    (tmp_path / "f").write_bytes(b"x")
    files = spark.createDataFrame([("f",)], "path string").coalesce(1)
    judged = spark.createDataFrame([("f", "log/f", "b")], "source string, target string, batch_id string").coalesce(1)
    places = locate_files(files, judged, str(tmp_path))
    assert places.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert [(r.source, r.location, r.length) for r in places.collect()] == [("f", "f", 1)]


def test_a_phone_without_digits_is_not_cast(spark):
    phones = spark.createDataFrame([("",), ("n/a",), ("+1 (2)",), (None,), ("9" * 20,)], "phone string")
    read = phones.select(C.normalize_phone("phone").alias("n"))
    assert "CASE WHEN" in plan(read)
    assert [r.n for r in read.collect()] == [None, None, 12, None, None]
