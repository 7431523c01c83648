"""Order cases on a small made-up staged-line table."""

import pytest

from orderfeed.plans import line_jobs as LJ
from orderfeed.plans import order_jobs as OJ

from .builders import config_rows, line, write_tables

BASE = dict(customer_first_name="ann", customer_last_name="lee", address_1="1 Main St", city="Reno",
            country="US", state="CA", zip="89501", sku="A", quantity="1", purchase_order_date="2026-05-01")


def L(folder, file_name, row, **kw):
    return line(folder, file_name, row, **{**BASE, **kw})


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    t = config_rows()
    t["staged_lines"] = [
        L("acme", "a.csv", 1, purchase_order_number="PO-1", sku="A", quantity="2"),
        L("acme", "a.csv", 2, purchase_order_number="PO-1", sku="A", quantity="5"),
        L("acme", "a.csv", 3, purchase_order_number="PO-2", address_1="1 First St"),
        L("acme", "a.csv", 4, purchase_order_number="PO-2", address_1="2 Second St", sku="B"),
        L("acme", "a.csv", 5, purchase_order_number="PO-3", city="", address_1="bad line"),
        L("acme", "a.csv", 6, purchase_order_number="PO-3", address_1="good line"),
        L("borealis", "b.csv", 1, purchase_order_number="PO-4", customer_first_name="second"),
        L("acme", "z.csv", 1, purchase_order_number="PO-4", customer_first_name="first"),
        L("acme", "a.csv", 7, purchase_order_number="PO-5", state="HI"),
        L("borealis", "b.csv", 2, purchase_order_number="PO-6", state="HI"),
        L("acme", "a.csv", 8, purchase_order_number="PO-7", country="Atlantis", state="XX"),
        L("acme", "a.csv", 9, purchase_order_number="PO-8", country="AU", state="WA"),
        L("acme", "a.csv", 10, purchase_order_number="PO-9", country="usa", state="Washington"),
        L("acme", "a.csv", 11, purchase_order_number="PO-10", purchase_order_date="soon"),
        L("acme", "a.csv", 12, purchase_order_number="PO-11"),
        L("acme", "a.csv", 13, purchase_order_number="PO-12", sku="A_B"),
        L("acme", "a.csv", 14, purchase_order_number="PO-12", sku="C", quantity="2.0"),
        L("acme", "a.csv", 14, purchase_order_number="PO-12", sku="C", quantity="2.0"),
        line("acme", "a.csv", 15),
        L("nobody", "n.csv", 1, purchase_order_number="PO-99"),
    ]
    return write_tables(spark, t, str(tmp_path_factory.mktemp("golden")))


def by_po(df, *cols):
    return {r.purchase_order_number: tuple(r[c] for c in cols) for r in df.collect()}


def test_last_quantity_wins(spark, tables):
    items = {(r.purchase_order_number, r.sku): r.quantity for r in OJ.order_items(spark, tables).collect()}
    assert items[("PO-1", "A")] == 5


def test_first_line_gives_header(spark, tables):
    h = by_po(OJ.order_headers(spark, tables), "address", "customer_first_name", "dropshipper_id")
    assert h["PO-2"][0] == "1 First St"
    assert h["PO-3"][0] == "good line"
    assert h["PO-4"] == ("1 Main St", "First", 1)
    assert "PO-99" not in h


def test_rejects(spark, tables):
    split = {(r.file_name, r.row_no): (r.reason, list(r.missing_columns)) for r in LJ.split_lines(spark, tables).collect()}
    assert split[("a.csv", 5)] == ("Missing required columns", ["city"])
    assert split[("a.csv", 13)][0] == "Sku has invalid characters"
    assert split[("a.csv", 14)][0] == "Quantity is not an integer"
    assert ("a.csv", 15) not in split
    assert len(split) == 17


def test_routing(spark, tables):
    r = by_po(OJ.route_shipping(spark, tables), "original_dropshipper_id", "dropshipper_id", "status")
    assert r["PO-5"] == (1, 4, "rerouted")
    assert r["PO-6"] == (2, 2, "unable_to_ship")
    assert r["PO-7"] == (1, 1, "shippable")
    assert {s for _, _, s in r.values()} <= {"shippable", "rerouted", "unable_to_ship"}


def test_geo_ids(spark, tables):
    g = by_po(OJ.resolve_geo_ids(spark, tables), "country_id", "state_id")
    assert g["PO-8"] == (3, 7)
    assert g["PO-9"] == (1, 5)
    assert g["PO-7"] == (None, None)


def test_store_and_report(spark, tables):
    stored = by_po(OJ.store_orders(spark, tables), "dropshipper_id", "state")
    assert "PO-10" not in stored and "PO-11" not in stored and "PO-6" not in stored
    assert stored["PO-5"] == (4, 3)
    unstorable = by_po(OJ.unstorable_orders(spark, tables), "purchase_order_date")
    assert unstorable == {"PO-10": ("soon",)}
    new = by_po(OJ.new_orders(spark, tables), "already_stored")
    assert new["PO-11"] == (True,) and new["PO-1"] == (False,)
    alerts = {(r.subject, r.key) for r in OJ.alerts(spark, tables).collect()}
    assert alerts == {("Orders Unable to Ship", "PO-6"), ("Error Storing Orders", "PO-10")}
    items = {(r.purchase_order_number, r.sku): r.quantity for r in OJ.store_order_items(spark, tables).collect()}
    assert items[("PO-1", "A")] == 5 and ("PO-10", "A") not in items


def test_allow_list(spark, tables):
    allow = spark.createDataFrame([(1, "A")], "dropshipper_id int, sku string")
    kept = by_po(OJ.allowed_skus(spark, tables, allow_list=allow), "items")
    assert kept["PO-1"] == ({"A": 5},)
    assert kept["PO-2"] == ({"A": 1},)
    assert "PO-6" not in kept
