"""Each query against its reference SQL, run by DuckDB over the same tables."""

import pytest

from orderfeed.plans import config_jobs as CJ
from orderfeed.plans import file_jobs as FJ
from orderfeed.plans import line_jobs as LJ
from orderfeed.plans import order_jobs as OJ
from orderfeed.plans import report_jobs as RJ
from orderfeed.sources import tables as T

from .compare import assert_same, duck_rows, spark_rows

CASES = {
    "table_scan": (T.table_scan, T.TABLE_SCAN_SQL),
    "partner_catalog": (CJ.partner_catalog, CJ.PARTNER_CATALOG_SQL),
    "header_aliases": (CJ.header_aliases, CJ.HEADER_ALIASES_SQL),
    "geo_lookup": (CJ.geo_lookup, CJ.GEO_LOOKUP_SQL),
    "excluded_states": (CJ.excluded_states, CJ.EXCLUDED_STATES_SQL),
    "international_accounts": (CJ.international_accounts, CJ.INTERNATIONAL_ACCOUNTS_SQL),
    "clean_city": (LJ.clean_city, LJ.CLEAN_CITY_SQL),
    "normalize_zip": (LJ.normalize_zip, LJ.NORMALIZE_ZIP_SQL),
    "titlecase_names": (LJ.titlecase_names, LJ.TITLECASE_NAMES_SQL),
    "concat_address": (LJ.concat_address, LJ.CONCAT_ADDRESS_SQL),
    "normalize_phone": (LJ.normalize_phone, LJ.NORMALIZE_PHONE_SQL),
    "extract_phone": (LJ.extract_phone, LJ.EXTRACT_PHONE_SQL),
    "default_order_date": (LJ.default_order_date, LJ.DEFAULT_ORDER_DATE_SQL),
    "cast_quantity": (LJ.cast_quantity, LJ.CAST_QUANTITY_SQL),
    "despace_sku": (LJ.despace_sku, LJ.DESPACE_SKU_SQL),
    "base_sku": (LJ.base_sku, LJ.BASE_SKU_SQL),
    "drop_blank_rows": (LJ.drop_blank_rows, LJ.DROP_BLANK_ROWS_SQL),
    "normalize_geo": (LJ.normalize_geo, LJ.NORMALIZE_GEO_SQL),
    "tag_partner": (LJ.tag_partner, LJ.TAG_PARTNER_SQL),
    "clean_lines": (LJ.clean_lines, LJ.CLEAN_LINES_SQL),
    "missing_required": (LJ.missing_required, LJ.MISSING_REQUIRED_SQL),
    "valid_sku": (LJ.valid_sku, LJ.VALID_SKU_SQL),
    "split_lines": (LJ.split_lines, LJ.SPLIT_LINES_SQL),
    "rejects_by_partner": (LJ.rejects_by_partner, LJ.REJECTS_BY_PARTNER_SQL),
    "order_headers": (OJ.order_headers, OJ.ORDER_HEADERS_SQL),
    "order_items": (OJ.order_items, OJ.ORDER_ITEMS_SQL),
    "nested_orders": (OJ.nested_orders, OJ.NESTED_ORDERS_SQL),
    "allowed_skus": (OJ.allowed_skus, OJ.ALLOWED_SKUS_SQL),
    "new_orders": (OJ.new_orders, OJ.NEW_ORDERS_SQL),
    "route_shipping": (OJ.route_shipping, OJ.ROUTE_SHIPPING_SQL),
    "resolve_geo_ids": (OJ.resolve_geo_ids, OJ.RESOLVE_GEO_IDS_SQL),
    "unstorable_orders": (OJ.unstorable_orders, OJ.UNSTORABLE_ORDERS_SQL),
    "store_orders": (OJ.store_orders, OJ.STORE_ORDERS_SQL),
    "store_order_items": (OJ.store_order_items, OJ.STORE_ORDER_ITEMS_SQL),
    "shipping_summary": (OJ.shipping_summary, OJ.SHIPPING_SUMMARY_SQL),
    "landing_files": (FJ.landing_files, FJ.LANDING_FILES_SQL),
    "file_not_empty": (FJ.file_not_empty, FJ.FILE_NOT_EMPTY_SQL),
    "file_is_csv": (FJ.file_is_csv, FJ.FILE_IS_CSV_SQL),
    "file_not_duplicate": (FJ.file_not_duplicate, FJ.FILE_NOT_DUPLICATE_SQL),
}
CASES.update({name: (getattr(RJ, name), sql) for name, sql in RJ.REFERENCE_SQL.items()})


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(spark_rows(job(spark, sf001)), duck_rows(sql, sf001))


ODD = ["landing_files", "file_not_duplicate", "partner_catalog", "clean_lines", "split_lines", "nested_orders", "route_shipping", "store_orders",
       "shipping_summary", "stored_duplicate_pos", "duplicate_staged_lines"]


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_sql_on_odd_tables(spark, name):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    job, sql = CASES[name]
    assert_same(spark_rows(job(spark, odd)), duck_rows(sql, odd))
