"""File jobs against a plain-Python model of the same landed files."""

from collections import Counter

import pytest

from orderfeed.plans import file_jobs as FJ

from . import filemodel
from .compare import assert_same, norm, spark_rows


@pytest.fixture(scope="module")
def files(sf001):
    return filemodel.model(sf001)


def rows(it):
    return Counter(tuple(norm(x) for x in r) for r in it)


def test_landing_files(spark, sf001, files):
    want = rows((f["path"], f["folder"], f["file_name"], f["dropshipper_id"], f["length"], f["modification_time"])
                for f in files)
    assert_same(spark_rows(FJ.landing_files(spark, sf001)), want)


def test_encoding(spark, sf001, files):
    assert_same(spark_rows(FJ.csv_encoding_fallback(spark, sf001)), rows((f["path"], f["encoding"]) for f in files))


def test_strip_header_spaces(spark, sf001, files):
    want = rows((f["path"], f["header"]) for f in files if f.get("raw_header") is not None)
    assert_same(spark_rows(FJ.strip_header_spaces(spark, sf001)), want)


def test_file_verdicts(spark, sf001, files):
    want = rows((f["path"], f["dropshipper_id"], f["file_name"], f["reason"] is None, f["reason"]) for f in files)
    assert_same(spark_rows(FJ.file_verdicts(spark, sf001)), want)


def test_file_required_content(spark, sf001, files):
    want = rows((f["path"], f["required_reason"] is None, f["required_reason"]) for f in files
                if "template_reason" in f and f["template_reason"] is None)
    assert_same(spark_rows(FJ.file_required_content(spark, sf001)), want)


def test_union_feeds(spark, sf001, files):
    assert_same(spark_rows(FJ.union_feeds(spark, sf001)), rows(filemodel.canonical_lines(files)))


def test_csv_scan(spark, sf001, files):
    want = []
    for f in files:
        if f["reason"] is None:
            for i, row in enumerate(f["rows"], start=1):
                for p, h in enumerate(f["raw_header"], start=1):
                    want.append((f["path"], i, p, h, row[p - 1] if p <= len(row) else None))
    assert_same(spark_rows(FJ.csv_scan(spark, sf001)), rows(want))


def test_file_po_numbers(spark, sf001, files):
    want = []
    for f in files:
        if f["reason"] is None and f["po_header_name"] in f["header"]:
            p = f["header"].index(f["po_header_name"])
            for i, row in enumerate(f["rows"], start=1):
                if p < len(row) and row[p] is not None:
                    want.append((f["path"], f["file_name"], i, row[p]))
    assert_same(spark_rows(FJ.file_po_numbers(spark, sf001)), rows(want))


def test_file_disposition(spark, sf001, files):
    def target(f):
        base = "dropshipper_logs/order_logs" if f["reason"] is None else "dropshipper_logs/error_logs"
        return f"{base}/{f['folder']}/{f['file_name']}"

    want = rows((f["path"], target(f), f["reason"]) for f in files)
    assert_same(spark_rows(FJ.file_disposition(spark, sf001)), want)


def test_partner_file_quality(spark, sf001, files):
    agg = {}
    for f in files:
        k = (f["folder"], f["reason"])
        n, b = agg.get(k, (0, 0))
        agg[k] = (n + 1, b + f["length"])
    assert_same(spark_rows(FJ.partner_file_quality(spark, sf001)), rows((*k, *v) for k, v in agg.items()))


def test_standardize_columns(spark, sf001, files):
    got = spark_rows(FJ.standardize_columns(spark, sf001))
    con = filemodel._con(sf001)
    aliases = con.execute(
        "SELECT m.id, m.normalized_name, list(d.header_name ORDER BY d.id) FROM file_format_details d "
        "JOIN header_mappings m ON m.id = d.header_mapping_id GROUP BY 1, 2 ORDER BY 1"
    ).fetchall()
    want = []
    for f in files:
        if f.get("raw_header") is not None:
            names = filemodel.rename(f["header"], aliases)
            want += [(f["path"], i, h, n) for i, (h, n) in enumerate(zip(f["header"], names), start=1)]
    assert_same(got, rows(want))


def test_callers_can_extend_the_rule_chain(spark, sf001, files):
    from pyspark.sql import functions as F

    from orderfeed.plans.file_jobs import FileRun

    # A made-up extra rule, tried after the built-in ones.
    too_big = ("file_not_too_big", F.when(F.col("length") > 2000, F.lit("File is too big")))
    run = FileRun(spark, sf001, extra_rules=[too_big])
    got = {r.path: r.reason for r in run.verdicts.collect()}
    for f in files:
        if f["reason"] is None and f["length"] > 2000:
            assert got[f["path"]] == "File is too big"
        elif f["reason"] is not None and f["reason"] != "File is a duplicate":
            assert got[f["path"]] == f["reason"]


def test_verdicts_and_feed_on_odd_tables(spark):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    model = filemodel.model(odd)
    want = rows((f["path"], f["dropshipper_id"], f["file_name"], f["reason"] is None, f["reason"]) for f in model)
    assert_same(spark_rows(FJ.file_verdicts(spark, odd)), want)
    assert_same(spark_rows(FJ.union_feeds(spark, odd)), rows(filemodel.canonical_lines(model)))


def test_stream_file_verdicts_follow_arrival_order(spark, sf001, tmp_path, files):
    import duckdb

    from orderfeed.streaming.file_verdicts import stream_file_verdicts

    ledger = {r[0].lower() for r in duckdb.sql(
        f"SELECT file_name FROM read_parquet('{sf001}/purchase_order_files.parquet')").fetchall()}
    valid_names = set()
    want = []
    for f in sorted(files, key=lambda f: (f["modification_time"], f["path"])):
        before_dup = f["reason"] if f["reason"] in (
            "File is empty", "File is not a csv", "There was an error checking the template",
            "File does not follow template") else None
        if before_dup is not None:
            reason = before_dup
        elif f["file_name"].lower() in ledger or f["file_name"].lower() in valid_names:
            reason = "File is a duplicate"
        else:
            reason = f["required_reason"]
        if reason is None:
            valid_names.add(f["file_name"].lower())
        want.append((f["path"], reason is None, reason))
    assert_same(spark_rows(stream_file_verdicts(spark, sf001, out_dir=str(tmp_path / "s"))), rows(want))
