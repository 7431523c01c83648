"""The batch import end to end: stored orders equal the order rules applied to the parsed files."""

import glob
import os
import shutil

import duckdb

from orderfeed.plans import import_jobs as IJ
from orderfeed.plans.order_jobs import STORE_ORDERS_SQL
from orderfeed.sources.tables import LINE_COLUMNS

from . import filemodel
from .compare import assert_same, duck_rows, spark_rows


def test_import_batch_stores_what_the_order_rules_give(spark, sf001, tmp_path):
    files = filemodel.model(sf001)
    folder_of = {f["path"]: (f["folder"], f["file_name"]) for f in files}
    tables = tmp_path / "tables"
    tables.mkdir()
    for path in glob.glob(os.path.join(sf001, "*.parquet")):
        name = os.path.basename(path)
        if name != "staged_lines.parquet":
            shutil.copy(path, tables / name)
    con = duckdb.connect()
    con.execute(
        "CREATE TABLE lines (partner_folder VARCHAR, file_name VARCHAR, received_at TIMESTAMP, row_no INTEGER, "
        + ", ".join(f"{c} VARCHAR" for c in LINE_COLUMNS) + ")"
    )
    rows = [(*folder_of[p], "2026-01-01 00:00:00", r, *vals) for p, r, _, *vals in filemodel.canonical_lines(files)]
    con.executemany(f"INSERT INTO lines VALUES ({', '.join(['?'] * (4 + len(LINE_COLUMNS)))})", rows)
    con.execute(f"COPY lines TO '{tables / 'staged_lines.parquet'}' (FORMAT parquet)")
    con.close()

    want = duck_rows(STORE_ORDERS_SQL, str(tables))
    got = spark_rows(IJ.import_batch(spark, sf001, out_dir=str(tmp_path / "out")))
    assert_same(got, want)
