"""Imports from a real landing folder: files move after the commit, and every PO number is accounted for."""

from hashlib import sha256

import pytest

from orderfeed.plans import file_jobs, import_jobs
from orderfeed.sinks.archive import move_files
from orderfeed.sinks.batch_store import BatchStore
from orderfeed.sources.tables import Tables

from .builders import CANONICAL, config_rows, csv_bytes, write_tables

LINE = dict(purchase_order_date="2026-05-01", customer_first_name="ann", address_1="1 Main St", city="Reno",
            country="US", state="CA", zip="89501", sku="A", quantity="1")


def orders(*numbers, **changed):
    """A made-up order file with one line for each PO number."""
    return csv_bytes(CANONICAL, [[(LINE | changed | {"purchase_order_number": n}).get(c) for c in CANONICAL] for n in numbers])


FILES = {  # made-up landed files
    "dropshipper/acme/orders/a b%20c.csv": orders("PO-1", "PO-1", "PO-11"),
    "dropshipper/acme/orders/_a.csv": orders("PO-2", "A-VERY-LONG-NUMBER"),
    "dropshipper/acme/orders/.late.csv": orders("PO-3", purchase_order_date="soon"),
    "dropshipper/borealis/orders/_wrong.csv": b"x,y\n1,2\n",
    "dropshipper/cobalt/orders/empty.csv": b"",
    "dropshipper/cobalt/orders/far.csv": orders("PO-4", state="AK"),
    "dropshipper/cobalt/orders/none.csv": orders("PO-1", "PO-5", quantity="x"),
    "dropshipper/unknown/orders/stays.csv": orders("PO-6"),
}


@pytest.fixture()
def landed(spark, tmp_path):
    for path, content in FILES.items():
        file = tmp_path / "landing" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
    tables = config_rows() | {"inbound_files": [(p, "2026-06-01 10:00:00", len(c), bytearray(c)) for p, c in FILES.items()]}
    return write_tables(spark, tables, str(tmp_path / "tables")), tmp_path / "landing"


def on_disk(root):
    return {str(f.relative_to(root)): f.read_bytes() for f in root.rglob("*") if f.is_file() and not f.name.endswith(".crc")}


def test_files_move_after_the_commit(spark, landed, tmp_path, monkeypatch):
    tables, root = landed
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        def fail(*_):
            raise OSError("made up for the test")
        patch.setattr(BatchStore, "commit", fail)
        import_jobs.archive_landed_files(spark, tables, str(root), out_dir=str(tmp_path / "failed"))
    assert on_disk(root) == FILES

    out = str(tmp_path / "out")
    paths = spark.createDataFrame([(p,) for p in FILES], "path string")
    rows = import_jobs.archive_landed_files(spark, tables, str(root), files=paths, out_dir=out).collect()
    now = on_disk(root)
    assert {r.location: (r.length, r.sha256) for r in rows} == {p: (len(c), sha256(c).hexdigest()) for p, c in now.items()}
    assert {r.source: now[r.location] for r in rows} == FILES and len(rows) == len(FILES)
    assert "dropshipper_logs/order_logs/acme/_a.csv" in now and "dropshipper_logs/error_logs/cobalt/empty.csv" in now
    assert "dropshipper/unknown/orders/stays.csv" in now

    moved = BatchStore(spark, out).read("file_dispositions", import_jobs.OUTPUT_SCHEMAS["file_dispositions"])
    move_files(moved, str(root))  # nothing is left to move
    assert on_disk(root) == now
    again = root / "dropshipper/acme/orders/_a.csv"
    again.write_bytes(b"sent again")
    move_files(moved, str(root))  # this one has not been judged
    assert on_disk(root) == now | {"dropshipper/acme/orders/_a.csv": b"sent again"}


def test_every_copy_of_a_resent_name_is_kept(spark, landed, tmp_path):
    """The same name lands five times, with the same or other content, and every copy ends in a log of its own."""
    tables, root = landed
    store, sent, results = BatchStore(spark, str(tmp_path / "out")), "dropshipper/acme/orders/again.csv", []
    for i in range(5):
        (root / sent).write_bytes(orders(f"NEW-{i // 2}"))
        results.append(import_jobs.import_landing(spark, Tables(spark, tables), store, f"day-{i}", str(root)))
        assert not (root / sent).exists()
    rows = [r for result in results for r in import_jobs.archived_copies(result, str(root)).collect() if r.source == sent]
    assert [r.reason for r in rows] == [None] + ["File is a duplicate"] * 4 and len({r.location for r in rows}) == 5
    assert [r.renamed for r in rows] == [False, False, True, True, True]
    for i, r in enumerate(rows):
        assert (root / r.location).parent == root / r.log_folder
        assert sha256((root / r.location).read_bytes()).hexdigest() == r.sha256 == sha256(orders(f"NEW-{i // 2}")).hexdigest()


def test_hidden_files_are_judged_by_content(spark, landed):
    tables, root = landed
    got = {r.path.rsplit("/", 1)[1]: (r.valid, r.reason, r.records) for r in
           file_jobs.hidden_landing_files(spark, tables, str(root)).collect()}
    assert got == {"_a.csv": (True, None, 2), ".late.csv": (True, None, 1),
                   "_wrong.csv": (False, "File does not follow template", None)}


def test_every_purchase_order_is_accounted_for(spark, landed):
    tables, _ = landed
    got = {(r.path.rsplit("/", 1)[1], r.purchase_order_number): (r.lines, r.accepted, r.outcome)
           for r in import_jobs.trace_purchase_orders(spark, tables).collect()}
    assert got == {
        ("a b%20c.csv", "PO-1"): (2, 2, "stored"), ("a b%20c.csv", "PO-11"): (1, 1, "already_stored"),
        ("_a.csv", "PO-2"): (1, 1, "stored"), ("_a.csv", "A-VERY-LONG-NUMBER"): (1, 1, "stored"),
        (".late.csv", "PO-3"): (1, 1, "unstorable"), ("_wrong.csv", None): (0, 0, "file_rejected"),
        ("empty.csv", None): (0, 0, "file_rejected"), ("far.csv", "PO-4"): (1, 1, "unable_to_ship"),
        ("none.csv", "PO-1"): (1, 0, "lines_rejected"), ("none.csv", "PO-5"): (1, 0, "lines_rejected"),
    }


def test_refused_files_are_reported_and_all_else_is_stored(spark, landed, tmp_path):
    tables, _ = landed
    rows = import_jobs.ledger_write_failures(spark, tables, out_dir=str(tmp_path / "out")).collect()
    assert {r.file_name: (r.registered, r.po_rows, r.alert) for r in rows} == {
        "a b%20c.csv": (True, 3, None), "_a.csv": (False, 0, "Error Uploading Files to Database"), ".late.csv": (True, 1, None),
        "far.csv": (True, 1, None), "none.csv": (True, 2, None)}
    stored = import_jobs.import_files(spark, Tables(spark, tables), BatchStore(spark, str(tmp_path / "other")), "b", ledger_width=3)
    assert {r.purchase_order_number for r in stored.table("stored_orders").collect()} == {"PO-1", "PO-2", "A-VERY-LONG-NUMBER"}
