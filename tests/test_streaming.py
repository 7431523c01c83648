"""Incremental import over several micro-batches, crash and resume, and batch replay, on made-up files."""

import os
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from orderfeed.plans import import_jobs as IJ
from orderfeed.sinks.batch_store import BatchStore
from orderfeed.sources.tables import SCHEMAS, Tables
from orderfeed.streaming import incremental as INC
from orderfeed.streaming.file_verdicts import FileVerdicts
from orderfeed.streaming.landing_folder import FolderImport

from .builders import CANONICAL, config_rows, csv_bytes, write_tables


def row(po, sku="A", qty="1", state="CA", date="2026-05-01"):
    # Made-up order line values.
    values = dict(purchase_order_number=po, purchase_order_date=date, customer_first_name="ann",
                  customer_last_name="lee", address_1="1 Main St", city="Reno", country="US", state=state,
                  zip="89501", sku=sku, quantity=qty)
    return [values.get(c) for c in CANONICAL]


FILES = [  # (path, modification time, content) of made-up landed files, in arrival order
    ("dropshipper/acme/orders/one.csv", "2026-06-01 10:00:00", csv_bytes(CANONICAL, [row("PO-1"), row("PO-2")])),
    ("dropshipper/acme/orders/two.csv", "2026-06-02 10:00:00", csv_bytes(CANONICAL, [row("PO-2", "B"), row("PO-3")])),
    ("dropshipper/cobalt/orders/ONE.csv", "2026-06-03 10:00:00", csv_bytes(CANONICAL, [row("PO-4")])),
    ("dropshipper/acme/orders/bad.csv", "2026-06-04 10:00:00", csv_bytes(CANONICAL, [row("PO-5", date="soon")])),
    ("dropshipper/acme/orders/three.csv", "2026-06-05 10:00:00",
     csv_bytes(CANONICAL, [row("po-5"), row("PO-6", state="AK")], newline="\n", bom=True)),
    ("dropshipper/acme/orders/empty.csv", "2026-06-06 10:00:00", b""),
    ("dropshipper/acme/orders/_partial.csv", "2026-06-07 10:00:00", csv_bytes(CANONICAL, [row("PO-7")])),
    ("dropshipper/acme/orders/OLD.CSV", "2026-06-08 10:00:00", csv_bytes(CANONICAL, [row("PO-8")])),
]


@pytest.fixture()
def setup(spark, tmp_path):
    tables = write_tables(spark, config_rows(), str(tmp_path / "tables"))
    landing = tmp_path / "arrivals"
    for i, (path, mtime, content) in enumerate(FILES):
        df = spark.createDataFrame([(path, mtime, len(content), bytearray(content))],
                                   "path string, modification_time string, length bigint, content binary")
        df = df.withColumn("modification_time", F.col("modification_time").cast("timestamp_ntz"))
        df.coalesce(1).write.parquet(str(landing / f"inbound_files_{i:03d}"))
    return tables, str(landing), tmp_path


def stream(spark, landing):
    return spark.readStream.schema(SCHEMAS["inbound_files"]).option("maxFilesPerTrigger", "3").option(
        "recursiveFileLookup", "true").parquet(landing)


def stored(job):
    return {r.purchase_order_number: r.dropshipper_id for r in job.table("stored_orders").collect()}


def test_each_file_once_in_arrival_order(spark, setup):
    tables, landing, tmp = setup
    job = INC.IncrementalImport(spark, tables, str(tmp / "out"))
    job.run(stream(spark, landing))
    assert stored(job) == {"PO-1": 1, "PO-2": 1, "PO-3": 1, "po-5": 1, "PO-6": 4, "PO-7": 1}
    reasons = {r.source: r.reason for r in job.table("file_dispositions").collect()}
    assert reasons["dropshipper/cobalt/orders/ONE.csv"] == "File is a duplicate"
    assert reasons["dropshipper/acme/orders/empty.csv"] == "File is empty"
    assert reasons["dropshipper/acme/orders/OLD.CSV"] == "File is not a csv"
    assert reasons["dropshipper/acme/orders/_partial.csv"] is None
    alerts = {(r.subject, r.key) for r in job.table("alerts").collect()}
    assert alerts == {("Error Storing Orders", "PO-5")}
    assert job.store.committed().count() == 3


def test_stream_equals_one_per_file_batch(spark, setup):
    tables, landing, tmp = setup
    job = INC.IncrementalImport(spark, tables, str(tmp / "inc"))
    job.run(stream(spark, landing))
    files = spark.read.schema(SCHEMAS["inbound_files"]).option("recursiveFileLookup", "true").parquet(landing)
    store = BatchStore(spark, str(tmp / "batch"))
    result = IJ.import_files(spark, Tables(spark, tables), store, "all", inbound=files, per_file=True)
    for name in ["stored_orders", "order_items", "file_ledger", "file_dispositions", "rejected_lines"]:
        a = sorted(map(tuple, job.table(name).collect()))
        b = sorted(map(tuple, result.table(name).collect()))
        assert a == b, name


def test_verdicts_do_not_depend_on_the_cuts(spark, setup):
    """Also after a stop between the two streams, and if a file of a name lands after a newer one was judged."""
    tables, landing, tmp = setup
    want = {path: None for path, _, _ in FILES} | {
        "dropshipper/cobalt/orders/ONE.csv": "File is a duplicate", "dropshipper/acme/orders/empty.csv": "File is empty",
        "dropshipper/acme/orders/OLD.CSV": "File is not a csv"}
    for max_files in (3, 100):
        job = FileVerdicts(spark, tables, str(tmp / f"verdicts{max_files}"))
        assert job.verdicts().isEmpty()
        files = spark.readStream.schema(SCHEMAS["inbound_files"]).option("maxFilesPerTrigger", str(max_files)).option(
            "recursiveFileLookup", "true").parquet(landing)
        with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="made up"):
            finish = job._finish

            def stop(writer, name):
                if name == "firsts":
                    raise OSError("made up for the test")
                finish(writer, name)
            patch.setattr(job, "_finish", stop)
            job.run(files)
        job.run(files)
        job.run(files)  # finds nothing new
        rows = job.verdicts().collect()
        assert len(rows) == len(FILES) and {r.path: r.reason for r in rows} == want
        assert all(r.valid == (r.reason is None) for r in rows)
    path, content = "dropshipper/cobalt/orders/Two.csv", csv_bytes(CANONICAL, [row("PO-30")])  # older than two.csv
    late = spark.createDataFrame([(path, datetime(2026, 6, 1), len(content), bytearray(content))], SCHEMAS["inbound_files"])
    late.write.parquet(f"{landing}/inbound_files_late")
    job.run(files)
    want |= {path: None, "dropshipper/acme/orders/two.csv": "File is a duplicate"}
    assert {r.path: r.reason for r in job.verdicts().collect()} == want


def test_resume_after_crash(spark, setup):
    tables, landing, tmp = setup
    job = INC.IncrementalImport(spark, tables, str(tmp / "crash"))
    seen = []

    def crash(epoch, table):
        seen.append((epoch, table))
        if epoch == 1 and table == "file_ledger":
            raise INC.SimulatedCrash("stop in the middle of micro-batch 1")

    with pytest.raises(Exception):
        job.run(stream(spark, landing), on_table_written=crash)
    job.run(stream(spark, landing))
    ref = INC.IncrementalImport(spark, tables, str(tmp / "clean"))
    ref.run(stream(spark, landing))
    for name in IJ.OUTPUT_SCHEMAS:
        assert sorted(map(tuple, job.table(name).collect())) == sorted(map(tuple, ref.table(name).collect())), name


def test_batch_replay_is_idempotent(spark, setup):
    tables, landing, tmp = setup
    files = spark.read.schema(SCHEMAS["inbound_files"]).option("recursiveFileLookup", "true").parquet(landing)
    store = BatchStore(spark, str(tmp / "replay"))
    first = IJ.import_files(spark, Tables(spark, tables), store, "b1", inbound=files)
    snap = {t: sorted(map(tuple, first.table(t).collect())) for t in IJ.OUTPUT_SCHEMAS if t != "order_sightings"}
    again = IJ.import_files(spark, Tables(spark, tables), store, "b1", inbound=files)
    for t, rows in snap.items():
        assert sorted(map(tuple, again.table(t).collect())) == rows, t
    assert os.path.isdir(os.path.join(store.root, "_commits"))


def test_landing_folder_reader(spark, tmp_path):
    from orderfeed.sources.landing import read_landing

    root = tmp_path / "landing"
    for path, _, content in FILES:
        f = root / path
        f.parent.mkdir(parents=True, exist_ok=True)
        f.write_bytes(content)
    got = {r.path: (r.length, bytes(r.content)) for r in read_landing(spark, str(root)).collect()}
    assert got == {path: (len(content), content) for path, _, content in FILES}


def test_import_from_landing_folder(spark, tmp_path):
    root = tmp_path / "landing"
    for path, _, content in FILES:
        f = root / path
        f.parent.mkdir(parents=True, exist_ok=True)
        f.write_bytes(content)
    tables = write_tables(spark, config_rows(), str(tmp_path / "tables"))
    stored = IJ.import_batch(spark, tables, out_dir=str(tmp_path / "out"), landing_root=str(root))
    assert {r.purchase_order_number for r in stored.collect()} == {"PO-1", "PO-2", "PO-3", "po-5", "PO-6", "PO-7"}


def land(root, files):
    for path, mtime, content in files:
        f = root / path
        f.parent.mkdir(parents=True, exist_ok=True)
        f.write_bytes(content)
        at = datetime.fromisoformat(mtime).replace(tzinfo=UTC).timestamp()
        os.utime(f, (at, at))


SAME_ORDER = [  # made-up files of all kinds that hold the same order, some of the same age
    ("dropshipper/acme/orders/b.csv", "2026-07-01 10:00:00", csv_bytes(CANONICAL, [row("PO-20", "B")])),
    ("dropshipper/acme/orders/_c.csv", "2026-07-02 10:00:00", csv_bytes(CANONICAL, [row("PO-20", "C"), row("PO-21", "C")])),
    ("dropshipper/acme/orders/.a.csv", "2026-07-02 10:00:00", csv_bytes(CANONICAL, [row("PO-21", "A"), row("PO-22", "A")])),
    ("dropshipper/cobalt/orders/a.csv", "2026-07-02 10:00:00", csv_bytes(CANONICAL, [row("PO-22", "D")])),
    ("dropshipper/cobalt/orders/none.csv", "2026-07-02 10:00:00", b""),
]
COMPARED = ["stored_orders", "order_items", "file_ledger", "file_ledger_items", "rejected_lines", "file_dispositions", "alerts", "order_trace"]


def test_where_a_backlog_is_cut_changes_no_row(spark, tmp_path):
    """Ordinary, hidden and empty files have one order; it is that of a single import file by file."""
    root = tmp_path / "landing"
    land(root, FILES + SAME_ORDER)
    tables = write_tables(spark, config_rows(), str(tmp_path / "tables"))
    outputs = []
    for max_files in (3, 100):
        job = FolderImport(spark, tables, str(root), str(tmp_path / f"out{max_files}"), max_files=max_files)
        job.run(trace=True)
        job.run(trace=True)  # finds nothing new
        sizes = [r["count"] for r in job.store.read("file_dispositions", IJ.OUTPUT_SCHEMAS["file_dispositions"]).groupBy("batch_id").count().collect()]
        assert sum(sizes) == len(FILES + SAME_ORDER) and max(sizes) <= max_files
        outputs.append({t: sorted(map(str, job.table(t).drop("spare").collect())) for t in COMPARED})
        skus = {r.purchase_order_number: r.sku for r in job.table("order_items").collect()}
        assert (skus["PO-20"], skus["PO-21"], skus["PO-22"]) == ("B", "A", "A")
    assert outputs[0] == outputs[1]
    reasons = {r.source: r.reason for r in job.table("file_dispositions").collect()}
    assert reasons["dropshipper/acme/orders/empty.csv"] == "File is empty" and reasons["dropshipper/acme/orders/_partial.csv"] is None


def test_a_watched_folder_is_emptied_after_each_commit(spark, tmp_path):
    """A stop between commit and archiving, and files that land later but are older, change nothing."""
    root = tmp_path / "landing"
    tables = write_tables(spark, config_rows(), str(tmp_path / "tables"))
    job = FolderImport(spark, tables, str(root), str(tmp_path / "out"), archive=True)
    job.run()  # nothing has landed yet
    land(root, SAME_ORDER[1:3])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception, match="made up"):
        def fail(*_):
            raise OSError("made up for the test")
        patch.setattr("orderfeed.streaming.landing_folder.move_files", fail)
        job.run(trace=True)
    land(root, SAME_ORDER[:1])
    job.run(trace=True)
    got = {r.path.rsplit("/", 1)[1]: (r.scan, r.reason, r.location, r.orders) for r in job.files().collect()}
    log = "dropshipper_logs/order_logs/acme"
    assert got == {".a.csv": (1, None, f"{log}/.a.csv", 2), "_c.csv": (1, None, f"{log}/_c.csv", 1), "b.csv": (2, None, f"{log}/b.csv", 0)}
    assert not [f for f in (root / "dropshipper").rglob("*.csv")]
