"""The whole import as one committed batch, and its replay.

``import_files`` runs every step over a set of landed files: list, validate,
register, parse, clean, assemble, route, store, archive and report. All
outputs go to a :class:`BatchStore` and become visible together when the
batch's commit marker is written.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderfeed import DEFAULT_RUN_TS
from orderfeed.operators import lines as L
from orderfeed.operators import orders as O
from orderfeed.plans import file_jobs as FJ
from orderfeed.plans import order_jobs as OJ
from orderfeed.plans.file_jobs import FileRun
from orderfeed.session import scratch_dir
from orderfeed.sinks.archive import locate_files, move_files, with_spare_names
from orderfeed.sinks.batch_store import BatchStore
from orderfeed.sources.landing import list_landing, read_files, read_landing
from orderfeed.sources.tables import Tables

FEED_LINE_ORDER = ["partner_name", "file_name", "path", "row_no"]
"""Line order of parsed files: partner name, then file name (path breaks ties), then row."""

OUTPUT_SCHEMAS = {
    "stored_orders": "id string, purchase_order_number string, purchase_order_date timestamp_ntz, "
    "date_added timestamp_ntz, customer_first_name string, customer_last_name string, address string, "
    "city string, state int, zip string, country int, phone bigint, dropshipper_id int",
    "order_items": "purchase_order_id string, purchase_order_number string, sku string, quantity int",
    "file_ledger": "id string, dropshipper_id int, file_name string, date timestamp_ntz, po_numbers bigint",
    "file_ledger_items": "purchase_order_file_id string, purchase_order_number string, row_no int",
    "rejected_lines": "path string, row_no int, file_name string, dropshipper_id int, partner_name string, "
    "reason string, missing_columns array<string>, purchase_order_number string, sku string, quantity int",
    "file_dispositions": "source string, target string, reason string, modification_time timestamp_ntz",
    "alerts": "subject string, key string, detail string",
    "order_trace": "path string, purchase_order_number string, lines bigint, accepted bigint, outcome string",
    "order_sightings": "purchase_order_key string, path string, modification_time timestamp_ntz",
}
"""Output tables of an import batch and their columns."""


@dataclass
class ImportResult:
    store: BatchStore
    batch_id: str
    attempt: str
    counts: dict[str, int]

    def table(self, name: str) -> DataFrame:
        """Committed rows of ``name`` for this batch."""
        return self.store.read(name, OUTPUT_SCHEMAS[name]).filter(F.col("batch_id") == self.batch_id).drop(
            "batch_id", "attempt"
        )

    def judged(self) -> DataFrame:
        """This batch's file dispositions with its ``batch_id``, as the functions that move and find files take them."""
        return self.table("file_dispositions").withColumn("batch_id", F.lit(self.batch_id))


def history_ledger(tables: Tables, store: BatchStore, batch_id: str) -> DataFrame:
    """File ledger as earlier imports left it: the table plus the batches committed before this one first was."""
    base = tables.load("purchase_order_files").select("file_name")
    mine = store.read("file_ledger", OUTPUT_SCHEMAS["file_ledger"], before_batch=batch_id).select("file_name")
    return base.unionByName(mine)


def history_orders(tables: Tables, store: BatchStore, batch_id: str) -> DataFrame:
    """Stored PO numbers as earlier imports left them."""
    base = tables.load("purchase_orders").select("purchase_order_number")
    mine = store.read("stored_orders", OUTPUT_SCHEMAS["stored_orders"], before_batch=batch_id).select(
        "purchase_order_number"
    )
    return base.unionByName(mine)


def plan_import(spark: SparkSession, tables: Tables, store: BatchStore, batch_id: str, run_ts: str,
                inbound: DataFrame | None = None, allow_list: DataFrame | None = None,
                per_file: bool = False, catalog=None, ledger_width: int | None = None,
                trace: bool = False) -> dict[str, DataFrame]:
    """The output tables of one import, as lazy DataFrames.

    ``catalog`` reuses configuration lookups already built (a stream builds
    them once for all its micro-batches). ``ledger_width`` is the longest PO
    number, in characters, that the file ledger can hold: a file with a longer one
    is not registered and gets an alert, and all else goes on as usual. ``trace``
    adds the table ``order_trace``, which says what became of every PO number.

    ``per_file=True`` treats every file as its own run in arrival order
    (modification time, then path): duplicates of names are judged against
    earlier valid files, orders are assembled per file, and a PO number is
    stored from the first file that can store it.
    """
    run = FileRun(spark, tables, run_ts, inbound=inbound, ledger=history_ledger(tables, store, batch_id),
                  arrival_order=per_file, allow_list=allow_list, catalog=catalog).parse_once()
    verdicts = run.verdicts = run.verdicts.persist()  # one small row per file; released once the import is written

    lines = run.feed_lines(with_file_po=True, more=["modification_time"] if per_file else [])
    cleaned = L.clean_values(lines, run.catalog, run_ts).persist()
    accepted = L.accepted(cleaned)
    persisted = [verdicts, cleaned]
    if per_file:  # all lines of an order are in one file
        keys, nested = ["path", "purchase_order_number"], O.nested_orders(
            accepted, ["path", "purchase_order_number"], ["row_no"], extra=["modification_time"])
    else:
        keys, nested = ["purchase_order_number"], O.nested_orders(accepted, ["purchase_order_number"], FEED_LINE_ORDER)
    routed = O.route_shipping(O.allowed_skus(nested, allow_list), run.catalog)
    marked = O.mark_stored(routed, history_orders(tables, store, batch_id))
    orders = O.resolve_geo_ids(marked, run.catalog).withColumn("stored_date", O.storable_date("purchase_order_date"))
    if per_file:
        orders = orders.withColumn("arrival", F.struct("modification_time", "path")).persist()  # read twice below
        persisted.append(orders)
        storable = F.col("status").isin(O.SHIPPABLE, O.REROUTED) & ~F.col("already_stored") & F.col(
            "stored_date"
        ).isNotNull()
        # Per lower-cased PO number, the earliest file that can store it (an
        # aggregate joined back, so a hot PO number is combined map-side).
        firsts = orders.filter(storable).groupBy(F.lower("purchase_order_number").alias("_po")).agg(
            F.min("arrival").alias("_first")
        )
        orders = orders.join(firsts, F.lower(orders.purchase_order_number) == firsts._po, "left")
        orders = orders.withColumn(
            "already_stored",
            F.col("already_stored") | (F.col("_first").isNotNull() & (F.col("_first") < F.col("arrival"))),
        ).drop("_po", "_first")
    orders = orders.persist()
    persisted.append(orders)
    candidates = O.shipping_candidates(orders)
    stored = candidates.filter(F.col("stored_date").isNotNull())

    alerts = OJ.alert_rows(orders)

    registered, file_pos = verdicts.filter("valid"), cleaned.filter(F.col("file_po").isNotNull())
    if ledger_width is not None:
        refused = file_pos.filter(F.char_length("file_po") > ledger_width).groupBy("path", "file_name", "dropshipper_id").agg(
            F.min("file_po").alias("refused_number"))
        registered, file_pos = (df.join(refused.select("path"), "path", "left_anti") for df in (registered, file_pos))
        alerts = alerts.unionByName(OJ.ledger_alert_rows(refused))
    ledger = registered.select(
        F.sha2(F.col("path"), 256).alias("id"), "dropshipper_id", "file_name",
        F.lit(run_ts).cast("timestamp_ntz").alias("date"), F.col("po_numbers").cast("bigint").alias("po_numbers"),
    )
    ledger_items = file_pos.select(
        F.sha2(F.col("path"), 256).alias("purchase_order_file_id"), F.col("file_po").alias("purchase_order_number"), "row_no"
    )
    rejects = cleaned.filter(F.col("reason").isNotNull()).select(
        "path", "row_no", "file_name", "dropshipper_id", "partner_name", "reason", "missing_columns",
        "purchase_order_number", "sku", "quantity",
    )
    outputs = {
        "rejected_lines": rejects,  # first, as one pass over all lines, which keeps them for the others
        "stored_orders": OJ.stored_rows(stored, run_ts, keys=["purchase_order_number"]),
        "order_items": OJ.item_rows(stored, keys=["purchase_order_number"]),
        "file_ledger": ledger,
        "file_ledger_items": ledger_items,
        "file_dispositions": FJ.dispositions(verdicts, "modification_time"),
        "alerts": alerts,
        "_persisted": persisted,
    }
    if trace:
        outputs["order_trace"] = trace_orders(cleaned, orders, verdicts, keys)
    if per_file:
        sent = orders if allow_list is None else accepted  # orders are fewer than lines, but an allow-list drops some
        outputs["order_sightings"] = sent.select(
            F.lower("purchase_order_number").alias("purchase_order_key"), "path", "modification_time").distinct()
    return outputs


def trace_orders(lines: DataFrame, orders: DataFrame, verdicts: DataFrame, keys: list[str]) -> DataFrame:
    """What became of each file's PO numbers: ``path``, ``purchase_order_number``, ``lines``, ``accepted``, ``outcome``.

    An order, found by ``keys``, has the same outcome in every file with accepted
    lines of it. A rejected file has one row without a PO number.
    """
    sent = lines.groupBy("path", "purchase_order_number").agg(
        F.count("*").alias("lines"), F.count_if(F.col("reason").isNull()).alias("accepted"))
    outcome = (
        F.when(F.col("accepted") == 0, "lines_rejected")
        .when(F.col("status").isNull(), "not_allowed")  # no SKU of it is on the partner's allow-list
        .when(F.col("already_stored"), "already_stored")
        .when(F.col("status") == O.UNABLE, "unable_to_ship")
        .when(F.col("stored_date").isNull(), "unstorable")
        .otherwise("stored")
    )
    traced = sent.join(orders.select(*keys, "status", "already_stored", "stored_date"), keys, "left").select(
        "path", "purchase_order_number", "lines", "accepted", outcome.alias("outcome"))
    rejected = verdicts.filter(~F.col("valid")).select(
        "path", F.lit(None).cast("string").alias("purchase_order_number"), F.lit(0).cast("bigint").alias("lines"),
        F.lit(0).cast("bigint").alias("accepted"), F.lit("file_rejected").alias("outcome"))
    return traced.unionByName(rejected)


def import_files(spark: SparkSession, tables: Tables, store: BatchStore, batch_id: str, run_ts: str = DEFAULT_RUN_TS,
                 on_table_written=None, **options) -> ImportResult:
    """Run one import and commit all its outputs as batch ``batch_id``; ``options`` are those of :func:`plan_import`.

    Running it again with the same batch id replaces that batch's rows in
    every output (the earlier attempt stays on disk but is no longer read).
    """
    outputs = plan_import(spark, tables, store, batch_id, run_ts, **options)
    persisted = outputs.pop("_persisted")
    attempt = store.new_attempt()
    try:
        for name, df in outputs.items():
            store.write(name, df.select(*[c.split()[0] for c in OUTPUT_SCHEMAS[name].split(", ")]), batch_id, attempt)
            if on_table_written is not None:
                on_table_written(name)
        counts = store.attempt_counts(list(outputs), batch_id, attempt)
        store.commit(batch_id, attempt, counts)
    finally:
        for df in persisted:
            df.unpersist()
    return ImportResult(store, batch_id, attempt, counts)


def import_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None, batch_id: str | None = None,
                 run_ts: str = DEFAULT_RUN_TS, landing_root: str | None = None) -> DataFrame:
    """One whole import over all landed files; returns the orders it stored.

    ``tables_dir`` holds the configuration and history tables; landed files
    come from ``landing_root`` (a folder tree read with ``binaryFile``) or,
    when none is given, the ``inbound_files`` table. Outputs are committed
    under ``out_dir`` (a new folder under the shared checkpoint folder when
    none is given). Each run is a batch of its own; to replay one, give its
    ``batch_id``.
    """
    tables = Tables(spark, tables_dir)
    store = BatchStore(spark, out_dir or scratch_dir(spark, "import"))
    inbound = read_landing(spark, landing_root) if landing_root else None
    return import_files(spark, tables, store, batch_id or store.new_attempt(), run_ts, inbound=inbound).table("stored_orders")


def import_landing(spark: SparkSession, tables: Tables, store: BatchStore, batch_id: str, landing_root: str,
                   run_ts: str = DEFAULT_RUN_TS, files: DataFrame | None = None, **options) -> ImportResult:
    """Import a landing folder and, once the batch has committed, move its judged files to their logs.

    ``files`` lists those to take (all if not given). If the move is interrupted,
    ``move_files(result.judged(), landing_root)`` finishes it.
    """
    listed = list_landing(spark, landing_root) if files is None else files
    result = import_files(spark, tables, store, batch_id, run_ts, inbound=read_files(listed, landing_root), **options)
    move_files(result.judged(), landing_root)
    return result


def archive_landed_files(spark: SparkSession, tables_dir: str, landing_root: str, files: DataFrame | None = None,
                         out_dir: str | None = None, batch_id: str | None = None, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Import a landing folder, move its judged files to their logs, and return where every file is now.

    ``files`` lists the paths to report on (all landed files if not given).
    """
    store = BatchStore(spark, out_dir or scratch_dir(spark, "archive"))
    files = list_landing(spark, landing_root).checkpoint() if files is None else files  # as it is before files move
    result = import_landing(spark, Tables(spark, tables_dir), store, batch_id or store.new_attempt(), landing_root, run_ts)
    return locate_files(files, result.judged(), landing_root)


def archived_copies(result: ImportResult, landing_root: str) -> DataFrame:
    """Each file judged in an import with its verdict and its place in the logs.

    Columns: ``source``, ``reason``, ``log_folder``, ``renamed`` (an earlier copy had
    taken its name), ``location``, ``sha256``.
    """
    moved = with_spare_names(result.judged())
    places = locate_files(moved.select(F.col("source").alias("path")), moved, landing_root)
    log = F.regexp_extract("target", r"^(.*)/[^/]+\z", 1)
    return moved.join(places.where(F.col("location") != F.col("source")), "source").select(
        "source", "reason", log.alias("log_folder"), (F.col("location") == F.col("spare")).alias("renamed"), "location", "sha256")


def trace_purchase_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Import all landed files and say what became of every PO number in each of them."""
    store = BatchStore(spark, out_dir or scratch_dir(spark, "trace"))
    return import_files(spark, Tables(spark, tables_dir), store, store.new_attempt(), run_ts, trace=True).table("order_trace")


def ledger_write_failures(spark: SparkSession, tables_dir: str, max_length: int = 13, out_dir: str | None = None,
                          run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Import with a file ledger that holds PO numbers of up to ``max_length`` characters; which files it registered."""
    store = BatchStore(spark, out_dir or scratch_dir(spark, "ledger"))
    result = import_files(spark, Tables(spark, tables_dir), store, store.new_attempt(), run_ts, ledger_width=max_length)
    valid = result.table("file_dispositions").filter(F.col("reason").isNull()).select(
        F.sha2("source", 256).alias("id"), F.regexp_extract("source", r"([^/]+)\z", 1).alias("file_name"))
    ledger = result.table("file_ledger").select("id", F.lit(True).alias("in_ledger"))
    items = result.table("file_ledger_items").groupBy(F.col("purchase_order_file_id").alias("id")).agg(F.count("*").alias("po_rows"))
    alerts = result.table("alerts").filter(F.col("subject") == OJ.LEDGER_ERROR_SUBJECT).select(
        F.col("key").alias("file_name"), F.col("subject").alias("alert"))
    return valid.join(ledger, "id", "left").join(items, "id", "left").join(alerts, "file_name", "left").select(
        "file_name", F.col("in_ledger").isNotNull().alias("registered"), F.coalesce("po_rows", F.lit(0)).alias("po_rows"), "alert")


def rerun_import(spark: SparkSession, tables_dir: str, out_dir: str | None = None, batch_id: str = "batch-0",
                 run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Run the same batch import twice and report each output's rows after each run.

    The replay must leave every table exactly as one run does: the job fails
    if any table's rows after the replay differ from those after the first run.
    """
    tables = Tables(spark, tables_dir)
    store = BatchStore(spark, out_dir or scratch_dir(spark, "rerun"))
    first = import_files(spark, tables, store, batch_id, run_ts)
    second = import_files(spark, tables, store, batch_id, run_ts)
    return compare_attempts(store, first, second)


def compare_attempts(store: BatchStore, first: ImportResult, second: ImportResult) -> DataFrame:
    """Rows that two attempts of a batch wrote to each table; raises if they are not the same rows.

    Of each table the number of rows and the sums of two 64-bit digests of every row are
    compared, whatever the rows' order, so no row is shuffled.
    """
    def digests(result: ImportResult) -> list:
        sums = []
        for t in first.counts:
            rows = store.attempt_rows(t, result.batch_id, result.attempt)
            values = [v for c in rows.columns for v in (F.col(c).isNull(), F.col(c))]  # a digest passes over NULLs
            sums.append(rows.agg(F.lit(t).alias("table_name"), F.count("*").alias("rows"), *[
                F.sum(F.xxhash64(F.lit(i), *values).cast("decimal(20,0)")).alias(f"digest_{i}") for i in (0, 1)]))
        return sorted(reduce(DataFrame.unionByName, sums).collect())

    for before, after in zip(digests(first), digests(second)):
        if before != after:
            raise RuntimeError(f"replay of batch {first.batch_id} changed table {before.table_name}")
    rows = [(t, n, second.counts[t]) for t, n in first.counts.items()]
    return store.spark.createDataFrame(rows, "table_name string, rows_first bigint, rows_second bigint")


def successive_imports(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       until: str = "2026-07-01 00:00:00", run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Import files landed before ``until``, then all others, then replay the first import; returns all stored orders.

    Both imports write to the same tables. The second takes what the first
    registered and stored as history; the replay sees only what its first run saw.
    """
    tables = Tables(spark, tables_dir)
    store = BatchStore(spark, out_dir or scratch_dir(spark, "successive"))
    files = tables.load("inbound_files")
    early = F.col("modification_time") < F.lit(until).cast("timestamp_ntz")
    first = import_files(spark, tables, store, "1", until, inbound=files.filter(early))
    import_files(spark, tables, store, "2", run_ts, inbound=files.filter(~early))
    compare_attempts(store, first, import_files(spark, tables, store, "1", until, inbound=files.filter(early)))
    return store.read("stored_orders", OUTPUT_SCHEMAS["stored_orders"]).select(
        "purchase_order_number", F.col("batch_id").cast("int").alias("batch"), "purchase_order_date", "date_added", "dropshipper_id")
