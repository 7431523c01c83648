"""Small made-up input tables for tests, written as Parquet folders."""

from __future__ import annotations

import os
import tempfile

from orderfeed.sources.tables import LINE_COLUMNS, SCHEMAS

CANONICAL = LINE_COLUMNS
STOREFRONT = [  # made-up partner layout: header name, canonical name
    ("OrderNo", "purchase_order_number"), ("Item", "sku"), ("Qty", "quantity"), ("FirstName", "customer_first_name"),
    ("LastName", "customer_last_name"), ("Street", "address_1"), ("Town", "city"), ("Province", "state"),
    ("PostCode", "zip"), ("Nation", "country"), ("Tel", "phone"),
]


def config_rows():
    """Made-up configuration: three partners set up for import and one international account."""
    mapping_id = {n: i + 1 for i, n in enumerate(CANONICAL)}
    details = [(100 + i + 1, 1, n, i + 1, mapping_id[n]) for i, n in enumerate(CANONICAL)]
    details += [(200 + i + 1, 2, h, i + 1, mapping_id[c]) for i, (h, c) in enumerate(STOREFRONT)]
    details += [(301, 3, "Tracking", 1, None)]
    return {
        "dropshippers": [
            (1, "Acme", "ACM", True, "acme", 101),
            (2, "Borealis", "BOR", True, "borealis", 201),
            (3, "Cobalt", "COB", False, "cobalt", 101),
            (4, "Acme International", "ACM", True, "acme_intl", None),
        ],
        "file_formats": [(1, "canonical", "order"), (2, "storefront", "order"), (3, "shipments", "tracking")],
        "dropshipper_file_formats": [(1, 1), (1, 3), (2, 2), (3, 1), (4, 1)],
        "file_format_details": details,
        "header_mappings": [(i, n) for n, i in mapping_id.items()],
        "countries": [(1, "United States", "US", "USA"), (2, "Canada", "CA", "CAN"), (3, "Australia", "AU", "AUS"),
                      (4, "Monaco", "MC", "MCO")],
        "states": [(1, 1, "CA", "California"), (2, 1, "NY", "New York"), (3, 1, "HI", "Hawaii"),
                   (4, 1, "AK", "Alaska"), (5, 1, "WA", "Washington"), (6, 2, "ON", "Ontario"),
                   (7, 3, "WA", "Western Australia")],
        "excluded_shipping_states": [(3,), (4,), (3,)],
        "purchase_order_files": [(1, 1, "OLD.csv", "2026-01-01 00:00:00")],
        "purchase_orders": [(1, "po-11", "2026-01-01 00:00:00", "2026-01-02 00:00:00", "A", "B", "1 St", "X", 1,
                             "00501", 1, 5, 1)],
    }


def write_tables(spark, tables: dict[str, list], folder: str | None = None) -> str:
    """Write each table as ``<folder>/<name>.parquet`` with its declared schema; return the folder."""
    folder = folder or tempfile.mkdtemp(prefix="orderfeed-tables-")
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        df = spark.createDataFrame(rows, _string_times(schema))
        for col, typ in [f.split(" ", 1) for f in schema.split(", ")]:
            df = df.withColumn(col, df[col].cast(typ))
        df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _string_times(schema: str) -> str:
    return schema.replace("timestamp_ntz", "string")


def line(folder, file_name, row_no, received="2026-06-01 10:00:00", **values):
    """A staged line (made up); unspecified canonical columns are NULL."""
    return (folder, file_name, received, row_no, *[values.get(c) for c in CANONICAL])


def csv_bytes(header, rows, newline="\r\n", encoding="utf-8", bom=False):
    """A made-up CSV file's bytes."""
    def q(v):
        v = "" if v is None else str(v)
        return '"' + v.replace('"', '""') + '"' if any(ch in v for ch in ',"\n\r') else v

    text = newline.join(",".join(q(v) for v in r) for r in [header, *rows]) + newline
    data = text.encode(encoding)
    return (b"\xef\xbb\xbf" + data) if bom else data
