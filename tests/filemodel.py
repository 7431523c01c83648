"""A plain-Python model of landed-file handling, used to check the Spark jobs file by file.

It decodes with Python codecs, parses with the standard ``csv`` module and
applies the file rules one file at a time, so it shares no code with the jobs.
"""

from __future__ import annotations

import csv
import glob
import io
import os
import re

import duckdb

from orderfeed.plans.config_jobs import HEADER_ALIASES_SQL, PARTNER_CATALOG_SQL

NA = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
      "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
REQUIRED = ["purchase_order_number", "customer_first_name", "address_1", "city", "country", "state", "zip", "sku",
            "quantity"]
CANON = ["purchase_order_number", "purchase_order_date", "customer_first_name", "customer_last_name", "address_1",
         "address_2", "city", "country", "state", "zip", "phone", "sku", "quantity"]


def _con(tables_dir):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def decode(content: bytes):
    body = content[3:] if content.startswith(b"\xef\xbb\xbf") else content
    try:
        return "UTF-8", body.decode("utf-8")
    except UnicodeDecodeError:
        return "ISO-8859-1", body.decode("latin-1")


def parse(text: str):
    """(header or None, rows, malformed)."""
    try:
        records = [r for r in csv.reader(io.StringIO(text, newline=""), strict=True) if r]
    except csv.Error:
        return None, [], True
    if not records:
        return None, [], False
    header, data = records[0], records[1:]
    rows = [[None if c in NA else c for c in r] for r in data]
    return header, rows, any(len(r) > len(header) for r in rows)


def rename(headers, aliases):
    """Canonical name of each header position."""
    chosen = {}
    for mid, name, variants in aliases:
        for v in variants:
            if v in headers:
                chosen[mid] = (name, v)
                break
    out = []
    for h in headers:
        names = [chosen[m][0] for m in sorted(chosen) if chosen[m][1] == h]
        out.append(names[0] if names else h)
    return out


def model(tables_dir: str):
    con = _con(tables_dir)
    cat = {r[0]: r for r in con.execute(PARTNER_CATALOG_SQL).fetchall()}
    aliases = con.execute(
        "SELECT m.id, m.normalized_name, list(d.header_name ORDER BY d.id) FROM file_format_details d "
        "JOIN header_mappings m ON m.id = d.header_mapping_id GROUP BY 1, 2 ORDER BY 1"
    ).fetchall()
    assert len(aliases) == len(con.execute(HEADER_ALIASES_SQL).fetchall())
    ledger = {r[0].lower() for r in con.execute("SELECT file_name FROM purchase_order_files").fetchall()}
    files = []
    for path, mtime, length, content in con.execute(
        "SELECT path, modification_time, length, content FROM inbound_files"
    ).fetchall():
        m = re.fullmatch(r"dropshipper/([^/]+)/orders/([^/]+)", path)
        if not m or m.group(1) not in cat:
            continue
        folder, name = m.groups()
        c = cat[folder]
        enc, text = decode(bytes(content))
        f = dict(path=path, folder=folder, file_name=name, dropshipper_id=c[1], partner_name=c[2], length=length,
                 modification_time=mtime, encoding=enc, template=list(c[8]), po_header_name=c[7])
        reason = None
        if not length > 0:
            reason = "File is empty"
        elif not name.endswith(".csv"):
            reason = "File is not a csv"
        else:
            header, rows, malformed = parse(text)
            f.update(raw_header=header, rows=rows)
            f["header"] = [h.replace(" ", "") for h in header] if header is not None else None
            if header is None or malformed:
                reason = "There was an error checking the template"
            elif f["header"] != f["template"]:
                reason = "File does not follow template"
            if reason is None or reason == "File does not follow template":
                f["template_reason"] = reason
            if reason is None and name.lower() in ledger:
                reason = "File is a duplicate"
            cols = rename(f["template"], aliases)
            f["columns"] = cols
            req = None
            for r in REQUIRED:
                pos = cols.index(r) if r in cols else None
                if pos is None or not any(pos < len(row) and row[pos] is not None for row in rows):
                    req = f"Column {r} is empty"
                    break
            f["required_reason"] = req
            if reason is None:
                reason = req
        f["reason"] = reason
        files.append(f)
    groups = {}
    for f in files:
        if f["reason"] is None:
            groups.setdefault(f["file_name"].lower(), []).append(f)
    for g in groups.values():
        g.sort(key=lambda f: (f["partner_name"].encode(), f["path"].encode()))
        for f in g[1:]:
            f["reason"] = "File is a duplicate"
    con.close()
    return files


def canonical_lines(files):
    out = []
    for f in files:
        if f["reason"] is not None:
            continue
        cols = f["columns"]
        for i, row in enumerate(f["rows"], start=1):
            if all(c is None for c in row):
                continue
            vals = []
            for c in CANON:
                p = cols.index(c) if c in cols else None
                v = row[p] if p is not None and p < len(row) else None
                vals.append("" if v is None else v)
            out.append((f["path"], i, f["dropshipper_id"], *vals))
    return out
