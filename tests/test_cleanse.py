"""Cleansing expressions against plain-Python statements of the same rules, on made-up values."""

import random
import re

import pytest
from pyspark.sql import functions as F

from orderfeed.functions import cleanse as C

# Made-up values for the test, with odd characters on purpose.
SAMPLES = [
    None, "", " ", "   ", "NEW YORK", "NEW  YORK ", "St. Louis", "winston-salem", "São Paulo", "SAN JOSÉ", "12345",
    "o'BRIEN", "mary-jane", "McDONALD", "3rd", "ÓSCAR", "ǆemal", "straße", "ΣΊΣΥΦΟΣ", "i̇stanbul", "x\ty",
    "501", "12345-6789", "K1A 0B1", "N/A", "-12", "+1", "+", "-", "00501", "ab cd",
    "(555) 010-1234", "+1 555-010-1234 ext. 77", "0044 20", "call me", "5550101234", "555-010-1234",
    "99999999999999999999", "9223372036854775807", "9223372036854775808",
    "2", "-1", " 3 ", "007", "2.0", "1,000", "x", "+5", "2147483647", "2147483648", "-2147483648", " 3 ",
    "SKU 12", "S100-R", "AB-FBA", "AB-SML", "SS1", "AB - 1", "A/B", "A_B", "A.B", "A–B", "ab\n", "ÄB-1",
]


def sample_values():
    rnd = random.Random(7)
    alphabet = "aAzZ09 -+./_'\t\né߯ǅΣ()#,"
    extra = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 14))) for _ in range(400)]
    return SAMPLES + extra


def py_city(s):
    t = re.sub("[^A-Za-z ]", "", s or "")
    if re.search("[A-Za-z]", t) and not re.search("[a-z]", t):
        return re.sub("[A-Za-z]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), t)
    return t


def py_zip(s):
    s = s or ""
    return s.zfill(5) if len(s) < 5 else s[:5]


def py_title(s):
    return (s or "").title()


def py_phone(s):
    if s is None:
        return None
    d = re.sub("[^0-9]", "", s)
    return int(d) if d and int(d) <= 2**63 - 1 else None


def py_extract(s):
    m = re.search(r"\+?[0-9]+[\s-]?([0-9]+)[\s-]?([0-9]+)[\s-]?([0-9]+)", s or "")
    if not m:
        return 0
    v = int("".join(m.groups()))
    return v if v <= 2**63 - 1 else None


def py_qty(s):
    if s is None:
        return None
    m = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v <= 2**31 - 1 else None


def py_base(s):
    if s is None or s.startswith("SKU "):
        return None
    return re.sub(r"^S|-R|-S|-P|-FBA", "", s)


def py_valid(s):
    return re.fullmatch(r"[A-Za-z0-9/-]*", s.replace(" ", "") if s else "") is not None


CASES = {
    "clean_city": (C.clean_city, py_city),
    "normalize_zip": (C.normalize_zip, py_zip),
    "titlecase": (C.titlecase, py_title),
    "normalize_phone": (C.normalize_phone, py_phone),
    "extract_phone": (C.extract_phone, py_extract),
    "cast_quantity": (C.cast_quantity, py_qty),
    "base_sku": (C.base_sku, py_base),
    "valid_sku": (lambda c: C.valid_sku(C.despace_sku(c)), py_valid),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_expression_matches_python(spark, name):
    expr, py = CASES[name]
    values = sample_values()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.out for r in df.select("i", expr("v").alias("out")).collect()}
    bad = [(values[i], got[i], py(values[i])) for i in range(len(values)) if got[i] != py(values[i])]
    assert not bad, bad[:10]


def test_fixture_examples(spark):
    rows = [("NEW YORK", "501", "o'BRIEN", "AB - 1", "2")]
    df = spark.createDataFrame(rows, "city string, zip string, name string, sku string, qty string")
    r = df.select(
        C.clean_city("city"), C.normalize_zip("zip"), C.titlecase("name"), C.despace_sku("sku"),
        C.cast_quantity("qty"), C.concat_address(F.lit("1 Main St"), F.lit("Apt 2")),
        C.concat_address(F.lit("1 Main St"), F.lit("")), C.default_order_date(F.lit(None), "2027-01-01 00:00:00"),
    ).first()
    assert tuple(r) == ("New York", "00501", "O'Brien", "AB-1", 2, "1 Main St Apt 2", "1 Main St",
                        "2027-01-01 00:00:00")
