"""Whole-column cleansing expressions for order lines.

Each function maps a string Column to a Column and stays inside Spark's
built-in expressions, so a select of all of them compiles into one
whole-stage-codegen stage with no Python in the row path.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank(c: Column | str) -> Column:
    """NULL read as the empty string."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_city(c: Column | str) -> Column:
    """Keep ASCII letters and spaces; title-case a value written wholly in capitals.

    Spaces stay where they are. A value with a letter and no lower-case letter
    gets each run of letters capitalised (``NEW YORK`` -> ``New York``).
    """
    t = F.regexp_replace(blank(c), "[^A-Za-z ]", "")
    all_caps = t.rlike("[A-Z]") & ~t.rlike("[a-z]")
    return F.when(all_caps, F.initcap(t)).otherwise(t)


def normalize_zip(c: Column | str) -> Column:
    """Five characters: left-pad with '0' (after a leading sign) or keep the first five.

    ``lpad`` also truncates, which gives the first five characters of a longer value.
    """
    z = blank(c)
    signed = z.startswith("+") | z.startswith("-")
    return F.when(
        (F.length(z) < 5) & signed, F.concat(F.substring(z, 1, 1), F.lpad(F.substring(z, 2, 5), 4, "0"))
    ).otherwise(F.lpad(z, 5, "0"))


CASED = r"\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}"
"""Java regex class body for cased letters (upper, lower and title case, any script)."""


def titlecase(c: Column | str) -> Column:
    """Title case in the sense of Python's ``str.title``.

    A cased letter is title-cased at the start or after any character that is
    not a cased letter, and lower-cased otherwise; everything else is kept.
    The text is split into runs of cased and of other characters, and each
    cased run is capitalised. ASCII names need no splitting: for a moment each
    character but letters gets a space after it, where ``initcap`` begins a new word.
    """
    text = blank(c)
    runs = F.regexp_extract_all(text, F.lit(f"[{CASED}]+|[^{CASED}]+"), 0)

    def fix_all(runs):
        def fix(r, i):
            # Lower-case the run's tail in its context (the run's first letter
            # before it, the next two runs after it), so context-dependent
            # mappings such as a final sigma see their neighbours: whether a
            # cased letter follows is decided within the next non-letter run
            # and the letter run after it.
            head = F.substring(r, 1, 1)
            tail = r.substr(F.lit(2), F.length(r))
            rest = F.array_join(F.slice(runs, i + 2, 2), "")
            lowered = F.substring(F.lower(F.concat(r, rest)), F.length(F.lower(head)) + 1, F.length(F.lower(tail)))
            return F.when(r.rlike(f"^[{CASED}]"), F.concat(F.initcap(head), lowered)).otherwise(r)

        return F.array_join(F.transform(runs, fix), "")

    split = F.get(F.transform(F.array(runs), fix_all), F.lit(0))  # the text is split once, not once for each run
    parted = F.initcap(F.regexp_replace(text, "([^A-Za-z])", "$1 "))
    return (
        F.when(text.rlike(r"^[A-Za-z ]*\z"), F.initcap(text))
        .when(text.rlike(r"^[\x00-\x7F]*\z"), F.regexp_replace(parted, "([^A-Za-z]) ", "$1"))
        .otherwise(split)
    )


def concat_address(a1: Column | str, a2: Column | str) -> Column:
    """``address_1``, a space and ``address_2`` when the second line is not empty."""
    first, second = blank(a1), blank(a2)
    return F.when(second != "", F.concat(first, F.lit(" "), second)).otherwise(first)


def letters_only(c: Column | str) -> Column:
    """Every character except ASCII letters removed; NULL read as ''."""
    return F.regexp_replace(blank(c), "[^A-Za-z]", "")


def normalize_phone(c: Column | str) -> Column:
    """Digits only, read as a bigint; NULL when there is no digit or it overflows."""
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.when(digits != "", digits.try_cast("bigint"))  # a failed cast costs far more than this test


EXTRACT_PHONE_PATTERN = r"(?U)\+?[0-9]+[\s-]?([0-9]+)[\s-]?([0-9]+)[\s-]?([0-9]+)"
"""Optional '+', a leading digit run, then three digit groups, each optionally
preceded by one white-space character or '-'."""


def extract_phone(c: Column | str) -> Column:
    """The three captured digit groups joined as a bigint; 0 when nothing matches."""
    p = blank(c)
    joined = F.concat(
        F.regexp_extract(p, EXTRACT_PHONE_PATTERN, 1),
        F.regexp_extract(p, EXTRACT_PHONE_PATTERN, 2),
        F.regexp_extract(p, EXTRACT_PHONE_PATTERN, 3),
    )
    return F.when(p.rlike(EXTRACT_PHONE_PATTERN), joined.try_cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def default_order_date(c: Column | str, run_ts: str) -> Column:
    """The run time as 'yyyy-MM-dd HH:mm:ss' for a blank date; any other text unchanged."""
    return F.when(blank(c) == "", F.lit(run_ts)).otherwise(_col(c))


QUANTITY_PATTERN = r"(?U)^\s*([+-]?[0-9]+)\s*\z"
"""A whole number: optional sign and ASCII digits, with surrounding white space."""


def cast_quantity(c: Column | str) -> Column:
    """The quantity as an int; NULL for anything that is not a whole number in range."""
    q = _col(c)
    return F.when(q.rlike(QUANTITY_PATTERN), F.regexp_extract(q, QUANTITY_PATTERN, 1).try_cast("int"))


def despace_sku(c: Column | str) -> Column:
    """The SKU with every U+0020 space removed; NULL read as ''."""
    return F.replace(blank(c), F.lit(" "), F.lit(""))


BASE_SKU_PATTERN = r"^S|-R|-S|-P|-FBA"
"""A leading 'S', and the channel suffixes -R, -S, -P and -FBA, tried in this order."""


def base_sku(c: Column | str) -> Column:
    """The base item code: leading 'S' and channel suffixes removed; NULL for 'SKU ' codes."""
    s = _col(c)
    return F.when(~s.startswith("SKU "), F.regexp_replace(s, BASE_SKU_PATTERN, ""))


SKU_PATTERN = r"^[A-Za-z0-9/-]*\z"
"""A valid SKU holds only ASCII letters, digits, '/' and '-'."""


def valid_sku(c: Column | str) -> Column:
    """True when the (de-spaced) SKU holds only ASCII letters, digits, '/' and '-'."""
    return _col(c).rlike(SKU_PATTERN)


DATE_PARTS = {"yyyy": r"\d{4}", "MM": r"\d{2}", "dd": r"\d{2}", "HH": r"\d{2}", "mm": r"\d{2}", "ss": r"\d{2}",
              "M": r"\d{1,2}", "d": r"\d{1,2}"}
"""Digits that each part of a date pattern stands for; all other characters stand for themselves."""


def date_by_pattern(text: Column, pattern: str) -> Column:
    """The date and time that ``text`` names if all of it fits ``pattern``; NULL if it does not, or names no real date."""
    parts = re.findall("yyyy|MM|dd|HH|mm|ss|M|d|.", pattern, re.S)
    regex = r"\A" + "".join(f"({DATE_PARTS[p]})" if p in DATE_PARTS else rf"\x{{{ord(p):x}}}" for p in parts) + r"\z"
    groups = [p for p in parts if p in DATE_PARTS]

    def part(names: tuple[str, ...], absent: int) -> Column:
        at = next((i for i, p in enumerate(groups, 1) if p in names), None)
        return F.lit(absent) if at is None else F.regexp_extract(text, regex, at).try_cast("int")

    year, second = part(("yyyy",), 0), part(("ss",), 0)
    read = F.try_make_timestamp_ntz(
        year, part(("MM", "M"), 1), part(("dd", "d"), 1), part(("HH",), 0), part(("mm",), 0), second)
    return F.when(text.rlike(regex) & (year > 0) & (second < 60), read)
