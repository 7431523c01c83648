"""CSV feeds parsed inside Spark expressions, per landed file.

The dialect: comma separator, double-quote quoting with doubled quotes
inside, quoted fields may hold commas and line breaks, records end in LF or
CRLF, a leading UTF-8 byte-order mark is dropped and empty lines are skipped.
A file is decoded as UTF-8 when all of it is valid UTF-8, else as Latin-1.

Parsing is a chain of built-in string and array expressions over the file's
content, so it runs in the scan's stage with no shuffle and no Python. A file
is parsed by one task (it is one row), which bounds a task by the largest
file, as Spark's own ``binaryFile`` source already does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UTF8, LATIN1 = "UTF-8", "ISO-8859-1"

NA_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]
"""Cell texts read as missing (besides the empty cell)."""

QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
"""A quoted section: a quote, text in which a doubled quote stands for one, a quote.

Patterns here are written in unrolled form (no alternation inside a repeated
group, possessive quantifiers), so Java's regex engine matches them without
recursion however long a field or record is."""

TEXT = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
"""Text outside quotes; a carriage return belongs to it unless a line feed follows."""

FIELD = rf"(?:{QUOTED})?+{TEXT}"
"""A field: quotes count only where it starts, so an inch mark inside is text."""

RECORD_PATTERN = rf"{FIELD}(?:,{FIELD})*+"
"""One record: fields up to a line end outside quotes."""

FIELD_PATTERN = rf"(?:^|(?<=,))({FIELD})"
"""One field of a record, starting at the record start or right after a comma."""


def without_bom(content: Column) -> Column:
    """Content with a leading UTF-8 byte-order mark removed."""
    bom = F.lit(bytearray(b"\xef\xbb\xbf"))
    return F.when(F.substring(content, 1, 3) == bom, F.substring(content, 4, 2147483647)).otherwise(content)


def encoding(content: Column | str = "content") -> Column:
    """'UTF-8' when the content (less a BOM) is valid UTF-8, else 'ISO-8859-1'."""
    c = F.col(content) if isinstance(content, str) else content
    return F.when(F.is_valid_utf8(without_bom(c).cast("string")), F.lit(UTF8)).otherwise(F.lit(LATIN1))


def decoded_text(content: Column | str = "content") -> Column:
    """The file's text, decoded as ``encoding`` says, with no BOM."""
    c = without_bom(F.col(content) if isinstance(content, str) else content)
    return F.when(F.is_valid_utf8(c.cast("string")), c.cast("string")).otherwise(F.decode(c, LATIN1))


def unquote(field: Column) -> Column:
    """Field text with the quotes around its start removed ('""' between them stands for one quote)."""
    inside = F.regexp_extract(field, f"^({QUOTED})", 1)
    text = F.replace(F.substring(inside, F.lit(2), F.length(inside) - 2), F.lit('""'), F.lit('"'))
    return F.when(~field.startswith('"') | (inside == ""), field).otherwise(F.concat(text, F.substring(field, F.length(inside) + 1, F.length(field))))


def raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 1)


def fields(record: Column) -> Column:
    """A record's field texts, quoting removed; one without quotes is only cut at its commas."""
    return F.when(record.contains('"'), F.transform(raw_fields(record), unquote)).otherwise(F.split(record, ",", -1))


def unclosed(record: Column) -> Column:
    """Whether a field of the record opens with a quote that nothing closes."""
    return record.contains('"') & F.exists(raw_fields(record), lambda f: f.startswith('"') & ~f.rlike(f"^{QUOTED}"))


def as_cell(value: Column) -> Column:
    """NULL for an empty cell or an NA token; the text otherwise."""
    return F.when((value == "") | value.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(value)


def parse_files(files: DataFrame) -> DataFrame:
    """Add the parse of each file's content.

    Adds ``encoding``; ``raw_header`` (header fields as written, NULL when the
    file has no record); ``header`` (spaces removed); ``rows`` (data records
    as arrays of cells, NULL for missing cells, in file order); and
    ``malformed`` (a quoted field never closes, or a record is wider than the
    header).

    The parse leaves through a generator of one row, which no filter passes: one on
    parsed columns would otherwise be moved below the parse and repeat it many times.
    """
    text = decoded_text(F.col("content"))
    parsed = (
        files.withColumn("encoding", encoding(F.col("content")))
        .withColumn("_text", text)
        .withColumn(
            "_records",
            F.filter(F.regexp_extract_all(F.col("_text"), F.lit(RECORD_PATTERN), 0), lambda r: r != ""),
        )
        .withColumn(
            "_unclosed",
            F.exists("_records", unclosed),
        )
        .withColumn("raw_header", F.when(F.size("_records") > 0, fields(F.element_at("_records", 1))))
        .withColumn(
            "rows",
            F.transform(
                F.filter(F.col("_records"), lambda r, i: i > 0),
                lambda r: F.transform(fields(r), as_cell),
            ),
        )
    )
    parsed = (
        parsed.withColumn("header", F.transform("raw_header", lambda h: F.replace(h, F.lit(" "), F.lit(""))))
        .withColumn(
            "malformed",
            F.col("_unclosed") | F.exists("rows", lambda r: F.size(r) > F.size("raw_header")),
        )
        .drop("_text", "_records", "_unclosed")
    )
    added = ["encoding", "raw_header", "rows", "header", "malformed"]
    return parsed.select(*files.columns, F.inline(F.array(F.struct(*added))))


def cell(row: Column, position: Column) -> Column:
    """The cell at 1-based ``position`` of a parsed row; NULL when absent (short row or no such column)."""
    return F.get(row, position - 1)
