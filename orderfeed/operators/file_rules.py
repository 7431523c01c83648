"""File rules and verdicts for landed files.

A rule is ``(name, reason_column)``: a Column that holds the rule's failure
reason for a file, or NULL when the file passes. ``apply_rules`` takes the
first failing rule in list order, so callers extend the chain by adding rules
to the list. The cheap rules (size, name) come first and gate the parse: the
content of a file that fails them is never split into records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderfeed.operators.lines import REQUIRED_COLUMNS
from orderfeed.sources import csv_feed as P

EMPTY = "File is empty"
NOT_CSV = "File is not a csv"
TEMPLATE_ERROR = "There was an error checking the template"
NOT_TEMPLATE = "File does not follow template"
DUPLICATE = "File is a duplicate"
"""File rejection reasons."""


def empty_column_reason(name: str) -> str:
    return f"Column {name} is empty"


def not_empty() -> Column:
    return F.when(~(F.coalesce(F.col("length"), F.lit(0)) > 0), F.lit(EMPTY))


def is_csv() -> Column:
    return F.when(~F.col("file_name").endswith(".csv"), F.lit(NOT_CSV))


def cheap_ok() -> Column:
    return not_empty().isNull() & is_csv().isNull()


def parse_gated(files: DataFrame) -> DataFrame:
    """Parse only files that pass the size and name rules; others get NULL parse columns."""
    gated = files.withColumn("content", F.when(cheap_ok(), F.col("content")))
    return P.parse_files(gated)


def has_header() -> Column:
    return F.col("raw_header").isNotNull()


def matches_template() -> Column:
    """Header (spaces removed) must equal the partner's template; malformed files get the error reason."""
    return (
        F.when(~has_header() | F.col("malformed"), F.lit(TEMPLATE_ERROR))
        .when(~(F.col("header") == F.col("template")), F.lit(NOT_TEMPLATE))
    )


def not_duplicate() -> Column:
    """Name already in the ledger (joined beforehand into ``in_ledger``)."""
    return F.when(F.col("in_ledger"), F.lit(DUPLICATE))


def required_content(required: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """First required column (after renaming) with no non-NULL cell in any data record."""
    reasons = []
    for name in required:
        pos = F.array_position(F.col("template_columns"), F.lit(name)).cast("int")
        filled = (pos > 0) & F.exists("rows", lambda r: P.cell(r, pos).isNotNull())
        reasons.append(F.when(~filled, F.lit(empty_column_reason(name))))
    return F.coalesce(*reasons)


def apply_rules(files: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``reason``: the reason of the first failing rule, NULL when all pass."""
    return files.withColumn("reason", F.coalesce(*[r for _, r in rules]))


def mark_in_ledger(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``in_ledger``: the lower-cased file name is among the ledger's names."""
    names = ledger.select(F.lower("file_name").alias("_ledger_name")).distinct()
    joined = files.join(names, F.lower(files.file_name) == names._ledger_name, "left")
    return joined.withColumn("in_ledger", F.col("_ledger_name").isNotNull()).drop("_ledger_name")


def first_per_name(verdicts: DataFrame, eligible: Column, order: Sequence[str]) -> DataFrame:
    """Per lower-cased file name, the least ``order`` struct among eligible files.

    A grouped aggregate (combined map-side) rather than a window, so a name
    shared by a large share of files never gathers all of them in one task;
    the join back is a skew-handled equi-join.
    """
    return (
        verdicts.filter(eligible)
        .groupBy(F.lower("file_name").alias("_name"))
        .agg(F.min(F.struct(*order)).alias("_first"))
    )


def settle_name_clashes(verdicts: DataFrame, order: Sequence[str] = ("partner_name", "path")) -> DataFrame:
    """Among files still valid, keep one per lower-cased name; the others become duplicates.

    The kept file is the first by ``order`` (partner name, then path). Only
    file metadata is shuffled here: callers drop content columns first.
    """
    firsts = first_per_name(verdicts, F.col("reason").isNull(), order)
    joined = verdicts.join(firsts, F.lower(verdicts.file_name) == firsts._name, "left")
    clash = F.col("reason").isNull() & (F.struct(*order) != F.col("_first"))
    return joined.withColumn("reason", F.when(clash, F.lit(DUPLICATE)).otherwise(F.col("reason"))).drop(
        "_name", "_first"
    )


def settle_by_arrival(verdicts: DataFrame, order: Sequence[str] = ("modification_time", "path"),
                      firsts: DataFrame | None = None) -> DataFrame:
    """Duplicate rule for files taken in arrival order.

    A file is a duplicate when an earlier file of the same lower-cased name
    was valid. A file that fails only a later rule still counts as a
    duplicate if an earlier valid file has its name, since the duplicate rule
    comes first. ``firsts`` gives each name's first valid file if it is already
    known, as :func:`first_per_name` does.
    """
    if firsts is None:
        firsts = first_per_name(verdicts, F.col("reason").isNull(), order)
    joined = verdicts.join(firsts, F.lower(verdicts.file_name) == firsts._name, "left")
    later = F.col("_first").isNotNull() & (F.struct(*order) > F.col("_first"))
    dup = F.col("pre_dup_reason").isNull() & later
    return joined.withColumn("reason", F.when(dup, F.lit(DUPLICATE)).otherwise(F.col("reason"))).drop(
        "_name", "_first"
    )
