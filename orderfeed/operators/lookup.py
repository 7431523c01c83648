"""Size-checked broadcast for small lookup sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000
"""Largest lookup (in rows) that is shipped whole to every task."""


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join only after checking it has at most ``max_rows`` rows.

    Configuration lookups (partners, formats, geography) are small by nature,
    but that is checked rather than assumed: the check reads at most
    ``max_rows + 1`` rows. A larger side is returned unmarked, so Spark plans an
    ordinary shuffle join for it (or AQE converts it at run time).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def snapshot(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """A lookup of at most ``max_rows`` rows as it is now, marked for a broadcast join.

    The rows are read once, for the run that asks for them, so nothing stays cached
    for later runs. A larger lookup is returned as it is.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
