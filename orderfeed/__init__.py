"""orderfeed: purchase-order intake from trading partners' CSV feeds, on Spark.

Partners drop order files into landing folders. The library lists and validates
those files, parses them into one canonical line table, cleans the values,
assembles lines into orders, routes orders by shipping rules and writes every
output of a run as one committed batch, in batch or with Structured Streaming.

Every step is a DataFrame -> DataFrame function, so jobs compose with
``df.transform`` and Catalyst sees one plan per job.
"""

DEFAULT_RUN_TS = "2027-01-01 00:00:00"
"""Logical start time of a run when the caller gives none.

A run's time stamps (default order dates, ``date_added``, ledger dates) must be
the same when a batch is replayed, so the run time is an input, never the wall
clock read inside a job."""
