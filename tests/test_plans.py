"""Physical plans: broadcast lookups, map-side partial aggregation, no Python or cartesian nodes, pruned scans."""

import pytest

from orderfeed.plans import file_jobs as FJ
from orderfeed.plans import line_jobs as LJ
from orderfeed.plans import order_jobs as OJ
from orderfeed.plans import report_jobs as RJ

BAD = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [OJ.shipping_summary, LJ.clean_lines, FJ.union_feeds, RJ.top_skus])
def test_no_python_or_cartesian_nodes(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert not [b for b in BAD if b in text]
    assert "BroadcastHashJoin" in text


def test_order_assembly_combines_map_side(spark, sf001):
    text = plan(OJ.nested_orders(spark, sf001))
    assert "partial_max_by" in text and "partial_min_by" in text


def test_scan_reads_only_used_columns(spark, sf001):
    df = RJ.stored_orders_monthly(spark, sf001)
    scan = df._jdf.queryExecution().executedPlan().toString()
    schema = [line for line in scan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert schema and all("customer_first_name" not in s for s in schema)
