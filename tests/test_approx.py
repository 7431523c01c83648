"""Approximate reports against exact counts, within their stated error bounds."""

import math

from pyspark.sql import functions as F

from orderfeed.plans import report_jobs as RJ
from orderfeed.plans.context import Run
from orderfeed.operators.lines import accepted


def test_distinct_pos_within_five_percent(spark, sf001):
    est = {r.partner_folder: r.distinct_pos_estimate for r in RJ.approx_distinct_pos_by_partner(spark, sf001).collect()}
    exact = {
        r.partner_folder: r.n
        for r in Run(spark, sf001).staged().groupBy("partner_folder")
        .agg(F.count_distinct("purchase_order_number").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r.dropshipper_id: r for r in RJ.approx_quantity_quantiles(spark, sf001).collect()}
    lines = accepted(Run(spark, sf001).split_lines).select("dropshipper_id", "quantity").collect()
    by = {}
    for r in lines:
        by.setdefault(r.dropshipper_id, []).append(r.quantity)
    assert set(got) == set(by)
    for k, qs in by.items():
        qs.sort()
        n = len(qs)
        assert got[k].lines == n
        for q, value in [(0.5, got[k].p50), (0.99, got[k].p99)]:
            target = max(1, math.ceil(q * n))
            slack = max(1, int(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(qs) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (k, q, value)


def test_heavy_skus(spark, sf001):
    got = {r.sku: r.lines_estimate for r in RJ.approx_heavy_skus(spark, sf001).collect()}
    rows = accepted(Run(spark, sf001).split_lines).groupBy("sku").count().collect()
    total = sum(r["count"] for r in rows)
    for r in rows:
        share = r["count"] / total
        if share >= 0.011:
            assert r.sku in got
        if share < 0.009:
            assert r.sku not in got
        if r.sku in got:
            assert abs(got[r.sku] - r["count"]) <= 0.001 * total
