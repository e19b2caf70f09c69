"""Approximate reports stay within their error bounds; chain roll-ups match walking up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starloom.jobs import reports


def test_order_value_quantiles_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    q = {r["year"]: r for r in reports.approx_order_value_quantiles(spark, folder).collect()}
    rows = reports.current_sales_lines(spark, folder).where(F.col("order_date").isNotNull())
    values = rows.groupBy("order_id", F.year("order_date").alias("year")).agg(F.sum("amount").alias("v")).collect()
    by_year = {}
    for r in values:
        by_year.setdefault(r["year"], []).append(float(r["v"]))
    for year, vs in by_year.items():
        assert q[year]["orders"] == len(vs)
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = q[year][col]
            below = sum(x < v for x in vs) / len(vs)
            at_or_below = sum(x <= v for x in vs) / len(vs)
            assert below <= p + 0.01 and at_or_below >= p - 0.01


def _passes(node, target, parent):
    seen = set()
    while node is not None and node not in seen:
        if node == target:
            return True
        seen.add(node)
        ps = parent.get(node)
        if not ps or len(ps) != 1:
            return False
        node = next(iter(ps))
    return False
