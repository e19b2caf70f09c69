"""Newest landed rows of tables of any size."""

from __future__ import annotations

from starloom.operators.versions import in_bounded_parts


def test_large_tables_are_dealt_out_to_more_tasks(spark):
    rows = spark.range(2000).selectExpr("id div 2 as order_id", "id as product_id")
    dealt = in_bounded_parts(rows, "order_id", rows_per_task=100)
    assert dealt.rdd.getNumPartitions() == 20 and dealt.count() == 2000
    assert dealt.rdd.mapPartitions(lambda part: [len({r["order_id"] for r in part})]).sum() == 1000  # no order is split
