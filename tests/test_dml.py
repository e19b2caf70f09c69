"""Set-based DML and keyed batches on small tables built here."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.jobs.dml import conditional_split


@pytest.fixture
def clients(spark):
    # made-up customer rows for the test, including NULL city and a padded name
    rows = [(1, "Ana", 25, "Lima"), (2, "Luis", 34, None), (3, "Eva", 41, "Quito"), (4, "Max ", None, "lima ")]
    return spark.createDataFrame(rows, "id int, name string, age int, city string")


def test_conditional_split_takes_the_first_true_branch(spark):
    df = spark.createDataFrame([(150, 0.1), (5, 0.2), (5, None), (5, 0.0)], "q int, d double")
    out = conditional_split(df, [("bulk", F.col("q") >= 100), ("disc", F.col("d") > 0)], "regular")
    assert [r["branch"] for r in out.collect()] == ["bulk", "disc", "regular", "regular"]


def test_integrity_helpers(spark):
    from starloom.operators import integrity

    # made-up order lines: a NULL key, a repeated key and a line naming no order
    lines = spark.createDataFrame([(1, 10), (1, 10), (2, None), (9, 11)], "order_id int, product_id int")
    orders = spark.createDataFrame([(1,), (2,)], "order_id int")
    assert integrity.missing_required(lines, ["product_id"]).count() == 1
    assert [tuple(r) for r in integrity.repeated_keys(lines, ["order_id", "product_id"]).collect()] == [(1, 10, 2)]
    assert [r["order_id"] for r in integrity.orphans(lines, "order_id", orders, "order_id").collect()] == [9]
    widths = integrity.overlong_values(
        spark.createDataFrame([("ABCDEFG", "x")], "code string, name string"), {"code": 5, "name": 3}, []
    ).collect()
    assert [(r["column_name"], r["length"], r["width"]) for r in widths] == [("code", 7, 5)]
