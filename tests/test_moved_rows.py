"""Large tables move between tasks, and are read, no more often than their jobs need."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.jobs.compare import with_one_key_per_start
from starloom.jobs.facts import sales_by_month
from starloom.operators.scd import classify_changes
from starloom.plans.facts import Dimensions, newest_orders, with_product_keys, with_supplier_keys
from starloom.streaming.sales import replace_rounds


@pytest.fixture
def shuffles(spark, capsys):
    """Number of shuffles in a plan that broadcasts no table on its own account."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def count(df) -> int:
        capsys.readouterr()
        df.select("*").explain()  # planned anew: one that has run shows two plans
        return capsys.readouterr().out.count("Exchange hashpartitioning")

    yield count
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rounds_are_written_from_one_reading(spark, tmp_path):
    read, path = spark.sparkContext.accumulator(0), str(tmp_path / "rounds")

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.range(30).select("id", (F.col("id") % 3).cast("int").alias("round_rank"))
    rounds = [(k, k, k) for k in range(3)]
    replace_rounds(rows.mapInArrow(counted, rows.schema), path, rounds)
    assert read.value == 30
    replace_rounds(rows.where("round_rank = 1 and id < 10"), path, rounds[1:])
    left = spark.read.schema("id bigint, round_rank int").parquet(path).collect()
    assert sorted(map(tuple, left)) == sorted([(i, 0) for i in range(0, 30, 3)] + [(1, 1), (4, 1), (7, 1)])


def test_sales_move_twice_for_monthly_totals(spark, shuffles):
    fact = spark.createDataFrame(
        [(20240105, 1, 1, 2, "3.5"), (20240131, 2, 1, 1, "1.25"), (20240201, 2, 1, 1, "1")],
        "order_date_key int, customer_key bigint, product_key bigint, order_qty int, amount string",
    ).withColumn("extended_amount", F.col("amount").cast("decimal(19,4)"))
    customers = spark.createDataFrame([(1, "ALFKI"), (2, "ALFKI")], "customer_key bigint, customerid_nk string")
    products = spark.createDataFrame([(1, 70)], "product_key bigint, productid_nk bigint")
    totals = sales_by_month(fact, customers, products)
    assert {(*r[:6], str(r[6])) for r in totals.collect()} == {(2024, 1, "ALFKI", 70, 2, 3, "4.7500"), (2024, 2, "ALFKI", 70, 1, 1, "1.0000")}
    assert shuffles(totals) == 4  # two of the sales, one of each dimension


def test_dimension_rows_move_once(spark, shuffles):
    rows = spark.createDataFrame([("A", "x", 1), ("A", "y", 2), ("B", "x", 2)], "code string, city string, etl_execution bigint")
    batches = [(1, 1, dt.date(2024, 1, 1)), (2, 2, dt.date(2025, 1, 1))]
    info = spark.createDataFrame(batches, "etl_execution bigint, batch_rank int, run_date date")
    changes, _ = classify_changes(rows, "code", [], ["city"], info)
    assert {(r.code, r.etl_execution, r.change) for r in changes.collect()} == {("A", 1, "new"), ("A", 2, "type2"), ("B", 2, "new")}
    assert shuffles(changes) == 1


def test_any_differing_column_makes_an_order_conflicted(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [(1, "A", 1, 1, day, None, "x", 5), (1, "A", 1, 1, day, "x", None, 5), (2, "A", 1, 1, day, "x", "x", 5), (2, "A", 1, 1, day, "x", "x", 5), (2, "B", 1, 1, day, "x", "x", 4)]
    orders = spark.createDataFrame(
        rows, "order_id bigint, customer_id string, employee_id int, ship_via int, order_date timestamp_ntz, ship_city string, ship_region string, etl_execution bigint"
    )
    found = newest_orders(orders.withColumn("etl_load", F.col("order_date"))).select("order_id", "customer_id", "round_rank", "conflicted")
    assert {tuple(r) for r in found.collect()} == {(1, None, None, True), (2, "A", 2, False)}


def test_versions_of_one_start_count_as_one(spark):
    start = dt.date(2024, 1, 1)
    versions = spark.createDataFrame([(1, "A", start), (2, "A", start), (3, "B", start)], "customer_key bigint, customerid_nk string, start_date date")
    fact = spark.createDataFrame([(k,) for k in (1, 2, 3)], "customer_key bigint")
    (found,) = with_one_key_per_start([fact], versions, "customer_key", "customerid_nk")
    assert sorted(r[0] for r in found.collect()) == [1, 1, 3]


def test_lines_carry_no_supplier_versions_to_their_orders(spark):
    first, moved = dt.date(1900, 1, 1), dt.date(2024, 3, 1)
    versions = "supplierid_nk int, supplier_key bigint, start_date date, end_date date, open_rank int, close_rank int"
    dims = Dimensions(
        customers=None,
        suppliers=spark.createDataFrame([(7, 1, first, moved, 1, 2), (7, 2, moved, None, 2, None)], versions),
        products=spark.createDataFrame([(70, 5, 1)], "productid_nk int, product_key bigint, open_rank int"),
        employees=None,
        shippers=None,
        product_suppliers=spark.createDataFrame([(1, 70, 7), (2, 70, 7)], "batch_rank int, product_id int, supplier_id int"),
    )
    days = [(1, 70, 1, moved), (2, 70, 2, moved), (3, 70, 2, dt.date(2024, 2, 29)), (4, 71, 2, moved), (5, 70, 3, moved)]
    lines = with_product_keys(spark.createDataFrame(days, "order_id int, product_id int, round_rank int, _day date"), dims)
    assert not [t for _, t in lines.dtypes if t.startswith(("array", "map", "struct"))]
    found = with_supplier_keys(lines, dims).select("order_id", "product_key", "supplier_key").collect()
    assert {tuple(r) for r in found} == {(1, 5, 1), (2, 5, 2), (3, 5, 1), (4, None, None), (5, 5, None)}
