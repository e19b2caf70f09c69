"""Planted differences between two facts, sales created together, and extracts with made-up faults."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.jobs import compare, dml
from starloom.operators.integrity import conversion_violations
from starloom.sources.files import read_csv_with_rejects, string_schema
from starloom.sources.landing import Warehouse


def test_changed_missing_and_repeated_sales_are_found(spark):
    sales = spark.range(5000).select(F.col("id").alias("order_number"), (F.lit(20200101) + F.col("id") % 4 * 10000).cast("int").alias("order_date_key"))
    sales = sales.select("*", *(F.lit(None).cast("string").alias(c) if c == "customerid_nk" else F.lit(1).alias(c) for c in compare.SALE[2:]))
    assert compare.sale_differences(sales, sales.orderBy(F.rand(1))).isEmpty()
    changed = sales.where("order_number != 7").withColumn("order_qty", F.when(F.col("order_number") == 8, 5).otherwise(F.col("order_qty")))
    changed = changed.union(changed.where("order_number = 9"))
    found = compare.sale_differences(sales, changed).select("order_number", "order_qty", "first_rows", "second_rows")
    assert {tuple(r) for r in found.collect()} == {(7, 1, 1, 0), (8, 1, 1, 0), (8, 5, 0, 1), (9, 1, 1, 2)}


def test_a_run_that_stops_leaves_no_sale(spark, data_dir, monkeypatch):
    folder, root = os.path.join(data_dir, "odd"), tempfile.mkdtemp(prefix="mart-")
    wh = Warehouse(spark, root=root)
    with monkeypatch.context() as stopped, pytest.raises(AttributeError):
        stopped.setattr(dml, "dt", None)  # fails after the files are written, before they are logged
        dml.create_sales_with_lines(spark, folder, root)
    assert dml.created_sales(wh) is None
    for run in (1, 2):
        made = dml.create_sales_with_lines(spark, folder, root).count()
        headers, lines = dml.created_sales(wh)
        assert headers.count() == headers.select("sale_id").distinct().count() == run * made
        assert lines.join(headers, "sale_id").count() == lines.count() == headers.agg(F.sum("line_count")).first()[0]


def test_bad_csv_lines_are_kept(spark, tmp_path):
    good, bad = ['1,"a, ""b""\nc",x', "2,, x "], ["3,only", '4,"q,\nr",s,t']
    (tmp_path / "extract.csv").write_text("\n".join(["id,name,note", good[0], bad[0], bad[1], good[1]]) + "\n")
    rows = read_csv_with_rejects(spark, str(tmp_path), string_schema(["id", "name", "note"])).collect()
    assert Counter(tuple(r) for r in rows) == Counter(
        [("1", 'a, "b"\nc', "x", None), ("2", None, " x ", None), (None, None, None, bad[0]), (None, None, None, bad[1])]
    )


def test_values_that_do_not_fit_their_types(spark):
    declared = T.StructType.fromDDL("id bigint, price decimal(5,2), at timestamp_ntz, name string")
    rows = [("1", "2.50", "2020-02-29 10:00:00", "x"), ("2", "2,50", "2020-02-30 10:00:00", None), ("2", "2,50", None, "y"), ("3", "12345.00", "", "z")]
    found = conversion_violations(spark.createDataFrame(rows, "id string, price string, at string, name string"), declared, "id")
    assert {tuple(r) for r in found.collect()} == {
        (2, "price", "2,50", "decimal(5,2)", 2),
        (2, "at", "2020-02-30 10:00:00", "timestamp_ntz", 1),
        (3, "price", "12345.00", "decimal(5,2)", 1),
        (3, "at", "", "timestamp_ntz", 1),
    }
