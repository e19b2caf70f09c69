"""Surrogate numbering and reporting chains on rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F
from starloom.operators.keys import number_rows


def test_numbering_is_contiguous_ordered_and_handles_ties_and_a_hot_key(spark):
    # one value holds a third of the rows; ties still get distinct consecutive numbers
    rows = [(i % 50 if i % 3 else 7,) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int")
    out = number_rows(df, ["k"], name="n", start=100).collect()
    nums = sorted(r["n"] for r in out)
    assert nums == list(range(101, 3101))
    by_n = sorted(out, key=lambda r: r["n"])
    assert [r["k"] for r in by_n] == sorted(r[0] for r in rows)


def test_numbering_moves_rows_only_once(spark, capsys):
    rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("k"))
    numbered = number_rows(rows, ["k"], name="n", start=5)
    numbered.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning" not in plan and "Window" not in plan  # numbers come from the places that were written
    assert numbered.where("n != k + 6").count() == 0 and numbered.count() == 1000
