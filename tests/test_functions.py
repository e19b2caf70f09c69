"""Scalar functions with the source's semantics, on small rows built here (odd ones included)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions.dates import date_key, days_between, month_name, years_between
from starloom.functions.numeric import discount4, net_line_amount
from starloom.functions.text import (
    char_pad,
    charindex_ci,
    concat_null_empty,
    cut,
    equals_ci,
    like_ci,
    lower_per_char,
    replace_ci,
    length_rtrim,
    substring_window,
    upper_per_char,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_case_mapping_keeps_characters_without_single_character_forms(spark):
    assert one(spark, upper_per_char("v"), "straße über") == "STRAßE ÜBER"
    assert one(spark, upper_per_char("v"), "abc") == "ABC"
    assert one(spark, lower_per_char("v"), "İSTANBUL Äb") == "İstanbul äb"
    assert one(spark, lower_per_char("v"), "ΟΔΟΣ ΣΑΣ") == "οδοσ σασ"
    assert one(spark, upper_per_char("v"), None) is None


def test_len_ignores_trailing_spaces_only(spark):
    assert one(spark, length_rtrim("v"), "SQL ") == 3
    assert one(spark, length_rtrim("v"), "  SQL") == 5
    assert one(spark, length_rtrim("v"), "") == 0


def test_cut_and_pad(spark):
    assert one(spark, cut("v", 3), "abcdef") == "abc"
    assert one(spark, char_pad(cut("v", 5), 5), "ab") == "ab   "
    assert one(spark, char_pad(cut("v", 5), 5), "abcdefg") == "abcde"
    assert one(spark, cut("v", 2), "ñüé") == "ñü"


def test_substring_window_before_the_start(spark):
    assert one(spark, substring_window("v", 0, 3), "abcdef") == "ab"
    assert one(spark, substring_window("v", -2, 3), "abcdef") == ""
    assert one(spark, substring_window("v", 2, 3), "abcdef") == "bcd"
    assert one(spark, substring_window("v", 5, 10), "abcdef") == "ef"


def test_position_and_replace_ignore_case(spark):
    assert one(spark, charindex_ci("v", "PAN"), "Nygu Pantry") == 6
    assert one(spark, charindex_ci("v", "zz"), "Nygu Pantry") == 0
    assert one(spark, replace_ci("v", "manager", "Mgr"), "Store MANAGER, manager") == "Store Mgr, Mgr"


def test_concat_treats_null_as_empty(spark):
    df = spark.createDataFrame([("a", None)], "a string, b string")
    assert df.select(concat_null_empty("a", "b").alias("r")).first()["r"] == "a"
    assert df.select(F.concat_ws(" | ", "a", "b").alias("r")).first()["r"] == "a"


def test_collated_equality_keeps_accents_and_leading_spaces(spark):
    rows = spark.createDataFrame([("Metropoli",), ("metropoli  ",), (" metropoli",), ("Métropoli",), (None,)], "v string")
    hits = [r["v"] for r in rows.where(equals_ci("v", "METROPOLI")).collect()]
    assert sorted(hits) == ["Metropoli", "metropoli  "]


def test_like_pattern_is_whole_value_and_literal_elsewhere(spark):
    rows = spark.createDataFrame([("Nygu Pantry",), ("pantry",), ("a\\b",), ("Pan_try",), (None,)], "v string")
    assert sorted(r["v"] for r in rows.where(like_ci("v", "%PANTRY")).collect()) == ["Nygu Pantry", "pantry"]
    assert [r["v"] for r in rows.where(like_ci("v", "a\\b")).collect()] == ["a\\b"]
    assert sorted(r["v"] for r in rows.where(like_ci("v", "pan_try")).collect()) == ["Pan_try"]


def test_dates(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 12, 31, 23, 59), dt.datetime(2021, 1, 1, 0, 1))], "a timestamp_ntz, b timestamp_ntz"
    )
    r = df.select(
        days_between("a", "b").alias("d"), years_between("a", "b").alias("y"), month_name("a").alias("m"), date_key("a").alias("k")
    ).first()
    assert (r["d"], r["y"], r["m"], r["k"]) == (1, 1, "December", 20201231)


def test_line_amounts_are_exact(spark):
    # 5 x 20 x (1 - 0.10) from the source's worked example; the float 0.1 is stored inexactly
    df = spark.createDataFrame([(5, Decimal("20.0000"), 0.1)], "quantity smallint, unit_price decimal(19,4), discount float")
    r = df.select(discount4("discount").alias("d"), net_line_amount().alias("n")).first()
    assert r["d"] == Decimal("0.1000") and r["n"] == Decimal("90")
    assert df.select(F.round(F.lit(Decimal("-2.25")), 1).alias("r")).first()["r"] == Decimal("-2.3")
