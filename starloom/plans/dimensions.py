"""Dimension plans: every landed batch replayed into type 1 and type 2 dimensions.

Each replay stages every batch exactly as the staging flow would, classifies the changes in
one pass (see :mod:`starloom.operators.scd`) and derives the dimension, its change log and
its per-batch counts from that classification.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, month_name
from starloom.functions.text import cut
from starloom.operators.keys import number_rows
from starloom.operators.scd import (
    INITIAL_START,
    classify_changes,
    key_versions,
    scd1_rows,
    versions_from_changes,
)
from starloom.plans.staging import DEFAULT_REGION, stage_customers, stage_employees

CUSTOMER_TYPE2 = ["city", "region", "country"]
CUSTOMER_TYPE1 = ["company_name", "contact_name", "contact_title", "address", "postal_code"]
CUSTOMER_DIM_COLUMNS = [
    "customer_key",
    "customerid_nk",
    "company_name",
    "contact_name",
    "contact_title",
    "address",
    "city",
    "region",
    "postal_code",
    "country",
    "start_date",
    "end_date",
    "is_current",
]
SUPPLIER_TRACKED = [
    "company_name",
    "contact_name",
    "contact_title",
    "address",
    "city",
    "region",
    "postal_code",
    "country",
]


@dataclass
class Replay:
    """A classified replay: per key and batch changes, conflicting (key, batch) pairs, batches."""

    changes: DataFrame
    conflicts: DataFrame
    batches: DataFrame


def batch_info(landed: DataFrame) -> DataFrame:
    """One row per landed batch: ``etl_execution``, ``batch_rank`` (1 = oldest), ``run_date``.

    The table has one row per landing run, so the ranking window runs over a handful of rows.
    """
    per = landed.groupBy("etl_execution").agg(F.to_date(F.min("etl_load")).alias("run_date"))
    per = per.where(F.col("etl_execution").isNotNull())
    return per.withColumn("batch_rank", F.row_number().over(Window.orderBy("etl_execution")).cast("int"))


# -- customers ---------------------------------------------------------------------------------
def customer_dim_rows(landed: DataFrame) -> DataFrame:
    """Landed customers staged for the dimension (contact name and title cut to 30)."""
    staged = stage_customers(landed, F.col("etl_load"), F.col("etl_execution"))
    return staged.select(
        F.col("customer_code").alias("customerid_nk"),
        "company_name",
        cut("contact_name", 30).alias("contact_name"),
        cut("contact_title", 30).alias("contact_title"),
        "address",
        "city",
        "region",
        "postal_code",
        "country",
        "etl_execution",
    )


def customer_replay(landed: DataFrame) -> Replay:
    changes, conflicts = classify_changes(
        customer_dim_rows(landed), "customerid_nk", CUSTOMER_TYPE1, CUSTOMER_TYPE2, batch_info(landed)
    )
    return Replay(changes, conflicts, batch_info(landed))


def customer_history(landed: DataFrame) -> DataFrame:
    """All customer versions with keys and the batches that opened and closed them."""
    replay = customer_replay(landed)
    versions = versions_from_changes(replay.changes, "customerid_nk", CUSTOMER_TYPE1 + CUSTOMER_TYPE2)
    return key_versions(versions, "customerid_nk", "customer_key")


def dim_customer(landed: DataFrame) -> DataFrame:
    """Hybrid type 2 customer dimension after every landed batch."""
    hist = customer_history(landed)
    return hist.withColumn("is_current", F.col("end_date").isNull()).select(*CUSTOMER_DIM_COLUMNS)


def customer_change_log(landed: DataFrame) -> DataFrame:
    """Every type 1 and type 2 change the replay applies, with the incoming values."""
    ch = customer_replay(landed).changes.where(F.col("change").isin("type1", "type2"))
    return ch.select(
        "customerid_nk",
        "etl_execution",
        F.col("change").alias("change_type"),
        *CUSTOMER_TYPE1[:4],
        "city",
        "region",
        "postal_code",
        "country",
        F.col("run_date").alias("changed_on"),
    )


def initial_customer_dim(first_batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(seeded dimension, conflicting customer ids) from the first landed customer batch."""
    from starloom.operators.versions import single_version

    rows = customer_dim_rows(first_batch)
    cols = CUSTOMER_TYPE1 + CUSTOMER_TYPE2
    clean, conflicts = single_version(rows, "customerid_nk", cols)
    seeded = number_rows(clean, ["customerid_nk"], name="customer_key", start=0).select(
        "customer_key",
        "customerid_nk",
        *[c for c in CUSTOMER_DIM_COLUMNS if c in cols],
        F.lit(INITIAL_START).alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("is_current"),
    )
    return seeded.select(*CUSTOMER_DIM_COLUMNS), conflicts


def customer_as_of(history: DataFrame, as_of: dt.date) -> DataFrame:
    """The version of each customer valid on ``as_of`` (start inclusive, end exclusive)."""
    d = F.lit(as_of)
    valid = (F.col("start_date") <= d) & (F.col("end_date").isNull() | (d < F.col("end_date")))
    return history.where(valid)


# -- suppliers ---------------------------------------------------------------------------------
def supplier_dim_rows(landed: DataFrame) -> DataFrame:
    return landed.select(
        F.col("supplier_id").alias("supplierid_nk"),
        cut("company_name", 40).alias("company_name"),
        cut("contact_name", 30).alias("contact_name"),
        cut("contact_title", 30).alias("contact_title"),
        cut("address", 60).alias("address"),
        cut("city", 15).alias("city"),
        cut(F.coalesce(F.col("region"), F.lit(DEFAULT_REGION)), 15).alias("region"),
        cut("postal_code", 10).alias("postal_code"),
        cut("country", 15).alias("country"),
        "etl_execution",
    )


def supplier_replay(landed: DataFrame) -> Replay:
    info = batch_info(landed)
    changes, conflicts = classify_changes(supplier_dim_rows(landed), "supplierid_nk", [], SUPPLIER_TRACKED, info)
    return Replay(changes, conflicts, info)


def dim_supplier(replay: Replay) -> DataFrame:
    """Type 2 supplier dimension: any tracked change opens a version."""
    versions = versions_from_changes(replay.changes, "supplierid_nk", SUPPLIER_TRACKED)
    return key_versions(versions, "supplierid_nk", "supplier_key").select(
        "supplier_key",
        "supplierid_nk",
        *SUPPLIER_TRACKED,
        "start_date",
        "end_date",
        F.col("end_date").isNull().alias("is_current"),
    )


# -- type 1 dimensions -------------------------------------------------------------------------
def _scd1(rows: DataFrame, info: DataFrame, key: str, cols: list[str], key_name: str):
    changes, conflicts = classify_changes(rows, key, cols, [], info)
    changes = changes.persist()
    dim = scd1_rows(changes, key, cols)
    dim = number_rows(dim, ["open_exec", key], name=key_name, start=0)
    return Replay(changes, conflicts, info), dim


def product_rows(products: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    """The k-th product batch flattened with the k-th category and supplier batches."""
    from starloom.sources.landing import with_batch_rank

    p = with_batch_rank(products)
    c = with_batch_rank(categories).select("batch_rank", "category_id", "category_name")
    s = with_batch_rank(suppliers).select("batch_rank", "supplier_id", "company_name")
    joined = p.join(c, ["batch_rank", "category_id"]).join(s, ["batch_rank", "supplier_id"])
    return joined.select(
        F.col("product_id").alias("productid_nk"),
        cut("product_name", 40).alias("product_name"),
        cut("category_name", 15).alias("category_name"),
        cut("company_name", 40).alias("supplier_name"),
        "etl_execution",
    )


PRODUCT_TRACKED = ["product_name", "category_name", "supplier_name"]


def product_dimension(products: DataFrame, categories: DataFrame, suppliers: DataFrame):
    """(replay, type 1 product dimension with ``open_exec``/``open_rank``)."""
    rows = product_rows(products, categories, suppliers)
    return _scd1(rows, batch_info(products), "productid_nk", PRODUCT_TRACKED, "product_key")


def dim_product(products: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    return product_dimension(products, categories, suppliers)[1].select("product_key", "productid_nk", *PRODUCT_TRACKED)


EMPLOYEE_TRACKED = ["full_name", "city", "region", "country"]


def employee_rows(landed: DataFrame) -> DataFrame:
    staged = stage_employees(landed, F.col("etl_load"), F.col("etl_execution"))
    return staged.select(F.col("employee_id").alias("employeeid_nk"), *EMPLOYEE_TRACKED, "etl_execution")


def employee_dimension(landed: DataFrame):
    return _scd1(employee_rows(landed), batch_info(landed), "employeeid_nk", EMPLOYEE_TRACKED, "employee_key")


def dim_employee(landed: DataFrame) -> DataFrame:
    return employee_dimension(landed)[1].select("employee_key", "employeeid_nk", *EMPLOYEE_TRACKED)


def shipper_dimension(landed: DataFrame):
    rows = landed.select(F.col("shipper_id").alias("shipperid_nk"), "company_name", "etl_execution")
    return _scd1(rows, batch_info(landed), "shipperid_nk", ["company_name"], "shipper_key")


def dim_shipper(landed: DataFrame) -> DataFrame:
    return shipper_dimension(landed)[1].select("shipper_key", "shipperid_nk", "company_name")


def scd1_change_log(replay: Replay, key: str, cols: list[str]) -> DataFrame:
    """Rows a type 1 replay overwrote, with the incoming values and the batch date."""
    ch = replay.changes.where(F.col("change") == "type1")
    return ch.select(key, "etl_execution", *cols, F.col("run_date").alias("changed_on"))


# -- dates -------------------------------------------------------------------------------------
def dim_date(spark: SparkSession, start: dt.date | F.Column, end: dt.date | F.Column) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive.

    ``sequence`` over the bounds expands on the executors; the row count is the number of
    days, never the size of the data the bounds came from.
    """
    s = start if isinstance(start, F.Column) else F.lit(start)
    e = end if isinstance(end, F.Column) else F.lit(end)
    days = spark.range(1).select(F.explode(F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select(
        date_key("date").alias("date_key"),
        "date",
        F.dayofmonth("date").cast("tinyint").alias("day"),
        F.month("date").cast("tinyint").alias("month"),
        month_name("date").alias("month_name"),
        F.quarter("date").cast("tinyint").alias("quarter"),
        F.year("date").cast("smallint").alias("year"),
        F.weekofyear("date").cast("tinyint").alias("week_of_year"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"),
    )


def dim_date_from_orders(orders: DataFrame) -> DataFrame:
    """Date dimension over the earliest to latest non-NULL order date.

    The bounds come from one global aggregate (a single row) that the day generator expands,
    so nothing passes through the Spark driver."""
    bounds = orders.agg(
        F.to_date(F.min("order_date")).alias("lo"), F.to_date(F.max("order_date")).alias("hi")
    ).where(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select(
        date_key("date").alias("date_key"),
        "date",
        F.dayofmonth("date").cast("tinyint").alias("day"),
        F.month("date").cast("tinyint").alias("month"),
        month_name("date").alias("month_name"),
        F.quarter("date").cast("tinyint").alias("quarter"),
        F.year("date").cast("smallint").alias("year"),
        F.weekofyear("date").cast("tinyint").alias("week_of_year"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"),
    )
