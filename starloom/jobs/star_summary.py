"""A stored sales summary that takes in each sale of the fact once.

Keys of the fact only grow, so the largest key already taken in tells which rows are new, and files without any are
skipped. A refresh adds their totals to the stored ones, writes the sum to a new folder and logs that folder last.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.common import writer
from starloom.jobs.facts import fact_sales_late_reload, read_fact, sales_by_month
from starloom.jobs.maintained import newest_state, stored_dimensions
from starloom.plans import dimensions as D
from starloom.plans import facts as FA
from starloom.session import path_exists
from starloom.sources.landing import Warehouse

GROUP = ["year", "month", "customerid_nk", "productid_nk"]
SUMMARY = "year int, month int, customerid_nk string, productid_nk bigint, order_lines bigint, units bigint, net_amount decimal(29,4), late_lines bigint"


def _names(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Customer and product by surrogate key: from the dimensions that a refresh keeps, or else from the landed history."""
    if newest_state(wh, "customer"):
        dims = stored_dimensions(wh)
        customers, products = dims.customers, dims.products
    else:
        land = FA.Landing.from_warehouse(wh)
        customers = D.customer_history(land.customers)
        products = D.product_dimension(land.products, land.categories, land.suppliers)[1]
    return customers.select("customer_key", "customerid_nk"), products.select("product_key", "productid_nk")


def _is_late(wh: Warehouse, after: int) -> Column:
    """Whether a late reload appended the row, by the ranges of keys in its log (one for each round it touched)."""
    log, late = wh.path("logs", "fact_sales_late"), F.lit(False)
    if path_exists(wh.spark, log):
        for r in wh.spark.read.parquet(log).where(F.col("last_key") > after).select("first_key", "last_key").collect():
            late = late | F.col("fact_sales_key").between(*r)
    return late


def _totals(rows: DataFrame) -> DataFrame:
    sums = [F.sum(c).cast(t).alias(c) for c, t in (("order_lines", "bigint"), ("units", "bigint"), ("net_amount", "decimal(29,4)"), ("late_lines", "bigint"))]
    return rows.groupBy(*GROUP).agg(*sums)


def refresh_star_summary(wh: Warehouse) -> DataFrame:
    """Take in the fact rows that are new to the summary and return it; without any it stays as it is."""
    spark, log = wh.spark, wh.path("logs", "star_summaries")
    state = spark.read.parquet(log).orderBy(F.desc("last_key")).first() if path_exists(spark, log) else None
    stored = spark.read.parquet(state["folder"]) if state else spark.createDataFrame([], SUMMARY)
    taken = state["last_key"] if state else 0
    added = read_fact(wh).where(F.col("fact_sales_key") > taken)
    last_key = added.agg(F.max("fact_sales_key")).first()[0]
    if last_key is None:
        return stored
    added = added.where(F.col("fact_sales_key") <= last_key).withColumn("is_late", _is_late(wh, taken))
    totals = sales_by_month(added, *_names(wh), late_lines=F.count_if("is_late"))
    folder = f"{wh.path('tables', 'star_summary')}/{uuid.uuid4().hex}"
    (_totals(stored.unionByName(totals)) if state else totals).write.parquet(folder)
    spark.createDataFrame([(last_key, folder)], "last_key bigint, folder string").write.mode("append").parquet(log)
    return spark.read.parquet(folder)


def maintained_star_summary(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Lines, units and net sales by month, customer and product, late sales included, from a summary kept up to date."""
    wh = writer(spark, source, root)
    fact_sales_late_reload(spark, source, wh.root)
    return refresh_star_summary(wh)
