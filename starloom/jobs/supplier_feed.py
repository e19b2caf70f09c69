"""The supplier feed: landing suppliers and products, and linking each product to its supplier's open version."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.common import writer
from starloom.jobs.landing import append_batch
from starloom.jobs.maintained import newest_state, update_dimension
from starloom.plans.facts import Landing
from starloom.sources.runlog import log_runs, next_run_id


def link_products(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """One row per product with its supplier's open version and a status.

    'conflict' when the product's rows name different suppliers (none counts as one), 'none' without a supplier,
    'unknown' when the dimension lacks it, else 'linked'.
    """
    named = F.count_distinct("supplier_id") + F.max(F.col("supplier_id").isNull().cast("int"))
    per_product = products.groupBy(F.col("product_id").cast("bigint").alias("product_id")).agg(
        (named > 1).alias("conflict"), F.when(named == 1, F.max("supplier_id")).cast("bigint").alias("supplier_id")
    )
    current = suppliers.where("end_date is null").select(F.col("supplierid_nk").alias("supplier_id"), "supplier_key", "company_name", "start_date")
    status = (
        F.when(F.col("conflict"), "conflict").when(F.col("supplier_id").isNull(), "none").when(F.col("supplier_key").isNull(), "unknown").otherwise("linked")
    )
    return per_product.join(current, "supplier_id", "left").select(
        "product_id", "supplier_id", "supplier_key", "company_name", "start_date", status.alias("status")
    )


def supplier_feed_load(
    spark: SparkSession, source: str, suppliers: DataFrame, products: DataFrame, load_time: dt.datetime, root: str | None = None
) -> DataFrame:
    """Land new supplier and product rows, apply the suppliers to their dimension and link the products to it.

    Batches that landed earlier are applied first. Each of the three flows gets a row in the run log. Loading the
    same rows again changes no version of a supplier.
    """
    wh = writer(spark, source, root)
    update_dimension(wh, Landing(suppliers=wh.landing("land_suppliers")), "supplier")
    for table, rows in (("land_suppliers", suppliers), ("land_products", products)):
        started, run_id = dt.datetime.now(), next_run_id(wh.run_log())
        log_runs(wh, run_id, [(table, append_batch(wh, table, rows, load_time, run_id).rows_landed, None, None)], started)
    started = dt.datetime.now()
    _, new, modified = update_dimension(wh, Landing(suppliers=wh.landing("land_suppliers")), "supplier")
    log_runs(wh, next_run_id(wh.run_log()), [("dim_supplier", new + modified, new, modified)], started)
    return link_products(products, spark.read.parquet(newest_state(wh, "supplier")["folder"]))
