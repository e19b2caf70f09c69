"""Staging jobs: rebuild each staging table from the newest landed batch and log the run."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.common import DEFAULT_LOAD_TIME, latest, reader, run_in_order, writer
from starloom.plans import staging as P
from starloom.sources.landing import FLAT_PRODUCTS, Warehouse, latest_batch
from starloom.sources.runlog import log_runs, next_run_id

#: Staging flows in the order the staging master runs them.
STAGING_FLOWS = ["stage_customers", "stage_employees", "stage_products", "stage_shippers", "stage_sales"]


def flattened_latest_products(wh: Warehouse) -> DataFrame:
    """Newest flattened product batch: the flattened landing table when this warehouse has
    landed one, else the newest product, category and supplier batches flattened now."""
    if wh.root and wh.has_landing(FLAT_PRODUCTS):
        return latest_batch(wh.landing(FLAT_PRODUCTS))
    return P.flatten_products(latest(wh, "land_products"), latest(wh, "land_categories"), latest(wh, "land_suppliers"))


def staging_plan(wh: Warehouse, flow: str, load_time: dt.datetime, run_id: int) -> tuple[DataFrame, DataFrame | None]:
    """(staged rows, quarantined rows or None) of a staging flow, not yet written."""
    if flow == "stage_customers":
        return P.stage_customers(latest(wh, "land_customers"), load_time, run_id), None
    if flow == "stage_employees":
        return P.stage_employees(latest(wh, "land_employees"), load_time, run_id), None
    if flow == "stage_products":
        return P.stage_products(flattened_latest_products(wh), load_time, run_id), None
    if flow == "stage_shippers":
        return P.stage_shippers(latest(wh, "land_shippers"), load_time, run_id), None
    if flow == "stage_sales":
        return P.stage_sales(latest(wh, "land_orders"), latest(wh, "land_order_details"), load_time, run_id)
    raise ValueError(f"unknown staging flow {flow}")


def run_staging(wh: Warehouse, flow: str, load_time: dt.datetime, run_id: int) -> tuple[DataFrame, int, int]:
    """Overwrite one staging table (and its quarantine), log the run; return (rows, staged, rejected)."""
    started = dt.datetime.now()
    staged, rejects = staging_plan(wh, flow, load_time, run_id)
    obs = Observation(f"{flow}_{run_id}")
    staged.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(wh.path("staging", flow))
    rejected = 0
    if rejects is not None:
        robs = Observation(f"{flow}_rejects_{run_id}")
        rejects.observe(robs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
            wh.path("staging", f"{flow}_rejects")
        )
        rejected = robs.get["rows"]
    staged_rows = obs.get["rows"]
    log_runs(wh, run_id, [(flow, staged_rows + rejected, staged_rows, rejected)], started)
    return wh.spark.read.parquet(wh.path("staging", flow)), staged_rows, rejected


def _stage(flow: str):
    def job(spark: SparkSession, source: str, load_time: dt.datetime = DEFAULT_LOAD_TIME, root: str | None = None) -> DataFrame:
        wh = writer(spark, source, root)
        return run_staging(wh, flow, load_time, next_run_id(wh.run_log()))[0]

    job.__name__ = flow
    job.__doc__ = f"Rebuild the {flow[6:]} staging table from the newest landed batch and log the run."
    return job


stage_customers = _stage("stage_customers")
stage_employees = _stage("stage_employees")
stage_products = _stage("stage_products")
stage_shippers = _stage("stage_shippers")
stage_sales = _stage("stage_sales")


def stage_sales_rejects(spark: SparkSession, source: str) -> DataFrame:
    """Sales staging candidates lacking a required value, with the NULL columns named."""
    wh = reader(spark, source)
    cands = P.sales_candidates(latest(wh, "land_orders"), latest(wh, "land_order_details"))
    return P.sales_rejects_from_candidates(cands)


def stage_all(spark: SparkSession, source: str, load_time: dt.datetime = DEFAULT_LOAD_TIME, root: str | None = None) -> DataFrame:
    """Staging master: every staging flow in order, with rows staged and quarantined; stops at a failure."""
    wh = writer(spark, source, root)

    def stage(flow):
        return run_staging(wh, flow, load_time, next_run_id(wh.run_log()))[1:]

    done = run_in_order([(flow, partial(stage, flow)) for flow in STAGING_FLOWS])
    return spark.createDataFrame([(flow, *counts) for flow, counts in done], "flow string, rows_staged bigint, rows_rejected bigint")


def create_empty_like(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Create an empty table with the sales staging schema, reading no input rows.

    The schema comes from analysing the staging plan over the inputs' schemas only."""
    wh = writer(spark, source, root)
    orders = wh.landing("land_orders")
    lines = wh.landing("land_order_details")
    schema = P.stage_sales(orders, lines, DEFAULT_LOAD_TIME, 0)[0].schema
    path = wh.path("tables", "stage_sales_empty")
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return spark.read.schema(schema).parquet(path)


# -- reference SQL (DuckDB dialect): staging with the default staging time and the next run id ----
STAGE_STAMPS_SQL = "TIMESTAMP '2026-01-02 03:00:00' AS etl_load, (SELECT max(run_id) + 1 FROM etl_runs) AS etl_execution"

STAGE_CUSTOMERS_SQL = f"""
SELECT rpad(substr(customer_id, 1, 5), 5, ' ') AS customer_code, substr(contact_name, 1, 40) AS contact_name,
       substr(company_name, 1, 40) AS company_name, substr(contact_title, 1, 40) AS contact_title,
       substr(address, 1, 60) AS address, substr(city, 1, 15) AS city, substr(coalesce(region, 'SR'), 1, 15) AS region,
       substr(country, 1, 15) AS country, substr(postal_code, 1, 10) AS postal_code, {STAGE_STAMPS_SQL}
FROM land_customers WHERE etl_execution = (SELECT max(etl_execution) FROM land_customers)
"""

STAGE_EMPLOYEES_SQL = f"""
SELECT employee_id, substr(last_name, 1, 40) AS last_name, substr(first_name, 1, 20) AS first_name,
       concat(coalesce(substr(first_name, 1, 20), ''), ' ', coalesce(substr(last_name, 1, 40), '')) AS full_name,
       substr(address, 1, 120) AS address, substr(city, 1, 15) AS city, substr(coalesce(region, 'SR'), 1, 15) AS region,
       substr(country, 1, 15) AS country, substr(postal_code, 1, 10) AS postal_code, {STAGE_STAMPS_SQL}
FROM land_employees WHERE etl_execution = (SELECT max(etl_execution) FROM land_employees)
"""

STAGE_SHIPPERS_SQL = f"""
SELECT shipper_id, company_name, {STAGE_STAMPS_SQL}
FROM land_shippers WHERE etl_execution = (SELECT max(etl_execution) FROM land_shippers)
"""

STAGE_SALES_SQL = f"""
WITH o AS (SELECT * FROM land_orders WHERE etl_execution = (SELECT max(etl_execution) FROM land_orders)),
     l AS (SELECT * FROM land_order_details WHERE etl_execution = (SELECT max(etl_execution) FROM land_order_details))
SELECT rpad(substr(o.customer_id, 1, 5), 5, ' ') AS customer_code, o.employee_id, l.product_id, o.ship_via AS shipper_id,
       o.order_date, o.order_id, CAST(l.quantity AS INTEGER) AS quantity,
       CAST(round(l.unit_price, 2) AS DECIMAL(15,2)) AS unit_price, CAST(l.discount AS DECIMAL(5,4)) AS discount,
       CAST(round(CAST(l.quantity AS DECIMAL(5,0)) * l.unit_price * (1 - CAST(l.discount AS DECIMAL(5,4))), 2) AS DECIMAL(15,2))
         AS net_amount,
       {STAGE_STAMPS_SQL}
FROM o JOIN l USING (order_id)
WHERE o.customer_id IS NOT NULL AND o.employee_id IS NOT NULL AND o.ship_via IS NOT NULL AND o.order_date IS NOT NULL
"""

STAGE_SALES_REJECTS_SQL = """
WITH o AS (SELECT * FROM land_orders WHERE etl_execution = (SELECT max(etl_execution) FROM land_orders)),
     l AS (SELECT * FROM land_order_details WHERE etl_execution = (SELECT max(etl_execution) FROM land_order_details))
SELECT o.order_id, l.product_id, l.quantity,
       concat_ws(',', CASE WHEN o.customer_id IS NULL THEN 'customer_id' END, CASE WHEN o.employee_id IS NULL THEN 'employee_id' END,
                 CASE WHEN o.ship_via IS NULL THEN 'ship_via' END, CASE WHEN o.order_date IS NULL THEN 'order_date' END) AS reason
FROM o JOIN l USING (order_id)
WHERE o.customer_id IS NULL OR o.employee_id IS NULL OR o.ship_via IS NULL OR o.order_date IS NULL
"""
