"""The whole mart under qualified names, and landed orders traced through its layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs import dimensions
from starloom.jobs.common import DEFAULT_LOAD_TIME, reader, writer
from starloom.jobs.facts import fact_sales_incremental
from starloom.jobs.staging import STAGING_FLOWS, staging_plan
from starloom.plans.dimensions import dim_date_from_orders
from starloom.sources.catalog import register_layers
from starloom.sources.landing import Warehouse

ORDER_TRACE_SQL = """
with landed as (select order_id, max(etl_execution) as last_execution, count(*) as landed_rows from load.land_orders group by order_id),
     staged as (select order_id, count(*) as staged_lines from stage.stage_sales group by order_id),
     sold as (select order_number as order_id, count(*) as fact_lines from mart.fact_sales group by order_number)
select order_id, last_execution, landed_rows, coalesce(staged_lines, 0) as staged_lines, coalesce(fact_lines, 0) as fact_lines,
       package_name, user_name, started_at
from landed left join staged using (order_id) left join sold using (order_id) left join metadata.etl_runs on run_id = last_execution
"""


def build_layers(wh: Warehouse) -> None:
    """Fill staging tables, dimensions and the fact from everything landed, replacing what is there."""
    source = reader(wh.spark, wh.source)
    for flow in STAGING_FLOWS:
        staging_plan(source, flow, DEFAULT_LOAD_TIME, 0)[0].write.mode("overwrite").parquet(wh.path("staging", flow))
    for build in (dimensions.dim_customer_scd2, dimensions.dim_supplier_scd2, dimensions.dim_product_scd1, dimensions.dim_employee_scd1, dimensions.dim_shipper_scd1):
        build(wh.spark, wh.source, wh.root)
    dim_date_from_orders(source.landing("land_orders")).write.mode("overwrite").parquet(wh.path("dimensions", "dim_date"))
    fact_sales_incremental(wh.spark, wh.source, wh.root)


def catalogued_layers(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Where each landed order got to: staged and sold lines, and the run that landed it last, read by qualified names."""
    wh = writer(spark, source, root)
    build_layers(wh)
    register_layers(wh)
    return spark.sql(ORDER_TRACE_SQL)
