"""Creating the warehouse's tables where they are missing, so that any load can start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starloom.jobs.common import DEFAULT_LOAD_TIME, reader, writer
from starloom.jobs.staging import STAGING_FLOWS, staging_plan
from starloom.plans import dimensions as D
from starloom.plans import facts as FA
from starloom.session import path_exists
from starloom.sources.landing import LANDING_KEYS, Warehouse
from starloom.sources.runlog import RUN_LOG_SCHEMA


def declared_tables(source: Warehouse) -> list[tuple[str, str, str, T.StructType]]:
    """(layer, folder, table, columns) of every table.

    Landing tables have the columns of the extracts in ``source``; staging tables and dimensions those of the
    plans that fill them, analysed over no rows.
    """
    landed = {t: source.landing(t).limit(0) for t in LANDING_KEYS}
    dims = {
        "dim_customer": D.initial_customer_dim(landed["land_customers"])[0],
        "dim_supplier": D.dim_supplier(D.supplier_replay(landed["land_suppliers"])),
        "dim_product": D.dim_product(landed["land_products"], landed["land_categories"], landed["land_suppliers"]),
        "dim_employee": D.dim_employee(landed["land_employees"]),
        "dim_shipper": D.dim_shipper(landed["land_shippers"]),
        "dim_date": D.dim_date_from_orders(landed["land_orders"]),
    }
    return [
        ("metadata", "logs", "etl_runs", RUN_LOG_SCHEMA),
        *(("load", "landing", t, df.schema) for t, df in landed.items()),
        *(("stage", "staging", f, staging_plan(source, f, DEFAULT_LOAD_TIME, 0)[0].schema) for f in STAGING_FLOWS),
        *(("mart", "dimensions", t, df.schema) for t, df in dims.items()),
        ("mart", "facts", "fact_sales", T.StructType.fromDDL(FA.FACT_SCHEMA)),
    ]


def provision_warehouse(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Create every missing table under ``root``, empty; one row per table, with its rows and whether it was missing.

    Existing tables keep their rows and columns, so a second run changes nothing.
    """
    wh, found = writer(spark, source, root), []
    for layer, folder, table, columns in declared_tables(reader(spark, source)):
        path = wh.path(folder, table)
        missing = not path_exists(spark, path)
        if missing:
            spark.createDataFrame([], columns).write.parquet(path)
        found.append((layer, table, missing, spark.read.parquet(path).count()))
    return spark.createDataFrame(found, "layer string, table_name string, created boolean, rows bigint")
