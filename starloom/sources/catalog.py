"""The warehouse's layers in Spark's catalog, so that SQL can join their tables by qualified names.

Every layer is a database and every table a view over its files, so a query always sees what the last load wrote.
"""

from __future__ import annotations

from starloom.session import path_exists
from starloom.sources.landing import LANDING_KEYS, Warehouse

#: By layer: the folder of its tables, and the tables.
LAYERS = {
    "metadata": ("logs", ["etl_runs"]),
    "load": ("landing", list(LANDING_KEYS)),
    "stage": ("staging", ["stage_customers", "stage_employees", "stage_products", "stage_shippers", "stage_sales"]),
    "mart": ("dimensions", ["dim_customer", "dim_supplier", "dim_product", "dim_employee", "dim_shipper", "dim_date", "fact_sales"]),
}


def table_files(wh: Warehouse, folder: str, table: str) -> list[str]:
    """Where the rows of a table lie: in the extracts, in the warehouse, or in both."""
    places = [f"{wh.source}/{table}.parquet"] if wh.source and folder in ("landing", "logs") else []
    places.append(wh.path("facts" if table == "fact_sales" else folder, table))
    return [place for place in places if path_exists(wh.spark, place)]


def register_layers(wh: Warehouse) -> list[str]:
    """Make all existing tables answer to ``layer.table``; returns these names. A second run changes nothing."""
    spark, names = wh.spark, []
    for layer, (folder, tables) in LAYERS.items():
        spark.sql(f"create database if not exists {layer}")
        for table in tables:
            files = table_files(wh, folder, table)
            if not files:
                continue
            shared = set.intersection(*(set(spark.read.parquet(f).columns) for f in files)) - {"order_year"}
            columns = ", ".join(f"`{c}`" for c in spark.read.parquet(files[0]).columns if c in shared)
            rows = " union all ".join(f"select {columns} from parquet.`{f}`" for f in files)
            spark.sql(f"create or replace view {layer}.{table} as {rows}")
            names.append(f"{layer}.{table}")
    return names
