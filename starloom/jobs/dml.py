"""DML jobs on the newest landed batches: updates, deletes, keyed batches and routing."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.text import code_match_key, equals_ci
from starloom.jobs.common import DEFAULT_LOAD_TIME, latest, reader, writer
from starloom.operators import dml
from starloom.operators.keys import number_rows
from starloom.operators.versions import single_version
from starloom.plans.staging import stage_sales
from starloom.session import path_exists
from starloom.sources.landing import Warehouse, batch, batch_ids


def rename_country_values(spark: SparkSession, source: str, old_value: str = "venquin", new_value: str = "Venquin Republic") -> DataFrame:
    """Rename a country in the newest customer snapshot, matching ignoring case and
    trailing spaces."""
    c = latest(reader(spark, source), "land_customers")
    return dml.update_where(c, equals_ci("country", old_value), {"country": F.lit(new_value)})


def reprice_category_products(spark: SparkSession, source: str, category_id: int = 1, factor: Decimal = Decimal("1.10")) -> DataFrame:
    """Raise one category's prices by ``factor`` and double its reorder levels, both from the
    old row. A result outside the column type fails the job (ANSI casts)."""
    p = latest(reader(spark, source), "land_products")
    return dml.update_where(
        p,
        F.col("category_id") == F.lit(category_id),
        {
            "unit_price": F.round(F.col("unit_price") * F.lit(Decimal(factor)), 4),
            "reorder_level": F.col("reorder_level") * 2,
        },
    )


def fill_ship_region_from_customer(spark: SparkSession, source: str) -> DataFrame:
    """Fill missing ship regions of the newest orders from their customer's region."""
    wh = reader(spark, source)
    orders = latest(wh, "land_orders")
    regions = (
        latest(wh, "land_customers")
        .where(F.col("region").isNotNull())
        .select(code_match_key("customer_id").alias("_k"), "region")
        .distinct()
    )
    needing = orders.where(F.col("ship_region").isNull()).select(code_match_key("customer_id").alias("_k")).distinct()
    conflicting = regions.join(needing, "_k", "left_semi").groupBy("_k").count().where(F.col("count") > 1).limit(1).count()
    if conflicting:
        raise dml.DmlError("a customer code matches several regions")
    out = dml.update_join(
        orders,
        regions.join(needing, "_k", "left_semi"),
        code_match_key(orders["customer_id"]),
        "_k",
        {"ship_region": F.col("region")},
        where=F.col("ship_region").isNull(),
    )
    return out.select("order_id", "customer_id", "ship_region", "ship_city", "ship_country", "etl_execution")


def purge_invalid_lines(spark: SparkSession, source: str) -> DataFrame:
    """Delete newest landed lines with non-positive quantity or a discount above 1."""
    l = latest(reader(spark, source), "land_order_details")
    return dml.delete_where(l, (F.col("quantity") <= 0) | (F.col("discount") > 1))


def delete_lines_of_unattributed_orders(spark: SparkSession, source: str) -> DataFrame:
    """Delete newest landed lines whose order (same round) has a row with no customer."""
    wh = reader(spark, source)
    unattributed = latest(wh, "land_orders").where(F.col("customer_id").isNull())
    return dml.delete_join(latest(wh, "land_order_details"), unattributed, ["order_id"])


CUSTOMER_RECORD = ["customer_id", "company_name", "city", "country"]


def customer_target(landed: DataFrame, exec_id: int) -> DataFrame:
    """Keyed customer table from one batch: rows that differ in their load time only count once, and codes
    whose rows differ in any other column are dropped."""
    rows = batch(landed, exec_id).drop("etl_load")
    clean, _ = single_version(rows, "customer_id", [c for c in rows.columns if c != "customer_id"])
    return clean.select(*CUSTOMER_RECORD)


def insert_new_customers(spark: SparkSession, source: str) -> DataFrame:
    """Insert the newest snapshot's new customers into the keyed table of the one before; a NULL, existing or
    repeated code fails the whole batch. The snapshot gives one call for each different record."""
    landed = reader(spark, source).landing("land_customers")
    ids = batch_ids(landed)
    target = customer_target(landed, ids[-2])
    calls = batch(landed, ids[-1]).select(*CUSTOMER_RECORD).distinct().join(target.select("customer_id"), "customer_id", "left_anti")
    return dml.batch_insert(target, calls, "customer_id")


def update_customers_by_key(spark: SparkSession, source: str) -> DataFrame:
    """Overwrite the keyed customer table from the newest snapshot's rows as calls, in the order of their load
    times (and of their values, where these are equal); the last call per code wins."""
    landed = reader(spark, source).landing("land_customers")
    ids = batch_ids(landed)
    target = customer_target(landed, ids[-2])
    calls = batch(landed, ids[-1]).select(*CUSTOMER_RECORD, F.struct("etl_load", *CUSTOMER_RECORD[1:]).alias("seq"))
    return dml.batch_update_by_key(target, calls, "customer_id", "seq", CUSTOMER_RECORD[1:])


def create_headers_with_lines(calls: DataFrame, lines: DataFrame, start_id: int = 0) -> tuple[DataFrame, DataFrame]:
    """(headers, linked lines) for sale calls: ``calls`` has ``call_id`` and ``customer``;
    ``lines`` has ``call_id``, ``quantity`` and ``unit_price``. A call without lines or with a
    non-positive quantity or price fails the whole batch before anything is produced."""
    per_call = lines.groupBy("call_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(38,4)").alias("total"),
        F.count(F.when(~((F.col("quantity") > 0) & (F.col("unit_price") > 0)), 1)).alias("_bad"),
    )
    checked = calls.join(per_call, "call_id", "left")
    bad = checked.where(F.col("line_count").isNull() | (F.col("_bad") > 0)).limit(1).count()
    if bad:
        raise dml.DmlError("a sale call has no lines or a bad line")
    headers = number_rows(checked.drop("_bad"), ["call_id"], name="sale_id", start=start_id)
    linked = lines.join(headers.select("call_id", "sale_id"), "call_id")
    return headers.select("call_id", "sale_id", "customer", "line_count", "total"), linked


def created_sales(wh: Warehouse) -> tuple[DataFrame, DataFrame] | None:
    """(headers, lines) of all complete runs, or None before the first."""
    log = wh.path("logs", "created_sales")
    if not path_exists(wh.spark, log):
        return None
    folders = [r["folder"] for r in wh.spark.read.parquet(log).collect()]  # one per run
    return tuple(wh.spark.read.parquet(*(f"{folder}/{part}" for folder in folders)) for part in ("headers", "lines"))


def create_sales_with_lines(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Create sale headers with linked lines from the newest orders, all or nothing.

    Both outputs are validated and written to a new folder, which is logged once both are complete. Readers take
    logged folders only, so a run that stops half-way leaves no sale behind, and the next one succeeds."""
    wh = reader(spark, source)
    orders = latest(wh, "land_orders")
    lines = latest(wh, "land_order_details").select(F.col("order_id").alias("call_id"), "product_id", "quantity", "unit_price")
    bad_orders = lines.where(~((F.col("quantity") > 0) & (F.col("unit_price") > 0))).select("call_id")
    calls = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("order_id").alias("call_id"))
        .agg(F.min_by("customer_id", "etl_load").alias("customer"))
        .join(bad_orders, "call_id", "left_anti")
        .join(lines.select("call_id"), "call_id", "left_semi")
    )
    out = writer(spark, source, root)
    created = created_sales(out)
    start_id = created[0].agg(F.max("sale_id")).first()[0] or 0 if created else 0
    headers, linked = create_headers_with_lines(calls, lines, start_id)
    folder = f"{out.path('tables', 'sales')}/{uuid.uuid4().hex}"
    linked.write.parquet(f"{folder}/lines")
    headers.write.parquet(f"{folder}/headers")
    run = spark.createDataFrame([(folder, dt.datetime.now())], "folder string, created_at timestamp")
    run.write.mode("append").parquet(out.path("logs", "created_sales"))
    return spark.read.parquet(f"{folder}/headers")


def sales_routes() -> list[tuple[str, F.Column]]:
    """Branches of the staged-sales split, in priority order."""
    return [("bulk", F.col("quantity") >= 100), ("discounted", F.col("discount") > 0), ("no_price", F.col("unit_price") == 0)]


def conditional_split(df: DataFrame, branches: list[tuple[str, F.Column]], default: str, name: str = "branch") -> DataFrame:
    """Label each row with the first branch whose condition holds (NULL counts as false)."""
    expr = None
    for label, cond in branches:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, label) if expr is None else expr.when(c, label)
    return df.withColumn(name, expr.otherwise(default) if expr is not None else F.lit(default))


def route_staged_sales(spark: SparkSession, source: str) -> DataFrame:
    """Route the newest staged sales to bulk, discounted, no_price or regular."""
    wh = reader(spark, source)
    staged, _ = stage_sales(latest(wh, "land_orders"), latest(wh, "land_order_details"), DEFAULT_LOAD_TIME, 0)
    routed = conditional_split(staged, sales_routes(), "regular")
    return routed.select("order_id", "product_id", "quantity", "discount", "unit_price", "branch")


def insert_literal_shippers(spark: SparkSession, source: str) -> DataFrame:
    """Insert literal shipper rows (positional, named, reordered, omitted columns) into the
    newest shipper snapshot."""
    start = latest(reader(spark, source), "land_shippers").select("shipper_id", "company_name", "phone")
    positional = spark.createDataFrame([(6, "Lantern Cargo", "(555) 010-2000")], "shipper_id long, company_name string, phone string")
    named = spark.createDataFrame([("Bluefin Haulage", 7)], "company_name string, shipper_id long")
    multi = spark.createDataFrame(
        [(8, "Pike & Wren Carriers", None), (9, "Quay Street Movers", "(555) 010-2099")],
        T.StructType([T.StructField("shipper_id", T.LongType()), T.StructField("company_name", T.StringType()), T.StructField("phone", T.StringType())]),
    )
    out = start
    for rows in (positional, named, multi):
        out = dml.insert_rows(out, rows)
    return out


# -- reference SQL (DuckDB dialect) stating what the DML jobs return ------------------------------
PURGE_INVALID_LINES_SQL = """
SELECT * FROM land_order_details
WHERE etl_execution = (SELECT max(etl_execution) FROM land_order_details)
  AND NOT coalesce(quantity <= 0 OR discount > 1, false)
"""

DELETE_LINES_OF_UNATTRIBUTED_ORDERS_SQL = """
SELECT * FROM land_order_details l
WHERE etl_execution = (SELECT max(etl_execution) FROM land_order_details)
  AND NOT EXISTS (SELECT 1 FROM land_orders o
                  WHERE o.etl_execution = (SELECT max(etl_execution) FROM land_orders)
                    AND o.order_id = l.order_id AND o.customer_id IS NULL)
"""

REPRICE_CATEGORY_PRODUCTS_SQL = """
SELECT product_id, product_name, supplier_id, category_id, quantity_per_unit,
       CASE WHEN category_id = 1 THEN CAST(round(unit_price * 1.10, 4) AS DECIMAL(19,4)) ELSE unit_price END AS unit_price,
       units_in_stock, units_on_order,
       CASE WHEN category_id = 1 THEN CAST(reorder_level * 2 AS SMALLINT) ELSE reorder_level END AS reorder_level,
       discontinued, etl_load, etl_execution
FROM land_products WHERE etl_execution = (SELECT max(etl_execution) FROM land_products)
"""

ROUTE_STAGED_SALES_SQL = """
WITH o AS (SELECT * FROM land_orders WHERE etl_execution = (SELECT max(etl_execution) FROM land_orders)),
     l AS (SELECT * FROM land_order_details WHERE etl_execution = (SELECT max(etl_execution) FROM land_order_details)),
     s AS (
       SELECT o.order_id, l.product_id, CAST(l.quantity AS INTEGER) AS quantity,
              CAST(l.discount AS DECIMAL(5,4)) AS discount, CAST(round(l.unit_price, 2) AS DECIMAL(15,2)) AS unit_price
       FROM o JOIN l USING (order_id)
       WHERE o.customer_id IS NOT NULL AND o.employee_id IS NOT NULL AND o.ship_via IS NOT NULL AND o.order_date IS NOT NULL)
SELECT *, CASE WHEN quantity >= 100 THEN 'bulk' WHEN discount > 0 THEN 'discounted'
               WHEN unit_price = 0 THEN 'no_price' ELSE 'regular' END AS branch
FROM s
"""

RENAME_COUNTRY_VALUES_SQL = """
SELECT * REPLACE (CASE WHEN lower(rtrim(country)) = 'venquin' THEN 'Venquin Republic' ELSE country END AS country)
FROM land_customers WHERE etl_execution = (SELECT max(etl_execution) FROM land_customers)
"""

INSERT_LITERAL_SHIPPERS_SQL = """
SELECT shipper_id, company_name, phone FROM land_shippers WHERE etl_execution = (SELECT max(etl_execution) FROM land_shippers)
UNION ALL SELECT 6, 'Lantern Cargo', '(555) 010-2000'
UNION ALL SELECT 7, 'Bluefin Haulage', NULL
UNION ALL SELECT 8, 'Pike & Wren Carriers', NULL
UNION ALL SELECT 9, 'Quay Street Movers', '(555) 010-2099'
"""
