"""Integrity reports over the landing layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.common import reader
from starloom.operators.integrity import failed_checks, overlong_values
from starloom.plans.staging import CUSTOMER_WIDTHS
from starloom.sources.landing import LANDING_KEYS


def landed_key_violations(spark: SparkSession, source: str) -> DataFrame:
    """Natural keys repeated within one landed batch, per table, with copies and versions."""
    wh = reader(spark, source)
    parts = []
    for table, keys in LANDING_KEYS.items():
        if not wh.has_landing(table):
            continue
        df = wh.landing(table)
        version = F.struct(*[F.col(c) for c in df.columns if c != "etl_load"])
        key_value = F.concat_ws("|", *[F.col(k).cast("string") for k in keys]) if len(keys) > 1 else F.col(keys[0]).cast("string")
        parts.append(
            df.groupBy("etl_execution", *keys)
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(version).alias("versions"))
            .where(F.col("copies") > 1)
            .select(F.lit(table).alias("table_name"), "etl_execution", key_value.alias("key_value"), "copies", "versions")
        )
    return reduce(DataFrame.unionByName, parts)


def order_line_orphans(spark: SparkSession, source: str) -> DataFrame:
    """Landed lines whose order or product never appears in the landing layer."""
    wh = reader(spark, source)
    lines = wh.landing("land_order_details").groupBy("etl_execution", "order_id", "product_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    orders = wh.landing("land_orders").select(F.col("order_id").alias("_o")).distinct().withColumn("_has_order", F.lit(True))
    products = wh.landing("land_products").select(F.col("product_id").alias("_p")).distinct().withColumn("_has_product", F.lit(True))
    j = lines.join(orders, lines["order_id"] == orders["_o"], "left").join(products, F.col("product_id") == F.col("_p"), "left")
    no_order = F.col("_has_order").isNull()
    no_product = F.col("_has_product").isNull()
    missing = F.when(no_order & no_product, "both").when(no_order, "order").when(no_product, "product")
    return j.where(no_order | no_product).select("etl_execution", "order_id", "product_id", missing.alias("missing"), "rows")


def order_line_check_violations(spark: SparkSession, source: str) -> DataFrame:
    """Distinct landed line values failing the fact checks, with which checks fail."""
    lines = reader(spark, source).landing("land_order_details")
    keys = ["etl_execution", "order_id", "product_id", "quantity", "unit_price", "discount"]
    fails = failed_checks(
        {
            "bad_quantity": F.col("quantity") > 0,
            "bad_price": F.col("unit_price") > 0,
            "bad_discount": F.col("discount").between(0, 1),
        }
    )
    grouped = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).withColumns(fails)
    return grouped.where(F.col("bad_quantity") | F.col("bad_price") | F.col("bad_discount")).select(
        *keys, "bad_quantity", "bad_price", "bad_discount", "rows"
    )


def customer_conform_violations(spark: SparkSession, source: str) -> DataFrame:
    """Landed customer values longer than their staging width."""
    landed = reader(spark, source).landing("land_customers")
    long = overlong_values(landed, CUSTOMER_WIDTHS, ["etl_execution", "customer_id"])
    return long.groupBy("etl_execution", "customer_id", "column_name", "value").agg(
        F.first("length").cast("int").alias("length"), F.first("width").cast("int").alias("width"), F.count(F.lit(1)).alias("rows")
    )


# -- reference SQL (DuckDB dialect) stating what the integrity reports return ---------------------
ORDER_LINE_ORPHANS_SQL = """
WITH l AS (SELECT etl_execution, order_id, product_id, count(*) AS rows FROM land_order_details GROUP BY 1, 2, 3),
     f AS (SELECT l.*, order_id NOT IN (SELECT order_id FROM land_orders) AS no_order,
                  product_id NOT IN (SELECT product_id FROM land_products WHERE product_id IS NOT NULL) AS no_product FROM l)
SELECT etl_execution, order_id, product_id,
       CASE WHEN no_order AND no_product THEN 'both' WHEN no_order THEN 'order' ELSE 'product' END AS missing, rows
FROM f WHERE no_order OR no_product
"""

ORDER_LINE_CHECK_VIOLATIONS_SQL = """
WITH g AS (SELECT etl_execution, order_id, product_id, quantity, unit_price, discount, count(*) AS rows
           FROM land_order_details GROUP BY ALL),
     f AS (SELECT *, coalesce(NOT (quantity > 0), false) AS bad_quantity, coalesce(NOT (unit_price > 0), false) AS bad_price,
                  coalesce(NOT (discount BETWEEN 0 AND 1), false) AS bad_discount FROM g)
SELECT etl_execution, order_id, product_id, quantity, unit_price, discount, bad_quantity, bad_price, bad_discount, rows
FROM f WHERE bad_quantity OR bad_price OR bad_discount
"""

CUSTOMER_CONFORM_VIOLATIONS_SQL = """
WITH long AS (
  SELECT etl_execution, customer_id, column_name, value, length(value) AS length, width FROM (
    SELECT etl_execution, customer_id, 'customer_id' AS column_name, customer_id AS value, 5 AS width FROM land_customers
    UNION ALL SELECT etl_execution, customer_id, 'company_name', company_name, 40 FROM land_customers
    UNION ALL SELECT etl_execution, customer_id, 'contact_name', contact_name, 40 FROM land_customers
    UNION ALL SELECT etl_execution, customer_id, 'contact_title', contact_title, 40 FROM land_customers
    UNION ALL SELECT etl_execution, customer_id, 'address', address, 60 FROM land_customers
    UNION ALL SELECT etl_execution, customer_id, 'city', city, 15 FROM land_customers
    UNION ALL SELECT etl_execution, customer_id, 'region', region, 15 FROM land_customers
    UNION ALL SELECT etl_execution, customer_id, 'country', country, 15 FROM land_customers
    UNION ALL SELECT etl_execution, customer_id, 'postal_code', postal_code, 10 FROM land_customers)
  WHERE value IS NOT NULL AND length(value) > width)
SELECT etl_execution, customer_id, column_name, value, CAST(any_value(length) AS INTEGER) AS length,
       CAST(any_value(width) AS INTEGER) AS width, count(*) AS rows
FROM long GROUP BY etl_execution, customer_id, column_name, value
"""

LANDED_KEY_VIOLATIONS_SQL = """
SELECT 'land_customers' AS table_name, etl_execution, customer_id AS key_value, count(*) AS copies,
       count(DISTINCT (customer_id, company_name, contact_name, contact_title, address, city, region, postal_code, country, phone, fax)) AS versions
FROM land_customers GROUP BY etl_execution, customer_id HAVING count(*) > 1
UNION ALL
SELECT 'land_shippers', etl_execution, CAST(shipper_id AS VARCHAR), count(*), count(DISTINCT (shipper_id, company_name, phone))
FROM land_shippers GROUP BY etl_execution, shipper_id HAVING count(*) > 1
UNION ALL
SELECT 'land_categories', etl_execution, CAST(category_id AS VARCHAR), count(*), count(DISTINCT (category_id, category_name, description))
FROM land_categories GROUP BY etl_execution, category_id HAVING count(*) > 1
UNION ALL
SELECT 'land_orders', etl_execution, CAST(order_id AS VARCHAR), count(*),
       count(DISTINCT (order_id, customer_id, employee_id, order_date, required_date, shipped_date, ship_via, freight, ship_name,
                       ship_address, ship_city, ship_region, ship_postal_code, ship_country))
FROM land_orders GROUP BY etl_execution, order_id HAVING count(*) > 1
UNION ALL
SELECT 'land_order_details', etl_execution, concat(order_id, '|', product_id), count(*),
       count(DISTINCT (order_id, product_id, unit_price, quantity, discount))
FROM land_order_details GROUP BY etl_execution, order_id, product_id HAVING count(*) > 1
UNION ALL
SELECT 'land_products', etl_execution, CAST(product_id AS VARCHAR), count(*),
       count(DISTINCT (product_id, product_name, supplier_id, category_id, quantity_per_unit, unit_price, units_in_stock,
                       units_on_order, reorder_level, discontinued))
FROM land_products GROUP BY etl_execution, product_id HAVING count(*) > 1
UNION ALL
SELECT 'land_suppliers', etl_execution, CAST(supplier_id AS VARCHAR), count(*),
       count(DISTINCT (supplier_id, company_name, contact_name, contact_title, address, city, region, postal_code, country, phone,
                       fax, home_page))
FROM land_suppliers GROUP BY etl_execution, supplier_id HAVING count(*) > 1
UNION ALL
SELECT 'land_employees', etl_execution, CAST(employee_id AS VARCHAR), count(*),
       count(DISTINCT (employee_id, last_name, first_name, title, title_of_courtesy, birth_date, hire_date, address, city, region,
                       postal_code, country, home_phone, extension, photo, notes, reports_to, photo_path))
FROM land_employees GROUP BY etl_execution, employee_id HAVING count(*) > 1
"""
