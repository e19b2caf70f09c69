"""Scalar-function and filter jobs over the newest landed batches (the source's semantics)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import add_days, days_between, month_name, years_between
from starloom.functions.numeric import discount4, one
from starloom.functions.text import (
    charindex_ci,
    equals_ci,
    like_ci,
    lower_per_char,
    replace_ci,
    length_rtrim,
    substring_window,
    upper_per_char,
)
from starloom.jobs.common import DEFAULT_AS_OF, latest, reader


def customer_text_functions(spark: SparkSession, source: str) -> DataFrame:
    """Case changes, length without trailing spaces and trimming on the newest customers."""
    c = latest(reader(spark, source), "land_customers")
    return c.select(
        "customer_id",
        upper_per_char("company_name").alias("company_upper"),
        lower_per_char("city").alias("city_lower"),
        length_rtrim("company_name").alias("company_len"),
        F.trim("city").alias("city_trimmed"),
    )


def customer_code_slices(spark: SparkSession, source: str, start: int = 0, length: int = 3, needle: str = "an") -> DataFrame:
    """Substring, left, right and case-insensitive position on the newest customers."""
    c = latest(reader(spark, source), "land_customers")
    return c.select(
        "customer_id",
        substring_window("company_name", start, length).alias("name_slice"),
        F.left("customer_id", F.lit(2)).alias("code_left2"),
        F.right("customer_id", F.lit(3)).alias("code_right3"),
        charindex_ci("company_name", needle).alias("needle_pos"),
    )


def contact_text_rewrite(spark: SparkSession, source: str) -> DataFrame:
    """Replace, reverse and concatenate contact text with NULL counted as empty."""
    c = latest(reader(spark, source), "land_customers")
    return c.select(
        "customer_id",
        replace_ci("contact_title", "manager", "Mgr").alias("title_short"),
        F.reverse("customer_id").alias("code_reversed"),
        F.concat_ws("", "city", F.lit(", "), "region").alias("city_region"),
        F.concat_ws(" | ", "address", "city", "postal_code", "country").alias("mailing"),
    )


def order_date_arithmetic(spark: SparkSession, source: str) -> DataFrame:
    """Date shifting, parts, names and boundary-counting differences on the newest orders."""
    o = latest(reader(spark, source), "land_orders")
    d = F.col("order_date")
    return o.select(
        "order_id",
        add_days(d, 30).alias("due_30"),
        F.year(d).alias("order_year"),
        F.quarter(d).alias("order_quarter"),
        F.month(d).alias("order_month"),
        F.weekofyear(d).alias("iso_week"),
        F.dayofweek(d).alias("weekday"),
        month_name(d).alias("month_name"),
        days_between(d, "shipped_date").alias("days_to_ship"),
        years_between(d, "shipped_date").alias("years_to_ship"),
    )


def line_amount_rounding(spark: SparkSession, source: str) -> DataFrame:
    """Exact line amounts with half-away-from-zero rounding, ceiling and floor."""
    l = latest(reader(spark, source), "land_order_details")
    gross = F.col("quantity").cast("decimal(5,0)") * F.col("unit_price")
    d4 = discount4("discount")
    net = gross * (one() - d4)
    return l.select(
        "order_id",
        "product_id",
        gross.cast("decimal(25,4)").alias("gross"),
        d4.alias("discount4"),
        net.cast("decimal(31,8)").alias("net"),
        F.round(net, 1).cast("decimal(31,1)").alias("net_round1"),
        F.ceil(net).cast("bigint").alias("net_ceiling"),
        F.floor(net).cast("bigint").alias("net_floor"),
    )


def employee_null_handling(spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """NULL defaults, first non-NULL, NULL-if-equal and a tenure band on the newest employees."""
    e = latest(reader(spark, source), "land_employees")
    tenure = (F.year(F.lit(as_of)) - F.year("hire_date")).cast("int")
    band = (
        F.when(F.col("hire_date").isNull(), "unknown")
        .when(tenure >= 10, "senior")
        .when(tenure >= 5, "established")
        .otherwise("new")
    )
    return e.select(
        "employee_id",
        F.coalesce("region", F.lit("SR")).alias("region_or_sr"),
        F.coalesce("region", "city", "country").alias("first_place"),
        F.nullif(F.col("extension"), F.lit("")).alias("extension_or_null"),
        tenure.alias("tenure_years"),
        band.alias("tenure_band"),
    )


def customer_name_search(spark: SparkSession, source: str, pattern: str = "%pantry%") -> DataFrame:
    """Customers whose whole company name matches a ``%``/``_`` pattern ignoring case."""
    c = latest(reader(spark, source), "land_customers")
    return c.where(like_ci("company_name", pattern)).select("customer_id", "company_name")


def customers_in_city_ci(spark: SparkSession, source: str, city: str = "kati") -> DataFrame:
    """Customers in a city compared ignoring case and trailing spaces, keeping accents."""
    c = latest(reader(spark, source), "land_customers")
    return c.where(equals_ci("city", city)).select("customer_id", "city")


def orders_between_and_in(
    spark: SparkSession, source: str, lo: Decimal = Decimal("10"), hi: Decimal = Decimal("100"), ids: tuple = (1, 3)
) -> DataFrame:
    """Newest orders with freight in an inclusive range and a shipper in a list."""
    o = latest(reader(spark, source), "land_orders")
    cond = F.col("freight").between(F.lit(Decimal(lo)), F.lit(Decimal(hi))) & F.col("ship_via").isin(list(ids))
    return o.where(cond).select("order_id", "freight", "ship_via")


def orders_by_param_window(
    spark: SparkSession,
    source: str,
    from_ts: dt.datetime = dt.datetime(2020, 1, 1),
    to_ts: dt.datetime = dt.datetime(2021, 1, 1),
    ship_vias: tuple = (1, 2),
) -> DataFrame:
    """All landed orders in an order-date window and a shipper list, read through SQL with
    bound parameters (values are never spliced into the query text)."""
    wh = reader(spark, source)
    wh.landing("land_orders").createOrReplaceTempView("land_orders")
    return spark.sql(
        "SELECT order_id, customer_id, order_date, ship_via, freight, etl_execution FROM land_orders "
        "WHERE order_date >= CAST(:from_ts AS TIMESTAMP_NTZ) AND order_date < CAST(:to_ts AS TIMESTAMP_NTZ) "
        "AND array_contains(:ship_vias, ship_via)",
        args={
            "from_ts": from_ts.isoformat(sep=" "),
            "to_ts": to_ts.isoformat(sep=" "),
            "ship_vias": F.array(*[F.lit(int(v)) for v in ship_vias]),
        },
    )


# -- reference SQL (DuckDB dialect) stating what the function jobs return ------------------------
CONTACT_TEXT_REWRITE_SQL = """
SELECT customer_id, regexp_replace(contact_title, '(?i)manager', 'Mgr', 'g') AS title_short,
       reverse(customer_id) AS code_reversed,
       concat(coalesce(city, ''), ', ', coalesce(region, '')) AS city_region,
       concat_ws(' | ', address, city, postal_code, country) AS mailing
FROM land_customers WHERE etl_execution = (SELECT max(etl_execution) FROM land_customers)
"""

ORDER_DATE_ARITHMETIC_SQL = """
SELECT order_id, order_date + INTERVAL 30 DAY AS due_30, year(order_date) AS order_year,
       quarter(order_date) AS order_quarter, month(order_date) AS order_month, weekofyear(order_date) AS iso_week,
       dayofweek(order_date) + 1 AS weekday, monthname(order_date) AS month_name,
       CAST(date_diff('day', CAST(order_date AS DATE), CAST(shipped_date AS DATE)) AS INTEGER) AS days_to_ship,
       year(shipped_date) - year(order_date) AS years_to_ship
FROM land_orders WHERE etl_execution = (SELECT max(etl_execution) FROM land_orders)
"""

LINE_AMOUNT_ROUNDING_SQL = """
WITH l AS (
  SELECT order_id, product_id, CAST(quantity AS DECIMAL(5,0)) * unit_price AS gross,
         CAST(discount AS DECIMAL(5,4)) AS discount4
  FROM land_order_details WHERE etl_execution = (SELECT max(etl_execution) FROM land_order_details))
SELECT order_id, product_id, CAST(gross AS DECIMAL(25,4)) AS gross, discount4,
       CAST(gross * (1 - discount4) AS DECIMAL(31,8)) AS net,
       CAST(round(gross * (1 - discount4), 1) AS DECIMAL(31,1)) AS net_round1,
       CAST(ceil(gross * (1 - discount4)) AS BIGINT) AS net_ceiling,
       CAST(floor(gross * (1 - discount4)) AS BIGINT) AS net_floor
FROM l
"""

EMPLOYEE_NULL_HANDLING_SQL = """
SELECT employee_id, coalesce(region, 'SR') AS region_or_sr, coalesce(region, city, country) AS first_place,
       nullif(extension, '') AS extension_or_null,
       CAST(2025 - year(hire_date) AS INTEGER) AS tenure_years,
       CASE WHEN hire_date IS NULL THEN 'unknown' WHEN 2025 - year(hire_date) >= 10 THEN 'senior'
            WHEN 2025 - year(hire_date) >= 5 THEN 'established' ELSE 'new' END AS tenure_band
FROM land_employees WHERE etl_execution = (SELECT max(etl_execution) FROM land_employees)
"""

ORDERS_BETWEEN_AND_IN_SQL = """
SELECT order_id, freight, ship_via FROM land_orders
WHERE etl_execution = (SELECT max(etl_execution) FROM land_orders) AND freight BETWEEN 10 AND 100 AND ship_via IN (1, 3)
"""

ORDERS_BY_PARAM_WINDOW_SQL = """
SELECT order_id, customer_id, order_date, ship_via, freight, etl_execution FROM land_orders
WHERE order_date >= TIMESTAMP '2020-01-01' AND order_date < TIMESTAMP '2021-01-01' AND ship_via IN (1, 2)
"""

CUSTOMERS_IN_CITY_CI_SQL = """
SELECT customer_id, city FROM land_customers
WHERE etl_execution = (SELECT max(etl_execution) FROM land_customers) AND lower(rtrim(city)) = 'kati'
"""

CUSTOMER_NAME_SEARCH_SQL = """
SELECT customer_id, company_name FROM land_customers
WHERE etl_execution = (SELECT max(etl_execution) FROM land_customers) AND company_name ILIKE '%pantry%'
"""
