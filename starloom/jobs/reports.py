"""Reports over the landing layer: sales by employee, product, customer, category and shipper.

"Current" lines are each order's rows from its newest landing and its lines from the newest
line landing that holds the order, exact repeats counted once. Aggregations run on keys
first (partial aggregation before the shuffle, so a customer with a large share of the
orders costs one combined row per task) and join descriptive attributes afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import days_between
from starloom.functions.numeric import net_line_amount
from starloom.functions.text import code_match_key
from starloom.jobs.common import DEFAULT_AS_OF, latest, reader
from starloom.operators.keys import number_rows
from starloom.operators.versions import current_lines, current_orders, newest_batch_rows, single_version


def current_sales_lines(spark: SparkSession, source: str, how: str = "inner") -> DataFrame:
    """Current lines with their net amount, joined to their current order (``how``)."""
    wh = reader(spark, source)
    orders = current_orders(wh.landing("land_orders")).select(
        "order_id", "customer_id", "employee_id", "order_date", "ship_via"
    )
    lines = current_lines(wh.landing("land_order_details")).select(
        "order_id", "product_id", "quantity", net_line_amount().alias("amount")
    )
    return lines.join(orders, "order_id", how)


def customer_code(c="customer_id") -> F.Column:
    """Customer code compared after removing trailing spaces and upper-casing."""
    return F.upper(F.rtrim(F.col(c)))


def employee_sales_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Employees ranked by net sales per order year (ties share a rank)."""
    rows = current_sales_lines(spark, source).where(F.col("order_date").isNotNull() & F.col("employee_id").isNotNull())
    per = rows.groupBy(F.year("order_date").alias("year"), "employee_id").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("amount").alias("net_amount")
    )
    return per.withColumn(
        "sales_rank", F.rank().over(Window.partitionBy("year").orderBy(F.col("net_amount").desc())).cast("int")
    )


def shipper_delivery_performance(spark: SparkSession, source: str) -> DataFrame:
    """Per shipper and order year: orders, shipped, shipped late, mean days to ship."""
    orders = current_orders(reader(spark, source).landing("land_orders")).where(F.col("order_date").isNotNull())
    shipped = F.col("shipped_date").isNotNull()
    late = shipped & (F.to_date("shipped_date") > F.to_date("required_date"))
    return orders.groupBy("ship_via", F.year("order_date").alias("year")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(F.when(shipped, F.col("order_id"))).alias("shipped"),
        F.count_distinct(F.when(late, F.col("order_id"))).alias("late"),
        F.avg(F.when(shipped, days_between("order_date", "shipped_date"))).cast("double").alias("avg_days_to_ship"),
    )


def category_monthly_sales(spark: SparkSession, source: str) -> DataFrame:
    """Net sales per category and order month, categories named by the newest snapshot."""
    wh = reader(spark, source)
    products = newest_batch_rows(wh.landing("land_products"), "product_id")
    attributes = [c for c in products.columns if c not in ("product_id", "etl_load")]
    prod_cat = single_version(products, "product_id", attributes)[0].select("product_id", "category_id")
    cats, _ = single_version(latest(wh, "land_categories"), "category_id", ["category_name"])
    rows = current_sales_lines(spark, source).where(F.col("order_date").isNotNull())
    per = rows.groupBy("product_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("amount").alias("net_amount")
    )
    named = per.join(prod_cat, "product_id", "left").join(cats, "category_id", "left")
    return named.groupBy("category_name", "year", "month").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("net_amount").cast("decimal(38,8)").alias("net_amount"),
    )


def customer_first_last_order(spark: SparkSession, source: str) -> DataFrame:
    """Per customer code: first and last order dates, orders, span in days."""
    orders = current_orders(reader(spark, source).landing("land_orders")).where(F.col("customer_id").isNotNull())
    per = orders.groupBy(customer_code().alias("customer_code")).agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count_distinct("order_id").alias("orders"),
    )
    return per.withColumn("span_days", days_between("first_order", "last_order"))


def top_products_by_revenue(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest net sales over current lines.

    ``orderBy().limit(n)`` plans as a per-task top-n merged on the Spark driver, so only ``n``
    rows per task move; the position is numbered over those ``n`` rows.
    """
    wh = reader(spark, source)
    lines = current_lines(wh.landing("land_order_details"))
    per = lines.groupBy("product_id").agg(
        F.sum(net_line_amount()).alias("net_amount"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
    top = per.orderBy(F.col("net_amount").desc(), F.col("product_id").asc()).limit(n)
    pos = F.row_number().over(Window.orderBy(F.col("net_amount").desc(), F.col("product_id").asc()))
    return top.select(pos.cast("int").alias("position"), "product_id", "net_amount", "lines", "units")


def customer_totals(spark: SparkSession, source: str) -> DataFrame:
    """Net purchases and distinct orders per customer code over current lines."""
    rows = current_sales_lines(spark, source).where(F.col("customer_id").isNotNull())
    return rows.groupBy(customer_code().alias("customer_code")).agg(
        F.count_distinct("order_id").alias("orders"), F.sum("amount").alias("net_amount")
    )


def big_customers(spark: SparkSession, source: str, threshold: float = 100000) -> DataFrame:
    """Customers whose net purchases exceed ``threshold``."""
    from decimal import Decimal

    return customer_totals(spark, source).where(F.col("net_amount") > F.lit(Decimal(str(threshold))))


def customers_above_average_spend(spark: SparkSession, source: str) -> DataFrame:
    """Customers whose total exceeds the average total per customer (exact comparison).

    The customer count and grand total (two scalars) come from one global aggregate; the
    test ``total x n > sum`` stays in exact decimal arithmetic."""
    totals = customer_totals(spark, source).persist()
    overall = totals.agg(F.count(F.lit(1)).alias("n"), F.sum("net_amount").alias("total")).first()
    n, grand = overall["n"], overall["total"]
    if not n:
        return totals.limit(0).select("customer_code", "net_amount", F.lit(None).cast("double").alias("average"))
    scaled = F.col("net_amount").cast("decimal(28,8)") * F.lit(n).cast("decimal(9,0)")
    return totals.where(scaled > F.lit(grand)).select(
        "customer_code",
        F.col("net_amount").cast("decimal(38,8)").alias("net_amount"),
        F.lit(float(grand) / n).alias("average"),
    )


def order_line_stats_by_product(spark: SparkSession, source: str) -> DataFrame:
    """Per product over every landed line: count, units and price and discount ranges."""
    lines = reader(spark, source).landing("land_order_details")
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.avg("unit_price").cast("double").alias("avg_price"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.min("discount").alias("min_discount"),
        F.max("discount").alias("max_discount"),
    )


def customers_with_order_counts(spark: SparkSession, source: str) -> DataFrame:
    """Every customer of the newest snapshot with its order count (zero included)."""
    wh = reader(spark, source)
    customers = latest(wh, "land_customers").select("customer_id").distinct()
    orders = newest_batch_rows(wh.landing("land_orders"), "order_id")
    per = orders.groupBy(code_match_key("customer_id").alias("_k")).agg(
        F.count_distinct("order_id").alias("orders"), F.max("order_date").alias("last_order_date")
    )
    j = customers.join(per, code_match_key(customers["customer_id"]) == per["_k"], "left")
    return j.groupBy("customer_id").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.max("last_order_date").alias("last_order_date"),
    )


def products_with_line_totals(spark: SparkSession, source: str) -> DataFrame:
    """Every product of the newest snapshot with its landed line count and units."""
    wh = reader(spark, source)
    products = latest(wh, "land_products").select("product_id").distinct()
    per = wh.landing("land_order_details").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units")
    )
    return products.join(per, "product_id", "left").select(
        "product_id",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
    )


def country_customer_supplier_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Per country: customers and suppliers of the newest snapshots (either side may be 0)."""
    wh = reader(spark, source)
    c = latest(wh, "land_customers").where(F.col("country").isNotNull()).groupBy("country").agg(
        F.count_distinct("customer_id").alias("customers")
    )
    s = latest(wh, "land_suppliers").where(F.col("country").isNotNull()).groupBy("country").agg(
        F.count_distinct("supplier_id").alias("suppliers")
    )
    return c.join(s, "country", "full").select(
        "country",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("suppliers", F.lit(0)).cast("bigint").alias("suppliers"),
    )


def ranked_orders_by_freight(spark: SparkSession, source: str) -> DataFrame:
    """Newest landed orders by freight, highest first, with each row's position.

    Positions come from range-partitioned numbering, not a single-partition window."""
    orders = latest(reader(spark, source), "land_orders").select("order_id", "freight", "customer_id", "etl_load")
    order = [F.col("freight").desc_nulls_last(), F.col("order_id").asc(), F.col("etl_load").asc()]
    ranked = number_rows(orders, order, name="position")
    return ranked.select("position", "order_id", "freight", "customer_id")


def order_recency_report(spark: SparkSession, source: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Newest landed lines with customer and product names, recent when under 30 days old."""
    wh = reader(spark, source)
    orders = latest(wh, "land_orders").select("order_id", "customer_id", "order_date")
    lines = latest(wh, "land_order_details").select("order_id", "product_id")
    customers = latest(wh, "land_customers").select(code_match_key("customer_id").alias("_k"), "company_name")
    products = latest(wh, "land_products").select("product_id", "product_name")
    j = (
        orders.join(lines, "order_id")
        .join(customers, code_match_key(orders["customer_id"]) == customers["_k"])
        .join(products, "product_id")
    )
    days = F.datediff(F.lit(as_of), F.to_date("order_date"))
    return j.select(
        "order_id",
        "company_name",
        "product_name",
        "order_date",
        days.alias("days_old"),
        F.when(days < 30, "recent").otherwise("old").alias("label"),
    )


def approx_distinct_customers_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Distinct ordering customers per order month.

    Each customer is counted once per month after a partially aggregated distinct, so the counts
    are exact at every size.
    """
    orders = newest_batch_rows(reader(spark, source).landing("land_orders"), "order_id")
    rows = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"), customer_code().alias("code")
    )
    return rows.distinct().groupBy("year", "month").agg(F.count(F.lit(1)).cast("double").alias("customers"))


def approx_order_value_quantiles(spark: SparkSession, source: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per order year."""
    rows = current_sales_lines(spark, source).where(F.col("order_date").isNotNull())
    per_order = rows.groupBy("order_id", F.year("order_date").alias("year")).agg(F.sum("amount").alias("value"))
    q = per_order.groupBy("year").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select("year", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


# -- reference SQL (DuckDB dialect) stating what the reports return -------------------------------
#: Each order's rows from its newest landing and its lines from the newest line landing holding
#: the order, exact repeats once, with the exact net line amount.
CURRENT_LINES_SQL = """
cur_orders AS (
  SELECT DISTINCT * EXCLUDE (_top) FROM (
    SELECT *, max(etl_execution) OVER (PARTITION BY order_id) AS _top FROM land_orders) WHERE etl_execution = _top),
cur_lines AS (
  SELECT DISTINCT * EXCLUDE (_top) FROM (
    SELECT *, max(etl_execution) OVER (PARTITION BY order_id) AS _top FROM land_order_details) WHERE etl_execution = _top),
amounts AS (
  SELECT l.order_id, l.product_id, l.quantity,
         CAST(l.quantity AS DECIMAL(5,0)) * l.unit_price * (1 - CAST(l.discount AS DECIMAL(5,4))) AS amount
  FROM cur_lines l)
"""

EMPLOYEE_SALES_BY_YEAR_SQL = f"""
WITH {CURRENT_LINES_SQL},
per AS (
  SELECT year(o.order_date) AS year, o.employee_id, count(DISTINCT a.order_id) AS orders, sum(a.amount) AS net_amount
  FROM amounts a JOIN cur_orders o USING (order_id)
  WHERE o.order_date IS NOT NULL AND o.employee_id IS NOT NULL
  GROUP BY 1, 2)
SELECT year, employee_id, orders, CAST(net_amount AS DECIMAL(38,8)) AS net_amount,
       CAST(rank() OVER (PARTITION BY year ORDER BY net_amount DESC) AS INTEGER) AS sales_rank
FROM per
"""

SHIPPER_DELIVERY_PERFORMANCE_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT ship_via, year(order_date) AS year, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (WHERE shipped_date IS NOT NULL) AS shipped,
       count(DISTINCT order_id) FILTER (WHERE shipped_date IS NOT NULL
                                          AND CAST(shipped_date AS DATE) > CAST(required_date AS DATE)) AS late,
       avg(date_diff('day', CAST(order_date AS DATE), CAST(shipped_date AS DATE)))
         FILTER (WHERE shipped_date IS NOT NULL) AS avg_days_to_ship
FROM cur_orders WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_FIRST_LAST_ORDER_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT upper(rtrim(customer_id)) AS customer_code, min(order_date) AS first_order, max(order_date) AS last_order,
       count(DISTINCT order_id) AS orders,
       CAST(date_diff('day', CAST(min(order_date) AS DATE), CAST(max(order_date) AS DATE)) AS INTEGER) AS span_days
FROM cur_orders WHERE customer_id IS NOT NULL GROUP BY 1
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH {CURRENT_LINES_SQL},
per AS (SELECT product_id, sum(amount) AS net_amount, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units
        FROM amounts GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY net_amount DESC, product_id) AS INTEGER) AS position,
       product_id, CAST(net_amount AS DECIMAL(38,8)) AS net_amount, lines, units
FROM per ORDER BY net_amount DESC, product_id LIMIT 10
"""

CUSTOMER_TOTALS_SQL = f"""
WITH {CURRENT_LINES_SQL},
totals AS (
  SELECT upper(rtrim(o.customer_id)) AS customer_code, count(DISTINCT a.order_id) AS orders, sum(a.amount) AS net_amount
  FROM amounts a JOIN cur_orders o USING (order_id) WHERE o.customer_id IS NOT NULL GROUP BY 1)
"""

BIG_CUSTOMERS_SQL = CUSTOMER_TOTALS_SQL + """
SELECT customer_code, orders, CAST(net_amount AS DECIMAL(38,8)) AS net_amount FROM totals WHERE net_amount > 100000
"""

CUSTOMERS_ABOVE_AVERAGE_SPEND_SQL = CUSTOMER_TOTALS_SQL + """
, overall AS (SELECT count(*) AS n, sum(net_amount) AS s FROM totals)
SELECT customer_code, CAST(net_amount AS DECIMAL(38,8)) AS net_amount, CAST(s AS DOUBLE) / n AS average
FROM totals, overall WHERE net_amount * n > s
"""

ORDER_LINE_STATS_BY_PRODUCT_SQL = """
SELECT product_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, CAST(avg(unit_price) AS DOUBLE) AS avg_price,
       min(unit_price) AS min_price, max(unit_price) AS max_price, min(discount) AS min_discount, max(discount) AS max_discount
FROM land_order_details GROUP BY 1
"""

PRODUCTS_WITH_LINE_TOTALS_SQL = """
WITH p AS (SELECT DISTINCT product_id FROM land_products
           WHERE etl_execution = (SELECT max(etl_execution) FROM land_products)),
     l AS (SELECT product_id, count(*) AS lines, sum(quantity) AS units FROM land_order_details GROUP BY 1)
SELECT p.product_id, coalesce(l.lines, 0) AS lines, CAST(coalesce(l.units, 0) AS BIGINT) AS units
FROM p LEFT JOIN l USING (product_id)
"""

COUNTRY_CUSTOMER_SUPPLIER_OVERLAP_SQL = """
WITH c AS (SELECT country, count(DISTINCT customer_id) AS customers FROM land_customers
           WHERE etl_execution = (SELECT max(etl_execution) FROM land_customers) AND country IS NOT NULL GROUP BY 1),
     s AS (SELECT country, count(DISTINCT supplier_id) AS suppliers FROM land_suppliers
           WHERE etl_execution = (SELECT max(etl_execution) FROM land_suppliers) AND country IS NOT NULL GROUP BY 1)
SELECT coalesce(c.country, s.country) AS country, coalesce(customers, 0) AS customers, coalesce(suppliers, 0) AS suppliers
FROM c FULL JOIN s ON c.country = s.country
"""

CUSTOMERS_WITH_ORDER_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT customer_id FROM land_customers
           WHERE etl_execution = (SELECT max(etl_execution) FROM land_customers)),
     o AS (SELECT * EXCLUDE (_top) FROM (
             SELECT *, max(etl_execution) OVER (PARTITION BY order_id) AS _top FROM land_orders) WHERE etl_execution = _top)
SELECT c.customer_id, count(DISTINCT o.order_id) AS orders, max(o.order_date) AS last_order_date
FROM c LEFT JOIN o ON lower(rtrim(o.customer_id)) = lower(rtrim(c.customer_id))
GROUP BY 1
"""

ORDER_RECENCY_REPORT_SQL = """
WITH o AS (SELECT * FROM land_orders WHERE etl_execution = (SELECT max(etl_execution) FROM land_orders)),
     l AS (SELECT * FROM land_order_details WHERE etl_execution = (SELECT max(etl_execution) FROM land_order_details)),
     c AS (SELECT * FROM land_customers WHERE etl_execution = (SELECT max(etl_execution) FROM land_customers)),
     p AS (SELECT * FROM land_products WHERE etl_execution = (SELECT max(etl_execution) FROM land_products))
SELECT o.order_id, c.company_name, p.product_name, o.order_date,
       CAST(date_diff('day', CAST(o.order_date AS DATE), DATE '2025-01-01') AS INTEGER) AS days_old,
       CASE WHEN date_diff('day', CAST(o.order_date AS DATE), DATE '2025-01-01') < 30 THEN 'recent' ELSE 'old' END AS label
FROM o JOIN l USING (order_id)
     JOIN c ON lower(rtrim(c.customer_id)) = lower(rtrim(o.customer_id))
     JOIN p ON p.product_id = l.product_id
"""

CATEGORY_MONTHLY_SALES_SQL = f"""
WITH {CURRENT_LINES_SQL},
prod AS (
  SELECT product_id, CASE WHEN count(*) = 1 THEN min(category_id) END AS category_id
  FROM (SELECT DISTINCT * EXCLUDE (etl_load)
        FROM (SELECT *, max(etl_execution) OVER (PARTITION BY product_id) AS _top FROM land_products) WHERE etl_execution = _top)
  GROUP BY 1),
cat AS (
  SELECT category_id, CASE WHEN count(DISTINCT category_name) = 1 THEN min(category_name) END AS category_name
  FROM land_categories WHERE etl_execution = (SELECT max(etl_execution) FROM land_categories) GROUP BY 1)
SELECT cat.category_name, year(o.order_date) AS year, month(o.order_date) AS month, count(*) AS lines,
       CAST(sum(a.quantity) AS BIGINT) AS units, CAST(sum(a.amount) AS DECIMAL(38,8)) AS net_amount
FROM amounts a JOIN cur_orders o USING (order_id)
     LEFT JOIN prod USING (product_id) LEFT JOIN cat ON cat.category_id = prod.category_id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2, 3
"""
