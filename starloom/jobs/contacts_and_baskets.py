"""Who the company deals with and how customers buy: contacts, ship places, baskets and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numeric import net_line_amount
from starloom.jobs.common import latest, reader, writer
from starloom.jobs.reports import CURRENT_LINES_SQL, customer_code
from starloom.operators.dml import insert_rows, left_join_null_safe
from starloom.operators.versions import current_lines, current_orders, in_bounded_parts, newest_batch_rows

CONTACT_SCHEMA = (
    "party_type string, party_id string, name string, contact_name string, country string, region string, phone string, is_current boolean"
)


def contact_directory(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """One table of all customers, suppliers, employees and shippers.

    A source without a region column gets 'SR'; a NULL region in a source's own column stays NULL."""
    wh = writer(spark, source, root)
    contacts = spark.createDataFrame([], CONTACT_SCHEMA)
    for party, own in (
        ("customer", ["company_name as name", "contact_name", "country", "region", "phone"]),
        ("supplier", ["company_name as name", "contact_name", "country", "region", "phone"]),
        ("employee", ["first_name || ' ' || last_name as name", "country", "region", "home_phone as phone"]),
        ("shipper", ["company_name as name", "phone"]),
    ):
        rows = latest(wh, f"land_{party}s").selectExpr(f"'{party}' as party_type", f"{party}_id as party_id", *own)
        contacts = insert_rows(contacts, rows, defaults={"region": "SR", "is_current": True})
    path = wh.path("tables", "contacts")
    contacts.distinct().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ship_place_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Orders shipped to each place and customers based there; places without a region match each other."""
    wh = reader(spark, source)
    place = ["country", "region", "city"]
    shipped = current_orders(wh.landing("land_orders")).groupBy(*[F.col(f"ship_{c}").alias(c) for c in place])
    based = latest(wh, "land_customers").groupBy(*place).agg(F.count_distinct("customer_id").alias("based"))
    places = left_join_null_safe(shipped.agg(F.count_distinct("order_id").alias("orders")), based, place)
    return places.select(*place, "orders", F.coalesce("based", F.lit(0)).alias("local_customers"))


def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Every pair of products that share an order, and how much more often they do than by chance (lift)."""
    landed = reader(spark, source).landing("land_order_details").select("order_id", "product_id", "etl_execution")
    lines = newest_batch_rows(in_bounded_parts(landed, "order_id"), "order_id")
    baskets = lines.select("order_id", "product_id").distinct()
    total = baskets.select("order_id").distinct().count()
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    both = baskets.toDF("order_id", "product_a").join(baskets.toDF("order_id", "product_b"), "order_id").where("product_a < product_b")
    pairs = both.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_both"))
    pairs = pairs.join(sold.toDF("product_a", "baskets_a"), "product_a").join(sold.toDF("product_b", "baskets_b"), "product_b")
    lift = F.col("baskets_both").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.select("product_a", "product_b", "baskets_both", "baskets_a", "baskets_b", lift.alias("lift"))


def customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Customers by the year of their first order: how many buy in each later year, and for how much."""
    wh = reader(spark, source)
    placed = current_orders(wh.landing("land_orders")).where("customer_id is not null and order_date is not null")
    orders = placed.select("order_id", customer_code().alias("code"), F.year("order_date").alias("year")).distinct()
    cohorts = orders.groupBy("code").agg(F.min("year").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("customers"))
    amounts = current_lines(wh.landing("land_order_details")).groupBy("order_id").agg(F.sum(net_line_amount()).alias("amount"))
    bought = orders.join(cohorts, "code")
    active = bought.groupBy("cohort", "year").agg(F.count_distinct("code").alias("active"))
    sales = bought.select("cohort", "year", "order_id").distinct().join(amounts, "order_id", "left").groupBy("cohort", "year")
    sales = sales.agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,8)").alias("net_amount"))
    rows = active.join(sales, ["cohort", "year"]).join(sizes, "cohort")
    return rows.select("cohort", "year", "customers", "active", "orders", "net_amount", (F.col("active") / F.col("customers")).alias("retention"))


# -- reference SQL (DuckDB dialect) ---------------------------------------------------------------
CONTACT_DIRECTORY_SQL = """
SELECT 'customer' AS party_type, CAST(customer_id AS VARCHAR) AS party_id, company_name AS name, contact_name, country, region, phone, true AS is_current
FROM land_customers WHERE etl_execution = (SELECT max(etl_execution) FROM land_customers)
UNION SELECT 'supplier', CAST(supplier_id AS VARCHAR), company_name, contact_name, country, region, phone, true
FROM land_suppliers WHERE etl_execution = (SELECT max(etl_execution) FROM land_suppliers)
UNION SELECT 'employee', CAST(employee_id AS VARCHAR), first_name || ' ' || last_name, NULL, country, region, home_phone, true
FROM land_employees WHERE etl_execution = (SELECT max(etl_execution) FROM land_employees)
UNION SELECT 'shipper', CAST(shipper_id AS VARCHAR), company_name, NULL, NULL, 'SR', phone, true
FROM land_shippers WHERE etl_execution = (SELECT max(etl_execution) FROM land_shippers)
"""

SHIP_PLACE_COVERAGE_SQL = """
WITH o AS (SELECT *, max(etl_execution) OVER (PARTITION BY order_id) AS newest FROM land_orders),
     c AS (SELECT * FROM land_customers WHERE etl_execution = (SELECT max(etl_execution) FROM land_customers))
SELECT o.ship_country AS country, o.ship_region AS region, o.ship_city AS city, count(DISTINCT o.order_id) AS orders,
       (SELECT count(DISTINCT customer_id) FROM c WHERE c.country IS NOT DISTINCT FROM o.ship_country
          AND c.region IS NOT DISTINCT FROM o.ship_region AND c.city IS NOT DISTINCT FROM o.ship_city) AS local_customers
FROM o WHERE etl_execution = newest GROUP BY ALL
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT *, max(etl_execution) OVER (PARTITION BY order_id) AS newest FROM land_order_details),
     b AS (SELECT DISTINCT order_id, product_id FROM l WHERE etl_execution = newest),
     n AS (SELECT product_id, count(*) AS baskets FROM b GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets_both, any_value(p.baskets) AS baskets_a,
       any_value(q.baskets) AS baskets_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (any_value(p.baskets)::DOUBLE * any_value(q.baskets)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
     JOIN n p ON p.product_id = x.product_id JOIN n q ON q.product_id = y.product_id
GROUP BY 1, 2
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {CURRENT_LINES_SQL},
p AS (SELECT DISTINCT order_id, upper(rtrim(customer_id, ' ')) AS code, year(order_date) AS year
      FROM cur_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT code, min(year) AS cohort FROM p GROUP BY 1),
s AS (SELECT cohort, year, order_id, (SELECT sum(amount) FROM amounts a WHERE a.order_id = p.order_id) AS amount
      FROM p JOIN f USING (code) GROUP BY ALL)
SELECT *, active / customers AS retention FROM (
SELECT CAST(cohort AS INTEGER) AS cohort, CAST(year AS INTEGER) AS year, (SELECT count(*) FROM f WHERE f.cohort = s.cohort) AS customers,
       (SELECT count(DISTINCT p.code) FROM p JOIN f USING (code) WHERE f.cohort = s.cohort AND p.year = s.year) AS active,
       count(*) AS orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,8)) AS net_amount
FROM s GROUP BY s.cohort, s.year)
"""
