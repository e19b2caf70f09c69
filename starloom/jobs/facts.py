"""Fact jobs: incremental and full loads of the sales fact, their accounting, and star reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.common import DEFAULT_LOAD_TIME, latest, reader, writer
from starloom.jobs.maintained import stored_dimensions
from starloom.operators.versions import newest_batch_rows
from starloom.plans import facts as FA
from starloom.plans.staging import stage_sales
from starloom.session import materialize_table, path_exists
from starloom.sources.landing import Warehouse


def _landing(spark: SparkSession, source: str) -> FA.Landing:
    return FA.Landing.from_warehouse(reader(spark, source))


def write_fact(wh: Warehouse, fact: DataFrame, name: str = "fact_sales", mode: str = "append") -> DataFrame:
    """Write fact rows partitioned by order year, sorted within files by date for row-group
    skipping on date filters."""
    path = wh.path("facts", name)
    out = fact.withColumn("order_year", (F.col("order_date_key") / 10000).cast("int"))
    out.sortWithinPartitions("order_year", "order_date_key").write.mode(mode).option("compression", "zstd").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("order_year").parquet(path)
    return read_fact(wh, name)


def read_fact(wh: Warehouse, name: str = "fact_sales") -> DataFrame:
    """The stored sales fact; it may be empty."""
    return wh.spark.read.schema(FA.FACT_SCHEMA + ", order_year int").parquet(wh.path("facts", name)).drop("order_year")


def fact_is_empty(wh: Warehouse) -> bool:
    """Whether no sale was ever loaded: the fact is missing, or was only provisioned."""
    return not path_exists(wh.spark, wh.path("facts", "fact_sales")) or read_fact(wh).isEmpty()


def fact_sales_incremental(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Replay every landing round into the sales fact behind the high-water date.

    Writes the fact (partitioned by order year), the rejects with reasons, and the per-round
    accounting (loaded, skipped behind the high-water date, rejected)."""
    wh = writer(spark, source, root)
    load = FA.incremental_load(FA.Landing.from_warehouse(wh))
    load.rejects().write.mode("overwrite").parquet(wh.path("facts", "fact_sales_rejects"))
    load.accounting().write.mode("overwrite").parquet(wh.path("logs", "fact_sales_rounds"))
    return write_fact(wh, load.fact().drop("round_rank"), mode="overwrite")


def fact_load_accounting(spark: SparkSession, source: str) -> DataFrame:
    """Per landing round: high-water date before it, staged, loaded, skipped late, rejected."""
    return FA.incremental_load(_landing(spark, source)).accounting()


def fact_load_rejects(spark: SparkSession, source: str) -> DataFrame:
    """Staged sales past the high-water date that the incremental load rejects, with reasons."""
    return FA.incremental_load(_landing(spark, source)).rejects()


def fact_sales_full_rebuild(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Rebuild the fact from each order's newest landed version; write fact and rejects."""
    wh = writer(spark, source, root)
    fact, rejects = FA.full_rebuild(FA.Landing.from_warehouse(wh))
    rejects.write.mode("overwrite").parquet(wh.path("facts", "fact_sales_full_rejects"))
    return write_fact(wh, fact, name="fact_sales_full", mode="overwrite")


def reconcile(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Per order: staged lines and amount against fact lines and amount, with a status.

    Both sides are aggregated per order before the full outer join, so the join sees one
    row per order and side."""
    s = staged.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("staged_lines"), F.sum("net_amount").alias("staged_amount")
    )
    f = fact.groupBy(F.col("order_number").alias("order_id")).agg(
        F.count(F.lit(1)).alias("fact_lines"), F.sum("extended_amount").alias("fact_amount")
    )
    j = s.join(f, "order_id", "full")
    status = (
        F.when(F.col("fact_lines").isNull(), "missing_in_fact")
        .when(F.col("staged_lines").isNull(), "missing_in_stage")
        .when(
            (F.col("staged_lines") == F.col("fact_lines"))
            & (F.round("fact_amount", 2) == F.col("staged_amount")),
            "match",
        )
        .otherwise("mismatch")
    )
    return j.select(
        "order_id",
        F.coalesce("staged_lines", F.lit(0)).alias("staged_lines"),
        F.col("staged_amount").cast("decimal(25,2)").alias("staged_amount"),
        F.coalesce("fact_lines", F.lit(0)).alias("fact_lines"),
        F.col("fact_amount").cast("decimal(29,4)").alias("fact_amount"),
        status.alias("status"),
    )


def reconcile_stage_fact(spark: SparkSession, source: str) -> DataFrame:
    """Compare the newest staged sales with what the newest incremental round loaded."""
    wh = reader(spark, source)
    staged, _ = stage_sales(latest(wh, "land_orders"), latest(wh, "land_order_details"), DEFAULT_LOAD_TIME, 0)
    fact = FA.incremental_load(FA.Landing.from_warehouse(wh)).loaded()
    last_round = FA.batch_ranks(wh.landing("land_orders")).agg(F.max("batch_rank"))
    fact = fact.join(last_round.withColumnRenamed("max(batch_rank)", "round_rank"), "round_rank", "left_semi")
    return reconcile(staged, fact)


def star_facts(spark: SparkSession, source: str, root: str | None = None) -> tuple[DataFrame, FA.Dimensions]:
    """Fact rows with the dimensions they reference: those stored under ``root`` by the refresh, or, without
    a root, those that the landed history gives."""
    if root:
        wh = Warehouse(spark, root=root, source=source)
        return read_fact(wh), stored_dimensions(wh)
    land = _landing(spark, source)
    dims = FA.Dimensions.build(land)
    return FA.incremental_load(land, dims).loaded(), dims


def sales_by_month(fact: DataFrame, customers: DataFrame, products: DataFrame, **more: Column) -> DataFrame:
    """Lines, units and net sales by order month, customer and product, and any ``more`` aggregates by name.

    Most months hold a product only once for a customer, so totals taken before the joins would hardly be fewer than
    the sales. These move twice instead: by customer version, then by product, where they are also totalled."""
    inputs = {name: F.expr(f"order_date_key div {part}").cast("int") for name, part in (("year", "10000"), ("month", "100 % 100"))}
    sales = fact.withColumns(inputs).join(customers.select("customer_key", "customerid_nk"), "customer_key").drop("customer_key")
    # A product has one key, which keeps its sales together from the join to the totals.
    named = sales.join(products.select("product_key", "productid_nk"), "product_key")
    totals = named.groupBy("year", "month", "customerid_nk", "product_key", "productid_nk").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("order_qty").cast("bigint").alias("units"),
        F.sum("extended_amount").cast("decimal(29,4)").alias("net_amount"),
        *(column.alias(name) for name, column in more.items()),
    )
    return totals.drop("product_key")


def star_sales_by_dimension(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Flagship report: net sales, units and lines by order month, customer and product."""
    fact, dims = star_facts(spark, source, root)
    return sales_by_month(fact, dims.customers, dims.products)


def sales_by_geography_history(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Yearly sales by the customer's country at order time against its current country."""
    fact, dims = star_facts(spark, source, root)
    per_key = fact.groupBy((F.col("order_date_key") / 10000).cast("int").alias("year"), "customer_key").agg(
        F.sum("extended_amount").alias("amount")
    )
    versions = dims.customers.select("customer_key", "customerid_nk", "country")
    current = dims.customers.where(F.col("end_date").isNull()).select(
        "customerid_nk", F.col("country").alias("current_country")
    )
    rows = per_key.join(versions, "customer_key").join(current, "customerid_nk", "left")
    at_time = rows.groupBy("year", "country").agg(F.sum("amount").alias("at_order_time"))
    now = rows.groupBy(F.col("year").alias("_y"), F.col("current_country").alias("_c")).agg(
        F.sum("amount").alias("current")
    )
    j = at_time.join(now, (F.col("year") == F.col("_y")) & F.col("country").eqNullSafe(F.col("_c")), "full")
    return j.select(
        F.coalesce("year", "_y").alias("year"),
        F.when(F.col("year").isNotNull(), F.col("country")).otherwise(F.col("_c")).alias("country"),
        F.col("at_order_time").cast("decimal(29,4)").alias("at_order_time"),
        F.col("current").cast("decimal(29,4)").alias("current"),
    )


def supplier_sales_by_year(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Net sales and units per supplier version valid at order time and order year.

    Aggregates the fact on its supplier key first, then names each version from the type 2
    supplier dimension, so a supplier that moved shows its sales under each version."""
    fact, dims = star_facts(spark, source, root)
    per_key = fact.groupBy((F.col("order_date_key") / 10000).cast("int").alias("year"), "supplier_key").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("order_qty").cast("bigint").alias("units"),
        F.sum("extended_amount").cast("decimal(29,4)").alias("net_amount"),
    )
    versions = dims.suppliers.select("supplier_key", "supplierid_nk", "company_name", "country", "start_date")
    return per_key.join(versions, "supplier_key").select(
        "year", "supplierid_nk", "company_name", "country", "start_date", "order_lines", "units", "net_amount"
    )


def fact_sales_late_reload(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Append the sales that incremental loads skipped behind their high-water date; return the appended rows.

    An order that the fact holds already stays as it is; one skipped several times is taken from the last of
    these rounds. A second run finds nothing to add. Writes rejects with their reasons and, per round, the orders,
    lines and amount that the date rule had lost, with the range of keys that their fact rows got.
    """
    wh = writer(spark, source, root)
    load = FA.incremental_load(FA.Landing.from_warehouse(wh))
    if fact_is_empty(wh):
        write_fact(wh, load.fact().drop("round_rank"), mode="overwrite")
    fact = read_fact(wh)
    skipped = load.evaluated.where("status = 'late'").join(fact.select(F.col("order_number").alias("order_id")).distinct(), "order_id", "left_anti")
    # Written before the fact grows: afterwards the orders that have just loaded would no longer count as skipped.
    last = materialize_table(newest_batch_rows(skipped, "order_id", "round_rank"), "skipped-sales")
    top_key = fact.agg(F.max("fact_sales_key")).first()[0] or 0
    rounds = spark.createDataFrame([r[:2] for r in load.rounds], "round_rank int, etl_execution bigint")
    rows = FA.fact_rows(last.where("eligible"), top_key).join(F.broadcast(rounds), "round_rank")
    rows = materialize_table(rows.select("etl_execution", *FA.FACT_COLUMNS), "late-sales")
    rejects = last.where("not eligible").select(F.col("round_exec").alias("etl_execution"), "order_id", "product_id", "order_date", "reasons")
    rejects.write.mode("append").parquet(wh.path("facts", "fact_sales_late_rejects"))
    lost = rows.groupBy("etl_execution").agg(
        F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("extended_amount").alias("amount"),
        F.min("fact_sales_key").alias("first_key"),
        F.max("fact_sales_key").alias("last_key"),
    )
    lost.write.mode("append").parquet(wh.path("logs", "fact_sales_late"))
    write_fact(wh, rows.drop("etl_execution"))
    return rows


#: What can become of a landed order, best first.
ORDER_STATUS = ["loaded", "late", "rejected", "incomplete", "no_lines"]


def order_load_status(spark: SparkSession, source: str) -> DataFrame:
    """Whether each landed order reached the sales fact and, if not, what kept it out."""
    land = _landing(spark, source)
    load = FA.incremental_load(land)
    statuses = F.array(*map(F.lit, ORDER_STATUS))
    seen = load.evaluated.select("order_id", "status").unionByName(load.quarantined.select("order_id", F.lit("incomplete").alias("status")))
    best = seen.groupBy("order_id").agg(F.min(F.array_position(statuses, F.col("status"))).alias("best"))
    orders = land.orders.groupBy("order_id").agg(
        F.count_distinct("etl_execution").alias("landings"), F.max("etl_execution").alias("last_execution")
    )
    status = F.element_at(statuses, F.coalesce("best", F.lit(len(ORDER_STATUS))).cast("int"))
    return orders.join(best, "order_id", "left").select("order_id", status.alias("status"), "landings", "last_execution")


def sales_wide_table(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Publish the star as one flat table: every sale line with the attributes of its dimensions.

    Customers and suppliers show the version that the sale references, the others their last values."""
    fact, dims = star_facts(spark, source, root)
    customers = dims.customers.select("customer_key", "customerid_nk", F.col("company_name").alias("customer_name"), F.col("country").alias("customer_country"))
    suppliers = dims.suppliers.select("supplier_key", "supplierid_nk", F.col("company_name").alias("supplier_name"), F.col("country").alias("supplier_country"))
    products = dims.products.select("product_key", "productid_nk", "product_name", "category_name")
    employees = dims.employees.select("employee_key", F.col("full_name").alias("employee_name"))
    shippers = dims.shippers.select("shipper_key", F.col("company_name").alias("shipper_name"))
    # Few products change their supplier, so sales find both in one table and move once for them.
    offers = fact.select("product_key", "supplier_key").distinct().join(products, "product_key").join(suppliers, "supplier_key")
    wide = fact.join(customers, "customer_key").join(offers, ["product_key", "supplier_key"])
    wide = wide.join(employees, "employee_key").join(shippers, "shipper_key")
    wide = wide.select(
        "order_number", F.to_date(F.col("order_date_key").cast("string"), "yyyyMMdd").alias("order_date"),
        "customerid_nk", "customer_name", "customer_country", "productid_nk", "product_name", "category_name",
        "supplierid_nk", "supplier_name", "supplier_country", "employee_name", "shipper_name",
        "order_qty", "unit_price", "discount", "extended_amount",
    )
    path = writer(spark, source, root).path("tables", "sales_wide")
    wide.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
