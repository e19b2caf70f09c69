"""Comparing two copies of the sales fact without moving the rows that they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.jobs.common import reader
from starloom.plans import facts as FA
from starloom.session import materialize_table

#: What makes a sale, in names that don't depend on a copy's surrogate keys.
SALE = [
    "order_number", "order_date_key", "customerid_nk", "customer_start", "supplierid_nk", "supplier_start", "productid_nk",
    "employeeid_nk", "shipperid_nk", "order_qty", "unit_price", "discount", "extended_amount",
]
#: The same in the surrogate keys of one set of dimensions.
KEYED_SALE = [c for c in FA.FACT_COLUMNS if c != "fact_sales_key"]
#: Parts into which the orders of each year are divided for their checksums.
BUCKETS = 4096


def natural_sales(fact: DataFrame, dims: FA.Dimensions, *more: str) -> DataFrame:
    """The fact with natural keys and version starts in place of surrogate keys, and any ``more`` of its columns;
    unknown keys give NULL."""
    customers = dims.customers.select("customer_key", "customerid_nk", F.col("start_date").alias("customer_start"))
    suppliers = dims.suppliers.select("supplier_key", "supplierid_nk", F.col("start_date").alias("supplier_start"))
    named = fact.join(customers, "customer_key", "left").join(suppliers, "supplier_key", "left")
    for dim, name in ((dims.products, "product"), (dims.employees, "employee"), (dims.shippers, "shipper")):
        named = named.join(dim.select(f"{name}_key", f"{name}id_nk"), f"{name}_key", "left")
    return named.select(*SALE, *more)


def with_one_key_per_start(facts: list[DataFrame], versions: DataFrame, key: str, natural_key: str) -> list[DataFrame]:
    """The facts with the smallest ``key`` among versions that have the same natural key and start.

    Versions share a start only where two batches landed on one day, so few keys are looked up."""
    alike = Window.partitionBy(natural_key, "start_date")
    first = versions.select(key, F.min(key).over(alike).alias("_first")).where(F.col(key) != F.col("_first"))
    first = materialize_table(first, "versions-alike")
    return [f.join(first, key, "left").withColumn(key, F.coalesce("_first", key)).drop("_first") for f in facts]


def _checksums(sales: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Number of rows and sum of their hashes for each year and bucket, in any order of the rows."""
    total = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    return sales.groupBy("year", "bucket").agg(F.struct(F.count("*"), total).alias(name))


def sale_differences(first: DataFrame, second: DataFrame, columns: list[str] = SALE) -> DataFrame:
    """Sales that the copies don't hold equally often, with ``first_rows`` and ``second_rows``; ``columns`` make a sale.

    Only the checksums of all buckets are compared; rows are counted one by one in buckets where these differ.
    """
    bucket = {"year": F.expr("order_date_key div 10000"), "bucket": F.pmod(F.xxhash64("order_number"), F.lit(BUCKETS))}
    first, second = first.withColumns(bucket), second.withColumns(bucket)
    sums = _checksums(first, "one", columns).join(_checksums(second, "other", columns), ["year", "bucket"], "full")
    differing = F.broadcast(materialize_table(sums.where("not (one <=> other)").select("year", "bucket"), "differing-buckets"))  # years times BUCKETS at most
    both = first.withColumn("copy", F.lit(1)).unionByName(second.withColumn("copy", F.lit(2)))
    counted = both.join(differing, ["year", "bucket"], "left_semi").groupBy(*columns).agg(
        F.count_if(F.col("copy") == 1).alias("first_rows"), F.count_if(F.col("copy") == 2).alias("second_rows")
    )
    return counted.where("first_rows != second_rows")


def compare_marts_by_checksum(spark: SparkSession, source: str) -> DataFrame:
    """Sales that differ between the fact as incremental loads leave it and as a full rebuild makes it.

    Both refer to the same dimensions, so they are compared by surrogate keys and only what differs is named."""
    land = FA.Landing.from_warehouse(reader(spark, source))
    dims = FA.Dimensions.build(land)
    rebuilt = FA.rebuilt_sales(land, dims)[0].where("eligible")
    copies = [sales.select(*KEYED_SALE) for sales in (FA.incremental_load(land, dims).loaded(), FA.shape_fact(rebuilt))]
    copies = with_one_key_per_start(copies, dims.customers, "customer_key", "customerid_nk")
    copies = with_one_key_per_start(copies, dims.suppliers, "supplier_key", "supplierid_nk")
    return natural_sales(sale_differences(*copies, KEYED_SALE), dims, "first_rows", "second_rows")
