"""Table jobs: CSV import, materialised query results and saved views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.jobs.common import latest, reader, writer
from starloom.sources.files import read_csv, read_csv_with_rejects, string_schema
from starloom.session import materialize_table
from starloom.sources.landing import Warehouse, without_stamps, with_batch_rank

CUSTOMER_EXTRACT_COLUMNS = [
    "customer_id",
    "company_name",
    "contact_name",
    "contact_title",
    "address",
    "city",
    "region",
    "postal_code",
    "country",
    "phone",
    "fax",
]


def import_customer_csv(spark: SparkSession, path: str) -> DataFrame:
    """Import a customer CSV extract with a header, all columns text, empty fields NULL."""
    return read_csv(spark, path, string_schema(CUSTOMER_EXTRACT_COLUMNS))


def import_customer_csv_with_rejects(wh: Warehouse, path: str) -> DataFrame:
    """Import a customer CSV extract whose malformed lines are kept in a table of their own.

    Returns all lines; ``bad_line`` holds the text of a malformed one. The files are parsed once.
    """
    parsed = materialize_table(read_csv_with_rejects(wh.spark, path, string_schema(CUSTOMER_EXTRACT_COLUMNS)), "parsed-csv")
    parsed.where("bad_line is not null").select("bad_line").write.mode("append").parquet(wh.path("tables", "customer_csv_rejects"))
    return parsed


def create_table_as(df: DataFrame, path: str) -> DataFrame:
    """Materialise ``df`` as a new Parquet table at ``path``; fails if it exists, leaving the
    existing table as it was."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def snapshot_table_as(spark: SparkSession, source: str, country: str = "Nyhal", root: str | None = None) -> DataFrame:
    """Materialise the newest customers of one country as a new table."""
    c = latest(reader(spark, source), "land_customers")
    query = c.where(F.col("country") == F.lit(country)).select("customer_id", "company_name", "city", "country")
    return create_table_as(query, writer(spark, source, root).path("tables", "customers_snapshot"))


def compact_snapshots(landed: DataFrame) -> DataFrame:
    """One row per source row and longest unbroken run of batches that hold it equally often.

    ``copies`` is how often each of these batches holds it, ``first_execution`` and ``last_execution`` are the
    first and last of them. Taking each row ``copies`` times where its run includes a batch gives that batch back.
    """
    columns = without_stamps(landed).columns
    counted = with_batch_rank(landed).groupBy(*columns, "etl_execution", "batch_rank").agg(F.count("*").alias("copies"))
    # Batches in a row have ranks that rise as their positions do; a gap or another number of copies ends a run.
    position = F.row_number().over(Window.partitionBy(*columns, "copies").orderBy("batch_rank"))
    runs = counted.withColumn("run", F.col("batch_rank") - position).groupBy(*columns, "copies", "run")
    return runs.agg(F.min("etl_execution").alias("first_execution"), F.max("etl_execution").alias("last_execution")).drop("run")


def compact_customer_landing(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Write the customer snapshots as one row per unchanged stretch; the landing table stays as it is."""
    compacted = compact_snapshots(reader(spark, source).landing("land_customers"))
    return create_table_as(compacted, writer(spark, source, root).path("tables", "customers_compacted"))


def current_customers_view(spark: SparkSession, source: str, view: str = "current_customers") -> DataFrame:
    """Create or replace a view of the newest customer batch (default region), then query it.

    The newest batch is chosen inside the view, so a batch landed later changes its rows."""
    reader(spark, source).landing("land_customers").createOrReplaceTempView("land_customers")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {view} AS "
        "SELECT customer_id, company_name, city, country, coalesce(region, 'SR') AS region "
        "FROM land_customers WHERE etl_execution = (SELECT max(etl_execution) FROM land_customers)"
    )
    return spark.table(view)


# -- reference SQL (DuckDB dialect) -----------------------------------------------------------------
SNAPSHOT_TABLE_AS_SQL = """
SELECT customer_id, company_name, city, country FROM land_customers
WHERE etl_execution = (SELECT max(etl_execution) FROM land_customers) AND country = 'Nyhal'
"""

CURRENT_CUSTOMERS_VIEW_SQL = """
SELECT customer_id, company_name, city, country, coalesce(region, 'SR') AS region FROM land_customers
WHERE etl_execution = (SELECT max(etl_execution) FROM land_customers)
"""

COMPACT_CUSTOMER_LANDING_SQL = f"""
WITH batches AS (SELECT etl_execution, row_number() OVER (ORDER BY etl_execution) AS k FROM land_customers GROUP BY 1),
     counted AS (SELECT * EXCLUDE (etl_load), count(*) AS copies FROM land_customers GROUP BY ALL),
     runs AS (SELECT *, k - row_number() OVER (PARTITION BY {", ".join(CUSTOMER_EXTRACT_COLUMNS)}, copies ORDER BY k) AS run
              FROM counted JOIN batches USING (etl_execution))
SELECT {", ".join(CUSTOMER_EXTRACT_COLUMNS)}, copies, min(etl_execution) AS first_execution, max(etl_execution) AS last_execution
FROM runs GROUP BY {", ".join(CUSTOMER_EXTRACT_COLUMNS)}, copies, run
"""
