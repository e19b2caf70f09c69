"""Streams give the batch answer however they are cut; CSV extracts round-trip exactly."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from starloom.jobs.tables import CUSTOMER_EXTRACT_COLUMNS, import_customer_csv
from starloom.plans.facts import Landing, incremental_load
from starloom.sources.files import write_csv
from starloom.sources.landing import Warehouse, batch_ids
from starloom.streaming.sales import run_fact_stream


def _lay_out(df, folder, ids, chunks):
    for i, b in enumerate(ids):
        df.where(F.col("etl_execution") == b).repartition(chunks).write.parquet(f"{folder}/{i:04d}")


def test_csv_extract_round_trip_keeps_values(spark):
    # made-up customer rows with commas, quotes, line breaks, padding and empty values
    rows = [
        ("AAAAA", "Acme, Inc.", 'Said "hi"', "line1\nline2", "  lead", "trail  ", None, "", "Ñandú", "1", None),
        ("BBBBB", "Plain", None, None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CUSTOMER_EXTRACT_COLUMNS))
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "extract")
    write_csv(df, folder)
    back = {r["customer_id"]: r.asDict() for r in import_customer_csv(spark, folder).collect()}
    first = back["AAAAA"]
    assert first["company_name"] == "Acme, Inc." and first["contact_name"] == 'Said "hi"'
    assert first["contact_title"] == "line1\nline2" and first["address"] == "  lead" and first["city"] == "trail  "
    assert first["region"] is None and first["postal_code"] is None and first["country"] == "Ñandú"
    assert back["BBBBB"]["contact_name"] is None


def test_fact_stream_equals_incremental_load_with_restart(spark, data_dir):
    # The session's own overwrite mode must not matter, nor that batches arrive in parts.
    wh = Warehouse(spark, source=os.path.join(data_dir, "odd"))
    landing = Landing.from_warehouse(wh)
    o_ids, l_ids = batch_ids(landing.orders), batch_ids(landing.lines)
    o_src, l_src, root = (tempfile.mkdtemp(prefix=p) for p in ("fo-", "fl-", "froot-"))
    half = len(o_ids) // 2

    def run():
        return run_fact_stream(spark, f"{o_src}/*", f"{l_src}/*", landing.orders.schema, landing.lines.schema, landing, root, max_files_per_trigger=3)

    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        _lay_out(landing.orders, o_src, o_ids[:half], 2)
        _lay_out(landing.lines, l_src, l_ids[:half], 2)
        run()
        for df, folder, ids in ((landing.orders, o_src, o_ids), (landing.lines, l_src, l_ids)):
            for i, b in enumerate(ids[half:], half):
                df.where(F.col("etl_execution") == b).repartition(2).write.parquet(f"{folder}/{i:04d}")
        got = run()
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    load = incremental_load(landing)
    expected = load.fact().select(*got.columns)
    assert got.count() == expected.count() > 0
    assert got.drop("fact_sales_key").exceptAll(expected.drop("fact_sales_key")).count() == 0
    assert got.select("fact_sales_key").distinct().count() == got.count()
    rejects = spark.read.parquet(f"{root}/fact_sales_rejects").drop("round_rank")
    assert rejects.count() == load.rejects().count() > 0
    assert rejects.exceptAll(load.rejects()).count() == 0
