"""Idempotent snapshot sinks for ``foreachBatch``.

Each micro-batch writes the table's next state to ``<path>/v=<batch_id>``. Spark re-runs an
unfinished micro-batch with the same id and data after a restart, so rewriting that folder
is idempotent; readers take the highest version whose write completed (``_SUCCESS``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Completed versions under ``path``, ascending."""
    jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("v="):
            done = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                out.append(int(name[2:]))
    return sorted(out)


def read_version(spark: SparkSession, path: str, before: int | None = None, schema=None) -> DataFrame | None:
    """The newest completed version (below ``before`` when given), or None."""
    versions = [v for v in committed_versions(spark, path) if before is None or v < before]
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{path}/v={versions[-1]}")


def write_version(df: DataFrame, path: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/v={version}")
