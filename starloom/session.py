"""Session construction and the shared work area used for lineage cuts and job outputs."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

#: Settings every job in the library relies on: ANSI arithmetic (overflow fails instead of
#: wrapping), adaptive execution for runtime coalescing and skew splitting, UTC session clock.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "starloom", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and job outputs: the session's ``spark.checkpoint.dir``.

    Where it is unset, a local session uses its warehouse directory. On a cluster that could be a disk
    which other machines don't see, so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/") + "/_starloom_work"
        spark.conf.set("spark.checkpoint.dir", root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the work root for one job run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint directory."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_table(df: DataFrame, label: str = "stage") -> DataFrame:
    """Cut lineage by writing ``df`` as Parquet in a fresh folder of the shared work area and
    reading it back (for plans the checkpoint path cannot rewrite, such as unions of
    checkpointed frames)."""
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def local_user() -> str:
    """User name recorded in the run log."""
    return os.environ.get("USER") or os.environ.get("USERNAME") or "unknown"


def local_machine() -> str:
    """Host name recorded in the run log."""
    return os.uname().nodename if hasattr(os, "uname") else "unknown"


def run_together(*steps: Callable[[], T]) -> list[T]:
    """Results of steps that don't depend on each other, whose Spark jobs run side by side.

    Small jobs then fill cores that a single one leaves idle. The first error is raised.
    """
    in_thread = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(steps)) as pool:
        return [f.result() for f in [pool.submit(in_thread(step)) for step in steps]]
