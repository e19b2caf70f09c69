"""Shared wiring for jobs: warehouses over a source folder, default run clock, latest batches."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import fresh_dir
from starloom.sources.landing import Warehouse, latest_batch

#: Load time used when a job is not given one: the next yearly landing round after the
#: landed history (landing rounds run early on the 2nd of January).
DEFAULT_LOAD_TIME = dt.datetime(2026, 1, 2, 3, 0, 0)
#: Reference date for age and tenure calculations when none is given.
DEFAULT_AS_OF = dt.date(2025, 1, 1)


def reader(spark: SparkSession, source: str) -> Warehouse:
    """A read-only warehouse over a folder of landed extracts."""
    return Warehouse(spark, source=source)


def writer(spark: SparkSession, source: str | None, root: str | None = None) -> Warehouse:
    """A warehouse over ``source`` that writes under ``root`` (a fresh work folder if None)."""
    return Warehouse(spark, root=root or fresh_dir(spark, "mart"), source=source)


def latest(wh: Warehouse, table: str) -> DataFrame:
    return latest_batch(wh.landing(table))


def lit_ts(value: dt.datetime) -> F.Column:
    """A timestamp_ntz literal that does not depend on any time zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def run_in_order(
    flows: list[tuple[str, Callable[[], tuple]]], finished: dict[str, tuple] | None = None, record: Callable[[str, tuple], None] | None = None
) -> list[tuple[str, tuple]]:
    """Run named flows one after another; stop at the first that fails and log its error.

    Returns each flow's name and result. Flows in ``finished`` don't run again; ``record`` is called after each
    of the others.
    """
    done = []
    for name, run in flows:
        if finished and name in finished:
            done.append((name, finished[name]))
            continue
        try:
            result = run()
        except Exception:
            logging.getLogger(__name__).exception("%s failed, later flows do not run", name)
            break
        if record:
            record(name, result)
        done.append((name, result))
    return done
