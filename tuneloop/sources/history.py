"""Daily workload history, kept beyond the retention of the 15-minute statistics.

Archiving moves expired statistics from the feature store to the history: they are
added up by day and stored as a new batch, and only then removed from the feature store.

A batch lies in a folder named for the time up to which it archives, and counts once
its files are complete. That is the commit record: the latest such time says which
intervals the history holds. A run that failed before the commit left nothing that is
read, and a run that failed after it finds nothing more to add and removes what is left.
A day that was archived in parts has a row in each of their batches, which readers add up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneloop import schemas
from tuneloop.functions.time import ts_lit
from tuneloop.sources.feature_store import read_store, write_feature_store
from tuneloop.sources.versions import latest_version, list_dirs, write_version

DAY_KEYS = ["database_id", "query_id", "plan_id", "day"]
TOTALS = ["executions", "total_duration_us", "total_cpu_us", "total_logical_reads", "rows_written"]
UNTIL, STAMP = "until=", "%Y%m%dT%H%M%S%f"


def _batches(spark: SparkSession, history: str) -> dict[dt.datetime, str]:
    """The complete batches by the time up to which they archive."""
    names = {d.rsplit("/", 1)[-1]: latest_version(spark, d) for d in list_dirs(spark, history)}
    return {dt.datetime.strptime(name[len(UNTIL):], STAMP): path for name, path in names.items()
            if name.startswith(UNTIL) and path}


def _by_day(stats: DataFrame) -> DataFrame:
    return stats.groupBy(*DAY_KEYS).agg(*[F.sum(c).alias(c) for c in TOTALS])


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """The history: one row per database, query, plan and day; empty when nothing was archived."""
    paths = sorted(_batches(spark, history).values())
    if not paths:
        return spark.createDataFrame([], schemas.DAILY_HISTORY)
    return _by_day(spark.read.schema(schemas.DAILY_HISTORY).parquet(*paths))


def archive_expired(spark: SparkSession, store: str, history: str, until: dt.datetime) -> None:
    """Move the statistics of all intervals that start before ``until`` from ``store`` to ``history``.

    May be repeated at any time, also after a failure, and with times in the middle of a
    day; one run at a time. An interval is archived once: statistics loaded
    again for one that is in the history already are removed without being counted again.
    """
    done = max(_batches(spark, history), default=dt.datetime.min)
    expired = (F.col("day") <= F.lit(until.date())) & (F.col("interval_start") < ts_lit(until))
    if until > done:
        new = expired
        if done > dt.datetime.min:
            new = new & (F.col("day") >= F.lit(done.date())) & (F.col("interval_start") >= ts_lit(done))
        write_version(_by_day(read_store(spark, store).filter(new)), f"{history.rstrip('/')}/{UNTIL}{until.strftime(STAMP)}")
    write_feature_store(spark, store, spark.createDataFrame([], schemas.INTERVAL_STATS), replace=expired)
