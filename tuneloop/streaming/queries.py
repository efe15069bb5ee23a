"""Streaming jobs over the execution and snapshot feeds.

Each stream upserts into a day-partitioned table through ``foreachBatch``.
Rows are replaced by key, so a micro-batch that is replayed after a failure
rewrites the same rows instead of adding them twice, and the checkpoint
carries the watermark, the deduplication state and the aggregation state
across restarts.

Time windows reach their store once, when the watermark has passed their end; until
then they are state. A feed that ends, such as a backfill, never moves the watermark past its
last windows, so ``close_feed`` puts a marker behind its last row that does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tuneloop import schemas
from tuneloop.functions.time import instant_to_ntz, ntz_to_instant, ts_lit

FLUSH = {"processingTime": "900 seconds"}
END_OF_TIME = dt.datetime(9999, 1, 1)


def close_feed(spark: SparkSession, folder: str) -> None:
    """End a feed of executions: write the row that lets every open window pass, as a new folder ``folder``.

    The row has a time far ahead and no execution_id; it is never counted. It must be
    the last one the stream reads, because every row behind it is late.
    """
    last = {"executed_at": END_OF_TIME, "ingested_at": END_OF_TIME}
    row = tuple(last.get(f.name) for f in schemas.QUERY_EXECUTIONS.fields)
    spark.createDataFrame([row], schemas.QUERY_EXECUTIONS).coalesce(1).write.parquet(folder)


def _deduplicated(stream: DataFrame, lateness: str) -> DataFrame:
    """Executions with an event-time watermark, each execution_id once.

    Copies of an execution share executed_at, so the deduplication state for
    an id is dropped once the watermark passes it; a copy arriving later than
    that is behind the watermark and is dropped as late. The marker of a closed feed
    goes after it has moved the watermark: the condition names the event time, which
    keeps Spark from filtering before that.
    """
    closing = F.col("execution_id").isNull() & (F.col("_event") >= ntz_to_instant(ts_lit(END_OF_TIME)))
    return (stream.withColumn("_event", ntz_to_instant(F.col("executed_at")))
            .withWatermark("_event", lateness).filter(~closing)
            .dropDuplicates(["execution_id", "_event"]))


def interval_stats_stream(stream: DataFrame, minutes: int = 15, lateness: str = "30 minutes") -> DataFrame:
    """15-minute statistics per query and plan, maintained from the execution stream.

    Windows are tumbling on executed_at (read as UTC), so they start at the
    same boundaries as the batch statistics.
    """
    agg = (_deduplicated(stream, lateness)
           .groupBy("database_id", "query_id", "plan_id", F.window("_event", f"{int(minutes)} minutes"))
           .agg(F.count(F.lit(1)).alias("executions"),
                F.sum("duration_us").alias("total_duration_us"),
                F.sum("cpu_us").alias("total_cpu_us"),
                F.sum("logical_reads").alias("total_logical_reads"),
                F.sum("rows_written").alias("rows_written")))
    start = instant_to_ntz(F.col("window.start"))
    return agg.select("database_id", "query_id", "plan_id", start.alias("interval_start"),
                      F.to_date(start).alias("day"), "executions", "total_duration_us", "total_cpu_us",
                      "total_logical_reads", "rows_written")


def _start(out: DataFrame, sink, checkpoint: str, trigger: dict | None, mode: str) -> StreamingQuery:
    return (out.writeStream.outputMode(mode).foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or FLUSH)).start())


def hourly_totals_stream(stream: DataFrame, lateness: str = "30 minutes") -> DataFrame:
    """Summed duration and executions per query and hour, from the execution stream."""
    agg = (_deduplicated(stream, lateness)
           .groupBy("database_id", "query_id", F.window("_event", "1 hour"))
           .agg(F.sum("duration_us").alias("total_duration_us"), F.count(F.lit(1)).alias("executions")))
    start = instant_to_ntz(F.col("window.start"))
    return agg.select("database_id", "query_id", start.alias("hour_start"), F.to_date(start).alias("day"),
                      "total_duration_us", "executions")


def top_queries_per_hour(totals: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` costliest queries of each database and hour, ties to the lower query_id."""
    from pyspark.sql import Window
    w = Window.partitionBy("database_id", "hour_start").orderBy(F.col("total_duration_us").desc(),
                                                                 F.col("query_id").asc())
    return (totals.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("database_id", "hour_start", "rank", "query_id", "total_duration_us", "executions"))


_USAGE_STATE = "last_us long, last_reads long, last_writes long, day int, day_reads long, day_writes long"
_USAGE_OUT = "database_id long, index_name string, table_name string, day_no int, reads long, writes long"


def _usage_update(key, batches, state):
    """Per index: deltas of each new snapshot against the last one seen, summed per day.

    The state holds the last counters and the running totals of the current
    day, so every emitted row is the day's total so far and replaying a batch
    reproduces it.
    """
    import pandas as pd

    rows = pd.concat(list(batches)).sort_values("captured_us").drop_duplicates("captured_us")
    if state.exists:
        last_us, last_r, last_w, day, day_r, day_w = state.get
    else:
        last_us = last_r = last_w = day = None
        day_r = day_w = 0
    out = {}
    table = None
    for r in rows.itertuples(index=False):
        if last_us is not None and r.captured_us <= last_us:
            continue
        if last_us is None:
            dr = dw = 0
        else:
            dr = r.reads if r.reads < last_r else r.reads - last_r
            dw = r.writes if r.writes < last_w else r.writes - last_w
        if r.day_no != day:
            day, day_r, day_w = r.day_no, 0, 0
        day_r, day_w = day_r + int(dr), day_w + int(dw)
        last_us, last_r, last_w = int(r.captured_us), int(r.reads), int(r.writes)
        table = r.table_name
        out[day] = (day_r, day_w, table)
    if last_us is not None:
        state.update((last_us, last_r, last_w, day, day_r, day_w))
    yield pd.DataFrame([{"database_id": key[0], "index_name": key[1], "table_name": t, "day_no": d,
                         "reads": a, "writes": b} for d, (a, b, t) in out.items()],
                       columns=["database_id", "index_name", "table_name", "day_no", "reads", "writes"])


def index_usage_stream(stream: DataFrame) -> DataFrame:
    """Daily reads and writes per index from the snapshot stream, handling counter restarts."""
    from pyspark.sql.streaming.state import GroupStateTimeout
    from tuneloop.functions.time import epoch_micros
    s = stream.select("database_id", "index_name", "table_name",
                      epoch_micros(F.col("captured_at")).alias("captured_us"),
                      F.datediff(F.to_date("captured_at"), F.lit("1970-01-01").cast("date")).alias("day_no"),
                      "reads", "writes")
    out = s.groupBy("database_id", "index_name").applyInPandasWithState(
        _usage_update, _USAGE_OUT, _USAGE_STATE, "update", GroupStateTimeout.NoTimeout)
    return out.select("database_id", "index_name", "table_name",
                      F.date_add(F.lit("1970-01-01").cast("date"), F.col("day_no")).alias("day"), "reads", "writes")
