"""Telemetry features: query executions rolled into statistics, and index and hint counters.

Every group, join and window includes ``database_id``, so one job serves a
whole fleet. Executions are deduplicated on execution_id first: that shuffle is
keyed on a uniformly spread id, so a hot query or database cannot skew it, and
the aggregations after it combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tuneloop.functions.counters import (counter_delta, with_counter_deltas,
                                         with_sparse_counter_delta)
from tuneloop.functions.time import days_before, epoch_hours, epoch_micros, floor_minutes, ts_lit

METRICS = ("duration_us", "cpu_us", "logical_reads")


def distinct_executions(executions: DataFrame, cols=None, where=None) -> DataFrame:
    """One row per execution_id; copies of a delivery are equal, so any one serves.

    ``where`` is applied before the deduplication (copies agree on every
    column, so the result is the same) so that it reaches the scan.
    """
    if where is not None:
        executions = executions.filter(where)
    if cols is not None:
        executions = executions.select(*dict.fromkeys(["execution_id", *cols]))
    return executions.dropDuplicates(["execution_id"])


def in_period(col: str, start=None, end=None):
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= ts_lit(start))
    if end is not None:
        cond = cond & (F.col(col) < ts_lit(end))
    return cond


def interval_stats(executions: DataFrame, minutes: int = 15) -> DataFrame:
    """Execution count and metric totals per query, plan and interval.

    An interval starts at executed_at floored to a ``minutes`` boundary from
    midnight; a row exactly on a boundary opens that interval. Sums skip nulls
    and are null only when every value is.
    """
    ex = distinct_executions(executions, ["database_id", "query_id", "plan_id", "executed_at",
                                          *METRICS, "rows_written"])
    return (ex.withColumn("interval_start", floor_minutes(F.col("executed_at"), minutes))
            .groupBy("database_id", "query_id", "plan_id", "interval_start")
            .agg(F.count(F.lit(1)).alias("executions"),
                 F.sum("duration_us").alias("total_duration_us"),
                 F.sum("cpu_us").alias("total_cpu_us"),
                 F.sum("logical_reads").alias("total_logical_reads"),
                 F.sum("rows_written").alias("rows_written"))
            .select("database_id", "query_id", "plan_id", "interval_start",
                    F.to_date("interval_start").alias("day"), "executions", "total_duration_us",
                    "total_cpu_us", "total_logical_reads", "rows_written"))


def daily_query_stats(executions: DataFrame, start=None, end=None) -> DataFrame:
    """Per database, query and day of ``[start, end)``: executions and metric totals.

    One deduplicating pass serves every per-query feature of a period: totals
    over the period and daily series both sum these rows, which are far fewer
    than the executions.
    """
    ex = distinct_executions(executions, ["database_id", "query_id", "executed_at", *METRICS, "rows_written"],
                             in_period("executed_at", start, end))
    return (ex.groupBy("database_id", "query_id", F.to_date("executed_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("executions"),
                 F.sum("duration_us").alias("total_duration_us"),
                 F.sum("cpu_us").alias("total_cpu_us"),
                 F.sum("logical_reads").alias("total_logical_reads"),
                 F.sum("rows_written").alias("rows_written")))


def apply_retention(stats: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Keep intervals starting at or after ``as_of - days``; the day filter prunes partitions."""
    cutoff = ts_lit(as_of) - F.make_dt_interval(days=F.lit(int(days)))
    return stats.filter((F.col("day") >= F.to_date(cutoff)) & (F.col("interval_start") >= cutoff))


def significant_queries(executions: DataFrame, min_executions: int = 30,
                        min_cpu_us: int = 100_000) -> DataFrame:
    """Queries reaching either capture threshold over all their plans."""
    ex = distinct_executions(executions, ["database_id", "query_id", "cpu_us"])
    return (ex.groupBy("database_id", "query_id")
            .agg(F.count(F.lit(1)).alias("executions"),
                 F.coalesce(F.sum("cpu_us"), F.lit(0)).cast("bigint").alias("total_cpu_us"))
            .filter((F.col("executions") >= min_executions) | (F.col("total_cpu_us") >= min_cpu_us)))


def query_totals(executions: DataFrame, start=None, end=None, metric: str = "duration_us") -> DataFrame:
    """Per database and query, all plans together: the metric's total and the execution count."""
    ex = distinct_executions(executions, ["database_id", "query_id", metric],
                             in_period("executed_at", start, end))
    return (ex.groupBy("database_id", "query_id")
            .agg(F.coalesce(F.sum(metric), F.lit(0)).cast("bigint").alias("total"),
                 F.count(F.lit(1)).alias("executions")))


def rank_within_database(df: DataFrame, order, k: int | None) -> DataFrame:
    """Number rows 1, 2, ... per database in ``order``; keep the first ``k``.

    With ``k`` set, Spark limits each database to its first ``k`` rows within
    every input partition before the shuffle, so a database with most of the
    rows still sends at most ``k`` rows per partition to its ranking task.
    """
    w = Window.partitionBy("database_id").orderBy(*order)
    out = df.withColumn("rank", F.row_number().over(w))
    return out.filter(F.col("rank") <= k) if k is not None else out


def top_queries(executions: DataFrame, start=None, end=None, metric: str = "duration_us",
                k: int = 10) -> DataFrame:
    """Costliest queries per database by a metric, with their share of the database's total."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")
    totals = query_totals(executions, start, end, metric)
    db_totals = totals.groupBy("database_id").agg(F.sum("total").alias("_db_total"))
    ranked = rank_within_database(totals, [F.col("total").desc(), F.col("query_id").asc()], k)
    share = F.try_divide(F.col("total").cast("double"), F.col("_db_total"))
    return (ranked.join(db_totals, "database_id")
            .select("database_id", "query_id", F.col("rank").cast("int"), "total", "executions", share.alias("share")))


def plan_history(executions: DataFrame) -> DataFrame:
    """First and last use, executions and average cost of each plan, and the plan it replaced.

    The replaced plan is the one of the same query with the latest first use
    strictly before this plan's, ties to the higher plan_id.
    """
    ex = distinct_executions(executions, ["database_id", "query_id", "plan_id", "executed_at", *METRICS])
    plans = (ex.groupBy("database_id", "query_id", "plan_id")
             .agg(F.min("executed_at").alias("first_seen"), F.max("executed_at").alias("last_seen"),
                  F.count(F.lit(1)).alias("executions"),
                  F.avg("duration_us").alias("avg_duration_us"),
                  F.avg("cpu_us").alias("avg_cpu_us"),
                  F.avg("logical_reads").alias("avg_logical_reads")))
    earlier = (Window.partitionBy("database_id", "query_id").orderBy("_first_us")
               .rangeBetween(Window.unboundedPreceding, -1))
    return (plans.withColumn("_first_us", epoch_micros(F.col("first_seen")))
            .withColumn("previous_plan_id",
                        F.max(F.struct("_first_us", "plan_id")).over(earlier)["plan_id"])
            .drop("_first_us"))


def plans_to_force(executions: DataFrame, as_of, recent_days: int = 7, threshold_pct: int = 20,
                   min_executions: int = 10) -> DataFrame:
    """Queries that now run on a slower plan than another they have used, and what returning to it saves.

    A query's current plan has the most executions in the last ``recent_days``. The plan
    to return to is the fastest other one, over its whole life, of those with
    ``min_executions`` at least. Ties go to the higher plan_id. Queries whose current plan is
    used less than that, or is slower by no more than ``threshold_pct`` percent, are left out.
    """
    ex = distinct_executions(executions, ["database_id", "query_id", "plan_id", "executed_at", "duration_us"],
                             in_period("executed_at", end=as_of))
    recent = F.col("executed_at") >= days_before(as_of, recent_days)
    plans = (ex.groupBy("database_id", "query_id", "plan_id")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("duration_us").alias("_us"),
                  F.count_if(recent).alias("_recent_n"), F.sum(F.when(recent, F.col("duration_us"))).alias("_recent_us")))
    query = Window.partitionBy("database_id", "query_id")
    used = F.when(F.col("_recent_n") > 0, F.struct("_recent_n", "plan_id", "_recent_us"))
    other = (F.col("plan_id") != F.col("_now.plan_id")) & (F.col("_n") >= min_executions)
    speed = F.struct((F.col("_us") / F.col("_n")).alias("us"), (-F.col("plan_id")).alias("plan"))
    found = (plans.withColumn("_now", F.max(used).over(query)).groupBy("database_id", "query_id")
             .agg(F.first("_now").alias("_now"), F.min(F.when(other, speed)).alias("_best")))
    return (found.select("database_id", "query_id", F.col("_now.plan_id").alias("current_plan_id"),
                         (-F.col("_best.plan")).alias("better_plan_id"), F.col("_now._recent_n").alias("recent_executions"),
                         (F.col("_now._recent_us") / F.col("_now._recent_n")).alias("current_avg_us"),
                         F.col("_best.us").alias("better_avg_us"))
            .filter((F.col("recent_executions") >= min_executions)
                    & (F.col("current_avg_us") * 100 > F.col("better_avg_us") * (100 + threshold_pct)))
            .withColumn("saving_us", F.col("recent_executions") * (F.col("current_avg_us") - F.col("better_avg_us"))))


def hint_features(hints: DataFrame, start=None, end=None) -> DataFrame:
    """Uses of each missing-index hint in ``[start, end)`` and its latest state in the period.

    Deltas are taken over the hint's whole history before the period filter,
    so the first snapshot in the period is measured against the one before it.
    """
    h = with_counter_deltas(hints, ["hint_id"], "captured_at", ["uses"])
    latest = F.max_by(F.struct("database_id", "query_id", "table_name", "equality_cols", "range_cols",
                               "include_cols", "impact_pct"), F.col("captured_at"))
    return (h.filter(in_period("captured_at", start, end))
            .groupBy("hint_id")
            .agg(F.coalesce(F.sum("delta_uses"), F.lit(0)).cast("bigint").alias("uses_in_period"),
                 latest.alias("_latest"))
            .select("hint_id", "_latest.database_id", "_latest.query_id", "_latest.table_name",
                    "_latest.equality_cols", "_latest.range_cols", "_latest.include_cols",
                    "uses_in_period", F.col("_latest.impact_pct").alias("latest_impact_pct")))


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.dropDuplicates(["database_id", "index_name", "captured_at"])


def index_usage(snapshots: DataFrame, start=None, end=None) -> DataFrame:
    """Reads and writes of each index in ``[start, end)`` from restarting running totals."""
    s = with_counter_deltas(distinct_snapshots(snapshots), ["database_id", "index_name"],
                            "captured_at", ["reads", "writes"])
    return (s.filter(in_period("captured_at", start, end))
            .groupBy("database_id", "index_name")
            .agg(F.max_by("table_name", "captured_at").alias("table_name"),
                 F.coalesce(F.sum("delta_reads"), F.lit(0)).cast("bigint").alias("reads"),
                 F.coalesce(F.sum("delta_writes"), F.lit(0)).cast("bigint").alias("writes"),
                 F.count(F.lit(1)).alias("snapshots"))
            .select("database_id", "table_name", "index_name", "reads", "writes", "snapshots"))


def index_health(snapshots: DataFrame, start=None, end=None) -> DataFrame:
    """Wait time in ``[start, end)`` and the latest size and fragmentation of each index."""
    s = with_sparse_counter_delta(distinct_snapshots(snapshots), ["database_id", "index_name"],
                                  "captured_at", "wait_ms", "delta_wait_ms")
    latest = F.max_by(F.struct("table_name", "size_bytes", "fragmentation_pct", "captured_at"),
                      F.col("captured_at"))
    return (s.filter(in_period("captured_at", start, end))
            .groupBy("database_id", "index_name")
            .agg(F.coalesce(F.sum("delta_wait_ms"), F.lit(0)).cast("bigint").alias("wait_ms"),
                 latest.alias("_l"))
            .select("database_id", F.col("_l.table_name").alias("table_name"), "index_name", "wait_ms",
                    F.col("_l.size_bytes").alias("size_bytes"),
                    F.col("_l.fragmentation_pct").alias("fragmentation_pct"),
                    F.col("_l.captured_at").alias("last_captured_at")))


def arrival_quality(executions: DataFrame, query_texts: DataFrame, late_minutes: int = 30) -> DataFrame:
    """Per database and day: rows, executions, repeats, late arrivals, missing metrics, unknown queries.

    Copies are counted while deduplicating; the per-execution flags are then
    summed per (database, day, query) before the join to the statement texts,
    so the join sees one row per query and day rather than one per execution.
    """
    late = F.col("ingested_at") > F.col("executed_at") + F.make_dt_interval(mins=F.lit(late_minutes))
    per_exec = (executions.groupBy("execution_id")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.any_value("database_id").alias("database_id"),
                     F.any_value("query_id").alias("query_id"),
                     F.any_value("executed_at").alias("executed_at"),
                     F.any_value("ingested_at").alias("ingested_at"),
                     F.any_value("cpu_us").alias("cpu_us"),
                     F.any_value("logical_reads").alias("logical_reads")))
    per_query = (per_exec.groupBy("database_id", F.to_date("executed_at").alias("day"), "query_id")
                 .agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("executions"),
                      F.count_if(late).alias("late_rows"),
                      F.count_if(F.col("cpu_us").isNull()).alias("null_cpu"),
                      F.count_if(F.col("logical_reads").isNull()).alias("null_reads")))
    known = query_texts.select("query_id").distinct().withColumn("_known", F.lit(True))
    return (per_query.join(known, "query_id", "left")
            .groupBy("database_id", "day")
            .agg(F.sum("row_count").cast("bigint").alias("row_count"),
                 F.sum("executions").cast("bigint").alias("executions"),
                 F.sum("late_rows").cast("bigint").alias("late_rows"),
                 F.sum("null_cpu").cast("bigint").alias("null_cpu"),
                 F.sum("null_reads").cast("bigint").alias("null_reads"),
                 F.sum(F.when(F.col("_known").isNull(), F.col("executions")).otherwise(0))
                 .cast("bigint").alias("unknown_query"))
            .withColumn("repeated_rows", F.col("row_count") - F.col("executions"))
            .select("database_id", "day", "row_count", "executions", "repeated_rows", "late_rows",
                    "null_cpu", "null_reads", "unknown_query"))


def latency_percentiles(executions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 duration per query and day from mergeable quantile sketches."""
    ex = distinct_executions(executions, ["database_id", "query_id", "executed_at", "duration_us"])
    q = F.percentile_approx("duration_us", [0.5, 0.95, 0.99], accuracy)
    return (ex.groupBy("database_id", "query_id", F.to_date("executed_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("executions"), q.alias("_q"))
            .select("database_id", "query_id", "day", "executions",
                    F.col("_q")[0].alias("p50_us"), F.col("_q")[1].alias("p95_us"),
                    F.col("_q")[2].alias("p99_us")))


def distinct_queries_per_day(executions: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct statements and plans per database and day, from HLL sketches.

    Repeated rows do not change a distinct count, so no deduplication shuffle
    is needed; the sketches combine map-side and are small in sparse mode, where
    small counts come out exact.
    """
    return (executions.groupBy("database_id", F.to_date("executed_at").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("query_id", lg_k)).alias("distinct_queries"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("plan_id", lg_k)).alias("distinct_plans")))


def heavy_hitter_queries(executions: DataFrame, phi: float = 0.01) -> DataFrame:
    """(database, query) pairs with at least ``phi`` of all executions in the fleet.

    Counts per pair are combined map-side after the deduplication, so a pair
    holding a third of all rows is still counted in parallel; the fleet total
    is a scalar subquery.
    """
    ex = distinct_executions(executions, ["database_id", "query_id"])
    counts = ex.groupBy("database_id", "query_id").agg(F.count(F.lit(1)).alias("estimated_executions"))
    total = counts.select(F.sum("estimated_executions")).scalar()
    return counts.filter(F.col("estimated_executions") >= total * F.lit(float(phi)))


def hourly_durations(executions: DataFrame) -> DataFrame:
    ex = distinct_executions(executions, ["database_id", "query_id", "executed_at", "duration_us"])
    return (ex.groupBy("database_id", "query_id", F.date_trunc("hour", "executed_at").alias("hour_start"))
            .agg(F.avg("duration_us").alias("avg_duration_us"), F.count(F.lit(1)).alias("executions"))
            .withColumn("hour_start", F.col("hour_start").cast("timestamp_ntz")))


def duration_anomalies(executions: DataFrame, baseline_hours: int = 168, min_hours: int = 24,
                       z_threshold: float = 3.0) -> DataFrame:
    """Hours in which a query's average duration is far above its own recent hours.

    The baseline is the query's active hours in the ``baseline_hours`` before
    the hour (a range frame over hour numbers, so idle hours do not count).
    """
    hourly = hourly_durations(executions).withColumn("_h", epoch_hours(F.col("hour_start")))
    w = (Window.partitionBy("database_id", "query_id").orderBy("_h")
         .rangeBetween(-int(baseline_hours), -1))
    scored = (hourly.withColumn("_n", F.count("avg_duration_us").over(w))
              .withColumn("baseline_mean_us", F.avg("avg_duration_us").over(w))
              .withColumn("baseline_std_us", F.stddev_pop("avg_duration_us").over(w))
              .filter((F.col("_n") >= min_hours) & (F.col("baseline_std_us") > 0))
              .withColumn("z", (F.col("avg_duration_us") - F.col("baseline_mean_us")) / F.col("baseline_std_us")))
    return (scored.filter(F.col("z") > z_threshold)
            .select("database_id", "query_id", "hour_start", "avg_duration_us", "baseline_mean_us",
                    "baseline_std_us", "z"))


def workload_mix(executions: DataFrame) -> DataFrame:
    """Daily read and write executions and durations per database; a write has rows_written > 0."""
    ex = distinct_executions(executions, ["database_id", "executed_at", "duration_us", "rows_written"])
    w = F.col("rows_written") > 0
    out = (ex.groupBy("database_id", F.to_date("executed_at").alias("day"))
           .agg(F.count_if(~w).alias("read_executions"), F.count_if(w).alias("write_executions"),
                F.coalesce(F.sum(F.when(~w, F.col("duration_us"))), F.lit(0)).cast("bigint").alias("read_duration_us"),
                F.coalesce(F.sum(F.when(w, F.col("duration_us"))), F.lit(0)).cast("bigint").alias("write_duration_us"),
                F.coalesce(F.sum("rows_written"), F.lit(0)).cast("bigint").alias("rows_written")))
    total = F.col("read_duration_us") + F.col("write_duration_us")
    return out.withColumn("write_share_pct", F.try_divide(100.0 * F.col("write_duration_us"), total))


def daily_summary(executions: DataFrame) -> DataFrame:
    """Dashboard feed: executions, distinct queries, totals and average duration per database and day."""
    ex = distinct_executions(executions, ["database_id", "query_id", "executed_at", *METRICS])
    return (ex.groupBy("database_id", F.to_date("executed_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("executions"),
                 F.count_distinct("query_id").alias("distinct_queries"),
                 F.sum("duration_us").alias("total_duration_us"),
                 F.sum("cpu_us").alias("total_cpu_us"),
                 F.sum("logical_reads").alias("total_logical_reads"))
            .withColumn("avg_duration_us", F.col("total_duration_us") / F.col("executions")))
