"""Telemetry jobs: each reads the exports under ``root`` and returns a DataFrame.

The telemetry span is ``[SPAN_START, SPAN_END)``; the evaluation period of
index counters and hints is its second half.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneloop.functions.time import days_before, ts_lit, whole_intervals
from tuneloop.operators import forecast as fc
from tuneloop.operators import telemetry as tm
from tuneloop.session import new_path
from tuneloop.sources import feature_store as fs
from tuneloop.sources import history as hist
from tuneloop.sources.tables import read_telemetry, scan_table, table_path

SPAN_START = "2025-11-01 00:00:00"
SPAN_END = "2025-12-01 00:00:00"
PERIOD_START = "2025-11-16 00:00:00"
AS_OF = SPAN_END


def _executions(spark, root):
    return scan_table(spark, root, "query_executions")


def collect_telemetry(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END,
                      store: str | None = None) -> DataFrame:
    """Pull one window of executions, roll it into 15-minute statistics and upsert it into the store.

    The window is widened to whole intervals. Intervals starting in it replace what the store held for them;
    other intervals of the same days are kept. Returns the store's rows for
    the window.
    """
    store = store or new_path(spark, "feature_store")
    start, end = whole_intervals(start, end)
    executions = read_telemetry(spark, table_path(root, "query_executions"), start, end)
    stats = tm.interval_stats(executions)
    days = (F.col("day") >= F.to_date(ts_lit(start))) & (F.col("day") <= F.to_date(ts_lit(end)))
    window = days & (F.col("interval_start") >= ts_lit(start)) & (F.col("interval_start") < ts_lit(end))
    fs.write_feature_store(spark, store, stats, replace=window)
    return fs.read_store(spark, store).filter(window)


def repair_late_intervals(spark: SparkSession, root: str, store: str | None = None,
                          late_minutes: int = 30) -> DataFrame:
    """Recompute the store's days that received executions later than the stream's lateness bound.

    Each affected day is rebuilt from all of its executions and its hours are
    overwritten; other days are neither returned nor rewritten.
    """
    store = store or new_path(spark, "feature_store")
    executions = _executions(spark, root)
    late = F.col("ingested_at") > F.col("executed_at") + F.make_dt_interval(mins=F.lit(int(late_minutes)))
    days = executions.filter(late).select(F.to_date("executed_at").alias("day")).distinct()
    affected = executions.join(days, F.to_date(executions["executed_at"]) == days["day"], "left_semi")
    fs.replace_days(spark, store, tm.interval_stats(affected))
    stored = fs.read_store(spark, store)
    return stored.join(days, "day", "left_semi").select(*stored.columns)


def apply_retention(spark: SparkSession, root: str, as_of=AS_OF, days: int = 14) -> DataFrame:
    """The statistics still kept on ``as_of``; older executions are not read."""
    recent = _executions(spark, root).filter(F.col("executed_at") >= days_before(as_of, days))
    return tm.apply_retention(tm.interval_stats(recent), as_of, days)


def archive_history(spark: SparkSession, root: str, as_of: str | dt.datetime = AS_OF, days: int = 14,
                    store: str | None = None, history: str | None = None) -> DataFrame:
    """Move statistics older than ``days`` from the feature store to the daily history; returns the history.

    Without a ``store``, a new one is loaded from all executions first.
    """
    if store is None:
        store = new_path(spark, "feature_store")
        fs.write_feature_store(spark, store, tm.interval_stats(_executions(spark, root)))
    history = history or new_path(spark, "history")
    until = dt.datetime.fromisoformat(str(as_of)) - dt.timedelta(days=days)
    hist.archive_expired(spark, store, history, until)
    return hist.read_history(spark, history)


def significant_queries(spark: SparkSession, root: str, min_executions: int = 30,
                        min_cpu_us: int = 100_000) -> DataFrame:
    return tm.significant_queries(_executions(spark, root), min_executions, min_cpu_us)


def top_queries(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END,
                metric: str = "duration_us", k: int = 10) -> DataFrame:
    return tm.top_queries(_executions(spark, root), start, end, metric, k)


def plan_history(spark: SparkSession, root: str) -> DataFrame:
    return tm.plan_history(_executions(spark, root))


def plans_to_force(spark: SparkSession, root: str, as_of=AS_OF, recent_days: int = 7, threshold_pct: int = 20,
                   min_executions: int = 10) -> DataFrame:
    return tm.plans_to_force(_executions(spark, root), as_of, recent_days, threshold_pct, min_executions)


def hint_features(spark: SparkSession, root: str, start=PERIOD_START, end=SPAN_END) -> DataFrame:
    return tm.hint_features(scan_table(spark, root, "index_hints"), start, end)


def index_usage(spark: SparkSession, root: str, start=PERIOD_START, end=SPAN_END) -> DataFrame:
    return tm.index_usage(scan_table(spark, root, "index_snapshots"), start, end)


def index_health(spark: SparkSession, root: str, start=PERIOD_START, end=SPAN_END) -> DataFrame:
    return tm.index_health(scan_table(spark, root, "index_snapshots"), start, end)


def telemetry_arrival_quality(spark: SparkSession, root: str, late_minutes: int = 30) -> DataFrame:
    return tm.arrival_quality(_executions(spark, root), scan_table(spark, root, "query_texts"), late_minutes)


def latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return tm.latency_percentiles(_executions(spark, root))


def distinct_queries_per_day(spark: SparkSession, root: str) -> DataFrame:
    return tm.distinct_queries_per_day(_executions(spark, root))


def heavy_hitter_queries(spark: SparkSession, root: str, phi: float = 0.01) -> DataFrame:
    return tm.heavy_hitter_queries(_executions(spark, root), phi)


def duration_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return tm.duration_anomalies(_executions(spark, root))


def workload_mix(spark: SparkSession, root: str) -> DataFrame:
    return tm.workload_mix(_executions(spark, root))


def daily_database_summary(spark: SparkSession, root: str) -> DataFrame:
    return tm.daily_summary(_executions(spark, root))


def forecast_hot_queries(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END,
                         horizon_days: int = 1, k: int = 10) -> DataFrame:
    return fc.forecast_hot_queries(_executions(spark, root), start, end, horizon_days, k)


def forecast_database_load(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END,
                           horizon_days: int = 7) -> DataFrame:
    return fc.forecast_database_load(_executions(spark, root), start, end, horizon_days)


DISTINCT_EXECUTIONS_SQL = "SELECT DISTINCT ON (execution_id) * FROM query_executions"

PLANS_TO_FORCE_SQL = f"""
WITH runs AS (SELECT *, executed_at >= TIMESTAMP '2025-11-24' AS recent FROM ({DISTINCT_EXECUTIONS_SQL})
              WHERE executed_at < TIMESTAMP '2025-12-01'),
plans AS (SELECT database_id, query_id, plan_id, count(*) AS n, sum(duration_us) / count(*) AS avg_us,
                 count(*) FILTER (WHERE recent) AS recent_n,
                 sum(duration_us) FILTER (WHERE recent) / count(*) FILTER (WHERE recent) AS recent_us
          FROM runs GROUP BY ALL),
current_plan AS (SELECT * FROM plans WHERE recent_n > 0
                 QUALIFY row_number() OVER (PARTITION BY database_id, query_id ORDER BY recent_n DESC, plan_id DESC) = 1),
better AS (SELECT p.* FROM plans p JOIN current_plan c USING (database_id, query_id)
           WHERE p.plan_id <> c.plan_id AND p.n >= 10
           QUALIFY row_number() OVER (PARTITION BY database_id, query_id ORDER BY p.avg_us, p.plan_id DESC) = 1)
SELECT database_id, query_id, c.plan_id, b.plan_id, c.recent_n, c.recent_us, b.avg_us, c.recent_n * (c.recent_us - b.avg_us)
FROM current_plan c JOIN better b USING (database_id, query_id)
WHERE c.recent_n >= 10 AND c.recent_us > b.avg_us * 1.2
"""

INTERVAL_STATS_SQL = f"""
SELECT database_id, query_id, plan_id, time_bucket(INTERVAL 15 MINUTE, executed_at) AS interval_start,
       time_bucket(INTERVAL 15 MINUTE, executed_at)::DATE AS day,
       count(*)::BIGINT AS executions, sum(duration_us)::BIGINT AS total_duration_us,
       sum(cpu_us)::BIGINT AS total_cpu_us, sum(logical_reads)::BIGINT AS total_logical_reads,
       sum(rows_written)::BIGINT AS rows_written
FROM ({DISTINCT_EXECUTIONS_SQL}) GROUP BY ALL
"""

COLLECT_TELEMETRY_SQL = f"""
SELECT * FROM ({INTERVAL_STATS_SQL})
WHERE interval_start >= TIMESTAMP '2025-11-01' AND interval_start < TIMESTAMP '2025-12-01'
"""

REPAIR_LATE_INTERVALS_SQL = f"""
SELECT * FROM ({INTERVAL_STATS_SQL})
WHERE day IN (SELECT DISTINCT executed_at::DATE FROM query_executions
              WHERE ingested_at > executed_at + INTERVAL 30 MINUTE)
"""

APPLY_RETENTION_SQL = f"""
SELECT * FROM ({INTERVAL_STATS_SQL})
WHERE interval_start >= TIMESTAMP '2025-12-01' - INTERVAL 14 DAY
"""

SIGNIFICANT_QUERIES_SQL = f"""
SELECT database_id, query_id, count(*)::BIGINT AS executions, coalesce(sum(cpu_us), 0)::BIGINT AS total_cpu_us
FROM ({DISTINCT_EXECUTIONS_SQL}) GROUP BY ALL
HAVING count(*) >= 30 OR coalesce(sum(cpu_us), 0) >= 100000
"""

TOP_QUERIES_SQL = f"""
SELECT * FROM (
  SELECT database_id, query_id,
         row_number() OVER (PARTITION BY database_id ORDER BY total DESC, query_id)::INT AS rank,
         total, executions,
         CASE WHEN sum(total) OVER (PARTITION BY database_id) = 0 THEN NULL
              ELSE total / sum(total) OVER (PARTITION BY database_id) END AS share
  FROM (SELECT database_id, query_id, coalesce(sum(duration_us), 0)::BIGINT AS total, count(*)::BIGINT AS executions
        FROM ({DISTINCT_EXECUTIONS_SQL})
        WHERE executed_at >= TIMESTAMP '2025-11-01' AND executed_at < TIMESTAMP '2025-12-01' GROUP BY ALL)
) WHERE rank <= 10
"""

PLAN_HISTORY_SQL = f"""
WITH p AS (
  SELECT database_id, query_id, plan_id, min(executed_at) AS first_seen, max(executed_at) AS last_seen,
         count(*)::BIGINT AS executions, avg(duration_us) AS avg_duration_us, avg(cpu_us) AS avg_cpu_us,
         avg(logical_reads) AS avg_logical_reads
  FROM ({DISTINCT_EXECUTIONS_SQL}) GROUP BY ALL
)
SELECT p.*, (SELECT q.plan_id FROM p q WHERE q.database_id = p.database_id AND q.query_id = p.query_id
               AND q.first_seen < p.first_seen ORDER BY q.first_seen DESC, q.plan_id DESC LIMIT 1)
            AS previous_plan_id
FROM p
"""

HINT_FEATURES_SQL = """
WITH l AS (
  SELECT *, lag(uses) OVER (PARTITION BY hint_id ORDER BY captured_at) AS prev FROM index_hints
), p AS (
  SELECT *, CASE WHEN prev IS NULL THEN NULL WHEN uses < prev THEN uses ELSE uses - prev END AS delta
  FROM l WHERE captured_at >= TIMESTAMP '2025-11-16' AND captured_at < TIMESTAMP '2025-12-01'
)
SELECT hint_id, arg_max(database_id, captured_at) AS database_id, arg_max(query_id, captured_at) AS query_id,
       arg_max(table_name, captured_at) AS table_name, arg_max(equality_cols, captured_at) AS equality_cols,
       arg_max(range_cols, captured_at) AS range_cols, arg_max_null(include_cols, captured_at) AS include_cols,
       coalesce(sum(delta), 0)::BIGINT AS uses_in_period, arg_max(impact_pct, captured_at) AS latest_impact_pct
FROM p GROUP BY hint_id
"""

_SNAPSHOTS = "SELECT DISTINCT * FROM index_snapshots"

INDEX_USAGE_SQL = f"""
WITH s AS ({_SNAPSHOTS}), d AS (
  SELECT *, lag(reads) OVER w AS pr, lag(writes) OVER w AS pw FROM s
  WINDOW w AS (PARTITION BY database_id, index_name ORDER BY captured_at)
)
SELECT database_id, arg_max(table_name, captured_at) AS table_name, index_name,
       coalesce(sum(CASE WHEN pr IS NULL THEN NULL WHEN reads < pr THEN reads ELSE reads - pr END), 0)::BIGINT AS reads,
       coalesce(sum(CASE WHEN pw IS NULL THEN NULL WHEN writes < pw THEN writes ELSE writes - pw END), 0)::BIGINT AS writes,
       count(*)::BIGINT AS snapshots
FROM d WHERE captured_at >= TIMESTAMP '2025-11-16' AND captured_at < TIMESTAMP '2025-12-01'
GROUP BY database_id, index_name
"""

INDEX_HEALTH_SQL = f"""
WITH s AS ({_SNAPSHOTS}),
w AS (
  SELECT *, lag(wait_ms) OVER (PARTITION BY database_id, index_name ORDER BY captured_at) AS pw
  FROM s WHERE wait_ms IS NOT NULL
),
deltas AS (
  SELECT database_id, index_name,
         coalesce(sum(CASE WHEN pw IS NULL THEN NULL WHEN wait_ms < pw THEN wait_ms ELSE wait_ms - pw END), 0)
           ::BIGINT AS wait_ms
  FROM w WHERE captured_at >= TIMESTAMP '2025-11-16' AND captured_at < TIMESTAMP '2025-12-01'
  GROUP BY ALL
)
SELECT s.database_id, arg_max(s.table_name, s.captured_at) AS table_name, s.index_name,
       coalesce(any_value(d.wait_ms), 0)::BIGINT AS wait_ms,
       arg_max(s.size_bytes, s.captured_at) AS size_bytes, arg_max(s.fragmentation_pct, s.captured_at) AS fragmentation_pct,
       max(s.captured_at) AS last_captured_at
FROM s LEFT JOIN deltas d ON d.database_id = s.database_id AND d.index_name = s.index_name
WHERE s.captured_at >= TIMESTAMP '2025-11-16' AND s.captured_at < TIMESTAMP '2025-12-01'
GROUP BY s.database_id, s.index_name
"""

TELEMETRY_ARRIVAL_QUALITY_SQL = """
WITH rows AS (
  SELECT database_id, executed_at::DATE AS day, count(*)::BIGINT AS row_count
  FROM query_executions GROUP BY ALL
), e AS (
  SELECT DISTINCT ON (execution_id) * FROM query_executions
)
SELECT e.database_id, e.executed_at::DATE AS day, any_value(r.row_count) AS row_count,
       count(*)::BIGINT AS executions, (any_value(r.row_count) - count(*))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE ingested_at > executed_at + INTERVAL 30 MINUTE)::BIGINT AS late_rows,
       count(*) FILTER (WHERE cpu_us IS NULL)::BIGINT AS null_cpu,
       count(*) FILTER (WHERE logical_reads IS NULL)::BIGINT AS null_reads,
       count(*) FILTER (WHERE query_id NOT IN (SELECT query_id FROM query_texts))::BIGINT AS unknown_query
FROM e JOIN rows r ON r.database_id = e.database_id AND r.day = e.executed_at::DATE
GROUP BY ALL
"""

WORKLOAD_MIX_SQL = f"""
SELECT database_id, executed_at::DATE AS day,
       count(*) FILTER (WHERE rows_written <= 0)::BIGINT AS read_executions,
       count(*) FILTER (WHERE rows_written > 0)::BIGINT AS write_executions,
       coalesce(sum(duration_us) FILTER (WHERE rows_written <= 0), 0)::BIGINT AS read_duration_us,
       coalesce(sum(duration_us) FILTER (WHERE rows_written > 0), 0)::BIGINT AS write_duration_us,
       coalesce(sum(rows_written), 0)::BIGINT AS rows_written,
       CASE WHEN sum(duration_us) = 0 THEN NULL
            ELSE 100.0 * coalesce(sum(duration_us) FILTER (WHERE rows_written > 0), 0) / sum(duration_us) END
         AS write_share_pct
FROM ({DISTINCT_EXECUTIONS_SQL}) GROUP BY ALL
"""

DAILY_DATABASE_SUMMARY_SQL = f"""
SELECT database_id, executed_at::DATE AS day, count(*)::BIGINT AS executions,
       count(DISTINCT query_id)::BIGINT AS distinct_queries, sum(duration_us)::BIGINT AS total_duration_us,
       sum(cpu_us)::BIGINT AS total_cpu_us, sum(logical_reads)::BIGINT AS total_logical_reads,
       sum(duration_us) / count(*) AS avg_duration_us
FROM ({DISTINCT_EXECUTIONS_SQL}) GROUP BY ALL
"""

HEAVY_HITTER_QUERIES_SQL = f"""
WITH c AS (SELECT database_id, query_id, count(*)::BIGINT AS estimated_executions
           FROM ({DISTINCT_EXECUTIONS_SQL}) GROUP BY ALL)
SELECT * FROM c WHERE estimated_executions >= 0.01 * (SELECT sum(estimated_executions) FROM c)
"""

DURATION_ANOMALIES_SQL = f"""
WITH h AS (
  SELECT database_id, query_id, date_trunc('hour', executed_at) AS hour_start, avg(duration_us) AS a
  FROM ({DISTINCT_EXECUTIONS_SQL}) GROUP BY ALL
), b AS (
  SELECT h.database_id, h.query_id, h.hour_start, h.a AS avg_duration_us,
         count(p.a) AS n, avg(p.a) AS baseline_mean_us, stddev_pop(p.a) AS baseline_std_us
  FROM h JOIN h p ON p.database_id = h.database_id AND p.query_id = h.query_id
   AND p.hour_start >= h.hour_start - INTERVAL 168 HOUR AND p.hour_start < h.hour_start
  GROUP BY ALL
)
SELECT database_id, query_id, hour_start, avg_duration_us, baseline_mean_us, baseline_std_us,
       (avg_duration_us - baseline_mean_us) / baseline_std_us AS z
FROM b WHERE n >= 24 AND baseline_std_us > 0 AND (avg_duration_us - baseline_mean_us) / baseline_std_us > 3
"""

FORECAST_HOT_QUERIES_SQL = f"""
WITH q AS (SELECT DISTINCT database_id, query_id FROM ({DISTINCT_EXECUTIONS_SQL})
           WHERE executed_at >= TIMESTAMP '2025-11-01' AND executed_at < TIMESTAMP '2025-12-01'),
days AS (SELECT d::DATE AS day, row_number() OVER (ORDER BY d) - 1 AS x
         FROM range(DATE '2025-11-01', DATE '2025-12-01', INTERVAL 1 DAY) t(d)),
y AS (SELECT database_id, query_id, executed_at::DATE AS day, sum(duration_us)::DOUBLE AS y
      FROM ({DISTINCT_EXECUTIONS_SQL})
      WHERE executed_at >= TIMESTAMP '2025-11-01' AND executed_at < TIMESTAMP '2025-12-01' GROUP BY ALL),
grid AS (SELECT q.database_id, q.query_id, days.x::DOUBLE AS x, coalesce(y.y, 0) AS y
         FROM q CROSS JOIN days LEFT JOIN y ON y.database_id = q.database_id AND y.query_id = q.query_id
          AND y.day = days.day),
fit AS (SELECT database_id, query_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
        FROM grid GROUP BY ALL)
SELECT * FROM (
  SELECT database_id, query_id,
         row_number() OVER (PARTITION BY database_id ORDER BY greatest(0, intercept + slope * 30) DESC,
                            query_id)::INT AS rank,
         slope, intercept, greatest(0, intercept + slope * 30) AS projected_us
  FROM fit) WHERE rank <= 10
"""

ARCHIVE_HISTORY_SQL = f"""
SELECT database_id, query_id, plan_id, executed_at::DATE AS day, count(*)::BIGINT, sum(duration_us)::BIGINT,
       sum(cpu_us)::BIGINT, sum(logical_reads)::BIGINT, sum(rows_written)::BIGINT
FROM ({DISTINCT_EXECUTIONS_SQL}) WHERE executed_at < TIMESTAMP '2025-11-17' GROUP BY ALL
"""
