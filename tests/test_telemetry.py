"""Telemetry features: intervals, counters with restarts, sketches, the feature store."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tuneloop import schemas
from tuneloop.operators import telemetry as tm
from tuneloop.session import new_path
from tuneloop.sources.tables import read_telemetry, scan_table

T0 = dt.datetime(2025, 11, 10)


def ex(spark, rows):
    full = [(eid, db, q, p, T0 + dt.timedelta(minutes=m), T0 + dt.timedelta(minutes=m + late), d, c, r, w)
            for eid, db, q, p, m, late, d, c, r, w in rows]
    return spark.createDataFrame(full, schemas.QUERY_EXECUTIONS)


def test_boundary_row_opens_its_interval_and_copies_count_once(spark):
    rows = [(1, 1, 1, 1, 15, 0, 10, None, 1, 0), (1, 1, 1, 1, 15, 0, 10, None, 1, 0),
            (2, 1, 1, 1, 14.999, 0, 20, 5, None, 0)]
    out = {r.interval_start.minute: r for r in tm.interval_stats(ex(spark, rows)).collect()}
    assert out[15].executions == 1 and out[15].total_duration_us == 10 and out[15].total_cpu_us is None
    assert out[0].total_cpu_us == 5 and out[0].total_logical_reads is None


def snaps(spark, rows):
    return spark.createDataFrame(
        [(T0 + dt.timedelta(days=d), 1, "T", i, r, w, wait, 8192, d) for d, i, r, w, wait in rows],
        schemas.INDEX_SNAPSHOTS)


def test_counter_restart_single_and_skipped_snapshots(spark):
    rows = [(0, "IX", 10, 5, 1), (1, "IX", 30, 5, None), (3, "IX", 50, 9, 4), (4, "IX", 7, 2, 2), (4, "IX", 7, 2, 2),
            (2, "ONE", 100, 100, 5)]
    s = snaps(spark, rows)
    usage = {r.index_name: r for r in tm.index_usage(s, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=9)).collect()}
    assert (usage["IX"].reads, usage["IX"].writes, usage["IX"].snapshots) == (20 + 20 + 7, 0 + 4 + 2, 3)
    assert (usage["ONE"].reads, usage["ONE"].writes) == (0, 0)
    health = {r.index_name: r for r in tm.index_health(s, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=9)).collect()}
    assert health["IX"].wait_ms == 3 + 2 and health["IX"].fragmentation_pct == 4


def test_no_negative_deltas_at_scale(spark, sf001):
    usage = tm.index_usage(scan_table(spark, sf001, "index_snapshots"))
    assert usage.filter((F.col("reads") < 0) | (F.col("writes") < 0)).count() == 0


def test_interval_totals_equal_raw_totals(spark, sf001):
    e = scan_table(spark, sf001, "query_executions")
    stats = tm.interval_stats(e).agg(F.sum("executions"), F.sum("total_duration_us")).first()
    raw = tm.distinct_executions(e).agg(F.count(F.lit(1)), F.sum("duration_us")).first()
    assert tuple(stats) == tuple(raw)


def test_latency_percentile_ranks_within_bounds(spark, sf001):
    e = tm.distinct_executions(scan_table(spark, sf001, "query_executions"))
    got = {(r.database_id, r.query_id, r.day): r for r in tm.latency_percentiles(e).collect()}
    pdf = e.select("database_id", "query_id", F.to_date("executed_at").alias("day"), "duration_us").toPandas()
    for key, g in pdf.groupby(["database_id", "query_id", "day"]):
        values = sorted(g.duration_us)
        n = len(values)
        r = got[key]
        assert r.p50_us <= r.p95_us <= r.p99_us
        for q, v in ((0.5, r.p50_us), (0.95, r.p95_us), (0.99, r.p99_us)):
            target = math.ceil(q * n)
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            slack = max(1, 0.01 * n)
            assert lo - slack <= target <= hi + slack


def test_distinct_estimates(spark, sf001):
    e = scan_table(spark, sf001, "query_executions")
    est = {(r.database_id, r.day): r for r in tm.distinct_queries_per_day(e).collect()}
    exact = (e.groupBy("database_id", F.to_date("executed_at").alias("day"))
             .agg(F.count_distinct("query_id").alias("q"), F.count_distinct("plan_id").alias("p")).collect())
    for r in exact:
        got = est[(r.database_id, r.day)]
        for want, have in ((r.q, got.distinct_queries), (r.p, got.distinct_plans)):
            assert have == want if want <= 20 else abs(have - want) <= round(0.05 * want)


def test_heavy_hitter_bounds(spark, sf001):
    e = tm.distinct_executions(scan_table(spark, sf001, "query_executions"))
    total = e.count()
    counts = {(r.database_id, r.query_id): r["count"] for r in e.groupBy("database_id", "query_id").count().collect()}
    got = {(r.database_id, r.query_id): r.estimated_executions for r in tm.heavy_hitter_queries(e, 0.01).collect()}
    for k, c in counts.items():
        if c > 0.01 * total:
            assert k in got
        if c < 0.005 * total:
            assert k not in got
    assert all(abs(got[k] - counts[k]) <= 0.005 * total for k in got)


@pytest.fixture()
def store(spark):
    return new_path(spark, "test_store")


def _stats_rows(spark, rows):
    return spark.createDataFrame(
        [(1, q, 1, dt.datetime.fromisoformat(t), dt.date.fromisoformat(t[:10]), n, n * 10, None, None, 0)
         for q, t, n in rows], schemas.INTERVAL_STATS)


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_text_exports_read_like_parquet(spark, sf001, fmt):
    rows = scan_table(spark, sf001, "query_executions").filter("execution_id % 9 = 0")
    folder = new_path(spark, f"test_{fmt}")
    rows.write.format(fmt).options(header=True).save(folder)
    window = ("2025-11-02", "2025-11-20 12:00:00")
    got = read_telemetry(spark, folder, *window, fmt=fmt)
    want = spark.read.schema(got.schema).format(fmt).options(header=True).load(folder).filter(tm.in_period("executed_at", *window))
    assert got.schema == schemas.QUERY_EXECUTIONS and sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    kept = {r.execution_id for r in rows.filter(tm.in_period("executed_at", *window)).collect()}
    assert kept and {r.execution_id for r in got.collect()} == kept


def test_windows_widen_to_whole_intervals(spark):
    from tuneloop.functions.time import whole_intervals
    low, high = whole_intervals("2025-11-03 10:07:00", "2025-11-03 12:00:01")
    row = spark.range(1).select(low.cast("string").alias("low"), high.cast("string").alias("high")).first()
    assert (row.low, row.high) == ("2025-11-03 10:00:00", "2025-11-03 12:15:00")
