"""Ticket workload edge cases on small tables built here."""

import datetime as dt

from tuneloop import schemas
from tuneloop.operators import constraints as cons
from tuneloop.operators import tickets as ops
from tuneloop.plans import tickets as jobs
from tuneloop.session import new_path
from tuneloop.sources.buckets import BucketTable
from tuneloop.sources.tables import scan_table

AS_OF = "2025-12-01 00:00:00"
D = dt.datetime(2025, 12, 1)


def t(tid, dept=2, user=1, status="Open", days_ago=1, updated_days_ago=None, priority=3, title="x", body="b"):
    created = D - dt.timedelta(days=days_ago)
    updated = D - dt.timedelta(days=updated_days_ago if updated_days_ago is not None else days_ago)
    return (tid, dept, user, status, priority, created, updated, title, body)


def tickets(spark, rows):
    return spark.createDataFrame(rows, schemas.TICKETS)


def test_current_tickets_keeps_latest_version(spark):
    df = tickets(spark, [t(1, status="Open", updated_days_ago=5), t(1, status="Closed", updated_days_ago=2),
                         t(1, status="Closed", updated_days_ago=2), t(2)])
    cur = {r.ticket_id: r.status for r in ops.current_tickets(df).collect()}
    assert cur == {1: "Closed", 2: "Open"}


def test_update_flips_every_status_and_respects_the_cap(spark):
    statuses = ["Open", "In Progress", "Resolved", "Closed", None, "open "]
    rows = [t(i + 1, status=s, days_ago=10) for i, s in enumerate(statuses)] + [t(50, days_ago=90), t(60, dept=3)]
    out = {r.ticket_id: (r.status, r.updated_at) for r in ops.update_burst(tickets(spark, rows), AS_OF, limit=4).collect()}
    assert [out[i][0] for i in range(1, 7)] == ["In Progress", "Open", "Open", "Open", None, "open "]
    assert all(out[i][1] == D for i in range(1, 5)) and out[5][1] != D
    assert out[50][0] == "Open" and out[60][0] == "Open"


def test_delete_is_strict_and_exact(spark):
    rows = [t(1, status="Closed", days_ago=181), t(2, status="Closed", days_ago=180), t(3, status="CLOSED", days_ago=300),
            t(4, status="Closed\t", days_ago=300), t(5, status="Closed", days_ago=400, dept=7)]
    kept = {r.ticket_id for r in ops.delete_burst(tickets(spark, rows), AS_OF, limit=50).collect()}
    assert kept == {2, 3, 4}


def test_insert_on_empty_table_and_after_top_row_deleted(spark):
    empty = tickets(spark, [])
    ids = sorted(r.ticket_id for r in ops.insert_burst(empty, AS_OF, n=3).collect())
    assert ids == [1, 2, 3]
    ids = sorted(r.ticket_id for r in ops.insert_burst(tickets(spark, [t(4)]), AS_OF, n=2, high_water=9).collect())
    assert ids == [4, 10, 11]


def test_write_cycle_count(spark):
    rows = [t(i, status="Closed", days_ago=200 + i) for i in range(1, 71)] + [t(100, days_ago=5)]
    out = ops.write_cycle(tickets(spark, rows), AS_OF)
    assert out.count() == len(rows) + 200 - 50
    assert out.filter("title = 'POC Insert'").count() == 200


def test_assign_identity_is_consecutive_and_partition_independent(spark):
    new = spark.createDataFrame([(i % 7, D + dt.timedelta(hours=i % 5)) for i in range(200)],
                                "source_id long, created_at timestamp_ntz")
    existing = tickets(spark, [t(41)])
    a = ops.assign_identity(new.repartition(5), existing).orderBy("ticket_id").collect()
    b = ops.assign_identity(new.coalesce(1), existing).orderBy("ticket_id").collect()
    assert [r.ticket_id for r in a] == list(range(42, 242))
    assert [(r.created_at, r.source_id) for r in a] == sorted((r.created_at, r.source_id) for r in a)
    assert [(r.created_at, r.source_id) for r in a] == [(r.created_at, r.source_id) for r in b]


def test_merge_is_idempotent_and_order_free(spark):
    b1 = tickets(spark, [t(1, status="Open", updated_days_ago=5), t(2)])
    b2 = tickets(spark, [t(1, status="Closed", updated_days_ago=1), t(3)])
    empty = tickets(spark, [])
    ab = ops.merge_ticket_changes(ops.merge_ticket_changes(empty, b1), b2)
    ba = ops.merge_ticket_changes(ops.merge_ticket_changes(empty, b2), b1)
    aab = ops.merge_ticket_changes(ab, b2)
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(ab) == rows(ba) == rows(aab)
    assert {r.ticket_id: r.status for r in ab.collect()}[1] == "Closed"


def test_a_small_merge_rewrites_only_its_buckets(spark):
    store = new_path(spark, "test_tickets")
    merge = lambda rows: {r.ticket_id: r.status for r in jobs.merge_tickets(spark, store, tickets(spark, rows), buckets=8).collect()}
    folders = lambda: BucketTable(spark, store, schemas.TICKETS, "ticket_id").folders
    first = merge([t(i, updated_days_ago=5) for i in range(100)] + [t(7, status="Closed", updated_days_ago=4)])
    before = folders()
    assert len(first) == 100 and first[7] == "Closed" and len(before) == 8
    after = merge([t(1, status="Closed", updated_days_ago=1), t(2, status="Closed", updated_days_ago=9), t(7, updated_days_ago=4)])
    assert after == first | {1: "Closed"}
    assert sum(folders()[b] != before[b] for b in before) == 1
    changed = folders()
    assert merge([t(i, updated_days_ago=5) for i in range(100)]) == after and folders() == changed
    assert merge([t(500)]) == after | {500: "Open"} and merge([]) == after | {500: "Open"}


def test_nulls_and_lengths_take_one_scan_a_table(spark, sf001):
    tables = [scan_table(spark, sf001, n) for n in ("departments", "users", "tickets")]
    plan = cons.check_lengths(*tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 3
    both = cons.row_faults(tables[2], "tickets", tables[2].columns, cons.LENGTH_LIMITS)
    assert both._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    assert {r.rule for r in both.collect()} == {"not_null", "too_long"}


def test_reads_on_an_empty_department(spark):
    users = spark.createDataFrame([(1, 2, "Ann", None)], schemas.USERS)
    depts = spark.createDataFrame([(2, "Two"), (11, "Empty")], schemas.DEPARTMENTS)
    df = tickets(spark, [t(1)])
    assert ops.recent_active_tickets(df, users, depts, dept=11).count() == 0
    assert ops.priority_distribution(df, dept=11).count() == 0
    assert ops.user_leaderboard(df, users, dept=11).count() == 0


def test_constraint_checks(spark):
    # Made-up rows for the test: a null, a 31-character status, 16 emoji (32 UTF-16 units), a repeat, orphans.
    emoji = "\U0001F600" * 16
    rows = [t(1, status=None), t(2, status="x" * 31), t(3, status=emoji), t(4), t(4), t(5, dept=99, user=77)]
    df = tickets(spark, rows)
    users = spark.createDataFrame([(1, 2, "Ann", "a@x"), (2, 42, "Bo", "b@x")], schemas.USERS)
    depts = spark.createDataFrame([(2, "Two")], schemas.DEPARTMENTS)
    nulls = [(r.ticket_id, r.column_name) for r in cons.check_not_null(df).collect()]
    assert nulls == [(1, "status")]
    long = {(r.row_key, r.units) for r in cons.check_lengths(depts, users, df).collect()}
    assert long == {(2, 31), (3, 32)}
    assert [(r.ticket_id, r.row_count) for r in cons.check_primary_key(df).collect()] == [(4, 2)]
    orphans = {(r.table_name, r.row_key, r.column_name, r.missing_id)
               for r in cons.check_foreign_key(df, users, depts).collect()}
    assert orphans == {("tickets", 5, "department_id", 99), ("tickets", 5, "user_id", 77),
                       ("users", 2, "department_id", 42)}
    report = cons.violation_report(depts, users, df)
    clean, bad = cons.split_by_report(df, "tickets", report)
    assert {r.ticket_id for r in bad.collect()} == {1, 2, 3, 4, 5} and clean.count() == 0


def test_read_plan_prunes_and_pushes_down(spark, sf001):
    plan = jobs.tickets_in_range(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "body" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    full = jobs.recent_active_tickets(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(department_id,3)" in full


def test_current_matching_equals_filtering_the_current_table(spark, sf001):
    from pyspark.sql import functions as F
    raw = scan_table(spark, sf001, "tickets")
    for cond in [F.col("department_id") == 3, F.col("status") == "Open", F.col("priority").isNull()]:
        a = sorted(map(tuple, ops.current_matching(raw, cond).collect()))
        b = sorted(map(tuple, ops.current_tickets(raw).filter(cond).collect()))
        assert a == b


def test_covering_copy_splits_a_hot_key_and_keeps_index_order(spark):
    from pyspark.sql import functions as F
    # Made-up rows for the test: department 3 holds nine rows in ten.
    rows = [(i, 3 if i % 10 else 1 + i % 7, "Open" if i % 3 else "Closed") for i in range(1, 4001)]
    df = spark.createDataFrame(rows, "ticket_id long, department_id long, status string")
    copy = ops.covering_copy(df, [("department_id", True)], ["status"], "ticket_id")
    # Adaptive execution merges a shuffle this small into one partition; keep
    # the range partitions as they would stay at real sizes.
    key_conf = "spark.sql.adaptive.coalescePartitions.enabled"
    saved = spark.conf.get(key_conf)
    spark.conf.set(key_conf, "false")
    try:
        parts = copy.withColumn("_p", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(key_conf, saved)
    hot = {r._p for r in parts if r.department_id == 3}
    assert len(hot) > 1
    assert sorted(r.ticket_id for r in parts) == list(range(1, 4001))
    key = [(-r.department_id, r.ticket_id) for r in parts]
    assert key == sorted(key)
