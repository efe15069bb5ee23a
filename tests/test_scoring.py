"""The scoring model on the ticket workload's seven statements, written out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from tuneloop.operators import evaluate as ev
from tuneloop.operators import scoring as sc
from tuneloop.plans import advice
from tuneloop.sources.tables import scan_table

ACCESS = ("database_id long, pattern_text string, query_ids array<long>, table_name string, kind string, "
          "equality_cols array<string>, range_cols array<string>, "
          "sort_keys array<struct<name:string,descending:boolean>>, output_cols array<string>, "
          "written_cols array<string>, supported boolean, reason string")
CAND = ("database_id long, table_name string, index_name string, "
        "key_cols array<struct<name:string,descending:boolean>>, includes array<string>, origins array<string>")

STATEMENTS = [
    ("q1", "select", ["DepartmentId", "Status"], [], [("CreatedAt", True)],
     ["TicketId", "Status", "Priority", "CreatedAt", "UserId", "DepartmentId"], []),
    ("q2", "select", ["DepartmentId"], [], [], ["Priority"], []),
    ("q3", "select", ["DepartmentId"], ["CreatedAt"], [("CreatedAt", True)],
     ["TicketId", "CreatedAt", "Status", "Priority"], []),
    ("q4", "select", ["DepartmentId"], [], [], ["UserId"], []),
    ("q5", "insert", [], [], [], [], ["DepartmentId", "UserId", "Status", "Priority", "CreatedAt", "UpdatedAt",
                                      "Title", "Body"]),
    ("q6", "update", ["DepartmentId"], ["CreatedAt"], [], ["Status"], ["Status", "UpdatedAt"]),
    ("q7", "delete", ["Status"], ["CreatedAt"], [], [], []),
]


def access(spark):
    rows = [(1, p, [i + 1], "Tickets", k, eq, rg, srt, out, wr, True, None)
            for i, (p, k, eq, rg, srt, out, wr) in enumerate(STATEMENTS)]
    return spark.createDataFrame(rows, ACCESS)


def costs(spark, durations=None, written=None):
    durations = durations or {p: 1_000_000 for p, *_ in STATEMENTS}
    written = written or {"q5": 200, "q6": 500, "q7": 50}
    return spark.createDataFrame(
        [(1, p, 10, durations.get(p, 0), written.get(p, 0)) for p, *_ in STATEMENTS],
        "database_id long, pattern_text string, executions long, total_duration_us long, rows_written long")


def pk(spark):
    return spark.createDataFrame([(1, "Tickets", ["TicketId"])],
                                 "database_id long, table_name string, primary_cols array<string>")


def candidates(spark):
    return spark.createDataFrame([
        (1, "Tickets", "A", [("DepartmentId", False), ("Status", False), ("CreatedAt", True)], ["Priority", "UserId"], []),
        (1, "Tickets", "B", [("DepartmentId", False), ("CreatedAt", True)], ["Priority", "Status", "UserId"], []),
        (1, "Tickets", "C", [("Status", False), ("CreatedAt", False)], [], []),
    ], CAND)


def test_gains_of_the_worked_candidates(spark):
    shapes = sc.pattern_shapes(access(spark), costs(spark), pk(spark))
    cov = {(r.index_name, r.pattern_text): r.gain_pct
           for r in sc.whatif_coverage(candidates(spark), shapes).collect()}
    expected = {"A": [90, 90, 45, 90, 45, 0], "B": [60, 90, 90, 90, 90, 0], "C": [30, 0, 0, 0, 0, 90]}
    for name, gains in expected.items():
        got = [cov.get((name, p), 0) for p in ("q1", "q2", "q3", "q4", "q6", "q7")]
        assert got == gains, name


def test_penalty_touches(spark):
    pen = {r.index_name: r.penalty_us for r in sc.write_penalty(candidates(spark), access(spark), costs(spark)).collect()}
    # insert 200 and delete 50 touch every index once; the update (500 rows) writes Status.
    assert pen == {"A": (200 + 50 + 500 * 2) * 2, "B": (200 + 50 + 500 * 1) * 2, "C": (200 + 50 + 500 * 2) * 2}


def test_an_update_of_several_columns_touches_an_index_once(spark):
    """Sets of written columns count once for each index, by the strongest column they share."""
    made = spark.createDataFrame([(1, "T", f"u{i}", "update", cols, True) for i, cols in enumerate([["a", "b"], ["b", "a"], ["b"], ["z"]])],
                                 "database_id long, table_name string, pattern_text string, kind string, written_cols array<string>, supported boolean")
    cost = spark.createDataFrame([(1, f"u{i}", 10 ** i) for i in range(4)], "database_id long, pattern_text string, rows_written long")
    index = spark.createDataFrame([(1, "T", "AB", [("a", False)], ["b"]), (1, "T", "BB", [("b", False)], ["b", "a"]), (1, "T", "C", [("c", False)], None)],
                                  "database_id long, table_name string, index_name string, "
                                  "key_cols array<struct<name:string,descending:boolean>>, includes array<string>")
    got = {r.index_name: r.penalty_us for r in sc.write_penalty(index, made, cost, us_per_row=1).collect()}
    assert got == {"AB": 2 * 11 + 100, "BB": 2 * 111, "C": 0}


def test_greedy_picks_never_credit_benefit_twice(spark):
    shapes = sc.pattern_shapes(access(spark), costs(spark), pk(spark))
    cov = sc.whatif_coverage(candidates(spark), shapes)
    best = spark.createDataFrame([], "database_id long, table_name string, pattern_text string, best_gain_pct int")
    zero = spark.createDataFrame([], "database_id long, table_name string, index_name string, penalty_us long")
    storage = spark.createDataFrame([], "database_id long, table_name string, index_name string, size_kib long, "
                                        "storage_us long")
    scored = sc.score_candidates(candidates(spark), sc.read_benefit(cov, best), zero, storage)
    work = spark.createDataFrame([(1, 6_000_000)], "database_id long, workload_duration_us long")
    found, terms, after = sc.pick_greedily(scored, cov, best, work, k=3)
    picks = found.orderBy("rank").collect()
    # Alone: B = 10000*(60+90+90+90+90)/100 = 4.2M; A = 4.05M; C = 1.2M.
    assert [p.index_name for p in picks] == ["B", "C", "A"]
    assert picks[0].benefit_us == 4_200_000
    # After B: C adds q7 (90) only; A adds 30 on q1.
    assert picks[1].benefit_us == 900_000 and picks[2].benefit_us == 300_000
    assert abs(picks[0].predicted_saving_pct - 70.0) < 1e-9
    # Each pick's terms are its own increment, so together they are what all picks save.
    own = {r.index_name: r.saved for r in terms.groupBy("index_name").agg(sc.summed_benefit().alias("saved")).collect()}
    assert own == {p.index_name: p.benefit_us for p in picks}
    durations = cov.select("pattern_text", "total_duration_us").distinct()
    joint = after.join(durations, "pattern_text").agg(F.sum(F.col("best_gain_pct") * F.col("total_duration_us")) / 100).first()[0]
    assert sum(own.values()) == joint


def test_guardrails_never_drop_protected_indexes(spark):
    t = dt.datetime(2023, 12, 1)
    cat = spark.createDataFrame([
        (1, 1, "T", "PK", [("Id", False)], [], True, True, t),
        (2, 1, "T", "UQ", [("A", False)], [], False, True, t),
        (3, 1, "T", "NEW", [("B", False)], [], False, False, dt.datetime(2025, 11, 28)),
        (4, 1, "T", "OLD", [("C", False)], [], False, False, t),
    ], "index_id long, database_id long, table_name string, index_name string, "
       "key_cols array<struct<name:string,descending:boolean>>, includes array<string>, is_primary boolean, "
       "is_unique boolean, created_at timestamp_ntz")
    actions = spark.createDataFrame([(1, n, a) for n, a in [("PK", "drop"), ("UQ", "drop"), ("NEW", "drop"),
                                                            ("OLD", "drop"), ("GONE", "drop"), ("X", "create")]],
                                    "database_id long, index_name string, action string")
    out = {r.index_name: (r.action, r.reason) for r in ev.apply_guardrails(actions, cat, "2025-12-01").collect()}
    assert out == {"PK": ("keep", "primary_or_unique"), "UQ": ("keep", "primary_or_unique"),
                   "NEW": ("keep", "on_trial"), "OLD": ("drop", None), "GONE": ("keep", "unknown_index"),
                   "X": ("create", None)}


def test_backtest_on_a_repeated_period_realizes_exactly_its_prediction(spark, sf001):
    """With the second half an exact, shifted copy of the first, every pick earns what it predicted."""
    execs = scan_table(spark, sf001, "query_executions")
    first = execs.filter((F.col("executed_at") >= "2025-11-01") & (F.col("executed_at") < "2025-11-16"))
    offset = execs.agg(F.max("execution_id")).first()[0] + 1
    shift = F.make_dt_interval(days=F.lit(15))
    repeated = first.unionByName(first.withColumn("execution_id", F.col("execution_id") + offset)
                                 .withColumn("executed_at", F.col("executed_at") + shift)
                                 .withColumn("ingested_at", F.col("ingested_at") + shift))

    class Repeated(advice.Advisor):
        def table(self, name):
            return repeated if name == "query_executions" else super().table(name)

    earlier = Repeated(spark, sf001, start="2025-11-01 00:00:00", end="2025-11-16 00:00:00",
                       as_of="2025-11-16 00:00:00")
    later = Repeated(spark, sf001, start="2025-11-16 00:00:00", end="2025-12-01 00:00:00",
                     as_of="2025-12-01 00:00:00")
    rows = advice.backtest(earlier, later).collect()
    assert rows and {r.rank for r in rows} > {1}
    for r in rows:
        assert r.realized_benefit_us == r.predicted_benefit_us
        assert abs(r.error_pct) < 1e-9 and r.still_recommended


def test_rollback_statements_undo_each_rolled_back_change(spark):
    verdicts = spark.createDataFrame(
        [(1, "rollback"), (2, "rollback"), (3, "rollback"), (4, "accept"), (5, "rollback")],
        "change_id long, verdict string")
    at = dt.datetime(2025, 11, 20)
    changes = spark.createDataFrame(
        [(1, 1, "Tickets", "IX_New", "create", at), (2, 1, "Tickets", "IX Old]", "drop", at),
         (3, 1, "Tickets", "IX_Gone", "drop", at), (4, 1, "Tickets", "IX_Fine", "create", at),
         (5, 2, "Tickets", "IX_Kept", "keep", at)],
        "change_id long, database_id long, table_name string, index_name string, action string, "
        "applied_at timestamp_ntz")
    catalog = spark.createDataFrame(
        [(1, "Tickets", "IX Old]", [("Status", False), ("CreatedAt", True)], ["Priority"], dt.datetime(2025, 1, 1)),
         (1, "Tickets", "IX Old]", [("Status", False)], [], dt.datetime(2024, 1, 1))],
        "database_id long, table_name string, index_name string, "
        "key_cols array<struct<name:string,descending:boolean>>, includes array<string>, created_at timestamp_ntz")
    got = {r.change_id: (r.undo_action, r.ddl, r.reason)
           for r in ev.rollback_statements(verdicts, changes, catalog).collect()}
    assert got == {
        1: ("drop", "DROP INDEX IX_New ON dbo.Tickets;", None),
        2: ("create", "CREATE NONCLUSTERED INDEX [IX Old]]] ON dbo.Tickets(Status, CreatedAt DESC) INCLUDE (Priority);",
            None),
        3: ("create", None, "definition_unknown"),
    }
