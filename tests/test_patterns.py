"""Statement normalisation and access-pattern reading."""

from pyspark.sql import functions as F

from tuneloop import schemas
from tuneloop.functions.sqltext import normalize_sql, normalize_sql_text, read_access
from tuneloop.operators import candidates as cand
from tuneloop.operators import patterns as pat
from tuneloop.sources.tables import scan_table

R1 = ("SELECT TOP (200) t.TicketId, t.Status, t.Priority, t.CreatedAt, u.DisplayName, d.Name FROM dbo.Tickets t "
      "JOIN dbo.Users u ON u.UserId = t.UserId JOIN dbo.Departments d ON d.DepartmentId = t.DepartmentId "
      "WHERE t.DepartmentId = 3 AND t.Status IN ('Open', 'In Progress') ORDER BY t.CreatedAt DESC")


def test_case_spacing_and_literals_never_separate():
    variants = [R1, R1.lower(), "  /* app */ " + R1.replace(" ", "   ") + " ;",
                R1.replace("= 3", "= 12").replace("'Open', 'In Progress'", "N'Closed'")]
    assert len({normalize_sql_text(v) for v in variants}) == 1


def test_identifiers_with_digits_parameters_and_quotes():
    text = "SELECT Ref2Code FROM dbo.Tickets WHERE Ref2Code = 661 AND Title = N'it''s -- 5 or /* x */' AND x = @p0"
    assert normalize_sql_text(text) == "select ref2code from dbo.tickets where ref2code = ? and title = ? and x = @p0"


def test_column_and_python_normalisation_agree(spark, sf001):
    texts = scan_table(spark, sf001, "query_texts").filter(F.col("query_text").isNotNull())
    rows = texts.select("query_text", normalize_sql(F.col("query_text")).alias("p")).collect()
    assert rows and all(normalize_sql_text(r.query_text) == r.p for r in rows)


def test_read_access_of_the_busiest_read():
    rows = {r["table"]: r for r in read_access(normalize_sql_text(R1))}
    t = rows["tickets"]
    assert t["kind"] == "select" and t["supported"]
    assert t["equality"] == ["departmentid", "status"]
    assert t["sort"] == [{"name": "createdat", "descending": True}]
    assert set(t["outputs"]) == {"ticketid", "status", "priority", "createdat", "userid", "departmentid"}
    assert set(rows["users"]["outputs"]) == {"userid", "displayname"}


def test_unsupported_shapes_are_flagged():
    for text, reason in [("select a from t where x = 1 or y = 2", "or"),
                         ("select * from t where id in (select id from u)", "subquery"),
                         ("exec dbo.usp_housekeeping @days = 3", "procedure")]:
        rows = read_access(normalize_sql_text(text))
        assert rows and all(not row["supported"] and row["reason"] == reason for row in rows)
    assert [row["table"] for row in read_access("select * from t where id in (select id from dbo.u)")] == ["t", "u"]
    assert all(row["reason"] != "subquery" for row in read_access("select selectedat from t where a = ?"))


def test_literals_and_comments_do_not_mix(spark):
    cases = {"select '" + "x''" * 25_000 + "'": "select ?", "select a where b = '/*x' and c = 1 /* it's */": "select a where b = ? and c = ?",
             "select 1e5, 0x1F, .5, 2.5E-3, a1, t.5x": "select ?, ?, ?, ?, a1, t.5x"}
    table = spark.createDataFrame(list(cases.items()), "text string, want string")
    for row in table.withColumn("got", normalize_sql(F.col("text"))).collect():
        assert row.got == row.want == normalize_sql_text(row.text)


def test_write_statements():
    (ins,) = read_access(normalize_sql_text(
        "INSERT INTO dbo.Tickets (DepartmentId, UserId, Status) VALUES (2, 10, N'Open')"))
    assert ins["kind"] == "insert" and ins["written"] == ["departmentid", "userid", "status"]
    (upd,) = read_access(normalize_sql_text(
        "UPDATE TOP (500) dbo.Tickets SET Status = CASE WHEN Status = 'Open' THEN 'In Progress' ELSE 'Open' END, "
        "UpdatedAt = @now WHERE DepartmentId = 2 AND CreatedAt > @since"))
    assert upd["written"] == ["status", "updatedat"] and upd["outputs"] == ["status"]
    assert upd["equality"] == ["departmentid"] and upd["ranges"] == ["createdat"]


def test_golden_index_from_the_busiest_read(spark):
    """The busiest read alone yields the index the advisor's example recommends."""
    texts = spark.createDataFrame([(1, 1, R1)], "query_id long, database_id long, query_text string")
    stats = spark.createDataFrame(
        [(1, n, t, "bigint", 100, 8, n == "TicketId", False) for n, t in
         [("TicketId", "T"), ("DepartmentId", "T"), ("UserId", "T"), ("Status", "T"), ("Priority", "T"),
          ("CreatedAt", "T")]],
        "database_id long, column_name string, table_name string, data_type string, row_count long, "
        "avg_width_bytes int, is_primary boolean, is_unbounded boolean").withColumn("table_name", F.lit("Tickets"))
    execs = spark.createDataFrame([(1, 1, 1, 11, 500)], "execution_id long, database_id long, query_id long, "
                                  "plan_id long, duration_us long").select(
        "*", F.lit("2025-11-02 10:00:00").cast("timestamp_ntz").alias("executed_at"),
        F.lit(None).cast("bigint").alias("cpu_us"), F.lit(None).cast("bigint").alias("logical_reads"),
        F.lit(0).cast("bigint").alias("rows_written"))
    access = pat.extract_access_patterns(texts, stats)
    costs = pat.pattern_costs(texts, execs)
    c = cand.candidates_from_queries(access, costs, stats).filter("table_name = 'Tickets'").collect()
    assert len(c) == 1
    ddl = cand.render_index_ddl(spark.createDataFrame(c)).first().ddl
    assert ddl == ("CREATE NONCLUSTERED INDEX IX_Tickets_Department_Status_CreatedAt ON dbo.Tickets"
                   "(DepartmentId, Status, CreatedAt DESC) INCLUDE (Priority, UserId);")


def _drift_by_brute_force(texts, execs, split):
    """Pattern drift computed row by row in pandas, for comparison."""
    import pandas as pd
    p = {(r.database_id, r.query_id): normalize_sql_text(r.query_text)
         for r in texts.itertuples() if r.query_text is not None}
    ex = execs.drop_duplicates("execution_id")
    ex = ex[[(d, q) in p for d, q in zip(ex.database_id, ex.query_id)]].copy()
    ex["pattern_text"] = [p[(d, q)] for d, q in zip(ex.database_id, ex.query_id)]
    ex["early"] = ex.executed_at < pd.Timestamp(split)
    out = {}
    for (db, pattern), g in ex.groupby(["database_id", "pattern_text"]):
        b, a = g[g.early], g[~g.early]

        def dominant(side):
            if side.empty:
                return None
            n = side.groupby("plan_id").size()
            return int(min(n[n == n.max()].index))
        new = len(set(a.plan_id) - set(b.plan_id))
        if b.empty:
            drift = "appeared"
        elif a.empty:
            drift = "vanished"
        elif new > 0 or dominant(b) != dominant(a):
            drift = "plan_changed"
        else:
            continue
        out[(db, pattern)] = (drift, len(b), len(a), b.plan_id.nunique(), a.plan_id.nunique(), new,
                              dominant(b), dominant(a))
    return out


def test_pattern_drift_matches_brute_force(spark):
    import datetime as dt

    import pandas as pd
    # Made-up statements and executions for the test: query 1 and 2 share a
    # pattern; 3 runs only late, 4 only early, 5 keeps its plan, 6 ties two
    # plans before and after; execution 99 has no text and 7 a copy.
    texts = pd.DataFrame({
        "query_id": [1, 2, 3, 4, 5, 6, 8], "database_id": [1, 1, 1, 1, 2, 2, 2],
        "query_text": ["SELECT a FROM t WHERE b = 1", "select a from t where b = 22", "SELECT c FROM u",
                       "DELETE FROM v WHERE id = 5", "SELECT x FROM w WHERE y = 'k'", "SELECT z FROM w", None],
        "first_seen_at": [dt.datetime(2025, 10, 1)] * 7})
    rows = []
    early, late = dt.datetime(2025, 11, 5, 10), dt.datetime(2025, 11, 20, 10)

    def add(eid, db, q, plan, when, dur):
        rows.append((eid, db, q, plan, when, when, dur, None, None, 0))
    add(1, 1, 1, 10, early, 100)
    add(2, 1, 2, 10, early, 300)
    add(3, 1, 1, 11, late, 50)
    add(4, 1, 2, 11, late, 70)
    add(5, 1, 3, 30, late, 10)
    add(6, 1, 4, 40, early, 10)
    add(7, 2, 5, 50, early, 10)
    add(7, 2, 5, 50, early, 10)
    add(8, 2, 5, 50, late, 20)
    add(9, 2, 6, 61, early, 5)
    add(10, 2, 6, 60, early, 5)
    add(11, 2, 6, 60, late, 5)
    add(12, 2, 6, 61, late, 5)
    add(99, 2, 8, 80, late, 5)
    add(13, 1, 1, 10, dt.datetime(2025, 12, 3), 1)
    execs = pd.DataFrame(rows, columns=[f.name for f in schemas.QUERY_EXECUTIONS.fields])
    got = pat.pattern_drift(spark.createDataFrame(texts, schemas.QUERY_TEXTS),
                            spark.createDataFrame(execs, schemas.QUERY_EXECUTIONS),
                            "2025-11-01 00:00:00", "2025-11-16 00:00:00", "2025-12-01 00:00:00").collect()
    want = _drift_by_brute_force(texts, execs[execs.executed_at < dt.datetime(2025, 12, 1)], "2025-11-16")
    assert {(r.database_id, r.pattern_text): (r.drift, r.before_executions, r.after_executions, r.plans_before,
                                              r.plans_after, r.new_plans, r.dominant_plan_before,
                                              r.dominant_plan_after) for r in got} == want
    assert {v[0] for v in want.values()} == {"appeared", "vanished", "plan_changed"}
    by_pattern = {r.pattern_text: r for r in got}
    assert by_pattern["select a from t where b = ?"].duration_change_pct == -70.0
