"""The advisory run's outputs: evidence, log, scripts, forecasts and families."""

import glob

import pytest
from pyspark.sql import functions as F

from tuneloop.operators import forecast as fc
from tuneloop.plans import advice
from tuneloop.session import new_path
from tuneloop.sources.versions import list_dirs


@pytest.fixture(scope="module")
def run(spark, sf001):
    return advice.Advisor(spark, sf001)


def test_rationales_add_up_to_the_predicted_benefit(run):
    keys = ["database_id", "table_name", "index_name"]
    rows = run.explained.filter("action = 'create'").join(run.picks.select(*keys, "benefit_us"), keys).collect()
    assert len(rows) == run.picks.count() > 1
    for r in rows:
        assert r.rationale.startswith(f"saves an estimated {r.benefit_us} us over ")
        assert r.evidence == sorted(r.evidence, key=lambda e: (-e.benefit_us, e.pattern_text))


def test_a_logged_run_adds_only_its_own_rows_and_only_once(spark, run):
    log = new_path(spark, "test_log")
    first = advice.append_log(spark, run, log, "run one", "2025-11-30")
    n = run.guarded.count()
    assert first.count() == n and first.filter("is_latest").count() == n
    before = list_dirs(spark, list_dirs(spark, log)[0])
    both = advice.append_log(spark, run, log, "run/two", "2025-12-01")
    assert both.count() == 2 * n and both.filter("is_latest").select("run_id").distinct().collect()[0][0] == "run/two"
    assert advice.append_log(spark, run, log, "run one", "2025-11-30").count() == 2 * n
    assert len(list_dirs(spark, log)) == 2 and before in [list_dirs(spark, d) for d in list_dirs(spark, log)]


def test_scripts_hold_the_statements_in_order(spark, run):
    out = new_path(spark, "test_scripts")
    ddl = run.guarded.filter("ddl IS NOT NULL").select("database_id", "index_name", "ddl")
    lines = {}
    for r in advice.write_scripts(ddl, out).orderBy("database_id", "line_no").collect():
        lines.setdefault(r.database_id, []).append(r.line)
    assert lines and set(lines) == {r.database_id for r in ddl.collect()}
    for database, script in lines.items():
        (path,) = glob.glob(f"{out}/v=*/database_id={database}/part-*.txt")
        with open(path, encoding="utf-8") as f:
            assert f.read() == "".join(f"{line}\n" for line in script)


def test_proactive_candidates_pay_off_under_the_forecast_only(run):
    rows = run.proactive.collect()
    assert rows and all(r.proactive == (r.score <= 0 < r.projected_score) for r in rows)
    assert all(r.projected_score == r.projected_benefit_us + r.score - r.benefit_us for r in rows)


def test_hot_tables_count_a_query_for_each_of_its_tables(spark, sf001, run):
    """With a flat load of one query, each table it touches is forecast at that load."""
    runs = spark.createDataFrame([(i, 1, 5, 1, f"2025-11-{i + 1:02d} 10:00:00", 100) for i in range(30)],
                                 "execution_id long, database_id long, query_id long, plan_id long, at string, duration_us long")
    runs = runs.withColumn("executed_at", F.col("at").cast("timestamp_ntz"))
    access = spark.createDataFrame([(1, "A", "p", [5], True), (1, "B", "p", [5], True)],
                                   "database_id long, table_name string, pattern_text string, query_ids array<long>, supported boolean")
    rows = fc.forecast_hot_tables(runs, access, "2025-11-01", "2025-12-01").collect()
    assert {r.table_name for r in rows} == {"A", "B"}
    assert all(abs(r.projected_us - 100) < 1e-6 for r in rows)


def test_every_running_pattern_has_one_family(spark, sf001):
    rows = advice.cluster_query_patterns(spark, sf001, families=3).collect()
    assert rows and len({(r.database_id, r.pattern_text) for r in rows}) == len(rows)
