"""Index advice jobs: telemetry -> patterns -> candidates -> scores -> actions -> DDL and audit log.

An ``Advisor`` holds one advisory run over the tables under ``root``. Each
stage is built once, on first use, and the stages reused by several later
ones are checkpointed to the shared folder, so a long run neither recomputes
nor carries an ever-growing plan.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneloop.functions.time import ts_lit
from tuneloop.operators import candidates as cand
from tuneloop.operators import decisions as dec
from tuneloop.operators import evaluate as ev
from tuneloop.operators import fleet
from tuneloop.operators import forecast as fc
from tuneloop.operators import patterns as pat
from tuneloop.operators import scoring as sc
from tuneloop.operators import telemetry as tm
from tuneloop.session import checkpointed, new_path
from tuneloop.sources.tables import scan_table
from tuneloop.sources.versions import latest_version, list_dirs, new_version_path, write_version

SPAN_START = "2025-11-01 00:00:00"
SPAN_END = "2025-12-01 00:00:00"
PERIOD_START = "2025-11-16 00:00:00"


def _calendar_day(value) -> dt.date | None:
    """The day of a date, datetime or ISO string bound; None when only Spark can read it."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        try:
            return dt.datetime.fromisoformat(value.strip()).date()
        except ValueError:
            return None
    return None


class Advisor:
    """One advisory run: the telemetry of ``[start, end)``, decided as of ``as_of``."""

    def __init__(self, spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END, as_of=SPAN_END,
                 usage_start=PERIOD_START, k: int = 3, min_share: float = 0.0):
        self.spark, self.root = spark, root
        self.start, self.end, self.as_of, self.usage_start = start, end, as_of, usage_start
        self.k, self.min_share = k, min_share

    def table(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.root, name)

    @cached_property
    def period_days(self) -> int:
        """Calendar days from start to end; Spark evaluates only bounds given as columns."""
        start, end = _calendar_day(self.start), _calendar_day(self.end)
        if start is not None and end is not None:
            return (end - start).days
        return int(self.spark.range(1).select(
            F.datediff(F.to_date(ts_lit(self.end)), F.to_date(ts_lit(self.start)))).first()[0])

    @cached_property
    def daily(self) -> DataFrame:
        """Per query and active day of the span: executions and totals, from one pass over the executions."""
        return checkpointed(tm.daily_query_stats(self.table("query_executions"), self.start, self.end))

    @cached_property
    def costs(self) -> DataFrame:
        return checkpointed(pat.costs_by_pattern(self.table("query_texts"), pat.query_costs_from_daily(self.daily)))

    @cached_property
    def access(self) -> DataFrame:
        return checkpointed(pat.extract_access_patterns(self.table("query_texts"), self.table("column_stats")))

    @cached_property
    def primary_cols(self) -> DataFrame:
        return cand.primary_columns(cand.distinct_column_stats(self.table("column_stats")))

    @cached_property
    def hint_candidates(self) -> DataFrame:
        return cand.candidates_from_hints(self.table("index_hints"))

    @cached_property
    def query_candidates(self) -> DataFrame:
        return cand.candidates_from_queries(self.access, self.costs, self.table("column_stats"), self.min_share)

    @cached_property
    def candidates(self) -> DataFrame:
        """Accepted, deduplicated candidates from hints and from costly patterns."""
        merged = checkpointed(cand.dedupe_candidates(self.query_candidates.unionByName(self.hint_candidates),
                                                     self.table("index_catalog")))
        screened = cand.screen_candidates(merged, self.table("column_stats"))
        accepted = screened.filter("accepted").select("database_id", "table_name", "index_name", "key_cols")
        return checkpointed(merged.join(accepted, ["database_id", "table_name", "index_name", "key_cols"],
                                        "left_semi"))

    @cached_property
    def shapes(self) -> DataFrame:
        return sc.pattern_shapes(self.access, self.costs, self.primary_cols)

    @cached_property
    def coverage(self) -> DataFrame:
        return checkpointed(sc.whatif_coverage(self.candidates, self.shapes))

    @cached_property
    def existing_coverage(self) -> DataFrame:
        return sc.whatif_coverage(self.table("index_catalog"), self.shapes)

    @cached_property
    def best(self) -> DataFrame:
        return checkpointed(sc.best_existing(self.existing_coverage))

    @cached_property
    def benefit(self) -> DataFrame:
        return sc.read_benefit(self.coverage, self.best)

    @cached_property
    def penalty(self) -> DataFrame:
        return sc.write_penalty(self.candidates, self.access, self.costs)

    @cached_property
    def storage(self) -> DataFrame:
        return cand.storage_cost(self.candidates, self.table("column_stats"))

    @cached_property
    def scored(self) -> DataFrame:
        return checkpointed(sc.score_candidates(self.candidates, self.benefit, self.penalty, self.storage))

    @cached_property
    def greedy(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The picks, what each saves beyond those before it, and the best gains with all of them in place."""
        return sc.pick_greedily(self.scored, self.coverage, self.best, sc.workload_durations(self.costs), self.k)

    @property
    def picks(self) -> DataFrame:
        return self.greedy[0]

    @cached_property
    def pattern_forecast(self) -> DataFrame:
        """Projected daily duration of every statement pattern, one day past the period."""
        daily = (self.daily.select("database_id", "query_id", "day", F.col("total_duration_us").alias("y"))
                 .join(pat.statement_patterns(self.table("query_texts")), ["database_id", "query_id"])
                 .groupBy("database_id", "pattern_text", "day").agg(F.sum("y").alias("y")))
        return fc.fit_daily_lines(daily, ["database_id", "pattern_text"], self.start, self.end, 1)

    @cached_property
    def proactive(self) -> DataFrame:
        return checkpointed(dec.proactive_recommendations(self.scored, self.coverage, self.best,
                                                          self.pattern_forecast, self.period_days))

    @cached_property
    def usage(self) -> DataFrame:
        return tm.index_usage(self.table("index_snapshots"), self.usage_start, self.end)

    @cached_property
    def actions(self) -> DataFrame:
        return checkpointed(dec.decide_actions(self.picks, self.proactive, self.usage, self.table("index_catalog"),
                                               self.as_of))

    @cached_property
    def guarded(self) -> DataFrame:
        """Actions after the guardrails, with the statement that carries each out."""
        g = ev.apply_guardrails(self.actions, self.table("index_catalog"), self.as_of)
        ddl = (F.when(F.col("action") == "create",
                      cand.index_ddl(F.col("table_name"), F.col("index_name"), F.col("key_cols"), F.col("includes")))
               .when(F.col("action") == "drop", cand.drop_index_ddl(F.col("table_name"), F.col("index_name"))))
        return checkpointed(g.withColumn("ddl", ddl))

    @cached_property
    def explained(self) -> DataFrame:
        """The actions with their evidence: picks by their own round, creations ahead of load beyond all picks."""
        picks, terms, best = self.greedy
        others = self.coverage.join(picks.select(*dec.KEYS), dec.KEYS, "left_anti")
        return checkpointed(dec.explain_recommendations(self.guarded, terms.unionByName(sc.benefit_terms(others, best))))


def _advisor(spark, root, **kw) -> Advisor:
    return Advisor(spark, root, **kw)


def query_patterns(spark: SparkSession, root: str) -> DataFrame:
    return pat.query_patterns(scan_table(spark, root, "query_texts"), scan_table(spark, root, "query_executions"))


def pattern_drift(spark: SparkSession, root: str, start=SPAN_START, split=PERIOD_START,
                  end=SPAN_END) -> DataFrame:
    """Patterns that appeared, vanished or changed plans between two periods, per database."""
    return pat.pattern_drift(scan_table(spark, root, "query_texts"), scan_table(spark, root, "query_executions"),
                             start, split, end)


def compare_databases(spark: SparkSession, root: str) -> DataFrame:
    """Where each statement pattern runs slower or faster than in the rest of the fleet."""
    return fleet.compare_databases(query_patterns(spark, root))


def extract_access_patterns(spark: SparkSession, root: str) -> DataFrame:
    return pat.extract_access_patterns(scan_table(spark, root, "query_texts"), scan_table(spark, root, "column_stats"))


def cluster_query_patterns(spark: SparkSession, root: str, families: int = 4, seed: int = 7) -> DataFrame:
    from tuneloop.operators.families import cluster_patterns
    a = _advisor(spark, root)
    return cluster_patterns(a.access, a.costs, families, seed)


def candidates_from_hints(spark: SparkSession, root: str) -> DataFrame:
    return cand.candidates_from_hints(scan_table(spark, root, "index_hints"))


def candidates_from_queries(spark: SparkSession, root: str) -> DataFrame:
    return _advisor(spark, root).query_candidates


def dedupe_candidates(spark: SparkSession, root: str) -> DataFrame:
    return cand.dedupe_candidates(candidates_from_hints(spark, root), scan_table(spark, root, "index_catalog"))


def screen_candidates(spark: SparkSession, root: str, max_keys: int = 4, max_includes: int = 8) -> DataFrame:
    return cand.screen_candidates(candidates_from_hints(spark, root), scan_table(spark, root, "column_stats"),
                                  max_keys, max_includes)


def storage_cost(spark: SparkSession, root: str, us_per_kib: int = 10) -> DataFrame:
    return cand.storage_cost(candidates_from_hints(spark, root), scan_table(spark, root, "column_stats"), us_per_kib)


def render_index_ddl(spark: SparkSession, root: str) -> DataFrame:
    return cand.render_index_ddl(candidates_from_hints(spark, root))


def write_index_script(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one UTF-8 script per database of the rendered DDL; return its numbered lines.

    Each run writes a complete new version under ``out``; the newest complete
    version is the current script set.
    """
    out = out or new_path(spark, "index_scripts")
    return write_scripts(render_index_ddl(spark, root), out)


def write_scripts(ddl: DataFrame, out: str) -> DataFrame:
    """One UTF-8 text file per database (``database_id=<id>/part-*.txt``), statements in script order.

    Rows are hash-partitioned on the database, so each database's script is
    written whole by one task, sorted by its line numbers.
    """
    lines = cand.script_lines(ddl.select("database_id", "index_name", "ddl"))
    staged = lines.repartition("database_id").sortWithinPartitions("database_id", "line_no")
    staged.select("database_id", F.col("ddl").alias("value")).write.partitionBy("database_id") \
        .text(new_version_path(out))
    return lines.select("database_id", "line_no", F.col("ddl").alias("line"))


def redundant_indexes(spark: SparkSession, root: str) -> DataFrame:
    return cand.redundant_indexes(scan_table(spark, root, "index_catalog"))


def unused_indexes(spark: SparkSession, root: str, start=PERIOD_START, end=SPAN_END) -> DataFrame:
    usage = tm.index_usage(scan_table(spark, root, "index_snapshots"), start, end)
    return cand.unused_indexes(usage, scan_table(spark, root, "index_catalog"))


def clean_up_indexes(spark: SparkSession, root: str, as_of=SPAN_END, trial_days: int = 7,
                     out: str | None = None) -> DataFrame:
    """Keep or drop every existing index; the drops are written as one script per database under ``out``."""
    usage = tm.index_usage(scan_table(spark, root, "index_snapshots"), PERIOD_START, as_of)
    decided = dec.clean_up_indexes(scan_table(spark, root, "index_catalog"), usage, as_of, trial_days)
    ddl = cand.drop_index_ddl(F.col("table_name"), F.col("index_name")).alias("ddl")
    write_scripts(decided.filter("action = 'drop'").select("database_id", "index_name", ddl),
                  out or new_path(spark, "clean_up_scripts"))
    return decided


def whatif_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Gain of every candidate and existing index for each pattern on its table."""
    a = _advisor(spark, root)
    cols = ["database_id", "table_name", "index_name", "pattern_text", "query_ids", "gain_pct"]
    return (a.coverage.select(*cols, F.lit(False).alias("existing"))
            .unionByName(a.existing_coverage.select(*cols, F.lit(True).alias("existing"))))


def read_benefit(spark: SparkSession, root: str) -> DataFrame:
    a = _advisor(spark, root)
    return (a.candidates.select("database_id", "table_name", "index_name")
            .join(a.benefit, ["database_id", "table_name", "index_name"], "left")
            .withColumn("benefit_us", F.coalesce("benefit_us", F.lit(0).cast("bigint"))))


def write_penalty(spark: SparkSession, root: str) -> DataFrame:
    a = _advisor(spark, root)
    return (a.candidates.select("database_id", "table_name", "index_name")
            .join(a.penalty, ["database_id", "table_name", "index_name"], "left")
            .withColumn("penalty_us", F.coalesce("penalty_us", F.lit(0).cast("bigint"))))


def score_candidates(spark: SparkSession, root: str) -> DataFrame:
    return _advisor(spark, root).scored.select("database_id", "table_name", "index_name", "key_cols", "includes",
                                               "benefit_us", "penalty_us", "storage_us", "score")


def top_recommendations(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return _advisor(spark, root, k=k).picks


def forecast_hot_tables(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END,
                        horizon_days: int = 1, k: int = 10) -> DataFrame:
    a = _advisor(spark, root)
    return fc.forecast_hot_tables(scan_table(spark, root, "query_executions"), a.access, start, end, horizon_days, k)


def index_advice_backtest(spark: SparkSession, root: str, start=SPAN_START, split=PERIOD_START, end=SPAN_END,
                          k: int = 3) -> DataFrame:
    """Replay the advice of ``[start, split)`` against the workload measured in ``[split, end)``.

    For calibrating the scoring model: how much of the saving predicted on the
    first period the same indexes would have earned on the second.
    """
    return backtest(_advisor(spark, root, start=start, end=split, as_of=split, k=k),
                    _advisor(spark, root, start=split, end=end, as_of=end, k=k))


def backtest(earlier: Advisor, later: Advisor) -> DataFrame:
    """The picks of one advisory run scored on another run's period."""
    return sc.backtest_picks(earlier.picks, later.shapes, later.best, sc.workload_durations(later.costs),
                             later.picks)


def proactive_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return _advisor(spark, root).proactive


def decide_actions(spark: SparkSession, root: str) -> DataFrame:
    return _advisor(spark, root).actions


def apply_guardrails(spark: SparkSession, root: str, as_of=SPAN_END, trial_days: int = 7) -> DataFrame:
    """Guard the index changes on record: each proposed drop of a protected index becomes keep."""
    changes = scan_table(spark, root, "index_changes")
    guarded = ev.apply_guardrails(changes, scan_table(spark, root, "index_catalog"), as_of, trial_days)
    return guarded.select("change_id", "database_id", "index_name", "proposed_action", "action", "reason")


def explain_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return _advisor(spark, root).explained


def recommendation_log(spark: SparkSession, root: str, log_root: str | None = None,
                       run_id: str | None = None, as_of=SPAN_END) -> DataFrame:
    """Append this run's guarded, explained actions to the audit log; mark the latest entry per index."""
    a = _advisor(spark, root, as_of=as_of)
    return append_log(spark, a, log_root or new_path(spark, "recommendation_log"), run_id or uuid.uuid4().hex, as_of)


def _log_rows(a: Advisor) -> DataFrame:
    return a.guarded.join(a.explained.select("database_id", "table_name", "index_name", "evidence", "rationale"),
                          ["database_id", "table_name", "index_name"], "left")


def append_log(spark: SparkSession, a: Advisor, log_root: str, run_id: str, as_of) -> DataFrame:
    """Add a run's entries to the log, which keeps each run in a folder of its own; a run logged before adds nothing."""
    entries = dec.log_entries(_log_rows(a), run_id, as_of)
    own = f"{log_root.rstrip('/')}/run={quote(run_id, safe='')}"
    if latest_version(spark, own) is None:
        write_version(entries, own)
    return read_log(spark, log_root)


def read_log(spark: SparkSession, log_root: str) -> DataFrame:
    """All logged runs, with the latest entry of every index marked."""
    runs = [path for path in (latest_version(spark, run) for run in list_dirs(spark, log_root)) if path]
    return dec.mark_latest(spark.read.parquet(*sorted(runs)))


def rollout_waves(spark: SparkSession, root: str, sizes: tuple[int, ...] = (2, 8)) -> DataFrame:
    """The recommended index creations of the fleet in trial waves, a few representative databases first."""
    creates = _advisor(spark, root).guarded.filter("action = 'create'")
    return fleet.rollout_waves(creates.select("database_id", "table_name", "index_name", "key_cols", "includes", "score", "ddl"),
                               sizes)


def recommend_indexes(spark: SparkSession, root: str, out: str | None = None, run_id: str | None = None,
                      as_of=SPAN_END) -> DataFrame:
    """The whole advisory run: guarded, explained actions, one DDL script per database and a log entry.

    Writes ``scripts`` and ``log`` under ``out`` and returns the actions with
    their statements and rationale.
    """
    out = out or new_path(spark, "advice")
    a = _advisor(spark, root, as_of=as_of)
    rows = _log_rows(a)
    statements = rows.filter(F.col("ddl").isNotNull()).select("database_id", "index_name", "ddl")
    write_scripts(statements, f"{out}/scripts")
    append_log(spark, a, f"{out}/log", run_id or uuid.uuid4().hex, as_of)
    return rows.select("database_id", "table_name", "index_name", "rank", "proposed_action", "action", "reason",
                       "score", "predicted_saving_pct", "ddl", "evidence", "rationale")



# Order-preserving distinct of a list, in DuckDB.
_DISTINCT_IN_ORDER = "list_filter({l}, lambda x, i: list_position({l}, x) = i)"

CANDIDATES_FROM_HINTS_SQL = f"""
WITH h AS (
  SELECT hint_id, arg_max(database_id, captured_at) AS database_id, arg_max(table_name, captured_at) AS table_name,
         arg_max(equality_cols, captured_at) AS eq, arg_max(range_cols, captured_at) AS rng,
         arg_max_null(include_cols, captured_at) AS inc
  FROM index_hints GROUP BY hint_id
), k AS (
  SELECT *, {_DISTINCT_IN_ORDER.format(l='(eq || rng[1:1])')} AS names FROM h
), c AS (
  SELECT database_id, table_name, names,
         list_transform(names, lambda n: {{'name': n, 'descending': false}}) AS key_cols,
         list_sort(list_distinct(list_filter(rng[2:] || coalesce(inc, []), lambda x: NOT list_contains(names, x))))
           AS includes,
         'hint:' || hint_id AS origin
  FROM k WHERE len(names) > 0
)
SELECT database_id, table_name,
       'IX_' || table_name || '_' || array_to_string(list_transform(any_value(names), lambda n: regexp_replace(n, 'Id$', '')), '_')
         AS index_name,
       key_cols, includes, list_sort(list_distinct(list(origin))) AS origins
FROM c GROUP BY database_id, table_name, key_cols, includes
"""

_STATS_COLUMNS = "SELECT DISTINCT database_id, table_name, column_name, row_count, avg_width_bytes, is_primary, " \
                 "is_unbounded FROM column_stats"

SCREEN_CANDIDATES_SQL = f"""
WITH c AS ({CANDIDATES_FROM_HINTS_SQL}),
cs AS ({_STATS_COLUMNS}),
cols AS (
  SELECT database_id, table_name, index_name, key_cols,
         unnest(list_distinct(list_transform(key_cols, lambda k: k.name) || includes)) AS col FROM c
),
r AS (
  SELECT cols.database_id, cols.table_name, cols.index_name, cols.key_cols,
         CASE WHEN cs.column_name IS NULL THEN 'unknown_column' WHEN cs.is_unbounded THEN 'unbounded_column' END AS reason
  FROM cols LEFT JOIN cs ON cs.database_id = cols.database_id AND cs.table_name = cols.table_name
   AND cs.column_name = cols.col
  UNION ALL
  SELECT database_id, table_name, index_name, key_cols, 'too_many_keys' FROM c WHERE len(key_cols) > 4
  UNION ALL
  SELECT database_id, table_name, index_name, key_cols, 'too_many_includes' FROM c WHERE len(includes) > 8
)
SELECT c.database_id, c.table_name, c.index_name, c.key_cols,
       count(r.reason) = 0 AS accepted,
       coalesce(list_sort(list_distinct(list(r.reason) FILTER (WHERE r.reason IS NOT NULL))), [])::VARCHAR[]
         AS reasons
FROM c LEFT JOIN r ON r.database_id = c.database_id AND r.table_name = c.table_name AND r.index_name = c.index_name
 AND r.key_cols = c.key_cols AND r.reason IS NOT NULL
GROUP BY c.database_id, c.table_name, c.index_name, c.key_cols
"""

STORAGE_COST_SQL = f"""
WITH c AS ({CANDIDATES_FROM_HINTS_SQL}),
cs AS ({_STATS_COLUMNS}),
t AS (SELECT database_id, table_name, max(row_count) AS row_count,
             list(column_name) FILTER (WHERE is_primary) AS pk FROM cs GROUP BY ALL),
cols AS (
  SELECT c.database_id, c.table_name, c.index_name, c.key_cols, coalesce(t.row_count, 0) AS row_count,
         unnest(list_distinct(list_transform(c.key_cols, lambda k: k.name) || c.includes || coalesce(t.pk, []))) AS col
  FROM c LEFT JOIN t ON t.database_id = c.database_id AND t.table_name = c.table_name
),
w AS (
  SELECT cols.database_id, cols.table_name, cols.index_name, cols.key_cols, any_value(cols.row_count) AS row_count,
         coalesce(sum(coalesce(cs.avg_width_bytes, 0)), 0) AS width
  FROM cols LEFT JOIN cs ON cs.database_id = cols.database_id AND cs.table_name = cols.table_name
   AND cs.column_name = cols.col
  GROUP BY ALL
)
SELECT database_id, table_name, index_name, key_cols, (row_count * width // 1024)::BIGINT AS size_kib,
       (row_count * width // 1024 * 10)::BIGINT AS storage_us
FROM w
"""

# Bracket a name that is not a plain identifier, doubling any closing bracket (DuckDB).
QUOTED_NAME_SQL = ("CASE WHEN regexp_full_match({n}, '[A-Za-z_][A-Za-z0-9_]*') THEN {n} "
                   "ELSE '[' || replace({n}, ']', ']]') || ']' END")

RENDER_INDEX_DDL_SQL = f"""
SELECT database_id, table_name, index_name,
       'CREATE NONCLUSTERED INDEX ' || {QUOTED_NAME_SQL.format(n='index_name')} || ' ON dbo.'
       || {QUOTED_NAME_SQL.format(n='table_name')}
       || '(' || array_to_string(list_transform(key_cols, lambda k: {QUOTED_NAME_SQL.format(n='k.name')}
                                                 || CASE WHEN k.descending THEN ' DESC' ELSE '' END), ', ') || ')'
       || CASE WHEN len(includes) > 0
               THEN ' INCLUDE ('
                    || array_to_string(list_transform(includes, lambda x: {QUOTED_NAME_SQL.format(n='x')}), ', ')
                    || ')'
               ELSE '' END
       || ';' AS ddl
FROM ({CANDIDATES_FROM_HINTS_SQL})
"""

WRITE_INDEX_SCRIPT_SQL = f"""
SELECT database_id, row_number() OVER (PARTITION BY database_id ORDER BY index_name, ddl)::INT AS line_no,
       ddl AS line
FROM ({RENDER_INDEX_DDL_SQL})
"""

REDUNDANT_INDEXES_SQL = """
SELECT a.database_id, a.table_name, a.index_name, arg_min(b.index_name, (len(b.key_cols), b.index_name)) AS covered_by
FROM index_catalog a JOIN index_catalog b
  ON a.database_id = b.database_id AND a.table_name = b.table_name AND a.index_name <> b.index_name
 AND len(b.key_cols) >= len(a.key_cols) AND b.key_cols[1:len(a.key_cols)] = a.key_cols
 AND (len(b.key_cols) > len(a.key_cols) OR a.index_name > b.index_name)
WHERE NOT a.is_primary AND NOT a.is_unique
GROUP BY a.database_id, a.table_name, a.index_name
"""

UNUSED_INDEXES_SQL = """
WITH s AS (SELECT DISTINCT * FROM index_snapshots),
d AS (SELECT *, lag(reads) OVER w AS pr, lag(writes) OVER w AS pw FROM s
      WINDOW w AS (PARTITION BY database_id, index_name ORDER BY captured_at)),
u AS (SELECT database_id, arg_max(table_name, captured_at) AS table_name, index_name,
             coalesce(sum(CASE WHEN pr IS NULL THEN NULL WHEN reads < pr THEN reads ELSE reads - pr END), 0) AS reads,
             coalesce(sum(CASE WHEN pw IS NULL THEN NULL WHEN writes < pw THEN writes ELSE writes - pw END), 0)
               AS writes
      FROM d WHERE captured_at >= TIMESTAMP '2025-11-16' AND captured_at < TIMESTAMP '2025-12-01'
      GROUP BY database_id, index_name)
SELECT u.database_id, u.table_name, u.index_name, u.writes::BIGINT AS writes,
       coalesce(c.is_primary, false) AS is_primary, coalesce(c.is_unique, false) AS is_unique
FROM u LEFT JOIN index_catalog c ON c.database_id = u.database_id AND c.index_name = u.index_name
WHERE u.reads = 0 AND u.writes > 0
"""

APPLY_GUARDRAILS_SQL = """
SELECT x.change_id, x.database_id, x.index_name, x.action AS proposed_action,
       CASE WHEN x.action = 'drop' THEN 'keep' ELSE x.action END AS action,
       CASE WHEN x.action <> 'drop' THEN NULL
            WHEN c.is_primary OR c.is_unique THEN 'primary_or_unique'
            WHEN c.created_at > TIMESTAMP '2025-12-01' - INTERVAL 7 DAY THEN 'on_trial'
            WHEN c.index_name IS NULL THEN 'unknown_index' END AS reason
FROM index_changes x LEFT JOIN index_catalog c ON c.database_id = x.database_id AND c.index_name = x.index_name
"""

# The statement normalisation in RE2, which has no look-around: a number standing
# alone is matched with its neighbours, so the rule runs twice to reach numbers
# whose neighbour the first pass consumed.
_NUMBER = r"regexp_replace({s}, '(^|[^\w@#$.])\d+(?:\.\d+)?([^\w.]|$)', '\1?\2', 'g')"
_NORMALIZED = (
    "regexp_replace(regexp_replace(lower(regexp_replace("
    + _NUMBER.format(s=_NUMBER.format(
        s=r"regexp_replace(regexp_replace(query_text, '(?s)/\*.*?\*/', '', 'g'), '(?:\b[Nn])?''(?:[^'']|'''')*''', '?', 'g')"))
    + r", '\(\s*\?(?:\s*,\s*\?)*\s*\)', '(?)', 'g')), '\s+', ' ', 'g'), '^\s+|[\s;]+$', '', 'g')")

QUERY_PATTERNS_SQL = f"""
WITH p AS (SELECT database_id, query_id, {_NORMALIZED} AS pattern_text FROM query_texts WHERE query_text IS NOT NULL),
e AS (SELECT database_id, query_id, count(*) AS n, sum(duration_us) AS d, sum(cpu_us) AS c, sum(logical_reads) AS r
      FROM (SELECT DISTINCT ON (execution_id) * FROM query_executions) GROUP BY ALL)
SELECT p.database_id, p.pattern_text, list_sort(list_distinct(list(p.query_id))) AS query_ids,
       coalesce(sum(e.n), 0)::BIGINT AS executions, coalesce(sum(e.d), 0)::BIGINT AS total_duration_us,
       coalesce(sum(e.c), 0)::BIGINT AS total_cpu_us, coalesce(sum(e.r), 0)::BIGINT AS total_logical_reads
FROM p LEFT JOIN e ON e.database_id = p.database_id AND e.query_id = p.query_id
GROUP BY p.database_id, p.pattern_text
"""

COMPARE_DATABASES_SQL = f"""
WITH r AS (SELECT database_id, pattern_text, executions, total_duration_us / executions AS us,
                  total_logical_reads / executions AS reads FROM ({QUERY_PATTERNS_SQL}) WHERE executions > 0),
m AS (SELECT *, count(*) OVER w AS databases, median(us) OVER w AS fleet_us, median(reads) OVER w AS fleet_reads
      FROM r WINDOW w AS (PARTITION BY pattern_text))
SELECT database_id, pattern_text, databases, executions, us, fleet_us, us / nullif(fleet_us, 0), reads, fleet_reads
FROM m WHERE databases > 1
"""

PATTERN_DRIFT_SQL = f"""
WITH p AS (SELECT database_id, query_id, {_NORMALIZED} AS pattern_text FROM query_texts WHERE query_text IS NOT NULL),
e AS (SELECT * FROM (SELECT DISTINCT ON (execution_id) * FROM query_executions)
      WHERE executed_at >= TIMESTAMP '2025-11-01' AND executed_at < TIMESTAMP '2025-12-01'),
pp AS (SELECT p.database_id, p.pattern_text, e.plan_id,
              count(*) FILTER (WHERE e.executed_at < TIMESTAMP '2025-11-16') AS bn,
              count(*) FILTER (WHERE e.executed_at >= TIMESTAMP '2025-11-16') AS an,
              sum(e.duration_us) FILTER (WHERE e.executed_at < TIMESTAMP '2025-11-16') AS bd,
              sum(e.duration_us) FILTER (WHERE e.executed_at >= TIMESTAMP '2025-11-16') AS ad
       FROM e JOIN p ON p.database_id = e.database_id AND p.query_id = e.query_id
       GROUP BY ALL),
a AS (SELECT database_id, pattern_text, sum(bn)::BIGINT AS before_executions, sum(an)::BIGINT AS after_executions,
             sum(bd)::DOUBLE / nullif(sum(bn), 0) AS before_avg_duration_us,
             sum(ad)::DOUBLE / nullif(sum(an), 0) AS after_avg_duration_us,
             count(*) FILTER (WHERE bn > 0) AS plans_before, count(*) FILTER (WHERE an > 0) AS plans_after,
             count(*) FILTER (WHERE an > 0 AND bn = 0) AS new_plans,
             arg_max(plan_id, (bn, -plan_id)) FILTER (WHERE bn > 0) AS dominant_plan_before,
             arg_max(plan_id, (an, -plan_id)) FILTER (WHERE an > 0) AS dominant_plan_after
      FROM pp GROUP BY ALL)
SELECT database_id, pattern_text,
       CASE WHEN before_executions = 0 THEN 'appeared' WHEN after_executions = 0 THEN 'vanished'
            ELSE 'plan_changed' END AS drift,
       before_executions, after_executions, before_avg_duration_us, after_avg_duration_us,
       CASE WHEN before_avg_duration_us <> 0
            THEN 100.0 * (after_avg_duration_us - before_avg_duration_us) / before_avg_duration_us END
         AS duration_change_pct,
       plans_before, plans_after, new_plans, dominant_plan_before, dominant_plan_after
FROM a
WHERE before_executions = 0 OR after_executions = 0 OR new_plans > 0 OR dominant_plan_before <> dominant_plan_after
"""
