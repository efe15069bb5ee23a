"""Evaluation jobs: how the applied index changes did, measured on the telemetry under ``root``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneloop.functions.time import days_after, days_before, ts_lit
from tuneloop.operators import evaluate as ev
from tuneloop.operators import telemetry as tm
from tuneloop.plans.advice import QUOTED_NAME_SQL, write_scripts
from tuneloop.session import new_path, shared_dir
from tuneloop.sources.tables import scan_table

AS_OF = "2025-12-01 00:00:00"


def _report(spark: SparkSession, root: str, days: int = 14) -> DataFrame:
    """The before/after report, from the executions around the first to the last change only."""
    changes, executions = scan_table(spark, root, "index_changes"), scan_table(spark, root, "query_executions")
    first, last = changes.agg(F.min("applied_at"), F.max("applied_at")).first()
    if first is not None:
        executions = executions.filter((F.col("executed_at") >= days_before(first, days + 1))
                                       & (F.col("executed_at") < days_after(last, days + 1)))
    return ev.before_after(tm.interval_stats(executions), changes, days)


def _stored_report(spark: SparkSession, root: str, out: str) -> DataFrame:
    _report(spark, root).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def before_after(spark: SparkSession, root: str, days: int = 14) -> DataFrame:
    return _report(spark, root, days)


def detect_regressions(spark: SparkSession, root: str, threshold_pct: float = 20,
                       min_executions: int = 10) -> DataFrame:
    return ev.detect_regressions(_report(spark, root), threshold_pct, min_executions)


def plan_regressions(spark: SparkSession, root: str) -> DataFrame:
    executions = scan_table(spark, root, "query_executions")
    return ev.plan_regressions(ev.detect_regressions(_report(spark, root)), tm.plan_history(executions),
                               scan_table(spark, root, "index_changes"))


def evaluate_trials(spark: SparkSession, root: str, as_of=AS_OF, trial_days: int = 7,
                    min_executions: int = 10, out: str | None = None, change_log: str | None = None) -> DataFrame:
    """Write the before/after report, append each change's verdict to the change log, return the verdicts.

    The change log (``<shared folder>/tuneloop/change_verdicts`` unless given)
    only ever receives appended rows, stamped with the run and ``as_of``.
    """
    out = out or new_path(spark, "trial_report")
    report = _stored_report(spark, root, out)
    verdicts = ev.evaluate_trials(scan_table(spark, root, "index_changes"), report,
                                  ev.detect_regressions(report, min_executions=min_executions), as_of, trial_days,
                                  min_executions)
    change_log = change_log or f"{shared_dir(spark)}/tuneloop/change_verdicts"
    (verdicts.withColumn("run_id", F.lit(uuid.uuid4().hex)).withColumn("evaluated_at", ts_lit(as_of))
     .write.mode("append").parquet(change_log))
    return verdicts


def rollback_script(spark: SparkSession, root: str, as_of=AS_OF, trial_days: int = 7, min_executions: int = 10,
                    out: str | None = None) -> DataFrame:
    """Undo statements for the changes judged ``rollback``, written as one UTF-8 script per database.

    Returns the statements with the change each undoes; a new version of the
    scripts goes under ``out``.
    """
    changes = scan_table(spark, root, "index_changes")
    report = _stored_report(spark, root, new_path(spark, "trial_report"))
    verdicts = ev.evaluate_trials(changes, report, ev.detect_regressions(report, min_executions=min_executions),
                                  as_of, trial_days, min_executions)
    statements = ev.rollback_statements(verdicts, changes, scan_table(spark, root, "index_catalog"))
    write_scripts(statements.filter(F.col("ddl").isNotNull()).select("database_id", "index_name", "ddl"),
                  out or new_path(spark, "rollback_scripts"))
    return statements


def predicted_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    return ev.predicted_vs_actual(scan_table(spark, root, "index_changes"), _report(spark, root))


_STATS = """
SELECT database_id, query_id, time_bucket(INTERVAL 15 MINUTE, executed_at) AS interval_start,
       count(*) AS executions, sum(duration_us) AS dur, sum(cpu_us) AS cpu, sum(logical_reads) AS rds
FROM (SELECT DISTINCT ON (execution_id) * FROM query_executions) GROUP BY ALL
"""

BEFORE_AFTER_SQL = f"""
WITH s AS ({_STATS}),
j AS (
  SELECT c.change_id, s.*, s.interval_start + INTERVAL 15 MINUTE <= c.applied_at AS is_before
  FROM s JOIN index_changes c ON c.database_id = s.database_id
  WHERE (s.interval_start >= c.applied_at - INTERVAL 14 DAY AND s.interval_start + INTERVAL 15 MINUTE <= c.applied_at)
     OR (s.interval_start >= c.applied_at AND s.interval_start < c.applied_at + INTERVAL 14 DAY)
),
a AS (
  SELECT change_id, database_id, query_id,
         sum(executions) FILTER (WHERE is_before) AS be, sum(executions) FILTER (WHERE NOT is_before) AS ae,
         sum(dur) FILTER (WHERE is_before) AS bd, sum(dur) FILTER (WHERE NOT is_before) AS ad,
         sum(cpu) FILTER (WHERE is_before) AS bc, sum(cpu) FILTER (WHERE NOT is_before) AS ac,
         sum(rds) FILTER (WHERE is_before) AS br, sum(rds) FILTER (WHERE NOT is_before) AS ar
  FROM j GROUP BY ALL
),
m AS (
  SELECT change_id, database_id, query_id, coalesce(be, 0)::BIGINT AS before_executions,
         coalesce(ae, 0)::BIGINT AS after_executions,
         bd / be AS before_avg_duration_us, ad / ae AS after_avg_duration_us,
         bc / be AS before_avg_cpu_us, ac / ae AS after_avg_cpu_us,
         br / be AS before_avg_logical_reads, ar / ae AS after_avg_logical_reads
  FROM a
)
SELECT change_id, database_id, query_id, before_executions, after_executions,
       before_avg_duration_us, after_avg_duration_us,
       CASE WHEN before_avg_duration_us <> 0
            THEN 100 * (after_avg_duration_us - before_avg_duration_us) / before_avg_duration_us END
         AS duration_change_pct,
       before_avg_cpu_us, after_avg_cpu_us,
       CASE WHEN before_avg_cpu_us <> 0 THEN 100 * (after_avg_cpu_us - before_avg_cpu_us) / before_avg_cpu_us END
         AS cpu_change_pct,
       before_avg_logical_reads, after_avg_logical_reads,
       CASE WHEN before_avg_logical_reads <> 0
            THEN 100 * (after_avg_logical_reads - before_avg_logical_reads) / before_avg_logical_reads END
         AS reads_change_pct
FROM m
"""

DETECT_REGRESSIONS_SQL = f"""
SELECT change_id, database_id, query_id, before_executions, after_executions, before_avg_duration_us,
       after_avg_duration_us, duration_change_pct
FROM ({BEFORE_AFTER_SQL})
WHERE duration_change_pct > 20 AND before_executions >= 10 AND after_executions >= 10
"""

PLAN_REGRESSIONS_SQL = f"""
WITH r AS ({DETECT_REGRESSIONS_SQL}),
p AS (SELECT database_id, query_id, plan_id, min(executed_at) AS first_seen
      FROM (SELECT DISTINCT ON (execution_id) * FROM query_executions) GROUP BY ALL)
SELECT r.change_id, r.database_id, r.query_id, r.duration_change_pct,
       coalesce(list_sort(list(p.plan_id) FILTER (WHERE p.first_seen >= c.applied_at)), [])::BIGINT[]
         AS new_plan_ids,
       count(*) FILTER (WHERE p.first_seen >= c.applied_at) > 0 AS plan_changed
FROM r JOIN index_changes c ON c.change_id = r.change_id
LEFT JOIN p ON p.database_id = r.database_id AND p.query_id = r.query_id
GROUP BY r.change_id, r.database_id, r.query_id, r.duration_change_pct
"""

EVALUATE_TRIALS_SQL = f"""
WITH rep AS ({BEFORE_AFTER_SQL}),
reg AS (SELECT change_id, count(*) AS n FROM rep
        WHERE duration_change_pct > 20 AND before_executions >= 10 AND after_executions >= 10 GROUP BY ALL),
runs AS (SELECT change_id, sum(after_executions) AS ae FROM rep GROUP BY ALL)
SELECT c.change_id, c.database_id, c.index_name,
       CASE WHEN coalesce(reg.n, 0) > 0 THEN 'rollback'
            WHEN c.applied_at + INTERVAL 7 DAY > TIMESTAMP '2025-12-01' OR coalesce(runs.ae, 0) < 10 THEN 'pending'
            ELSE 'accept' END AS verdict,
       coalesce(reg.n, 0)::BIGINT AS regressions, coalesce(runs.ae, 0)::BIGINT AS after_executions
FROM index_changes c LEFT JOIN reg ON reg.change_id = c.change_id LEFT JOIN runs ON runs.change_id = c.change_id
"""

PREDICTED_VS_ACTUAL_SQL = f"""
WITH rep AS ({BEFORE_AFTER_SQL}),
s AS (SELECT change_id,
             sum(before_executions * (before_avg_duration_us - after_avg_duration_us)) AS saved,
             sum(before_executions * before_avg_duration_us) AS base
      FROM rep WHERE before_executions > 0 AND after_executions > 0 GROUP BY ALL)
SELECT c.change_id, c.database_id, c.index_name, c.predicted_saving_pct,
       CASE WHEN s.base <> 0 THEN 100 * s.saved / s.base END AS actual_saving_pct,
       CASE WHEN s.base <> 0 THEN 100 * s.saved / s.base END - c.predicted_saving_pct AS error_pct
FROM index_changes c LEFT JOIN s ON s.change_id = c.change_id
"""

ROLLBACK_SCRIPT_SQL = f"""
WITH v AS ({EVALUATE_TRIALS_SQL}),
d AS (SELECT database_id, table_name, index_name, arg_max(key_cols, created_at) AS key_cols,
             arg_max(includes, created_at) AS includes
      FROM index_catalog GROUP BY ALL),
c AS (SELECT x.change_id, x.database_id, x.table_name, x.index_name, x.action, d.key_cols, d.includes,
             d.index_name IS NOT NULL AS known
      FROM index_changes x LEFT JOIN d ON d.database_id = x.database_id AND d.table_name = x.table_name
       AND d.index_name = x.index_name
      WHERE x.action IN ('create', 'drop') AND x.change_id IN (SELECT change_id FROM v WHERE verdict = 'rollback')),
s AS (SELECT *, CASE WHEN action = 'create'
                     THEN 'DROP INDEX ' || {QUOTED_NAME_SQL.format(n='index_name')} || ' ON dbo.'
                          || {QUOTED_NAME_SQL.format(n='table_name')} || ';'
                     WHEN known
                     THEN 'CREATE NONCLUSTERED INDEX ' || {QUOTED_NAME_SQL.format(n='index_name')} || ' ON dbo.'
                          || {QUOTED_NAME_SQL.format(n='table_name')} || '('
                          || array_to_string(list_transform(key_cols, lambda k: {QUOTED_NAME_SQL.format(n='k.name')}
                                             || CASE WHEN k.descending THEN ' DESC' ELSE '' END), ', ') || ')'
                          || CASE WHEN len(coalesce(includes, [])) > 0
                                  THEN ' INCLUDE (' || array_to_string(list_transform(includes,
                                       lambda i: {QUOTED_NAME_SQL.format(n='i')}), ', ') || ')' ELSE '' END || ';'
                END AS ddl
      FROM c)
SELECT change_id, database_id, table_name, index_name, action,
       CASE WHEN action = 'create' THEN 'drop' ELSE 'create' END AS undo_action, ddl,
       CASE WHEN ddl IS NULL THEN 'definition_unknown' END AS reason
FROM s
"""
