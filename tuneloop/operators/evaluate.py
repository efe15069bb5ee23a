"""Evaluating applied index changes: before/after report, regressions, verdicts, calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneloop.functions.time import ts_lit
from tuneloop.operators.candidates import drop_index_ddl, index_ddl


# (summed column, before average, after average, percent change) of the report.
REPORT_METRICS = [
    ("dur", "before_avg_duration_us", "after_avg_duration_us", "duration_change_pct"),
    ("cpu", "before_avg_cpu_us", "after_avg_cpu_us", "cpu_change_pct"),
    ("reads", "before_avg_logical_reads", "after_avg_logical_reads", "reads_change_pct"),
]


def before_after(stats: DataFrame, changes: DataFrame, days: int = 14, minutes: int = 15) -> DataFrame:
    """Per change and query: executions and average metrics on each side of the change.

    Before: intervals ending at or before applied_at and starting no earlier
    than ``days`` before it; after: intervals starting in ``[applied_at,
    applied_at + days)``. An interval that straddles the change is skipped.
    """
    per_query = (stats.groupBy("database_id", "query_id", "interval_start")
                 .agg(F.sum("executions").alias("executions"),
                      F.sum("total_duration_us").alias("dur"), F.sum("total_cpu_us").alias("cpu"),
                      F.sum("total_logical_reads").alias("reads")))
    span = F.make_dt_interval(days=F.lit(int(days)))
    width = F.make_dt_interval(mins=F.lit(int(minutes)))
    # Each change is paired only with the intervals of the days its two windows
    # reach: an equi-join on (database, day), not every interval of the database.
    ch = changes.select("change_id", "database_id", "applied_at", F.explode(F.sequence(
        F.to_date(F.col("applied_at") - span), F.to_date(F.col("applied_at") + span))).alias("_day"))
    j = per_query.withColumn("_day", F.to_date("interval_start")).join(ch, ["database_id", "_day"])
    before = (F.col("interval_start") >= F.col("applied_at") - span) & (
        F.col("interval_start") + width <= F.col("applied_at"))
    after = (F.col("interval_start") >= F.col("applied_at")) & (F.col("interval_start") < F.col("applied_at") + span)
    j = j.filter(before | after).withColumn("_before", before)

    def side(flag, col):
        return F.sum(F.when(flag, F.col(col)))

    agg = (j.groupBy("change_id", "database_id", "query_id")
           .agg(*[side(F.col("_before"), c).alias(f"b_{c}") for c in ("executions", "dur", "cpu", "reads")],
                *[side(~F.col("_before"), c).alias(f"a_{c}") for c in ("executions", "dur", "cpu", "reads")]))
    out = (agg.withColumn("before_executions", F.coalesce("b_executions", F.lit(0)).cast("bigint"))
           .withColumn("after_executions", F.coalesce("a_executions", F.lit(0)).cast("bigint")))
    cols = ["change_id", "database_id", "query_id", "before_executions", "after_executions"]
    for short, before_col, after_col, pct in REPORT_METRICS:
        b = F.try_divide(F.col(f"b_{short}").cast("double"), F.col("b_executions"))
        a = F.try_divide(F.col(f"a_{short}").cast("double"), F.col("a_executions"))
        out = (out.withColumn(before_col, b).withColumn(after_col, a)
               .withColumn(pct, F.when(F.col(before_col) != 0,
                                       100.0 * (F.col(after_col) - F.col(before_col)) / F.col(before_col))))
        cols += [before_col, after_col, pct]
    return out.select(*cols)


def detect_regressions(report: DataFrame, threshold_pct: float = 20, min_executions: int = 10) -> DataFrame:
    """Report rows whose average duration rose by more than the threshold, with enough runs on both sides."""
    return (report.filter((F.col("duration_change_pct") > threshold_pct)
                          & (F.col("before_executions") >= min_executions)
                          & (F.col("after_executions") >= min_executions))
            .select("change_id", "database_id", "query_id", "before_executions", "after_executions",
                    "before_avg_duration_us", "after_avg_duration_us", "duration_change_pct"))


def plan_regressions(regressions: DataFrame, plans: DataFrame, changes: DataFrame) -> DataFrame:
    """Regressed queries with the plans that first appeared at or after the change."""
    r = regressions.join(changes.select("change_id", "applied_at"), "change_id")
    p = plans.select("database_id", "query_id", "plan_id", "first_seen")
    joined = r.join(p, ["database_id", "query_id"], "left")
    new = F.when(F.col("first_seen") >= F.col("applied_at"), F.col("plan_id"))
    return (joined.groupBy("change_id", "database_id", "query_id", "duration_change_pct")
            .agg(F.array_sort(F.collect_list(new)).alias("new_plan_ids"))
            .withColumn("plan_changed", F.size("new_plan_ids") > 0)
            .select("change_id", "database_id", "query_id", "duration_change_pct", "new_plan_ids", "plan_changed"))


def evaluate_trials(changes: DataFrame, report: DataFrame, regressions: DataFrame, as_of,
                    trial_days: int = 7, min_executions: int = 10) -> DataFrame:
    """Verdict per change: rollback when a query regressed; pending while on trial or short of runs; else accept."""
    flagged = regressions.groupBy("change_id").agg(F.count(F.lit(1)).alias("_regressions"))
    runs = report.groupBy("change_id").agg(F.sum("after_executions").alias("_after"))
    c = (changes.select("change_id", "database_id", "index_name", "applied_at")
         .join(flagged, "change_id", "left").join(runs, "change_id", "left")
         .withColumn("regressions", F.coalesce("_regressions", F.lit(0)).cast("bigint"))
         .withColumn("after_executions", F.coalesce("_after", F.lit(0)).cast("bigint")))
    on_trial = F.col("applied_at") + F.make_dt_interval(days=F.lit(int(trial_days))) > ts_lit(as_of)
    verdict = (F.when(F.col("regressions") > 0, F.lit("rollback"))
               .when(on_trial | (F.col("after_executions") < min_executions), F.lit("pending"))
               .otherwise(F.lit("accept")))
    return c.select("change_id", "database_id", "index_name", verdict.alias("verdict"), "regressions",
                    "after_executions")


def predicted_vs_actual(changes: DataFrame, report: DataFrame) -> DataFrame:
    """Predicted against measured saving of each change, as a percent of the workload's duration.

    The measured saving weights each query by its executions before the change.
    """
    counted = report.filter((F.col("before_executions") > 0) & (F.col("after_executions") > 0))
    be = F.col("before_executions").cast("double")
    saving = counted.groupBy("change_id").agg(
        F.sum(be * (F.col("before_avg_duration_us") - F.col("after_avg_duration_us"))).alias("_saved"),
        F.sum(be * F.col("before_avg_duration_us")).alias("_base"))
    return (changes.select("change_id", "database_id", "index_name", "predicted_saving_pct")
            .join(saving, "change_id", "left")
            .withColumn("actual_saving_pct", F.when(F.col("_base") != 0, 100.0 * F.col("_saved") / F.col("_base")))
            .withColumn("error_pct", F.col("actual_saving_pct") - F.col("predicted_saving_pct"))
            .select("change_id", "database_id", "index_name", "predicted_saving_pct", "actual_saving_pct",
                    "error_pct"))


def apply_guardrails(actions: DataFrame, index_catalog: DataFrame, as_of, trial_days: int = 7) -> DataFrame:
    """Turn forbidden drops into keeps, with a reason; other actions keep the reason they came with.

    Never drops a primary or unique index, nor one created within
    ``trial_days`` of ``as_of``, nor one the catalogue does not know.
    """
    cat = index_catalog.select("database_id", "index_name", F.col("is_primary").alias("_pk"),
                               F.col("is_unique").alias("_uq"), F.col("created_at").alias("_created"),
                               F.lit(True).alias("_known"))
    j = actions.join(cat, ["database_id", "index_name"], "left")
    is_drop = F.col("action") == "drop"
    prior = F.col("reason") if "reason" in actions.columns else F.lit(None).cast("string")
    trial = F.col("_created") > ts_lit(as_of) - F.make_dt_interval(days=F.lit(int(trial_days)))
    reason = (F.when(~is_drop, F.lit(None).cast("string"))
              .when(F.coalesce(F.col("_pk"), F.lit(False)) | F.coalesce(F.col("_uq"), F.lit(False)),
                    F.lit("primary_or_unique"))
              .when(F.coalesce(trial, F.lit(False)), F.lit("on_trial"))
              .when(F.col("_known").isNull(), F.lit("unknown_index")))
    return (j.withColumn("proposed_action", F.col("action"))
            .withColumn("_blocked", reason)
            .withColumn("action", F.when(F.col("_blocked").isNotNull(), F.lit("keep")).otherwise(F.col("action")))
            .withColumn("reason", F.coalesce("_blocked", prior)).drop("_blocked")
            .drop("_pk", "_uq", "_created", "_known"))


def rollback_statements(verdicts: DataFrame, changes: DataFrame, index_catalog: DataFrame) -> DataFrame:
    """The statement that undoes each change judged ``rollback``.

    A created index is dropped again. A dropped index is created again from
    its latest catalogue definition (keys with directions, includes); without
    one the row has no statement and the reason ``definition_unknown``.
    """
    keys = ["database_id", "table_name", "index_name"]
    rolled = verdicts.filter(F.col("verdict") == "rollback").select("change_id")
    definitions = (index_catalog.groupBy(*keys)
                   .agg(F.max_by(F.struct("key_cols", "includes"), F.col("created_at")).alias("_def")))
    ch = (changes.join(rolled, "change_id", "left_semi").filter(F.col("action").isin("create", "drop"))
          .join(definitions, keys, "left"))
    undo = F.when(F.col("action") == "create", F.lit("drop")).otherwise(F.lit("create"))
    ddl = (F.when(F.col("action") == "create", drop_index_ddl(F.col("table_name"), F.col("index_name")))
           .when(F.col("_def").isNotNull(), index_ddl(F.col("table_name"), F.col("index_name"),
                                                      F.col("_def.key_cols"), F.col("_def.includes"))))
    return ch.select("change_id", *keys, "action", undo.alias("undo_action"), ddl.alias("ddl"),
                     F.when(ddl.isNull(), F.lit("definition_unknown")).alias("reason"))
