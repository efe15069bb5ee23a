"""Statement patterns: group texts that differ only in literals, and read their access patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tuneloop import schemas
from tuneloop.functions.sqltext import normalize_sql, read_access
from tuneloop.functions.time import ts_lit
from tuneloop.operators.telemetry import distinct_executions, in_period

ACCESS = T.ArrayType(T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("equality", schemas.NAMES),
    T.StructField("ranges", schemas.NAMES),
    T.StructField("sort", schemas.KEY_COLS),
    T.StructField("outputs", schemas.NAMES),
    T.StructField("written", schemas.NAMES),
    T.StructField("supported", T.BooleanType()),
    T.StructField("reason", T.StringType()),
]))


@F.pandas_udf(ACCESS)
def _read_access(patterns):
    return patterns.map(read_access)


def statement_patterns(query_texts: DataFrame) -> DataFrame:
    """(database_id, query_id, pattern_text) for every stored statement with a text."""
    return (query_texts.filter(F.col("query_text").isNotNull())
            .select("database_id", "query_id", normalize_sql(F.col("query_text")).alias("pattern_text")))


def query_costs(executions: DataFrame, start=None, end=None) -> DataFrame:
    """Per database and query: executions and metric totals of ``[start, end)``."""
    ex = distinct_executions(executions, ["database_id", "query_id", "duration_us", "cpu_us",
                                          "logical_reads", "rows_written"], in_period("executed_at", start, end))
    return (ex.groupBy("database_id", "query_id")
            .agg(F.count(F.lit(1)).alias("executions"),
                 F.sum("duration_us").alias("total_duration_us"),
                 F.sum("cpu_us").alias("total_cpu_us"),
                 F.sum("logical_reads").alias("total_logical_reads"),
                 F.sum("rows_written").alias("rows_written")))


def query_costs_from_daily(daily: DataFrame) -> DataFrame:
    """The same per-query totals, summed from per-day statistics."""
    return (daily.groupBy("database_id", "query_id")
            .agg(F.sum("executions").alias("executions"),
                 F.sum("total_duration_us").alias("total_duration_us"),
                 F.sum("total_cpu_us").alias("total_cpu_us"),
                 F.sum("total_logical_reads").alias("total_logical_reads"),
                 F.sum("rows_written").alias("rows_written")))


def costs_by_pattern(query_texts: DataFrame, per_query: DataFrame) -> DataFrame:
    """Per database and pattern: its query ids and the summed cost of their executions.

    ``per_query`` holds one row per query, so the join to the texts never sees
    individual executions.
    """
    zero = F.lit(0).cast("bigint")
    return (statement_patterns(query_texts).join(per_query, ["database_id", "query_id"], "left")
            .groupBy("database_id", "pattern_text")
            .agg(F.array_sort(F.collect_set("query_id")).alias("query_ids"),
                 F.coalesce(F.sum("executions"), zero).cast("bigint").alias("executions"),
                 F.coalesce(F.sum("total_duration_us"), zero).cast("bigint").alias("total_duration_us"),
                 F.coalesce(F.sum("total_cpu_us"), zero).cast("bigint").alias("total_cpu_us"),
                 F.coalesce(F.sum("total_logical_reads"), zero).cast("bigint").alias("total_logical_reads"),
                 F.coalesce(F.sum("rows_written"), zero).cast("bigint").alias("rows_written")))


def pattern_costs(query_texts: DataFrame, executions: DataFrame, start=None, end=None) -> DataFrame:
    """Per database and pattern: its query ids and the cost of their executions in ``[start, end)``."""
    return costs_by_pattern(query_texts, query_costs(executions, start, end))


def query_patterns(query_texts: DataFrame, executions: DataFrame) -> DataFrame:
    """Statements grouped by normalised text, with their total cost."""
    return pattern_costs(query_texts, executions).drop("rows_written")


def pattern_drift(query_texts: DataFrame, executions: DataFrame, start, split, end) -> DataFrame:
    """Statement patterns whose workload changed between ``[start, split)`` and ``[split, end)``.

    Per database and pattern: executions and average duration on each side,
    the plans used on each side, plans new in the second period, and the
    dominant plan of each side (most executions, ties to the lower plan_id).
    A pattern drifts when it ``appeared`` (no executions before), ``vanished``
    (none after) or, run on both sides, ``plan_changed`` (a new plan, or
    another dominant plan). Only drifting patterns are returned.

    Executions are counted per (query, plan) before the join to the texts, so
    that join and the per-pattern grouping see one row per plan, not one per
    execution.
    """
    ex = distinct_executions(executions, ["database_id", "query_id", "plan_id", "executed_at", "duration_us"],
                             in_period("executed_at", start, end))
    early = F.col("executed_at") < ts_lit(split)
    per_plan = (ex.groupBy("database_id", "query_id", "plan_id")
                .agg(F.count_if(early).alias("_bn"), F.count_if(~early).alias("_an"),
                     F.sum(F.when(early, F.col("duration_us"))).alias("_bd"),
                     F.sum(F.when(~early, F.col("duration_us"))).alias("_ad")))
    sums = [F.sum(c).alias(c) for c in ("_bn", "_an", "_bd", "_ad")]
    plans = (per_plan.join(statement_patterns(query_texts), ["database_id", "query_id"])
             .groupBy("database_id", "pattern_text", "plan_id").agg(*sums))

    def dominant(n: str):
        return F.max_by(F.col("plan_id"), F.when(F.col(n) > 0, F.struct(F.col(n), -F.col("plan_id"))))

    out = (plans.groupBy("database_id", "pattern_text")
           .agg(F.sum("_bn").cast("bigint").alias("before_executions"),
                F.sum("_an").cast("bigint").alias("after_executions"),
                F.try_divide(F.sum("_bd").cast("double"), F.sum("_bn")).alias("before_avg_duration_us"),
                F.try_divide(F.sum("_ad").cast("double"), F.sum("_an")).alias("after_avg_duration_us"),
                F.count_if(F.col("_bn") > 0).cast("bigint").alias("plans_before"),
                F.count_if(F.col("_an") > 0).cast("bigint").alias("plans_after"),
                F.count_if((F.col("_an") > 0) & (F.col("_bn") == 0)).cast("bigint").alias("new_plans"),
                dominant("_bn").alias("dominant_plan_before"), dominant("_an").alias("dominant_plan_after")))
    drift = (F.when(F.col("before_executions") == 0, F.lit("appeared"))
             .when(F.col("after_executions") == 0, F.lit("vanished"))
             .when((F.col("new_plans") > 0) | (F.col("dominant_plan_before") != F.col("dominant_plan_after")),
                   F.lit("plan_changed")))
    change = F.when(F.col("before_avg_duration_us") != 0, 100.0 * (
        F.col("after_avg_duration_us") - F.col("before_avg_duration_us")) / F.col("before_avg_duration_us"))
    return (out.withColumn("drift", drift).filter(F.col("drift").isNotNull())
            .select("database_id", "pattern_text", "drift", "before_executions", "after_executions",
                    "before_avg_duration_us", "after_avg_duration_us", change.alias("duration_change_pct"),
                    "plans_before", "plans_after", "new_plans", "dominant_plan_before", "dominant_plan_after"))


def _name_maps(column_stats: DataFrame) -> DataFrame:
    """Per database and table (lower case): its spelling and a lower-case -> spelling map of columns."""
    cols = column_stats.select("database_id", "table_name", "column_name").distinct()
    return (cols.groupBy("database_id", F.lower("table_name").alias("_table"))
            .agg(F.max("table_name").alias("table_name"),
                 F.map_from_entries(F.collect_list(F.struct(F.lower("column_name"), "column_name")))
                 .alias("_names")))


def extract_access_patterns(query_texts: DataFrame, column_stats: DataFrame) -> DataFrame:
    """Per statement pattern and table: kind, equality, range, sort, output and written columns.

    Each distinct pattern is read once. Names are mapped back to the host's
    spelling through column_stats; a name it does not know stays as written.
    Statements the reader cannot follow (OR, subqueries, procedure calls,
    SELECT *) come out with supported false and a reason.
    """
    pats = (statement_patterns(query_texts).groupBy("database_id", "pattern_text")
            .agg(F.array_sort(F.collect_set("query_id")).alias("query_ids")))
    read = pats.select("database_id", "pattern_text", "query_ids",
                       F.explode_outer(_read_access("pattern_text")).alias("a"))
    maps = _name_maps(column_stats)
    joined = read.join(maps, (read["database_id"] == maps["database_id"]) & (F.col("a.table") == maps["_table"]),
                       "left").drop(maps["database_id"])

    def spell(arr):
        return F.transform(arr, lambda c: F.coalesce(F.try_element_at(F.col("_names"), c), c))

    return joined.select(
        "database_id", "pattern_text", "query_ids",
        F.coalesce(maps["table_name"], F.col("a.table")).alias("table_name"),
        F.col("a.kind").alias("kind"),
        spell(F.col("a.equality")).alias("equality_cols"),
        spell(F.col("a.ranges")).alias("range_cols"),
        F.transform(F.col("a.sort"), lambda k: F.struct(
            F.coalesce(F.try_element_at(F.col("_names"), k["name"]), k["name"]).alias("name"),
            k["descending"].alias("descending"))).alias("sort_keys"),
        spell(F.col("a.outputs")).alias("output_cols"),
        spell(F.col("a.written")).alias("written_cols"),
        F.coalesce(F.col("a.supported"), F.lit(False)).alias("supported"),
        F.col("a.reason").alias("reason"))
