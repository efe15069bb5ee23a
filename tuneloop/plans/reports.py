"""The report view's data: what is recommended to each database, and what its past index changes brought."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tuneloop.operators import evaluate as ev
from tuneloop.plans.advice import Advisor
from tuneloop.plans.evaluation import before_after
from tuneloop.session import new_path
from tuneloop.sources.tables import scan_table
from tuneloop.sources.versions import write_version

SOURCES = ["query_texts", "query_executions", "index_catalog", "index_snapshots", "index_hints", "column_stats",
           "index_changes"]
RECOMMENDATIONS = "array<struct<rank:int,index_name:string,ddl:string,rationale:string>>"
CHANGES = ("array<struct<change_id:bigint,index_name:string,action:string,predicted_saving_pct:double,"
           "actual_saving_pct:double>>")


def feed_rows(databases: DataFrame, actions: DataFrame, changes: DataFrame, savings: DataFrame,
              top_n: int = 3) -> DataFrame:
    """One row per database: its first ``top_n`` index creations and all its applied changes.

    ``actions`` are ranked and explained; the rationale also names the queries
    that gain most. ``savings`` has the measured saving of each change.
    """
    order = Window.partitionBy("database_id").orderBy("rank")
    queries = F.array_join(F.transform("evidence", lambda e: e["query_id"].cast("string")), ", ")
    creates = (actions.filter("action = 'create'").withColumn("rank", F.row_number().over(order))
               .filter(F.col("rank") <= top_n)
               .withColumn("rationale", F.concat("rationale", F.coalesce(F.concat(F.lit("; most for queries "), queries),
                                                                         F.lit(""))))
               .groupBy("database_id")
               .agg(F.array_sort(F.collect_list(F.struct("rank", "index_name", "ddl", "rationale")))
                    .cast(RECOMMENDATIONS).alias("recommendations")))
    actual = savings.select("change_id", F.round("actual_saving_pct", 2).alias("actual_saving_pct"))
    applied = (changes.join(actual.dropDuplicates(["change_id"]), "change_id", "left").groupBy("database_id")
               .agg(F.array_sort(F.collect_list(F.struct("change_id", "index_name", "action", "predicted_saving_pct",
                                                         "actual_saving_pct"))).cast(CHANGES).alias("applied_changes")))
    return (databases.join(creates, "database_id", "left").join(applied, "database_id", "left")
            .select("database_id", F.coalesce("recommendations", F.array().cast(RECOMMENDATIONS)).alias("recommendations"),
                    F.coalesce("applied_changes", F.array().cast(CHANGES)).alias("applied_changes")))


def report_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the report's rows as the newest version under ``out`` and return them."""
    advisor, changes = Advisor(spark, root), scan_table(spark, root, "index_changes")
    databases = reduce(DataFrame.union, [scan_table(spark, root, t).select("database_id").distinct() for t in SOURCES])
    actions = advisor.guarded.join(advisor.explained.select("database_id", "table_name", "index_name", "evidence",
                                                            "rationale"), ["database_id", "table_name", "index_name"])
    savings = ev.predicted_vs_actual(changes, before_after(spark, root))
    rows = feed_rows(databases.filter("database_id IS NOT NULL").distinct(), actions, changes, savings)
    return spark.read.parquet(write_version(rows, out or new_path(spark, "report_feed")))
