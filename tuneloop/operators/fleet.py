"""Work across the databases of a fleet: comparing what they pay for the same statements, and staging a rollout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tuneloop.session import checkpointed


def exact_medians(rows: DataFrame, group: list[str], value: str) -> DataFrame:
    """The exact median of ``value`` per group (group columns and ``median``); nulls are skipped.

    The distinct values are sorted across the cluster and numbered from totals of each
    group's part in each partition, so a group may be as large as the whole table.
    """
    counted = rows.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = checkpointed(counted.repartitionByRange(*group, value).withColumn("_part", F.spark_partition_id()))
    whole = Window.partitionBy(*group)
    parts = (placed.groupBy(*group, "_part").agg(F.sum("_n").alias("_of_part"))
             .withColumn("_total", F.sum("_of_part").over(whole))
             .withColumn("_before", F.sum("_of_part").over(whole.orderBy("_part")) - F.col("_of_part")))
    within = Window.partitionBy(*group, "_part").orderBy(value)
    last = F.col("_before") + F.col("_through")
    holds = lambda rank: (last - F.col("_n") < rank) & (rank <= last)
    middle = holds(F.floor((F.col("_total") + 1) / 2)) | holds(F.floor(F.col("_total") / 2) + 1)
    return (placed.withColumn("_through", F.sum("_n").over(within)).join(parts, [*group, "_part"]).filter(middle)
            .groupBy(*group).agg(((F.min(value) + F.max(value)) / 2).alias("median")))


def compare_databases(patterns: DataFrame) -> DataFrame:
    """What each statement pattern costs in a database against its usual cost in the fleet.

    ``patterns`` has one row per database and pattern with executions and totals. The
    usual cost is the median of the databases' own averages, each database counting once;
    patterns that run in one database alone are left out.
    """
    ran = checkpointed(patterns.filter("executions > 0").select(
        "database_id", "pattern_text", "executions", (F.col("total_duration_us") / F.col("executions")).alias("avg_duration_us"),
        (F.col("total_logical_reads") / F.col("executions")).alias("avg_logical_reads")))
    shared = ran.groupBy("pattern_text").agg(F.count(F.lit(1)).alias("databases")).filter("databases > 1")
    metrics = ran.select("pattern_text", F.expr(
        "stack(2, 'duration', avg_duration_us, 'reads', avg_logical_reads) AS (metric, average)"))
    usual = (exact_medians(metrics, ["pattern_text", "metric"], "average").groupBy("pattern_text")
             .agg(F.max(F.when(F.col("metric") == "duration", F.col("median"))).alias("fleet_duration_us"),
                  F.max(F.when(F.col("metric") == "reads", F.col("median"))).alias("fleet_logical_reads")))
    return (ran.join(shared.join(usual, "pattern_text"), "pattern_text")
            .select("database_id", "pattern_text", "databases", "executions", "avg_duration_us", "fleet_duration_us",
                    F.try_divide("avg_duration_us", "fleet_duration_us").alias("slowdown"),
                    "avg_logical_reads", "fleet_logical_reads"))


def index_shape(table: str = "table_name", keys: str = "key_cols", includes: str = "includes"):
    """One text for an index's table, keys and includes, equal for equal indexes of different databases."""
    names = F.transform(keys, lambda k: F.concat(k["name"], F.when(k["descending"], F.lit(" desc")).otherwise(F.lit(""))))
    held = F.coalesce(F.sort_array(includes), F.array().cast("array<string>"))
    return F.lower(F.to_json(F.struct(F.col(table).alias("t"), names.alias("k"), held.alias("i"))))


def rollout_waves(creates: DataFrame, sizes: tuple[int, ...] = (2, 8)) -> DataFrame:
    """Split recommended index creations into trial waves of whole databases.

    Each wave but the last takes as many databases as ``sizes`` says, one by one: the next
    is the one whose indexes, not tried in any database so far, promise the fleet most by
    their summed scores. Once every index has been tried, they count as new again. The last wave takes all others.
    Ties go to the smaller database_id.

    Returns the columns of ``creates`` with ``wave`` (from 1), ``first_trial`` (no earlier wave tries this
    index) and ``covered_pct``, the share of the fleet's promised saving whose indexes have been tried once the wave is done.
    """
    creates = checkpointed(creates.withColumn("_shape", index_shape()))
    worth = creates.groupBy("_shape").agg(F.sum("score").alias("_worth"))
    offers = checkpointed(creates.select("database_id", "_shape").distinct().join(worth, "_shape"))
    chosen, tried, wave = {}, [], 0
    for wave, size in enumerate(sizes, 1):
        for _ in range(size):
            open_ = offers.filter(~F.col("database_id").isin(list(chosen)))
            new = F.sum(F.when(~F.col("_shape").isin(tried), F.col("_worth")))
            best = (open_.groupBy("database_id").agg(new.alias("new"), F.sum("_worth").alias("all"),
                                                     F.collect_set("_shape").alias("shapes"))
                    .orderBy(F.desc_nulls_last("new"), F.desc("all"), "database_id").first())
            if best is None:
                break
            chosen[best.database_id] = wave
            tried = (tried if best.new is not None else []) + best.shapes
    in_wave = F.lit(wave + 1)
    for number in range(1, wave + 1):
        in_wave = F.when(F.col("database_id").isin([d for d, w in chosen.items() if w == number]), number).otherwise(in_wave)
    first = offers.withColumn("_wave", in_wave).groupBy("_shape").agg(F.min("_wave").alias("_first"), F.first("_worth").alias("_worth"))
    reached = {r["_first"]: float(r["_worth"]) for r in first.groupBy("_first").agg(F.sum("_worth").alias("_worth")).collect()}
    covered = F.lit(0.0)
    for number in sorted(reached):
        share = 100 * sum(w for n, w in reached.items() if n <= number) / sum(reached.values())
        covered = F.when(F.col("wave") >= number, share).otherwise(covered)
    return (creates.withColumn("wave", in_wave).join(first.select("_shape", "_first"), "_shape")
            .withColumn("first_trial", F.col("wave") == F.col("_first")).withColumn("covered_pct", covered)
            .drop("_shape", "_first"))
