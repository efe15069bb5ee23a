"""From scores to actions: proactive rescoring, create/drop/keep decisions, rationale and audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tuneloop.functions.time import days_before, ts_lit
from tuneloop.operators.candidates import empty_names, key_prefixes, unused_indexes
from tuneloop.operators.scoring import idiv, summed_benefit

KEYS = ["database_id", "table_name", "index_name"]


def proactive_recommendations(scored: DataFrame, coverage: DataFrame, best: DataFrame,
                              pattern_forecast: DataFrame, period_days: int) -> DataFrame:
    """Rescore candidates with each pattern's projected daily duration times the period's length.

    ``proactive`` flags a candidate that does not pay off on the measured load
    but does on the projected one.
    """
    proj = (coverage.join(best, ["database_id", "table_name", "pattern_text"], "left")
            .join(pattern_forecast.select("database_id", "pattern_text", "projected_us"),
                  ["database_id", "pattern_text"])
            .withColumn("_extra", F.greatest(F.lit(0), F.col("gain_pct") - F.coalesce("best_gain_pct", F.lit(0))))
            .groupBy(*KEYS)
            .agg(idiv(F.sum(F.round(F.col("projected_us") * int(period_days)).cast("decimal(38,0)")
                            * F.col("_extra")), 100).alias("projected_benefit_us")))
    return (scored.join(proj, KEYS, "left")
            .withColumn("projected_benefit_us", F.coalesce("projected_benefit_us", F.lit(0).cast("bigint")))
            .withColumn("projected_score", F.col("projected_benefit_us") - F.col("penalty_us") - F.col("storage_us"))
            .withColumn("proactive", (F.col("score") <= 0) & (F.col("projected_score") > 0))
            .select(*KEYS, "key_cols", "includes", "benefit_us", "penalty_us", "storage_us", "score",
                    "projected_benefit_us", "projected_score", "proactive"))


def clean_up_indexes(index_catalog: DataFrame, usage: DataFrame, as_of, trial_days: int = 7) -> DataFrame:
    """For every existing index, whether to keep it or to drop it as unused or redundant.

    Primary and unique indexes stay, then those on trial; of the rest, unused ones
    go, then those covered by an index that is neither on trial nor unused. An index
    covers another of its table whose keys start its own and whose includes it, or
    the primary key, also holds. Of two that cover each other the first by name stays.
    ``covered_by`` names the index that is kept in place of a redundant one.
    """
    names = F.transform("key_cols", lambda k: k["name"])
    unused = unused_indexes(usage, index_catalog).select("database_id", "index_name").distinct()
    primary = (index_catalog.filter("is_primary").groupBy("database_id", "table_name")
               .agg(F.flatten(F.collect_list(names)).alias("_primary")))
    ix = (index_catalog.withColumn("includes", F.coalesce("includes", empty_names()))
          .join(unused.withColumn("_unused", F.lit(True)), ["database_id", "index_name"], "left")
          .join(primary, ["database_id", "table_name"], "left")
          .withColumn("_holds", F.concat(names, "includes", F.coalesce("_primary", empty_names())))
          .withColumn("_rule", F.when(F.col("is_primary") | F.col("is_unique"), "primary_or_unique")
                      .when(F.col("created_at") > days_before(as_of, trial_days), "on_trial")
                      .when(F.col("_unused"), "unused").otherwise("open")))
    wide = ix.filter(F.col("_rule").isin("primary_or_unique", "open")).select(
        "database_id", "table_name", F.explode(key_prefixes(F.col("key_cols"))).alias("key_cols"),
        *[F.col(c).alias(f"_by_{c}") for c in ("index_id", "index_name", "includes", "_holds", "_rule")],
        F.size("key_cols").alias("_by_size"))
    mutual = ((F.col("_by__rule") == "open") & (F.col("_by_size") == F.size("key_cols"))
              & (F.size(F.array_except("_by_includes", "_holds")) == 0))
    pairs = (ix.filter("_rule = 'open'").join(wide, ["database_id", "table_name", "key_cols"])
             .filter((F.col("index_id") != F.col("_by_index_id"))
                     & (F.size(F.array_except("includes", "_by__holds")) == 0)
                     & (~mutual | (F.struct("_by_index_name", "_by_index_id") < F.struct("index_name", "index_id"))))
             .select("index_id", "_by_index_id", "_by_index_name", "_by_size"))
    gone = pairs.select(F.col("index_id").alias("_by_index_id")).distinct()
    covered = (pairs.join(gone, "_by_index_id", "left_anti").groupBy("index_id")
               .agg(F.min_by("_by_index_name", F.struct("_by_size", "_by_index_name")).alias("covered_by")))
    reason = (F.when(F.col("_rule") != "open", F.col("_rule"))
              .when(F.col("covered_by").isNotNull(), F.lit("redundant")))
    return (ix.join(covered, "index_id", "left").withColumn("reason", reason)
            .select("index_id", "database_id", "table_name", "index_name",
                    F.when(F.col("reason").isin("unused", "redundant"), "drop").otherwise("keep").alias("action"),
                    "reason", "covered_by"))


def decide_actions(picks: DataFrame, proactive: DataFrame, usage: DataFrame, index_catalog: DataFrame,
                   as_of) -> DataFrame:
    """Ranked actions per database.

    create: the greedy picks in the order of their own scores, each net of the
    picks before it, then candidates flagged proactive whose mean of current and
    projected score is positive (strongest first); drop: an
    existing index with writes and no reads in the period, or one that another
    index makes redundant (most writes first);
    keep: every other existing index (by name).
    """
    proj = proactive.select(*KEYS, "projected_score", "proactive")
    picked = (picks.join(proj, KEYS, "left")
              .select(*KEYS, "key_cols", "includes", "score", "projected_score", "predicted_saving_pct",
                      F.lit("greedy_pick").alias("reason")))
    flagged = (proactive.filter("proactive").join(picks.select(*KEYS), KEYS, "left_anti")
               .select(*KEYS, "key_cols", "includes", "score", "projected_score",
                       F.lit(None).cast("double").alias("predicted_saving_pct"),
                       F.lit("projected_load").alias("reason")))
    mean = (F.col("score") + F.col("projected_score")) / 2
    creates = (picked.withColumn("_mean", F.col("score").cast("double"))
               .unionByName(flagged.withColumn("_mean", mean.cast("double"))).filter(F.col("_mean") > 0)
               .select(*KEYS, F.lit("create").alias("action"), "key_cols", "includes",
                       F.col("_mean").alias("score"), "predicted_saving_pct", "reason",
                       F.lit(None).cast("bigint").alias("reads"), F.lit(None).cast("bigint").alias("writes"),
                       F.when(F.col("reason") == "greedy_pick", 0).otherwise(1).alias("_order"),
                       (-F.col("_mean")).cast("double").alias("_strength")))
    existing = (index_catalog.select(*KEYS, "key_cols", "includes")
                .join(usage.select("database_id", "index_name", "reads", "writes"),
                      ["database_id", "index_name"], "left")
                .join(clean_up_indexes(index_catalog, usage, as_of).filter("reason = 'redundant'")
                      .select(*KEYS, F.lit(True).alias("_redundant")).distinct(), KEYS, "left"))
    unused = (F.coalesce(F.col("reads"), F.lit(0)) == 0) & (F.coalesce(F.col("writes"), F.lit(0)) > 0)
    dropped = unused | F.coalesce("_redundant", F.lit(False))
    others = existing.select(
        *KEYS, F.when(dropped, F.lit("drop")).otherwise(F.lit("keep")).alias("action"), "key_cols",
        F.coalesce("includes", empty_names()).alias("includes"), F.lit(None).cast("double").alias("score"),
        F.lit(None).cast("double").alias("predicted_saving_pct"),
        F.when(unused, F.lit("writes_without_reads")).when(dropped, F.lit("redundant")).otherwise(F.lit("in_use")).alias("reason"),
        "reads", "writes", F.when(dropped, F.lit(2)).otherwise(F.lit(3)).alias("_order"),
        F.when(dropped, -F.coalesce("writes", F.lit(0)).cast("double")).otherwise(F.lit(0.0)).alias("_strength"))
    w = Window.partitionBy("database_id").orderBy("_order", "_strength", "index_name")
    return (creates.unionByName(others).withColumn("rank", F.row_number().over(w).cast("int"))
            .drop("_order", "_strength"))


def explain_recommendations(actions: DataFrame, terms: DataFrame, top_n: int = 5) -> DataFrame:
    """For each action, the evidence behind it, strongest first.

    ``terms`` holds what each creation saves beyond the indexes ranked before it. A create
    lists the statement patterns it speeds up most (per-group top-n
    via a window, so no group is gathered whole); a drop or keep states the
    index's reads and writes in the period.
    """
    w = Window.partitionBy(*KEYS).orderBy(F.col("benefit_us").desc(), F.col("pattern_text"))
    top = (terms.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top_n)
           .groupBy(*KEYS)
           .agg(F.transform(F.array_sort(F.collect_list(F.struct(
               "_r", F.get(F.col("query_ids"), 0).alias("query_id"), "pattern_text", "benefit_us",
               "total_duration_us", "gain_pct"))), lambda e: e.dropFields("_r")).alias("evidence")))
    sums = terms.groupBy(*KEYS).agg(summed_benefit().alias("_saved"), F.count(F.lit(1)).alias("_patterns"))
    j = actions.join(top, KEYS, "left").join(sums, KEYS, "left")
    rationale = (F.when(F.col("action") == "create", F.format_string(
        "saves an estimated %d us over %d statement patterns (net score %.0f)",
        F.coalesce("_saved", F.lit(0)), F.coalesce("_patterns", F.lit(0)), F.col("score")))
        .when((F.col("action") == "drop") & (F.col("reason") == "redundant"),
              F.lit("another index of the table starts with its keys and holds its columns"))
        .when(F.col("action") == "drop", F.format_string(
            "%d writes and no reads in the period", F.coalesce("writes", F.lit(0))))
        .otherwise(F.format_string("%d reads and %d writes in the period; %s", F.coalesce("reads", F.lit(0)),
                                   F.coalesce("writes", F.lit(0)), F.coalesce("reason", F.lit("kept")))))
    return j.select("database_id", "table_name", "index_name", "action", "rank",
                    F.when(F.col("action") == "create", F.col("evidence")).alias("evidence"),
                    rationale.alias("rationale"))


def log_entries(actions: DataFrame, run_id: str, as_of) -> DataFrame:
    """Audit-log rows for one run's actions."""
    return actions.select(F.lit(run_id).alias("run_id"), ts_lit(as_of).alias("decided_at"), *KEYS, "action",
                          "rank", F.col("score").cast("double").alias("score"),
                          F.col("predicted_saving_pct").cast("double").alias("predicted_saving_pct"),
                          "reason", "ddl", "evidence", "rationale")


def mark_latest(log: DataFrame) -> DataFrame:
    """Flag the newest entry of every index; index names are unique within a table only."""
    w = Window.partitionBy(*KEYS).orderBy(F.col("decided_at").desc(), F.col("run_id").desc())
    return log.withColumn("is_latest", F.row_number().over(w) == 1)
