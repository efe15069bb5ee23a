"""Scoring candidate indexes against the workload.

The model, in integers so results are exact:

    wanted   = a pattern's equality columns plus its tail column
    matched  = leading index keys that are equality columns, plus 1 if the next key is the tail
    covering = wanted and output columns all among keys, includes and primary key
    gain_pct = (90 if covering else 45) * matched div size(wanted)
    benefit  = sum(total_duration_us * max(0, gain_pct - best existing gain_pct)) div 100
    touches  = 1 for an insert or delete; for an update, 2 if it writes a key, 1 if an include, else 0
    penalty  = sum(rows_written * touches) * us_per_row
    storage  = size_kib * us_per_kib            (see candidates.storage_cost)
    score    = benefit - penalty - storage

Coverage pairs an index only with patterns whose wanted columns contain the
index's leading key (an equi-join); every other pair has gain 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tuneloop.operators.candidates import empty_names, key_names
from tuneloop.session import checkpointed

FULL_GAIN = 90
PARTIAL_GAIN = 45


def idiv(col, divisor: int):
    """Exact integer division of a non-negative bigint expression, through decimal arithmetic."""
    return F.floor(col.cast("decimal(38,0)") / F.lit(int(divisor))).cast("bigint")


def pattern_shapes(access: DataFrame, costs: DataFrame, primary_cols: DataFrame) -> DataFrame:
    """Readable patterns with their wanted, tail and output columns, cost and the table's primary key."""
    sort_names = F.transform(F.coalesce("sort_keys", F.array().cast("array<struct<name:string,descending:boolean>>")),
                             lambda k: k["name"])
    tail = F.coalesce(F.get(F.col("range_cols"), 0), F.get(sort_names, 0))
    eq = F.array_distinct(F.coalesce("equality_cols", empty_names()))
    wanted = F.array_distinct(F.concat(eq, F.when(tail.isNull(), empty_names()).otherwise(F.array(tail))))
    return (access.filter(F.col("supported") & F.col("kind").isin("select", "update", "delete"))
            .join(costs.select("database_id", "pattern_text", "executions", "total_duration_us"),
                  ["database_id", "pattern_text"])
            .join(primary_cols, ["database_id", "table_name"], "left")
            .select("database_id", "table_name", "pattern_text", "query_ids", "executions", "total_duration_us",
                    eq.alias("_eq"), tail.alias("_tail"), wanted.alias("_wanted"),
                    F.coalesce("output_cols", empty_names()).alias("_outputs"),
                    F.coalesce("primary_cols", empty_names()).alias("_pk"))
            .filter(F.size("_wanted") > 0))


def gain_pct(keys, includes, eq, tail, wanted, outputs, pk):
    """The model's percent of a pattern's time an index saves."""
    names = F.transform(keys, lambda k: k["name"])
    lead = F.aggregate(names, F.struct(F.lit(True).alias("go"), F.lit(0).alias("n")),
                       lambda acc, k: F.when(acc["go"] & F.array_contains(eq, k),
                                             F.struct(F.lit(True).alias("go"), (acc["n"] + 1).alias("n")))
                       .otherwise(F.struct(F.lit(False).alias("go"), acc["n"].alias("n"))))["n"]
    nxt = F.get(names, lead)
    matched = lead + F.when(tail.isNotNull() & nxt.isNotNull() & (nxt == tail), 1).otherwise(0)
    held = F.concat(names, F.coalesce(includes, empty_names()), pk)
    covering = F.size(F.array_except(F.concat(wanted, outputs), held)) == 0
    weight = F.when(covering, F.lit(FULL_GAIN)).otherwise(F.lit(PARTIAL_GAIN))
    return F.when(F.size(wanted) == 0, F.lit(0)).otherwise(F.floor(weight * matched / F.size(wanted))).cast("int")


def whatif_coverage(indexes: DataFrame, shapes: DataFrame) -> DataFrame:
    """Gain of each index for each pattern on its table that it can serve at all (gain > 0)."""
    idx = indexes.select("database_id", "table_name", "index_name", "key_cols", "includes",
                         F.get(key_names(F.col("key_cols")), 0).alias("_lead"))
    pats = shapes.select("*", F.explode("_wanted").alias("_lead"))
    joined = idx.join(pats, ["database_id", "table_name", "_lead"])
    return (joined.select("database_id", "table_name", "index_name", "pattern_text", "query_ids",
                          "total_duration_us",
                          gain_pct(F.col("key_cols"), F.col("includes"), F.col("_eq"), F.col("_tail"),
                                   F.col("_wanted"), F.col("_outputs"), F.col("_pk")).alias("gain_pct"))
            .filter(F.col("gain_pct") > 0))


def best_existing(existing_coverage: DataFrame) -> DataFrame:
    """Per pattern, the highest gain any existing index already gives."""
    return (existing_coverage.groupBy("database_id", "table_name", "pattern_text")
            .agg(F.max("gain_pct").alias("best_gain_pct")))


def benefit_terms(coverage: DataFrame, best: DataFrame) -> DataFrame:
    """Per candidate and pattern: the time saved beyond the best existing index, and by how many percent."""
    j = coverage.join(best, ["database_id", "table_name", "pattern_text"], "left")
    extra = F.greatest(F.lit(0), F.col("gain_pct") - F.coalesce("best_gain_pct", F.lit(0)))
    return (j.withColumn("extra_pct", extra).withColumn("benefit_us", idiv(F.col("total_duration_us") * F.col("extra_pct"), 100))
            .filter(F.col("benefit_us") > 0))


def summed_benefit():
    """The benefit of several terms together, rounded once."""
    return idiv(F.sum(F.col("total_duration_us").cast("decimal(38,0)") * F.col("extra_pct")), 100)


def read_benefit(coverage: DataFrame, best: DataFrame) -> DataFrame:
    """Per candidate: summed time saved beyond the best existing index."""
    return (benefit_terms(coverage, best)
            .groupBy("database_id", "table_name", "index_name")
            .agg(summed_benefit().alias("benefit_us")))


def write_penalty(candidates: DataFrame, access: DataFrame, costs: DataFrame, us_per_row: int = 2) -> DataFrame:
    """Write amplification: rows written by statements that must maintain the index.

    Written rows are summed first: inserts and deletes, which touch every index, per table, and
    updates per set of written columns. An index then meets only the sets that share a column with it.
    """
    table = ["database_id", "table_name"]
    writes = (access.filter(F.col("supported") & F.col("kind").isin("insert", "update", "delete"))
              .join(costs.select("database_id", "pattern_text", "rows_written"), ["database_id", "pattern_text"]))
    always = writes.filter("kind <> 'update'").groupBy(*table).agg(F.sum("rows_written").alias("_always"))
    updates = (writes.filter("kind = 'update'").groupBy(*table, F.array_sort(F.array_distinct("written_cols")).alias("_set"))
               .agg(F.sum("rows_written").alias("_rows")).select("*", F.explode("_set").alias("_column")))
    role = lambda names, weight: F.transform(names, lambda n: F.struct(n.alias("_column"), F.lit(weight).alias("_touches")))
    held = F.concat(role(key_names(F.col("key_cols")), 2), role(F.coalesce("includes", empty_names()), 1))
    keys = [*table, "index_name"]
    touched = (candidates.select(*keys, F.inline(held)).join(updates, [*table, "_column"])
               .groupBy(*keys, "_set").agg((F.max("_touches") * F.first("_rows")).alias("_rows"))
               .groupBy(*keys).agg(F.sum("_rows").alias("_updated")))
    rows = F.coalesce("_always", F.lit(0)) + F.coalesce("_updated", F.lit(0))
    return (candidates.select(*keys).distinct().join(always, table, "left").join(touched, keys, "left")
            .select(*keys, (rows * int(us_per_row)).cast("bigint").alias("penalty_us")))


def score_candidates(candidates: DataFrame, benefit: DataFrame, penalty: DataFrame, storage: DataFrame) -> DataFrame:
    """Net score per candidate: benefit minus penalty minus storage, a missing term counting 0."""
    keys = ["database_id", "table_name", "index_name"]
    zero = F.lit(0).cast("bigint")
    return (candidates.join(benefit, keys, "left").join(penalty, keys, "left")
            .join(storage.select(*keys, "size_kib", "storage_us"), keys, "left")
            .withColumn("benefit_us", F.coalesce("benefit_us", zero))
            .withColumn("penalty_us", F.coalesce("penalty_us", zero))
            .withColumn("storage_us", F.coalesce("storage_us", zero))
            .withColumn("score", F.col("benefit_us") - F.col("penalty_us") - F.col("storage_us")))


def workload_durations(costs: DataFrame) -> DataFrame:
    return costs.groupBy("database_id").agg(F.sum("total_duration_us").alias("workload_duration_us"))


def pick_greedily(scored: DataFrame, coverage: DataFrame, best: DataFrame, workload: DataFrame,
                  k: int = 3) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Up to ``k`` positive-scoring indexes per database, picked greedily.

    Each round rescores every remaining candidate against the best gain of the
    existing indexes and the picks so far, so benefit is never credited twice;
    ties go by index name. Rounds run for all databases at once; each round's
    pick and best gains are checkpointed, so a round's plan stays small and
    the picks are a union of ``k`` checkpointed sets.

    Returns the picks; the benefit terms of each, as they stood in its round, so that the
    terms of a database's picks add up to what they save together; and the best gain of every
    pattern with all picks in place.
    """
    keys = ["database_id", "table_name", "index_name"]
    costs = scored.select(*keys, "key_cols", "includes", "penalty_us", "storage_us")
    best_now = checkpointed(best)
    picks = terms = None
    for round_no in range(1, int(k) + 1):
        benefit = read_benefit(coverage, best_now)
        cand = costs if picks is None else costs.join(picks.select(*keys), keys, "left_anti")
        cand = (cand.join(benefit, keys, "left")
                .withColumn("benefit_us", F.coalesce("benefit_us", F.lit(0).cast("bigint")))
                .withColumn("score", F.col("benefit_us") - F.col("penalty_us") - F.col("storage_us"))
                .filter(F.col("score") > 0))
        w = Window.partitionBy("database_id").orderBy(F.col("score").desc(), F.col("index_name").asc())
        pick = (cand.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")
                .withColumn("rank", F.lit(round_no)))
        pick = checkpointed(pick)
        picks = pick if picks is None else picks.unionByName(pick)
        served = coverage.join(pick.select(*keys), keys, "left_semi")
        saved = benefit_terms(served, best_now)
        terms = saved if terms is None else terms.unionByName(saved)
        gains = (served.select("database_id", "table_name", "pattern_text", F.col("gain_pct").alias("best_gain_pct")))
        best_now = checkpointed(best_now.unionByName(gains).groupBy("database_id", "table_name", "pattern_text")
                                .agg(F.max("best_gain_pct").alias("best_gain_pct")))
    picks = (picks.join(workload, "database_id", "left")
             .withColumn("predicted_saving_pct",
                         F.try_divide(100.0 * F.col("benefit_us"), F.col("workload_duration_us")))
             .select("database_id", F.col("rank").cast("int"), "table_name", "index_name", "key_cols", "includes",
                     "benefit_us", "penalty_us", "storage_us", "score", "predicted_saving_pct"))
    return picks, terms, best_now


def top_recommendations(scored: DataFrame, coverage: DataFrame, best: DataFrame, workload: DataFrame,
                        k: int = 3) -> DataFrame:
    """The picks of ``pick_greedily`` alone."""
    return pick_greedily(scored, coverage, best, workload, k)[0]


def backtest_picks(picks: DataFrame, later_shapes: DataFrame, later_best: DataFrame, later_workload: DataFrame,
                   later_picks: DataFrame) -> DataFrame:
    """Score picks made on one period against the workload measured in a later one.

    A pick's realized benefit is credited as its prediction was: on the later
    patterns, beyond the best existing index and beyond the picks ranked above
    it in its database (at most ``k - 1`` of them). It is also given as a
    percent of the later workload; ``still_recommended`` says whether an
    advisory run on the later period picks it again.
    """
    keys = ["database_id", "table_name", "index_name"]
    pattern = ["database_id", "table_name", "pattern_text"]
    cov = (whatif_coverage(picks.select(*keys, "key_cols", "includes"), later_shapes)
           .join(picks.select(*keys, "rank"), keys))
    prior = (cov.select(*pattern, F.col("rank").alias("_r2"), F.col("gain_pct").alias("_g2"))
             .join(cov.select(*pattern, "index_name", "rank"), pattern)
             .filter(F.col("_r2") < F.col("rank"))
             .groupBy(*pattern, "index_name").agg(F.max("_g2").alias("_prior")))
    floor = F.greatest(F.coalesce(F.col("best_gain_pct"), F.lit(0)), F.coalesce(F.col("_prior"), F.lit(0)))
    extra = F.greatest(F.lit(0), F.col("gain_pct") - floor)
    later = (cov.join(later_best, pattern, "left").join(prior, [*pattern, "index_name"], "left")
             .groupBy(*keys)
             .agg(idiv(F.sum(F.col("total_duration_us").cast("decimal(38,0)") * extra), 100).alias("_realized")))
    again = later_picks.select(*keys, F.lit(True).alias("_again"))
    realized = F.coalesce(F.col("_realized"), F.lit(0).cast("bigint"))
    return (picks.select("database_id", "rank", *keys[1:], "key_cols", "includes",
                         F.col("benefit_us").alias("predicted_benefit_us"), "predicted_saving_pct")
            .join(later, keys, "left")
            .join(later_workload, "database_id", "left")
            .join(again, keys, "left")
            .withColumn("realized_benefit_us", realized)
            .withColumn("realized_saving_pct",
                        F.try_divide(100.0 * F.col("realized_benefit_us"), F.col("workload_duration_us")))
            .withColumn("error_pct", F.col("realized_saving_pct") - F.col("predicted_saving_pct"))
            .withColumn("still_recommended", F.coalesce(F.col("_again"), F.lit(False)))
            .select("database_id", "rank", *keys[1:], "key_cols", "includes", "predicted_benefit_us",
                    "predicted_saving_pct", "realized_benefit_us", "realized_saving_pct", "error_pct",
                    "still_recommended"))
