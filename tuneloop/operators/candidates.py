"""Candidate indexes: proposed from hints and from costly statement patterns, merged, screened,
sized and rendered as DDL.

A candidate row is (database_id, table_name, index_name, key_cols, includes,
origins); key_cols is an ordered list of (name, descending) and includes is a
sorted list of names. Prefix tests between candidates or indexes are equi-joins
of one side's keys against the exploded key prefixes of the other, so only
true prefix matches are ever paired, however many indexes share a leading key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tuneloop.functions.text import index_name, quote_name
from tuneloop.session import checkpointed


def empty_names():
    return F.array().cast("array<string>")


def key_names(keys):
    return F.transform(keys, lambda k: k["name"])


def key_prefixes(keys, proper: bool = False):
    """Every leading part of an array, shortest first; ``proper`` leaves out the whole array."""
    prefixes = F.transform(keys, lambda _k, i: F.slice(keys, 1, i + 1))
    return F.slice(prefixes, 1, F.size(keys) - 1) if proper else prefixes


def ascending_keys(names):
    return F.transform(names, lambda n: F.struct(n.alias("name"), F.lit(False).alias("descending")))


def clean_includes(includes, keys):
    """Distinct includes without key names, sorted by code point."""
    return F.array_sort(F.array_except(F.coalesce(includes, empty_names()), key_names(keys)))


def _finish(df: DataFrame) -> DataFrame:
    return (df.withColumn("includes", clean_includes(F.col("includes"), F.col("key_cols")))
            .withColumn("origins", F.array_sort(F.array_distinct("origins")))
            .withColumn("index_name", index_name(F.col("table_name"), F.col("key_cols")))
            .select("database_id", "table_name", "index_name", "key_cols", "includes", "origins"))


def latest_hints(hints: DataFrame) -> DataFrame:
    """Each hint's latest snapshot: the columns it asks for now."""
    latest = F.max_by(F.struct("database_id", "query_id", "table_name", "equality_cols", "range_cols",
                               "include_cols", "impact_pct", "uses"), F.col("captured_at"))
    return hints.groupBy("hint_id").agg(latest.alias("h")).select("hint_id", "h.*")


def candidates_from_hints(hints: DataFrame) -> DataFrame:
    """One candidate per distinct index that missing-index hints ask for.

    Keys are the equality columns in order, then the first range column, all
    ascending; the other range columns and the include columns are included.
    The hint's own impact estimate is not used as a score.
    """
    h = latest_hints(hints)
    names = F.array_distinct(F.concat(F.coalesce("equality_cols", empty_names()),
                                      F.slice(F.coalesce("range_cols", empty_names()), 1, 1)))
    rest = F.concat(F.slice(F.coalesce("range_cols", empty_names()), F.lit(2), F.greatest(F.size("range_cols"), F.lit(1))),
                    F.coalesce("include_cols", empty_names()))
    c = (h.select("database_id", "table_name", ascending_keys(names).alias("key_cols"),
                  rest.alias("includes"), F.concat(F.lit("hint:"), F.col("hint_id").cast("string")).alias("origin"))
         .filter(F.size("key_cols") > 0)
         .withColumn("includes", clean_includes(F.col("includes"), F.col("key_cols"))))
    return _finish(c.groupBy("database_id", "table_name", "key_cols", "includes")
                   .agg(F.collect_set("origin").alias("origins")))


def query_index_shape(access: DataFrame, primary_cols: DataFrame) -> DataFrame:
    """The index each statement pattern wants on each table it reads.

    Keys are its equality columns, then the tail: the first range column or,
    failing that, the first sort column, descending when the statement sorts
    it so. Includes are the other columns it needs (outputs, ranges, sorts),
    except the table's primary key columns. A pattern with no keys wants none.
    """
    sort_names = key_names(F.coalesce("sort_keys", F.array().cast("array<struct<name:string,descending:boolean>>")))
    tail = F.coalesce(F.get(F.col("range_cols"), 0), F.get(sort_names, 0))
    tail_desc = F.coalesce(F.array_contains(
        F.transform(F.filter("sort_keys", lambda k: k["descending"]), lambda k: k["name"]), tail), F.lit(False))
    eq = F.coalesce("equality_cols", empty_names())
    eq_keys = F.transform(F.filter(eq, lambda n: n != F.coalesce(tail, F.lit(""))),
                          lambda n: F.struct(n.alias("name"), F.lit(False).alias("descending")))
    tail_key = F.when(tail.isNull(), F.array()).otherwise(
        F.array(F.struct(tail.alias("name"), tail_desc.alias("descending"))))
    keys = F.concat(F.array_distinct(eq_keys), tail_key)
    needed = F.concat(F.coalesce("output_cols", empty_names()), F.coalesce("range_cols", empty_names()), sort_names)
    shaped = (access.filter(F.col("supported") & F.col("kind").isin("select", "update", "delete"))
              .join(primary_cols, ["database_id", "table_name"], "left")
              .withColumn("key_cols", keys)
              .withColumn("includes", F.array_except(
                  F.array_except(needed, key_names(F.col("key_cols"))),
                  F.coalesce("primary_cols", empty_names()))))
    return shaped.filter(F.size("key_cols") > 0)


def primary_columns(column_stats: DataFrame) -> DataFrame:
    """Per database and table, the primary key's columns from column_stats."""
    return (column_stats.filter(F.col("is_primary"))
            .groupBy("database_id", "table_name")
            .agg(F.array_sort(F.collect_set("column_name")).alias("primary_cols")))


def costly_patterns(costs: DataFrame, min_share: float = 0.0) -> DataFrame:
    """Patterns taking at least ``min_share`` of their database's total duration."""
    db_totals = costs.groupBy("database_id").agg(F.sum("total_duration_us").alias("_db_total"))
    share = F.try_divide(F.col("total_duration_us").cast("double"), F.col("_db_total"))
    return costs.join(db_totals, "database_id").filter(share >= min_share).drop("_db_total")


def candidates_from_queries(access: DataFrame, costs: DataFrame, column_stats: DataFrame,
                            min_share: float = 0.0) -> DataFrame:
    """One candidate per costly statement pattern and table it reads; origins are 'query:<id>'."""
    costly = costly_patterns(costs, min_share).select("database_id", "pattern_text")
    shaped = query_index_shape(access.join(costly, ["database_id", "pattern_text"], "left_semi"),
                               primary_columns(column_stats))
    c = shaped.select("database_id", "table_name", "key_cols",
                      clean_includes(F.col("includes"), F.col("key_cols")).alias("includes"),
                      F.transform("query_ids", lambda q: F.concat(F.lit("query:"), q.cast("string"))).alias("o"))
    return _finish(c.groupBy("database_id", "table_name", "key_cols", "includes")
                   .agg(F.flatten(F.collect_list("o")).alias("origins")))


def merge_equal_keys(candidates: DataFrame) -> DataFrame:
    """Candidates with equal key names become one; a key is descending if any of them has it so."""
    c = candidates.withColumn("_names", key_names(F.col("key_cols")))
    directions = (c.select("database_id", "table_name", "_names", F.posexplode("key_cols").alias("_pos", "_k"))
                  .groupBy("database_id", "table_name", "_names", "_pos")
                  .agg(F.bool_or("_k.descending").alias("_desc"))
                  .groupBy("database_id", "table_name", "_names")
                  .agg(F.array_sort(F.collect_list(F.struct("_pos", "_desc"))).alias("_dirs")))
    merged = (c.groupBy("database_id", "table_name", "_names")
              .agg(F.array_distinct(F.flatten(F.collect_list(F.coalesce("includes", empty_names())))).alias("includes"),
                   F.array_distinct(F.flatten(F.collect_list("origins"))).alias("origins")))
    return (merged.join(directions, ["database_id", "table_name", "_names"])
            .withColumn("key_cols", F.zip_with("_names", "_dirs", lambda n, d: F.struct(
                n.alias("name"), d["_desc"].alias("descending"))))
            .drop("_dirs"))


def _extensions(a: DataFrame, b: DataFrame) -> DataFrame:
    """Pairs where b's key names (``_bnames``) properly extend a's (``_names``).

    b's proper prefixes are exploded and equi-joined to a's key names, so
    every joined pair is a match. b's columns carry their own names so the
    self-join stays unambiguous.
    """
    prefixes = b.select("*", F.explode(key_prefixes(F.col("_bnames"), proper=True)).alias("_prefix"))
    cond = ((F.col("database_id") == F.col("_bdb")) & (F.col("table_name") == F.col("_btable"))
            & (F.col("_names") == F.col("_prefix")))
    return a.join(prefixes, cond).drop("_prefix")


def _as_extension(df: DataFrame) -> DataFrame:
    return df.select(F.col("database_id").alias("_bdb"), F.col("table_name").alias("_btable"),
                     F.col("_names").alias("_bnames"), F.col("index_name").alias("_bname"))


def dedupe_candidates(candidates: DataFrame, index_catalog: DataFrame) -> DataFrame:
    """Merge equal candidates, fold key prefixes into their shortest extension, drop covered ones.

    1. Equal key names merge (descending wins; includes and origins unite).
    2. A candidate whose key names are a proper prefix of another's folds into
       the shortest surviving extension, ties by index name.
    3. A candidate is dropped when an existing index of the table starts with
       its keys (names and directions) and, with the primary index, holds all
       its includes.

    The merged and the folded sets are checkpointed: each is read several
    times by the self-joins that follow.
    """
    merged = checkpointed(merge_equal_keys(candidates)
                          .withColumn("index_name", index_name(F.col("table_name"), F.col("key_cols"))))
    has_ext = merged.select("database_id", "table_name",
                            F.explode(key_prefixes(F.col("_names"), proper=True)).alias("_names")).distinct()
    survivors = merged.join(has_ext, ["database_id", "table_name", "_names"], "left_anti")
    folding = merged.join(has_ext, ["database_id", "table_name", "_names"], "left_semi")
    target = (_extensions(folding, _as_extension(survivors))
              .groupBy("database_id", "table_name", "_names")
              .agg(F.min_by(F.col("_bnames"), F.struct(F.size("_bnames"), F.col("_bname"))).alias("_into"),
                   F.first("includes").alias("includes"), F.first("origins").alias("origins")))
    folded = (target.groupBy("database_id", "table_name", F.col("_into").alias("_names"))
              .agg(F.flatten(F.collect_list("includes")).alias("_fincl"),
                   F.flatten(F.collect_list("origins")).alias("_forig")))
    united = (survivors.join(folded, ["database_id", "table_name", "_names"], "left")
              .withColumn("includes", F.concat("includes", F.coalesce("_fincl", empty_names())))
              .withColumn("origins", F.concat("origins", F.coalesce("_forig", empty_names()))))
    united = checkpointed(_finish(united))
    return united.join(covered_by_existing(united, index_catalog),
                       ["database_id", "table_name", "key_cols"], "left_anti")


def covered_by_existing(candidates: DataFrame, index_catalog: DataFrame) -> DataFrame:
    """(database_id, table_name, key_cols) of candidates an existing index already serves."""
    pk = (index_catalog.filter(F.col("is_primary"))
          .groupBy("database_id", "table_name")
          .agg(F.flatten(F.collect_list(key_names(F.col("key_cols")))).alias("_pk")))
    e = (index_catalog.join(pk, ["database_id", "table_name"], "left")
         .select("database_id", "table_name", F.explode(key_prefixes(F.col("key_cols"))).alias("key_cols"),
                 F.concat(key_names(F.col("key_cols")), F.coalesce("includes", empty_names()),
                          F.coalesce("_pk", empty_names())).alias("_held")))
    c = candidates.select("database_id", "table_name", "key_cols", "includes")
    return (c.join(e, ["database_id", "table_name", "key_cols"])
            .filter(F.size(F.array_except(F.col("includes"), F.col("_held"))) == 0)
            .select("database_id", "table_name", "key_cols").distinct())


def distinct_column_stats(column_stats: DataFrame) -> DataFrame:
    return column_stats.dropDuplicates(["database_id", "table_name", "column_name"])


def screen_candidates(candidates: DataFrame, column_stats: DataFrame, max_keys: int = 4,
                      max_includes: int = 8) -> DataFrame:
    """Accept or reject each candidate, with sorted reasons.

    unknown_column: a key or include with no column_stats row; unbounded_column:
    one that is an unbounded text column; too_many_keys / too_many_includes:
    over the limits.
    """
    stats = distinct_column_stats(column_stats).select(
        "database_id", "table_name", F.col("column_name").alias("_col"), "is_unbounded")
    cols = candidates.select("database_id", "table_name", "index_name", "key_cols",
                             F.explode(F.array_distinct(F.concat(key_names(F.col("key_cols")),
                                                                 F.coalesce("includes", empty_names())))).alias("_col"))
    col_reasons = (cols.join(stats, ["database_id", "table_name", "_col"], "left")
                   .select("database_id", "table_name", "index_name", "key_cols",
                           F.when(F.col("is_unbounded").isNull(), F.lit("unknown_column"))
                           .when(F.col("is_unbounded"), F.lit("unbounded_column")).alias("_reason")))
    size_reasons = candidates.select(
        "database_id", "table_name", "index_name", "key_cols",
        F.explode(F.array_compact(F.array(
            F.when(F.size("key_cols") > max_keys, F.lit("too_many_keys")),
            F.when(F.size(F.coalesce("includes", empty_names())) > max_includes, F.lit("too_many_includes")))))
        .alias("_reason"))
    reasons = (col_reasons.unionByName(size_reasons).filter(F.col("_reason").isNotNull())
               .groupBy("database_id", "table_name", "index_name", "key_cols")
               .agg(F.array_sort(F.collect_set("_reason")).alias("reasons")))
    return (candidates.select("database_id", "table_name", "index_name", "key_cols")
            .join(reasons, ["database_id", "table_name", "index_name", "key_cols"], "left")
            .withColumn("reasons", F.coalesce("reasons", empty_names()))
            .withColumn("accepted", F.size("reasons") == 0)
            .select("database_id", "table_name", "index_name", "key_cols", "accepted", "reasons"))


def storage_cost(candidates: DataFrame, column_stats: DataFrame, us_per_kib: int = 10) -> DataFrame:
    """Estimated size of each candidate (keys, includes and primary columns) and its upkeep cost."""
    stats = distinct_column_stats(column_stats)
    widths = stats.select("database_id", "table_name", F.col("column_name").alias("_col"),
                          F.coalesce("avg_width_bytes", F.lit(0)).cast("bigint").alias("_w"))
    tables = (stats.groupBy("database_id", "table_name")
              .agg(F.max("row_count").alias("_rows"),
                   F.collect_set(F.when(F.col("is_primary"), F.col("column_name"))).alias("_pk")))
    c = candidates.join(tables, ["database_id", "table_name"], "left")
    cols = c.select("database_id", "table_name", "index_name", "key_cols",
                    F.coalesce("_rows", F.lit(0)).cast("bigint").alias("_rows"),
                    F.explode(F.array_distinct(F.concat(key_names(F.col("key_cols")),
                                                        F.coalesce("includes", empty_names()),
                                                        F.coalesce("_pk", empty_names())))).alias("_col"))
    sized = (cols.join(widths, ["database_id", "table_name", "_col"], "left")
             .groupBy("database_id", "table_name", "index_name", "key_cols")
             .agg(F.max("_rows").alias("_rows"), F.coalesce(F.sum("_w"), F.lit(0)).alias("_width")))
    size = F.floor((F.col("_rows").cast("decimal(38,0)") * F.col("_width")) / F.lit(1024)).cast("bigint")
    return (sized.withColumn("size_kib", size)
            .withColumn("storage_us", F.col("size_kib") * F.lit(int(us_per_kib)))
            .select("database_id", "table_name", "index_name", "key_cols", "size_kib", "storage_us"))


def index_ddl(table_name, index_name_col, key_cols, includes):
    """``CREATE NONCLUSTERED INDEX name ON dbo.table(keys) [INCLUDE (cols)];``"""
    keys = F.array_join(F.transform(key_cols, lambda k: F.concat(
        quote_name(k["name"]), F.when(k["descending"], F.lit(" DESC")).otherwise(F.lit("")))), ", ")
    incl = F.coalesce(includes, empty_names())
    include_part = F.when(F.size(incl) > 0, F.concat(
        F.lit(" INCLUDE ("), F.array_join(F.transform(incl, quote_name), ", "), F.lit(")"))).otherwise(F.lit(""))
    return F.concat(F.lit("CREATE NONCLUSTERED INDEX "), quote_name(index_name_col), F.lit(" ON dbo."),
                    quote_name(table_name), F.lit("("), keys, F.lit(")"), include_part, F.lit(";"))


def drop_index_ddl(table_name, index_name_col):
    return F.concat(F.lit("DROP INDEX "), quote_name(index_name_col), F.lit(" ON dbo."),
                    quote_name(table_name), F.lit(";"))


def render_index_ddl(candidates: DataFrame) -> DataFrame:
    return candidates.select("database_id", "table_name", "index_name",
                             index_ddl(F.col("table_name"), F.col("index_name"), F.col("key_cols"),
                                       F.col("includes")).alias("ddl"))


def script_lines(ddl: DataFrame) -> DataFrame:
    """Number each database's statements in script order: index name, then the statement."""
    w = Window.partitionBy("database_id").orderBy("index_name", "ddl")
    return ddl.select("database_id", "index_name", "ddl",
                      F.row_number().over(w).cast("int").alias("line_no"))


def redundant_indexes(index_catalog: DataFrame) -> DataFrame:
    """Non-key indexes whose keys (names and directions) start another index's keys.

    With equal keys only the index with the greater name is redundant. The
    covering index is the one with the fewest keys, ties by name.
    """
    a = index_catalog.filter(~F.col("is_primary") & ~F.col("is_unique")).select(
        "database_id", "table_name", "index_name", "key_cols")
    b = index_catalog.select("database_id", "table_name", F.col("index_name").alias("_bname"),
                             F.col("key_cols").alias("_bkeys"),
                             F.explode(key_prefixes(F.col("key_cols"))).alias("key_cols"))
    return (a.join(b, ["database_id", "table_name", "key_cols"])
            .filter((F.col("index_name") != F.col("_bname"))
                    & ((F.size("_bkeys") > F.size("key_cols")) | (F.col("index_name") > F.col("_bname"))))
            .groupBy("database_id", "table_name", "index_name")
            .agg(F.min_by("_bname", F.struct(F.size("_bkeys"), F.col("_bname"))).alias("covered_by")))


def unused_indexes(usage: DataFrame, index_catalog: DataFrame) -> DataFrame:
    """Indexes with writes and no reads in the period, with their key flags (false when unknown)."""
    flags = index_catalog.select("database_id", "index_name", "is_primary", "is_unique")
    return (usage.filter((F.col("reads") == 0) & (F.col("writes") > 0))
            .join(flags, ["database_id", "index_name"], "left")
            .select("database_id", "table_name", "index_name", "writes",
                    F.coalesce("is_primary", F.lit(False)).alias("is_primary"),
                    F.coalesce("is_unique", F.lit(False)).alias("is_unique")))

