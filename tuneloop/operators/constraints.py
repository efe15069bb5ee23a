"""Constraint checks of the ticket export.

The host rejects a violating statement; here each check returns the violating
rows, so an export can be loaded, reported on and quarantined in one pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneloop.functions.text import utf16_units

# Declared string limits in UTF-16 code units: (table, column) -> limit.
LENGTH_LIMITS = {
    ("departments", "name"): 100,
    ("users", "display_name"): 120,
    ("users", "email"): 200,
    ("tickets", "status"): 30,
    ("tickets", "title"): 200,
}

# Each table's key column; the host declares it the primary key.
TABLE_KEYS = {"departments": "department_id", "users": "user_id", "tickets": "ticket_id"}

# Foreign keys: (child table, column, parent table, parent key).
REFERENCES = [
    ("users", "department_id", "departments", "department_id"),
    ("tickets", "department_id", "departments", "department_id"),
    ("tickets", "user_id", "users", "user_id"),
]


def row_faults(df: DataFrame, table: str, required=(), limits: dict | None = None) -> DataFrame:
    """Nulls in ``required`` columns and strings over their limit in UTF-16 units, found in one scan.

    One row per fault: table_name, row_key, rule (not_null or too_long), column_name, and for
    long strings the value and its units.
    """
    none = F.lit(None)
    fault = lambda rule, c, value, units: F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"),
                                                   value.cast("string").alias("value"), units.cast("int").alias("units"))
    found = [F.when(F.col(c).isNull(), fault("not_null", c, none, none)) for c in required]
    found += [F.when(utf16_units(F.col(c)) > n, fault("too_long", c, F.col(c), utf16_units(F.col(c))))
              for (t, c), n in (limits or {}).items() if t == table]
    return df.select(F.lit(table).alias("table_name"), F.col(TABLE_KEYS[table]).alias("row_key"),
                     F.inline(F.array_compact(F.array(*found))))


def check_not_null(df: DataFrame, cols=None, key: str = "ticket_id") -> DataFrame:
    """One row per input row and required column that is null there, in one scan."""
    cols = list(cols or df.columns)
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return df.select(F.col(key), F.explode(F.array_compact(flags)).alias("column_name"))


def check_lengths(departments: DataFrame, users: DataFrame, tickets: DataFrame,
                  limits: dict | None = None) -> DataFrame:
    """Strings over their declared limit, counted in UTF-16 units; nulls are not checked."""
    limits = limits or LENGTH_LIMITS
    tables = {"departments": departments, "users": users, "tickets": tickets}
    return (reduce(DataFrame.unionByName, [row_faults(tables[t], t, limits=limits) for t in sorted({t for t, _ in limits})])
            .groupBy("table_name", "row_key", "column_name")
            .agg(F.max("units").alias("units")))


def check_primary_key(df: DataFrame, key: str = "ticket_id") -> DataFrame:
    """Key values on more than one row, exact repeats included, with their row count."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1))


def _orphans(child: DataFrame, table: str, col: str, parent: DataFrame, parent_key: str) -> DataFrame:
    key = TABLE_KEYS[table]
    refs = child.select(F.col(key).alias("row_key"), F.col(col).alias("missing_id")).filter(
        F.col("missing_id").isNotNull())
    keys = parent.select(F.col(parent_key).alias("missing_id"))
    return (refs.join(keys, "missing_id", "left_anti")
            .select(F.lit(table).alias("table_name"), "row_key",
                    F.lit(col).alias("column_name"), "missing_id"))


def check_foreign_key(tickets: DataFrame, users: DataFrame, departments: DataFrame) -> DataFrame:
    """Rows whose non-null department or user reference has no parent row."""
    tables = {"departments": departments, "users": users, "tickets": tickets}
    parts = [_orphans(tables[c], c, col, tables[p], pk) for c, col, p, pk in REFERENCES]
    return reduce(DataFrame.unionByName, parts).distinct()


def violation_report(departments: DataFrame, users: DataFrame, tickets: DataFrame) -> DataFrame:
    """Every constraint violation of the export, one row per (table, row_key, rule, column).

    Rules are not_null, too_long, duplicate_key and orphan. ``value`` holds the
    offending string, the missing id or the number of rows with the key.
    """
    tables = {"departments": departments, "users": users, "tickets": tickets}
    parts = []
    for name, df in tables.items():
        key = TABLE_KEYS[name]
        parts.append(row_faults(df, name, df.columns, LENGTH_LIMITS).drop("units"))
        dups = check_primary_key(df, key)
        parts.append(dups.select(F.lit(name).alias("table_name"), F.col(key).alias("row_key"),
                                 F.lit("duplicate_key").alias("rule"),
                                 F.lit(None).cast("string").alias("column_name"),
                                 F.col("row_count").cast("string").alias("value")))
    orphans = reduce(DataFrame.unionByName,
                     [_orphans(tables[c], c, col, tables[p], pk) for c, col, p, pk in REFERENCES])
    parts.append(orphans.select("table_name", "row_key", F.lit("orphan").alias("rule"),
                                "column_name", F.col("missing_id").cast("string").alias("value")))
    return (reduce(DataFrame.unionByName, parts)
            .groupBy("table_name", "row_key", "rule", "column_name")
            .agg(F.max("value").alias("value")))


def split_by_report(df: DataFrame, table: str, report: DataFrame):
    """(clean rows, quarantined rows) of one table: a row is quarantined when its key is reported.

    Keys compare null-safely, so a row whose key is null is quarantined too.
    """
    key = TABLE_KEYS[table]
    bad = report.filter(F.col("table_name") == table).select(F.col("row_key").alias("_bad_key")).distinct()
    cond = df[key].eqNullSafe(bad["_bad_key"])
    clean = df.join(bad, cond, "left_anti")
    quarantined = df.join(bad, cond, "left_semi")
    return clean, quarantined
