"""Seed tables for the ticket database, generated by Spark.

Every row is computed from its own id, so the tables are built in parallel
over ``spark.range`` with no loop, no shuffle and no driver-side data, at any
size. Random draws are keyed hashes of (seed, column, id): the same seed
gives the same tables on any cluster, and each column is drawn independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneloop import schemas
from tuneloop.functions.time import ts_lit
from tuneloop.sources.versions import write_version

# The four ticket states, in the order a draw of 0..3 picks them.
STATUSES = ["Open", "In Progress", "Resolved", "Closed"]
# The body of every seeded ticket: this phrase twelve characters long, twenty times.
BODY_PHRASE, BODY_REPEAT = "lorem ipsum ", 20
AGE_DAYS = 365


def draw(seed: int, column: str, row_id: Column, k: int) -> Column:
    """A non-negative integer below ``k``, from the first 32 bits of md5("<seed>:<column>:<id>")."""
    key = F.concat_ws(":", F.lit(str(int(seed))), F.lit(column), row_id.cast("string"))
    bits = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")
    return F.pmod(bits, F.lit(int(k)))


def generate_departments(spark: SparkSession, n: int = 10) -> DataFrame:
    """Departments 1..n named ``Dept <i>``."""
    ids = spark.range(1, int(n) + 1)
    return ids.select(F.col("id").alias("department_id"),
                      F.concat(F.lit("Dept "), F.col("id").cast("string")).alias("name"))


def generate_users(spark: SparkSession, departments: int = 10, per_department: int = 50) -> DataFrame:
    """``per_department`` users in each department; user i of department d has id (d-1)*per_department + i."""
    per = int(per_department)
    r = F.col("id")
    d = (r / per).cast("long") + 1
    i = F.pmod(r, F.lit(per)) + 1
    return spark.range(int(departments) * per).select(
        (r + 1).alias("user_id"), d.alias("department_id"),
        F.concat(F.lit("User "), d.cast("string"), F.lit("-"), i.cast("string")).alias("display_name"),
        F.concat(F.lit("user"), d.cast("string"), F.lit("_"), i.cast("string"), F.lit("@example.com"))
        .alias("email"))


def generate_tickets(spark: SparkSession, as_of, n: int = 50_000, departments: int = 10, users: int = 500,
                     seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` tickets with ids 1..n, stamped as of ``as_of``.

    Department, user, status, priority (1..5) and age (0..364 days before
    ``as_of``) are drawn independently per ticket, as the seed script does;
    every ticket was last updated at ``as_of``.
    """
    ids = spark.range(1, int(n) + 1, numPartitions=partitions)
    tid = F.col("id")
    status = F.element_at(F.array(*[F.lit(s) for s in STATUSES]), (draw(seed, "status", tid, 4) + 1).cast("int"))
    now = ts_lit(as_of)
    created = now - F.make_dt_interval(days=draw(seed, "age", tid, AGE_DAYS).cast("int"))
    return ids.select(
        tid.alias("ticket_id"),
        (draw(seed, "department", tid, departments) + 1).alias("department_id"),
        (draw(seed, "user", tid, users) + 1).alias("user_id"),
        status.alias("status"),
        (draw(seed, "priority", tid, 5) + 1).cast("int").alias("priority"),
        created.cast("timestamp_ntz").alias("created_at"),
        now.cast("timestamp_ntz").alias("updated_at"),
        F.concat(F.lit("Ticket "), tid.cast("string"), F.lit(" issue")).alias("title"),
        F.lit(BODY_PHRASE * BODY_REPEAT).alias("body"))


def seed_tables(spark: SparkSession, root: str, as_of, tickets: int = 50_000, departments: int = 10,
                per_department: int = 50, seed: int = 42) -> dict[str, str]:
    """Write a new version of departments, users and tickets under ``root/<table>``; return their paths."""
    tables = {
        "departments": generate_departments(spark, departments),
        "users": generate_users(spark, departments, per_department),
        "tickets": generate_tickets(spark, as_of, tickets, departments, departments * per_department, seed),
    }
    return {name: write_version(df.select(*[f.name for f in schemas.TABLES[name].fields]),
                                f"{root.rstrip('/')}/{name}")
            for name, df in tables.items()}


def reset_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Start the three ticket tables over: an empty new version of each, parents first.

    Older versions stay where they are (nothing is deleted); readers of the
    newest version see empty tables.
    """
    return {name: write_version(spark.createDataFrame([], schemas.TABLES[name]), f"{root.rstrip('/')}/{name}")
            for name in ("departments", "users", "tickets")}


def append_rows(rows: DataFrame, path: str) -> None:
    """Append ``rows`` to the Parquet table at ``path``; each task's files commit together or not at all."""
    rows.write.mode("append").parquet(path)
