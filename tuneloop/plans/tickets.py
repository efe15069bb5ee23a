"""Ticket workload jobs: each reads the export under ``root`` and returns a DataFrame.

The reads and writes work on the current tickets (latest version per id). Jobs
that store a result write a new table version under the session's shared
folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneloop import schemas
from tuneloop.functions.time import days_before, ts_lit
from tuneloop.operators import constraints as cons
from tuneloop.operators import tickets as ops
from tuneloop.session import checkpointed, new_path
from tuneloop.sources.buckets import BucketTable
from tuneloop.sources.tables import scan_table
from tuneloop.sources.versions import write_version

AS_OF = "2025-12-01 00:00:00"

# The covering index the advisor proposes for the busiest read: keys, includes, primary key.
TICKETS_COVERING_INDEX = ([("department_id", False), ("status", False), ("created_at", True)],
                          ["priority", "user_id"], "ticket_id")


def _current(spark: SparkSession, root: str) -> DataFrame:
    return ops.current_tickets(scan_table(spark, root, "tickets"))


def _current_in(spark: SparkSession, root: str, condition) -> DataFrame:
    return ops.current_matching(scan_table(spark, root, "tickets"), condition)


def recent_active_tickets(spark: SparkSession, root: str, dept: int = 3,
                          statuses=("Open", "In Progress"), limit: int = 200) -> DataFrame:
    current = _current_in(spark, root, (F.col("department_id") == dept) & F.col("status").isin(list(statuses)))
    return ops.recent_active_tickets(current, scan_table(spark, root, "users"),
                                     scan_table(spark, root, "departments"), dept, statuses, limit)


def priority_distribution(spark: SparkSession, root: str, dept: int = 3) -> DataFrame:
    return ops.priority_distribution(_current_in(spark, root, F.col("department_id") == dept), dept)


def tickets_in_range(spark: SparkSession, root: str, as_of=AS_OF, dept: int = 3,
                     days: int = 30, limit: int = 500) -> DataFrame:
    window = F.col("created_at").between(days_before(as_of, days), ts_lit(as_of))
    current = _current_in(spark, root, (F.col("department_id") == dept) & window)
    return ops.tickets_in_range(current, as_of, dept, days, limit)


def user_leaderboard(spark: SparkSession, root: str, dept: int = 3, limit: int = 50) -> DataFrame:
    current = _current_in(spark, root, F.col("department_id") == dept)
    return ops.user_leaderboard(current, scan_table(spark, root, "users"), dept, limit)


def insert_burst(spark: SparkSession, root: str, as_of=AS_OF, dept: int = 2, user: int = 10,
                 n: int = 200) -> DataFrame:
    return ops.insert_burst(_current(spark, root), as_of, dept, user, n)


def update_burst(spark: SparkSession, root: str, as_of=AS_OF, dept: int = 2, days: int = 60,
                 limit: int = 500) -> DataFrame:
    return ops.update_burst(_current(spark, root), as_of, dept, days, limit)


def delete_burst(spark: SparkSession, root: str, as_of=AS_OF, days: int = 180,
                 limit: int = 50) -> DataFrame:
    return ops.delete_burst(_current(spark, root), as_of, days, limit)


def write_cycle(spark: SparkSession, root: str, as_of=AS_OF, table_root: str | None = None) -> DataFrame:
    """Run insert, update and delete over the current tickets and store the result as a new version.

    The input export is only read; the new version goes under ``table_root``
    (a fresh folder of the shared directory by default).
    """
    table_root = table_root or new_path(spark, "tickets")
    path = write_version(ops.write_cycle(_current(spark, root), as_of), table_root)
    return spark.read.schema(schemas.TICKETS).parquet(path)


def assign_identity(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Number the tickets created after ``as_of`` as new rows, above every existing id."""
    tickets = scan_table(spark, root, "tickets")
    new_rows = (tickets.filter(F.col("created_at") > ts_lit(as_of))
                .select(F.col("ticket_id").alias("source_id"), "created_at"))
    out = ops.assign_identity(new_rows, tickets, "ticket_id", ("created_at", "source_id"))
    return out.select("ticket_id", "source_id", "created_at")


def merge_ticket_changes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge the export into the persistent table of current tickets and return that table."""
    return merge_tickets(spark, store or new_path(spark, "current_tickets"), scan_table(spark, root, "tickets"))


def merge_tickets(spark: SparkSession, store: str, batch: DataFrame, buckets: int = 32) -> DataFrame:
    """Merge a batch of ticket rows into ``store``, a table in hash buckets of ticket_id.

    Only buckets that get a new or newer ticket are rewritten; a repeated or older batch
    writes nothing. ``buckets`` is for a new store: as many as make files of a few hundred megabytes.
    """
    table = BucketTable(spark, store, schemas.TICKETS, "ticket_id", buckets)
    batch = batch if not table.folders else checkpointed(ops.newer_versions(table.read(table.buckets_of(batch)), batch))
    touched = table.buckets_of(batch)
    table.replace(touched, ops.merge_ticket_changes(table.read(touched & set(table.folders)), batch))
    return table.read()


def materialize_covering_table(spark: SparkSession, root: str, store: str | None = None,
                               index=TICKETS_COVERING_INDEX) -> DataFrame:
    """Store a narrow copy of the current tickets clustered by an index's keys.

    Each run writes a complete new version; readers keep using the previous one
    until it has finished.
    """
    keys, includes, pk = index
    store = store or new_path(spark, "covering_tickets")
    path = write_version(ops.covering_copy(_current(spark, root), keys, includes, pk), store)
    return spark.read.parquet(path)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    tickets = scan_table(spark, root, "tickets")
    return cons.check_not_null(tickets, tickets.columns, "ticket_id")


def check_lengths(spark: SparkSession, root: str) -> DataFrame:
    return cons.check_lengths(scan_table(spark, root, "departments"), scan_table(spark, root, "users"),
                              scan_table(spark, root, "tickets"))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return cons.check_primary_key(scan_table(spark, root, "tickets"), "ticket_id")


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    return cons.check_foreign_key(scan_table(spark, root, "tickets"), scan_table(spark, root, "users"),
                                  scan_table(spark, root, "departments"))


def load_ticket_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate the export, write clean and quarantined rows per table, and return the report.

    Output folders under ``out``: ``report``, ``clean/<table>`` and
    ``quarantine/<table>``. The report is written first so the split reads a
    stored table rather than recomputing every check.
    """
    out = out or new_path(spark, "ticket_export")
    tables = {name: scan_table(spark, root, name) for name in ("departments", "users", "tickets")}
    cons.violation_report(tables["departments"], tables["users"], tables["tickets"]) \
        .write.mode("errorifexists").parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    for name, df in tables.items():
        clean, bad = cons.split_by_report(df, name, report)
        clean.write.mode("errorifexists").parquet(f"{out}/clean/{name}")
        bad.write.mode("errorifexists").parquet(f"{out}/quarantine/{name}")
    return report


CURRENT_TICKETS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) AS rn FROM tickets
)
SELECT ticket_id, department_id, user_id, status, priority, created_at, updated_at, title, body
FROM ranked WHERE rn = 1
"""

RECENT_ACTIVE_TICKETS_SQL = f"""
WITH cur AS ({CURRENT_TICKETS_SQL})
SELECT t.ticket_id, t.status, t.priority, t.created_at, u.display_name, d.name
FROM cur t JOIN users u ON u.user_id = t.user_id JOIN departments d ON d.department_id = t.department_id
WHERE t.department_id = 3 AND t.status IN ('Open', 'In Progress')
ORDER BY t.created_at DESC, t.ticket_id LIMIT 200
"""

PRIORITY_DISTRIBUTION_SQL = f"""
WITH cur AS ({CURRENT_TICKETS_SQL})
SELECT priority, count(*)::BIGINT AS cnt FROM cur WHERE department_id = 3
GROUP BY priority ORDER BY priority NULLS FIRST
"""

TICKETS_IN_RANGE_SQL = f"""
WITH cur AS ({CURRENT_TICKETS_SQL})
SELECT ticket_id, created_at, status, priority FROM cur
WHERE department_id = 3
  AND created_at BETWEEN TIMESTAMP '2025-12-01 00:00:00' - INTERVAL 30 DAY AND TIMESTAMP '2025-12-01 00:00:00'
ORDER BY created_at DESC, ticket_id LIMIT 500
"""

USER_LEADERBOARD_SQL = f"""
WITH cur AS ({CURRENT_TICKETS_SQL})
SELECT u.user_id, u.display_name, count(*)::BIGINT AS ticket_count
FROM cur t JOIN users u ON u.user_id = t.user_id
WHERE t.department_id = 3
GROUP BY u.user_id, u.display_name
ORDER BY ticket_count DESC, u.user_id LIMIT 50
"""

INSERT_BURST_SQL = f"""
WITH cur AS ({CURRENT_TICKETS_SQL})
SELECT * FROM cur
UNION ALL
SELECT (SELECT coalesce(max(ticket_id), 0) FROM cur) + i AS ticket_id, 2::BIGINT, 10::BIGINT, 'Open', 3,
       TIMESTAMP '2025-12-01 00:00:00', TIMESTAMP '2025-12-01 00:00:00', 'POC Insert', repeat('x', 2000)
FROM range(1, 201) r(i)
"""

UPDATE_BURST_SQL = f"""
WITH cur AS ({CURRENT_TICKETS_SQL}),
picked AS (
  SELECT ticket_id FROM cur
  WHERE department_id = 2 AND created_at > TIMESTAMP '2025-12-01 00:00:00' - INTERVAL 60 DAY
  ORDER BY ticket_id LIMIT 500
)
SELECT c.ticket_id, c.department_id, c.user_id,
       CASE WHEN p.ticket_id IS NULL THEN c.status
            WHEN c.status = 'Open' THEN 'In Progress' ELSE 'Open' END AS status,
       c.priority, c.created_at,
       CASE WHEN p.ticket_id IS NULL THEN c.updated_at ELSE TIMESTAMP '2025-12-01 00:00:00' END AS updated_at,
       c.title, c.body
FROM cur c LEFT JOIN picked p ON p.ticket_id = c.ticket_id
"""

DELETE_BURST_SQL = f"""
WITH cur AS ({CURRENT_TICKETS_SQL}),
picked AS (
  SELECT ticket_id FROM cur
  WHERE status = 'Closed' AND created_at < TIMESTAMP '2025-12-01 00:00:00' - INTERVAL 180 DAY
  ORDER BY ticket_id LIMIT 50
)
SELECT * FROM cur WHERE ticket_id NOT IN (SELECT ticket_id FROM picked)
"""

WRITE_CYCLE_SQL = f"""
WITH cur AS ({CURRENT_TICKETS_SQL}),
ins AS (
  SELECT * FROM cur
  UNION ALL
  SELECT (SELECT coalesce(max(ticket_id), 0) FROM cur) + i, 2::BIGINT, 10::BIGINT, 'Open', 3,
         TIMESTAMP '2025-12-01 00:00:00', TIMESTAMP '2025-12-01 00:00:00', 'POC Insert', repeat('x', 2000)
  FROM range(1, 201) r(i)
),
upd_pick AS (
  SELECT ticket_id FROM ins
  WHERE department_id = 2 AND created_at > TIMESTAMP '2025-12-01 00:00:00' - INTERVAL 60 DAY
  ORDER BY ticket_id LIMIT 500
),
upd AS (
  SELECT c.ticket_id, c.department_id, c.user_id,
         CASE WHEN p.ticket_id IS NULL THEN c.status
              WHEN c.status = 'Open' THEN 'In Progress' ELSE 'Open' END AS status,
         c.priority, c.created_at,
         CASE WHEN p.ticket_id IS NULL THEN c.updated_at ELSE TIMESTAMP '2025-12-01 00:00:00' END AS updated_at,
         c.title, c.body
  FROM ins c LEFT JOIN upd_pick p ON p.ticket_id = c.ticket_id
),
del_pick AS (
  SELECT ticket_id FROM upd
  WHERE status = 'Closed' AND created_at < TIMESTAMP '2025-12-01 00:00:00' - INTERVAL 180 DAY
  ORDER BY ticket_id LIMIT 50
)
SELECT * FROM upd WHERE ticket_id NOT IN (SELECT ticket_id FROM del_pick)
"""

MATERIALIZE_COVERING_TABLE_SQL = f"""
WITH cur AS ({CURRENT_TICKETS_SQL})
SELECT department_id, status, created_at, priority, user_id, ticket_id FROM cur
"""

MERGE_TICKET_CHANGES_SQL = CURRENT_TICKETS_SQL

ASSIGN_IDENTITY_SQL = """
SELECT (SELECT coalesce(max(ticket_id), 0) FROM tickets)
       + row_number() OVER (ORDER BY created_at, ticket_id) AS ticket_id,
       ticket_id AS source_id, created_at
FROM tickets WHERE created_at > TIMESTAMP '2025-12-01 00:00:00'
"""

CHECK_NOT_NULL_SQL = """
SELECT ticket_id, column_name FROM (
  SELECT ticket_id, unnest([
    CASE WHEN ticket_id IS NULL THEN 'ticket_id' END,
    CASE WHEN department_id IS NULL THEN 'department_id' END,
    CASE WHEN user_id IS NULL THEN 'user_id' END,
    CASE WHEN status IS NULL THEN 'status' END,
    CASE WHEN priority IS NULL THEN 'priority' END,
    CASE WHEN created_at IS NULL THEN 'created_at' END,
    CASE WHEN updated_at IS NULL THEN 'updated_at' END,
    CASE WHEN title IS NULL THEN 'title' END,
    CASE WHEN body IS NULL THEN 'body' END]) AS column_name
  FROM tickets
) WHERE column_name IS NOT NULL
"""

_UTF16 = "(length({c}) + length(regexp_replace({c}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))::INT"

LONG_STRINGS_SQL = f"""
SELECT 'departments' AS table_name, department_id AS row_key, 'name' AS column_name,
       name AS value, {_UTF16.format(c='name')} AS units FROM departments
UNION ALL SELECT 'users', user_id, 'display_name', display_name, {_UTF16.format(c='display_name')} FROM users
UNION ALL SELECT 'users', user_id, 'email', email, {_UTF16.format(c='email')} FROM users
UNION ALL SELECT 'tickets', ticket_id, 'status', status, {_UTF16.format(c='status')} FROM tickets
UNION ALL SELECT 'tickets', ticket_id, 'title', title, {_UTF16.format(c='title')} FROM tickets
"""

LENGTH_LIMIT_FILTER = """(
  (table_name = 'departments' AND units > 100) OR (column_name = 'display_name' AND units > 120)
  OR (column_name = 'email' AND units > 200) OR (column_name = 'status' AND units > 30)
  OR (column_name = 'title' AND units > 200))"""

CHECK_LENGTHS_SQL = f"""
SELECT table_name, row_key, column_name, max(units) AS units
FROM ({LONG_STRINGS_SQL}) WHERE {LENGTH_LIMIT_FILTER}
GROUP BY table_name, row_key, column_name
"""

CHECK_PRIMARY_KEY_SQL = """
SELECT ticket_id, count(*)::BIGINT AS row_count FROM tickets GROUP BY ticket_id HAVING count(*) > 1
"""

ORPHANS_SQL = """
SELECT DISTINCT 'users' AS table_name, u.user_id AS row_key, 'department_id' AS column_name,
       u.department_id AS missing_id
FROM users u WHERE u.department_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.department_id = u.department_id)
UNION
SELECT DISTINCT 'tickets', t.ticket_id, 'department_id', t.department_id
FROM tickets t WHERE t.department_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.department_id = t.department_id)
UNION
SELECT DISTINCT 'tickets', t.ticket_id, 'user_id', t.user_id
FROM tickets t WHERE t.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = t.user_id)
"""

CHECK_FOREIGN_KEY_SQL = ORPHANS_SQL

_NULLS = """
SELECT '{t}' AS table_name, {k} AS row_key, 'not_null' AS rule, column_name, NULL::VARCHAR AS value
FROM (SELECT {k}, unnest([{cases}]) AS column_name FROM {t}) WHERE column_name IS NOT NULL
"""


def _nulls_sql(table: str, key: str, cols: list[str]) -> str:
    cases = ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in cols)
    return _NULLS.format(t=table, k=key, cases=cases)


LOAD_TICKET_EXPORT_SQL = f"""
SELECT table_name, row_key, rule, column_name, max(value) AS value FROM (
  {_nulls_sql('departments', 'department_id', ['department_id', 'name'])}
  UNION ALL
  {_nulls_sql('users', 'user_id', ['user_id', 'department_id', 'display_name', 'email'])}
  UNION ALL
  {_nulls_sql('tickets', 'ticket_id', [f.name for f in schemas.TICKETS.fields])}
  UNION ALL
  SELECT 'departments', department_id, 'duplicate_key', NULL, count(*)::VARCHAR
  FROM departments GROUP BY department_id HAVING count(*) > 1
  UNION ALL
  SELECT 'users', user_id, 'duplicate_key', NULL, count(*)::VARCHAR FROM users GROUP BY user_id HAVING count(*) > 1
  UNION ALL
  SELECT 'tickets', ticket_id, 'duplicate_key', NULL, count(*)::VARCHAR
  FROM tickets GROUP BY ticket_id HAVING count(*) > 1
  UNION ALL
  SELECT table_name, row_key, 'too_long', column_name, value
  FROM ({LONG_STRINGS_SQL}) WHERE {LENGTH_LIMIT_FILTER}
  UNION ALL
  SELECT table_name, row_key, 'orphan', column_name, missing_id::VARCHAR FROM ({ORPHANS_SQL})
) GROUP BY table_name, row_key, rule, column_name
"""
