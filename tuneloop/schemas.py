"""Declared schemas of the ticket database and of the telemetry tables.

The host declares these columns; reading under them keeps column types fixed no
matter how an export was written.
"""

from pyspark.sql import types as T

KEY_COL = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("descending", T.BooleanType()),
])
KEY_COLS = T.ArrayType(KEY_COL)
NAMES = T.ArrayType(T.StringType())

DEPARTMENTS = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("name", T.StringType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("department_id", T.LongType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("email", T.StringType()),
])

TICKETS = T.StructType([
    T.StructField("ticket_id", T.LongType()),
    T.StructField("department_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
])

QUERY_TEXTS = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("database_id", T.LongType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("first_seen_at", T.TimestampNTZType()),
])

QUERY_EXECUTIONS = T.StructType([
    T.StructField("execution_id", T.LongType()),
    T.StructField("database_id", T.LongType()),
    T.StructField("query_id", T.LongType()),
    T.StructField("plan_id", T.LongType()),
    T.StructField("executed_at", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("duration_us", T.LongType()),
    T.StructField("cpu_us", T.LongType()),
    T.StructField("logical_reads", T.LongType()),
    T.StructField("rows_written", T.LongType()),
])

INDEX_CATALOG = T.StructType([
    T.StructField("index_id", T.LongType()),
    T.StructField("database_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("key_cols", KEY_COLS),
    T.StructField("includes", NAMES),
    T.StructField("is_primary", T.BooleanType()),
    T.StructField("is_unique", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

INDEX_SNAPSHOTS = T.StructType([
    T.StructField("captured_at", T.TimestampNTZType()),
    T.StructField("database_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("reads", T.LongType()),
    T.StructField("writes", T.LongType()),
    T.StructField("wait_ms", T.LongType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("fragmentation_pct", T.IntegerType()),
])

INDEX_HINTS = T.StructType([
    T.StructField("captured_at", T.TimestampNTZType()),
    T.StructField("hint_id", T.LongType()),
    T.StructField("database_id", T.LongType()),
    T.StructField("query_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("equality_cols", NAMES),
    T.StructField("range_cols", NAMES),
    T.StructField("include_cols", NAMES),
    T.StructField("uses", T.LongType()),
    T.StructField("impact_pct", T.IntegerType()),
])

COLUMN_STATS = T.StructType([
    T.StructField("database_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("avg_width_bytes", T.IntegerType()),
    T.StructField("is_primary", T.BooleanType()),
    T.StructField("is_unbounded", T.BooleanType()),
    T.StructField("captured_at", T.TimestampNTZType()),
])

INDEX_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("database_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("applied_at", T.TimestampNTZType()),
    T.StructField("predicted_saving_pct", T.DoubleType()),
])

INTERVAL_STATS = T.StructType([
    T.StructField("database_id", T.LongType()),
    T.StructField("query_id", T.LongType()),
    T.StructField("plan_id", T.LongType()),
    T.StructField("interval_start", T.TimestampNTZType()),
    T.StructField("day", T.DateType()),
    T.StructField("executions", T.LongType()),
    T.StructField("total_duration_us", T.LongType()),
    T.StructField("total_cpu_us", T.LongType()),
    T.StructField("total_logical_reads", T.LongType()),
    T.StructField("rows_written", T.LongType()),
])

DAILY_HISTORY = T.StructType([
    T.StructField("database_id", T.LongType()),
    T.StructField("query_id", T.LongType()),
    T.StructField("plan_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("executions", T.LongType()),
    T.StructField("total_duration_us", T.LongType()),
    T.StructField("total_cpu_us", T.LongType()),
    T.StructField("total_logical_reads", T.LongType()),
    T.StructField("rows_written", T.LongType()),
])

TABLES = {
    "departments": DEPARTMENTS,
    "users": USERS,
    "tickets": TICKETS,
    "query_texts": QUERY_TEXTS,
    "query_executions": QUERY_EXECUTIONS,
    "index_catalog": INDEX_CATALOG,
    "index_snapshots": INDEX_SNAPSHOTS,
    "index_hints": INDEX_HINTS,
    "column_stats": COLUMN_STATS,
    "index_changes": INDEX_CHANGES,
}

HOURLY_QUERY_TOTALS = T.StructType([
    T.StructField("database_id", T.LongType()),
    T.StructField("query_id", T.LongType()),
    T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("day", T.DateType()),
    T.StructField("total_duration_us", T.LongType()),
    T.StructField("executions", T.LongType()),
])

DAILY_INDEX_USAGE = T.StructType([
    T.StructField("database_id", T.LongType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("reads", T.LongType()),
    T.StructField("writes", T.LongType()),
])
