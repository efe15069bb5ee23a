"""Reading the ticket database and telemetry exports under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneloop import schemas


def table_path(root: str, name: str) -> str:
    """Where an export keeps table ``name``: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under its declared schema, so types never drift with the writer."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_telemetry(spark: SparkSession, source: str, start=None, end=None,
                   fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Load query executions for the half-open window ``[start, end)`` on executed_at.

    ``source`` is a folder of Parquet, CSV or JSON exports, or a JDBC table when
    ``fmt`` is ``"jdbc"`` (``options`` then carries url, dbtable and, for a
    parallel read, partitionColumn, lowerBound, upperBound and numPartitions).
    The window becomes a filter that reaches the scan.
    """
    reader = spark.read.options(**(options or {}))
    if fmt == "jdbc":
        df = reader.format("jdbc").option("dbtable", source).load()
        df = df.select([F.col(f.name).cast(f.dataType).alias(f.name)
                        for f in schemas.QUERY_EXECUTIONS.fields])
    else:
        if fmt == "csv":
            reader = reader.option("header", "true")
        df = reader.schema(schemas.QUERY_EXECUTIONS).format(fmt).load(source)
    if start is not None:
        df = df.filter(F.col("executed_at") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        df = df.filter(F.col("executed_at") < F.lit(end).cast("timestamp_ntz"))
    return df
