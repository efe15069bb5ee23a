"""Helpers shared by the text operators: staging, chunk sizes and running totals."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tuneloop.session import new_path

WORD = r"[^\x20\x09-\x0D]+"
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet`` with whatever columns it has."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the queries that run inside."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs only the rereading of files,
    and values that depend on row placement stay as they were written. Once written,
    the shuffle files behind it serve nobody, so Spark is told to delete them at once.
    """
    return removable(df, name)[0]


def removable(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """Like ``staged``, together with a function that deletes the files written here, for when nothing reads them any more."""
    spark = df.sparkSession
    path = new_path(spark, name)
    with settings(spark, {CLEAN_UP: "true"}):
        df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def remove() -> None:
        files.delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), remove


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def chunk_count(docs: DataFrame, text: str = "text", chunk_bytes: int = 16 << 20) -> int:
    """How many chunks of about ``chunk_bytes`` of text the documents fill, at least one per shuffle partition."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(shuffle_partitions(docs.sparkSession), math.ceil(total / chunk_bytes))


def bucket_count(spark: SparkSession, chunks: int) -> int:
    """Buckets for keys gathered from ``chunks`` chunks, each with the keys of about four, however many there are."""
    return max(shuffle_partitions(spark), math.ceil(chunks / 4))


def bucket_bits(rows: int) -> int:
    """Bits of a hash that split ``rows`` rows into about as many buckets as each bucket has rows."""
    return max(6, math.ceil(math.log2(max(rows, 1)) / 2))


def running_total(df: DataFrame, value: Column, out: str, group: list[str], bucket: str,
                  order: list[str]) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one in its group.

    Rows run in order of ``bucket``, then ``order``. Only buckets are ever sorted
    together, and a second window runs over one total per bucket, so a group that
    holds a large part of all rows is spread over many tasks. Group columns may be null.
    """
    df = df.withColumn("_value", value)
    totals = df.groupBy(*group, bucket).agg(F.sum("_value").alias("_total"))
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*[F.col(c).alias(f"_{c}") for c in [*group, bucket]],
                           F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    same = F.lit(True)
    for c in [*group, bucket]:
        same = same & df[c].eqNullSafe(totals[f"_{c}"])
    within = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = df.withColumn("_inner", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    return (inner.join(totals, same)
            .withColumn(out, (F.col("_before") + F.col("_inner")).cast("long"))
            .drop("_value", "_inner", "_before", *[f"_{c}" for c in [*group, bucket]]))
