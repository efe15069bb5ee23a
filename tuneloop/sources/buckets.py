"""Tables kept in hash buckets of their key, so that a small change rewrites a small part.

Every bucket's rows lie in one folder. A change writes the buckets that it touches to new
folders and then a new version of the manifest, the list of the folders that make up the table.
Readers follow the newest complete manifest, so they see all of a change or nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneloop.sources.versions import read_latest, write_version

MANIFEST = "buckets int, bucket int, folder string"


class BucketTable:
    """The table at ``root`` with rows of ``schema``, dealt by ``key``; ``buckets`` counts for a new table only."""

    def __init__(self, spark: SparkSession, root: str, schema, key: str, buckets: int = 32):
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, key
        self.folders = {r.bucket: r.folder for r in self._manifest().collect()}
        self.buckets = self._manifest().first().buckets if self.folders else buckets

    def _manifest(self) -> DataFrame:
        return read_latest(self.spark, f"{self.root}/manifest", MANIFEST)

    @property
    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def read(self, only: set[int] | None = None) -> DataFrame:
        """The table's rows, or those of some buckets."""
        paths = [folder for bucket, folder in sorted(self.folders.items()) if only is None or bucket in only]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def buckets_of(self, rows: DataFrame) -> set[int]:
        return {r.bucket for r in rows.select(self.bucket.alias("bucket")).distinct().collect()}

    def replace(self, touched: set[int], rows: DataFrame) -> None:
        """Put ``rows`` in place of what the ``touched`` buckets hold; other buckets keep their files."""
        if not touched:
            return
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        rows.withColumn("bucket", self.bucket).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        filled = {r.bucket for r in self.spark.read.parquet(folder).select("bucket").distinct().collect()}
        self.folders = {b: f for b, f in self.folders.items() if b not in touched} | {b: f"{folder}/bucket={b}" for b in filled}
        write_version(self.spark.createDataFrame([(self.buckets, b, f) for b, f in self.folders.items()], MANIFEST).coalesce(1),
                      f"{self.root}/manifest")
