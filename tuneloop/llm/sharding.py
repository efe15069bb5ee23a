"""Shards of near-equal bytes by sampled splitters.

Records are ordered by a hash of their text, so equal texts share a key and stay
in one shard. Only the copies of a text that no shard has room for are keyed one
by one. A sample of keys, drawn in proportion to size, gives quantile boundaries;
records are range-partitioned by them, ranges that turn out overfull are cut
again from their own sample, and the ranges are dealt to the shards.
"""

from __future__ import annotations

import heapq
import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneloop.llm.common import read_table, running_total, staged

KEYS_PER_RANGE = 8
LARGE = 16  # texts whose copies fill less than this part of a shard always stay together


def _sample_quantiles(rows: DataFrame, total: int, ranges: int) -> list[float]:
    """Boundaries that cut ``rows`` into about ``ranges`` ranges of equal size, from a size-weighted key sample.

    About ``KEYS_PER_RANGE * ranges`` keys reach the driver. A row larger than the
    sampling step always comes, and counts with its size.
    """
    step = total / (ranges * KEYS_PER_RANGE)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(ranges), "row_id"), 11) / F.lit(float(1 << 53))
    drawn = rows.filter(draw < F.col("size") / step).select("key", F.greatest("size", F.lit(step)).alias("w")).collect()
    weight, cuts, seen = sum(r["w"] for r in drawn) / ranges, set(), 0.0
    for r in sorted(drawn, key=lambda r: r["key"]):
        if seen + r["w"] > weight:
            cuts.add(r["key"])
            seen = 0.0
        seen += r["w"]
    return sorted(cuts)


def _ranged(rows: DataFrame, cuts: list[float]) -> DataFrame:
    splits = [-math.inf, *(cuts or [0.0]), math.inf]
    return Bucketizer(splits=splits, inputCol="key", outputCol="_range").transform(rows).withColumn(
        "_range", F.col("_range").cast("long"))


def _too_large(rows: DataFrame, total: int, shards: int) -> list[float]:
    """Keys of texts whose copies no shard has room for when the largest are placed first.

    At most ``LARGE * shards`` texts are large enough to reach the driver.
    """
    sums = rows.groupBy("key").agg(F.sum("size").alias("size")).filter(F.col("size") * LARGE * shards > total).collect()
    loads, apart = [0] * shards, []
    for r in sorted(sums, key=lambda r: (-r["size"], r["key"])):
        if (loads[0] + r["size"]) * shards > total:
            apart.append(r["key"])
        else:
            heapq.heapreplace(loads, loads[0] + r["size"])
    return apart


def deal_shards(docs: DataFrame, shards: int = 8, overfull: float = 2.0, rounds: int = 4) -> DataFrame:
    """Assign each row of ``docs`` (doc_id, text) to a shard of near-equal bytes.

    Returns doc_id, size (UTF-8 bytes plus 1), text_crc32, shard and slot, the
    row's gapless place in its shard. The number of ranges follows the square root
    of the row count, so the boundaries stay few, and a range with many more rows is
    numbered in parts.

    Equal texts share a shard unless their copies together are too large for one.
    A null text has size 1 and the checksum of an empty text; null and repeated
    ids and repeated rows are ordinary rows; an empty table gives an empty result;
    other columns are ignored. A single document is never cut.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    key = F.shiftrightunsigned(F.xxhash64(text), 32) * (1 << 21)
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row_id"), docs["doc_id"],
                              (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), key.cast("double").alias("key")),
                  "shard_rows")
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    apart = _too_large(rows, total, shards)
    if apart:
        rows = rows.withColumn("key", F.when(F.col("key").isin(apart), F.col("key") + F.shiftrightunsigned(F.xxhash64("row_id"), 43))
                               .otherwise(F.col("key")))
    ranges = max(128 * shards, math.isqrt(n))
    cuts = _sample_quantiles(rows, total, ranges) if n else []
    for _ in range(rounds):
        placed = _ranged(rows, cuts)
        sums = placed.groupBy("_range").agg(F.sum("size").alias("size"), F.count("*").alias("n"),
                                            F.min("key").alias("low"), F.max("key").alias("high")).collect()
        heavy = [r for r in sums if r["size"] > overfull * total / ranges and r["low"] < r["high"]]
        if not heavy:
            break
        inside = placed.filter(F.col("_range").isin([r["_range"] for r in heavy]))
        size = sum(r["size"] for r in heavy)
        more = set(_sample_quantiles(inside, size, math.ceil(2 * size * ranges / total))) - set(cuts)
        if not more:
            break
        cuts = sorted({*cuts, *more})
    placed = _ranged(rows, cuts)
    sums = placed.groupBy("_range").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    loads, where = [(0, s, 0) for s in range(shards)], []
    for r in sorted(sums, key=lambda r: (-r["size"], r["_range"])):
        load, shard, count = heapq.heappop(loads)
        where.append((r["_range"], shard, count, 1 + r["n"] // math.isqrt(n)))
        heapq.heappush(loads, (load + r["size"], shard, count + r["n"]))
    homes = docs.sparkSession.createDataFrame(where, "_range long, shard int, _first long, _parts long")
    placed = placed.join(homes, "_range").withColumn("_part", F.pmod(F.xxhash64("row_id"), "_parts"))
    slots = running_total(placed, F.lit(1), "_place", ["_range"], "_part", ["key", "row_id"])
    return slots.select("doc_id", "size", "text_crc32", "shard", (F.col("_first") + F.col("_place")).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    dealt = deal_shards(read_table(spark, root, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
