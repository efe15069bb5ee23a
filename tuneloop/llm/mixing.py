"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled by a hash and laid end to end as one
stream of words, repeated at most ``max_repeats`` times, and the stream is cut
into blocks of equal word counts. Slot ``i`` of the mix belongs to the source
in whose stretch of the cumulative target shares the golden-ratio point
``frac((i + 1) * 0.618...)`` falls, and the r-th slot of a source takes its r-th
block. Any run of consecutive slots therefore holds the sources close to their
target shares, and the whole schedule is a function of the slot number.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneloop.llm.common import WORD, bucket_bits, read_table, running_total, staged

GOLDEN = (math.sqrt(5) - 1) / 2


def fill_targets(sizes: dict, weights: dict, total: float, max_repeats: float) -> dict:
    """Share ``total`` by weight, no source above ``max_repeats`` times its size; the excess is shared again."""
    targets = {k: 0.0 for k in sizes}
    open_, left = {k for k in sizes if sizes[k] > 0}, float(total)
    while open_:
        unit = left / sum(weights[k] for k in open_)
        full = {k for k in open_ if unit * weights[k] >= max_repeats * sizes[k]}
        if not full:
            return targets | {k: unit * weights[k] for k in open_}
        for k in full:
            targets[k] = float(max_repeats * sizes[k])
            left -= targets[k]
        open_ -= full
    return targets


def cycle_weights(sources, pattern=(3, 1, 2)) -> dict:
    """Weights that repeat ``pattern`` over the sources in code-point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: pattern[i % len(pattern)] for i, s in enumerate(ordered)}


def mix_sources(docs: DataFrame, weigh=cycle_weights, share: float = 1.5, max_repeats: int = 2,
                block_words: int = 16384, seed: int = 17, row_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Lay out the mix. Returns ``(sized, plan)``.

    ``sized`` has a row for each row of ``docs`` (doc_id, text, source): row_id (the values of
    that column, else numbers given here), doc_id, source, size (words), source_size and target. ``plan`` has a row for
    each piece of a document that the mix takes: slot, row_id, epoch (0 for its
    first use), at (place in its block) and words. ``weigh`` maps the list of
    sources to their weights; the sources are a catalogue with one entry each
    and pass through the driver.

    A null or empty text has size 0 and is never taken; null is a source like any
    other; repeated rows and repeated ids are separate rows; an empty table gives
    two empty tables. Other columns are ignored.
    """
    spark = docs.sparkSession
    order = F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])
    name = docs[row_id] if row_id else F.monotonically_increasing_id()
    rows = staged(docs.select(name.alias("row_id"), docs["doc_id"], docs["source"],
                              F.coalesce(F.regexp_count(docs["text"], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                              order.alias("_order")), "mix_sizes")
    catalogue = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes = {r["source"]: r["size"] for r in catalogue}
    targets = fill_targets(sizes, weigh(list(sizes)), share * sum(sizes.values()), max_repeats)
    shares = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes],
                                   "_source string, source_size long, target double")
    bits = bucket_bits(sum(r["n"] for r in catalogue))
    placed = running_total(rows.withColumn("_bucket", F.shiftrightunsigned("_order", 64 - bits)), F.col("size"),
                           "start", ["source"], "_bucket", ["_order", "doc_id", "size", "row_id"])
    sized = staged(placed.join(shares, placed["source"].eqNullSafe(shares["_source"]))
                   .drop("_source", "_order", "_bucket"), "mix_rows")

    slots = _schedule(spark, targets, block_words)
    last = F.least(F.col("_from") + F.col("size"), F.floor("target"))
    pieces = (sized.filter("size > 0")
              .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
              .withColumn("_from", F.col("start") + F.col("epoch") * F.col("source_size"))
              .withColumn("_to", last).filter("_from < _to")
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("_from") / block_words),
                                                        F.floor((F.col("_to") - 1) / block_words)))))
    begin = F.greatest(F.col("_from"), F.col("block") * block_words)
    end = F.least(F.col("_to"), (F.col("block") + 1) * block_words)
    pieces = pieces.select("row_id", "source", "epoch", "block", (begin - F.col("block") * block_words).alias("at"),
                           (end - begin).alias("words"))
    plan = (pieces.join(slots, pieces["source"].eqNullSafe(slots["_source"]) & (pieces["block"] == slots["_rank"]))
            .select("slot", "row_id", "epoch", "at", "words"))
    return sized.select("row_id", "doc_id", "source", "size", "source_size", "target"), plan


def _schedule(spark: SparkSession, targets: dict, block_words: int) -> DataFrame:
    """Slots of the mix: slot, _source and _rank, the number of earlier slots of that source.

    The points give each source its share to within a few slots; slots that a
    source still lacks follow at the end, and slots beyond its last block are left out.
    """
    need = {s: math.ceil(math.floor(t) / block_words) for s, t in targets.items() if t >= 1}
    schema = "_source string, _low double, _high double, _need long"
    total, low, bounds = sum(need.values()), 0, []
    for s, n in need.items():
        bounds.append((s, low / total, (low + n) / total, n))
        low += n
    sources = spark.createDataFrame(bounds, schema)
    point = (F.col("id") + 1) * F.lit(GOLDEN)
    numbered = spark.createDataFrame([(float(i), b[0]) for i, b in enumerate(bounds)], "_number double, _source string")
    stretch = Bucketizer(splits=[-math.inf, *([b[2] for b in bounds[:-1]] or [1.0]), math.inf],
                         inputCol="_point", outputCol="_number")
    bits = bucket_bits(total)
    drawn = stretch.transform(spark.range(total).withColumn("_point", point - F.floor(point))
                              .withColumn("_part", F.shiftright("id", bits)))
    drawn = running_total(drawn, F.lit(1), "_rank", ["_number"], "_part", ["id"]).join(numbered, "_number")
    counts = drawn.groupBy("_source").agg(F.count("*").alias("_has"))
    have = sources.join(counts.withColumnRenamed("_source", "_s"), F.col("_source").eqNullSafe(F.col("_s")), "left")
    late = (have.withColumn("_has", F.coalesce("_has", F.lit(0))).filter("_has < _need")
            .select("_source", F.explode(F.sequence("_has", F.col("_need") - 1)).alias("_rank"))
            .select((F.lit(total) + F.col("_rank")).alias("slot"), "_source", "_rank"))
    return drawn.select(F.col("id").alias("slot"), "_source", "_rank").unionByName(late)


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """For each document: doc_id, size, source_size, target, taken and first_slot.

    ``taken`` counts the words the mix takes, repeats included, and ``first_slot`` is the
    place in the mix where it first takes any (null: nowhere).
    """
    sized, plan = mix_sources(docs, **options)
    taken = plan.groupBy("row_id").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    return (sized.join(taken, "row_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot"))


def _with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, an id that each row keeps however often the table is read.

    Rows read from Parquet files are known by their place there. Where that place is
    missing or not unique, as after a join, a numbered copy of the table is written.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        named = docs.withColumn("_row", place)
        if named.groupBy("_row").count().filter("count > 1").isEmpty():
            return named
    except AnalysisException:
        pass  # not a table of files
    return staged(docs.withColumn("_row", F.monotonically_increasing_id()), "mix_documents")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix uses them, in the order of the mix.

    A use counts when it takes at least half of the words, and stands where it begins.
    Rows are sorted by range, so files written from the result hold the mix in order.
    Texts without words are never used. Columns stay as they are.
    """
    numbered = _with_row_ids(docs)
    sized, plan = mix_sources(numbered, row_id="_row", **options)
    uses = (plan.groupBy("row_id", "epoch").agg(F.sum("words").alias("words"), F.min(F.struct("slot", "at")).alias("_place"))
            .join(sized.select("row_id", "size"), "row_id").filter("2 * words >= size").select("row_id", "_place"))
    used = numbered.join(uses, numbered["_row"] == uses["row_id"])
    return used.repartitionByRange("_place").sortWithinPartitions("_place").select(*[numbered[c] for c in docs.columns])


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a 150% mix of all sources takes."""
    return taken_words(read_table(spark, root, "documents"))
