"""Importance resampling towards a target distribution.

Texts are described by hashed features: single words and pairs of neighbouring
words, each in one of ``buckets`` buckets. A bucket's gain is the logarithm of its
frequency in the target over that in the corpus. Documents are drawn without
replacement by their mean gain plus Gumbel noise.

Most lines of a corpus repeat, so the corpus is counted by lines: each distinct
line's features are counted once and multiplied by how often the line occurs.
Pairs of words that a line break parts belong to no line and are added separately.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneloop.llm.common import read_table, running_total, staged
from tuneloop.llm.terms import TERM, terms_of

COUNTS = "bucket long, n long"


def feature_buckets(words: list[bytes], buckets: int) -> np.ndarray:
    """The buckets of all words, then of all pairs of neighbours (joined by one space)."""
    single = list(map(crc32, words))
    pairs = list(map(crc32, [b" " + w for w in words[1:]], single))
    return np.array(single + pairs, np.int64) % buckets


def broken_pairs(text: str) -> list[bytes]:
    """The pairs of neighbouring words that stand on different lines."""
    ends = []
    for line in text.encode().lower().split(b"\n"):
        first = TERM.search(line)
        if first:
            ends.append((first[0], TERM.search(line[::-1])[0][::-1]))
    return [above[1] + b" " + below[0] for above, below in zip(ends, ends[1:])]


def _tally(found: list[np.ndarray], times: np.ndarray, total: np.ndarray) -> None:
    """Add each array's buckets to ``total``, ``times`` times."""
    if found:
        np.add.at(total, np.concatenate(found), np.repeat(times, [len(x) for x in found]))


def feature_counts(texts: DataFrame, buckets: int = 10000) -> np.ndarray:
    """How many features of the texts (column text, null: none) fall into each bucket, repeats counted."""
    def count_lines(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            _tally([feature_buckets(terms_of(x), buckets) for x in batch.line], batch.times.to_numpy(), total)
        yield pd.DataFrame({"bucket": np.arange(buckets), "n": total})

    def count_broken_pairs(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            found = [np.fromiter(map(crc32, broken_pairs(x)), np.int64) % buckets for x in batch.text]
            _tally(found, np.ones(len(found), np.int64), total)
        yield pd.DataFrame({"bucket": np.arange(buckets), "n": total})

    texts = texts.select("text").filter("text is not null")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("times"))
    counts = lines.mapInPandas(count_lines, COUNTS).union(texts.mapInPandas(count_broken_pairs, COUNTS))
    out = np.zeros(buckets, np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log frequency in the target over that in the corpus, add-one smoothed, in thousandths."""
    size, aim = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * size / ((s + 1.0) * aim)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight: the floored mean gain of a document's features, 0 without any."""
    def weigh(batches):
        for batch in batches:
            rows = []
            for text in batch.text:
                words = terms_of(text)
                found = feature_buckets(words, len(gains))
                rows.append((len(words), len(found), int(gains[found].sum()) // max(len(found), 1)))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"]).assign(doc_id=batch.doc_id)

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(weigh, "doc_id long, n_words long, n_features long, weight long"))


def gumbel_noise(seed: int, doc_id: str = "doc_id"):
    """Standard Gumbel noise in thousandths, drawn from a hash of the seed and the id (null: none)."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10000,
             seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words so that they resemble ``target``.

    ``docs`` has doc_id and text, ``target`` text; other columns are ignored. Returns
    doc_id, n_words, n_features, weight, score and rank for every document: rank counts
    the drawn ones from 1, highest score first, ties to the smaller doc_id, and is null for the
    others. Null and empty texts have no features and are never drawn; repeated rows are
    drawn one by one; an empty target weighs every bucket against nothing; an empty table stays empty.
    """
    gains = bucket_gains(feature_counts(docs, buckets), feature_counts(target, buckets))
    scored = staged(importance_weights(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(seed)),
                    "importance_scores")
    long_enough = F.col("n_words") >= least_words
    drawn = scored.filter(long_enough).count() * percent // 100
    placed = running_total(scored.withColumn("place", -F.col("score")), long_enough.cast("long"), "above", [], "place",
                           ["doc_id"])
    return placed.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(long_enough & (F.col("above") < drawn), F.col("above") + 1).alias("rank"))


def importance_resampling(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the longer documents, drawn to resemble the benchmark's questions."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).drop("n_words")
