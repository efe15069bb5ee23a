"""License scan: phrases that name a license, and license notices found by a set-similarity join.

Every passage of a text that holds nearly all words of a known notice is found. Texts
are cut into overlapping blocks, each twice as long as the notices it is compared with, so a
passage as long as a notice lies whole in one of them. Words are ordered by how
rare they are in all documents. A block that holds enough of a notice must share one of the notice's
rarest words with it, so only blocks around such words are looked at, and the
join keeps only pairs that can still reach the wanted share: by the block's number of words, and by
how many words follow the shared one on both sides.

Everything runs on Spark's own functions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneloop.llm.common import read_table, staged

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Names of licenses, as words that stand next to each other, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Well-known license notices: label and words.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction including without limitation "
            "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "this work is licensed under the gnu general public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation"),
    ("lgpl", "under the terms of the gnu lesser general public license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("epl", "made available under the terms of the eclipse public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
            "granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc", "licensed under cc by"),
    ("cc", "licensed under a creative commons attribution"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial"),
    ("cc-by-sa", "licensed under cc by sa"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike"),
]


def words_of(text: str) -> Column:
    """The words of a text column in lower case; none for null.

    Phrases and notices are plain ASCII, so it makes no difference that other capitals than A-Z change, too.
    """
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), SEPARATORS), "")


def phrase_starts(places: Column, phrase: str) -> Column:
    """Where the phrase starts, given the ``places`` of its last word in the column ``words``."""
    words = phrase.split()
    last = len(words) - 1
    stands = lambda end: reduce(Column.__and__, [F.get("words", end - last + i) == w for i, w in enumerate(words)])
    return F.transform(F.filter(places, stands), lambda end: end - last)


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


class Notice:
    """A notice's distinct words, rarest first, how many of them a passage needs, and the block length it is sought in."""

    def __init__(self, label: str, text: str, share: float, order: dict[str, int]):
        self.label, words = label, text.split()
        self.words = sorted(set(words), key=order.__getitem__)
        self.need = math.ceil(share * len(self.words))
        self.step = max(8, 1 << (len(words) - 1).bit_length())

    @property
    def prefix(self) -> list[str]:
        """The rarest words, of which every passage that holds enough words has at least one."""
        return self.words[:len(self.words) - self.need + 1]


def word_order(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """The place of each of the given words by its frequency in all texts, rarest first."""
    held = F.filter(words_of("text"), lambda w: w.isin(words))
    counts = {r.word: r["count"] for r in docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()}
    return {w: i for i, w in enumerate(sorted(words, key=lambda w: (counts.get(w, 0), w)))}


def _blocks(places: Column, notices: list[Notice], order: list[str]) -> Column:
    """The blocks of one length around the notices' rare words: length and those words that the notices use, rarest first."""
    step = notices[0].step
    used = [w for w in order if any(w in n.words for n in notices)]
    near = F.filter(places, lambda i: F.get("words", i).isin(sorted({w for n in notices for w in n.prefix})))
    before = lambda i: F.array(F.floor(i / step), F.greatest(F.floor(i / step) - 1, F.lit(0)))
    return F.transform(F.array_distinct(F.flatten(F.transform(near, before))), lambda b: F.struct(
        F.lit(step).alias("step"),
        F.array_intersect(_strings(used), F.slice("words", (b * step + 1).cast("int"), 2 * step)).alias("own")))


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, phrases: dict[str, str] = PHRASES,
                  share: float = 0.9) -> DataFrame:
    """Find licenses in whole texts (doc_id, text).

    Returns for every row doc_id, n_words, n_base (places where a phrase stands), first_word and
    last_word (the smallest and largest of their starts, words counted from 0; else null),
    base_labels (of the phrases), labels (of phrases and notices) and score: 1 where a phrase stands, else the
    largest share of a notice's distinct words found in one block, 0 if none reaches ``share``.
    ``notices`` and ``phrases`` are small lists of lower-case words.

    Null and empty texts have no words and no labels. Repeated rows and rows without id keep
    results of their own; other columns are ignored; an empty table stays empty.
    """
    vocabulary = sorted({w for _, text in notices for w in text.split()})
    order = word_order(docs, vocabulary)
    known = [Notice(label, text, share, order) for label, text in notices]
    sought = sorted({w for n in known for w in n.prefix} | {p.split()[-1] for p in phrases})

    parsed = docs.select("doc_id", words_of("text").alias("words"))
    parsed = parsed.select("doc_id", "words", F.size("words").cast("long").alias("n_words"), F.filter(
        F.transform("words", lambda w, i: F.when(w.isin(sought), i)), lambda i: i.isNotNull()).alias("places"))
    bases = F.filter(F.array(*[F.struct(F.lit(label).alias("label"), phrase_starts(F.col("places"), p).alias("starts"))
                               for p, label in phrases.items()]), lambda b: F.size(b["starts"]) > 0)
    blocks = [_blocks(F.col("places"), [n for n in known if n.step == step], sorted(vocabulary, key=order.__getitem__))
              for step in sorted({n.step for n in known})]
    rows = staged(parsed.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_words", bases.alias("bases"),
                                F.array_distinct(F.flatten(F.array(*blocks))).alias("blocks")), "license_blocks")

    spark = docs.sparkSession
    rarest = spark.range(1).select(F.inline(F.array(*[F.struct(
        F.lit(n.step).alias("step"), F.lit(w).alias("word"), F.lit(place).alias("place"), F.lit(n.label).alias("label"),
        F.lit(n.need).alias("need"), _strings(n.words).alias("notice")) for n in known for place, w in enumerate(n.prefix)])))
    shared = (rows.select("row", F.explode("blocks").alias("block")).select("row", "block.step", "block.own")
              .select("row", "step", "own", F.posexplode("own").alias("at", "word")))
    rest = F.least(F.size("own") - F.col("at"), F.size("notice") - F.col("place"))
    held = F.size(F.array_intersect("own", "notice"))
    found = (shared.join(F.broadcast(rarest), ["step", "word"])
             .filter((F.size("own") >= F.col("need")) & (rest >= F.col("need")))
             .withColumn("held", held).filter("held >= need").groupBy("row")
             .agg(F.collect_set("label").alias("found"), F.max(F.col("held") / F.size("notice")).alias("share")))

    starts = F.flatten("bases.starts")
    base = F.array_distinct("bases.label")
    labels = F.array_union(base, F.coalesce("found", F.array().cast("array<string>")))
    return rows.join(found, "row", "left").select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"), F.array_join(F.sort_array(labels), ",").alias("labels"),
        F.when(F.size(starts) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licenses named or granted in every document."""
    return scan_licenses(read_table(spark, root, "documents"))
