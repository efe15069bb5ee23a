"""From raw documents to a token file for training.

Documents in no known language go, one document of each group of near duplicates
stays, benchmark passages go, the sources are mixed to their target weights, and
the mix is written as token ids in its own order. Each stage is written out before
the next one reads it, so lost executors cost at most the work of one stage, and is
deleted once the next one is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tuneloop.llm import language, leaks, mixing, near, tokens
from tuneloop.llm.common import read_table, removable
from tuneloop.session import new_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return language.in_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return near.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return leaks.without_leaks(docs, read_table(spark, root, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the token file in the order of the mix, which is the order of the rows in their files."""
    path = new_path(spark, "token_file")
    tokens.write_token_file(docs, tokens.default_tokenizer(), path, order=tokens.stored_order(docs))
    return tokens.token_digests(spark, path)


STAGES = [
    ("known languages", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token file", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; returns the digests of the token file."""
    docs, remove = read_table(spark, root, "documents"), None
    for name, stage in STAGES[:-1]:
        docs, remove_next = removable(stage(spark, docs, root), name.replace(" ", "_"))
        if remove:
            remove()
        remove = remove_next
    digests = STAGES[-1][1](spark, docs, root)
    remove()
    return digests
