"""Ranked lexical search by dense blocked matrix products.

Scores are whole numbers: a term's weight times its impact in a document, which
saturates with the term's frequency and shrinks with the document's length.
Queries are dealt into tiles. A tile has a compact vocabulary, the terms of its
queries alone, and meets each tile of documents in one matrix product of float64
values. Products are exact because every tile is checked to keep its partial sums below
2**53; partial sums are added as integers. Of every product each query's best documents
stay, with all that tie for the last place in sight when the cut is made.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tuneloop.llm.common import read_table, staged
from tuneloop.llm.terms import terms_of

ITEMS, DOCS, TERMS = 64, 1024, 4096
BLOCK_BYTES = 4 << 20
EXACT = 2.0 ** 53
IMPACT = 1_000_000_000


class QueryTile:
    """Up to ``ITEMS`` queries and, in slices of ``TERMS``, the terms they use."""

    def __init__(self, items: list[tuple[int, Counter]], weights: np.ndarray):
        self.ids = np.array([i for i, _ in items], np.int64)
        row = np.repeat(np.arange(len(items)), [len(c) for _, c in items])
        term = np.array([t for _, c in items for t in c], np.int64)
        value = np.array([n for _, c in items for n in c.values()], np.int64) * weights[term]
        self.slices = []
        vocabulary = np.unique(term)
        for part in (vocabulary[i:i + TERMS] for i in range(0, len(vocabulary), TERMS)):
            own = (term >= part[0]) & (term <= part[-1])
            self.slices.append((part, row[own], np.searchsorted(part, term[own]), value[own]))

    def scores(self, n_docs: int, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, size: int) -> np.ndarray:
        """Scores of all queries (rows) for ``n_docs`` documents, given as sparse impacts of ``size`` possible terms."""
        out = np.zeros((len(self.ids), n_docs), np.int64)
        for part, row, column, value in self.slices:
            place = np.full(size, -1)
            place[part] = np.arange(len(part))
            at = place[term]
            known = at >= 0
            sums = np.bincount(row, value, len(self.ids))
            kind = np.float64 if sums.max(initial=0) * impact.max(initial=0) < EXACT else np.int64
            queries, docs = np.zeros((len(self.ids), len(part)), kind), np.zeros((len(part), n_docs), kind)
            queries[row, column] = value
            docs[at[known], doc[known]] = impact[known]
            out += (queries @ docs).astype(np.int64)
        return out


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, id and score of each row's ``k`` highest positive scores, ties to the smaller id."""
    least = np.ones((len(scores), 1), np.int64)
    if scores.shape[1] > k:
        least = np.maximum(least, np.partition(scores, scores.shape[1] - k, axis=1)[:, [-k]])
    row, column = np.nonzero(scores >= least)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[keep], ids[column[keep]], scores[row[keep], column[keep]]


def _term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all terms of the text) and the ids and counts of those in the vocabulary."""
    def count(batches):
        for batch in batches:
            rows = []
            for text in batch.text:
                words = terms_of(text)
                found = np.array(list(map(vocabulary.get, words, repeat(-1))), np.int32)
                rows.append((len(words), *np.unique(found[found >= 0], return_counts=True)))
            yield pd.DataFrame(rows, columns=["n", "terms", "times"]).assign(doc_id=batch.doc_id)

    return staged(docs.select("doc_id", "text").filter("text is not null")
                  .mapInPandas(count, "doc_id long, n long, terms array<int>, times array<long>").filter("n > 0"),
                  "search_terms")


def _rank_block(docs: DataFrame, items: list, k: int, saturation: int, length_percent: int) -> DataFrame:
    """The best documents of each of a bounded number of queries; each task keeps ``k`` per query and tile."""
    words = {r.item_id: terms_of(r.text) for r in items}
    vocabulary = {w: i for i, w in enumerate(sorted({w for found in words.values() for w in found}))}
    counts = _term_counts(docs, vocabulary)
    n_docs, n_terms = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, holding in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
    queries = [(i, Counter(vocabulary[w] for w in found)) for i, found in sorted(words.items()) if found]
    tiles = [QueryTile(queries[i:i + ITEMS], weights) for i in range(0, len(queries), ITEMS)]

    def search(batches):
        for batch in batches:
            for at in range(0, len(batch), DOCS):
                rows = batch.iloc[at:at + DOCS]
                length = [100 - length_percent + length_percent * n * n_docs // n_terms for n in rows.n.tolist()]
                doc = np.repeat(np.arange(len(rows)), [len(t) for t in rows.terms])
                term, times = np.concatenate(rows.terms.tolist()), np.concatenate(rows.times.tolist())
                impact = IMPACT * times // (1000 * times + saturation * np.array(length, np.int64)[doc])
                for tile in tiles:
                    scores = tile.scores(len(rows), doc, term, impact, len(vocabulary))
                    row, ids, score = best_of(scores, rows.doc_id.to_numpy(np.int64), k)
                    yield pd.DataFrame({"item_id": tile.ids[row], "doc_id": ids, "score": score})

    return counts.filter("doc_id is not null").mapInPandas(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, saturation: int = 12,
                   length_percent: int = 25) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for the words of each item (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, highest score first and ties to the
    smaller doc_id. The score is BM25's in whole numbers: ``saturation`` is ten times its k1 (how
    slowly repeats of a term stop counting), ``length_percent`` its b (how far long documents are held back).
    Only documents that share a term of some weight are ranked.

    Items go through in blocks of about ``BLOCK_BYTES`` of text, so what each task holds of them is
    bounded; every block meets all documents. Rows of one item_id form one item, repeated
    rows once; items without id or terms have no result. Documents without terms take no
    part; those without id count in the statistics only; repeated documents are ranked one by one.
    Other columns are ignored, and an empty table gives an empty result.
    """
    items = staged(items.filter("item_id is not null").groupBy("item_id").agg(
        F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text")), "search_items")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-max(size, 1) // BLOCK_BYTES)
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        part = _rank_block(docs, rows, k, saturation, length_percent)
        found = part if found is None else found.union(part)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best documents for every benchmark question."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
