"""Language-model scores by context-tree weighting over bytes.

A text is read as its lower-cased words with one space between them and a line
end after the last. Each byte is eight binary decisions, and every decision has
a tree of contexts, the bytes before it up to ``DEPTH``. A node estimates its bit
by Krichevsky-Trofimov counts; going up the tree, a node's own estimate and its
children's are weighted by how well each coded the corpus, so the code length of
a byte mixes all depths.

The corpus' counts are never gathered in one place. Contexts are dealt to
buckets by their last two bytes; a bucket holds whole subtrees. Documents are
scored in chunks: a chunk asks the buckets for the code lengths of its distinct
(context, byte) pairs and adds them up for each document.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneloop.llm.common import bucket_count, chunk_count, read_table, staged
from tuneloop.llm.keys import KeyTable, SpanKeys, merge_counts, pack_sorted, unpack_sorted
from tuneloop.llm.language import held_out_id

DEPTH = 5
TOP = 2
PIECE = 1 << 20
ANSWERED = 256
U = np.uint64
COUNTED = "bucket int, part int, keys binary, counts binary"


def read_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes read for several texts, ``DEPTH`` line ends before each, and where each text's bytes end."""
    lines = [b"\n" * DEPTH + b" ".join(t.encode().lower().split()) + b"\n" for t in texts]
    return np.frombuffer(b"".join(lines), np.uint8), np.cumsum([len(x) for x in lines])


def context_keys(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every byte read: its context, last byte first, and itself in one key; and how many bytes each text has."""
    key = np.zeros(len(data) - DEPTH, U)
    for back in range(1, DEPTH + 1):
        key = (key << U(8)) | data[DEPTH - back:len(data) - back]
    key = (key << U(8)) | data[DEPTH:]
    real = np.ones(len(key), bool)
    for back in range(DEPTH):
        real[ends[:-1] - DEPTH + back] = False
    return key[real], np.diff(ends, prepend=0) - DEPTH


def word_keys(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for every word, and how many words each text has."""
    gap = (data == 32) | (data == 10)
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    start, end = edge[::2], edge[1::2]
    return SpanKeys(data).keys(start, end), np.diff(np.searchsorted(start, ends), prepend=0)


def _pieces(texts):
    part, held = [], 0
    for t in texts:
        part.append(t)
        held += len(t)
        if held >= PIECE:
            yield part
            part, held = [], 0
    if part:
        yield part


def _buckets(keys: np.ndarray, words: bool, buckets: int) -> np.ndarray:
    """Contexts by their last two bytes into the first half of the buckets, words by their key into the second."""
    if words:
        return (buckets + keys % U(buckets)).astype(np.int64)
    last = (keys >> U(8 * (DEPTH - 1))) * U(0x9E3779B97F4A7C15)
    return ((last >> U(33)) % U(buckets)).astype(np.int64)


def _dealt(kinds, buckets: int, part: int) -> pd.DataFrame:
    """Rows of COUNTED from sorted keys and counts of contexts and of words."""
    rows = []
    for words, (keys, counts) in enumerate(kinds):
        home = _buckets(keys, bool(words), buckets)
        order = np.argsort(home, kind="stable")
        cuts = np.flatnonzero(np.diff(home[order])) + 1
        for k in np.split(order, cuts) if len(order) else []:
            rows.append((int(home[k[0]]), part, pack_sorted(keys[k]), counts[k].astype(np.int64).tobytes()))
    return pd.DataFrame(rows, columns=["bucket", "part", "keys", "counts"])


def _count(texts):
    """Distinct context and word keys of ``texts`` with their counts."""
    found = ([], []), ([], [])
    for part in _pieces(texts):
        data, ends = read_bytes(part)
        for (keys, counts), make in zip(found, (context_keys, word_keys)):
            k, c = np.unique(make(data, ends)[0], return_counts=True)
            keys.append(k)
            counts.append(c)
            if len(keys) == 16:
                keys[:], counts[:] = ([x] for x in merge_counts(keys, counts))
    return [merge_counts(*x) for x in found]


def count_corpus(docs: DataFrame, buckets: int) -> DataFrame:
    """Count every (context, byte) pair and word of the texts: a row of COUNTED for each bucket.

    Each task counts its own documents first, and the tasks' counts are merged in two steps.
    """
    def count(batches):
        for batch in batches:
            yield _dealt(_count(batch.text), buckets, TaskContext.get().partitionId() % 64)

    def merge(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        keys, counts = merge_counts([unpack_sorted(x) for x in frame["keys"]],
                                    [np.frombuffer(x, np.int64) for x in frame["counts"]])
        return pd.DataFrame({"bucket": [key[0]], "part": [0], "keys": [pack_sorted(keys)], "counts": [counts.tobytes()]})

    counted = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(count, COUNTED)
    return counted.groupBy("bucket", "part").applyInPandas(merge, COUNTED).groupBy("bucket").applyInPandas(merge, COUNTED)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = np.zeros_like(x)
    for _ in range(6):
        shift -= np.log(x)
        x = x + 1
    return shift + (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3)


def _node(key: np.ndarray, depth: int, bit: int) -> np.ndarray:
    """The node that decides ``bit`` (0 the highest) of a key's byte in its context of ``depth`` bytes."""
    byte = key & U(255)
    return ((key >> U(8 * (DEPTH - depth + 1))) << U(8)) | U(1 << bit) | (byte >> U(8 - bit))


def _bit(key: np.ndarray, bit: int) -> np.ndarray:
    return ((key >> U(7 - bit)) & U(1)).astype(np.int64)


def _own(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The log-probability that the estimator gives all bits seen at a node."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _level(nodes, zeros, ones, below):
    """One depth of the tree: its nodes, chance of a one, weight of the own estimate; and the mixed log-probability."""
    own = _own(zeros, ones)
    if below is None:
        return (nodes, (ones + 0.5) / (zeros + ones + 1), np.ones(len(nodes))), own
    weight = 1 / (1 + np.exp(np.clip(below - own, -700, 700)))
    return (nodes, (ones + 0.5) / (zeros + ones + 1), weight), np.logaddexp(own, below) - math.log(2)


def _parents(nodes: np.ndarray) -> np.ndarray:
    return ((nodes >> U(16)) << U(8)) | (nodes & U(255))


def grow(keys: np.ndarray, counts: np.ndarray) -> tuple[list, tuple]:
    """The levels from TOP down to DEPTH of the subtrees over some keys; and the sums they pass to the level above."""
    levels, mixed_log, nodes = [], None, None
    for depth in range(DEPTH, TOP - 1, -1):
        every = np.concatenate([_node(keys, depth, b) for b in range(8)])
        here, at = np.unique(every, return_inverse=True)
        ones = np.bincount(at, np.concatenate([_bit(keys, b) * counts for b in range(8)]), len(here))
        zeros = np.bincount(at, np.tile(counts, 8), len(here)) - ones
        below = None if nodes is None else np.bincount(np.searchsorted(here, _parents(nodes)), mixed_log, len(here))
        level, mixed_log = _level(here, zeros, ones, below)
        levels.append(level)
        nodes = here
    up, at = np.unique(_parents(nodes), return_inverse=True)
    return levels[::-1], (up, *(np.bincount(at, x, len(up)) for x in (zeros, ones, mixed_log)))


def grow_top(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> list:
    """The levels above TOP, from the sums that all subtrees pass up: at most 65,280 nodes and 255."""
    levels = []
    for depth in range(TOP - 1, -1, -1):
        level, mixed_log = _level(nodes, zeros, ones, below)
        levels.append(level)
        if depth:
            up, at = np.unique(_parents(nodes), return_inverse=True)
            zeros, ones, below = (np.bincount(at, x, len(up)) for x in (zeros, ones, mixed_log))
            nodes = up
    return levels[::-1]


def code_lengths(levels: list, keys: np.ndarray) -> np.ndarray:
    """log10 of the probability of each key's byte in its context.

    A context that the corpus lacks leaves the weight to the deepest one it has.
    """
    total = np.zeros(len(keys))
    for bit in range(8):
        chance, rest = np.zeros(len(keys)), np.ones(len(keys))
        last, alive = np.full(len(keys), 0.5), np.ones(len(keys), bool)
        for depth, (nodes, one, weight) in enumerate(levels):
            if not len(nodes):
                break
            node = _node(keys, depth, bit)
            at = np.searchsorted(nodes, node).clip(max=len(nodes) - 1)
            alive = alive & (nodes[at] == node)
            last = np.where(alive, one[at], last)
            chance += np.where(alive, rest * weight[at] * one[at], 0)
            rest = np.where(alive, rest * (1 - weight[at]), rest)
        chance += rest * last
        total += np.log10(np.where(_bit(keys, bit) == 1, chance, 1 - chance))
    return total


class ContextTreeModel:
    """Counts of a corpus, in buckets, and the few levels of the tree that all buckets share."""

    def __init__(self, corpus: DataFrame):
        """Learn from the whole texts of ``corpus`` (text); a null text is read as an empty one."""
        spark = corpus.sparkSession
        self.buckets = buckets = bucket_count(spark, chunk_count(corpus))
        self.counts = staged(count_corpus(corpus, buckets), "context_tree_counts")
        self.documents = corpus.count()

        def sums(batches):
            for batch in batches:
                for bucket, keys, counts in zip(batch["bucket"], batch["keys"], batch["counts"]):
                    keys, counts = unpack_sorted(keys), np.frombuffer(counts, np.int64)
                    if bucket < buckets:
                        up = grow(keys, counts)[1]
                        yield pd.DataFrame({"node": up[0].astype(np.int64), "zeros": up[1], "ones": up[2], "below": up[3]})
                    else:
                        yield pd.DataFrame({"node": [-1], "zeros": [float(counts.sum())], "ones": [float(len(keys))],
                                            "below": [0.0]})

        passed = (self.counts.mapInPandas(sums, "node long, zeros double, ones double, below double")
                  .groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toPandas()
                  .sort_values("node"))
        words, nodes = passed[passed.node < 0], passed[passed.node >= 0]
        self.tokens = int(words.zeros.sum()) + self.documents
        self.vocabulary = int(words.ones.sum()) + (self.documents > 0)
        self.top = grow_top(nodes.node.to_numpy().astype(U), *(nodes[c].to_numpy() for c in ("zeros", "ones", "below")))

    def _answers(self, asked: DataFrame, chunks: int) -> DataFrame:
        """The value of every asked key: code length of a context and byte, or corpus count of a word."""
        top, buckets = self.top, self.buckets
        turns = math.ceil(chunks / ANSWERED)

        def answer(key: tuple, asked: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
            wanted = [unpack_sorted(k) for k in asked["keys"]]
            if not wanted:
                return pd.DataFrame({"part": [], "bucket": [], "keys": [], "counts": []})
            every = np.unique(np.concatenate(wanted))
            keys = unpack_sorted(model["keys"].iloc[0]) if len(model) else np.zeros(0, U)
            counts = np.frombuffer(model["counts"].iloc[0], np.int64) if len(model) else np.zeros(0, np.int64)
            if key[0] < buckets:
                value = code_lengths(top + (grow(keys, counts)[0] if len(keys) else []), every).astype(np.float32)
            else:
                at = np.searchsorted(keys, every).clip(max=max(len(keys) - 1, 0))
                value = np.where(keys[at] == every, counts[at], 0) if len(keys) else np.zeros(len(every), np.int64)
            table = KeyTable(every)
            return asked.assign(counts=[value[table.find(w)].tobytes() for w in wanted])[["part", "bucket", "keys", "counts"]]

        model = self.counts.drop("part").withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
        return (asked.withColumn("turn", F.col("part") % turns).groupBy("bucket", "turn")
                .cogroup(model.groupBy("bucket", "turn"))
                .applyInPandas(answer, "part int, bucket int, keys binary, counts binary"))

    def score(self, docs: DataFrame, keep: list[str]) -> DataFrame:
        """Score whole texts. To the columns ``keep`` of ``docs`` it adds

        n_tokens (words and the end), n_known (those the corpus has), base_score (add-one
        word frequencies, log10) and score (log10 probability of the text in the model).
        Null and empty texts consist of their end; repeated rows are scored alike.
        """
        chunks = chunk_count(docs)
        row = F.xxhash64(*[docs[c] for c in keep], docs["text"])
        dealt = docs.select(*[docs[c] for c in keep], F.coalesce(docs["text"], F.lit("")).alias("_text"),
                            F.pmod(row, F.lit(chunks)).cast("int").alias("part")).repartition(chunks, "part")
        buckets, tokens, vocabulary, documents = self.buckets, self.tokens, self.vocabulary, self.documents

        def ask(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
            kinds = [(k, c[:0]) for k, c in _count(frame["_text"])]
            return _dealt([(k, np.zeros(len(k), np.int8)) for k, _ in kinds], buckets, key[0]).drop(columns="counts")

        def add_up(key: tuple, frame: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
            tables = []
            for words in (False, True):
                rows = answers[(answers.bucket >= buckets) == words]
                keys = np.concatenate([np.zeros(0, U), *map(unpack_sorted, rows["keys"])])
                kind = np.int64 if words else np.float32
                value = np.concatenate([np.zeros(0, kind), *(np.frombuffer(x, kind) for x in rows["counts"])])
                order = np.argsort(keys)
                tables.append((KeyTable(keys[order]), value[order].astype(float)))
            out, below = [], math.log10(tokens + vocabulary + 1)
            for part in _pieces(frame["_text"]):
                data, ends = read_bytes(part)
                keys, sizes = context_keys(data, ends)
                score = np.add.reduceat(tables[0][1][tables[0][0].find(keys)], np.cumsum(sizes) - sizes)
                keys, words = word_keys(data, ends)
                count = np.r_[tables[1][1][tables[1][0].find(keys)] if len(keys) else np.zeros(0), 0.0]
                doc = np.repeat(np.arange(len(part)), words)
                known = np.bincount(doc, count[:-1] > 0, len(part)) + (documents > 0)
                base = np.bincount(doc, np.log10(count[:-1] + 1), len(part)) + math.log10(documents + 1) - (words + 1) * below
                out.append(pd.DataFrame({"n_tokens": words + 1, "n_known": known.astype(np.int64), "base_score": base,
                                         "score": score}))
            return pd.concat([frame.drop(columns=["_text", "part"]).reset_index(drop=True),
                              pd.concat(out, ignore_index=True)], axis=1)

        asked = dealt.groupBy("part").applyInPandas(ask, "bucket int, part int, keys binary")
        schema = docs.select(*keep).withColumns({"n_tokens": F.lit(0).cast("long"), "n_known": F.lit(0).cast("long"),
                                                 "base_score": F.lit(0.0), "score": F.lit(0.0)}).schema
        return dealt.groupBy("part").cogroup(self._answers(asked, chunks).groupBy("part")).applyInPandas(add_up, schema)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log-probability of every document, learned from six sevenths of them."""
    docs = read_table(spark, root, "documents").withColumn("held_out", held_out_id("doc_id", 7))
    model = ContextTreeModel(docs.filter(~F.col("held_out")).select("text"))
    return model.score(docs, ["doc_id", "held_out"]).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
