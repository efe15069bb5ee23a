"""Exact top-k inner-product search by tiled matrix products.

Vectors are packed into tiles of bounded size. Every query tile meets every
candidate tile in one matrix product, of which only each query's best ``k``
stay; the lists of a query tile are then merged in a tree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneloop.llm.common import read_table, staged

TILE = "dims int, tile long, ids binary, vectors binary"
LISTS = "dims int, tile long, part long, query_id binary, vec_id binary, score binary"


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int):
    """The k best candidates of each query: higher score first, then smaller id."""
    order = np.lexsort((vec, -score, query))
    query, vec, score = query[order], vec[order], score[order]
    first = np.flatnonzero(np.r_[True, query[1:] != query[:-1]]) if len(query) else np.zeros(0, np.int64)
    rank = np.arange(len(query)) - np.repeat(first, np.diff(np.r_[first, len(query)]))
    keep = rank < k
    return query[keep], vec[keep], score[keep], rank[keep] + 1


def _tile_best(ids, queries, others, vectors, k: int):
    """The best pairs between two tiles; integer products are exact in floats while they stay below 2**53."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(queries.shape[1], 1)
    if bound >= 2.0 ** 53:
        queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
    product = queries @ vectors.T
    worst = product.min(initial=0) - 1
    own = ids[:, None] == others[None, :]
    if own.any():
        product[own] = worst
    if product.shape[1] > k:
        floor = np.partition(product, product.shape[1] - k, axis=1)[:, product.shape[1] - k]
        row, col = np.nonzero((product >= floor[:, None]) & (product > worst))
    else:
        row, col = np.nonzero(product > worst)
    return _best(ids[row], others[col], product[row, col].astype(np.int64), k)[:3]


def _tiles(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack (vec_id, q) rows into tiles of about ``rows`` vectors of equal length."""
    n = vectors.count()
    dealt = vectors.select("vec_id", "q", F.size("q").alias("dims"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-n // rows)))).alias("tile"))

    def pack(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"dims": [key[0]], "tile": [key[1]], "ids": [frame.vec_id.to_numpy(np.int64).tobytes()],
                             "vectors": [np.stack(frame.q.to_numpy()).astype(np.float64).tobytes()]})

    return staged(dealt.groupBy("dims", "tile").applyInPandas(pack, TILE), "topk_tiles")


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, tile_rows: int = 4096,
                fan_in: int = 16) -> DataFrame:
    """The ``k`` highest inner products of each query among ``vectors``, except with its own id.

    Both tables have vec_id and ``q``, an array of whole numbers. Returns query_id,
    rank (from 1), vec_id and score; ties go to the smaller vec_id. Vectors of
    different lengths are never compared. Rows with a null id or vector take no
    part, a repeated row counts once, and an empty table gives an empty result.
    """
    left, right = (_tiles(t.select("vec_id", "q").dropna().distinct(), tile_rows) for t in (queries, vectors))
    names = right.select("dims", F.col("tile").alias("part"))
    pairs = (left.join(names, "dims").repartition("tile", "part")
             .join(right.select("dims", F.col("tile").alias("part"), F.col("ids").alias("others"),
                                F.col("vectors").alias("against")), ["dims", "part"]))

    def multiply(batches):
        for batch in batches:
            for r in batch.itertuples():
                ids, others = np.frombuffer(r.ids, np.int64), np.frombuffer(r.others, np.int64)
                best = _tile_best(ids, np.frombuffer(r.vectors).reshape(len(ids), -1), others,
                                  np.frombuffer(r.against).reshape(len(others), -1), k)
                yield pd.DataFrame([[r.dims, r.tile, r.part, *(x.tobytes() for x in best)]],
                                   columns=["dims", "tile", "part", "query_id", "vec_id", "score"])

    def merge(frame: pd.DataFrame):
        return _best(*(np.frombuffer(b"".join(frame[c]), np.int64) for c in ("query_id", "vec_id", "score")), k)

    def merge_lists(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([[*key, *(x.tobytes() for x in merge(frame)[:3])]],
                            columns=["dims", "tile", "part", "query_id", "vec_id", "score"])

    def merge_last(frame: pd.DataFrame) -> pd.DataFrame:
        query, vec, score, rank = merge(frame)
        return pd.DataFrame({"query_id": query, "rank": rank, "vec_id": vec, "score": score})

    lists, parts = pairs.mapInPandas(multiply, LISTS), right.count()
    while parts > fan_in:
        lists = (lists.withColumn("part", F.floor(F.col("part") / fan_in)).groupBy("dims", "tile", "part")
                 .applyInPandas(merge_lists, LISTS))
        parts = -(-parts // fan_in)
    return lists.groupBy("dims", "tile").applyInPandas(merge_last, "query_id long, rank int, vec_id long, score long")


def quantised(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and ``q``, each component as floor(scale * x); vectors with a null or non-finite component are left out."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (embeddings.filter(F.col("embedding").isNotNull() & ~bad)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)
                                          .cast("double")).alias("q")))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth vector among all vectors."""
    vectors = staged(quantised(read_table(spark, root, "embeddings")), "topk_vectors")
    return exact_top_k(vectors, vectors.filter("vec_id % 20 = 0"))
