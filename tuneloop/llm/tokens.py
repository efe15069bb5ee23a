"""Token-id files in patched frame-of-reference blocks.

A file is a Parquet table of pages. A page holds whole documents in the
order of the file: their ids, their token counts, the token ids packed in blocks of
``BLOCK`` values, and the byte position where each block starts, so any block
can be read alone. A block stores its minimum, the offsets from it packed at a
width that fits ``FIT`` of them, and the wider offsets in an exception list.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tuneloop.llm.blocks import pack_block, unpack_block
from tuneloop.llm.common import chunk_count, read_table, staged
from tuneloop.llm.pieces import worker_encoder
from tuneloop.session import new_path

BLOCK = 4096
PAGE_IDS = 1 << 18
PAGE = ("part int, page int, n_ids long, before long, doc_ids array<long>, doc_tokens array<long>, "
        "block_starts array<long>, blocks binary")


def _groups(texts, size: int = 1 << 20):
    """Consecutive slices of about ``size`` characters."""
    begin = held = 0
    for i, t in enumerate(texts):
        held += len(t)
        if held >= size:
            yield slice(begin, i + 1)
            begin, held = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))


def _page(part: int, page: int, before: int, docs: list, ids: list) -> pd.DataFrame:
    flat = np.concatenate(ids)
    packed = [pack_block(flat[i:i + BLOCK]) for i in range(0, len(flat), BLOCK)]
    starts = np.cumsum([0, *map(len, packed[:-1])])
    return pd.DataFrame({"part": [part], "page": [page], "n_ids": [len(flat)], "before": [before], "doc_ids": [docs],
                         "doc_tokens": [[len(x) for x in ids]], "block_starts": [starts], "blocks": [b"".join(packed)]})


def stored_order(docs: DataFrame) -> list[Column]:
    """Columns that sort a table read straight from Parquet files as those files hold it.

    Rows of any other table are numbered as Spark has them.
    """
    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    try:
        docs.select(*place)
    except AnalysisException:
        return [F.monotonically_increasing_id()]
    return place


def write_token_file(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 2,
                     order: list[Column] | None = None) -> None:
    """Encode the whole texts of ``docs`` (doc_id, text) and write them to ``path`` in ascending id order.

    ``tokenizer_path`` is a byte-level tokenizer in the tokenizers library's JSON
    format, read on the driver. ``end_id`` ends every document; a null or empty text
    is that id alone. Null ids come first, repeated ids stay separate documents in
    order of their texts, other columns are ignored, and an empty table writes an
    empty file. ``order`` are columns to sort by in place of the ids.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    order = order or [docs["doc_id"]]
    keys = [f"_order{i}" for i in range(len(order))]
    ordered = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *[o.alias(k) for o, k in zip(order, keys)])
               .repartitionByRange(chunk_count(docs), *keys).sortWithinPartitions(*keys, "text").select("doc_id", "text"))

    def encode(batches):
        part, page, before, held, docs, ids = TaskContext.get().partitionId(), 0, 0, 0, [], []
        end, encoder = np.array([end_id], np.uint32), worker_encoder(tokenizer.value)
        for batch in batches:
            names, texts = [None if pd.isna(x) else int(x) for x in batch.doc_id], batch.text.tolist()
            for rows in _groups(texts):
                for name, found in zip(names[rows], encoder.encode(texts[rows])):
                    docs.append(name)
                    ids.append(np.concatenate([found, end]))
                    held += len(ids[-1])
                    if held >= PAGE_IDS:
                        yield _page(part, page, before, docs, ids)
                        page, before, held, docs, ids = page + 1, before + held, 0, [], []
        if docs:
            yield _page(part, page, before, docs, ids)

    ordered.mapInPandas(encode, PAGE).write.parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: doc_id, start (ids of all documents before it) and ids.

    A page knows the ids before it in its part of the file, so only one total per part is summed up.
    """
    pages = spark.read.schema(PAGE).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = staged(pages.groupBy("part").agg(F.sum("n_ids").alias("n"))
                   .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")), "token_file_parts")

    def decode(batches):
        for batch in batches:
            for p in batch.itertuples():
                ids = np.concatenate([unpack_block(p.blocks, s) for s in p.block_starts])
                ends = np.cumsum(p.doc_tokens)
                yield pd.DataFrame({"doc_id": pd.array(p.doc_ids, "Int64"), "start": p.first + p.before + ends - p.doc_tokens,
                                    "ids": [x.astype("<u4").tobytes() for x in np.split(ids, ends[:-1])]})

    return (pages.join(parts, "part").mapInPandas(decode, "doc_id long, start long, ids binary"))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """For each document of a token file: doc_id, start, n_tokens and the checksum of its little-endian ids."""
    return read_token_file(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                               F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as a token file in the shared folder and digest what it holds."""
    path = new_path(spark, "token_file")
    write_token_file(read_table(spark, root, "documents"), tokenizer_path or default_tokenizer(), path)
    return token_digests(spark, path)


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
