"""Near-duplicate documents: an exact Jaccard join on word shingles by PartEnum signatures.

Documents with equal shingle sets form a class. A set can only be similar to another if
most of its shingles occur elsewhere, which few sets of a corpus reach; the others are
left out first. Sets are put in bands of nearly
equal size, so two similar sets lie in the same band or in neighbouring ones and
differ in a known number of shingles at most. The shingle domain is cut into
groups of parts, more groups than such differences can spoil, and each choice
of a group's parts but a few gives a signature: similar sets share at least one.
Sets that share signatures form clusters, and inside a cluster all sets are
compared in blocks of bounded size. Each set is compared by how it differs from
the block's common shingles, which makes large groups of near copies cheap.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tuneloop.llm.common import chunk_count, read_table, settings, shuffle_partitions, staged
from tuneloop.llm.graph import connected_components, local_components
from tuneloop.llm.keys import SpanKeys, mixed

U = np.uint64
PARTS, SPARE, SEEDS = 3, 1, 8
KEPT = 5
BLOCK = 1 << 20
BLOCK_SETS = 1 << 13
PAIRS = 1 << 19
PIECE = 1 << 18
HELD = 1 << 19
# Lets Spark drop rows by a Bloom filter of the other side's keys before it shuffles them for a join, also on tables under 10 GB.
FILTER_FIRST = {"spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
                "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "100MB"}


def shingle_sets(texts, words: int):
    """The sorted distinct shingle keys of each text; a shorter text is one shingle, one without words none."""
    part, held = [], 0
    for i, text in enumerate(texts):
        part.append(text.encode().lower() + b" ")
        held += len(part[-1])
        if held < PIECE and i < len(texts) - 1:
            continue
        data = np.frombuffer(b" " + b"".join(part), np.uint8)
        gap = (data == 32) | ((data >= 9) & (data <= 13))
        edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        start, end = edge[::2], edge[1::2]
        key = SpanKeys(data).keys(start, end)
        cuts = np.searchsorted(start, np.cumsum([len(p) for p in part]) + 1)
        for low, high in zip(np.r_[0, cuts[:-1]], cuts):
            own = key[low:high]
            width = min(words, len(own))
            shingle = np.zeros(len(own) - width + 1 if width else 0, U)
            for k in range(width):
                shingle = mixed(shingle + own[k:len(own) - width + 1 + k])
            yield np.unique(shingle)
        part, held = [], 0


def set_key(keys: np.ndarray) -> int:
    """One 64-bit key for a whole set, as a signed number."""
    return int(mixed(np.array([mixed(keys ^ U(0x5BD1E995)).sum(dtype=U) + U(len(keys))]))[0].astype(np.int64))


def size_band(size: int, percent: int) -> tuple[int, int, int]:
    """The number of the band that a set size falls in, its largest size and that of the next band."""
    band, low = 0, 1
    while True:
        high = low * 100 // percent
        if size <= high:
            return band, high, (high + 1) * 100 // percent
        band, low = band + 1, high + 1


def signatures(keys: np.ndarray, percent: int) -> np.ndarray:
    """The PartEnum signatures of a set for its own size band and the next one.

    Empty parts tell nothing and give no signature. There are a few groups more than
    differences can spoil, so some similar pair of groups is full unless the set has more
    groups with empty choices than that; then it also gets the signatures of another
    division of the domain, as does any set similar to it that was not found yet.
    """
    band, own, above = size_band(len(keys), percent)
    found = []
    for tag, largest in ((band, own), (band + 1, above)):
        differences = 2 * (100 - percent) * largest // (100 + percent)
        if not differences:
            continue
        groups = -(-(differences + 1) // (SPARE + 1))
        extra = groups // 16
        groups += extra
        for seed in range(SEEDS):
            spread = mixed(keys + U(seed * 0x632BE5AB + 1))
            part = ((spread >> U(16)) % U(groups * PARTS)).astype(np.int64)
            sums, sizes = np.zeros(groups * PARTS, U), np.bincount(part, minlength=groups * PARTS).reshape(groups, PARTS)
            np.add.at(sums, part, spread)
            sums, hollow = sums.reshape(groups, PARTS), np.zeros(groups, bool)
            for n, chosen in enumerate(combinations(range(PARTS), PARTS - SPARE)):
                chosen = list(chosen)
                full = sizes[:, chosen].sum(1) > 0
                hollow |= ~full
                name = np.arange(groups, dtype=U) * U(8) + U(n) + U((tag * SEEDS + seed + 1) << 32)
                signature = mixed(mixed(sums[:, chosen].sum(1, dtype=U)) + name)
                found.append(signature if seed == SEEDS - 1 else signature[full])
            if hollow.sum() <= extra:
                break
    return np.concatenate(found) if found else np.zeros(0, U)


def _owner_bits(owner: np.ndarray, sets: int) -> bytes:
    """How many entries each of ``sets`` sets has in the sorted ``owner``: a one for each entry, a zero after each set."""
    bits = np.zeros(len(owner) + sets, np.uint8)
    bits[owner + np.arange(len(owner))] = 1
    return np.packbits(bits).tobytes()


def _owners(data: bytes) -> np.ndarray:
    at = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8)))
    return at - np.arange(len(at))


def shared_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The set keys of all texts that can have a similar one: ``percent`` of their shingles occur in other rows.

    Shingles meet in buckets, as 4 bytes each, and only the shingles found nowhere else are
    counted for their sets. Shingles that those bytes confuse count as shared, so no link is lost.
    """
    buckets = chunk_count(docs)

    def deal(sets: list, number: int) -> pd.DataFrame:
        size, names = np.array([len(s) for s in sets]), np.array([set_key(s) for s in sets])
        shingle, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
        pack = int(mixed(np.array([set_key(names.view(U)) & 0xFFFFFFFFFFFF], U) + U(number << 48))[0].astype(np.int64))
        home, rest = (shingle % U(buckets)).astype(np.int32), (shingle // U(buckets)).astype(np.uint32)
        order = np.argsort(home, kind="stable")
        rows = [(int(home[k[0]]), pack, rest[k].tobytes(), _owner_bits(owner[k], len(sets)), b"", b"")
                for k in np.split(order, np.flatnonzero(np.diff(home[order])) + 1)]
        rows.append((pack % buckets, pack, b"", b"", names.tobytes(), size.tobytes()))
        return pd.DataFrame(rows, columns=["bucket", "pack", "shingles", "owners", "names", "sizes"])

    def cut(batches):
        sets, held, number = [], 0, TaskContext.get().partitionId()
        for batch in batches:
            for keys in shingle_sets(batch.text.tolist(), words):
                if len(keys):
                    sets.append(keys)
                    held += len(keys)
                if held >= HELD:
                    yield deal(sets, number % (1 << 15))
                    sets, held, number = [], 0, number + 1
        if sets:
            yield deal(sets, number % (1 << 15))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        shingle = np.frombuffer(b"".join(frame.shingles), np.uint32)
        order = np.argsort(shingle)
        new = np.r_[True, np.diff(shingle[order]) != 0, True]
        alone, first, out = np.zeros(len(shingle), bool), 0, []
        alone[order] = (new[1:] & new[:-1])[:len(shingle)]
        for data in frame.owners:
            owner = _owners(data)
            out.append(_owner_bits(owner[alone[first:first + len(owner)]], 8 * len(data) - len(owner)))
            first += len(owner)
        return frame[["pack", "names", "sizes"]].assign(alone=out)

    def choose(frame: pd.DataFrame) -> pd.DataFrame:
        names, size = (np.frombuffer(b"".join(frame[c]), np.int64) for c in ("names", "sizes"))
        alone = np.zeros(len(names), np.int64)
        for data in frame.alone:
            alone += np.bincount(_owners(data), minlength=len(names))
        return pd.DataFrame({"set_key": names[100 * (size - alone) >= percent * size]})

    return (docs.select("text").mapInPandas(cut, "bucket int, pack long, shingles binary, owners binary, names binary, sizes binary")
            .groupBy("bucket").applyInPandas(compare, "pack long, names binary, sizes binary, alone binary")
            .groupBy("pack").applyInPandas(choose, "set_key long").distinct())


def _stars(signature: np.ndarray, owner: np.ndarray):
    """Sorted distinct signatures with their smallest owners, and edges from other owners to those."""
    order = np.lexsort((owner, signature))
    signature, owner = signature[order], owner[order]
    first = np.flatnonzero(np.r_[True, signature[1:] != signature[:-1]][:len(signature)])
    pivot = np.repeat(owner[first], np.diff(np.r_[first, len(signature)]))
    edges = np.unique(np.stack([owner, pivot])[:, owner != pivot], axis=1) if len(owner) else np.zeros((2, 0), np.int64)
    return signature[first], owner[first], edges


def _spanning(edges: np.ndarray) -> np.ndarray:
    """As few edges with the same connected parts: from each node, in order, to the smallest of its part."""
    nodes, at = np.unique(edges, return_inverse=True)
    at = at.reshape(2, -1)
    label = local_components(len(nodes), at[0], at[1])
    other = np.flatnonzero(label != np.arange(len(nodes)))
    return np.stack([nodes[other], nodes[label[other]]])


def _shortened(keys: np.ndarray) -> bytes:
    """The low ``KEPT`` bytes of each key."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEPT].tobytes()


def _widened(data: bytes) -> np.ndarray:
    keys = np.zeros((len(data) // KEPT, 8), np.uint8)
    keys[:, :KEPT] = np.frombuffer(data, np.uint8).reshape(-1, KEPT)
    return keys.view("<u8").ravel()


def candidate_edges(sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges (a, b) that connect all set keys sharing a signature.

    A task connects the sets of its own documents first and passes on each signature
    once, in the name of one set for each connected part. Buckets grow in number with the texts. A
    signature passes on as its bucket and ``KEPT`` more bytes: enough to tell signatures
    apart but for a few, which cost a comparison and lose no link.
    """
    buckets = 2 * chunk_count(sets)
    schema = "bucket int, signature binary, owner binary, sizes binary, a binary, b binary"

    def connect(found: list, owners: list) -> pd.DataFrame:
        signature, owner, edges = _stars(np.concatenate(found), np.concatenate(owners))
        edges = _spanning(edges)
        if edges.shape[1]:
            at = np.searchsorted(edges[0], owner).clip(max=edges.shape[1] - 1)
            owner = np.where(edges[0][at] == owner, edges[1][at], owner)
        home = (signature % U(buckets)).astype(np.int64)
        order, rows = np.lexsort((owner, home)), []
        for k in np.split(order, np.flatnonzero(np.diff(home[order])) + 1):
            if len(k):
                owners, sizes = np.unique(owner[k], return_counts=True)
                rows.append((int(home[k[0]]), _shortened(signature[k] // U(buckets)), owners.tobytes(), sizes.astype(np.uint32).tobytes(),
                             b"", b""))
        rows += [(i // 4096 % buckets, b"", b"", b"", *(x[i:i + 4096].tobytes() for x in edges)) for i in range(0, edges.shape[1], 4096)]
        return pd.DataFrame(rows, columns=["bucket", "signature", "owner", "sizes", "a", "b"])

    def sign(batches):
        known, found, owners, held = set(), [], [], 0
        for batch in batches:
            for keys in shingle_sets(batch.text.tolist(), words):
                name = set_key(keys)
                if len(keys) and name not in known:
                    known.add(name)
                    found.append(signatures(keys, percent))
                    owners.append(np.full(len(found[-1]), name))
                    held += len(found[-1])
                if held >= HELD:
                    yield connect(found, owners)
                    found, owners, held = [], [], 0
        if found:
            yield connect(found, owners)

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        owner = np.repeat(np.frombuffer(b"".join(frame.owner), np.int64), np.frombuffer(b"".join(frame.sizes), np.uint32))
        edges = _stars(_widened(b"".join(frame.signature)), owner)[2]
        passed = np.stack([np.frombuffer(b"".join(frame[c]), np.int64) for c in "ab"])
        return pd.DataFrame(_spanning(np.hstack([edges, passed])).T, columns=["a", "b"])

    return sets.select("text").mapInPandas(sign, schema).groupBy("bucket").applyInPandas(join, "a long, b long")


def links_between(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int):
    """All pairs (i, j) with i in ``left``, j in ``right`` and a Jaccard similarity of ``percent`` or more.

    With ``common`` the shingles that most sets hold, two sets differ in exactly the
    shingles in which their differences from ``common`` differ. The pairs come in strips of
    ``left`` that are compared with all of ``right``, about ``PAIRS`` pairs at a time.
    """
    size = np.array([len(s) for s in sets])
    shingle, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    names, at, count = np.unique(shingle, return_inverse=True, return_counts=True)
    common = np.flatnonzero(2 * count > len(sets))
    place = np.full(len(names), -1)
    place[common] = np.arange(len(common))
    has = np.zeros((len(sets), len(common)), bool)
    inside = place[at] >= 0
    has[owner[inside], place[at[inside]]] = True
    lacks = np.nonzero(~has)
    row = np.r_[owner[~inside], lacks[0]]
    what = np.r_[at[~inside], common[lacks[1]]]
    differs = np.bincount(row, minlength=len(sets))
    use = np.bincount(what, minlength=len(names))[what] > 1
    row, what = row[use], what[use]
    order = np.argsort(what, kind="stable")
    row, what = row[order], what[order]
    spot = np.full(len(sets), -1)
    spot[right] = np.arange(len(right))
    two = np.flatnonzero(spot[row] >= 0)
    column, sought = spot[row[two]], what[two]
    height = max(1, PAIRS // max(len(right), 1))
    strip = np.full(len(sets), -1)
    strip[left] = np.arange(len(left))
    one = np.flatnonzero(strip[row] >= 0)
    one = one[np.argsort(strip[row[one]], kind="stable")]
    cuts = np.searchsorted(strip[row[one]], np.arange(0, len(left) + height, height))
    for k, first in enumerate(range(0, len(left), height)):
        upper, mine = left[first:first + height], one[cuts[k]:cuts[k + 1]]
        both = np.zeros(len(upper) * len(right), np.int32)
        low = np.searchsorted(sought, what[mine], "left")
        many = np.searchsorted(sought, what[mine], "right") - low
        for part in np.split(np.arange(len(mine)), np.searchsorted(np.cumsum(many), np.arange(PAIRS, many.sum(), PAIRS))):
            start = np.cumsum(many[part]) - many[part]
            other = np.arange(many[part].sum()) + np.repeat(low[part] - start, many[part])
            code = np.repeat((strip[row[mine[part]]] - first) * len(right), many[part]) + column[other]
            both += np.bincount(code, minlength=len(both)).astype(np.int32)
        apart = differs[upper][:, None] + differs[right][None, :] - 2 * both.reshape(len(upper), len(right))
        total = size[upper][:, None] + size[right][None, :]
        i, j = np.nonzero(100 * (total - apart) >= percent * (total + apart))
        yield upper[i], right[j]


def _size_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """For every set size of a cluster: its place in blocks of bounded size, and the blocks it must meet.

    Blocks follow one another by set size. A set of size n can only be similar to sets between
    ``percent`` of n and n over ``percent``, so it meets the blocks that hold those, from ``first`` to ``last``.
    The result is stored, so that Spark knows how small it is when it joins it with the sets.
    """
    share = F.greatest(F.sum("n") / BLOCK, F.count("*") / BLOCK_SETS)
    upward = Window.partitionBy("cluster").orderBy("n")
    sizes = sets.groupBy("cluster", "n").agg(share.alias("share"))
    sizes = sizes.withColumn("end", F.sum("share").over(upward)).withColumn("before", F.col("end") - F.col("share"))
    near_by = math.ceil(1e6 * math.log(100 / percent)) + 1
    around = Window.partitionBy("cluster").orderBy(F.floor(1e6 * F.log("n"))).rangeBetween(-near_by, near_by)
    return staged(sizes.withColumn("packed", F.max("end").over(Window.partitionBy("cluster")) < 1 / 16)
                  .withColumn("first", F.when(F.col("packed"), 0).otherwise(F.floor(F.min("before").over(around))).cast("int"))
                  .withColumn("last", F.when(F.col("packed"), 0).otherwise(F.floor(F.max("end").over(around))).cast("int"))
                  .drop("end"), "near_blocks")


def linked_sets(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges (a, b) that join all similar sets of each cluster.

    ``texts`` has text and cluster, one row per set. Small clusters are packed together;
    a large one is cut into blocks, bounded in shingles and in sets, and every two of its
    blocks meet in a task of their own.
    """
    bins = 4 * shuffle_partitions(texts.sparkSession)

    def shingle(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.text.tolist(), words))
            yield pd.DataFrame({"cluster": batch.cluster, "a": [set_key(s) for s in sets], "n": [len(s) for s in sets],
                                "keys": [s.tobytes() for s in sets]})

    sets = staged(texts.select("text", "cluster").mapInPandas(shingle, "cluster long, a long, n long, keys binary"),
                  "near_sets")
    blocks = _size_blocks(sets, percent)
    spread = F.shiftrightunsigned(F.xxhash64("a"), 11) / F.lit(float(1 << 53))
    sets = (sets.join(blocks, ["cluster", "n"])
            .withColumn("block", F.when(F.col("packed"), 0).otherwise(F.floor(F.col("before") + spread * F.col("share"))).cast("int"))
            .withColumn("other", F.explode(F.sequence("first", "last"))))
    sets = (sets.withColumn("home", F.when(F.col("packed"), F.pmod(F.xxhash64("cluster"), F.lit(bins))).otherwise(F.col("cluster")))
            .withColumn("low", F.when(F.col("packed"), -1).otherwise(F.least("block", "other")))
            .withColumn("high", F.greatest("block", "other")))

    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, rows in frame.groupby("cluster", sort=False):
            name, block = rows.a.to_numpy(), rows.block.to_numpy()
            held = [np.frombuffer(k, U) for k in rows["keys"]]
            left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
            if key[1] != key[2] and key[1] >= 0 and block.min() == block.max():
                continue
            label = np.arange(len(held))
            for i, j in links_between(held, left, right, percent):
                label = local_components(len(held), np.r_[np.arange(len(held)), i], np.r_[label, j])
            out.append(pd.DataFrame({"a": name, "b": name[label]}))
        return pd.concat(out) if out else pd.DataFrame({"a": [], "b": []})

    return sets.groupBy("home", "low", "high").applyInPandas(compare, "a long, b long").filter("a <> b")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) linked by a Jaccard similarity of ``percent`` or more of their shingles.

    Returns row_key (a hash of id and text), group_key (shared by linked documents),
    doc_id, n_shingles and component_id, the smallest doc_id that links reach. Words are runs of anything but ASCII white space,
    A-Z lower-cased. A document without words or text links with nothing and is its own
    component, as is every row of an empty class; repeated rows and ids are joined by
    their texts; a component of null ids has a null id; an empty table stays empty.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.xxhash64("doc_id", "text").alias("row_key"))

    def describe(batches):
        for batch in batches:
            sets = shingle_sets(batch.pop("text").tolist(), words)
            yield batch.assign(**dict(zip(("n_shingles", "set_key"), zip(*((len(s), set_key(s)) for s in sets)))))

    rows = staged(keyed.mapInPandas(describe, "doc_id long, row_key long, n_shingles long, set_key long"), "near_rows")
    chosen = staged(rows.groupBy("set_key").agg(F.min("row_key").alias("row_key"), F.max("n_shingles").alias("n_shingles"))
                    .join(shared_sets(keyed, words, percent), "set_key"), "near_candidates")
    # All chosen sets have shingles; Spark makes a Bloom filter only of rows chosen by a condition.
    chosen = chosen.filter("n_shingles > 0").select("row_key", "set_key")
    with settings(docs.sparkSession, FILTER_FIRST):
        texts = staged(keyed.select("row_key", "text").join(chosen, "row_key").dropDuplicates(["row_key"]).select("set_key", "text"),
                       "near_texts")
    clusters = connected_components(candidate_edges(texts, words, percent))
    texts = texts.join(clusters.select(F.col("node").alias("set_key"), F.col("label").alias("cluster")), "set_key")
    linked = connected_components(linked_sets(texts, words, percent))
    rows = (rows.join(linked.select(F.col("node").alias("set_key"), "label"), "set_key", "left")
            .withColumn("label", F.coalesce("label", "set_key")))
    smallest = rows.filter("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "label", "left").select(
        "row_key", F.when(F.col("n_shingles") > 0, F.col("label")).alias("group_key"), "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` but for near duplicates: of each group the one with the smallest id stays.

    Repeated rows count as one; documents without words all stay.
    """
    groups = near_duplicates(docs, words, percent)
    first = F.min(F.struct("doc_id", "row_key"))["row_key"].alias("_kept")
    kept = (groups.filter("n_shingles > 0").groupBy("group_key").agg(first).select("_kept")
            .union(groups.filter("n_shingles = 0").select("row_key")))
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    return (keyed.join(kept, F.col("_row_key") == kept["_kept"], "left_semi").dropDuplicates(["_row_key"])
            .drop("_row_key"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """All documents grouped by a similarity of nine tenths of their three-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), words=3, percent=90).drop("row_key", "group_key")
