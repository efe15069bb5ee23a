"""Benchmark leaks by template windows.

Words of a text that a question can be re-parameterised by become typed
placeholders: numbers, names (words with a capital) and the units after numbers.
Windows of such templates are hash-joined between benchmark and documents, and a
match counts as far as every value of the question turns into one and the same
value of the document. A second form of the windows keeps names as lower-case
words, for passages whose capitals were changed. Items too short or with too few plain
words for any window are found by their whole word sequence, as it stands.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneloop.llm.common import read_table, staged
from tuneloop.llm.keys import BASE, BASE_INVERSE, SpanKeys, mixed, powers

U = np.uint64
WINDOW = 8
LITERALS = 4
ENOUGH = 6
FILTER_BITS = 24
PIECE = 1 << 18
UNITS = ("mm cm m km in inch inches ft foot feet yd yards mi mile miles mg g kg t lb lbs oz pounds ounces grams "
         "kilograms tons ml l liters litres gallons s sec seconds min minutes h hr hours days weeks months years "
         "dollars cents euros percent degrees meters metres kilometers kilometres mph kph watts volts").split()
NUMBER, NAME, UNIT = U(11), U(13), U(17)
FOUND = "at int, form int, window long, slots array<long>"


def _byte_classes():
    """For every byte: whether it belongs to a word, is a digit, and its lower-case form."""
    b = np.arange(256)
    digit, upper = (b >= 48) & (b <= 57), (b >= 65) & (b <= 90)
    return digit | upper | ((b >= 97) & (b <= 122)) | (b >= 128), digit, np.where(upper, b + 32, b).astype(np.uint8)


IN_WORD, DIGIT, LOWER = _byte_classes()
UNIT_KEYS = np.sort([SpanKeys(np.frombuffer(u.encode(), np.uint8)).keys(np.array([0]), np.array([len(u)]))[0] for u in UNITS])


def template_windows(data: np.ndarray):
    """All windows of one or more texts' bytes: first word, form, key and values, and where each word starts and its key.

    Windows with fewer than LITERALS plain words say too little and are left out.
    """
    digit, word = DIGIT[data], IN_WORD[data]
    mark = np.flatnonzero((data == 44) | (data == 46))
    mark = mark[(mark > 0) & (mark < len(data) - 1)]
    word[mark[digit[mark - 1] & digit[mark + 1]]] = True
    edge = np.flatnonzero(np.diff(np.r_[False, word, False].astype(np.int8)))
    start, end = edge[::2], edge[1::2]
    key = SpanKeys(LOWER[data]).keys(start, end)
    number = digit[start]
    second = data[np.minimum(start + 1, len(data) - 1)]
    name = ((data[start] >= 65) & (data[start] <= 90)) | ((data[start] == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    unit = np.r_[False, number[:-1]] & np.isin(key, UNIT_KEYS)
    n = len(start) - WINDOW + 1
    if n <= 0:
        return [], start, key
    forms = []
    for form, named in enumerate((name, np.zeros(len(name), bool))):
        slot = number | unit | named
        code = np.select([number, unit, named], [NUMBER, UNIT, NAME], key)
        window, plain = np.full(n, U(form)), np.zeros(n, np.int64)
        for k in range(WINDOW):
            window = mixed(window + code[k:k + n])
            plain += ~slot[k:k + n]
        forms.append((np.flatnonzero(plain >= LITERALS), window, np.where(slot, key, U(0))))
    return forms, start, key


def word_runs(words: np.ndarray, lengths: list[int]):
    """For each length, the keys of all runs of so many words."""
    sums = np.r_[U(0), np.cumsum(words * powers(BASE, len(words)), dtype=U)]
    back = powers(BASE_INVERSE, len(words) + 1)
    for length in lengths:
        if length <= len(words):
            yield length, mixed((sums[length:] - sums[:-length]) * back[:len(words) + 1 - length])


def _rows(at: np.ndarray, form: int, window: np.ndarray, values: np.ndarray) -> dict:
    slots = np.lib.stride_tricks.sliding_window_view(values, WINDOW)[at].astype(np.int64)
    return {"at": at, "form": form, "window": window[at].astype(np.int64), "slots": list(slots)}


def longest_agreement(windows: pd.Series) -> pd.DataFrame:
    """The longest run of matched windows in which each value of the item has one value in the document.

    Returns its number of windows and how many values differ. ``windows`` has item_at, item_slots and slots.
    """
    out = []
    for found in windows:
        found = sorted(found, key=lambda w: w["item_at"])
        pairs = [{(a, b) for a, b in zip(w["item_slots"].tolist(), w["slots"].tolist()) if a} for w in found]
        best, low, held = (0, 0), 0, Counter()
        for high, new in enumerate(pairs):
            held.update(new)
            while len({a for a, _ in held}) < len(held):
                for pair in pairs[low]:
                    held[pair] -= 1
                    if not held[pair]:
                        del held[pair]
                low += 1
            if high + 1 - low > best[0]:
                best = high + 1 - low, sum(a != b for a, b in held)
        out.append(best)
    return pd.DataFrame(out, columns=["matched", "renamed"])


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """The windows of all items (item_id, text): item_id, windows (in the item) and FOUND.

    An item without any has its whole word sequence as its only one; the form is then one more than its number of words.
    """
    def cut(batches):
        for batch in batches:
            for item, text in zip(batch.item_id, batch.text):
                forms, _, words = template_windows(np.frombuffer(text.encode(), np.uint8))
                for form, (at, window, values) in enumerate(forms):
                    if len(at):
                        yield pd.DataFrame({"item_id": item, "windows": len(at), **_rows(at, form, window, values)})
                if len(words) and not any(len(at) for at, _, _ in forms):
                    _, window = next(word_runs(words, [len(words)]))
                    yield pd.DataFrame({"item_id": item, "windows": 1,
                                        **_rows(np.array([0]), 1 + len(words), window, np.zeros(WINDOW, U))})

    items = benchmark.select("item_id", "text").dropna().filter("text <> ''").dropDuplicates(["item_id", "text"])
    return staged(items.mapInPandas(cut, f"item_id long, windows int, {FOUND}"), "leak_windows")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents (doc_id, text) that hold a benchmark item (item_id, text), or ``ENOUGH`` windows in a row of it.

    Returns row_key (a hash of id and text), doc_id, item_id, matched (windows in the longest
    run whose values agree), windows (in the item), renamed (values that differ) and first_word. An item of fewer than
    2 * ENOUGH windows must match by half of them. Items too short or with too few plain words
    for a window match where all their words stand in order, numbers and names included; one of
    a single common word thus matches wherever that word stands. Null and empty texts match nothing; repeated rows
    are reported once; an empty table gives an empty result.
    """
    items = benchmark_windows(benchmark)
    shift = U(64 - FILTER_BITS)
    # At most 2 ** FILTER_BITS numbers, however large the benchmark is.
    places = items.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).alias("place")).distinct().toPandas().place
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[places.to_numpy(np.int64)] = True
    lengths = sorted(r["form"] - 1 for r in items.filter("form > 1").select("form").distinct().collect())
    wanted = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def search(batches):
        bits = np.unpackbits(wanted.value).astype(bool)
        for batch in batches:
            texts = [t.encode() + b"\n" for t in batch.text]
            ends = np.cumsum([len(t) for t in texts])
            cuts = np.unique(np.r_[0, np.searchsorted(ends, np.arange(PIECE, ends[-1], PIECE)) + 1, len(texts)])
            for low, high in zip(cuts, cuts[1:]):
                forms, start, words = template_windows(np.frombuffer(b"".join(texts[low:high]), np.uint8))
                limits = np.searchsorted(start, ends[low:high] - (ends[low - 1] if low else 0))
                whole = ((1 + n, n, np.arange(len(window)), window, np.zeros(len(words) + WINDOW, U))
                         for n, window in word_runs(words, lengths)) if lengths else ()
                for form, width, at, window, values in chain(((k, WINDOW, *f) for k, f in enumerate(forms)), whole):
                    at = at[bits[window[at] >> shift]]
                    doc = np.searchsorted(limits, at, "right")
                    inside = at + width <= limits[doc]
                    at, doc = at[inside], doc[inside]
                    if form > 1:  # The first place in a document is enough.
                        first = np.unique(mixed(window[at] + doc.astype(U)), return_index=True)[1]
                        at, doc = at[first], doc[first]
                    if len(at):
                        found = pd.DataFrame(_rows(at, form, window, values))
                        found["at"] -= np.r_[0, limits][doc]
                        yield found.assign(row_key=batch.row_key.to_numpy()[low + doc], doc_id=batch.doc_id.to_numpy()[low + doc])

    texts = docs.filter("text <> ''").select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    found = texts.mapInPandas(search, f"row_key long, doc_id long, {FOUND}")
    items = items.select("item_id", "windows", "form", "window", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"))
    agreement = F.pandas_udf(longest_agreement, "matched int, renamed int")
    enough = F.least(F.lit(ENOUGH), F.ceil(F.col("windows") / 2))
    runs = (found.join(items, ["form", "window"])
            .groupBy("row_key", "doc_id", "item_id", "windows", "form", (F.col("at") - F.col("item_at")).alias("first_word"))
            .agg(F.collect_set(F.struct("item_at", "item_slots", "slots")).alias("found"))
            .filter(F.size("found") >= enough)
            .withColumn("run", agreement("found")).filter(F.col("run.matched") >= enough))
    best = F.max(F.struct("run.matched", "windows", "run.renamed", "first_word")).alias("best")
    return runs.groupBy("row_key", "doc_id", "item_id").agg(best).select("row_key", "doc_id", "item_id", "best.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    leaked = find_leaks(docs, benchmark).select("row_key").distinct()
    return (docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
            .join(leaked, F.col("_row_key") == leaked["row_key"], "left_anti").drop("_row_key"))


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item it holds."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).drop("row_key")
