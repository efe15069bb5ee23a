"""Lexical search, license scan and importance resampling against brute-force versions.

All texts here are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from tuneloop.llm import licenses, resampling, search

SCHEMA = "doc_id long, text string, score string, row string, word string, n long, label string"
VOCABULARY = [a + b for a in "ba ko ri ste lum or É".split() for b in "na tel mi gro sh 7".split()]
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
terms = lambda text: TERM.findall((text or "").encode().lower())


@pytest.fixture(scope="module")
def rows():
    """Random texts with copies, shared lines, ties, nulls, empty and long texts, equal ids and clashing columns."""
    draw = random.Random(11)
    text = lambda n: "".join(draw.choice(VOCABULARY).title() + draw.choice([" ", " ", ", ", "\n", "\n\n"]) for _ in range(n))
    texts = [text(draw.randint(1, 90)) for _ in range(70)]
    texts += texts[:20] + [texts[3] + "\n" + texts[4], None, "", " \n", "ß", "?\n!", "x" * 5000, text(9000), "MIT license " * 40,
                           "under the new Apache\nLicense; general public general public license mit License"]
    made = [(i, t, "s", "r", "w", 1, "l") for i, t in enumerate(texts)]
    return [*made, made[5], (None, texts[0], None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_ranking(rows, items, k):
    counts = [(r[0], Counter(terms(r[1]))) for r in rows if terms(r[1])]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        found = []
        for doc, c in counts:
            m = 75 + 25 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) *
                        (1000000000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            if score > 0 and doc is not None:
                found.append((-score, doc))
        out += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k])]
    return sorted(out)


@pytest.mark.parametrize("sizes", [None, (2, 7, 3, 2000)])
def test_ranking_equals_brute_force(spark, docs, rows, none, monkeypatch, sizes):
    for name, size in zip(("ITEMS", "DOCS", "TERMS", "BLOCK_BYTES"), sizes or ()):
        monkeypatch.setattr(search, name, size)
    items = [(1, rows[3][1]), (2, "kona kona BATEL nowhere"), (3, "nowhere"), (4, None), (5, "ß é7"), (6, rows[9][1]), (7, "stena")]
    table = spark.createDataFrame([*items, items[1], (None, "kona")], "item_id long, text string")
    got = sorted(map(tuple, search.rank_documents(docs, table, k=6).collect()))
    assert got == brute_ranking(rows, items, 6)
    assert search.rank_documents(none, table).count() == 0
    assert search.rank_documents(docs, table.limit(0)).count() == 0


def test_sums_beyond_exact_floats_stay_exact():
    tile = search.QueryTile([(1, Counter({0: 10 ** 7 + 1, 1: 1})), (2, Counter({1: 3}))], np.array([23001, 7]))
    found = tile.scores(2, np.array([0, 0, 1]), np.array([0, 1, 1]), np.array([999983, 3, 5]), 2)
    assert found.tolist() == [[(10 ** 7 + 1) * 23001 * 999983 + 21, 35], [63, 105]] and found[0, 0] > 2 ** 53


def test_resampling_equals_brute_force(spark, docs, rows, none):
    target = [" ".join(VOCABULARY[:9]), "kona\nkona", None]
    ngrams = lambda text: [b" ".join(w[i:i + n]) for w in [terms(text)] for n in (1, 2) for i in range(len(w) - n + 1)]
    count = lambda texts: Counter(crc32(g) % 500 for t in texts for g in ngrams(t))
    corpus, aim = count(r[1] for r in rows), count(target)
    gain = lambda b: math.floor(1000 * math.log((aim[b] + 1) * (corpus.total() + 500) / ((corpus[b] + 1) * (aim.total() + 500))))
    want = []
    for r in rows:
        found = ngrams(r[1])
        weight = sum(gain(crc32(g) % 500) for g in found) // len(found) if found else 0
        draw = int(hashlib.sha256(f"7:{'' if r[0] is None else r[0]}".encode()).hexdigest()[:8], 16)
        want.append((r[0], len(terms(r[1])), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2 ** 32)))))
    order = sorted((-w[4], w[0]) for w in want if w[1] >= 20 and w[0] is not None)
    got = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), buckets=500, percent=40).collect()
    assert Counter(tuple(r)[:5] for r in got) == Counter(want)
    drawn = sorted((r["rank"], -r.score, r.doc_id) for r in got if r["rank"])
    eligible = sum(w[1] >= 20 for w in want)
    assert [r[0] for r in drawn] == list(range(1, eligible * 40 // 100 + 1))
    assert [r[1:] for r in drawn if r[2] is not None] == order[:sum(r[2] is not None for r in drawn)]
    assert resampling.resample(none, docs).count() == 0 and resampling.resample(docs, none).count() == len(rows)


def test_lines_are_counted_once_and_multiplied(docs, rows):
    found = resampling.feature_counts(docs, 300)
    words = [terms(r[1]) for r in rows]
    assert found.sum() == sum(2 * len(w) - 1 for w in words if w)
    assert (found == sum(np.bincount(resampling.feature_buckets(w, 300), minlength=300) for w in words)).all()


def brute_licenses(text, share=0.9):
    words = [w.decode() for w in terms(text)]
    starts, labels, best = [], set(), 0.0
    for phrase, label in licenses.PHRASES.items():
        p = phrase.split()
        at = [i for i in range(len(words)) if words[i:i + len(p)] == p]
        starts += at
        labels |= {label} if at else set()
    base = set(labels)
    for label, notice in licenses.NOTICES:
        n = set(notice.split())
        step = max(8, 1 << (len(notice.split()) - 1).bit_length())
        held = max((len(n & set(words[i:i + 2 * step])) for i in range(0, len(words), step)), default=0)
        if held >= math.ceil(share * len(n)):
            labels.add(label)
            best = max(best, held / len(n))
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(labels)), 1.0 if starts else best)


def test_license_scan_equals_brute_force(spark, docs, rows, none):
    draw = random.Random(5)
    more = []
    for i in range(300):
        _, notice = draw.choice(licenses.NOTICES)
        words = [w for w in notice.split() if draw.random() > 0.06]
        around = [draw.choice([*VOCABULARY, "license", "the", "under"]) for _ in range(draw.randint(0, 300))]
        at = draw.randint(0, len(around))
        more.append((1000 + i, " ".join([*around[:at], *words, *around[at:]]), *rows[0][2:]))
    table = docs.union(spark.createDataFrame(more, SCHEMA))
    got = Counter(map(tuple, licenses.scan_licenses(table).collect()))
    want = Counter((r[0], *brute_licenses(r[1])) for r in [*rows, *more])
    assert got == want and sum(bool(r[6]) and not r[5] for r in want) > 50
    assert licenses.scan_licenses(none).count() == 0
