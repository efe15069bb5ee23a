"""Language identification: first the language family, then pairwise machines inside it.

A text's profile holds the square-rooted, normalised counts of its byte n-grams
of one to three bytes, hashed to ``DIMS`` places. One linear support vector
machine per family picks the family; one per pair of related languages votes
within it. The machines only tell the learned languages apart. Whether a text is in
any of them is told by how likely its n-grams are in each.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneloop.llm import svm
from tuneloop.llm.common import read_table

BITS = 12
DIMS = 1 << BITS
NOT_LETTERS = re.compile(r"[\W\d_]+")

# Language codes by family; a language not listed here is its own family.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi".split(),
    "romance": "ca es fr gl it la oc pt ro".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "uralic": "et fi hu".split(),
    "turkic": "az kk ky tr tt uz".split(),
    "indo-aryan": "bn gu hi mr ne pa ur".split(),
    "semitic": "am ar he mt".split(),
}


def family_of(lang: str) -> str:
    return next((name for name, codes in FAMILIES.items() if lang in codes), lang)


def profile(text: str) -> np.ndarray:
    """The hashed n-gram profile of a whole text, of length one."""
    raw = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    counts, code = np.zeros(DIMS), np.zeros(len(raw) + 1, np.uint32)
    for n in range(min(3, len(raw))):
        code = code[:-1] * np.uint32(257) + raw[n:] + np.uint32(1)
        counts += np.bincount((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS), minlength=DIMS)
    counts = np.sqrt(counts)
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def letters(text: str) -> str:
    """The text's words without digits and signs, which say nothing about its language."""
    return NOT_LETTERS.sub(" ", text).strip()


class Wording:
    """How likely n-grams are in each language, and how unlikely a text of it may be.

    A squared profile holds the share of each n-gram, so its product with their log
    likelihoods is the mean over the text. The limit lies halfway from the median text of a
    language to chance, or lower if more than one in 200 of its texts would fall short.
    Each text is judged by the others of its language. Short texts vary more and get more room.
    """

    def __init__(self, profiles: np.ndarray, langs: list[str]):
        labels, chance, likely, limits = np.array(langs), -np.log(DIMS), [], []
        for lang in sorted(set(langs)):
            shares = profiles[labels == lang] ** 2
            total = shares.sum(0)
            own = [s @ self._log((total - s) / max(len(shares) - 1, 1)) for s in shares]
            likely.append(self._log(total / len(shares)))
            limits.append(min((np.median(own) + chance) / 2, np.quantile(own, 0.005)))
        self.likely, self.limits = np.stack(likely, 1).astype(np.float32), np.array(limits)

    @staticmethod
    def _log(shares: np.ndarray) -> np.ndarray:
        return np.log(0.99 * shares.clip(0) + 0.01 / DIMS)

    def knows(self, text: str) -> bool:
        """Whether the text is likely enough in at least one language."""
        text = letters(text)
        room = 3 / np.sqrt(len(text) + 1)
        return bool((profile(text) ** 2 @ self.likely >= self.limits - room).any())


class LanguageModel:
    """Trained machines: one row of weights each, the family ones first."""

    def __init__(self, profiles: np.ndarray, langs: list[str]):
        self.langs = sorted(set(langs))
        labels, groups = np.array(langs), np.array([family_of(x) for x in langs])
        self.families = sorted(set(groups))
        tasks = [(groups == f, np.ones(len(labels), bool)) for f in self.families] if len(self.families) > 1 else []
        self.pairs = [(a, b) for a, b in combinations(self.langs, 2) if family_of(a) == family_of(b)]
        tasks += [(labels == a, (labels == a) | (labels == b)) for a, b in self.pairs]
        trained = []
        for one, rows in tasks:
            y = np.where(one[rows], 1.0, -1.0)
            share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
            trained.append(svm.train(profiles[rows], y, share))
        self.weights = np.stack([w for w, _ in trained], 1) if trained else np.zeros((DIMS, 0), np.float32)
        self.bias = np.array([b for _, b in trained])

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language and a confidence from 0 to 1 for each profile."""
        sure = 1 / (1 + np.exp(-4 * (profiles @ self.weights + self.bias)))
        n = len(self.families) if len(self.families) > 1 else 0
        family = sure[:, :n] if n else np.ones((len(profiles), 1))
        family = family / family.sum(1, keepdims=True)
        votes, rivals = np.zeros((len(profiles), len(self.langs))), np.zeros(len(self.langs))
        for k, (a, b) in enumerate(self.pairs):
            i, j = self.langs.index(a), self.langs.index(b)
            votes[:, i] += sure[:, n + k]
            votes[:, j] += 1 - sure[:, n + k]
            rivals[[i, j]] += 1
        member = np.array([self.families.index(family_of(x)) for x in self.langs])
        inner = np.where(rivals > 0, votes / np.maximum(rivals, 1), 1.0)
        best_family = family.argmax(1)
        inner = np.where(member[None, :] == best_family[:, None], inner, -1)
        pick = inner.argmax(1)
        rows = np.arange(len(profiles))
        return np.array(self.langs, object)[pick], family[rows, best_family] * inner[rows, pick]


def language_sample(rows: DataFrame, per_language: int = 600, seed: int = 5, part=str) -> tuple[np.ndarray, list[str]] | None:
    """Profiles and languages of about ``per_language`` rows (text, lang) of each language, picked by a hash of their text.

    ``part`` gives what of a text is profiled. Rows without text or language are left out.
    None when no row is left.
    """
    rows = rows.filter(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    shares = rows.sparkSession.createDataFrame([(k, per_language / n) for k, n in counts.items()],
                                               "_lang string, _share double")
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11) / F.lit(float(1 << 53))
    sample = rows.join(F.broadcast(shares), rows["lang"] == shares["_lang"]).filter(place < F.col("_share"))

    def profiles(batches):
        for batch in batches:
            yield pd.DataFrame({"lang": batch.lang, "profile": [profile(part(t)).tobytes() for t in batch.text]})

    got = sample.select("text", "lang").mapInPandas(profiles, "lang string, profile binary").collect()
    got.sort(key=lambda r: (r["lang"], r["profile"]))
    if not got:
        return None
    return np.stack([np.frombuffer(r["profile"], np.float32) for r in got]), [r["lang"] for r in got]


def train_language_model(rows: DataFrame, per_language: int = 600, seed: int = 5) -> LanguageModel | None:
    """Fit on a sample of the rows (text, lang); None when no row has both."""
    sample = language_sample(rows, per_language, seed)
    return sample and LanguageModel(*sample)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add lang_pred and score to ``docs``, from whole texts.

    A null text, one without any letter, or any text when there is no model gets
    ``und`` and score 0. Columns of these names are replaced. Repeated rows are scored
    alike; an empty table gives an empty result.
    """
    @F.pandas_udf("lang string, score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        known = np.array([t is not None and any(map(str.isalpha, t)) for t in text], bool) & (model is not None)
        lang, score, rows = np.full(len(text), "und", object), np.zeros(len(text)), np.flatnonzero(known)
        for i in range(0, len(rows), 512):
            part = rows[i:i + 512]
            lang[part], score[part] = model.predict(np.stack([profile(t) for t in text.iloc[part]]))
        return pd.DataFrame({"lang": lang, "score": score})

    found = docs.withColumn("_found", predict("text"))
    return found.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found")


def in_known_language(docs: DataFrame, least: float = 0.2) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages they name, learned from their own lang column.

    Texts without letters go, those whose best language scores below ``least``, and those
    whose words are unlikely in every language. Without any named language only texts
    without letters go.
    """
    model = train_language_model(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    wording = Wording(*language_sample(docs, part=letters))

    @F.pandas_udf("boolean")
    def known(text: pd.Series) -> pd.Series:
        return pd.Series([t is not None and wording.knows(t) for t in text], dtype=bool)

    named = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["text"])
    found = identify_languages(named, model).filter((F.col("lang_pred") != "und") & (F.col("score") >= least))
    return found.filter(known("text")).select("row.*")


def held_out_id(column: str, parts: int) -> F.col:
    """True where the checksum of the id leaves 2 on division by ``parts``: rows kept from training."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, root, "documents").withColumn("held_out", held_out_id("doc_id", 4))
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select("doc_id", "held_out", "lang_pred", "score")
