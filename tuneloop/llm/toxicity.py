"""Toxicity by a subsequence string kernel.

Two words are alike by the letter triples that both contain in order, letters
between them allowed: a triple that spans ``s`` letters weighs ``DECAY ** s``. So
an insult with letters dropped in, swapped or added keeps most of its likeness
to the plain form. Kernel values against landmark words, whitened (Nyström),
are the features of a linear support vector machine trained on the words of
labelled sentences. Its weights fold back into one weight per triple, which
makes scoring a word a sum over its triples. A document's score is a logistic
function of its worst sentences.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneloop.llm import svm
from tuneloop.llm.common import read_table, staged
from tuneloop.llm.language import held_out_id

DECAY, SPAN, LONGEST = 0.7, 7, 24
LETTER_BITS = 5
SENTENCE = r"[.!?\n]+(?=\s|$)"
# A word of letters; signs inside it are dropped, and single letters set apart are read as one word.
TOKEN = re.compile(r"(?<!\w)[^\W\d_](?:[ .\-*_][^\W\d_]){2,}(?!\w)|[^\W\d_]+(?:['*.\-_$@#][^\W\d_]+)*")
SIGNS = re.compile(r"[\W\d_]+")


def words_of(sentence: str) -> list[str]:
    """Lower-case words of a sentence, in letters only, long ones cut into overlapping stretches."""
    words = []
    for w in TOKEN.findall(sentence.lower()):
        w = w if w.isalpha() else SIGNS.sub("", w)
        if len(w) <= LONGEST:
            words.append(w)
        else:
            words.extend(w[i:i + LONGEST] for i in range(0, len(w) - LONGEST // 2, LONGEST // 2))
    return words


def _places(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The positions of all letter triples in a padded word of ``length`` letters, and their weights."""
    at = [(i, j, k) for i in range(length) for j in range(i + 1, length) for k in range(j + 1, min(length, i + SPAN))]
    at = np.array(at, np.int64).reshape(-1, 3)
    weight = DECAY ** (at[:, 2] - at[:, 0] - 2.0)
    return at, (weight / max(np.linalg.norm(weight), 1e-9)).astype(np.float32)


def triples(words: list[str]):
    """For each word length: the rows of ``words``, their triple codes and the weights of the triples.

    A word gets a mark before and after it, so even one letter has a triple.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        text = "".join(f"`{words[i]}`" for i in rows)
        letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(rows), -1)
        letters = ((letters ^ (letters >> 5)) & ((1 << LETTER_BITS) - 1)).astype(np.int64)
        at, weight = _places(letters.shape[1])
        code = letters[:, at[:, 0]]
        for column in (1, 2):
            code = (code << LETTER_BITS) | letters[:, at[:, column]]
        yield rows, code, weight


def features(words: list[str]) -> np.ndarray:
    """Each word's weights over all triples: the explicit feature map of the kernel."""
    out = np.zeros((len(words), 1 << 3 * LETTER_BITS), np.float32)
    for rows, code, weight in triples(words):
        np.add.at(out, (rows[:, None], code), weight)
    return out


class ToxicityModel:
    """Weights of letter triples for words, and of the worst sentences for documents."""

    def __init__(self, toxic: dict[str, float], clean: dict[str, float], landmarks: int = 300, rounds: int = 3):
        """Fit on weighted words. Each further round adds the clean words that still look most toxic."""
        half = landmarks // 2
        marks = features(sorted(toxic, key=lambda w: (-toxic[w], w))[:half] + sorted(clean, key=lambda w: (-clean[w], w))[:half])
        values, vectors = np.linalg.eigh(marks @ marks.T)
        whiten = vectors[:, values > 1e-2] / np.sqrt(values[values > 1e-2])
        pool = list(clean)
        mapped = {w: k for part in _slices([*toxic, *pool], 4096)
                  for w, k in zip(part, (features(part) @ marks.T) @ whiten)}
        chosen = set(sorted(pool, key=lambda w: (-clean[w], w))[:len(pool) // 8])
        for _ in range(rounds):
            rows = [*toxic, *sorted(chosen)]
            y = np.where(np.arange(len(rows)) < len(toxic), 1.0, -1.0)
            share = np.array([toxic[w] for w in toxic] + [clean[w] for w in rows[len(toxic):]])
            share[y > 0] *= 0.5 / share[y > 0].sum()
            share[y < 0] *= 0.5 / share[y < 0].sum()
            w, self.bias = svm.train(np.stack([mapped[r] for r in rows]), y, share, decay=1e-4, steps=400)
            self.triple_weights = ((whiten @ w) @ marks).astype(np.float32)
            looks = dict(zip(pool, self.word_scores(pool)))
            chosen |= set(sorted(pool, key=lambda w: (-looks[w], w))[:len(pool) // 8])
        self.level = np.array([-3.0, 2.0, 0.0, 0.0, 0.0, 0.0])

    def word_scores(self, words: list[str]) -> np.ndarray:
        out = np.zeros(len(words))
        for rows, code, weight in triples(words):
            out[rows] = self.triple_weights[code] @ weight + self.bias
        return out

    def evidence(self, texts: list[str]) -> np.ndarray:
        """For each text: a one, the scores of its two worst sentences, and how common toxic ones are."""
        split = re.compile(SENTENCE)
        sentences = [[words_of(s) for s in split.split(t)] for t in texts]
        distinct = list({w for text in sentences for s in text for w in s})
        score = dict(zip(distinct, self.word_scores(distinct).tolist()))
        out = np.zeros((len(texts), len(self.level)))
        for row, text in enumerate(sentences):
            found = sorted((max(map(score.__getitem__, s)) for s in text if s), reverse=True)
            first, second = (max(x, -2.0) for x in [*found, -2.0, -2.0][:2])
            hits = sum(x > 0.5 for x in found)
            out[row] = 1, first, second, np.log1p(hits), np.log1p(len(found)), hits / max(len(found), 1) ** 0.5
        return out

    def fit_level(self, evidence: np.ndarray, toxic: np.ndarray, share: float) -> None:
        """Fit the logistic function of the evidence by Newton steps, for texts of which ``share`` are toxic."""
        w = np.zeros(evidence.shape[1])
        weight = np.where(toxic == 1, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(evidence @ w, -30, 30)))
            hessian = evidence.T @ (evidence * (weight * p * (1 - p))[:, None]) + 1e-2 * np.eye(len(w))
            w -= np.linalg.solve(hessian, evidence.T @ (weight * (p - toxic)) + 1e-2 * w)
        self.level = w

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ self.level, -30, 30)))


def _slices(texts: list[str], size: int = 1 << 20):
    """Consecutive parts of about ``size`` characters."""
    begin = held = 0
    for i, t in enumerate(texts):
        held += len(t)
        if held >= size or i == len(texts) - 1:
            yield texts[begin:i + 1]
            begin, held = i + 1, 0


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = 4000, seed: int = 5) -> tuple[DataFrame, float]:
    """The texts (text, toxic) of about ``per_class`` toxic and as many clean documents, and the share of toxic labels.

    The sample is drawn from the labels (doc_id, toxic) by a hash of the id, so only as many
    ids meet the documents, and no other text is moved.
    """
    labels = labels.select("doc_id", "toxic").filter(F.col("toxic").isin(0, 1)).dropDuplicates(["doc_id"])
    counts = {0: 0, 1: 0} | {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(1 << 53))
    least = F.when(F.col("toxic") == 1, per_class / max(counts[1], 1)).otherwise(per_class / max(counts[0], 1))
    sample = docs.select("doc_id", "text").join(F.broadcast(labels.filter(draw < least)), "doc_id").select("text", "toxic")
    return sample, counts[1] / max(counts[0] + counts[1], 1)


def train_toxicity_model(rows: DataFrame, per_class: int = 4000, words: int = 20000, evident: float = 15.0,
                         seed: int = 3, share: float | None = None) -> ToxicityModel | None:
    """Fit on about ``per_class`` toxic and as many clean rows (text, toxic), picked by a hash of their text.

    Every sentence carries its document's label. Words whose log-likelihood ratio
    in favour of toxic documents exceeds ``evident`` are the toxic ones; the most
    frequent and as many hashed picks of the others are the clean ones, ``words`` of
    each kind at most. Rows without text or label are left out, copies of a text
    count once. ``share`` is how common toxic texts are where the model is used, by default as
    in the rows. None when either class is missing or no word stands out.
    """
    rows = rows.filter(F.col("text").isNotNull() & F.col("toxic").isin(0, 1)).select("text", "toxic")
    counts = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11) / F.lit(float(1 << 53))
    chosen = staged(rows.filter(place < F.when(F.col("toxic") == 1, per_class / counts[1]).otherwise(per_class / counts[0]))
                    .groupBy("text").agg(F.max("toxic").alias("toxic")), "toxicity_sample")

    def sentence_words(batches):
        for batch in batches:
            for text, toxic in zip(batch.text, batch.toxic):
                yield pd.DataFrame({"word": sorted({w for s in re.split(SENTENCE, text) for w in words_of(s)}), "toxic": toxic})

    seen = chosen.mapInPandas(sentence_words, "word string, toxic int").groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    base = chosen.agg(F.avg("toxic")).first()[0]
    bad_share, log = F.col("bad") / F.col("n"), lambda part, of: F.when(part > 0, part * F.log(part / F.col("n") / of)).otherwise(0)
    ratio = 2 * (log(F.col("bad"), base) + log(F.col("n") - F.col("bad"), 1 - base))
    seen = staged(seen.withColumn("ratio", F.when(bad_share > base, ratio).otherwise(-ratio)), "toxicity_words")
    clean = seen.filter("ratio < 1 and n > bad")
    toxic = seen.filter(F.col("ratio") > evident).orderBy(F.desc("ratio"), "word").limit(words).collect()
    common = clean.orderBy(F.desc("n"), "word").limit(words // 5).collect()
    others = clean.orderBy(F.xxhash64("word"), "word").limit(words - words // 5).collect()
    if not toxic or not common:
        return None
    model = ToxicityModel({r["word"]: r["bad"] ** 0.5 for r in toxic},
                          {r["word"]: 1.0 for r in others} | {r["word"]: (r["n"] - r["bad"]) ** 0.5 for r in common})

    def evidence(batches):
        for batch in batches:
            found = np.vstack([model.evidence(part) for part in _slices(batch.text.tolist())])
            yield pd.DataFrame({"evidence": list(found), "toxic": batch.toxic.to_numpy()})

    found = sorted(chosen.mapInPandas(evidence, "evidence array<double>, toxic int").collect())
    model.fit_level(np.array([r["evidence"] for r in found]), np.array([r["toxic"] for r in found]),
                    counts[1] / (counts[0] + counts[1]) if share is None else share)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, keep: list[str]) -> DataFrame:
    """Add ``score``, from 0 to 1, to the columns ``keep`` of ``docs``, from whole texts.

    Null and empty texts are scored as texts without a toxic word. Without a model
    every score is 0. Repeated rows are scored alike; an empty table stays empty.
    """
    kept = docs.select(*[docs[c] for c in keep], F.coalesce(docs["text"], F.lit("")).alias("_text"))
    schema = kept.drop("_text").withColumn("score", F.lit(0.0)).schema

    def score(batches):
        for batch in batches:
            texts = batch.pop("_text").tolist()
            found = [model.score(part) for part in _slices(texts)] if model else [np.zeros(len(texts))]
            yield batch.assign(score=np.concatenate(found or [np.zeros(0)]))

    return kept.mapInPandas(score, schema)


def document_toxicity(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, root, "documents").withColumn("held_out", held_out_id("doc_id", 4))
    labels = read_table(spark, root, "labels").filter(~held_out_id("doc_id", 4))
    sample, share = labelled_sample(docs, labels)
    model = train_toxicity_model(sample, share=share)
    return score_toxicity(docs, model, ["doc_id", "held_out"]).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
