"""Toxicity by multiple-instance learning.

Only whole documents are labelled, yet a few sentences make a document toxic. A
logistic model scores each sentence by the words in it, and a noisy-or combines
the sentence scores: the document is toxic unless no sentence is. Training
maximises the likelihood of the document labels, and the same sentence scores
then locate the offending sentences.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions.executor import ship_by_value
from audience_engine.llm.common import held_out, learnable, read_table

#: Bounds of the training sample: labelled documents of either label, and the
#: longest text taken, in characters.
SAMPLE_TOXIC = 3000
SAMPLE_OTHER = 6000
LONGEST_SAMPLE = 20_000

SENTENCE = re.compile(r"[^.!?\n]+(?:[.!?]+|\n|$)")
NOT_LETTERS = re.compile(r"[\W\d_]+")
#: Beginnings of a word that count as signs beside the word itself.
STEM_LENGTHS = (5, 7)

#: A sign must occur in so many toxic sample documents, and be so many standard
#: errors more frequent there than elsewhere.
LEAST_DOCUMENTS = 4
LEAST_EXCESS = 5.0
PENALTY = 0.02
STEPS = 400


class Model(NamedTuple):
    """Weights of the signs, the bias of a sentence that has any, and the chance that a
    document is toxic for no visible reason."""

    weights: dict[str, float]
    bias: float
    leak: float


def signs(token: str) -> list[str]:
    """The letters of a white-space token in lower case, and its stems."""
    word = NOT_LETTERS.sub("", token).lower()
    if not word:
        return []
    return [word, *[f"{word[:n]}*" for n in STEM_LENGTHS if len(word) >= n]]


def sentences(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in SENTENCE.finditer(text)]


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(texts: list[str], toxic: list[int]) -> Model:
    """Choose the signs that toxic documents have in excess, then fit their weights."""
    y = np.array(toxic, float)
    if not len(y) or y.min() == y.max():
        return Model({}, 0.0, float(y.mean()) if len(y) else 0.0)
    by_label = (Counter(), Counter())
    memo: dict[str, list[str]] = {}
    for text, label in zip(texts, toxic, strict=True):
        found: set[str] = set()
        for token in set(text.split()):
            if token not in memo:
                memo[token] = signs(token)
            found.update(memo[token])
        by_label[label].update(found)
    n1, n0 = y.sum(), len(y) - y.sum()
    chosen: dict[str, int] = {}
    for sign, k in sorted(by_label[1].items()):
        expected = n1 * (by_label[0][sign] + 1) / (n0 + 2)
        if k >= LEAST_DOCUMENTS and k - expected > LEAST_EXCESS * np.sqrt(expected):
            chosen[sign] = len(chosen)
    doc, cell_sentence, cell_sign = [], [], []
    for d, text in enumerate(texts):
        if not any(s in chosen for token in set(text.split()) for s in memo[token]):
            continue
        for a, b in sentences(text):
            if hit := {chosen[s] for t in text[a:b].split() for s in signs(t) if s in chosen}:
                cell_sign += sorted(hit)
                cell_sentence += [len(doc)] * len(hit)
                doc.append(d)
    doc, rows, cols = (np.array(x, np.int64) for x in (doc, cell_sentence, cell_sign))
    theta = np.concatenate([np.full(len(chosen), 1.0), [-3.0]])
    seen = np.bincount(doc, minlength=len(y)) > 0
    leak = float(np.clip(y[~seen].mean() if (~seen).any() else 0.01, 1e-4, 0.4))
    moment, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        p = _sigmoid(np.bincount(rows, theta[cols], len(doc)) + theta[-1])
        clean = np.exp(np.bincount(doc, np.log1p(-p), len(y))) * (1 - leak)
        # d log-likelihood / d sentence logit: -p for a clean document, p * clean / (1 - clean) for a toxic one
        pull = np.where(y > 0, clean / np.maximum(1 - clean, 1e-9), -1.0)[doc] * p
        slope = np.concatenate([np.bincount(cols, pull[rows], len(chosen)), [pull.sum()]])
        slope[:-1] -= PENALTY * len(y) / 100 * theta[:-1]
        moment = 0.9 * moment + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        theta += 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model({s: float(theta[i]) for s, i in chosen.items()}, float(theta[-1]), leak)


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on a bounded sample of the labelled documents.

    ``labels`` has doc_id and toxic. A document with several labels is toxic if any
    says so; null labels, null texts and texts longer than ``LONGEST_SAMPLE`` are not
    used for training.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    steps = 1 << 20
    share = lambda label, most: min(steps, steps * most // max(1, counts.get(label, 0)))
    drawn = known.where(
        F.pmod(F.xxhash64("doc_id"), F.lit(steps))
        < F.when(F.col("toxic") == 1, share(1, SAMPLE_TOXIC)).otherwise(share(0, SAMPLE_OTHER))
    )
    # The sample is bounded, so it can be sent to every task that reads documents.
    rows = (
        docs.select("doc_id", "text").where(F.length("text") <= LONGEST_SAMPLE)
        .join(F.broadcast(drawn), "doc_id").collect()
    )
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return fit([r["text"] for r in rows], [int(r["toxic"] == 1) for r in rows])


class _Weights(dict):
    """Tokens with their signs' summed weight, kept for the tokens met most recently."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, token: str) -> float:
        if len(self) > 400_000:
            self.clear()
        value = any(s in self.weights for s in signs(token))
        self[token] = value
        return value


def score_text(text: str | None, model: Model, marked: _Weights) -> dict:
    """Score of a text and its sentences that have signs, with their own scores."""
    clean, spans = 1 - model.leak, []
    if text and any(map(marked.__getitem__, text.split())):
        for a, b in sentences(text):
            hit = {s for t in text[a:b].split() if marked[t] for s in signs(t) if s in model.weights}
            if hit:
                p = float(_sigmoid(sum(model.weights[s] for s in sorted(hit)) + model.bias))
                clean *= 1 - p
                spans.append({"start": a, "end": b, "score": p})
    return {"score": 1 - clean, "sentences": spans}


def score_documents(docs: DataFrame, model: Model, into: str = "toxicity") -> DataFrame:
    """``docs`` with a struct column ``into``: score and the sentences that have signs.

    Each sentence has its character range in the text and its own score; those of 0.5
    or more make the document toxic by themselves. Null and empty texts get the chance
    of being toxic for no visible reason. A column already named ``into`` is replaced.
    Repeated rows are returned as often as they occur.
    """
    shape = pa.struct([
        ("score", pa.float64()),
        ("sentences", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))),
    ])

    @F.arrow_udf("score double, sentences array<struct<start:int,end:int,score:double>>")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        marked = _Weights(model.weights)
        for texts in batches:
            yield pa.array([score_text(t.as_py(), model, marked) for t in texts], shape)

    return docs.withColumn(into, toxicity(F.col("text")))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    model = learn(docs, labels.where(learnable(F.col("doc_id"))))
    score = F.col("toxicity.score")
    return score_documents(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        F.filter("toxicity.sentences", lambda s: s["score"] >= 0.5).alias("offending"),
    )


ship_by_value(__name__)
