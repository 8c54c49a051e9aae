"""Toxicity of texts: a linear classifier over character n-grams, scaled by naive Bayes.

A text is the set of its hashed n-grams.  Each n-gram's weight starts from its
log-count ratio, how much more common it is in toxic texts than in others, and
a logistic regression on the features scaled by these ratios learns how far to
trust it (Wang and Manning, "Baselines and Bigrams").
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregao.llm.batches import list_udf, map_arrays, slices
from pregao.llm.shared import written

#: Lengths of the n-grams.
SHORTEST, LONGEST = 3, 6
#: Hashed n-grams are told apart by so many bits.
HASH_BITS = 18
#: Labelled texts that a model is fitted on at most; beyond that, an even sample by hash.
MAX_TEXTS = 10_000
#: Standard errors by which an n-gram's shares of toxic and of other texts differ at least, else it weighs nothing.
EVIDENCE = 3.0
#: Texts without regard to class that an n-gram is taken to occur in besides those seen, so that rare ones weigh little.
SMOOTHING = 1.0
PENALTY = 1e-3
STEPS = 30


def ngrams(text: str | None) -> np.ndarray:
    """Hash of the n-grams of every length at every place, in lower case."""
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)
    codes, found = points * np.uint32(0x9E3779B1), []
    for n in range(2, LONGEST + 1):
        codes = (codes[:-1] ^ (codes[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + points[n - 1:]
        if n >= SHORTEST:
            found.append((codes * np.uint32(0xC2B2AE35)) >> np.uint32(32 - HASH_BITS))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each hashed n-gram, and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        seen = ngrams(text)
        total = self.intercept + float(self.weights[np.unique(seen[self.weights[seen] != 0])].sum())
        return 1 / (1 + float(np.exp(-np.clip(total, -500, 500))))


def _sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, max_texts: int) -> DataFrame:
    """``toxic`` and ``text`` of the labelled documents, at most about ``max_texts`` of them."""
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("labelled")).agg(
        F.max(F.col(label).cast("int")).alias("toxic"))
    share = max_texts / max(max_texts, known.count())
    chosen = known.where(F.pmod(F.xxhash64("labelled"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select(F.col(key).alias("labelled"), F.col(text).alias("text")).join(chosen, "labelled").select("toxic", "text")


def _class_counts(sample: DataFrame) -> np.ndarray:
    """In how many texts of either class each n-gram occurs; the last column counts the texts."""

    def count(batches):
        totals = np.zeros((2, (1 << HASH_BITS) + 1), np.int64)
        for batch in batches:
            for part in slices(batch):
                for toxic, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    totals[int(toxic > 0), np.append(np.unique(ngrams(text)), 1 << HASH_BITS)] += 1
        seen = np.flatnonzero(totals.sum(0))
        yield {"ngram": seen, "clean": totals[0, seen], "toxic": totals[1, seen]}

    partial = map_arrays(sample, "ngram int, clean long, toxic long", count)
    table = partial.groupBy("ngram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    counts = np.zeros((2, (1 << HASH_BITS) + 1))
    counts[:, table["ngram"].to_numpy()] = table["clean"].to_numpy(), table["toxic"].to_numpy()
    return counts


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 max_texts: int = MAX_TEXTS) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks with 0 or 1.

    Only texts and labels are used.  The model is fitted on at most about
    ``max_texts`` texts, an even sample by the hash of their key, and weighs
    every n-gram that depends on the label beyond chance, however many these
    are.  Both classes count alike.  Null labels are left out; of several
    labels for a document the largest counts.  Without such n-grams or texts
    of both classes, every text scores the share of toxic ones, or 0 if there
    are no labels at all.
    """
    sample = written(_sample(docs, labels, key, text, label, max_texts), "toxicity")
    counts = _class_counts(sample)
    texts = counts[:, -1]
    if not texts.all():
        return ToxicityModel(np.zeros(1 << HASH_BITS, np.float32), 500.0 if texts[1] else -500.0)
    seen, shares = counts[:, :-1].sum(0), counts[:, :-1] / texts[:, None]
    common = seen / texts.sum()
    chance = np.sqrt(np.maximum(common * (1 - common), 1e-12) * texts.sum() / texts.prod())
    telling = np.abs(shares[1] - shares[0]) >= EVIDENCE * chance
    if not telling.any():
        return ToxicityModel(np.zeros(1 << HASH_BITS, np.float32), float(np.log(texts[1] / texts[0])))
    ratios = np.where(telling, np.log((shares[1] + SMOOTHING / texts.sum()) / (shares[0] + SMOOTHING / texts.sum())), 0)
    telling = ratios != 0
    number = int(telling.sum())
    shared = docs.sparkSession.sparkContext.broadcast((ratios, np.cumsum(telling) - 1))

    def features(value):
        found = np.unique(ngrams(value))
        scales, places = shared.value
        found = found[scales[found] != 0]
        return SparseVector(number, places[found], scales[found])

    half = F.when(F.col("toxic") > 0, 0.5 / float(texts[1])).otherwise(0.5 / float(texts[0]))
    rows = sample.select((F.col("toxic") > 0).cast("double").alias("label"), F.udf(features, VectorUDT())("text").alias("features"), half.alias("weight"))
    fitted = LogisticRegression(weightCol="weight", regParam=PENALTY, standardization=False, maxIter=STEPS).fit(rows)
    ratios[telling] *= fitted.coefficients.toArray()
    return ToxicityModel(ratios.astype(np.float32), fitted.intercept)


def toxicity_score(model: ToxicityModel, docs: DataFrame, text: str = "text") -> Column:
    """A column with the probability that each text of ``docs`` is toxic; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return list_udf(lambda texts: [shared.value.score(t) for t in texts], "double")(F.col(text))
