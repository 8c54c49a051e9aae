"""Documents drawn so that their words are spread as in a target corpus.

Words fall into a fixed number of buckets.  A bucket's gain is the logarithm of
how much likelier it is in the target than in the documents (Xie et al., "Data
Selection for Language Models via Importance Resampling").  A document's weight,
the sum of its words' gains, is taken in bit slices: bit ``j`` of all its bucket
counts is one row of bits, bit ``i`` of all gains another, and the bits that both
have count ``2 ** (i + j)`` each.  Gumbel noise turns the highest weights into a
draw without replacement.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao.llm.batches import map_arrays, slices
from pregao.llm.shared import written

BUCKETS = 10_000
#: Percent of the documents that are drawn, and the least words that they must have.
PERCENT, LEAST_WORDS = 10, 20
SEED = 2024
#: A gain is this many times the natural logarithm, rounded down.
SCALE = 1000

#: Bytes of words in UTF-8 text in small letters: digits, a-z and all signs beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Words whose bucket a task remembers, and documents whose counts it holds at a time.
REMEMBERED, TOGETHER = 1 << 18, 64


class Buckets(dict):
    """The bucket of each word, by its checksum; forgets all words once there are very many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        bucket = self[word] = zlib.crc32(word) % BUCKETS
        return bucket

    def of_text(self, text: bytes | None) -> np.ndarray:
        """The bucket of each word of ``text``."""
        found = WORD.findall((text or b"").lower())
        return np.fromiter(map(self.__getitem__, found), np.int64, len(found))


def bucket_counts(texts: DataFrame, text: str) -> np.ndarray:
    """How many words of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        buckets, counts = Buckets(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                for value in part.to_pylist():
                    counts += np.bincount(buckets.of_text(value), minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield {"bucket": used, "n": counts[used]}

    found = map_arrays(texts.select(F.col(text).cast("binary").alias("text")), "bucket long, n long", count)
    total = np.zeros(BUCKETS, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Scaled log-ratio of each bucket's share in ``target`` to that in ``corpus``, every count raised by one."""
    s, t = corpus.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(SCALE * np.log(ratio)).astype(np.int64)


def bit_planes(numbers: np.ndarray) -> list[np.ndarray]:
    """Bit 0, bit 1 and so on of all non-negative ``numbers``, each packed along the last axis."""
    return [pack(numbers >> i & 1) for i in range(int(numbers.max(initial=0)).bit_length())]


def pack(bits: np.ndarray) -> np.ndarray:
    """Rows of 0 and 1 as whole 64-bit words."""
    packed = np.packbits(bits.astype(bool), axis=-1)
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


class Gains:
    """Gains in bit planes, those above and those below zero apart."""

    def __init__(self, gains: np.ndarray):
        self.signed = ((1, bit_planes(np.maximum(gains, 0))), (-1, bit_planes(np.maximum(-gains, 0))))

    def weights(self, counts: np.ndarray) -> np.ndarray:
        """Sum of the gains, each as often as its bucket is counted, for each row of ``counts``."""
        total = np.zeros(len(counts), np.int64)
        for j, held in enumerate(bit_planes(counts)):
            for sign, planes in self.signed:
                for i, plane in enumerate(planes):
                    total += sign * (np.bitwise_count(held & plane).sum(axis=1, dtype=np.int64) << (i + j))
        return total


def importance(text: Column, gains: np.ndarray) -> Column:
    """``n_words`` and ``weight`` of each text."""
    sliced = Gains(gains)

    def weigh(column: pa.Array) -> pa.Array:
        buckets, n_words, weights = Buckets(), [], []
        for part in slices(column):
            for at in range(0, len(part), TOGETHER):
                found = [buckets.of_text(value) for value in part.slice(at, TOGETHER).to_pylist()]
                sizes = np.array([len(f) for f in found])
                places = np.repeat(np.arange(len(found)) * BUCKETS, sizes) + np.concatenate(found)
                counts = np.bincount(places, minlength=len(found) * BUCKETS).reshape(len(found), BUCKETS)
                n_words.append(sizes)
                weights.append(sliced.weights(counts))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.zeros(0, np.int64), *x]), pa.int64()) for x in (n_words, weights)], ["n_words", "weight"])

    return F.arrow_udf(weigh, "n_words long, weight long").asNondeterministic()(text.cast("binary"))


def gumbel_noise(key: Column, seed: int = SEED) -> Column:
    """Scaled Gumbel noise of a row, always the same for one key and seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their ``place`` from 1 in ``order``, without gathering them in one task.

    They are sorted over all tasks and written; a row's place is its place in its
    part after all earlier parts.
    """
    numbered = written(rows.orderBy(*order).withColumn("at", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("at", 33)
    sizes = numbered.groupBy(part.alias("part")).count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(sizes.select("part", before.alias("before")))
    return (numbered.join(starts, part == F.col("part"))
            .withColumn("place", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1).drop("part", "before", "at"))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
             percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, those like ``target`` most likely.

    Returns ``key``, ``n_words``, ``weight``, ``score`` (weight and noise) and
    ``rank`` for every row of ``docs``; the rank is null for those not drawn.  Equal
    scores go by smaller key.  A null text has no words.  Rows with equal keys have
    equal noise and are drawn each for itself; rows without a key come last among
    equal scores.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, target_text))
    weighed = docs.select(F.col(key).alias("key"), importance(F.col(text), gains).alias("found"))
    scored = written(weighed.select("key", "found.n_words", "found.weight").withColumn(
        "score", F.col("weight") + gumbel_noise(F.col("key"), seed)), "weights")
    enough = F.col("n_words") >= least_words
    n_drawn = scored.where(enough).count() * percent // 100
    placed = ranked(scored, enough.desc(), F.col("score").desc(), F.col("key").asc_nulls_last())
    return placed.select(F.col("key").alias(key), "n_words", "weight", "score",
                         F.when(F.col("place") <= n_drawn, F.col("place")).alias("rank"))
