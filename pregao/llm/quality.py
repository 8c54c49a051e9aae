"""Quality rules: plain text statistics, then n-gram perplexity bands.

The language model is a modified Kneser-Ney model over characters of any
script, and grows with the corpus.  Spark counts every n-gram of every document.
If there are few, their probabilities are broadcast; else Spark computes them,
the most frequent ones are broadcast, and the others are joined to the texts
that hold them.  Documents whose perplexity lies outside the band of their
language are rejected, and so are those full of symbols.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao.llm.batches import list_udf, map_arrays, slices
from pregao.llm.shared import written

#: Bits of a character in the code of an n-gram.  Each UTF-16 unit is a class of its own, so no characters are merged.
CLASS_BITS = 16
ORDER = 4
#: N-grams whose probabilities are broadcast.
FEW_GRAMS = 1 << 21
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Words, characters in words, symbols, repeated lines, words in repeated 3-word windows.
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Symbols for every hundred words beyond which a text is no running text.
MAX_SYMBOL_PERCENT = 10
#: Room of the band on either side of the middle half of a language's documents, in widths of that half.
BAND = 4.0
#: Languages up to which their bands are broadcast.
FEW_BANDS = 100_000
#: Characters counted at a time; bounds the memory of a task.
CHUNK = 1 << 22
#: A language's band leaves at least this much room, in nats a character.
LEAST_ROOM = 0.1


def codes_of(text: str) -> np.ndarray:
    """The code of the n-gram that ends at each character, after a start of spaces."""
    units = (" " * (ORDER - 1) + text).encode("utf-16-be", "surrogatepass")
    return np.ndarray(len(units) // 2 - ORDER + 1, ">i8", units, strides=(2,)).astype(np.int64)


@dataclass(frozen=True)
class NgramModel:
    """Natural log probabilities of the last character, by sorted n-gram code."""

    codes: np.ndarray
    log_probs: np.ndarray

    def cost(self, codes: np.ndarray) -> tuple[int, float, np.ndarray]:
        """Number of ``codes``, negative log probability of those in the model, and the others."""
        if not len(codes) or not len(self.codes):
            return len(codes), 0.0, codes
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        found = self.codes[at] == codes
        return len(codes), float(-self.log_probs[at].sum(where=found, dtype=np.float64)), codes[~found]


def ngram_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each n-gram occurs in all documents: ``code, n``."""

    def count(batches):
        grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting, size = [], 0

        def add():
            new, times = np.unique(np.concatenate(waiting), return_counts=True)
            both, at = np.unique(np.concatenate([grams, new]), return_inverse=True)
            total = np.zeros(len(both), np.int64)
            total[at[:len(grams)]] = counts
            total[at[len(grams):]] += times
            return both, total

        for batch in batches:
            for part in slices(batch):
                for value in part.column(0).to_pylist():
                    codes = codes_of(value or "")
                    for start in range(0, len(codes), CHUNK):
                        waiting.append(codes[start:start + CHUNK])
                        size += len(waiting[-1])
                        if size >= CHUNK:
                            grams, counts = add()
                            waiting, size = [], 0
                            if len(grams) >= CHUNK:
                                yield {"code": grams, "n": counts}
                                grams, counts = grams[:0], counts[:0]
        if waiting:
            grams, counts = add()
        yield {"code": grams, "n": counts}

    partial = map_arrays(docs.select(F.col(text)), "code long, n long", count)
    return partial.groupBy("code").agg(F.sum("n").alias("n"))


def _discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Discounts for counts of one, two, and three or more (Chen and Goodman), by how many n-grams have each count.

    What was seen once is discounted in full: it comes from the text that is
    judged, which would otherwise vouch for its own noise.
    """
    n1, n2, n3, n4 = (max(1, n) for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    raw = (2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return np.array([0.0, 1.0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(raw, 2))])


def kneser_ney(codes: np.ndarray, counts: np.ndarray) -> NgramModel:
    """Interpolated modified Kneser-Ney probabilities of the n-grams in ``codes``.

    Orders below the highest count the distinct characters before an n-gram
    instead of its occurrences.
    """
    order = np.argsort(codes)
    levels = [(codes[order].astype(np.int64), counts[order].astype(np.float64))]
    for k in range(ORDER - 1, 0, -1):
        shorter, kinds = np.unique(levels[-1][0] & ((1 << CLASS_BITS * k) - 1), return_counts=True)
        levels.append((shorter, kinds.astype(np.float64)))
    below_codes, below = np.zeros(1, np.int64), np.array([1 / (1 << CLASS_BITS)])
    for k, (grams, seen) in enumerate(reversed(levels), 1):
        if not len(grams):
            return NgramModel(np.zeros(0, np.int64), np.zeros(0, np.float32))
        discount = _discounts(*(int((seen == n).sum()) for n in (1, 2, 3, 4)))[np.minimum(seen, 3).astype(int)]
        _, group = np.unique(grams >> CLASS_BITS, return_inverse=True)
        totals, held = np.bincount(group, seen), np.bincount(group, discount)
        lower = below[np.searchsorted(below_codes, grams & ((1 << CLASS_BITS * (k - 1)) - 1))]
        below_codes, below = grams, (seen - discount + held[group] * lower) / totals[group]
    return NgramModel(below_codes, np.log(below).astype(np.float32))


def spread_kneser_ney(counts: DataFrame) -> DataFrame:
    """:func:`kneser_ney` for any number of n-grams: ``code, n, log_prob`` from ``code, n``.

    At most as many n-grams as there are characters share a context or an ending.
    """
    ending = lambda k: F.col("code").bitwiseAND(F.lit((1 << CLASS_BITS * k) - 1))
    levels = [counts.select("code", F.col("n").alias("seen"))]
    for k in range(ORDER - 1, 0, -1):
        shorter = levels[-1].groupBy(ending(k).alias("code")).agg(F.count("*").alias("seen"))
        levels.append(written(shorter, "grams"))
    below = None
    for k, grams in enumerate(reversed(levels), 1):
        kinds = {r.seen: r["count"] for r in grams.where("seen <= 4").groupBy("seen").count().collect()}
        _, once, twice, more = _discounts(*(kinds.get(n, 0) for n in (1, 2, 3, 4))).tolist()
        discount = F.when(F.col("seen") == 1, once).when(F.col("seen") == 2, twice).otherwise(more)
        if below is None:
            lower = grams.withColumn("lower", F.lit(1 / (1 << CLASS_BITS)))
        else:
            lower = grams.withColumn("ending", ending(k - 1)).join(
                below.select(F.col("code").alias("ending"), F.col("p").alias("lower")), "ending")
        context = Window.partitionBy(F.shiftrightunsigned("code", CLASS_BITS))
        p = (F.col("seen") - discount + F.sum(discount).over(context) * F.col("lower")) / F.sum("seen").over(context)
        below = written(lower.select("code", "seen", p.alias("p")), "grams")
    return below.select("code", F.col("seen").alias("n"), F.log("p").alias("log_prob"))


def fit_model(docs: DataFrame, text: str = "text") -> tuple[NgramModel, DataFrame | None]:
    """The model of the most frequent n-grams, and a table ``code, log_prob`` of the others if there are any."""
    counts = written(ngram_counts(docs, text), "grams")
    if counts.count() <= FEW_GRAMS:
        table = counts.toArrow()
        return kneser_ney(table["code"].to_numpy(), table["n"].to_numpy()), None
    grams = spread_kneser_ney(counts)
    sizes = grams.groupBy(F.floor(F.log2("n")).alias("size")).count().orderBy(F.desc("size")).collect()
    least, total = 64, 0
    for row in sizes:
        total += row["count"]
        if total > FEW_GRAMS:
            break
        least = row.size
    frequent = F.floor(F.log2("n")) >= least
    table = grams.where(frequent).select("code", "log_prob").toArrow()
    codes = table["code"].to_numpy()
    order = np.argsort(codes)
    return (NgramModel(codes[order], table["log_prob"].to_numpy()[order].astype(np.float32)),
            grams.where(~frequent).select("code", "log_prob"))


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """The ``STATISTICS`` of a text."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeated = 0
    if len(words) > 3:
        h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        windows = h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + (h[2:] ^ (h[2:] >> np.uint64(29)))
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        twice = np.zeros(len(windows), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        inside = np.zeros(len(words), bool)
        for k in range(3):
            inside[k:k + len(windows)] |= twice
        repeated = int(inside.sum())
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def _measures(text: str, model: Broadcast) -> Column:
    """A column with the ``STATISTICS`` of each text, and the ``cost`` of its ``size`` n-grams but the ``rare`` ones."""
    return list_udf(lambda texts: [(*text_statistics(t), *model.value.cost(codes_of(t or ""))) for t in texts],
                    f"struct<{', '.join(f'{s}: bigint' for s in STATISTICS)}, size: bigint, cost: double, rare: array<bigint>>")(F.col(text))


def _rare_costs(stored: DataFrame, others: DataFrame) -> DataFrame:
    """``digest, more``: what the rare n-grams of each different text add to its cost."""
    texts = stored.where(F.size("measures.rare") > 0).dropDuplicates(["digest"])
    return written(texts.select("digest", F.explode("measures.rare").alias("code")).join(others, "code")
                   .groupBy("digest").agg((-F.sum("log_prob")).alias("more")), "rare")


def _with_loss(rows: DataFrame, rare: DataFrame | None) -> DataFrame:
    """``rows`` with ``loss``, the mean negative log probability of a text's characters."""
    more = F.lit(0.0)
    if rare is not None:
        rows, more = rows.join(rare, "digest", "left"), F.coalesce("more", F.lit(0.0))
    return rows.withColumn("loss", (F.col("measures.cost") + more) / F.greatest("measures.size", F.lit(1)))


def _base_failed(measures: str) -> Column:
    words, repeated = F.col(f"{measures}.n_words"), F.col(f"{measures}.n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)


def _with_verdict(scored: DataFrame, stored: DataFrame) -> DataFrame:
    """``scored`` with ``kept``, by the bands of the ``stored`` measures of the same documents.

    Every language has a band of its own, so a verdict doesn't depend on how
    many documents there are in other languages.
    """
    good = stored.where(~_base_failed("measures"))
    quartile = lambda q: F.percentile_approx("loss", q, 10_000)
    bands = (good.groupBy("language").agg(quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))
             .withColumn("room", F.greatest(BAND * (F.col("q3") - F.col("q1")), F.lit(LEAST_ROOM))))
    bands = written(bands, "bands")
    if bands.count() <= FEW_BANDS:
        bands = F.broadcast(bands)
    plain = 100 * F.col("measures.n_symbols") <= MAX_SYMBOL_PERCENT * F.col("measures.n_words")
    inside = F.col("loss").between(F.col("q1") - F.col("room"), F.col("q3") + F.col("room"))
    return scored.join(bands, "language", "left").withColumn(
        "kept", ~_base_failed("measures") & plain & F.coalesce(inside, F.lit(False)))


def score_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """``key``, ``STATISTICS``, ``base_failed``, ``perplexity`` and ``kept`` of every document.

    A null text counts as empty: it has no words and fails.  Rows without a
    language share a band.  Repeated rows are scored each.
    """
    model, others = fit_model(docs, text)
    measures = _measures(text, docs.sparkSession.sparkContext.broadcast(model)).alias("measures")
    stored = written(docs.select(F.col(key).alias("key"), _language(language), _digest(text, others), measures), "quality")
    scored = _with_loss(stored, None if others is None else _rare_costs(stored, others))
    return _with_verdict(scored, scored).select(
        F.col("key").alias(key), *(f"measures.{s}" for s in STATISTICS), _base_failed("measures").alias("base_failed"),
        F.exp("loss").alias("perplexity"), "kept")


def good_documents(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """The rows of ``docs`` that :func:`score_quality` keeps, with all their columns.

    Texts are measured once for the bands and again for the verdict, which
    costs less than to store or move them.
    """
    model, others = fit_model(docs, text)
    measures = _measures(text, docs.sparkSession.sparkContext.broadcast(model)).alias("measures")
    stored = written(docs.select(_language(language), _digest(text, others), measures), "quality")
    rare = None if others is None else _rare_costs(stored, others)
    scored = docs.select(F.struct(*docs.columns).alias("row"), _language(language), _digest(text, others), measures)
    return _with_verdict(_with_loss(scored, rare), _with_loss(stored, rare)).where("kept").select("row.*")


def _digest(text: str, others: DataFrame | None) -> Column:
    """Names a text where the costs of its rare n-grams are joined to it."""
    return (F.lit(None).cast("string") if others is None else F.sha2(F.col(text).cast("binary"), 256)).alias("digest")


def _language(language: str) -> Column:
    return F.coalesce(F.col(language).cast("string"), F.lit("")).alias("language")
