"""Seeded, repeatable splits and folds with exact sizes.

Rows are ordered by a 64-bit hash of the seed and the row key, so the same
seed and input always give the same parts whatever the partitioning, and no
row is chosen by its values.  Exact ranks come from a histogram of the hash's
top bits: bucket counts (a bounded table) give each bucket its offset, and
rows are numbered within their bucket.  Buckets are uniform, so no task holds
more than ``rows / 2**bits`` rows, and there is no global sort in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HIST_BITS = 16


def row_hash(seed: int, keys: Sequence[str | Column]) -> Column:
    return F.xxhash64(F.lit(seed), *keys)


def uniform(seed: int, keys: Sequence[str | Column]) -> Column:
    """A repeatable draw in ``[0, 1)`` per row, from the row key and the seed."""
    return F.shiftrightunsigned(row_hash(seed, keys), 11).cast("double") / float(2 ** 53)


def exact_rank(df: DataFrame, seed: int, keys: Sequence[str],
               within: Sequence[str] = (), bits: int = HIST_BITS) -> DataFrame:
    """Adds ``_rank``: the 0-based position of each row, within ``within``, in
    the seeded hash order (ties by ``keys``)."""
    within = list(within)
    h = row_hash(seed, keys)
    tagged = df.withColumn("_h", h).withColumn("_bucket", F.shiftrightunsigned(F.col("_h"), 64 - bits))
    counts = tagged.groupBy(*within, "_bucket").agg(F.count("*").alias("_n"))
    before = (Window.partitionBy(*within) if within else Window.partitionBy()).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*within, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    in_bucket = Window.partitionBy(*within, "_bucket").orderBy("_h", *keys)
    return (
        tagged.join(F.broadcast(offsets), within + ["_bucket"])
        .withColumn("_rank", F.col("_offset") + F.row_number().over(in_bucket) - 1)
        .drop("_h", "_bucket", "_offset")
    )


def train_test_split(rows: DataFrame, keys: Sequence[str] = ("ticker", "period_end"),
                     test_share: float = 0.25, seed: int = 1) -> DataFrame:
    """Adds ``part``: exactly ``ceil(test_share * rows)`` rows are ``'test'``."""
    n = rows.count()
    n_test = math.ceil(test_share * n)
    ranked = exact_rank(rows, seed, list(keys))
    return ranked.withColumn("part", F.when(F.col("_rank") < n_test, "test").otherwise("train")).drop("_rank")


def date_based_split(rows: DataFrame, cutoff: str = "2019-07-01") -> DataFrame:
    """Adds ``part``: ``'train'`` before ``cutoff``, ``'test'`` from it on."""
    return rows.withColumn(
        "part", F.when(F.col("period_end") < F.lit(cutoff).cast("date"), "train").otherwise("test"))


def assign_folds(rows: DataFrame, k: int = 5, label: str = "decision",
                 keys: Sequence[str] = ("ticker", "period_end"), seed: int = 1) -> DataFrame:
    """Adds ``fold`` in ``0..k-1``; within each class, fold sizes differ by at most one."""
    ranked = exact_rank(rows, seed, list(keys), within=[label])
    return ranked.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_rank")


def stratified_draw(test_rows: DataFrame, buy_share: float, seed: int = 2,
                    keys: Sequence[str] = ("ticker", "period_end")) -> Column:
    """Predicted class drawn with ``P(2) = buy_share``, independent of features."""
    return F.when(uniform(seed, keys) < F.lit(buy_share), F.lit(2)).otherwise(F.lit(0)).cast("int")
