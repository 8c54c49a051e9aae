"""Connected components, within a task and over the whole cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.shared import written


def join_groups(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``roots`` after linking ``a[i]`` with ``b[i]``: for each row the first row of its group."""
    while True:
        left, right = roots[a], roots[b]
        apart = left != right
        if not apart.any():
            return roots
        a, b = a[apart], b[apart]
        low, high = np.minimum(left[apart], right[apart]), np.maximum(left[apart], right[apart])
        np.minimum.at(roots, high, low)
        while (further := roots[roots]).tobytes() != roots.tobytes():
            roots = further


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest ``component`` node it can reach, for links ``a``, ``b`` of integers.

    Nodes without a link to another node have no row.  Every pass hangs the
    neighbours of each node below the smallest of them, first the larger ones,
    then the smaller (Kiveris et al., "Connected Components in MapReduce and
    Beyond"), until each group is a star.  Only minima are gathered for a node,
    so one with very many links needs no more memory than others.
    """
    stars = written(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up"))
                    .distinct(), "components")
    while not _are_stars(stars):
        lowest = (stars.groupBy(F.col("up").alias("at")).agg(F.min("node").alias("low"))
                  .unionByName(stars.groupBy(F.col("node").alias("at")).agg(F.min("up").alias("low")))
                  .groupBy("at").agg(F.min(F.least("at", "low")).alias("low")))
        larger = stars.join(lowest, F.col("up") == F.col("at")).select("node", F.col("low").alias("up")).distinct()
        larger = written(larger, "components")
        least = larger.groupBy(F.col("node").alias("at")).agg(F.min("up").alias("low"))
        smaller = (larger.join(least, F.col("node") == F.col("at")).where("up != low")
                   .select(F.col("up").alias("node"), F.col("low").alias("up")))
        stars = written(smaller.unionByName(least.select(F.col("at").alias("node"), F.col("low").alias("up")))
                        .distinct(), "components")
    return stars.withColumnRenamed("up", "component")


def _are_stars(links: DataFrame) -> bool:
    """Whether each node hangs below one node that itself hangs below none."""
    ends = (links.select(F.col("node").alias("at"), F.lit(1).alias("below"), F.lit(0).alias("above"))
            .unionByName(links.select(F.col("up").alias("at"), F.lit(0).alias("below"), F.lit(1).alias("above"))))
    odd = (ends.groupBy("at").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
           .where(F.col("below") + F.col("above") > 1))
    return odd.isEmpty()
