"""Randomized-trees feature importance and top-k feature selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from pregao.ml import classifiers
from pregao.ml import features as fm
from pregao.ml.trees import gains

_IMPORTANCE = StructType([StructField("feature", StringType()), StructField("importance", DoubleType())])
_RANKED = StructType([StructField("feature", StringType()), StructField("importance", DoubleType()),
                      StructField("rank", IntegerType())])


def importances(long: DataFrame, names: Sequence[str], trees: int = 100, seed: int = 1) -> list[tuple[str, float]]:
    """Impurity importance of each feature in randomized trees fitted on all rows.

    The vector of importances (one number per feature) is the only thing
    brought to the driver.
    """
    names = list(names)
    if not names:
        return []
    data = fm.with_vector(fm.pivot_features(long, names), names)
    found = {r.feature: r.importance for r in gains(classifiers.fit_extra_trees(data, trees=trees, seed=seed)).collect()}
    return [(name, found.get(i, 0.0)) for i, name in enumerate(names)]


def top_features(scores: Sequence[tuple[str, float]], k: int = 10) -> list[tuple[str, float, int]]:
    ordered = sorted(scores, key=lambda s: (-s[1], s[0]))[:k]
    return [(name, imp, rank) for rank, (name, imp) in enumerate(ordered, start=1)]


def select_features(long: DataFrame, names: Sequence[str], k: int = 10, redundant: Sequence[str] = (),
                    seed: int = 1) -> list[tuple[str, float, int]]:
    """The ``k`` most important features after removing ``redundant`` ones."""
    drop = set(redundant)
    return top_features(importances(long, [n for n in names if n not in drop], seed=seed), k)


def importance_frame(spark: SparkSession, scores: Sequence[tuple[str, float]]) -> DataFrame:
    return spark.createDataFrame(list(scores), _IMPORTANCE)


def ranked_frame(spark: SparkSession, ranked: Sequence[tuple[str, float, int]]) -> DataFrame:
    return spark.createDataFrame(list(ranked), _RANKED)
