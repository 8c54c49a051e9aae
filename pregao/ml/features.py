"""Wide feature matrices from the long training table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ("ticker", "period_end")


def feature_slot(features: Sequence[str]):
    """1-based position of ``feature`` in the list, as a column expression."""
    return F.array_position(F.array(*[F.lit(f) for f in features]), F.col("feature"))


def pivot_features(long: DataFrame, features: Sequence[str], extra: Sequence[str] = ("decision",)) -> DataFrame:
    """One row per company period with one column per feature, named ``f1..fp``.

    Pivoting on the feature's position (with the value list given) keeps
    column names simple whatever the account names hold, and needs no
    distinct-values pass.
    """
    slots = list(range(1, len(features) + 1))
    wide = (
        long.filter(F.col("feature").isin(list(features)))
        .withColumn("_slot", feature_slot(features))
        .groupBy(*KEYS, *extra)
        .pivot("_slot", slots)
        .agg(F.first("value"))
    )
    return wide.select(*KEYS, *extra, *[F.col(str(s)).alias(f"f{s}") for s in slots])


def slot_columns(features: Sequence[str]) -> list[str]:
    return [f"f{i}" for i in range(1, len(features) + 1)]


def with_vector(wide: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Adds the feature vector and a 0/1 ``label`` (buy against the rest)."""
    cols = slot_columns(features)
    return wide.withColumn(out, array_to_vector(F.array(*[F.col(c).cast("double") for c in cols]))).withColumn(
        "label", (F.col("decision") == 2).cast("double"))
