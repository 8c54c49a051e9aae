"""Column statistics over the training table: correlation and scaling."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def correlation_matrix(wide: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns``, diagonal included.

    ``columns`` pairs a column of ``wide`` with the name to report.  A first pass
    takes the means; in a second each task multiplies all columns with each other at
    once, as a matrix of deviations, and Spark adds up the products.  A constant
    column gives null, not an error.  Rows with a null in any column are left out.
    """
    if not columns:
        return wide.sparkSession.createDataFrame([], "col_a string, col_b string, corr double")
    rows = wide.select(F.array(*(F.col(c).cast("double") for c, _ in columns)).alias("x")).where(F.forall("x", lambda v: v.isNotNull()))
    middle = F.when(F.min("v") == F.max("v"), F.min("v")).otherwise(F.avg("v"))
    means = np.zeros(len(columns))
    for place, mean in rows.select(F.posexplode("x").alias("place", "v")).groupBy("place").agg(middle).collect():
        means[place] = mean
    low, high = np.triu_indices(len(columns))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(means), len(means)))
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(len(batch), -1) - means
            total += x.T @ x
        yield pa.record_batch({"a": low, "b": high, "product": total[low, high]})

    products = rows.mapInArrow(multiply, "a long, b long, product double").groupBy("a", "b").agg(F.sum("product").alias("product"))
    spread = F.broadcast(products.where("a = b").select(F.col("a").alias("place"), F.sqrt("product").alias("spread")))
    names = F.array(*(F.lit(name) for _, name in columns))
    corr = F.when(F.col("a") == F.col("b"), 1.0).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("product") / F.col("s.spread") / F.col("t.spread"))))
    pairs = products.join(spread.alias("s"), F.col("a") == F.col("s.place")).join(spread.alias("t"), F.col("b") == F.col("t.place")).select(
        "a", "b", F.when((F.col("s.spread") > 0) & (F.col("t.spread") > 0), corr).alias("corr"))
    both = pairs.unionByName(pairs.where("a < b").select(F.col("b").alias("a"), F.col("a").alias("b"), "corr"))
    return both.select(names[F.col("a").cast("int")].alias("col_a"), names[F.col("b").cast("int")].alias("col_b"), "corr")


def correlated_pairs(matrix: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Unordered pairs of distinct columns with ``abs(corr) > threshold``."""
    return matrix.filter((F.col("col_a") < F.col("col_b")) & (F.abs("corr") > threshold)).select(
        "col_a", "col_b", F.abs("corr").alias("abs_corr"))


def standardize(long: DataFrame, key: str = "feature", value: str = "value",
                stats: DataFrame | None = None) -> DataFrame:
    """Z-scores per ``key`` with the population deviation; 0 for a constant.

    ``stats`` (``key, mean, sd``) may come from another table, such as the
    training part, so that scoring rows reuse the training scale; by default
    the statistics of ``long`` itself are used.  The statistics hold one row
    per feature and are broadcast.
    """
    if stats is None:
        stats = long.groupBy(key).agg(F.avg(value).alias("mean"), F.stddev_pop(value).alias("sd"))
    scaled = F.when(F.col("sd") > 0, (F.col(value) - F.col("mean")) / F.col("sd")).otherwise(F.lit(0.0))
    return long.join(F.broadcast(stats), key).withColumn(value, scaled).drop("mean", "sd")
