"""Comparison of rows that share a bucket, however many there are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a bucket that meet in one place; a larger bucket is split.
MOST = 4096
#: A cell holds one part of a bucket, or the rows of two parts that meet.
ALONE, FIRST, SECOND = 0, 1, 2


def cells(rows: DataFrame, bucket: str, item: str, most: int = MOST) -> DataFrame:
    """``rows`` with the ``cell`` and ``side`` in which each meets the others of its bucket.

    A bucket of up to ``most`` rows is one cell.  A larger one is dealt into
    parts by a hash of ``item``, and there is a cell for each part and for each
    two parts: every two rows still meet, exactly once if those of an ``ALONE``
    cell are compared with each other and those of another cell across its
    sides.  Rows alone in their bucket drop out, as they have nothing to meet.
    """
    sizes = rows.groupBy(bucket).agg(F.count(F.lit(1)).alias("bucket_rows")).where("bucket_rows > 1")
    parts = F.ceil(F.col("bucket_rows") / most)
    dealt = (rows.join(sizes, bucket)
             .withColumn("part", F.pmod(F.xxhash64(item), parts))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))))
    side = (F.when(F.col("part") == F.col("other"), ALONE)
            .when(F.col("part") < F.col("other"), FIRST).otherwise(SECOND))
    return dealt.select(*rows.columns,
                        F.xxhash64(bucket, F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
                        side.alias("side"))
