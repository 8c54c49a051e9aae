"""Documents with equal texts, and which of them stays.

Texts are compared in full, in three steps.  Each task first merges the equal
texts that it reads.  What is left meets by digest; digests of very many rows are
dealt out over several salts, by the task that read them.  The winners of the
salts meet last.  Only digests and keys travel for the lookup of each row's group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregao.llm.licenses import small_letters
from pregao.llm.shared import written

#: A digest is dealt out if it has more than this part of all rows, so there are at most as many such digests.
HOT_PART = 10_000


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def normalized(text: Column) -> Column:
    """``text`` with A-Z in lower case; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(small_letters(text))


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """The group of equal texts of every row.

    Returns ``key``, the group's ``keep_id`` (its largest key), ``group_size`` in
    rows, ``kept`` (whether the row has that key) and ``digest`` of the text.
    Texts are equal if they differ in nothing but the case of A-Z; a null text is
    an empty one.  Rows without a key count in their group and stay only if no
    row of it has a key.  Rows with equal keys and texts stay or go together.
    Different texts with one digest are told apart.
    """
    rows = docs.select(F.col(key).alias("key"), normalized(F.col(text)).alias("content")).withColumn("digest", digest(F.col("content")))
    keys = written(rows.select("key", "digest"), "exact-copies")
    groups = text_groups(rows, hot_digests(keys))
    clashing = groups.groupBy("digest").count().where("count > 1").select("digest")
    if clashing.isEmpty():
        found = lookup(keys, groups)
    else:
        alike = rows.join(clashing, "digest", "left_semi")
        each = alike.groupBy("content").agg(F.max("key").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        found = (lookup(keys, groups.join(clashing, "digest", "left_anti"))
                 .unionByName(alike.join(each, "content").select("key", "keep_id", "group_size", "digest")))
    return found.select(F.col("key").alias(key), "keep_id", "group_size",
                        F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def hot_digests(keys: DataFrame, part: int = HOT_PART) -> DataFrame:
    """``digest`` and number of ``salts`` of those that have over one ``part``-th of all rows: at most ``part`` digests."""
    share = max(1, keys.count() // part)
    return (keys.groupBy("digest").count().where(F.col("count") > share)
            .select("digest", F.ceil(F.col("count") / share).alias("salts")))


def text_groups(rows: DataFrame, hot: DataFrame) -> DataFrame:
    """``digest``, ``keep_id``, ``group_size`` and whether it is ``hot``, for every different text.

    The text is a grouping key throughout, so Spark merges equal ones within each
    task before any are sent.  It is stored only for salted groups, which have yet
    to meet.
    """
    salted = rows.join(F.broadcast(hot), "digest", "left").withColumn("salt", F.pmod(F.spark_partition_id(), F.col("salts")))
    winners = salted.groupBy("digest", "salt", "content").agg(F.max("key").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    winners = written(winners.withColumn("content", F.when(F.col("salt").isNotNull(), F.col("content"))), "exact-copies")
    met = (winners.where("salt is not null").groupBy("digest", "content")
           .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    return (winners.where("salt is null").select("digest", "keep_id", "group_size", F.lit(False).alias("hot"))
            .unionByName(met.select("digest", "keep_id", "group_size", F.lit(True).alias("hot"))))


def lookup(keys: DataFrame, groups: DataFrame) -> DataFrame:
    """``keys`` with their group; the few hot groups go to the rows, all others meet them by shuffle."""
    hot, others = F.broadcast(groups.where("hot")), groups.where("not hot")
    columns = ["key", "keep_id", "group_size", "digest"]
    return (keys.join(hot, "digest").select(columns)
            .unionByName(keys.join(hot.select("digest"), "digest", "left_anti").join(others, "digest").select(columns)))
