"""Reports on the screen itself: whom it covers, and whether its features keep their shape."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregao.operators.guards import collect_bounded
from pregao.plans.panel import ANCHOR
from pregao.plans.training import TrainingBuild

#: Quarter ends that a drift report compares at most; four centuries of them.
MAX_PERIODS = 1600


def coverage(universe: DataFrame, statements: DataFrame, quotes: DataFrame, index: DataFrame, anchor: str) -> DataFrame:
    """For each listed company, the step at which the screen loses it, or ``in_training``.

    A company needs statements, quotes without a null, the anchor company's
    account names, and three periods that are quoted on their very date and lie
    in the calendar of the index and the anchor.  The first and the last of
    these give no training row.  Without a usable anchor nobody gets past
    ``no_anchor``.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in quotes.columns])
    quoted = quotes.groupBy("ticker").agg(F.bool_or(any_null).alias("gaps"))
    filed = statements.groupBy("ticker").agg(
        F.count_distinct("period_end").alias("periods"), F.sort_array(F.collect_set("account")).alias("accounts"))
    priced = statements.select("ticker", "period_end").distinct().join(
        quotes.select("ticker", F.col("quote_date").alias("period_end")).distinct(), ["ticker", "period_end"])
    calendar = index.select(F.col("index_date").alias("period_end")).union(
        priced.where(F.col("ticker") == anchor).select("period_end")).distinct()
    used = priced.join(calendar.withColumn("known", F.lit(True)), "period_end", "left").groupBy("ticker").agg(
        F.count(F.lit(1)).alias("priced"), F.count("known").alias("usable"))
    rows = universe.select("ticker").distinct().join(filed, "ticker", "left").join(quoted, "ticker", "left").join(
        used, "ticker", "left").withColumn(
        "lost", F.when(F.col("periods").isNull(), "no_statements").when(F.col("gaps").isNull(), "no_quotes")
        .when(F.col("gaps"), "incomplete_quotes"))
    one = F.lit(1).alias("one")
    model = rows.where((F.col("ticker") == anchor) & F.col("lost").isNull()).agg(F.first("accounts").alias("wanted"))
    status = (F.when(F.col("lost").isNotNull(), F.col("lost")).when(F.col("wanted").isNull(), "no_anchor")
              .when(F.col("accounts") != F.col("wanted"), "accounts_differ").when(F.col("priced").isNull(), "no_priced_period")
              .when(F.col("usable") < 3, "too_few_periods").otherwise("in_training"))
    number = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    return rows.select("*", one).join(model.select("*", one), "one").select(
        "ticker", status.alias("status"), number("periods").alias("statement_periods"), number("priced").alias("priced_periods"),
        F.when(status == "in_training", number("usable") - 2).otherwise(0).cast("long").alias("training_periods"))


def drift(values: DataFrame) -> DataFrame:
    """How far each feature's values at a ``period_end`` have moved from all earlier ones.

    ``drift`` is the greatest difference between the two shares of values up to
    any number (the Kolmogorov-Smirnov distance): 0 for equal distributions, 1
    for separate ones.  Equal values of a feature are counted before they are
    moved, and each count goes to every later period.  Periods without earlier
    values have no row.
    """
    periods = collect_bounded(values.select("period_end").distinct(), MAX_PERIODS, "periods")
    later = F.filter(F.array(*(F.lit(r.period_end) for r in periods)).cast("array<date>"), lambda p: p >= F.col("seen_at"))
    counts = values.withColumnRenamed("period_end", "seen_at").groupBy("feature", "value", "seen_at").agg(F.count(F.lit(1)).alias("n"))
    is_new = F.col("seen_at") == F.col("period_end")
    by_value = counts.withColumn("period_end", F.explode(later)).groupBy("period_end", "feature", "value").agg(
        F.sum(F.when(is_new, F.col("n")).otherwise(0)).alias("new"), F.sum(F.when(is_new, 0).otherwise(F.col("n"))).alias("old"))
    group = Window.partitionBy("period_end", "feature")
    share = lambda name: F.sum(name).over(group.orderBy("value")) / F.sum(name).over(group)
    apart = by_value.withColumn("all_old", F.sum("old").over(group)).where("all_old > 0").select(
        "period_end", "feature", "new", "old", F.abs(share("new") - share("old")).alias("apart"))
    return apart.groupBy("period_end", "feature").agg(
        F.sum("new").alias("period_rows"), F.sum("old").alias("earlier_rows"), F.max("apart").alias("drift"))


# ---- named jobs -----------------------------------------------------------

def screen_coverage(spark: SparkSession, base_dir: str, anchor: str = ANCHOR) -> DataFrame:
    """Whether each listed company reaches the training set, and which step loses it if not."""
    build = TrainingBuild(spark, base_dir, anchor=anchor)
    return coverage(build.panel.raw("universe"), build.panel.statements, build.panel.quotes, build.index, anchor)


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far every feature has moved in each quarter from the quarters that a model learns from."""
    filled = TrainingBuild(spark, base_dir).filled
    first = filled.groupBy("ticker").agg(F.min("period_end").alias("first_end"))
    return drift(filled.join(first, "ticker").where("period_end > first_end").select("period_end", "feature", "value"))
