"""Valuing the buy-signalled companies against the market index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.operators import portfolio
from pregao.plans.training import REVENUE, TrainingBuild

START = "2021-03-31"
END = "2021-04-20"
STAKE = 1000.0


def index_return(spark: SparkSession, base_dir: str, start: str = START, end: str = END) -> DataFrame:
    """Ratio of the aligned index level on ``end`` to that on ``start``."""
    return portfolio.index_return(TrainingBuild(spark, base_dir).aligned, start, end)


def rule_signals(snapshot: DataFrame) -> DataFrame:
    """Companies whose latest revenue growth is positive: ``(ticker, period_end)``."""
    return snapshot.filter((F.col("feature") == REVENUE) & (F.col("value") > 0)).select("ticker", "period_end")


def buy_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies whose latest period is predicted a buy (revenue grew)."""
    return _picks(TrainingBuild(spark, base_dir))


def _picks(b: TrainingBuild) -> DataFrame:
    return rule_signals(b.filled.join(b.filled.groupBy("ticker").agg(
        F.max("period_end").alias("period_end")), ["ticker", "period_end"], "left_semi"))


def value_positions(spark: SparkSession, base_dir: str, start: str = START, end: str = END,
                    stake: float = STAKE) -> DataFrame:
    """An equal stake in each pick, valued from ``start`` to ``end``."""
    b = TrainingBuild(spark, base_dir)
    return portfolio.value_positions(_picks(b), b.panel.quotes, start, end, stake)


def portfolio_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals and ratio of the valued positions."""
    return portfolio.portfolio_summary(value_positions(spark, base_dir))


def value_portfolio_against_index(spark: SparkSession, base_dir: str, start: str = START,
                                  end: str = END, stake: float = STAKE) -> DataFrame:
    """Portfolio ratio of the picks next to the index ratio over the same dates."""
    b = TrainingBuild(spark, base_dir)
    picks = _picks(b)
    summary = portfolio.portfolio_summary(portfolio.value_positions(picks, b.panel.quotes, start, end, stake))
    index = portfolio.index_return(b.aligned, start, end).select(F.col("ratio").alias("index_ratio"))
    one = F.lit(1).alias("_one")
    return summary.select("*", one).join(index.select("*", one), "_one").select(
        F.col("positions").alias("picks"), "invested", "final",
        F.col("ratio").alias("portfolio_ratio"), "index_ratio")
