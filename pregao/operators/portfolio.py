"""Valuing equal stakes in picked companies against the market index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _on(date: str):
    return F.lit(date).cast("date")


def value_positions(picks: DataFrame, quotes: DataFrame, start: str, end: str,
                    stake: float = 1000.0) -> DataFrame:
    """``(ticker, stake, start_price, end_price, end_value)`` per pick.

    Prices are adjusted closes on exactly ``start`` and ``end``; only those two
    days of quotes are read (the date filter reaches the scan).
    """
    prices = (
        quotes.filter(F.col("quote_date").isin(_on(start), _on(end)))
        .groupBy("ticker")
        .agg(F.max(F.when(F.col("quote_date") == _on(start), F.col("adj_close"))).alias("start_price"),
             F.max(F.when(F.col("quote_date") == _on(end), F.col("adj_close"))).alias("end_price"))
    )
    value = F.when(F.col("start_price") != 0, F.lit(stake) * F.col("end_price") / F.col("start_price"))
    return picks.select("ticker").join(prices, "ticker", "left").select(
        "ticker", F.lit(float(stake)).alias("stake"), "start_price", "end_price", value.alias("end_value"))


def portfolio_summary(positions: DataFrame) -> DataFrame:
    """One row: number of positions, invested, final value and their ratio.

    Positions without an end value are left out of both sums; with none
    counted, the sums are 0 and the ratio is null.
    """
    valued = F.col("end_value").isNotNull()
    return positions.agg(
        F.count("*").cast("long").alias("positions"),
        F.coalesce(F.sum(F.when(valued, F.col("stake"))), F.lit(0.0)).alias("invested"),
        F.coalesce(F.sum(F.when(valued, F.col("end_value"))), F.lit(0.0)).alias("final"),
    ).withColumn("ratio", F.when(F.col("invested") != 0, F.col("final") / F.col("invested")))


def index_return(aligned: DataFrame, start: str, end: str) -> DataFrame:
    """One row: index levels on ``start`` and ``end`` and their ratio."""
    levels = aligned.filter(F.col("index_date").isin(_on(start), _on(end))).agg(
        F.max(F.when(F.col("index_date") == _on(start), F.col("index_close"))).alias("start_level"),
        F.max(F.when(F.col("index_date") == _on(end), F.col("index_close"))).alias("end_level"),
    )
    return levels.withColumn(
        "ratio", F.when(F.col("start_level") != 0, F.col("end_level") / F.col("start_level")))
