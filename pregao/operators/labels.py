"""Excess returns over the market and the decision label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.functions.labels import decision_label


def excess_return_labels(returns: DataFrame, band: float = 0.02) -> DataFrame:
    """``(ticker, period_end, excess_return, decision)`` from forward returns."""
    excess = F.col("stock_return") - F.col("index_return")
    return returns.select(
        "ticker", "period_end",
        excess.alias("excess_return"),
        decision_label(excess, band).alias("decision"),
    )
