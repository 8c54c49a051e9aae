"""Time alignment and per-company windows over the panel.

Windows are partitioned by company (and by account where a value is per
account), so each task holds one company's few dozen quarters.  The as-of
join is split into calendar-month blocks so that even a company with a very
long daily history is handled by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao.functions.growth import signed_growth


def month_block(date_col: str | Column) -> Column:
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.year(d) * 12 + F.month(d)


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    carry: Sequence[str],
) -> DataFrame:
    """For each distinct ``(*by, left_on)`` of ``left``, the ``right`` row of the
    same ``by`` with the greatest ``right_on <= left_on`` (no tolerance).

    Returns ``(*by, left_on, right_on, *carry)``; ``right_on`` and ``carry`` are
    null when no such row exists.  Exact, and never one task per group:

    1. candidates in the same calendar month are joined on ``(*by, month)``;
    2. the last row of each earlier month comes from a per-month summary
       (one row per group and month) and a running ``last`` over it.
    """
    by = list(by)
    keys = left.select(*by, left_on).distinct().withColumn("_blk", month_block(left_on))
    r = right.select(*by, F.col(right_on).alias("_r_on"), *carry).withColumn("_blk", month_block("_r_on"))
    row = F.struct(F.col("_r_on").alias(right_on), *[F.col(c) for c in carry])

    same = (
        keys.join(r, by + ["_blk"])
        .filter(F.col("_r_on") <= F.col(left_on))
        .groupBy(*by, left_on)
        .agg(F.max_by(row, "_r_on").alias("_same"))
    )
    month_last = r.groupBy(*by, "_blk").agg(F.max_by(row, "_r_on").alias("_last"))
    blocks = month_last.unionByName(
        keys.select(*by, "_blk").distinct().withColumn("_last", F.lit(None).cast(month_last.schema["_last"].dataType)),
    ).groupBy(*by, "_blk").agg(F.first("_last", ignorenulls=True).alias("_last"))
    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = blocks.select(*by, "_blk", F.last("_last", ignorenulls=True).over(w).alias("_prev"))

    found = (
        keys.join(same, by + [left_on], "left")
        .join(earlier, by + ["_blk"], "left")
        .select(*by, left_on, F.coalesce("_same", "_prev").alias("_m"))
    )
    return found.select(*by, left_on, F.col(f"_m.{right_on}").alias(right_on),
                        *[F.col(f"_m.{c}").alias(c) for c in carry])


def attach_prices(pairs: DataFrame, quotes: DataFrame) -> DataFrame:
    """``(ticker, period_end, adj_close)`` for pairs quoted on exactly that date."""
    q = quotes.select("ticker", F.col("quote_date").alias("period_end"), "adj_close")
    return pairs.select("ticker", "period_end").join(q, ["ticker", "period_end"])


def asof_prices(pairs: DataFrame, quotes: DataFrame) -> DataFrame:
    """``(ticker, period_end, quote_date, adj_close)`` with the latest quote on or before."""
    return asof_latest(pairs, quotes, ["ticker"], "period_end", "quote_date", ["adj_close"])


def pad_index_calendar(index: DataFrame, dates: DataFrame) -> DataFrame:
    """Index rows plus an empty, ``padded`` row for each date the index lacks."""
    missing = (
        dates.select(F.col("period_end").alias("index_date")).distinct()
        .join(index.select("index_date"), "index_date", "left_anti")
    )
    return index.select("index_date", "index_close", F.lit(False).alias("padded")).unionByName(
        missing.select("index_date", F.lit(None).cast("double").alias("index_close"), F.lit(True).alias("padded"))
    )


def index_asof_levels(padded: DataFrame) -> DataFrame:
    """Each date's latest non-null level on or before it; null before the first.

    The index is a single daily series bounded by the calendar, so its month
    summary has one row per month.
    """
    levels = padded.filter(F.col("index_close").isNotNull()).select(
        F.col("index_date").alias("level_date"), "index_close")
    return asof_latest(padded, levels, [], "index_date", "level_date", ["index_close"]).select(
        "index_date", "index_close")


def attach_index(pairs: DataFrame, aligned: DataFrame) -> DataFrame:
    """``(ticker, period_end, index_close)`` for pairs whose date is an aligned index date.

    The aligned index has at most one row per calendar day of the study
    window, so it is broadcast.
    """
    idx = aligned.select(F.col("index_date").alias("period_end"), "index_close")
    return pairs.select("ticker", "period_end").join(F.broadcast(idx), "period_end").select(
        "ticker", "period_end", "index_close")


def forward_fill(df: DataFrame, keys: Sequence[str], order: str, value: str = "value") -> DataFrame:
    """Replace nulls by the latest earlier non-null value within ``keys``; leading nulls stay."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(value, F.last(value, ignorenulls=True).over(w))


def growth_by_account(panel: DataFrame) -> DataFrame:
    """``(ticker, period_end, account, growth)``: signed change from the previous period."""
    w = Window.partitionBy("ticker", "account").orderBy("period_end")
    return panel.select(
        "ticker", "period_end", "account",
        signed_growth(F.lag("value").over(w), F.col("value")).alias("growth"),
    )


def next_return(level: str) -> Column:
    """``next / current - 1`` over the company's next row; null when undefined."""
    w = Window.partitionBy("ticker").orderBy("period_end")
    nxt = F.lead(level).over(w)
    return F.when(F.col(level) != 0, nxt / F.col(level) - 1)


def forward_returns(priced: DataFrame) -> DataFrame:
    """``(ticker, period_end, stock_return, index_return)`` from ``adj_close`` and ``index_close``."""
    return priced.select(
        "ticker", "period_end",
        next_return("adj_close").alias("stock_return"),
        next_return("index_close").alias("index_return"),
    )


def trim_edges(pairs: DataFrame) -> DataFrame:
    """Pairs with both an earlier and a later period of the same company."""
    w = Window.partitionBy("ticker").orderBy("period_end")
    return (
        pairs.select("ticker", "period_end",
                     F.lag("period_end").over(w).alias("_prev"),
                     F.lead("period_end").over(w).alias("_next"))
        .filter(F.col("_prev").isNotNull() & F.col("_next").isNotNull())
        .select("ticker", "period_end")
    )


def latest_per_ticker(df: DataFrame, as_of: str | None = None) -> DataFrame:
    """Rows of each company's greatest ``period_end`` (not after ``as_of``)."""
    if as_of is not None:
        df = df.filter(F.col("period_end") <= F.lit(as_of).cast("date"))
    latest = df.groupBy("ticker").agg(F.max("period_end").alias("period_end"))
    return df.join(latest, ["ticker", "period_end"], "left_semi")
