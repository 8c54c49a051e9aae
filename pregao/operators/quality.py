"""Data-quality screens: complete quote histories, schema conformance and
null profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.operators.guards import collect_bounded

# Upper bound on the account names of one company; the anchor's names are
# broadcast and become panel columns, so they must stay few.
MAX_ACCOUNTS = 10_000


def distinct_quoted_tickers(quotes: DataFrame) -> DataFrame:
    """Distinct tickers of the quotes export with their number of quoted days."""
    return quotes.groupBy("ticker").agg(F.count_distinct("quote_date").cast("long").alias("n_days"))


def complete_tickers(universe: DataFrame, quotes: DataFrame) -> DataFrame:
    """Listed tickers quoted at least once and never null in any quotes column."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in quotes.columns])
    clean = (
        quotes.groupBy("ticker")
        .agg(F.bool_or(any_null).alias("_has_null"))
        .filter(~F.col("_has_null"))
        .select("ticker")
    )
    return universe.select("ticker").distinct().join(clean, "ticker", "left_semi")


def anchor_accounts(statements: DataFrame, anchor: str) -> DataFrame:
    """Distinct account names of the anchor company; fails if it has none."""
    names = statements.filter(F.col("ticker") == anchor).select("account").distinct()
    rows = collect_bounded(names.limit(1), 1, "anchor check")
    if not rows:
        raise ValueError(f"anchor company {anchor!r} has no statement rows")
    return names


def conform_to_anchor(statements: DataFrame, anchor: str) -> DataFrame:
    """``(ticker, missing, extra, conforms)`` comparing account-name sets.

    A ticker conforms when its set of distinct account names equals the
    anchor's exactly.  The anchor's set is one company's accounts, checked
    against :data:`MAX_ACCOUNTS` before it is broadcast.
    """
    names = anchor_accounts(statements, anchor)
    n_anchor = names.count()
    if n_anchor > MAX_ACCOUNTS:
        raise ValueError(f"anchor {anchor!r} has {n_anchor} accounts, over {MAX_ACCOUNTS}")
    pairs = statements.select("ticker", "account").distinct()
    marked = pairs.join(
        F.broadcast(names.withColumn("_in_anchor", F.lit(True))), "account", "left"
    )
    return (
        marked.groupBy("ticker")
        .agg(F.count("*").alias("_n"), F.count("_in_anchor").alias("_matched"))
        .select(
            "ticker",
            (F.lit(n_anchor) - F.col("_matched")).cast("int").alias("missing"),
            (F.col("_n") - F.col("_matched")).cast("int").alias("extra"),
        )
        .withColumn("conforms", (F.col("missing") == 0) & (F.col("extra") == 0))
    )


def null_profile(cells: DataFrame, pairs: DataFrame, column_col: str = "panel_name",
                 extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Nulls per panel column and the panel's row count.

    ``cells`` is the long panel, one row per ``(ticker, period_end, column)``
    for every panel row and column, so each column's cell count is the
    panel's row count.  ``pairs`` holds one row per panel row with the
    ``extra_columns`` kept beside the cells (such as ``adj_close``).  Partial
    aggregation keeps the shuffle to one row per column and task.
    """
    long = cells.groupBy(F.col(column_col).alias("column_name")).agg(
        F.count_if(F.col("value").isNull()).cast("long").alias("nulls"),
        F.count("*").cast("long").alias("total_rows"),
    )
    if extra_columns:
        extra = pairs.select(
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().alias("_null"))
                for c in extra_columns
            ])).alias("_c")
        ).groupBy(F.col("_c.column_name").alias("column_name")).agg(
            F.count_if("_c._null").cast("long").alias("nulls"),
            F.count("*").cast("long").alias("total_rows"),
        )
        long = long.unionByName(extra)
    return long


def keep_by_count(profile: DataFrame, max_nulls: int = 50) -> DataFrame:
    """``kept`` when a column has at most ``max_nulls`` nulls."""
    return profile.select("column_name", "nulls", (F.col("nulls") <= max_nulls).alias("kept"))


def keep_by_share(profile: DataFrame, denominator: int = 3) -> DataFrame:
    """``kept`` unless nulls exceed ``1/denominator`` of the rows, in integers."""
    return profile.select(
        "column_name", "nulls", "total_rows",
        (~(F.col("nulls") * denominator > F.col("total_rows"))).alias("kept"),
    )
