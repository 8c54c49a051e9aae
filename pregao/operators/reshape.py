"""Reshaping statements: unique column names and the long panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pregao.operators.guards import collect_bounded
from pregao.operators.quality import MAX_ACCOUNTS


def disambiguate_accounts(statements: DataFrame) -> DataFrame:
    """``(ticker, sheet, line_no, account, panel_name)``: unique names per company.

    Lines of a company sharing an account name are ordered by
    ``(sheet, line_no)``; with ``k`` such lines the first ``k - 1`` get
    ``name_1``, ``name_2``, ... and the last keeps the name.  The window is
    partitioned by company and name, so no company lands in one task whole.
    """
    lines = statements.groupBy("ticker", "sheet", "line_no").agg(F.min("account").alias("account"))
    same_name = Window.partitionBy("ticker", "account")
    ordered = same_name.orderBy("sheet", "line_no")
    return lines.select(
        "ticker", "sheet", "line_no", "account",
        F.when(
            F.row_number().over(ordered) < F.count("*").over(same_name),
            F.concat(F.col("account"), F.lit("_"), F.row_number().over(ordered).cast("string")),
        ).otherwise(F.col("account")).alias("panel_name"),
    )


def named_statements(statements: DataFrame, names: DataFrame) -> DataFrame:
    """Statement values keyed by panel name: ``(ticker, period_end, panel_name, value)``."""
    return statements.join(names.select("ticker", "sheet", "line_no", "panel_name"),
                           ["ticker", "sheet", "line_no"]).select(
        "ticker", "period_end", "panel_name", "value")


def panel_columns(names: DataFrame, anchor: str, limit: int = MAX_ACCOUNTS) -> list[str]:
    """The anchor's panel names in statement order; a small, checked list."""
    rows = collect_bounded(
        names.filter(F.col("ticker") == anchor).select("panel_name", "sheet", "line_no"),
        limit, "anchor panel columns",
    )
    return [r.panel_name for r in sorted(rows, key=lambda r: (r.sheet, r.line_no))]


def panel_cells(named: DataFrame, columns: list[str]) -> DataFrame:
    """Every period of every company by every panel column, null where absent.

    The column list is expanded with ``explode`` of a literal array (a
    generator, not a join), then the values are attached with one equi-join
    on ``(ticker, period_end, panel_name)``.
    """
    periods = named.select("ticker", "period_end").distinct()
    grid = periods.select(
        "ticker", "period_end", F.explode(F.array(*[F.lit(c) for c in columns])).alias("panel_name")
    )
    values = named.filter(F.col("panel_name").isin(columns))
    return grid.join(values, ["ticker", "period_end", "panel_name"], "left")
