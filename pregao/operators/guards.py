"""Size checks for values that are brought to the driver or broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class TooLarge(RuntimeError):
    """A result that must stay small (a column list, a lookup) is not."""


def collect_bounded(df: DataFrame, limit: int, what: str) -> list:
    """Collect at most ``limit`` rows, failing loudly instead of flooding the driver."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLarge(f"{what}: more than {limit} rows")
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count is one number computed by Spark; above the bound the join is
    left to the planner, which shuffles both sides.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
