"""Sign-aware period-over-period growth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def signed_growth(prev: Column, cur: Column) -> Column:
    """Change from ``prev`` to ``cur`` that stays meaningful across sign changes.

    ===========  ========================  ==========  =========
    previous     current < 0               current 0   current > 0
    ===========  ========================  ==========  =========
    p < 0        (|p| - |c|) / |p|         1           1
    p = 0        -1                        null        1
    p > 0        -1                        -1          c / p - 1
    ===========  ========================  ==========  =========

    Null in, null out.  No branch divides by zero, so the expression is safe
    under ANSI mode.
    """
    p, c = prev, cur
    return (
        F.when(p.isNull() | c.isNull(), F.lit(None).cast("double"))
        .when((p < 0) & (c < 0), (F.abs(p) - F.abs(c)) / F.abs(p))
        .when(p < 0, F.lit(1.0))
        .when((p == 0) & (c < 0), F.lit(-1.0))
        .when((p == 0) & (c == 0), F.lit(None).cast("double"))
        .when(p == 0, F.lit(1.0))
        .when(c <= 0, F.lit(-1.0))
        .otherwise(c / p - 1)
    )
