"""Market-relative decision labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SELL, HOLD, BUY = 0, 1, 2


def decision_label(excess: Column, band: float = 0.02) -> Column:
    """2 (buy) above 0; 1 (hold) in [-band, 0); 0 (sell) otherwise.

    An excess return of exactly 0, or null, matches no band and is labelled
    sell, as in the original screen.
    """
    return (
        F.when(excess > 0, F.lit(BUY))
        .when((excess >= -band) & (excess < 0), F.lit(HOLD))
        .otherwise(F.lit(SELL))
        .cast("int")
    )


def collapse_label(decision: Column) -> Column:
    """Merge hold into sell, leaving the two classes 0 and 2."""
    return F.when(decision == HOLD, F.lit(SELL)).otherwise(decision).cast("int")


def format_share(share: Column) -> Column:
    """A share as a percentage with one decimal, rounded half to even: ``45.5%``.

    The stored value decides, not its short decimal form: 0.4545 is stored as
    slightly more, and gives 45.5%.  ``error`` is what the product with 1000
    loses to rounding, worked out from two halves of the share (Dekker).
    """
    tenths = share * 1000
    high = share * 134217729 - (share * 134217729 - share)
    error = (high * 1000 - tenths) + (share - high) * 1000
    whole = F.floor(tenths)
    over = (tenths - whole - 0.5) + error
    up = (over > 0) | ((over == 0) & (whole % 2 == 1))
    return F.format_string("%.1f%%", (whole + F.when(up, 1).otherwise(0)) / 10)
