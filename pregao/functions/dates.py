"""Period headers of the statement workbooks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day/month/four-digit year, day and month with or without a leading zero.
PERIOD_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_period(text: Column | str) -> Column:
    """Parse ``31/03/2020`` or ``31/3/2020`` as a date; anything else gives null.

    Blanks are not trimmed, and impossible dates such as ``31/02/2020`` give
    null rather than an error (``try_to_date``), so bad headers can be
    quarantined instead of failing the job under ANSI mode.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(PERIOD_PATTERN), F.try_to_date(c, "d/M/yyyy"))
