"""Company tickers from statement file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_stem(file_name: Column | str) -> Column:
    """The file name without its last dot and what follows; no dot keeps it whole."""
    return F.regexp_replace(F.col(file_name) if isinstance(file_name, str) else file_name, r"\.[^.]*$", "")


def ticker_from_file_name(file_name: Column | str) -> Column:
    """Ticker of a statement workbook such as ``b_ABCD3.xls`` or ``dfp_WXYZ11.xlsx``.

    The ticker is the last five characters of the stem, or the last six when
    those five contain ``11`` (unit tickers).  Any extension is stripped first,
    so ``.xlsx`` files are not skipped.  A stem shorter than that is returned
    whole.
    """
    stem = file_stem(file_name)
    last5 = F.right(stem, F.lit(5))
    return F.when(F.contains(last5, F.lit("11")), F.right(stem, F.lit(6))).otherwise(last5)
