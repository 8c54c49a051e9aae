"""Column expressions used by the jobs.  Each returns a ``Column``."""

from pregao.functions.dates import parse_period
from pregao.functions.growth import signed_growth
from pregao.functions.labels import collapse_label, decision_label, format_share
from pregao.functions.tickers import ticker_from_file_name

__all__ = [
    "collapse_label",
    "decision_label",
    "format_share",
    "parse_period",
    "signed_growth",
    "ticker_from_file_name",
]
