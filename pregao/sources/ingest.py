"""Ingest jobs: landed files and exports into typed, de-duplicated tables.

Each job returns an :class:`Ingested` pair: the good rows and the quarantined
ones, with a ``reason``.  Nothing is dropped silently, and nothing is
collected to the driver.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.functions.dates import parse_period
from pregao.functions.tickers import ticker_from_file_name
from pregao.sources.schemas import QUOTES


class Ingested(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


def file_tickers(files: DataFrame, universe: DataFrame) -> DataFrame:
    """``(file_path, ticker, listed)`` for every landed file.

    ``listed`` is an exact match against the universe: case and blanks matter.
    """
    listed = universe.select(F.col("ticker").alias("_listed_ticker")).distinct()
    tagged = files.select("file_path", ticker_from_file_name("file_name").alias("ticker"))
    return (
        tagged.join(listed, tagged["ticker"] == listed["_listed_ticker"], "left")
        .select("file_path", "ticker", F.col("_listed_ticker").isNotNull().alias("listed"))
    )


def in_folder(files: DataFrame, folder: str | None) -> DataFrame:
    """Files directly inside ``folder`` (not in sub-folders); all when ``None``."""
    if folder is None:
        return files
    parent = F.regexp_replace("file_path", r"/[^/]*$", "")
    return files.filter(parent == F.lit(folder.rstrip("/")))


def choose_statement_files(
    files: DataFrame, universe: DataFrame, landing_dir: str | None = None
) -> DataFrame:
    """One workbook per listed ticker: ``(ticker, file_path)``.

    Files of unlisted tickers and junk files are skipped.  When a ticker has
    several workbooks (a second download such as ``b_X (1).xls`` keeps its own
    ticker text and is therefore unlisted), the newest ``modified_at`` wins,
    then the greatest path.
    """
    landed = in_folder(files, landing_dir)
    tagged = file_tickers(landed, universe).filter("listed").join(
        landed.select("file_path", "modified_at"), "file_path"
    )
    return tagged.groupBy("ticker").agg(
        F.max_by("file_path", F.struct("modified_at", "file_path")).alias("file_path")
    )


def ingest_statements(
    files: DataFrame,
    lines: DataFrame,
    universe: DataFrame,
    landing_dir: str | None = None,
) -> Ingested:
    """Long statements ``(ticker, period_end, sheet, line_no, account, value)``.

    Lines of the chosen workbook of each listed ticker, with ``period_end``
    parsed from the day-first header.  Lines whose header is no valid date go
    to quarantine.  Identical repeated lines count once; one row per
    ``(ticker, period_end, sheet, line_no)``.
    """
    chosen = choose_statement_files(files, universe, landing_dir)
    parsed = lines.join(chosen, "file_path").withColumn("period_end", parse_period("period_text"))
    good = (
        parsed.filter(F.col("period_end").isNotNull())
        .groupBy("ticker", "period_end", "sheet", "line_no")
        .agg(F.min_by(F.struct("account", "value"), "period_text").alias("_line"))
        .select(
            "ticker",
            "period_end",
            F.col("sheet").cast("int"),
            F.col("line_no").cast("int"),
            F.col("_line.account").alias("account"),
            F.col("_line.value").cast("double").alias("value"),
        )
    )
    bad = parsed.filter(F.col("period_end").isNull()).select(
        "file_path", "ticker", "sheet", "line_no", "account", "period_text", "value",
        F.lit("unparseable period").alias("reason"),
    )
    return Ingested(good, bad)


def _enforce(raw: DataFrame, schema) -> tuple[DataFrame, list]:
    """Cast every column of ``raw`` to ``schema``; report which casts failed."""
    casts, failures = [], []
    for field in schema.fields:
        src = F.col(field.name)
        typed = src.try_cast(field.dataType)
        casts.append(typed.alias(field.name))
        failures.append(F.when(src.isNotNull() & typed.isNull(), F.lit(field.name)))
    return casts, failures


def ingest_quotes(raw: DataFrame) -> Ingested:
    """Typed quotes ``(ticker, quote_date, close, adj_close, volume)``.

    The schema is enforced with ``try_cast``; a row whose value does not fit
    its type, or whose ``ticker`` or ``quote_date`` is null, is quarantined.
    Repeated rows count once, giving one row per ``(ticker, quote_date)``.  No
    ticker is filtered out here.
    """
    casts, failures = _enforce(raw, QUOTES)
    checked = raw.select(
        *casts,
        F.array_compact(F.array(*failures)).alias("_bad_casts"),
        *[F.col(f.name).cast("string").alias(f"raw_{f.name}") for f in QUOTES.fields],
    )
    reason = (
        F.when(F.size("_bad_casts") > 0, F.concat(F.lit("bad type: "), F.array_join("_bad_casts", ",")))
        .when(F.col("ticker").isNull(), F.lit("null ticker"))
        .when(F.col("quote_date").isNull(), F.lit("null quote_date"))
    )
    checked = checked.withColumn("reason", reason)
    good = (
        checked.filter(F.col("reason").isNull())
        .select(*[f.name for f in QUOTES.fields])
        .dropDuplicates(["ticker", "quote_date"])
    )
    bad = checked.filter(F.col("reason").isNotNull()).select(
        *[f"raw_{f.name}" for f in QUOTES.fields], "reason"
    )
    return Ingested(good, bad)


def ingest_index_levels(raw: DataFrame, start: str, end: str) -> DataFrame:
    """The index for the study window: one ``(index_date, index_close)`` per day.

    ``index_close`` is the adjusted level, null where it is missing.  Both ends
    are inclusive; the filter reaches the Parquet scan.
    """
    return (
        raw.filter(F.col("index_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        .select("index_date", F.col("adj_close").cast("double").alias("index_close"))
        .dropDuplicates(["index_date"])
    )
