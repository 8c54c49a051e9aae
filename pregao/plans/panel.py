"""Statements and quotes to the clean per-company quarterly panel.

Order of work: screen tickers whose quote history is complete, keep those
whose account names match the anchor company, give repeated account names
unique column names, lay out every period by every anchor column, attach the
exact-date adjusted close, prune accounts with too many nulls and forward
fill the rest within each company.  The panel stays in long form
``(ticker, period_end, account, value)`` throughout, so no step depends on a
dynamic set of columns and every window is partitioned by company and
account.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.functions.dates import parse_period
from pregao.operators import quality, reshape, timeseries
from pregao.operators.guards import collect_bounded
from pregao.sources import ingest
from pregao.sources.sinks import write_table
from pregao.sources.tables import read_table, table_path
from pregao.storage import Stages, new_job_dir

ANCHOR = "HAQJ3"
MAX_NULLS = 50


class PanelBuild:
    """The steps from raw tables to the clean panel, built lazily and shared."""

    def __init__(self, spark: SparkSession, base_dir: str, anchor: str = ANCHOR,
                 max_nulls: int = MAX_NULLS, landing_dir: str | None = None,
                 stages: Stages | None = None):
        self.spark = spark
        self.stages = stages or Stages(spark, "panel")
        self.base_dir = base_dir
        self.anchor = anchor
        self.max_nulls = max_nulls
        self.landing_dir = landing_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def statements(self) -> DataFrame:
        return self.stages.keep(ingest.ingest_statements(
            self.raw("statement_files"), self.raw("statement_lines"), self.raw("universe"),
            self.landing_dir).rows, "statements")

    @cached_property
    def raw_quotes(self) -> DataFrame:
        return self.spark.read.parquet(table_path(self.base_dir, "quotes"))

    @cached_property
    def quotes(self) -> DataFrame:
        return ingest.ingest_quotes(self.raw_quotes).rows

    @cached_property
    def complete(self) -> DataFrame:
        return self.stages.keep(quality.complete_tickers(self.raw("universe"), self.raw("quotes")), "complete")

    @cached_property
    def screened(self) -> DataFrame:
        return self.statements.join(self.complete, "ticker", "left_semi")

    @cached_property
    def conformance(self) -> DataFrame:
        return self.stages.keep(quality.conform_to_anchor(self.screened, self.anchor), "conformance")

    @cached_property
    def conforming(self) -> DataFrame:
        ok = self.conformance.filter("conforms").select("ticker")
        return self.screened.join(ok, "ticker", "left_semi")

    @cached_property
    def names(self) -> DataFrame:
        return self.stages.keep(reshape.disambiguate_accounts(self.conforming), "names")

    @cached_property
    def columns(self) -> list[str]:
        return reshape.panel_columns(self.names, self.anchor)

    @cached_property
    def named(self) -> DataFrame:
        return reshape.named_statements(self.conforming, self.names)

    @cached_property
    def cells(self) -> DataFrame:
        return reshape.panel_cells(self.named, self.columns)

    @cached_property
    def pairs(self) -> DataFrame:
        return self.stages.keep(self.named.select("ticker", "period_end").distinct(), "pairs")

    @cached_property
    def priced(self) -> DataFrame:
        """Only quotes of period ends, which are few calendar days, are searched for repeated rows."""
        ends = F.broadcast(self.pairs.select("period_end").distinct())
        quoted = self.raw_quotes.join(ends, F.col("quote_date").try_cast("date") == F.col("period_end"), "left_semi")
        return self.stages.keep(timeseries.attach_prices(self.pairs, ingest.ingest_quotes(quoted).rows), "priced")

    @cached_property
    def priced_cells(self) -> DataFrame:
        return self.stages.keep(self.cells.join(self.priced, ["ticker", "period_end"]), "priced_cells")

    @cached_property
    def profile(self) -> DataFrame:
        return quality.null_profile(self.priced_cells, self.priced, extra_columns=("adj_close",))

    @cached_property
    def kept_accounts(self) -> list[str]:
        kept = quality.keep_by_count(self.profile, self.max_nulls).filter("kept")
        rows = collect_bounded(kept.select("column_name"), quality.MAX_ACCOUNTS, "kept accounts")
        names = {r.column_name for r in rows}
        return [c for c in self.columns if c in names]

    @cached_property
    def clean(self) -> DataFrame:
        kept = self.priced_cells.filter(F.col("panel_name").isin(self.kept_accounts))
        filled = timeseries.forward_fill(
            kept.withColumnRenamed("panel_name", "account"), ["ticker", "account"], "period_end")
        return self.stages.keep(filled.select("ticker", "period_end", "account", "value", "adj_close"), "clean")


# ---- named jobs -----------------------------------------------------------

def ingest_statements(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingest the landed statement workbooks' cells into the statements table.

    Writes ``statements`` and ``statements_quarantine`` under ``output_dir``
    (a fresh folder under the shared folder by default) and returns the
    written statements.
    """
    out = output_dir or new_job_dir(spark, "ingest_statements")
    b = PanelBuild(spark, base_dir)
    result = ingest.ingest_statements(b.raw("statement_files"), b.raw("statement_lines"), b.raw("universe"))
    write_table(result.quarantine, f"{out}/statements_quarantine")
    return write_table(result.rows, f"{out}/statements")


def ingest_quotes(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingest the daily quotes export into the typed quotes table (and its quarantine)."""
    out = output_dir or new_job_dir(spark, "ingest_quotes")
    result = ingest.ingest_quotes(spark.read.parquet(table_path(base_dir, "quotes")))
    write_table(result.quarantine, f"{out}/quotes_quarantine")
    return write_table(result.rows, f"{out}/quotes")


INDEX_START = "2012-12-20"
INDEX_END = "2021-04-20"


def ingest_index_levels(spark: SparkSession, base_dir: str, start: str = INDEX_START,
                        end: str = INDEX_END, output_dir: str | None = None) -> DataFrame:
    """Ingest the market index for the study window into the index table."""
    out = output_dir or new_job_dir(spark, "ingest_index_levels")
    index = ingest.ingest_index_levels(read_table(spark, base_dir, "index_levels"), start, end)
    return write_table(index, f"{out}/market_index")


def ticker_from_file_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landed file's ticker and whether it is a listed ticker."""
    b = PanelBuild(spark, base_dir)
    return ingest.file_tickers(b.raw("statement_files"), b.raw("universe"))


def parse_period_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct period header with its parsed date (null when invalid)."""
    lines = read_table(spark, base_dir, "statement_lines")
    return lines.select("period_text").distinct().select("period_text", parse_period("period_text").alias("period_end"))


def distinct_quoted_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tickers of the quotes export with their number of quoted days."""
    return quality.distinct_quoted_tickers(read_table(spark, base_dir, "quotes"))


def drop_incomplete_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed tickers with a complete, null-free quote history."""
    return PanelBuild(spark, base_dir).complete


def conform_to_anchor(spark: SparkSession, base_dir: str, anchor: str = ANCHOR) -> DataFrame:
    """Account-set comparison of each screened company with the anchor company."""
    return PanelBuild(spark, base_dir, anchor=anchor).conformance


def disambiguate_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unique panel column names for repeated account names within a company."""
    return reshape.disambiguate_accounts(PanelBuild(spark, base_dir).statements)


def statement_panel_cells(spark: SparkSession, base_dir: str, anchor: str = ANCHOR) -> DataFrame:
    """Conforming companies' statements as cells: every period by every anchor column."""
    return PanelBuild(spark, base_dir, anchor=anchor).cells


def attach_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel periods with their exact-date adjusted close; unquoted periods dropped."""
    return PanelBuild(spark, base_dir).priced


def panel_with_asof_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel periods priced by the latest quote on or before the period end."""
    b = PanelBuild(spark, base_dir)
    return timeseries.asof_prices(b.pairs, b.quotes)


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls per panel column (accounts and ``adj_close``) with the panel row count."""
    return PanelBuild(spark, base_dir).profile


def drop_sparse_accounts(spark: SparkSession, base_dir: str, max_nulls: int = MAX_NULLS) -> DataFrame:
    """Which panel columns survive the absolute null limit."""
    return quality.keep_by_count(PanelBuild(spark, base_dir).profile, max_nulls)


def build_clean_panel(spark: SparkSession, base_dir: str, anchor: str = ANCHOR,
                      max_nulls: int = MAX_NULLS, output_dir: str | None = None) -> DataFrame:
    """The clean panel ``(ticker, period_end, account, value, adj_close)``, written as a table."""
    out = output_dir or new_job_dir(spark, "clean_panel")
    clean = PanelBuild(spark, base_dir, anchor=anchor, max_nulls=max_nulls).clean
    return write_table(clean, f"{out}/clean_panel")
