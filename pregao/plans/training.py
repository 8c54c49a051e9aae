"""Clean panel and market index to the labelled training set.

The index is aligned to the anchor company's calendar with an as-of fill;
each company period gets the sign-aware growth of every account, its
next-period stock and index returns, the excess return and a decision label.
Sparse growth columns are pruned by null share, the rest filled with 0, and
each company's first and last periods are trimmed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.functions.labels import collapse_label, format_share
from pregao.operators import quality, timeseries
from pregao.operators.guards import collect_bounded
from pregao.operators.labels import excess_return_labels
from pregao.plans.panel import ANCHOR, INDEX_END, INDEX_START, MAX_NULLS, PanelBuild
from pregao.sources import ingest
from pregao.sources.sinks import write_table
from pregao.sources.tables import read_table
from pregao.storage import Stages, new_job_dir

# The revenue account of the income statement, as the workbooks name it.
REVENUE = "Receita Líquida de Vendas e Serviços"
RETURN_COLUMNS = ("stock_return", "index_return", "excess_return", "decision")


class TrainingBuild:
    """The steps from the clean panel to the training set, built lazily."""

    def __init__(self, spark: SparkSession, base_dir: str, anchor: str = ANCHOR,
                 max_nulls: int = MAX_NULLS, start: str = INDEX_START, end: str = INDEX_END,
                 band: float = 0.02, clean: DataFrame | None = None,
                 stages: Stages | None = None):
        self.spark = spark
        self.stages = stages or Stages(spark, "training")
        self.base_dir = base_dir
        self.anchor = anchor
        self.start = start
        self.end = end
        self.band = band
        self.panel = PanelBuild(spark, base_dir, anchor=anchor, max_nulls=max_nulls, stages=self.stages)
        self._clean = clean

    @cached_property
    def clean(self) -> DataFrame:
        return self._clean if self._clean is not None else self.panel.clean

    @cached_property
    def index(self) -> DataFrame:
        raw = read_table(self.spark, self.base_dir, "index_levels")
        return ingest.ingest_index_levels(raw, self.start, self.end)

    @cached_property
    def padded(self) -> DataFrame:
        anchor_dates = self.clean.filter(F.col("ticker") == self.anchor).select("period_end")
        return timeseries.pad_index_calendar(self.index, anchor_dates)

    @cached_property
    def aligned(self) -> DataFrame:
        return self.stages.keep(timeseries.index_asof_levels(self.padded), "aligned_index")

    @cached_property
    def clean_pairs(self) -> DataFrame:
        return self.clean.groupBy("ticker", "period_end").agg(F.first("adj_close").alias("adj_close"))

    @cached_property
    def indexed(self) -> DataFrame:
        return self.stages.keep(timeseries.attach_index(self.clean_pairs, self.aligned), "indexed")

    @cached_property
    def kept_panel(self) -> DataFrame:
        return self.clean.join(self.indexed.select("ticker", "period_end"), ["ticker", "period_end"], "left_semi")

    @cached_property
    def growth(self) -> DataFrame:
        return self.stages.keep(timeseries.growth_by_account(self.kept_panel), "growth")

    @cached_property
    def returns(self) -> DataFrame:
        priced = self.clean_pairs.join(self.indexed, ["ticker", "period_end"])
        return self.stages.keep(timeseries.forward_returns(priced), "returns")

    @cached_property
    def labels(self) -> DataFrame:
        return excess_return_labels(self.returns, self.band)

    @cached_property
    def growth_profile(self) -> DataFrame:
        """Null counts of every labelled-panel column, with the share decision."""
        labelled = self.returns.join(self.labels, ["ticker", "period_end"])
        cells = self.growth.select("ticker", "period_end", "account", F.col("growth").alias("value"))
        profile = quality.null_profile(cells, labelled, column_col="account", extra_columns=RETURN_COLUMNS)
        return quality.keep_by_share(profile)

    @cached_property
    def features(self) -> list[str]:
        kept = self.growth_profile.filter("kept").select("column_name")
        names = {r.column_name for r in collect_bounded(kept, quality.MAX_ACCOUNTS, "kept growth columns")}
        return [c for c in self.panel.kept_accounts if c in names]

    @cached_property
    def filled(self) -> DataFrame:
        """Kept growth features with nulls as 0: ``(ticker, period_end, feature, value)``."""
        return self.growth.filter(F.col("account").isin(self.features)).select(
            "ticker", "period_end", F.col("account").alias("feature"),
            F.coalesce("growth", F.lit(0.0)).alias("value"))

    @cached_property
    def trimmed(self) -> DataFrame:
        return timeseries.trim_edges(self.indexed)

    @cached_property
    def raw_training(self) -> DataFrame:
        """Trimmed features with the uncollapsed decision."""
        rows = self.trimmed.join(self.labels.select("ticker", "period_end", "decision"), ["ticker", "period_end"])
        return self.filled.join(rows, ["ticker", "period_end"])

    @cached_property
    def training(self) -> DataFrame:
        return self.raw_training.withColumn("decision", collapse_label(F.col("decision")))


def training_table(spark: SparkSession, base_dir: str, **params) -> tuple[DataFrame, list[str]]:
    """The training table written under the shared folder, and its feature list.

    Model and statistics jobs start from this written table, so their plans
    do not carry the whole statements-to-labels lineage.
    """
    build = TrainingBuild(spark, base_dir, **params)
    out = new_job_dir(spark, "training")
    return write_table(build.training, f"{out}/training"), build.features


# ---- named jobs -----------------------------------------------------------

def pad_index_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index rows plus an empty row for each anchor panel date the index lacks."""
    return TrainingBuild(spark, base_dir).padded


def index_asof_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every index and anchor date with the latest known index level on or before it."""
    return TrainingBuild(spark, base_dir).aligned


def attach_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean-panel periods with the aligned index level of their date."""
    return TrainingBuild(spark, base_dir).indexed


def signed_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sign-aware growth of every account from the company's previous period."""
    return TrainingBuild(spark, base_dir).growth


def forward_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-period returns of each company's price and of the index."""
    return TrainingBuild(spark, base_dir).returns


def excess_return_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Excess return over the index and the buy / hold / sell decision."""
    return TrainingBuild(spark, base_dir).labels


def drop_sparse_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which labelled-panel columns survive the one-third null share limit."""
    return TrainingBuild(spark, base_dir).growth_profile


def trim_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company periods with both an earlier and a later period."""
    return TrainingBuild(spark, base_dir).trimmed


def beat_market_quarters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which company-quarters went on to beat the market, and how revenue had moved."""
    b = TrainingBuild(spark, base_dir)
    revenue = b.growth.filter(F.col("account") == REVENUE)
    rows = b.trimmed.join(b.labels, ["ticker", "period_end"])
    return rows.join(revenue.select("ticker", "period_end", F.col("growth").alias("revenue_growth")),
                     ["ticker", "period_end"], "left").select(
        "ticker", "period_end", "revenue_growth", "excess_return", "decision")


def build_training_set(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The training table ``(ticker, period_end, feature, value, decision)``, written."""
    out = output_dir or new_job_dir(spark, "training_set")
    return write_table(TrainingBuild(spark, base_dir).training, f"{out}/training")


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each decision class, before and after merging hold into sell."""
    b = TrainingBuild(spark, base_dir)
    rows = b.trimmed.join(b.labels.select("ticker", "period_end", "decision"), ["ticker", "period_end"])
    if not b.features:
        rows = rows.filter(F.lit(False))
    staged = rows.select(
        F.explode(F.array(
            F.struct(F.lit("raw").alias("stage"), F.col("decision").alias("decision")),
            F.struct(F.lit("collapsed").alias("stage"), collapse_label(F.col("decision")).alias("decision")),
        )).alias("_s")
    ).select("_s.stage", "_s.decision")
    counts = staged.groupBy("stage", "decision").agg(F.count("*").alias("rows"))
    totals = staged.groupBy("stage").agg(F.count("*").alias("_all"))
    share = F.col("rows") / F.col("_all")
    return counts.join(totals, "stage").select(
        "stage", F.col("decision").cast("int"), F.col("rows").cast("long"),
        share.alias("share"), format_share(share).alias("share_text"))


def latest_snapshot(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Each company's latest period of the filled growth panel (optionally as of a date)."""
    return timeseries.latest_per_ticker(TrainingBuild(spark, base_dir).filled, as_of)
