"""Statistics, splits and evaluation over the training table.

Every job here starts from the written training table (see
:func:`pregao.plans.training.training_table`), pivoted to one row per company
period with the features as columns where a job needs rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.ml import features as fm
from pregao.ml import metrics
from pregao.operators import sampling, stats
from pregao.plans.training import REVENUE, training_table

TEST_SHARE = 0.25
SPLIT_SEED = 1
BASELINE_SEED = 2
FOLDS = 5


def _wide(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str]]:
    long, names = training_table(spark, base_dir)
    return fm.pivot_features(long, names), names


def stand_in_predictions(wide: DataFrame, names: list[str]) -> DataFrame:
    """``actual`` and a rule-based ``predicted``: buy when revenue grew."""
    if REVENUE in names:
        rule = F.col(f"f{names.index(REVENUE) + 1}") > 0
    else:
        rule = F.lit(False)
    return wide.select("ticker", "period_end", F.col("decision").alias("actual"),
                       F.when(rule, F.lit(2)).otherwise(F.lit(0)).alias("predicted"))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of training columns, the label included."""
    wide, names = _wide(spark, base_dir)
    columns = [(c, n) for c, n in zip(fm.slot_columns(names), names)] + [("decision", "decision")]
    return stats.correlation_matrix(wide, columns)


def correlated_pairs(spark: SparkSession, base_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct training columns whose absolute correlation exceeds the threshold."""
    return stats.correlated_pairs(correlation_matrix(spark, base_dir), threshold)


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every training feature as a z-score with the population deviation."""
    long, _ = training_table(spark, base_dir)
    return stats.standardize(long).select("ticker", "period_end", "feature", "value", "decision")


def split_rows(spark: SparkSession, base_dir: str, test_share: float = TEST_SHARE,
               seed: int = SPLIT_SEED) -> tuple[DataFrame, list[str]]:
    """Wide training rows with their ``part``, and the feature names."""
    wide, names = _wide(spark, base_dir)
    return sampling.train_test_split(wide, test_share=test_share, seed=seed), names


def train_test_split(spark: SparkSession, base_dir: str, test_share: float = TEST_SHARE,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Seeded 75 / 25 split of the training rows."""
    split, _ = split_rows(spark, base_dir, test_share, seed)
    return split.select("ticker", "period_end", "part")


def date_based_split(spark: SparkSession, base_dir: str, cutoff: str = "2019-07-01") -> DataFrame:
    """Training rows before the cutoff, test rows from it on."""
    wide, _ = _wide(spark, base_dir)
    return sampling.date_based_split(wide, cutoff).select("ticker", "period_end", "part")


def stratified_baseline(spark: SparkSession, base_dir: str, seed: int = BASELINE_SEED) -> DataFrame:
    """Random predictions for the test rows, drawn from the training class shares."""
    split, _ = split_rows(spark, base_dir)
    share = split.filter(F.col("part") == "train").agg(
        F.avg((F.col("decision") == 2).cast("double")).alias("p")).collect()[0].p or 0.0
    test = split.filter(F.col("part") == "test")
    return test.select("ticker", "period_end", F.col("decision").alias("actual"),
                       sampling.stratified_draw(test, share, seed).alias("predicted"))


def assign_folds(spark: SparkSession, base_dir: str, k: int = FOLDS) -> DataFrame:
    """Stratified fold numbers for the training part."""
    split, _ = split_rows(spark, base_dir)
    train = split.filter(F.col("part") == "train")
    return sampling.assign_folds(train, k).select("ticker", "period_end", "decision", "fold")


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual against rule-based predicted classes over the training rows."""
    wide, names = _wide(spark, base_dir)
    return metrics.confusion_matrix(stand_in_predictions(wide, names))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classification report of the rule-based predictions over the training rows."""
    wide, names = _wide(spark, base_dir)
    return metrics.classification_report(stand_in_predictions(wide, names))


def buy_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buy precision of the rule-based predictions over the training rows."""
    wide, names = _wide(spark, base_dir)
    return metrics.buy_precision(stand_in_predictions(wide, names))
