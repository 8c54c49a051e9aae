"""Feature selection, classifiers, tuning and scoring of the latest quarter.

The model input is the training table's ten most important features (by
randomized-trees importance), standardized over all training rows, split
75 / 25 with seed 1.  Each ``fit_*`` job fits one classifier on the training
part and predicts the test part.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.ml import boosting, classifiers, importance, metrics
from pregao.ml import features as fm
from pregao.operators import sampling, stats
from pregao.plans.training import TrainingBuild, training_table
from pregao.storage import Stages

TOP_K = 10
SEED = 1
TEST_SHARE = 0.25


@dataclass
class ModelInput:
    """Standardized top features, split into train and test parts."""

    spark: SparkSession
    base_dir: str
    k: int = TOP_K
    redundant: Sequence[str] = ()
    seed: int = SEED

    @cached_property
    def stages(self) -> Stages:
        return Stages(self.spark, "model_input")

    @cached_property
    def build(self) -> TrainingBuild:
        return TrainingBuild(self.spark, self.base_dir)

    @cached_property
    def _training(self):
        return self.stages.keep(self.build.training, "training"), self.build.features

    @property
    def long(self) -> DataFrame:
        return self._training[0]

    @property
    def names(self) -> list[str]:
        return self._training[1]

    @cached_property
    def ranked(self) -> list[tuple[str, float, int]]:
        return importance.select_features(self.long, self.names, self.k, self.redundant, self.seed)

    @cached_property
    def features(self) -> list[str]:
        return [name for name, _, _ in self.ranked]

    @cached_property
    def split(self) -> DataFrame:
        chosen = self.long.filter(F.col("feature").isin(self.features))
        wide = fm.with_vector(fm.pivot_features(stats.standardize(chosen), self.features), self.features)
        return self.stages.keep(sampling.train_test_split(wide, test_share=TEST_SHARE, seed=self.seed), "split")

    @property
    def train(self) -> DataFrame:
        return self.split.filter(F.col("part") == "train")

    @property
    def test(self) -> DataFrame:
        return self.split.filter(F.col("part") == "test")


def fit_model(name: str, data: ModelInput, **settings):
    """Fit classifier ``name`` (as in the ``fit_*`` jobs) on the training part.

    ``settings`` go to the forest.
    """
    train, p = data.train, len(data.features)
    if name == "random_forest":
        return classifiers.fit_random_forest(train, **settings)
    if name == "extra_trees":
        return classifiers.fit_extra_trees(train)
    if name == "decision_tree":
        return classifiers.fit_decision_tree(train)
    if name == "gradient_boosting":
        return boosting.fit_gradient_boosting(train, data.stages)
    if name == "logistic_regression":
        return classifiers.fit_logistic_regression(train)
    if name == "naive_bayes":
        return classifiers.fit_naive_bayes(train, p)
    if name == "svm":
        return classifiers.fit_svm(train, p)
    if name == "mlp":
        return classifiers.fit_mlp(train, p)
    if name == "adaboost":
        return boosting.fit_adaboost(train, data.stages)
    if name == "knn":
        return classifiers.fit_knn(train, p, stages=data.stages)
    raise ValueError(f"unknown model {name!r}")


MODELS = ("random_forest", "extra_trees", "decision_tree", "gradient_boosting", "logistic_regression",
          "naive_bayes", "svm", "mlp", "adaboost", "knn")


def predictions(spark: SparkSession, base_dir: str, name: str, **settings) -> DataFrame:
    data = ModelInput(spark, base_dir)
    return classifiers.predict(fit_model(name, data, **settings), data.test)


# ---- named jobs -----------------------------------------------------------

def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Randomized-trees importance of every training feature, fitted on all rows."""
    long, names = training_table(spark, base_dir)
    return importance.importance_frame(spark, importance.importances(long, names, seed=SEED))


def select_features(spark: SparkSession, base_dir: str, k: int = TOP_K, redundant: Sequence[str] = ()) -> DataFrame:
    """The ten most important training features with their rank."""
    long, names = training_table(spark, base_dir)
    return importance.ranked_frame(spark, importance.select_features(long, names, k, redundant, SEED))


#: Settings of a larger forest, for ``fit_random_forest``.
LARGE_FOREST = {"trees": 1000, "seed": 0}


def fit_random_forest(spark: SparkSession, base_dir: str, trees: int = 100, seed: int = SEED) -> DataFrame:
    """Random forest predictions for the test part."""
    return predictions(spark, base_dir, "random_forest", trees=trees, seed=seed)


def fit_extra_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Randomized trees without bootstrap: predictions for the test part."""
    return predictions(spark, base_dir, "extra_trees")


def fit_decision_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """A single Gini tree: predictions for the test part."""
    return predictions(spark, base_dir, "decision_tree")


def fit_gradient_boosting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient-boosted depth-3 trees: predictions for the test part."""
    return predictions(spark, base_dir, "gradient_boosting")


def fit_logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """L2 logistic regression: predictions for the test part."""
    return predictions(spark, base_dir, "logistic_regression")


def fit_naive_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian naive Bayes: predictions for the test part."""
    return predictions(spark, base_dir, "naive_bayes")


def fit_svm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Radial-kernel SVM (random Fourier features): predictions for the test part."""
    return predictions(spark, base_dir, "svm")


def fit_mlp(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hidden-layer network: predictions for the test part."""
    return predictions(spark, base_dir, "mlp")


def fit_adaboost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted decision stumps: predictions for the test part."""
    return predictions(spark, base_dir, "adaboost")


def fit_knn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-nearest-neighbour vote: predictions for the test part."""
    return predictions(spark, base_dir, "knn")


def compare_models(spark: SparkSession, base_dir: str, models: Sequence[str] = ("random_forest",)) -> DataFrame:
    """Held-out classification report of each listed classifier on the same split."""
    data = ModelInput(spark, base_dir)
    reports = []
    for name in models:
        scored = classifiers.predict(fit_model(name, data), data.test)
        reports.append(metrics.classification_report(scored).select(F.lit(name).alias("model"), "*"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
