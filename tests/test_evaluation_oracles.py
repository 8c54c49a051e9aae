"""Statistics, evaluation and valuation jobs against their reference SQL,
and properties of the seeded splits."""

import math

import pytest
from pyspark.sql import functions as F

from pregao.plans import evaluation, evaluation_sql, valuation, valuation_sql
from tests.oracle import assert_same, duck

CASES = [
    (evaluation.correlation_matrix, evaluation_sql.CORRELATION_MATRIX_SQL),
    (evaluation.correlated_pairs, evaluation_sql.CORRELATED_PAIRS_SQL),
    (evaluation.standardize_features, evaluation_sql.STANDARDIZE_FEATURES_SQL),
    (evaluation.date_based_split, evaluation_sql.DATE_BASED_SPLIT_SQL),
    (evaluation.confusion_matrix, evaluation_sql.CONFUSION_MATRIX_SQL),
    (evaluation.classification_report, evaluation_sql.CLASSIFICATION_REPORT_SQL),
    (evaluation.buy_precision, evaluation_sql.BUY_PRECISION_SQL),
    (valuation.index_return, valuation_sql.INDEX_RETURN_SQL),
    (valuation.buy_signals, valuation_sql.BUY_SIGNALS_SQL),
    (valuation.value_positions, valuation_sql.VALUE_POSITIONS_SQL),
    (valuation.portfolio_summary, valuation_sql.PORTFOLIO_SUMMARY_SQL),
    (valuation.value_portfolio_against_index, valuation_sql.VALUE_PORTFOLIO_AGAINST_INDEX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql, digits=8)


def test_split_is_exact_repeatable_and_complete(spark, sf001):
    a = evaluation.train_test_split(spark, sf001).collect()
    b = evaluation.train_test_split(spark, sf001).collect()
    assert sorted(a) == sorted(b)
    keys = {(r.ticker, r.period_end) for r in a}
    assert len(keys) == len(a)
    n_test = sum(r.part == "test" for r in a)
    assert n_test == math.ceil(0.25 * len(a))
    other = evaluation.train_test_split(spark, sf001, seed=7).collect()
    assert {(r.ticker, r.period_end) for r in other if r.part == "test"} != {
        (r.ticker, r.period_end) for r in a if r.part == "test"}


def test_folds_are_balanced_within_each_class(spark, sf001):
    folds = evaluation.assign_folds(spark, sf001)
    split = evaluation.train_test_split(spark, sf001)
    assert folds.count() == split.filter("part = 'train'").count()
    sizes = folds.groupBy("decision", "fold").count().collect()
    for cls in {r.decision for r in sizes}:
        counts = [r["count"] for r in sizes if r.decision == cls]
        assert max(counts) - min(counts) <= 1
    assert {r.fold for r in sizes} <= set(range(5))


def test_baseline_draws_near_the_training_share(spark, sf001):
    split = evaluation.train_test_split(spark, sf001)
    base = evaluation.stratified_baseline(spark, sf001)
    n = base.count()
    assert n == split.filter("part = 'test'").count()
    wide, _ = evaluation.split_rows(spark, sf001)
    p = wide.filter("part = 'train'").agg(F.avg((F.col("decision") == 2).cast("double"))).first()[0]
    buys = base.filter("predicted = 2").count()
    assert abs(buys - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    assert sorted(base.collect()) == sorted(evaluation.stratified_baseline(spark, sf001).collect())
