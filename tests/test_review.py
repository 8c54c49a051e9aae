"""Coverage of the screen and drift of its features."""

import datetime as dt

from pregao.plans import review, review_sql
from tests.oracle import assert_same, duck


def test_coverage_matches_reference_sql(spark, sf001):
    report = review.screen_coverage(spark, sf001)
    assert_same(report, duck(sf001), review_sql.SCREEN_COVERAGE_SQL)
    assert report.where("status = 'in_training'").count() > 0


def test_coverage_without_a_usable_anchor(spark, odd_dir):
    report = review.screen_coverage(spark, odd_dir)
    assert_same(report, duck(odd_dir), review_sql.SCREEN_COVERAGE_SQL)
    assert report.where("status = 'in_training'").count() == 0


def test_drift_matches_reference_sql(spark, sf001):
    report = review.feature_drift(spark, sf001)
    assert_same(report, duck(sf001), review_sql.FEATURE_DRIFT_SQL)


def test_coverage_names_the_first_step_that_fails(spark):
    days = [dt.date(2020, m, 28) for m in (3, 6, 9, 12)]
    companies = ["ANCR3", "NOST3", "NOQT3", "GAPS3", "DIFF3", "NOPR3", "FEWP3"]
    statements = [(t, d, a) for t in companies if t != "NOST3" for d in days for a in ("cash", "Debt" if t == "DIFF3" else "debt")]
    quoted = {"ANCR3": days, "NOST3": days, "GAPS3": days, "DIFF3": days, "NOPR3": [dt.date(2020, 1, 2)], "FEWP3": days[:2]}
    quotes = [(t, d, None if t == "GAPS3" and d == days[0] else 1.0) for t, dates in quoted.items() for d in dates]
    tables = (spark.createDataFrame([(t,) for t in companies], "ticker string"),
              spark.createDataFrame(statements, "ticker string, period_end date, account string"),
              spark.createDataFrame(quotes, "ticker string, quote_date date, adj_close double"),
              spark.createDataFrame([(days[0],)], "index_date date"))
    found = {r.ticker: (r.status, r.training_periods) for r in review.coverage(*tables, "ANCR3").collect()}
    assert found == {"ANCR3": ("in_training", 2), "NOST3": ("no_statements", 0), "NOQT3": ("no_quotes", 0), "GAPS3": ("incomplete_quotes", 0),
                     "DIFF3": ("accounts_differ", 0), "NOPR3": ("no_priced_period", 0), "FEWP3": ("too_few_periods", 0)}
    assert {r.status for r in review.coverage(*tables, "GONE3").collect()} == {"no_statements", "no_quotes", "incomplete_quotes", "no_anchor"}


def test_drift_of_small_samples(spark):
    first, second, third = dt.date(2020, 3, 31), dt.date(2020, 6, 30), dt.date(2020, 9, 30)
    rows = [(first, v) for v in (1.0, 2.0, 3.0, 4.0)] + [(second, 3.0), (second, 4.0)] + [(third, 9.0)]
    values = spark.createDataFrame([(p, "x", v) for p, v in rows], "period_end date, feature string, value double")
    found = {r.period_end: (r.period_rows, r.earlier_rows, r.drift) for r in review.drift(values).collect()}
    assert found == {second: (2, 4, 0.5), third: (1, 6, 1.0)}
    assert review.drift(values.limit(0)).count() == 0
