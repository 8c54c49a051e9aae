"""Operators on small hand-made tables with hand-derived answers."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from pregao.operators import portfolio, quality, reshape, sampling, stats, timeseries

D = dt.date


def test_conform_to_anchor_compares_sets(spark):
    rows = [("A", "a"), ("A", "b"), ("B", "b"), ("B", "a"), ("B", "a"), ("C", "a"), ("D", "a"), ("D", "b"), ("D", "c")]
    st = spark.createDataFrame(rows, "ticker string, account string")
    got = {r.ticker: (r.missing, r.extra, r.conforms) for r in quality.conform_to_anchor(st, "A").collect()}
    assert got == {"A": (0, 0, True), "B": (0, 0, True), "C": (1, 0, False), "D": (0, 1, False)}


def test_disambiguate_renames_all_but_the_last(spark):
    rows = [("T", 0, 1, "a"), ("T", 0, 2, "b"), ("T", 0, 3, "c"), ("T", 1, 1, "b"), ("T", 1, 2, "b")]
    st = spark.createDataFrame(rows, "ticker string, sheet int, line_no int, account string")
    got = [r.panel_name for r in reshape.disambiguate_accounts(st).orderBy("sheet", "line_no").collect()]
    assert got == ["a", "b_1", "c", "b_2", "b"]


def test_forward_fill_keeps_leading_nulls(spark):
    vals = [None, 1.0, None, None, 4.0]
    df = spark.createDataFrame([("T", D(2020, 1, i + 1), v) for i, v in enumerate(vals)],
                               "ticker string, period_end date, value double")
    got = [r.value for r in timeseries.forward_fill(df, ["ticker"], "period_end").orderBy("period_end").collect()]
    assert got == [None, 1.0, 1.0, 1.0, 4.0]


def test_index_asof_has_no_tolerance_and_skips_nulls(spark):
    padded = spark.createDataFrame(
        [(D(2020, 3, 28), None), (D(2020, 3, 29), 100.0), (D(2020, 3, 31), None), (D(2020, 4, 1), 110.0),
         (D(2020, 4, 2), None)],
        "index_date date, index_close double")
    got = {r.index_date: r.index_close for r in timeseries.index_asof_levels(padded).collect()}
    assert got == {D(2020, 3, 28): None, D(2020, 3, 29): 100.0, D(2020, 3, 31): 100.0,
                   D(2020, 4, 1): 110.0, D(2020, 4, 2): 110.0}


def test_asof_prices_cross_months_and_tickers(spark):
    quotes = spark.createDataFrame(
        [("A", D(2020, 1, 15), 1.0), ("A", D(2020, 3, 30), 2.0), ("B", D(2020, 6, 1), 9.0)],
        "ticker string, quote_date date, adj_close double")
    pairs = spark.createDataFrame(
        [("A", D(2020, 1, 10)), ("A", D(2020, 2, 29)), ("A", D(2020, 3, 31)), ("A", D(2020, 6, 30)),
         ("B", D(2020, 3, 31))], "ticker string, period_end date")
    got = {(r.ticker, r.period_end): (r.quote_date, r.adj_close)
           for r in timeseries.asof_prices(pairs, quotes).collect()}
    assert got == {("A", D(2020, 1, 10)): (None, None), ("A", D(2020, 2, 29)): (D(2020, 1, 15), 1.0),
                   ("A", D(2020, 3, 31)): (D(2020, 3, 30), 2.0), ("A", D(2020, 6, 30)): (D(2020, 3, 30), 2.0),
                   ("B", D(2020, 3, 31)): (None, None)}


def test_forward_returns_and_trim(spark):
    df = spark.createDataFrame([("T", D(2020, 1, 1), 8.0, 1.0), ("T", D(2020, 2, 1), 10.0, 1.0),
                                ("T", D(2020, 3, 1), 5.0, 1.0)],
                               "ticker string, period_end date, adj_close double, index_close double")
    got = [r.stock_return for r in timeseries.forward_returns(df).orderBy("period_end").collect()]
    assert got == [0.25, -0.5, None]
    pairs = spark.createDataFrame(
        [("A", D(2020, 1, 1)), ("B", D(2020, 1, 1)), ("B", D(2020, 2, 1))]
        + [("C", D(2020, m, 1)) for m in (1, 2, 3, 4)], "ticker string, period_end date")
    got = sorted((r.ticker, r.period_end.month) for r in timeseries.trim_edges(pairs).collect())
    assert got == [("C", 2), ("C", 3)]


def test_null_share_limit(spark):
    prof = spark.createDataFrame([("x", 3, 9), ("y", 4, 9)], "column_name string, nulls long, total_rows long")
    assert {r.column_name: r.kept for r in quality.keep_by_share(prof).collect()} == {"x": True, "y": False}
    prof = spark.createDataFrame([("x", 50, 99), ("y", 51, 99)], "column_name string, nulls long, total_rows long")
    assert {r.column_name: r.kept for r in quality.keep_by_count(prof).collect()} == {"x": True, "y": False}


def test_correlated_pairs_skip_constant_columns(spark):
    wide = spark.createDataFrame([(1.0, 3.0, 5.0), (2.0, 2.0, 5.0), (3.0, 1.0, 5.0)], "x double, y double, z double")
    m = stats.correlation_matrix(wide, [("x", "x"), ("y", "y"), ("z", "z")])
    got = [(r.col_a, r.col_b, round(r.abs_corr, 12)) for r in stats.correlated_pairs(m).collect()]
    assert got == [("x", "y", 1.0)]
    assert m.filter("col_a = 'z'").filter(F.col("corr").isNotNull()).count() == 0


def test_standardize_uses_population_deviation(spark):
    long = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 5.0), ("b", 5.0), ("b", 5.0)],
                                 "feature string, value double")
    got = sorted((r.feature, round(r.value, 6)) for r in stats.standardize(long).collect())
    assert got == [("a", -1.224745), ("a", 0.0), ("a", 1.224745), ("b", 0.0), ("b", 0.0), ("b", 0.0)]


def test_portfolio_valuation(spark):
    quotes = spark.createDataFrame(
        [("A", D(2021, 3, 31), 10.0), ("A", D(2021, 4, 20), 15.0), ("B", D(2021, 3, 31), 20.0),
         ("B", D(2021, 4, 20), 15.0), ("C", D(2021, 4, 20), 1.0)],
        "ticker string, quote_date date, adj_close double")
    picks = spark.createDataFrame([("A",), ("B",)], "ticker string")
    pos = portfolio.value_positions(picks, quotes, "2021-03-31", "2021-04-20")
    assert {r.ticker: r.end_value for r in pos.collect()} == {"A": 1500.0, "B": 750.0}
    s = portfolio.portfolio_summary(pos).first()
    assert (s.invested, s.final, s.ratio) == (2000.0, 2250.0, 1.125)
    none = portfolio.portfolio_summary(pos.filter("ticker = 'Z'")).first()
    assert (none.invested, none.final, none.ratio) == (0.0, 0.0, None)
    unpriced = portfolio.value_positions(spark.createDataFrame([("C",)], "ticker string"), quotes,
                                         "2021-03-31", "2021-04-20")
    assert portfolio.portfolio_summary(unpriced).first().ratio is None


def test_exact_rank_is_a_permutation(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "k").withColumn("cls", F.col("k") % 3)
    ranked = sampling.exact_rank(df, 5, ["k"], within=["cls"], bits=4).collect()
    for c in range(3):
        ranks = sorted(r._rank for r in ranked if r.cls == c)
        assert ranks == list(range(len(ranks)))


def test_correlations_of_many_columns(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(80, 300)) + 1000
    x[:, 7], x[:, 8], x[:, 9] = 0.1, x[:, 3], -x[:, 3]
    wide = spark.createDataFrame([tuple(map(float, row)) for row in x], [f"c{i}" for i in range(300)]).repartition(3)
    found = stats.correlation_matrix(wide, [(f"c{i}", f"name {i}") for i in range(300)]).toPandas()
    got = found.pivot(index="col_a", columns="col_b", values="corr").loc[[f"name {i}" for i in range(300)], [f"name {i}" for i in range(300)]].to_numpy()
    with np.errstate(invalid="ignore"):
        want = np.corrcoef(x.T)
    assert len(found) == 300 * 300 and np.isnan(got[7]).all() and np.isnan(got[:, 7]).all()
    used = np.arange(300) != 7
    assert np.allclose(got[used][:, used], want[used][:, used])
    assert stats.correlation_matrix(wide.where("false"), [("c1", "one")]).where("corr is not null").count() == 0
