"""Classifiers, importance and tuning, on small rows with a known signal."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from pregao.ml import classifiers, importance

P = 3


@pytest.fixture(scope="module")
def rows(spark):
    """400 company quarters that are buys if the first feature is high, with one in ten turned around."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, P))
    buy = (x[:, 0] > 0) ^ (rng.random(400) < 0.1)
    data = [(f"T{i:03d}", dt.date(2020, 3, 31), 2 * int(b), i % 4, [float(v) for v in r]) for i, (r, b) in enumerate(zip(x, buy, strict=True))]
    df = spark.createDataFrame(data, "ticker string, period_end date, decision int, fold int, x array<double>")
    return df.select("*", array_to_vector("x").alias("features"), (F.col("decision") == 2).cast("double").alias("label")).cache()


def test_nearest_neighbours_equal_brute_force(rows):
    train, test = rows.where("fold > 0"), rows.where("fold = 0")
    got = {r.ticker: r.buy_probability for r in classifiers.predict(classifiers.fit_knn(train, P), test).collect()}
    known = train.toPandas()
    points, labels = np.array(known.x.tolist()), known.label.to_numpy()
    for r in test.collect():
        nearest = np.argsort(np.linalg.norm(points - np.array(r.x), axis=1))[:5]
        assert got[r.ticker] == pytest.approx(labels[nearest].mean())


def test_nearest_neighbours_in_many_cells(rows, monkeypatch):
    for name, value in (("CELL_POINTS", 4), ("TASK_QUERIES", 30)):
        monkeypatch.setattr(classifiers, name, value)
    # Copies of one point fill a cell that has to be split.
    same = F.array(*(F.lit(0.5) for _ in range(P)))
    points = rows.where("fold > 0").withColumn("features", F.when(F.col("fold") == 3, array_to_vector(same)).otherwise(F.col("features")))
    found = classifiers.knn_join(rows.where("fold = 0"), points, P).collect()
    known = [(r.ticker, r.features.toArray()) for r in points.collect()]
    for r in rows.where("fold = 0").collect():
        away = sorted((float(np.sqrt(((x - np.array(r.x)) ** 2).sum())), ticker) for ticker, x in known)[:5]
        assert sorted((n["_d"], n["_n_ticker"]) for n in found if n.ticker == r.ticker) == [(pytest.approx(d), t) for d, t in away]


def test_nearest_neighbours_of_nothing(rows):
    scored = classifiers.predict(classifiers.fit_knn(rows.where("false"), P), rows.where("fold = 0"))
    assert {r.predicted for r in scored.collect()} == {0}


def test_logistic_regression_solves_its_equation(rows):
    model = classifiers.fit_logistic_regression(rows)
    data = rows.toPandas()
    x, y, w = np.array(data.x.tolist()), data.label.to_numpy(), model.coefficients.toArray()
    miss = 1 / (1 + np.exp(-(x @ w + model.intercept))) - y
    assert np.abs(x.T @ miss + w).max() < 1e-3 and abs(miss.sum()) < 1e-3


def test_importance_ranks_the_signal_first(spark, rows):
    long = rows.select("ticker", "period_end", "decision", F.posexplode("x").alias("at", "value")).select(
        "ticker", "period_end", "decision", F.concat(F.lit("f"), "at").alias("feature"), "value")
    constant = rows.select("ticker", "period_end", "decision", F.lit("same").alias("feature"), F.lit(1.0).alias("value"))
    scores = dict(importance.importances(long.unionByName(constant), ["f0", "f1", "f2", "same"], trees=20))
    assert max(scores, key=scores.get) == "f0" and scores["same"] == 0
    assert sum(scores.values()) == pytest.approx(1)
    ranked = importance.select_features(long, ["f0", "f1", "f2"], k=2)
    assert [(n, r) for n, _, r in ranked][0] == ("f0", 1) and len(ranked) == 2
    assert {n for n, _, _ in importance.select_features(long, ["f0", "f1", "f2"], k=2, redundant=["f0"])} == {"f1", "f2"}
    assert importance.top_features([("b", 0.2), ("c", 0.5), ("a", 0.2)], 2) == [("c", 0.5, 1), ("a", 0.2, 2)]
