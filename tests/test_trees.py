"""The tree grower: every split against all possible ones, and large nodes against small ones."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from pregao.ml import trees
from pregao.storage import Stages


def impurity_removed(y, w, left):
    part = lambda rows: (w * y)[rows].sum() ** 2 / w[rows].sum()
    return 2 * (part(left) + part(~left) - part(left | ~left))


def best_possible(x, y, w):
    return max((impurity_removed(y, w, x[:, j] <= v) for j in range(x.shape[1]) for v in np.unique(x[:, j])[:-1]), default=None)


@pytest.mark.parametrize("digits", [0, 1, 9])
def test_every_split_is_the_best_one(digits):
    rng = np.random.default_rng(digits)
    for _ in range(20):
        x = np.round(rng.normal(size=(rng.integers(1, 70), 3)), digits)
        y, w = (rng.random(len(x)) < 0.4).astype(float), rng.integers(1, 4, len(x)).astype(float)
        tree = trees.grow_branch(x, y, w, 3, False, rng)
        waiting = [(0, np.arange(len(x)))]
        while waiting:
            at, rows = waiting.pop()
            possible = best_possible(x[rows], y[rows], w[rows]) if 0 < y[rows].sum() < len(rows) else None
            assert tree["rows"][at] == len(rows) and tree["share"][at] == pytest.approx(np.average(y[rows], weights=w[rows]))
            assert (tree["left"][at] == 0) == (possible is None)
            if possible is not None:
                left = x[rows, tree["feature"][at]] <= tree["threshold"][at]
                assert tree["gain"][at] == pytest.approx(possible) == impurity_removed(y[rows], w[rows], left)
                waiting += [(tree["left"][at], rows[left]), (tree["left"][at] + 1, rows[~left])]


def test_random_thresholds_vary_and_split_completely():
    rng = np.random.default_rng(2)
    x, y = rng.normal(size=(80, 4)), rng.integers(0, 2, 80).astype(float)
    grown = [trees.grow_branch(x, y, np.ones(80), 2, True, np.random.default_rng(seed)) for seed in range(12)]
    assert len({tree["threshold"][0] for tree in grown}) == 12
    for tree in grown:
        assert trees.ends(x, tree, [2])[:, 0].tolist() == y.tolist()
        assert trees.ends(x, tree, [81])[:, 0].tolist() == [y.mean()] * 80


@pytest.mark.parametrize("random_thresholds", [False, True])
def test_trees_grown_side_by_side_equal_trees_grown_alone(random_thresholds):
    rng = np.random.default_rng(3)
    x, y, w = np.round(rng.normal(size=(90, 4)), 1), rng.integers(0, 2, 90).astype(float), rng.poisson(1, (90, 5)).astype(float)
    w[:, 2] = y  # a sample of one class
    rngs = lambda: [np.random.default_rng(i) for i in range(5)]
    together = trees.grow_together(x, y, w, 2, random_thresholds, rngs(), trees.by_value(x))
    for tree, drawn, own in zip(together, w.T, rngs(), strict=True):
        alone = trees.grow_branch(x[drawn > 0], y[drawn > 0], drawn[drawn > 0], 2, random_thresholds, own)
        assert {name: values.tolist() for name, values in tree.items()} == {name: values.tolist() for name, values in alone.items()}


def test_several_trees_share_one_copy_of_their_rows(spark, rows):
    data = rows.withColumn("forest", F.lit(0)).withColumn("subset", F.lit(2))
    growth = trees.Growth(10, subset=2)
    alone, shared = ({(r.tree + i, tuple(r.x)): n for r in trees.samples(data, growth, together).collect() for i, n in enumerate(r.w) if n and r.tree + i < 10}
                     for together in (1, 4))
    assert trees.samples(data, growth, 4).count() == 3 * 400 and alone == shared


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(4)
    x = np.round(rng.normal(size=(400, 4)), 2)
    x[:, 3] = 1
    label = ((x[:, 0] > 0.3) ^ (rng.random(400) < 0.15)).astype(float)
    data = [(f"T{i}", dt.date(2020, 3, 31), [float(v) for v in r], float(b)) for i, (r, b) in enumerate(zip(x, label, strict=True))]
    table = spark.createDataFrame(data, "ticker string, period_end date, x array<double>, label double")
    return table.withColumn("features", array_to_vector("x")).cache()


def shares(forest, rows, min_split=2):
    found = trees.votes(forest, rows.withColumn("forest", F.lit(0)), [min_split], task_rows=150).collect()
    return {(r.ticker, r.tree): r.shares[0] for r in found}


@pytest.mark.parametrize("random_thresholds", [False, True])
def test_large_nodes_are_split_like_small_ones(spark, rows, random_thresholds):
    growth = trees.Growth(3, subset=4, bootstrap=not random_thresholds, random_thresholds=random_thresholds)
    large = trees.fit_forest(rows, growth, Stages(spark, "trees"), task_rows=120)
    small = trees.fit_forest(rows, growth, Stages(spark, "trees"))
    assert len(large.upper) > 1 and not small.upper
    roots = {r.tree: r for r in large.upper[0].collect()}
    local = {r.tree: r for r in small.branches.collect()}
    for tree in range(3):
        assert (roots[tree].share, roots[tree]["rows"]) == (pytest.approx(local[tree].share[0]), local[tree]["rows"][0])
        if not random_thresholds:
            assert (roots[tree].feature, roots[tree].threshold, roots[tree].gain) == pytest.approx((local[tree].feature[0], local[tree].threshold[0], local[tree].gain[0]))
    found = shares(large, rows)
    assert len(found) == 1200
    if random_thresholds:
        assert all(found[r.ticker, tree] == r.label for r in rows.collect() for tree in range(3))
    for forest in (large, small):
        importance = {r.feature: r.importance for r in trees.gains(forest).collect()}
        assert max(importance, key=importance.get) == 0 and sum(importance.values()) == pytest.approx(1) and 3 not in importance


def test_one_class_and_no_rows(spark, rows):
    growth = trees.Growth(2, subset=2)
    pure = trees.fit_forest(rows.where("label = 1"), growth, Stages(spark, "trees"), task_rows=60)
    assert set(shares(pure, rows).values()) == {1.0}
    none = trees.fit_forest(rows.where("false"), growth, Stages(spark, "trees"))
    pure.save(folder := tempfile.mkdtemp(prefix="pregao-trees-") + "/forest")
    assert shares(trees.Forest.load(spark, folder), rows) == shares(pure, rows)
    scored, share = none.buy_probability(rows)
    assert {r[0] for r in scored.select(share).collect()} == {0.0}
