"""Buy / sell classifiers over the standardized feature matrix.

Every ``fit_*`` function takes the training part (``features`` vector,
``label`` 1.0 for buy) and returns a fitted model; :func:`predict` turns a
model and the test part into ``(ticker, period_end, actual, predicted,
buy_probability)`` with ``predicted = 2`` exactly when the probability
exceeds 0.5.

Forests and single trees are grown by :mod:`pregao.ml.trees`, boosted ones by
:mod:`pregao.ml.boosting`, and MLlib estimators fit the linear and neural models.
Gaussian naive Bayes, the kernel SVM and nearest neighbours are composed from Spark
aggregations, column expressions and joins; only model parameters (a few numbers
per feature) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao.ml.trees import Forest, Growth, fit_forest, matrix
from pregao.operators.sampling import row_hash
from pregao.storage import Stages


def _finish(scored: DataFrame, prob: Column) -> DataFrame:
    return scored.select(
        "ticker", "period_end", F.col("decision").cast("int").alias("actual"),
        F.when(prob > 0.5, F.lit(2)).otherwise(F.lit(0)).cast("int").alias("predicted"),
        prob.cast("double").alias("buy_probability"),
    )


def predict(model, test: DataFrame) -> DataFrame:
    """Predictions of any model from this module on the test part."""
    if hasattr(model, "buy_probability"):
        return _finish(*model.buy_probability(test))
    scored = model.transform(test)
    return _finish(scored, vector_to_array("probability")[1])


# ---- Trees ------------------------------------------------------------------------------

def tried_features(setting: str, n_features: int) -> int:
    """How many features are tried for a split: a number, ``"sqrt"`` of them or ``"all"``."""
    number = {"sqrt": math.isqrt(n_features), "all": n_features}.get(setting)
    return max(1, min(int(setting) if number is None else number, n_features))


def _width(train: DataFrame) -> int:
    first = train.select(F.size(vector_to_array("features")).alias("n")).first()
    return first.n if first else 1


def fit_random_forest(train: DataFrame, trees: int = 100, seed: int = 1, max_features: str = "sqrt",
                      min_split: int = 2, stages: Stages | None = None) -> Forest:
    """Full trees on samples drawn with replacement; a random feature subset for each split."""
    growth = Growth(trees, tried_features(max_features, _width(train)), seed=seed)
    return replace(fit_forest(train, growth, stages or Stages(train.sparkSession, "forest")), min_split=min_split)


def fit_extra_trees(train: DataFrame, trees: int = 100, seed: int = 1) -> Forest:
    """Full trees on all rows, each split at a random threshold of a random feature subset."""
    growth = Growth(trees, tried_features("sqrt", _width(train)), bootstrap=False, random_thresholds=True, seed=seed)
    return fit_forest(train, growth, Stages(train.sparkSession, "extra_trees"))


def fit_decision_tree(train: DataFrame, seed: int = 1) -> Forest:
    """One full tree on all rows, each split the best of all features and thresholds."""
    growth = Growth(1, _width(train), bootstrap=False, seed=seed)
    return fit_forest(train, growth, Stages(train.sparkSession, "tree"))


# ---- MLlib estimators ---------------------------------------------------------------

def fit_logistic_regression(train: DataFrame):
    """Summed log-loss plus half the squared weight norm, intercept unpenalized.

    MLlib minimizes the mean loss plus ``regParam / 2`` times the norm, so
    ``regParam = 1 / n`` gives the same optimum.
    """
    n = train.count()
    return LogisticRegression(regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False,
                              fitIntercept=True, maxIter=500, tol=1e-10).fit(train)


def fit_mlp(train: DataFrame, n_features: int, hidden: int = 100, iterations: int = 400, seed: int = 1):
    return MultilayerPerceptronClassifier(layers=[n_features, hidden, 2], maxIter=iterations,
                                          seed=seed).fit(train)


# ---- Gaussian naive Bayes -----------------------------------------------------------

@dataclass
class GaussianNB:
    """Class priors and per-class normal densities of each feature."""

    n_features: int
    priors: dict[float, float]
    means: dict[float, list[float]]
    variances: dict[float, list[float]]

    def _log_joint(self, x: Column, c: float) -> Column:
        terms = [F.lit(math.log(self.priors[c]))]
        for j in range(self.n_features):
            mu, var = self.means[c][j], self.variances[c][j]
            terms.append(F.lit(-0.5 * math.log(2 * math.pi * var)) - (x[j] - F.lit(mu)) ** 2 / F.lit(2 * var))
        return sum(terms[1:], terms[0])

    def buy_probability(self, test: DataFrame):
        x = vector_to_array("features")
        if 1.0 not in self.priors:
            return test, F.lit(0.0)
        if 0.0 not in self.priors:
            return test, F.lit(1.0)
        scored = test.withColumn("_l1", self._log_joint(x, 1.0)).withColumn("_l0", self._log_joint(x, 0.0))
        return scored, F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("_l0") - F.col("_l1")))


def fit_naive_bayes(train: DataFrame, n_features: int, smoothing: float = 1e-9) -> GaussianNB:
    """Train class shares, per-class means and population variances in one pass,
    plus ``smoothing`` times the largest feature variance."""
    x = vector_to_array("features")
    per_class = train.groupBy("label").agg(
        F.count("*").alias("n"),
        *[F.avg(x[j]).alias(f"m{j}") for j in range(n_features)],
        *[F.var_pop(x[j]).alias(f"v{j}") for j in range(n_features)],
    ).collect()
    overall = train.agg(*[F.var_pop(x[j]).alias(f"v{j}") for j in range(n_features)]).collect()[0]
    eps = smoothing * max((overall[f"v{j}"] or 0.0) for j in range(n_features)) if n_features else 0.0
    total = sum(r.n for r in per_class)
    model = GaussianNB(n_features, {}, {}, {})
    for r in per_class:
        c = float(r.label)
        model.priors[c] = r.n / total
        model.means[c] = [r[f"m{j}"] for j in range(n_features)]
        model.variances[c] = [max((r[f"v{j}"] or 0.0) + eps, 1e-300) for j in range(n_features)]
    return model


# ---- Kernel SVM on random Fourier features ------------------------------------------

@dataclass
class FourierSVM:
    """Linear SVM on random Fourier features approximating ``exp(-gamma |x - y|^2)``."""

    omega: np.ndarray
    phase: np.ndarray
    linear: object

    def lift(self, df: DataFrame) -> DataFrame:
        """Map ``features`` to ``sqrt(2 / D) * cos(omega_k . x + phase_k)`` for each component.

        The weights are one literal array of structs and the map is a pair of
        higher-order array functions, so the plan stays small for any ``D``.
        """
        x = vector_to_array("features")
        d = len(self.phase)
        weights = F.array(*[
            F.struct(F.array(*[F.lit(float(v)) for v in self.omega[k]]).alias("w"),
                     F.lit(float(self.phase[k])).alias("b"))
            for k in range(d)])
        scale = math.sqrt(2.0 / d)
        comps = F.transform(weights, lambda c: F.lit(scale) * F.cos(
            F.aggregate(F.zip_with(c["w"], x, lambda a, b: a * b), c["b"], lambda acc, v: acc + v)))
        return df.withColumn("features", array_to_vector(comps))

    def buy_probability(self, test: DataFrame):
        scored = self.linear.transform(self.lift(test))
        margin = vector_to_array("rawPrediction")[1]
        return scored, F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def fit_svm(train: DataFrame, n_features: int, penalty: float = 1.0, components: int = 300,
            seed: int = 1) -> FourierSVM:
    """``gamma = 1 / (features * variance of all feature values)``; hinge loss with
    ``penalty`` C, i.e. MLlib ``regParam = 1 / (C * n)``."""
    x = vector_to_array("features")
    flat = train.select(F.explode(x).alias("v")).agg(F.var_pop("v").alias("var"), F.count("*").alias("n")).first()
    var = flat.var or 1.0
    gamma = 1.0 / (n_features * var) if var > 0 else 1.0
    rng = np.random.default_rng(seed)
    omega = rng.normal(0.0, math.sqrt(2 * gamma), size=(components, n_features))
    phase = rng.uniform(0.0, 2 * math.pi, size=components)
    model = FourierSVM(omega, phase, None)
    n = train.count()
    model.linear = LinearSVC(regParam=1.0 / (penalty * max(n, 1)), fitIntercept=True, maxIter=500,
                             standardization=False, tol=1e-8).fit(model.lift(train))
    return model


# ---- Exact k nearest neighbours -----------------------------------------------------

#: Points that a cell should have, and how many cells there are at most.
CELL_POINTS, CELLS = 2048, 2048
#: Queries that a cell is compared to in one task, and the distances worked out at once.
TASK_QUERIES, AT_ONCE = 50_000, 1 << 20
NEIGHBOUR = "_n_ticker", "_n_period_end", "_n_label"


@dataclass
class NearestNeighbours:
    train: DataFrame
    n_features: int
    k: int = 5
    seed: int = 1
    stages: Stages | None = None

    def buy_probability(self, test: DataFrame):
        top = knn_join(test, self.train, self.n_features, self.k, self.seed, self.stages)
        share = top.groupBy("ticker", "period_end").agg(F.avg("_n_label").alias("_p"))
        scored = test.join(share, ["ticker", "period_end"], "left")
        return scored, F.coalesce(F.col("_p"), F.lit(0.0))


def fit_knn(train: DataFrame, n_features: int, k: int = 5, stages: Stages | None = None) -> NearestNeighbours:
    return NearestNeighbours(train, n_features, k, stages=stages)


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``x`` to every row of ``y``, but for rounding."""
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * (x @ y.T), 0)


def _nearest_in_cell(queries: pa.Table, points: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest ``points`` of each query that are no farther than its ``limit``."""
    points = points.sort_by([(name, "ascending") for name in NEIGHBOUR[:2]])
    x, y, limit = matrix(queries), matrix(points, "p"), queries.column("limit").to_numpy()
    slack = 1e-10 * ((x * x).sum(1) + (y * y).sum(1).max(initial=0))
    found, step = [], max(1, AT_ONCE // max(len(y), 1))
    for start in range(0, len(x) if len(y) else 0, step):
        part = slice(start, start + step)
        squares, most = _squares(x[part], y), limit[part] ** 2
        if len(y) > k:
            most = np.minimum(most, np.partition(squares, k - 1, axis=1)[:, k - 1])
        query, point = np.nonzero(squares <= (most + 2 * slack[part])[:, None])
        away = np.sqrt(sum((x[start + query, j] - y[point, j]) ** 2 for j in range(x.shape[1])))
        order = np.lexsort((point, away, query))
        query, point, away = query[order], point[order], away[order]
        first = np.arange(len(query)) - np.searchsorted(query, query) < k
        found.append((start + query[first], point[first], away[first]))
    query, point, away = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    near = queries.select(["ticker", "period_end"]).take(query)
    for name in NEIGHBOUR:
        near = near.append_column(name, points.column(name).take(point))
    return near.append_column("_d", pa.array(away))


def knn_join(queries: DataFrame, points: DataFrame, n_features: int, k: int = 5, seed: int = 1, stages: Stages | None = None) -> DataFrame:
    """Exact ``k`` nearest ``points`` of every query by Euclidean distance.

    Ties at the k-th distance go to the smaller ``(ticker, period_end)``.  Each
    point is in the cell of the nearest of some centres, which are points drawn at
    random.  A query is first compared to a cell near it, which limits how far its
    neighbours are.  A cell whose centre is farther away than that limit and the
    cell's own reach holds none of them, so only the others are compared after that.
    """
    stages = stages or Stages(queries.sparkSession, "knn")
    kinds = {f.name: f.dataType.simpleString() for f in queries.schema}
    keys = f"ticker {kinds['ticker']}, period_end {kinds['period_end']}"
    near = f"{keys}, _n_ticker {kinds['ticker']}, _n_period_end {kinds['period_end']}, _n_label double, _d double"
    known = points.select(F.col("ticker").alias("_n_ticker"), F.col("period_end").alias("_n_period_end"), F.col("label").alias("_n_label"), vector_to_array("features").alias("p"))
    n_points, salts = known.count(), max(1, math.ceil(queries.count() / TASK_QUERIES))
    if not n_points:
        return queries.sparkSession.createDataFrame([], near)
    drawn = known.orderBy(row_hash(seed, NEIGHBOUR[:2])).limit(min(CELLS, math.ceil(n_points / CELL_POINTS))).select("p").collect()
    centres = np.array([r.p for r in drawn]).reshape(len(drawn), n_features)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            squares = _squares(matrix(batch, "p"), centres)
            yield pa.record_batch([*batch.columns, pa.array(squares.argmin(1)), pa.array(np.sqrt(squares.min(1)))], [*batch.schema.names, "cell", "away"])

    placed = stages.keep(known.mapInArrow(place, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in known.schema)}, cell long, away double"), "knn_points")
    sizes, reach = np.zeros(len(centres), np.int64), np.zeros(len(centres))
    for cell, size, farthest in placed.groupBy("cell").agg(F.count(F.lit(1)), F.max("away")).collect():
        sizes[cell], reach[cell] = size, farthest
    parts = -(-sizes // (2 * CELL_POINTS))
    part = F.pmod(F.xxhash64(*NEIGHBOUR[:2]), F.array(*map(F.lit, parts.tolist()))[F.col("cell").cast("int")])
    cells = placed.select(*NEIGHBOUR, "p", "cell", part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))

    def compared(rows: DataFrame, first: bool) -> DataFrame:
        def reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x, limit = matrix(batch), batch.column("limit").to_numpy()
                away = np.sqrt(_squares(x, centres))
                if first:
                    query, cell = np.arange(len(x)), np.where(sizes >= k, away, np.inf).argmin(1)
                    part = np.zeros(len(x), np.int64)
                else:
                    slack = 1e-4 * (1 + np.abs(x).max(axis=1, initial=0))
                    query, cell = np.nonzero((away - reach <= (limit + slack)[:, None]) & (sizes > 0))
                    part = np.arange(parts[cell].sum()) - np.repeat(np.cumsum(parts[cell]) - parts[cell], parts[cell])
                    query, cell = np.repeat(query, parts[cell]), np.repeat(cell, parts[cell])
                yield pa.record_batch([*batch.take(pa.array(query)).columns, pa.array(cell), pa.array(part)], [*batch.schema.names, "cell", "part"])

        probes = rows.mapInArrow(reached, f"{keys}, x array<double>, limit double, salt int, cell long, part long")
        group = ["cell", "part", "salt"]
        return probes.groupBy(*group).cogroup(cells.groupBy(*group)).applyInArrow(lambda q, p: _nearest_in_cell(q, p, k), near)

    asked = queries.select("ticker", "period_end", vector_to_array("features").alias("x"), F.lit(math.inf).alias("limit"),
                           F.pmod(F.xxhash64("ticker", "period_end"), F.lit(salts)).cast("int").alias("salt"))
    limits = compared(asked, True).groupBy("ticker", "period_end").agg(F.max("_d").alias("found"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
    asked = asked.join(limits, ["ticker", "period_end"], "left").select("ticker", "period_end", "x", F.coalesce("found", "limit").alias("limit"), "salt")
    place_of = F.row_number().over(Window.partitionBy("ticker", "period_end").orderBy("_d", "_n_ticker", "_n_period_end"))
    return compared(stages.keep(asked, "knn_limits"), False).withColumn("_rn", place_of).where(F.col("_rn") <= k).drop("_rn")
