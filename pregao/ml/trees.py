"""Forests of full trees, grown on samples of any size.

Every tree has a sample of its own.  As long as a node holds more rows than a
task should, its split is sought by Spark over all tasks, for all such nodes of
all trees at once.  The rest of the tree below a small node is grown in one task.

A split is sought among a few features, drawn anew for each node.  It is the best
of all thresholds between two values, or for extremely randomized trees the best of
one random threshold a feature.  Trees are never cut short: a tree that stops at a
least number of rows is the full tree, read only down to nodes with fewer rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregao.operators.sampling import uniform
from pregao.storage import Stages

ROW = ("ticker", "period_end")
#: Rows of a node below which the rest of its tree is grown in one task, which takes about a kilobyte for each.
TASK_ROWS = 250_000
#: Trees that a task grows from one copy of their rows, at most, and the rows that it goes through at once.
TOGETHER, TOGETHER_ROWS = 32, 50_000
#: Trees that one copy of the rows to score goes through.
READ_TOGETHER = 8
#: Chance that a row is drawn at most 0, 1, 2, ... times in a sample as large as all rows.
DRAWN = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]).tolist()

NODE = ["forest", "tree", "path"]
BRANCH = ("forest int, tree int, path string, feature array<int>, threshold array<double>, left array<int>, "
          "rows array<long>, share array<double>, gain array<double>")


@dataclass(frozen=True)
class Growth:
    """How trees are sampled and split.

    ``subset`` features are tried for a split (more than exist: all).  A sample has
    as many rows as there are, drawn with replacement, or with ``bootstrap`` off
    each row once.
    """

    trees: int = 100
    subset: int = 1
    bootstrap: bool = True
    random_thresholds: bool = False
    seed: int = 1


@dataclass
class Forest:
    """Stored trees: the splits of large nodes, level by level, and the branches below them."""

    branches: DataFrame
    upper: list[DataFrame] = field(default_factory=list)
    min_split: int = 2

    def save(self, folder: str) -> None:
        """Store the forest in a new ``folder``."""
        for level, splits in enumerate(self.upper):
            splits.write.parquet(f"{folder}/splits-{level}")
        self.branches.write.parquet(f"{folder}/branches")
        settings = self.branches.sparkSession.range(1).select(F.lit(self.min_split).alias("min_split"), F.lit(len(self.upper)).alias("levels"))
        settings.write.parquet(f"{folder}/settings")

    @staticmethod
    def load(spark: SparkSession, folder: str) -> Forest:
        settings = spark.read.parquet(f"{folder}/settings").first()
        upper = [spark.read.parquet(f"{folder}/splits-{level}") for level in range(settings.levels)]
        return Forest(spark.read.parquet(f"{folder}/branches"), upper, settings.min_split)

    def buy_probability(self, rows: DataFrame) -> tuple[DataFrame, Column]:
        """``rows`` with the mean share of buys over all trees."""
        mean = votes(self, rows.withColumn("forest", F.lit(0)), [self.min_split]).groupBy(*ROW).agg(F.avg(F.col("shares")[0]).alias("_share"))
        return rows.join(mean, list(ROW), "left"), F.coalesce("_share", F.lit(0.0))


# ---- samples ---------------------------------------------------------------------------

def samples(rows: DataFrame, growth: Growth, together: int = 1) -> DataFrame:
    """The rows of the samples of ``together`` trees from ``tree`` on; ``y`` is 1 for a buy.

    ``w`` holds the times that a row was drawn for each of these trees.
    """
    each = rows.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(growth.trees - 1), F.lit(together))))
    if growth.bootstrap:
        chances = [uniform(growth.seed, [F.col("tree") + i, *ROW]) for i in range(together)]
        each = each.withColumn("w", F.array(*(sum(((chance >= c).cast("tinyint") for c in DRAWN[1:]), (chance >= DRAWN[0]).cast("tinyint")) for chance in chances)))
    else:
        each = each.withColumn("w", F.array_repeat(F.lit(1).cast("tinyint"), together))
    return each.select("forest", "subset", "tree", F.lit("").alias("path"), vector_to_array("features").alias("x"), F.col("label").alias("y"), "w")


# ---- a branch, in one task -------------------------------------------------------------

def by_value(x: np.ndarray) -> np.ndarray:
    """The rows in the order of each feature."""
    return np.argsort(x.T, axis=1, kind="stable")


def grow_branch(x: np.ndarray, y: np.ndarray, w: np.ndarray, subset: int, random_thresholds: bool, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """A full tree as arrays over its nodes, level by level, grown on the rows of positive weight ``w``.

    ``left`` is the place of a node's left child, with the right one behind it, and 0
    for a leaf.  ``gain`` is how much a split lowers the weighted Gini impurity.
    """
    return grow_together(x, y, w[:, None], subset, random_thresholds, [rng], None if random_thresholds else by_value(x))[0]


def grow_together(x: np.ndarray, y: np.ndarray, w: np.ndarray, subset: int, random_thresholds: bool, rngs: Sequence[np.random.Generator],
                  order: np.ndarray | None) -> list[dict[str, np.ndarray]]:
    """A tree as of :func:`grow_branch` for each column of ``w``, grown level by level side by side.

    ``order`` is :func:`by_value` of ``x``; random thresholds need none.  The rows stay in
    the order of each feature within their node, as a level takes the left children of
    all nodes first and then the right ones.  ``place`` is where a node stands among
    those of its level in the result, which go by tree.
    """
    trees, columns, y = len(rngs), np.ascontiguousarray(np.tile(x.T, len(rngs))), np.tile(y, len(rngs))
    n_rows, w, best_splits = columns.shape[1], w.T.ravel().astype(float), _random_splits if random_thresholds else _best_splits
    order = np.arange(len(x))[None] if order is None else order
    order = np.concatenate([order + i * len(x) for i in range(trees)], axis=1)
    order = _chosen(order, w[order] > 0)
    buys, side, child = w * y, np.zeros(n_rows, np.int8), order[0] // max(len(x), 1)
    weights, levels, place, tree = w + 1j * buys, [], np.arange(trees), np.arange(trees)
    sizes = np.bincount(child, minlength=trees)
    total = np.bincount(child, w[order[0]], trees) + 1j * np.bincount(child, buys[order[0]], trees)
    order = _chosen(order, ((total.imag > 0) & (total.imag < total.real))[order // max(len(x), 1)])
    while len(place):
        mixed = (total.imag > 0) & (total.imag < total.real)
        draws = [rng.random((1 + random_thresholds, len(columns), n)) for rng, n in zip(rngs, np.bincount(tree, minlength=trees), strict=True)]
        draws = np.concatenate(draws, axis=2)[:, :, place[mixed]]
        level = {"feature": np.full(len(place), -1), "threshold": np.zeros(len(place)), "left": np.full(len(place), -1),
                 "rows": sizes, "share": total.imag / np.maximum(total.real, 1), "gain": np.zeros(len(place)), "tree": tree}
        levels.append((np.argsort(place), level))
        if not mixed.any():
            break
        feature, threshold, gain = best_splits(columns, weights, order, sizes[mixed], total[mixed], subset, draws)
        split = feature >= 0
        nodes, number = np.flatnonzero(mixed)[split], np.where(split, np.cumsum(split) - 1, -1)
        is_split = np.zeros(len(place), np.int64)
        is_split[place[nodes]] = 1
        left = 2 * (np.cumsum(is_split) - 1)[place[nodes]]
        for name, values in (("feature", feature[split]), ("threshold", threshold[split]), ("gain", gain[split]), ("left", left)):
            level[name][nodes] = values

        at, rows = np.repeat(np.arange(len(split)), sizes[mixed]), order[0]
        child = number[at] + len(nodes) * (columns.take(feature[at] * n_rows + rows, mode="wrap") > threshold[at])
        stays = split[at]
        moved, child = rows[stays], child[stays]
        sizes = np.bincount(child, minlength=2 * len(nodes))
        total = np.bincount(child, w[moved], 2 * len(nodes)) + 1j * np.bincount(child, buys[moved], 2 * len(nodes))
        side[rows] = 0
        side[moved] = ((total.imag > 0) & (total.imag < total.real))[child] * (1 + (child >= len(nodes)))
        sides = side[order]
        order = np.concatenate([_chosen(order, sides == 1), _chosen(order, sides == 2)], axis=1)
        place, tree = np.concatenate([left, left + 1]), np.tile(tree[nodes], 2)
    return _by_tree(levels, trees)


def _by_tree(levels: list[tuple[np.ndarray, dict[str, np.ndarray]]], trees: int) -> list[dict[str, np.ndarray]]:
    """The nodes of each tree, with ``left`` counted in the tree and not in the next level."""
    nodes = {name: np.concatenate([level[name][at] for at, level in levels]) for name in [*KINDS, "tree"]}
    following = np.repeat(np.cumsum([len(at) for at, _ in levels]), [len(at) for at, _ in levels])
    order = np.argsort(nodes["tree"], kind="stable")
    ends = np.cumsum(np.bincount(nodes["tree"], minlength=trees))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order)) - np.append(0, ends)[nodes["tree"][order]]
    inner = nodes["left"] >= 0
    nodes["left"] = np.where(inner, place[np.where(inner, nodes["left"] + following, 0)], 0)
    return [{name: nodes[name][part] for name in KINDS} for part in np.split(order, ends[:-1])]


def _chosen(order: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The entries of ``order`` in ``which``, as many in each row."""
    return order.ravel()[np.flatnonzero(which)].reshape(len(order), -1)


def _removed(left: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Half the impurity that splits remove, by the weights (buys: imaginary parts) on the left and in all."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.maximum(left.imag**2 / left.real + (whole.imag - left.imag) ** 2 / (whole.real - left.real) - whole.imag**2 / whole.real, 0)


def _best_splits(columns: np.ndarray, weights: np.ndarray, order: np.ndarray, sizes: np.ndarray, total: np.ndarray, subset: int, draws: np.ndarray):
    """Feature (-1: none), threshold and gain of the best split of each node, among a few features drawn by ``draws``.

    ``order`` has the rows by node and value, for each feature.  ``weights`` and ``total``
    are those of rows and nodes, with the weights of buys as imaginary parts.
    """
    nodes, n_rows = np.arange(len(sizes)), order.shape[1]
    best, feature, threshold = np.full(len(sizes), -1.0), np.full(len(sizes), -1), np.zeros(len(sizes))
    start, at, everywhere = np.cumsum(sizes) - sizes, np.repeat(nodes, sizes), np.arange(n_rows)
    low, high = (np.take_along_axis(columns, order[:, ends], axis=1) for ends in (start, start + sizes - 1))
    for tried in np.argsort(np.where(low < high, draws[-1], 2), axis=0)[:subset]:
        rows = order.take((tried * n_rows)[at] + everywhere)
        value, so_far = columns.take((tried * columns.shape[1])[at] + rows), np.cumsum(weights[rows])
        between = value[:-1] < value[1:]
        between[start[1:] - 1] = False
        places = np.flatnonzero(between)
        node = at[places]
        gain = _removed(so_far[places] - np.append(0, so_far)[start][node], total[node])
        most = np.full(len(sizes), -1.0)
        np.maximum.at(most, node, gain)
        better = np.flatnonzero(gain == np.where(most > best, most, -1)[node])[::-1]
        node, places = node[better], places[better]
        below, above = value[places], value[places + 1]
        feature[node], threshold[node] = tried[node], np.minimum(below + (above - below) / 2, np.nextafter(above, below))
        best = np.maximum(best, most)
    return feature, threshold, 2 * best


def _random_splits(columns: np.ndarray, weights: np.ndarray, order: np.ndarray, sizes: np.ndarray, total: np.ndarray, subset: int, draws: np.ndarray):
    """Like :func:`_best_splits`, with one random threshold a feature and the rows in any order within their node."""
    best, feature, threshold = np.full(len(sizes), -1.0), np.full(len(sizes), -1), np.zeros(len(sizes))
    waiting, tries, rows = np.arange(len(sizes)), np.zeros(len(sizes), np.int64), order[0]
    for tried in np.argsort(draws[-1], axis=0):
        tried, size = tried[waiting], sizes[waiting]
        start, at = np.cumsum(size) - size, np.repeat(np.arange(len(size)), size)
        value = columns.take((tried * columns.shape[1])[at] + rows)
        low, high = np.minimum.reduceat(value, start), np.maximum.reduceat(value, start)
        cut = low + draws[0][tried, waiting] * (high - low)
        left = np.add.reduceat(weights[rows] * (value <= cut[at]), start)
        gain = np.where(cut < high, _removed(left, total[waiting]), -1)
        better = gain > best[waiting]
        node = waiting[better]
        best[node], feature[node], threshold[node] = gain[better], tried[better], cut[better]
        tries[waiting] += low < high
        more = tries[waiting] < subset
        if not more.any():
            break
        waiting, rows = waiting[more], rows[more[at]]
    return feature, threshold, 2 * best


def matrix(rows: pa.Table | pa.RecordBatch, column: str = "x") -> np.ndarray:
    """The features of some rows."""
    lists = rows.column(column)
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1 if len(rows) else 0)


def _branches(sampled: DataFrame, growth: Growth) -> DataFrame:
    """The branches below each node of ``sampled``, one for each tree that ``w`` has a place for."""

    def grow(rows: pa.Table) -> pa.Table:
        forest, tree, path, subset = (rows.column(name)[0].as_py() for name in ("forest", "tree", "path", "subset"))
        x, y = matrix(rows), rows.column("y").to_numpy()
        w = rows.column("w").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)[:, :growth.trees - tree]
        drawn, order = np.flatnonzero(w.any(axis=0)), None if growth.random_thresholds else by_value(x)
        grown, step = [], max(1, TOGETHER_ROWS // len(rows))
        for some in np.split(drawn, range(step, len(drawn), step)):
            rngs = [np.random.default_rng([growth.seed, tree + i, *path.encode()]) for i in some.tolist()]
            grown += grow_together(x, y, w[:, some], subset, growth.random_thresholds, rngs, order)
        return pa.table({"forest": pa.array([forest] * len(drawn), pa.int32()), "tree": pa.array(tree + drawn, pa.int32()), "path": pa.array([path] * len(drawn), pa.string()),
                         **{name: pa.array([branch[name] for branch in grown], pa.list_(kind)) for name, kind in KINDS.items()}})

    return sampled.groupBy(*NODE).applyInArrow(grow, BRANCH)


KINDS = {"feature": pa.int32(), "threshold": pa.float64(), "left": pa.int32(), "rows": pa.int64(), "share": pa.float64(), "gain": pa.float64()}


# ---- large nodes, over all tasks -------------------------------------------------------

def _running(cells: DataFrame, stages: Stages, name: str) -> DataFrame:
    """``cells`` with the totals of ``w`` and ``wy`` up to their value, within node and feature.

    The cells are sorted over all tasks.  Each task adds up its own part, and what
    earlier parts hold comes from their totals.
    """
    group = [*NODE, "feature"]
    placed = stages.keep(cells.orderBy(*group, "v").withColumn("part", F.spark_partition_id()), name)
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(*group, "part").agg(F.sum("w").alias("sw"), F.sum("wy").alias("swy"))
    before = totals.select(*group, "part", *(F.coalesce(F.sum(c).over(earlier), F.lit(0.0)).alias(f"before_{c}") for c in ("sw", "swy")))
    own = Window.partitionBy("part", *group).orderBy("v")
    return placed.join(before, [*group, "part"]).select(
        *group, "v", (F.col("before_sw") + F.sum("w").over(own)).alias("w_left"), (F.col("before_swy") + F.sum("wy").over(own)).alias("y_left"))


def split_large(rows: DataFrame, totals: DataFrame, growth: Growth, stages: Stages, name: str) -> DataFrame:
    """``feature``, ``threshold``, ``rows``, ``share`` and ``gain`` of the nodes in ``totals``; no feature for a leaf."""
    group, number = [*NODE, "feature"], lambda salt: uniform(growth.seed + salt, group)
    cells = (rows.join(totals.select(*NODE), NODE).select(*NODE, "subset", F.posexplode("x").alias("feature", "v"), "y", "w")
             .groupBy(*group, "subset", "v").agg(F.sum("w").alias("w"), F.sum(F.col("w") * F.col("y")).alias("wy")))
    cells = stages.keep(cells, f"{name}_cells")
    ranges = cells.groupBy(*group, "subset").agg(F.min("v").alias("low"), F.max("v").alias("high")).where("low < high")
    draw = Window.partitionBy(*NODE).orderBy(number(0), "feature")
    tried = ranges.withColumn("draw", F.row_number().over(draw)).where("draw <= subset").withColumn(
        "cut", F.col("low") + number(1) * (F.col("high") - F.col("low")))
    cells = cells.drop("subset").join(tried.select(*group, "draw", "low", "high", "cut"), group)
    if growth.random_thresholds:
        sides = cells.where("v <= cut").groupBy(*group, "draw", F.col("cut").alias("v")).agg(F.sum("w").alias("w_left"), F.sum("wy").alias("y_left"))
    else:
        sides = _running(cells, stages, f"{name}_sorted").join(tried.select(*group, "draw", "high"), group).where("v < high")
    mixed = totals.where("buys > 0 and buys < weight")
    gain = (F.col("y_left") ** 2 / F.col("w_left") + (F.col("buys") - F.col("y_left")) ** 2 / (F.col("weight") - F.col("w_left"))
            - F.col("buys") ** 2 / F.col("weight"))
    best = sides.join(mixed, NODE).groupBy(*NODE).agg(F.max(F.struct(
        gain.alias("gain"), (-F.col("draw")).alias("draw"), (-F.col("v")).alias("v"), "feature")).alias("best"))
    best = best.select(*NODE, F.col("best.feature").alias("feature"), (-F.col("best.v")).alias("below"), (2 * F.col("best.gain")).alias("gain"))
    above = cells.join(best.select(*group, "below"), group).where("v > below").groupBy(*NODE).agg(F.min("v").alias("above"))
    middle = F.col("below") if growth.random_thresholds else F.col("below") + (F.col("above") - F.col("below")) / 2
    return totals.join(best.join(above, NODE), NODE, "left").select(
        *NODE, "feature", middle.alias("threshold"), "rows", (F.col("buys") / F.col("weight")).alias("share"), "gain")


def _descend(rows: DataFrame, splits: DataFrame) -> DataFrame:
    """``rows`` with the ``path`` below ``splits``, and the ``share`` of the leaf where they end there."""
    below = F.when(F.col("x")[F.col("feature")] <= F.col("threshold"), "0").otherwise("1")
    return rows.join(splits.select(*NODE, "feature", "threshold", "share", F.lit(True).alias("large")), NODE, "left").withColumn(
        "path", F.when(F.col("feature").isNotNull(), F.concat("path", below)).otherwise(F.col("path"))).withColumn(
        "ended", F.when(F.col("large") & F.col("feature").isNull(), F.col("share"))).drop("feature", "threshold", "share", "large")


# ---- forests ---------------------------------------------------------------------------

def grow_forests(rows: DataFrame, growth: Growth, stages: Stages, name: str = "forest", task_rows: int = TASK_ROWS) -> Forest:
    """Forests on ``rows`` of ``forest``, ``subset`` (features tried for a split), row key, ``features`` and ``label``."""
    held = rows.groupBy("forest").count().agg(F.count(F.lit(1)).alias("forests"), F.max("count").alias("largest")).first()
    if (held.largest or 0) <= task_rows:
        tasks = 4 * rows.sparkSession.sparkContext.defaultParallelism
        together = max(1, min(math.ceil(held.forests * growth.trees / tasks), TOGETHER))
        groups = max(1, held.forests * math.ceil(growth.trees / together))
        return Forest(stages.keep(_branches(samples(rows, growth, together).repartition(min(groups, tasks), *NODE), growth), f"{name}_branches"))
    sampled, upper = samples(rows, growth).withColumn("w", F.col("w")[0].cast("double")).where("w > 0"), []
    while True:
        sampled = stages.keep(sampled, f"{name}_rows_{len(upper)}")
        totals = sampled.groupBy(*NODE).agg(F.count(F.lit(1)).alias("rows"), F.sum("w").alias("weight"), F.sum(F.col("w") * F.col("y")).alias("buys"))
        large = stages.keep(totals.where(F.col("rows") > task_rows), f"{name}_large_{len(upper)}")
        if large.isEmpty():
            break
        upper.append(stages.keep(split_large(sampled, large, growth, stages, f"{name}_{len(upper)}"), f"{name}_splits_{len(upper)}"))
        sampled = _descend(sampled, upper[-1]).where("ended is null").drop("ended")
    return Forest(stages.keep(_branches(sampled.withColumn("w", F.array(F.col("w").cast("tinyint"))), growth), f"{name}_branches"), upper)


def fit_forest(train: DataFrame, growth: Growth, stages: Stages, **settings) -> Forest:
    """One forest on the row key, ``features`` and ``label`` of ``train``."""
    return grow_forests(train.select(F.lit(0).alias("forest"), F.lit(growth.subset).alias("subset"), *ROW, "features", "label"), growth, stages, **settings)


def votes(forest: Forest, rows: DataFrame, min_splits: Sequence[int], task_rows: int = TASK_ROWS) -> DataFrame:
    """``shares`` of buys where each row of a ``forest`` ends in each ``tree``, if nodes split from each of ``min_splits`` rows on.

    Below the splits of large nodes the rows differ from tree to tree.  Without these,
    one copy of the rows goes through several trees, those of a ``batch``.
    """
    at, ended, together = rows.select("forest", *ROW, vector_to_array("features").alias("x")), [], 1 if forest.upper else READ_TOGETHER
    batch = F.floor(F.col("tree") / together).cast("int").alias("batch")
    trees = forest.branches.select("forest", "tree")
    for splits in forest.upper:
        trees = trees.unionByName(splits.select("forest", "tree"))
    at = at.join(trees.select("forest", batch).distinct(), "forest").withColumn("path", F.lit(""))
    for splits in forest.upper:
        at = _descend(at.withColumn("tree", F.col("batch")), splits)
        ended.append(at.where("ended is not null").select("forest", *ROW, "tree", F.array_repeat("ended", len(min_splits)).alias("shares")))
        at = at.where("ended is null").drop("ended", "tree")
    salts = max(1, math.ceil(rows.count() / task_rows))
    at = at.withColumn("salt", F.pmod(F.xxhash64(*ROW), F.lit(salts)).cast("int"))
    branches = forest.branches.select("*", batch).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))

    def read(reached: pa.Table, branch: pa.Table) -> pa.Table:
        reached = reached if len(branch) else reached.slice(0, 0)
        x = matrix(reached) if len(reached) else np.zeros((0, 1))
        shares = [ends(x, {name: branch.column(name)[i].values.to_numpy() for name in KINDS}, min_splits) for i in range(len(branch))]
        flat = pa.array(np.stack(shares, axis=1).ravel() if shares else [], pa.float64())
        lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, len(min_splits), np.int32), flat)
        each = pa.ListArray.from_arrays(np.arange(len(reached) + 1, dtype=np.int32) * len(branch), lists)
        trees = pa.ListArray.from_arrays(np.arange(len(reached) + 1, dtype=np.int32) * len(branch), pa.array(np.tile(branch.column("tree").to_numpy(), len(reached)), pa.int32()))
        return reached.select(["forest", *ROW]).append_column("trees", trees).append_column("shares", each)

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = f"forest int, {', '.join(f'{c} {kinds[c]}' for c in ROW)}, trees array<int>, shares array<array<double>>"
    group = ["forest", "path", "batch", "salt"]
    found = at.groupBy(*group).cogroup(branches.groupBy(*group)).applyInArrow(read, schema)
    found = found.select("forest", *ROW, "trees", F.posexplode("shares").alias("place", "shares")).select("forest", *ROW, F.col("trees")[F.col("place")].alias("tree"), "shares")
    for part in ended:
        found = found.unionByName(part)
    return found


def ends(x: np.ndarray, nodes: dict[str, np.ndarray], min_splits: Sequence[int]) -> np.ndarray:
    """Share of buys where each row stops in a branch, if nodes split from each of ``min_splits`` rows on."""
    shares, stops = np.empty((len(x), len(min_splits))), np.where(nodes["left"] == 0, 0, nodes["rows"])
    at = np.zeros(len(x), np.int64)
    for k in np.argsort(min_splits)[::-1].tolist():
        # A node that splits from more rows on is reached on the way to those that split from fewer.
        walking = np.flatnonzero(stops[at] >= max(min_splits[k], 1))
        while len(walking):
            here = at[walking]
            at[walking] = nodes["left"][here] + (x[walking, nodes["feature"][here]] > nodes["threshold"][here])
            walking = walking[stops[at[walking]] >= max(min_splits[k], 1)]
        shares[:, k] = nodes["share"][at]
    return shares


def gains(forest: Forest) -> DataFrame:
    """Share of each ``feature`` in the impurity that a tree's splits remove, as a mean over the trees."""
    each = forest.branches.select("forest", "tree", F.explode(F.arrays_zip("feature", "gain")).alias("s")).select("forest", "tree", "s.feature", "s.gain")
    for splits in forest.upper:
        each = each.unionByName(splits.select("forest", "tree", "feature", "gain"))
    each = each.where("feature >= 0").groupBy("forest", "tree", "feature").agg(F.sum("gain").alias("gain"))
    whole = F.sum("gain").over(Window.partitionBy("forest", "tree"))
    shares = each.withColumn("share", F.try_divide("gain", whole)).groupBy("feature").agg(F.sum("share").alias("share"))
    return shares.withColumn("importance", F.try_divide("share", F.sum("share").over(Window.partitionBy()))).select("feature", "importance")
