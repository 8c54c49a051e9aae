"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random, by sign flips and fast Hadamard transforms, and
hashed to the axis it then lies closest to (Andoni et al., "Practical and
Optimal LSH for Angular Distance").  Several such hashes name a bucket of a
table; the second closest axis of each names further buckets to look in.
Vectors that share a bucket are compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.batches import list_udf, map_groups
from pregao.llm.buckets import ALONE, FIRST, SECOND, cells
from pregao.llm.components import connected_components, join_groups
from pregao.llm.shared import written

THRESHOLD = 0.95
TABLES = 10
ROTATIONS = 3
SEED = 17
#: Vectors of a bucket compared in one place, and how many of them at a time.
MOST, ROWS = 2048, 256


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Each row times the Hadamard matrix of its size, a power of two."""
    step = 1
    while step < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), -1)
        step *= 2
    return rows / math.sqrt(rows.shape[1])


def buckets(vectors: np.ndarray, hashes: int, tables: int = TABLES) -> np.ndarray:
    """For each vector and table its own bucket and one more for each hash, as 64-bit keys."""
    size = 1 << max(1, vectors.shape[1] - 1).bit_length()
    padded = np.zeros((len(vectors), size))
    padded[:, :vectors.shape[1]] = vectors
    rng, rows, keys = np.random.default_rng(SEED), np.arange(len(vectors)), []
    for table in range(tables):
        nearest, second = [], []
        for _ in range(hashes):
            turned = padded
            for _ in range(ROTATIONS):
                turned = hadamard(turned * rng.choice([-1.0, 1.0], size))
            far = np.abs(turned)
            for found in (nearest, second):
                axis = far.argmax(1)
                found.append(2 * axis + (turned[rows, axis] < 0))
                far[rows, axis] = -1
        for changed in range(-1, hashes):
            key = np.full(len(vectors), table * 1_000_003 + vectors.shape[1], np.uint64)
            for k in range(hashes):
                axis = second[k] if k == changed else nearest[k]
                key = (key ^ (key >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + axis.astype(np.uint64)
            keys.append(key.view(np.int64))
    return np.stack(keys, axis=1)


def _unit(vector: list | None) -> np.ndarray | None:
    """The vector at length one; none if it is null, zero or not all finite."""
    if not vector or None in vector:
        return None
    values = np.array(vector, np.float64)
    largest = np.abs(values).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    values = values / largest
    return values / np.linalg.norm(values)


def _hashed(hashes: int):
    def hashed(vectors: list) -> list:
        units = [_unit(v) for v in vectors]
        results: list = [None] * len(units)
        by_size: dict[int, list[int]] = {}
        for i, unit in enumerate(units):
            if unit is not None:
                by_size.setdefault(len(unit), []).append(i)
        for rows in by_size.values():
            for i, keys in zip(rows, buckets(np.stack([units[r] for r in rows]), hashes), strict=True):
                results[i] = units[i].tobytes(), keys.tolist(), keys.tobytes()
        return results

    return hashed


def _compare(threshold: float):
    def compare(rows: dict[str, np.ndarray]) -> dict:
        """Links of each vector with others, each counted in one bucket only, and whom they hold together."""
        ids, copies, side = rows["id"], rows["copies"], rows["side"]
        links, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
        edges = np.flatnonzero(np.diff(rows["cell"], prepend=rows["cell"][0] - 1, append=rows["cell"][-1] - 1))
        for start, end in zip(edges, edges[1:], strict=False):
            own = np.arange(start, end)
            first = own[side[own] != SECOND]
            second = own[side[own] != FIRST]
            units = lambda at: np.frombuffer(b"".join(rows["unit"][at]), np.float64).reshape(len(at), -1)
            keys = np.frombuffer(b"".join(rows["keys"][own]), np.int64).reshape(len(own), TABLES, -1)
            other = units(second)
            for part in np.split(first, range(ROWS, len(first), ROWS)):
                a, b = np.nonzero(units(part) @ other.T >= threshold)
                a, b = part[a], second[b]
                if side[start] == ALONE:
                    a, b = a[a < b], b[a < b]
                bucket = rows["tree"][start]
                for some in np.split(np.arange(len(a)), range(1 << 15, len(a), 1 << 15)):
                    lowest = np.full(len(some), np.iinfo(np.int64).max)
                    for table in range(TABLES):
                        x, y = keys[a[some] - start, table], keys[b[some] - start, table]
                        shared = (x[:, :, None] == y[:, None, :]).any(2)
                        lowest = np.minimum(lowest, np.where(shared, x, np.iinfo(np.int64).max).min(1))
                    x, y = a[some][lowest == bucket], b[some][lowest == bucket]
                    np.add.at(links, x, copies[y])
                    np.add.at(links, y, copies[x])
                    roots = join_groups(roots, x, y)
        linked = links > 0
        return {"id": ids[linked], "links": links[linked], "root": ids[roots[linked]]}

    return compare


def linked_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding",
                   threshold: float = THRESHOLD) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Two vectors are linked if their cosine is ``threshold`` or more and they
    share a bucket, as nearly all such pairs do.  Equal vectors are settled by
    grouping.  ``component_id`` is the smallest key reachable by links, and the
    vector that has it is kept.  Vectors that are null, empty, zero, or have
    null or non-finite parts are linked with nothing, nor are vectors of
    different sizes with each other.  Rows without a key are not compared.
    Repeated rows are returned each and count as copies of each other.
    """
    stored = table.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    classes = stored.where("key is not null and vector is not null").groupBy("vector").agg(
        F.min("key").alias("id"), F.count(F.lit(1)).alias("copies"))
    size = F.greatest(F.lit(2), F.size("vector"))
    rows = classes.agg(F.count(F.lit(1)), F.avg(size)).first()
    hashes = max(1, math.ceil(math.log(max(2, rows[0])) / math.log(2 * (rows[1] or 2))))
    hashed = list_udf(_hashed(hashes), "struct<unit: binary, trees: array<bigint>, keys: binary>")
    classes = written(classes.withColumn("hashed", hashed(F.col("vector"))).select("vector", "id", "copies", "hashed.*"), "vectors")
    usable = classes.where("unit is not null")
    met = cells(usable.select("id", F.explode("trees").alias("tree")), "tree", "id", MOST)
    compared = map_groups(met.join(usable.select("id", "copies", "unit", "keys"), "id"), "cell",
                          "id long, links long, root long", _compare(threshold))
    found = written(compared, "vectors")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (classes.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
             .select(F.col("vector").alias("same"), F.when(F.col("unit").isNotNull(), F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                     .otherwise(0).alias("n_links"),
                     F.when(F.col("unit").isNotNull(), F.coalesce("component", "id")).alias("component")))
    component = F.coalesce("component", "key")
    return stored.join(known, (F.col("vector") == F.col("same")) & F.col("key").isNotNull(), "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("key") == component, F.lit(False)).alias("kept"))
