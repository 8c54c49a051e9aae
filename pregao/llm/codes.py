"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

Components become integers first, so that all distances are exact.  A batch of
vectors has few different integers in each dimension; their squared differences
to all codebook entries are tabulated once, and the distance of a part is a sum
of looked-up rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregao.llm.batches import map_arrays
from pregao.llm.shared import written

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: A component becomes this many times its value, rounded down, and at most ``LARGEST`` in size.
SCALE, LARGEST = 256, 1 << 26
#: Vectors that a task compares with the codebooks at a time.
TOGETHER = 4096


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def integers(vector: Column, length: int) -> Column:
    """The components as integers, with zeros up to ``length``."""
    scaled = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    return F.concat(scaled, F.array_repeat(F.lit(0).cast("long"), length - F.size(vector)))


def nearest(values: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest codebook entry for each part of each row, and its squared distance.

    ``codebooks`` holds part, entry and component.  The first of equally near entries counts.
    """
    n_parts, n_entries, width = codebooks.shape
    codes, errors = np.empty((2, len(values), n_parts), np.int64)
    for part in range(n_parts):
        distance = np.zeros((len(values), n_entries), np.int64)
        for place in range(width):
            known, code = np.unique(values[:, part * width + place], return_inverse=True)
            table = (known[:, None] - codebooks[part, :, place]) ** 2
            distance += table[code]
        codes[:, part] = distance.argmin(axis=1)
        errors[:, part] = distance.min(axis=1)
    return codes, errors


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of a few vectors with their ``values`` as a matrix."""
    for batch in batches:
        for at in range(0, len(batch), TOGETHER):
            part = batch.slice(at, TOGETHER)
            yield part, part.column("values").flatten().to_numpy().reshape(len(part), -1)


def moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """``codebooks`` with each entry at the mean, rounded down, of the parts that are nearest to it; unused ones stay."""
    n_parts, n_entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        sums, counts = np.zeros((n_parts * n_entries, width), np.int64), np.zeros(n_parts * n_entries, np.int64)
        for _, values in matrices(batches):
            at = (nearest(values, codebooks)[0] + np.arange(n_parts) * n_entries).ravel()
            np.add.at(sums, at, values.reshape(-1, width))
            counts += np.bincount(at, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield {"entry": used, "n": counts[used], "sums": list(sums[used])}

    added = map_arrays(vectors.select("values"), "entry long, n long, sums array<long>", add)
    totals = added.groupBy("entry").agg(F.sum("n").alias("n"), *(F.sum(F.col("sums")[i]).alias(f"sum_{i}") for i in range(width)))
    after = codebooks.copy().reshape(-1, width)
    for entry, n, *sums in totals.collect():
        after[entry] = [total // n for total in sums]
    return after.reshape(codebooks.shape)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks that start at the vectors with the smallest keys and move towards the middle of what is near them."""
    first = np.array([row["values"] for row in vectors.orderBy(F.col("key").asc_nulls_last(), "values").limit(entries).collect()], np.int64)
    codebooks = first.reshape(len(first), parts, -1 if len(first) else 0).swapaxes(0, 1)
    for _ in range(rounds if len(first) else 0):
        codebooks = moved(vectors, codebooks)
    return codebooks


def compress(table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """A code of ``parts`` bytes for every vector, and what it loses.

    Returns ``key``, ``label``, ``code`` (two hexadecimal digits a part), ``error``
    (squared distance between the integers and the coded entries), ``label_error``
    (errors of all vectors with that label, null being one too) and
    ``codebooks_sha256``.  At most 256 ``entries`` fit into a code.

    Vectors that are null or hold anything but finite numbers have no row.  Shorter
    vectors than the longest are filled up with zeros, as are all to a multiple of
    ``parts``.  Components beyond 262,144 in size count as that.  Rows with equal
    keys are coded each for itself.
    """
    whole = table.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector")).where(usable(F.col("vector")))
    longest = whole.agg(F.max(F.size("vector"))).first()[0] or 1
    vectors = written(whole.select("key", "label", integers(F.col("vector"), -(-longest // parts) * parts).alias("values")), "vector-codes")
    codebooks = fit_codebooks(vectors, parts, entries, rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch, values in matrices(batches):
            codes, errors = nearest(values, codebooks)
            yield {"key": batch.column("key"), "label": batch.column("label"),
                   "code": [row.tobytes().hex() for row in codes.astype(np.uint8)], "error": errors.sum(axis=1)}

    kinds = vectors.select("key", "label").schema
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kinds), "code string, error long"])
    coded = written(map_arrays(vectors, schema, encode), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("key").alias(key), F.col("label").alias(label), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
