"""Exact copies, vector codes and resampling, against plain versions of each."""

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pregao.llm import codes, copies, resampling


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


TEXTS = ["One text", "one TEXT", None, "", " ", "ÀB", "àb", "Àb", "İx", "long " * 200_000, "LONG " * 200_000] + ["hot copy"] * 60 + ["tail\n"]


def as_docs(spark, texts):
    rows = [(i, t, "k", "c", True) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, content string, kept boolean").repartition(5)


@pytest.mark.parametrize("digest", [copies.sha256, lambda content: F.substring(content, 1, 1)])
def test_equal_texts_share_their_largest_key(spark, digest):
    got = {r.doc_id: r for r in copies.exact_copies(as_docs(spark, TEXTS), digest=digest).collect()}
    groups = collections.defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[small(text)].append(i)
    assert len(got) == len(TEXTS)
    for ids in groups.values():
        assert {(got[i].keep_id, got[i].group_size, got[i].kept) for i in ids} <= {(max(ids), len(ids), True), (max(ids), len(ids), False)}
        assert [i for i in ids if got[i].kept] == [max(ids)]


def test_copies_without_a_key_go_if_another_has_one(spark):
    docs = spark.createDataFrame([(None, "a"), (3, "A"), (None, "b"), (5, "c"), (5, "c")], "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in copies.exact_copies(docs).collect())
    assert got == [("3", "3", 2, True), ("5", "5", 2, True), ("5", "5", 2, True), ("None", "3", 2, False), ("None", "None", 1, True)]
    assert copies.exact_copies(docs.where("false")).count() == 0


def test_few_digests_are_hot(spark):
    keys = spark.createDataFrame([(i, str(i % 40) if i % 3 else "hot") for i in range(3000)], "key long, digest string")
    assert [tuple(r) for r in copies.hot_digests(keys, part=10).collect()] == [("hot", 4)]


def plain_codes(x, parts, entries, rounds):
    ints = np.floor(x * 256).astype(int).reshape(len(x), parts, -1)
    books = ints[:entries].copy()
    near = lambda: ((ints[:, None] - books[None]) ** 2).sum(-1)
    for _ in range(rounds):
        at = near().argmin(1)
        for part in range(parts):
            for entry in set(at[:, part]):
                members = ints[at[:, part] == entry, part]
                books[entry, part] = members.sum(0) // len(members)
    return near().argmin(1), near().min(1).sum(1), books.swapaxes(0, 1)


def test_vector_codes_equal_plain_assignment(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(400, 8)), 1)
    x[50:60] = x[0]
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] * 8]
    rows = [(i, v, None if i % 3 == 0 else i % 5, "x") for i, v in enumerate([*x.tolist(), *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, values string").repartition(4)
    got = codes.compress(table, parts=4, entries=16).toPandas().sort_values("vec_id")
    at, errors, books = plain_codes(x, 4, 16, 2)
    assert got.vec_id.tolist() == list(range(400)) and got.error.tolist() == errors.tolist()
    assert got.code.tolist() == ["".join(f"{c:02x}" for c in row) for row in at]
    assert set(got.codebooks_sha256) == {hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()}
    labels = [rows[i][2] for i in got.vec_id]
    assert got.label_error.tolist() == [sum(e for e, k in zip(errors, labels, strict=True) if k == own) for own in labels]
    assert codes.compress(table.where("false")).count() == 0


def test_vectors_of_other_lengths_and_sizes_have_codes(spark):
    table = spark.createDataFrame([(1, [], 0), (2, [1.0], 0), (None, [1e30, -1e300, 0.0], 0)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in codes.compress(table, parts=2, entries=3, rounds=1).collect()}
    assert [got[i].code for i in (1, 2, None)] == ["0000", "0100", "0200"] and {r.error for r in got.values()} == {0}


def test_weights_from_bit_planes_equal_sums():
    rng = np.random.default_rng(4)
    gains = rng.integers(-9000, 9000, resampling.BUCKETS)
    counts = rng.integers(0, 40, (3, resampling.BUCKETS)) * (rng.random((3, resampling.BUCKETS)) < 0.1)
    counts[2] = 0
    assert resampling.Gains(gains).weights(counts).tolist() == (counts @ gains).tolist()


def test_resampling_equals_a_plain_draw(spark):
    rng = np.random.default_rng(5)
    vocabulary = np.array([f"Word{i}" for i in range(300)] + ["é", "Ünd", "7"])
    texts = [" ".join(rng.choice(vocabulary[i % 2 * 150:], rng.integers(0, 60))) for i in range(300)] + [None, "", "--", "same word " * 30, "same word " * 30, "x" * 100_000 + " y" * 100_000]
    target = [" ".join(rng.choice(vocabulary[:150], 50)) for _ in range(20)] + [None]
    buckets = lambda t: [zlib.crc32(w.encode()) % 10000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small(t))]
    s, t = (collections.Counter(b for text in side for b in buckets(text)) for side in (texts, target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    want = {}
    for i, text in enumerate(texts):
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets(text)))
        want[i] = [len(buckets(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    enough = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][2], i))
    for place, i in enumerate(enough[:len(enough) // 10]):
        want[i][3] = place + 1
    docs = as_docs(spark, texts).withColumn("weight", F.lit("x"))
    got = {r.doc_id: list(r)[1:] for r in resampling.resample(docs, spark.createDataFrame([(x,) for x in target], "text string")).collect()}
    assert got == want
    assert resampling.resample(docs.where("false"), docs).count() == 0


def test_places_follow_the_order_over_many_parts(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("v")).repartition(7)
    got = resampling.ranked(rows, F.col("v").desc()).collect()
    assert [r.v for r in sorted(got, key=lambda r: r.place)] == sorted((r.v for r in got), reverse=True)
    assert sorted(r.place for r in got) == list(range(1, 5001))
