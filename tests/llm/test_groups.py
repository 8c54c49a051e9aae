"""Operators that compare rows with each other, against comparison of all with all."""

import numpy as np
from pyspark.sql import functions as F

from pregao.llm import buckets, extraction, simhash, vectors
from pregao.llm.components import connected_components, join_groups


def reach(n, links):
    """Smallest row that each can reach."""
    a, b = np.array(links or [(0, 0)]).T
    return join_groups(np.arange(n), a, b)


def test_components_of_chains_stars_and_rings(spark):
    rng = np.random.default_rng(5)
    links = [(i, i + 1) for i in range(40)] + [(50, k) for k in range(51, 90)] + [tuple(map(int, rng.integers(100, 200, 2))) for _ in range(70)]
    roots = reach(200, links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(got.get(i, i) == roots[i] for i in range(200))
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_every_two_rows_of_a_bucket_meet_once(spark):
    rows = spark.createDataFrame([(i, i % 3 if i < 60 else 9) for i in range(200)], "id long, bucket long")
    met = [r for r in buckets.cells(rows, "bucket", "id", most=30).collect()]
    pairs = [(a.id, b.id) for a in met for b in met if a.cell == b.cell and a.id < b.id and (a.side == buckets.ALONE or a.side != b.side)]
    want = {(a, b) for a in range(200) for b in range(a + 1, 200) if (a % 3 if a < 60 else 9) == (b % 3 if b < 60 else 9)}
    assert len(pairs) == len(set(pairs)) and set(pairs) == want


def test_forest_finds_all_within_the_radius():
    rng = np.random.default_rng(6)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = np.concatenate([base ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for _ in range(12)] + [base])
    groups = np.sort(rng.integers(0, 5, len(prints)))
    query, node = simhash.BkForest(prints, groups).search(prints, groups, 3)
    near = (np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3) & (groups[:, None] == groups[None, :])
    assert set(zip(query.tolist(), node.tolist(), strict=True)) == set(zip(*map(np.ndarray.tolist, np.nonzero(near)), strict=True))


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    words = np.array([f"w{i}" for i in range(300)])
    base = [list(rng.choice(words, 150)) for _ in range(30)]
    texts = [" ".join(b) for b in base]
    for b in base:
        for _ in range(8):
            copy = list(b)
            copy[rng.integers(150)] = "other"
            texts.append(" ".join(copy))
    texts += [None, "", " ", texts[0].upper(), "one", "one two"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = np.array([simhash.fingerprint(t) for t in texts]).view(np.uint64)
    roots = reach(len(texts), list(zip(*map(np.ndarray.tolist, np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)), strict=True)))
    assert [got[i].component_id for i in range(len(texts))] == roots.tolist()
    assert len(set(roots)) < len(texts) and all(got[i].fingerprint == f"{prints[i]:016x}" for i in got)
    again = docs.unionByName(docs.limit(3)).unionByName(spark.createDataFrame([(None, "no key", "x")], docs.schema))
    kept = simhash.without_near_duplicates(again)
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(roots.tolist()))
    assert kept.where("doc_id is null").count() == 1 and kept.columns == docs.columns
    clashing = again.withColumn("id", F.lit("x")).withColumn("n", F.lit(5))
    assert simhash.without_near_duplicates(clashing).count() == kept.count()
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_linked_vectors_reach_the_recall(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(300, 24))
    x = np.concatenate([base, base[:200] + rng.normal(size=(200, 24)) * rng.uniform(0.02, 0.33, (200, 1)), np.repeat(base[:1], 30, 0), base[1:2] * 3])
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*x.tolist(), *odd])]
    got = vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas().set_index("vec_id").sort_index()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= vectors.THRESHOLD
    want = near.sum(1) - 1
    assert (got.n_links[:len(x)] <= want).all() and got.n_links.sum() >= 0.9 * want.sum()
    assert (got.n_links[len(x):] == 0).all() and got.kept[len(x):].all()
    assert (got.kept == (got.index == got.component_id)).all()


def page(i, text):
    return (f"<html><head><title>t{i}</title><script>var x='<p>no</p>'</script></head><body><nav><ul><li>Home<li>News</ul></nav>"
            f"<div class='cookie notice'>We use cookies {i}</div><main><p>Read more below</p><p>{text}<br>{i} &amp; on<p>End {i}</main>"
            f"<div id=comments><p>I agree {i}</div><footer>&copy; {i}</footer></body></html>")


def test_main_text_is_what_fills_the_template(spark):
    rows = [(i, f"http://a.example/{i}", page(i, f"Story <b>number</b>  {i}")) for i in range(12)]
    rows += [(100, "http://b.example/", "<p>Only one</p><p>page"), (101, None, None), (102, "x", "")]
    got = {r.page_id: r.text for r in extraction.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Story number {i} {i} & on\nEnd {i}" for i in range(12))
    assert got[100] == "Only one\npage" and got[101] == got[102] == ""


def test_names_do_not_hide_the_element_with_the_text(spark):
    wraps = [("<body class='has-sidebar'><article class='post comments-open'>", "</article></body>"), ("<body><form id='search'><div class='w-1/2'>", "</div></form>")]
    rows = [(i, f"http://{i % 2}.example/{i}", f"<html>{wraps[i % 2][0]}<p>Story {i} is long enough</p><div class=comments>No {i}</div>{wraps[i % 2][1]}<footer>f") for i in range(16)]
    rows += [(20, "http://alone.example/", rows[0][2]), (21, "http://other.example/", rows[1][2])]
    got = {r.page_id: r.text for r in extraction.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i} is long enough" for i in range(16)} | {20: "Story 0 is long enough", 21: "Story 1 is long enough"}


def test_texts_of_optional_template_parts_go_and_copies_stay(spark):
    notice = lambda i: "<p class=hint>Read this in our shop</p>" if i else ""
    story = lambda i: f"<h1>Head {i}</h1><p>Story {i}</p><p>More {i}</p>"
    copied = "<h1>Same head</h1><h2>Only here</h2><p>Same story</p>"
    pages = [f"<article>{notice(i)}{story(i)}</article>" for i in range(8)] + [f"<article>{copied}</article>"] * 6
    rows = [(i, f"http://a.example/{i}", html) for i, html in enumerate(pages)] + [(100 + i, f"http://copies.example/{i}", pages[-1]) for i in range(9)]
    got = {r.page_id: r.text for r in extraction.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Head {i}\nStory {i}\nMore {i}" for i in range(8))
    assert {got[i] for i in got if i >= 8} == {"Same head\nOnly here\nSame story"}
