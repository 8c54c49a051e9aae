"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has a bit set if most of its shingles' hashes have it
set.  Fingerprints within a few bits of each other are found with BK-trees,
whose nodes keep their children by the integer distance to the parent, so that
a search follows only the edges within the radius of its own distance.

One tree over all documents would be searched by all documents.  Instead there
is a tree for each set of fingerprints that agree on certain bits.  Cut a
fingerprint into one more block than it may differ in bits: two linked
fingerprints agree on a whole block, and likewise on a block of the rest.  They
therefore meet in one of the trees, and a tree stays small.  The trees of a
partition are built and searched together as arrays.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregao.llm.batches import list_udf, map_groups
from pregao.llm.buckets import FIRST, SECOND, cells
from pregao.llm.components import connected_components, join_groups
from pregao.llm.shared import written

SEED = 42
BITS = 64
#: Hashes whose bits are counted at a time.
CHUNK = 1 << 15
#: Tree nodes that the searches made at a time may meet.
VISITS = 1 << 22


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The text's SimHash as a signed 64-bit integer; 0 for a text without words.

    Words are separated by ASCII white space and compared without regard to
    ASCII case.  A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    spans = zip(*(words[k:] for k in range(shingle)), strict=False) if len(words) > shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, spans), repeat(SEED)), "<u8")
    counts = sum(np.unpackbits(hashes[k:k + CHUNK].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
                 for k in range(0, len(hashes), CHUNK))
    return int(np.packbits(2 * counts > len(hashes)).view("<i8")[0])


class BkForest:
    """A BK-tree for each group of fingerprints, all in three arrays.

    An edge's key is its parent's row times ``BITS + 1`` plus the distance of
    the child; keys are sorted, so the edges to follow are a range.
    """

    def __init__(self, prints: np.ndarray, groups: np.ndarray):
        self.prints = prints
        self.roots = np.full(int(groups.max(initial=-1)) + 1, -1)
        self.roots[groups[::-1]] = np.arange(len(groups))[::-1]
        at = self.roots[groups]
        waiting = np.flatnonzero(at != np.arange(len(groups)))
        keys, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(waiting):
            parents = at[waiting]
            key = parents * (BITS + 1) + np.bitwise_count(prints[waiting] ^ prints[parents])
            edges, first, edge = np.unique(key, return_index=True, return_inverse=True)
            keys.append(edges)
            children.append(waiting[first])
            at[waiting] = waiting[first][edge]
            waiting = np.delete(waiting, first)
        order = np.argsort(np.concatenate(keys))
        self.keys, self.children = np.concatenate(keys)[order], np.concatenate(children)[order]

    def search(self, prints: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``prints`` and the rows of the forest within ``radius`` bits, in the same group."""
        found = []
        query = np.flatnonzero(self.roots[groups] >= 0)
        node = self.roots[groups[query]]
        while len(query):
            distance = np.bitwise_count(prints[query] ^ self.prints[node]).astype(np.int64)
            near = distance <= radius
            found.append((query[near], node[near]))
            base = node * (BITS + 1)
            start = np.searchsorted(self.keys, base + np.maximum(distance - radius, 0))
            n = np.searchsorted(self.keys, base + np.minimum(distance + radius, BITS), "right") - start
            query = np.repeat(query, n)
            node = self.children[np.arange(len(query)) + np.repeat(start - np.cumsum(n) + n, n)]
        empty = np.zeros(0, np.int64)
        return tuple(np.concatenate([empty, *part]) for part in zip(*found, strict=True)) if found else (empty, empty)


def shared_bits(print_: Column, radius: int) -> list[Column]:
    """The keys of the trees that hold a fingerprint: ``(radius + 1) ** 2`` of them."""
    keys, blocks = [], radius + 1
    for i in range(blocks):
        start, end = BITS * i // blocks, BITS * (i + 1) // blocks
        width = end - start
        turned = F.shiftleft(print_, start).bitwiseOR(F.shiftrightunsigned(print_, BITS - start)) if start else print_
        block = F.shiftrightunsigned(turned, BITS - width)
        for j in range(blocks):
            low, high = (BITS - width) * j // blocks, (BITS - width) * (j + 1) // blocks
            rest = F.shiftrightunsigned(turned, low).bitwiseAND(F.lit((1 << high - low) - 1))
            keys.append(F.xxhash64(F.lit(i * blocks + j), block, rest))
    return keys


def _links(radius: int):
    def link(rows: dict[str, np.ndarray]) -> dict:
        """Within each cell, links that hold together what its near fingerprints hold together."""
        prints, ids = rows["print"].view(np.uint64), rows["id"]
        groups = np.unique(rows["cell"], return_inverse=True)[1]
        in_tree = np.flatnonzero(rows["side"] != SECOND)
        asking = np.flatnonzero(rows["side"] != FIRST)
        forest = BkForest(prints[in_tree], groups[in_tree])
        roots = np.arange(len(ids))
        met = np.cumsum(np.bincount(groups[in_tree], minlength=groups[-1] + 1)[groups[asking]])
        for part in np.split(asking, np.searchsorted(met, np.arange(VISITS, met[-1] if len(met) else 0, VISITS))):
            query, node = forest.search(prints[part], groups[part], radius)
            roots = join_groups(roots, part[query], in_tree[node])
        moved = roots != np.arange(len(ids))
        return {"a": ids[moved], "b": ids[roots[moved]]}

    return link


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """Fingerprint and group of every document: ``key``, ``fingerprint``, ``component_id``.

    Documents whose fingerprints differ in ``radius`` bits or fewer are linked;
    ``component_id`` is the smallest key that a document reaches by links, its
    own included.  Equal fingerprints are settled by grouping, so copies are
    never compared.  Null and empty texts have fingerprint zero and are linked
    like others.  Repeated rows are returned each; rows without a key belong to
    the group of their fingerprint, whose id is null if none of its rows has a key.
    """
    finger = list_udf(lambda texts: [fingerprint(t, shingle) for t in texts], "long")
    prints = written(docs.select(F.col(key).alias("key"), finger(F.col(text)).alias("print")), "simhash")
    classes = written(prints.groupBy("print").agg(F.min("key").alias("id")), "simhash")
    keyed = classes.where("id is not null").select("print", "id", F.explode(F.array(*shared_bits(F.col("print"), radius))).alias("tree"))
    links = map_groups(cells(keyed, "tree", "id").select("cell", "side", "print", "id"), "cell", "a long, b long", _links(radius))
    groups = connected_components(links)
    joined = classes.join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("print").alias("class_print"), F.coalesce("component", "id").alias("component_id"))
    return prints.join(joined, F.col("print") == F.col("class_print")).select(
        F.col("key").alias(key), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                            radius: int = 3) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest key.

    Of repeated rows with that key one stays.  Rows without a key stay.  The
    keys that stay grow with the corpus, so they are never broadcast.
    """
    groups = written(near_duplicates(docs, key, text, shingle, radius).select(F.col(key).alias("id"), "component_id"), "simhash")
    heads = groups.where("id = component_id").groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    once, often = (heads.where(count).select(F.col("id").alias(key)) for count in ("n = 1", "n > 1"))
    single = docs.join(once.hint("merge"), key, "left_semi")
    repeated = docs.join(often, key, "left_semi").dropDuplicates([key])
    return single.unionByName(repeated).unionByName(docs.where(F.col(key).isNull()))
