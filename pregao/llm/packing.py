"""Fixed windows of related documents, found with an inverted index for each shard of a corpus.

Documents are first ordered by the pair of telling tokens that most binds them
to others, so that related ones meet in a shard; a frequent pair may fill many.

A window starts with a document that isn't used yet.  The index ranks the
unused ones of the shard by BM25 against it, and they fill the window in that
order.  The last is cut where the window ends; its rest starts the next one.
Windows stay open from shard to shard, so only the last of a partition is
short.  It is cut into sequences whose lengths are powers of two, which need
no padding.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.batches import map_arrays, slices
from pregao.llm.shared import written
from pregao.llm.wordpieces import WordPieces

WINDOW = 2048
#: A shard is full at so many documents or tokens.
SHARD_TEXTS, SHARD_TOKENS = 1024, 1 << 21
#: Tokens of a document that are paired up to find related ones.
TELLING = 8
#: Documents up to which their topics, 16 bytes each, are broadcast.
FEW_TOPICS = 2_000_000
#: Id that ends every document.
END = 1
K1, B = 1.2, 0.75


class Shard:
    """An inverted index of documents, given by their token ids.

    Tokens in half of the documents or more tell nothing and have no postings.
    """

    def __init__(self, texts: list[np.ndarray]):
        self.texts = texts
        sizes = np.array([len(t) for t in texts])
        tokens = np.concatenate(texts)
        # Small numbers sort faster.
        kind = np.uint32 if (int(tokens.max()) + 1) * len(texts) <= 1 << 32 else np.int64
        pairs = tokens.astype(kind) * kind(len(texts)) + np.repeat(np.arange(len(texts), dtype=kind), sizes)
        pairs, counts = np.unique(pairs, return_counts=True)
        token, text = (part.astype(np.int64) for part in np.divmod(pairs, kind(len(texts))))
        self.starts = np.searchsorted(token, np.arange(int(tokens.max()) + 2))
        spread = np.diff(self.starts)
        worth = np.log(np.maximum((len(texts) - spread + 0.5) / (spread + 0.5), 1))
        self.starts = np.concatenate([[0], np.cumsum(np.where(worth > 0, spread, 0))])
        useful = worth[token] > 0
        token, self.text, counts = token[useful], text[useful], counts[useful]
        self.weights = worth[token] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * sizes[self.text] / sizes.mean()))

    def scores(self, query: np.ndarray) -> np.ndarray:
        """BM25 score of each document for the distinct tokens of ``query``."""
        tokens = np.unique(query)
        tokens = tokens[tokens < len(self.starts) - 1]
        start, n = self.starts[tokens], self.starts[tokens + 1] - self.starts[tokens]
        at = np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)
        return np.bincount(self.text[at], self.weights[at], len(self.texts))


@dataclass
class Piece:
    key: object
    start: int
    ids: np.ndarray
    doc_tokens: int
    sequence: int = 0
    offset: int = 0


class Packer:
    """Fills windows from one shard after another."""

    def __init__(self, window: int = WINDOW, first_sequence: int = 0):
        self.window, self.sequence = window, first_sequence
        self.open: list[Piece] = []
        self.room, self.seed = window, np.zeros(0, np.uint32)

    def _put(self, piece: Piece) -> Iterator[Piece]:
        piece.sequence, piece.offset = self.sequence, self.window - self.room
        self.open.append(piece)
        self.room -= len(piece.ids)
        if not self.room:
            yield from self.open
            self.open, self.room, self.sequence = [], self.window, self.sequence + 1

    def add(self, keys: list, texts: list[np.ndarray]) -> Iterator[Piece]:
        """Pieces of the windows that the documents of a shard complete."""
        shard, used = Shard(texts), np.zeros(len(texts), bool)
        first = 0
        while True:
            if self.open:
                scores = shard.scores(self.seed)
                scores[used] = -1
                order = np.argsort(-scores, kind="stable")
            else:
                while first < len(texts) and used[first]:
                    first += 1
                order = [first] if first < len(texts) else []
            for i in order:
                if used[i]:
                    return
                used[i], ids, done = True, texts[i], 0
                while done < len(ids):
                    if not self.open:
                        self.seed = ids
                    cut = ids[done:done + self.room]
                    yield from self._put(Piece(keys[i], done, cut, len(ids)))
                    done += len(cut)
                if len(self.open) < 2:
                    break
            else:
                if used.all():
                    return

    def close(self) -> Iterator[Piece]:
        """The last window's pieces, cut anew into sequences of a power of two tokens."""
        left = self.window - self.room
        room = 1 << left.bit_length() >> 1
        size = room
        for piece in self.open:
            done = 0
            while done < len(piece.ids):
                cut = piece.ids[done:done + room]
                yield Piece(piece.key, piece.start + done, cut, piece.doc_tokens, self.sequence, size - room)
                done, left, room = done + len(cut), left - len(cut), room - len(cut)
                if not room:
                    self.sequence += 1
                    size = room = 1 << left.bit_length() >> 1
        self.open, self.room = [], self.window


def _shards(rows: Iterable[tuple[object, np.ndarray]]) -> Iterator[tuple[list, list[np.ndarray]]]:
    keys, texts, size = [], [], 0
    for key, ids in rows:
        keys.append(key)
        texts.append(ids)
        size += len(ids)
        if len(texts) == SHARD_TEXTS or size >= SHARD_TOKENS:
            yield keys, texts
            keys, texts, size = [], [], 0
    if texts:
        yield keys, texts


def pack_related(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                 window: int = WINDOW) -> DataFrame:
    """Every token of ``docs`` in sequences of ``window`` tokens, related documents together.

    Returns a row for each piece of a document: ``key``, ``start`` (tokens of
    the document before it), ``length``, ``ids`` (packed unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    A document's ids end with ``END``, which is all that a null or empty text
    has.  Repeated rows are packed each.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    kind = "<u2" if len(json.loads(definition)["model"]["vocab"]) <= 1 << 16 else "<u4"
    stored = written(_encoded(docs.select(F.col(key).alias("key"), F.col(text)), definition, kind), "tokens")
    encoded = stored.where("ids is not null").drop("spread")
    topics = written(_topics(encoded, _spread(stored), kind), "topics")
    if topics.count() <= FEW_TOPICS:
        topics = F.broadcast(topics)
    placed = encoded.join(topics, "row", "left").repartitionByRange("topic", "row").sortWithinPartitions("topic", "row")

    def pack(batches):
        packer = Packer(window, TaskContext.get().partitionId() << 40)
        rows = (row for batch in batches for part in slices(batch)
                for row in zip(part.column(0).to_pylist(), _unpacked(part.column(1), kind), strict=True))
        for keys, texts in _shards(rows):
            yield columns(packer.add(keys, texts))
        yield columns(packer.close())

    def columns(pieces: Iterator[Piece]) -> dict:
        found = list(pieces)
        return {"key": [p.key for p in found], "start": [p.start for p in found], "length": [len(p.ids) for p in found],
                "ids": [p.ids.astype("<u4").tobytes() for p in found], "doc_tokens": [p.doc_tokens for p in found],
                "sequence_id": [p.sequence for p in found], "offset": [p.offset for p in found]}

    return map_arrays(placed.select("key", "ids"), f"key {docs.schema[key].dataType.simpleString()}, start long, length long, ids binary, "
                      "doc_tokens long, sequence_id long, offset long", pack).withColumnRenamed("key", key)


def _unpacked(column: pa.Array, kind: str) -> Iterator[np.ndarray]:
    return (np.frombuffer(ids, kind) for ids in column.to_pylist())


def _encoded(docs: DataFrame, definition: str, kind: str) -> DataFrame:
    """``row`` (a number of its own), ``key`` and ``ids``, packed integers of ``kind``, of each document.

    Each partition ends with a row without ``ids``, whose ``spread`` tells how
    many of its documents hold each token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches):
        encoder, row, spread = WordPieces(shared.value), TaskContext.get().partitionId() << 40, np.zeros(END + 1, np.int64)
        for batch in batches:
            for part in slices(batch):
                texts = [np.append(ids, END).astype(kind) for ids in encoder.encode(part.column(1).to_pylist())]
                for ids in texts:
                    tokens = np.unique(ids)
                    if tokens[-1] >= len(spread):
                        spread = np.pad(spread, (0, int(tokens[-1]) + 1 - len(spread)))
                    spread[tokens] += 1
                yield {"row": np.arange(row, row + len(texts)), "key": part.column(0), "ids": [t.tobytes() for t in texts],
                       "spread": [None] * len(texts)}
                row += len(texts)
        yield {"row": [None], "key": [None], "ids": [None], "spread": [spread.tolist()]}

    return map_arrays(docs, f"row long, key {docs.schema['key'].dataType.simpleString()}, ids binary, spread array<long>", encode)


def _spread(stored: DataFrame) -> np.ndarray:
    """How many documents hold each token; as long as the tokenizer's vocabulary."""
    counts = stored.where("ids is null").select(F.posexplode("spread").alias("token", "n")).groupBy("token").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    spread = np.zeros(max(len(table), END + 1), np.int64)
    spread[table["token"].to_numpy()] = table["n"].to_numpy()
    return spread


def _topics(encoded: DataFrame, spread: np.ndarray, kind: str) -> DataFrame:
    """``row, topic``: the pair of telling tokens that most binds a document to others.

    A pair binds by the number of documents that share it, and by how far that
    exceeds chance.  Documents that share no pair have no topic.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(spread)

    def pair_up(batches):
        spread = shared.value
        documents = spread[END]
        worth = np.where(spread > 1, np.log(np.maximum((documents - spread + 0.5) / (spread + 0.5), 1)), 0)
        sides = [np.triu_indices(n, 1) for n in range(TELLING + 1)]
        for batch in batches:
            rows, pairs, chances = [], [], []
            for row, ids in zip(batch.column(0).to_pylist(), _unpacked(batch.column(1), kind), strict=True):
                tokens, counts = np.unique(ids, return_counts=True)
                weights = worth[tokens] * counts / (counts + K1)
                best = np.argsort(-weights, kind="stable")[:TELLING]
                best = np.sort(tokens[best[weights[best] > 0]]).astype(np.int64)
                one, other = (best[side] for side in sides[len(best)])
                rows.append(np.full(len(one), row))
                pairs.append(one << 32 | other)
                chances.append(spread[one] * spread[other] / documents)
            if rows:
                yield {"row": np.concatenate(rows), "topic": np.concatenate(pairs), "chance": np.concatenate(chances)}

    pairs = written(map_arrays(encoded.select("row", "ids"), "row long, topic long, chance double", pair_up), "pairs")
    bound = (pairs.groupBy("topic").agg(F.count("*").alias("n"), F.min("chance").alias("chance")).where("n > 1")
             .select("topic", (F.log1p(F.col("n") / F.col("chance")) * (F.col("n") - 1)).alias("bond")))
    return pairs.select("row", "topic").join(bound, "topic").groupBy("row").agg(
        F.max(F.struct("bond", "topic"))["topic"].alias("topic"))
