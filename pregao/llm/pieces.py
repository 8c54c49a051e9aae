"""SentencePiece encoding without merge queues, and decoding.

For a merge-type vocabulary the last piece of every prefix of a text is unique:
it is the only vocabulary match ending there that may follow the last piece of
the prefix before it.  Whether one piece may follow another is found by undoing
their merges.  The encoder therefore walks a text once, notes the last piece of
each prefix, and reads the ids backwards from the end.

Pieces never hold a space mark after another character, so texts are encoded a
word at a time and repeated words are looked up.  New words of Latin-1
characters are walked together, all those of one length at once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain
from struct import pack

import numpy as np
from pyspark.sql import Column
from sentencepiece import sentencepiece_model_pb2

from pregao.llm.batches import list_udf

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
#: Words whose ids a worker remembers; it starts afresh beyond this number.
REMEMBERED = 1 << 18
#: Characters of texts whose words are encoded together.
TOGETHER = 1 << 20
#: Words of more characters are walked alone and not remembered.
LONG = 64
#: Pairs of pieces whose fit the joint walk remembers, as a power of two; a new pair takes the place of an old one.
PAIR_SLOT_BITS = 21
#: Room for a piece's id in the key of a pair.
PIECE_BITS = 24


class PieceModel:
    """Encoder and decoder for one merge-type model with byte fallback."""

    def __init__(self, serialized: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        norm, trainer = proto.normalizer_spec, proto.trainer_spec
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback or norm.precompiled_charsmap \
                or norm.remove_extra_whitespaces or not norm.add_dummy_prefix:
            raise ValueError("expected a merge-type model with byte fallback and identity normalization")
        self.kinds = [p.type for p in proto.pieces]
        self.names = [p.piece for p in proto.pieces]
        self.lengths = [len(n) for n in self.names]
        self.begin, self.end = trainer.bos_id, trainer.eos_id
        self.bytes_at = next(i for i, k in enumerate(self.kinds) if k == BYTE)
        #: The runs of space marks merge last and from the left, whatever their length.
        self.runs = {len(n): i for i, n in enumerate(self.names)
                     if self.kinds[i] == NORMAL and n == MARK * len(n)}
        self.ids = {n: i for i, n in enumerate(self.names) if self.kinds[i] == NORMAL and n.strip(MARK) or n == MARK}
        self.rank = {n: -proto.pieces[i].score for n, i in self.ids.items()}
        self.characters = {n for n in self.ids if len(n) == 1}
        plain = [chr(c) for c in range(0x100) if c != ord(" ")]
        self.plain = {c for c in plain if c in self.characters} | {MARK}
        #: A character that is no piece parts the words beside it.
        alone = re.escape("".join(c for c in plain if c not in self.characters))
        self.cut = re.compile(f"{MARK}*[^{MARK}{alone}]+|{MARK}+" + (f"|[{alone}]" if alone else ""))
        self.words: dict[str, bytes] = {}
        self.splits: dict[str, tuple[str, str] | None] = {}
        self.steps: dict[str, tuple[str, list[tuple[int, int]]]] = {}
        self.fits: dict[int, bool] = {}

    @cached_property
    def starts(self) -> set[str]:
        """The states of the automaton: every beginning of a piece."""
        return {name[:k] for name in self.ids for k in range(1, len(name) + 1)}

    def step(self, read: str) -> tuple[str, list[tuple[int, int]]]:
        """From a state and the character after it: the next state, and the pieces that end there.

        The next state is the longest end of ``read`` with which a piece begins.
        Pieces are given by length and id, longest first, without those that are
        not their own encoding.
        """
        key = read
        while read not in self.starts:
            read = read[1:]
        ends = (read[k:] for k in range(len(read)))
        found = [(len(e), self.ids[e]) for e in ends if e in self.ids and (len(e) == 1 or self.parts(e))]
        if len(self.steps) > REMEMBERED:
            self.steps.clear()
        self.steps[key] = read, found
        return read, found

    def parts(self, name: str) -> tuple[str, str] | None:
        """The two pieces whose merge made ``name``; none if merging never yields it."""
        if name not in self.splits:
            symbols = list(name)
            last = None
            while len(symbols) > 1:
                ranks = [(self.rank.get(a + b, float("inf")), i)
                         for i, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False))]
                rank, i = min(ranks)
                if rank == float("inf"):
                    last = None
                    break
                last = (symbols[i], symbols[i + 1])
                symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
            self.splits[name] = last
        return self.splits[name]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether the two pieces stay apart when their joined text is encoded.

        Going back through the merges, latest first, no pair across the border
        may have a merge that comes before those that built its two sides.  Of
        equal merges the left one comes first.
        """
        limit, later_left = float("inf"), False
        while True:
            joined = self.rank.get(left + right, float("inf"))
            if joined < limit or joined == limit and later_left and joined != float("inf"):
                return False
            a = self.rank[left] if len(left) > 1 else -1.0
            b = self.rank[right] if len(right) > 1 else -1.0
            if a < 0 and b < 0:
                return True
            if a > b:
                limit, later_left = a, False
                left = self.parts(left)[1]
            else:
                limit, later_left = b, True
                right = self.parts(right)[0]

    def last_pieces(self, word: str) -> list[int]:
        """Id of the last piece of every prefix of ``word``, the empty one included (-1).

        All characters of ``word`` must be pieces themselves.
        """
        last, state, steps, fits = [-1], "", self.steps, self.fits
        for end, character in enumerate(word, 1):
            state, found = steps.get(state + character) or self.step(state + character)
            for length, piece in found:
                before = last[end - length]
                pair = before << PIECE_BITS | piece
                fit = fits.get(pair)
                if fit is None:
                    if len(fits) > 4 * REMEMBERED:
                        fits.clear()
                    fit = fits[pair] = before < 0 or self.may_follow(self.names[before], self.names[piece])
                if fit:
                    last.append(piece)
                    break
        return last

    def _encode_known(self, word: str) -> list[int]:
        last, ids, at = self.last_pieces(word), [], len(word)
        while at:
            ids.append(last[at])
            at -= self.lengths[last[at]]
        return ids[::-1]

    def encode_word(self, word: str) -> list[int]:
        """Ids of a run of space marks followed by other characters."""
        body = word.lstrip(MARK)
        marks, ids, known = len(word) - len(body), [], MARK if len(body) < len(word) else ""
        if self.characters.issuperset(body):
            known, body = known + body, ""
        for c in body:
            if c in self.ids:
                known += c
                continue
            ids += self._encode_known(known)
            ids += [self.bytes_at + b for b in c.encode("utf-8", "replace")]
            known = ""
        ids += self._encode_known(known)
        if marks and ids[0] == self.ids[MARK]:
            ids = ids[1:]
        else:
            marks -= bool(marks)
        spaces, longest = [], max(self.runs)
        while marks:
            size = min(marks, longest)
            spaces.append(self.runs[size])
            marks -= size
        return spaces + ids

    @cached_property
    def automaton(self) -> tuple[np.ndarray, np.ndarray]:
        """The steps of :meth:`step` for Latin-1 characters as tables.

        The first has the next state by state and character, the second the
        pieces that end in a state, longest first.  A space stands for the mark.
        """
        names = sorted((s for s in self.starts if self.plain.issuperset(s)), key=len)
        number = {"": 0} | {s: i for i, s in enumerate(names, 1)}
        code = lambda c: ord(" ") if c == MARK else ord(c)
        step = np.zeros((len(number), 0x100), np.min_scalar_type(len(number)))
        ends = np.full((len(number), max(self.lengths) + 1), -1, np.int32)
        shorter = np.zeros(len(number), step.dtype)
        levels = defaultdict(list)
        for s in names:
            valid = s in self.ids and (len(s) == 1 or self.parts(s))
            levels[len(s)].append((number[s], number[s[:-1]], code(s[-1]), self.ids[s] if valid else -1))
        for size, level in sorted(levels.items()):
            state, before, character, piece = np.array(level).T
            shorter[state] = step[shorter[before], character] if size > 1 else 0
            step[before, character] = state
            step[state], ends[state] = step[shorter[state]], ends[shorter[state]]
            own = piece >= 0
            ends[state[own], 1:] = ends[state[own], :-1]
            ends[state[own], 0] = piece[own]
        return step, ends

    @cached_property
    def pair_slots(self) -> np.ndarray:
        """Pairs looked up of late, each with whether it fits as its lowest bit."""
        return np.full(1 << PAIR_SLOT_BITS, -1, np.int64)

    def fit_together(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """:meth:`may_follow` for arrays of ids; anything may follow the start of a word (-1)."""
        pairs = before.astype(np.int64) << PIECE_BITS | piece
        at = (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PAIR_SLOT_BITS)).view(np.int64)
        held = self.pair_slots[at]
        fits, first = (held & 1).astype(bool), before < 0
        new = np.flatnonzero((held >> 1 != pairs) & ~first)
        if len(new):
            _, one, every = np.unique(pairs[new], return_index=True, return_inverse=True)
            one = new[one]
            found = np.array([self.may_follow(self.names[a], self.names[b])
                              for a, b in zip(before[one].tolist(), piece[one].tolist(), strict=True)])
            self.pair_slots[at[one]] = pairs[one] << 1 | found
            fits[new] = found[every]
        return fits | first

    def encode_together(self, words: list[str]) -> Iterator[bytes]:
        """Packed ids of words of one length whose characters are all in ``plain``."""
        step, ends = self.automaton
        lengths = np.array(self.lengths)
        characters = np.frombuffer("".join(words).replace(MARK, " ").encode("latin-1"), np.uint8).reshape(len(words), -1)
        rows, size = np.arange(len(words)), characters.shape[1]
        state, last = np.zeros(len(words), step.dtype), np.full((len(words), size + 1), -1, np.int32)
        for end in range(1, size + 1):
            state = step[state, characters[:, end - 1]]
            left, choice = rows, 0
            while len(left):
                piece = ends[state[left], choice]
                fit = self.fit_together(last[left, end - lengths[piece]], piece)
                last[left[fit], end] = piece[fit]
                left, choice = left[~fit], choice + 1
        used, left, at = np.zeros(last.shape, bool), rows, np.full(len(words), size)
        while len(left):
            used[left, at] = True
            at = at - lengths[last[left, at]]
            left, at = left[at > 0], at[at > 0]
        packed, stops = last[used].astype("<u4").tobytes(), (4 * used.sum(1).cumsum()).tolist()
        return (packed[a:b] for a, b in zip([0, *stops], stops, strict=False))

    def _learn(self, words: set[str]) -> None:
        """Adds the ids of ``words`` to those known."""
        sizes = defaultdict(list)
        for word in words:
            if len(word) <= LONG and self.plain.issuperset(word) and not word.startswith(MARK, 1):
                sizes[len(word)].append(word)
            else:
                ids = self.encode_word(word)
                self.words[word] = pack(f"<{len(ids)}I", *ids)
        for same in sizes.values():
            self.words.update(zip(same, self.encode_together(same), strict=True))

    def encode_packed(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text with begin and end, as little-endian unsigned 32-bit integers."""
        begin, end = (i.to_bytes(4, "little") for i in (self.begin, self.end))
        start = 0
        while start < len(texts):
            stop, size = start, 0
            while stop < len(texts) and (stop == start or size + len(texts[stop] or "") <= TOGETHER):
                size += len(texts[stop] or "")
                stop += 1
            cut = [self.cut.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts[start:stop]]
            if len(self.words) > REMEMBERED:
                self.words.clear()
            new = set(chain.from_iterable(cut)).difference(self.words)
            self._learn(new)
            for words in cut:
                yield b"".join((begin, *map(self.words.__getitem__, words), end))
            for word in new:
                if len(word) > LONG:
                    del self.words[word]
            start = stop

    @cached_property
    def surfaces(self) -> list[bytes]:
        """What each id contributes to a decoded text."""
        return [bytes([i - self.bytes_at]) if kind == BYTE else b"" if kind == CONTROL else
                " ⁇ ".encode() if kind == UNKNOWN else name.replace(MARK, " ").encode()
                for i, (name, kind) in enumerate(zip(self.names, self.kinds, strict=True))]

    def decode_packed(self, packed: bytes) -> str:
        """The text of packed ids, without the space that encoding puts in front."""
        found = b"".join(map(self.surfaces.__getitem__, memoryview(packed).cast("I")))
        return found.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _model(serialized: bytes) -> PieceModel:
    return PieceModel(serialized)


def encoded(text: Column, model_file: str) -> Column:
    """Ids of each text with begin and end, as packed unsigned 32-bit integers.

    A null text counts as empty: it has the begin and end ids only.  The model
    file is read where the job starts; its half a megabyte goes out with the task.
    """
    serialized = _read(model_file)
    return list_udf(lambda texts: [*_model(serialized).encode_packed(texts)], "binary")(text)


def decoded(ids: Column, model_file: str) -> Column:
    """The text of packed ids; null ids give an empty text."""
    serialized = _read(model_file)
    return list_udf(lambda packed: [_model(serialized).decode_packed(p or b"") for p in packed], "string")(ids)


def encoded_and_decoded(text: Column, model_file: str) -> Column:
    """``ids`` as of :func:`encoded` and the ``text`` that they decode to, by one worker with one model."""
    serialized = _read(model_file)

    def both(texts: list) -> list[tuple[bytes, str]]:
        model = _model(serialized)
        return [(ids, model.decode_packed(ids)) for ids in model.encode_packed(texts)]

    return list_udf(both, "struct<ids: binary, text: string>")(text)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()
