"""Token ids of texts for a vocabulary of merges within words, many texts at a time.

The tokenizer file holds a byte-level vocabulary with word ends, for texts in
lower case whose white space is dropped.  Texts are cut into words as one array
of characters, and each different word is looked up once.  Words not seen before
are encoded together: each step applies, in every word at once, its earliest merge.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
import regex

#: Words whose ids a worker remembers; it starts afresh beyond this number.
REMEMBERED = 1 << 19
#: Characters of texts whose words are encoded together.
TOGETHER = 1 << 21
NONE = np.iinfo(np.int32).max
EMPTY = np.uint64((1 << 64) - 1)
WORD_END = "</w>"
#: What a word is.  The endings after an apostrophe have one or two letters.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SHORT, LONG = [*map(ord, "stmd")], [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]
#: Kinds of characters, by the group that matches.
KIND = regex.compile(r"(\p{L})|(\p{N})|(\s)|.", regex.DOTALL)
LETTER, NUMBER, SPACE, UNKNOWN = 1, 2, 3, 4


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(0x100)]


class WordPieces:
    """Encoder for the texts of a corpus, equal to the tokenizers library on the same file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, cut = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END or kinds != ["NFC", "Replace", "Lowercase"] or cut["pattern"]["Regex"] != WORD:
            raise ValueError("expected a word-end vocabulary of merges over lower-case texts")
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)
        vocabulary = model["vocab"]
        letters = byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters], np.int32)
        self.final = np.array([vocabulary[c + WORD_END] for c in letters], np.int32)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int32)
        self._place_pairs(np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.uint64))
        self.known: dict[bytes, bytes] = {}

    def _place_pairs(self, pairs: np.ndarray) -> None:
        """Puts each pair in the first free slot from the one its hash names."""
        size = 1 << (4 * len(pairs)).bit_length()
        self.shift = np.uint64(64 - size.bit_length() + 1)
        self.slots, self.ranks = np.full(size + 64, EMPTY, np.uint64), np.full(size + 64, NONE, np.int32)
        waiting = np.arange(len(pairs))
        at = self._slot(pairs)
        while len(waiting):
            free = self.ranks[at] == NONE
            chosen, first = np.unique(at[free], return_index=True)
            placed = waiting[free][first]
            self.slots[chosen], self.ranks[chosen] = pairs[placed], placed
            left = ~np.isin(waiting, placed)
            waiting, at = waiting[left], at[left] + 1

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the order of merges, or ``NONE``."""
        pairs = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        at = self._slot(pairs)
        held = self.slots[at]
        ranks = np.where(held == pairs, self.ranks[at], NONE)
        waiting = np.nonzero((held != pairs) & (held != EMPTY))
        while len(waiting[0]):
            at[waiting] += 1
            held, wanted = self.slots[at[waiting]], pairs[waiting]
            ranks[waiting] = np.where(held == wanted, self.ranks[at[waiting]], NONE)
            waiting = tuple(w[(held != wanted) & (held != EMPTY)] for w in waiting)
        return ranks

    def _encode_words(self, words: np.ndarray) -> None:
        """Adds the ids of ``words``, given in UTF-32, to those known."""
        # No word holds a line's end.
        joined = b"\n\0\0\0".join(words.tolist()).decode("utf-32-le", "surrogatepass")
        coded = joined.encode("utf-8", "replace").split(b"\n") if len(words) else []
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        order = np.argsort(sizes, kind="stable")
        bounds = np.flatnonzero(np.diff(sizes[order])) + 1
        for rows in np.split(order, bounds):
            if len(rows):
                points = np.frombuffer(b"".join([coded[r] for r in rows]), np.uint8).reshape(len(rows), -1)
                symbols = self.inner[points]
                symbols[:, -1] = self.final[points[:, -1]]
                self._merge(words, rows, symbols)

    def _merge(self, words: np.ndarray, rows: np.ndarray, symbols: np.ndarray) -> None:
        ranks = self._rank(symbols[:, :-1], symbols[:, 1:])
        while True:
            width = symbols.shape[1]
            best = ranks.argmin(1) if width > 1 else np.zeros(len(rows), np.int64)
            rank = ranks[np.arange(len(rows)), best] if width > 1 else np.full(len(rows), NONE)
            done = rank == NONE
            if done.any():
                packed = np.ascontiguousarray(symbols[done].astype("<u4")).view(f"V{4 * width}").ravel()
                self.known.update(zip(words[rows[done]].tolist(), packed.tolist(), strict=True))
                go = ~done
                rows, symbols, ranks, best, rank = rows[go], symbols[go], ranks[go], best[go], rank[go]
            if not len(rows):
                return
            line, column = np.arange(len(rows)), np.arange(width - 1)
            after = column > best[:, None]
            symbols = np.where(after, symbols[:, 1:], symbols[:, :-1])
            symbols[line, best] = self.merged[rank]
            ranks = np.where(after[:, :-1] | (column[:-1] == best[:, None]), ranks[:, 1:], ranks[:, :-1])
            has = best > 0
            ranks[line[has], best[has] - 1] = self._rank(symbols[line[has], best[has] - 1], symbols[line[has], best[has]])
            has = best < width - 2
            ranks[line[has], best[has]] = self._rank(symbols[line[has], best[has]], symbols[line[has], best[has] + 1])

    def cut(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The words of some texts in lower case, in UTF-32, and how many each text has."""
        lower = [(t if t.isascii() else unicodedata.normalize("NFC", t).replace("Σ", "σ")).lower() + "\n" for t in texts]
        points = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = self.kinds[points]
        if (kinds == UNKNOWN).any():
            new = np.unique(points[kinds == UNKNOWN])
            self.kinds[new] = [KIND.match(chr(p)).lastindex or 0 for p in new]
            kinds = self.kinds[points]
        held = kinds != SPACE
        starts = held.copy()
        starts[1:] &= (kinds[1:] != kinds[:-1]) | (kinds[1:] == NUMBER)

        quotes = np.flatnonzero(starts & (points == ord("'")))
        quotes = quotes[kinds[quotes + 1] == LETTER]
        first, second = points[quotes + 1].astype(np.int64), points[quotes + 2].astype(np.int64)
        size = np.where(np.isin(first, SHORT), 1, 2 * np.isin(first << 32 | second, LONG))
        quotes, size = quotes[size > 0], size[size > 0]
        starts[quotes + 1] = False
        starts[quotes + 1 + size] |= kinds[quotes + 1 + size] == LETTER

        starts = np.flatnonzero(starts)
        counts = np.diff(np.searchsorted(starts, np.cumsum([len(t) for t in lower])), prepend=0)
        offsets = 4 * np.append(np.cumsum(held)[starts] - 1, np.count_nonzero(held)).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(points[held])]), counts

    def _encode_together(self, texts: list[str]) -> list[np.ndarray]:
        words, counts = self.cut(texts)
        words = words.dictionary_encode()
        distinct, which = words.dictionary.to_numpy(zero_copy_only=False), words.indices.to_numpy()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._encode_words(distinct[[w not in self.known for w in distinct.tolist()]])
        found = [self.known[w] for w in distinct.tolist()]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        first, sizes = (np.cumsum(sizes) - sizes)[which], sizes[which]
        ends = np.append(0, np.cumsum(sizes))
        ids = np.frombuffer(b"".join(found), "<u4")[np.arange(ends[-1]) + np.repeat(first - ends[:-1], sizes)]
        return np.split(ids, ends[np.cumsum(counts)[:-1]])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text, without special ones; a null text has none."""
        encoded, start = [], 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and (end == start or size + len(texts[end] or "") <= TOGETHER):
                size += len(texts[end] or "")
                end += 1
            encoded += self._encode_together([t or "" for t in texts[start:end]])
            start = end
        return encoded
