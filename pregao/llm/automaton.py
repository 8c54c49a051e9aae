"""Many regular expressions as one table, followed one byte at a time by many readers at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Readers that follow the table side by side.
READERS = 1 << 12
#: A byte that no UTF-8 text holds; it ends every text and returns a reader to the start.
END = 0xFF


class _Parser:
    """Turns an expression into transitions between numbered states.

    Known are literals, ``\\`` before a sign, ``[...]`` with ranges, groups,
    ``|``, ``?``, ``*``, ``+`` and ``{n}``.
    """

    def __init__(self) -> None:
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, pattern: str) -> tuple[int, int]:
        """First and last state of ``pattern``."""
        self.rest = list(pattern.encode()[::-1])
        ends = self.choice()
        if self.rest:
            raise ValueError(f"cannot read {pattern!r}")
        return ends

    def next_is(self, signs: bytes) -> bool:
        return bool(self.rest) and self.rest[-1] in signs

    def choice(self) -> tuple[int, int]:
        first, last = self.state(), self.state()
        while True:
            start, end = self.sequence()
            self.free[first].append(start)
            self.free[end].append(last)
            if not self.next_is(b"|"):
                return first, last
            self.rest.pop()

    def sequence(self) -> tuple[int, int]:
        first = last = self.state()
        while self.rest and not self.next_is(b"|)"):
            before = list(self.rest)
            start, end = self.one()
            self.free[last].append(start)
            after, times = list(self.rest), 1
            if self.next_is(b"{"):
                text = bytes(self.rest[::-1]).partition(b"}")[0][1:]
                times, after = int(text), self.rest[:-len(text) - 2]
            for _ in range(times - 1):
                self.rest = list(before)
                start, further = self.one()
                self.free[end].append(start)
                end = further
            self.rest = after
            if self.next_is(b"?*+"):
                sign = self.rest.pop()
                if sign in b"?*":
                    self.free[start].append(end)
                if sign in b"*+":
                    self.free[end].append(start)
            last = self.state()
            self.free[end].append(last)
        return first, last

    def one(self) -> tuple[int, int]:
        sign = self.rest.pop()
        if sign == ord("("):
            ends = self.choice()
            self.rest.pop()
            return ends
        start, end = self.state(), self.state()
        if sign == ord("["):
            allowed: set[int] = set()
            while (sign := self.rest.pop()) != ord("]"):
                high = sign
                if self.next_is(b"-") and self.rest[-2] != ord("]"):
                    self.rest.pop()
                    high = self.rest.pop()
                allowed.update(range(sign, high + 1))
        else:
            allowed = {self.rest.pop() if sign == ord("\\") else sign}
        self.steps[start].append((frozenset(allowed), end))
        return start, end


@dataclass(frozen=True)
class Automaton:
    """``table[state + kind_of_byte]`` is the next state; states are row starts, 0 the first.

    ``found`` has, by row, a bit for each expression that ends there; rows
    from ``first_found`` on have one at least.
    """

    table: np.ndarray
    kinds: np.ndarray
    width: int
    found: np.ndarray
    first_found: int

    def scan(self, texts: list[bytes]) -> np.ndarray:
        """For each text, a bit for each expression that matches somewhere in it.

        The texts are read as one stream that is cut evenly among the readers.
        Each starts as if at the beginning; where the reader before it ends in
        another state, its part is read again from there until both agree.
        """
        marks = np.zeros(len(texts), self.found.dtype)
        if not texts:
            return marks
        ends = np.cumsum([len(t) + 1 for t in texts])
        stream = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
        readers = max(1, min(READERS, len(stream) // 64))
        length = -(-len(stream) // readers)
        kinds = np.full(readers * length, self.kinds[END], self.table.dtype)
        kinds[:len(stream)] = self.kinds[stream]
        kinds = np.ascontiguousarray(kinds.reshape(readers, length).T)
        states = np.empty((length, readers), self.table.dtype)
        state = np.zeros(readers, self.table.dtype)
        at = np.empty(readers, self.table.dtype)
        for row, now in zip(kinds, states, strict=True):
            np.add(state, row, out=at)
            np.take(self.table, at, out=now, mode="clip")
            state = now
        wrong = np.arange(1, readers)
        while len(wrong):
            state, open_ = states[-1, wrong - 1], wrong
            ended = states[-1].copy()
            for row, now in zip(kinds, states, strict=True):
                state = self.table[state + row[open_]]
                differs = state != now[open_]
                if not differs.any():
                    break
                open_, state = open_[differs], state[differs]
                now[open_] = state
            wrong = np.flatnonzero(states[-1, :-1] != ended[:-1]) + 1
        step, reader = np.nonzero(states >= self.first_found * self.width)
        text = np.searchsorted(ends, reader * length + step, "right")
        np.bitwise_or.at(marks, text, self.found[states[step, reader] // self.width])
        return marks


def compile_all(patterns: list[str]) -> Automaton:
    """One minimal automaton that finds where any of ``patterns`` ends, wherever it starts."""
    parser = _Parser()
    start = parser.state()
    last = {}
    for i, pattern in enumerate(patterns):
        first, end = parser.add(pattern)
        parser.free[start].append(first)
        last[end] = i
    sets = {allowed for steps in parser.steps for allowed, _ in steps}
    member = np.array([[b in s for s in sets] for b in range(256)])
    _, example, kinds = np.unique(member, axis=0, return_index=True, return_inverse=True)

    def reached(state: int) -> int:
        """A bit for each state with transitions, or at an end, that can be reached without a byte."""
        states, waiting = {state}, [state]
        while waiting:
            for further in parser.free[waiting.pop()]:
                if further not in states:
                    states.add(further)
                    waiting.append(further)
        return sum(1 << s for s in states if parser.steps[s] or s in last)

    begin = reached(start)
    arrows = [[(kind, reached(to)) for allowed, to in steps for kind, byte in enumerate(example) if byte in allowed]
              for steps in parser.steps]
    numbers, rows, waiting = {begin: 0}, [], [begin]
    for states in waiting:
        after = [begin] * len(example)
        while states:
            state = states & -states
            states ^= state
            for kind, to in arrows[state.bit_length() - 1]:
                after[kind] |= to
        for to in after:
            if to not in numbers:
                numbers[to] = len(numbers)
                waiting.append(to)
        rows.append([numbers[to] for to in after])
    table = np.array(rows)
    found = np.array([sum(1 << i for s, i in last.items() if states >> s & 1) for states in waiting])
    same = np.unique(found, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([same, same[table]]), axis=0, return_inverse=True)[1]
        if finer.max() == same.max():
            break
        same = finer
    one = np.unique(same, return_index=True)[1]
    order = np.lexsort((one, found[one] > 0))
    row_of = np.argsort(order)
    width = len(example)
    merged = row_of[same[table[one[order]]]] * width
    return Automaton(merged.ravel().astype(np.uint32), kinds.ravel().astype(np.uint32), width,
                     found[one[order]].astype(np.uint32), int((found[one] == 0).sum()))
