"""Credentials in texts, found by one automaton for all rules.

The rules' expressions are compiled into a single table of transitions, which
is followed once over the bytes of all texts.  It tells which rules match in
which text; only there is the exact extent of each match worked out.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column

from pregao.llm.automaton import Automaton, compile_all
from pregao.llm.batches import list_udf


def either_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)


@dataclass(frozen=True)
class Rule:
    """What marks a secret, and how far it extends.

    ``least`` is what every match that counts holds; ``extent`` finds whole matches, of
    which those with fewer than ``size`` characters, in group ``part``, are dropped.
    """

    kind: str
    least: str
    extent: str
    size: int
    part: int = 0


_NAMES = f"({'|'.join(map(either_case, ('password', 'passwd', 'secret', 'token', 'api_?key')))})"
_ASSIGN = _NAMES + "[\"']?[ ]*[:=][ ]*[\"']?"
#: Assigned passwords, access keys and hexadecimal keys.
COMMON = (
    Rule("assign", _ASSIGN + "[A-Za-z0-9+/_.=-]{6}", _ASSIGN + "([A-Za-z0-9+/_.=-]+)", 6, 2),
    Rule("access", "AKIA[A-Z0-9]{16}", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "[0-9a-f]{24}", "[0-9a-f]+", 24),
)
#: Keys with a form of their own: private key files, code host, chat and signed web tokens.
ISSUED = (
    Rule("private", "PRIVATE KEY-----", "-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?", 0),
    Rule("host", "gh[opsu]_", "gh[opsu]_[A-Za-z0-9]+", 20),
    Rule("chat", "xox[abprs]-", "xox[abprs]-[0-9A-Za-z-]+", 13),
    Rule("signed", "[.]eyJ", "eyJ[A-Za-z0-9_-]+[.]eyJ[A-Za-z0-9_-]+(?:[.][A-Za-z0-9_-]+)?", 0),
)


@lru_cache(maxsize=8)
def compiled(rules: tuple[Rule, ...]) -> Automaton:
    return compile_all([rule.least for rule in rules])


def secrets_in(texts: list[str | None], rules: tuple[Rule, ...],
               automaton: Automaton | None = None) -> list[list[tuple[str, int, int]]]:
    """Kind, start and end (exclusive, in characters) of the secrets of each text.

    They are in order of start, then of the rules.  Matches of one rule don't
    overlap; those of different rules may.  ``automaton`` is that of the rules,
    compiled here if it isn't given.
    """
    extents = [re.compile(rule.extent) for rule in rules]
    marks = (automaton or compiled(rules)).scan([(t or "").encode("utf-8", "replace") for t in texts])
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for row in marks.nonzero()[0]:
        spans = []
        for i, (rule, extent) in enumerate(zip(rules, extents, strict=True)):
            if int(marks[row]) >> i & 1:
                spans += [(m.start(), i, m.end()) for m in extent.finditer(texts[row])
                          if m.end(rule.part) - m.start(rule.part) >= rule.size]
        found[row] = [(rules[i].kind, start, end) for start, i, end in sorted(spans)]
    return found


def secret_spans(text: Column, rules: tuple[Rule, ...] = COMMON + ISSUED) -> Column:
    """A column with the secrets of each text: ``kind``, ``start`` and ``end`` in characters.

    Null and empty texts have none.
    """
    automaton = compiled(rules)
    return list_udf(lambda texts: secrets_in(texts, rules, automaton), "array<struct<kind string, start int, end int>>")(text)


def hide_secrets(text: Column, rules: tuple[Rule, ...] = COMMON + ISSUED, mark: str = "<secret>") -> Column:
    """The texts with each secret replaced by ``mark``; overlapping ones by a single mark.

    Of an assignment the name goes as well.  A null text stays null.
    """

    automaton = compiled(rules)

    def hide(texts: list[str | None]) -> list[str | None]:
        hidden = []
        for text, spans in zip(texts, secrets_in(texts, rules, automaton), strict=True):
            kept, done = [], 0
            for _, start, end in spans:
                if start >= done:
                    kept += [text[done:start], mark]
                done = max(done, end)
            hidden.append("".join([*kept, text[done:]]) if spans else text)
        return hidden

    return list_udf(hide, "string")(text)
