"""Personal data in texts, plain or disguised, with the places in the source.

A disguised text is rewritten by transducers: look-alike characters become
ASCII, spelled digits become digits, and forms such as ``(at)`` and ``[dot]``
become signs.  Each rewriting notes where every part came from, so what is
found in the rewritten text is given by its place in the source.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from bisect import bisect_right

from pyspark.sql import Column

from pregao.llm.batches import list_udf

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
KINDS = ("email", "ip", "card", "phone")

DIGITS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
#: Cyrillic and Greek letters that look like these Latin ones.
LOOKALIKES = dict(zip("асеорхуіјѕԁһАВЕКМНОРСТХІЈЅοΟΑΒΕΗΙΚΜΝΡΤΧ", "aceopxyijsdhABEKMHOPCTXIJSoOABEHIKMNPTX", strict=True))
_OPEN, _SHUT, _DIGIT = r"[(\[{<]\s*", r"\s*[)\]}>]", f"(?a:{'|'.join(DIGITS)})"
_DOT = rf"(?:\s*{_OPEN}dot{_SHUT}\s*|\s+dot\s+)"
#: What is rewritten, by the name of its group.
REWRITTEN = re.compile(
    rf"(?P<hidden>[­​-‏⁠﻿]+)"
    rf"|(?P<at>\s*{_OPEN}at{_SHUT}\s*|\s+at\s+(?=[a-z0-9-]+{_DOT}[a-z0-9]))"
    rf"|(?P<dot>(?<=[a-z0-9]){_DOT}(?=[a-z0-9]))"
    rf"|(?P<plus>\b(?a:plus)\s+(?={_DIGIT}\b|[0-9]))"
    rf"|\b(?P<digit>{_DIGIT})\b", re.IGNORECASE)
#: Words of which one is in every disguise but ``(at)``, in lower case.
DISGUISES = ("dot", "plus", *DIGITS)
AT = re.compile(rf"{_OPEN}at{_SHUT}")


def disguised(text: str) -> bool:
    """Whether there may be anything to rewrite."""
    small = text.lower()
    return any(word in small for word in DISGUISES) or bool(AT.search(small)) or not text.isascii() and bool(UNUSUAL.search(text))


def _plain_characters() -> dict[int, str]:
    """Full-width forms, digits of any script and look-alikes, by the ASCII character they stand for."""
    wide = {c: chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
    digits = {c: str(unicodedata.decimal(chr(c))) for c in range(0x80, sys.maxunicode + 1) if chr(c).isdecimal()}
    return digits | wide | {ord(a): b for a, b in LOOKALIKES.items()}


PLAIN = _plain_characters()
#: Invisible signs, and all beyond Latin letters, where the look-alikes are.
UNUSUAL = re.compile("[\xad\u0250-\U0010ffff]")


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """Place in ``KINDS``, start and end of each identifier, in that order; those of a kind don't overlap."""
    found = [(0, *m.span()) for m in EMAIL.finditer(text)] if "@" in text else []
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def rewritten(text: str) -> tuple[str, list[int], list[tuple[int, int | None]]]:
    """``text`` without disguises; where its parts begin, and where each starts in the source.

    A part that was replaced counts as a whole, so its end in the source is given too; others
    match the source character by character and have none.
    """
    parts, starts, sources, done, size = [], [], [], 0, 0

    def add(part: str, start: int, end: int | None = None) -> None:
        nonlocal size
        if part:
            parts.append(part)
            starts.append(size)
            sources.append((start, end))
            size += len(part)

    plain = text.translate(PLAIN)
    for m in REWRITTEN.finditer(plain):
        add(plain[done:m.start()], done)
        new = {"hidden": "", "at": "@", "dot": ".", "plus": "+"}.get(m.lastgroup)
        add(str(DIGITS.index(m[0].lower())) if new is None else new, *m.span())
        done = m.end()
    add(plain[done:], done)
    return "".join(parts), starts, sources


def personal_data(text: str | None) -> list[tuple[str, int, int, bool]]:
    """Kind, start and end (exclusive, in characters) of personal data, and whether it is in plain form.

    In the order of ``KINDS``, then of start.  Disguised data is given where it
    doesn't overlap plain data of its kind.
    """
    text = text or ""
    found = [(*span, True) for span in identifiers(text)]
    if disguised(text):
        new, starts, sources = rewritten(text)
        taken = [span[:3] for span in found]
        for kind, start, end in identifiers(new):
            start, end = source(starts, sources, start)[0], source(starts, sources, end - 1)[1]
            if not any(k == kind and s < end and start < e for k, s, e in taken):
                found.append((kind, start, end, False))
    return [(KINDS[kind], start, end, plain) for kind, start, end, plain in sorted(found)]


def source(starts: list[int], sources: list[tuple[int, int | None]], at: int) -> tuple[int, int]:
    """Start and end in the source of the character ``at`` of a rewritten text."""
    part = bisect_right(starts, at) - 1
    start, end = sources[part]
    return (start + at - starts[part], start + at - starts[part] + 1) if end is None else (start, end)


def personal_spans(text: Column) -> Column:
    """A column with the :func:`personal_data` of each text; null and empty texts have none."""
    return list_udf(lambda texts: [personal_data(t) for t in texts],
                    "array<struct<kind string, start int, end int, plain boolean>>")(text)
