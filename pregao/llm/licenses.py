"""Licence notices in texts, by exact set-similarity join with known notices.

A text has a notice if enough of the notice's distinct words stand in one line,
or in a run of as many words as the notice has, wherever its lines break.  The
words are put in order of how few documents use them.  A text with enough of a
notice's words has one of its rarest (prefix filter), has enough known words at
all (length filter), and enough of them from the first common one on (positional
filter), so only few texts are searched for the place, and none that matches is
missed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Signs that separate words, once letters are in lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Share of a notice's words that a line or run of words must hold.
CONTAINMENT = 0.8

#: Phrases that name terms by themselves.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Sentences by which works are put under a licence.
NOTICES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
)


def small_letters(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other signs as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: Column) -> Column:
    return F.filter(F.split(text, SEPARATORS), lambda w: w != "")


def _places(found: Column, phrase: list[str], label: str) -> Column:
    """Where the words of ``phrase`` stand one after another."""

    def is_here(i: Column) -> Column:
        same = F.lit(True)
        for k, word in enumerate(phrase):
            same = same & F.coalesce(F.get(found, i + k) == word, F.lit(False))
        return same

    starts = F.filter(F.sequence(F.lit(0), F.size(found)), is_here)
    return F.transform(starts, lambda i: F.struct(i.alias("start"), (i + len(phrase) - 1).alias("end"), F.lit(label).alias("label")))


def _phrase_places(text: Column) -> Column:
    """``start``, ``end`` (in words) and ``label`` of every phrase in a text in small letters."""

    def places(found: Column) -> Column:
        return F.concat(*(_places(found, phrase.split(" "), label) for phrase, label in PHRASES.items()))

    likely = "|".join(phrase.replace(" ", SEPARATORS) for phrase in PHRASES)
    none = F.array().cast("array<struct<start: int, end: int, label: string>>")
    return F.when(text.rlike(likely), F.flatten(F.transform(F.array(words(text)), places))).otherwise(none)


def _known_words(text: Column, known: list[str]) -> Column:
    return F.array_intersect(F.split(text, SEPARATORS), F.array(*map(F.lit, known)))


def word_order(docs: DataFrame, text: str, notices: DataFrame) -> list[str]:
    """The words of all notices, those in the fewest documents first.

    Only these words are counted, over all documents; they are as few as the notices.
    """
    known = [r["word"] for r in notices.select(F.explode("words").alias("word")).distinct().collect()]
    counts = (docs.select(F.explode(_known_words(small_letters(F.col(text)), known)).alias("word"))
              .groupBy("word").count().collect())
    used = {r["word"]: r["count"] for r in counts}
    return sorted(known, key=lambda w: (used.get(w, 0), w))


def notice_table(docs: DataFrame, notices: tuple[tuple[str, str], ...]) -> DataFrame:
    """``label``, ``length`` in words and distinct ``words`` of each notice."""
    table = docs.sparkSession.createDataFrame(list(notices), "label string, text string")
    found = words(small_letters(F.col("text")))
    return table.select("label", F.size(found).alias("length"), F.array_distinct(found).alias("words"))


def _most_held(text: Column, known: Column, length: Column) -> Column:
    """The most of the ``known`` words that a line of ``text`` holds, or a run of ``length`` words."""
    held = lambda found: F.size(F.array_intersect(found, known))
    lines = F.transform(F.split(text, "\n"), lambda line: held(F.split(line, SEPARATORS)))

    def runs(found: Column) -> Column:
        return F.array_max(F.transform(found, lambda word, i: F.when(
            F.array_contains(known, word), held(F.slice(found, i + 1, length))).otherwise(0)))

    return F.greatest(F.array_max(lines), F.get(F.transform(F.array(words(text)), runs), F.lit(0)))


def matching_notices(docs: DataFrame, key: str, text: str, notices: tuple[tuple[str, str], ...] = NOTICES,
                     containment: float = CONTAINMENT) -> DataFrame:
    """``key``, ``label`` and ``share`` of every notice of which a text holds ``containment`` of the words in one place."""
    table = notice_table(docs, notices)
    order = word_order(docs, text, table)
    rank = F.create_map(*(F.lit(x) for i, w in enumerate(order) for x in (w, i)))
    ranks = lambda column: F.array_sort(F.transform(column, lambda w: rank[w]))
    needed = F.ceil(F.size("ranks") * containment - 1e-9).cast("int")
    table = table.withColumn("ranks", ranks(F.col("words"))).withColumn("needed", needed)
    prefix = table.select("*", F.posexplode(F.slice("ranks", 1, F.size("ranks") - F.col("needed") + 1)).alias("place", "rank"))
    least = table.agg(F.min("needed")).first()[0]
    small = docs.select(F.col(key).alias("key"), small_letters(F.col(text)).alias("content"))
    held = (small.select("*", ranks(_known_words(F.col("content"), order)).alias("held"))
            .where(F.size("held") >= least))
    candidates = held.select("*", F.posexplode("held").alias("at", "rank")).join(F.broadcast(prefix), "rank").where(
        (F.least(F.size("held") - F.col("at"), F.size("ranks") - F.col("place")) >= F.col("needed"))
        & ~F.arrays_overlap(F.slice("held", 1, F.col("at")), F.slice("ranks", 1, F.col("place")))
        & (F.size(F.array_intersect("held", "ranks")) >= F.col("needed")))
    most = F.array(_most_held(F.col("content"), F.col("words"), F.col("length")))
    found = candidates.select("key", "label", "ranks", F.explode(F.filter(most, lambda n: n >= F.col("needed"))).alias("n"))
    return found.select("key", "label", (F.col("n") / F.size("ranks")).alias("share"))


def license_labels(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   notices: tuple[tuple[str, str], ...] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """Licence phrases and notices of every document.

    Returns ``key``, ``n_words``, ``phrases`` (``start`` and ``end`` in words,
    and ``label``), ``labels`` of both kinds, distinct and sorted, and
    ``score``: 1 with a phrase, else the largest share of a notice's words in
    one place, 0 without any.  A null text counts as empty.  Rows with equal keys
    share the labels of their notices; rows without a key have phrases only.
    """
    small = small_letters(F.coalesce(F.col(text), F.lit("")))
    base = docs.select(F.col(key).alias("key"), F.regexp_count(small, F.lit(WORD)).cast("long").alias("n_words"),
                       _phrase_places(small).alias("phrases"))
    found = matching_notices(docs, key, text, notices, containment).groupBy(F.col("key").alias("same")).agg(
        F.collect_set("label").alias("found"), F.max("share").alias("share"))
    labels = F.array_union(F.transform("phrases", lambda p: p["label"]), F.coalesce("found", F.array().cast("array<string>")))
    return base.join(found, F.col("key") == F.col("same"), "left").select(
        F.col("key").alias(key), "n_words", "phrases", F.array_sort(F.array_distinct(labels)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
