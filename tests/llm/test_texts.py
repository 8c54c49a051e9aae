"""Operators on single texts: against plain versions of the same rules, and on odd rows.

Credentials, addresses and numbers in these texts are made up for the tests.
"""

import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pregao.llm import licenses, packing, personal, pieces, quality, secrets, toxicity
from pregao.llm.automaton import compile_all
from pregao.llm.wordpieces import WordPieces

PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
WORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
ODD = [None, "", " ", "\n\n", "a", "É à 日本 😀  ", "the the the", "x" * 3000, "don't STOP\tnow", "  two  spaces", "aaaa eeee " * 40]


def mixed(parts, n=400, seed=1):
    """Texts of random parts, which meet in ways that no one would write down."""
    rng = random.Random(seed)
    return ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(n)]


def docs(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "en", "ours") for i, t in enumerate(texts)], "doc_id long, text string, lang string, score string")


def test_pieces_equal_the_library(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = ODD + mixed(["th", "ing", " ", "  ", "▁", "é", "ee", "eee", "\n", "日", "http", "://", "00", "0"])
    table = docs(spark, texts).select("doc_id", pieces.encoded(F.col("text"), PIECES).alias("ids"))
    for row in table.withColumn("again", pieces.decoded(F.col("ids"), PIECES)).collect():
        want = model.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.again == model.decode(want)


def test_new_words_are_walked_together(monkeypatch):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    with open(PIECES, "rb") as file:
        model = pieces.PieceModel(file.read())
    alone = []
    monkeypatch.setattr(pieces.PieceModel, "last_pieces", lambda self, word: alone.append(word))
    texts = [" ".join(word[:20] for word in text.split()) for text in mixed(["th", "ing", " ", "é", "ee", "ß", "http", "0", "Ñ", "."])]
    for text, ids in zip(texts, model.encode_packed(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)
    assert not alone


def test_word_ids_equal_the_library():
    texts = ODD + mixed(["the", "ab", "'ll", "We'LL", " ", "\n", "É", "ß", "İ", "Σ", "12", "日", "!!", "…", "²", "|"])
    want = Tokenizer.from_file(WORDS).encode_batch([t or "" for t in texts], add_special_tokens=False)
    with open(WORDS, encoding="utf-8") as file:
        assert [i.tolist() for i in WordPieces(file.read()).encode(texts)] == [e.ids for e in want]


def test_each_different_word_is_looked_up_once():
    class Counted(dict):
        reads = 0

        def __getitem__(self, word):
            self.reads += 1
            return super().__getitem__(word)

    with open(WORDS, encoding="utf-8") as file:
        encoder = WordPieces(file.read())
    encoder.known = Counted()
    ids = encoder.encode(["the river's bank " * 500, "the bank, the river"])
    assert len(ids[0]) == 500 * len(encoder.encode(["the river's bank"])[0]) and encoder.known.reads <= 10


def test_packing_holds_every_token_once(spark):
    texts = ODD + mixed(["river ", "stone ", "cloud, ", "12 ", "green "], 300) + ["long " * 5000]
    rows = packing.pack_related(docs(spark, texts).coalesce(2), WORDS, window=256).toPandas()
    with open(WORDS, encoding="utf-8") as file:
        encoded = WordPieces(file.read()).encode(texts)
    for key, parts in rows.groupby("doc_id"):
        parts = parts.sort_values("start")
        whole = np.frombuffer(b"".join(parts.ids), "<u4")
        assert whole.tolist() == [*encoded[key].tolist(), packing.END]
        assert parts.start.tolist() == [0, *parts.length.cumsum()[:-1]] and (parts.doc_tokens == len(whole)).all()
    assert rows.doc_id.nunique() == len(texts) and packing.pack_related(docs(spark, []), WORDS).count() == 0
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        total = sequence.length.sum()
        assert total <= 256 and total & (total - 1) == 0


def test_packing_puts_related_documents_together():
    topics = [np.arange(k * 50, k * 50 + 50, dtype=np.uint32) for k in range(8)]
    texts = [topics[i % 8] for i in range(64)]
    pieces_ = [p for p in packing.Packer(window=200).add(list(range(64)), texts)]
    together = {}
    for p in pieces_:
        together.setdefault(p.sequence, set()).add(p.key % 8)
    assert max(map(len, together.values())) == 1


def test_packing_finds_relatives_across_shards(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices(["ka", "lo", "mi", "ten", "sor", "vu", "pel", "gri"], k=3))
    common, groups = [word() for _ in range(500)], [["".join(rng.choices("abcdefghijklmnoprstuvwz", k=7)) for _ in range(8)] for _ in range(1000)]
    texts = [" ".join(rng.choices(common, k=80) + rng.choices(groups[i % 1000], k=12)) for i in range(4000)]
    rows = packing.pack_related(docs(spark, texts).coalesce(1), WORDS).select("doc_id", "sequence_id").distinct().toPandas()
    rows["topic"] = rows.doc_id % 1000
    beside = rows.groupby(["sequence_id", "topic"]).doc_id.transform("nunique") > 1
    assert rows[beside].doc_id.nunique() > 0.4 * len(texts)


def test_automaton_agrees_with_expressions():
    patterns = ["ab{3}c", "(x|yz)+[0-9]", "q?w*e", "AK[A-Z]{4}"]
    texts = [t.encode() for t in mixed(list("abcxyz019qweAKZé\n") + ["abbbc", "AKAA"], 3000)]
    marks = compile_all(patterns).scan(texts)
    for text, mark in zip(texts, marks, strict=True):
        assert int(mark) == sum(1 << i for i, p in enumerate(patterns) if re.search(p.encode(), text))


def test_secrets_equal_plain_search(spark):
    texts = ODD + mixed(["password", '="', " : ", "AKIA", "0a", "F", "deadbeef", "\n", "é", "ghp_", "token", "12345678", "QWERTY12", "PRIVATE KEY-----", "-----BEGIN "])
    rules = secrets.COMMON + secrets.ISSUED
    found = docs(spark, texts).select("doc_id", secrets.secret_spans(F.col("text")).alias("s"), secrets.hide_secrets(F.col("text")).alias("h")).collect()
    for row in found:
        text = texts[row.doc_id] or ""
        want = sorted((m.start(), i, m.end()) for i, r in enumerate(rules) for m in re.finditer(r.extent, text)
                      if m.end(r.part) - m.start(r.part) >= r.size)
        assert [tuple(s) for s in row.s] == [(rules[i].kind, a, b) for a, i, b in want]
        assert (row.h == texts[row.doc_id]) if not want else "<secret>" in row.h


@pytest.mark.parametrize("text,kind,span", [
    ("write to joe.doe (at) example [dot] com now", "email", "joe.doe (at) example [dot] com"),
    ("jo at mail dot example dot org", "email", "jo at mail dot example dot org"),
    ("ask jоe@exаmple.com", "email", "jоe@exаmple.com"),
    ("call plus one two three four five six seven eight nine", "phone", "plus one two three four five six seven eight nine"),
    ("card ４111 1111 1111 1111.", "card", "４111 1111 1111 1111"),
    ("ask jane (at) example.com", "email", "jane (at) example.com"),
    ("ask jane@example [dot] com", "email", "jane@example [dot] com"),
    ("call plus 49 170 1234567", "phone", "plus 49 170 1234567"),
    ("call +4 Six 170 1234567", "phone", "+4 Six 170 1234567"),
    ("host 10.0.zero.17", "ip", "10.0.zero.17"),
    ("ask jane@exam\u00adple.com", "email", "jane@exam\u00adple.com"),
    ("host 10.0.0 dot 7 is the server", "ip", "10.0.0 dot 7"),
    ("a@b [dot] c now", "email", "a@b [dot] c"),
])
def test_disguised_data_is_found_in_place(text, kind, span):
    assert [(k, text[s:e], plain) for k, s, e, plain in personal.personal_data(text)] == [(kind, span, False)]


def test_disguises_map_back_wherever_they_stand():
    rng = np.random.default_rng(11)
    # Addresses and numbers made up for the test.
    forms = {"email": ["a{at}b{dot}c", "jo{at}mail{dot}example{dot}org", "x.y{at}z{dot}io"], "ip": ["1{dot}2{dot}3{dot}4", "10.0{dot}0.7"],
             "phone": ["{plus}49 170 1234567", "{plus}1 five five 51234567"]}
    signs = {"at": ["@", " (at) ", "[at]"], "dot": [".", " dot ", " [dot] ", "(dot)"], "plus": ["+", "plus "]}
    for _ in range(300):
        text, want = "", []
        for kind in rng.choice(list(forms), rng.integers(1, 5)):
            text += str(rng.choice(["", "see ", "é: ", "\u00ad- "])) if not text else str(rng.choice([", or ", "; é ", "\n- "]))
            span = str(rng.choice(forms[kind])).format(**{name: rng.choice(sign) for name, sign in signs.items()})
            want.append((kind, span))
            text += span
        text += str(rng.choice(["", " end", "; x"]))
        assert sorted((k, text[s:e]) for k, s, e, _ in personal.personal_data(text)) == sorted(want), text


def test_plain_data_and_clean_texts():
    text = "a@b.c at 10.0.0.256, 10.0.0.25 or +1 (243) 555-5526; 4111 1111 1111 1111 and 4111 1111 1111 1112"
    assert [(k, text[s:e]) for k, s, e, _ in personal.personal_data(text)] == [
        ("email", "a@b.c"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (243) 555-5526")]
    for clean in (*ODD, "one at a time, dot the i", "two or three of the five", "fıve or ſix, one pluſ 2"):
        assert personal.personal_data(clean) == []


def test_license_notices_and_phrases(spark):
    texts = ["x\nLicensed under the Apache License, Version 2.0.", "All  RIGHTS, reserved", "CC BY cc-by", "the license of the version",
             "Permission is granted, free of charge, to any person obtaining a copy of this software", None, ""]
    found = {r.doc_id: r for r in licenses.license_labels(docs(spark, texts)).collect()}
    assert [found[i].labels for i in range(7)] == [["apache"], ["reserved"], ["cc-by"], [], ["mit"], [], []]
    assert [len(found[i].phrases) for i in range(7)] == [0, 1, 2, 0, 0, 0, 0]
    assert found[0].n_words == 9 and found[5].n_words == 0 and 0.8 <= found[4].score < 1
    assert licenses.license_labels(docs(spark, [])).count() == 0


def test_license_notices_over_line_breaks(spark):
    texts = ["/*\n * Redistribution and use in source and binary forms, with or without\n"
             " * modification, are permitted provided that the following conditions are met:\n */",
             "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was not\n",
             "Released\n\nunder\nthe MIT\nLicense", "Er kommt mit.\nLicensed under the Apache License, Version 2.0.",
             "released " + "river " * 9 + "\nunder the\n" + "stone " * 9 + "mit license"]
    found = {r.doc_id: r for r in licenses.license_labels(docs(spark, texts)).collect()}
    assert [found[i].labels for i in range(5)] == [["bsd"], ["mpl"], ["mit"], ["apache"], []]
    assert [found[i].score for i in range(5)] == [1, 1, 1, 1, 0]


def test_text_statistics():
    text = "one two three\none two three\nfour #$ five\n\n"
    assert quality.text_statistics(text) == (9, 32, 2, 1, 6)
    assert quality.text_statistics(None) == (0, 0, 0, 0, 0)


def test_quality_rejects_odd_language(spark):
    rng = random.Random(2)
    syllables = ["ka", "lo", "mi", "ten", "sor", "vu"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 3)))
    good = [" ".join(word() for _ in range(120)) for _ in range(80)]
    noise = " ".join("".join(rng.choices("qwxzjkpyfgbv", k=8)) for _ in range(120))
    rows = {r.doc_id: r for r in quality.score_quality(docs(spark, [*good, noise, "short", None])).collect()}
    assert all(rows[i].kept for i in range(80)) and not rows[80].kept and not rows[80].base_failed
    assert rows[81].base_failed and rows[82].base_failed
    kept = quality.good_documents(docs(spark, [*good, noise, None]))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(80)) and kept.columns == ["doc_id", "text", "lang", "score"]
    assert quality.score_quality(docs(spark, [])).count() == 0


def test_quality_judges_rare_languages_by_themselves(spark, monkeypatch):
    rng = random.Random(3)
    text = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(120))
    texts = [*(text(["ka", "lo", "mi", "ten", "sor", "vu"]) for _ in range(1100)), text("qwxzjkpyfgbv")]
    table = docs(spark, texts).withColumn("lang", F.when(F.col("doc_id") < 1090, "en").otherwise(F.col("doc_id").cast("string")))
    for few in (quality.FEW_BANDS, 0):
        monkeypatch.setattr(quality, "FEW_BANDS", few)
        assert quality.score_quality(table).where("kept").count() == len(texts)
    assert not quality.score_quality(table.withColumn("lang", F.lit("en"))).where("doc_id = 1100").first().kept


def test_quality_tells_letters_of_any_script_apart(spark, monkeypatch):
    rng = random.Random(6)
    syllables = ["\u0430\u0431", "\u0432\u0433", "\u0434\u0435", "\u0436\u0437"]
    texts = [" ".join("".join(rng.choices(syllables, k=3)) for _ in range(120)) for _ in range(81)]
    # Made-up noise: half of the last text's letters give way to those eight code points further on.
    texts[80] = "".join(chr(ord(c) + 8 * rng.randint(0, 1)) if c != " " else c for c in texts[80])
    texts.append(texts[0].replace(" ", " # ", 20))
    found = []
    for few in (quality.FEW_GRAMS, 100):
        monkeypatch.setattr(quality, "FEW_GRAMS", few)
        rows = quality.score_quality(docs(spark, texts)).orderBy("doc_id").collect()
        assert [r.kept for r in rows] == [True] * 80 + [False] * 2 and not rows[80].base_failed and not rows[81].base_failed
        found.append([r.perplexity for r in rows])
    assert np.allclose(*found, rtol=1e-5)
    assert sorted(r.doc_id for r in quality.good_documents(docs(spark, texts)).collect()) == list(range(80))


def test_kneser_ney_sums_to_one():
    codes, counts = np.unique(quality.codes_of("abracadabra abra cadabra " * 3), return_counts=True)
    model = quality.kneser_ney(codes, counts)
    seen = np.exp(model.log_probs[(model.codes >> quality.CLASS_BITS) == (codes[-1] >> quality.CLASS_BITS)]).sum()
    assert 0 < seen <= 1 + 1e-6


def test_toxicity_on_texts_held_out(spark):
    rng = random.Random(4)
    plain = ["river", "stone", "cloud", "green", "walks", "over", "hills"]
    make = lambda bad: " ".join(rng.choices(plain, k=40) + (["grumblefitz"] * 2 if bad else []))
    texts = [make(i % 4 == 0) for i in range(400)]
    table = docs(spark, [*texts, None])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(7, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table, labels)
    scores = {r.doc_id: r.s for r in table.select("doc_id", toxicity.toxicity_score(model, table).alias("s")).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 4 == 0) for i in range(200, 400)]) > 0.97 and scores[400] < 0.5
    assert toxicity.fit_toxicity(table, labels.where("false")).score("grumblefitz") < 0.5


def test_toxicity_knows_many_insults(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijklmnoprstuvwz", k=9))
    plain, insults = [word() for _ in range(300)], [word() for _ in range(150)]
    texts = [" ".join(rng.choices(plain, k=60) + ([rng.choice(insults)] * 2 if i % 4 == 0 else [])) for i in range(7000)]
    table = docs(spark, texts)
    model = toxicity.fit_toxicity(table, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(6000)], "doc_id long, toxic int"))
    assert all((model.score(texts[i]) >= 0.5) == (i % 4 == 0) for i in range(6000, 7000))
    assert all(model.score(f"{plain[0]} {insult} {plain[1]}") >= 0.5 for insult in insults)


def test_texts_are_encoded_and_decoded_by_one_worker(spark):
    rows = spark.createDataFrame([("Zwei  Wörter\n",), ("",), (None,)], "text string")
    both = rows.select(pieces.encoded_and_decoded(F.col("text"), PIECES).alias("coded"), pieces.encoded(F.col("text"), PIECES).alias("ids"))
    found = both.select("coded.ids", "coded.text", F.col("ids").alias("alone")).collect()
    assert [r.text for r in found] == ["Zwei  Wörter\n", "", ""] and all(r.ids == r.alone for r in found)
