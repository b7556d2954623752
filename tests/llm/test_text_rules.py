"""Licence places and quality measures against plain readings of the same rules. All texts are made up for the tests."""

import random
import re
from collections import Counter
from math import comb

from pyspark.sql import functions as F

from txnflow.llm.licenses import MIN_SHARE, PHRASES, TEMPLATES, license_places
from txnflow.llm.quality import binomial_tail, quality_verdicts, text_measures

ODD_TEXTS = [None, "", " \n\t", "a", "a a a a", "a b a b a b a", "x\n\nx\n x\nx", "É é\x0b#$ <b>", "MIT License",
             "the mit-license, Apache\nLicense; general public license mit license", "license", "public license"]


def random_texts(seed, vocabulary, n=60):
    rng = random.Random(seed)
    return [rng.choice([" ", "\n", "  "]).join(rng.choices(vocabulary, k=rng.choice([3, 20, 90]))) for _ in range(n)]


def test_base_licence_places(spark):
    texts = ODD_TEXTS + random_texts(1, ["mit", "License", "apache", "general", "public", "x,y"])
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in license_places(
        spark.createDataFrame(rows, "doc_id long, text string, words int, hits string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        found = [(at, label) for p, label in PHRASES.items() for at in range(len(words))
                 if words[at:at + len(p.split())] == p.split()]
        starts = [at for at, _ in found]
        assert (got[i].n_words, got[i].n_base) == (len(words), len(found)), text
        assert (got[i].first_word, got[i].last_word) == (min(starts, default=None), max(starts, default=None))
        assert got[i].base_labels == ",".join(sorted({label for _, label in found}))
        assert set(got[i].base_labels.split(",")) <= set(got[i].labels.split(",")) | {""}


def test_quoted_licence_without_its_name(spark):
    grant = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
             "provided that the following conditions are met")
    rows = [(1, f"Hello. {grant}: none"), (2, "use in source forms"), (3, "redistribution of binary conditions")]
    got = {r.doc_id: (r.labels, r.n_base) for r in license_places(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("bsd", 0), 2: ("", 0), 3: ("", 0)}


def test_notices_against_a_search_at_every_word(spark):
    rng = random.Random(4)
    texts = ["Licensed under CC BY-NC 4.0.", "// SPDX-License-Identifier: Apache-2.0", "by and under", None]
    for _, _, passage in TEMPLATES * 3:
        words = passage.split()
        words[rng.randrange(len(words))] = rng.choice(["other", "license", "the"])
        texts += [f"the license {passage} {' '.join(words)}", " ".join(words)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in license_places(rows).collect()}

    def fits(words, at, key, passage):
        key_at = at + passage[:passage.index(key)].count(" ")
        same = sum(a == b for a, b in zip(words[at:], passage.split(), strict=False))
        return words[key_at:key_at + len(key.split())] == key.split() and same >= MIN_SHARE * len(passage.split())

    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        labels = {label for label, key, passage in TEMPLATES for at in range(len(words)) if fits(words, at, key, passage)}
        labels |= {label for p, label in PHRASES.items() if f" {p} " in f" {' '.join(words)} "}
        assert got[i] == ",".join(sorted(labels)), text
    assert (got[0], got[1], got[2]) == ("cc,cc-nc", "apache", "")
    assert license_places(rows.limit(0)).count() == 0


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def test_text_measures(spark):
    texts = ODD_TEXTS + random_texts(2, ["a", "b", "c", "d#", "Ä"]) + ["w " * 5000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r[0]: tuple(r[1:]) for r in text_measures(df).select("doc_id", *columns).collect()}
    assert got == {i: measures(t) for i, t in enumerate(texts)}


def test_binomial_tail(spark):
    rows = [(k, n) for n in (10, 300, 2000) for k in (0, 1, 2, 15) if k < n * 0.01]
    df = spark.createDataFrame(rows, "k long, n long").select("k", "n", F.exp(binomial_tail("k", "n", 0.01)).alias("p"))
    for k, n, p in df.collect():
        exact = sum(comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1))
        assert abs(p - exact) < 1e-9


def test_cutoffs_spare_good_texts(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = [(i, " ".join(word() + ("##" if i % 4 == 0 else "") for _ in range(60)), "en", int(i % 4 != 0)) for i in range(1600)]
    docs = spark.createDataFrame([r[:3] for r in rows] + [(None, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_verdicts(docs, labels).collect()}
    assert all(got[i].kept == bool(good) for i, _, _, good in rows)
    assert got[None].base_failed and not got[None].kept
    # With few labels nothing can be guaranteed, so only the base rules reject.
    assert all(r.kept != r.base_failed for r in quality_verdicts(docs, labels.limit(20)).collect())
