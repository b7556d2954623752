"""Licences named or quoted in texts, found through a positional index of rare licence words.

Each template is a passage that grants a licence. Its rarest words, by inverse
document frequency over all texts, are indexed with their positions. A rare word
found in a text proposes where each template would start; where two of them agree
on a start, the passage is compared. A match counts if the template's key phrase
stands at its place and most of its other words do too.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Places of these phrases are always reported under their label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Label, key phrase and passage, as the licences' own notices word them.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files"),
    ("mit", "released under the mit license", "released under the mit license"),
    ("apache", "licensed under the apache license", "licensed under the apache license version 2 0"),
    ("apache", "in compliance with the license",
     "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "terms of the gnu general public license",
     "you can redistribute it and or modify it under the terms of the gnu general public license as published by the "
     "free software foundation"),
    ("gpl", "gnu general public license", "licensed under the gnu general public license version"),
    ("lgpl", "gnu lesser general public license",
     "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("cc", "creative commons attribution", "licensed under a creative commons attribution"),
    ("cc", "licensed under cc by", "licensed under cc by"),
    ("cc-nc", "creative commons attribution noncommercial", "licensed under a creative commons attribution noncommercial"),
    ("cc-nc", "cc by nc", "licensed under cc by nc"),
    ("cc0", "dedicated the work to the public domain",
     "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("unlicense", "free and unencumbered software",
     "this is free and unencumbered software released into the public domain"),
    ("isc", "copy modify and or distribute this software",
     "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("epl", "eclipse public license",
     "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("apache", "terms and conditions for use reproduction and distribution",
     "apache license version 2 0 january 2004 terms and conditions for use reproduction and distribution"),
    ("gpl", "free copyleft license",
     "the gnu general public license is a free copyleft license for software and other kinds of works"),
    *((label, f"spdx license identifier {label}", f"spdx license identifier {label}")
      for label in ("mit", "apache", "gpl", "lgpl", "agpl", "bsd", "mpl", "isc", "epl", "cc0", "unlicense")),
]
# Words of each template that are indexed; two of them have to agree on where it starts.
RARE_WORDS = 3
MIN_SHARE = 0.7
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL), SEPARATORS), "")


def word_weights(docs: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every template word over the texts of ``docs``."""
    vocabulary = sorted({w for _, _, passage in TEMPLATES for w in passage.split()})
    used = docs.select(F.array_intersect(F.array(*map(F.lit, vocabulary)), _words(F.col("text"))).alias("used"))
    found = used.agg(F.count("*").alias("n"), *(F.count_if(F.array_contains("used", w)).alias(w) for w in vocabulary)) \
        .first().asDict()
    return {w: log((found["n"] + 1) / (found[w] + 1)) for w in vocabulary}


def _postings(weights: dict[str, float]) -> dict[str, list[tuple[int, int]]]:
    """``(template, position)`` pairs of each template's rarest words."""
    out: dict[str, list[tuple[int, int]]] = {}
    for t, (_, _, passage) in enumerate(TEMPLATES):
        words = passage.split()
        for w in sorted(set(words), key=lambda w: (-weights[w], w))[:RARE_WORDS]:
            out.setdefault(w, []).extend((t, i) for i, x in enumerate(words) if x == w)
    return out


def license_places(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with the licences that its text names or quotes.

    Words are runs of letters, digits and characters beyond ASCII, A-Z in lower
    case. Returns doc_id, n_words, n_base (places of the phrases in ``PHRASES``),
    first_word and last_word (the smallest and the largest start of these, null
    without any), base_labels, labels (these and those of matching templates; both
    sorted and joined by commas) and score: 1 with a phrase, else the share of its
    words that the best template finds in place. Null and empty texts have no
    words and no labels. Repeated rows are judged alike; other columns are ignored.
    """
    postings = _postings(word_weights(docs))
    index = F.create_map(*(x for w, places in sorted(postings.items()) for x in (
        F.lit(w), F.array(*(F.struct(F.lit(t).alias("t"), F.lit(i).alias("i")) for t, i in places)))))
    templates = F.array(*(F.struct(
        F.lit(label).alias("label"), F.array(*map(F.lit, passage.split())).alias("words"),
        F.lit(passage[:passage.index(key)].count(" ")).alias("key_at"), F.array(*map(F.lit, key.split())).alias("key"))
        for label, key, passage in TEMPLATES))
    rare = F.array(*map(F.lit, sorted(postings)))
    phrases = [(p.split(), label) for p, label in PHRASES.items()]

    def stands(at: Column, words: list[str]) -> Column:
        """Whether ``words`` end at position ``at``."""
        test = F.lit(True)
        for back, w in enumerate(reversed(words)):
            test = test & F.coalesce(F.get("words", at - back) == w, F.lit(False))
        return test

    def places(at: Column) -> Column:
        return F.array_compact(F.array(*(
            F.when(stands(at, words), F.struct((at - len(words) + 1).cast("long").alias("at"), F.lit(label).alias("label")))
            for words, label in phrases)))

    def share(start: Column, words: Column) -> Column:
        fits = F.filter(F.transform(words, lambda w, i: F.coalesce(F.get("words", start + i) == w, F.lit(False))), lambda x: x)
        return F.size(fits) / F.size(words)

    def match(place: Column) -> Column:
        template = F.get(templates, place["t"])
        key_fits = F.slice("words", place["start"] + template["key_at"] + 1, F.size(template["key"])) == template["key"]
        return F.struct(template["label"].alias("label"),
                        F.when(key_fits, share(place["start"], template["words"])).otherwise(0.0).alias("share"))

    ends = sorted({words[-1] for words, _ in phrases})
    keys = F.array(*map(F.lit, sorted({*postings, *ends})))
    positions = F.filter(F.transform("words", lambda w, i: F.when(F.array_contains(keys, w), i)), lambda i: i.isNotNull())
    none = F.array().cast("array<int>")
    starts = F.array_sort(F.flatten(F.transform(
        F.filter("hits", lambda i: F.array_contains(rare, F.get("words", i))),
        lambda i: F.transform(F.element_at(index, F.get("words", i)),
                              lambda p: F.struct(p["t"].alias("t"), (i - p["i"]).alias("start"))))))
    # The second of equal starts stands for them all.
    agreed = F.filter("starts", lambda s, i: (s["start"] >= 0) & F.coalesce(s == F.get("starts", i - 1), F.lit(False))
                      & ~F.coalesce(s == F.get("starts", i - 2), F.lit(False)))
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), _words(F.col("text")).alias("words"))
        .withColumn("hits", F.when(F.arrays_overlap("words", keys), positions).otherwise(none))
        .withColumn("base", F.flatten(F.transform("hits", places)))
        .withColumn("starts", starts)
        .withColumn("found", F.filter(F.transform(agreed, match), lambda m: m["share"] >= MIN_SHARE))
        .select(
            "doc_id", F.size("words").cast("long").alias("n_words"), F.size("base").cast("long").alias("n_base"),
            F.array_min("base.at").alias("first_word"), F.array_max("base.at").alias("last_word"),
            F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.array_union("base.label", "found.label")), ",").alias("labels"),
            F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce(F.array_max("found.share"), F.lit(0.0))).alias("score"))
    )


def license_places_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return license_places(spark.read.parquet(f"{sf_dir}/documents.parquet"))
