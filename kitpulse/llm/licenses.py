"""License notices in documents by an exact set-similarity join, in DataFrame operations alone.

A document is read as overlapping blocks of words; a block matches a license
template when it contains at least ``threshold`` of the template's distinct
words. Template words are ordered by how many documents hold them, rarest
first. A block that misses at most ``m - need`` of a template's ``m`` words holds
one of its ``m - need + 1`` rarest, so only those are joined (prefix filter);
pairs with too few words, or too few left after the shared one, are dropped
(length and positional filters), and the rest are counted exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitpulse.llm.texts import WORD_BREAKS, plain_words, row_key
from kitpulse.session import stored

# Phrases that name a license wherever their words stand together.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

# Opening sentences of common license notices.
TEMPLATES = (
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "Licensed under the GNU General Public License"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
)
THRESHOLD = 0.9


def phrase_places(words: str, phrase: str) -> Column:
    """Sorted start positions of a phrase's words in the word array column ``words``."""
    parts = phrase.split()
    at = F.filter(
        F.sequence(F.lit(0), F.size(words) - len(parts)),
        lambda i: every([F.get(words, i + j) == p for j, p in enumerate(parts)]),
    )
    held = every([F.array_contains(words, p) for p in parts])
    return F.when(held & (F.size(words) >= len(parts)), at).otherwise(F.array().cast("array<int>"))


def every(conditions: Sequence[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def template_matches(
    texts: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, threshold: float = THRESHOLD
) -> DataFrame:
    """Every block that contains a template: (``id``, ``block``, ``label``, ``containment``).

    ``texts`` has ``id`` and ``words``. Blocks hold twice the words of the longest
    template and start every half block, so a notice never falls between two.
    The template list is a short parameter; its word counts cover all texts.
    """
    spark = texts.sparkSession
    split = [(label, [w for w in re.split(WORD_BREAKS, text.lower()) if w]) for label, text in templates]
    half = max(len(words) for _, words in split)
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for _, words in split for w in words})])
    counts = texts.select(F.explode(F.array_intersect("words", vocabulary)).alias("w")).groupBy("w").count()
    held = {r["w"]: r["count"] for r in counts.collect()}
    order = sorted({w for _, words in split for w in words}, key=lambda w: (held.get(w, 0), w))
    rank = {w: i for i, w in enumerate(order)}
    prefix, whole = [], []
    for n, (label, words) in enumerate(split):
        ranks = sorted({rank[w] for w in words})
        need = math.ceil(threshold * len(ranks) - 1e-9)
        whole.append((n, label, ranks, need))
        prefix += [(n, r, len(ranks) - i, need) for i, r in enumerate(ranks[: len(ranks) - need + 1])]
    rare = F.array(*[F.lit(order[r]) for r in sorted({p[1] for p in prefix})])
    ranked = spark.createDataFrame([(w, r) for w, r in rank.items()], "w string, r int")
    prefixes = spark.createDataFrame(prefix, "template int, r int, left_in_template int, need int")
    wholes = spark.createDataFrame(whole, "template int, label string, ranks array<int>, need int")
    places = texts.where(F.arrays_overlap("words", rare)).select("id", F.posexplode("words").alias("at", "w"))
    step = F.floor(F.col("at") / half).cast("int")
    blocks = (
        places.join(F.broadcast(ranked), "w")
        .select("id", "r", F.explode(F.array(step - 1, step)).alias("block"))
        .groupBy("id", "block")
        .agg(F.array_sort(F.collect_set("r")).alias("ranks"))
    )
    pairs = (
        blocks.select("id", "block", F.col("ranks").alias("own"), F.posexplode("ranks").alias("at", "r"))
        .join(F.broadcast(prefixes), "r")
        .where((F.size("own") >= F.col("need")) & (F.least("left_in_template", F.size("own") - F.col("at")) >= F.col("need")))
        .select("id", "block", "own", "template")
        .distinct()
    )
    shared = F.size(F.array_intersect("own", "ranks"))
    return (
        pairs.join(F.broadcast(wholes), "template")
        .where(shared >= F.col("need"))
        .select("id", "block", "label", (shared / F.size("ranks")).alias("containment"))
    )


def license_scan(documents: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """License phrases and notices of every document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of a phrase), ``first_word``
    and ``last_word`` (their smallest and largest start), ``base_labels``, ``labels``
    (templates included) and ``score``, the largest containment found (a phrase
    counts as whole). Null and empty texts have no words and no labels; repeated
    rows come out as often as they went in.
    """
    docs = documents.select(
        "doc_id", row_key("doc_id", "text").alias("id"), plain_words(F.col("text")).alias("words")
    )
    found = template_matches(docs.select("id", "words"), templates, threshold)
    found = stored(
        found.groupBy("id").agg(F.collect_set("label").alias("more"), F.max("containment").alias("containment")), "licenses"
    )
    starts = [(label, phrase_places("words", phrase)) for phrase, label in PHRASES]
    base = docs.select(
        "doc_id", "id", F.size("words").cast("bigint").alias("n_words"), *[c.alias(f"p{i}") for i, (_, c) in enumerate(starts)]
    )
    at = F.concat(*[F.col(f"p{i}") for i in range(len(starts))])
    labels = F.array_distinct(F.array_compact(F.array(*[F.when(F.size(f"p{i}") > 0, label) for i, (label, _) in enumerate(starts)])))
    base = base.select("doc_id", "id", "n_words", at.alias("at"), labels.alias("own"))
    more = F.coalesce("more", F.array().cast("array<string>"))
    return base.join(found, "id", "left").select(
        "doc_id",
        "n_words",
        F.size("at").cast("bigint").alias("n_base"),
        F.array_min("at").cast("bigint").alias("first_word"),
        F.array_max("at").cast("bigint").alias("last_word"),
        F.concat_ws(",", F.array_sort("own")).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_union("own", more))).alias("labels"),
        F.when(F.size("at") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )
