"""Decontamination, license scan and quality rules against plain Python on made-up texts."""

from __future__ import annotations

import collections
import random
import re

from made_up import DOCS, ODD_TEXTS, plain_words, prose, row

from kitpulse.llm import licenses, quality, winnowing
from kitpulse.llm.texts import row_key

ITEMS = "item_id bigint, text string, id string"


def slow_hits(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item, _ in items:
        own = plain_words(item)
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item_id))
    return len(hit), sorted(found)


def test_contamination_equals_scan(spark):
    rng = random.Random(2)
    items = [(i, prose(rng, "en", n), "x") for i, n in enumerate([25, 10, 11, 4, 1, 40])]
    items += [(90, None, None), (91, "", None), (7, items[0][1], None), (92, "same " * 30, None)]
    texts = list(ODD_TEXTS) + ["same " * 13, "Same! " * 9]
    for _, item, _ in items[:6]:
        words = item.split()
        texts.append(prose(rng, "fr", 30) + " " + item.upper() + ". " + prose(rng, "fr", 9))
        texts.append(prose(rng, "fr", 3) + "\n" + ", ".join(words[3:14]) + " " + " ".join(words[-12:]))
    docs = spark.createDataFrame([row(i, t) for i, t in enumerate(texts)] + [row(None, texts[-1]), row(0, None)], DOCS)
    benchmark = spark.createDataFrame(items, ITEMS)
    found = winnowing.contamination(docs, benchmark)
    joined = docs.select("doc_id", row_key("doc_id", "text").alias("key")).join(found, "key", "left").collect()
    want = {i: slow_hits(t, items) for i, t in enumerate(texts)} | {None: slow_hits(texts[-1], items)}
    assert len(joined) == len(texts) + 2
    for r in joined:
        assert (r.n_hit or 0, r["items"] or []) == want[r.doc_id]
    kept = winnowing.decontaminate(docs, benchmark)
    assert kept.columns == docs.columns
    clean = [i for i, (n, _) in want.items() if n == 0]
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*clean, 0])
    assert winnowing.decontaminate(docs.limit(0), benchmark).count() == 0
    assert winnowing.decontaminate(docs, benchmark.limit(0)).count() == len(texts) + 2


def test_license_phrases_and_templates(spark):
    rng = random.Random(3)
    notices = ["Released under the MIT License.", "licensed### under%%% CC BY-NC 4.0", "the apache LICENSE; mit\nlicense"]
    wrapped = "redistribution and use in source and binary forms with or without\nmodification are permitted provided that the following conditions are met"
    texts = [*ODD_TEXTS, *[f"{prose(rng, 'en', 50)}\n{n} {prose(rng, 'en', 70)}" for n in [*notices, wrapped]]]
    docs = spark.createDataFrame([row(i, t) for i, t in enumerate(texts)] + [row(0, None)], DOCS)
    got = licenses.license_scan(docs).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        words = plain_words(texts[r.doc_id])
        places = [
            (i, label)
            for phrase, label in licenses.PHRASES
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in places]
        want = (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == want
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert 0 <= r.score <= 1
    labels = {r.doc_id: r.labels for r in got}
    first = len(ODD_TEXTS)
    assert [labels[first + i] for i in range(4)] == ["mit", "cc-by-nc", "apache,mit", "bsd"]
    assert licenses.license_scan(docs.limit(0)).count() == 0


def test_template_matches_equal_scan(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(30)]
    templates = [(str(n), " ".join(rng.sample(words, rng.randrange(3, 9)))) for n in range(12)]
    half = max(len(t.split()) for _, t in templates)
    texts = [[rng.choice(words) for _ in range(rng.randrange(40))] for _ in range(60)]
    want = set()
    for i, text in enumerate(texts):
        for block in range(-1, len(text) // half + 1):
            held = set(text[max(0, block * half) : (block + 2) * half])
            want |= {(i, block, n) for n, t in templates if 10 * len(held & set(t.split())) >= 7 * len(t.split())}
    got = licenses.template_matches(spark.createDataFrame(list(enumerate(texts)), "id bigint, words array<string>"), templates, 0.7)
    assert {(r.id, r.block, r.label) for r in got.collect()} == want and want


def slow_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = collections.Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {i + j for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_quality_counts_and_outliers(spark):
    rng = random.Random(5)
    clean = [prose(rng, "en", rng.randrange(60, 300)) for _ in range(150)]
    junk = [" ".join(w + "###" for w in prose(rng, "en", 120).split()) for _ in range(6)]
    repeated = ["buy now cheap\n" * 30, "a b c d a b c d e f " + prose(rng, "en", 60)]
    texts = [*clean, *junk, *repeated, *ODD_TEXTS]
    rows = [row(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 2}") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0]], DOCS)
    got = quality.quality_verdicts(docs).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        counts = slow_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert r.kept == (r.doc_id < len(clean) or r.doc_id == len(clean) + len(junk) + 1)
    kept = quality.drop_low_quality(docs)
    assert kept.columns == docs.columns and kept.count() == len(clean) + 2
    assert quality.drop_low_quality(docs.limit(0)).count() == 0


def test_junk_that_fills_much_of_a_source_is_rejected(spark):
    rng = random.Random(9)

    def junk():  # made-up spam
        return " ".join(w + "###" for w in prose(rng, "en", 120).split())

    copied = junk()
    texts = [(prose(rng, "en", rng.randrange(60, 300)), s) for s in ("some copies", "most copies", "mixed") for _ in range(120)]
    clean = len(texts)
    texts += [(copied, "some copies")] * 80 + [(copied, "most copies")] * 300 + [(junk(), "mixed") for _ in range(80)]
    docs = spark.createDataFrame([row(i, t, "en", s) for i, (t, s) in enumerate(texts)], DOCS)
    got = quality.quality_verdicts(docs).collect()
    assert len(got) == len(texts) and all(r.kept == (r.doc_id < clean) for r in got)


def test_heavy_repetition_is_an_outlier_where_nothing_else_repeats(spark):
    rng = random.Random(10)
    clean = [prose(rng, "en", rng.randrange(100, 300)) for _ in range(150)]
    phrase = prose(rng, "en", 12)
    repeated = [" ".join([phrase] * 4 + [prose(rng, "en", 55)]) for _ in range(3)]
    docs = spark.createDataFrame([row(i, t) for i, t in enumerate([*clean, *repeated])], DOCS)
    got = quality.quality_verdicts(docs).collect()
    assert not any(r.base_failed for r in got)
    assert all(r.kept == (r.doc_id < len(clean)) for r in got)
