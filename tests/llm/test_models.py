"""Trained operators on made-up texts: held-out accuracy, and defined results for odd rows."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pyarrow as pa
from made_up import DOCS, ODD_TEXTS, prose, row
from pyspark.sql import functions as F

from kitpulse.llm import language, toxicity, urls


def test_languages_of_unseen_texts(spark):
    rng = random.Random(6)
    rows = [row(i, prose(rng, lang, rng.randrange(3, 80)), lang) for i, lang in enumerate(["en", "fr"] * 60)]
    rows += [row(1000 + i, t, None) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, DOCS)
    models = language.train(docs.where("doc_id % 4 <> 2"))
    got = {r.doc_id: r.found for r in docs.select("doc_id", language.identify(F.col("text"), models).alias("found")).collect()}
    assert all(got[i].language == rows[i][2] for i in range(120) if i % 4 == 2)
    for i, text in enumerate(ODD_TEXTS):
        letters = any(c.isalpha() for c in text or "")
        assert (got[1000 + i].language == "und") != letters and 0 <= got[1000 + i].score <= 1
    far = spark.createDataFrame([("Съешь ещё этих мягких французских булок",)], "text string")
    assert not far.select(language.identify(F.col("text"), models).alias("found")).first().found.accepted
    assert language.train(docs.limit(0)) is None
    nothing = docs.select(language.identify(F.col("text"), None).alias("found")).first().found
    assert (nothing.language, nothing.score) == ("und", 0.0)


def test_copies_do_not_crowd_out_the_texts_that_set_the_limits(spark):
    rng = random.Random(11)
    rows = [row(i, prose(rng, lang, 12), lang) for i, lang in enumerate(["en", "fr"] * 20)]
    docs = spark.createDataFrame(rows, DOCS)
    copies = docs.where("doc_id = 1").drop("doc_id").crossJoin(spark.range(100_000).withColumnRenamed("id", "doc_id"))
    models = language.train(docs.unionByName(copies))
    assert models.languages == ["en", "fr"] and np.isfinite(models.limits).all()


def test_tables_of_grams_stay_bounded(spark):
    rng = random.Random(12)
    chinese = ["".join(chr(0x4E00 + rng.randrange(20_000)) for _ in range(400)) for _ in range(60)]
    chinese += [text[:10] for text in chinese]
    rows = [row(i, text, "zh") for i, text in enumerate(chinese)] + [row(100 + i, prose(rng, "en", 60), "en") for i in range(40)]
    counts = language.count_grams(spark.createDataFrame(rows, DOCS)).cache()
    ranges = language.letter_ranges(counts, 2, 4 * 3000)
    letter = language.middle_letter()
    kept = [counts.where((letter >= low) & (letter < high)).toPandas() for low, high in ranges]
    largest = counts.groupBy(letter.alias("letter")).agg(F.count_distinct("gram").alias("n")).agg(F.max("n")).first()[0]
    assert len(ranges) > 2 and all(2 * part["gram"].nunique() <= 4 * 3000 + 2 * largest for part in kept)
    order = ["lang", "gram", "n"]
    every = counts.toPandas().sort_values(order, ignore_index=True)
    assert every.equals(pd.concat(kept).sort_values(order, ignore_index=True))


def test_large_tables_of_grams_give_the_same_languages_in_parts(spark, monkeypatch):
    rng = random.Random(14)
    rows = [row(i, prose(rng, lang, rng.randrange(1, 60)), lang) for i, lang in enumerate(["en", "fr"] * 40)]
    rows += [row(1000 + i, t, None) for i, t in enumerate(ODD_TEXTS)] + [row(5, rows[5][1], "fr")]
    docs = spark.createDataFrame(rows, DOCS)

    def found():
        labelled = language.with_languages(docs, docs.where("doc_id % 4 <> 2"))
        assert labelled.columns == [*docs.columns, "found"]
        return sorted(((r.doc_id, *r.found) for r in labelled.collect()), key=str)

    whole = found()
    monkeypatch.setattr(language, "GRAM_CELLS", 150)
    parts = found()
    assert [r[:2] + r[4:] for r in parts] == [r[:2] + r[4:] for r in whole] and len(whole) == len(rows)
    np.testing.assert_allclose([r[2:4] for r in parts], [r[2:4] for r in whole], rtol=1e-9)


def test_every_text_counts_for_the_limits(spark, monkeypatch):
    rng = random.Random(15)
    # Two texts in a hundred are of rare letters: more than the share that a limit leaves out.
    rare = ["".join(chr(0x4E00 + rng.randrange(20_000)) for _ in range(30)) for _ in range(20)]
    rows = [row(i, prose(rng, "en", 12), "en") for i in range(980)] + [row(1000 + i, text, "en") for i, text in enumerate(rare)]
    docs = spark.createDataFrame(rows, DOCS)
    models = language.train(docs)
    own = models.cross_entropies(pa.array([r[1] for r in rows]))[:, 0]
    np.testing.assert_allclose(models.limits, [language.SLACK * np.quantile(own, language.FITTING)])
    # Of many texts only those around the limit are collected.
    monkeypatch.setattr(language, "MARGIN", 0.004)
    many = [float(i * 7919 % 5003) for i in range(5003)]
    fits = spark.createDataFrame([("en", v) for v in many], "lang string, own double")
    np.testing.assert_allclose(language.own_quantiles(fits), [np.quantile(many, language.FITTING)])


def test_long_batches_are_taken_in_parts(spark, monkeypatch):
    rng = random.Random(13)
    texts = [*ODD_TEXTS, *[prose(rng, lang, rng.randrange(1, 90)) for lang in ["en", "fr"] * 20], None]
    docs = spark.createDataFrame([row(i, t, "en" if i % 2 else "fr") for i, t in enumerate(texts)], DOCS)
    whole = language.train(docs)
    losses = whole.cross_entropies(pa.array(texts))
    monkeypatch.setattr(language, "PART_BYTES", 100)
    assert len(list(language.in_parts(pa.array(texts)))) > 10 and list(language.in_parts(pa.array([], "string"))) == [(0, 0)]
    np.testing.assert_array_equal(whole.cross_entropies(pa.array(texts)), losses)
    assert whole.cross_entropies(pa.array([], "string")).shape == (0, 2)


def test_next_character_probabilities_sum_to_one():
    rng = random.Random(7)
    grams, owner = language.word_grams([prose(rng, "en", 1) for _ in range(300)])
    keys, counts = np.unique(grams, return_counts=True)
    models = language.build_models(["en"], keys, counts[:, None].astype(float))
    for context in keys[:20] >> language.BITS:
        every = np.sort(context << language.BITS | np.arange(0x110000))
        seen = np.isin(every, keys)
        at = np.searchsorted(keys, every[seen])
        total = np.exp(models.log3[at, 0]).sum() + models.backed_off(every[~seen])[:, 0].sum()
        assert abs(total - 1) < 0.02


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(8)
    insults = ["glorp", "znark", "vexoid"]  # made-up words in the place of insults
    rows, labels = [], []
    for i in range(900):
        toxic = i % 5 == 0
        words = prose(rng, "en", rng.randrange(20, 120)).split()
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(insults)
        rows.append(row(i, " ".join(words)))
        labels.append((i, int(toxic)))
    odd = [row(2000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame([*rows, *odd, row(None, None)], DOCS)
    marks = spark.createDataFrame([*labels, (5000, None), (None, 1)], "doc_id bigint, toxic int")
    scored = toxicity.score_documents(docs, marks, F.col("doc_id") % 3 != 1).collect()
    assert len(scored) == 900 + len(ODD_TEXTS) + 1 and all(0 <= r.score <= 1 for r in scored)
    right = [(r.score >= 0.7) == (r.doc_id % 5 == 0) for r in scored if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 3 == 1]
    assert np.mean(right) > 0.97
    assert {r.score for r in toxicity.score_documents(docs, marks.limit(0), F.lit(True)).collect()} == {0.0}


def test_url_rules_and_learned_verdicts(spark):
    urls_in = [
        ("https://A.Example.ORG/es/1", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/12?x=/de/", "example.org", "/en/12", "example.org/en/1", "block"),
        ("http://x.org/es/", "x.org", "/es/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://x.org", "x.org", "", None, None),
        ("x://a.com/de/a://b.org/", "a.com", "/de/a://b.org/", "com/de/", "block"),
        ("http://a.com/fr/#y", "a.com", "/fr/", "com/fr/", "allow"),
        ("a.org/x", "", "", None, None),
        (None, "", "", None, None),
        ("http://ÉÀ.org/\n/" + "z" * 3000, "ÉÀ.org", "/\n/" + "z" * 3000, "org/", "allow"),
    ]
    learned = [(f"http://s{i}.net/{'good' if i % 2 else 'spam'}/{i}", None) for i in range(60)]
    pages = spark.createDataFrame([(u, "x", 1) for u, *_ in urls_in + learned], "url string, host string, label int")
    labelled = spark.createDataFrame(
        [(f"t{i}.net", f"/{'good' if i % 2 else 'spam'}/{i * 7}", "allow" if i % 2 else "block") for i in range(80)],
        "host string, path string, verdict string",
    )
    got = {r.url: r for r in urls.filter_urls(pages, labelled).collect()}
    for url, host, path, rule, verdict in urls_in:
        r = got[url]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in (verdict, *(("allow", "block") if not rule else ()))
    assert all(got[u].verdict == ("allow" if "good" in u else "block") for u, _ in learned)
    alone = urls.filter_urls(pages.where("url IS NULL")).collect()
    assert [r.verdict for r in alone] == ["allow"] and urls.filter_urls(pages.limit(0)).count() == 0
