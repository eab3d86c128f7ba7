"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Linear classifiers on word presence minimise the non-negative
positive-unlabelled risk: the loss of unlabelled text counted as clean, less the
share that toxic text hidden in it is known to cause (the class prior). Where that
difference falls below zero the classifier has begun to memorise, and the step is
reversed. Several classifiers learn in parallel from separate samples and are averaged.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitpulse.operators.joins import bounded_broadcast

# At most MEMBERS classifiers, and the documents that each learns from, about.
MEMBERS, TOXIC_DOCS, PLAIN_DOCS = 4, 2_000, 6_000
# A word is a feature when it stands in at least this many sampled documents, and in this many standard
# errors more or fewer toxic ones than its share among all would give.
MIN_DOCS, MIN_ERRORS = 5, 4.0
STEPS, RATE, DECAY = 1500, 0.1, 1e-5
BIAS = ""
WORDS = re.compile(r"[^\W_]+")
BEGINNINGS = (3, 5)
STARS = ("*", "**", "***")


def word_set(text: str | None) -> set[str]:
    """The distinct words of a text, and the beginnings they share.

    A beginning carries one star for each of up to three words that have it, so that
    inflected and compound forms of a word count together.
    """
    words = set(WORDS.findall(text.lower())) if text else set()
    found = set(words)
    for n in BEGINNINGS:
        for start, times in Counter([w[:n] for w in words if len(w) > n]).items():
            found.update(start + stars for stars in STARS[:times])
    return found


def fit_classifier(words: Iterable[set[str]], toxic: np.ndarray, prior: float) -> dict[str, float]:
    """Word weights that minimise the non-negative risk; the bias stands under the empty word.

    ``toxic`` marks the confirmed documents, all others are unlabelled; ``prior`` is
    the share of toxic documents among those. Only words that are significantly more
    or less common in toxic documents than in all become features.
    """
    numbers: dict[str, int] = {}
    held = [np.fromiter((numbers.setdefault(w, len(numbers)) for w in doc), np.int32) for doc in words]
    names = list(numbers)
    column = np.concatenate([np.zeros(0, np.int32), *held])
    row = np.repeat(np.arange(len(held)), [len(doc) for doc in held])
    every = np.bincount(column, minlength=len(names))
    expected = every * toxic.sum() / max(1, len(held))
    off = np.abs(np.bincount(column[toxic[row]], minlength=len(names)) - expected) / np.sqrt(expected + 1)
    kept = np.flatnonzero((every >= MIN_DOCS) & (off >= MIN_ERRORS))
    vocabulary = [names[i] for i in kept]
    slot = np.full(len(names), -1)
    slot[kept] = np.arange(len(kept))
    column = slot[column]
    row, column = row[column >= 0], column[column >= 0]
    size = len(vocabulary)
    weight, bias = np.zeros(size), 0.0
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    share = np.where(toxic, 1 / max(1, toxic.sum()), 1 / max(1, (~toxic).sum()))
    for step in range(1, STEPS + 1):
        score = np.bincount(row, weight[column], len(held)) + bias
        as_toxic = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        plain_loss = np.logaddexp(0, score)
        hidden = (share * plain_loss)[~toxic].sum() - prior * (share * plain_loss)[toxic].sum()
        slope = np.where(toxic, -prior, 1.0) * share * as_toxic
        if hidden < 0:
            slope = -slope
        else:
            slope += np.where(toxic, prior * share * (as_toxic - 1), 0.0)
        gradient = np.append(np.bincount(column, slope[row], size) + DECAY * weight, slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        move = RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weight, bias = weight - move[:-1], bias - move[-1]
    return {BIAS: float(bias)} | dict(zip(vocabulary, weight.tolist(), strict=True))


def _fit_member(rows: pd.DataFrame) -> pd.DataFrame:
    model = fit_classifier((word_set(t) for t in rows["text"]), rows["toxic"].to_numpy(bool), float(rows["prior"].iloc[0]))
    return pd.DataFrame({"word": list(model), "weight": list(model.values())})


def _share(wanted: int, rows: int) -> Column:
    """True for about ``wanted`` of ``rows`` rows, picked by a hash of the row."""
    return F.pmod(F.xxhash64("doc_id", "text", F.lit("pick")), F.lit(1_000_000)) < math.ceil(1e6 * min(1.0, wanted / max(1, rows)))


def train(texts: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Word weights from ``texts`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Confirmed toxic documents are those labelled 1; every document may serve as
    unlabelled text. The class prior is the toxic share of the labels. The sample is
    bounded by MEMBERS times TOXIC_DOCS and PLAIN_DOCS. Empty without a toxic label.
    """
    counts = labels.agg(F.count("toxic"), F.sum(F.col("toxic").cast("bigint"))).first()
    if not counts[1]:
        return {}
    prior = min(0.9, counts[1] / counts[0])
    wanted = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < math.ceil(1e6 * min(1.0, MEMBERS * TOXIC_DOCS / counts[1]))
    confirmed = labels.where((F.col("toxic") == 1) & wanted).select("doc_id").distinct()
    members = max(1, min(MEMBERS, counts[1] // TOXIC_DOCS))
    texts = texts.select("doc_id", "text")
    toxic = texts.join(bounded_broadcast(confirmed), "doc_id").withColumn("toxic", F.lit(True))
    plain = texts.where(_share(members * PLAIN_DOCS, texts.count())).withColumn("toxic", F.lit(False))
    member = F.pmod(F.xxhash64("text", "doc_id", F.lit("member")), F.lit(members))
    rows = toxic.unionByName(plain).select(member.alias("member"), "text", "toxic", F.lit(prior).alias("prior"))
    found = rows.groupBy("member").applyInPandas(_fit_member, "word string, weight double").toPandas()
    members = max(1, int((found["word"] == BIAS).sum()))
    return (found.groupby("word")["weight"].sum() / members).to_dict()


def toxicity(text: Column, model: dict[str, float]) -> Column:
    """Score of a text from 0 to 1; null and empty texts get the bias alone, an empty model scores all 0."""
    if not model:
        return F.lit(0.0)
    weights = {w: v for w, v in model.items() if w != BIAS}
    bias = model[BIAS]

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known = weights.keys()
        sums = np.array([bias + sum(weights[w] for w in known & word_set(t.as_py())) for t in texts], float)
        return pa.array(1 / (1 + np.exp(-np.clip(sums, -700, 700))))

    return score(text)


def score_documents(documents: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """``doc_id`` and ``score`` of every document; labels count only for rows where ``learn_from`` holds."""
    model = train(documents.where(learn_from), labels.where(learn_from))
    return documents.select("doc_id", toxicity(F.col("text"), model).alias("score"))
