"""URL filter: host and path rules first, then a classifier on character n-grams, in DataFrame operations alone.

The classifier is a logistic regression on hashed three-character grams of host
and path, trained from a small table of labelled URLs. It judges the URLs that
no rule fits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitpulse.llm.texts import LOWER, UPPER

ALLOW, BLOCK = "allow", "block"
# (rule, verdict): a rule is a host and the start of a path.
RULES = (
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
)
# Labelled URLs per verdict that the classifier is fitted on at most, and its hashed features.
TRAINING_URLS = 5_000
FEATURES = 1 << 16
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the path; empty for null or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Text after the host up to a query or fragment; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def best_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits (struct of ``size``, ``rule``, ``verdict``), or null.

    A rule fits its host and all subdomains where the path starts with the
    rule's. The list is held in the expression, so it is meant for short lists.
    """
    fits = []
    for rule, verdict in rules:
        at = rule.index("/")
        own = (host == rule[:at]) | host.endswith("." + rule[:at])
        entry = F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(own & path.startswith(rule[at:]), entry))
    return F.array_max(F.array(*fits))


def url_characters(host: Column, path: Column) -> Column:
    """The characters of host and path with boundary marks, each told apart by a letter before it."""

    def marked(mark: str, text: Column) -> Column:
        return F.transform(F.split(F.concat(F.lit("<"), text, F.lit(">")), ""), lambda c: F.concat(F.lit(mark), c))

    return F.concat(marked("h", host), marked("p", path))


def train(labelled: DataFrame) -> PipelineModel | None:
    """Classifier from ``host``, ``path`` and ``verdict``; None when there is no row to learn from."""
    blocked = (F.col("verdict") == BLOCK).cast("double").alias("label")
    rows = labelled.select(url_characters(F.col("host"), F.col("path")).alias("characters"), blocked).checkpoint()
    if rows.isEmpty():
        return None
    grams = NGram(n=3, inputCol="characters", outputCol="grams")
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    return Pipeline(stages=[grams, hashing, LogisticRegression(maxIter=30, regParam=0.01)]).fit(rows)


def training_sample(judged: DataFrame, per_verdict: int = TRAINING_URLS) -> DataFrame:
    """At most ``per_verdict`` distinct URLs of each verdict, picked by hash."""
    urls = judged.where("verdict IS NOT NULL").select("host", "path", "verdict").distinct()
    order = [F.xxhash64("host", "path"), "host", "path"]
    allowed, blocked = (urls.where(F.col("verdict") == v).orderBy(*order).limit(per_verdict) for v in (ALLOW, BLOCK))
    return allowed.unionByName(blocked)


def filter_urls(
    pages: DataFrame, labelled: DataFrame | None = None, rules: Sequence[tuple[str, str]] = RULES
) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to the ``url`` of every row.

    ``labelled`` (``host``, ``path``, ``verdict``) trains the classifier; by default the
    URLs that the rules decide do. Without any labelled row all others are
    allowed. Null URLs have an empty host and path and are judged like others.
    Columns of ``pages`` with those names are replaced.
    """
    added = {"host", "path", "rule", "verdict", "block_score"}
    rest = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in added]
    parts = pages.select(F.struct(*rest).alias("row"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    best = parts.withColumn("best", best_rule(F.col("host"), F.col("path"), rules))
    ruled = best.select("row", "host", "path", "best.rule", "best.verdict")
    model = train(training_sample(ruled) if labelled is None else labelled)
    if model is None:
        scored, score = ruled, F.lit(0.0)
    else:
        scored = model.transform(ruled.withColumn("characters", url_characters(F.col("host"), F.col("path"))))
        score = vector_to_array("probability")[1]
    verdict = F.coalesce("verdict", F.when(score >= 0.5, BLOCK).otherwise(ALLOW))
    return scored.select("row.*", "host", "path", "rule", verdict.alias("verdict"), score.alias("block_score"))
