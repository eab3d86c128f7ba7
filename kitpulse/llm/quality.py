"""Document quality rules with a robust multivariate outlier test, in DataFrame operations alone.

Each document is reduced to counts, and those to a vector of transformed rates.
Per language and source a minimum covariance determinant estimate describes the
bulk: start from the documents closest to the medians, then repeatedly
re-estimate mean and covariance from the documents closest by Mahalanobis
distance, which never raises the determinant. Documents far from the estimate
are rejected. Documents with equal rates count once in the estimates, so that no
number of copies makes a text typical; every document is judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitpulse.llm.texts import BLANKS, free_name, row_key, split_words
from kitpulse.operators.joins import bounded_broadcast
from kitpulse.session import stored

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Share of distinct rates that an estimate rests on, and rounds of re-estimation. Half tolerates the most outliers.
KEPT_SHARE, ROUNDS = 0.5, 4
# The closest half of normal data in four dimensions understates the variance by this factor.
CONSISTENCY = 2.11
# Standard deviation that every rate has at least, so that groups of like documents reject only real differences.
LEAST_SPREAD = (0.08, 0.15, 0.12, 0.12)
# Documents' worth of the corpus-wide estimate mixed into each group's, which steadies small groups.
PRIOR_ROWS = 50
# Squared distance from which a document is an outlier: the chi-square distribution with four
# degrees of freedom leaves one in 10,000 beyond it.
CUTOFF = 23.51
DIMS = range(4)
X = [f"x{i}" for i in DIMS]


def with_text_counts(texts: DataFrame, text_col: str) -> DataFrame:
    """Adds the struct column ``counts`` with the word and line counts of a text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word, equal to an earlier line) and ``n_repeat_words`` (words in
    windows of three words that occur at least twice). Null texts count as empty.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rest = [F.col(f"`{c}`") for c in texts.columns]
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    first = texts.select(
        *rest,
        split_words(text, BLANKS).alias("_words"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).alias("_dup_lines"),
    )
    last = F.size("_words") - 3
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("_words", i + j) for j in range(3)]))
    second = first.select(
        *rest,
        F.size("_words").alias("_n"),
        F.length(F.array_join("_words", "")).alias("_chars"),
        "_symbols",
        "_dup_lines",
        F.when(last > 0, hashes).alias("_hashes"),
    )
    # Only texts with a repeated window are sorted: equal hashes then stand side by side.
    pairs = F.array_sort(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    third = second.select(
        *rest, "_n", "_chars", "_symbols", "_dup_lines",
        F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), pairs).alias("_pairs"),
    )
    twice = F.filter(
        "_pairs",
        lambda p, j: F.coalesce(p["h"] == F.get("_pairs", j - 1)["h"], F.lit(False))
        | F.coalesce(p["h"] == F.get("_pairs", j + 1)["h"], F.lit(False)),
    )
    fourth = third.select(
        *rest, "_n", "_chars", "_symbols", "_dup_lines",
        F.array_sort(F.transform(twice, lambda p: p["i"])).alias("_at"),
    )
    covered = F.aggregate(
        F.transform("_at", lambda p, j: F.least(F.lit(3), F.coalesce(F.get("_at", j + 1) - p, F.lit(3)))),
        F.lit(0),
        lambda total, n: total + n,
    )
    named = {
        "n_words": F.col("_n"),
        "word_chars": F.col("_chars"),
        "n_symbols": F.col("_symbols"),
        "n_dup_lines": F.col("_dup_lines"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    return fourth.select(*rest, F.struct(*[c.cast("bigint").alias(k) for k, c in named.items()]).alias("counts"))


def rates(counts: Column) -> list[Column]:
    """The transformed rates of a document with words: word length, symbols, repeated lines, repeated words."""
    n = counts["n_words"]
    return [
        F.log(counts["word_chars"] / n),
        F.log1p(10 * counts["n_symbols"] / n),
        F.sqrt(counts["n_dup_lines"] / n),
        F.sqrt(counts["n_repeat_words"] / n),
    ]


def _moments(weighted: DataFrame, group: list[str]) -> DataFrame:
    """Row count, means and covariances of the rates per group."""
    means = [F.avg(x).alias(f"m{i}") for i, x in enumerate(X)]
    spread = [F.covar_pop(X[i], X[j]).alias(f"c{i}{j}") for i in DIMS for j in range(i + 1)]
    return weighted.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), *means, *spread)


def _factor(moments: DataFrame, overall: DataFrame, group: list[str]) -> DataFrame:
    """Means and the Cholesky factor of each group's scatter, mixed with the corpus-wide estimate."""
    whole = overall.toDF(*[f"all_{c}" for c in overall.columns])
    share = F.col("n") / (F.col("n") + PRIOR_ROWS)
    mixed = moments.join(F.broadcast(whole)).select(
        *group,
        *[(share * F.col(f"m{i}") + (1 - share) * F.col(f"all_m{i}")).alias(f"m{i}") for i in DIMS],
        *[
            (
                CONSISTENCY * (share * F.col(f"c{i}{j}") + (1 - share) * F.col(f"all_c{i}{j}"))
                + (LEAST_SPREAD[i] ** 2 if i == j else 0)
            ).alias(f"c{i}{j}")
            for i in DIMS
            for j in range(i + 1)
        ],
    )
    for j in DIMS:
        below = [F.col(f"l{j}{k}") for k in range(j)]
        mixed = mixed.withColumn(f"l{j}{j}", F.sqrt(F.col(f"c{j}{j}") - sum((b * b for b in below), F.lit(0.0))))
        for i in range(j + 1, len(DIMS)):
            dot = sum((F.col(f"l{i}{k}") * below[k] for k in range(j)), F.lit(0.0))
            mixed = mixed.withColumn(f"l{i}{j}", (F.col(f"c{i}{j}") - dot) / F.col(f"l{j}{j}"))
    return mixed.select(*group, *[f"m{i}" for i in DIMS], *[f"l{i}{j}" for i in DIMS for j in range(i + 1)])


def _with_distance(rows: DataFrame, factors: DataFrame, group: list[str]) -> DataFrame:
    """Squared Mahalanobis distance ``d2`` of every row to its group, by forward substitution."""
    rest = rows.columns
    out = rows.join(bounded_broadcast(factors), group)
    for i in DIMS:
        dot = sum((F.col(f"l{i}{k}") * F.col(f"z{k}") for k in range(i)), F.lit(0.0))
        out = out.withColumn(f"z{i}", (F.col(X[i]) - F.col(f"m{i}") - dot) / F.col(f"l{i}{i}"))
    return out.select(*rest, sum((F.col(f"z{i}") * F.col(f"z{i}") for i in DIMS), F.lit(0.0)).alias("d2"))


def robust_distances(rows: DataFrame, group: list[str]) -> DataFrame:
    """Adds ``d2``, the squared robust distance of each row's rates to its group.

    ``rows`` has the non-null grouping columns and the rates ``x0`` to ``x3``; it
    is read twice, so pass a stored table.
    """
    distinct = stored(rows.select(*group, *X).distinct(), "distinct-rates")
    middle = distinct.groupBy(*group).agg(*[F.percentile_approx(x, 0.5).alias(f"m{i}") for i, x in enumerate(X)])
    start = middle.select(
        *group, *[f"m{i}" for i in DIMS],
        *[F.lit(LEAST_SPREAD[i] if i == j else 0.0).alias(f"l{i}{j}") for i in DIMS for j in range(i + 1)],
    )
    factors = start.checkpoint()
    for _ in range(ROUNDS):
        far = _with_distance(distinct, factors, group)
        bound = far.groupBy(*group).agg(F.percentile_approx("d2", KEPT_SHARE).alias("bound"))
        close = far.join(bounded_broadcast(bound.checkpoint()), group).where("d2 <= bound")
        moments = _moments(close, group).checkpoint()
        factors = _factor(moments, _pooled(moments), group).checkpoint()
    return _with_distance(rows, factors, group)


def _pooled(moments: DataFrame) -> DataFrame:
    """The groups' moments as one: mean of all rows, covariance within groups."""
    weight = F.sum("n")
    return moments.agg(
        *[(F.sum(F.col("n") * F.col(f"m{i}")) / weight).alias(f"m{i}") for i in DIMS],
        *[(F.sum(F.col("n") * F.col(f"c{i}{j}")) / weight).alias(f"c{i}{j}") for i in DIMS for j in range(i + 1)],
    )


def fails_rules(counts: Column) -> Column:
    """The fixed limits: too few words, or mostly repeated ones."""
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def judged(texts: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Adds ``counts``, ``base_failed``, ``distance`` and ``kept`` to rows that are written once on the way.

    Documents that fail the fixed limits take no part in the estimates and have no
    distance. Null languages and sources form groups of their own.
    """
    group = ["_lang", "_source"]
    counted = with_text_counts(texts, text_col)
    keys = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\x00")).alias(g) for c, g in zip((lang_col, source_col), group, strict=True)]
    rest = [F.col(f"`{c}`") for c in texts.columns if c != text_col]
    rows = stored(counted.select(*rest, "counts", fails_rules(F.col("counts")).alias("base_failed"), *keys), "text-counts")
    passed = rows.where("NOT base_failed").select("*", *[c.alias(x) for c, x in zip(rates(F.col("counts")), X, strict=True)])
    shown = [*rest, "counts", "base_failed"]
    far = robust_distances(passed, group).select(*shown, F.col("d2").alias("distance"), (F.col("d2") < CUTOFF).alias("kept"))
    failed = rows.where("base_failed").select(*shown, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return far.unionByName(failed)


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``distance`` and ``kept`` for every document.

    Null and empty texts have no words and fail; repeated rows are judged alike;
    columns other than ``doc_id``, ``text``, ``lang`` and ``source`` are ignored.
    """
    found = judged(documents.select("doc_id", "text", "lang", "source"))
    return found.select("doc_id", "counts.*", "base_failed", "distance", "kept")


def drop_low_quality(documents: DataFrame) -> DataFrame:
    """The documents that pass the limits and the outlier test, all columns kept."""
    key = free_name(documents, "_key")
    keyed = documents.select(row_key("doc_id", "text", "lang", "source").alias("key"), "text", "lang", "source")
    kept = judged(keyed).where("kept").select(F.col("key").alias(key)).distinct()
    match = row_key("doc_id", "text", "lang", "source")
    return documents.withColumn(key, match).join(kept, key, "left_semi").drop(key)
