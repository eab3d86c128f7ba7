"""Benchmark decontamination by winnowed word fingerprints, in DataFrame operations alone.

A window is ``span`` consecutive words of a benchmark item. Every text is cut
into word k-grams of half a window; of the k-gram hashes inside each window the
smallest is its fingerprint. Equal windows have equal fingerprints, so joining
fingerprints finds every shared window. Neighbouring windows mostly share their
fingerprint and travel as one row, which carries the k-gram hashes around it;
a hit is extended over those windows and checked against the item's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitpulse.llm.texts import free_name, plain_words, row_key
from kitpulse.operators.joins import bounded_broadcast
from kitpulse.session import stored

SPAN = 10


def _gram(words: str, start: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(F.col(words), start + i) for i in range(size)])


def _steps(last: Column, make) -> Column:
    """``make`` applied to 0, 1, ... ``last``; empty when ``last`` is negative."""
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), make)).otherwise(F.array())


def winnowed(texts: DataFrame, id_col: str, words: str, span: int = SPAN) -> DataFrame:
    """Fingerprint rows (``id``, ``print``, ``start``, ``grams``) of texts with at least ``span`` words.

    A row stands for up to ``span - k + 1`` windows from ``start`` on that share the fingerprint;
    ``grams`` holds the k-gram hashes those windows begin and end with.
    """
    k = (span + 1) // 2
    run = span - k + 1
    last = F.size(words) - span
    grams = texts.where(last >= 0).select(
        F.col(id_col).alias("id"), _steps(F.size(words) - k, lambda i: _gram(words, i, k)).alias("g")
    )
    mins = grams.select(
        "id", "g", _steps(F.size("g") - run, lambda s: F.least(*[F.get("g", s + i) for i in range(run)])).alias("m")
    )
    starts = F.filter(
        F.sequence(F.lit(0), F.size("m") - 1), lambda s: (s % run == 0) | (F.get("m", s) != F.get("m", s - 1))
    )
    carried = F.transform(
        starts,
        lambda s: F.struct(
            F.get("m", s).alias("print"),
            s.alias("start"),
            F.array(*[F.get("g", s + i) for i in range(run + span - k)]).alias("grams"),
        ),
    )
    return mins.select("id", F.explode(carried).alias("r")).select("id", "r.*")


def _windows(rows: DataFrame, span: int) -> DataFrame:
    """The windows (``id``, ``start``, ``length``, ``window`` hash) behind fingerprint rows."""
    k = (span + 1) // 2
    each = F.array(
        *[
            F.when(
                F.get("grams", F.lit(i + span - k)).isNotNull(),
                F.struct(
                    (F.col("start") + i).alias("start"),
                    F.lit(span).alias("length"),
                    F.xxhash64(F.get("grams", F.lit(i)), F.get("grams", F.lit(i + span - k))).alias("window"),
                ),
            )
            for i in range(span - k + 1)
        ]
    )
    return rows.select("id", F.explode(each).alias("w")).where("w IS NOT NULL").select("id", "w.*")


def _short_windows(texts: DataFrame, id_col: str, words: str, size: int) -> DataFrame:
    """Every run of ``size`` words, in the form of :func:`_windows`."""
    runs = _steps(
        F.size(words) - size,
        lambda i: F.struct(i.alias("start"), F.lit(size).alias("length"), F.xxhash64(_gram(words, i, size), F.lit(size)).alias("window")),
    )
    return texts.select(F.col(id_col).alias("id"), F.explode(runs).alias("w")).select("id", "w.*")


def shared_windows(documents: DataFrame, items: DataFrame, span: int = SPAN) -> tuple[DataFrame, DataFrame]:
    """Document windows that occur in items, and the items of each window.

    Both inputs have ``id`` and ``words``. Returns hits (``id``, ``start``,
    ``length``, ``window``) and (``window``, ``item``). An item shorter than
    ``span`` is one window of its own length; those lengths (fewer than
    ``span``) each get a pass over the documents, where they occur.
    """
    long_prints = winnowed(items, "id", "words", span)
    known = _windows(long_prints, span)
    sizes = items.select(F.size("words").alias("n")).where(f"n > 0 AND n < {span}").distinct().collect()
    for (n,) in sizes:
        known = known.unionByName(_short_windows(items.where(F.size("words") == n), "id", "words", n))
    known = stored(known.select("window", F.col("id").alias("item")).distinct(), "item-windows")
    prints = stored(long_prints.select("print").distinct(), "item-fingerprints")
    found = _windows(winnowed(documents, "id", "words", span).join(bounded_broadcast(prints), "print"), span)
    for (n,) in sizes:
        found = found.unionByName(_short_windows(documents, "id", "words", n))
    windows = bounded_broadcast(known.select("window").distinct())
    return stored(found.join(windows, "window").distinct(), "shared-windows"), known


def covered_words(places: Column) -> Column:
    """Words inside at least one (``start``, ``length``) place."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(
        F.array_sort(places),
        zero,
        lambda acc, p: F.struct(
            F.greatest(acc["end"], p["start"] + p["length"]).alias("end"),
            (acc["n"] + F.greatest(F.lit(0), p["start"] + p["length"] - F.greatest(acc["end"], p["start"]))).alias("n"),
        ),
        lambda acc: acc["n"].cast("bigint"),
    )


def contamination(documents: DataFrame, benchmark: DataFrame, span: int = SPAN) -> DataFrame:
    """Benchmark overlap of every document that has any: (``key``, ``n_hit``, ``items``).

    ``key`` is the row key of (``doc_id``, ``text``), ``n_hit`` the words inside
    shared windows, ``items`` the sorted texts of the item ids. Null and empty
    texts share nothing; equal rows share one result; null item ids count as
    items but have no text.
    """
    docs = documents.select(row_key("doc_id", "text").alias("id"), plain_words(F.col("text")).alias("words"))
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), plain_words(F.col("text")).alias("words"))
    hits, known = shared_windows(docs, items, span)
    words = hits.groupBy("id").agg(covered_words(F.collect_set(F.struct("start", "length"))).alias("n_hit"))
    pairs = hits.select("id", "window").distinct().join(bounded_broadcast(known), "window").select("id", "item").distinct()
    named = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("n_items"), F.array_sort(F.collect_set("item")).alias("items"))
    return words.join(named, "id").withColumnRenamed("id", "key")


def decontaminate(documents: DataFrame, benchmark: DataFrame, span: int = SPAN) -> DataFrame:
    """The documents that share no window with the benchmark, all columns kept."""
    key = free_name(documents, "_key")
    hits = stored(contamination(documents, benchmark, span).select(F.col("key").alias(key)), "contaminated")
    return documents.withColumn(key, row_key("doc_id", "text")).join(bounded_broadcast(hits), key, "left_anti").drop(key)
