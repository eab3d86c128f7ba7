"""Language identification by interpolated Kneser-Ney character models.

Every language has a model of order three over the letters of lower-cased words and
the blanks around them. The three code points of a gram pack into one 63-bit hash
without collisions; grams stand in sorted hash arrays beside the log-probabilities
of all languages, so a batch of words is scored by binary search. The language with
the lowest cross-entropy per character wins, and a threshold per language, set from
all its own documents, tells texts that fit none.

All grams count. Where alphabets are so large that the table of grams would not fit into
a task's memory, it is taken apart by the middle letters of the grams. Texts then pass by
one part after the other, and their losses add up to those under the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitpulse.llm.texts import free_name
from kitpulse.session import stored

if TYPE_CHECKING:
    import pandas as pd

NONE = "und"
BITS = 21
PAD = 32
LETTER, PAIR = (1 << BITS) - 1, (1 << 2 * BITS) - 1
# The share of a language's distinct texts below its rejection threshold, and the slack above it.
FITTING, SLACK = 0.995, 1.1
# The threshold is looked for among the texts whose share below differs by at most this; the accuracy of that range.
MARGIN, ACCURACY = 0.001, 100_000
# How sharply losses may be told apart in the scores.
TRIALS = tuple(2.0**i for i in range(7))
# Cells of a table of grams by languages that a task holds at once, about.
GRAM_CELLS = 16_000_000
# Bytes of text taken apart at once; a longer text is taken alone.
PART_BYTES = 8_000_000
RESULT = "struct<language:string,score:double,cross_entropy:double,accepted:boolean>"


def in_parts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and length of the parts of a batch that are worked on at once."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    edges = [0, *(np.flatnonzero(np.diff(ends // PART_BYTES)) + 1).tolist(), len(texts)]
    return zip(edges[:-1], np.diff(edges).tolist(), strict=True)


def batch_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Runs of letters in a batch: the distinct ones, each occurrence's number, and its text's position."""
    split = pc.split_pattern_regex(pc.fill_null(pc.utf8_lower(texts), ""), r"[^\p{L}]+")
    flat, parent = pc.list_flatten(split), pc.list_parent_indices(split)
    full = pc.not_equal(flat, "")
    coded = pc.filter(flat, full).dictionary_encode()
    return coded.indices.to_numpy(), pc.filter(parent, full).to_numpy(), coded.dictionary.to_pylist()


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The packed three-character grams of each word between blanks, and the word each belongs to."""
    points = np.frombuffer("".join(f"  {w} " for w in words).encode("utf-32-le"), np.uint32).astype(np.int64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 3
    word = np.repeat(np.arange(len(words)), sizes)
    inside = np.ones(len(points), bool)
    ends = np.cumsum(sizes)
    inside[ends - 1] = inside[ends - 2] = False
    at = np.flatnonzero(inside)
    return points[at] << 2 * BITS | points[at + 1] << BITS | points[at + 2], word[at]


def count_grams(documents: DataFrame) -> DataFrame:
    """Occurrences of every gram per ``lang`` over all documents: (``lang``, ``gram``, ``n``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(*part) for whole in batches for part in in_parts(whole["text"])):
            lang = batch["lang"].dictionary_encode()
            names, number = lang.dictionary, lang.indices.to_numpy()
            word, text, words = batch_words(batch["text"])
            if not len(word):
                continue
            uses = np.bincount(number[text] * len(words) + word, minlength=len(names) * len(words)).reshape(len(names), -1)
            grams, owner = word_grams(words)
            keys, slot = np.unique(grams, return_inverse=True)
            for i, row in enumerate(uses):
                total = np.bincount(slot, row[owner], len(keys)).astype(np.int64)
                held = total > 0
                name = pa.array([names[i].as_py()] * int(held.sum()), pa.string())
                yield pa.RecordBatch.from_arrays([name, pa.array(keys[held]), pa.array(total[held])], names=["lang", "gram", "n"])

    known = documents.where("lang IS NOT NULL").select("lang", "text")
    counted = known.mapInArrow(count, "lang string, gram bigint, n bigint")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def middle_letter() -> Column:
    """The second character of a ``gram``."""
    return F.shiftright("gram", BITS).bitwiseAND(F.lit(LETTER))


def letter_ranges(counts: DataFrame, languages: int, cells: int) -> list[tuple[int, int]]:
    """Ranges of middle letters whose grams times languages fill about ``cells`` each; together they hold all grams."""
    letters = counts.groupBy(middle_letter().alias("letter")).agg(F.count_distinct("gram").alias("grams")).toPandas().sort_values("letter")
    number = (letters["grams"].cumsum().to_numpy() * languages - 1) // cells
    starts = letters["letter"].to_numpy()[np.flatnonzero(np.diff(number)) + 1]
    return list(pairwise([0, *starts.tolist(), LETTER + 1]))


@dataclass
class SharedCounts:
    """What the models of all parts share: pairs that end in each letter, and the discounts of pairs and grams."""

    letters: np.ndarray
    left: np.ndarray
    off2: np.ndarray
    off3: np.ndarray


def shared_counts(counts: DataFrame, languages: list[str]) -> SharedCounts:
    """The shared counts of a table of grams, added up where the table lies."""
    one = F.count(F.lit(1)).alias("n")
    pairs = counts.groupBy("lang", F.col("gram").bitwiseAND(F.lit(PAIR)).alias("pair")).agg(one)
    letters = pairs.groupBy("lang", F.col("pair").bitwiseAND(F.lit(LETTER)).alias("letter")).agg(one).toPandas()

    def discount(table: DataFrame) -> np.ndarray:
        rare = table.groupBy("lang").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"))
        rare = rare.toPandas().set_index("lang").loc[languages]
        return _discount(rare["once"].to_numpy(), rare["twice"].to_numpy())

    return SharedCounts(*by_language(letters, "letter", languages), discount(pairs), discount(counts))


def by_language(table: pd.DataFrame, key: str, languages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of a table (``lang``, key, ``n``), sorted, and ``n`` with one column per language."""
    keys, slot = np.unique(table[key].to_numpy(), return_inverse=True)
    counts = np.zeros((len(keys), len(languages)))
    counts[slot, np.searchsorted(languages, table["lang"])] = table["n"]
    return keys, counts


@dataclass
class LanguageModels:
    """Sorted gram hashes with natural log-probabilities and back-off weights, one column per language."""

    languages: list[str]
    grams: np.ndarray
    log3: np.ndarray
    contexts: np.ndarray
    weight3: np.ndarray
    pairs: np.ndarray
    prob2: np.ndarray
    singles: np.ndarray
    weight2: np.ndarray
    prob1: np.ndarray
    unseen: np.ndarray
    limits: np.ndarray | None = None
    sharpness: float = 20.0
    # The middle letters of the grams that the models hold; all others are left to other parts.
    middle: tuple[int, int] = (0, LETTER + 1)

    def backed_off(self, grams: np.ndarray) -> np.ndarray:
        """Probability of each gram's last character without the count of the gram itself."""
        last, pair = grams & LETTER, grams & PAIR
        one = _rows(self.singles, self.prob1, last, self.unseen)
        two = _rows(self.pairs, self.prob2, pair, 0.0) + _rows(self.singles, self.weight2, pair >> BITS, 1.0) * one
        return _rows(self.contexts, self.weight3, grams >> BITS, 1.0) * two

    def word_losses(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Summed negative log-probability per word and language, and the characters it covers."""
        grams, owner = word_grams(words)
        if self.middle != (0, LETTER + 1):
            letter = grams >> BITS & LETTER
            held = (letter >= self.middle[0]) & (letter < self.middle[1])
            grams, owner = grams[held], owner[held]
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        new = np.flatnonzero(self.grams[at] != grams)
        loss = -self.log3[at]
        loss[new] = -np.log(self.backed_off(grams[new]))
        sums = [np.bincount(owner, loss[:, i], len(words)) for i in range(len(self.languages))]
        return np.stack(sums, axis=1), np.bincount(owner, minlength=len(words))

    def cross_entropies(self, texts: pa.Array) -> np.ndarray:
        """Mean loss per character for every text (rows) and language; nan without letters."""
        sums = self.summed_losses(texts)
        size = sums[:, -1:]
        return np.divide(sums[:, :-1], size, out=np.full((len(texts), len(self.languages)), np.nan), where=size > 0)

    def summed_losses(self, texts: pa.Array) -> np.ndarray:
        """Summed loss of every text (rows) under each language, and in the last column the characters it covers."""
        return np.concatenate([self._summed_losses(texts.slice(*part)) for part in in_parts(texts)])

    def _summed_losses(self, texts: pa.Array) -> np.ndarray:
        word, text, words = batch_words(texts)
        if not len(word):
            return np.zeros((len(texts), len(self.languages) + 1))
        losses, sizes = self.word_losses(words)
        return np.stack([np.bincount(text, of[word], len(texts)) for of in (*losses.T, sizes)], axis=1)


def _rows(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float | np.ndarray) -> np.ndarray:
    """``values`` of each wanted key in the sorted ``keys``, or ``missing``."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], missing)


def _totals(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, and the column sums of ``values`` under each."""
    found, slot = np.unique(keys, return_inverse=True)
    return found, np.stack([np.bincount(slot, column, len(found)) for column in values.T], axis=1)


def _discount(once: np.ndarray, twice: np.ndarray) -> np.ndarray:
    """Absolute discount per language from how many grams were seen once and twice."""
    return np.where(once > 0, np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.95), 0.5)


def build_models(languages: list[str], grams: np.ndarray, counts: np.ndarray, shared: SharedCounts | None = None) -> LanguageModels:
    """Kneser-Ney models from sorted distinct ``grams`` and their ``counts`` (one column per language).

    ``shared`` has the counts over all grams where these are only those around some letters.
    """
    kinds = (counts > 0).astype(float)
    pairs, before = _totals(grams & PAIR, kinds)
    if shared is None:
        off2, off3 = [_discount((n == 1).sum(axis=0), (n == 2).sum(axis=0)) for n in (before, counts)]
        shared = SharedCounts(*_totals(pairs & LETTER, (before > 0).astype(float)), off2, off3)
    singles_seen, left, off2, off3 = shared.letters, shared.left, shared.off2, shared.off3
    singles = np.union1d(singles_seen, pairs >> BITS)
    total1 = left.sum(axis=0)
    types1 = (left > 0).sum(axis=0)
    off1 = _discount((left == 1).sum(axis=0), (left == 2).sum(axis=0))
    spare = off1 * types1 / np.maximum(total1, 1) / 0x110000
    unseen = np.where(total1 > 0, np.maximum(spare, 1e-9), 1e-9)
    prob1 = _rows(singles_seen, np.maximum(left - off1, 0) / np.maximum(total1, 1), singles, 0.0) + unseen
    first, after = _totals(pairs >> BITS, before)
    _, kinds2 = _totals(pairs >> BITS, (before > 0).astype(float))
    weight2 = np.where(after > 0, off2 * kinds2 / np.maximum(after, 1), 1.0)
    prob2 = np.maximum(before - off2, 0) / np.maximum(_rows(first, after, pairs >> BITS, 1.0), 1)
    contexts, seen = _totals(grams >> BITS, counts)
    _, kinds3 = _totals(grams >> BITS, kinds)
    weight3 = np.where(seen > 0, off3 * kinds3 / np.maximum(seen, 1), 1.0)
    models = LanguageModels(
        languages, grams, np.zeros(0), contexts, weight3, pairs, prob2, singles, _rows(first, weight2, singles, 1.0), prob1, unseen
    )
    own = np.maximum(counts - off3, 0) / np.maximum(_rows(contexts, seen, grams >> BITS, 1.0), 1)
    models.log3 = np.log(own + models.backed_off(grams))
    return models


def train(documents: DataFrame) -> LanguageModels | None:
    """Models of every non-null ``lang`` from all its documents' ``text``; None without a letter.

    The models hold every gram in memory. :func:`with_languages` also takes alphabets too large for that.
    """
    return _whole_models(documents, count_grams(documents))


def _whole_models(documents: DataFrame, counts: DataFrame) -> LanguageModels | None:
    table = counts.toPandas()
    if table.empty:
        return None
    languages = sorted(table["lang"].unique())
    models = build_models(languages, *by_language(table, "gram", languages))
    known = documents.where("lang IS NOT NULL").select("lang", "text")
    scored = known.select("lang", F.xxhash64("text").alias("text"), losses(F.col("text"), models).alias("losses"))
    models.limits, models.sharpness = calibration(scored, languages)
    return models


def losses(text: Column, models: LanguageModels) -> Column:
    """Cross-entropy of a text under every model."""

    @F.arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(list(models.cross_entropies(texts)), pa.list_(pa.float64()))

    return of(text)


def summed_losses(text: Column, models: LanguageModels) -> Column:
    """Summed loss of a text under every model, and the characters it covers."""

    @F.arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(list(models.summed_losses(texts)), pa.list_(pa.float64()))

    return of(text)


def calibration(scored: DataFrame, languages: list[str]) -> tuple[np.ndarray, float]:
    """Each language's rejection limit and the sharpness that makes scores most likely right.

    Both rest on all texts in ``scored`` (``lang``, ``text`` or its hash, ``losses``), copies counted once.
    """

    @F.arrow_udf("array<double>")
    def fit(found: pa.Array, lang: pa.Array) -> pa.Array:
        loss = found.flatten().to_numpy(zero_copy_only=False).reshape(len(found), len(languages))
        truth = np.minimum(np.searchsorted(languages, lang.to_pylist()), len(languages) - 1)
        own = np.arange(len(loss)), truth
        rows = np.stack([loss[own], *[np.log(_shares(loss, t)[own] + 1e-6) for t in TRIALS]], axis=1)
        return pa.array([None if np.isnan(row[0]) else row for row in rows], pa.list_(pa.float64()))

    fits = stored(scored.distinct().select("lang", fit("losses", "lang").alias("fit")), "losses-of-known")
    fits = fits.where("fit IS NOT NULL").withColumn("own", F.get("fit", F.lit(0)))
    # Whole numbers add up to the same sum in any order.
    likely = [F.sum(F.round(F.get("fit", F.lit(i + 1)) * 2**40).cast("decimal(18,0)")) for i in range(len(TRIALS))]
    sums = fits.agg(*likely).first()
    limits = own_quantiles(fits).reindex(languages, fill_value=np.inf).to_numpy()
    return SLACK * limits, TRIALS[int(np.argmax([total or 0 for total in sums]))]


def own_quantiles(fits: DataFrame) -> pd.Series:
    """The exact quantile FITTING of ``own`` per ``lang``.

    Only the values close to it are collected; those below are counted where they lie.
    """
    around = F.percentile_approx("own", [FITTING - MARGIN, FITTING + MARGIN], ACCURACY)
    few = F.count("own") < 10 / MARGIN
    near = F.when(few, F.array(F.min("own"), F.max("own"))).otherwise(around)
    bounds = fits.groupBy("lang").agg(F.count("own").alias("texts"), near.alias("near"))
    close = F.when(F.col("own").between(F.col("near")[0], F.col("near")[1]), F.col("own"))
    found = fits.join(F.broadcast(bounds), "lang").groupBy("lang", "texts").agg(
        F.count_if(F.col("own") < F.col("near")[0]).alias("below"), F.array_sort(F.collect_list(close)).alias("values")
    )
    table = found.toPandas().set_index("lang")
    return table.apply(lambda r: np.interp(FITTING * (r["texts"] - 1) - r["below"], np.arange(len(r["values"])), r["values"]), axis=1)


def _shares(loss: np.ndarray, sharpness: float) -> np.ndarray:
    weight = np.exp(-sharpness * (loss - loss.min(axis=1, keepdims=True)))
    return weight / weight.sum(axis=1, keepdims=True)


def identify(text: Column, models: LanguageModels | None) -> Column:
    """Struct of ``language``, ``score`` (0 to 1), ``cross_entropy`` and ``accepted``.

    The language is ``und`` with score 0 for null texts and texts without letters.
    ``accepted`` is false where even the best language fits worse than its own documents do.
    """

    if models is None:
        return F.struct(F.lit(NONE).alias("language"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("cross_entropy"), F.lit(False).alias("accepted"))

    @F.arrow_udf(RESULT)
    def of(texts: pa.Array) -> pa.Array:
        return best_language(models.cross_entropies(texts), models.languages, models.limits, models.sharpness)

    return of(text)


def best_language(loss: np.ndarray, languages: list[str], limits: np.ndarray, sharpness: float) -> pa.StructArray:
    """The structs of :func:`identify` from the cross-entropies of texts (rows) under all languages."""
    known = ~np.isnan(loss[:, 0])
    loss = np.where(known[:, None], loss, 0.0)
    best = loss.argmin(axis=1)
    lowest = loss[np.arange(len(loss)), best]
    names = np.where(known, np.array(languages, object)[best], NONE)
    return pa.StructArray.from_arrays(
        [
            pa.array(names, pa.string()),
            pa.array(np.where(known, _shares(loss, sharpness).max(axis=1), 0.0)),
            pa.array(np.where(known, lowest, np.nan)),
            pa.array(known & (lowest <= limits[best])),
        ],
        names=["language", "score", "cross_entropy", "accepted"],
    )


def with_languages(documents: DataFrame, known: DataFrame) -> DataFrame:
    """``documents`` with the struct of :func:`identify` as ``found``, learned from all of ``known`` (``lang``, ``text``).

    A table of grams beyond GRAM_CELLS is taken in parts, with one pass over the texts for each.
    """
    counts = stored(count_grams(known), "gram-counts")
    languages = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
    ranges = letter_ranges(counts, len(languages), GRAM_CELLS)
    if len(ranges) == 1:
        return documents.withColumn("found", identify(F.col("text"), _whole_models(known, counts)))
    key = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_key")
    learned = known.where("lang IS NOT NULL").select("lang", key)
    texts = known.where("lang IS NOT NULL").select("text").unionByName(documents.select("text"))
    every = losses_in_parts(texts.select(key, "text"), counts, languages, ranges)
    scored = learned.join(every, "text_key").select("lang", F.col("text_key").alias("text"), "losses")
    limits, sharpness = calibration(scored, languages)

    @F.arrow_udf(RESULT)
    def of(found: pa.Array) -> pa.Array:
        loss = found.flatten().to_numpy(zero_copy_only=False).reshape(len(found), len(languages))
        return best_language(loss, languages, limits, sharpness)

    own_key, own_losses = free_name(documents, "text_key"), free_name(documents, "losses")
    keyed = documents.withColumn(own_key, key).join(every.withColumnsRenamed({"text_key": own_key, "losses": own_losses}), own_key)
    return keyed.withColumn("found", of(own_losses)).drop(own_key, own_losses)


def losses_in_parts(texts: DataFrame, counts: DataFrame, languages: list[str], ranges: list[tuple[int, int]]) -> DataFrame:
    """Cross-entropies ``losses`` of every distinct text by its ``text_key``, with one part of the grams in memory at a time."""
    shared = shared_counts(counts, languages)
    sums = []
    for low, high in ranges:
        table = counts.where((middle_letter() >= low) & (middle_letter() < high)).toPandas()
        models = build_models(languages, *by_language(table, "gram", languages), shared)
        models.middle = (low, high)
        part = texts.select("text_key", F.lit(low).alias("part"), summed_losses(F.col("text"), models).alias("sums"))
        sums.append(stored(part.distinct(), "gram-losses"))
    parts = reduce(DataFrame.unionByName, sums).groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("part", "sums"))).alias("parts"))
    nothing = F.array_repeat(F.lit(0.0), len(languages) + 1)
    total = F.aggregate("parts", nothing, lambda total, part: F.zip_with(total, part["sums"], lambda a, b: a + b))
    size = F.element_at("total", -1)
    mean = F.transform(F.slice("total", 1, len(languages)), lambda loss: F.when(size > 0, loss / size).otherwise(F.lit(float("nan"))))
    return stored(parts.select("text_key", total.alias("total")).select("text_key", mean.alias("losses")), "text-losses")
