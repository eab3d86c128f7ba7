"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints within a few differing bits link. Candidates come from an exact
split of the 64 bits into ``radius + 1`` bands: two fingerprints within the
radius agree on at least one band, so every link lies inside one band value.
The fingerprints of a band value form a shard. Where too many share a value, the same
holds for their other bits: these are split into bands again, and the shards hold those
that agree on both. Each shard is searched through a BK-tree, whose children hang on the edge numbered by their Hamming distance to
the parent, so a search follows only edges within the radius of its own
distance. A shard's tree is handed to the tasks that search it by the shuffle,
since all trees together grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitpulse.llm.texts import free_name, row_key
from kitpulse.operators.graph import connected_components
from kitpulse.operators.joins import bounded_broadcast
from kitpulse.session import stored

# Fingerprints in one tree. A fuller band value is split by a second band; what is still
# fuller is cut into parts that are searched pair by pair.
SHARD_ROWS = 20_000
# Fingerprints dealt to one task, and (query, tree) cells searched at once.
TASK_ROWS = 200_000
SEARCH_CELLS = 4_000_000
EDGES = 65


def simhash64(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the blank-separated words of one text, as a signed 64-bit integer.

    A bit is set when more than half of the shingle hashes set it. A text with
    fewer words than ``shingle`` is one shingle; a text without words is zero.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[: max(1, len(words) - shingle + 1)]
    ends = ends[min(shingle, len(words)) - 1 :] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[s:e], seed) for s, e in zip(starts.tolist(), ends.tolist(), strict=True)), np.uint64, len(starts)
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        block = hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash fingerprint of a text column (bigint); null texts count as empty."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash64(t.as_py(), shingle) for t in texts], pa.int64())

    return of(text.cast("binary"))


class BKForest:
    """BK-trees of many shards, built and searched level by level in numpy."""

    def __init__(self, tree: np.ndarray, prints: np.ndarray):
        """``tree`` numbers the shard (from 0) of each fingerprint in ``prints``."""
        self.prints = prints
        self.roots = np.full(int(tree.max()) + 1 if len(tree) else 0, -1, np.int64)
        rest, slot = np.arange(len(prints)), tree.astype(np.int64)
        keys, children = [], []
        at_root = True
        while len(rest):
            order = np.argsort(slot, kind="stable")
            rest, slot = rest[order], slot[order]
            first = np.concatenate(([True], slot[1:] != slot[:-1]))
            nodes, owner = rest[first], np.cumsum(first) - 1
            if at_root:
                self.roots[slot[first]] = nodes
            else:
                keys.append(slot[first])
                children.append(nodes)
            at_root = False
            parent = nodes[owner[~first]]
            rest = rest[~first]
            slot = parent * EDGES + np.bitwise_count(prints[rest] ^ prints[parent])
        key, child = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (keys, children))
        order = np.argsort(key)
        self.keys, self.children = key[order], child[order]

    def within(self, queries: np.ndarray, tree: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (position in ``queries``, position in ``prints``) within ``radius`` bits, level by level."""
        asked, node = np.arange(len(queries)), self.roots[tree]
        asked, node = asked[node >= 0], node[node >= 0]
        span = np.arange(-radius, radius + 1)
        while len(asked):
            far = np.bitwise_count(queries[asked] ^ self.prints[node]).astype(np.int64)
            near = far <= radius
            yield asked[near], node[near]
            if not len(self.keys):
                return
            edge = far[:, None] + span
            want = node[:, None] * EDGES + edge
            at = np.minimum(np.searchsorted(self.keys, want), len(self.keys) - 1)
            real = (self.keys[at] == want) & (edge >= 0) & (edge < EDGES)
            asked, node = np.repeat(asked, real.sum(axis=1)), self.children[at[real]]


def union(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of every pair in place; ``label`` points each item at a smaller one or itself."""
    while len(left):
        left, right = label[left], label[right]
        apart = left != right
        left, right = left[apart], right[apart]
        np.minimum.at(label, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(up := label[label], label):
            label[:] = up


def _search_shards(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links that join each shard's neighbours, one per fingerprint at most, for the shards of one task."""
    table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return
    shard = np.unique(table["shard"].to_numpy(), return_inverse=True)[1]
    order = np.argsort(shard, kind="stable")
    shard = shard[order]
    prints = table["print"].to_numpy()[order].view(np.uint64)
    in_tree, asks = (table[c].to_numpy(zero_copy_only=False)[order] for c in ("in_tree", "asks"))
    members, queries = np.flatnonzero(in_tree), np.flatnonzero(asks)
    forest = BKForest(shard[members], prints[members])
    label = np.arange(len(prints))
    cells = np.cumsum(np.bincount(shard[members], minlength=shard[-1] + 1)[shard[queries]]) // SEARCH_CELLS
    for part in np.split(queries, np.flatnonzero(np.diff(cells)) + 1):
        for asked, node in forest.within(prints[part], shard[part], radius):
            union(label, part[asked], members[node])
    linked = np.flatnonzero(label != np.arange(len(prints)))
    yield pa.RecordBatch.from_arrays(
        [pa.array(prints[linked].view(np.int64)), pa.array(prints[label[linked]].view(np.int64))], names=["a", "b"]
    )


def _low_bits(bits: Column, n: int) -> Column:
    return F.shiftrightunsigned(F.shiftleft(bits, 64 - n), 64 - n) if n else F.lit(0).cast("bigint")


def _bands(bits: Column, width: int, count: int) -> Column:
    """The lowest ``width`` bits cut into bands: each one's number, its value, and the other bits moved together."""
    ends = [width * i // count for i in range(count + 1)]
    cuts = []
    for i, (lo, hi) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
        value = _low_bits(F.shiftrightunsigned(bits, lo), hi - lo)
        above = F.shiftleft(F.shiftrightunsigned(bits, hi), lo) if hi < 64 else F.lit(0).cast("bigint")
        cuts.append(F.struct(F.lit(i).alias("band"), value.alias("value"), above.bitwiseOR(_low_bits(bits, lo)).alias("rest")))
    return F.array(*cuts)


def hamming_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct fingerprints within ``radius`` bits, directly or through others.

    ``prints`` has one bigint column ``print`` without repeats. Neighbours of one
    shard are joined by a tree of links, never by all their pairs.
    """
    bands = radius + 1
    rows = prints.select("print", F.inline(_bands(F.col("print"), 64, bands)))
    full = rows.groupBy("band", "value").count().where(F.col("count") > SHARD_ROWS).checkpoint()
    again = _bands(F.col("rest"), 64 - 64 // bands, bands)
    once = F.array(F.struct(F.lit(-1).alias("band"), *[F.lit(0).cast("bigint").alias(c) for c in ("value", "rest")]))
    shards = (
        rows.join(bounded_broadcast(full), ["band", "value"], "left")
        .select("print", "band", "value", F.col("count").isNotNull().alias("split"), F.explode(F.when(F.col("count").isNotNull(), again).otherwise(once)).alias("inner"))
        .select("print", "split", F.xxhash64("band", "value", "inner.band", "inner.value").alias("shard"))
    )
    crowded = shards.where("split").groupBy("shard").count().where(F.col("count") > SHARD_ROWS)
    crowded = crowded.select("shard", F.ceil(F.col("count") / SHARD_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    searched = (
        shards.join(bounded_broadcast(crowded.checkpoint()), "shard", "left")
        .fillna(1, ["parts"])
        .select("print", "shard", part.alias("own"), other.alias("other"))
        .select(
            "print",
            F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")).alias("shard"),
            (F.col("own") <= F.col("other")).alias("in_tree"),
            (F.col("own") >= F.col("other")).alias("asks"),
        )
    )
    copied = prints.count() + (full.agg(F.sum("count")).first()[0] or 0)
    tasks = max(prints.sparkSession.sparkContext.defaultParallelism, -(-copied * bands // TASK_ROWS))
    return searched.repartition(tasks, "shard").mapInArrow(
        lambda batches: _search_shards(batches, radius), "a bigint, b bigint"
    )


def near_duplicate_components(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Component of every distinct fingerprint: (``print``, ``component``), the component named by one member."""
    distinct = prints.select("print").distinct().checkpoint()
    found = connected_components(hamming_links(distinct, radius))
    return distinct.join(found.withColumnRenamed("node", "print"), "print", "left").select(
        "print", F.coalesce("component", "print").alias("component")
    )


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint and component of every document (``doc_id``, ``print``, ``component_id``).

    The component is named by its smallest ``doc_id``; null ids count only where
    all are null. Null and empty texts share fingerprint zero. Repeated rows come
    out as often as they went in; columns other than ``doc_id`` and ``text`` are ignored.
    """
    docs = stored(documents.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")), "fingerprints")
    classes = docs.groupBy("print").agg(F.min("doc_id").alias("first")).join(near_duplicate_components(docs, radius), "print")
    classes = classes.checkpoint()
    names = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = classes.join(names, "component").select("print", "component_id")
    return docs.join(labels, "print").select("doc_id", "print", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One document of each component, all columns kept.

    The smallest ``doc_id`` stays (null ids last, then any fixed order by content);
    of fully repeated rows one stays.
    """
    key, mark = free_name(documents, "_key"), free_name(documents, "_print")
    keyed = documents.withColumn(key, row_key("doc_id", "text"))
    docs = stored(
        keyed.select("doc_id", F.col(key).alias("key"), fingerprint(F.col("text"), shingle).alias("print")), "fingerprints"
    )
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    classes = docs.groupBy("print").agg(F.min(order).alias("first")).join(near_duplicate_components(docs, radius), "print")
    keep = classes.groupBy("component").agg(F.min("first")["key"].alias(key)).select(key, F.lit(True).alias(mark))
    return keyed.join(keep, key).drop(mark).dropDuplicates([key]).drop(key)
