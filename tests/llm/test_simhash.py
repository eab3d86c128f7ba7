"""SimHash near-duplicates against all-pairs comparison on small made-up texts."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest
import xxhash

from kitpulse.llm import simhash
from kitpulse.operators.graph import connected_components

SCHEMA = "doc_id bigint, text string, source string, component string, print int"


def slow_simhash(text: str | None) -> int:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints: dict[int, int], radius: int) -> dict[int, int]:
    label = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[b] < label[a] and (prints[a] ^ prints[b]).bit_count() <= radius:
                    label[a], changed = label[b], True
    return label


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["alpha", "Beta", "été", "ÉTÉ", "x y", "delta", "omega", "pi", "rho", "tau"]
    texts: list[str | None] = [None, "", " \t\n", "one", "one two", "ONE two", "a b c", "word " * 30_000]
    for _ in range(12):
        base = [rng.choice(words) + str(rng.randrange(9)) for _ in range(300)]
        for _ in range(5):
            texts.append(" ".join(base))
            base[rng.randrange(300)] = "edit"
    return texts


def test_components_match_all_pairs(spark):
    texts = made_up_texts()
    rows = [(i, t, "s", "x", 1) for i, t in enumerate(texts)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {i: slow_simhash(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.print % 2**64 for r in got} == prints
    want = slow_components(prints, 3)
    assert {r.doc_id: r.component_id for r in got} == want
    assert 1 < len(set(want.values())) < len(texts)
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows + rows, SCHEMA))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert kept.columns == ["doc_id", "text", "source", "component", "print"]


@pytest.mark.parametrize(("shard_rows", "shared_bits", "radius"), [(7, 0, 3), (10_000, 0, 3), (7, 16, 3), (7, 30, 3), (25, 22, 2), (1, 8, 0)])
def test_links_join_close_fingerprints(spark, monkeypatch, shard_rows, shared_bits, radius):
    """Also where many fingerprints share their lowest bits, so that their shards are split."""
    monkeypatch.setattr(simhash, "SHARD_ROWS", shard_rows)
    rng = random.Random(1)
    prints = {rng.getrandbits(64 - shared_bits) << shared_bits for _ in range(40)}
    for p in list(prints):
        for _ in range(3):
            for _ in range(rng.randrange(1, 5)):
                p ^= 1 << rng.randrange(64)
            prints.add(p)
    signed = {p: p - 2**64 if p >= 2**63 else p for p in prints}
    got = simhash.near_duplicate_components(spark.createDataFrame([(v,) for v in signed.values()], "print bigint"), radius).collect()
    groups = collections.defaultdict(set)
    for r in got:
        groups[r.component].add(r.print % 2**64)
    want = collections.defaultdict(set)
    for p, label in slow_components({p: p for p in prints}, radius).items():
        want[label].add(p)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def test_tree_search_equals_scan():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**12, 500, dtype=np.uint64)
    tree = rng.integers(0, 3, 500)
    found = set()
    for a, b in simhash.BKForest(tree, prints).within(prints, tree, 2):
        found |= set(zip(a.tolist(), b.tolist(), strict=True))
    close = np.bitwise_count(prints[:, None] ^ prints[None]) <= 2
    assert found == {(i, j) for i, j in np.argwhere(close & (tree[:, None] == tree[None])).tolist()}


def test_no_rows_and_null_ids(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    assert simhash.drop_near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "a b c d", None, None, None), (4, "a b c d", None, None, None), (None, "other words here", None, None, None)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("4", "4"), ("None", "4"), ("None", "None")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == [("4", "a b c d"), ("None", "other words here")]


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    got = connected_components(edges).collect()
    assert len(got) == 301 and {r.component for r in got} == {0}
