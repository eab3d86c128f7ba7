"""Vector codes and whitening against plain numpy, odd rows included."""

from __future__ import annotations

import numpy as np
import pytest

from kitpulse.llm import codes, whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, grid int"
NAN, INFINITE = float("nan"), float("inf")


def made_up_vectors(count: int, width: int = 64) -> list[tuple]:
    """Clustered vectors with repeated ones, ties, broken ones and extra columns."""
    rng = np.random.default_rng(5)
    middles = rng.normal(0, 0.3, (7, width))
    rows = [(middles[i % 7] + rng.normal(0, 0.1, width)).astype(np.float32).tolist() for i in range(count)]
    rows[count // 2 :: 3] = [rows[1]] * len(rows[count // 2 :: 3])
    table = [(1000 - i, row, i % 4 if i % 5 else None, "x", 1) for i, row in enumerate(rows)]
    broken = [None, [None] * width, [NAN] + [0.0] * (width - 1), [0.0] * (width - 1) + [-INFINITE]]
    return [*table, *[(-i, row, 1, "x", 1) for i, row in enumerate(broken)], (None, rows[0], 2, "x", 1), table[3]]


def kept(rows: list[tuple]) -> list[tuple]:
    return [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]


def plain_codes(grid: np.ndarray, order: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = grid.reshape(len(grid), 16, -1)
    books = parts[order[:64]].transpose(1, 0, 2).copy()

    def nearest() -> tuple[np.ndarray, np.ndarray]:
        gaps = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
        return gaps.argmin(axis=2), gaps.min(axis=2)

    for _ in range(2):
        best = nearest()[0]
        for part in range(16):
            for entry in range(books.shape[1]):
                own = parts[best[:, part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(axis=0) // len(own)
    best, gap = nearest()
    return best, gap.sum(axis=1), books


@pytest.mark.parametrize("count", [9, 700])
def test_codes_equal_plain_search(spark, count):
    table = made_up_vectors(count)
    rows = kept(table)
    grid = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0))
    best, error, books = plain_codes(grid, order)
    frame = spark.createDataFrame(table, SCHEMA).repartition(5)
    coded, got_books = codes.compress_vectors(frame)
    assert (got_books == books).all()
    got = codes.with_label_error(coded).collect()
    by_label = {}
    for row, e in zip(rows, error, strict=True):
        by_label[row[2]] = by_label.get(row[2], 0) + int(e)
    key = lambda r: (r[0] is None, r[0] or 0, r[2])
    want = [(r[0], r[2], bytes(b.tolist()), int(e), by_label[r[2]]) for r, b, e in zip(rows, best, error, strict=True)]
    assert sorted(((r.vec_id, r.label, bytes(r.code), r.error, r.label_error) for r in got), key=key) == sorted(want, key=key)
    back = coded.limit(3).select("code", codes.decode(coded["code"], books).alias("v")).collect()
    for r in back:
        assert np.allclose(r.v, (np.concatenate([books[p, e] for p, e in enumerate(r.code)]) + 0.5) / 256)


def test_codes_of_no_vectors_and_of_other_lengths(spark):
    frame = spark.createDataFrame(made_up_vectors(20), SCHEMA)
    coded, books = codes.compress_vectors(frame.where("embedding IS NULL"))
    assert coded.count() == 0 and books.size == 0
    odd = spark.createDataFrame([(1, [1.0] * 5, 0), (2, [], 0), (3, [3e38, -3e38], 0)], "vec_id bigint, embedding array<float>, label int")
    coded, books = codes.compress_vectors(odd)
    assert {r.vec_id: r.error for r in coded.collect()} == {1: 0, 2: 0, 3: 0} and books.shape == (16, 3, 1)


@pytest.mark.parametrize("width, error", [(64, 1 << 60), (1024, None)])
def test_errors_beyond_64_bits_are_null(spark, width, error):
    # Made-up vectors: zeros fill the codebooks, and huge ones in both directions leave the middle where it is.
    rows = [(i, [0.0] * width, 0) for i in range(64)] + [(64 + i, [1e30 * (-1) ** i] * width, 1) for i in range(10)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    got = codes.with_label_error(codes.compress_vectors(frame)[0]).collect()
    assert {(r.label, r.error, r.label_error) for r in got} == {(0, 0, 0), (1, error, None)} and len(got) == 74


def test_hilbert_neighbours_touch():
    cube = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    walk = cube[codes.hilbert_order(cube)]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("spread", ["even", "low rank", "repeated", "none"])
def test_strongest_eigenvectors(spread):
    rng = np.random.default_rng(6)
    turn = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    values = {"even": rng.uniform(1, 2, 40), "low rank": np.r_[np.ones(3) * 4, 1e-3, np.zeros(36)], "repeated": np.repeat([5.0, 2.0], 20), "none": np.zeros(40)}
    covariance = turn * values[spread] @ turn.T
    covariance = (covariance + covariance.T) / 2
    found, vectors = whitening.strongest(covariance)
    want = np.sort(values[spread][values[spread] > 0])[::-1][:16]
    assert len(found) == len(want) and np.allclose(found, want)
    assert np.allclose(covariance @ vectors, vectors * found, atol=1e-10) and np.allclose(vectors.T @ vectors, np.eye(len(found)))


def test_whitened_components(spark):
    table = made_up_vectors(900, width=24)
    rows = kept(table)
    grid = np.floor(64 * np.array([r[1] for r in rows])).astype(np.int64)
    distinct = np.unique(grid, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    found = whitening.whiten(spark.createDataFrame(table, SCHEMA).repartition(3))
    got = whitening.component_rows(*found).toPandas()
    assert len(got) == 16 * len(rows) and (got["n"] == n).all() and got["identity_error"].max() < 1e-9
    want = {r[0]: (int(((n * g - sums) ** 2).sum()), (g - sums / n) @ (vectors / np.sqrt(values))[:, ::-1]) for r, g in zip(rows, grid, strict=True)}
    for component, part in got.dropna(subset="vec_id").groupby("component"):
        assert np.allclose(part["explained"], values[-component] / values.sum())
        mine = np.array([want[i][1][component - 1] for i in part["vec_id"]])
        assert min(np.abs(part["whitened"] - mine).max(), np.abs(part["whitened"] + mine).max()) < 1e-6
        assert (part["deviation"] == [want[i][0] for i in part["vec_id"]]).all()


def test_nothing_to_whiten(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id bigint, embedding array<float>")
    for rows in (frame, frame.where("vec_id = 3"), frame.limit(0)):
        assert whitening.component_rows(*whitening.whiten(rows)).collect() == []
