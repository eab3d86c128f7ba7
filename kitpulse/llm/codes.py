"""Vectors compressed to short codes: every part of a vector becomes the number of its nearest codebook entry.

All arithmetic is in integers, so codes, errors and codebooks are exact and do not
depend on how rows are dealt out. Every batch of vectors is laid out once: for each part
position its points are sorted along a Hilbert curve and cut into flat blocks, which
store the smallest box around their points and the points' sums. A round first measures
boxes against entries: an entry that is farther than another one from every place in a
box cannot be nearest to any of its points. What is left is the block's shortlist. With one entry on it, the block's sums are added to that entry without looking at a point;
else the points are compared with the shortlist alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitpulse.llm.vectors import matrix, on_grid, total
from kitpulse.operators.joins import bounded_broadcast
from kitpulse.session import stored

# Grid steps per unit, parts of a vector, entries of a codebook, and rounds of fitting.
SCALE, PARTS, ENTRIES, ROUNDS = 256, 16, 64, 2
# Points of a block, and distances held at once.
BLOCK, CELLS = 32, 2_000_000
LAYOUT = "vec_id array<bigint>, label array<int>, points binary, place binary, low binary, high binary, sums binary"
CODES = "vec_id bigint, label int, code binary, error bigint"


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of integer ``points`` (one per row) along a Hilbert curve through their range."""
    size = points.shape[1]
    bits = max(1, min(10, 63 // size))
    span = int(np.ptp(points, axis=0).max(initial=0)) if len(points) else 0
    axes = list(((points - points.min(axis=0, initial=1 << 40)) >> max(0, span.bit_length() - bits)).T[:63])
    # From coordinates to the curve's bits: undo the turns of the cells from the largest down, then the Gray code.
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i, axis in enumerate(axes):
            flip = axis >> bit & 1 == 1
            swap = np.where(flip, 0, (axes[0] ^ axis) & below)
            axes[0] = axes[0] ^ np.where(flip, below, swap)
            axes[i] = axes[i] ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turned = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis ^ turned) >> bit & 1
    return np.argsort(key, kind="stable")


@dataclass
class Blocks:
    """The points of one part position in blocks of BLOCK, the last one filled up with its last point."""

    points: np.ndarray
    place: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, part: np.ndarray) -> Blocks:
        place = hilbert_order(part)
        spare = -len(part) % BLOCK
        points = part[np.concatenate((place, np.repeat(place[-1:], spare)))].reshape(-1, BLOCK, part.shape[1])
        sums = points.sum(axis=1)
        sums[-1] -= spare * points[-1, -1]
        return cls(points, place, points.min(axis=1), points.max(axis=1), sums)

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """Per block, which entries may be nearest to some of its points.

        The entry whose farthest distance to the box is smallest is the rival; an entry
        stays if somewhere in the box it is at least as near as the rival.
        """
        far = np.zeros((len(self.low), len(entries)), np.int64)
        for low, high, at in zip(self.low.T[:, :, None], self.high.T[:, :, None], entries.T, strict=True):
            far += np.maximum(np.abs(at - low), np.abs(high - at)) ** 2
        rival = entries[far.argmin(axis=1)]
        behind = np.zeros(far.shape, np.int64)
        for low, high, at, other in zip(self.low.T[:, :, None], self.high.T[:, :, None], entries.T, rival.T[:, :, None], strict=True):
            corner = np.where(at > other, high, low)
            behind += (corner - at) ** 2 - (corner - other) ** 2
        return behind <= 0

    def nearest(self, blocks: np.ndarray, lists: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every point of ``blocks`` and its squared distance; ties go to the lower number."""
        best = np.zeros((len(blocks), BLOCK), np.int64)
        error = np.zeros((len(blocks), BLOCK), np.int64)
        sizes = lists[blocks].sum(axis=1)
        for size in np.unique(sizes):
            alike = np.flatnonzero(sizes == size)
            for group in np.array_split(alike, -(-len(alike) * BLOCK * size // CELLS)):
                short = np.nonzero(lists[blocks[group]])[1].reshape(len(group), size)
                gaps = np.zeros((len(group), BLOCK, size), np.int64)
                for i in range(entries.shape[1]):
                    gaps += (self.points[blocks[group], :, None, i] - entries[short, i][:, None]) ** 2
                best[group] = np.take_along_axis(short, gaps.argmin(axis=2), axis=1)
                error[group] = gaps.min(axis=2)
        return best, error

    def entry_sums(self, entries: np.ndarray) -> np.ndarray:
        """Per entry, the sum of the points nearest to it and their number in the last column."""
        lists = self.shortlists(entries)
        count = np.full(len(lists), BLOCK)
        count[-1] -= -len(self.place) % BLOCK
        out = np.zeros((len(entries), self.points.shape[2] + 1), np.int64)
        alone = lists.sum(axis=1) == 1
        np.add.at(out, lists[alone].argmax(axis=1), np.column_stack((self.sums[alone], count[alone])))
        mixed = np.flatnonzero(~alone)
        best = self.nearest(mixed, lists, entries)[0]
        real = np.arange(BLOCK) < count[mixed, None]
        points = self.points[mixed][real]
        np.add.at(out, best[real], np.column_stack((points, np.ones(len(points), np.int64))))
        return out

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every point and its squared distance, in the points' first order."""
        best, error = self.nearest(np.arange(len(self.low)), self.shortlists(entries), entries)
        code, gap = np.empty((2, len(self.place)), np.int64)
        code[self.place] = best.ravel()[: len(self.place)]
        gap[self.place] = error.ravel()[: len(self.place)]
        return code, gap


def lay_out(vectors: DataFrame, width: int) -> DataFrame:
    """The blocks of all part positions, one row per batch of ``vectors`` (``vec_id``, ``label``, ``grid``)."""

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = [Blocks.of(part) for part in np.split(matrix(batch["grid"], width), PARTS, axis=1)]
                held = [np.stack([getattr(p, name) for p in parts]) for name in ("points", "place", "low", "high")]
                arrays = [*(x.astype("<i4") for x in held), np.stack([p.sums for p in parts])]
                ids = [pa.array([batch[c].to_pylist()], t) for c, t in (("vec_id", pa.list_(pa.int64())), ("label", pa.list_(pa.int32())))]
                yield pa.RecordBatch.from_arrays(
                    [*ids, *(pa.array([x.tobytes()], pa.binary()) for x in arrays)],
                    names=["vec_id", "label", "points", "place", "low", "high", "sums"],
                )

    return stored(vectors.mapInArrow(lay, LAYOUT), "vector-blocks")


def _laid_out(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.Array, pa.Array, list[Blocks]]]:
    """Ids, labels and blocks of every row of :func:`lay_out`."""
    size = width // PARTS
    for i in range(batch.num_rows):
        points, place, low, high = (np.frombuffer(batch[c][i].as_buffer(), "<i4").astype(np.int64) for c in ("points", "place", "low", "high"))
        sums = np.frombuffer(batch["sums"][i].as_buffer(), np.int64)
        shaped = points.reshape(PARTS, -1, BLOCK, size), place.reshape(PARTS, -1), *(x.reshape(PARTS, -1, size) for x in (low, high, sums))
        yield batch["vec_id"][i].values, batch["label"][i].values, [Blocks(*part) for part in zip(*shaped, strict=True)]


def fit_codebooks(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` (part, entry, component) after ROUNDS rounds; entries that no point is nearest to stay."""
    width = books.shape[0] * books.shape[2]
    for _ in range(ROUNDS):

        def measure(batch: pa.RecordBatch, books: np.ndarray = books) -> np.ndarray:
            rows = [np.stack([p.entry_sums(book) for p, book in zip(parts, books, strict=True)]) for *_, parts in _laid_out(batch, width)]
            return np.sum(rows, axis=0)

        sums = total(blocks, measure, (*books.shape[:2], books.shape[2] + 1), "bigint")
        count = sums[..., -1:]
        books = np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), books)
    return books


def encode(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """Code (one byte per part) and squared error of every vector; an error that 64 bits do not hold is null."""
    width = books.shape[0] * books.shape[2]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, parts in _laid_out(batch, width):
                found = [p.codes(book) for p, book in zip(parts, books, strict=True)]
                codes = np.stack([c for c, _ in found], axis=1).astype(np.uint8)
                errors = np.stack([e for _, e in found])
                error = pa.array(errors.sum(axis=0), mask=errors.sum(axis=0, dtype=float) >= 2.0**63)
                packed = pa.array([row.tobytes() for row in codes], pa.binary())
                yield pa.RecordBatch.from_arrays([ids, labels, packed, error], names=["vec_id", "label", "code", "error"])

    return blocks.mapInArrow(code, CODES)


def decode(code: Column, books: np.ndarray) -> Column:
    """The vector that a code stands for: the middles of its entries' grid cells."""

    @F.arrow_udf("array<float>")
    def vector(codes: pa.Array) -> pa.Array:
        rows = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(-1, PARTS)
        found = (books[np.arange(PARTS), rows].reshape(len(rows), -1) + 0.5) / SCALE
        return pa.array(list(found.astype(np.float32)), pa.list_(pa.float32()))

    return vector(code)


def compress_vectors(vectors: DataFrame, vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors`` (``vec_id``, ``label`` and the vector) and the codebooks they refer to.

    The codebooks start as the vectors with the smallest ids; if there are fewer vectors than
    entries, codebooks are shorter. Vectors that are null or have a null or non-finite
    component get no row; shorter ones, and lengths that the number of parts does not divide,
    are filled with zeros. Components beyond half a million either way count as that much. Repeated rows are coded one by one; null ids come last and null
    labels stay. Other columns are ignored.
    """
    rows, width = on_grid(vectors, vector, SCALE, ["vec_id", "label"])
    spare = max(-width % PARTS, 0 if width else PARTS)
    if spare:
        rows, width = rows.withColumn("grid", F.concat("grid", F.array_repeat(F.lit(0), spare))), width + spare
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "grid").limit(ENTRIES).select("grid").collect()
    start = np.array([r["grid"] for r in first], np.int64).reshape(len(first), PARTS, width // PARTS).transpose(1, 0, 2)
    blocks = lay_out(rows, width)
    books = fit_codebooks(blocks, start) if first else start
    return encode(blocks, books), books


def with_label_error(codes: DataFrame) -> DataFrame:
    """Adds ``label_error``, the error summed over the rows of the same label, nulls together.

    It is null where 64 bits do not hold the sum or one of its errors.
    """
    codes = stored(codes, "vector-codes")
    whole = F.when(F.count("error") == F.count(F.lit(1)), F.try_sum("error"))
    sums = codes.groupBy("label").agg(whole.alias("label_error")).withColumnRenamed("label", "of")
    return codes.join(bounded_broadcast(sums), F.col("label").eqNullSafe(F.col("of")), "left").drop("of")
