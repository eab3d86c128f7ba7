"""Helpers shared by the operators on embedding vectors: integer grids, batches as matrices, sums over all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitpulse.session import spread

# Grid values are held within this bound, so that sums of squared distances fit 64 bits.
LARGEST = 1 << 27


def on_grid(rows: DataFrame, vector: str, scale: int, keep: list[str]) -> tuple[DataFrame, int]:
    """Columns ``keep`` and ``grid``, the vector as integers ``floor(scale * component)``, and its length.

    Rows whose vector is null or holds a null or non-finite component are left out.
    Vectors shorter than the longest one are filled with zeros; values stay within LARGEST.
    """
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = rows.where(F.col(vector).isNotNull() & ~broken)
    width = whole.agg(F.max(F.size(vector))).first()[0] or 0

    def place(x):
        return F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x.cast("double") * scale))).cast("int")

    filled = F.concat(F.transform(vector, place), F.array_repeat(F.lit(0), F.lit(width) - F.size(vector)))
    return spread(whole).select(*keep, filled.alias("grid")), width


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """A batch of equally long vectors as 64-bit rows."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), width).astype(np.int64)


def total(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...], kind: str) -> np.ndarray:
    """The sum of ``measure``, an array of ``shape``, over all batches of ``rows``; ``kind`` is bigint or double.

    Every task adds up its own batches; Spark adds the tasks' sums cell by cell.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            part = measure(batch)
            sums = part if sums is None else sums + part
        if sums is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["cell", "part"])

    cells = rows.mapInArrow(add, f"cell bigint, part {kind}").groupBy("cell").agg(F.sum("part").alias("part")).toArrow()
    out = np.zeros(int(np.prod(shape)), np.int64 if kind == "bigint" else np.float64)
    out[cells["cell"].to_numpy()] = cells["part"].to_numpy()
    return out.reshape(shape)
