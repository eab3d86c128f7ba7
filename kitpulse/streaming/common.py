"""Helpers shared by the incremental jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def touched_rows(stored: DataFrame, batch_rows: DataFrame, day: str) -> DataFrame:
    """Rows of a table partitioned by ``day`` on the days of a micro-batch, null day included.

    The batch's few days reach the scan as literals, so only their partitions are
    read. ``batch_rows`` is read here once more, so pass a stored batch or one that is cheap to read.
    """
    days = [r[day] for r in batch_rows.select(day).distinct().collect()]
    touched = F.col(day).isin([d for d in days if d is not None])
    return stored.where(touched | F.col(day).isNull() if None in days else touched)


def run_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``handler`` on every micro-batch of ``stream``.

    With ``available_now`` the query processes what has landed and stops,
    which suits a scheduled run; otherwise it keeps running.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
