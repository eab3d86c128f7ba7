"""A folder tree of landed files followed as a stream.

Spark's file streams skip empty files and names that start with ``_`` or ``.``, and keep
what they have seen in memory. Here tasks list the tree, and the files not yet in a log
table are appended to it. The log is what is streamed: its checkpoint says how far the
last run came. A run that stops while it appends leaves some files logged and some not; the
next one logs the rest, so every file is given out once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kitpulse.session import read_if_exists
from kitpulse.sources.listing import LISTING_SCHEMA, list_files, read_bodies


def log_new_files(spark: SparkSession, root: str, log: str) -> None:
    """Append the files below ``root`` that the table ``log`` does not hold yet.

    Files must appear whole, as when they are moved into place.
    """
    known = read_if_exists(spark, log, LISTING_SCHEMA).select("file_path")
    list_files(spark, root).join(known, "file_path", "left_anti").write.mode("append").parquet(log)


def landed_files(spark: SparkSession, root: str, log: str) -> DataFrame:
    """Streaming rows of all logged files with their text as ``body``."""
    return read_bodies(spark.readStream.schema(LISTING_SCHEMA).parquet(log), root)


def follow_tree(spark: SparkSession, root: str, log: str, table: str, checkpoint: str) -> StreamingQuery:
    """Append the files that are new since the last run to ``table``, then stop."""
    log_new_files(spark, root, log)
    writer = landed_files(spark, root, log).writeStream.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).format("parquet").start(table)
