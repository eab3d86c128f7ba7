"""Tables that are replaced as a whole in one step.

Every version of a table has a folder of its own. Once it is complete, an empty marker
file named after it makes it the current one; creating a file is atomic on every file
system. A writer that stops at any point therefore leaves the old version or the new
one, never a part. Older versions stay and can be read until someone removes them. One
writer at a time may replace a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _markers(spark: SparkSession, store: str):
    """Hadoop's file system and path of the folder that holds the markers."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/current")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def versions(spark: SparkSession, store: str) -> list[str]:
    """Folder names of all complete versions, the oldest first."""
    files, folder = _markers(spark, store)
    return sorted(m.getPath().getName() for m in files.listStatus(folder)) if files.exists(folder) else []


def read_version(spark: SparkSession, store: str, schema: str, version: str | None = None) -> DataFrame:
    """A version of the table, by default the current one; empty before the first."""
    known = versions(spark, store)
    if not known:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{store}/versions/{version or known[-1]}")


def write_version(df: DataFrame, store: str) -> None:
    """Store ``df``, which may read the current version, as the next one and make it current."""
    spark = df.sparkSession
    known = versions(spark, store)
    name = f"{int(known[-1].split('-')[0]) + 1 if known else 1:09d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(f"{store}/versions/{name}")
    switch_to(spark, store, name)


def switch_to(spark: SparkSession, store: str, name: str) -> None:
    """Make the complete version ``name`` the current one."""
    files, folder = _markers(spark, store)
    files.mkdirs(folder)
    files.createNewFile(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, name))
