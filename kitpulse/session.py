"""Session settings and the shared work folder.

Jobs that store tables (snapshots, key-list stores, streaming checkpoints)
write below the folder the cluster names in ``spark.checkpoint.dir``. Only a
local session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for: adaptive execution with skew splitting, so
# joins pick broadcast or sort-merge from measured sizes at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "kitpulse", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings as keyword pairs."""
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session; a local session without one gets a fresh private
    folder. A cluster session without one is an error, since executors must
    share the folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="kitpulse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, below the checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/kitpulse-work/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage with a compressed table, so later passes read only the
    columns they use and the planner knows the size.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The stored table at ``path``, or an empty one with ``schema``."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over all task slots before CPU-heavy work.

    A table stored as a few large files reads as a few partitions; below the
    cluster's default parallelism its rows are dealt out round-robin, so even
    many copies of one row never share a task. Large inputs already have
    enough partitions and pass through without a shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
