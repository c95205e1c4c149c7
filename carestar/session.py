"""Session settings and the shared working folder.

Jobs that persist intermediate results (checkpoints, written tables, stream
progress) put them under the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a fresh private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


#: For rows of the star and its loads, which this codec stores in about two thirds of the default's size.
COMPACT = {"compression": "zstd"}


def build_session(master: str | None = None, app: str = "carestar",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume (UTC, AQE)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the session's checkpoint folder.  A local-mode session without one
    gets a new private folder; on a cluster the setting is required, because a
    machine-local folder is not visible to executors on other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="carestar-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def fresh_folder(spark: SparkSession, label: str, create: bool = False) -> str:
    """A new, unused path under the shared root for one job run.  With
    ``create`` a local folder is made (for readers that need it to exist)."""
    root = checkpoint_root(spark)
    path = f"{root}/{label}-{uuid.uuid4().hex[:12]}"
    if create:
        if path.startswith("file:"):
            path = path[len("file:"):]
        os.makedirs(path, exist_ok=True)
    return path


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back: later
    steps start from files that outlive any executor, and read only the columns
    they use.  ``options`` are those of Spark's Parquet writer."""
    path = fresh_folder(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
