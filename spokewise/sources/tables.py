"""Access to the stored input tables and the session's shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a dimension may have to be shipped whole to every
# executor. Dimensions here are stations, days, route pairs and zone cells,
# whose sizes do not follow trip volume; the check makes the bound explicit.
BROADCAST_MAX_ROWS = 2_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``max_rows`` rows.

    The frame is cached first, so the count and the later join share one
    evaluation; a cached block lost with an executor is recomputed from its
    lineage. Larger frames are returned as they are and join by shuffle.
    """
    df = df.cache()
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the cluster's shared checkpoint location.

    The location comes from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory); it must be a path every executor can reach.
    """
    root = spark_checkpoint_root(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")


def hadoop_path(spark: SparkSession, path: str):
    """(file system, path) of the Hadoop client, which reaches whatever storage Spark does."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return fs.exists(hpath)


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back, so that it is worked out once."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` so later jobs start from it instead of its whole plan.

    Uses a reliable checkpoint in the cluster's checkpoint folder, which
    survives the loss of any executor; without a configured folder the frame
    is cached instead (lost blocks are then recomputed from lineage).
    """
    if spark_checkpoint_root(df.sparkSession):
        return df.checkpoint(eager=True)
    cached = df.cache()
    cached.count()
    return cached


def spark_checkpoint_root(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, from ``spark.checkpoint.dir`` when not yet applied.

    A single-machine session (``local`` master) without one gets a fresh
    temporary folder; a cluster session without one gets None.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="spokewise-checkpoints-")
    if root and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root
