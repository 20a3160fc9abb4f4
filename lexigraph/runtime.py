"""Session settings, shared scratch folders and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job here assumes: adaptive execution (coalescing, skew-join
# splitting, runtime broadcast conversion), UTC wall time, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Session key holding the fallback folder of a local session without
# ``spark.checkpoint.dir``.
LOCAL_ROOT_KEY = "lexigraph.local.checkpoint.root"

# Largest table (in rows) that a job broadcasts on its own initiative.
BROADCAST_ROW_LIMIT = 2_000_000


def build_session(master: str = "local[*]", app: str = "lexigraph", **conf: str) -> SparkSession:
    """A session with the settings above; ``conf`` overrides them."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster that setting must point at shared storage.  Only a local
    session without it gets a fresh folder of its own under the system
    temporary directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root:
        root = spark.conf.get(LOCAL_ROOT_KEY, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="lexigraph-")
        spark.conf.set(LOCAL_ROOT_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def output_dir(spark: SparkSession, name: str) -> str:
    """Where a job writes its text exports when the caller names no folder.

    ``lexigraph.output.dir`` wins when set; otherwise a unique folder under
    the checkpoint root.
    """
    root = spark.conf.get("lexigraph.output.dir", None)
    if root:
        return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    return scratch_dir(spark, name)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder.

    The frame is persisted while it is checkpointed, so the checkpoint
    writes the computed partitions instead of computing them a second time.
    """
    checkpoint_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def saved(df: DataFrame, name: str) -> DataFrame:
    """The table written below the checkpoint root and read again.

    Unlike the result of an aggregate, a table read from files is shuffled
    anew for a join, so adaptive execution can split the join's hot keys.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for a lookup table, only after checking its size.

    Counts the rows first (one cheap job on a dictionary-sized table).  Above
    the limit the table is returned unhinted and the planner shuffles it.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
