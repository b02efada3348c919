"""Session helpers: shared scratch space and lineage cutting.

Iterative jobs (ranks, components, traversals) cut their lineage with
``DataFrame.checkpoint``, which writes to the reliable folder named by the
cluster in ``spark.checkpoint.dir``; that survives the loss of an executor,
unlike a local checkpoint.  Jobs that need a scratch folder for a file round
trip also take it below that folder, never from a machine-local temporary
directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``.
    When neither is set, a session in local mode (one machine, whose disk is
    the shared storage) gets a fresh folder of its own; on a cluster this is
    an error, since a machine-local folder would not survive losing a node.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir()
    if configured:
        return configured
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return sc.getCheckpointDir()
    raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a shared (reliable) path")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's checkpoint folder, setting ``default`` only when unset."""
    try:
        return checkpoint_dir(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(default)
        return checkpoint_dir(spark)


def stable_dir(spark: SparkSession) -> str:
    """The shared folder that later sessions with the same setting find again.

    Spark gives each session a folder of its own below the configured one.
    """
    conf = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    return (conf or checkpoint_dir(spark).rstrip("/").rpartition("/")[0]).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder name below the shared checkpoint folder."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/tessera-{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, label: str = "step") -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    The rows are cached first, so the plan runs once: the checkpoint files are
    then written from the cache.  The returned DataFrame reads those files,
    which survive the loss of any executor, and keeps ``df``'s partitioning,
    so a following join on the same key needs no new shuffle.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist()
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved
