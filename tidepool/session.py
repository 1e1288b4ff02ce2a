"""Session helpers: the shared work folder and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stored tables, stream checkpoints and lineage cuts live under it, so every
    executor of a cluster sees the same files.  Only in local mode, when the
    setting is absent, a fresh local folder is used (and recorded in the
    session).
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the cluster"
            )
        # local mode: the one machine is the whole cluster, so a fresh local folder is shared
        path = tempfile.mkdtemp(prefix="tidepool-work-")
        spark.conf.set(CHECKPOINT_CONF, path)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path.rstrip("/") + "/rdd")
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the work folder for one run's files."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def bound_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of at most 4 MB, unless the session names another size.

    Spark's own limit of 64 MB is held several times over for each running task,
    by the executor outside its heap and by the Python worker.
    """
    if not spark.conf.get(BATCH_CONF, None):
        spark.conf.set(BATCH_CONF, str(BATCH_BYTES))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used by iterative algorithms so that a lost executor recomputes from the
    last checkpoint instead of replaying every round.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
