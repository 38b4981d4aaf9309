"""Session helpers: where jobs keep checkpoints and the tables they write.

Jobs that write (keyed targets, stream checkpoints, replay logs) put their
files under the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a private scratch folder,
which is what tests and laptops use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Where a local session without a checkpoint folder keeps its scratch folder.
WORK_DIR_KEY = "kassa.work.dir"


def shared_work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a scratch folder is created, registered as the
    SparkContext's checkpoint folder and remembered in the session (under
    ``kassa.work.dir``) so later calls reuse it. A cluster session without the
    setting is an error: a machine-local folder would not survive the loss of
    an executor.
    """
    sc = spark.sparkContext
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
        or spark.conf.get(WORK_DIR_KEY, None)
        or sc.getCheckpointDir()
    )
    if folder:
        if not sc.getCheckpointDir():
            # Reliable checkpoints (``DataFrame.checkpoint``) go to the same shared folder.
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="kassa-")
    sc.setCheckpointDir(folder)
    spark.conf.set(WORK_DIR_KEY, folder)
    return folder


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared work folder."""
    base = shared_work_dir(spark)
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of one input table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Write a small intermediate result to the shared checkpoint folder and read it back.

    Used where one compact result (such as a daily series) feeds several
    branches of a plan: the branches then read the stored rows instead of
    recomputing them from the raw input, and the lineage is cut, so a lost
    executor does not force a recomputation from the start.
    """
    shared_work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
