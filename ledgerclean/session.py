"""Spark session and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings that every job relies on: adaptive execution for skewed keys and
# runtime broadcast decisions (AQE only broadcasts a side whose measured size
# is under the threshold), UTC session time, no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Remove checkpoint files once nothing references them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerclean",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor reaches;
    it is never replaced here.  Only a local session without the setting
    gets a private folder, so tests and single-machine runs work.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder")
    folder = tempfile.mkdtemp(prefix="ledgerclean-shared-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable with the shared folder."""
    shared_dir(spark)


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared folder for one job's written tables."""
    root = shared_dir(spark)
    return f"{root}/ledgerclean-{name}-{uuid.uuid4().hex[:12]}"


def remove_folder(spark: SparkSession, workspace: str) -> None:
    """Delete a folder that the same run made with ``new_workspace``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(workspace)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def written(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back, by default from a fresh
    folder under the shared one.

    Unlike a checkpoint, later steps read only the columns they need, and
    Spark knows the size, so a small table is joined without shuffling the
    large one.
    """
    path = path or new_workspace(df.sparkSession, "step")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def together(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run steps that don't need each other at the same time; return their results.

    Small steps and the last tasks of large ones then leave no cores idle.
    All steps end before an error of one is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a reliable checkpoint in the shared folder.

    The plan is computed once and written under ``spark.checkpoint.dir``;
    later steps read it back, so a lost executor never recomputes the
    lineage before this point, and every executor can read the files.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
