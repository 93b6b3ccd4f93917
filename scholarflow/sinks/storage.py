"""Shared storage for intermediate results, stream checkpoints and job outputs.

On a cluster these must live in a folder every executor and a restarted
driver can reach. The session's `spark.checkpoint.dir` names it; when that is
unset, the catalog's warehouse folder (also shared by definition) is used.
Nothing here writes to a machine-local temporary folder.
"""

from __future__ import annotations

import atexit
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

_STATE_FOLDER = "_scholarflow"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(target, True)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run wrote when the program ends, so that every
    DataFrame that reads it works until then. A session that ended before leaves it."""

    def remove():
        if spark.sparkContext._jsc is not None:
            remove_folder(spark, path)

    atexit.register(remove)


def shared_root(spark: SparkSession) -> str:
    """Folder for this library's state: the checkpoint folder, else the warehouse.

    A warehouse folder that was left at its default lies on the machine that
    runs the program, so on a cluster one of the two must be set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        conf = spark.sparkContext.getConf()
        if not spark.sparkContext.master.startswith("local") and not conf.contains("spark.sql.warehouse.dir"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/") + "/" + _STATE_FOLDER


def stable_state_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder keyed by job name and inputs: the same job over the same
    inputs finds its earlier progress, so a restart resumes instead of
    starting over."""
    digest = hashlib.sha256("\n".join((job,) + inputs).encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/{job}/{digest}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run's intermediate output."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Cut the lineage of `df` by writing it once to shared storage.

    Used where a result is read by several later jobs that must see the same
    rows and partitions (for example ranks computed from per-partition
    offsets). A reliable checkpoint is used when the session names a
    checkpoint folder; otherwise the rows are written as Parquet under the
    shared root and read back. Both survive the loss of executors.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir() and configured:
        sc.setCheckpointDir(configured)
    if sc.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = fresh_dir(spark, job)
    df.write.parquet(path)
    remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)
