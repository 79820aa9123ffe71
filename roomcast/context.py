"""Session-level helpers: where intermediate tables go.

Every written intermediate lives in the shared folder that the cluster names in
``spark.checkpoint.dir``, so that it outlives the executor that wrote it.  Only a
local session may leave that setting out; it then gets a folder of its own.
"""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for intermediate tables.

    Raises ``ValueError`` when a cluster session names none: a machine-local folder
    would scatter the table over the executors' disks.
    """
    sc = spark.sparkContext
    named = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        named = tempfile.mkdtemp(prefix="roomcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(named)
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/{kind}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is there, in whatever store it lies; a store that fails raises."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def modified_at(spark: SparkSession, path: str) -> int | None:
    """When the file at ``path`` was last written, in milliseconds; ``None`` without one."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.getFileStatus(target).getModificationTime() if store.exists(target) else None


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote, in whatever store it lies."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def _remove_at_exit(spark: SparkSession, path: str) -> None:
    if spark.sparkContext._jsc is not None:
        remove_path(spark, path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    A lost executor then costs a re-read rather than a replay of every upstream join,
    and later steps read only the columns they use.  The table is removed when the
    process ends.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "cut")
    df.write.parquet(path)
    atexit.register(_remove_at_exit, spark, path)
    return spark.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for stage tables and saved models."""
    return "/".join([shared_dir(spark), *parts])
