"""Stage tables written between jobs.

A cleaning job writes its typed table so later jobs read it instead of re-parsing
raw exports.  Stage tables live below the session's shared checkpoint folder,
one folder per landed source folder; each write overwrites the previous run.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from roomcast.context import modified_at, scratch_path
from roomcast.sources.sinks import write_table


def stage_root(spark: SparkSession, root: str) -> str:
    """Folder for the stage tables derived from the landed tables in ``root``."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return scratch_path(spark, "roomcast-stages", tag)


def write_stage(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    """Overwrite stage table ``name`` and return it read back from storage."""
    path = write_table(df, f"{stage_root(spark, root)}/{name}")
    return spark.read.parquet(path)


def current_version(spark: SparkSession, path: str) -> str | None:
    """The newest whole version of the table at ``path``: a folder that Spark marked as finished."""
    finished = {v: modified_at(spark, f"{path}/{v}/_SUCCESS") for v in ("a", "b")}
    newest = max(finished, key=lambda v: finished[v] or 0)
    return f"{path}/{newest}" if finished[newest] else None


def replace_table(spark: SparkSession, path: str, df: DataFrame) -> DataFrame:
    """Write a new version of the table at ``path`` and return it read back.

    The version before it stays whole and readable until the new one is finished, and is
    overwritten by the next.  So a failed job leaves the old table in force.
    """
    old = current_version(spark, path)
    new = f"{path}/b" if old == f"{path}/a" else f"{path}/a"
    write_table(df, new)
    return spark.read.parquet(new)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as last finished; raises ``FileNotFoundError`` before the first time."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no finished table at {path}")
    return spark.read.parquet(version)
