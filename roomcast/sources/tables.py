"""Scans of the landed tables under their declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.functions.text import normalized_names
from roomcast.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of a landed table below ``root`` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, input_order: bool = False) -> DataFrame:
    """Read one landed table with its declared schema.

    With ``input_order`` the scan also yields ``_source_file`` and ``_source_row``
    (file path and row index inside the file), which is the export order that
    "first row wins" rules refer to.  They come from the scan metadata, so the order
    is the same whatever the partitioning.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    if input_order:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias("_source_file"),
            F.col("_metadata.row_index").alias("_source_row"),
        )
    return df


class Tables:
    """Lazy accessor for the landed tables of one folder: ``Tables(spark, root).bookings``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def ordered(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, input_order=True)


def union_extracts(frames: list[DataFrame]) -> DataFrame:
    """Union extracts by column name; a column missing from an extract becomes null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_export_csv(spark: SparkSession, paths: str | list[str], name: str) -> DataFrame:
    """Read headered CSV exports of landed table ``name`` under its declared schema.

    ``paths`` names one extract or several (for example one per year).  Each extract
    is read on its own and the extracts are unioned by column name, because Spark's
    CSV reader lines columns up by position and yearly exports may order or omit
    columns differently.  Headers are normalised to snake case (``" Print Rate (Y/N) "``
    becomes ``print_rate_y_n``; two headers that collapse to one name fail the read).
    Every declared column is cast from text with ``try_cast``, so a malformed value
    becomes null instead of failing the job, and a declared column no extract has
    comes out null.  Quoted fields may hold commas, quotes and line breaks (free-text
    notes), so a file is read whole by one task; exports arrive as many files.
    """
    declared = SCHEMAS[name]
    nested = [f.name for f in declared.fields if f.dataType.typeName() in ("array", "map", "struct")]
    if nested:
        raise ValueError(f"{name} has nested columns {nested}; CSV exports hold flat tables only")
    frames = []
    for path in [paths] if isinstance(paths, str) else list(paths):
        raw = (
            spark.read.option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("inferSchema", False)
            # Only an empty field is null; a quoted empty text stays one.
            .option("nullValue", "\u0000")
            .csv(path)
        )
        frames.append(raw.toDF(*normalized_names(raw.columns)))
    raw = union_extracts(frames)
    cols = [
        (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in raw.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in declared.fields
    ]
    return raw.select(*cols)
