"""Catalog sweep: does every landed source load under its declared schema?

A sweep checks each source on its own and records the outcome, so one broken
export does not hide the state of the others.  Each check reads the file
footers for the schema and decodes every column on the cluster; only the count and
an error message come back to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from roomcast.sources.schemas import SCHEMAS
from roomcast.sources.tables import table_path

CATALOG_SCHEMA = "source string, status string, row_count bigint, error string"


def _compatible(found: DataType, declared: DataType) -> bool:
    """Types agree, ignoring nullability; dictionary-encoded text reads as text."""
    return found.simpleString() == declared.simpleString()


def schema_problems(found: StructType, declared: StructType) -> list[str]:
    """Declared columns that are missing from, or typed differently in, the landed data."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif not _compatible(have[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, declared {field.dataType.simpleString()}"
            )
    return problems


def check_source(spark: SparkSession, root: str, name: str) -> tuple[str, str, int | None, str | None]:
    """``(source, status, row_count, error)`` for one landed source."""
    try:
        path = table_path(root, name)
        found = spark.read.parquet(path).schema
        problems = schema_problems(found, SCHEMAS[name])
        if problems:
            return (name, "error", None, "; ".join(problems))
        # Counting the values of every column decodes all files, so one with other types is found.
        data = spark.read.schema(SCHEMAS[name]).parquet(path)
        rows = data.agg(F.count(F.lit(1)), *[F.count(c) for c in data.columns]).first()[0]
        return (name, "ok", rows, None)
    except Exception as exc:  # a failing source is reported, the sweep goes on
        return (name, "error", None, str(exc).strip() or type(exc).__name__)


def source_catalog_scan(spark: SparkSession, root: str, sources: tuple[str, ...] | list[str]) -> DataFrame:
    """One row per source: ``ok`` with its row count, or ``error`` with a message."""
    rows = [check_source(spark, root, name) for name in sources]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)
