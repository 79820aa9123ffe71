"""Sinks for stage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Most rows in one file of a CSV export.  Texts may hold line breaks, so each file is read whole by one task.
CSV_FILE_ROWS = 500_000


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> str:
    """Overwrite a stage table at ``path`` and return the path.

    Parquet by default; ``fmt="csv"`` writes a headered CSV export in which nulls
    are empty fields and empty texts are quoted ones.  Re-running a job replaces its previous output.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        # Standard CSV: quotes inside a field are doubled, not backslash-escaped.
        writer = writer.option("header", True).option("nullValue", "").option("escape", '"').option("maxRecordsPerFile", CSV_FILE_ROWS)
        # Spaces around texts belong to them, and instants keep their microseconds.
        for side in ("ignoreLeadingWhiteSpace", "ignoreTrailingWhiteSpace"):
            writer = writer.option(side, False)
        for kind in ("timestampFormat", "timestampNTZFormat"):
            writer = writer.option(kind, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path
