"""Data-quality profiles of landed tables, returned as tables.

Every profile of a table is one aggregation pass over it: all columns are
measured in the same ``agg`` (partial aggregation on the map side, one row per
table after the final merge), and the single wide row is turned into one row per
column with ``stack``.  Nothing but that one row per table leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomcast.functions import parse_day_or_timestamp

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")
FLOATING_TYPES = ("float", "double")

# Name fragments that mark a column as date-like in a raw export.
DATE_NAME_HINTS = ("date", "dt", "day", "arrival", "departure", "check", "stay", "period", "created")
DATE_TYPES = ("date", "timestamp", "timestamp_ntz")

# Layouts tried when a text column is profiled as dates.
PROFILE_DAY_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd-MMM-yyyy")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _stack(row: DataFrame, names: list[str], fields: list[str], schema: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per name from a one-row table holding ``{field}__{i}`` columns."""
    parts = []
    for i, n in enumerate(names):
        literal = "'" + n.replace("\\", "\\\\").replace("'", "\\'") + "'"
        parts.append(", ".join([literal] + [f"`{f}__{i}`" for f in fields]))
    expr = f"stack({len(names)}, {', '.join(parts)}) as ({schema})"
    return row.selectExpr(*keep, expr)


def _missing(name: str, dtype: str) -> F.Column:
    c = F.col(_quoted(name))
    return c.isNull() | F.isnan(c) if dtype in FLOATING_TYPES else c.isNull()


def profile_nulls(table_name: str, df: DataFrame) -> DataFrame:
    """Per column: type name, row count, null count (NaN counts as null) and null %."""
    dtypes = df.dtypes
    names = [n for n, _ in dtypes]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(_missing(n, t)).alias(f"nulls__{i}") for i, (n, t) in enumerate(dtypes)]
    row = df.agg(*aggs).withColumns({f"type__{i}": F.lit(t) for i, (_, t) in enumerate(dtypes)})
    out = _stack(row, names, ["type", "nulls"], "column_name, data_type, null_count", keep=("_rows",))
    out = out.withColumn("row_count", F.col("_rows").cast("bigint"))
    return out.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "data_type",
        "row_count",
        F.col("null_count").cast("bigint").alias("null_count"),
        F.when(F.col("row_count") == 0, F.lit(0.0))
        .otherwise(F.col("null_count") / F.col("row_count") * F.lit(100.0))
        .alias("null_pct"),
    )


def profile_numeric(table_name: str, df: DataFrame) -> DataFrame:
    """Min, max and mean of each integer or floating column over its non-null, non-NaN values.

    Columns without any such value are left out.
    """
    numeric = [(n, t) for n, t in df.dtypes if t in NUMERIC_TYPES]
    if not numeric:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, min_value double, max_value double, mean_value double"
        )
    aggs = []
    for i, (n, t) in enumerate(numeric):
        c = F.col(_quoted(n)).cast("double")
        v = F.when(~F.isnan(c), c) if t in FLOATING_TYPES else c
        aggs += [
            F.min(v).alias(f"min__{i}"),
            F.max(v).alias(f"max__{i}"),
            F.avg(v).alias(f"mean__{i}"),
            F.count(v).alias(f"n__{i}"),
        ]
    row = df.agg(*aggs)
    long = _stack(row, [n for n, _ in numeric], ["min", "max", "mean", "n"],
                  "column_name, min_value, max_value, mean_value, _n")
    return long.filter(F.col("_n") > 0).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("min_value").cast("double"),
        F.col("max_value").cast("double"),
        F.col("mean_value").cast("double"),
    )


def date_like_columns(df: DataFrame) -> list[tuple[str, str]]:
    """Date, timestamp and text columns whose lower-case name holds a date hint.

    Integer columns are never profiled as dates even when the name matches (for
    example ``day_use_rooms``), because counts would read as days of 1970.
    """
    out = []
    for n, t in df.dtypes:
        if t in DATE_TYPES or t == "string":
            low = n.lower()
            if any(h in low for h in DATE_NAME_HINTS):
                out.append((n, t))
    return out


def profile_dates(table_name: str, df: DataFrame) -> DataFrame:
    """First date, last date and parseable count of every date-like column.

    Text is parsed as ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss``, ``MM/dd/yyyy`` or
    ``dd-MMM-yyyy``; other text counts as unparseable.
    """
    cols = date_like_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, first_date timestamp_ntz, last_date timestamp_ntz, parsed_count bigint"
        )
    aggs = []
    for i, (n, t) in enumerate(cols):
        c = F.col(_quoted(n))
        v = parse_day_or_timestamp(c, PROFILE_DAY_FORMATS) if t == "string" else c.cast("timestamp_ntz")
        aggs += [F.min(v).alias(f"first__{i}"), F.max(v).alias(f"last__{i}"), F.count(v).alias(f"n__{i}")]
    long = _stack(df.agg(*aggs), [n for n, _ in cols], ["first", "last", "n"],
                  "column_name, first_date, last_date, parsed_count")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("first_date").cast("timestamp_ntz"),
        F.col("last_date").cast("timestamp_ntz"),
        F.col("parsed_count").cast("bigint"),
    )


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-null values of each column with that column's exact distinct count.

    Values are compared exactly (case and spaces count).  The per-column count is
    a grouped count joined back, so no single task has to see every value.
    """
    long = None
    for c in columns:
        part = df.select(F.lit(c).alias("column_name"), F.col(_quoted(c)).cast("string").alias("value"))
        long = part if long is None else long.unionByName(part)
    values = long.filter(F.col("value").isNotNull()).distinct()
    counts = values.groupBy("column_name").agg(F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
    # One row per profiled column name: bounded by the column list.
    return values.join(F.broadcast(counts), "column_name").select("column_name", "value", "n_distinct")


def preview(df: DataFrame, keys: list[str], order: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows of each key in ``order`` (nulls last), with the table's shape.

    The ``row_number() <= n`` filter lets Spark keep only ``n`` rows per key in each
    input partition before the shuffle (a partial window group limit), so a key
    holding a large share of the table does not gather all its rows in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    first = df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n).drop("_rank")
    shape = df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).withColumns(
        {"n_cols": F.lit(len(df.columns)).cast("int"), "_shape": F.lit(1)}
    )
    # The shape is a single row, attached to every preview row by a constant key.
    return first.withColumn("_shape", F.lit(1)).join(F.broadcast(shape), "_shape").drop("_shape")
