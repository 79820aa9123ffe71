"""Time-series operators over daily series keyed by property (or market).

All windows are partitioned by the series keys.  Inputs are day-grain tables
(one row per key and day, or fewer), so a window partition is bounded by the
length of the calendar, not by the volume of raw facts, and a large property is
no larger here than a small one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from roomcast.functions import day_range, exact_mean, round_half_even

_T, _SIDE, _LEFT, _RIGHT, _MATCH = "_asof_t", "_asof_side", "_asof_left", "_asof_right", "_asof_match"


def series_window(keys: Iterable[str], order: str = "business_date") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def date_spine(
    ranges: DataFrame,
    keys: Iterable[str],
    start: Column,
    end: Column,
    date_col: str = "business_date",
) -> DataFrame:
    """One row per key and day of ``[start, end]``; nothing when start > end."""
    keys = list(keys)
    return ranges.select(*keys, F.explode(day_range(start, end)).alias(date_col))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Iterable[str],
    left_on: str,
    right_on: str,
    value_cols: Iterable[str],
    inclusive: bool = True,
    direction: str = "backward",
) -> DataFrame:
    """Attach to each left row the values of the nearest right row in time.

    ``backward`` takes the latest right row at or before the left time (strictly
    before when ``inclusive`` is false); ``forward`` the earliest at or after.  The
    right side must hold at most one row per ``(by, right_on)``; reduce it first.
    Values travel as one struct, so nulls inside the matched row stay null, and
    left rows without a match get nulls.

    Both sides are tagged and unioned, then one running ``last`` / ``first``
    (ignoring nulls) over a window partitioned by ``by`` finds the match.  This is
    linear in the input, unlike an inequality join.
    """
    by, value_cols = list(by), list(value_cols)
    left_cols = left.columns
    right_struct = F.struct(*[F.col(c) for c in value_cols])
    left_struct = F.struct(*[F.col(c) for c in left_cols if c not in by])
    # At equal times the right row sorts first for an inclusive backward match and
    # for a strict forward match; otherwise the left row sorts first.
    right_first = inclusive == (direction == "backward")
    right_side, left_side = (0, 1) if right_first else (1, 0)

    # The key columns keep their names on both sides, so the window's partitioning by
    # them survives into the output and a later window on the same keys needs no
    # second shuffle.
    l = left.select(
        *[F.col(c) for c in by],
        F.col(left_on).alias(_T),
        F.lit(left_side).alias(_SIDE),
        left_struct.alias(_LEFT),
        F.lit(None).cast(right.select(right_struct.alias("s")).schema["s"].dataType).alias(_RIGHT),
    )
    r = right.select(
        *[F.col(c) for c in by],
        F.col(right_on).alias(_T),
        F.lit(right_side).alias(_SIDE),
        F.lit(None).cast(left.select(left_struct.alias("s")).schema["s"].dataType).alias(_LEFT),
        right_struct.alias(_RIGHT),
    )
    w = Window.partitionBy(*by).orderBy(_T, _SIDE)
    if direction == "backward":
        match = F.last(_RIGHT, ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
    else:
        match = F.first(_RIGHT, ignorenulls=True).over(
            w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        )
    out = l.unionByName(r).withColumn(_MATCH, match).filter(F.col(_SIDE) == left_side)
    return out.select(
        *[F.col(c) if c in by else F.col(f"{_LEFT}.{c}").alias(c) for c in left_cols],
        *[F.col(f"{_MATCH}.{c}").alias(c) for c in value_cols if c not in left_cols],
    )


def lag_columns(
    columns: dict[str, str],
    lags: Iterable[int],
    keys: Iterable[str],
    order: str = "business_date",
    places: int = 4,
) -> dict[str, Column]:
    """``{alias}_lag_{n}d`` = the value ``n`` rows earlier in the key's series.

    Offsets count rows, not calendar days: a missing day shifts the lag.
    """
    w = series_window(keys, order)
    return {
        f"{alias}_lag_{n}d": round_half_even(F.lag(F.col(src), n).over(w), places)
        for alias, src in columns.items()
        for n in lags
    }


def rolling_mean_columns(
    columns: dict[str, str],
    windows: Iterable[int],
    keys: Iterable[str],
    order: str = "business_date",
    places: int = 4,
) -> dict[str, Column]:
    """``{alias}_roll_{n}d`` = mean of the non-null values in the ``n`` rows before.

    The current row is excluded, fewer rows are used at the start, and the result
    is null when none of them has a value.  The mean is exact and rounded half to
    even, so ties do not depend on summation order.
    """
    base = series_window(keys, order)

    def until(row: int) -> WindowSpec:
        return base.rowsBetween(Window.unboundedPreceding, row)

    # Running totals grow by one row at a time; a frame of n rows would be summed anew for each row.
    return {
        f"{alias}_roll_{n}d": exact_mean(F.col(src), places, over=until(-1), without=until(-n - 1))
        for alias, src in columns.items()
        for n in windows
    }


def fill_forward_backward(
    df: DataFrame, columns: Iterable[str], keys: Iterable[str], order: str = "business_date"
) -> DataFrame:
    """Fill each null with the key's latest earlier value, then leading nulls with its first.

    ``null, 8, null, 9, null`` gives ``8, 8, 8, 9, 9``; an all-null series stays null.
    """
    w = series_window(keys, order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumns(
        {
            c: F.coalesce(F.last(c, ignorenulls=True).over(running), F.first(c, ignorenulls=True).over(whole))
            for c in columns
        }
    )


def strict_point_distances(
    days: DataFrame,
    points: DataFrame,
    date_col: str = "business_date",
    point_col: str = "business_date",
    next_name: str = "days_to_next",
    last_name: str = "days_from_last",
) -> DataFrame:
    """Days to the strictly next and from the strictly previous point date.

    ``points`` is a set of dates shared by all keys (for example holidays).  The
    distances are computed once per distinct day, a set bounded by the calendar,
    and joined back to ``days``; a point day itself gets the distance to the
    next and from the previous point, never 0.  Null when no such point exists.
    """
    distinct_days = days.select(F.col(date_col).alias("_d")).distinct().withColumn("_point", F.lit(False))
    point_days = (
        points.select(F.col(point_col).alias("_d")).filter(F.col("_d").isNotNull()).distinct().withColumn("_point", F.lit(True))
    )
    # One window over the pooled days, ordered by day number: range frames that stop
    # one day short give the strictly earlier and strictly later points in one sort.
    w = Window.partitionBy(F.lit(0)).orderBy(F.unix_date("_d"))
    point = F.when(F.col("_point"), F.col("_d"))
    pooled = distinct_days.unionByName(point_days).select(
        "_d",
        "_point",
        F.min(point).over(w.rangeBetween(1, Window.unboundedFollowing)).alias("_next"),
        F.max(point).over(w.rangeBetween(Window.unboundedPreceding, -1)).alias("_prev"),
    )
    dist = pooled.filter(~F.col("_point")).select(
        F.col("_d").alias(date_col),
        F.datediff("_next", "_d").cast("int").alias(next_name),
        F.datediff("_d", "_prev").cast("int").alias(last_name),
    )
    return days.join(F.broadcast(dist), date_col, "left")


def days_to_next_flag(
    spine: DataFrame,
    flag_col: str,
    keys: Iterable[str],
    cap: int = 14,
    date_col: str = "business_date",
    out: str = "days_to_next_event",
) -> DataFrame:
    """Days from each day to the first flagged day on or after it, capped at ``cap``.

    0 on a flagged day; ``cap`` when no flagged day follows within ``cap`` rows.
    ``spine`` must be dense (one row per key and day) so that rows are days.
    """
    w = series_window(keys, date_col).rowsBetween(Window.currentRow, cap)
    nearest = F.min(F.when(F.col(flag_col), F.col(date_col))).over(w)
    return spine.withColumn(
        out, F.coalesce(F.least(F.datediff(nearest, F.col(date_col)), F.lit(cap)), F.lit(cap)).cast("int")
    )
