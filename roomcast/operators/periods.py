"""Dashboard periods: current slices against the same slice a year earlier.

For each property the anchor ``L`` is its latest day.  The four periods are

* ``W``: the seven days ``(L - 7d, L]`` against ``(L - 7d - 1y, L - 1y]``;
* ``M``: the calendar month of ``L`` against that month a year earlier;
* ``Q``: the calendar quarter of ``L`` against that quarter a year earlier;
* ``Y``: the calendar year of ``L`` against the year before.

The year shift is calendar-based (``add_months(d, -12)``), so a week slice that
crosses a leap day can hold eight prior days.  Every day row is tagged with the
``(period, slice)`` pairs it belongs to and exploded; there is no range join, and
the anchor table has one row per property.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.functions import exact_mean, exact_sum, percent_change

PERIODS = ("W", "M", "Q", "Y")


def latest_per_key(days: DataFrame, keys: list[str], date_col: str = "business_date") -> DataFrame:
    """The latest day of each key, as ``_latest``."""
    return days.groupBy(*keys).agg(F.max(date_col).alias("_latest"))


def _slice_pairs(d: Column, last: Column) -> Column:
    """Array of ``struct(period, slice)`` for every slice holding day ``d`` given anchor ``last``."""
    prior_last = F.add_months(last, -12)
    week_start = F.date_sub(last, 7)
    month, prior_month = F.trunc(last, "month"), F.trunc(prior_last, "month")
    quarter, prior_quarter = F.trunc(last, "quarter"), F.trunc(prior_last, "quarter")
    year, prior_year = F.trunc(last, "year"), F.trunc(prior_last, "year")
    tests = [
        ("W", "current", (d > week_start) & (d <= last)),
        ("W", "prior", (d > F.add_months(week_start, -12)) & (d <= prior_last)),
        ("M", "current", F.trunc(d, "month") == month),
        ("M", "prior", F.trunc(d, "month") == prior_month),
        ("Q", "current", F.trunc(d, "quarter") == quarter),
        ("Q", "prior", F.trunc(d, "quarter") == prior_quarter),
        ("Y", "current", F.trunc(d, "year") == year),
        ("Y", "prior", F.trunc(d, "year") == prior_year),
    ]
    tagged = F.array(
        *[F.when(t, F.struct(F.lit(p).alias("period"), F.lit(s).alias("slice"))) for p, s, t in tests]
    )
    return F.filter(tagged, lambda x: x.isNotNull())


def period_slices(days: DataFrame, keys: list[str], date_col: str = "business_date") -> DataFrame:
    """``days`` exploded to one row per ``(period, slice)`` the day belongs to.

    Only days inside one of a key's eight slices survive.  All other columns of
    ``days`` are kept.
    """
    anchors = latest_per_key(days, keys, date_col)
    joined = days.join(anchors, keys, "inner")
    pairs = _slice_pairs(F.col(date_col), F.col("_latest"))
    out = joined.select("*", F.explode(pairs).alias("_ps"))
    return out.select(
        *[c for c in days.columns], F.col("_ps.period").alias("period"), F.col("_ps.slice").alias("slice")
    )


def period_kpis_yoy(daily_kpis: DataFrame, keys: list[str]) -> DataFrame:
    """Revenue, occupancy, ADR and RevPAR of each period slice with year-over-year changes.

    Revenue is the sum of ``total_revenue`` (0 for an empty slice); occupancy is the
    mean of ``occupancy_rate * 100``; ADR and RevPAR are plain means of the daily
    values.  Means skip nulls.  A change is ``(cur - prior) / |prior| * 100``, 0 when
    the prior value is 0 and null when it is null.
    """
    sliced = period_slices(daily_kpis, keys)
    cur = F.col("slice") == F.lit("current")
    prior = F.col("slice") == F.lit("prior")
    measures = {
        "revenue": None,
        "occupancy": F.col("occupancy_rate") * F.lit(100),
        "adr": F.col("adr"),
        "revpar": F.col("revpar"),
    }
    aggs = [
        F.coalesce(exact_sum(F.when(cur, F.col("total_revenue"))), F.lit(0.0)).alias("revenue_current"),
        F.coalesce(exact_sum(F.when(prior, F.col("total_revenue"))), F.lit(0.0)).alias("revenue_prior"),
    ]
    for name, value in measures.items():
        if value is None:
            continue
        aggs += [
            exact_mean(F.when(cur, value)).alias(f"{name}_current"),
            exact_mean(F.when(prior, value)).alias(f"{name}_prior"),
        ]
    grouped = sliced.groupBy(*keys, "period").agg(*aggs)
    cols = []
    for name in measures:
        cols += [
            F.col(f"{name}_current"),
            F.col(f"{name}_prior"),
            percent_change(f"{name}_current", f"{name}_prior").alias(f"{name}_change"),
        ]
    return grouped.select(*keys, "period", *cols)
