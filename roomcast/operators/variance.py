"""Why this year's months differ from last year's: volume, rate and mix, and ground won on competitors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.functions import exact_sum, nan_to_null, safe_ratio
from roomcast.operators.compset import MEASURES, first_per_day, reported_days


def beside_last_year(days: DataFrame, keys: list[str], sums: dict[str, Column], year: int) -> DataFrame:
    """Monthly ``sums`` of ``year``, and those of a year earlier as ``<name>_last_year``.

    ``rows`` and ``rows_last_year`` count the days behind them.
    """
    now = F.year("business_date") == year
    month = F.trunc(F.when(now, F.col("business_date")).otherwise(F.add_months("business_date", 12)), "month")
    both = {"": now, "_last_year": ~now}
    return days.where(F.year("business_date").isin(year - 1, year)).groupBy(*keys, month.alias("month")).agg(
        *[F.count_if(when).alias(f"rows{suffix}") for suffix, when in both.items()],
        *[exact_sum(F.when(when, value)).alias(name + suffix) for name, value in sums.items() for suffix, when in both.items()],
    )


def revenue_variance(room_type_stats: DataFrame, year: int) -> DataFrame:
    """Each property's monthly room revenue against last year's, split into volume, rate and mix.

    * ``volume_effect``: more or fewer room nights, at last year's mean rate.
    * ``rate_effect``: this year's nights of each room type sold in both years, times the change of its rate.
    * ``mix_effect``: the rest, such as dearer room types taking a larger part, and new or dropped ones.

    Months without rows in either year are left out; the effects are null where last year
    had no room nights.  Copies of a day count once.
    """
    days = room_type_stats.dropDuplicates(["property_id", "business_date", "room_type"])
    sums = {"nights": F.coalesce("room_nights", F.lit(0)), "revenue": F.coalesce(nan_to_null("room_revenue"), F.lit(0.0))}
    types = beside_last_year(days, ["property_id", "room_type"], sums, year).na.fill(0.0)
    change = F.col("revenue") - F.col("nights") * safe_ratio("revenue_last_year", "nights_last_year")
    names = [name + suffix for name in ("rows", *sums) for suffix in ("", "_last_year")]
    months = types.groupBy("property_id", "month").agg(
        *[exact_sum(name).alias(name) for name in names],
        F.coalesce(F.sum(F.when((F.col("nights") > 0) & (F.col("nights_last_year") > 0), change)), F.lit(0.0)).alias("rate"),
    ).where("rows > 0 and rows_last_year > 0")
    volume = (F.col("nights") - F.col("nights_last_year")) * safe_ratio("revenue_last_year", "nights_last_year")
    rate = F.when(volume.isNotNull(), F.col("rate"))
    amounts = {
        "revenue": F.col("revenue"), "revenue_last_year": F.col("revenue_last_year"), "volume_effect": volume,
        "rate_effect": rate, "mix_effect": F.col("revenue") - F.col("revenue_last_year") - volume - rate,
    }
    return months.select("property_id", "month", *[F.round(amount, 2).alias(name) for name, amount in amounts.items()])


def share_shift(compset_reports: DataFrame, year: int) -> DataFrame:
    """Each property's monthly indices against its competitors, and what moved its revenue index since last year.

    The revenue index is the product of the occupancy and rate indices, so its change is
    split exactly: the change of either, times the mean of the other over both years.
    """
    days = first_per_day(reported_days(compset_reports).where("business_date is not null"))
    months = beside_last_year(days, ["property_id"], {m: nan_to_null(F.col(m).cast("double")) for m in MEASURES}, year).where(
        "rows > 0 and rows_last_year > 0")

    def index(part: str, whole: str, suffix: str) -> Column:
        own, others = (safe_ratio(f"{side}{part}{suffix}", f"{side}{whole}{suffix}") for side in ("", "comp_set_"))
        return safe_ratio(own, others) * 100

    told = months.select("property_id", "month", *[
        index(*parts, suffix).alias(name + suffix) for name, parts in {"mpi": ("demand", "supply"), "ari": ("revenue", "demand")}.items()
        for suffix in ("", "_last_year")
    ])
    change = lambda c: F.col(c) - F.col(f"{c}_last_year")
    middle = lambda c: (F.col(c) + F.col(f"{c}_last_year")) / 200
    figures = {
        "mpi": F.col("mpi"), "ari": F.col("ari"), "rgi": F.col("mpi") * F.col("ari") / 100,
        "rgi_last_year": F.col("mpi_last_year") * F.col("ari_last_year") / 100,
        "occupancy_effect": change("mpi") * middle("ari"), "rate_effect": change("ari") * middle("mpi"),
    }
    return told.select("property_id", "month", *[F.round(value, 6).alias(name) for name, value in figures.items()])
