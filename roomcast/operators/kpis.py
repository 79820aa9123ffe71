"""Daily room and revenue totals and the ratios hotels are managed by.

The rollup is the first reduction of the room-type facts: a partial (map-side)
aggregation on ``(property_id, business_date)``, so a large property is spread over
its days before anything is shuffled.  Everything downstream works at day grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.functions import exact_sum, round_half_even, safe_ratio

# (input column, output column) of the twelve summed room and revenue measures.
ROLLUP_MEASURES = [
    ("total_physical_rooms_by_room_type", "total_physical_rooms"),
    ("ooo_rooms", "ooo_rooms"),
    ("cancelled_rooms", "cancelled_rooms"),
    ("day_use_rooms", "day_use_rooms"),
    ("no_show_rooms", "no_show_rooms"),
    ("deduct_individual_rooms", "deduct_individual_rooms"),
    ("deduct_group_rooms", "deduct_group_rooms"),
    ("room_nights", "room_nights"),
    ("room_revenue", "room_revenue"),
    ("food_revenue", "food_revenue"),
    ("other_revenue", "other_revenue"),
    ("total_revenue", "total_revenue"),
]

DEFAULT_KEYS = ("property_id",)


def _measure_sum(name: str, dtype: str) -> F.Column:
    if dtype in ("double", "float"):
        return F.coalesce(exact_sum(name), F.lit(0.0))
    return F.coalesce(F.sum(name), F.lit(0)).cast("bigint")


def daily_rollup(
    room_type_stats: DataFrame,
    keys: tuple[str, ...] = DEFAULT_KEYS,
    date_col: str = "business_date",
) -> DataFrame:
    """Totals of the twelve measures per key and observed day, over all room types.

    Every input row counts, repeated rows included.  Nulls (and NaN) count as 0, so
    an all-null group sums to 0; rows without a date are ignored and no day is
    added where the input has none.
    """
    types = dict(room_type_stats.dtypes)
    aggs = [_measure_sum(src, types[src]).alias(dst) for src, dst in ROLLUP_MEASURES]
    return (
        room_type_stats.filter(F.col(date_col).isNotNull())
        .groupBy(*keys, date_col)
        .agg(*aggs)
    )


def kpi_columns(
    physical: str = "total_physical_rooms",
    ooo: str = "ooo_rooms",
    nights: str = "room_nights",
    revenue: str = "room_revenue",
) -> dict[str, F.Column]:
    """Available rooms, occupancy (4 places), ADR and RevPAR (2 places), ties to even.

    A zero denominator gives null rather than an error or infinity.
    """
    available = (F.col(physical) - F.col(ooo)).cast("bigint")
    return {
        "available_rooms": available,
        "occupancy_rate": round_half_even(safe_ratio(nights, available), 4),
        "adr": round_half_even(safe_ratio(revenue, nights), 2),
        "revpar": round_half_even(safe_ratio(revenue, available), 2),
    }


def with_daily_kpis(rollup: DataFrame) -> DataFrame:
    """The rollup with ``available_rooms``, ``occupancy_rate``, ``adr`` and ``revpar`` added."""
    return rollup.withColumns(kpi_columns())


def daily_kpis(rollup: DataFrame, keys: tuple[str, ...] = DEFAULT_KEYS) -> DataFrame:
    """Daily available rooms, occupancy, ADR and RevPAR per key."""
    return with_daily_kpis(rollup).select(
        *keys,
        "business_date",
        "available_rooms",
        "room_nights",
        "room_revenue",
        "total_revenue",
        "occupancy_rate",
        "adr",
        "revpar",
    )


def market_daily_kpis(room_type_stats: DataFrame, properties: DataFrame) -> DataFrame:
    """Occupancy, ADR and RevPAR per market and day, pooling its properties.

    The facts are reduced to property-days first, so the join to ``properties``
    and the second aggregation see one row per property and day; the number of
    properties is then a plain count at the second level.
    """
    per_property = daily_rollup(room_type_stats).select(
        "property_id",
        "business_date",
        "total_physical_rooms",
        "ooo_rooms",
        "room_nights",
        "room_revenue",
    )
    markets = properties.select("property_id", "market_id")
    joined = per_property.join(markets, "property_id", "inner")
    pooled = joined.groupBy("market_id", "business_date").agg(
        F.count("property_id").alias("properties"),
        F.sum("total_physical_rooms").alias("total_physical_rooms"),
        F.sum("ooo_rooms").alias("ooo_rooms"),
        F.sum("room_nights").cast("bigint").alias("room_nights"),
        exact_sum("room_revenue").alias("room_revenue"),
    )
    return pooled.withColumns(kpi_columns()).select(
        "market_id",
        "business_date",
        "properties",
        "available_rooms",
        "room_nights",
        "room_revenue",
        "occupancy_rate",
        "adr",
        "revpar",
    )
