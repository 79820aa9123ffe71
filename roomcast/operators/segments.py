"""Business mix: how a property's month splits over booking sources and market segments.

The daily statistics by source and by market segment are reduced to month grain
with one grouped aggregation (combined on the map side, so a large property is
spread over its days before the shuffle).  Shares of the month are then a window
over the few codes of one property, month and dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomcast.functions import exact_sum, round_half_even, safe_ratio, strip_text


def segment_mix(segment_stats: DataFrame) -> DataFrame:
    """Room nights, revenue, ADR and share of the month per property, month, dimension and code.

    ``month`` is the first day of the business date's month; ``code`` is the code
    description with surrounding white space removed, so padded exports of the same
    code pool together.  NaN revenue counts as missing.  Shares divide by the month
    total of the same property and dimension; they are null when that total is 0.
    """
    keys = ["property_id", "month", "dimension", "code"]
    monthly = (
        segment_stats.filter(F.col("business_date").isNotNull())
        .select(
            "property_id",
            F.trunc("business_date", "month").alias("month"),
            "dimension",
            strip_text("code_description").alias("code"),
            "room_nights",
            "room_revenue",
        )
        .groupBy(*keys)
        .agg(
            F.coalesce(F.sum("room_nights"), F.lit(0)).cast("bigint").alias("room_nights"),
            F.coalesce(exact_sum("room_revenue"), F.lit(0.0)).alias("room_revenue"),
        )
    )
    month = Window.partitionBy("property_id", "month", "dimension")
    return monthly.select(
        *keys,
        "room_nights",
        round_half_even("room_revenue", 2).alias("room_revenue"),
        round_half_even(safe_ratio("room_revenue", "room_nights"), 2).alias("adr"),
        round_half_even(safe_ratio("room_nights", F.sum("room_nights").over(month)), 4).alias("nights_share"),
        round_half_even(safe_ratio("room_revenue", F.sum("room_revenue").over(month)), 4).alias("revenue_share"),
    )
