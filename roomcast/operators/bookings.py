"""Reservation features: booking pace by lead time and rooms on the books.

Both are grouped aggregations on ``(property_id, day)``.  Spark combines them
partially on the map side, so a property that holds a large share of all
reservations is spread over its arrival or stay days before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.functions import exact_mean, round_half_even, safe_ratio, whole_days_between
from roomcast.operators.cleaning import without_rate_sentinel

# Lead times (days before arrival) at which pickup is counted.
PACE_LEAD_TIMES = (7, 14, 21, 30, 60)


def confirmed_rows(clean_bookings: DataFrame, start: str, end: str) -> DataFrame:
    """Clean reservation rows that count for pace: not cancelled, dated, arriving in ``[start, end]``."""
    return clean_bookings.filter(
        ~F.col("is_cancelled")
        & F.col("created_date").isNotNull()
        & F.col("arrival_date").isNotNull()
        & F.col("arrival_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )


def confirmed_bookings(clean_bookings: DataFrame, start: str, end: str) -> DataFrame:
    """Bookings that count for pace, with their lead time in whole days.

    Not cancelled, with a creation instant and an arrival date, arriving inside
    ``[start, end]``.  Repeated rows stay; the lead time may be negative.
    """
    return confirmed_rows(clean_bookings, start, end).select(
        "confirmation_number",
        "property_id",
        "created_date",
        "arrival_date",
        whole_days_between("created_date", "arrival_date").alias("lead_days"),
    )


def booking_pace(confirmed: DataFrame, lead_times=PACE_LEAD_TIMES) -> DataFrame:
    """``pickup_{n}d`` = confirmed reservations per arrival day booked at least ``n`` days ahead.

    One grouped pass with a conditional count per lead time (not one pass each).
    """
    return confirmed.groupBy("property_id", "arrival_date").agg(
        *[F.count_if(F.col("lead_days") >= n).cast("bigint").alias(f"pickup_{n}d") for n in lead_times]
    )


def rooms_on_books(stay_nights: DataFrame) -> DataFrame:
    """Stay-night rows with a confirmation number and their mean rate, per property and night.

    Repeated rows count each time.  The 9999 sentinel and NaN are not rates; the mean
    is exact and rounded half to even to 2 places, null when no rate is known.
    """
    rate = without_rate_sentinel("rate")
    return stay_nights.groupBy("property_id", "stay_date").agg(
        F.count("confirmation_number").cast("bigint").alias("total_rooms_on_books"),
        exact_mean(rate, 2).alias("avg_booked_rate"),
    )


# Days before arrival at which the pickup curve is read.
CURVE_DAYS_BEFORE = (0, 1, 3, 7, 14, 21, 30, 45, 60, 90)


def pickup_curve(clean_bookings: DataFrame, start: str, end: str, days_before=CURVE_DAYS_BEFORE) -> DataFrame:
    """Reservations and room nights on the books ``d`` days before each arrival day.

    For each property, arrival day and ``d`` in ``days_before``: the confirmed
    reservations created at least ``d`` whole days before arrival and their room
    nights (departure minus arrival, never below 0), with the day's final totals
    over all confirmed reservations and the share of final room nights already on
    the books.  Rows that repeat a confirmation number are copies and count once.
    One grouped pass (partial aggregation on the arrival day) computes
    every point; the curve is then unfolded per row with a generator, so no second
    shuffle is needed.
    """
    reservations = confirmed_rows(clean_bookings, start, end).dropDuplicates(["confirmation_number"])
    rows = reservations.select(
        "property_id",
        "arrival_date",
        whole_days_between("created_date", "arrival_date").alias("lead_days"),
        F.greatest(F.datediff("departure_date", "arrival_date"), F.lit(0)).cast("bigint").alias("nights"),
    )
    points = [
        agg
        for d in days_before
        for agg in (
            F.count_if(F.col("lead_days") >= d).cast("bigint").alias(f"_r{d}"),
            F.coalesce(F.sum(F.when(F.col("lead_days") >= d, F.col("nights"))), F.lit(0)).cast("bigint").alias(f"_n{d}"),
        )
    ]
    per_day = rows.groupBy("property_id", "arrival_date").agg(
        *points,
        F.count(F.lit(1)).cast("bigint").alias("final_reservations"),
        F.coalesce(F.sum("nights"), F.lit(0)).cast("bigint").alias("final_room_nights"),
    )
    curve = F.array(
        *[
            F.struct(
                F.lit(d).cast("int").alias("days_before"),
                F.col(f"_r{d}").alias("reservations"),
                F.col(f"_n{d}").alias("room_nights"),
            )
            for d in days_before
        ]
    )
    long = per_day.select(
        "property_id", "arrival_date", "final_reservations", "final_room_nights", F.inline(curve)
    )
    return long.select(
        "property_id",
        "arrival_date",
        "days_before",
        "reservations",
        "room_nights",
        "final_reservations",
        "final_room_nights",
        round_half_even(safe_ratio("room_nights", "final_room_nights"), 4).alias("share_of_final_nights"),
    )
