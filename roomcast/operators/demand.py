"""Demand behind the bookings: how firm they are, and what sold-out days hide."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomcast.functions import whole_days_between


def cancellation_curve(clean_bookings: DataFrame, now: str) -> DataFrame:
    """Of the bookings held some days before arrival, how many survive to it, as known at ``now``.

    A booking is held from its creation to its cancellation, its arrival or ``now``,
    whichever comes first.  What becomes of open bookings after ``now`` is unknown, so
    they count as held until then and neither as cancelled nor as kept.  One row per
    property and ``days_before`` on which a booking was held: ``at_risk`` bookings held,
    those ``cancelled`` on that day, and ``survival`` from then to arrival (Kaplan-Meier).

    Copies of a booking count once.  Those without an arrival date or creation time, or
    made at ``now`` or later, are left out.

    Bookings are counted by their first and last day before these are unfolded, so a large
    property is no more rows than a small one.
    """
    moment = F.lit(now).cast("timestamp_ntz")
    known = clean_bookings.where(F.col("arrival_date").isNotNull() & (F.col("created_date") < moment)).dropDuplicates(["confirmation_number"])
    gone = F.coalesce(F.col("cancel_date") < moment, F.lit(False))

    def days_before(instant: F.Column) -> F.Column:
        return F.greatest(whole_days_between(instant, "arrival_date"), F.lit(0))

    first = days_before(F.col("created_date"))
    spans = known.select("property_id", gone.alias("gone"), first.alias("first"),
                         F.least(first, days_before(F.when(gone, F.col("cancel_date")).otherwise(moment))).alias("last"))
    days = spans.groupBy("property_id", "first", "last", "gone").count().select(
        "property_id", "count", "gone", "last", F.explode(F.sequence("last", "first")).alias("days_before")
    )
    ends = F.col("gone") & (F.col("days_before") == F.col("last"))
    curve = days.groupBy("property_id", "days_before").agg(
        F.sum("count").alias("at_risk"), F.sum(F.when(ends, F.col("count")).otherwise(0)).alias("cancelled")
    )
    nearer = Window.partitionBy("property_id").orderBy("days_before").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return curve.withColumn("survival", F.product(1 - F.col("cancelled") / F.col("at_risk")).over(nearer))


def excess(z: np.ndarray) -> np.ndarray:
    """How far a standard normal value that is at least ``z`` lies above zero on average."""
    tail = np.array([math.erfc(x / math.sqrt(2)) / 2 for x in z])
    far = z > 25  # where the tail vanishes, its expansion is exact to the last digits
    return np.where(far, z + 1 / np.maximum(z, 1) - 2 / np.maximum(z, 1) ** 3, np.exp(-z * z / 2) / math.sqrt(2 * math.pi) / np.where(far, 1, tail))


def censored_normal(seen: np.ndarray, least: np.ndarray) -> tuple[float, float]:
    """Mean and deviation that make values ``seen``, and others of at least ``least``, most likely.

    Newton's method on mean / deviation and 1 / deviation, in which the likelihood has a
    single peak.  ``seen`` must hold two different values.
    """
    centre, width = seen.mean(), seen.std()
    y, c = (seen - centre) / width, (least - centre) / width

    def likelihood(shift: float, scale: float) -> float:
        z = scale * c - shift
        tails = sum(math.log(t) if (t := math.erfc(x / math.sqrt(2)) / 2) > 0 else -x * x / 2 - math.log(x * math.sqrt(2 * math.pi)) for x in z)
        return len(y) * math.log(scale) - ((scale * y - shift) ** 2).sum() / 2 + tails

    at, best = np.array([0.0, 1.0]), likelihood(0.0, 1.0)
    for _ in range(100):
        shift, scale = at
        error, z = scale * y - shift, scale * c - shift
        over = excess(z)
        bend = over * (over - z)
        slope = np.array([error.sum() + over.sum(), len(y) / scale - (error * y).sum() - (over * c).sum()])
        cross = (y.sum() + (bend * c).sum())
        curve = np.array([[len(y) + bend.sum(), -cross], [-cross, len(y) / scale**2 + (y * y).sum() + (bend * c * c).sum()]])
        step = np.linalg.solve(curve, slope)
        while step @ step > 1e-26 and (at[1] + step[1] <= 0 or likelihood(*(at + step)) < best - 1e-12 * abs(best)):
            step = step / 2
        at = at + step
        best = likelihood(*at)
        if step @ step < 1e-24:
            break
    return centre + width * at[0] / at[1], width / at[1]


def unconstrained_demand(room_type_stats: DataFrame) -> DataFrame:
    """Rooms that guests would have taken, also on days when there were no more to sell.

    On sold-out days demand is only known to be at least the rooms sold.  For each
    property, room type and weekday it is taken as normally distributed, with the mean and
    deviation that are most likely given all its days; a sold-out day's ``demand`` is
    what is then to be expected from that many rooms on.  On other days it is the rooms sold.

    Rows without ``room_nights`` are left out, and copies of a day count once.  Where the
    other days show fewer than two different sales, sold-out days have a null demand.
    A group is one room type's weekdays, which the calendar bounds.
    """
    days = room_type_stats.where("room_nights is not null").dropDuplicates(["property_id", "business_date", "room_type"]).select(
        "property_id", "room_type", "business_date", "room_nights",
        (F.col("total_physical_rooms_by_room_type") - F.col("ooo_rooms")).alias("available_rooms"),
    ).withColumns({"is_sold_out": F.col("room_nights") >= F.col("available_rooms"), "demand": F.col("room_nights").cast("double")})

    def estimate(group: pd.DataFrame) -> pd.DataFrame:
        full = group["is_sold_out"].to_numpy(bool)
        sold = group["room_nights"].to_numpy(float)
        demand = sold.copy()
        if full.any():
            demand[full] = np.nan
            if len(np.unique(sold[~full])) > 1:
                mean, deviation = censored_normal(sold[~full], sold[full])
                demand[full] = np.maximum(sold[full], mean + deviation * excess((sold[full] - mean) / deviation))
        return group.assign(demand=demand)

    found = days.groupBy("property_id", "room_type", F.weekday("business_date")).applyInPandas(estimate, days.schema)
    return found.withColumn("demand", F.when(~F.isnan("demand"), F.col("demand")))
