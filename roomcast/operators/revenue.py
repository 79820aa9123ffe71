"""Questions of revenue management: pace, answers to rate changes, demand drivers, agreement of the books."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomcast.functions import exact_sum, nan_to_null, parse_timestamp_text, percent_change
from roomcast.functions.numeric import to_exact
from roomcast.operators.cleaning import without_rate_sentinel

ACCOUNTS = ("room_type", "source", "market", "stay")
KPIS = {"occupancy_lift": "occupancy_rate", "adr_lift": "adr", "revpar_lift": "revpar"}


def pace_vs_last_year(bookings: DataFrame, year: int) -> DataFrame:
    """Nights and revenue on the books at each month's start of ``year``, against a year earlier.

    A reservation is on the books from its creation until it is cancelled and counts
    once, however often it was exported.  Each is unfolded into its stay months and the
    month starts at which it was on the books, at most twelve for each stay month, and
    these are summed before they are shuffled.
    """
    month = lambda c: F.trunc(c, "month")
    stays = (
        bookings.where("created_date is not null and arrival_date is not null and departure_date > arrival_date")
        .dropDuplicates(["confirmation_number"])
        .select(
            "property_id", "arrival_date", "departure_date", F.coalesce(nan_to_null("booked_rate"), F.lit(0.0)).alias("rate"),
            F.add_months(month("created_date"), 1).alias("from"), month(parse_timestamp_text("cancel_date")).alias("until"),
            F.explode(F.sequence(month("arrival_date"), month(F.date_sub("departure_date", 1)), F.expr("interval 1 month"))).alias("stay_month"),
        )
        .where(F.year("stay_month").isin(year - 1, year))
        .withColumn("nights", F.datediff(
            F.least("departure_date", F.add_months("stay_month", 1)), F.greatest("arrival_date", "stay_month")))
        .withColumn("from", F.greatest("from", F.trunc("stay_month", "year")))
        .withColumn("until", F.least("until", "stay_month"))
        .where(F.col("from") <= F.col("until"))
        .withColumn("snapshot_date", F.explode(F.sequence("from", "until", F.expr("interval 1 month"))))
    )
    now = F.year("stay_month") == year
    this_year = lambda c: F.when(now, F.col(c)).otherwise(F.add_months(c, 12)).alias(c)
    revenue = to_exact("rate") * F.col("nights")
    total = lambda when, value: F.coalesce(F.sum(F.when(when, value)), F.lit(0))
    return (
        stays.select("property_id", this_year("snapshot_date"), this_year("stay_month"), "nights", revenue.alias("revenue"), now.alias("now"))
        .groupBy("property_id", "snapshot_date", "stay_month")
        .agg(
            total(F.col("now"), F.col("nights")).alias("nights"), total(~F.col("now"), F.col("nights")).alias("nights_last_year"),
            total(F.col("now"), F.col("revenue")).cast("double").alias("revenue"),
            total(~F.col("now"), F.col("revenue")).cast("double").alias("revenue_last_year"),
        )
        .select(
            "property_id", "snapshot_date", "stay_month",
            "nights", "nights_last_year", percent_change("nights", "nights_last_year").alias("nights_change"),
            "revenue", "revenue_last_year", percent_change("revenue", "revenue_last_year").alias("revenue_change"),
        )
    )


def rate_change_response(changes: DataFrame, bookings: DataFrame, days: int = 7) -> DataFrame:
    """New reservations and their mean rate in the ``days`` before and after each rate change.

    Every change asks for running totals at three instants.  These come from a running
    sum within the property's day and one over its daily totals, so neither a busy
    property nor many changes in one week multiply rows.
    """
    changes = changes.where("modified_date is not null and rate_change is not null").select(
        "edit_id", "property_id", F.col("modified_date").cast("timestamp_ntz").alias("modified_date"), "rate_change")
    rate = to_exact(nan_to_null("booked_rate"))
    made = bookings.where("created_date is not null").dropDuplicates(["confirmation_number"]).select(
        "property_id", F.col("created_date").cast("timestamp_ntz").alias("at"), F.lit(1).alias("n"),
        F.when(rate.isNotNull(), 1).otherwise(0).alias("rated"), F.coalesce(rate, F.lit(0)).alias("rate"))
    shift = F.expr(f"interval {days} days")
    asked = changes.select("property_id", "edit_id", F.posexplode(F.array(
        F.col("modified_date") - shift, F.col("modified_date"), F.col("modified_date") + shift)).alias("mark", "at"))
    rows = made.unionByName(asked, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    sums = ("n", "rated", "rate")
    # At one instant, changes come before reservations: those count as made after the change.
    within = Window.partitionBy("property_id", "day").orderBy("at", F.col("n").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("property_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    or_zero = lambda c: F.coalesce(c, F.lit(0))
    totals = rows.groupBy("property_id", "day").agg(*[or_zero(F.sum(c)).alias(c) for c in sums]).select(
        "property_id", "day", *[or_zero(F.sum(c).over(earlier)).alias(f"{c}_before") for c in sums])
    marks = rows.select("property_id", "day", "edit_id", "mark", *[or_zero(F.sum(c).over(within)).alias(c) for c in sums]).where(
        "edit_id is not null").join(totals, ["property_id", "day"])
    at = lambda c, mark: F.max(F.when(F.col("mark") == mark, F.col(c) + F.col(f"{c}_before")))
    spans = {"before": (0, 1), "after": (1, 2)}
    found = marks.groupBy("edit_id").agg(*[
        (at(c, b) - at(c, a)).alias(f"{c}_{span}") for span, (a, b) in spans.items() for c in sums])
    mean = lambda span: F.try_divide(F.col(f"rate_{span}").cast("double"), F.col(f"rated_{span}")).alias(f"mean_rate_{span}")
    return changes.join(found, "edit_id").select(
        "edit_id", "property_id", "modified_date", "rate_change",
        *[F.col(f"n_{span}").alias(f"bookings_{span}") for span in spans], *map(mean, spans))


def demand_drivers(days: DataFrame, drivers: list[str]) -> DataFrame:
    """How far each driver's days lie above or below comparable days of the same property.

    ``days`` has one row per property and day with its KPIs and a flag for each driver,
    null where the calendar does not tell.  Comparable are days without the driver in the
    same month and on the same weekday.
    """
    flags = F.explode(F.array(*[F.struct(F.lit(d).alias("driver"), F.col(d).alias("on")) for d in drivers]))
    long = days.select("property_id", "business_date", *KPIS.values(), flags.alias("flag")).select("*", "flag.*").where("on is not null")
    alike = Window.partitionBy("property_id", "driver", F.trunc("business_date", "month"), F.weekday("business_date"))
    others = lambda c: F.avg(F.when(~F.col("on"), nan_to_null(c))).over(alike)
    return (
        long.select("property_id", "driver", "on", F.count_if(~F.col("on")).over(alike).alias("others"),
                    *[(nan_to_null(c) - others(c)).alias(lift) for lift, c in KPIS.items()])
        .where("on").groupBy("property_id", "driver")
        .agg(F.count(F.lit(1)).alias("driver_days"), F.count_if(F.col("others") > 0).alias("compared_days"),
             *[F.round(F.avg(lift), 10).alias(lift) for lift in KPIS])
    )


def source_reconciliation(room_type_stats: DataFrame, segment_stats: DataFrame, stay_nights: DataFrame) -> DataFrame:
    """Room nights and revenue of each property and day as four accounts tell them, and their spread.

    Rows exported again count once.  An account without rows on a day has nulls there.
    """
    day = ["property_id", "business_date"]
    by_type = room_type_stats.dropDuplicates([*day, "room_type"]).select(*day, F.lit("room_type").alias("account"), "room_nights", "room_revenue")
    by_segment = segment_stats.dropDuplicates([*day, "dimension", "code_description"]).select(
        *day, F.col("dimension").alias("account"), "room_nights", "room_revenue")
    by_stay = stay_nights.where("stay_date is not null").dropDuplicates(["row_number"]).select(
        "property_id", F.col("stay_date").alias("business_date"), F.lit("stay").alias("account"),
        F.lit(1).cast("bigint").alias("room_nights"), without_rate_sentinel("rate").alias("room_revenue"))
    told = reduce(DataFrame.unionByName, (by_type, by_segment, by_stay)).groupBy(*day, "account").agg(
        F.coalesce(F.sum("room_nights"), F.lit(0)).alias("nights"), F.coalesce(exact_sum("room_revenue"), F.lit(0.0)).alias("revenue"))
    one = lambda a, c: F.max(F.when(F.col("account") == a, F.col(c))).alias(f"{a}_{c}")
    gap = lambda c: F.when(F.count(F.lit(1)) > 1, F.max(c) - F.min(c))
    return told.groupBy(*day).agg(
        *[one(a, c) for c in ("nights", "revenue") for a in ACCOUNTS],
        gap("nights").alias("nights_gap"), F.round(gap("revenue"), 2).alias("revenue_gap"))
