"""Revenue-management reports over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomcast.operators import demand, joint_drivers, revenue, variance
from roomcast.operators.cleaning import clean_bookings, clean_rate_changes
from roomcast.plans import sql_parts
from roomcast.plans.daily_jobs import run_daily_kpis
from roomcast.plans.feed_jobs import event_table, holiday_table, weather_table
from roomcast.sources.tables import read_table

EVENT_DRIVERS = [
    "is_baseball_home_game", "is_hockey_home_game", "is_basketball_home_game",
    "is_tennis_event", "is_major_concert", "is_local_music_event",
]
WEATHER_DRIVERS = ["had_precipitation", "had_snow"]
DRIVERS = ["is_holiday", *EVENT_DRIVERS, *WEATHER_DRIVERS]
CURVE_DATE = "2025-11-01"
REPORT_YEAR = 2025


def run_pace_vs_last_year(spark: SparkSession, root: str) -> DataFrame:
    """Nights and revenue on the books at each month's start of 2025, against 2024."""
    return revenue.pace_vs_last_year(read_table(spark, root, "bookings"), 2025)


def run_rate_change_response(spark: SparkSession, root: str) -> DataFrame:
    """New reservations and their mean rate in the week before and after each rate change."""
    return revenue.rate_change_response(clean_rate_changes(read_table(spark, root, "rate_edits")), read_table(spark, root, "bookings"))


def driver_days(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs with a flag for each of ``DRIVERS``, null where the calendars end."""
    market_day = ["market_id", "business_date"]
    return (
        run_daily_kpis(spark, root)
        .join(read_table(spark, root, "properties").select("property_id", "market_id"), "property_id")
        .join(holiday_table(spark, root).select("business_date", "is_holiday"), "business_date", "left")
        .join(event_table(spark, root).select(*market_day, *EVENT_DRIVERS), market_day, "left")
        .join(weather_table(spark, root).select(*market_day, *WEATHER_DRIVERS), market_day, "left")
    )


def run_demand_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Lift of occupancy, ADR and RevPAR on holidays, event days and wet or snowy days."""
    return revenue.demand_drivers(driver_days(spark, root), DRIVERS)


def run_joint_demand_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What holidays, events and weather each add to occupancy, ADR and RevPAR, all weighed together."""
    return joint_drivers.joint_drivers(driver_days(spark, root), DRIVERS)


def run_revenue_variance(spark: SparkSession, root: str) -> DataFrame:
    """Monthly room revenue of 2025 against 2024, by volume, rate and mix of room types."""
    return variance.revenue_variance(read_table(spark, root, "room_type_stats"), REPORT_YEAR)


def run_share_shift(spark: SparkSession, root: str) -> DataFrame:
    """Ground that each property won or lost on its comp set in each month of 2025, by occupancy and rate."""
    return variance.share_shift(read_table(spark, root, "compset_reports"), REPORT_YEAR)


def run_source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Room nights and revenue per day by room type, source, market and stay records, and their gaps."""
    return revenue.source_reconciliation(*(read_table(spark, root, t) for t in ("room_type_stats", "segment_stats", "stay_nights")))


def run_cancellation_curves(spark: SparkSession, root: str) -> DataFrame:
    """Per property, the share of bookings held so many days before arrival that survive to it."""
    return demand.cancellation_curve(clean_bookings(read_table(spark, root, "bookings")), CURVE_DATE)


def run_unconstrained_demand(spark: SparkSession, root: str) -> DataFrame:
    """Estimated demand per property, room type and day, above sales on sold-out days."""
    return demand.unconstrained_demand(read_table(spark, root, "room_type_stats"))


# What some of these jobs return, stated as DuckDB SQL over views named like the landed tables.


def _days_before(instant: str) -> str:
    return f"greatest(floor(date_diff('microsecond', {instant}, arrival_date::TIMESTAMP) / 86400e6), 0)::INTEGER"


CANCELLATION_CURVES_SQL = (
    f"WITH b AS (SELECT *, coalesce(cancel_date < TIMESTAMP '{CURVE_DATE}', false) AS gone FROM ({sql_parts.clean_bookings_select()}) "
    f"WHERE arrival_date IS NOT NULL AND created_date < TIMESTAMP '{CURVE_DATE}' QUALIFY row_number() OVER (PARTITION BY confirmation_number) = 1), "
    f"s AS (SELECT property_id, gone, {_days_before('created_date')} AS first, "
    f"least({_days_before('created_date')}, {_days_before(f"CASE WHEN gone THEN cancel_date ELSE TIMESTAMP '{CURVE_DATE}' END")}) AS last FROM b), "
    "d AS (SELECT *, unnest(generate_series(last, first))::INTEGER AS days_before FROM s), "
    "c AS (SELECT property_id, days_before, count(*)::BIGINT AS at_risk, count_if(gone AND days_before = last)::BIGINT AS cancelled FROM d GROUP BY ALL) "
    "SELECT *, product(1 - cancelled / at_risk) OVER (PARTITION BY property_id ORDER BY days_before) AS survival FROM c"
)

REVENUE_VARIANCE_SQL = (
    f"WITH s AS (SELECT property_id, room_type, date_trunc('month', business_date)::DATE AS month, coalesce(room_nights, 0) AS n, "
    f"coalesce({sql_parts.nan_null('room_revenue')}, 0) AS r FROM room_type_stats "
    "QUALIFY row_number() OVER (PARTITION BY property_id, business_date, room_type) = 1), "
    "m AS (SELECT property_id, month, sum(n) AS n, sum(r) AS r FROM s GROUP BY ALL), "
    "t AS (SELECT property_id, room_type, month, sum(n) AS n, sum(r) AS r FROM s GROUP BY ALL), "
    "e AS (SELECT a.property_id, a.month, sum(a.n * (a.r / a.n - b.r / b.n)) AS rate FROM t a JOIN t b ON a.property_id = b.property_id "
    "AND a.room_type = b.room_type AND a.month = b.month + INTERVAL 1 YEAR WHERE a.n > 0 AND b.n > 0 GROUP BY ALL), "
    "v AS (SELECT a.*, b.r AS before, (a.n - b.n) * b.r / nullif(b.n, 0) AS volume, CASE WHEN b.n <> 0 THEN coalesce(e.rate, 0) END AS rate "
    "FROM m a JOIN m b ON a.property_id = b.property_id AND a.month = b.month + INTERVAL 1 YEAR "
    f"LEFT JOIN e ON a.property_id = e.property_id AND a.month = e.month WHERE year(a.month) = {REPORT_YEAR}) "
    "SELECT property_id, month, round(r, 2) AS revenue, round(before, 2) AS revenue_last_year, round(volume, 2) AS volume_effect, "
    "round(rate, 2) AS rate_effect, round(r - before - volume - rate, 2) AS mix_effect FROM v"
)

SHARE_SHIFT_SQL = (
    f"WITH d AS ({sql_parts.compset_days_select()}), "
    "m AS (SELECT property_id, date_trunc('month', business_date)::DATE AS month, "
    "100 * (sum(demand) / nullif(sum(supply), 0)) / nullif(sum(comp_set_demand) / nullif(sum(comp_set_supply), 0), 0) AS mpi, "
    "100 * (sum(revenue) / nullif(sum(demand), 0)) / nullif(sum(comp_set_revenue) / nullif(sum(comp_set_demand), 0), 0) AS ari "
    "FROM d WHERE business_date IS NOT NULL GROUP BY ALL) "
    "SELECT a.property_id, a.month, round(a.mpi, 6) AS mpi, round(a.ari, 6) AS ari, round(a.mpi * a.ari / 100, 6) AS rgi, "
    "round(b.mpi * b.ari / 100, 6) AS rgi_last_year, round((a.mpi - b.mpi) * (a.ari + b.ari) / 200, 6) AS occupancy_effect, "
    "round((a.ari - b.ari) * (a.mpi + b.mpi) / 200, 6) AS rate_effect "
    f"FROM m a JOIN m b ON a.property_id = b.property_id AND a.month = b.month + INTERVAL 1 YEAR WHERE year(a.month) = {REPORT_YEAR}"
)
