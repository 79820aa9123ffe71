"""Jobs over the daily property series: totals, KPIs, retail rate and history.

Each ``run_*`` function takes a session and the folder holding the landed tables
and returns a lazy DataFrame; the caller decides where it goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.functions import calendar_columns
from roomcast.operators.history import OWN_LAGS, OWN_SERIES, OWN_WINDOWS
from roomcast.operators.kpis import daily_kpis, daily_rollup, market_daily_kpis
from roomcast.operators.pricing import asof_retail_rate
from roomcast.operators.temporal import date_spine, lag_columns, rolling_mean_columns
from roomcast.plans import sql_parts
from roomcast.sources.tables import read_table

STUDY_START = "2024-01-01"
STUDY_END = "2025-12-31"


def observed_days(spark: SparkSession, root: str) -> DataFrame:
    """The observed ``(property_id, business_date)`` pairs of the room-type statistics."""
    return daily_rollup(read_table(spark, root, "room_type_stats")).select("property_id", "business_date")


def run_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals of the twelve room and revenue measures per property."""
    return daily_rollup(read_table(spark, root, "room_type_stats"))


def run_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily available rooms, occupancy, ADR and RevPAR per property."""
    return daily_kpis(run_daily_rollup(spark, root))


def run_market_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily occupancy, ADR and RevPAR per market, pooling its properties."""
    return market_daily_kpis(read_table(spark, root, "room_type_stats"), read_table(spark, root, "properties"))


def run_asof_retail_rate(spark: SparkSession, root: str) -> DataFrame:
    """Retail rate in force on each observed property day."""
    return asof_retail_rate(observed_days(spark, root), read_table(spark, root, "rate_edits"))


def run_daily_kpi_slice(spark: SparkSession, root: str) -> DataFrame:
    """Occupancy, ADR, RevPAR, retail rate, and occupancy a week back and over 28 days."""
    kpis = run_daily_kpis(spark, root)
    priced = asof_retail_rate(kpis, read_table(spark, root, "rate_edits"))
    keys = ["property_id"]
    history = lag_columns({"occ": "occupancy_rate"}, [7], keys)
    history.update(rolling_mean_columns({"occ": "occupancy_rate"}, [28], keys))
    return priced.withColumns(history).select(
        "property_id",
        "business_date",
        "occupancy_rate",
        "adr",
        "revpar",
        "retail_rate",
        "occ_lag_7d",
        "occ_roll_28d",
    )


def run_lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Occupancy, revenue and ADR 7, 14, 28 and 364 rows earlier per property."""
    cols = lag_columns(OWN_SERIES, OWN_LAGS, ["property_id"])
    return run_daily_kpis(spark, root).select(
        "property_id", "business_date", *[c.alias(n) for n, c in cols.items()]
    )


def run_rolling_features(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 7- and 28-row means of occupancy, revenue and ADR, excluding the day."""
    cols = rolling_mean_columns(OWN_SERIES, OWN_WINDOWS, ["property_id"])
    ordered = [cols[f"{a}_roll_{n}d"].alias(f"{a}_roll_{n}d") for a in OWN_SERIES for n in OWN_WINDOWS]
    return run_daily_kpis(spark, root).select("property_id", "business_date", *ordered)


def run_calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Weekday, names, month, quarter, ISO week and weekend flag of each observed day."""
    days = observed_days(spark, root)
    cal = calendar_columns("business_date")
    return days.select("property_id", "business_date", *[c.alias(n) for n, c in cal.items()])


def run_date_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every day from each property's opening (or the study start) to the study end."""
    props = read_table(spark, root, "properties")
    start = F.greatest(F.coalesce(F.col("opened_date"), F.lit(STUDY_START).cast("date")), F.lit(STUDY_START).cast("date"))
    return date_spine(props, ["property_id"], start, F.lit(STUDY_END).cast("date"))


# What the jobs above return, stated as DuckDB SQL over views named like the
# landed tables.  Tests run each statement and compare it with the Spark job.

DAILY_ROLLUP_SQL = sql_parts.daily_rollup_select()

DAILY_KPIS_SQL = sql_parts.daily_kpis_select()

MARKET_DAILY_KPIS_SQL = (
    "SELECT market_id, business_date, count(DISTINCT r.property_id)::BIGINT AS properties, "
    "(sum(total_physical_rooms_by_room_type) - sum(ooo_rooms))::BIGINT AS available_rooms, "
    "COALESCE(sum(room_nights), 0)::BIGINT AS room_nights, "
    f"COALESCE({sql_parts.exact_sum(sql_parts.nan_null('room_revenue'))}, 0) AS room_revenue, "
    f"round_even({sql_parts.ratio('COALESCE(sum(room_nights), 0)', 'sum(total_physical_rooms_by_room_type) - sum(ooo_rooms)')}, 4) AS occupancy_rate, "
    f"round_even({sql_parts.ratio(sql_parts.exact_sum(sql_parts.nan_null('room_revenue')), 'COALESCE(sum(room_nights), 0)')}, 2) AS adr, "
    f"round_even({sql_parts.ratio(sql_parts.exact_sum(sql_parts.nan_null('room_revenue')), 'sum(total_physical_rooms_by_room_type) - sum(ooo_rooms)')}, 2) AS revpar "
    "FROM room_type_stats r JOIN properties p ON r.property_id = p.property_id "
    "WHERE business_date IS NOT NULL GROUP BY market_id, business_date"
)

_OBSERVED_DAYS = "SELECT DISTINCT property_id, business_date FROM room_type_stats WHERE business_date IS NOT NULL"

CALENDAR_FEATURES_SQL = (
    "SELECT property_id, business_date, (isodow(business_date) - 1)::INTEGER AS day_of_week, "
    "dayname(business_date) AS day_name, month(business_date)::INTEGER AS month, "
    "monthname(business_date) AS month_name, quarter(business_date)::INTEGER AS quarter, "
    "week(business_date)::INTEGER AS iso_week, isodow(business_date) >= 6 AS is_weekend "
    f"FROM ({_OBSERVED_DAYS})"
)

DATE_SPINE_SQL = (
    "SELECT property_id, unnest(generate_series(greatest(COALESCE(opened_date, DATE '2024-01-01'), "
    f"DATE '{STUDY_START}'), DATE '{STUDY_END}', INTERVAL 1 DAY))::DATE AS business_date FROM properties"
)

_SERIES = "(PARTITION BY property_id ORDER BY business_date)"

LAG_FEATURES_SQL = (
    "SELECT property_id, business_date, "
    + ", ".join(
        f"round_even(lag({src}, {n}) OVER {_SERIES}, 4) AS {alias}_lag_{n}d"
        for alias, src in (("occ", "occupancy_rate"), ("rev", "room_revenue"), ("adr", "adr"))
        for n in (7, 14, 28, 364)
    )
    + f" FROM ({DAILY_KPIS_SQL})"
)


def _trailing(n: int) -> str:
    return f"(PARTITION BY property_id ORDER BY business_date ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"


_OWN = (("occ", "occupancy_rate"), ("rev", "room_revenue"), ("adr", "adr"))

ROLLING_FEATURES_SQL = (
    "SELECT property_id, business_date, "
    + ", ".join(
        f"{sql_parts.half_even_mean(f's_{a}_{n}', f'n_{a}_{n}', 4)} AS {a}_roll_{n}d" for a, _ in _OWN for n in (7, 28)
    )
    + " FROM (SELECT *, "
    + ", ".join(
        f"{sql_parts.scaled_sum(src, _trailing(n))} AS s_{a}_{n}, COUNT({src}) OVER {_trailing(n)} AS n_{a}_{n}"
        for a, src in _OWN
        for n in (7, 28)
    )
    + f" FROM ({DAILY_KPIS_SQL}))"
)

ASOF_RETAIL_RATE_SQL = sql_parts.asof_retail_select(_OBSERVED_DAYS)

DAILY_KPI_SLICE_SQL = (
    "SELECT property_id, business_date, occupancy_rate, adr, revpar, retail_rate, "
    f"round_even(lag(occupancy_rate, 7) OVER {_SERIES}, 4) AS occ_lag_7d, "
    f"{sql_parts.half_even_mean('s28', 'n28', 4)} AS occ_roll_28d "
    f"FROM (SELECT *, {sql_parts.scaled_sum('occupancy_rate', _trailing(28))} AS s28, "
    f"COUNT(occupancy_rate) OVER {_trailing(28)} AS n28 FROM ({sql_parts.asof_retail_select(DAILY_KPIS_SQL)}))"
)
