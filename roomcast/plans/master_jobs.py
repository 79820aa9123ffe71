"""The daily master table and the model-ready feature table.

The master joins every source onto the observed property days in one plan:
totals and KPIs, the retail rate and survey scores (as-of joins), calendar
attributes, and day-level weather, holiday, event and comp-set data (left
equi-joins, so the row count never changes).  The feature table adds booking
pace, rooms on books, holiday proximity and the history windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.context import cut_lineage
from roomcast.functions import calendar_columns, round_half_even
from roomcast.operators import calendars, cleaning, compset, events, surveys
from roomcast.operators.bookings import booking_pace, confirmed_bookings, rooms_on_books
from roomcast.operators.history import (
    compset_history_names,
    with_compset_history,
    with_own_history,
)
from roomcast.operators.kpis import daily_rollup, with_daily_kpis
from roomcast.operators.pricing import asof_retail_rate
from roomcast.operators.temporal import fill_forward_backward, strict_point_distances
from roomcast.plans.daily_jobs import STUDY_END, STUDY_START
from roomcast.plans import sql_parts
from roomcast.plans.cleaning_jobs import PIVOT_METRICS_SQL
from roomcast.plans.stages import write_stage
from roomcast.sources.tables import read_table

WEATHER_COLUMNS, EVENT_COLUMNS, CALENDAR_COLUMNS = calendars.WEATHER_COLUMNS, events.DAY_COLUMNS, calendars.DATE_COLUMNS
COMPSET_COLUMNS = ["str_occ", "str_adr", "str_revpar", "comp_occ", "comp_adr", "comp_revpar", "mpi", "ari", "rgi"]

MASTER_COLUMNS = [
    "property_id", "market_id", "business_date",
    "total_physical_rooms", "ooo_rooms", "available_rooms", "room_nights", "occupancy_rate",
    "room_revenue", "food_revenue", "other_revenue", "total_revenue", "adr", "revpar",
    "cancelled_rooms", "no_show_rooms", "day_use_rooms", "deduct_individual_rooms", "deduct_group_rooms",
    "retail_rate", *surveys.SURVEY_COLUMNS, *CALENDAR_COLUMNS, *WEATHER_COLUMNS,
    "is_holiday", "holiday_name", *EVENT_COLUMNS, *COMPSET_COLUMNS,
]

TRAIN_CUTOFF = "2025-11-01"
VALIDATION_START = "2025-10-01"
TARGETS = {"revenue": "room_revenue", "occupancy": "occupancy_rate", "adr": "adr"}


def build_daily_master(
    spark: SparkSession,
    room_type_stats: DataFrame,
    rate_edits: DataFrame,
    weekly_scores: DataFrame,
    properties: DataFrame,
    weather: DataFrame,
    holidays: DataFrame,
    events_daily: DataFrame,
    compset_daily: DataFrame,
) -> DataFrame:
    """One row per observed property day with every source attached.

    ``weekly_scores`` is the pivoted survey table, ``weather`` and ``events_daily``
    are per market and day, ``holidays`` per day and ``compset_daily`` per property
    and day.  Missing matches leave nulls; a property absent from ``properties`` gets
    null market-level columns.
    """
    days = with_daily_kpis(daily_rollup(room_type_stats))
    days = asof_retail_rate(days, rate_edits)
    days = surveys.asof_weekly_scores(days, weekly_scores)
    days = days.withColumns(calendar_columns("business_date"))
    markets = properties.select("property_id", "market_id")
    days = days.join(markets, "property_id", "left")
    days = days.join(weather.select("market_id", "business_date", *WEATHER_COLUMNS), ["market_id", "business_date"], "left")
    # The holiday calendar has one row per day of a fixed range: its size is bounded.
    days = days.join(F.broadcast(holidays.select("business_date", "is_holiday", "holiday_name")), "business_date", "left")
    days = days.join(events_daily.select("market_id", "business_date", *EVENT_COLUMNS), ["market_id", "business_date"], "left")
    days = days.join(compset_daily.select("property_id", "business_date", *COMPSET_COLUMNS), ["property_id", "business_date"], "left")
    return days.select(*MASTER_COLUMNS)


def master_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every input of the daily master, read from the landed tables of ``root``."""
    payloads = read_table(spark, root, "feed_payloads")
    markets = read_table(spark, root, "markets")
    weekly = surveys.pivot_metrics(surveys.select_metrics(surveys.clean_surveys(read_table(spark, root, "survey_reports"))))
    return {
        "room_type_stats": read_table(spark, root, "room_type_stats"),
        "rate_edits": read_table(spark, root, "rate_edits"),
        "weekly_scores": weekly,
        "properties": read_table(spark, root, "properties"),
        "weather": calendars.weather_daily(payloads),
        "holidays": calendars.holiday_calendar(spark, payloads, STUDY_START, STUDY_END),
        "events_daily": events.event_calendar(payloads, markets, STUDY_START, STUDY_END),
        "compset_daily": compset.clean_compset(read_table(spark, root, "compset_reports", input_order=True), STUDY_START),
    }


def daily_master_table(spark: SparkSession, root: str) -> DataFrame:
    """The full daily master (lazy, not written)."""
    return build_daily_master(spark, **master_inputs(spark, root))


def master_match_counts(master: DataFrame) -> DataFrame:
    """Days matched by each optional source, per property."""
    return master.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count("retail_rate").alias("days_with_rate"),
        F.count("survey_overall_satisfaction").alias("days_with_survey"),
        F.count("temp_mean_f").alias("days_with_weather"),
        F.count_if(F.col("is_holiday")).alias("holiday_days"),
        F.count("event_count").alias("days_with_events"),
        F.count("mpi").alias("days_with_compset"),
    )


def run_daily_master(spark: SparkSession, root: str) -> DataFrame:
    """Build, write and return the daily master; per-source match counts are written beside it."""
    master = write_stage(spark, root, "daily_master", daily_master_table(spark, root))
    write_stage(spark, root, "daily_master_match_counts", master_match_counts(master))
    return master


# Feature table -----------------------------------------------------------


def add_reservation_features(
    days: DataFrame, clean_bookings: DataFrame, stay_nights: DataFrame, start: str, end: str
) -> DataFrame:
    """Booking pace (0 where absent) and rooms on books (null where absent) per property day."""
    pace = booking_pace(confirmed_bookings(clean_bookings, start, end)).withColumnRenamed("arrival_date", "business_date")
    books = rooms_on_books(stay_nights).withColumnRenamed("stay_date", "business_date")
    out = days.join(pace, ["property_id", "business_date"], "left").join(books, ["property_id", "business_date"], "left")
    pickup = [c for c in pace.columns if c.startswith("pickup_")]
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in pickup})


def add_targets_and_split(df: DataFrame, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """Copies the three targets and labels rows ``train`` before ``cutoff``, else ``test``."""
    return df.withColumns(
        {f"target_{t}": F.col(src) for t, src in TARGETS.items()}
        | {"split": F.when(F.col("business_date") < F.lit(cutoff).cast("date"), "train").otherwise("test")}
    )


def build_model_ready(
    master: DataFrame, holidays: DataFrame, clean_bookings: DataFrame, stay_nights: DataFrame
) -> DataFrame:
    """The feature table: master row plus proximity, reservation and history features."""
    df = master.drop("day_name", "month_name", "holiday_name")
    df = strict_point_distances(
        df, holidays.filter("is_holiday"), next_name="days_to_next_holiday", last_name="days_from_last_holiday"
    )
    df = add_reservation_features(df, clean_bookings, stay_nights, STUDY_START, STUDY_END)
    df = with_own_history(df)
    df = df.withColumn("adr_gap_vs_comp", round_half_even(F.col("adr") - F.col("comp_adr"), 2))
    df = with_compset_history(df)
    df = fill_forward_backward(df, surveys.SURVEY_COLUMNS, ["property_id"])
    return add_targets_and_split(df)


def model_ready_plan(spark: SparkSession, root: str) -> DataFrame:
    """The feature table as a lazy plan over the landed tables of ``root``."""
    payloads = read_table(spark, root, "feed_payloads")
    # The master feeds both the holiday distances (its distinct days) and the row
    # itself.  It is not materialised: for the distinct days the optimizer drops
    # every enrichment join and reads only the key columns of the room-type facts.
    master = daily_master_table(spark, root)
    holidays = calendars.holiday_calendar(spark, payloads, STUDY_START, STUDY_END)
    bookings = cleaning.clean_bookings(read_table(spark, root, "bookings"))
    stays = read_table(spark, root, "stay_nights")
    return build_model_ready(master, holidays, bookings, stays)


def model_ready_table(spark: SparkSession, root: str) -> DataFrame:
    """The feature table, materialised in the shared checkpoint folder when there is one."""
    return cut_lineage(model_ready_plan(spark, root))


def lag_null_counts(features: DataFrame) -> DataFrame:
    """Rows with a null value, per lag and trailing-mean column (one row per column)."""
    cols = [c for c in features.columns if "_lag_" in c or "_roll_" in c]
    counts = features.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stacked}) as (column_name, null_count)")


def run_model_ready(spark: SparkSession, root: str) -> DataFrame:
    """Build, write and return the feature table; lag null counts are written beside it."""
    # Writing the stage table and reading it back also cuts the lineage.
    features = write_stage(spark, root, "model_ready", model_ready_plan(spark, root))
    write_stage(spark, root, "model_ready_lag_nulls", lag_null_counts(features))
    return features


def run_compset_lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Comp-set lags and trailing means per property day, with the ADR gap."""
    days = with_daily_kpis(daily_rollup(read_table(spark, root, "room_type_stats")))
    comp = compset.clean_compset(read_table(spark, root, "compset_reports", input_order=True), STUDY_START)
    df = days.join(comp.select("property_id", "business_date", *COMPSET_COLUMNS), ["property_id", "business_date"], "left")
    df = df.withColumn("adr_gap_vs_comp", round_half_even(F.col("adr") - F.col("comp_adr"), 2))
    return with_compset_history(df).select("property_id", "business_date", "adr_gap_vs_comp", *compset_history_names())


def run_asof_weekly_scores(spark: SparkSession, root: str) -> DataFrame:
    """The six survey scores in force on each observed property day."""
    days = daily_rollup(read_table(spark, root, "room_type_stats")).select("property_id", "business_date")
    weekly = surveys.pivot_metrics(surveys.select_metrics(surveys.clean_surveys(read_table(spark, root, "survey_reports"))))
    return surveys.asof_weekly_scores(days, weekly)


def run_fill_forward_backward(spark: SparkSession, root: str) -> DataFrame:
    """Survey scores per property day with gaps filled forward, then leading gaps backward."""
    return fill_forward_backward(run_asof_weekly_scores(spark, root), surveys.SURVEY_COLUMNS, ["property_id"])


def run_temporal_split(spark: SparkSession, root: str) -> DataFrame:
    """Train / test label and fit / validation / test role of each daily KPI row, with targets."""
    days = with_daily_kpis(daily_rollup(read_table(spark, root, "room_type_stats")))
    df = add_targets_and_split(days)
    return df.select(
        "property_id",
        "business_date",
        "split",
        split_role().alias("role"),
        "target_revenue",
        "target_occupancy",
        "target_adr",
    )


def split_role(validation_start: str = VALIDATION_START) -> F.Column:
    """``fit`` for train rows before the validation start, ``validation`` after it, else ``test``."""
    return (
        F.when((F.col("split") == "train") & (F.col("business_date") < F.lit(validation_start).cast("date")), "fit")
        .when(F.col("split") == "train", "validation")
        .otherwise("test")
    )



# What a job above returns, stated as DuckDB SQL over views named like the
# landed tables.  Tests run the statement and compare it with the Spark job.

TEMPORAL_SPLIT_SQL = (
    f"SELECT property_id, business_date, CASE WHEN business_date < DATE '{TRAIN_CUTOFF}' THEN 'train' ELSE 'test' END AS split, "
    f"CASE WHEN business_date < DATE '{VALIDATION_START}' THEN 'fit' "
    f"WHEN business_date < DATE '{TRAIN_CUTOFF}' THEN 'validation' ELSE 'test' END AS role, "
    "room_revenue AS target_revenue, occupancy_rate AS target_occupancy, adr AS target_adr "
    f"FROM ({sql_parts.daily_kpis_select()})"
)

_COMPSET_SERIES = ("comp_occ", "comp_adr", "comp_revpar", "mpi", "ari", "rgi", "adr_gap_vs_comp")


def _compset_trailing(n: int) -> str:
    return f"(PARTITION BY property_id ORDER BY business_date ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"


COMPSET_LAG_FEATURES_SQL = (
    f"WITH k AS ({sql_parts.daily_kpis_select()}), c AS ({sql_parts.clean_compset_select(STUDY_START)}), "
    "g AS (SELECT k.property_id, k.business_date, c.comp_occ, c.comp_adr, c.comp_revpar, c.mpi, c.ari, c.rgi, "
    "round_even(k.adr - c.comp_adr, 2) AS adr_gap_vs_comp FROM k LEFT JOIN c "
    "ON c.property_id = k.property_id AND c.business_date = k.business_date), "
    "s AS (SELECT *, "
    + ", ".join(
        f"{sql_parts.scaled_sum(x, _compset_trailing(n))} AS s_{x}_{n}, COUNT({x}) OVER {_compset_trailing(n)} AS n_{x}_{n}"
        for x in _COMPSET_SERIES
        for n in (7, 28)
    )
    + " FROM g) SELECT property_id, business_date, adr_gap_vs_comp, "
    + ", ".join(
        [
            f"round_even(lag({x}, {n}) OVER (PARTITION BY property_id ORDER BY business_date), 4) AS {x}_lag_{n}d"
            for x in _COMPSET_SERIES
            for n in (7, 28)
        ]
        + [f"{sql_parts.half_even_mean(f's_{x}_{n}', f'n_{x}_{n}', 4)} AS {x}_roll_{n}d" for x in _COMPSET_SERIES for n in (7, 28)]
    )
    + " FROM s"
)

# DuckDB's ASOF join states the as-of rule directly.
ASOF_WEEKLY_SCORES_SQL = (
    "SELECT d.property_id, d.business_date, "
    + ", ".join(f"w.{c}" for c in surveys.SURVEY_COLUMNS)
    + " FROM (SELECT DISTINCT property_id, business_date FROM room_type_stats WHERE business_date IS NOT NULL) d "
    f"ASOF LEFT JOIN ({PIVOT_METRICS_SQL}) w ON d.property_id = w.property_id AND d.business_date >= w.week_date"
)

FILL_FORWARD_BACKWARD_SQL = (
    "SELECT property_id, business_date, "
    + ", ".join(
        f"coalesce(last_value({c} IGNORE NULLS) OVER (PARTITION BY property_id ORDER BY business_date "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
        f"first_value({c} IGNORE NULLS) OVER (PARTITION BY property_id ORDER BY business_date "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS {c}"
        for c in surveys.SURVEY_COLUMNS
    )
    + f" FROM ({ASOF_WEEKLY_SCORES_SQL})"
)


def _daily_master_sql() -> str:
    from roomcast.plans import cleaning_jobs, daily_jobs, feed_jobs

    kpis = (
        "SELECT *, (total_physical_rooms - ooo_rooms)::BIGINT AS available_rooms, "
        f"round_even({sql_parts.ratio('room_nights', 'total_physical_rooms - ooo_rooms')}, 4) AS occupancy_rate, "
        f"round_even({sql_parts.ratio('room_revenue', 'room_nights')}, 2) AS adr, "
        f"round_even({sql_parts.ratio('room_revenue', 'total_physical_rooms - ooo_rooms')}, 2) AS revpar "
        f"FROM ({sql_parts.daily_rollup_select()})"
    )
    calendar = (
        "(isodow(d.business_date) - 1)::INTEGER AS day_of_week, dayname(d.business_date) AS day_name, "
        "month(d.business_date)::INTEGER AS month, monthname(d.business_date) AS month_name, "
        "quarter(d.business_date)::INTEGER AS quarter, week(d.business_date)::INTEGER AS iso_week, "
        "isodow(d.business_date) >= 6 AS is_weekend"
    )
    return (
        f"WITH k AS ({kpis}), rr AS ({sql_parts.rate_by_instant_select()}), "
        f"s AS ({cleaning_jobs.PIVOT_METRICS_SQL}), w AS ({feed_jobs.WEATHER_DAILY_SQL}), "
        f"h AS ({feed_jobs.HOLIDAY_CALENDAR_SQL}), e AS ({feed_jobs.EVENT_CALENDAR_SQL}), "
        f"c AS ({sql_parts.clean_compset_select(STUDY_START)}), "
        "r AS (SELECT k.*, rr.retail_rate FROM k ASOF LEFT JOIN rr "
        "ON k.property_id = rr.property_id AND k.business_date::TIMESTAMP >= rr.modified_date), "
        "d AS (SELECT r.*, " + ", ".join(f"s.{c}" for c in surveys.SURVEY_COLUMNS) + " FROM r ASOF LEFT JOIN s "
        "ON r.property_id = s.property_id AND r.business_date >= s.week_date), "
        "m AS (SELECT d.*, p.market_id, " + calendar + " FROM d LEFT JOIN properties p ON p.property_id = d.property_id) "
        "SELECT m.property_id, m.market_id, m.business_date, "
        "total_physical_rooms, ooo_rooms, available_rooms, room_nights, occupancy_rate, room_revenue, food_revenue, "
        "other_revenue, total_revenue, adr, revpar, cancelled_rooms, no_show_rooms, day_use_rooms, "
        "deduct_individual_rooms, deduct_group_rooms, retail_rate, "
        + ", ".join(surveys.SURVEY_COLUMNS) + ", "
        + ", ".join(CALENDAR_COLUMNS) + ", "
        + ", ".join(f"w.{c}" for c in WEATHER_COLUMNS)
        + ", h.is_holiday, h.holiday_name, "
        + ", ".join(f"e.{c}" for c in EVENT_COLUMNS) + ", "
        + ", ".join(f"c.{c}" for c in COMPSET_COLUMNS)
        + " FROM m LEFT JOIN w ON w.market_id = m.market_id AND w.business_date = m.business_date "
        "LEFT JOIN h ON h.business_date = m.business_date "
        "LEFT JOIN e ON e.market_id = m.market_id AND e.business_date = m.business_date "
        "LEFT JOIN c ON c.property_id = m.property_id AND c.business_date = m.business_date"
    )


DAILY_MASTER_SQL = _daily_master_sql()

COVERAGE_REPORT_SQL = (
    f"WITH m AS ({DAILY_MASTER_SQL}), l AS (SELECT property_id, business_date, "
    "lag(occupancy_rate, 364) OVER (PARTITION BY property_id ORDER BY business_date) AS occ_lag_364d FROM m) "
    "SELECT m.property_id, count(*)::BIGINT AS days, count(retail_rate)::BIGINT AS days_with_rate, "
    "count(survey_overall_satisfaction)::BIGINT AS days_with_survey, count(temp_mean_f)::BIGINT AS days_with_weather, "
    "count(mpi)::BIGINT AS days_with_compset, count_if(is_holiday)::BIGINT AS holiday_days, "
    "count_if(l.occ_lag_364d IS NULL)::BIGINT AS null_occ_lag_364d "
    "FROM m JOIN l ON l.property_id = m.property_id AND l.business_date = m.business_date GROUP BY m.property_id"
)


def _model_ready_sql() -> str:
    from roomcast.operators.bookings import PACE_LEAD_TIMES
    from roomcast.operators.history import COMPSET_LAGS, COMPSET_SERIES, COMPSET_WINDOWS, OWN_LAGS, OWN_SERIES, OWN_WINDOWS
    from roomcast.plans import cleaning_jobs, feed_jobs

    series = "(PARTITION BY property_id ORDER BY business_date)"

    def trailing(n: int) -> str:
        return f"(PARTITION BY property_id ORDER BY business_date ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"

    def history(columns: dict[str, str], lags, windows) -> list[str]:
        out = []
        for alias, src in columns.items():
            out += [f"round_even(lag({src}, {n}) OVER {series}, 4) AS {alias}_lag_{n}d" for n in lags]
            out += [
                f"{sql_parts.half_even_mean(sql_parts.scaled_sum(src, trailing(n)), f'count({src}) OVER {trailing(n)}', 4)} "
                f"AS {alias}_roll_{n}d"
                for n in windows
            ]
        return out

    pickups = ", ".join(f"coalesce(pc.pickup_{n}d, 0)::BIGINT AS pickup_{n}d" for n in PACE_LEAD_TIMES)
    fills = ", ".join(
        f"coalesce(last_value({c} IGNORE NULLS) OVER (PARTITION BY property_id ORDER BY business_date "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
        f"first_value({c} IGNORE NULLS) OVER (PARTITION BY property_id ORDER BY business_date "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS {c}"
        for c in surveys.SURVEY_COLUMNS
    )
    return (
        f"WITH m AS ({DAILY_MASTER_SQL}), hp AS ({feed_jobs.HOLIDAY_PROXIMITY_SQL}), "
        f"pc AS ({cleaning_jobs.BOOKING_PACE_SQL}), rb AS ({cleaning_jobs.ROOMS_ON_BOOKS_SQL}), "
        "b AS (SELECT m.* EXCLUDE (day_name, month_name, holiday_name), hp.days_to_next_holiday, hp.days_from_last_holiday, "
        f"{pickups}, rb.total_rooms_on_books, rb.avg_booked_rate, round_even(m.adr - m.comp_adr, 2) AS adr_gap_vs_comp "
        "FROM m LEFT JOIN hp ON hp.property_id = m.property_id AND hp.business_date = m.business_date "
        "LEFT JOIN pc ON pc.property_id = m.property_id AND pc.arrival_date = m.business_date "
        "LEFT JOIN rb ON rb.property_id = m.property_id AND rb.stay_date = m.business_date) "
        f"SELECT * REPLACE ({fills}), "
        + ", ".join(history(OWN_SERIES, OWN_LAGS, OWN_WINDOWS) + history(COMPSET_SERIES, COMPSET_LAGS, COMPSET_WINDOWS))
        + ", " + ", ".join(f"{src} AS target_{t}" for t, src in TARGETS.items())
        + f", CASE WHEN business_date < DATE '{TRAIN_CUTOFF}' THEN 'train' ELSE 'test' END AS split FROM b"
    )


MODEL_READY_SQL = _model_ready_sql()
