"""Reporting jobs: source profiles, stage summaries, coverage and dashboard periods."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomcast.functions import exact_mean
from roomcast.operators import cleaning, compset, profiling
from roomcast.operators.periods import period_kpis_yoy, period_slices
from roomcast.plans.daily_jobs import observed_days, run_daily_kpis
from roomcast.plans.master_jobs import daily_master_table
from roomcast.plans import sql_parts
from roomcast.sources.catalog import source_catalog_scan
from roomcast.sources.schemas import LANDED_SOURCES
from roomcast.sources.tables import read_table

# The six tabular exports that the profiling jobs describe.
PROFILED_TABLES = ("bookings", "stay_nights", "room_type_stats", "segment_stats", "rate_edits", "compset_reports")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def run_profile_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Type, row count, null count and null share of every column of the six exports."""
    return _union([profiling.profile_nulls(t, read_table(spark, root, t)) for t in PROFILED_TABLES])


def run_profile_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, maximum and mean of every numeric column of the six exports."""
    return _union([profiling.profile_numeric(t, read_table(spark, root, t)) for t in PROFILED_TABLES])


def run_profile_dates(spark: SparkSession, root: str) -> DataFrame:
    """First and last date and parseable count of every date-like column of the six exports."""
    return _union([profiling.profile_dates(t, read_table(spark, root, t)) for t in PROFILED_TABLES])


def run_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rate-edit segments and rate-code strings with their distinct counts."""
    values = profiling.distinct_values(read_table(spark, root, "rate_edits"), ["segment", "rate_codes"])
    return values.orderBy("column_name", "value")


def run_preview(spark: SparkSession, root: str) -> DataFrame:
    """First five stay-night rows per property in date order, with the table's shape."""
    stays = read_table(spark, root, "stay_nights")
    first = profiling.preview(stays, ["property_id"], ["stay_date", "row_number", "confirmation_number"])
    return first.select("property_id", "stay_date", "row_number", "confirmation_number", "rate", "n_rows", "n_cols")


def run_source_catalog_scan(spark: SparkSession, root: str) -> DataFrame:
    """Whether each landed source loads under its declared schema, with its row count."""
    return source_catalog_scan(spark, root, LANDED_SOURCES)


def run_stage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per property: booking rows, arrival span, cancellation share, rate-change range, index means.

    Each source is reduced to one row per property before the joins.
    """
    bookings = cleaning.clean_bookings(read_table(spark, root, "bookings"))
    booked = bookings.groupBy("property_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("booking_rows"),
        F.min("arrival_date").alias("first_arrival"),
        F.max("arrival_date").alias("last_arrival"),
        F.avg(F.col("is_cancelled").cast("double")).alias("cancel_rate"),
    )
    rates = cleaning.clean_rate_changes(read_table(spark, root, "rate_edits")).groupBy("property_id").agg(
        F.min("rate_change").alias("min_rate_change"), F.max("rate_change").alias("max_rate_change")
    )
    days = compset.reported_days(read_table(spark, root, "compset_reports", input_order=True), strict=True)
    indices = compset.with_compset_metrics(compset.first_per_day(days)).groupBy("property_id").agg(
        exact_mean("mpi").alias("mean_mpi"), exact_mean("rgi").alias("mean_rgi")
    )
    out = booked.join(rates, "property_id", "left").join(indices, "property_id", "left")
    return out.select(
        "property_id", "booking_rows", "first_arrival", "last_arrival", "cancel_rate",
        "min_rate_change", "max_rate_change", "mean_mpi", "mean_rgi",
    )


def coverage_counts(master: DataFrame) -> DataFrame:
    """Per property: days, days matched by each optional source, and null yearly lags."""
    w = Window.partitionBy("property_id").orderBy("business_date")
    with_lag = master.withColumn("_occ_lag_364d", F.lag("occupancy_rate", 364).over(w))
    return with_lag.groupBy("property_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.count("retail_rate").cast("bigint").alias("days_with_rate"),
        F.count("survey_overall_satisfaction").cast("bigint").alias("days_with_survey"),
        F.count("temp_mean_f").cast("bigint").alias("days_with_weather"),
        F.count("mpi").cast("bigint").alias("days_with_compset"),
        F.count_if(F.coalesce(F.col("is_holiday"), F.lit(False))).cast("bigint").alias("holiday_days"),
        F.count_if(F.col("_occ_lag_364d").isNull()).cast("bigint").alias("null_occ_lag_364d"),
    )


def run_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """How many master days each optional source matched per property, and null yearly lags."""
    return coverage_counts(daily_master_table(spark, root))


def run_period_slices(spark: SparkSession, root: str) -> DataFrame:
    """Observed days of each property in the current and prior-year slice of each period."""
    return period_slices(observed_days(spark, root), ["property_id"]).select(
        "property_id", "period", "slice", "business_date"
    )


def run_period_kpis_yoy(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, occupancy, ADR and RevPAR per property and period against a year earlier."""
    return period_kpis_yoy(run_daily_kpis(spark, root), ["property_id"])


# What some jobs above return, stated as DuckDB SQL over views named like the
# landed tables.  Tests run each statement and compare it with the Spark job.

_DAYS_WITH_ANCHOR = (
    "SELECT d.*, l.last_day FROM ({days}) d JOIN (SELECT property_id, max(business_date) AS last_day "
    "FROM ({days}) GROUP BY property_id) l ON d.property_id = l.property_id"
)

_SLICE_TESTS = [
    ("W", "current", "business_date > last_day - 7 AND business_date <= last_day"),
    ("W", "prior", "business_date > ((last_day - 7) - INTERVAL 1 YEAR)::DATE AND business_date <= (last_day - INTERVAL 1 YEAR)::DATE"),
    ("M", "current", "date_trunc('month', business_date) = date_trunc('month', last_day)"),
    ("M", "prior", "date_trunc('month', business_date) = date_trunc('month', last_day - INTERVAL 1 YEAR)"),
    ("Q", "current", "date_trunc('quarter', business_date) = date_trunc('quarter', last_day)"),
    ("Q", "prior", "date_trunc('quarter', business_date) = date_trunc('quarter', last_day - INTERVAL 1 YEAR)"),
    ("Y", "current", "year(business_date) = year(last_day)"),
    ("Y", "prior", "year(business_date) = year(last_day) - 1"),
]


def _sliced(days: str) -> str:
    anchored = _DAYS_WITH_ANCHOR.format(days=days)
    return " UNION ALL ".join(
        f"SELECT *, '{p}' AS period, '{s}' AS slice FROM ({anchored}) WHERE {test}" for p, s, test in _SLICE_TESTS
    )


PERIOD_SLICES_SQL = (
    "SELECT property_id, period, slice, business_date FROM ("
    + _sliced("SELECT DISTINCT property_id, business_date FROM room_type_stats WHERE business_date IS NOT NULL")
    + ")"
)


def _change(name: str) -> str:
    cur, pri = f"{name}_current", f"{name}_prior"
    return (
        f"CASE WHEN {pri} IS NULL THEN NULL WHEN {pri} = 0 THEN 0.0 "
        f"ELSE ({cur} - {pri}) / abs({pri}) * 100 END AS {name}_change"
    )


def _slice_mean(value: str, slice_name: str) -> str:
    v = f"CASE WHEN slice = '{slice_name}' THEN {value} END"
    return sql_parts.exact_mean(v)


_CURRENT_REVENUE = "CASE WHEN slice = 'current' THEN total_revenue END"
_PRIOR_REVENUE = "CASE WHEN slice = 'prior' THEN total_revenue END"

PERIOD_KPIS_YOY_SQL = (
    "SELECT property_id, period, revenue_current, revenue_prior, " + _change("revenue") + ", "
    "occupancy_current, occupancy_prior, " + _change("occupancy") + ", "
    "adr_current, adr_prior, " + _change("adr") + ", revpar_current, revpar_prior, " + _change("revpar")
    + " FROM (SELECT property_id, period, "
    + f"COALESCE({sql_parts.exact_sum(_CURRENT_REVENUE)}, 0) AS revenue_current, "
    + f"COALESCE({sql_parts.exact_sum(_PRIOR_REVENUE)}, 0) AS revenue_prior, "
    + f"{_slice_mean('occupancy_rate * 100', 'current')} AS occupancy_current, "
    + f"{_slice_mean('occupancy_rate * 100', 'prior')} AS occupancy_prior, "
    + f"{_slice_mean('adr', 'current')} AS adr_current, {_slice_mean('adr', 'prior')} AS adr_prior, "
    + f"{_slice_mean('revpar', 'current')} AS revpar_current, {_slice_mean('revpar', 'prior')} AS revpar_prior "
    + f"FROM ({_sliced(sql_parts.daily_kpis_select())}) GROUP BY property_id, period)"
)

DISTINCT_VALUES_SQL = (
    "SELECT column_name, value, count(*) OVER (PARTITION BY column_name)::BIGINT AS n_distinct FROM ("
    "SELECT DISTINCT 'segment' AS column_name, segment AS value FROM rate_edits WHERE segment IS NOT NULL "
    "UNION ALL SELECT DISTINCT 'rate_codes', rate_codes FROM rate_edits WHERE rate_codes IS NOT NULL)"
)

STAGE_SUMMARY_SQL = (
    "WITH b AS (SELECT property_id, count(*)::BIGINT AS booking_rows, min(arrival_date) AS first_arrival, "
    "max(arrival_date) AS last_arrival, avg(is_cancelled::INTEGER::DOUBLE) AS cancel_rate "
    f"FROM ({sql_parts.clean_bookings_select()}) GROUP BY property_id), "
    "r AS (SELECT property_id, min(rate_change) AS min_rate_change, max(rate_change) AS max_rate_change "
    f"FROM ({sql_parts.clean_rate_changes_select()}) GROUP BY property_id), "
    f"c AS (SELECT property_id, {sql_parts.exact_mean('mpi')} AS mean_mpi, {sql_parts.exact_mean('rgi')} AS mean_rgi "
    f"FROM ({sql_parts.compset_metrics(sql_parts.compset_days_select())}) GROUP BY property_id) "
    "SELECT b.property_id, booking_rows, first_arrival, last_arrival, cancel_rate, min_rate_change, max_rate_change, "
    "mean_mpi, mean_rgi FROM b LEFT JOIN r ON b.property_id = r.property_id LEFT JOIN c ON b.property_id = c.property_id"
)


def _numeric_profile_sql() -> str:
    from roomcast.sources.schemas import SCHEMAS

    parts = []
    for table in PROFILED_TABLES:
        for field in SCHEMAS[table].fields:
            kind = field.dataType.simpleString()
            if kind not in ("int", "bigint", "double"):
                continue
            v = sql_parts.nan_null(field.name) if kind == "double" else field.name
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, min({v})::DOUBLE AS min_value, "
                f"max({v})::DOUBLE AS max_value, avg({v})::DOUBLE AS mean_value FROM {table} HAVING count({v}) > 0"
            )
    return " UNION ALL ".join(parts)


PROFILE_NUMERIC_SQL = _numeric_profile_sql()


def _null_profile_sql() -> str:
    from roomcast.sources.schemas import SCHEMAS

    parts = []
    for table in PROFILED_TABLES:
        for field in SCHEMAS[table].fields:
            kind = field.dataType.simpleString()
            missing = f"{field.name} IS NULL" + (f" OR isnan({field.name})" if kind in ("double", "float") else "")
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, '{kind}' AS data_type, "
                f"count(*)::BIGINT AS row_count, count_if({missing})::BIGINT AS null_count, "
                f"CASE WHEN count(*) = 0 THEN 0.0 ELSE count_if({missing}) / count(*) * 100.0 END AS null_pct FROM {table}"
            )
    return " UNION ALL ".join(parts)


PROFILE_NULLS_SQL = _null_profile_sql()


def _date_profile_sql() -> str:
    from roomcast.operators.profiling import DATE_NAME_HINTS
    from roomcast.sources.schemas import SCHEMAS

    parts = []
    for table in PROFILED_TABLES:
        for field in SCHEMAS[table].fields:
            kind = field.dataType.simpleString()
            if kind not in ("date", "timestamp", "timestamp_ntz", "string"):
                continue
            if not any(h in field.name.lower() for h in DATE_NAME_HINTS):
                continue
            if kind == "string":
                t = sql_parts.trimmed(field.name)
                v = (
                    f"coalesce(try_strptime({t}, '%Y-%m-%d %H:%M:%S.%f'), try_strptime({t}, '%Y-%m-%d %H:%M:%S'), "
                    f"try_strptime({t}, '%Y-%m-%d'), try_strptime({t}, '%m/%d/%Y'), try_strptime({t}, '%d-%b-%Y'))"
                )
            else:
                v = f"{field.name}::TIMESTAMP"
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, min({v}) AS first_date, "
                f"max({v}) AS last_date, count({v})::BIGINT AS parsed_count FROM {table}"
            )
    return " UNION ALL ".join(parts)


PROFILE_DATES_SQL = _date_profile_sql()
