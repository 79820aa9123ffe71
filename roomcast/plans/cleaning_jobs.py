"""Cleaning jobs: landed exports to typed, written stage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomcast.operators import cleaning, compset, segments, surveys
from roomcast.operators.bookings import CURVE_DAYS_BEFORE, booking_pace, confirmed_bookings, pickup_curve, rooms_on_books
from roomcast.plans.daily_jobs import STUDY_END, STUDY_START
from roomcast.plans import sql_parts
from roomcast.plans.stages import write_stage
from roomcast.sources.tables import read_table


def run_clean_stay_nights(spark: SparkSession, root: str) -> DataFrame:
    """Typed stay-night table with missing rates nulled; written as a stage table."""
    clean = cleaning.clean_stay_nights(read_table(spark, root, "stay_nights"))
    return write_stage(spark, root, "stay_nights", clean)


def run_null_sentinels(spark: SparkSession, root: str) -> DataFrame:
    """Stay-night rates with the 9999 sentinel turned into null."""
    return cleaning.null_sentinels(read_table(spark, root, "stay_nights"))


def run_clean_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Typed reservations with parsed cancellation and the cancelled flag; written."""
    clean = cleaning.clean_bookings(read_table(spark, root, "bookings"))
    return write_stage(spark, root, "bookings", clean)


def run_clean_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Typed room-type statistics (``adr``), plus by-source and by-market tables, all written."""
    segments = read_table(spark, root, "segment_stats")
    write_stage(spark, root, "source_stats", cleaning.segment_table(segments, "source"))
    write_stage(spark, root, "market_stats", cleaning.segment_table(segments, "market"))
    rooms = cleaning.clean_room_type_stats(read_table(spark, root, "room_type_stats"))
    return write_stage(spark, root, "room_type_stats", rooms)


def run_clean_rate_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rate-change log with numeric rates and deltas, empty rows removed; written."""
    clean = cleaning.clean_rate_changes(read_table(spark, root, "rate_edits"))
    return write_stage(spark, root, "rate_changes", clean)


def run_rate_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Change between new and old rate for each rate edit."""
    return cleaning.rate_deltas(read_table(spark, root, "rate_edits"))


def run_confirmed_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Bookings that count for pace, with their lead time."""
    clean = cleaning.clean_bookings(read_table(spark, root, "bookings"))
    return confirmed_bookings(clean, STUDY_START, STUDY_END)


def run_booking_pace(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed reservations per arrival day by minimum lead time."""
    return booking_pace(run_confirmed_bookings(spark, root))


def run_occupancy_pickup_curve(spark: SparkSession, root: str) -> DataFrame:
    """Reservations and room nights on the books by days before arrival, per property and arrival day."""
    clean = cleaning.clean_bookings(read_table(spark, root, "bookings"))
    return pickup_curve(clean, STUDY_START, STUDY_END)


def run_segment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Monthly room nights, revenue, ADR and shares per booking source and market segment."""
    return segments.segment_mix(read_table(spark, root, "segment_stats"))


def run_rooms_on_books(spark: SparkSession, root: str) -> DataFrame:
    """Stay-night rows on the books and their mean rate per property and night."""
    return rooms_on_books(read_table(spark, root, "stay_nights"))


# Comp set ------------------------------------------------------------------


def _compset_input(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "compset_reports", input_order=True)


def run_compset_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Own and comp-set occupancy, ADR and RevPAR per reported day."""
    return compset.compset_kpis(read_table(spark, root, "compset_reports"))


def run_market_indices(spark: SparkSession, root: str) -> DataFrame:
    """MPI, ARI and RGI per property and reported day."""
    return compset.market_indices(read_table(spark, root, "compset_reports"))


def run_backfill_from_next_year(spark: SparkSession, root: str) -> DataFrame:
    """Rows added for each property's leading comp-set gap."""
    days = compset.reported_days(_compset_input(spark, root))
    return compset.backfill_from_next_year(days, STUDY_START)


def run_clean_compset(spark: SparkSession, root: str) -> DataFrame:
    """Daily comp-set benchmark with KPIs, indices and the leading gap filled; written."""
    clean = compset.clean_compset(_compset_input(spark, root), STUDY_START)
    return write_stage(spark, root, "compset", clean)


# Guest surveys -------------------------------------------------------------


def _survey_rows(spark: SparkSession, root: str) -> DataFrame:
    return surveys.body_rows(read_table(spark, root, "survey_reports"))


def run_drop_section_headers(spark: SparkSession, root: str) -> DataFrame:
    """Body rows of each survey table without section-header rows."""
    return surveys.section_free_rows(read_table(spark, root, "survey_reports"))


def run_unpivot_weeks(spark: SparkSession, root: str) -> DataFrame:
    """One row per survey metric row and week column, nulls kept."""
    return surveys.week_columns(_survey_rows(spark, root)).select(
        "report_id", "row_pos", "week_label", "metric", "score"
    )


def run_parse_week_label(spark: SparkSession, root: str) -> DataFrame:
    """Week-start date of each week label per report."""
    return surveys.parse_week_labels(_survey_rows(spark, root))


def run_dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """One survey score per property, week and metric, first report and column winning."""
    return surveys.dedup_keep_first(surveys.dated_scores(_survey_rows(spark, root)))


def run_clean_surveys(spark: SparkSession, root: str) -> DataFrame:
    """Survey reports to one score per property, week and metric; written."""
    clean = surveys.clean_surveys(read_table(spark, root, "survey_reports"))
    return write_stage(spark, root, "surveys", clean)


def run_select_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Survey rows of the six kept metrics, relabelled."""
    return surveys.select_metrics(surveys.clean_surveys(read_table(spark, root, "survey_reports")))


def run_pivot_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One row per property and scored week with six metric columns."""
    return surveys.pivot_metrics(run_select_metrics(spark, root))


def run_metric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean score and scored weeks per property and kept metric."""
    return surveys.metric_summary(surveys.clean_surveys(read_table(spark, root, "survey_reports")))



# What the jobs above return, stated as DuckDB SQL over views named like the
# landed tables.  Tests run each statement and compare it with the Spark job.

NULL_SENTINELS_SQL = (
    "SELECT property_id, confirmation_number, stay_date, row_number, "
    f"{sql_parts.no_sentinel('rate')} AS rate FROM stay_nights"
)

CLEAN_STAY_NIGHTS_SQL = (
    f"SELECT property_id, confirmation_number, stay_date, {sql_parts.no_sentinel('rate')} AS rate, room_type, "
    "rate_code_description, market_code_description, source_code_description, extract_file, row_number "
    "FROM stay_nights WHERE NOT (confirmation_number IS NULL AND stay_date IS NULL "
    "AND (rate IS NULL OR isnan(rate)) AND room_type IS NULL AND rate_code_description IS NULL "
    "AND market_code_description IS NULL AND source_code_description IS NULL)"
)

CLEAN_BOOKINGS_SQL = sql_parts.clean_bookings_select()

CONFIRMED_BOOKINGS_SQL = (
    "SELECT confirmation_number, property_id, created_date, arrival_date, "
    "floor(date_diff('second', created_date, arrival_date::TIMESTAMP) / 86400.0)::INTEGER AS lead_days "
    f"FROM ({CLEAN_BOOKINGS_SQL}) WHERE NOT is_cancelled AND created_date IS NOT NULL "
    f"AND arrival_date IS NOT NULL AND arrival_date BETWEEN DATE '{STUDY_START}' AND DATE '{STUDY_END}'"
)

BOOKING_PACE_SQL = (
    "SELECT property_id, arrival_date, "
    + ", ".join(f"count_if(lead_days >= {n})::BIGINT AS pickup_{n}d" for n in (7, 14, 21, 30, 60))
    + f" FROM ({CONFIRMED_BOOKINGS_SQL}) GROUP BY property_id, arrival_date"
)

ROOMS_ON_BOOKS_SQL = (
    "SELECT property_id, stay_date, count(confirmation_number)::BIGINT AS total_rooms_on_books, "
    f"{sql_parts.half_even_mean(sql_parts.scaled_sum('r'), 'count(r)', 2)} AS avg_booked_rate "
    f"FROM (SELECT *, {sql_parts.no_sentinel('rate')} AS r FROM stay_nights) GROUP BY property_id, stay_date"
)

CLEAN_DAILY_STATS_SQL = (
    "SELECT property_id, business_date, room_type, total_physical_rooms_by_room_type, ooo_rooms, cancelled_rooms, "
    "day_use_rooms, no_show_rooms, deduct_individual_rooms, deduct_group_rooms, room_nights, "
    + ", ".join(f"{sql_parts.nan_null(c)} AS {c}" for c in ("room_revenue", "food_revenue", "other_revenue", "total_revenue"))
    + f", {sql_parts.nan_null('average_rate')} AS adr FROM room_type_stats"
)

CLEAN_RATE_CHANGES_SQL = sql_parts.clean_rate_changes_select()

RATE_DELTAS_SQL = (
    f"SELECT edit_id, {sql_parts.plain_number('new_rate')} AS new_rate, {sql_parts.plain_number('old_rate')} AS old_rate, "
    f"{sql_parts.plain_number('new_rate')} - {sql_parts.plain_number('old_rate')} AS rate_change FROM rate_edits"
)

COMPSET_KPIS_SQL = (
    "SELECT property_id, business_date, str_occ, str_adr, str_revpar, comp_occ, comp_adr, comp_revpar FROM ("
    + sql_parts.compset_metrics(f"SELECT property_id, {sql_parts.period_date('period')} AS business_date, * EXCLUDE (property_id) FROM compset_reports")
    + ")"
)

MARKET_INDICES_SQL = (
    "SELECT property_id, business_date, mpi, ari, rgi FROM ("
    + sql_parts.compset_metrics(f"SELECT property_id, {sql_parts.period_date('period')} AS business_date, * EXCLUDE (property_id) FROM compset_reports")
    + ")"
)

BACKFILL_FROM_NEXT_YEAR_SQL = sql_parts.backfill_select(STUDY_START)

CLEAN_COMPSET_SQL = (
    "SELECT property_id, business_date, demand, supply, revenue, comp_set_demand, comp_set_supply, comp_set_revenue, "
    "str_occ, str_adr, str_revpar, comp_occ, comp_adr, comp_revpar, mpi, ari, rgi FROM ("
    + sql_parts.clean_compset_select(STUDY_START)
    + ")"
)

# The curve is stated per threshold with a plain aggregate over the confirmed rows.
OCCUPANCY_PICKUP_CURVE_SQL = (
    "WITH c AS (SELECT property_id, arrival_date, "
    "floor(date_diff('second', created_date, arrival_date::TIMESTAMP) / 86400.0) AS lead_days, "
    "greatest(date_diff('day', arrival_date, departure_date), 0) AS nights "
    f"FROM ({CLEAN_BOOKINGS_SQL}) WHERE NOT is_cancelled AND created_date IS NOT NULL "
    f"AND arrival_date IS NOT NULL AND arrival_date BETWEEN DATE '{STUDY_START}' AND DATE '{STUDY_END}' "
    "QUALIFY row_number() OVER (PARTITION BY confirmation_number) = 1), "
    "f AS (SELECT property_id, arrival_date, count(*)::BIGINT AS final_reservations, "
    "coalesce(sum(nights), 0)::BIGINT AS final_room_nights FROM c GROUP BY ALL), "
    "t AS (SELECT unnest([" + ", ".join(str(d) for d in CURVE_DAYS_BEFORE) + "]) AS days_before), "
    "p AS (SELECT f.*, t.days_before::INTEGER AS days_before FROM f, t), "
    "n AS (SELECT p.property_id, p.arrival_date, p.days_before, count(c.lead_days)::BIGINT AS reservations, "
    "coalesce(sum(c.nights), 0)::BIGINT AS room_nights, any_value(p.final_reservations) AS final_reservations, "
    "any_value(p.final_room_nights) AS final_room_nights FROM p LEFT JOIN c ON c.property_id = p.property_id "
    "AND c.arrival_date = p.arrival_date AND c.lead_days >= p.days_before GROUP BY ALL) "
    "SELECT property_id, arrival_date, days_before, reservations, room_nights, final_reservations, final_room_nights, "
    "round_even(room_nights / nullif(final_room_nights, 0), 4) AS share_of_final_nights FROM n"
)

SEGMENT_MIX_SQL = (
    "WITH m AS (SELECT property_id, date_trunc('month', business_date)::DATE AS month, dimension, "
    f"{sql_parts.trimmed('code_description')} AS code, coalesce(sum(room_nights), 0)::BIGINT AS room_nights, "
    f"coalesce({sql_parts.exact_sum(sql_parts.nan_null('room_revenue'))}, 0) AS room_revenue "
    "FROM segment_stats WHERE business_date IS NOT NULL GROUP BY ALL) "
    "SELECT property_id, month, dimension, code, room_nights, round_even(room_revenue, 2) AS room_revenue, "
    "round_even(room_revenue / nullif(room_nights, 0), 2) AS adr, "
    "round_even(room_nights / nullif(sum(room_nights) OVER w, 0), 4) AS nights_share, "
    "round_even(room_revenue / nullif(sum(room_revenue) OVER w, 0), 4) AS revenue_share "
    "FROM m WINDOW w AS (PARTITION BY property_id, month, dimension)"
)

DROP_SECTION_HEADERS_SQL = (
    f"SELECT report_id, row_pos, {sql_parts.trimmed('cells[1]')} AS first_cell, len(cells)::INTEGER AS cell_count "
    f"FROM ({sql_parts.survey_kept_rows_select()})"
)

UNPIVOT_WEEKS_SQL = f"SELECT report_id, row_pos, week_label, metric, score FROM ({sql_parts.survey_long_select()})"

PARSE_WEEK_LABEL_SQL = (
    f"SELECT DISTINCT report_id, h AS week_label, {sql_parts.week_start('h', 'base_year', 'is_h2')} AS week_date "
    f"FROM (SELECT report_id, base_year, is_h2, unnest(header) AS h FROM ({sql_parts.survey_body_rows_select()})) "
    "WHERE starts_with(h, 'Week of')"
)

CLEAN_SURVEYS_SQL = sql_parts.clean_surveys_select()

DEDUP_KEEP_FIRST_SQL = CLEAN_SURVEYS_SQL

SELECT_METRICS_SQL = (
    "SELECT property_id, week_date, CASE metric "
    + " ".join(f"WHEN '{m}' THEN '{c}'" for m, c in surveys.KEPT_METRICS.items())
    + f" END AS metric, score FROM ({CLEAN_SURVEYS_SQL}) WHERE metric IN ("
    + ", ".join(f"'{m}'" for m in surveys.KEPT_METRICS)
    + ")"
)

PIVOT_METRICS_SQL = (
    "SELECT * FROM (SELECT property_id, week_date, "
    + ", ".join(f"avg(CASE WHEN metric = '{c}' THEN score END) AS {c}" for c in surveys.SURVEY_COLUMNS)
    + f" FROM ({SELECT_METRICS_SQL}) GROUP BY property_id, week_date) WHERE "
    + " OR ".join(f"{c} IS NOT NULL" for c in surveys.SURVEY_COLUMNS)
)

METRIC_SUMMARY_SQL = (
    "SELECT property_id, metric, avg(score) AS mean_score, count(score)::BIGINT AS scored_weeks "
    f"FROM ({CLEAN_SURVEYS_SQL}) WHERE metric IN ("
    + ", ".join(f"'{m}'" for m in surveys.KEPT_METRICS)
    + ") GROUP BY property_id, metric"
)
