"""Guest-survey reports: from half-year HTML cross-tabs to weekly scores per property.

Each report is a table with a blank first header, ``Week of M/ D`` columns, Total
and Benchmark, section-header rows and one row per metric.  The steps below turn
it into one score per property, week and metric, then into six score columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.functions import parse_plain_number, strip_text
from roomcast.operators.temporal import asof_join
from roomcast.sources.html import table_rows

# Survey metrics carried into the daily table (exact, case-sensitive after
# stripping) and the column each becomes.
KEPT_METRICS = {
    "Sample Size": "survey_sample_size",
    "Overall Satisfaction": "survey_overall_satisfaction",
    "Likelihood to Recommend": "survey_likelihood_to_recommend",
    "Likelihood to Return": "survey_likelihood_to_return",
    "Value for Price": "survey_value_for_price",
    "Hotel Cleanliness": "survey_hotel_cleanliness",
}
SURVEY_COLUMNS = list(KEPT_METRICS.values())

WEEK_PREFIX = "Week of"
_WEEK_LABEL = r"^Week of\s*(\d{1,2})\s*/\s*(\d{1,2})\s*$"

REPORT_KEYS = ["report_id", "property_id", "base_year", "is_h2"]


def body_rows(survey_reports: DataFrame) -> DataFrame:
    """Every body row of every report: keys, header cells, ``row_pos`` and cells."""
    return table_rows(survey_reports, "html", keep=REPORT_KEYS)


def _is_section_header(cells: F.Column) -> F.Column:
    """First two cells equal after trimming; two missing cells count as equal."""
    return strip_text(F.get(cells, 0)).eqNullSafe(strip_text(F.get(cells, 1)))


def drop_section_headers(rows: DataFrame) -> DataFrame:
    """Body rows without the section headers (``Scores | Scores | ...``, blank rows)."""
    return rows.filter(~_is_section_header(F.col("cells")))


def section_free_rows(survey_reports: DataFrame) -> DataFrame:
    """Kept body rows as a report: id, position, trimmed first cell and cell count."""
    kept = drop_section_headers(body_rows(survey_reports))
    return kept.select(
        "report_id",
        "row_pos",
        strip_text(F.get("cells", 0)).alias("first_cell"),
        F.size("cells").cast("int").alias("cell_count"),
    )


def week_columns(rows: DataFrame) -> DataFrame:
    """Long form: one row per kept body row and ``Week of`` column, nulls kept.

    The header travels with each row, so the unpivot is a per-row ``posexplode``
    of ``(header, cell)`` pairs; no join is needed.  ``col_pos`` is the column index.
    """
    kept = drop_section_headers(rows)
    pairs = F.arrays_zip(F.col("header").alias("label"), F.col("cells").alias("cell"))
    exploded = kept.select(
        *REPORT_KEYS,
        "row_pos",
        strip_text(F.get("cells", 0)).alias("metric"),
        F.posexplode(pairs).alias("col_pos", "_pair"),
    )
    return exploded.filter(F.col("_pair.label").startswith(WEEK_PREFIX)).select(
        *REPORT_KEYS,
        "row_pos",
        F.col("col_pos").cast("int"),
        F.col("_pair.label").alias("week_label"),
        "metric",
        parse_plain_number(F.col("_pair.cell")).alias("score"),
    )


def week_start(label: F.Column, base_year: F.Column, is_h2: F.Column) -> F.Column:
    """Date of a ``Week of M/ D`` label.

    The year is the report's base year, except in a first-half report where months
    July to December belong to the year before.  A label that does not match or
    names an impossible day (2/30) gives null.
    """
    month = F.regexp_extract(label, _WEEK_LABEL, 1)
    day = F.regexp_extract(label, _WEEK_LABEL, 2)
    year = base_year - F.when(~is_h2 & (month.cast("int") >= 7), 1).otherwise(0)
    text = F.concat_ws("-", year.cast("string"), month, day)
    return F.when(label.rlike(_WEEK_LABEL), F.try_to_date(text, "y-M-d"))


def parse_week_labels(rows: DataFrame) -> DataFrame:
    """Week-start date of each distinct ``Week of`` header label per report."""
    headers = rows.select(*REPORT_KEYS, F.explode("header").alias("week_label")).filter(
        F.col("week_label").startswith(WEEK_PREFIX)
    )
    return headers.select(
        "report_id", "week_label", week_start(F.col("week_label"), F.col("base_year"), F.col("is_h2")).alias("week_date")
    ).distinct()


def dated_scores(rows: DataFrame) -> DataFrame:
    """Long scores with their week-start date; cells of undatable weeks dropped."""
    long = week_columns(rows)
    dated = long.withColumn("week_date", week_start(F.col("week_label"), F.col("base_year"), F.col("is_h2")))
    return dated.filter(F.col("week_date").isNotNull())


def dedup_keep_first(scores: DataFrame) -> DataFrame:
    """One score per property, week and metric: first by report, row, then column.

    A null that comes first beats a later number.  A grouped ``min`` over the order
    struct does this with map-side partial aggregation, so overlapping halves and
    re-sent reports never gather in one task.
    """
    first = F.min(F.struct("report_id", "row_pos", "col_pos", "score")).alias("_first")
    return scores.groupBy("property_id", "week_date", "metric").agg(first).select(
        "property_id", "week_date", "metric", F.col("_first.score").alias("score")
    )


def clean_surveys(survey_reports: DataFrame) -> DataFrame:
    """Survey HTML reports to one score per property, week and metric."""
    return dedup_keep_first(dated_scores(body_rows(survey_reports)))


def select_metrics(clean: DataFrame) -> DataFrame:
    """Rows of the six kept metrics, relabelled to their column names."""
    labels = F.create_map(*[F.lit(x) for kv in KEPT_METRICS.items() for x in kv])
    return clean.filter(F.col("metric").isin(list(KEPT_METRICS))).select(
        "property_id", "week_date", F.try_element_at(labels, F.col("metric")).alias("metric"), "score"
    )


def pivot_metrics(selected: DataFrame) -> DataFrame:
    """One row per property and week, one column per kept metric (mean of its scores).

    The six columns always exist.  Weeks without any score are removed, so an
    as-of lookup falls back to the week before.
    """
    cols = [F.avg(F.when(F.col("metric") == F.lit(c), F.col("score"))).alias(c) for c in SURVEY_COLUMNS]
    wide = selected.groupBy("property_id", "week_date").agg(*cols)
    any_score = F.lit(False)
    for c in SURVEY_COLUMNS:
        any_score = any_score | F.col(c).isNotNull()
    return wide.filter(any_score)


def metric_summary(clean: DataFrame) -> DataFrame:
    """Mean score and number of scored weeks per property and kept metric."""
    return (
        clean.filter(F.col("metric").isin(list(KEPT_METRICS)))
        .groupBy("property_id", "metric")
        .agg(F.avg("score").alias("mean_score"), F.count("score").cast("bigint").alias("scored_weeks"))
    )


def asof_weekly_scores(days: DataFrame, weekly: DataFrame) -> DataFrame:
    """Each property day with the whole row of the latest scored week starting on or before it."""
    return asof_join(
        days,
        weekly,
        by=["property_id"],
        left_on="business_date",
        right_on="week_date",
        value_cols=SURVEY_COLUMNS,
        inclusive=True,
    )
