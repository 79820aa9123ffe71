"""Guest-survey reports: HTML cells, section headers, week labels, first-wins and the as-of lookup."""

from __future__ import annotations

import datetime as dt

import pytest

from roomcast.operators import surveys

D = dt.date


def _report(header: list[str], rows: list[list[str]]) -> str:
    """A report table as the survey export writes it (made up for the test)."""
    head = "".join(f"<th>{h}</th>" for h in header)
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return f"<html><body><table class='x'><tr>{head}</tr>{body}</table></body></html>"


HEADER_H1 = ["", "Week of 12/ 31", "Week of 1/ 7", "Week of 2/ 30", "Total", "Benchmark"]
ROWS_H1 = [
    ["Scores", "Scores", "Scores", "Scores", "Scores", "Scores"],
    ["", "", "", "", "", ""],
    [" Overall Satisfaction\t", "8.5", "-", "7", "8.1", "8.0"],
    ["Sample Size", "12", "", "3", "15", "n/a"],
    ["Value for Price", "1,200", "7.25", "6", "7", "7"],
    ["overall satisfaction", "1", "2", "3", "4", "5"],
]
# A second-half report of the same property whose first week overlaps the first report.
HEADER_H2 = ["", "Week of 12/ 31", "Week of 7/ 1", "Total"]
ROWS_H2 = [
    ["Overall Satisfaction", "9.9", "9.0", "9.5"],
    ["Hotel Cleanliness", "8", "&nbsp;8.5 ", "8"],
]


@pytest.fixture(scope="module")
def reports(spark):
    rows = [
        (11, 7, 2024, False, "h1.xls", _report(HEADER_H1, ROWS_H1)),
        (12, 7, 2023, True, "h2.xls", _report(HEADER_H2, ROWS_H2)),
    ]
    return spark.createDataFrame(
        rows, "report_id bigint, property_id bigint, base_year int, is_h2 boolean, file_name string, html string"
    )


def test_section_headers_and_blank_rows_are_dropped(reports):
    kept = surveys.section_free_rows(reports).filter("report_id = 11").orderBy("row_pos").collect()
    assert [(r.row_pos, r.first_cell, r.cell_count) for r in kept] == [
        (2, "Overall Satisfaction", 6),
        (3, "Sample Size", 6),
        (4, "Value for Price", 6),
        (5, "overall satisfaction", 6),
    ]


def test_unpivot_keeps_null_scores_and_skips_total_columns(reports):
    long = surveys.week_columns(surveys.body_rows(reports)).filter("report_id = 11 and row_pos = 3").collect()
    assert sorted((r.week_label, r.metric, r.score) for r in long) == [
        ("Week of 1/ 7", "Sample Size", None),
        ("Week of 12/ 31", "Sample Size", 12.0),
        ("Week of 2/ 30", "Sample Size", 3.0),
    ]
    prices = surveys.week_columns(surveys.body_rows(reports)).filter("row_pos = 4 and report_id = 11").collect()
    # Thousands separators are not numbers.
    assert {r.week_label: r.score for r in prices} == {"Week of 12/ 31": None, "Week of 1/ 7": 7.25, "Week of 2/ 30": 6.0}


def test_week_labels_use_base_year_and_half(reports):
    labels = {(r.report_id, r.week_label): r.week_date for r in surveys.parse_week_labels(surveys.body_rows(reports)).collect()}
    assert labels == {
        (11, "Week of 12/ 31"): D(2023, 12, 31),
        (11, "Week of 1/ 7"): D(2024, 1, 7),
        (11, "Week of 2/ 30"): None,
        (12, "Week of 12/ 31"): D(2023, 12, 31),
        (12, "Week of 7/ 1"): D(2023, 7, 1),
    }


def test_first_report_wins_even_with_null(reports):
    clean = {(r.week_date, r.metric): r.score for r in surveys.clean_surveys(reports).collect()}
    # Week of 12/31/2023 is in both reports; report 11 comes first.
    assert clean[(D(2023, 12, 31), "Overall Satisfaction")] == 8.5
    # A first null beats a later number.
    assert clean[(D(2024, 1, 7), "Overall Satisfaction")] is None
    # Metric names keep their case; the impossible week gives no rows.
    assert clean[(D(2023, 12, 31), "overall satisfaction")] == 1.0
    assert all(week is not None for week, _ in clean)
    assert clean[(D(2023, 7, 1), "Hotel Cleanliness")] == 8.5
    assert len(clean) == len(set(clean))


def test_pivot_and_asof_lookup(spark, reports):
    weekly = surveys.pivot_metrics(surveys.select_metrics(surveys.clean_surveys(reports)))
    by_week = {r.week_date: r for r in weekly.collect()}
    assert set(by_week) == {D(2023, 7, 1), D(2023, 12, 31), D(2024, 1, 7)}
    assert by_week[D(2023, 12, 31)].survey_overall_satisfaction == 8.5
    assert by_week[D(2023, 12, 31)].survey_sample_size == 12.0
    assert by_week[D(2024, 1, 7)].survey_value_for_price == 7.25
    assert by_week[D(2024, 1, 7)].survey_overall_satisfaction is None

    days = spark.createDataFrame(
        [(7, D(2023, 6, 30)), (7, D(2023, 12, 31)), (7, D(2024, 1, 6)), (7, D(2024, 1, 9)), (8, D(2024, 1, 9))],
        "property_id bigint, business_date date",
    )
    got = {(r.property_id, r.business_date): r for r in surveys.asof_weekly_scores(days, weekly).collect()}
    assert got[(7, D(2023, 6, 30))].survey_overall_satisfaction is None
    assert got[(7, D(2023, 12, 31))].survey_overall_satisfaction == 8.5
    assert got[(7, D(2024, 1, 6))].survey_sample_size == 12.0
    # The whole row of the 1/7 week is taken, its null included.
    assert got[(7, D(2024, 1, 9))].survey_overall_satisfaction is None
    assert got[(7, D(2024, 1, 9))].survey_value_for_price == 7.25
    assert got[(8, D(2024, 1, 9))].survey_value_for_price is None


def test_metric_summary_counts_scored_weeks(reports):
    summary = {r.metric: (r.mean_score, r.scored_weeks) for r in surveys.metric_summary(surveys.clean_surveys(reports)).collect()}
    assert summary["Overall Satisfaction"] == (pytest.approx((8.5 + 9.0) / 2), 2)
    assert "overall satisfaction" not in summary
