"""Revenue reports on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from roomcast.operators import revenue

D, T = dt.date, dt.datetime
BOOKINGS = (
    "confirmation_number string, property_id bigint, created_date timestamp_ntz, cancel_date string, "
    "arrival_date date, departure_date date, booked_rate double"
)


def test_pace_vs_last_year(spark):
    rows = [
        ("a", 1, T(2025, 1, 31, 23), None, D(2025, 3, 30), D(2025, 4, 2), 100.0),  # 2 nights in March, 1 in April
        ("a", 1, T(2025, 1, 31, 23), None, D(2025, 3, 30), D(2025, 4, 2), 100.0),  # exported again
        ("b", 1, T(2024, 2, 1), "2024-03-01 00:00:00", D(2024, 3, 5), D(2024, 3, 6), 80.0),  # not yet made on 1 February
        ("c", 1, T(2024, 1, 1), "2024-02-29 23:59:59.5", D(2024, 3, 5), D(2024, 3, 6), float("nan")),
        ("d", 1, T(2025, 1, 1), "00/00/0000", D(2025, 1, 5), D(2025, 1, 5), 50.0),  # no night
        ("e", 1, None, None, D(2025, 1, 5), D(2025, 1, 7), 50.0),
    ]
    got = revenue.pace_vs_last_year(spark.createDataFrame(rows, BOOKINGS), 2025)
    feb, mar, apr = D(2025, 2, 1), D(2025, 3, 1), D(2025, 4, 1)
    assert sorted(tuple(r)[1:] for r in got.collect()) == [
        (feb, mar, 2, 1, 100.0, 200.0, 0.0, 0.0),
        (feb, apr, 1, 0, 0.0, 100.0, 0.0, 0.0),
        (mar, mar, 2, 1, 100.0, 200.0, 80.0, 150.0),
        (mar, apr, 1, 0, 0.0, 100.0, 0.0, 0.0),
        (apr, apr, 1, 0, 0.0, 100.0, 0.0, 0.0),
    ]


def test_rate_change_response(spark):
    made = [(1, T(2025, 5, 1, 12), 90.0), (1, T(2025, 5, 8, 11), 110.0), (1, T(2025, 5, 8, 12), float("nan")),
            (1, T(2025, 5, 15, 12), 500.0), (1, T(2025, 5, 1, 11), 500.0), (2, T(2025, 5, 8, 11), 70.0)]
    rows = [(str(i), p, at, None, None, D(2025, 6, 1), rate) for i, (p, at, rate) in enumerate(made)]
    edits = [(1, 1, T(2025, 5, 8, 12), 5.0), (2, 1, T(2025, 5, 8, 12), -5.0), (3, 3, T(2025, 5, 8, 12), 1.0), (4, 1, None, 1.0)]
    changes = spark.createDataFrame(edits, "edit_id bigint, property_id bigint, modified_date timestamp_ntz, rate_change double")
    got = revenue.rate_change_response(changes, spark.createDataFrame([*rows, rows[0]], BOOKINGS)).collect()
    assert {r.edit_id: tuple(r)[4:] for r in got} == {1: (2, 1, 100.0, None), 2: (2, 1, 100.0, None), 3: (0, 0, None, None)}


def test_demand_drivers(spark):
    days = [  # Mondays of May 2025, and one of June
        (1, D(2025, 5, 5), 0.5, 100.0, 50.0, False), (1, D(2025, 5, 12), 0.7, None, 70.0, False),
        (1, D(2025, 5, 19), 0.9, 130.0, 117.0, True), (1, D(2025, 5, 26), 0.1, 1.0, 0.1, None),
        (1, D(2025, 6, 2), 0.2, 10.0, 2.0, True),
    ]
    df = spark.createDataFrame(days, "property_id bigint, business_date date, occupancy_rate double, adr double, revpar double, rain boolean")
    assert [tuple(r) for r in revenue.demand_drivers(df, ["rain"]).collect()] == [(1, "rain", 2, 1, 0.3, 30.0, 57.0)]


def test_source_reconciliation(spark):
    day = D(2025, 5, 5)
    types = spark.createDataFrame(
        [(1, day, "K", 3, 300.0), (1, day, "K", 3, 300.0), (1, day, "Q", None, float("nan"))],
        "property_id bigint, business_date date, room_type string, room_nights bigint, room_revenue double")
    segments = spark.createDataFrame(
        [(1, day, "source", "Web", 4, 310.5)],
        "property_id bigint, business_date date, dimension string, code_description string, room_nights bigint, room_revenue double")
    stays = spark.createDataFrame(
        [(1, day, 9999.0, 1), (1, day, 120.0, 2), (1, day, 120.0, 2), (1, D(2025, 5, 6), 80.0, 3)],
        "property_id bigint, stay_date date, rate double, row_number bigint")
    got = {r.business_date.day: tuple(r)[2:] for r in revenue.source_reconciliation(types, segments, stays).collect()}
    assert got == {
        5: (3, 4, None, 2, 300.0, 310.5, None, 120.0, 2, 190.5),
        6: (None, None, None, 1, None, None, None, 80.0, None, None),
    }
