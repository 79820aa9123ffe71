"""Booking pace and the pickup curve on hand-built reservations."""

from __future__ import annotations

import datetime as dt

from roomcast.operators.bookings import pickup_curve
from roomcast.operators.segments import segment_mix

D, T = dt.date, dt.datetime


def test_pickup_curve_by_days_before(spark):
    rows = [
        # confirmation, property, created, arrival, departure, cancelled
        ("a", 1, T(2024, 1, 1, 9), D(2024, 1, 31), D(2024, 2, 3), False),   # 29 days ahead, 3 nights
        ("a", 1, T(2024, 1, 1, 9), D(2024, 1, 31), D(2024, 2, 3), False),   # the same reservation exported again
        ("b", 1, T(2024, 1, 24, 23), D(2024, 1, 31), D(2024, 2, 1), False),  # 6 days ahead, 1 night
        ("c", 1, T(2024, 1, 31, 8), D(2024, 1, 31), D(2024, 1, 31), False),  # created after arrival midnight, day use
        ("d", 1, T(2024, 1, 2), D(2024, 1, 31), D(2024, 2, 5), True),        # cancelled
        ("e", 1, None, D(2024, 1, 31), D(2024, 2, 2), False),                # undated
        ("f", 1, T(2023, 1, 2), D(2023, 12, 31), D(2024, 1, 2), False),      # outside the window
    ]
    clean = spark.createDataFrame(
        rows, "confirmation_number string, property_id bigint, created_date timestamp, arrival_date date, "
        "departure_date date, is_cancelled boolean",
    )
    curve = {r.days_before: r for r in pickup_curve(clean, "2024-01-01", "2025-12-31").collect()}
    assert {d: (r.reservations, r.room_nights) for d, r in curve.items()} == {
        0: (2, 4), 1: (2, 4), 3: (2, 4), 7: (1, 3), 14: (1, 3), 21: (1, 3), 30: (0, 0), 45: (0, 0), 60: (0, 0), 90: (0, 0)
    }
    assert {(r.final_reservations, r.final_room_nights) for r in curve.values()} == {(3, 4)}
    assert curve[7].share_of_final_nights == 0.75


def test_segment_mix_pools_padded_codes(spark):
    rows = [
        (1, D(2024, 3, 1), "source", "Web", 10, 1000.0),
        (1, D(2024, 3, 2), "source", "Web  ", 5, 600.0),
        (1, D(2024, 3, 2), "source", "Phone", 5, float("nan")),
        (1, D(2024, 3, 2), "market", "Group", 0, 0.0),
        (1, D(2024, 4, 1), "source", "Web", 0, 0.0),
    ]
    stats = spark.createDataFrame(
        rows, "property_id bigint, business_date date, dimension string, code_description string, "
        "room_nights bigint, room_revenue double",
    )
    got = {(r.month, r.dimension, r.code): r for r in segment_mix(stats).collect()}
    web = got[(D(2024, 3, 1), "source", "Web")]
    assert (web.room_nights, web.room_revenue, web.adr, web.nights_share, web.revenue_share) == (15, 1600.0, 106.67, 0.75, 1.0)
    phone = got[(D(2024, 3, 1), "source", "Phone")]
    assert (phone.room_revenue, phone.adr, phone.nights_share) == (0.0, 0.0, 0.25)
    group = got[(D(2024, 3, 1), "market", "Group")]
    assert (group.adr, group.nights_share, group.revenue_share) == (None, None, None)
    assert got[(D(2024, 4, 1), "source", "Web")].nights_share is None
