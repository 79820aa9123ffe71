"""Cancellation curves and demand on sold-out days, on rows worked out by hand or by search."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from roomcast.operators import demand


def test_cancellation_curve(spark):
    day = lambda d, h=0: dt.datetime(2025, 3, d, h)
    rows = [
        ("A", 1, day(7), None, dt.date(2025, 3, 10)),  # held from 3 days before to arrival
        ("A", 1, day(7), None, dt.date(2025, 3, 10)),  # a copy
        ("B", 1, day(7, 5), day(9), dt.date(2025, 3, 10)),  # from 2 days before, cancelled 1 day before
        ("C", 1, day(19), None, dt.date(2025, 3, 22)),  # open: 2 days before at the moment of the report
        ("D", 1, day(20), None, dt.date(2025, 3, 25)),  # made at that moment
        ("E", 1, day(1), day(25), dt.date(2025, 3, 2)),  # cancelled later: not yet known
        ("F", 1, None, None, dt.date(2025, 3, 2)),
    ]
    df = spark.createDataFrame(rows, "confirmation_number string, property_id long, created_date timestamp_ntz, cancel_date timestamp_ntz, arrival_date date")
    got = [tuple(r)[1:] for r in demand.cancellation_curve(df, "2025-03-20").orderBy("days_before").collect()]
    assert got == [(0, 2, 0, 1.0), (1, 3, 1, pytest.approx(2 / 3)), (2, 3, 0, pytest.approx(2 / 3)), (3, 2, 0, pytest.approx(2 / 3))]


def test_most_likely_normal_given_what_is_known():
    rng = np.random.default_rng(3)
    for full_share in (0.2, 0.9):
        values = rng.normal(20, 5, 400).round()
        limit = np.quantile(values, 1 - full_share)
        seen, least = values[values < limit], np.full((values >= limit).sum(), limit)

        def likelihood(mean, deviation):
            tail = math.log(math.erfc((limit - mean) / deviation / math.sqrt(2)) / 2)
            return -((seen - mean) ** 2).sum() / 2 / deviation**2 - len(seen) * math.log(deviation) + len(least) * tail

        mean, deviation = demand.censored_normal(seen, least)
        assert mean == pytest.approx(20, abs=2.5) and deviation == pytest.approx(5, abs=1.5)
        best = likelihood(mean, deviation)
        assert all(likelihood(mean + a, deviation + b) < best for a in (-1e-3, 0, 1e-3) for b in (-1e-3, 0, 1e-3) if a or b)


def test_demand_on_sold_out_days(spark):
    monday = dt.date(2025, 3, 3)
    sold = [6, 8, 7, 10, 10, 9, None]
    rows = [(1, monday + dt.timedelta(weeks=i), "KING", 11, 1, n) for i, n in enumerate(sold)]
    rows += [rows[3], (1, monday, "QUEEN", 5, 0, 5), (1, monday + dt.timedelta(weeks=1), "QUEEN", 5, 0, 4)]
    df = spark.createDataFrame(rows, "property_id long, business_date date, room_type string, total_physical_rooms_by_room_type long, ooo_rooms long, room_nights long")
    got = {(r.room_type, r.business_date): (r.is_sold_out, r.demand) for r in demand.unconstrained_demand(df).collect()}
    assert len(got) == 8
    kings = [got["KING", monday + dt.timedelta(weeks=i)] for i in range(6)]
    assert [d for full, d in kings if not full] == [6, 8, 7, 9]
    assert kings[3] == kings[4] and 10 < kings[3][1] < 13
    assert got["QUEEN", monday] == (True, None)
