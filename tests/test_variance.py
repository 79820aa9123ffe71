"""Changes against last year on hand-worked rows, and joint effects against a plain least-squares solution."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from roomcast.operators import joint_drivers, variance

D = dt.date


def test_revenue_variance(spark):
    rows = [
        (1, D(2024, 5, 1), "K", 10, 1000.0), (1, D(2024, 5, 2), "Q", 10, 500.0),
        (1, D(2025, 5, 9), "K", 12, 1320.0), (1, D(2025, 5, 9), "K", 12, 1320.0),  # exported again
        (1, D(2025, 5, 9), "Q", 4, 200.0), (1, D(2025, 5, 9), "new", 4, 400.0), (1, D(2025, 5, 10), "K", None, float("nan")),
        (1, D(2025, 6, 1), "K", 1, 1.0),  # no June last year
        (2, D(2024, 5, 1), "K", 0, 0.0), (2, D(2025, 5, 1), "K", 2, 100.0),
    ]
    df = spark.createDataFrame(rows, "property_id long, business_date date, room_type string, room_nights long, room_revenue double")
    # Volume stays at 20 nights; kings cost 10 more each; the rest is the mix.
    assert sorted(tuple(r) for r in variance.revenue_variance(df, 2025).collect()) == [
        (1, D(2025, 5, 1), 1920.0, 1500.0, 0.0, 120.0, 300.0), (2, D(2025, 5, 1), 100.0, 0.0, None, None, None)]


def test_share_shift(spark):
    rows = [
        (1, "2024-05-01", 50, 100, 5000.0, 50, 100, 5000.0), (1, "05/02/2025", 60, 100, 7200.0, 50, 100, 5000.0),
        (2, "2024-05-01", 50, 100, 5000.0, 0, 100, 0.0), (2, "2025-05-01", 50, 100, 5000.0, 50, 100, 5000.0),
        (3, "2025-05-01", 50, 100, 5000.0, 50, 100, 5000.0),
    ]
    columns = "demand long, supply long, revenue double, comp_set_demand long, comp_set_supply long, comp_set_revenue double"
    got = {r.property_id: tuple(r)[1:] for r in variance.share_shift(spark.createDataFrame(rows, f"property_id long, period string, {columns}"), 2025).collect()}
    assert got == {
        1: (D(2025, 5, 1), 120.0, 120.0, 144.0, 100.0, 22.0, 22.0),
        2: (D(2025, 5, 1), 100.0, 100.0, 100.0, None, None, None),
    }


def test_joint_effects_match_plain_ridge_regression(spark):
    rng = np.random.default_rng(5)
    rows, terms, values = [], [], []
    for prop in range(4):
        for i in range(150):
            day = D(2025, 1, 1) + dt.timedelta(days=i)
            holiday, concert = bool(rng.random() < 0.1), bool(rng.random() < 0.15)
            concert |= holiday and i % 2 == 0  # many concerts fall on holidays
            adr = 100.0 * prop + 5 * day.weekday() + day.month + 30 * holiday + 10 * concert + rng.normal()
            rows.append((prop, day, 0.5, adr if i else None, float("nan"), holiday, concert, False))
            if i:
                levels = np.zeros(4 + 7 + 12)
                levels[[prop, 4 + day.weekday(), 10 + day.month]] = 1
                terms.append([*levels, holiday, concert])
                values.append(adr)
    rows += [(0, D(2026, 1, 1), 9.0, 9999.0, 9.0, None, True, False), (7, D(2025, 1, 1), 0.4, 80.0, 1.0, True, False, False)]
    df = spark.createDataFrame(rows, "property_id long, business_date date, occupancy_rate double, adr double, revpar double, holiday boolean, concert boolean, snow boolean")
    got = {(r.measure, r.driver): (r.driver_days, r.effect) for r in joint_drivers.joint_drivers(df, ["holiday", "concert", "snow"]).collect()}
    # The penalty as two more rows that want the effects at zero.
    penalty = np.hstack([np.zeros((2, 23)), np.eye(2)])
    plain = np.linalg.lstsq(np.vstack([np.array(terms, float), penalty]), np.array([*values, 0, 0]), rcond=1e-12)[0]
    assert got["adr", "holiday"] == (sum(t[-2] for t in terms) + 1, pytest.approx(plain[-2], abs=1e-8))
    assert got["adr", "concert"] == (sum(t[-1] for t in terms), pytest.approx(plain[-1], abs=1e-8))
    assert got["occupancy_rate", "concert"][1] == pytest.approx(0, abs=1e-9)
    # Only the lone day of property 7 has a revenue per room, and it is a holiday.
    assert {k for k in got if k[0] == "revpar"} == {("revpar", "holiday")}
    assert joint_drivers.joint_drivers(df.limit(0), ["holiday"]).count() == 0
