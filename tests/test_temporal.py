"""As-of joins, fills, distances and row-offset windows against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random

from roomcast.operators import temporal

D = dt.date


def _days(n: int, start: D = D(2024, 1, 1)) -> list[D]:
    return [start + dt.timedelta(days=i) for i in range(n)]


def test_backward_asof_inclusive_and_strict(spark):
    left = spark.createDataFrame(
        [(1, D(2024, 1, 1)), (1, D(2024, 1, 3)), (1, D(2024, 1, 5)), (2, D(2024, 1, 3))], "k bigint, t date"
    )
    right = spark.createDataFrame(
        [(1, D(2024, 1, 3), 30.0), (1, D(2024, 1, 4), None), (2, D(2024, 1, 4), 5.0)], "k bigint, rt date, v double"
    )
    inc = {(r.k, r.t): r.v for r in temporal.asof_join(left, right, ["k"], "t", "rt", ["v"]).collect()}
    assert inc == {(1, D(2024, 1, 1)): None, (1, D(2024, 1, 3)): 30.0, (1, D(2024, 1, 5)): None, (2, D(2024, 1, 3)): None}
    strict = {
        (r.k, r.t): r.v for r in temporal.asof_join(left, right, ["k"], "t", "rt", ["v"], inclusive=False).collect()
    }
    assert strict[(1, D(2024, 1, 3))] is None
    fwd = {
        (r.k, r.t): r.v
        for r in temporal.asof_join(left, right, ["k"], "t", "rt", ["v"], inclusive=False, direction="forward").collect()
    }
    assert fwd[(1, D(2024, 1, 1))] == 30.0 and fwd[(2, D(2024, 1, 3))] == 5.0


def test_asof_matches_brute_force_on_random_series(spark):
    rng = random.Random(7)
    left_rows = [(k, D(2024, 1, 1) + dt.timedelta(days=rng.randrange(60))) for k in range(3) for _ in range(40)]
    left_rows = sorted(set(left_rows))
    right_rows = sorted({(k, D(2024, 1, 1) + dt.timedelta(days=rng.randrange(60))) for k in range(3) for _ in range(8)})
    right_rows = [(k, t, float(i)) for i, (k, t) in enumerate(right_rows)]
    left = spark.createDataFrame(left_rows, "k bigint, t date")
    right = spark.createDataFrame(right_rows, "k bigint, rt date, v double")
    got = {(r.k, r.t): r.v for r in temporal.asof_join(left, right, ["k"], "t", "rt", ["v"]).collect()}
    for k, t in left_rows:
        earlier = [(rt, v) for rk, rt, v in right_rows if rk == k and rt <= t]
        assert got[(k, t)] == (max(earlier)[1] if earlier else None)


def test_fill_forward_then_backward(spark):
    values = [None, 8.0, None, 9.0, None]
    df = spark.createDataFrame([(1, d, v) for d, v in zip(_days(5), values)] + [(2, D(2024, 1, 1), None)], "k bigint, business_date date, s double")
    out = temporal.fill_forward_backward(df, ["s"], ["k"]).orderBy("k", "business_date").collect()
    assert [r.s for r in out] == [8.0, 8.0, 8.0, 9.0, 9.0, None]


def test_days_to_next_flag_example(spark):
    days = _days(31)
    spine = spark.createDataFrame([(1, d, d == D(2024, 1, 20)) for d in days], "m bigint, business_date date, f boolean")
    out = {r.business_date: r.days_to_next_event for r in temporal.days_to_next_flag(spine, "f", ["m"]).collect()}
    assert [out[D(2024, 1, d)] for d in (1, 6, 10, 20, 21)] == [14, 14, 10, 0, 14]


def test_strict_point_distances(spark):
    days = spark.createDataFrame([(1, d) for d in _days(10)], "property_id bigint, business_date date")
    points = spark.createDataFrame([(D(2024, 1, 3),), (D(2024, 1, 7),), (D(2024, 1, 7),)], "business_date date")
    out = {r.business_date: (r.days_to_next, r.days_from_last) for r in temporal.strict_point_distances(days, points).collect()}
    assert out[D(2024, 1, 1)] == (2, None)
    assert out[D(2024, 1, 3)] == (4, None)
    assert out[D(2024, 1, 5)] == (2, 2)
    assert out[D(2024, 1, 7)] == (None, 4)
    assert out[D(2024, 1, 10)] == (None, 3)


def test_lags_count_rows_and_rolling_means_skip_current(spark):
    rng = random.Random(3)
    # A gap after the fifth day: offsets count rows, not calendar days.
    days = _days(5) + _days(10, D(2024, 1, 8))
    vals = [None if rng.random() < 0.2 else round(rng.uniform(0, 1), 3) for _ in days]
    df = spark.createDataFrame([(1, d, v) for d, v in zip(days, vals)], "property_id bigint, business_date date, occ double")
    cols = {**temporal.lag_columns({"o": "occ"}, [2], ["property_id"]), **temporal.rolling_mean_columns({"o": "occ"}, [3], ["property_id"])}
    out = df.select("business_date", *[c.alias(n) for n, c in cols.items()]).orderBy("business_date").collect()
    for i, r in enumerate(out):
        assert r.o_lag_2d == (vals[i - 2] if i >= 2 else None)
        prev = [v for v in vals[max(0, i - 3):i] if v is not None]
        expect = round(sum(prev) / len(prev), 4) if prev else None
        assert (r.o_roll_3d is None and expect is None) or abs(r.o_roll_3d - expect) < 1e-9


def test_trailing_means_keep_running_totals(spark):
    rows = [(1, i, None if i in (3, 4, 5) else i / 10) for i in range(12)]
    df = spark.createDataFrame(rows, "k int, d int, x double")
    got = df.select("d", *[c.alias(n) for n, c in temporal.rolling_mean_columns({"x": "x"}, [2, 28], ["k"], "d").items()])
    frames = [line for line in got._jdf.queryExecution().optimizedPlan().toString().splitlines() if "RowFrame" in line]
    assert frames and all(f.count("RowFrame") == f.count("RowFrame, unboundedpreceding$()") for f in frames)
    means = {r.d: (r.x_roll_2d, r.x_roll_28d) for r in got.collect()}
    assert means[0] == (None, None) and means[2] == (0.05, 0.05) and means[5] == (None, 0.1) and means[6] == (None, 0.1) and means[8] == (0.65, 0.32)
