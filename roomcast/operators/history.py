"""History features of the daily series: lags and trailing means per property."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roomcast.operators.temporal import lag_columns, rolling_mean_columns

# Own series and the column each feature family reads.
OWN_SERIES = {"occ": "occupancy_rate", "rev": "room_revenue", "adr": "adr"}
OWN_LAGS = (7, 14, 28, 364)
OWN_WINDOWS = (7, 28)

# Comp-set series: competitor KPIs, the three indices and the own-minus-comp ADR gap.
COMPSET_SERIES = {
    "comp_occ": "comp_occ",
    "comp_adr": "comp_adr",
    "comp_revpar": "comp_revpar",
    "mpi": "mpi",
    "ari": "ari",
    "rgi": "rgi",
    "adr_gap_vs_comp": "adr_gap_vs_comp",
}
COMPSET_LAGS = (7, 28)
COMPSET_WINDOWS = (7, 28)

KEYS = ("property_id",)


def own_history_names() -> list[str]:
    spans = [("lag", n) for n in OWN_LAGS] + [("roll", n) for n in OWN_WINDOWS]
    return [f"{a}_{kind}_{n}d" for a in OWN_SERIES for kind, n in spans]


def compset_history_names() -> list[str]:
    names = []
    for a in COMPSET_SERIES:
        names += [f"{a}_lag_{n}d" for n in COMPSET_LAGS]
        names += [f"{a}_roll_{n}d" for n in COMPSET_WINDOWS]
    return names


def with_own_history(daily: DataFrame, keys=KEYS) -> DataFrame:
    """Adds ``{occ,rev,adr}_lag_{7,14,28,364}d`` and ``{occ,rev,adr}_roll_{7,28}d``.

    All twelve lags and six means share one window specification, so Spark sorts
    each property's series once.
    """
    cols = lag_columns(OWN_SERIES, OWN_LAGS, keys)
    cols.update(rolling_mean_columns(OWN_SERIES, OWN_WINDOWS, keys))
    return daily.withColumns(cols)


def with_compset_history(daily: DataFrame, keys=KEYS) -> DataFrame:
    """Adds lags (7, 28 rows) and trailing means (7, 28 rows) of the comp-set series present."""
    present = {a: c for a, c in COMPSET_SERIES.items() if c in daily.columns}
    cols = lag_columns(present, COMPSET_LAGS, keys)
    cols.update(rolling_mean_columns(present, COMPSET_WINDOWS, keys))
    ordered = {}
    for a in present:
        for n in COMPSET_LAGS:
            ordered[f"{a}_lag_{n}d"] = cols[f"{a}_lag_{n}d"]
        for n in COMPSET_WINDOWS:
            ordered[f"{a}_roll_{n}d"] = cols[f"{a}_roll_{n}d"]
    return daily.withColumns(ordered)
