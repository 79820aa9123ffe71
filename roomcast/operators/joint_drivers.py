"""What each driver of demand adds when all are weighed together.

A holiday on which a concert takes place lifts demand once.  Comparing driver days with
ordinary ones credits both with the whole lift; a common regression shares it out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.functions import nan_to_null

MEASURES = ["occupancy_rate", "adr", "revpar"]
#: Weight of the squared effects beside the squared errors.
PENALTY = 1.0


def joint_drivers(days: DataFrame, drivers: list[str], penalty: float = PENALTY) -> DataFrame:
    """The effect of every driver on every measure: ``measure``, ``driver``, ``driver_days``, ``effect``.

    A value is explained by levels of its property, weekday and month and by the effects of
    the day's drivers (ridge regression; levels carry no penalty).  ``days`` has one row per
    property and day, with a flag for each driver; days on which one is unknown are left
    out, as are null values of a measure.

    Taking each property's means off its days removes the property levels.  What is left
    are sums over pairs of weekdays, months and drivers, so the equations that the driver
    solves have a size set by the calendar, not by the data.
    """
    known = days.where(" and ".join(f"{d} is not null" for d in drivers)).select(
        "property_id", F.weekday("business_date").alias("weekday"), F.date_format("business_date", "yyyy-MM").alias("month"),
        *[F.col(d).cast("double").alias(d) for d in drivers], *[nan_to_null(m).alias(m) for m in MEASURES],
    )

    def products(rows: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for measure in MEASURES:
            used = rows[rows[measure].notna()]
            levels = pd.get_dummies(used[["weekday", "month"]].astype(str), dtype=float)
            terms = pd.concat([levels, used[drivers], used[measure].rename("value")], axis=1)
            centred = terms - terms.mean()
            sums = (centred.T @ centred).rename_axis("a").reset_index().melt("a", var_name="b", value_name="total")
            counts = pd.DataFrame({"a": drivers, "b": "days", "total": used[drivers].sum().to_numpy()})
            parts.append(pd.concat([sums, counts]).assign(measure=measure))
        return pd.concat(parts)[["measure", "a", "b", "total"]]

    pairs = known.groupBy("property_id").applyInPandas(products, "measure string, a string, b string, total double")
    totals = pairs.groupBy("measure", "a", "b").agg(F.sum("total").alias("total")).toPandas()
    effects = [
        (measure, driver, int(n), float(effect)) for measure, sums in totals.groupby("measure")
        for driver, n, effect in solve(sums.pivot(index="a", columns="b", values="total").fillna(0.0), drivers, penalty) if n > 0
    ]
    return days.sparkSession.createDataFrame(effects, "measure string, driver string, driver_days long, effect double")


def solve(sums: pd.DataFrame, drivers: list[str], penalty: float) -> list[tuple[str, float, float]]:
    """Each driver with its days and effect, from the sums of products of all terms."""
    levels = [c for c in sums.index if c not in drivers and c != "value"]
    block = lambda a, b: sums.loc[a, b].to_numpy()
    # Levels of weekdays and months overlap, so their part has no plain inverse; the effects are unique all the same.
    explained = block(drivers, levels) @ np.linalg.pinv(block(levels, levels), rcond=1e-10, hermitian=True)
    left = block(drivers, drivers) - explained @ block(levels, drivers)
    effects = np.linalg.solve(left + penalty * np.eye(len(drivers)), block(drivers, "value") - explained @ block(levels, "value"))
    return list(zip(drivers, sums.loc[drivers, "days"], effects))
