"""Retail rate in force per property and day, from the irregular rate-change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.functions import first_day_on_or_after, parse_plain_number
from roomcast.operators.temporal import asof_join


def rate_by_effective_day(rate_edits: DataFrame) -> DataFrame:
    """One rate per property and first day on which it applies.

    An edit applies from the first midnight at or after its instant, so a 10:00
    edit first counts the next day.  Of the edits that first apply on the same day
    the one with the latest instant wins, and the highest ``edit_id`` breaks ties.
    Edits without an instant or without a parseable new rate are ignored.

    This is an ordinary grouped ``max`` of a struct, so it is partially aggregated
    before the shuffle and the log shrinks to at most one row per property and day
    whatever its size or skew.  Rates may be texts as landed or numbers of the cleaned log.
    """
    is_text = dict(rate_edits.dtypes)["new_rate"] == "string"
    edits = rate_edits.select(
        "property_id",
        "edit_id",
        "modified_date",
        (parse_plain_number("new_rate") if is_text else F.col("new_rate")).alias("new_rate"),
    ).filter(F.col("modified_date").isNotNull() & F.col("new_rate").isNotNull())
    return (
        edits.groupBy("property_id", first_day_on_or_after("modified_date").alias("effective_date"))
        .agg(F.max(F.struct("modified_date", "edit_id", "new_rate")).alias("_latest"))
        .select("property_id", "effective_date", F.col("_latest.new_rate").alias("retail_rate"))
    )


def asof_retail_rate(days: DataFrame, rate_edits: DataFrame) -> DataFrame:
    """``days`` (``property_id``, ``business_date``, ...) with the retail rate in force.

    The rate is the one of the latest edit at or before the day's midnight; null
    before a property's first edit.  Segments and rate codes are not considered.
    """
    rates = rate_by_effective_day(rate_edits)
    return asof_join(
        days,
        rates,
        by=["property_id"],
        left_on="business_date",
        right_on="effective_date",
        value_cols=["retail_rate"],
        inclusive=True,
    )
