"""Cleaning of the landed operational exports into typed stage tables.

Each function takes the landed DataFrame (read under its declared schema) and
returns the typed table; nothing is collected.  Row counts are preserved except
where a rule says a row goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.functions import nan_to_null, parse_plain_number, parse_timestamp_text

# Value the reservation extracts write when a nightly rate is unknown.
MISSING_RATE_SENTINEL = 9999.0

STAY_NIGHT_DATA_COLUMNS = [
    "confirmation_number",
    "stay_date",
    "rate",
    "room_type",
    "rate_code_description",
    "market_code_description",
    "source_code_description",
]

RATE_TEXT_COLUMNS = ["new_rate", "new_rate_sent", "old_rate", "old_rate_sent"]


def drop_empty_rows(df: DataFrame, data_columns: list[str]) -> DataFrame:
    """Remove rows that are null (or NaN) in every one of ``data_columns``.

    Key and lineage columns are left out of the test on purpose: an export row that
    carries only its file name and position is still empty.
    """
    types = dict(df.dtypes)
    present = [
        (nan_to_null(c) if types[c] in ("double", "float") else F.col(c)).isNotNull()
        for c in data_columns
    ]
    any_present = present[0]
    for p in present[1:]:
        any_present = any_present | p
    return df.filter(any_present)


def without_rate_sentinel(rate: str = "rate") -> F.Column:
    """The rate with the 9999 sentinel and NaN turned into null."""
    value = nan_to_null(rate)
    return F.when(value != F.lit(MISSING_RATE_SENTINEL), value)


def null_sentinels(stay_nights: DataFrame) -> DataFrame:
    """Stay-night rates with the missing-rate sentinel nulled; every row kept."""
    return stay_nights.select(
        "property_id",
        "confirmation_number",
        "stay_date",
        "row_number",
        without_rate_sentinel("rate").alias("rate"),
    )


def clean_stay_nights(stay_nights: DataFrame) -> DataFrame:
    """Typed stay-night table: empty export rows dropped, missing rates nulled.

    Repeated rows of a late re-export stay, each as its own row; text keeps its
    case and padding.
    """
    kept = drop_empty_rows(stay_nights, STAY_NIGHT_DATA_COLUMNS)
    return kept.select(
        "property_id",
        "confirmation_number",
        "stay_date",
        without_rate_sentinel("rate").alias("rate"),
        "room_type",
        "rate_code_description",
        "market_code_description",
        "source_code_description",
        "extract_file",
        "row_number",
    )


def clean_bookings(bookings: DataFrame) -> DataFrame:
    """Reservations with a parsed cancellation instant and the cancelled flag.

    ``is_cancelled`` is true exactly when the cancellation text parses, so a blank
    or a placeholder such as ``00/00/0000`` means not cancelled.
    """
    cancel = parse_timestamp_text("cancel_date")
    return bookings.select(
        "confirmation_number",
        "property_id",
        "created_date",
        cancel.alias("cancel_date"),
        "arrival_date",
        "departure_date",
        cancel.isNotNull().alias("is_cancelled"),
        "room_type",
        "rate_code",
        "adults",
        "booked_rate",
        "print_rate_y_n",
        "guest_note",
    )


def clean_room_type_stats(room_type_stats: DataFrame) -> DataFrame:
    """Daily room-type statistics with ``average_rate`` renamed ``adr`` and NaN as null."""
    types = dict(room_type_stats.dtypes)
    cols = []
    for name in room_type_stats.columns:
        col = nan_to_null(name) if types[name] == "double" else F.col(name)
        cols.append(col.alias("adr" if name == "average_rate" else name))
    return room_type_stats.select(*cols)


def segment_table(segment_stats: DataFrame, dimension: str) -> DataFrame:
    """Daily statistics for one segment dimension (``source`` or ``market``)."""
    return segment_stats.filter(F.col("dimension") == F.lit(dimension)).select(
        "property_id",
        "business_date",
        "code_description",
        "room_nights",
        nan_to_null("room_revenue").alias("room_revenue"),
        nan_to_null("average_rate").alias("adr"),
        "extract_file",
    )


def parsed_rates(rate_edits: DataFrame) -> list[F.Column]:
    """The four rate texts as numbers, and the change between new and old rate."""
    parsed = {c: parse_plain_number(c) for c in RATE_TEXT_COLUMNS}
    return [parsed[c].alias(c) for c in RATE_TEXT_COLUMNS] + [
        (parsed["new_rate"] - parsed["old_rate"]).alias("rate_change")
    ]


def clean_rate_changes(rate_edits: DataFrame) -> DataFrame:
    """Rate-change log with numeric rates and deltas; empty report rows removed first."""
    content = ["modified_date", "segment", "rate_codes", *RATE_TEXT_COLUMNS]
    kept = drop_empty_rows(rate_edits, content)
    return kept.select(
        "edit_id",
        "property_id",
        "modified_date",
        "segment",
        "rate_codes",
        *parsed_rates(kept),
        "report_file",
        "row_number",
    )


def rate_deltas(rate_edits: DataFrame) -> DataFrame:
    """Change between new and old rate for every rate-edit row."""
    parsed = {c: parse_plain_number(c) for c in ("new_rate", "old_rate")}
    return rate_edits.select(
        "edit_id",
        parsed["new_rate"].alias("new_rate"),
        parsed["old_rate"].alias("old_rate"),
        (parsed["new_rate"] - parsed["old_rate"]).alias("rate_change"),
    )
