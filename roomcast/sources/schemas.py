"""Declared schemas of the landed operational tables.

Every job reads its inputs under these schemas, so types are fixed once at the scan
instead of being inferred per file.  Text columns are kept as landed; the cleaning
jobs parse them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, B = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType()
DT, TS = DateType(), TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    "markets": _schema(
        ("market_id", L), ("market_name", S), ("time_zone", S), ("latitude", D),
        ("longitude", D), ("baseball_team_ids", ArrayType(L)), ("hockey_team_abbrevs", ArrayType(S)),
        ("basketball_team_ids", ArrayType(L)), ("concert_venues", ArrayType(S)),
        ("local_music_venues", ArrayType(S)), ("tennis_dates", ArrayType(S)),
    ),
    "feed_payloads": _schema(
        ("payload_id", L), ("feed", S), ("market_id", L), ("season", I), ("page", I),
        ("fetched_at", TS), ("body", S),
    ),
    "properties": _schema(
        ("property_id", L), ("market_id", L), ("property_name", S), ("brand", S),
        ("total_rooms", L), ("opened_date", DT), ("star_rating", D),
    ),
    "bookings": _schema(
        ("confirmation_number", S), ("property_id", L), ("created_date", TS), ("cancel_date", S),
        ("arrival_date", DT), ("departure_date", DT), ("room_type", S), ("rate_code", S),
        ("adults", I), ("booked_rate", D), ("print_rate_y_n", S), ("guest_note", S),
    ),
    "stay_nights": _schema(
        ("property_id", L), ("confirmation_number", S), ("stay_date", DT), ("rate", D),
        ("room_type", S), ("rate_code_description", S), ("market_code_description", S),
        ("source_code_description", S), ("extract_file", S), ("row_number", L),
    ),
    "room_type_stats": _schema(
        ("property_id", L), ("business_date", DT), ("room_type", S),
        ("total_physical_rooms_by_room_type", L), ("ooo_rooms", L), ("cancelled_rooms", L),
        ("day_use_rooms", L), ("no_show_rooms", L), ("deduct_individual_rooms", L),
        ("deduct_group_rooms", L), ("room_nights", L), ("room_revenue", D), ("food_revenue", D),
        ("other_revenue", D), ("total_revenue", D), ("average_rate", D),
    ),
    "segment_stats": _schema(
        ("property_id", L), ("business_date", DT), ("dimension", S), ("code_description", S),
        ("room_nights", L), ("room_revenue", D), ("average_rate", D), ("extract_file", S),
    ),
    "rate_edits": _schema(
        ("edit_id", L), ("property_id", L), ("modified_date", TS), ("segment", S),
        ("rate_codes", S), ("new_rate", S), ("new_rate_sent", S), ("old_rate", S),
        ("old_rate_sent", S), ("stay_date", S), ("report_file", S), ("row_number", L),
    ),
    "survey_reports": _schema(
        ("report_id", L), ("property_id", L), ("base_year", I), ("is_h2", B),
        ("file_name", S), ("html", S),
    ),
    "compset_reports": _schema(
        ("property_id", L), ("period", S), ("demand", L), ("supply", L), ("revenue", D),
        ("comp_set_demand", L), ("comp_set_supply", L), ("comp_set_revenue", D),
    ),
}

# The eight landed sources that the catalog sweep checks.
LANDED_SOURCES = (
    "bookings",
    "stay_nights",
    "room_type_stats",
    "segment_stats",
    "rate_edits",
    "survey_reports",
    "compset_reports",
    "feed_payloads",
)
