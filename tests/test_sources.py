"""CSV exports: header normalisation, typed read-back and an exact round trip through the CSV sink."""

from __future__ import annotations

import datetime as dt

import pytest

from roomcast.sources.sinks import write_table
from roomcast.sources.tables import read_export_csv


def test_csv_round_trip_is_exact(spark, tmp_path):
    # Made-up reservations, with a multi-line note, quotes, commas and nulls.
    rows = [
        ("C1", 7001, dt.datetime(2024, 1, 1, 10, 30), None, dt.date(2024, 2, 1), dt.date(2024, 2, 3),
         "KING", "BAR", 2, 129.5, "Y", 'late arrival, "VIP"\nsecond line'),
        ("C2", 7002, None, "00/00/0000", None, dt.date(2024, 3, 2), "QQ", "GOV", -1, 0.0, None, None),
        ("C3", 7002, dt.datetime(2024, 1, 1, 10, 30, 5, 123456), "  ", None, None, " QQ ", "", 0, 1e-7, "\t", '"'),
        ("C4", 7002, None, "", None, None, "a\\", "\\", 1, 1234567890.5, "x\r\ny", '\n"a","b"\n\n,'),
    ]
    schema = (
        "confirmation_number string, property_id bigint, created_date timestamp_ntz, cancel_date string, "
        "arrival_date date, departure_date date, room_type string, rate_code string, adults int, "
        "booked_rate double, print_rate_y_n string, guest_note string"
    )
    df = spark.createDataFrame(rows, schema)
    path = write_table(df, str(tmp_path / "bookings_csv"), fmt="csv")
    back = read_export_csv(spark, path, "bookings")
    assert back.schema.simpleString() == df.schema.simpleString()
    assert sorted(back.collect()) == sorted(df.collect())


def test_headers_are_normalised_and_bad_values_become_null(spark, tmp_path):
    path = tmp_path / "rates.csv"
    path.write_text(
        " Edit ID ,Property ID,Modified Date,Segment,Rate Codes,New Rate,New Rate Sent,Old Rate,Old Rate Sent,"
        "Stay Date,Report File,Row Number\n"
        "1,7001,2024-01-05 10:00:00,Retail,BAR,\"1,234.00\",,99,,,r.xlsx,3\n"
        "x,7001,not a time,Retail,BAR,120,,99,,,r.xlsx,4\n"
    )
    back = read_export_csv(spark, str(path), "rate_edits").orderBy("row_number").collect()
    assert back[0].edit_id == 1 and back[0].modified_date == dt.datetime(2024, 1, 5, 10, 0)
    assert back[0].new_rate == "1,234.00"
    assert back[1].edit_id is None and back[1].modified_date is None


def test_colliding_headers_fail(spark, tmp_path):
    path = tmp_path / "dup.csv"
    path.write_text("Room Type,room_type\nA,B\n")
    with pytest.raises(ValueError, match="room_type"):
        read_export_csv(spark, str(path), "room_type_stats")


def test_extracts_are_unioned_by_name(spark, tmp_path):
    first = tmp_path / "stays_2024.csv"
    first.write_text(
        "Property ID,Confirmation Number,Stay Date,Rate,Room Type,Rate Code Description,Market Code Description,"
        "Source Code Description,Extract File,Row Number\n"
        "7001,C1,2024-01-01,9999,KING,BAR ,Retail,Web,stays_2024.csv,1\n"
    )
    # The later extract orders its columns differently and has no source code column.
    second = tmp_path / "stays_2025.csv"
    second.write_text(
        "Row Number,Extract File,Room Type,Rate,Stay Date,Confirmation Number,Property ID,Rate Code Description,"
        "Market Code Description\n"
        "1,stays_2025.csv,QUEEN,110.5,2025-01-01,C2,7002,GOV,Group\n"
    )
    back = {r.confirmation_number: r for r in read_export_csv(spark, [str(first), str(second)], "stay_nights").collect()}
    assert back["C1"].rate == 9999.0 and back["C1"].source_code_description == "Web"
    assert back["C1"].rate_code_description == "BAR "
    assert back["C2"].property_id == 7002 and back["C2"].stay_date == dt.date(2025, 1, 1)
    assert back["C2"].rate == 110.5 and back["C2"].source_code_description is None
