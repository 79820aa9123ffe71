"""Holiday feeds: header discovery, quoted fields, bad lines, fallback and the dense calendar."""

from __future__ import annotations

import datetime as dt
import json
from roomcast.sources import feeds

D = dt.date
SCHEMA = "payload_id bigint, feed string, market_id bigint, season int, page int, fetched_at timestamp, body string"
NOW = dt.datetime(2024, 1, 1)

# Made-up holiday exports: the name column comes first and one name holds a quoted comma.
CSV_BODY = "\n".join([
    "Holiday Name,Notes,Observed Date",
    '"Founders Day, observed",moved,2024-01-02',
    "Lantern Day,,2024-02-14",
    "Bad Line,,2024-13-45",
    "Lantern Day (again),,2024-02-14",
    "Too Early,,2023-12-31",
    "Year End,,2025-12-31",
])
JSON_BODY = json.dumps([{"date": "2024-03-01", "localName": "Spring Day"}, {"date": "not a date", "localName": "x"}])


def _payloads(spark, rows):
    return spark.createDataFrame([(i + 1, f, None, 2024, 1, NOW, b) for i, (f, b) in enumerate(rows)], SCHEMA)


def test_csv_header_words_quotes_and_bad_lines(spark):
    rows = feeds.holiday_csv_rows(_payloads(spark, [("holidays_csv", CSV_BODY)]), "2024-01-01", "2025-12-31").collect()
    assert [(r.seq, r.business_date, r.holiday_name) for r in sorted(rows, key=lambda r: r.seq)] == [
        (2, D(2024, 1, 2), "Founders Day, observed"),
        (3, D(2024, 2, 14), "Lantern Day"),
        (5, D(2024, 2, 14), "Lantern Day (again)"),
        (7, D(2025, 12, 31), "Year End"),
    ]
