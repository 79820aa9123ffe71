"""Event signals on made-up listing pages."""

from __future__ import annotations

import datetime as dt
import json

from roomcast.operators.events import classify_concerts, event_calendar

D = dt.date


def page(venue, *events):
    return json.dumps({"venue_query": venue, "_embedded": {"events": [
        {"dates": {"start": {"localDate": day}}, "classifications": [{"segment": {"name": segment}}]} for day, segment in events
    ]}})


def test_venues_count_without_a_resolved_search(spark):
    search = json.dumps({"query": "Hall", "_embedded": {"venues": [{"id": "v1", "name": "The Hall"}]}})
    bodies = [
        ("venues", search),
        ("listings", page("Hall", ("2024-03-01", "Music"), ("2024-03-02", "music"), ("2024-03-03", "Sports"))),
        ("listings", page("Foundry", ("2024-03-05", "Music"))),   # a concert venue that no search finds
        ("listings", page("Cellar", ("2024-03-09", "Music"))),    # a local venue that is no concert venue
        ("listings", page("Elsewhere", ("2024-03-11", "Music"))),
    ]
    payloads = spark.createDataFrame(
        [(i, f, 1, 2024, 1, dt.datetime(2024, 1, 1), b) for i, (f, b) in enumerate(bodies)],
        "payload_id bigint, feed string, market_id bigint, season int, page int, fetched_at timestamp, body string",
    )
    markets = spark.createDataFrame(
        [(1, ["Hall", "Foundry"], ["Cellar", "Hall"], ["2024-03-05"], [], [], [])],
        "market_id bigint, concert_venues array<string>, local_music_venues array<string>, tennis_dates array<string>, "
        "baseball_team_ids array<bigint>, basketball_team_ids array<bigint>, hockey_team_abbrevs array<string>",
    )
    days = {r.business_date: r for r in event_calendar(payloads, markets, "2024-02-20", "2024-03-12").collect()}
    assert {d for d, r in days.items() if r.is_major_concert} == {D(2024, 3, 1), D(2024, 3, 5)}
    assert {d for d, r in days.items() if r.is_local_music_event} == {D(2024, 3, 1), D(2024, 3, 9)}
    assert {d: r.event_count for d, r in days.items() if r.event_count} == {D(2024, 3, 1): 2, D(2024, 3, 5): 2, D(2024, 3, 9): 1}
    assert [days[D(2024, 3, d)].days_to_next_event for d in (1, 2, 6, 9, 10)] == [0, 3, 3, 0, 14]
    assert {r.event_date for r in classify_concerts(payloads, markets).collect()} == {D(2024, 3, 1)}
