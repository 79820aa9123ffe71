"""Jobs over the landed feeds: holidays, weather and local events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomcast.operators import calendars, events
from roomcast.operators.calendars import WMO_LABELS
from roomcast.operators.temporal import strict_point_distances
from roomcast.plans import sql_parts
from roomcast.plans.daily_jobs import STUDY_END, STUDY_START, observed_days
from roomcast.plans.stages import write_stage
from roomcast.sources import feeds
from roomcast.sources.tables import read_table


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_payloads")


def _markets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "markets")


def run_holiday_feed_csv(spark: SparkSession, root: str) -> DataFrame:
    """Holiday dates and names from the landed CSV feed."""
    return feeds.holiday_csv_rows(_payloads(spark, root), STUDY_START, STUDY_END)


def run_holiday_feed_json(spark: SparkSession, root: str) -> DataFrame:
    """Holiday dates and local names from the yearly JSON payloads."""
    return feeds.holiday_json_rows(_payloads(spark, root))


def run_holiday_source_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Holiday list from the CSV feed, or from the JSON feed when the CSV yields nothing."""
    return calendars.holiday_source_fallback(_payloads(spark, root), STUDY_START, STUDY_END)


def holiday_table(spark: SparkSession, root: str) -> DataFrame:
    """The dense holiday calendar of the study window (not written)."""
    return calendars.holiday_calendar(spark, _payloads(spark, root), STUDY_START, STUDY_END)


def run_holiday_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Dense daily holiday calendar of the study window; written."""
    return write_stage(spark, root, "holidays", holiday_table(spark, root))


def run_holiday_proximity(spark: SparkSession, root: str) -> DataFrame:
    """Days to the strictly next and from the strictly previous holiday per observed day."""
    holidays = holiday_table(spark, root).filter("is_holiday")
    return strict_point_distances(
        observed_days(spark, root),
        holidays,
        next_name="days_to_next_holiday",
        last_name="days_from_last_holiday",
    ).select("property_id", "business_date", "days_to_next_holiday", "days_from_last_holiday")


def run_weather_feed(spark: SparkSession, root: str) -> DataFrame:
    """One row per market and day from the parallel weather arrays."""
    return feeds.weather_rows(_payloads(spark, root))


def weather_table(spark: SparkSession, root: str) -> DataFrame:
    return calendars.weather_daily(_payloads(spark, root))


def run_weather_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather per market with label and flags; written."""
    return write_stage(spark, root, "weather", weather_table(spark, root))


def run_baseball_home_dates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct baseball home-game days per market and team."""
    return events.baseball_home_dates(_payloads(spark, root), _markets(spark, root))


def run_hockey_home_dates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct hockey home-game days per market and team abbreviation."""
    return events.hockey_home_dates(_payloads(spark, root), _markets(spark, root))


def run_basketball_home_dates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct basketball home-game days per market and team."""
    return events.basketball_home_dates(_payloads(spark, root), _markets(spark, root))


def run_ticket_listings(spark: SparkSession, root: str) -> DataFrame:
    """Every ticketed event of the landed listing pages."""
    return events.ticket_listings(_payloads(spark, root))


def run_resolve_venues(spark: SparkSession, root: str) -> DataFrame:
    """Concert venues resolved to search-result ids."""
    return events.resolve_venues(_payloads(spark, root), _markets(spark, root))


def run_classify_concerts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct major-concert and local-music days per market."""
    return events.classify_concerts(_payloads(spark, root), _markets(spark, root))


def event_table(spark: SparkSession, root: str) -> DataFrame:
    return events.event_calendar(_payloads(spark, root), _markets(spark, root), STUDY_START, STUDY_END)


def run_event_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Daily event signals per market for the study window; written."""
    return write_stage(spark, root, "events", event_table(spark, root))


def run_event_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Event-kind count and any-sports / any-event flags per market and day."""
    return event_table(spark, root).select(
        "market_id", "business_date", "event_count", "is_major_sports_event", "is_major_event_day"
    )


def run_event_proximity(spark: SparkSession, root: str) -> DataFrame:
    """Days to the next major event day per market, capped at 14."""
    return event_table(spark, root).select("market_id", "business_date", "days_to_next_event")


# What some jobs above return, stated as DuckDB SQL over views named like the
# landed tables.  Tests run each statement and compare it with the Spark job.

HOLIDAY_FEED_JSON_SQL = (
    "SELECT payload_id, pos, business_date, holiday_name FROM ("
    "SELECT payload_id, (i - 1)::INTEGER AS pos, "
    "try_strptime(json_extract_string(body, '$[' || (i - 1) || '].date'), '%Y-%m-%d')::DATE AS business_date, "
    "json_extract_string(body, '$[' || (i - 1) || '].localName') AS holiday_name "
    "FROM (SELECT payload_id, body, unnest(range(1, json_array_length(body::JSON)::BIGINT + 1)) AS i "
    "FROM feed_payloads WHERE feed = 'holidays_json')) WHERE business_date IS NOT NULL"
)

_WEATHER_ARRAYS = {
    "temperature_2m_max": "temp_max_f",
    "temperature_2m_min": "temp_min_f",
    "temperature_2m_mean": "temp_mean_f",
    "precipitation_sum": "precipitation_in",
    "snowfall_sum": "snowfall_in",
    "windspeed_10m_max": "windspeed_max_mph",
}

WEATHER_FEED_SQL = (
    "SELECT market_id, try_strptime(t, '%Y-%m-%d')::DATE AS business_date, "
    + ", ".join(_WEATHER_ARRAYS.values())
    + ", code::INTEGER AS weathercode FROM (SELECT market_id, "
    "unnest(json_extract(body, '$.daily.time')::VARCHAR[]) AS t, "
    + ", ".join(f"unnest(json_extract(body, '$.daily.{k}')::DOUBLE[]) AS {v}" for k, v in _WEATHER_ARRAYS.items())
    + ", unnest(json_extract(body, '$.daily.weathercode')::DOUBLE[]) AS code "
    "FROM feed_payloads WHERE feed = 'weather')"
)

BASEBALL_HOME_DATES_SQL = (
    "WITH d AS (SELECT market_id, unnest(from_json(json_extract(body, '$.dates'), "
    "'[{\"date\":\"VARCHAR\",\"games\":[{\"teams\":{\"home\":{\"team\":{\"id\":\"BIGINT\"}}}}]}]')) AS dd "
    "FROM feed_payloads WHERE feed = 'baseball'), "
    "g AS (SELECT market_id, try_strptime(dd.\"date\", '%Y-%m-%d')::DATE AS game_date, unnest(dd.games) AS gg FROM d), "
    "t AS (SELECT market_id, unnest(baseball_team_ids) AS team_id FROM markets) "
    "SELECT DISTINCT t.market_id, t.team_id, g.game_date FROM g JOIN t "
    "ON g.market_id = t.market_id AND gg.teams.home.team.id = t.team_id WHERE g.game_date IS NOT NULL"
)

HOCKEY_HOME_DATES_SQL = (
    "WITH g AS (SELECT market_id, unnest(from_json(json_extract(body, '$.games'), "
    "'[{\"gameDate\":\"VARCHAR\",\"homeTeam\":{\"abbrev\":\"VARCHAR\"}}]')) AS gg "
    "FROM feed_payloads WHERE feed = 'hockey'), "
    "t AS (SELECT market_id, unnest(hockey_team_abbrevs) AS abbrev FROM markets) "
    "SELECT DISTINCT t.market_id, t.abbrev, try_strptime(left(gg.gameDate, 10), '%Y-%m-%d')::DATE AS game_date "
    "FROM g JOIN t ON g.market_id = t.market_id AND gg.homeTeam.abbrev = t.abbrev "
    "WHERE try_strptime(left(gg.gameDate, 10), '%Y-%m-%d') IS NOT NULL"
)

BASKETBALL_HOME_DATES_SQL = (
    "WITH g AS (SELECT market_id, unnest(from_json(json_extract(body, '$.rows'), "
    "'[{\"Team_ID\":\"BIGINT\",\"GAME_DATE\":\"VARCHAR\",\"MATCHUP\":\"VARCHAR\"}]')) AS r "
    "FROM feed_payloads WHERE feed = 'basketball'), "
    "t AS (SELECT market_id, unnest(basketball_team_ids) AS team_id FROM markets), "
    "p AS (SELECT market_id, r.Team_ID AS team_id, r.MATCHUP AS matchup, "
    "try_strptime(trim(r.GAME_DATE), '%b %d, %Y')::DATE AS game_date FROM g) "
    "SELECT DISTINCT t.market_id, t.team_id, p.game_date FROM p JOIN t "
    "ON p.market_id = t.market_id AND p.team_id = t.team_id "
    "WHERE p.game_date IS NOT NULL AND NOT COALESCE(contains(p.matchup, '@'), FALSE)"
)

TICKET_LISTINGS_SQL = (
    "WITH e AS (SELECT payload_id, market_id, json_extract_string(body, '$.venue_query') AS venue_query, "
    "unnest(range(json_array_length(json_extract(body, '$._embedded.events'))::BIGINT)) AS i, body "
    "FROM feed_payloads WHERE feed = 'listings') "
    "SELECT payload_id, i::INTEGER AS pos, market_id, venue_query, "
    "try_strptime(json_extract_string(body, '$._embedded.events[' || i || '].dates.start.localDate'), '%Y-%m-%d')::DATE AS event_date, "
    "COALESCE(json_extract_string(body, '$._embedded.events[' || i || '].classifications[0].segment.name'), '') AS segment "
    "FROM e WHERE json_extract_string(body, '$._embedded.events[' || i || '].dates.start.localDate') IS NOT NULL"
)

RESOLVE_VENUES_SQL = (
    "WITH w AS (SELECT DISTINCT market_id, unnest(concert_venues) AS venue_name FROM markets), "
    "r AS (SELECT payload_id, market_id, json_extract_string(body, '$.query') AS query, body, "
    "unnest(range(json_array_length(json_extract(body, '$._embedded.venues'))::BIGINT)) AS i "
    "FROM feed_payloads WHERE feed = 'venues'), "
    "h AS (SELECT w.market_id, w.venue_name, json_extract_string(r.body, '$._embedded.venues[' || r.i || '].id') AS venue_id, "
    "row_number() OVER (PARTITION BY w.market_id, w.venue_name ORDER BY r.payload_id, r.i) AS rn "
    "FROM r JOIN w ON r.market_id = w.market_id AND r.query = w.venue_name "
    "WHERE contains(lower(json_extract_string(r.body, '$._embedded.venues[' || r.i || '].name')), lower(w.venue_name))) "
    "SELECT market_id, venue_name, venue_id FROM h WHERE rn = 1"
)

CLASSIFY_CONCERTS_SQL = (
    f"WITH l AS ({TICKET_LISTINGS_SQL}), v AS ({RESOLVE_VENUES_SQL}), "
    "loc AS (SELECT DISTINCT market_id, unnest(local_music_venues) AS venue_query FROM markets), "
    "m AS (SELECT l.market_id, l.venue_query, l.event_date FROM l "
    "WHERE l.segment = 'Music' AND l.event_date IS NOT NULL "
    "AND EXISTS (SELECT 1 FROM v WHERE v.market_id = l.market_id AND v.venue_name = l.venue_query)) "
    "SELECT DISTINCT market_id, 'major_concert' AS kind, event_date FROM m "
    "UNION SELECT DISTINCT m.market_id, 'local_music' AS kind, m.event_date FROM m "
    "JOIN loc ON loc.market_id = m.market_id AND loc.venue_query = m.venue_query"
)

VENUE_EVENT_DAYS_SQL = (
    f"SELECT DISTINCT l.market_id, v.kind, l.event_date FROM ({TICKET_LISTINGS_SQL}) l JOIN ("
    "SELECT market_id, unnest(concert_venues) AS venue_query, 'major_concert' AS kind FROM markets "
    "UNION ALL SELECT market_id, unnest(local_music_venues), 'local_music' FROM markets) v "
    "ON v.market_id = l.market_id AND v.venue_query = l.venue_query "
    "WHERE l.segment = 'Music' AND l.event_date IS NOT NULL"
)

_EVENT_FLAG_SIGNALS = {
    "is_baseball_home_game": "baseball",
    "is_hockey_home_game": "hockey",
    "is_basketball_home_game": "basketball",
    "is_tennis_event": "tennis",
    "is_major_concert": "major_concert",
    "is_local_music_event": "local_music",
}

# The distance to the next event day is stated as a correlated minimum over all
# later event days rather than as a bounded window.
EVENT_CALENDAR_SQL = (
    f"WITH s AS (SELECT market_id, game_date AS d, 'baseball' AS sig FROM ({BASEBALL_HOME_DATES_SQL}) "
    f"UNION ALL SELECT market_id, game_date, 'hockey' FROM ({HOCKEY_HOME_DATES_SQL}) "
    f"UNION ALL SELECT market_id, game_date, 'basketball' FROM ({BASKETBALL_HOME_DATES_SQL}) "
    "UNION ALL SELECT DISTINCT market_id, try_strptime(t, '%Y-%m-%d')::DATE, 'tennis' "
    "FROM (SELECT market_id, unnest(tennis_dates) AS t FROM markets) WHERE try_strptime(t, '%Y-%m-%d') IS NOT NULL "
    f"UNION ALL SELECT market_id, event_date, kind FROM ({VENUE_EVENT_DAYS_SQL})), "
    "p AS (SELECT market_id, d, "
    + ", ".join(f"bool_or(sig = '{s}') AS {f}" for f, s in _EVENT_FLAG_SIGNALS.items())
    + ", count(*) AS n FROM s GROUP BY market_id, d), "
    "sp AS (SELECT market_id, unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS business_date "
    "FROM markets), "
    "dl AS (SELECT sp.market_id, sp.business_date, "
    + ", ".join(f"coalesce(p.{f}, FALSE) AS {f}" for f in _EVENT_FLAG_SIGNALS)
    + ", coalesce(p.n, 0)::INTEGER AS event_count FROM sp LEFT JOIN p ON p.market_id = sp.market_id AND p.d = sp.business_date), "
    "fl AS (SELECT *, (is_baseball_home_game OR is_hockey_home_game OR is_basketball_home_game) AS is_major_sports_event, "
    "(" + " OR ".join(_EVENT_FLAG_SIGNALS) + ") AS is_major_event_day FROM dl) "
    "SELECT market_id, business_date, " + ", ".join(_EVENT_FLAG_SIGNALS) + ", is_major_sports_event, is_major_event_day, event_count, "
    "least(coalesce((SELECT min(e.business_date) FROM fl e WHERE e.market_id = fl.market_id AND e.is_major_event_day "
    "AND e.business_date >= fl.business_date) - fl.business_date, 14), 14)::INTEGER AS days_to_next_event FROM fl"
)

EVENT_ROLLUPS_SQL = (
    f"SELECT market_id, business_date, event_count, is_major_sports_event, is_major_event_day FROM ({EVENT_CALENDAR_SQL})"
)

EVENT_PROXIMITY_SQL = f"SELECT market_id, business_date, days_to_next_event FROM ({EVENT_CALENDAR_SQL})"


def _weather_label_case() -> str:
    whens = " ".join(f"WHEN {code} THEN '{label}'" for code, label in WMO_LABELS.items())
    return f"CASE weathercode {whens} ELSE 'Unknown' END"


WEATHER_DAILY_SQL = (
    f"SELECT *, {_weather_label_case()} AS weather_description, "
    "coalesce(precipitation_in > 0, FALSE) AS had_precipitation, coalesce(snowfall_in > 0, FALSE) AS had_snow "
    f"FROM ({WEATHER_FEED_SQL})"
)

# CSV fields are matched (not split), so commas inside quotes stay in their field.
_CSV_FIELDS = (
    "list_transform(regexp_extract_all({line}, '(?:^|,)(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), "
    "lambda x: replace(regexp_replace(x, '^\\s*\"|\"\\s*$', '', 'g'), '\"\"', '\"'))"
)


def _csv_fields(line: str) -> str:
    return _CSV_FIELDS.format(line=line)


HOLIDAY_FEED_CSV_SQL = (
    "WITH p AS (SELECT payload_id, string_split_regex(body, '\\r?\\n') AS lines FROM feed_payloads WHERE feed = 'holidays_csv'), "
    f"h AS (SELECT payload_id, lines, {_csv_fields('lines[1]')} AS header FROM p), "
    "x AS (SELECT payload_id, lines, "
    "list_position(list_transform(header, lambda c: contains(lower(c), 'date')), true) AS di, "
    "list_position(list_transform(header, lambda c: contains(lower(c), 'name') OR contains(lower(c), 'holiday')), true) AS ni "
    "FROM h), "
    "l AS (SELECT payload_id, di, ni, i, lines[i] AS line FROM (SELECT *, unnest(range(2, len(lines) + 1)) AS i FROM x) "
    "WHERE di > 0 AND ni > 0), "
    f"f AS (SELECT payload_id, i::INTEGER AS seq, {_csv_fields('line')} AS fields, di, ni FROM l) "
    f"SELECT payload_id, seq, try_strptime({sql_parts.trimmed('fields[di]')}, '%Y-%m-%d')::DATE AS business_date, "
    "fields[ni] AS holiday_name FROM f "
    f"WHERE try_strptime({sql_parts.trimmed('fields[di]')}, '%Y-%m-%d')::DATE BETWEEN DATE '{STUDY_START}' AND DATE '{STUDY_END}'"
)

HOLIDAY_SOURCE_FALLBACK_SQL = (
    f"WITH p AS ({HOLIDAY_FEED_CSV_SQL}), j AS ({HOLIDAY_FEED_JSON_SQL}) "
    "SELECT 'primary' AS source, payload_id, seq, business_date, holiday_name FROM p "
    "UNION ALL SELECT 'fallback', payload_id, pos::INTEGER, business_date, holiday_name FROM j "
    f"WHERE business_date BETWEEN DATE '{STUDY_START}' AND DATE '{STUDY_END}' AND (SELECT count(*) FROM p) = 0"
)

HOLIDAY_CALENDAR_SQL = (
    f"WITH c AS ({HOLIDAY_SOURCE_FALLBACK_SQL}), "
    "f AS (SELECT business_date, holiday_name FROM (SELECT *, row_number() OVER "
    "(PARTITION BY business_date ORDER BY payload_id, seq) AS rn FROM c) WHERE rn = 1), "
    f"d AS (SELECT unnest(generate_series(DATE '{STUDY_START}', DATE '{STUDY_END}', INTERVAL 1 DAY))::DATE AS business_date) "
    "SELECT d.business_date, f.holiday_name, f.holiday_name IS NOT NULL AS is_holiday "
    "FROM d LEFT JOIN f ON f.business_date = d.business_date"
)

# Distances are stated as correlated minima and maxima over all holidays.
HOLIDAY_PROXIMITY_SQL = (
    f"WITH h AS (SELECT business_date FROM ({HOLIDAY_CALENDAR_SQL}) WHERE is_holiday), "
    "o AS (SELECT DISTINCT property_id, business_date FROM room_type_stats WHERE business_date IS NOT NULL) "
    "SELECT property_id, business_date, "
    "((SELECT min(h.business_date) FROM h WHERE h.business_date > o.business_date) - o.business_date)::INTEGER "
    "AS days_to_next_holiday, "
    "(o.business_date - (SELECT max(h.business_date) FROM h WHERE h.business_date < o.business_date))::INTEGER "
    "AS days_from_last_holiday FROM o"
)
