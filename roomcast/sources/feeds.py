"""Landed feed payloads (CSV or JSON text in a ``body`` column) unpacked into rows.

The feeds were fetched once and landed as text, one payload per row of
``feed_payloads``.  Parsing is ``from_json`` / regular-expression work on the
executors, so any number of seasons, markets and pages unpack in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.functions import strip_text

_CSV_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

HOLIDAY_JSON = "array<struct<date:string,localName:string>>"
WEATHER_JSON = (
    "struct<daily:struct<time:array<string>,temperature_2m_max:array<double>,"
    "temperature_2m_min:array<double>,temperature_2m_mean:array<double>,"
    "precipitation_sum:array<double>,snowfall_sum:array<double>,"
    "windspeed_10m_max:array<double>,weathercode:array<double>>>"
)
BASEBALL_JSON = "struct<dates:array<struct<date:string,games:array<struct<teams:struct<home:struct<team:struct<id:bigint>>>>>>>>"
HOCKEY_JSON = "struct<games:array<struct<gameDate:string,homeTeam:struct<abbrev:string>>>>"
BASKETBALL_JSON = "struct<rows:array<struct<Team_ID:bigint,GAME_DATE:string,MATCHUP:string>>>"
VENUES_JSON = "struct<query:string,_embedded:struct<venues:array<struct<id:string,name:string>>>>"
LISTINGS_JSON = (
    "struct<venue_query:string,_embedded:struct<events:array<struct<"
    "dates:struct<start:struct<localDate:string>>,"
    "classifications:array<struct<segment:struct<name:string>>>>>>>"
)

# Source measure name in the weather payload -> column name in our tables.
WEATHER_MEASURES = {
    "temperature_2m_max": "temp_max_f",
    "temperature_2m_min": "temp_min_f",
    "temperature_2m_mean": "temp_mean_f",
    "precipitation_sum": "precipitation_in",
    "snowfall_sum": "snowfall_in",
    "windspeed_10m_max": "windspeed_max_mph",
}


def feed(payloads: DataFrame, name: str) -> DataFrame:
    """Payloads of one feed."""
    return payloads.filter(F.col("feed") == F.lit(name))


def csv_fields(line: F.Column) -> F.Column:
    """Fields of one CSV line: commas inside double quotes do not split, quotes are removed."""
    parts = F.split(line, _CSV_SPLIT)
    return F.transform(
        parts, lambda f: F.regexp_replace(F.regexp_replace(f, r'^\s*"|"\s*$', ""), '""', '"')
    )


def _first_matching(header: F.Column, *words: str) -> F.Column:
    """1-based index of the first header containing any of ``words`` (case ignored), else 0."""
    def hit(h):
        low = F.lower(h)
        cond = low.contains(words[0])
        for w in words[1:]:
            cond = cond | low.contains(w)
        return cond

    return F.array_position(F.transform(header, hit), True).cast("int")


def holiday_csv_rows(payloads: DataFrame, start: str, end: str) -> DataFrame:
    """Holiday rows of the headered CSV feed.

    The date column is the first header containing ``date`` and the name column the
    first containing ``name`` or ``holiday``, case ignored.  Lines whose date does
    not parse as ``yyyy-MM-dd`` or lies outside ``[start, end]`` are dropped.  ``seq``
    is the 1-based line number in the body (the header is line 1).
    """
    lines = F.split(F.col("body"), r"\r?\n")
    staged = feed(payloads, "holidays_csv").select("payload_id", lines.alias("_lines"))
    staged = staged.select(
        "payload_id",
        "_lines",
        csv_fields(F.element_at("_lines", 1)).alias("_header"),
    ).select(
        "payload_id",
        "_lines",
        _first_matching(F.col("_header"), "date").alias("_date_idx"),
        _first_matching(F.col("_header"), "name", "holiday").alias("_name_idx"),
    )
    rows = staged.filter((F.col("_date_idx") > 0) & (F.col("_name_idx") > 0)).select(
        "payload_id", "_date_idx", "_name_idx", F.posexplode("_lines").alias("_pos", "_line")
    ).filter(F.col("_pos") > 0)
    fields = csv_fields(F.col("_line"))
    parsed = rows.select(
        "payload_id",
        (F.col("_pos") + 1).cast("int").alias("seq"),
        F.try_to_date(strip_text(F.try_element_at(fields, F.col("_date_idx"))), "yyyy-MM-dd").alias("business_date"),
        F.try_element_at(fields, F.col("_name_idx")).alias("holiday_name"),
    )
    return parsed.filter(
        F.col("business_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )


def holiday_json_rows(payloads: DataFrame) -> DataFrame:
    """One row per element of the yearly JSON holiday arrays; unparseable dates dropped."""
    items = feed(payloads, "holidays_json").select(
        "payload_id", F.posexplode(F.from_json("body", HOLIDAY_JSON)).alias("pos", "_h")
    )
    return items.select(
        "payload_id",
        F.col("pos").cast("int"),
        F.try_to_date(F.col("_h.date"), "yyyy-MM-dd").alias("business_date"),
        F.col("_h.localName").alias("holiday_name"),
    ).filter(F.col("business_date").isNotNull())


def weather_rows(payloads: DataFrame) -> DataFrame:
    """One row per market and position of the parallel daily weather arrays."""
    daily = feed(payloads, "weather").select("market_id", F.from_json("body", WEATHER_JSON)["daily"].alias("d"))
    names = ["time", *WEATHER_MEASURES, "weathercode"]
    zipped = F.arrays_zip(*[F.col("d")[n].alias(n) for n in names])
    rows = daily.select("market_id", F.explode(zipped).alias("_r"))
    return rows.select(
        "market_id",
        F.try_to_date(F.col("_r.time"), "yyyy-MM-dd").alias("business_date"),
        *[F.col(f"_r.{src}").alias(dst) for src, dst in WEATHER_MEASURES.items()],
        F.col("_r.weathercode").cast("int").alias("weathercode"),
    )


def baseball_games(payloads: DataFrame) -> DataFrame:
    """``(market_id, home_team_id, game_date)`` per scheduled game."""
    dates = feed(payloads, "baseball").select(
        "market_id", F.explode(F.from_json("body", BASEBALL_JSON)["dates"]).alias("_d")
    )
    games = dates.select(
        "market_id",
        F.try_to_date(F.col("_d.date"), "yyyy-MM-dd").alias("game_date"),
        F.explode("_d.games").alias("_g"),
    )
    return games.select("market_id", F.col("_g.teams.home.team.id").alias("home_team_id"), "game_date")


def hockey_games(payloads: DataFrame) -> DataFrame:
    """``(market_id, home_abbrev, game_date)``; the date is the first 10 characters of ``gameDate``."""
    games = feed(payloads, "hockey").select(
        "market_id", F.explode(F.from_json("body", HOCKEY_JSON)["games"]).alias("_g")
    )
    return games.select(
        "market_id",
        F.col("_g.homeTeam.abbrev").alias("home_abbrev"),
        F.try_to_date(F.substring("_g.gameDate", 1, 10), "yyyy-MM-dd").alias("game_date"),
    )


def basketball_log(payloads: DataFrame) -> DataFrame:
    """``(market_id, team_id, matchup, game_date)`` per game-log row; ``MON DD, YYYY`` dates."""
    rows = feed(payloads, "basketball").select(
        "market_id", F.explode(F.from_json("body", BASKETBALL_JSON)["rows"]).alias("_r")
    )
    return rows.select(
        "market_id",
        F.col("_r.Team_ID").alias("team_id"),
        F.col("_r.MATCHUP").alias("matchup"),
        F.try_to_date(strip_text(F.col("_r.GAME_DATE")), "MMM d, yyyy").alias("game_date"),
    )


def venue_search_results(payloads: DataFrame) -> DataFrame:
    """``(market_id, query, pos, venue_id, name)`` per venue search result, in result order."""
    parsed = feed(payloads, "venues").select(
        "market_id", "payload_id", F.from_json("body", VENUES_JSON).alias("_v")
    )
    return parsed.select(
        "market_id",
        "payload_id",
        F.col("_v.query").alias("query"),
        F.posexplode("_v._embedded.venues").alias("pos", "_r"),
    ).select("market_id", "payload_id", "query", "pos", F.col("_r.id").alias("venue_id"), F.col("_r.name").alias("name"))


def listing_events(payloads: DataFrame) -> DataFrame:
    """Ticketed events of every listing page, skipping events without a local date.

    ``segment`` is the name of the first classification's segment, ``''`` when
    there is none.
    """
    pages = feed(payloads, "listings").select(
        "payload_id", "market_id", F.from_json("body", LISTINGS_JSON).alias("_p")
    )
    events = pages.select(
        "payload_id",
        "market_id",
        F.col("_p.venue_query").alias("venue_query"),
        F.posexplode("_p._embedded.events").alias("pos", "_e"),
    )
    first_segment = F.get(F.col("_e.classifications"), 0)["segment"]["name"]
    out = events.select(
        "payload_id",
        F.col("pos").cast("int"),
        "market_id",
        "venue_query",
        F.col("_e.dates.start.localDate").alias("_local"),
        F.coalesce(first_segment, F.lit("")).alias("segment"),
    )
    return out.filter(F.col("_local").isNotNull()).select(
        "payload_id",
        "pos",
        "market_id",
        "venue_query",
        F.try_to_date("_local", "yyyy-MM-dd").alias("event_date"),
        "segment",
    )
