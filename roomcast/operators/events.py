"""Local event signals per market and day: home games, tennis days and concerts.

Every market names its teams and venues; schedules and ticket listings arrive as
landed payloads.  Each signal becomes a distinct ``(market_id, date)`` set, the
sets are pooled with one grouped aggregation and left-joined to a dense market
calendar, and the distance to the next event day is a bounded forward window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.functions import day_range
from roomcast.operators.temporal import days_to_next_flag
from roomcast.sources.feeds import (
    baseball_games,
    basketball_log,
    hockey_games,
    listing_events,
    venue_search_results,
)

LEAGUE_FLAGS = ["is_baseball_home_game", "is_hockey_home_game", "is_basketball_home_game"]
OTHER_FLAGS = ["is_tennis_event", "is_major_concert", "is_local_music_event"]
BASE_FLAGS = LEAGUE_FLAGS + OTHER_FLAGS
DAY_COLUMNS = [
    "event_count", "is_major_event_day", *BASE_FLAGS, "is_major_sports_event", "days_to_next_event",
]

# Signal name of each base flag in the pooled signal table.
_SIGNAL_OF = {
    "is_baseball_home_game": "baseball",
    "is_hockey_home_game": "hockey",
    "is_basketball_home_game": "basketball",
    "is_tennis_event": "tennis",
    "is_major_concert": "major_concert",
    "is_local_music_event": "local_music",
}


def _listed(markets: DataFrame, list_col: str, alias: str) -> DataFrame:
    return markets.select("market_id", F.explode(list_col).alias(alias))


def baseball_home_dates(payloads: DataFrame, markets: DataFrame) -> DataFrame:
    """Distinct home-game days per market and listed baseball team."""
    teams = _listed(markets, "baseball_team_ids", "team_id")
    games = baseball_games(payloads).filter(F.col("game_date").isNotNull())
    return games.join(teams, (games.market_id == teams.market_id) & (games.home_team_id == teams.team_id)).select(
        teams.market_id, teams.team_id, games.game_date
    ).distinct()


def hockey_home_dates(payloads: DataFrame, markets: DataFrame) -> DataFrame:
    """Distinct home-game days per market and listed hockey abbreviation (exact match)."""
    teams = _listed(markets, "hockey_team_abbrevs", "abbrev")
    games = hockey_games(payloads).filter(F.col("game_date").isNotNull())
    return games.join(teams, (games.market_id == teams.market_id) & (games.home_abbrev == teams.abbrev)).select(
        teams.market_id, teams.abbrev, games.game_date
    ).distinct()


def basketball_home_dates(payloads: DataFrame, markets: DataFrame) -> DataFrame:
    """Distinct home-game days per market and listed basketball team (no ``@`` in the matchup)."""
    teams = _listed(markets, "basketball_team_ids", "team_id")
    log = basketball_log(payloads).filter(
        F.col("game_date").isNotNull() & ~F.coalesce(F.col("matchup").contains("@"), F.lit(False))
    )
    return log.join(teams, ["market_id", "team_id"]).select("market_id", "team_id", "game_date").distinct()


def ticket_listings(payloads: DataFrame) -> DataFrame:
    """Every ticketed event across the landed listing pages."""
    return listing_events(payloads)


def resolve_venues(payloads: DataFrame, markets: DataFrame) -> DataFrame:
    """Each market's concert venues resolved to the first search result containing the name.

    Results are matched to the search that asked for them (an equi-join on market
    and query text) and then tested with a case-insensitive ``contains``; the first
    hit in result order is kept with ``min_by``.  Unresolved venues give no row.
    """
    wanted = _listed(markets, "concert_venues", "venue_name").distinct()
    results = venue_search_results(payloads)
    joined = results.join(
        wanted, (results.market_id == wanted.market_id) & (results.query == wanted.venue_name)
    ).filter(F.lower(results.name).contains(F.lower(wanted.venue_name)))
    return joined.groupBy(wanted.market_id, wanted.venue_name).agg(
        F.min_by(results.venue_id, F.struct(results.payload_id, results.pos)).alias("venue_id")
    )


def classify_concerts(payloads: DataFrame, markets: DataFrame) -> DataFrame:
    """Distinct major-concert and local-music days per market.

    A listing is a major concert when its segment is exactly ``Music`` and it was
    listed for one of the market's concert venues that resolves; it is also local
    music when that venue is one of the market's local music venues.
    """
    listings = ticket_listings(payloads).filter(
        (F.col("segment") == F.lit("Music")) & F.col("event_date").isNotNull()
    )
    resolved = resolve_venues(payloads, markets).select("market_id", F.col("venue_name").alias("venue_query"))
    local = _listed(markets, "local_music_venues", "venue_query").distinct().withColumn("_local", F.lit(True))
    major = listings.join(resolved, ["market_id", "venue_query"], "left_semi")
    tagged = major.join(local, ["market_id", "venue_query"], "left")
    concerts = tagged.select("market_id", F.lit("major_concert").alias("kind"), "event_date")
    local_music = tagged.filter(F.col("_local")).select("market_id", F.lit("local_music").alias("kind"), "event_date")
    return concerts.unionByName(local_music).distinct()


def venue_event_days(payloads: DataFrame, markets: DataFrame) -> DataFrame:
    """Days with a ``Music`` listing on a page for one of a market's concert or local music venues.

    A venue counts whether or not its search resolves, and each list on its own.
    """
    listings = ticket_listings(payloads).filter(
        (F.col("segment") == F.lit("Music")) & F.col("event_date").isNotNull()
    )
    venues = _listed(markets, "concert_venues", "venue_query").withColumn("kind", F.lit("major_concert")).unionByName(
        _listed(markets, "local_music_venues", "venue_query").withColumn("kind", F.lit("local_music"))
    )
    return listings.join(venues.distinct(), ["market_id", "venue_query"]).select("market_id", "kind", "event_date").distinct()


def event_signals(payloads: DataFrame, markets: DataFrame) -> DataFrame:
    """All signal days as ``(market_id, business_date, signal)``; one row per team and day for leagues."""
    baseball = baseball_home_dates(payloads, markets).select(
        "market_id", F.col("game_date").alias("business_date"), F.lit("baseball").alias("signal")
    )
    hockey = hockey_home_dates(payloads, markets).select(
        "market_id", F.col("game_date").alias("business_date"), F.lit("hockey").alias("signal")
    )
    basketball = basketball_home_dates(payloads, markets).select(
        "market_id", F.col("game_date").alias("business_date"), F.lit("basketball").alias("signal")
    )
    tennis = (
        _listed(markets, "tennis_dates", "_day")
        .select("market_id", F.try_to_date("_day", "yyyy-MM-dd").alias("business_date"))
        .filter(F.col("business_date").isNotNull())
        .distinct()
        .withColumn("signal", F.lit("tennis"))
    )
    concerts = venue_event_days(payloads, markets).select(
        "market_id", F.col("event_date").alias("business_date"), F.col("kind").alias("signal")
    )
    return baseball.unionByName(hockey).unionByName(basketball).unionByName(tennis).unionByName(concerts)


def event_calendar(payloads: DataFrame, markets: DataFrame, start: str, end: str) -> DataFrame:
    """Daily event table per market over ``[start, end]``.

    ``event_count`` counts listed teams playing at home plus the tennis, concert and
    local-music flags; ``days_to_next_event`` is the distance to the next major event
    day, 0 on one and at most 14.
    """
    signals = event_signals(payloads, markets)
    per_day = signals.groupBy("market_id", "business_date").agg(
        *[F.bool_or(F.col("signal") == F.lit(_SIGNAL_OF[f])).alias(f) for f in BASE_FLAGS],
        F.count(F.lit(1)).cast("int").alias("event_count"),
    )
    spine = markets.select(
        "market_id", F.explode(day_range(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("business_date")
    )
    daily = spine.join(per_day, ["market_id", "business_date"], "left")
    daily = daily.select(
        "market_id",
        "business_date",
        *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in BASE_FLAGS],
        F.coalesce(F.col("event_count"), F.lit(0)).cast("int").alias("event_count"),
    )
    sports = F.col(LEAGUE_FLAGS[0]) | F.col(LEAGUE_FLAGS[1]) | F.col(LEAGUE_FLAGS[2])
    anything = sports | F.col(OTHER_FLAGS[0]) | F.col(OTHER_FLAGS[1]) | F.col(OTHER_FLAGS[2])
    daily = daily.withColumns({"is_major_sports_event": sports, "is_major_event_day": anything})
    daily = days_to_next_flag(daily, "is_major_event_day", ["market_id"], cap=14)
    return daily.select(
        "market_id",
        "business_date",
        *BASE_FLAGS,
        "is_major_sports_event",
        "is_major_event_day",
        "event_count",
        "days_to_next_event",
    )
