"""Team-centred queries: match history, appearances, events played, roster lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.scores import on_either_side, played
from scorebook.sources.archive import Archive

DEFAULT_TEAM = "frc100"

TEAM_MATCH_HISTORY_SQL = """
SELECT * FROM match_results
WHERE coalesce(list_contains(red_teams, 'frc100'), false)
   OR coalesce(list_contains(blue_teams, 'frc100'), false)
"""


def team_match_history(spark: SparkSession, root: str, team: str = DEFAULT_TEAM) -> DataFrame:
    """Every stored match the team played on either alliance (exact key, no trimming)."""
    return Archive(spark, root).matches.where(on_either_side(team))


def appearances_of(matches: DataFrame) -> DataFrame:
    """One row per element of each alliance array: the team, its side and both scores.

    A single ``explode`` of the two sides' ``transform``ed arrays: no join, no shuffle.
    """
    def side(arr: str, name: str, own: str, other: str):
        return F.transform(F.col(arr), lambda t: F.struct(
            t.alias("team"), F.lit(name).alias("alliance"),
            F.col(own).alias("score"), F.col(other).alias("other_score")))

    both = F.concat(side("red_teams", "red", "red_score", "blue_score"),
                    side("blue_teams", "blue", "blue_score", "red_score"))
    return (matches.select("key", "event_key", "year", "comp_level", "time",
                           F.explode(both).alias("s"))
            .select("key", "event_key", "year", "comp_level", "s.team", "s.alliance",
                    "s.score", "s.other_score", "time"))


TEAM_MATCH_APPEARANCES_SQL = """
SELECT key, event_key, year, comp_level, unnest(red_teams) AS team, 'red' AS alliance,
       red_score AS score, blue_score AS other_score, time FROM match_results
UNION ALL
SELECT key, event_key, year, comp_level, unnest(blue_teams) AS team, 'blue' AS alliance,
       blue_score AS score, red_score AS other_score, time FROM match_results
"""


def team_match_appearances(spark: SparkSession, root: str) -> DataFrame:
    """One row per team per match with its side and the two scores, as stored."""
    return appearances_of(Archive(spark, root).matches)


TEAM_EVENTS_SQL = """
SELECT DISTINCT e.name, e.year, e.city FROM tournaments e
WHERE e.key IN (SELECT event_key FROM match_results
                WHERE list_contains(red_teams, 'frc100') OR list_contains(blue_teams, 'frc100'))
"""


def _events_played(a: Archive, team: str) -> DataFrame:
    keys = a.matches.where(on_either_side(team)).select("event_key")
    return a.events.join(keys, a.events.key == keys.event_key, "left_semi")


def team_events(spark: SparkSession, root: str, team: str = DEFAULT_TEAM) -> DataFrame:
    """Distinct (name, year, city) of every event the team played a match at."""
    return _events_played(Archive(spark, root), team).select("name", "year", "city").distinct()


TEAM_EVENTS_IN_SEASON_SQL = """
SELECT DISTINCT e.name, e.city, e.state_prov FROM tournaments e
WHERE e.year = 2024 AND e.key IN (
  SELECT event_key FROM match_results
  WHERE list_contains(red_teams, 'frc100') OR list_contains(blue_teams, 'frc100'))
"""


def team_events_in_season(spark: SparkSession, root: str, team: str = DEFAULT_TEAM,
                          year: int = 2024) -> DataFrame:
    """Distinct (name, city, state_prov) of the season's events the team played at."""
    a = Archive(spark, root)
    keys = a.matches.where(on_either_side(team)).select("event_key")
    ev = a.events.where(F.col("year") == year)
    return (ev.join(keys, ev.key == keys.event_key, "left_semi")
            .select("name", "city", "state_prov").distinct())


TEAM_EVENT_PAIRS_SQL = """
WITH p AS (
  SELECT DISTINCT team, event_key FROM (
    SELECT unnest(red_teams) AS team, event_key FROM match_results
    UNION ALL SELECT unnest(blue_teams) AS team, event_key FROM match_results)
  WHERE team IS NOT NULL)
SELECT p.team, p.event_key, e.year, e.name, e.city FROM p JOIN tournaments e ON p.event_key = e.key
"""


def team_event_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every (team, event) with a match played, for all teams at once, with the event's
    season, name and city. Pairs are made distinct with map-side partial aggregation, so a
    team or event holding many matches does not concentrate rows in one task."""
    a = Archive(spark, root)
    teams = F.concat(F.col("red_teams"), F.col("blue_teams"))
    pairs = (a.matches.select(F.explode(teams).alias("team"), "event_key")
             .where(F.col("team").isNotNull()).distinct())
    ev = a.events.select(F.col("key").alias("event_key"), "year", "name", "city")
    return pairs.join(ev, "event_key", "inner").select("team", "event_key", "year", "name", "city")


DEFAULT_CITY, DEFAULT_STATE = "Peñaverde", "KX"

TEAMS_IN_CITY_SQL = f"""
SELECT team_number, nickname, rookie_year FROM team_roster
WHERE city = '{DEFAULT_CITY}' AND state_prov = '{DEFAULT_STATE}'
"""


def teams_in_city(spark: SparkSession, root: str, city: str = DEFAULT_CITY,
                  state: str = DEFAULT_STATE) -> DataFrame:
    """Roster teams whose city and state equal the given text exactly."""
    t = Archive(spark, root).teams
    return (t.where((F.col("city") == city) & (F.col("state_prov") == state))
            .select("team_number", "nickname", "rookie_year"))


TEAM_SEASON_RECORDS_SQL = """
WITH a AS (
  SELECT year, unnest(red_teams) AS team, red_score AS score, blue_score AS other_score
  FROM match_results WHERE red_score >= 0 AND blue_score >= 0
  UNION ALL
  SELECT year, unnest(blue_teams) AS team, blue_score, red_score
  FROM match_results WHERE red_score >= 0 AND blue_score >= 0)
SELECT team, year, count(*) AS played,
       count(*) FILTER (WHERE score > other_score) AS wins,
       count(*) FILTER (WHERE score < other_score) AS losses,
       count(*) FILTER (WHERE score = other_score) AS ties,
       avg(CAST(score AS DOUBLE)) AS avg_score, avg(CAST(other_score AS DOUBLE)) AS avg_other_score
FROM a WHERE team IS NOT NULL GROUP BY team, year
"""


def team_season_records(spark: SparkSession, root: str) -> DataFrame:
    """Per team and season over played matches (both scores >= 0): matches played, wins,
    losses, ties, and the mean own and opponent score. One pass over the appearances with
    map-side combining, so a team playing a large share of the matches is no hot spot."""
    app = appearances_of(Archive(spark, root).matches.where(played()))
    s, o = F.col("score"), F.col("other_score")
    return (app.where(F.col("team").isNotNull()).groupBy("team", "year").agg(
        F.count("*").alias("played"),
        F.count(F.when(s > o, 1)).alias("wins"),
        F.count(F.when(s < o, 1)).alias("losses"),
        F.count(F.when(s == o, 1)).alias("ties"),
        F.avg(s.cast("double")).alias("avg_score"),
        F.avg(o.cast("double")).alias("avg_other_score")))
