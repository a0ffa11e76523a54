"""One row on the whole career of every team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.scores import played
from scorebook.operators.reshape import seated_teams
from scorebook.sources.archive import Archive

#: Championship divisions and finals.
CHAMPIONSHIP_TYPES = (3, 4)
COUNTS = ("matches", "wins", "losses", "ties")

TEAM_PROFILES_SQL = """
WITH listed AS (
  SELECT DISTINCT key, unnest(list_concat(red_teams, blue_teams)) AS team FROM match_results),
seats AS (
  SELECT team, m.year, event_key, red_score >= 0 AND blue_score >= 0 AS played, event_type IN (3, 4) AS championship,
         CASE WHEN list_contains(red_teams, team) AND list_contains(blue_teams, team) THEN NULL
              WHEN list_contains(red_teams, team) THEN sign(red_score - blue_score)
              ELSE sign(blue_score - red_score) END AS result
  FROM listed JOIN match_results m USING (key) LEFT JOIN tournaments t ON t.key = m.event_key
  WHERE team IS NOT NULL),
careers AS (
  SELECT team, min(year) FILTER (played) AS first_year, max(year) FILTER (played) AS last_year,
         count(DISTINCT year) FILTER (played) AS seasons, count(DISTINCT event_key) FILTER (played) AS events,
         count(DISTINCT year) FILTER (played AND championship) AS championships,
         count(*) FILTER (played) AS matches, count(*) FILTER (played AND result = 1) AS wins,
         count(*) FILTER (played AND result = -1) AS losses, count(*) FILTER (played AND result = 0) AS ties
  FROM seats GROUP BY team),
honours AS (SELECT team_key AS team, count(*) AS awards FROM award_results WHERE team_key IS NOT NULL GROUP BY team_key)
SELECT team, nickname, first_year, last_year, coalesce(seasons, 0), coalesce(events, 0), coalesce(championships, 0),
       coalesce(matches, 0), coalesce(wins, 0), coalesce(losses, 0), coalesce(ties, 0), coalesce(awards, 0)
FROM careers FULL JOIN honours USING (team) FULL JOIN (SELECT key AS team, nickname FROM team_roster) USING (team)
"""


def careers_of(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Per team in ``matches``: its seasons, events and results. Matches are first counted per team, season
    and event, and only those counts meet the events."""
    result = F.when(F.col("red") & F.col("blue"), None).when(F.col("red"), F.sign("lead")).otherwise(-F.sign("lead"))
    seats = matches.select("year", "event_key", F.coalesce(played(), F.lit(False)).alias("played"),
                           (F.col("red_score") - F.col("blue_score")).alias("lead"), F.inline(seated_teams()))
    times = lambda c: F.count(F.when(F.col("played") & c, 1))
    stays = seats.withColumn("result", result).groupBy("team", "year", "event_key").agg(
        times(F.lit(True)).alias("matches"), times(F.col("result") == 1).alias("wins"),
        times(F.col("result") == -1).alias("losses"), times(F.col("result") == 0).alias("ties"))
    titles = events.where(F.col("event_type").isin(*CHAMPIONSHIP_TYPES)).select(
        F.col("key").alias("event_key"), F.lit(True).alias("championship"))
    stays = stays.join(titles, "event_key", "left")
    present = lambda column, c=F.lit(True): F.when((F.col("matches") > 0) & c, F.col(column))
    return stays.groupBy("team").agg(
        F.min(present("year")).alias("first_year"), F.max(present("year")).alias("last_year"),
        F.count_distinct(present("year")).alias("seasons"), F.count_distinct(present("event_key")).alias("events"),
        F.count_distinct(present("year", F.col("championship"))).alias("championships"),
        *[F.sum(c).alias(c) for c in COUNTS])


def team_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per team of the matches, awards or roster: nickname, first and last season, and how many seasons,
    events, championships, matches, wins, losses, ties and awards it has."""
    a = Archive(spark, root)
    awards = a.awards.where("team_key is not null").groupBy(F.col("team_key").alias("team")).agg(
        F.count("*").alias("awards"))
    roster = a.teams.where("key is not null").select(F.col("key").alias("team"), "nickname")
    every = careers_of(a.matches, a.events).join(awards, "team", "full").join(roster, "team", "full")
    return every.select("team", "nickname", "first_year", "last_year", *[
        F.coalesce(c, F.lit(0)).alias(c) for c in ("seasons", "events", "championships", *COUNTS, "awards")])
