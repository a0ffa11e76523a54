"""How many of each season's new teams keep competing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.scores import played
from scorebook.sources.archive import Archive

TEAM_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT year, unnest(list_concat(red_teams, blue_teams)) AS team
  FROM match_results WHERE red_score >= 0 AND blue_score >= 0),
first AS (SELECT team, min(year) AS cohort FROM active WHERE team IS NOT NULL GROUP BY team),
sizes AS (SELECT cohort, count(*) AS teams FROM first GROUP BY cohort),
seen AS (SELECT cohort, year, count(*) AS active FROM active JOIN first USING (team) GROUP BY ALL)
SELECT s.cohort, y.year, s.teams, coalesce(seen.active, 0) AS active
FROM sizes s JOIN (SELECT DISTINCT year FROM seen) y ON y.year >= s.cohort
LEFT JOIN seen ON seen.cohort = s.cohort AND seen.year = y.year
"""


def team_retention_of(matches: DataFrame) -> DataFrame:
    """Each team shrinks to the set of its active years before the shuffle, and equal sets are
    counted together, so what remains depends on the number of seasons alone."""
    teams = matches.where(played()).select("year", F.explode(F.concat("red_teams", "blue_teams")).alias("team"))
    careers = (teams.where("team is not null").groupBy("team").agg(F.sort_array(F.collect_set("year")).alias("years"))
               .groupBy("years").agg(F.count("*").alias("teams")))
    seasons = teams.where("team is not null").select("year").distinct().collect()
    later = F.filter(F.array(*[F.lit(r.year) for r in seasons]).cast("array<int>"), lambda y: y >= F.get("years", F.lit(0)))
    return (careers.select(F.get("years", F.lit(0)).alias("cohort"), "years", "teams", F.explode(later).alias("year"))
            .groupBy("cohort", "year").agg(
                F.sum("teams").alias("teams"),
                F.sum(F.when(F.array_contains("years", F.col("year")), F.col("teams")).otherwise(0)).alias("active")))


def team_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort (the teams first active in a season) and season from then on: the cohort's teams
    and how many of them played a match in that season."""
    return team_retention_of(Archive(spark, root).matches)
