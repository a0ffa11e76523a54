"""How often any two teams played together and against each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.scores import played
from scorebook.operators.reshape import seated_teams
from scorebook.sources.archive import Archive

TEAM_PAIR_RECORDS_SQL = """
WITH seats AS (
  SELECT DISTINCT key, red_score - blue_score AS lead, red_teams AS r, blue_teams AS b,
         unnest(list_concat(red_teams, blue_teams)) AS team
  FROM match_results WHERE red_score >= 0 AND blue_score >= 0),
met AS (
  SELECT one.team AS team_1, two.team AS team_2, one.lead,
         list_contains(one.r, one.team) AS r1, list_contains(one.b, one.team) AS b1,
         list_contains(one.r, two.team) AS r2, list_contains(one.b, two.team) AS b2
  FROM seats one JOIN seats two ON one.key = two.key AND one.team < two.team)
SELECT team_1, team_2,
       count(*) FILTER ((r1 AND r2) OR (b1 AND b2)) AS together,
       count(*) FILTER ((lead > 0 AND r1 AND r2) OR (lead < 0 AND b1 AND b2)) AS together_won,
       count(*) FILTER ((r1 AND b2) OR (b1 AND r2)) AS against,
       count(*) FILTER ((lead > 0 AND r1 AND b2) OR (lead < 0 AND b1 AND r2)) AS team_1_won,
       count(*) FILTER ((lead > 0 AND r2 AND b1) OR (lead < 0 AND b2 AND r1)) AS team_2_won
FROM met GROUP BY team_1, team_2
"""


def _times(condition: Column) -> Column:
    return F.sum(condition.cast("int"))


def team_pair_records_of(matches: DataFrame) -> DataFrame:
    """A match gives each pair of its teams once, with the side that each is on, so one aggregate with
    map-side sums is all that is shuffled."""
    m = matches.where(played()).select(
        (F.col("red_score") - F.col("blue_score")).alias("lead"), seated_teams().alias("seats"))
    pairs = F.flatten(F.transform("seats", lambda a: F.transform(
        F.filter("seats", lambda b: a.team < b.team), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    m = m.select("lead", F.inline(pairs))
    red, blue = F.col("lead") > 0, F.col("lead") < 0
    both_red, both_blue = F.col("a.red") & F.col("b.red"), F.col("a.blue") & F.col("b.blue")
    a_red, b_red = F.col("a.red") & F.col("b.blue"), F.col("b.red") & F.col("a.blue")
    return m.groupBy(F.col("a.team").alias("team_1"), F.col("b.team").alias("team_2")).agg(
        _times(both_red | both_blue).alias("together"),
        _times((red & both_red) | (blue & both_blue)).alias("together_won"),
        _times(a_red | b_red).alias("against"),
        _times((red & a_red) | (blue & b_red)).alias("team_1_won"),
        _times((red & b_red) | (blue & a_red)).alias("team_2_won"))


def team_pair_records(spark: SparkSession, root: str) -> DataFrame:
    """Per pair of teams that met in a played match: matches together and against each other, and who
    won them. ``team_1`` has the smaller key."""
    return team_pair_records_of(Archive(spark, root).matches)
