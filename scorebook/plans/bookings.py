"""Teams that the archive has playing at several events on the same days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.functions.scores import played
from scorebook.sources.archive import Archive

DOUBLE_BOOKED_TEAMS_SQL = """
WITH lasting AS (
  SELECT key, TRY_CAST(start_date AS DATE) AS start_date, TRY_CAST(end_date AS DATE) AS end_date FROM tournaments),
seen AS (
  SELECT DISTINCT event_key, unnest(list_concat(red_teams, blue_teams)) AS team
  FROM match_results WHERE red_score >= 0 AND blue_score >= 0),
stays AS (
  SELECT team, event_key, start_date, end_date FROM seen JOIN lasting ON key = event_key
  WHERE team IS NOT NULL AND start_date <= end_date)
SELECT a.team, a.event_key, a.start_date, a.end_date, count(*) AS overlapping
FROM stays a JOIN stays b ON a.team = b.team AND a.event_key <> b.event_key
                         AND a.start_date <= b.end_date AND b.start_date <= a.end_date
GROUP BY ALL
"""


def _date(column: str) -> Column:
    return F.when(F.col(column).rlike(r"^\d{4}-\d{2}-\d{2}$"), F.col(column).try_cast("date")).alias(column)


def double_booked_of(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Events are not paired. Those that overlap an event are all that began by its last day, less those
    that were over before its first, and both follow from running counts over the team's days, of which
    a calendar has few however many events it lists."""
    lasting = events.select(F.col("key").alias("event_key"), _date("start_date"), _date("end_date")).where(
        "start_date <= end_date")
    seen = matches.where(played()).select("event_key", F.explode(F.concat("red_teams", "blue_teams")).alias("team"))
    stays = seen.where("team is not null").distinct().join(lasting, "event_key")
    days = stays.select("team", F.inline(F.array(
        F.struct(F.col("start_date").alias("day"), F.lit(1).alias("begins"), F.lit(0).alias("ends")),
        F.struct(F.col("end_date").alias("day"), F.lit(0).alias("begins"), F.lit(1).alias("ends")))))
    so_far = Window.partitionBy("team").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.groupBy("team", "day").agg(F.sum("begins").alias("begins"), F.sum("ends").alias("ends")).select(
        "team", "day", F.sum("begins").over(so_far).alias("begun"),
        (F.sum("ends").over(so_far) - F.col("ends")).alias("over"))
    begun = days.select("team", F.col("day").alias("end_date"), "begun")
    over = days.select("team", F.col("day").alias("start_date"), "over")
    return (stays.join(begun, ["team", "end_date"]).join(over, ["team", "start_date"])
            .withColumn("overlapping", F.col("begun") - F.col("over") - 1).where("overlapping > 0")
            .select("team", "event_key", "start_date", "end_date", "overlapping"))


def double_booked_teams(spark: SparkSession, root: str) -> DataFrame:
    """Per team and event at which it played: the event's days and how many other events of the team
    share one of them, where any does. Events without valid dates are left out."""
    a = Archive(spark, root)
    return double_booked_of(a.matches, a.events)
