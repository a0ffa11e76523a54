"""Season-level score summaries and the list of seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.sources.archive import Archive

SEASONS_SQL = "SELECT DISTINCT year FROM tournaments WHERE year IS NOT NULL"


def seasons(spark: SparkSession, root: str) -> DataFrame:
    """Seasons that have events in the archive, newest first."""
    ev = Archive(spark, root).events
    return ev.where(F.col("year").isNotNull()).select("year").distinct().orderBy(F.desc("year"))


AVG_RED_SCORE_BY_YEAR_SQL = """
SELECT year, CAST(avg(red_score) AS DOUBLE) AS avg_score FROM match_results GROUP BY year
"""


def avg_red_score_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean red score per season over all stored matches; unplayed (-1) scores included."""
    m = Archive(spark, root).matches
    return m.groupBy("year").agg(F.avg("red_score").cast("double").alias("avg_score"))


AVG_ALLIANCE_SCORE_BY_YEAR_SQL = """
SELECT year, avg((CAST(red_score AS DOUBLE) + CAST(blue_score AS DOUBLE)) / 2) AS avg_total_score
FROM match_results GROUP BY year
"""


def avg_alliance_score_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean per season of ``(red + blue) / 2`` in real numbers: a per-alliance mean, not a
    match total. Rows with a NULL score are left out; negative scores are kept."""
    m = Archive(spark, root).matches
    half_sum = (F.col("red_score").cast("double") + F.col("blue_score").cast("double")) / 2
    return m.groupBy("year").agg(F.avg(half_sum).alias("avg_total_score"))
