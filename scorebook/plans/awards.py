"""Award queries. The stored lookup name of an award code (``award_names``) is canonical;
the name given at the event is kept on each recipient row but is not used to match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.sources.archive import Archive

DEFAULT_PATTERN = "%founders%"

AWARD_WINNERS_BY_NAME_SQL = f"""
SELECT a.year, a.event_key, a.team_key FROM award_results a
JOIN award_names t ON a.award_type = t.award_type WHERE t.name ILIKE '{DEFAULT_PATTERN}'
"""


def _named(a: Archive) -> DataFrame:
    return a.award_types.select("award_type", F.col("name").alias("stored_name"))


def award_winners_by_name(spark: SparkSession, root: str,
                          pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Recipients of awards whose stored name matches a case-insensitive LIKE pattern,
    newest season first. ``%`` is any run of characters and ``_`` any one; a backslash is
    itself."""
    a = Archive(spark, root)
    codes = _named(a).where(F.col("stored_name").ilike(pattern.replace("\\", "\\\\"))).select("award_type")
    return (a.awards.join(codes, "award_type", "left_semi")
            .select("year", "event_key", "team_key").orderBy(F.desc("year"), "event_key", "team_key"))


AWARD_WINNERS_BY_TYPE_SQL = """
SELECT a.year, a.event_key, a.team_key FROM award_results a
WHERE a.award_type = 0 AND EXISTS (SELECT 1 FROM award_names t WHERE t.award_type = 0)
"""


def award_winners_by_type(spark: SparkSession, root: str, award_type: int = 0) -> DataFrame:
    """Recipients of one award code, newest season first; none if the code is not stored."""
    a = Archive(spark, root)
    codes = a.award_types.where(F.col("award_type") == award_type).select("award_type")
    return (a.awards.where(F.col("award_type") == award_type)
            .join(codes, "award_type", "left_semi")
            .select("year", "event_key", "team_key").orderBy(F.desc("year"), "event_key", "team_key"))


TEAM_AWARD_COUNTS_SQL = """
SELECT t.name, count(*) AS times_won FROM award_results a
JOIN award_names t ON a.award_type = t.award_type WHERE a.team_key = 'frc100' GROUP BY t.name
"""


def team_award_counts(spark: SparkSession, root: str, team: str = "frc100") -> DataFrame:
    """How many times the team won each award, by stored name, most won first. Codes that
    share a stored name add up."""
    a = Archive(spark, root)
    return (a.awards.where(F.col("team_key") == team).join(_named(a), "award_type", "inner")
            .groupBy(F.col("stored_name").alias("name")).agg(F.count("*").alias("times_won"))
            .orderBy(F.desc("times_won"), F.asc("name")))


AWARD_COUNTS_BY_TEAM_SQL = """
SELECT a.team_key, t.name, count(*) AS times_won FROM award_results a
JOIN award_names t ON a.award_type = t.award_type WHERE a.team_key IS NOT NULL
GROUP BY a.team_key, t.name
"""


def award_counts_by_team(spark: SparkSession, root: str) -> DataFrame:
    """Award counts for every team at once, by stored award name."""
    a = Archive(spark, root)
    return (a.awards.where(F.col("team_key").isNotNull()).join(_named(a), "award_type", "inner")
            .groupBy("team_key", F.col("stored_name").alias("name"))
            .agg(F.count("*").alias("times_won")))


AWARD_HISTORY_WITH_CONTEXT_SQL = """
SELECT a.year, a.event_key, e.name AS event_name, e.event_type, a.award_type, a.name,
       a.team_key, t.nickname, a.awardee
FROM award_results a JOIN tournaments e ON a.event_key = e.key
LEFT JOIN team_roster t ON a.team_key = t.key
"""


def award_history_with_context(spark: SparkSession, root: str) -> DataFrame:
    """Award recipients with their event's name and type and, for team awards, the team's
    nickname. The team join is outer so awards to persons stay."""
    a = Archive(spark, root)
    ev = a.events.select(F.col("key").alias("event_key"), F.col("name").alias("event_name"),
                         "event_type")
    tm = a.teams.select(F.col("key").alias("team_key"), "nickname")
    return (a.awards.join(ev, "event_key", "inner").join(tm, "team_key", "left")
            .select("year", "event_key", "event_name", "event_type", "award_type", "name",
                    "team_key", "nickname", "awardee"))


AWARD_NAME_DRIFT_SQL = """
SELECT a.award_type, a.year, t.name AS stored_name, a.name AS given_name, count(*) AS recipients
FROM award_results a JOIN award_names t ON a.award_type = t.award_type
WHERE a.name IS DISTINCT FROM t.name
GROUP BY a.award_type, a.year, t.name, a.name
"""


def award_name_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per award code and season, each name given at events that differs from the stored
    name (case and spacing count), with how many recipient rows carry it: the audit trail
    of renamed awards and inconsistent spellings."""
    a = Archive(spark, root)
    named = a.awards.join(_named(a), "award_type", "inner")
    return (named.where(~F.col("name").eqNullSafe(F.col("stored_name")))
            .groupBy("award_type", "year", "stored_name", F.col("name").alias("given_name"))
            .agg(F.count("*").alias("recipients")))
