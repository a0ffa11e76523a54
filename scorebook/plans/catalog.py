"""Ad-hoc SQL access to the archive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from scorebook.sources.catalog import register_archive, run_sql, view_counts


def archive_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Register the archive views (matches, score_breakdowns, awards, award_types, events,
    teams, event_types) and return each view's row count."""
    return view_counts(spark, register_archive(spark, root))


# A dashboard-style query: winning scores per season and event type, from a given season.
DEFAULT_QUERY = """
SELECT m.year, t.label AS event_type, count(*) AS matches,
       avg(greatest(m.red_score, m.blue_score)) AS avg_winning_score
FROM matches m
JOIN events e ON m.event_key = e.key
JOIN event_types t ON e.event_type = t.event_type
WHERE m.year >= :since AND m.red_score >= 0 AND m.blue_score >= 0 AND e.event_type < :limit
GROUP BY m.year, t.label
"""
DEFAULT_ARGS = {"since": 2015, "limit": 6}


def parameterized_query(spark: SparkSession, root: str, query: str = DEFAULT_QUERY,
                        args: Mapping[str, object] | None = None) -> DataFrame:
    """Run a user's SQL over the archive views with named parameters bound as values."""
    return run_sql(spark, root, query, DEFAULT_ARGS if args is None else args)
