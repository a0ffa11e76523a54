"""Event queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook import lookups
from scorebook.sources.archive import Archive

EVENTS_WITH_LABELS_SQL = f"""
SELECT e.*, t.label FROM tournaments e JOIN {lookups.event_type_values_sql('t')}
ON e.event_type = t.event_type
"""


def events_with_labels(spark: SparkSession, root: str) -> DataFrame:
    """Events with the label of their type; codes the lookup does not list are dropped."""
    ev = Archive(spark, root).events
    return (ev.select(*ev.columns, lookups.event_type_label("event_type").alias("label"))
            .where(F.col("label").isNotNull()))
