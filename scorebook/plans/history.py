"""Every version of a match result that landed snapshots reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook import schemas
from scorebook.session import job_dir
from scorebook.sources.archive import Archive
from scorebook.sources.landed import chosen, parse_elements, request_keys

RESULT = ("red_teams", "blue_teams", "red_score", "blue_score")


def match_versions(match_feed: DataFrame) -> DataFrame:
    """The reports on an event are numbered by snapshot. A match starts a new version where the report
    before lacks it or gives another result. Windows hold an event's reports or a match's, of which each
    snapshot adds one."""
    reports = chosen(match_feed, request_keys(match_feed, "match_feed"), ["text"])
    by_snapshot = Window.partitionBy("event_key").orderBy("snapshot_id")
    numbers = reports.select("event_key", "snapshot_id").distinct().select("event_key", "snapshot_id", F.row_number().over(by_snapshot).alias("report"),
                             F.lead("snapshot_id").over(by_snapshot).alias("next"))
    part = "part" if "part" in reports.columns else F.lit(0).alias("part")
    found = reports.select("event_key", "snapshot_id", part, F.posexplode(parse_elements("text", schemas.MATCH_ELEMENT))).select(
        "event_key", "snapshot_id", F.struct("part", "pos").alias("pos"), "col.key", F.struct(
            F.col("col.alliances.red.team_keys").alias("red_teams"), F.col("col.alliances.blue.team_keys").alias("blue_teams"),
            F.col("col.alliances.red.score").alias("red_score"), F.col("col.alliances.blue.score").alias("blue_score")).alias("result"))
    held = (found.where("key is not null").groupBy("event_key", "snapshot_id", "key")
            .agg(F.max_by("result", "pos").alias("result")).join(numbers, ["event_key", "snapshot_id"]))
    of_match = Window.partitionBy("event_key", "key").orderBy("report")
    goes_on = (F.lag("report").over(of_match) == F.col("report") - 1) & F.lag("result").over(of_match).eqNullSafe(F.col("result"))
    held = held.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("version", F.sum("starts").over(of_match))
    return held.groupBy("event_key", "key", "version").agg(
        F.first("result").alias("result"), F.min("snapshot_id").alias("from_snapshot"),
        F.max_by("next", "report").alias("to_snapshot")).select(
        "event_key", "key", *[f"result.{c}" for c in RESULT], "from_snapshot", "to_snapshot")


def results_at(history: DataFrame, snapshot: int) -> DataFrame:
    """The results that were known when ``snapshot`` had landed."""
    return history.where((F.col("from_snapshot") <= snapshot) & (F.col("to_snapshot").isNull() | (F.col("to_snapshot") > snapshot)))


def match_result_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write ``result_history.parquet`` under ``out_dir`` and return it: each version of a match's teams and
    scores, the snapshot that first reported it and the one that no longer did (NULL while it holds)."""
    path = f"{out_dir or job_dir(spark, 'match_result_history')}/result_history.parquet"
    match_versions(Archive(spark, root).feed("match_feed")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
