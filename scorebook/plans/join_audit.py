"""Rows that the archive's documented joins would drop without a word."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.lookups import event_type_lookup
from scorebook.session import job_dir
from scorebook.sources.archive import Archive


def documented_joins(a: Archive) -> dict[str, tuple[DataFrame, str, DataFrame, str]]:
    """Each join's rows, the column that looks for a partner, and the table and column that hold
    them. The event types known to the lookup are those of its codes 0 to 7."""
    seats = a.matches.select("*", F.explode(F.concat("red_teams", "blue_teams")).alias("team")).where("team is not null")
    return {
        "match_detail": (a.matches, "key", a.breakdowns, "key"),
        "detail_match": (a.breakdowns, "key", a.matches, "key"),
        "match_event": (a.matches, "event_key", a.events, "key"),
        "award_event": (a.awards, "event_key", a.events, "key"),
        "award_name": (a.awards, "award_type", a.award_types, "award_type"),
        "event_label": (a.events, "event_type", event_type_lookup(a.spark), "event_type"),
        "match_team": (seats, "team", a.teams, "key"),
        "award_team": (a.awards.where("team_key is not null"), "team_key", a.teams, "key"),
    }


def join_audit(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per documented join and season: rows, and how many of them have no partner.

    The side table ``unmatched.parquet`` under ``out_dir`` holds every row without one: ``join_name``,
    ``year``, ``value`` (what found no partner) and the ``row`` as JSON. Rows are counted by value before
    they meet the other table, so a value that many rows share takes part in the join once.
    """
    target = f"{out_dir or job_dir(spark, 'join_audit')}"
    counts, lost = [], []
    for name, (rows, column, partners, key) in documented_joins(Archive(spark, root)).items():
        known = partners.select(F.col(key).alias("value")).distinct().withColumn("known", F.lit(True))
        values = rows.groupBy("year", F.col(column).alias("value")).agg(F.count("*").alias("rows"))
        path = f"{target}/values/{name}"
        values.join(known, "value", "left").write.mode("overwrite").parquet(path)
        values = spark.read.parquet(path)
        counts.append(values.groupBy("year").agg(
            F.sum("rows").alias("rows"), F.sum(F.when(F.col("known").isNull(), F.col("rows")).otherwise(0)).alias("unmatched"))
            .select(F.lit(name).alias("join_name"), "year", "rows", "unmatched"))
        missing = values.where("known is null").select(F.col("value").alias("missing")).distinct()
        lost.append(rows.join(missing, F.col(column).eqNullSafe(F.col("missing")), "left_semi").select(
            F.lit(name).alias("join_name"), "year", F.col(column).cast("string").alias("value"),
            F.to_json(F.struct(*rows.columns)).alias("row")))
    reduce(DataFrame.unionByName, lost).write.mode("overwrite").partitionBy("join_name").parquet(
        f"{target}/unmatched.parquet")
    return reduce(DataFrame.unionByName, counts)
