"""Landing fresh API responses for chosen seasons, ready for the season and roster loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook import schemas
from scorebook.plans.feeds import kept_pages
from scorebook.sources.archive import landed_ddl, read_table, read_table_or_none, table_path
from scorebook.sources.fetch import event_requests, fetch, season_requests, team_page_requests

#: Bodies compress well, and readers take many rows of a row group at once, so row groups stay small.
ROW_GROUP_BYTES = 8 << 20


def _next_id(spark: SparkSession, landing: str, name: str, column: str, year: int | None = None) -> int:
    """One above the largest ``column`` landed so far (for ``year``)."""
    feed = read_table_or_none(spark, landing, name)
    if feed is not None and year is not None:
        feed = feed.where(F.col("year") == year)
    top = feed.agg(F.max(column)).first()[0] if feed is not None else None
    return (top if top is not None else (year or 0) * 1000) + 1


def _land(responses: DataFrame, landing: str, name: str) -> None:
    (responses.select(*schemas.columns(landed_ddl(name)))
     .write.option("parquet.block.size", str(ROW_GROUP_BYTES)).mode("append").parquet(table_path(landing, name)))


def land_seasons(spark: SparkSession, landing: str, base_url: str, years: list[int],
                 headers: dict[str, str] | None = None, threads: int = 4,
                 partitions: int | None = None) -> list[int]:
    """Fetch the event lists of ``years``, then the matches and awards of every event that these
    lists name, and append the responses to the response tables under ``landing``, which may
    not exist yet. Each season gets a new snapshot, whose ids are returned; a run that stops early
    leaves an incomplete snapshot, which no load applies."""
    snapshots = {y: _next_id(spark, landing, "event_feed", "snapshot_id", y) for y in sorted(set(years))}
    if not snapshots:
        return []
    spread = partitions or spark.sparkContext.defaultParallelism
    seasons = spark.createDataFrame([*snapshots.items()], "year INT, snapshot_id BIGINT")
    lists = season_requests(seasons).join(seasons, "year").withColumn("chunk", F.lit(0))
    _land(fetch(lists, base_url, headers, threads, partitions=spread), landing, "event_feed")
    new = F.col("snapshot_id").isin([*snapshots.values()])
    requests = event_requests(read_table(spark, landing, "event_feed").where(new))
    for endpoint, name in (("matches", "match_feed"), ("awards", "award_feed")):
        _land(fetch(requests.where(F.col("endpoint") == endpoint), base_url, headers, threads,
                    partitions=spread, in_parts=True), landing, name)
    return [*snapshots.values()]


def land_teams(spark: SparkSession, landing: str, base_url: str,
               headers: dict[str, str] | None = None, threads: int = 4, block: int = 16) -> int:
    """Fetch the team list, ``block`` pages at a time until one is missing or empty, and append
    the pages to the response table under ``landing`` as a new crawl, whose id is returned."""
    crawl, end = _next_id(spark, landing, "team_pages", "crawl_id"), 0
    while True:
        pages = spark.range(end, end + block).select(F.col("id").cast("int").alias("page"))
        requests = team_page_requests(pages).withColumn("crawl_id", F.lit(crawl).cast("bigint"))
        _land(fetch(requests, base_url, headers, threads), landing, "team_pages")
        end += block
        landed = read_table(spark, landing, "team_pages").where(F.col("crawl_id") == crawl)
        if kept_pages(landed).count() < end:
            return crawl


def land_refresh(spark: SparkSession, landing: str, base_url: str, years: list[int],
                 headers: dict[str, str] | None = None, threads: int = 4,
                 partitions: int | None = None) -> DataFrame:
    """Land the chosen seasons and the team list; returns the rows that this run landed, with the
    table they are in as ``source``."""
    snapshots = land_seasons(spark, landing, base_url, years, headers, threads, partitions)
    crawl = land_teams(spark, landing, base_url, headers, threads)
    out = read_table(spark, landing, "team_pages").where(F.col("crawl_id") == crawl).withColumn(
        "source", F.lit("team_pages"))
    for name in ("event_feed", "match_feed", "award_feed") if snapshots else ():
        rows = read_table(spark, landing, name).where(F.col("snapshot_id").isin(snapshots)).drop("part")
        out = out.unionByName(rows.withColumn("source", F.lit(name)), allowMissingColumns=True)
    return out
