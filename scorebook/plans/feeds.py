"""Queries over the landed API responses: what is usable, what would load, what is missing.

The response tables are ``event_feed`` (a season snapshot's event list, in chunks),
``match_feed`` and ``award_feed`` (one request per snapshot and event) and ``team_pages``
(one request per team crawl and page).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.functions.text import utf8_text
from scorebook.operators import flatten
from scorebook.session import job_dir
from scorebook.sources.archive import FEEDS, Archive
from scorebook.sources.landed import (REQUEST_KEYS, REQUIRED_FIELDS, chosen, decode,
                                      missing_field, missing_field_fast, request_keys)


def element_text() -> Column:
    """The elements of a decoded response as JSON text. The parser hands strings over without their
    quotes and null as NULL; these are written back from the elements' own types."""
    typed = F.try_variant_get(F.try_parse_json("text"), "$", "array<variant>")
    return F.zip_with("elements", F.coalesce(typed, F.array()), lambda e, v: F.when(e.isNull(), "null").when(
        F.to_json(v).startswith('"'), F.to_json(v)).otherwise(e))


def json_payload_scan_of(feeds: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in feeds.items():
        d = (decode(df).where(F.col("usable")).select("response_id", element_text().alias("elements"))
             .dropDuplicates(["response_id"]))
        parts.append(d.select(F.lit(name).alias("source"), "response_id",
                              F.posexplode("elements").alias("ordinal", "element")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source", "response_id", F.col("ordinal").cast("int"), "element")


def json_payload_scan(spark: SparkSession, root: str) -> DataFrame:
    """One record per element of every usable landed JSON-array response (copies once),
    with its 0-based position and its JSON text."""
    a = Archive(spark, root)
    return json_payload_scan_of({n: a.feed(n) for n in FEEDS})


def response_checks(feeds: dict[str, DataFrame]) -> DataFrame:
    """``(source, response_id, status, usable, reason)`` for every distinct landed response,
    from one parse of each body. ``reason`` is NULL for a loadable response, else the first
    failing check: ``status``, ``not_json_array``, ``missing_field``."""
    parts = []
    for name, df in feeds.items():
        d = decode(df.drop("usable"))
        reason = (F.when(F.col("status") != 200, F.lit("status"))
                  .when(~F.col("usable"), F.lit("not_json_array"))
                  .when(F.coalesce(missing_field_fast("text", REQUIRED_FIELDS[name]),
                                   missing_field("elements", REQUIRED_FIELDS[name])),
                        F.lit("missing_field")))
        parts.append(d.select(F.lit(name).alias("source"), "response_id", "status", "usable",
                              reason.alias("reason")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def quarantine_of(feeds: dict[str, DataFrame]) -> DataFrame:
    """``(source, response_id, status, reason)`` of every response that can not be loaded."""
    return (response_checks(feeds).where(F.col("reason").isNotNull())
            .select("source", "response_id", "status", "reason"))


def with_usable(feed: DataFrame, checks: DataFrame, source: str) -> DataFrame:
    """The feed with its stored ``usable`` flag joined on ``response_id``, so later steps do
    not parse bodies to decide usability (the check table has one row per response)."""
    flags = checks.where(F.col("source") == source).select("response_id", "usable")
    return (feed.drop("usable").join(flags, "response_id", "left")
            .withColumn("usable", F.coalesce(F.col("usable"), F.lit(False))))


def feed_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Responses that can not be loaded, with the reason, written to a side table so they
    stay out of the archive and can be retried. Returns the written table."""
    a = Archive(spark, root)
    target = f"{out_dir or job_dir(spark, 'feed_quarantine')}/quarantine.parquet"
    quarantine_of({n: a.feed(n) for n in FEEDS}).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def listed_keys() -> Column:
    """The event keys an event-list body names (call only on usable responses)."""
    return F.from_json(utf8_text("body"), "array<struct<key: string>>").getField("key")


def listed_events(event_feed: DataFrame) -> DataFrame:
    """``(snapshot_id, year, event_key)``: the events each snapshot's usable chunks list.

    A feed that carries the keys already (a ``listed`` column stored on arrival) is not
    parsed again."""
    if "listed" in event_feed.columns:
        c = chosen(event_feed, ["snapshot_id", "chunk"], ["year", "listed"])
        keys = c.select("snapshot_id", "year", F.explode("listed").alias("event_key"))
    else:
        keys = (flatten.flatten_events(event_feed)
                .select("snapshot_id", "year", F.col("key").alias("event_key")))
    return keys.where(F.col("event_key").isNotNull()).distinct()


def _requests(feed: DataFrame) -> DataFrame:
    """``(snapshot_id, event_key, attempts, usable)`` of every request for an event; with a response in
    several parts, all of them must be usable."""
    parts = decode(feed).groupBy(*request_keys(feed, "match_feed")).agg(
        F.count_distinct("response_id").alias("attempts"), F.max("usable").alias("usable"))
    return parts.groupBy("snapshot_id", "event_key").agg(
        F.max("attempts").alias("attempts"), F.min("usable").alias("usable"))


def _usable_requests(feed: DataFrame) -> DataFrame:
    return _requests(feed).where("usable").select("snapshot_id", "event_key")


def complete_snapshots(event_feed: DataFrame, match_feed: DataFrame,
                       award_feed: DataFrame) -> DataFrame:
    """``(snapshot_id, year, complete)`` for every snapshot of the event feed. Complete:
    every chunk has a usable response, and every listed event has a usable match and
    award response in that snapshot."""
    chunks = (decode(event_feed).groupBy("snapshot_id", "year", "chunk")
              .agg(F.max(F.col("usable").cast("int")).alias("ok"))
              .groupBy("snapshot_id", "year").agg((F.min("ok") == 1).alias("chunks_ok")))
    listed = listed_events(event_feed)
    gaps = None
    for feed in (match_feed, award_feed):
        lacking = listed.join(_usable_requests(feed), ["snapshot_id", "event_key"], "left_anti")
        gaps = lacking if gaps is None else gaps.unionByName(lacking)
    gaps = gaps.select("snapshot_id").distinct().withColumn("gap", F.lit(True))
    return (chunks.join(gaps, "snapshot_id", "left")
            .select("snapshot_id", "year",
                    (F.col("chunks_ok") & F.col("gap").isNull()).alias("complete")))


def snapshot_selection_of(event_feed: DataFrame, match_feed: DataFrame,
                          award_feed: DataFrame) -> DataFrame:
    snaps = complete_snapshots(event_feed, match_feed, award_feed)
    return snaps.groupBy("year").agg(
        F.count_distinct("snapshot_id").alias("snapshots"),
        F.count(F.when(F.col("complete"), F.col("snapshot_id"))).alias("complete"),
        F.max(F.when(F.col("complete"), F.col("snapshot_id"))).alias("chosen"),
    )


def snapshot_selection(spark: SparkSession, root: str) -> DataFrame:
    """Per season: how many snapshots landed, how many are complete, and the newest
    complete one, which a load would apply."""
    a = Archive(spark, root)
    return snapshot_selection_of(a.feed("event_feed"), a.feed("match_feed"), a.feed("award_feed"))


def fetch_plan_of(event_feed: DataFrame, match_feed: DataFrame, award_feed: DataFrame) -> DataFrame:
    listed = listed_events(event_feed).select("snapshot_id", "event_key")
    parts = []
    for endpoint, feed in (("matches", match_feed), ("awards", award_feed)):
        parts.append(listed.join(_requests(feed), ["snapshot_id", "event_key"], "left").select(
            "snapshot_id", "event_key", F.lit(endpoint).alias("endpoint"),
            F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
            F.coalesce("usable", F.lit(False)).alias("usable")))
    return parts[0].unionByName(parts[1])


def fetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """Every per-event request each snapshot's event list calls for (matches and awards),
    with the number of distinct landed attempts and whether one was usable."""
    a = Archive(spark, root)
    return fetch_plan_of(a.feed("event_feed"), a.feed("match_feed"), a.feed("award_feed"))


def kept_pages(team_pages: DataFrame) -> DataFrame:
    """``(crawl_id, page, teams)``: per crawl, the pages a sequential reader keeps,
    i.e. every page below the first one from 0 up with no usable response or an empty
    array. The window runs over one row per page, never over teams."""
    pages = chosen(team_pages, list(REQUEST_KEYS["team_pages"]), ["teams"],
                   extra={"teams": F.size("elements").cast("bigint")})
    full = pages.where((F.col("teams") > 0) & (F.col("page") >= 0))
    w = Window.partitionBy("crawl_id").orderBy("page")
    return (full.withColumn("__rank", F.row_number().over(w) - 1)
            .where(F.col("page") == F.col("__rank")).drop("__rank"))


def paged_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per team crawl, the pages below its stop page, with the number of teams on each."""
    return kept_pages(Archive(spark, root).feed("team_pages")).select("crawl_id", "page", "teams")


def flatten_events(spark: SparkSession, root: str) -> DataFrame:
    """Event rows of every snapshot chunk's chosen response, with the archive's columns."""
    return flatten.flatten_events(Archive(spark, root).feed("event_feed"))


def flatten_matches(spark: SparkSession, root: str) -> DataFrame:
    """Match rows of every snapshot event's chosen response, bad times cleaned."""
    return flatten.flatten_matches(Archive(spark, root).feed("match_feed"))


def extract_breakdowns(spark: SparkSession, root: str) -> DataFrame:
    """The scoring detail of every landed match as JSON text, one row per match."""
    return flatten.extract_breakdowns(Archive(spark, root).feed("match_feed"))


def explode_awards(spark: SparkSession, root: str) -> DataFrame:
    """One row per award recipient of every snapshot event's chosen response."""
    return flatten.explode_awards(Archive(spark, root).feed("award_feed"))


def flatten_teams(spark: SparkSession, root: str) -> DataFrame:
    """Team rows of every crawl page's chosen response, with the archive's team columns."""
    return flatten.flatten_teams(Archive(spark, root).feed("team_pages"))
