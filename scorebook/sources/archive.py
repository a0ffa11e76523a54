"""Access to the archive tables under a root folder.

Each table lives at ``<root>/<name>.parquet``: a single file or a folder partitioned by
``year``. Reads restore the declared column order, which a partitioned read changes.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from scorebook import schemas

# Archive table files and their declared schemas.
TABLES = {
    "match_results": schemas.MATCHES,
    "match_details": schemas.BREAKDOWNS,
    "tournaments": schemas.EVENTS,
    "award_results": schemas.AWARDS,
    "award_names": schemas.AWARD_TYPES,
    "team_roster": schemas.TEAMS,
}

# Landed API responses and their columns.
FEED_TABLES = {
    "event_feed": "response_id BIGINT, snapshot_id BIGINT, year INT, chunk INT, "
                  "fetched_at TIMESTAMP, status INT, body BINARY",
    "match_feed": "response_id BIGINT, snapshot_id BIGINT, event_key STRING, year INT, "
                  "fetched_at TIMESTAMP, status INT, body BINARY",
    "award_feed": "response_id BIGINT, snapshot_id BIGINT, event_key STRING, year INT, "
                  "fetched_at TIMESTAMP, status INT, body BINARY",
    "team_pages": "response_id BIGINT, crawl_id BIGINT, page INT, fetched_at TIMESTAMP, "
                  "status INT, body BINARY",
}
FEEDS = tuple(FEED_TABLES)

#: Responses that can be long: they are landed as several rows, each with a number as ``part``.
IN_PARTS = ("match_feed", "award_feed")


def landed_ddl(name: str) -> str:
    """The columns of a response table as this library lands it. Tables of other writers need no
    ``part``; it is then NULL."""
    return FEED_TABLES[name] + (", part INT" if name in IN_PARTS else "")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table. Known tables are read with their declared schema - no inference
    pass over the files, and a file that disagrees fails the read instead of changing the
    query's types - and come back in declared column order (a partitioned read would move
    ``year`` last). Other tables are read with the schema their files give."""
    ddl = landed_ddl(name) if name in FEED_TABLES else TABLES.get(name)
    if ddl is None:
        return spark.read.parquet(table_path(root, name))
    df = spark.read.schema(ddl).parquet(table_path(root, name))
    wanted = schemas.columns(ddl)
    return df if df.columns == wanted else df.select(*wanted)


class Archive:
    """Lazy handles on the archive tables of one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def matches(self) -> DataFrame:
        return self.table("match_results")

    @cached_property
    def breakdowns(self) -> DataFrame:
        return self.table("match_details")

    @cached_property
    def events(self) -> DataFrame:
        return self.table("tournaments")

    @cached_property
    def awards(self) -> DataFrame:
        return self.table("award_results")

    @cached_property
    def award_types(self) -> DataFrame:
        return self.table("award_names")

    @cached_property
    def teams(self) -> DataFrame:
        return self.table("team_roster")

    def feed(self, name: str) -> DataFrame:
        if name not in FEEDS:
            raise ValueError(f"unknown feed {name!r}")
        return self.table(name)


def read_table_or_none(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """``read_table``, or ``None`` when the table does not exist yet (a fresh archive).
    Any other failure (a corrupt file, a schema that disagrees) propagates."""
    from pyspark.errors import AnalysisException

    try:
        df = read_table(spark, root, name)
        df.schema
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in (e.getCondition() or ""):
            return None
        raise
