"""The archive as named views for ad-hoc SQL, and parameterised SQL over them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook import lookups
from scorebook.session import path_exists
from scorebook.sources.archive import read_table, table_path

# View name -> (table, required).
VIEWS = {
    "matches": ("match_results", True),
    "score_breakdowns": ("match_details", False),
    "awards": ("award_results", False),
    "award_types": ("award_names", False),
    "events": ("tournaments", True),
    "teams": ("team_roster", True),
}


class MissingTableError(FileNotFoundError):
    """A required archive table is absent."""


def register_archive(spark: SparkSession, root: str) -> list[str]:
    """Register the archive tables under ``root`` as temporary views, plus ``event_types``.

    ``matches``, ``events`` and ``teams`` are required; the other tables are skipped when
    absent. Returns the registered view names.
    """
    present = {}
    for view, (table, required) in VIEWS.items():
        exists = path_exists(spark, table_path(root, table))
        if not exists and required:
            raise MissingTableError(f"required table {table!r} is absent under {root}")
        present[view] = exists
    names = []
    for view, (table, _) in VIEWS.items():
        if present[view]:
            read_table(spark, root, table).createOrReplaceTempView(view)
            names.append(view)
    lookups.event_type_lookup(spark).createOrReplaceTempView("event_types")
    names.append("event_types")
    return names


def view_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    parts = [spark.table(n).agg(F.count("*").alias("rows")).select(
        F.lit(n).alias("view_name"), "rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_sql(spark: SparkSession, root: str, query: str,
            args: Mapping[str, object] | None = None) -> DataFrame:
    """Run user SQL over the registered archive views with named parameters (``:name``)
    bound as values, never spliced into the text. ``IDENTIFIER(:name)`` binds a view name."""
    register_archive(spark, root)
    return spark.sql(query, args=dict(args or {}))


def materialize_view(spark: SparkSession, df: DataFrame, name: str, replace: bool = True) -> DataFrame:
    """Keep a derived result under a view name for reuse by later queries: cached (computed
    on first use), registered as a temporary view. With ``replace`` false an existing view
    of that name is kept and returned instead."""
    if not replace and spark.catalog.tableExists(name):
        return spark.table(name)
    df.cache().createOrReplaceTempView(name)
    return spark.table(name)


def save_bucketed(df: DataFrame, table: str, path: str, buckets: int, key: str = "key") -> DataFrame:
    """Store a table in the session catalog bucketed and sorted by ``key`` (files at
    ``path``). Two tables bucketed the same way on their join key are joined without a
    shuffle of either side - the layout for joining matches to their scoring detail."""
    (df.write.mode("overwrite").option("path", path).bucketBy(buckets, key).sortBy(key)
     .saveAsTable(table))
    return df.sparkSession.table(table)
