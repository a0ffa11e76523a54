"""What a season load would change, before it runs.

For every season with a complete snapshot, the rows flattened from that snapshot are
compared with the stored rows of the season: keyed tables (events, matches, breakdowns)
by key - added, removed, changed (any column differs, NULLs compared as values) and
unchanged - and awards, which have no key, as multisets of whole rows (added and removed
with multiplicity). The comparison is one full outer join per keyed table on (year, key),
with the stored side pruned to the loaded seasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.operators import flatten
from scorebook.plans.feeds import response_checks, with_usable
from scorebook.plans.loads import REPORT_NAMES, load_plan
from scorebook.sources.archive import Archive


def canonical_json(c: str) -> Column:
    """JSON text in a canonical form (members sorted, spacing and escapes normalised), so
    documents compare by value; text the variant parser rejects is compared as it is."""
    return F.coalesce(F.to_json(F.try_parse_json(F.col(c))), F.col(c))


def keyed_diff(stored: DataFrame, batch: DataFrame, key: str,
               json_columns: tuple[str, ...] = ()) -> DataFrame:
    """``(year, added, removed, changed, unchanged)`` between two versions of a keyed table;
    ``json_columns`` compare by parsed value rather than by text."""
    cols = [c for c in stored.columns if c not in ("year", key)]

    def values(df: DataFrame, alias: str) -> DataFrame:
        fields = [canonical_json(c).alias(c) if c in json_columns else F.col(c) for c in cols]
        return df.select("year", key, F.struct(*fields).alias(alias))

    s, b = values(stored, "__s"), values(batch, "__b")
    j = s.join(b, ["year", key], "full_outer")
    same = F.col("__s").eqNullSafe(F.col("__b"))
    return j.groupBy("year").agg(
        F.count(F.when(F.col("__s").isNull(), 1)).alias("added"),
        F.count(F.when(F.col("__b").isNull(), 1)).alias("removed"),
        F.count(F.when(F.col("__s").isNotNull() & F.col("__b").isNotNull() & ~same, 1)).alias("changed"),
        F.count(F.when(F.col("__s").isNotNull() & F.col("__b").isNotNull() & same, 1)).alias("unchanged"))


def multiset_diff(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """``(year, added, removed, changed, unchanged)`` between two multisets of whole rows."""
    cols = stored.columns
    s = stored.groupBy(*cols).agg(F.count("*").alias("__ns"))
    b = batch.select(*cols).groupBy(*cols).agg(F.count("*").alias("__nb"))
    j = s.join(b, [s[c].eqNullSafe(b[c]) for c in cols], "full_outer").select(
        F.coalesce(s["year"], b["year"]).alias("year"),
        F.coalesce(F.col("__ns"), F.lit(0)).alias("ns"), F.coalesce(F.col("__nb"), F.lit(0)).alias("nb"))
    return j.groupBy("year").agg(
        F.sum(F.greatest(F.col("nb") - F.col("ns"), F.lit(0))).cast("bigint").alias("added"),
        F.sum(F.greatest(F.col("ns") - F.col("nb"), F.lit(0))).cast("bigint").alias("removed"),
        F.lit(0).cast("bigint").alias("changed"),
        F.sum(F.least(F.col("ns"), F.col("nb"))).cast("bigint").alias("unchanged"))


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per table and season with a complete snapshot: the snapshot a load would apply and
    the rows it would add, remove and change against the stored archive."""
    a = Archive(spark, root)
    raw = {n: a.feed(n) for n in ("event_feed", "match_feed", "award_feed")}
    checks = response_checks(raw)
    ev, mf, af = (with_usable(raw[n], checks, n) for n in ("event_feed", "match_feed", "award_feed"))
    plan = load_plan(ev, mf, af)
    seasons, snaps = [y for y, _ in plan], [s for _, s in plan]
    chosen = spark.createDataFrame(plan, "year INT, snapshot_id BIGINT")

    def of(feed: DataFrame) -> DataFrame:
        return feed.where(F.col("snapshot_id").isin(snaps))

    batches = {
        "tournaments": flatten.flatten_events(of(ev)),
        "match_results": flatten.flatten_matches(of(mf)),
        "match_details": flatten.extract_breakdowns(of(mf)),
        "award_results": flatten.explode_awards(of(af)),
    }
    parts = []
    for name, batch in batches.items():
        stored = a.table(name).where(F.col("year").isin(seasons))
        batch = batch.drop("snapshot_id").select(*stored.columns)
        if name == "award_results":
            diff = multiset_diff(stored, batch)
        else:
            diff = keyed_diff(stored, batch, "key",
                              ("score_breakdown",) if name == "match_details" else ())
        parts.append(diff.select(F.lit(REPORT_NAMES[name]).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.join(F.broadcast(chosen), "year", "inner").select(
        "table_name", "year", "snapshot_id", "added", "removed", "changed", "unchanged")
