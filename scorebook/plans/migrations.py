"""One-off migrations of legacy archive layouts.

* Split: a legacy matches table that still holds the ``score_breakdown`` JSON column becomes
  a matches table without it plus a breakdowns table keyed by match.
* Consolidation: per-season files (``<kind>/year=YYYY/data.parquet``) whose schemas drift
  between seasons (a column missing, an integer column stored narrower) become one table per
  kind, columns matched by name, each column at the widest type any file uses.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorebook.session import mark, path_exists, remove_own_folder
from scorebook.sources.sinks import finished

BREAKDOWN_COLUMN = "score_breakdown"


def _rewrite(spark: SparkSession, staged: str, path: str) -> None:
    # Static: files of an unpartitioned table, which still hold the column, must go as well.
    (spark.read.parquet(staged).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("year").parquet(path))


def split_breakdowns(spark: SparkSession, matches_path: str,
                     breakdowns_path: str) -> DataFrame | None:
    """Move the breakdown JSON out of a wide matches table.

    The breakdowns table (key, year, score_breakdown, NULLs included) is written first; the
    matches table is then rewritten without the column through a staged copy, because a
    path can not be overwritten while it is being read. A table that is absent or already
    split is left alone and ``None`` is returned, so a second run changes nothing. Where an
    earlier run stopped while it rewrote the matches, they are restored from its staged copy.
    """
    staged = f"{matches_path.rstrip('/')}.split"
    restored = f"{staged}/_restored"
    if path_exists(spark, f"{staged}/_SUCCESS") and not (path_exists(spark, restored) or finished(spark, matches_path)):
        _rewrite(spark, staged, matches_path)
        mark(spark, restored)
        return spark.read.parquet(breakdowns_path).select("key", "year", BREAKDOWN_COLUMN)
    if not path_exists(spark, matches_path):
        return None
    wide = spark.read.parquet(matches_path)
    if BREAKDOWN_COLUMN not in wide.columns:
        return None
    (wide.select("key", "year", BREAKDOWN_COLUMN).sortWithinPartitions("year", "key")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("year").parquet(breakdowns_path))
    (wide.drop(BREAKDOWN_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("year").parquet(staged))
    _rewrite(spark, staged, matches_path)
    remove_own_folder(spark, staged)
    return spark.read.parquet(breakdowns_path).select("key", "year", BREAKDOWN_COLUMN)


_INTEGRAL_ORDER = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]


def widest_type(types: Iterable[T.DataType]) -> T.DataType:
    """The widest of the given types: the larger integer type, double over integers,
    string over anything else that differs."""
    types = list(types)
    first = types[0]
    if all(t == first for t in types):
        return first
    if all(type(t) in _INTEGRAL_ORDER for t in types):
        return max(types, key=lambda t: _INTEGRAL_ORDER.index(type(t)))
    numeric = (*_INTEGRAL_ORDER, T.FloatType, T.DoubleType)
    if all(type(t) in numeric for t in types):
        return T.DoubleType()
    return T.StringType()


def read_season_files(spark: SparkSession, kind_dir: str,
                      years: Iterable[int]) -> list[tuple[int, DataFrame]]:
    """The per-season files that exist over a season range; gaps are skipped."""
    out = []
    for y in years:
        path = f"{kind_dir.rstrip('/')}/year={y}/data.parquet"
        if path_exists(spark, path):
            df = spark.read.parquet(path)
            if "year" not in df.columns:
                df = df.withColumn("year", F.lit(y).cast("int"))
            out.append((y, df))
    return out


def consolidate(frames: list[DataFrame]) -> DataFrame:
    """Union by name over drifting schemas: each column at its widest type, absent ones NULL,
    columns in first-seen order."""
    names: list[str] = []
    types: dict[str, list[T.DataType]] = {}
    for df in frames:
        for f in df.schema.fields:
            if f.name not in types:
                names.append(f.name)
                types[f.name] = []
            types[f.name].append(f.dataType)
    target = {n: widest_type(ts) for n, ts in types.items()}
    cast = [df.select(*[(F.col(n) if n in df.columns else F.lit(None)).cast(target[n]).alias(n)
                        for n in names]) for df in frames]
    out = cast[0]
    for df in cast[1:]:
        out = out.unionByName(df)
    return out


def consolidate_seasons(spark: SparkSession, kind_dir: str, years: Iterable[int], out_path: str,
                        sort_key: str = "key") -> DataFrame | None:
    """Merge a kind's per-season files into one table partitioned by season; returns it."""
    frames = [df for _, df in read_season_files(spark, kind_dir, years)]
    if not frames:
        return None
    merged = consolidate(frames)
    keys = ["year"] + ([sort_key] if sort_key in merged.columns else [])
    (merged.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.mode("overwrite").partitionBy("year").parquet(out_path))
    back = spark.read.parquet(out_path)
    return back.select(*merged.columns)


def consolidation_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``(kind, year, rows, columns)`` per consolidated table and season."""
    parts = [df.groupBy("year").agg(F.count("*").alias("rows")).select(
        F.lit(kind).alias("kind"), "year", "rows", F.lit(len(df.columns)).alias("columns"))
        for kind, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
