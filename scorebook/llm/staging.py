"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.session import job_dir

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACE = r"\x20\x09-\x0D"
#: Spark's setting that removes the shuffle files of a query when it ends.
RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, job: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder, or under ``folder``,
    which the caller removes, and read it back.

    This cuts the lineage: later steps do not recompute ``df``, values such as generated row
    numbers stay fixed, lost executors lose nothing, and the planner knows the size. What was
    shuffled for ``df`` is not needed any more, so it leaves the disks at once.
    """
    path = f"{folder}/{job}" if folder else job_dir(df.sparkSession, job)
    conf = df.sparkSession.conf
    before = conf.get(RELEASE, "false")
    conf.set(RELEASE, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(RELEASE, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``sf_dir``."""
    return spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))


def text_of(column: str = "text") -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def word_count(column: str = "text") -> Column:
    """The number of words, 0 for NULL."""
    return F.regexp_count(text_of(column), F.lit(f"[^{SPACE}]+")).cast("long")
