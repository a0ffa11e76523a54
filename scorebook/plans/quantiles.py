"""Score quantiles over any choice of seasons, from one small stored summary per season."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.scores import played
from scorebook.session import job_dir
from scorebook.sources.archive import Archive

PROBABILITIES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
#: With this size a rank is off by about 0.1 % of the scores, also after merging, and a summary takes
#: some 50 KB however many scores it stands for.
SUMMARY_SIZE = 2000


def store_summaries(matches: DataFrame, path: str) -> None:
    """Write one mergeable sketch of the scores of each season in ``matches``. Summaries of other
    seasons under ``path`` stay."""
    scores = matches.where(played()).select("year", F.explode(F.array("red_score", "blue_score")).alias("score"))
    (scores.groupBy("year").agg(F.kll_sketch_agg_bigint("score", SUMMARY_SIZE).alias("summary"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path))


def quantiles_of(summaries: DataFrame, seasons: Iterable[int] | None = None,
                 probabilities: Sequence[float] = PROBABILITIES) -> DataFrame:
    """The quantiles of each chosen season (default: all) and, with NULL as ``year``, of all of them
    together, read from ``summaries`` (``year``, ``summary``) alone."""
    if seasons is not None:
        summaries = summaries.where(F.col("year").isin(list(seasons)))
    both = summaries.select("year", "summary").unionByName(
        summaries.agg(F.kll_merge_agg_bigint("summary", SUMMARY_SIZE).alias("summary"), F.count("*").alias("seasons"))
        .where("seasons > 0").select(F.lit(None).cast("int").alias("year"), "summary"))
    wanted = F.array(*[F.lit(float(p)) for p in probabilities])
    marks = F.arrays_zip(wanted.alias("probability"), F.kll_sketch_get_quantile_bigint("summary", wanted).alias("score"))
    return (both.select("year", F.kll_sketch_get_n_bigint("summary").alias("scores"), F.inline(marks))
            .select("year", "probability", "scores", F.col("score").cast("int")))


def score_quantiles(spark: SparkSession, root: str, seasons: Iterable[int] | None = None,
                    probabilities: Sequence[float] = PROBABILITIES, store: str | None = None) -> DataFrame:
    """Summarise every season's alliance scores under ``store`` and return, per season and probability,
    the number of scores and the score that marks the probability."""
    path = f"{store or job_dir(spark, 'score_quantiles')}/score_summaries.parquet"
    store_summaries(Archive(spark, root).matches, path)
    return quantiles_of(spark.read.schema("summary BINARY, year INT").parquet(path), seasons, probabilities)
