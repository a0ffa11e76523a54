"""Mixing sources to target weights over a time-varying curriculum.

Each source gets a target number of words and a weight schedule over the training run. Its
documents lie in a fixed random order; the schedule's integral says how many of the source's
words have been asked for at each moment, so inverting it at a document's place in that order
gives the moment at which it is trained on. Sorting by that moment gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.llm.staging import staged, table, text_of, word_count

WEIGHTS = (5.0, 2.0, 1.0)
#: Relative demand in equal phases of the run: heavy sources early, light ones late.
SCHEDULES = ((3.0, 2.0, 1.0), (1.0, 1.0, 1.0), (1.0, 2.0, 3.0))
#: Each source's random order is cut into 2 ** ORDER_BITS pieces, which are summed and sorted
#: in parallel, however large the source.
ORDER_BITS = 12


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size`` (words of the text) and ``shuffle_key`` (fixes the random order)."""
    return docs.withColumns({"size": word_count(),
                             "shuffle_key": F.xxhash64("doc_id", text_of())})


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0,
                   schedules: Sequence[Sequence[float]] = SCHEDULES) -> DataFrame:
    """Target words of each source, for ``sizes`` (``source``, ``source_size``; a row each).

    The sources, in code point order with NULL last, take ``weights`` and ``schedules`` in turn.
    They share ``share`` times all words by weight, but none gets over ``most`` times its own
    size; what is over goes to the others by weight. The words per weight that this comes to are
    the most that any source would get once all that fill up sooner have their limit. ``demand`` holds the schedule's integral at the end of each phase, 1 at the end.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(by_name) - 1
    total = F.sum("source_size").over(Window.partitionBy())
    integrals = [[sum(s[:i + 1]) / sum(s) for i in range(len(s))] for s in schedules]

    def in_turn(values: Sequence[Column]) -> Column:
        return F.get(F.array(*values), (F.col("turn") % len(values)).cast("int"))

    limit = F.col("source_size") * F.lit(float(most))
    ranked = sizes.withColumns({"turn": turn, "total": total * F.lit(float(share))}).withColumns(
        {"weight": in_turn([F.lit(float(w)) for w in weights]), "limit": limit,
         "demand": in_turn([F.array(*map(F.lit, x)) for x in integrals])})
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), "turn")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    highest = F.max("level").over(Window.partitionBy())
    return (ranked.withColumn("level", level)
            .withColumn("target", F.least("limit", highest * F.col("weight")))
            .select("source", "source_size", "target", "demand"))


def _moment(spot: Column) -> Column:
    """When, from 0 to 1, the schedule has asked for the share ``spot`` of a source's words."""
    demand = F.col("demand")
    phase = F.size(F.filter(demand, lambda d: d <= spot))
    reached = F.when(phase > 0, F.get(demand, phase - 1)).otherwise(F.lit(0.0))
    return (phase + (spot - reached) / (F.get(demand, phase) - reached)) / F.size(demand)


def mix(docs: DataFrame, totals: DataFrame | None = None, **options) -> DataFrame:
    """``docs`` (``source``, ``size``, ``shuffle_key`` and any other columns) with
    ``source_size``, ``target``, ``taken`` and ``positions``.

    ``taken`` counts the words the mix takes of a document, repeats included; for each source
    they add up to its target, as the last document taken may be used in part. ``positions``
    holds the moment, from 0 to 1, of each time the document comes up; it is empty for documents
    that are not taken, among them those without words. NULL is a source like any other. The
    same rows give the same mix at every run. ``totals`` may hold the same rows in a cheaper
    form, for the sums; ``options`` go to ``source_targets``. The list of sources is ranked in
    one task; the documents of a source never are.
    """
    piece = F.shiftright(F.col("shuffle_key"), 64 - ORDER_BITS)
    docs = docs.withColumn("piece", piece)
    sums = staged((docs if totals is None else totals.withColumn("piece", piece))
                  .groupBy("source", "piece").agg(F.sum("size").alias("words")), "piece-sums")
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")),
                             **options)
    earlier = Window.partitionBy("source").orderBy("piece").rowsBetween(
        Window.unboundedPreceding, -1)
    # Written, so that its size is known: then it goes to the documents, and these are not moved for it.
    starts = staged((sums.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
              .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .select(F.col("source").alias("of"), F.col("piece").alias("of_piece"), "start",
                      "source_size", "target", "demand")), "piece-starts")
    within = (Window.partitionBy("source", "piece").orderBy("shuffle_key", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (docs.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(starts, F.col("source").eqNullSafe(F.col("of"))
                    & (F.col("piece") == F.col("of_piece")))
              .withColumn("before", F.col("before") + F.col("start")))
    words = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    rest = F.greatest(F.lit(0), F.least(
        F.col("size"), words - rounds * F.col("source_size") - F.col("before")))
    times = F.when(F.col("size") > 0, rounds + (rest > 0).cast("long")).otherwise(0).cast("int")
    spot = lambda k: (k * F.col("source_size") + F.col("before")) / words
    positions = F.when(times > 0, F.transform(F.sequence(F.lit(0), times - 1),
                                              lambda k: _moment(spot(k))))
    return placed.withColumns({
        "taken": rounds * F.col("size") + rest,
        "positions": F.coalesce(positions, F.array().cast("array<double>")),
    }).drop("piece", "of", "of_piece", "start", "before", "demand")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the training mix takes of each document, in training order; documents that
    it leaves out come last."""
    sized = staged(measured(table(spark, sf_dir, "documents"))
                   .select("doc_id", "source", "size", "shuffle_key"), "sizes")
    return (mix(sized).withColumn("position", F.get("positions", F.lit(0)))
            .select("doc_id", "size", "source_size", "target", "taken", "position")
            .orderBy(F.col("position").asc_nulls_last(), "doc_id"))


def training_order(docs: DataFrame, **options) -> DataFrame:
    """The documents in the order of training, all columns unchanged: a row for each time that
    a document comes up, none for documents that the mix leaves out."""
    sized = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "source", "text")
    sized = measured(sized).select("doc", "source", "size", "shuffle_key")
    return (mix(sized, **options).select("doc", F.explode("positions").alias("position"))
            .orderBy("position").select("doc.*"))
