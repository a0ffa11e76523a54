"""Repeated passages: what comes up in several documents, word for word or nearly.

Two searches complete each other. Every long enough paragraph is treated as a small text of its own:
MinHash bands, tuned for high recall, bring similar paragraphs together, their exact Jaccard
similarity decides, and connected paragraphs form a group, of which the first may stay. Passages
that are the same word for word are found wherever lines break: the least hashes among neighbouring
runs of words mark the texts, and around the marks that documents share all runs are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.llm.near_duplicates import LOWER, ODD, near_groups
from scorebook.llm.staging import staged, table, text_of
from scorebook.session import job_dir, remove_own_folder

MIN_WORDS = 40


def paragraphs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The lines of at least ``min_words`` words: ``doc_id``, ``paragraph`` (its number), ``start``
    (in characters) and ``text``."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, number, begin, lines = [], [], [], []
            for row, text in enumerate(batch.column("text")):
                at = 0
                for i, line in enumerate(text.as_py().split("\n")):
                    if len(line.split()) >= min_words:
                        owner.append(row)
                        number.append(i)
                        begin.append(at)
                        lines.append(line)
                    at += len(line) + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(number, pa.int64()),
                 pa.array(begin, pa.int64()), pa.array(lines, pa.string())],
                ["doc_id", "paragraph", "start", "text"])

    return docs.select("doc_id", text_of().alias("text")).mapInArrow(
        run, f"doc_id {kind}, paragraph bigint, start bigint, text string")


def stretches(values: np.ndarray, size: int, join: Callable) -> np.ndarray:
    """``join`` over each ``size`` neighbours, taken from two shorter stretches that cover them."""
    length = 1
    while length < size:
        step = min(length, size - length)
        values = join(values[:-step], values[step:])
        length += step
    return values


def _mix(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    mixed = one * ODD[0] + other * ODD[1]
    return mixed ^ mixed >> np.uint64(32)


def word_hashes(text: str) -> np.ndarray:
    """The hash of each word, with A-Z in lower case."""
    words = text.encode("utf-8", "replace").translate(LOWER).split()
    return pd.util.hash_array(np.array(words, object), categorize=False) if words else np.array([], "uint64")


def word_places(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts and ends, in characters, and the number of its line."""
    data = np.frombuffer(text.encode("utf-8", "replace"), "uint8")
    inside = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    borders = np.flatnonzero(inside[1:] != inside[:-1])
    chars = np.append(0, np.cumsum(data & 0xC0 != 0x80))
    return chars[borders[::2]], chars[borders[1::2]], np.append(0, np.cumsum(data == 10))[borders[::2]]


def marks(hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of runs of half of ``min_words`` words, so chosen that any ``min_words`` words
    in a row hold one, and the same one in every text."""
    if len(hashes) < min_words:
        return np.array([], "int64"), np.array([], "int64")
    half = (min_words + 1) // 2
    width = min_words - half + 1
    runs = stretches(hashes, half, _mix)
    least = np.pad(stretches(runs, width, np.minimum), width - 1)
    at = np.flatnonzero(stretches(least, width, np.maximum) == runs)
    return at, runs[at].view("int64")


def _copies(items: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Of ``items`` with the same text only the first is searched: ``members`` (``item``, ``doc_id``,
    ``text_of``, the first item) and ``texts`` (``text_of``, ``low``, ``high``, ``copies``)."""
    digests = staged(items.select("item", "doc_id", F.unhex(F.sha2("text", 256)).alias("same")), "digests", folder)
    texts = staged(digests.groupBy("same").agg(
        F.min("item").alias("text_of"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
        F.count("*").alias("copies")), "distinct-texts", folder)
    return (staged(digests.join(texts, "same").select("item", "doc_id", "text_of"), "members", folder),
            texts.drop("same"))


def _shared(rows: DataFrame, column: str) -> DataFrame:
    """The values of ``column`` that texts of several documents have."""
    return rows.groupBy(column).agg(F.min("low").alias("first_doc_id"), F.max("high").alias("last_doc_id"),
                                    F.sum("copies").alias("documents")).where("first_doc_id < last_doc_id").drop("last_doc_id")


def equal_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All passages of at least ``min_words`` words that another document has too, word for word,
    whatever the white space: the columns of ``repeated_passages`` and ``last``, the number of the
    line in which the passage ends."""
    spark = docs.sparkSession
    begin, work = job_dir(spark, "marks"), job_dir(spark, "equal-passages")
    half = (min_words + 1) // 2
    items = staged(docs.select("doc_id", text_of().alias("text"), F.monotonically_increasing_id().alias("item")),
                   "documents", work)
    members, texts = _copies(items, work)

    def rows_of(batch: pa.RecordBatch, counts: list[int], **columns: list[np.ndarray]) -> pa.RecordBatch:
        owner = batch.column("item").take(pa.array(np.repeat(np.arange(len(counts)), counts)))
        return pa.RecordBatch.from_arrays([owner, *[pa.array(np.concatenate([np.array([], "int64"), *c])) for c in columns.values()]],
                                          ["text_of", *columns])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, found = [], []
            for text in batch.column("text"):
                at, hashes = marks(word_hashes(text.as_py()), min_words)
                places.append(at)
                found.append(hashes)
            yield rows_of(batch, [len(at) for at in places], at=places, mark=found)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, found = [], []
            for text, spots in zip(batch.column("text"), batch.column("spots")):
                runs = stretches(word_hashes(text.as_py()), min_words, _mix)
                spots = spots.values.to_numpy()
                change = np.zeros(len(runs) + min_words, "int64")
                np.add.at(change, np.maximum(spots - (min_words - half), 0), 1)
                np.add.at(change, spots + 1, -1)
                at = np.flatnonzero(np.cumsum(change)[:len(runs)])
                places.append(at)
                found.append(runs[at].view("int64"))
            yield rows_of(batch, [len(at) for at in places], at=places, run=found)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, found = [], {"start": [], "length": [], "paragraph": [], "last": []}
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                start, end, line = word_places(text.as_py())
                begin, to = (spans.values.field(x).to_numpy() for x in ("begin", "to"))
                number.append(spans.values.field("span").to_numpy())
                for column, values in zip(found.values(), (start[begin], end[to] - start[begin], line[begin], line[to])):
                    column.append(values)
            yield rows_of(batch, [len(n) for n in number], span=number, **found)

    marked = staged(items.mapInArrow(mark, "text_of bigint, at bigint, mark bigint").join(texts, "text_of"), "marks", begin)
    # Each step that shuffles much is stored by itself, so that the disks hold one such shuffle at a time.
    spots = staged(marked.join(_shared(marked, "mark").select("mark"), "mark", "left_semi").groupBy("text_of").agg(
        F.collect_list("at").alias("spots")), "spots", work)
    remove_own_folder(spark, begin)
    # What is written and shuffled for each word of a shared stretch is its place and a hash.
    runs = staged(items.join(spots, F.col("item") == F.col("text_of")).select("item", "text", "spots").mapInArrow(
        compare, "text_of bigint, at bigint, run bigint"), "runs", work)
    shared = staged(_shared(runs.join(texts, "text_of"), "run"), "shared-runs", work)
    # Runs at successive words make one passage.
    order = Window.partitionBy("text_of", "first_doc_id").orderBy("at")
    spans = staged(runs.join(shared, "run")
                   .select("text_of", "first_doc_id", "at", "documents")
                   .withColumn("passage", F.col("at") - F.row_number().over(order))
                   .groupBy("text_of", "first_doc_id", "passage").agg(
                       F.min("at").alias("begin"), (F.max("at") + min_words - 1).alias("to"), F.max("documents").alias("documents"))
                   .withColumn("span", F.monotonically_increasing_id()), "spans", work)
    grouped = spans.groupBy("text_of").agg(F.collect_list(F.struct("span", "begin", "to")).alias("spans"))
    places = items.join(grouped, F.col("item") == F.col("text_of")).select("item", "text", "spans").mapInArrow(
        locate, "text_of bigint, span bigint, start bigint, length bigint, paragraph bigint, last bigint")
    found = staged(places.join(spans.select("span", "first_doc_id", "documents"), "span").join(members, "text_of").select(
        "doc_id", "paragraph", "start", "length", "first_doc_id", "documents",
        F.coalesce(F.col("doc_id") == F.col("first_doc_id"), F.lit(False)).alias("kept"), "last"), "equal-passages")
    remove_own_folder(spark, work)
    return found


def similar_paragraphs(docs: DataFrame, min_words: int = MIN_WORDS, percent: int = 80) -> DataFrame:
    """The paragraphs that other documents repeat with at least ``percent`` of the runs of five
    words in common, with the columns of ``repeated_passages``."""
    work = job_dir(docs.sparkSession, "similar-paragraphs")
    items = staged(paragraphs(docs, min_words).withColumn("node", F.monotonically_increasing_id()),
                   "paragraphs", work)
    groups = near_groups(items.select("node", "text"), percent=percent).select("node", "component")
    found = staged(groups.join(items, "node").select(
        "node", "component", "doc_id", "paragraph", "start", F.char_length("text").alias("length")),
        "passages", work)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "paragraph", "node")
    shared = staged(found.groupBy("component").agg(
        F.min(order).alias("first"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
        F.count("*").alias("documents")).where("low < high"), "shared-passages", work)
    similar = staged(found.join(shared, "component").select(
        "doc_id", "paragraph", "start", "length", F.col("low").alias("first_doc_id"), "documents",
        (F.col("node") == F.col("first.node")).alias("kept")), "similar-paragraphs")
    remove_own_folder(docs.sparkSession, work)
    return similar


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, percent: int = 80) -> DataFrame:
    """Passages of at least ``min_words`` words that several documents share: paragraphs with at
    least ``percent`` of the runs of five words in common, and whatever is the same word for word,
    inside a line or over several.

    ``doc_id``, ``paragraph`` (the line in which it begins), ``start`` and ``length`` in characters,
    ``first_doc_id`` (the smallest that has it), ``documents`` (the number of occurrences, for a
    passage of which some have only a part the highest) and ``kept``, true for the first; cutting out
    the others leaves each passage once. Passages can overlap. NULL texts have none; what one
    document repeats by itself is not returned.
    """
    similar = similar_paragraphs(docs, min_words, percent)
    equal = equal_passages(docs, min_words)
    # Of a paragraph that is returned as a whole, its parts need not be.
    known = similar.select("doc_id", "paragraph", "first_doc_id", "kept", F.col("paragraph").alias("last")).distinct()
    return similar.unionByName(equal.join(known, known.columns, "left_anti").drop("last"))


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The passages that several documents share, and where they stand in each."""
    return repeated_passages(table(spark, sf_dir, "documents"))
