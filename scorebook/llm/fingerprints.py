"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range, so its size follows
the text's and the sketches of a short text and of a very long one can be compared: what is kept
of a shared shingle is the same in both. The sketch of two texts together is the union of theirs.
So that short texts have one too, at least the ``LEAST`` smallest hashes are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.llm.staging import SPACE, table, text_of

SHINGLE_WORDS = 5
FRACTION = 1 / 8
LEAST = 32
LONGEST_WORD = 16
HASH_RANGE = 1 << 32


def words_of(text: Column) -> Column:
    """The words of a text in lower case; what is longer than ``LONGEST_WORD`` is cut, so that
    texts without white space have shingles too."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[^{SPACE}]{{1,{LONGEST_WORD}}}"), F.lit(0))


def sketch_of(words: Column, size: int = SHINGLE_WORDS, fraction: float = FRACTION) -> Column:
    """The sorted sketch of an array of words, as 32-bit hashes in an ``array<bigint>``. A text
    with fewer words than a shingle has one shingle, an empty one none."""
    shingle = lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(words, i + j) for j in range(size)]), 32)
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0)))
    return _kept(F.when(F.size(words) > 0, F.transform(starts, shingle))
                 .otherwise(F.array().cast("array<bigint>")), fraction)


def _kept(hashes: Column, fraction: float) -> Column:
    """What a sketch keeps of all ``hashes``."""
    def choose(values: Column) -> Column:
        low = F.array_distinct(F.filter(values, lambda h: h < int(HASH_RANGE * fraction)))
        return F.when(F.size(low) >= LEAST, F.array_sort(low)).otherwise(
            F.slice(F.array_sort(F.array_distinct(values)), 1, LEAST))

    return F.get(F.transform(F.array(hashes), choose), F.lit(0))


def merged(one: Column, other: Column, fraction: float = FRACTION) -> Column:
    """The sketch of two texts together, without the shingles across their border."""
    return _kept(F.concat(one, other), fraction)


def _complete_below(sketch: Column, fraction: float) -> Column:
    """The bound below which a sketch holds every hash of its text."""
    return F.when(F.size(sketch) < LEAST, F.lit(HASH_RANGE)).otherwise(
        F.greatest(F.lit(int(HASH_RANGE * fraction)), F.element_at(sketch, -1) + 1))


def _shared(one: Column, other: Column, fraction: float) -> tuple[Column, Column, Column]:
    bound = F.least(_complete_below(one, fraction), _complete_below(other, fraction))
    both = F.size(F.filter(F.array_intersect(one, other), lambda h: h < bound))
    first, second = (F.size(F.filter(s, lambda h: h < bound)) for s in (one, other))
    return both, first, second


def likeness(one: Column, other: Column, fraction: float = FRACTION) -> Column:
    """The estimated share of both texts' shingles that they have in common, 0 to 1; two empty
    texts are alike."""
    both, first, second = _shared(one, other, fraction)
    return F.when(first + second == 0, 1.0).otherwise(both / (first + second - both))


def containment(one: Column, other: Column, fraction: float = FRACTION) -> Column:
    """The estimated share of the first text's shingles that the other has; 1 for an empty one."""
    both, first, _ = _shared(one, other, fraction)
    return F.when(first == 0, 1.0).otherwise(both / first)


def printed(sketch: Column) -> Column:
    """A sketch as text: eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def _search_tree(values: list[int]) -> list[int]:
    """Sorted ``values`` (one less than a power of two) as a binary tree by levels."""
    levels, spans = [], [(0, len(values))]
    while spans and spans[0][0] < spans[0][1]:
        levels += [values[(a + b) // 2] for a, b in spans]
        spans = [s for a, b in spans for s in ((a, (a + b) // 2), ((a + b) // 2 + 1, b))]
    return levels


def with_next(docs: DataFrame, columns: dict[str, str], slices: int | None = None) -> DataFrame:
    """``docs`` with columns of the next row in descending order of ``doc_id``; after the last
    row comes the first. ``columns`` maps new names to the columns that they take from it.

    The ids are cut into about equally full ranges, each of which is sorted on its own. A row on
    the border of a range also goes to the range before it, where it only serves as the next row.
    Rows without a ``doc_id`` come last, repeated ids in the order of the columns taken.
    """
    spark = docs.sparkSession
    slices = slices or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    depth = max(1, (slices - 1).bit_length())
    marks = [i / (1 << depth) for i in range(1, 1 << depth)]
    borders, highest = docs.agg(F.percentile_approx("doc_id", marks, 10 << depth),
                                F.max("doc_id")).first()
    tree = F.lit(_search_tree(borders or [0] * len(marks)))

    def range_of(id_: Column, same: bool) -> Column:
        """How many borders lie below ``id_``, or at it where ``same``."""
        def step(at: Column, _: Column) -> Column:
            border = F.element_at(tree, at)
            return at * 2 + F.coalesce(id_ >= border if same else id_ > border, F.lit(False)).cast("int")
        return F.aggregate(F.sequence(F.lit(1), F.lit(depth)), F.lit(1), step) - (1 << depth)

    at = lambda r, copy: F.struct(r.alias("range"), F.lit(copy).alias("copy"))
    own, after = range_of(F.col("doc_id"), False), range_of(F.col("doc_id"), True)
    first = F.col("doc_id").eqNullSafe(F.lit(highest))
    places = F.concat(F.array(at(own, False)),
                      F.when(own != after, F.array(at(after, True))).otherwise(F.array()),
                      F.when(first, F.array(at(F.lit(0), True))).otherwise(F.array()))
    order = Window.partitionBy("place.range").orderBy(
        "place.copy", F.col("doc_id").desc_nulls_last(), *[F.col(c) for c in columns.values()])
    return (docs.withColumn("place", F.explode(places))
            .withColumns({new: F.lead(old).over(order) for new, old in columns.items()})
            .where("not place.copy").drop("place"))


def edited_likeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint of every document and of an edited form of it, whose last half is replaced
    by the start of the next document, with their likeness and that to the next document."""
    docs = (table(spark, sf_dir, "documents").select("doc_id", text_of().alias("text"))
            .withColumn("words", words_of(F.col("text")))
            .select("doc_id", "text", sketch_of(F.col("words")).alias("sketch")))
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.left("text", size - half), F.left("next_text", half))
    pairs = (with_next(docs, {"next_text": "text", "next_sketch": "sketch"})
             .select("doc_id", size.cast("long").alias("n_chars"), "sketch", "next_sketch",
                     edited.alias("edited"))
             .withColumn("words", words_of(F.col("edited")))
             .withColumn("edited_sketch", sketch_of(F.col("words"))))
    return pairs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        printed(F.col("sketch")).alias("fingerprint"),
        printed(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
