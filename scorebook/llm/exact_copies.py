"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of a fixed number of bytes. The distinct blocks are sorted and
numbered, so equal blocks, and only those, share an integer name. Adjacent names are then
paired, the distinct pairs sorted and numbered in turn, until one name is left for each text.
Texts of equally many blocks are equal exactly when their last names are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.staging import staged, table, text_of

BLOCK_BYTES = 65536


def salted_digest(block: Column, salt: int) -> Column:
    """The sort key of a block."""
    return F.unhex(F.sha2(F.concat(F.lit(str(salt) if salt else "").cast("binary"), block), 256))


def _numbered(distinct: DataFrame, keys: list[str], job: str) -> DataFrame:
    """``distinct`` with an integer ``name`` for each row, ascending in the order of ``keys``."""
    return staged(distinct.orderBy(*keys).withColumn("name", F.monotonically_increasing_id()), job)


def _named_blocks(docs: DataFrame, block_bytes: int,
                  digest: Callable[[Column, int], Column]) -> DataFrame:
    """One row per block of each text: ``row``, ``doc_id``, ``text_sha256``, ``blocks``, ``at``,
    ``name``.

    Blocks meet under their digest, and whole blocks are compared there: should two different
    ones share a digest, all are digested again with another salt. So names never collide, while
    the blocks themselves are shuffled only once, and copies are combined before that.
    """
    text = docs.select("doc_id", text_of().cast("binary").alias("bytes"))
    count = F.greatest(F.lit(1), F.ceil(F.octet_length("bytes") / block_bytes)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(
        F.col("bytes"), i * block_bytes + 1, F.lit(block_bytes)))
    salt = 0
    while True:
        key = digest(F.col("block"), salt).alias("digest")
        contents = text.select(F.explode(cut).alias("block")).select(key, "block").distinct()
        keys = staged(contents.groupBy("digest").agg(F.count("*").alias("contents")), "block-keys")
        if not keys.where("contents > 1").head(1):
            break
        salt += 1
    names = _numbered(keys.select("digest"), ["digest"], "block-names")
    rows = (text.withColumn("row", F.monotonically_increasing_id())
            .select("row", "doc_id", F.sha2("bytes", 256).alias("text_sha256"),
                    count.alias("blocks"), F.posexplode(cut).alias("at", "block"))
            .select("row", "doc_id", "text_sha256", "blocks", "at", key))
    return staged(rows, "block-rows").join(names, "digest").drop("digest")


def identities(docs: DataFrame, block_bytes: int = BLOCK_BYTES,
               digest: Callable[[Column, int], Column] = salted_digest) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``row`` (a number of its own),
    ``doc_id``, ``text_sha256``, ``blocks`` and ``name``. Two texts are equal exactly when they
    have the same ``blocks`` and ``name``. NULL texts count as empty.
    """
    level = staged(_named_blocks(docs, block_bytes, digest), "names")
    done = level.where("blocks = 1").drop("at")
    width = level.agg(F.max("blocks")).first()[0] or 1
    keep = ["row", "doc_id", "text_sha256", "blocks"]
    level = level.where("blocks > 1")
    while width > 1:
        half = F.col("at") % 2
        pairs = staged(level.groupBy(*keep, F.floor(F.col("at") / 2).cast("int").alias("at")).agg(
            F.max(F.when(half == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(half == 1, F.col("name"))), F.lit(-1)).alias("right")), "pairs")
        names = _numbered(pairs.select("left", "right").distinct(), ["left", "right"], "pair-names")
        level = pairs.join(names, ["left", "right"]).select(*keep, "at", "name")
        width = (width + 1) // 2
    return done.unionByName(level.drop("at"))


def exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``keep_id`` (the largest ``doc_id`` with this very
    text), ``group_size`` (rows with it), ``kept`` and ``text_sha256``.

    One row of each group is kept, also where a ``doc_id`` is repeated or missing; a row without
    one is kept only if no other row of its group has one. An empty table gives no rows.
    """
    named = staged(identities(docs, block_bytes), "identities")
    groups = staged(named.groupBy("blocks", "name").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")), "groups")
    return named.join(groups, ["blocks", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The groups of identical texts among all documents."""
    return exact_copies(table(spark, sf_dir, "documents"))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of identical texts, all columns unchanged."""
    key = ["doc_id", "text_sha256"]
    groups = staged(exact_copies(docs).groupBy(*key).agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")), "copies")
    keyed = docs.withColumns({"__id": F.col("doc_id"), "__sha": F.sha2(text_of(), 256)})
    same = F.col("__id").eqNullSafe(F.col("doc_id_")) & (F.col("__sha") == F.col("sha_"))

    def listed(which: str) -> DataFrame:
        return groups.where(which).select(F.col("doc_id").alias("doc_id_"),
                                          F.col("text_sha256").alias("sha_"))

    single = keyed.join(listed("not kept or rows > 1"), same, "left_anti")
    repeated = keyed.join(listed("kept and rows > 1"), same, "left_semi")
    return (single.unionByName(repeated.dropDuplicates(["__id", "__sha"]))
            .drop("__id", "__sha"))
