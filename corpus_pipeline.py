"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
tables; all but the last return documents with the same columns, whatever these are called besides
``doc_id``, ``text`` and ``source``. In every stage a NULL text counts as an empty one, and repeated
rows are documents of their own. Empty tables pass through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from scorebook.llm import exact_copies, near_duplicates, packing, source_mix, toxicity
from scorebook.llm.staging import staged, table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely toxic than not, as the labels mark it, go. Texts
    without words all get the same score; documents at exactly one half go."""
    return toxicity.without_toxic(docs, toxicity.train(docs, table(spark, sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text stays, that with the largest ``doc_id``; of
    empty texts and NULLs together, too."""
    return exact_copies.without_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays, that with the smallest ``doc_id``. Texts
    without words are in no group, so they stay."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in training order, as often as their source's target weight asks for.
    NULL is a source like any other. Texts without words add nothing to a target and are left out."""
    return source_mix.training_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, cut into training sequences. An empty text is only the id that
    closes a document."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; what each returns is written before the next begins."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
