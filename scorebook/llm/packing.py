"""Packing documents into training sequences: concatenate and cut.

Documents are tokenized once, each with its place in its own part: a stretch of a file, or a
partition of rows that come from no file. A running sum over the parts' token totals then gives
every document its place in the whole stream, which is cut into windows of a fixed length. Only the
last one can be short, so there is no padding before it.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.llm.byte_pairs import words_of
from scorebook.llm.staging import staged, table, text_of

SEQUENCE = 1024
#: Closes each document.
END_ID = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")
SPECIAL = {"<|endoftext|>": 50256}
LONG_SPACE = re.compile(r"\s{10000}")
#: What names a part.
PART = ["file", "block", "part"]


def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file: lines of a token in base64 and its id."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens=SPECIAL,
                             mergeable_ranks={base64.b64decode(t): int(i) for t, i in pairs})


def ids_of(text: str, tokenizer: tiktoken.Encoding) -> np.ndarray:
    """The token ids of a text, in which special tokens count as such."""
    if not LONG_SPACE.search(text):
        return tokenizer.encode_to_numpy(text, allowed_special="all")
    # The library's pattern overflows on very long white space, so such texts are cut into words here.
    ids = []
    for part in re.split(f"({'|'.join(map(re.escape, SPECIAL))})", text):
        ids += [SPECIAL[part]] if part in SPECIAL else chain.from_iterable(
            tokenizer._core_bpe.encode_single_piece(w.encode("utf-8", "replace")) for w in words_of(part))
    return np.array(ids, "uint32")


def with_origin(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``file`` that a task reads a row from and where its ``block`` begins there;
    an empty name for rows that come from no file or were shuffled since."""
    try:
        return docs.withColumns({"file": F.input_file_name(), "block": F.input_file_block_start()})
    except AnalysisException:  # rows of several tables have no single file
        return docs.withColumns({"file": F.lit(""), "block": F.lit(-1).cast("long")})


def tokenized(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``ids`` (16-bit little-endian, so at most 65,536 different ones, closed by
    ``END_ID``), ``tokens``, the part in which a document was read (``file``, ``block`` and the
    partition's number ``part``) and its ``start`` in tokens there."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, total, last = encoder(ranks), TaskContext.get().partitionId(), 0, None
        for batch in batches:
            ids, sizes, starts = [], [], []
            origins = zip(batch.column("file").to_pylist(), batch.column("block").to_pylist())
            for text, origin in zip(batch.column("text"), origins):
                if origin != last:
                    total, last = 0, origin
                found = ids_of(text.as_py(), tokenizer)
                ids.append(np.append(found, END_ID).astype("<u2").tobytes())
                sizes.append(len(found) + 1)
                starts.append(total)
                total += sizes[-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(sizes, pa.int64()),
                 batch.column("file"), batch.column("block"),
                 pa.array([part] * len(ids), pa.int64()), pa.array(starts, pa.int64())],
                ["doc_id", "ids", "tokens", *PART, "start"])

    return with_origin(docs.select("doc_id", text_of().alias("text"))).mapInArrow(
        run, f"doc_id {kind}, ids binary, tokens bigint, file string, block bigint, part bigint, start bigint")


def pack(docs: DataFrame, vocabulary: str, sequence: int = SEQUENCE) -> DataFrame:
    """The pieces of all documents in sequences of ``sequence`` tokens: ``doc_id``, ``start`` (the
    document's ids before the piece), ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence.

    Each id lies in exactly one piece and the pieces of a sequence follow each other without a
    gap. The documents follow each other as in ``docs``; those read from files go by the files'
    names, as a sorted table is written, since tasks take up files by size. A NULL or empty text is
    only its closing id. ``vocabulary`` is the path of a rank file; the process that starts the job
    reads it and sends it along.
    """
    parts = staged(tokenized(docs, Path(vocabulary).read_bytes()), "token-ids")
    kind = docs.schema["doc_id"].dataType.simpleString()
    # By length first, as the numbers in the names get more digits.
    before = Window.orderBy(F.length("file"), *PART).rowsBetween(Window.unboundedPreceding, -1)
    # Written, so that its size is known: then it goes to the token ids, and these stay where they are.
    offsets = staged(parts.groupBy(PART).agg(F.sum("tokens").alias("total"))
                     .select(*PART, F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset")), "part-offsets")
    placed = parts.join(offsets, PART).select(
        "doc_id", "ids", (F.col("start") + F.col("offset")).alias("at"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, pieces, columns = [], [], []
            for row, (ids, at) in enumerate(zip(batch.column("ids"), batch.column("at").to_pylist())):
                values = np.frombuffer(ids.as_py(), "<u2").astype("<u4")
                cuts = [0, *range(sequence - at % sequence, len(values), sequence), len(values)]
                for a, b in zip(cuts, cuts[1:]):
                    rows.append(row)
                    pieces.append(values[a:b].tobytes())
                    columns.append((a, b - a, len(values), (at + a) // sequence, (at + a) % sequence))
            numbers = np.array(columns, "int64").reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.binary()),
                 pa.array([zlib.crc32(p) for p in pieces], pa.int64()), *map(pa.array, numbers)],
                ["doc_id", "ids", "ids_crc32", "start", "length", "doc_tokens", "sequence_id", "offset"])

    return placed.mapInArrow(run, f"doc_id {kind}, ids binary, ids_crc32 bigint, start bigint, "
                                  "length bigint, doc_tokens bigint, sequence_id bigint, offset bigint")


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(table(spark, sf_dir, "documents"), vocabulary).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
