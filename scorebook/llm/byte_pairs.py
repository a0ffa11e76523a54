"""Byte-level BPE: every distinct word of the corpus is encoded once.

A text is cut into words by the tokenizer's split pattern. Each chunk of texts keeps its words' order
as numbers of its own word list. The lists of all chunks meet in one shuffle by word, so that one task
has all that hold a word and encodes it once; the token ids go back to the chunks, which put them in the
words' places. So the shuffled words grow with their variety, not with the length of the texts.

Decoding looks the bytes of each id up in the vocabulary, whose size is fixed, and joins them.
"""

from __future__ import annotations

import base64
import os
import re
import sys
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from scorebook.llm.staging import table, text_of

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Characters of the texts that share a word list; a longer text has one for itself.
CHUNK = 16_000_000
#: Stands between listed words; no UTF-8 text has this byte.
BREAK = b"\xff"
#: Encoded words that a task remembers at once.
KNOWN_WORDS = 2_000_000
RARE = re.compile("[\U00010000-\U0010ffff]")


@lru_cache
def split_pattern(highest: int = sys.maxunicode) -> re.Pattern:
    """What the tokenizer takes as a word: an English ending after an apostrophe; letters, digits or
    other signs with at most one space before them; or white space, whose last character goes to
    what follows it. For texts without characters above ``highest``; what is a letter or a digit is
    as in Python's own Unicode tables."""
    def ranges(kinds: str) -> str:
        inside = lambda c: unicodedata.category(chr(c))[0] in kinds
        runs = [list(run) for yes, run in groupby(range(highest + 1), inside) if yes]
        return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)

    letter, digit = ranges("L"), ranges("N")
    space = r"\t-\r\x85" + ranges("Z")
    return re.compile(rf"'(?:[sdmt]|ll|ve|re)| ?[{letter}]++| ?[{digit}]++| ?[^{space}{letter}{digit}]++"
                      rf"|[{space}]+(?![^{space}])|[{space}]+")


def words_of(text: str) -> list[str]:
    """The words of a text, which together are the whole text."""
    # The pattern is several times faster without the many ranges of rare characters.
    return split_pattern(sys.maxunicode if RARE.search(text) else 0xFFFF).findall(text)


def ranks_of(vocabulary: bytes) -> dict[bytes, int]:
    """The tokens of a rank file (lines of a token in base64 and its id) with their ids."""
    return {base64.b64decode(t): int(i) for t, i in (x.split() for x in vocabulary.splitlines() if x)}


def squeezed(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=9).compress(data)


def packed(values: np.ndarray | list[int]) -> bytes:
    """Numbers below 2 ** 32, compressed: their first bytes, then their second ones, and so on."""
    planes = np.asarray(values, "<u4").view("u1").reshape(-1, 4).T
    return squeezed(planes.tobytes())


def unpacked(held: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(held), "u1").reshape(4, -1)
    return planes.T.copy().view("<u4").ravel()


def _chunks(docs: DataFrame, size: int, buckets: int) -> DataFrame:
    """A row for each chunk of about ``size`` characters: its texts' ids, how many words each has, the
    words as numbers of the chunk's word list, the bucket of each listed word, and each bucket's words."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def row(chunk: int, ids: pa.Array, numbers: list[np.ndarray], words: dict[str, int]) -> pa.RecordBatch:
        # Common words get small numbers, which take less room.
        number = np.concatenate([np.array([], "int64"), *numbers])
        common = np.argsort(-np.bincount(number, minlength=len(words)), kind="stable")
        place = np.empty(len(words), "int64")
        place[common] = np.arange(len(words))
        listed = [w.encode("utf-8", "replace") for w in words]
        listed = [listed[i] for i in common]
        bucket = [zlib.crc32(w) % buckets for w in listed]
        lists = [[] for _ in range(buckets)]
        for b, w in zip(bucket, listed):
            lists[b].append(w)
        columns = {"chunk": chunk, "doc_ids": ids, "sizes": packed([len(n) for n in numbers]),
                   "numbers": packed(place[number]), "buckets": packed(bucket), "words": [squeezed(BREAK.join(x)) if x else b"" for x in lists]}
        kinds = [pa.int64(), pa.list_(ids.type), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.binary())]
        return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(columns.values(), kinds)], [*columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held, ids, numbers, words = TaskContext.get().partitionId() << 33, 0, [], [], {}
        for batch in batches:
            for at, text in enumerate(batch.column("text")):
                text = text.as_py()
                if ids and held + len(text) > size:
                    yield row(chunk, pa.concat_arrays(ids), numbers, words)
                    chunk, held, ids, numbers, words = chunk + 1, 0, [], [], {}
                ids.append(batch.column("doc_id").slice(at, 1))
                numbers.append(np.array([words.setdefault(w, len(words)) for w in words_of(text)], "int64"))
                held += len(text)
        if ids:
            yield row(chunk, pa.concat_arrays(ids), numbers, words)

    return docs.select("doc_id", text_of().alias("text")).mapInArrow(
        run, f"chunk bigint, doc_ids array<{kind}>, sizes binary, numbers binary, buckets binary, words array<binary>")


def _listed(chunks: DataFrame) -> DataFrame:
    """``chunk``, ``bucket`` and ``words`` for each bucket that has words of a chunk."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(chunk, bucket, words) for chunk, lists in zip(batch.column("chunk").to_pylist(), batch.column("words"))
                    for bucket, words in enumerate(lists.as_py()) if words]
            columns = zip(*rows) if rows else ((),) * 3
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, (pa.int64(), pa.int32(), pa.binary()))],
                                             ["chunk", "bucket", "words"])

    return chunks.mapInArrow(run, "chunk bigint, bucket int, words binary")


def _encoded(lists: DataFrame, vocabulary: bytes) -> DataFrame:
    """``lists`` (``chunk``, ``bucket``, ``words``), of which all of a bucket are in one partition, with
    how many token ids each word has (``lengths``) and the ``ids`` in place of the words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding("ranks", pat_str=".", mergeable_ranks=ranks_of(vocabulary),
                                   special_tokens={})._core_bpe.encode_single_piece
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            lengths, ids = [], []
            for words in batch.column("words").to_pylist():
                words = zstandard.ZstdDecompressor().decompress(words).split(BREAK)
                if len(known) > KNOWN_WORDS:
                    known.clear()
                known.update((w, encode(w)) for w in words if w not in known)
                found = [known[w] for w in words]
                lengths.append(packed([len(f) for f in found]))
                ids.append(packed([*chain.from_iterable(found)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("chunk"), batch.column("bucket"), pa.array(lengths, pa.binary()), pa.array(ids, pa.binary())],
                ["chunk", "bucket", "lengths", "ids"])

    return lists.mapInArrow(run, "chunk bigint, bucket int, lengths binary, ids binary")


def ragged(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that begin at ``starts`` and have ``sizes``, one after the other."""
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
    return values[at]


def _in_place(chunks: DataFrame, kind: str) -> DataFrame:
    """``doc_id`` and ``ids`` of all texts of ``chunks``, whose ``coded`` holds the buckets' ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids = batch.column("doc_ids")[row].values
                sizes, numbers, buckets = (unpacked(batch.column(c)[row].as_py()) for c in ("sizes", "numbers", "buckets"))
                coded = batch.column("coded")[row].as_py() or []
                ids, lengths = (np.concatenate([np.array([], "<u4"), *(unpacked(c[x]) for c in coded)]).astype("int64")
                                for x in ("ids", "lengths"))
                # The buckets' words, one bucket after the other, are the chunk's words in this order.
                order = np.argsort(buckets, kind="stable")
                start, length = np.empty((2, len(order)), "int64")
                start[order], length[order] = np.cumsum(lengths) - lengths, lengths
                last = np.append(0, np.cumsum(sizes, dtype="int64"))
                # Some texts leave at a time, so that a chunk's ids are not held twice.
                for a in range(0, len(doc_ids), 500):
                    b = min(a + 500, len(doc_ids))
                    part = numbers[last[a]:last[b]]
                    edges = np.append(0, np.cumsum(length[part]))[last[a:b + 1] - last[a]]
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids[a:b], pa.ListArray.from_arrays(
                            edges.astype("int32"), ragged(ids, start[part], length[part]).astype("int32"))], ["doc_id", "ids"])

    return chunks.mapInArrow(run, f"doc_id {kind}, ids array<int>")


def encode(docs: DataFrame, vocabulary: str, chunk: int = CHUNK) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text, for every row of ``docs``.

    NULL and the empty text have no ids. Repeated rows and ids are kept, other columns are not read.
    ``vocabulary`` is the path of a rank file; the process that starts the job reads it and sends it
    along. The texts are read once. A common word takes part in the shuffle once for each chunk, not for
    each time that it occurs. Each read of the result encodes anew, so store it if it is needed twice.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Both uses of the chunks take all their columns, so Spark shuffles them once and reads that twice.
    chunks = _chunks(docs, chunk, buckets).repartition(buckets, "chunk")
    coded = _encoded(_listed(chunks).repartition(buckets, "bucket"), Path(vocabulary).read_bytes()).groupBy("chunk").agg(
        F.sort_array(F.collect_list(F.struct("bucket", "lengths", "ids"))).alias("coded"))
    return _in_place(chunks.join(coded, "chunk", "left"), kind)


def decode(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that its ``ids`` stand for, in place of any column of
    that name. NULL and an empty list give no bytes; an id outside the vocabulary is an error."""
    known = Path(vocabulary).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = {i: t for t, i in ranks_of(known).items()}
        for batch in batches:
            texts = [b"".join([spelled[i] for i in ids.as_py() or ()]) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    tokens = tokens.drop("decoded")
    return tokens.mapInArrow(run, StructType([*tokens.schema, StructField("decoded", BinaryType())]))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many tokens every document has, with checksums of their ids and of the decoded text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    tokens = encode(table(spark, sf_dir, "documents"), vocabulary)
    return decode(tokens, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
