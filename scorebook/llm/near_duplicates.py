"""Near duplicates: MinHash bands propose pairs, sequential Bayesian tests prune them, and the
full shingle sets decide.

Texts with equal shingle sets are one node. Nodes whose signatures agree in a band share a
bucket. A bucket is not searched pair by pair: its nodes are compared with the most central one, the one
that shares most buckets, and what is found connects whole groups, so a group of any size takes few
comparisons for each text. The buckets that still hold several groups are then finished by an exact
join on the rarest shingles, which leaves no similar pair between them out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from math import comb, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.staging import staged, table, text_of
from scorebook.session import job_dir, remove_own_folder

BANDS, ROWS = 40, 6
#: Signature values compared between two tests of a pair, and the chance, at which it is dropped,
#: that it is similar enough after all.
BATCH, MISS = 48, 1e-6
#: Rounds in which buckets are compared with one of their texts, and of how many bands the first one
#: takes one.
TURNS, FIRST_BANDS = 2, 4
#: Counters for how common shingles are; where several share one, only the join's cost suffers.
SLOT_BITS, PIECE = 23, 1 << 15
#: Into how many ranges the bands' hashes are dealt, and how many words are hashed at once.
RANGES, WORDS = 1024, 1 << 16
#: How much larger the sets of one size class are than those of the one before.
SIZE_STEP = 1.02
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
ODD = np.random.default_rng(1).integers(0, 1 << 63, 64, dtype="uint64") * 2 + 1
FACTORS, TERMS = np.random.default_rng(2).integers(0, 1 << 32, (2, BANDS * ROWS), dtype="uint32")
FACTORS |= 1


def _sets(texts: list[list[bytes]], size: int) -> Iterator[np.ndarray]:
    counts = np.array([len(words) for words in texts])
    ends = np.cumsum(counts)
    hashes = np.zeros(ends[-1] + size, "uint64")
    if ends[-1]:
        hashes[:-size] = pd.util.hash_array(np.array([w for words in texts for w in words], object), categorize=False)
    # How many words there are from each word to the end of its text.
    left = np.repeat(ends, counts) - np.arange(ends[-1])
    runs = np.minimum(left, size).astype("uint64")
    for i in range(size):
        runs += np.where(left > i, hashes[i:i + len(runs)] * ODD[i], np.uint64(0))
    runs ^= runs >> np.uint64(31)
    runs *= ODD[-1]
    for begin, n in zip(ends - counts, counts):
        found = runs[begin:begin + max(n - size + 1, min(n, 1))]
        found.sort()
        yield found[np.append(True, found[1:] != found[:-1])] if n else found


def shingle_sets(texts: Iterable[str], size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct 64-bit hashes of all runs of ``size`` words, with A-Z in lower
    case. A text of fewer words is one run, an empty one has none. Short texts are hashed together."""
    waiting, n = [], 0
    for text in texts:
        waiting.append(text.encode("utf-8", "replace").translate(LOWER).split())
        n += len(waiting[-1])
        if n >= WORDS:
            yield from _sets(waiting, size)
            waiting, n = [], 0
    if waiting:
        yield from _sets(waiting, size)


def shingles(text: str, size: int) -> np.ndarray:
    """The ``shingle_sets`` of one text."""
    return next(shingle_sets([text], size))


def _texts(batch: pa.RecordBatch) -> Iterator[str]:
    return (text.as_py() for text in batch.column("text"))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The MinHash signature of a set that is not empty."""
    low = (hashes >> np.uint64(32)).astype("uint32")[:, None]
    parts = [(low[i:i + 256] * FACTORS + TERMS).min(0) for i in range(0, len(low), 256)]
    return np.minimum.reduce(parts)


def least_matches(threshold: float) -> list[tuple[int, int]]:
    """How many of the first values of two signatures must agree, after each batch, for the pair
    to stay: with fewer, the chance that their similarity reaches ``threshold``, all similarities
    being equally likely beforehand, is below ``MISS``."""
    stops = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        chance, m = 0.0, -1
        while chance < MISS:
            m += 1
            chance += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        stops.append((n, m))
    return stops


def _sketches(items: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for found in shingle_sets(_texts(batch), size):
                if not len(found):
                    rows.append((0, None, None))
                    continue
                rows.append((len(found), blake2b(found.tobytes(), digest_size=16).digest(),
                             signature(found).astype("<u2").tobytes()))
            n, key, values = zip(*rows) if rows else ((),) * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(n, pa.int64()), pa.array(key, pa.binary()),
                 pa.array(values, pa.binary())], ["node", "n_shingles", "same", "signature"])

    return items.select("node", "text").mapInArrow(
        run, "node bigint, n_shingles bigint, same binary, signature binary")


def shared_bands(signatures: DataFrame) -> DataFrame:
    """``node``, ``number`` and ``band`` (a hash) of each band that several ``signatures`` (``node``,
    ``signature``) have.

    There are many times as many bands as texts, and most are in one text only. So they are not rows:
    each batch sends the bands of a range of hashes together, and only the shared ones become rows.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), "<u2").reshape(-1, BANDS, ROWS)
            bands = sum(values[:, :, i] * ODD[i] for i in range(ROWS))
            bands ^= bands >> np.uint64(32)
            bands *= ODD[-1]
            # The last bits tell which band it is.
            bands = (bands >> np.uint64(6) << np.uint64(6) | np.arange(BANDS, dtype="uint64")).ravel()
            order = bands.argsort()
            bands, nodes = bands[order], batch.column("node").to_numpy()[order // BANDS]
            share = (bands // np.uint64((1 << 64) // RANGES)).astype("int64")
            cuts = np.flatnonzero(np.diff(share, prepend=-1, append=RANGES))
            parts = list(zip(cuts[:-1], cuts[1:]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(share[cuts[:-1]]), *[pa.array([x[i:j].tobytes() for i, j in parts], pa.binary()) for x in (bands, nodes)]],
                ["share", "bands", "nodes"])

    def find(group: pa.Table) -> pa.Table:
        bands, nodes = (np.frombuffer(b"".join(group.column(x).to_pylist()), "int64") for x in ("bands", "nodes"))
        order = bands.argsort()
        bands, nodes = bands[order], nodes[order]
        equal = bands[1:] == bands[:-1]
        shared = np.append(equal, False) | np.append(False, equal)
        return pa.table({"node": nodes[shared], "number": bands[shared] & 63, "band": bands[shared]})

    return signatures.select("node", "signature").mapInArrow(pack, "share bigint, bands binary, nodes binary").groupBy(
        "share").applyInArrow(find, "node bigint, number bigint, band bigint")


def _similar(pairs: DataFrame, nodes: DataFrame, column: str, test) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) for whose ``column`` values in ``nodes`` ``test`` holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [test(x.as_py(), y.as_py()) for x, y in zip(batch.column("x"), batch.column("y"))]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    side = lambda id_, value: nodes.select(F.col("node").alias(id_), F.col(column).alias(value))
    return (pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").select("a", "b", "x", "y")
            .mapInArrow(run, "a bigint, b bigint"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of ``links`` (``a``, ``b``).

    Each node takes the smallest label among its neighbours' and then that label's own, until
    nothing changes, so long chains shrink by half or more at each step."""
    spark, work, step = links.sparkSession, job_dir(links.sparkSession, "components"), 0
    both = staged(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"),
                                                                  F.col("a").alias("b"))), "links", work)
    labels = staged(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component"))
                    .withColumnRenamed("a", "node"), "labels", work)
    while True:
        step += 1
        heard = both.join(labels, F.col("a") == F.col("node")).select(F.col("b").alias("node"), "component")
        lowest = staged(heard.unionByName(labels).groupBy("node").agg(F.min("component").alias("component")),
                        f"lowest-{step}", work)
        jump = lowest.select(F.col("node").alias("component"), F.col("component").alias("next"))
        new = staged(lowest.join(jump, "component").select("node", F.col("next").alias("component")),
                     f"labels-{step}", work)
        if not new.join(labels, ["node", "component"], "left_anti").head(1):
            new = staged(new, "labels")
            remove_own_folder(spark, work)
            return new
        labels = new


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype("int64")


def _commonness(texts: DataFrame, size: int) -> np.ndarray:
    """For each slot, how many of the ``texts`` have a shingle in it, 255 standing for any more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << SLOT_BITS, "uint8")
        for batch in batches:
            for hashes in shingle_sets(_texts(batch), size):
                spots = _slots(hashes)
                seen[spots] += seen[spots] < 255
        pieces = [(i, x.tobytes()) for i, x in enumerate(seen.reshape(-1, PIECE)) if x.any()]
        if pieces:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*pieces))], ["piece", "seen"])

    def add(group: pa.Table) -> pa.Table:
        total = np.zeros(PIECE, "int64")
        for seen in group.column("seen"):
            total += np.frombuffer(seen.as_py(), "uint8")
        return pa.table({"piece": group.column("piece")[:1].cast(pa.int64()),
                         "seen": pa.array([np.minimum(total, 255).astype("uint8").tobytes()], pa.binary())})

    kind = "piece bigint, seen binary"
    out = np.zeros((1 << SLOT_BITS - 15, PIECE), "uint8")
    for row in texts.select("text").mapInArrow(count, kind).groupBy("piece").applyInArrow(add, kind).collect():
        out[row.piece] = np.frombuffer(row.seen, "uint8")
    return out.reshape(-1)


def crossing_pairs(texts: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """Pairs (``a``, ``b``) of ``texts`` (``node``, ``component``, ``text``) from different
    components, among them all whose shingle sets share at least ``percent`` of their union.

    With the shingles of each set sorted from rare to common, the first that two similar sets share
    comes so early in both that the rest can still hold the overlap they need. That is among the
    first fifth or so of the larger set and the first ninth of the smaller one. How far back it may
    stand in the larger set depends on both sizes, so a shingle brings together only sets of sizes
    and places that leave room for the overlap.
    """
    common = texts.sparkSession.sparkContext.broadcast(_commonness(texts, size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, classes, left, found = [], [], [], [np.array([], "int64")], [np.array([], "int64")]
            for row, hashes in enumerate(shingle_sets(_texts(batch), size)):
                n = len(hashes)
                seen = common.value[_slots(hashes)]
                first = np.lexsort((hashes, seen))[:n + 1 - -(-percent * n // 100)]
                # What no other text has cannot be shared.
                places = np.flatnonzero(seen[first] > 1)
                rows += [row] * len(places)
                sizes += [n] * len(places)
                classes += [int(log(n or 1, SIZE_STEP))] * len(places)
                left.append(n - places)
                found.append(hashes[first[places]].view("int64"))
            taken = batch.select(["node", "component"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                 pa.array(np.concatenate(left)), pa.array(np.concatenate(found))],
                ["node", "component", "n", "size_class", "left", "shingle"])

    rare = staged(texts.select("node", "component", "text").mapInArrow(
        run, "node bigint, component bigint, n bigint, size_class bigint, left bigint, shingle bigint"),
        "rare-shingles", folder)
    # The smaller set of a pair (a) has the shingle early. Each class of such sets is summed up first, and
    # a larger set (b) stays only where its class can hold a similar one of another component.
    early = rare.where(F.col("left") * (100 + percent) >= 2 * percent * F.col("n"))
    classes = early.groupBy("shingle", "size_class").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.max("left").alias("most_left"),
        F.min("component").alias("low"), F.max("component").alias("high"))
    larger = staged(rare.drop("size_class").join(classes, "shingle").where(
        ((F.col("low") != F.col("component")) | (F.col("high") != F.col("component")))
        & (F.col("least") <= F.col("n")) & (100 * F.col("most") >= percent * F.col("n"))
        & ((100 + percent) * F.least("left", "most_left") >= percent * (F.col("least") + F.col("n"))))
        .select(rare.columns), "larger-sets", folder)
    # Components are paired before their nodes, so that a large one is not paired with itself.
    place = ["shingle", "size_class"]
    parts = lambda rows, x: rows.select(*place, F.col("component").alias(f"of_{x}")).distinct()
    side = lambda rows, x: rows.select(*place, F.col("component").alias(f"of_{x}"), F.col("node").alias(x),
                                       F.col("n").alias(f"n_{x}"), F.col("left").alias(f"left_{x}"))
    # The shingles from the first shared one on must still hold all that similar sets share.
    needed = percent * (F.col("n_a") + F.col("n_b"))
    return (parts(early, "a").join(parts(larger, "b"), place).where("of_a != of_b")
            .join(side(early, "a"), [*place, "of_a"])
            .join(side(larger, "b"), [*place, "of_b"])
            .where((F.col("n_a") <= F.col("n_b")) & (100 * F.col("n_a") >= percent * F.col("n_b"))
                   & ((100 + percent) * F.least("left_a", "left_b") >= needed))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_groups(items: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of similar texts in ``items`` (``node``, a number of its own for each row, and
    ``text``): ``node``, ``n_shingles`` and ``component``, the smallest node that can be reached
    over pairs whose shingle sets share at least ``percent`` of their union. Texts without words
    are linked with nothing. ``items`` is read several times, so its numbers must be fixed.

    A pair at 80 % shares none of the 40 bands with a chance of 5 in a million.
    """
    spark = items.sparkSession
    begin, own = job_dir(spark, "sketches"), job_dir(spark, "near-groups")
    sketches = staged(_sketches(items, size), "sketches", begin)
    sizes = staged(sketches.select("node", "n_shingles"), "sizes", own)
    filled = sketches.where("n_shingles > 0")
    same = staged(filled.groupBy("same").agg(F.min("node").alias("first")), "same-sets", begin)
    member = staged(filled.select("node", "same").join(same, "same").select("node", "first"), "members", own)
    firsts = member.where("node = first").select("node")
    buckets = staged(shared_bands(filled.join(firsts, "node", "left_semi")), "buckets", begin)
    busy = staged(buckets.groupBy("node").agg(F.count("*").alias("busy")), "busy-nodes", begin)
    buckets = staged(buckets.join(busy, "node").select("node", "number", "band", F.struct(
        (-F.col("busy")).alias("busy"), F.xxhash64("node").alias("draw"), "node").alias("rank")), "buckets", own)
    signatures = staged(filled.select("node", "signature").join(busy, "node", "left_semi"), "signatures", own)
    # What was written so far is as large as the texts' signatures; only what is still read stays.
    remove_own_folder(spark, begin)

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashes.tobytes() for hashes in shingle_sets(_texts(batch), size)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(found, pa.binary())],
                                             ["node", "hashes"])

    stops = least_matches(percent / 100)

    def likely(x: bytes, y: bytes) -> bool:
        agree = np.frombuffer(x, "<u2") == np.frombuffer(y, "<u2")
        return all(np.count_nonzero(agree[:n]) >= m for n, m in stops)

    def linked(x: bytes, y: bytes) -> bool:
        one, other = np.frombuffer(x, "uint64"), np.frombuffer(y, "uint64")
        both = len(np.intersect1d(one, other, assume_unique=True))
        return 100 * both >= percent * (len(one) + len(other) - both)

    links = tested = None
    groups = spark.createDataFrame([], "node bigint, component bigint")

    def connect(pairs: DataFrame, folder: str, step: int) -> None:
        """Add the similar ones of ``pairs`` to the links and the groups."""
        nonlocal links, tested, groups
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = staged(pairs, f"pairs-{step}", own)
        tested = pairs if tested is None else tested.unionByName(pairs)
        close = staged(_similar(pairs, signatures, "signature", likely), "close-pairs", folder)
        ends = close.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        sets = staged(items.join(staged(ends, "ends", folder), "node", "left_semi").select("node", "text")
                      .mapInArrow(sets_of, "node bigint, hashes binary"), "shingle-sets", folder)
        new = staged(_similar(close, sets, "hashes", linked), f"new-links-{step}", own)
        if new.head(1):
            links = new if links is None else links.unionByName(new)
            groups = components(links)

    def grouped(folder: str) -> DataFrame:
        return staged(buckets.join(groups, "node", "left").select(
            "band", "number", "node", "rank", F.coalesce("component", "node").alias("component")), "buckets", folder)

    # A text that shares many buckets is close to the middle of its group, so most of the group is
    # similar to it. Each bucket is compared with its most central text: at first some buckets of
    # all texts, then all buckets, where one text stands for each component.
    folder = None
    for turn in range(TURNS):
        last, folder = folder, job_dir(spark, "round")
        now = grouped(folder)
        if last:
            remove_own_folder(spark, last)
        if turn:
            now = now.groupBy("band", "component").agg(F.min("rank").alias("rank")).select("*", "rank.node")
        else:
            now = now.where(F.col("number") % FIRST_BANDS == 0)
        leaders = staged(now.groupBy("band").agg(
            F.min(F.struct("rank", "component")).alias("first"), F.min("component").alias("low"),
            F.max("component").alias("high")).where("low < high").select(
            "band", F.col("first.rank.node").alias("leader"), F.col("first.component").alias("of")), "leaders", folder)
        connect(now.join(leaders, "band").where("component != of").select(
            F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct(), folder, turn)
    last, folder = folder, job_dir(spark, "round")
    now = grouped(folder)
    remove_own_folder(spark, last)
    unfinished = now.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low < high")
    rest = staged(now.join(unfinished, "band", "left_semi").select("node", "component").distinct(), "rest", folder)
    if rest.head(1):
        texts = staged(items.join(rest, "node").select("node", "component", "text"), "rest-texts", folder)
        connect(crossing_pairs(texts, size, percent, folder), folder, TURNS)
    remove_own_folder(spark, folder)
    found = member.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        "node", F.coalesce("component", "first").alias("component"))
    found = staged(sizes.join(found, "node", "left").select(
        "node", "n_shingles", F.coalesce("component", "node").alias("component")), "near-groups")
    remove_own_folder(spark, own)
    return found


def _marked(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The rows of ``docs`` as ``doc``, with ``n_shingles``, ``component_id`` and ``kept``."""
    columns = F.struct(*docs.columns).alias("doc")
    items = staged(docs.select(columns, F.monotonically_increasing_id().alias("node")), "documents")
    texts = items.select("node", text_of("doc.text").alias("text"))
    groups = near_groups(texts, size, percent)
    ids = groups.join(items.select("node", "doc.doc_id"), "node")
    first = staged(ids.groupBy("component").agg(F.min(F.struct(
        F.col("doc_id").isNull(), "doc_id", "node")).alias("first")), "first")
    marks = groups.join(first, "component").select(
        "node", "n_shingles", F.col("first.doc_id").alias("component_id"),
        (F.col("node") == F.col("first.node")).alias("kept"))
    return items.join(marks, "node").drop("node")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """All columns of ``docs`` with ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of
    the group) and ``kept``, true for one row of each group, in place of any columns of these names.

    NULL counts as the empty text, which is in no group but its own. A row without a ``doc_id``
    is kept only if its whole group has none; of repeated rows one is kept.
    """
    docs = docs.drop("n_shingles", "component_id", "kept")
    return _marked(docs, size, percent).select("doc.*", "n_shingles", "component_id", "kept")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates of every document, on runs of four words. Here a document is
    kept if its group is named after it, also where several rows have that id."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs, size=4).select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(
        F.col("component_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, all columns unchanged."""
    return _marked(docs, 5, 80).where("kept").select("doc.*")
