"""Language-model scores by prediction with partial matching, beside a word-count baseline.

The model is a trie of byte contexts with counts from the training texts. A byte is predicted in
the longest known context; if it was never seen there, the model escapes to the next shorter one,
where the bytes that were already ruled out are excluded. With a pretrained trie all of this is
fixed for each context beforehand, so that texts are scored by table lookups. A trie too large for
every task to hold is kept in parts, by the end of the context: each part scores the bytes that come
up in its contexts, the tasks hold the scores of the most frequent, and all others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.staging import staged, table, text_of

#: The longest context in bytes, and the most trie nodes, or scores, that every task holds.
ORDER, MAX_NODES = 5, 1_500_000
#: Bytes of context that decide in which part of a large trie a byte is looked up, and about how many
#: different bytes in context a part has.
SHARED, PART = 3, 1_000_000
#: Words whose counts every task holds; those of all others are joined.
FREQUENT = 100_000
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
END = "\n"
#: Bytes of text that a task works on at once; a longer text is taken alone.
SLICE = 4 << 20
CHUNK = 1 << 20


def words_of(text: str) -> list[bytes]:
    """The words of a text with A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(LOWER).split()


def slices_of(texts: pa.Array, limit: int = SLICE) -> Iterator[list[list[bytes]]]:
    """The words of all texts, about ``limit`` bytes of text at a time."""
    part, size = [], 0
    for text in texts:
        value = text.as_py()
        if part and size + len(value) > limit:
            yield part
            part, size = [], 0
        part.append(words_of(value))
        size += len(value)
    if part:
        yield part


def grams_of(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts (words joined by spaces and closed by a line feed), the byte with
    its ``ORDER`` predecessors as one integer; and the number of bytes of each text."""
    lines = [b" ".join(words) + b"\n" for words in texts]
    sizes = np.array([len(x) for x in lines], "int64")
    data = np.frombuffer(b"".join(b"\n" * ORDER + x for x in lines), "uint8")
    keys = np.zeros(len(data) - ORDER if len(data) else 0, "int64")
    for i in range(ORDER + 1):
        keys = keys << 8 | data[i:len(data) - ORDER + i]
    inside = np.ones(len(keys), bool)
    borders = np.cumsum(sizes + ORDER)[:-1] - ORDER
    for i in range(ORDER):
        inside[borders + i] = False
    return keys[inside], sizes


class Table:
    """Finds the places of integers in an array, by open addressing."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.slots = np.full(1 << self.bits, -1, "int32")
        left, turn = np.arange(len(keys), dtype="int32"), 0
        while len(left):
            spot = self._spot(keys[left], turn)
            free = self.slots[spot] < 0
            self.slots[spot[free]] = left[free]
            left = left[self.slots[spot] != left]
            turn += 1

    def _spot(self, keys: np.ndarray, turn: int) -> np.ndarray:
        mixed = keys.astype("uint64") * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(64 - self.bits)).astype("int64") + turn) & ((1 << self.bits) - 1)

    @classmethod
    def of(cls, state: dict) -> Table:
        """The table with the attributes ``state``."""
        table = cls.__new__(cls)
        table.__dict__.update(state)
        return table

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        out = self.slots[self._spot(keys, 0)]
        wrong = np.flatnonzero((out >= 0) & (self.keys[out] != keys))
        turn = 1
        while len(wrong):
            found = self.slots[self._spot(keys[wrong], turn)]
            out[wrong] = found
            wrong = wrong[(found >= 0) & (self.keys[found] != keys[wrong])]
            turn += 1
        return out


class Trie:
    """``levels[n]``: the sorted keys and counts of bytes with ``n`` predecessors. Every key's
    shorter forms must be there too."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        self.grams, self.contexts, self.logs = [], [], []
        below = None
        for order, (keys, counts) in enumerate(levels):
            if not len(keys):
                break
            contexts, first, kinds = np.unique(keys >> 8, return_index=True, return_counts=True)
            total = np.add.reduceat(counts, first)
            full = np.log10(total + kinds)
            stats = {"escape": np.log10(kinds) - full}
            if below:
                keys0, counts0, contexts0, total0, kinds0 = below
                shorter = keys & ((1 << 8 * order) - 1)
                ruled_out = np.add.reduceat(counts0[np.searchsorted(keys0, shorter)], first)
                up = np.searchsorted(contexts0, contexts & ((1 << 8 * (order - 1)) - 1))
                rest, other = total0[up] - ruled_out, kinds0[up] - kinds
                open_ = other > 0
                left = np.log10(np.where(open_, rest + other, 1))
                stats |= {"left": left, "next": np.where(open_, np.log10(np.maximum(other, 1)) - left, 0)}
            self.grams.append(Table(keys))
            self.contexts.append(Table(contexts))
            self.logs.append({k: v.astype("float32") for k, v in stats.items()} | {
                "count": np.log10(counts).astype("float32"),
                "direct": (np.log10(counts) - np.repeat(full, kinds)).astype("float32")})
            below = keys, counts, contexts, total, kinds
        self.unseen = -np.log10(256 - (below and len(levels[0][0]) or 0))

    def state(self) -> dict:
        """The trie as arrays and plain containers, which a process without this module can read."""
        return self.__dict__ | {k: [t.__dict__ for t in getattr(self, k)] for k in ("grams", "contexts")}

    @classmethod
    def of(cls, state: dict) -> Trie:
        """The trie whose ``state`` was taken."""
        trie = cls.__new__(cls)
        trie.__dict__.update(state | {k: [Table.of(t) for t in state[k]] for k in ("grams", "contexts")})
        return trie

    def score(self, keys: np.ndarray) -> np.ndarray:
        """log10 of each byte's probability, for the integers of ``grams_of``."""
        out = np.zeros(len(keys), "float64")
        left = np.arange(len(keys))
        longer = np.full(len(keys), -1)
        for order in reversed(range(len(self.grams))):
            part = keys[left] & ((1 << 8 * (order + 1)) - 1)
            logs, before = self.logs[order], longer[left]
            after = self.logs[order + 1] if order + 1 < len(self.logs) else None
            place = self.grams[order].find(part)
            hit = place >= 0
            value = logs["direct"][place[hit]].astype("float64")
            if after:
                came = before[hit] >= 0
                value[came] = logs["count"][place[hit][came]] - after["left"][before[hit][came]]
            out[left[hit]] += value
            left, part, before = left[~hit], part[~hit], before[~hit]
            context = self.contexts[order].find(part >> 8)
            known = context >= 0
            step = np.where(known, logs["escape"][context], 0)
            if after:
                step = np.where(before >= 0, after["next"][before], step)
            out[left] += step
            longer[left] = context
        out[left] += self.unseen
        return out


def gram_counts(texts: DataFrame) -> DataFrame:
    """How often each integer of ``grams_of`` (``key``) comes up in parts of ``texts`` (``text``, not
    NULL), as ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_of(batch.column("text")):
                found = np.unique(grams_of(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([*map(pa.array, found)], ["key", "n"])

    return texts.select("text").mapInArrow(count, "key bigint, n bigint")


def train(docs: DataFrame) -> list[DataFrame]:
    """The levels of the trie of all texts of ``docs`` (``text``, not NULL), each with ``key`` and
    ``n``."""
    level = gram_counts(docs)
    levels = []
    for order in reversed(range(ORDER + 1)):
        level = staged(level.select(F.col("key").bitwiseAND((1 << 8 * (order + 1)) - 1).alias("key"), "n")
                       .groupBy("key").agg(F.sum("n").alias("n")), "contexts")
        levels.insert(0, level)
    return levels


def fetched(levels: list[DataFrame]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The levels as ``Trie`` takes them."""
    tables = [level.toArrow().sort_by("key") for level in levels]
    return [(t["key"].to_numpy(), t["n"].to_numpy()) for t in tables]


def gram_scores(texts: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The score of every ``key`` of ``texts`` by the whole trie of ``levels``, and its count there, as
    ``times``. No task holds more than the contexts with some endings."""
    asked = gram_counts(texts).groupBy("key").agg(F.sum("n").alias("times"))
    rows = staged(asked.join(levels[ORDER], "key", "left"), "asked")
    short = texts.sparkSession.sparkContext.broadcast(fetched(levels[:SHARED]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema(
            [("key", pa.int64()), ("times", pa.int64()), ("n", pa.int64())])).sort_by("key")
        keys, counts = table["key"].to_numpy(), table["n"].fill_null(0).to_numpy()
        known, n = keys[counts > 0], counts[counts > 0]
        # All successors of a context are in the part that has its ending, so the sums are whole.
        parts = []
        for order in range(SHARED, ORDER + 1):
            found, place = np.unique(known & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
            total = np.zeros(len(found), "int64")
            np.add.at(total, place, n)
            parts.append((found, total))
        trie = Trie([*short.value, *parts])
        for i in range(0, len(keys), CHUNK):
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[i:i + CHUNK]), pa.array(table["times"].to_numpy()[i:i + CHUNK]),
                 pa.array(trie.score(keys[i:i + CHUNK]))], ["key", "times", "chance"])

    ending = F.shiftright("key", 8).bitwiseAND((1 << 8 * SHARED) - 1)
    return staged(rows.select("key", "times", "n").repartition(rows.count() // PART + 8, ending).mapInArrow(
        run, "key bigint, times bigint, chance double"), "gram-scores")


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each ``word`` occurs in all texts, as ``n``; each text ends with ``END``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text in batch.column("text"):
                found.update(words_of(text.as_py()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([w.decode() for w in found] + [END]), pa.array([*found.values(), len(batch)])],
                ["word", "n"])

    return staged(docs.select("text").mapInArrow(count, "word string, n bigint")
                  .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def scores(docs: DataFrame, training: Column, max_nodes: int = MAX_NODES) -> DataFrame:
    """``doc_id`` of every row of ``docs`` with ``n_tokens`` (words and an end), ``n_known`` (those
    seen in training), ``train_tokens``, ``base_score`` (of the smoothed word counts) and ``score``
    (of the context model), both as log10 of the text's probability.

    ``training`` says which rows to learn from. NULL texts are empty; without any training rows,
    every byte and every word is equally unlikely. ``max_nodes`` bounds what a task holds and changes
    no score.
    """
    texts = docs.select("doc_id", text_of().alias("text"), training.alias("training"))
    learned = texts.where("training")
    counts = word_counts(learned)
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = {r.word.encode(): r.n for r in counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()}
    space = float(np.log10(total + 0.5 * (kinds + 1)))
    levels = train(learned)
    chances = None
    if sum(level.count() for level in levels) <= max_nodes:
        model = Trie(fetched(levels)).state()
    else:
        chances = gram_scores(texts, levels)
        rank = F.floor(16 * F.log2("times"))
        least, held = 1 << 62, 0
        for r in sorted(chances.groupBy(rank.alias("rank")).count().collect(), reverse=True):
            held += r["count"]
            if held > max_nodes:
                break
            least = r["rank"]
        often = chances.where(rank >= least).select("key", "chance").toArrow()
        model = Table(often["key"].to_numpy()).__dict__, often["chance"].to_numpy()
    # Of plain values, so that each Python process reads the model once, not once for each task.
    everywhere = docs.sparkSession.sparkContext.broadcast(
        (model, {w: float(np.log10(n + 0.5)) - space for w, n in common.items()}))
    kind, whole = docs.schema["doc_id"].dataType.simpleString(), chances is None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, logs = everywhere.value
        if whole:
            score = Trie.of(model).score
        else:
            places, values = Table.of(model[0]), np.append(model[1], np.nan)
            score = lambda keys: values[places.find(keys)]
        end = END.encode()
        for batch in batches:
            rows, chance, others = [], [], []
            for part in slices_of(batch.column("text"), CHUNK):
                keys, sizes = grams_of(part)
                each = np.concatenate([score(keys[i:i + CHUNK]) for i in range(0, len(keys), CHUNK)])
                first = np.cumsum(sizes) - sizes
                lacking = np.isnan(each)
                each[lacking] = 0
                chance.extend(np.add.reduceat(each, first))
                others.extend(keys[i:i + n][lacking[i:i + n]] for i, n in zip(first, sizes))
                for words in part:
                    words.append(end)
                    found = [*map(logs.get, words)]
                    rare = [w.decode() for w, x in zip(words, found) if x is None] if None in found else []
                    rows.append((len(words), len(words) - len(rare), sum(filter(None, found)),
                                 list(Counter(rare).items())))
            n, seen, base, rare = zip(*rows) if rows else ((),) * 4
            pair = pa.struct([("word", pa.string()), ("times", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(seen, pa.int64()),
                 pa.array(base, pa.float64()), pa.array(chance, pa.float64()),
                 pa.array([[{"word": w, "times": t} for w, t in r] for r in rare], pa.list_(pair)),
                 pa.array(others, pa.list_(pa.int64()))],
                ["doc_id", "n_tokens", "n_common", "common_score", "score", "rare", "others"])

    scored = staged(texts.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens bigint, n_common bigint, common_score double, score double, "
             "rare array<struct<word:string,times:bigint>>, others array<bigint>")
        .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = scored.select("row", F.inline("rare")).join(counts, "word", "left")
    sums = rare.groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("n_rare"),
        F.sum(F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + 0.5) - space)).alias("rare_score"))
    if not whole:
        other = (scored.select("row", F.explode("others").alias("key")).join(chances, "key")
                 .groupBy("row").agg(F.sum("chance").alias("other_score")))
        scored = scored.join(other, "row", "left").withColumn(
            "score", F.col("score") + F.coalesce("other_score", F.lit(0.0)))
    return scored.drop("rare", "others").join(sums, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score")


def held_out(doc_id: Column) -> Column:
    """Whether a row is kept for testing: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The log probability of every document, learned from those that are not held out."""
    docs = table(spark, sf_dir, "documents")
    test = held_out(F.col("doc_id"))
    return scores(docs, ~test).select("doc_id", test.alias("held_out"), "n_tokens", "n_known",
                                      "train_tokens", "base_score", "score")
