"""Toxicity: averaged subword embeddings under a linear softmax.

A word's vector is the mean of the embeddings of its character n-grams, so an unseen spelling is
close to those it shares most n-grams with. A passage is the mean of its words and goes through a
linear softmax; embeddings and softmax are trained jointly. A document is as toxic as its most
toxic passage: a few insults in a long text would vanish in the mean over all of it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.staging import table, text_of

BUCKETS = 1 << 17
DIMENSIONS = 8
PASSAGE = 24
GRAMS = (3, 4, 5)
STEPS = 150
#: Steps are scaled by the steepest slope of a whole table, not by each entry's own: so n-grams that
#: mark many documents move first, and those of a single one hardly.
RATE = 0.2
#: The most labelled documents of either class that the classifier is fitted on, and the longest
#: text among them, in characters.
SAMPLE_ROWS, SAMPLE_CHARS = 2000, 50_000
CACHED_WORDS = 500_000
WORD = re.compile(r"[^\W_]+")


def grams_of(word: str) -> list[int]:
    """The hashed character n-grams of a word with its borders, and the word itself."""
    marked = f"<{word}>"
    parts = [marked] + [marked[i:i + n] for n in GRAMS for i in range(len(marked) - n + 1)]
    return [zlib.crc32(p.encode("utf-8", "replace")) % BUCKETS for p in parts]


def passages_of(words: int) -> np.ndarray:
    """Where the passages of a text start: every half passage, so that none is cut in two."""
    return np.arange(0, max(words - PASSAGE // 2, 1), PASSAGE // 2)


def fit(texts: list[str], toxic: np.ndarray, share: float, seed: int = 7) -> np.ndarray:
    """Train on labelled texts, both classes weighing the same. Returns, for each n-gram bucket,
    what it adds to the log odds, with the constant term at the end; for texts of one class only,
    the constant is that of ``share``, the toxic part of the corpus."""
    vocabulary: dict[str, int] = {}
    tokens, starts, ends, owner = [], [], [], []
    for doc, text in enumerate(texts):
        ids = [vocabulary.setdefault(w, len(vocabulary)) for w in WORD.findall(text.lower())]
        first = passages_of(len(ids)) if ids else np.array([], int)
        starts.append(first + len(tokens))
        ends.append(np.minimum(first + PASSAGE, len(ids)) + len(tokens))
        owner.append(np.full(len(first), doc))
        tokens.extend(ids)
    if not tokens or toxic.all() or not toxic.any():
        return np.append(np.zeros(BUCKETS), np.log(share / (1 - share))).astype("float32")
    tokens = np.array(tokens)
    starts, ends, owner = map(np.concatenate, (starts, ends, owner))
    grams = [grams_of(w) for w in vocabulary]
    sizes = np.array([len(g) for g in grams])
    grams = np.concatenate(grams)
    edges = np.concatenate([[0], np.cumsum(sizes)])
    heads = np.flatnonzero(np.diff(owner, prepend=-1))
    label = toxic[owner[heads]]
    weight = np.where(label, 0.5 / label.mean(), 0.5 / (1 - label.mean()))

    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype("float32")
    softmax = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype("float32")
    bias = np.zeros(2)
    speed = [np.zeros_like(x) for x in (embedding, softmax, bias)]
    scale = [0.0, 0.0, 0.0]
    for step in range(1, STEPS + 1):
        odds = embedding @ (softmax[:, 1] - softmax[:, 0])
        by_word = np.add.reduceat(odds[grams], edges[:-1]) / sizes
        total = np.concatenate([[0], np.cumsum(by_word[tokens])])
        means = (total[ends] - total[starts]) / (ends - starts)
        best = np.lexsort((-means, owner))[heads]
        length = ends[best] - starts[best]
        doc = np.repeat(np.arange(len(best)), length)
        at = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length) + starts[best][doc]
        words, of = np.unique(tokens[at], return_inverse=True)
        count = sizes[words]
        inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        used = grams[np.repeat(edges[words], count) + inner]
        vectors = np.add.reduceat(embedding[used], np.cumsum(count) - count) / count[:, None]
        hidden = np.add.reduceat(vectors[of], np.cumsum(length) - length) / length[:, None]
        logits = hidden @ softmax + bias
        chance = np.exp(logits - logits.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        error = (chance - np.eye(2)[label.astype(int)]) * (weight / len(label))[:, None]
        back = (error @ softmax.T / length[:, None])[doc]
        slope = np.zeros_like(embedding)
        for d in range(DIMENSIONS):
            word = np.bincount(of, back[:, d], len(words)) / count
            slope[:, d] = np.bincount(used, np.repeat(word, count), BUCKETS)
        for i, (x, g) in enumerate(((embedding, slope), (softmax, hidden.T @ error),
                                    (bias, error.sum(0)))):
            speed[i] = 0.9 * speed[i] + 0.1 * g
            scale[i] = 0.9 * scale[i] + 0.1 * (np.abs(g).max() + 1e-12)
            x -= RATE * speed[i] / scale[i]
    return np.append(embedding @ (softmax[:, 1] - softmax[:, 0]), bias[1] - bias[0]).astype("float32")


def odds_of(text: str, model: np.ndarray, known: dict[str, float]) -> float:
    """The log odds that ``text`` is toxic; ``known`` keeps what words add."""
    words = WORD.findall(text.lower())
    if not words:
        return float(model[-1])
    if len(known) > CACHED_WORDS:
        known.clear()
    for w in set(words).difference(known):
        grams = grams_of(w)
        known[w] = sum(map(model.item, grams)) / len(grams)
    total = np.concatenate([[0], np.cumsum([known[w] for w in words])])
    starts = passages_of(len(words))
    ends = np.minimum(starts + PASSAGE, len(words))
    return float(((total[ends] - total[starts]) / (ends - starts)).max() + model[-1])


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Fit the classifier on ``labels`` (``doc_id``, ``toxic``), using at most ``sample_rows``
    documents of each class, chosen by a hash of their id; unlabelled rows are passed over. The
    training runs in one task, on that sample alone. Of a text over ``SAMPLE_CHARS`` characters, a
    stretch of that length from a place given by the same hash is used. Without labelled documents
    the model is the constant share of toxic labels, or 0.001 without labels."""
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    share = labels.agg(F.avg("toxic")).first()[0]
    share = min(max(share or 0.0, 0.001), 0.999)
    chosen = [labels.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
              for c in (0, 1)]
    start = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.char_length("text") - SAMPLE_CHARS + 1)).cast("int")
    sample = (docs.select("doc_id", text_of().alias("text")).join(chosen[0].unionByName(chosen[1]), "doc_id")
              .select("doc_id", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text"), "toxic"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r["doc_id"], r["text"], r["toxic"]) for b in batches for r in b.to_pylist())
        model = fit([r[1] for r in rows], np.array([r[2] == 1 for r in rows], bool), share)
        yield pa.RecordBatch.from_pydict({"model": [model.tobytes()]})

    fitted = sample.repartition(1).mapInArrow(run, "model binary").first()
    return fit([], np.array([], bool), share) if fitted is None else np.frombuffer(bytes(fitted[0]), "float32")


def toxicity(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """All columns of ``docs`` with ``score``, the chance from 0 to 1 that the whole text is toxic, in
    place of any column of that name. NULL counts as empty; all texts without words get the same
    score, the model's constant term."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for texts in batches:
            odds = np.array([odds_of(t, model, known) for t in texts], "float64")
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

    return docs.withColumn("score", score(text_of()))


def without_toxic(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """The rows of ``docs`` that are less likely toxic than not, all columns unchanged."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    return toxicity(rows, model).where("score < 0.5").select("doc.*")


def held_out(doc_id: Column) -> Column:
    """Whether a row's label is kept for testing: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores every document, after training on the labels that are not held out."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity(docs, train(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
