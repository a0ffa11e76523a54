"""Hard negatives: rows of another label that score just below an anchor's own positives.

The score of two vectors is their inner product. Scanning all rows for one anchor after the other would
score every pair. Instead a block of anchors is spanned by a tree of short edges: since the scores of one
row at two anchors differ by at most the anchors' distance times the row's norm, the scores at a parent
bound those at its child. Only rows whose bounds overlap a score window that is still sought are scored
again there; the others hand on their bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm.staging import staged

#: About how many anchors are searched in one pass over all rows. The process that starts the job and
#: each task hold one such block.
BLOCK = 4096
#: Bounds that a task keeps at once: rows of a slice times anchors.
BOUNDS = 4_000_000
FOUND = "anchor bigint, slot int, id bigint, score bigint"
MINED = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
         "negative_score bigint")


def usable(vectors: DataFrame) -> DataFrame:
    """``id``, ``label`` and ``vector`` of the rows that have all three, all components finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(
        F.forall("vector", finite), F.lit(False))).select(
        F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.col("vector").cast("array<double>").alias("vector"))


def matrix_of(vectors: pa.ListArray, width: int, scale: float) -> np.ndarray:
    """The vectors' components times ``scale``, rounded down: a row each, cut or filled up with zeros
    to ``width``, as what one vector lacks adds nothing to a product."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False) * scale)
    row = np.repeat(np.arange(len(lengths)), lengths)
    column = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), width))
    out[row[column < width], column[column < width]] = values[column < width]
    return out


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """The minimum spanning tree of ``points`` as (child, parent, distance), parents first; the first
    point has no parent (-1)."""
    order = [(0, -1, 0.0)]
    near = np.full(len(points), np.inf)
    parent = np.zeros(len(points), int)
    left = np.ones(len(points), bool)
    while len(order) < len(points):
        last = order[-1][0]
        left[last] = False
        far = np.sqrt(((points - points[last]) ** 2).sum(1))
        closer = left & (far < near)
        near[closer], parent[closer] = far[closer], last
        child = int(np.where(left, near, np.inf).argmin())
        order.append((child, int(parent[child]), float(near[child])))
    return order


class Best:
    """The first ``count`` rows of a score window: higher scores first, then smaller ids."""

    def __init__(self, low: float, high: float, count: int):
        self.low, self.high, self.count = low, high, count
        self.ids, self.scores = np.array([], "int64"), np.array([])

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        inside = (scores >= self.low) & (scores <= self.high)
        if inside.any():
            ids, scores = np.append(self.ids, ids[inside]), np.append(self.scores, scores[inside])
            first = np.lexsort((ids, -scores))[:self.count]
            self.ids, self.scores = ids[first], scores[first]
            if len(first) == self.count:
                self.low = self.scores[-1]


def _search(rows: DataFrame, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray,
            windows: list[list[tuple[float, float]]], same: bool, count: int, scale: float) -> DataFrame:
    """For each window of each anchor, the best ``count`` rows that each task finds: of the anchor's
    label but other ids if ``same``, else of other labels."""
    tree = spanning_tree(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[Best(low, high, count) for low, high in w] for w in windows]
        step = max(1, BOUNDS // len(anchors))
        for whole in batches:
            for i in range(0, len(whole), step):
                batch = whole.slice(i, step)
                vectors = matrix_of(batch.column("vector"), anchors.shape[1], scale)
                row_ids, row_labels = (batch.column(c).to_numpy() for c in ("id", "label"))
                norms = np.sqrt((vectors ** 2).sum(1)) * (1 + 1e-9)
                lowest, highest = np.empty((2, len(anchors), len(vectors)))
                for a, parent, distance in tree:
                    if parent < 0:
                        lowest[a] = highest[a] = vectors @ anchors[a]
                    else:
                        lowest[a] = lowest[parent] - distance * norms
                        highest[a] = highest[parent] + distance * norms
                    sought = np.zeros(len(vectors), bool)
                    for w in best[a]:
                        sought |= (highest[a] >= w.low) & (lowest[a] <= w.high)
                    sought &= (row_labels == labels[a]) & (row_ids != ids[a]) if same else row_labels != labels[a]
                    at = np.flatnonzero(sought)
                    if len(at):
                        scores = lowest[a][at] = highest[a][at] = vectors[at] @ anchors[a]
                        for w in best[a]:
                            w.add(row_ids[at], scores)
        found = [(ids[a], slot, w.ids, w.scores) for a in range(len(ids)) for slot, w in enumerate(best[a], 1)]
        sizes = [len(f[2]) for f in found]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([f[0] for f in found], sizes), pa.int64()),
                 pa.array(np.repeat([f[1] for f in found], sizes), pa.int32()),
                 pa.array(np.concatenate([f[2] for f in found]), pa.int64()),
                 pa.array(np.concatenate([f[3] for f in found]).astype("int64"))], ["anchor", "slot", "id", "score"])

    found = rows.mapInArrow(run, FOUND)
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   share: float = 0.8, scale: float = 256) -> DataFrame:
    """For the rows of ``vectors`` (``id``, ``label``, ``vector``) where ``is_anchor`` holds:
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    An anchor's positives are the ``positives`` best-scoring other rows of its label. Each has up to
    ``negatives`` rows of other labels, ranked from 1: the best whose score is at least ``share`` (in
    whole percent) of the positive's and not above it. Equal scores go by the smaller id. A positive
    without such rows has no row in the result, and so has one with a score below 0.

    Components are multiplied by ``scale`` and rounded down, so scores are exact whole numbers, which
    must stay below 2 ** 53. Rows without an id, a label or a vector of finite numbers take no part;
    vectors may differ in length. Ids should be unique: rows with an anchor's id are never its
    positives, and of several anchors with the same id one is used. Other columns are not read.
    """
    rows = usable(vectors)
    anchors = staged(rows.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a"))
                     .select("id", "a.*"), "anchors")
    blocks = -(-anchors.count() // BLOCK)
    percent = round(100 * share)
    found = rows.sparkSession.createDataFrame([], MINED)
    for block in range(blocks):
        held = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toArrow()
        if not len(held):
            continue
        ids, labels = held["id"].to_numpy(), held["label"].to_numpy()
        vectors = held["vector"].combine_chunks()
        points = matrix_of(vectors, int(vectors.value_lengths().to_numpy().max()), scale)
        everything = [[(-np.inf, np.inf)]] * len(ids)
        near = staged(_search(rows, ids, labels, points, everything, True, positives, scale), "positives")
        scores = {a: {} for a in ids.tolist()}
        for row in near.collect():
            scores[row.anchor][row.rank] = row.score
        windows = [[(-(-percent * s // 100), s) for _, s in sorted(x.items())] for x in scores.values()]
        near = near.select("anchor", F.col("rank").alias("slot"), F.col("id").alias("positive_id"),
                           F.col("score").alias("positive_score"))
        found = found.unionByName(staged(
            _search(rows, ids, labels, points, windows, False, negatives, scale).join(near, ["anchor", "slot"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")), "negatives"))
    return found
