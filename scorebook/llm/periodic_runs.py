"""Periodic runs: stretches of a text that repeat the same words at a fixed distance.

For a period p, every run of at least two periods covers a grid point k*p together with the next one,
and the words at both are equal. So the grids of all periods, which have n/1 + n/2 + n/3 + ... points,
propose every run; how far the words around both points agree gives its ends.

That agreement is a longest common extension. Only the suffixes at the places of a difference cover are
sorted: of 31 places in a row it holds 6, so chosen that from any two places some step of at most 30
words leads to two covered ones. Those few words are compared as they are; beyond them, the smallest
agreement between neighbours in the sorted list, from a sparse table of minima, gives the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebook.llm.staging import text_of

#: Any distance modulo CYCLE is one between two places of COVER.
CYCLE, COVER = 31, np.array([1, 5, 11, 24, 25, 27])
#: Words that are searched at once; a longer text is searched on its own.
SLICE = 1_000_000
#: The fewest words of a run.
LEAST = 12
#: Runs longer than this are remembered while longer periods are searched.
KNOWN = 200
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def steps_to_cover() -> np.ndarray:
    """For two places modulo CYCLE, the fewest words after which both are covered."""
    step, a, b = np.ogrid[:CYCLE, :CYCLE, :CYCLE]
    return (np.isin((a + step) % CYCLE, COVER) & np.isin((b + step) % CYCLE, COVER)).argmax(0)


STEPS = steps_to_cover()


class Extensions:
    """How many words agree from two places on, in a list of word numbers from 0 on whose last
    number occurs nowhere else in it."""

    def __init__(self, words: np.ndarray):
        self.words = words
        whole = np.append(words + 1, np.zeros(2 * CYCLE, "int64"))
        places = (np.arange(0, len(words), CYCLE)[:, None] + COVER).ravel()
        self.count = len(places)
        # Names of the next CYCLE words, then of twice as many, and so on, until all differ.
        bits = int(whole.max()).bit_length()
        at_once = 63 // bits
        keys = []
        for first in range(0, CYCLE, at_once):
            key = np.zeros(self.count, "int64")
            for i in range(first, min(first + at_once, CYCLE)):
                key = (key << bits) | whole[places + i]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        changed = np.zeros(self.count, bool)
        for key in keys:
            changed[1:] |= key[order[1:]] != key[order[:-1]]
        names = [self._names(order, changed)]
        width = len(COVER)
        while names[-1].max() + 1 < self.count and width < self.count:
            later = np.append(names[-1][width:] + 1, np.zeros(width, "int64"))
            key = names[-1] * (self.count + 1) + later
            order = np.argsort(key, kind="stable")
            key = key[order]
            names.append(self._names(order, np.append(False, key[1:] != key[:-1])))
            width *= 2
        self.rank = np.empty(self.count, "int64")
        self.rank[order] = np.arange(self.count)
        self.table = self._minima(self._neighbours(order, places, names))

    @staticmethod
    def _names(order: np.ndarray, changed: np.ndarray) -> np.ndarray:
        names = np.empty(len(order), "int64")
        names[order] = np.cumsum(changed)
        return names

    def _neighbours(self, order: np.ndarray, places: np.ndarray, names: list[np.ndarray]) -> np.ndarray:
        """The words on which each sorted suffix agrees with the one before it."""
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(a), "int64")
        for level in range(len(names) - 1, -1, -1):
            inside = np.maximum(a, b) < self.count
            same = np.flatnonzero(inside)
            same = same[names[level][a[same]] == names[level][b[same]]]
            shared[same] += CYCLE << level
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
        first, second = places[order[:-1]] + shared, places[order[1:]] + shared
        live = np.arange(len(shared))
        while len(live):
            live = live[np.maximum(first[live], second[live]) < len(self.words)]
            live = live[self.words[first[live]] == self.words[second[live]]]
            for x in (shared, first, second):
                x[live] += 1
        return np.append(0, shared)

    @staticmethod
    def _minima(values: np.ndarray) -> list[np.ndarray]:
        table = [values.astype("int32")]
        while 2 << len(table) - 1 <= len(values):
            last, half = table[-1], 1 << len(table) - 1
            table.append(np.minimum(last[:-half], last[half:]))
        return table

    def _from_cover(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The agreement from two covered places on."""
        ranks = [self.rank[x // CYCLE * len(COVER) + np.searchsorted(COVER, x % CYCLE)] for x in (a, b)]
        low, high = np.minimum(*ranks) + 1, np.maximum(*ranks)
        level = np.frexp(high - low + 1)[1] - 1
        out = np.empty(len(a), "int64")
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.table[k][low[at]], self.table[k][high[at] - (1 << k) + 1])
        return out

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words agree from ``a`` and from ``b`` on, two different places."""
        shared, steps, live = np.zeros(len(a), "int64"), STEPS[a % CYCLE, b % CYCLE], np.arange(len(a))
        for done in range(CYCLE):
            covered = steps[live] == done
            jump, live = live[covered], live[~covered]
            shared[jump] = done + self._from_cover(a[jump] + done, b[jump] + done)
            live = live[self.words[a[live] + done] == self.words[b[live] + done]]
            shared[live] = done + 1
            if not len(live):
                break
        return shared


def _equal_points(words: np.ndarray, room: np.ndarray, low: int, high: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The grid points whose word is that of the next point, with their periods from ``low`` to below
    ``high``, about ``SLICE`` at a time. ``room`` says for each period up to where texts can hold it."""
    points, periods, held = [], [], 0
    for period in range(low, high):
        grid = words[:room[period - 1]:period]
        same = np.flatnonzero(grid[1:] == grid[:-1])
        if len(same):
            points.append(same * period)
            periods.append(np.full(len(same), period))
            held += len(same)
        if points and (held > SLICE or period == high - 1):
            yield np.concatenate(points), np.concatenate(periods)
            points, periods, held = [], [], 0


def runs_in(texts: list[np.ndarray], least: int = LEAST) -> tuple[np.ndarray, ...]:
    """The runs of ``texts``, each an array of word numbers from 0 on: ``text``, ``start``, ``length``
    and ``period``, in this order. A run has at least ``least`` words and two periods, cannot be
    longer on either side, and its period is its smallest."""
    sizes = np.array([len(t) for t in texts], "int64")
    # Long texts come first, so that those with room for a period are a prefix. A number of its own
    # before each text and after the last keeps them apart.
    longest = [i for i in np.argsort(-sizes, kind="stable") if sizes[i] >= max(least, 2)]
    if not longest:
        return (np.array([], "int64"),) * 4
    new = max(int(texts[i].max()) for i in longest) + 1
    parts = [x for k, i in enumerate(longest) for x in ([new + k], texts[i])]
    words = np.concatenate([*parts, [new + len(longest)]]).astype("int64")
    first = np.concatenate([[0], np.cumsum(sizes[longest] + 1)]) + 1
    room = first[np.searchsorted(-sizes[longest], -2 * np.arange(1, sizes[longest[0]] // 2 + 1), "right")]
    after = before = None
    found = [np.empty((3, 0), "int64")]
    # Where a long run is known, its end and period: two points of it, a multiple of that period
    # apart, would only find it again.
    known_end, known_period = np.zeros(len(words), "int64"), np.ones(len(words), "int64")
    for low in 1 << np.arange(len(room).bit_length()):
        for points, periods in _equal_points(words, room, low, min(2 * low, len(room) + 1)):
            new = (known_end[points] <= points + periods) | (periods % known_period[points] > 0)
            a, p = points[new], periods[new]
            if after is None:
                after, before = Extensions(words), Extensions(words[::-1].copy())
            end = a + p + after(a, a + p)
            start = a - before(len(words) - a - p, len(words) - a)
            kept = end - start >= np.maximum(2 * p, least)
            found.append(np.unique(np.stack([start, end, p])[:, kept], axis=1))
        for start, end, period in found[-1][:, found[-1][1] - found[-1][0] > KNOWN].T:
            known_end[start:end], known_period[start:end] = end, period
    start, end, period = np.unique(np.concatenate(found, 1), axis=1)
    # A run is also found for multiples of its period.
    smallest = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:len(start)]
    start, end, period = start[smallest], end[smallest], period[smallest]
    place = np.searchsorted(first, start, "right") - 1
    text = np.array(longest, "int64")[place]
    start, length = start - first[place], end - start
    order = np.lexsort((period, start, text))
    return text[order], start[order], length[order], period[order]


def without_repeats(words: list[bytes], start: np.ndarray, length: np.ndarray, period: np.ndarray) -> bytes:
    """The words that no run has after its first period, joined by spaces."""
    if len(start):
        change = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(
            start + length, minlength=len(words) + 1)
        words = compress(words, np.cumsum(change) == 0)
    return b" ".join(words)


def periodic_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """All columns of ``docs`` with ``runs`` (``start`` and ``length`` in words, ``period``; by start,
    then period) and ``collapsed``, the text with each run cut to its first period, in place of any
    columns of these names.

    Words are what lies between spaces, tabs and line ends. NULL and the empty text have no runs and
    an empty ``collapsed``. Every row is searched on its own, so repeated rows get equal results.
    Memory grows with the longest text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pc.binary_length(batch.column("__text")).to_numpy(zero_copy_only=False)
            part = np.cumsum(size) // (6 * SLICE)
            for k in np.unique(part):
                rows = np.flatnonzero(part == k)
                yield search(batch.slice(rows[0], len(rows)))

    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = [t.as_py().encode("utf-8", "replace").split() for t in batch.column("__text")]
        ends = np.cumsum([len(w) for w in words])
        numbers = pd.factorize(np.array([w for text in words for w in text], object))[0]
        text, start, length, period = runs_in(np.split(numbers, ends[:-1]), least)
        edges = np.searchsorted(text, np.arange(len(words) + 1))
        runs = pa.ListArray.from_arrays(edges.astype("int32"), pa.StructArray.from_arrays(
            [pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"]))
        collapsed = [without_repeats(w, start[a:b], length[a:b], period[a:b]).decode()
                     for w, a, b in zip(words, edges, edges[1:])]
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], runs, pa.array(collapsed, pa.string())],
                                          [*batch.schema.names[:-1], "runs", "collapsed"])

    docs = docs.drop("runs", "collapsed")
    kind = StructType([*docs.schema, *StructType.fromDDL(f"runs {RUNS}, collapsed string")])
    return docs.select("*", text_of().alias("__text")).mapInArrow(run, kind)


def run_digests(found: DataFrame) -> DataFrame:
    """For ``periodic_runs``' rows: ``doc_id``, the number of runs, the longest one (of equal ones the
    first, then that of the smallest period) with how many thousandths of a period it holds, and
    checksums of all runs and of the collapsed text."""
    longest = F.try_element_at(F.array_sort("runs", lambda a, b: F.when(a.length != b.length, b.length - a.length)
                                            .when(a.start != b.start, a.start - b.start)
                                            .otherwise(a.period - b.period).cast("int")), F.lit(1))
    listed = F.array_join(F.transform("runs", lambda r: F.format_string(
        "%d,%d,%d\n", r.start, r.length, r.period)), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.*",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
