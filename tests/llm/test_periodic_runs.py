"""Runs against a search that tries every period at every word."""

import random

import numpy as np

from scorebook.llm import periodic_runs


def every_run(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_an_exhaustive_search(monkeypatch):
    monkeypatch.setattr(periodic_runs, "KNOWN", 12)
    rng = random.Random(5)
    for _ in range(300):
        texts = []
        for n in rng.choices([0, 1, 11, 12, 40, 150], k=3):
            words = [rng.randrange(rng.choice([1, 2, 6])) for _ in range(n)]
            first, period = rng.randrange(n + 1), rng.randint(1, n // 3 + 1)
            texts.append(np.array([words[i if i < first else first + (i - first) % period] for i in range(n)], "int64"))
        for least in (2, 12):
            found = list(zip(*(x.tolist() for x in periodic_runs.runs_in(texts, least))))
            assert found == [(i, *r) for i, t in enumerate(texts) for r in every_run(t.tolist(), least)]


def test_documents_keep_their_columns_and_lose_repeats(documents):
    chorus = "la li lu " * 5
    rows = [(1, f"a\t{chorus} b"), (1, f"a\t{chorus} b"), (2, None), (3, ""), (None, "na " * 12), (4, "x y " * 5), (5, "\x1cé " * 30)]
    found = periodic_runs.periodic_runs(documents(rows).withColumnRenamed("lang", "runs"))
    assert found.columns == ["doc_id", "text", "source", "n_chars", "runs", "collapsed"]
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()]
    assert got == [(1, [(1, 15, 3)], "a la li lu b")] * 2 + [
        (2, [], ""), (3, [], ""), (None, [(0, 12, 1)], "na"), (4, [], " ".join(["x y"] * 5)), (5, [(0, 30, 1)], "\x1cé")]
    digest = periodic_runs.run_digests(found).where("doc_id = 1").first()
    assert (digest.n_runs, digest.start, digest.length, digest.period, digest.exponent_milli) == (1, 1, 15, 3, 5000)
    assert periodic_runs.periodic_runs(documents([])).count() == 0


def test_a_long_text_of_one_word(documents):
    row = periodic_runs.periodic_runs(documents([(1, "word " * 100_000)])).first()
    assert [tuple(r) for r in row.runs] == [(0, 100_000, 1)] and row.collapsed == "word"
