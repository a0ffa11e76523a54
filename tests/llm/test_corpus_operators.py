"""Small tables, with odd rows, against results worked out in plain Python."""

import hashlib
import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scorebook.llm import exact_copies, fingerprints, licenses, packing, source_mix, url_filter
from scorebook.llm import language_model as lm
from scorebook.llm import near_duplicates as near
from scorebook.llm import repeated_passages, staging, toxicity
from scorebook.session import checkpoint_root

LONG = " ".join(f"w{i}" for i in range(100))
ODD = [(1, "a b"), (2, None), (3, ""), (4, "a b"), (4, "a b"), (None, "a b"), (5, LONG), (6, LONG + " end")]


def test_exact_copies_keep_one_row_of_each_text(documents):
    for size in (7, 65536):
        rows = exact_copies.exact_copies(documents(ODD), size).collect()
        assert len(rows) == len(ODD) and sum(r.kept for r in rows) == 4
        assert {(r.keep_id, r.group_size) for r in rows} == {(4, 4), (3, 2), (5, 1), (6, 1)}
    assert exact_copies.without_copies(documents(ODD)).count() == 4
    assert exact_copies.exact_copies(documents([])).count() == 0


def test_colliding_digests_do_not_join_different_texts(documents):
    weak = lambda block, salt: exact_copies.salted_digest(block, salt) if salt else F.unhex(F.lit("00"))
    named = exact_copies.identities(documents(ODD), 65536, weak)
    assert named.select("blocks", "name").distinct().count() == 4


def test_next_document_over_all_range_borders(documents):
    ids = [9, 7, 7000, 3, 1, 500, 501]
    docs = documents([(i, f"t{i}") for i in ids]).select("doc_id", "text")
    found = {r.doc_id: r.following for r in fingerprints.with_next(docs, {"following": "text"}, 4).collect()}
    order = sorted(ids, reverse=True)
    assert found == {a: f"t{b}" for a, b in zip(order, order[1:] + order[:1])}


def test_sketches_estimate_likeness_and_containment(spark):
    words = [f"w{i}" for i in range(4000)]
    row = spark.createDataFrame([(words, words[:400], words[2000:] + words[:0])], "a array<string>, b array<string>, c array<string>")
    row = row.select(*[fingerprints.sketch_of(F.col(c)).alias(c) for c in "abc"])
    one = row.select(fingerprints.containment(F.col("b"), F.col("a")), fingerprints.likeness(F.col("a"), F.col("c")),
                     fingerprints.likeness(F.col("b"), F.col("c"))).first()
    assert one[0] == 1 and abs(one[1] - 0.5) < 0.08 and one[2] == 0


def test_source_targets_are_met(documents):
    rows = [(i, " ".join(["w"] * (i % 17)), s) for i, s in enumerate("aaaaaaabbbbccdddddd" * 9)] + [(None, "x", None)]
    mixed = source_mix.mix(source_mix.measured(documents(rows)))
    found = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                        F.first("source_size").alias("size")).collect()
    assert all(abs(r.taken - r.target) <= 1 and r.target <= 2 * r["size"] for r in found)
    assert abs(sum(r.target for r in found) - 1.5 * sum(r["size"] for r in found)) < 1e-6
    assert mixed.where("taken > 2 * size").count() == 0
    assert source_mix.training_order(documents(rows)).columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_url_cascade_equals_the_join(spark):
    pages = spark.range(600).select(F.concat(F.lit("http://H"), "id", F.lit(".example.net/p?q")).alias("url")) \
        .unionByName(spark.createDataFrame([(None,), ("no scheme",), ("x://",)], "url string"))
    listed = spark.range(0, 600, 7).select(F.concat(F.lit("h"), "id", F.lit(".example.net")).alias("key"))
    fast, joined = (url_filter.judge(pages, listed, max_filter_bytes=n).where("listed").select("host")
                    for n in (1 << 20, 8))
    assert {r.host for r in fast.collect()} == {r.host for r in joined.collect()} == {r.key for r in listed.collect()}


def test_licence_expressions():
    assert licenses.postfix("(MIT OR GPL-2.0) AND CC0-1.0 WITH x */") == ["mit", "gpl-2.0", "or", "cc0-1.0", "x", "with", "and"]
    assert licenses.evaluate("MIT OR GPL-2.0") == (["mit", "gpl-2.0"], 0.9)
    assert licenses.evaluate("MIT AND GPL-2.0")[1] == 0.4 and licenses.evaluate("( and")[1] is None


def test_licence_places(documents):
    rows = [(1, "Under the MIT-License. under the mit license"), (2, None), (3, "// SPDX-License-Identifier: ISC")]
    found = {r.doc_id: r for r in licenses.scan(documents(rows)).collect()}
    assert [p.word for p in found[1].places] == [0, 4] and found[1].n_words == 8
    assert found[2].n_words == 0 and found[2].places == [] and found[3].tagged == ["isc"]


def test_packing_gives_the_ids_back(documents):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = [(1, "a  b\n\n c "), (2, None), (3, LONG), (4, "x <|endoftext|> y"), (5, "\u3000é\x1c z")]
    pieces = packing.pack(documents(rows), os.path.join(folder, packing.VOCABULARY), 16).toPandas()
    pieces = pieces.sort_values(["sequence_id", "offset"])
    ends = pieces.sequence_id * 16 + pieces.offset + pieces.length
    assert (ends.values - pieces.length.values == np.append(0, ends.values[:-1])).all()
    for i, text in rows:
        ids = b"".join(pieces[pieces.doc_id == i].sort_values("start").ids)
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_packing_keeps_the_order_of_a_table_in_files_of_unequal_size(spark, documents, tmp_path):
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(1 + i * i))) for i in range(40)]
    path = str(tmp_path / "mix")
    documents(rows).repartitionByRange(5, "doc_id").sortWithinPartitions("doc_id").write.parquet(path)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    found = packing.pack(spark.read.parquet(path), vocabulary, 64).where("start = 0").orderBy("sequence_id", "offset")
    assert [r.doc_id for r in found.collect()] == list(range(40))
    both = documents(rows[:3]).join(spark.read.parquet(path).select("doc_id"), "doc_id").join(
        spark.read.parquet(path).select("doc_id"), "doc_id").orderBy(F.desc("doc_id"))
    found = packing.pack(both, vocabulary, 64).where("start = 0").orderBy("sequence_id", "offset")
    assert [r.doc_id for r in found.collect()] == [2, 1, 0]


def test_near_duplicates_match_a_brute_force_search(documents):
    rng = np.random.default_rng(3)
    base = [f"v{i}" for i in rng.integers(0, 5000, 120)]
    rows = list(ODD[:5])
    for i in range(60):
        words = list(base) if i % 3 else [f"u{i}_{j}" for j in range(50)]
        for j in rng.integers(0, len(words), i % 5):
            words[j] = f"e{i}_{j}"
        rows.append((i + 10, " ".join(words)))
    sets = {i: set(near.shingles(t or "", 5)) for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near.near_duplicates(documents(rows)).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert sum(r.kept for r in found) == len(set(group.values()))


def test_a_near_duplicate_among_thousands_of_texts_from_one_template(documents):
    shared = [f"t{i}" for i in range(90)]
    rows = [(i, " ".join(shared[:80] + [f"u{i}_{j}" for j in range(20)])) for i in range(3000)]
    for i in (700, 2100):
        rows[i] = (i, " ".join(shared + [f"u{i}_{j}" for j in range(10)]))
    found = near.near_duplicates(documents(rows)).where("not kept").collect()
    assert [(r.doc_id, r.component_id) for r in found] == [(2100, 700)]


def joined_rows(plan):
    """The most rows that a join of a finished query made."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return joined_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return joined_rows(plan.plan())
    made = plan.metrics().get("numOutputRows").get().value() if "Join" in kind else 0
    return max([made, *(joined_rows(plan.children().apply(i)) for i in range(plan.children().size()))])


def test_texts_at_the_edge_of_a_large_group_do_not_meet_all_of_it(spark, tmp_path):
    shared = [f"s{i}" for i in range(100)]
    rows = [(i, 0, " ".join(shared)) for i in range(150)]
    # Each of these lacks 15 of the shared words and has 15 of its own, so it is 74 % similar.
    for i in range(40):
        lacks = {(i * 15 + j) % 100 for j in range(15)}
        rows.append((200 + i, 200 + i, " ".join([w for j, w in enumerate(shared) if j not in lacks] + [f"o{i}_{j}" for j in range(15)])))
    # These two are 82 % similar to the group.
    for i in (300, 301):
        rows.append((i, i, " ".join(shared[5 * (i - 300) + 10:] + shared[:5 * (i - 300)] + [f"p{i}_{j}" for j in range(5)])))
    texts = spark.createDataFrame(rows, "node bigint, component bigint, text string")
    pairs = near.crossing_pairs(texts, 1, 80, str(tmp_path))
    found = {(r.a, r.b) for r in pairs.collect()}
    sets = {i: (c, set(t.split())) for i, c, t in rows}
    similar = {(a, b) for a, (c, x) in sets.items() for b, (d, y) in sets.items()
               if a < b and c != d and 100 * len(x & y) >= 80 * len(x | y)}
    assert (0, 300) in similar and similar <= found
    assert joined_rows(pairs._jdf.queryExecution().executedPlan()) < 20 * len(rows)


def test_repeated_passages_are_found_and_others_left_alone(documents):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, f"one\n{passage}"), (2, passage + " more\ntwo"), (3, LONG), (4, None), (5, f"{LONG} x{passage[:9]}\n")]
    found = repeated_passages.repeated_passages(documents(rows[:4])).collect()
    assert {(r.doc_id, r.paragraph, r.start, r.kept) for r in found} == {(1, 1, 4, True), (2, 0, 0, False)}


def test_passages_inside_longer_lines_and_over_several_short_ones(documents):
    words = [f"pä{i}" for i in range(55)]
    other = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, f"{other('a', 70)} {' '.join(words)} {other('b', 60)}"),
            (2, f"{other('c', 9)}\n{' '.join(words[:20])}\n\n{' '.join(words[20:]).upper().replace('Ä', 'ä')}  {other('d', 80)}"),
            (3, f"{other('e', 50)} {' '.join(words[5:45])} {other('f', 50)}"), (4, f"{' '.join(words[:39])} {other('g', 90)}")]
    found = {r.doc_id: r for r in repeated_passages.repeated_passages(documents(rows)).collect()}
    cut = {i: dict(rows)[i][r.start:r.start + r.length].lower().split() for i, r in found.items()}
    assert cut == {1: words, 2: words, 3: words[5:45]}
    assert {(i, r.paragraph, r.first_doc_id, r.documents, r.kept) for i, r in found.items()} == {
        (1, 0, 1, 3, True), (2, 1, 1, 3, False), (3, 0, 1, 3, False)}


def test_passages_of_copies_and_of_rows_without_an_id(documents):
    words = [f"p{i}" for i in range(45)]
    copy = " ".join(["x", *words])
    rows = [(7, copy), (5, copy), (5, copy), (None, copy), (3, "y\n" + " ".join(words)), (8, LONG), (8, LONG), (9, None), (10, "")]
    found = repeated_passages.equal_passages(documents(rows)).collect()
    cut = [(r.doc_id, r.first_doc_id, r.documents, r.kept, r.start, r.paragraph) for r in found]
    # The copies share one word more with each other than with document 3.
    whole = {(r.doc_id, r.length) for r in found if r.first_doc_id == 5}
    assert whole == {(i, len(" ".join(["x", *words[:39]]))) for i in (5, 7, None)}
    assert sorted(x for x in cut if x[1] == 3 and x[0] is not None) == [
        (3, 3, 5, True, 2, 1), (5, 3, 5, False, 2, 0), (5, 3, 5, False, 2, 0), (7, 3, 5, False, 2, 0)]
    assert repeated_passages.equal_passages(documents([])).count() == 0


def test_marks_leave_the_disks_before_passages_are_compared(spark, documents, monkeypatch):
    root, steps = checkpoint_root(spark).removeprefix("file:"), {}

    def store(df, job, folder=None):
        steps[job] = [path for path, _, _ in os.walk(root) if os.path.basename(path) == "marks"]
        return staging.staged(df, job, folder)

    monkeypatch.setattr(repeated_passages, "staged", store)
    passage = " ".join(f"w{i}" for i in range(60))
    assert repeated_passages.equal_passages(documents([(1, passage), (2, "a " + passage)])).count() == 2
    assert steps["spots"] and not steps["runs"]


def test_context_model_gives_probabilities():
    keys, sizes = lm.grams_of([b"the cat sat on the mat".split(), [], b"that".split()])
    assert sizes.tolist() == [23, 1, 5] and len(keys) == 29
    levels = [np.unique(keys & ((1 << 8 * (n + 1)) - 1), return_counts=True) for n in range(lm.ORDER + 1)]
    trie = lm.Trie(levels)
    for context in (b"\n\n\n\n\n", b" the ", b"zzzzz", b"zz th"):
        every = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)])
        assert (10 ** trie.score(every)).sum() == pytest.approx(1, abs=1e-5)


def test_language_model_prefers_text_like_its_training(documents):
    rows = [(i, "the cat sat on the mat") for i in range(20)] + [(50, "the cat"), (51, "xq zzv"), (52, None)]
    found = {r.doc_id: r for r in lm.scores(documents(rows), F.col("doc_id") < 20).collect()}
    assert found[50].score > found[51].score and found[51].n_known == 1 and found[52].n_tokens == 1
    assert found[0].train_tokens == 140


def test_language_model_scores_do_not_depend_on_what_a_task_holds(documents):
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(rng.choice(["cat", "sat", "mat", "zebra", "oxen", "tea", "é"], 9)) + f" x{i}") for i in range(60)]
    rows += [(60, None), (61, "quite new words")]
    whole, parts = ({r.doc_id: r.score for r in lm.scores(documents(rows), F.col("doc_id") < 40, n).collect()}
                    for n in (1_000_000, 50))
    assert parts == pytest.approx(whole, rel=1e-5)


def test_toxicity_learns_words_and_their_misspellings():
    rng = np.random.default_rng(0)
    # The insults are made-up test words.
    texts, labels = [], []
    for i in range(400):
        words = [f"{a}{b}" for a, b in zip(rng.choice(["ba", "lo", "mi", "ru"], 40), rng.choice(["ne", "sto", "ta"], 40))]
        if i % 4 == 0:
            words[int(rng.integers(40))] = str(rng.choice(["grumphead", "snivelwort"]))
        texts.append(" ".join(words))
        labels.append(i % 4 == 0)
    model = toxicity.fit(texts, np.array(labels), 0.25)
    assert toxicity.odds_of(texts[1] + " grumpheadd", model, {}) > 0 > toxicity.odds_of(texts[1], model, {})


def test_text_digest_is_that_of_utf8(documents):
    row = exact_copies.exact_copies(documents([(1, "é")])).first()
    assert row.text_sha256 == hashlib.sha256("é".encode()).hexdigest()


def test_shared_bands_match_a_brute_force_search(spark):
    rng = np.random.default_rng(5)
    values = rng.integers(0, 3, (60, near.BANDS, near.ROWS)).astype("<u2")
    rows = [(i * 7, bytearray(v.tobytes())) for i, v in enumerate(values)]
    found = near.shared_bands(spark.createDataFrame(rows, "node bigint, signature binary")).collect()
    nodes = {}
    for i, v in enumerate(values):
        for number, band in enumerate(v):
            nodes.setdefault((number, band.tobytes()), set()).add(i * 7)
    groups = {}
    for r in found:
        groups.setdefault((r.number, r.band), set()).add(r.node)
    assert sorted((k[0], sorted(v)) for k, v in groups.items()) == sorted(
        (k[0], sorted(v)) for k, v in nodes.items() if len(v) > 1)


def test_staged_rows_leave_no_shuffle_files(spark, tmp_path):
    def shuffled() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffled()
    rows = staging.staged(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "rows", str(tmp_path))
    for _ in range(50):
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before
    assert rows.count() == 7
