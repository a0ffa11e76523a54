"""The stages of the corpus pipeline on odd tables, and all of them on a small one."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scorebook.llm import packing, toxicity, url_filter

LABELS = "doc_id bigint, quality int, toxic int"
CLASHING = ["kept", "score", "toxic", "node", "doc", "n_shingles", "position", "size", "keep_id", "part", "ids"]


def prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(words))


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_survive_odd_tables(spark, documents, tmp_path, name, stage):
    spark.createDataFrame([], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(1, None), (2, ""), (3, prose(1)), (3, prose(1)), (None, "x y"), (4, " " * 1_000_000 + "\n" * 20_000 + "end")]
    for table in ([], rows):
        docs = documents(table).select("*", *[F.lit(i).alias(c) for i, c in enumerate(CLASHING)])
        out = stage(spark, docs, str(tmp_path))
        if name != "packing":
            assert out.columns == docs.columns
        assert (out.count() > 0) == bool(table)


def test_whole_pipeline_on_a_small_table(spark, documents, tmp_path):
    # Made-up insults for the test.
    rude = lambda i: f"you grumblesnout {prose(i, 20)} grumblesnout"
    rows = [(i, prose(i)) for i in range(40)] + [(100 + i, rude(i)) for i in range(20)]
    rows += [(200, prose(5)), (201, prose(6) + " more"), (202, None)]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(100 <= i < 120)) for i, _ in rows if i % 2], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).orderBy("sequence_id", "offset").collect()
    kept = {i for i in range(40)} - {5} | {200}
    assert {r.doc_id for r in packed} == kept
    assert [r.sequence_id * packing.SEQUENCE + r.offset for r in packed] == np.cumsum([0] + [r.length for r in packed])[:-1].tolist()


def test_a_model_without_labels_and_long_texts(spark, documents):
    labels = spark.createDataFrame([(1, 1, 1), (2, 1, 0)], LABELS)
    assert toxicity.train(documents([]), labels)[-1] == 0
    text = "grumblesnout " * (toxicity.SAMPLE_CHARS // 5)
    model = toxicity.train(documents([(1, text), (2, prose(1, 20_000))]).withColumn("toxic", F.lit(0)), labels)
    scores = {r.doc_id: r.score for r in toxicity.toxicity(documents([(1, text), (2, prose(1))]), model).collect()}
    assert scores[1] > 0.5 > scores[2]


def test_each_rule_of_the_url_filter(spark):
    wanted = {"http://a.org/x": ("org/", "allow"), "http://Example.ORG/es/1": ("example.org/es/", "block"),
              "http://www.example.org/en/12?q": ("example.org/en/1", "block"), "http://example.org/en/2": ("org/", "allow"),
              "x://b.com/fr/": ("com/fr/", "allow"), "x://b.com/de/#a": ("com/de/", "block"), "x://b.com/es/": None}
    url = F.col("url")
    found = spark.createDataFrame([(u,) for u in wanted], "url string").select("url", url_filter.rule_of(
        url_filter.host_of(url), url_filter.path_of(url), url_filter.RULES).alias("r"))
    assert {r.url: r.r and tuple(r.r) for r in found.collect()} == wanted
