"""Whole-table writes in a session that overwrites only the partitions it writes to."""

import shutil

import pytest

from scorebook.plans import awards
from scorebook.plans.migrations import split_breakdowns
from scorebook.sources.landed import is_json_array


@pytest.fixture
def dynamic(spark):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    yield spark
    spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_repeated_split_of_an_unpartitioned_table_keeps_the_breakdowns(dynamic, tmp_path):
    matches, details = f"{tmp_path}/matches", f"{tmp_path}/details"
    dynamic.createDataFrame([("2024a_qm1", 2024, '{"red": 1}')], "key string, year int, score_breakdown string") \
        .write.parquet(matches)
    assert split_breakdowns(dynamic, matches, details).count() == 1
    assert split_breakdowns(dynamic, matches, details) is None
    assert dynamic.read.parquet(details).first().score_breakdown == '{"red": 1}'
    assert dynamic.read.parquet(matches).columns == ["key", "year"]


def test_only_whole_json_arrays_count(spark):
    good = ["[]", ' [1, "a", null]', '[{"a": [1]}]\n']
    bad = ["[] <html>", "[1]]", "[{'a':1}]", "{}", "", "null", "[1", "[1],[2]"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "text string")
    found = {r.text for r in rows.where(is_json_array(rows.text)).collect()}
    assert found == set(good)


def test_a_backslash_in_an_award_pattern_is_a_plain_character(spark, sf_dir):
    assert awards.award_winners_by_name(spark, sf_dir, "100\\%").count() == 0


def test_a_split_that_stopped_is_repaired_by_the_next_run(spark, tmp_path, monkeypatch):
    from scorebook.plans import migrations

    matches, details = f"{tmp_path}/m.parquet", f"{tmp_path}/b.parquet"
    spark.createDataFrame([("a", 2020, "{}"), ("b", 2021, None)], "key string, year int, score_breakdown string").write.parquet(matches)
    rewrite = migrations._rewrite

    def stopping(spark, staged, path):
        # What an overwrite leaves behind that stops after it has deleted the old files.
        shutil.rmtree(path)
        raise RuntimeError("made-up failure for the test")

    monkeypatch.setattr(migrations, "_rewrite", stopping)
    with pytest.raises(RuntimeError):
        split_breakdowns(spark, matches, details)
    monkeypatch.setattr(migrations, "_rewrite", rewrite)
    assert split_breakdowns(spark, matches, details).count() == 2
    assert {tuple(r) for r in spark.read.parquet(matches).select("key", "year").collect()} == {("a", 2020), ("b", 2021)}
    assert split_breakdowns(spark, matches, details) is None
