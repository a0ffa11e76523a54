"""Small operators, checked on rows the tests build."""

from pyspark.sql import functions as F

from builders import match, write_tables
from scorebook.functions.text import normalize_team_key, sanitize_text, utf8_text
from scorebook.sources.archive import read_table_or_none
from scorebook.sources.catalog import materialize_view


def test_utf8_and_surrogates(spark):
    df = spark.createDataFrame([(bytearray(b"a\xffb"),), (None,)], "b binary")
    assert [r[0] for r in df.select(utf8_text("b")).collect()] == ["a�b", None]
    parsed = spark.createDataFrame([('{"x": "a\\ud800b"}',)], "j string").select(
        F.from_json("j", "x string").x).first()[0]
    assert parsed == "a?b"
    assert spark.createDataFrame([(None,)], "s string").select(sanitize_text("s")).first()[0] is None


def test_normalize_team_key(spark):
    df = spark.createDataFrame([(" 254 ",), ("frc1",), ("  ",), (None,)], "t string")
    assert [r[0] for r in df.select(normalize_team_key("t")).collect()] == ["frc254", "frc1", None, None]


def test_missing_table_and_view(spark, tmp_path):
    assert read_table_or_none(spark, str(tmp_path), "match_results") is None
    root = write_tables(spark, tmp_path, match_results=[match("k", "e", 2024, ["a"], ["b"], 1, 2, 3)])
    assert read_table_or_none(spark, root, "match_results").count() == 1
    v = materialize_view(spark, spark.range(3), "three")
    assert v.count() == 3
    assert materialize_view(spark, spark.range(5), "three", replace=False).count() == 3
    assert materialize_view(spark, spark.range(5), "three").count() == 5


def test_configure_applies_settings(spark):
    from pyspark.sql import SparkSession

    from scorebook.session import CLUSTER_SETTINGS, configure

    b = configure(SparkSession.builder, shuffle_partitions=64, **{"spark.sql.session.timeZone": "UTC"})
    opts = b._options
    assert opts["spark.sql.shuffle.partitions"] == "64"
    assert all(opts[k] == v for k, v in CLUSTER_SETTINGS.items())
