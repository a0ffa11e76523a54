"""Storage round trips and rerun properties of the maintenance jobs."""

import json

import pytest
from pyspark.sql import functions as F

from builders import match, write_tables
from scorebook.plans import catalog, feeds
from scorebook.sources.archive import Archive, read_table
from scorebook.sources.catalog import MissingTableError


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_catalog_required_and_optional(spark, tmp_path):
    root = write_tables(spark, tmp_path, match_results=[], tournaments=[], team_roster=[])
    got = {r["view_name"]: r["rows"] for r in catalog.archive_catalog(spark, root).collect()}
    assert got == {"matches": 0, "events": 0, "teams": 0, "event_types": 8}
    missing = write_tables(spark, tmp_path / "m", match_results=[], tournaments=[])
    with pytest.raises(MissingTableError):
        catalog.archive_catalog(spark, missing)


def test_parameters_are_values(spark, sf_dir):
    q = "SELECT count(*) AS n FROM IDENTIFIER(:view) WHERE event_key = :key"
    hostile = "x' OR '1'='1"
    assert catalog.parameterized_query(spark, sf_dir, q, {"view": "matches", "key": hostile}).first()["n"] == 0
    some = Archive(spark, sf_dir).matches.first()["event_key"]
    n = catalog.parameterized_query(spark, sf_dir, q, {"view": "matches", "key": some}).first()["n"]
    assert n == Archive(spark, sf_dir).matches.where(f"event_key = '{some}'").count()


def landed(spark, root, name, rows_, keys):
    # Made-up landed responses for the test.
    ddl = ("response_id BIGINT, snapshot_id BIGINT, year INT, " + keys +
           ", fetched_at STRING, status INT, body BINARY")
    df = spark.createDataFrame(rows_, ddl).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    df.write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def test_elements_are_json_text_and_every_unusable_body_has_a_reason(spark, tmp_path):
    bodies = [b'[{"b": 1, "a": "x"}, "y", null, "{", 2, [1, null], "12"]', b"[] <html>", b'[{"a": 1}]]', b"[]"]
    landed(spark, str(tmp_path), "event_feed", [
        (i, 1, 2024, 0, "2024-05-01 00:00:00", 200, bytearray(b)) for i, b in enumerate(bodies)], "chunk INT")
    feed = {"event_feed": read_table(spark, str(tmp_path), "event_feed")}
    found = feeds.json_payload_scan_of(feed).orderBy("response_id", "ordinal").collect()
    assert [json.loads(r.element) for r in found] == json.loads(bodies[0])
    reasons = {r.response_id: r.reason for r in feeds.response_checks(feed).collect()}
    assert reasons == {0: "missing_field", 1: "not_json_array", 2: "not_json_array", 3: None}
