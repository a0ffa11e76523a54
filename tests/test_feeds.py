import json

import pytest

import brute_feeds as brute
from comparing import _norm, assert_same_rows, rows_of_spark
from scorebook.plans import feeds

FLAT = ["flatten_events", "flatten_matches", "explode_awards", "flatten_teams", "snapshot_selection",
        "paged_scan"]


@pytest.mark.parametrize("name", FLAT)
def test_against_brute_force(spark, sf_dir, name):
    df = getattr(feeds, name)(spark, sf_dir)
    expected = [tuple(_norm(x) for x in r) for r in getattr(brute, name)(sf_dir)]
    assert_same_rows(rows_of_spark(df), expected)


def test_extract_breakdowns(spark, sf_dir):
    got = [(s, k, y, None if b is None else json.loads(b))
           for s, k, y, b in feeds.extract_breakdowns(spark, sf_dir).collect()]
    exp = brute.extract_breakdowns(sf_dir)
    key = lambda r: (r[0], r[1] or "")
    assert sorted(got, key=key) == sorted(exp, key=key)


def test_quarantine(spark, sf_dir, tmp_path):
    got = sorted(tuple(r) for r in feeds.feed_quarantine(spark, sf_dir, str(tmp_path)).collect())
    assert got == brute.quarantine(sf_dir)


def test_payload_scan_counts(spark, sf_dir):
    got = feeds.json_payload_scan(spark, sf_dir)
    exp = 0
    for table in ["event_feed", "match_feed", "award_feed", "team_pages"]:
        seen = set()
        for r in brute.rows(sf_dir, table):
            arr = brute.parse(r)
            if arr is not None and r["response_id"] not in seen:
                seen.add(r["response_id"])
                exp += len(arr)
    assert got.count() == exp
    assert got.select("response_id", "ordinal").distinct().count() == exp


def test_stored_listed_keys_equal_parsed(spark, sf_dir):
    from pyspark.sql import functions as F

    from scorebook.sources.archive import Archive
    from scorebook.sources.landed import usable_flag

    ev = Archive(spark, sf_dir).feed("event_feed")
    stored = ev.withColumn("usable", usable_flag()).withColumn(
        "listed", F.when(F.col("usable"), feeds.listed_keys()))
    assert sorted(map(tuple, feeds.listed_events(stored).collect())) == sorted(
        map(tuple, feeds.listed_events(ev).collect()))


def test_fetch_plan_brute_force(spark, sf_dir):
    listed = {(e[0], e[1]) for e in brute.flatten_events(sf_dir) if e[1] is not None}
    expected = []
    for endpoint, table in (("matches", "match_feed"), ("awards", "award_feed")):
        ids, usable = {}, {}
        for r in brute.rows(sf_dir, table):
            k = (r["snapshot_id"], r["event_key"])
            ids.setdefault(k, set()).add(r["response_id"])
            usable[k] = usable.get(k, False) or brute.parse(r) is not None
        for k in listed:
            expected.append((k[0], k[1], endpoint, len(ids.get(k, ())), usable.get(k, False)))
    got = [tuple(r) for r in feeds.fetch_plan(spark, sf_dir).collect()]
    assert sorted(got) == sorted(expected)


def test_late_retry_completes_older_snapshot(spark, tmp_path):
    from pyspark.sql import functions as F

    def land(name, rows_, keys):
        # Made-up landed responses for the test.
        ddl = ("response_id BIGINT, snapshot_id BIGINT, year INT, " + keys +
               ", fetched_at STRING, status INT, body BINARY")
        (spark.createDataFrame(rows_, ddl).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
         .write.parquet(f"{tmp_path}/{name}.parquet"))

    ev = bytearray(b'[{"key": "2026a"}, {"key": "2026b"}]')
    ok = bytearray(b"[]")
    land("event_feed", [(1, 2026001, 2026, 0, "2026-03-01 00:00:00", 200, ev),
                        (2, 2026002, 2026, 0, "2026-03-08 00:00:00", 200, ev)], "chunk INT")
    land("match_feed", [(10, 2026001, 2026, "2026a", "2026-03-01 00:00:01", 200, ok),
                        (11, 2026001, 2026, "2026b", "2026-03-01 00:00:02", 200, ok),
                        (12, 2026002, 2026, "2026a", "2026-03-08 00:00:01", 200, ok),
                        (13, 2026002, 2026, "2026b", "2026-03-08 00:00:02", 200, ok)], "event_key STRING")
    land("award_feed", [(20, 2026001, 2026, "2026a", "2026-03-01 00:00:03", 200, ok),
                        (21, 2026001, 2026, "2026b", "2026-03-01 00:00:04", 500, bytearray(b"<html>")),
                        (22, 2026002, 2026, "2026a", "2026-03-08 00:00:03", 200, ok),
                        (23, 2026002, 2026, "2026b", "2026-03-08 00:00:04", 429,
                         bytearray(b'{"Error": "slow down"}')),
                        (24, 2026001, 2026, "2026b", "2026-03-20 00:00:00", 200, ok)], "event_key STRING")
    got = [tuple(r) for r in feeds.snapshot_selection(spark, str(tmp_path)).collect()]
    assert got == [(2026, 2, 1, 2026001)]
    plan = {(r[0], r[1], r[2]): (r[3], r[4]) for r in feeds.fetch_plan(spark, str(tmp_path)).collect()}
    assert plan[(2026001, "2026b", "awards")] == (2, True)
    assert plan[(2026002, "2026b", "awards")] == (1, False)
