"""Live standings, result histories and score quantiles against plain Python."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from builders import event, match, write_tables
from scorebook.plans import bookings, history, pairs, quantiles
from scorebook.sources.archive import FEED_TABLES, Archive


def usable(feed):
    """The usable responses with their elements."""
    for r in feed:
        try:
            body = json.loads(bytes(r.body).decode("utf-8", "replace"))
        except ValueError:
            continue
        if r.status == 200 and isinstance(body, list):
            yield r, body


def plain_standings(feed):
    newest = {}
    for r, body in usable(feed):
        order = (r.snapshot_id, r.fetched_at, r.response_id)
        if body and order > newest.get(r.event_key, ((0,), None))[0]:
            newest[r.event_key] = order, body
    out = set()
    for key, (_, body) in newest.items():
        earned = defaultdict(list)
        for m in {m["key"]: m for m in body}.values():
            sides = m["alliances"]
            if m["comp_level"] != "qm" or any((sides[s]["score"] is None or sides[s]["score"] < 0) for s in sides):
                continue
            for s in ("red", "blue"):
                rp = ((m.get("score_breakdown") or {}).get(s) or {}).get("rp")
                if type(rp) is int:
                    for team in set(sides[s]["team_keys"]) - {None}:
                        earned[team].append(rp)
        means = {t: sum(x) / len(x) for t, x in earned.items()}
        out |= {(key, t, len(earned[t]), round(m, 9), 1 + sum(o > m for o in means.values())) for t, m in means.items()}
    return out


def test_history_holds_what_each_snapshot_reported(spark, sf_dir, tmp_path):
    reports = {}
    for r, body in usable(Archive(spark, sf_dir).feed("match_feed").collect()):
        at, order = (r.event_key, r.snapshot_id), (r.fetched_at, r.response_id)
        if at not in reports or order > reports[at][0]:
            reports[at] = order, {m["key"]: tuple(
                x for s in ("red", "blue") for x in (tuple(m["alliances"][s]["team_keys"]), m["alliances"][s]["score"])) for m in body}
    rows = history.match_result_history(spark, sf_dir, str(tmp_path)).collect()
    known = defaultdict(dict)
    snapshots = defaultdict(list)
    for key, snapshot in sorted(reports):
        snapshots[key].append(snapshot)
    for r in rows:
        for s in snapshots[r.event_key]:
            if r.from_snapshot <= s and (r.to_snapshot is None or r.to_snapshot > s):
                assert r.key not in known[r.event_key, s]
                known[r.event_key, s][r.key] = tuple(r.red_teams), r.red_score, tuple(r.blue_teams), r.blue_score
    assert {k: v for k, (_, v) in reports.items() if v} == {k: v for k, v in known.items() if v}
    # No version could be joined with the next one.
    ends = {(r.event_key, r.key, r.to_snapshot): r[2:6] for r in rows if r.to_snapshot}
    assert all(ends.get((r.event_key, r.key, r.from_snapshot)) != r[2:6] for r in rows)


def test_a_result_that_vanishes_and_returns_is_a_new_version(spark):
    def response(n, matches):
        body = [{"key": k, "comp_level": "qm", "alliances": {"red": {"team_keys": ["frc1"], "score": a},
                                                             "blue": {"team_keys": ["frc2"], "score": 0}}} for k, a in matches]
        return (n, n, "e", 2024, None, 200, bytearray(json.dumps(body), "utf-8"))

    feed = [response(1, [("a", 5), ("b", None)]), response(2, [("a", 5), ("b", 1), ("b", None)]), response(4, []),
            response(5, [("a", 5), ("b", 7)])]
    found = history.match_versions(spark.createDataFrame(feed, FEED_TABLES["match_feed"]))
    assert {(r.key, r.red_score, r.from_snapshot, r.to_snapshot) for r in found.collect()} == {
        ("a", 5, 1, 4), ("a", 5, 5, None), ("b", None, 1, 4), ("b", 7, 5, None)}
    assert {r.key for r in history.results_at(found, 3).collect()} == {"a", "b"}
    assert history.results_at(found, 4).count() == 0


def test_quantiles_stay_within_one_percent(spark, sf_dir, tmp_path):
    scores = defaultdict(list)
    for m in Archive(spark, sf_dir).matches.where("red_score >= 0 and blue_score >= 0").collect():
        for year in (m.year, None):
            scores[year] += [m.red_score, m.blue_score]

    def check(rows, seasons):
        assert len(rows) == len(seasons) * len(quantiles.PROBABILITIES)
        for r in rows:
            s = seasons[r.year]
            assert r.scores == len(s) and r.score in s
            assert sum(x <= r.score for x in s) >= (r.probability - 0.01) * len(s)
            assert sum(x < r.score for x in s) <= (r.probability + 0.01) * len(s)

    check(quantiles.score_quantiles(spark, sf_dir, store=str(tmp_path)).collect(), scores)
    two = sorted(y for y in scores if y)[-2:]
    stored = spark.read.parquet(f"{tmp_path}/score_summaries.parquet")
    check(quantiles.quantiles_of(stored, two).collect(), {None: scores[two[0]] + scores[two[1]], **{y: scores[y] for y in two}})
    assert quantiles.quantiles_of(stored, []).count() == 0


def test_summaries_of_other_seasons_stay_and_large_ones_are_bounded(spark, tmp_path):
    path = str(tmp_path / "summaries")
    many = spark.range(400_000).selectExpr("2020 as year", "cast(id as int) as red_score", "cast(id * 7 % 400000 as int) as blue_score")
    quantiles.store_summaries(many, path)
    quantiles.store_summaries(many.limit(1).withColumn("year", F.lit(2021)), path)
    stored = spark.read.parquet(path)
    assert {r.year for r in stored.collect()} == {2020, 2021}
    assert stored.agg(F.max(F.length("summary"))).first()[0] < 100_000
    for r in quantiles.quantiles_of(stored, [2020]).collect():
        assert abs(r.score / 400_000 - r.probability) < 0.01


def test_teams_on_both_sides_and_at_events_with_odd_dates(spark, tmp_path):
    rows = [match("a", "2020x", 2020, ["frc1", "frc2", "frc2"], ["frc1", None], 3, 1, 1),
            match("b", "2020y", 2020, ["frc2"], ["frc1"], 2, 2, 1), match("c", "2020z", 2020, ["frc1"], [], 2, 2, 1),
            match("d", "2020v", 2020, ["frc1"], [], -1, 2, 1)]
    events = [event("2020x", 2020, "x"), event("2020y", 2020, "y"), event("2020z", 2020, "z", start="2026-02-30"),
              event("2020v", 2020, "v")]
    root = write_tables(spark, tmp_path, match_results=rows, tournaments=events)
    assert [tuple(r) for r in pairs.team_pair_records(spark, root).collect()] == [("frc1", "frc2", 1, 1, 2, 0, 1)]
    assert {(r.team, r.event_key, r.overlapping) for r in bookings.double_booked_teams(spark, root).collect()} == {
        (t, e, 1) for t in ("frc1", "frc2") for e in ("2020x", "2020y")}
