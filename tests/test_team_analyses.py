"""Ratings, forecasts, retention, rankings and the join audit against plain Python or SQL."""

from collections import Counter, defaultdict

import numpy as np

from builders import match, write_tables
from scorebook import schemas
from scorebook.plans import join_audit, ratings, retention
from scorebook.sources.archive import Archive, read_table


def test_power_ratings_are_the_smallest_least_squares_solution(spark, sf_dir):
    found = defaultdict(dict)
    for r in ratings.team_power_ratings(spark, sf_dir).collect():
        found[r.event_key][r.team] = (r.matches, r.rating)
    rows = defaultdict(list)
    for m in Archive(spark, sf_dir).matches.where("comp_level = 'qm' and red_score >= 0 and blue_score >= 0").collect():
        rows[m.event_key].append(m)
    for event, matches in rows.items():
        teams = sorted({t for m in matches for t in m.red_teams + m.blue_teams if t})
        sides = [(s, score) for m in matches for s, score in ((m.red_teams, m.red_score), (m.blue_teams, m.blue_score))]
        best = np.linalg.lstsq(np.array([[s.count(t) for t in teams] for s, _ in sides], float),
                               np.array([score for _, score in sides], float), rcond=None)[0]
        played = Counter(t for m in matches for t in set(m.red_teams + m.blue_teams) if t)
        rated = found.pop(event, {})
        assert {t: n for t, (n, _) in rated.items()} == played
        assert all(abs(rated[t][1] - b) < 0.01 for t, b in zip(teams, best))
    assert not found


def test_forecasts_use_earlier_results_only(spark, sf_dir):
    matches = Archive(spark, sf_dir).matches
    before = {r.key: r.red_win_chance for r in ratings.match_forecast_of(matches).collect()}
    stored = {m.key: m for m in matches.collect()}
    assert before.keys() == stored.keys() and all(0 <= c <= 1 for c in before.values())
    decided = [m for m in stored.values() if None not in (m.red_score, m.blue_score)
               and min(m.red_score, m.blue_score) >= 0 and m.red_score != m.blue_score]
    assert np.mean([(before[m.key] - (m.red_score > m.blue_score)) ** 2 for m in decided]) <= 0.26
    timed = sorted((m for m in decided if m.time is not None), key=lambda m: (m.year, m.time, m.key))
    one = timed[len(timed) // 2]
    turned = matches.selectExpr("key", "year", "time", "red_teams", "blue_teams", *[
        f"if(key = '{one.key}', {b}_score, {a}_score) as {a}_score" for a, b in (("red", "blue"), ("blue", "red"))])
    after = {r.key: r.red_win_chance for r in ratings.match_forecast_of(turned).collect()}
    moved = [stored[k] for k in before if abs(after[k] - before[k]) > 1e-12]
    assert moved and all((m.year, m.time or 0) > (one.year, one.time) for m in moved)


def test_a_winning_record_is_ahead_of_a_losing_one(spark):
    rows = [match(f"a{i}", "e", 2020, ["frc1"], ["frc2", None], 9, 1, i) for i in range(10)]
    rows += [match("b", "e", 2021, ["frc2"], ["frc1"], 0, 0, None), match("c", "e", 2021, None, [None], 1, 0, 5)]
    rows += [match("d", "e", 2020, ["frc1"], ["frc2"], 0, 5, None)]
    found = {r.key: r.red_win_chance for r in ratings.match_forecast_of(
        spark.createDataFrame(rows, schemas.MATCHES)).collect()}
    assert found["a0"] == found["d"] == found["c"] == 0.5 and found["b"] < 0.5 < found["a9"]


def test_a_team_that_pauses_is_counted_when_it_returns(spark, tmp_path):
    seasons = {2020: ["frc1", "frc2"], 2021: ["frc2", "frc3"], 2023: ["frc1", "frc3", "frc1"]}
    root = write_tables(spark, tmp_path, match_results=[
        match(f"{y}", "e", y, teams, [None], 1, 0, 1) for y, teams in seasons.items()])
    assert sorted(map(tuple, retention.team_retention(spark, root).collect())) == [
        (2020, 2020, 2, 2), (2020, 2021, 2, 1), (2020, 2023, 2, 1), (2021, 2021, 1, 1), (2021, 2023, 1, 1)]


def test_join_audit_counts_and_keeps_rows_without_a_partner(spark, sf_dir, tmp_path):
    found = {(r.join_name, r.year): (r.rows, r.unmatched)
             for r in join_audit.join_audit(spark, sf_dir, str(tmp_path)).collect()}
    rows = {n: read_table(spark, sf_dir, n).collect() for n in (
        "match_results", "match_details", "tournaments", "award_results", "award_names", "team_roster")}
    known = {n: {r[0] for r in t} for n, t in rows.items()}
    looked_up = {
        "match_detail": [(m.year, m.key in known["match_details"]) for m in rows["match_results"]],
        "detail_match": [(d.year, d.key in known["match_results"]) for d in rows["match_details"]],
        "match_event": [(m.year, m.event_key in known["tournaments"]) for m in rows["match_results"]],
        "award_event": [(w.year, w.event_key in known["tournaments"]) for w in rows["award_results"]],
        "award_name": [(w.year, w.award_type in known["award_names"]) for w in rows["award_results"]],
        "event_label": [(e.year, e.event_type in range(8)) for e in rows["tournaments"]],
        "match_team": [(m.year, t in known["team_roster"]) for m in rows["match_results"]
                       for t in m.red_teams + m.blue_teams if t is not None],
        "award_team": [(w.year, w.team_key in known["team_roster"]) for w in rows["award_results"] if w.team_key is not None]}
    every, lost = Counter(), Counter()
    for name, partners in looked_up.items():
        for year, has_partner in partners:
            every[name, year] += 1
            lost[name, year] += not has_partner
    assert found == {k: (n, lost[k]) for k, n in every.items()}
    kept = Counter((r.join_name, r.year) for r in spark.read.parquet(f"{tmp_path}/unmatched.parquet").collect())
    assert kept == +lost
