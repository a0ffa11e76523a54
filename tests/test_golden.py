"""Hand-computed cases for the momentum and trajectory analyses."""

import json

import pytest

from builders import event, match, write_tables


@pytest.fixture
def momentum_root(spark, tmp_path):
    # One standard event with four qualification matches, one team per alliance.
    matches = [
        match("2026x_qm1", "2026x", 2026, ["A"], ["B"], 10, 40, 100),
        match("2026x_qm2", "2026x", 2026, ["A"], ["C"], 20, 30, 200),
        match("2026x_qm3", "2026x", 2026, ["B"], ["C"], 20, 35, 300),
        match("2026x_qm4", "2026x", 2026, ["A"], ["D"], 50, 10, None),
        match("2026x_f1", "2026x", 2026, ["A"], ["D"], 99, 1, 50, level="f"),
        match("2026x_qm5", "2026x", 2026, ["A"], ["D"], -1, -1, 400),
    ]
    return write_tables(spark, tmp_path, match_results=matches,
                        tournaments=[event("2026x", 2026, "Test Event")])


def side(auto, transition, s1, s2, s3, s4, total):
    hub = {"autoPoints": auto, "shift1Points": s1, "shift2Points": s2, "shift3Points": s3}
    if transition is not None:
        hub["transitionPoints"] = transition
    if s4 is not None:
        hub["shift4Points"] = s4
    return {"totalPoints": total, "hubScore": hub}


def test_teams_in_city_exact_text(spark, tmp_path):
    roster = [("frc1", 1, "One", "Peñaverde", "KX", "USA", 2001),
              ("frc2", 2, "Two", "Peñaverde ", "KX", "USA", 2002),
              ("frc3", 3, "Three", "penaverde", "KX", "USA", 2003),
              ("frc4", 4, None, "Peñaverde", "KX", None, None),
              ("frc5", 5, "Five", None, "KX", "USA", 2005),
              ("frc6", 6, "Six", "Peñaverde", None, "USA", 2006)]
    root = write_tables(spark, tmp_path, team_roster=roster)
    from scorebook.plans import teams
    got = sorted(tuple(r) for r in teams.teams_in_city(spark, root, "Peñaverde", "KX").collect())
    assert got == [(1, "One", 2001), (4, None, None)]


def test_team_match_history_exact_keys(spark, tmp_path):
    matches = [match("m1", "e", 2024, ["frc100", "frc2"], ["frc3"], 1, 2, 1),
               match("m2", "e", 2024, ["frc100B"], ["frc3"], 1, 2, 2),
               match("m3", "e", 2024, [None, "frc2"], ["frc100"], 1, 2, 3),
               match("m4", "e", 2024, [None], ["FRC100"], 1, 2, 4)]
    root = write_tables(spark, tmp_path, match_results=matches)
    from scorebook.plans import teams
    got = sorted(r["key"] for r in teams.team_match_history(spark, root, "frc100").collect())
    assert got == ["m1", "m3"]


def test_award_lookups_use_stored_names(spark, tmp_path):
    awards_rows = [("2024a", 2024, 0, "Founders Award", "frc1", None),
                   ("2023a", 2023, 0, "Chairman's", "frc2", None),
                   ("2025a", 2025, 1, "founders thing", "frc3", None),
                   ("2025a", 2025, 36, "Founders Extra", "frc4", None),
                   ("2022a", 2022, 0, "x", None, "Person A"),
                   ("2022a", 2022, 0, "x", None, "Person A")]
    root = write_tables(spark, tmp_path, award_results=awards_rows,
                        award_names=[(0, "FOUNDERS Award"), (1, "Winner")])
    from scorebook.plans import awards
    got = [tuple(r) for r in awards.award_winners_by_name(spark, root, "%founders%").collect()]
    assert [r[0] for r in got] == sorted([r[0] for r in got], reverse=True)
    assert sorted(got, key=repr) == sorted([(2024, "2024a", "frc1"), (2023, "2023a", "frc2"),
                                            (2022, "2022a", None), (2022, "2022a", None)], key=repr)
    assert awards.award_winners_by_name(spark, root, "w_nner").count() == 1
    assert awards.award_winners_by_type(spark, root, 36).count() == 0
    counts = {r["name"]: r["times_won"] for r in awards.team_award_counts(spark, root, "frc1").collect()}
    assert counts == {"FOUNDERS Award": 1}
