"""How strong teams are: the points each adds to its alliance at an event, and the chance that red
wins a match, learned from results known before it."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.functions.scores import played
from scorebook.sources.archive import Archive


def team_power_ratings_of(matches: DataFrame) -> DataFrame:
    """The ratings whose sums over alliances come closest to the alliances' scores, by least squares
    over each event's played qualification matches; where several do, the smallest ones.

    Every alliance says that its teams' ratings add up to its score. Of all these equations only the
    counts of team pairs and the scores' sums by team are needed. Both are summed before the shuffle, so
    the task that solves an event gets at most a row for each pair of its teams, however many
    matches it has.
    """
    m = matches.where((F.col("comp_level") == "qm") & played())
    sides = F.explode(F.array(*[F.struct(F.filter(f"{s}_teams", lambda t: t.isNotNull()).alias("teams"),
                                         F.col(f"{s}_score").alias("score")) for s in ("red", "blue")]))
    term = lambda kind, team, other, value: F.struct(
        F.lit(kind).alias("kind"), team.alias("team"), other.alias("other"), value.cast("long").alias("value"))
    nobody = F.lit(None).cast("string")
    pairs = F.flatten(F.transform("side.teams", lambda a: F.transform(
        "side.teams", lambda b: term("pair", a, b, F.lit(1)))))
    scored = F.transform("side.teams", lambda a: term("score", a, nobody, F.col("side.score")))
    listed = F.array_distinct(F.filter(F.concat("red_teams", "blue_teams"), lambda t: t.isNotNull()))
    terms = (m.select("event_key", sides.alias("side")).select("event_key", F.explode(F.concat(pairs, scored)).alias("t"))
             .unionByName(m.select("event_key", F.explode(F.transform(
                 listed, lambda a: term("match", a, nobody, F.lit(1)))).alias("t"))))
    sums = terms.groupBy("event_key", "t.kind", "t.team", "t.other").agg(F.sum("t.value").alias("value"))
    return sums.groupBy("event_key").applyInPandas(
        _solve, "event_key string, team string, matches bigint, rating double")


def _solve(sums: pd.DataFrame) -> pd.DataFrame:
    of = {kind: sums[sums["kind"] == kind] for kind in ("pair", "score", "match")}
    teams = of["match"]["team"].to_numpy()
    place = pd.Series(np.arange(len(teams)), index=teams)
    together, points = np.zeros((len(teams), len(teams))), np.zeros(len(teams))
    together[place[of["pair"]["team"]], place[of["pair"]["other"]]] = of["pair"]["value"]
    points[place[of["score"]["team"]]] = of["score"]["value"]
    rating = np.linalg.pinv(together, rcond=1e-10, hermitian=True) @ points
    return pd.DataFrame({"event_key": sums["event_key"].iloc[0], "team": teams,
                         "matches": of["match"]["value"].to_numpy(), "rating": rating})


def team_power_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Per event and team: played qualification matches and the points it adds to its alliance."""
    return team_power_ratings_of(Archive(spark, root).matches)


#: A team starts as if it had won half of so many matches.
PRIOR_MATCHES = 6.0
#: How far from even the chance moves with the difference of the sides' mean win rates, as long as
#: earlier seasons do not say otherwise, and how much they must say to outweigh it.
SLOPE, SLOPE_WEIGHT = 1.0, 5.0
DAY = 86400


def _earlier(*order: str) -> list[Column]:
    """Wins and matches summed over the rows before, within a group ordered by its last column."""
    *group, last = order
    before = Window.partitionBy(*group).orderBy(last).rowsBetween(Window.unboundedPreceding, -1)
    return [F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("wins", "decisive")]


def match_forecast_of(matches: DataFrame) -> DataFrame:
    """The chance that red wins each match, from its teams' win rates in strictly earlier results.

    Within a season a match without a time is neither earlier nor later than others. Results at the
    same moment do not count for each other: they are one row of the team's record, and sums run over the
    rows before. A record is summed by season, then by day, then within the day, so no window holds
    more than one of these for a team.
    """
    decisive = F.coalesce(played() & (F.col("red_score") != F.col("blue_score")), F.lit(False))
    red_won = F.col("red_score") > F.col("blue_score")
    side = lambda name, won: F.transform(F.array_distinct(F.filter(f"{name}_teams", lambda t: t.isNotNull())),
                                         lambda t: F.struct(t.alias("team"), F.lit(name).alias("side"),
                                                            F.coalesce(decisive & won, F.lit(False)).cast("int").alias("won")))
    # How far the outcome was from even; matches without teams keep a row.
    result = F.when(decisive, F.when(red_won, 0.5).otherwise(-0.5)).alias("result")
    seats = matches.select("key", "year", "time", result, decisive.cast("int").alias("decisive"), F.explode_outer(
        F.concat(F.coalesce(side("red", red_won), F.array()), F.coalesce(side("blue", ~red_won), F.array()))).alias("s")
                           ).select("key", "year", "time", "result", "decisive", "s.*")
    moments = (seats.where("team is not null").groupBy("team", "year", "time")
               .agg(F.sum("won").alias("wins"), F.sum("decisive").alias("decisive"))
               .withColumn("day", F.floor(F.col("time") / DAY)))

    def summed(rows: DataFrame, *order: str) -> DataFrame:
        totals = rows.groupBy(*order).agg(F.sum("wins").alias("wins"), F.sum("decisive").alias("decisive"))
        wins, count = _earlier(*order)
        return totals.select(*order, wins.alias(f"{order[-1]}_wins"), count.alias(f"{order[-1]}_decisive"))

    timed = moments.where("time is not null")
    wins, count = _earlier("team", "year", "day", "time")
    within = (timed.select("team", "year", "day", "time", wins.alias("time_wins"), count.alias("time_decisive"))
              .join(summed(timed, "team", "year", "day"), ["team", "year", "day"])
              .select("team", "year", "time", (F.col("time_wins") + F.col("day_wins")).alias("more_wins"),
                      (F.col("time_decisive") + F.col("day_decisive")).alias("more_decisive")))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    rate = ((zero("year_wins") + zero("more_wins") + PRIOR_MATCHES / 2)
            / (zero("year_decisive") + zero("more_decisive") + PRIOR_MATCHES))
    rated = (seats.join(within, ["team", "year", "time"], "left").join(summed(moments, "team", "year"), ["team", "year"], "left")
             .select("key", "year", "result", "side", F.when(F.col("team").isNotNull(), rate).alias("rate")))
    mean = lambda name: F.coalesce(F.avg(F.when(F.col("side") == name, F.col("rate"))), F.lit(0.5))
    forms = rated.groupBy("key", "year").agg((mean("red") - mean("blue")).alias("ahead"), F.max("result").alias("result"))
    # The best line through the outcomes of all earlier seasons, so the forecast is as bold as form
    # has proved to be worth. A better form never counts against a side.
    season = forms.groupBy("year").agg(F.sum(F.col("ahead") * F.col("result")).alias("xy"),
                                       F.sum(F.when(F.col("result").isNotNull(), F.col("ahead") ** 2)).alias("xx"))
    past = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(past), F.lit(0.0))
    slopes = season.select("year", F.greatest(F.lit(0.02), (before("xy") + SLOPE * SLOPE_WEIGHT)
                                              / (before("xx") + SLOPE_WEIGHT)).alias("slope"))
    return forms.join(slopes, "year").select("key", "year", F.least(F.lit(0.99), F.greatest(
        F.lit(0.01), 0.5 + F.col("slope") * F.col("ahead"))).alias("red_win_chance"))


def match_forecast(spark: SparkSession, root: str) -> DataFrame:
    """For every stored match, the chance that red wins, as it stood before the match."""
    return match_forecast_of(Archive(spark, root).matches)
