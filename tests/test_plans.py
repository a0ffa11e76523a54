"""Properties of the physical plans: analyses stay in the JVM, season filters prune."""

import pytest

from scorebook.plans import (awards, events, scores, teams
                             )
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow",
                "FlatMapGroupsInPandas", "MapInArrow")


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_reaches_the_scan(spark, sf_dir):
    plan = executed(scores.avg_red_score_by_year(spark, sf_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<year:int,red_score:int>" in scan
