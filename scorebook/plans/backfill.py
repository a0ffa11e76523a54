"""Building an archive from the results API alone."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from scorebook.plans.fetching import land_seasons, land_teams
from scorebook.plans.loads import season_load, team_snapshot_load
from scorebook.session import mark, path_exists
from scorebook.sources.archive import read_table


def archive_backfill(spark: SparkSession, base_url: str, folder: str, seasons: Iterable[int],
                     headers: dict[str, str] | None = None, threads: int = 4) -> DataFrame:
    """Fetch ``seasons`` and the team list, and load them into the archive ``folder``/archive, with
    nothing stored before. Returns the matches table.

    Raw responses land under ``folder``/landing before anything is loaded. Each stage that ended leaves a
    mark, so a run that stopped goes on with the stage it was in, and one after the end changes nothing.
    A stage may begin again at any point: fetched anew, a season is a later snapshot, and only complete
    snapshots are loaded.
    """
    folder = folder.rstrip("/")
    landing, archive = f"{folder}/landing", f"{folder}/archive"
    stages = {
        "seasons-landed": lambda: land_seasons(spark, landing, base_url, sorted(set(seasons)), headers, threads),
        "teams-landed": lambda: land_teams(spark, landing, base_url, headers, threads),
        "seasons-loaded": lambda: season_load(spark, landing, archive=archive),
        "teams-loaded": lambda: team_snapshot_load(spark, landing, archive=archive),
    }
    for name, stage in stages.items():
        done = f"{folder}/_stages/{name}"
        if not path_exists(spark, done):
            stage()
            mark(spark, done)
    return read_table(spark, archive, "match_results")
