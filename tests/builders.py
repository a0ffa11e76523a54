"""Small archive tables written by the tests themselves."""

from scorebook import schemas

DDL = {
    "match_results": schemas.MATCHES,
    "match_details": schemas.BREAKDOWNS,
    "tournaments": schemas.EVENTS,
    "award_results": schemas.AWARDS,
    "award_names": schemas.AWARD_TYPES,
    "team_roster": schemas.TEAMS,
}


def write_tables(spark, root, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, DDL[name]).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return str(root)


def match(key, event, year, red, blue, rs, bs, time, level="qm", number=1):
    return (key, event, year, level, number, red, blue, rs, bs, time)


def event(key, year, name, event_type=0, start="2026-03-05"):
    return (key, name, key[4:], event_type, "City", "ST", "USA", start, start, year, None)
