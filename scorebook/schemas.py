"""Declared schemas of the archive tables and of the landed API payload elements.

Every archive column is nullable. Tables are written partitioned by ``year`` (the season);
the declared column order is restored after a partitioned read, which moves ``year`` last.
"""

from __future__ import annotations

from pyspark.sql.types import StructType, _parse_datatype_string

MATCHES = (
    "key STRING, event_key STRING, year INT, comp_level STRING, match_number INT, "
    "red_teams ARRAY<STRING>, blue_teams ARRAY<STRING>, red_score INT, blue_score INT, "
    "time BIGINT"
)
BREAKDOWNS = "key STRING, year INT, score_breakdown STRING"
AWARDS = (
    "event_key STRING, year INT, award_type INT, name STRING, team_key STRING, "
    "awardee STRING"
)
AWARD_TYPES = "award_type INT, name STRING"
EVENTS = (
    "key STRING, name STRING, event_code STRING, event_type INT, city STRING, "
    "state_prov STRING, country STRING, start_date STRING, end_date STRING, year INT, "
    "district STRING"
)
TEAMS = (
    "key STRING, team_number INT, nickname STRING, city STRING, state_prov STRING, "
    "country STRING, rookie_year BIGINT"
)
EVENT_TYPES = "event_type INT, label STRING"

# Payload elements: only the fields the loads read. ``score_breakdown`` is declared as a
# string so that the parser keeps the object as JSON text.
EVENT_ELEMENT = (
    "key STRING, name STRING, event_code STRING, event_type INT, city STRING, "
    "state_prov STRING, country STRING, start_date STRING, end_date STRING, "
    "district STRUCT<display_name: STRING>"
)
MATCH_ELEMENT = (
    "key STRING, event_key STRING, comp_level STRING, match_number INT, time BIGINT, "
    "alliances STRUCT<red: STRUCT<team_keys: ARRAY<STRING>, score: INT>, "
    "blue: STRUCT<team_keys: ARRAY<STRING>, score: INT>>, score_breakdown STRING"
)
AWARD_ELEMENT = (
    "award_type INT, name STRING, "
    "recipient_list ARRAY<STRUCT<team_key: STRING, awardee: STRING>>"
)
TEAM_ELEMENT = TEAMS


def struct(ddl: str) -> StructType:
    """Parse a column-list DDL string into a ``StructType``."""
    parsed = _parse_datatype_string(ddl)
    assert isinstance(parsed, StructType)
    return parsed


def columns(ddl: str) -> list[str]:
    """Column names of a DDL string, in declared order."""
    return struct(ddl).fieldNames()
