"""Landed API responses: decoding, usability and the choice among retried fetches.

A landed row holds one HTTP response: ``response_id``, ``fetched_at``, ``status`` and the
body as received (binary UTF-8 JSON). A row may be landed twice (same ``response_id``, same
content). A response is *usable* when its status is 200 and its body, decoded as UTF-8 with
invalid bytes replaced by U+FFFD, parses as a JSON array. Per request, the *chosen*
response is the usable one fetched last, then the one with the largest ``response_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.text import utf8_text

# The request each landed row answers, per response table.
REQUEST_KEYS = {
    "event_feed": ("snapshot_id", "chunk"),
    "match_feed": ("snapshot_id", "event_key"),
    "award_feed": ("snapshot_id", "event_key"),
    "team_pages": ("crawl_id", "page"),
}


def request_keys(feed: DataFrame, source: str) -> list[str]:
    """What a row of ``feed`` answers: a request, or one ``part`` of it. All parts of a request come from
    one fetch, since a season that is fetched again is a new snapshot."""
    return [*REQUEST_KEYS[source], *(["part"] if "part" in feed.columns else [])]


# Fields every element must carry for a response to be loadable, per response table. A
# field present with a JSON null is not missing.
REQUIRED_FIELDS = {
    "event_feed": ("key", "name", "event_code", "event_type"),
    "match_feed": ("key", "event_key", "comp_level", "match_number", "alliances.red.team_keys",
                   "alliances.red.score", "alliances.blue.team_keys", "alliances.blue.score"),
    "award_feed": ("award_type", "name"),
    "team_pages": ("key", "team_number"),
}


def is_json_array(text: Column) -> Column:
    """Whether the whole text is one JSON array. The parser stops after the first value, so the
    text is read as the first of two elements: anything after the array then spoils the second."""
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(",1]")), "array<string>",
                       {"allowSingleQuotes": "false"})
    return F.ltrim(text).startswith("[") & F.coalesce(F.size(pair) == 2, F.lit(False))


def usable_flag() -> Column:
    """Status 200 and a body that is a JSON array."""
    return (F.col("status") == 200) & F.coalesce(is_json_array(utf8_text("body")), F.lit(False))


def decode(feed: DataFrame) -> DataFrame:
    """Add ``text`` (the body as valid UTF-8), ``elements`` (the array's elements as JSON
    text, NULL unless the body is a JSON array) and ``usable``.

    A table that already carries ``usable`` (landed rows flagged on arrival) keeps it, so a
    query that needs only the flag never reads or parses a body: the unused ``text`` and
    ``elements`` projections are pruned.
    """
    out = (feed.withColumn("text", utf8_text("body"))
           .withColumn("elements", F.from_json(F.col("text"), "array<string>")))
    if "usable" in feed.columns:
        return out
    return out.withColumn("usable", (F.col("status") == 200)
                          & F.coalesce(is_json_array(F.col("text")), F.lit(False)))


def latest_first() -> Column:
    """Ordering of competing responses to one request: fetched last, then largest id."""
    return F.struct(F.col("fetched_at"), F.col("response_id"))


def chosen(feed: DataFrame, keys: Sequence[str], carry: Sequence[str],
           extra: dict[str, Column] | None = None) -> DataFrame:
    """The chosen usable response per request ``keys``, with the ``carry`` columns (which
    may name ``extra`` columns computed from the decoded row, such as element counts).

    One aggregation: ``max_by`` over (fetched_at, response_id) is combined on the map side,
    so copies and superseded retries are dropped before the shuffle moves any body.
    """
    d = decode(feed).where(F.col("usable"))
    if extra:
        d = d.select("*", *[c.alias(n) for n, c in extra.items()])
    best = d.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in carry]), latest_first()).alias("__r"))
    return best.select(*keys, *[F.col(f"__r.{c}").alias(c) for c in carry])


def parse_elements(text: str | Column, element_ddl: str) -> Column:
    """The body parsed as an array of typed elements (call only on usable responses: an
    object body would otherwise read as a one-element array)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.from_json(text, f"array<struct<{element_ddl}>>")


def missing_field_fast(text: str | Column, fields: Sequence[str]) -> Column:
    """``missing_field`` from one variant parse of the whole body; NULL when the body can not
    be read as a variant array (for example, an object with duplicate member names), so the
    caller can fall back to the key-list test. A member holding JSON null is present: its
    path yields a variant null, not SQL NULL."""
    text = F.col(text) if isinstance(text, str) else text
    arr = F.try_variant_get(F.try_parse_json(text), "$", "array<variant>")

    def lacks(e: Column) -> Column:
        ok = F.lit(True)
        for f in fields:
            ok = ok & F.try_variant_get(e, "$." + f, "variant").isNotNull()
        return ~ok

    return F.exists(arr, lacks)


def missing_field(elements: str | Column, fields: Sequence[str]) -> Column:
    """True when some element lacks one of ``fields`` (dotted paths) or is not an object.

    Presence is read from the object's key list, so a member holding JSON null counts as
    present and duplicate member names do not make an element unreadable.
    """
    elements = F.col(elements) if isinstance(elements, str) else elements
    by_parent: dict[str, list[str]] = {}
    for f in fields:
        parent, _, name = f.rpartition(".")
        by_parent.setdefault(parent, []).append(name)

    def lacks(e: Column) -> Column:
        ok = F.lit(True)
        for parent, names in by_parent.items():
            obj = e if not parent else F.get_json_object(e, "$." + parent)
            keys = F.json_object_keys(obj)
            for name in names:
                ok = ok & F.coalesce(F.array_contains(keys, name), F.lit(False))
        return ~ok

    return F.exists(elements, lacks)
