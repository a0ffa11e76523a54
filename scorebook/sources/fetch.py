"""Distributed fetching of the results API into landed-response rows.

Requests are rows of a DataFrame (``path`` plus the request's identifying columns); the
request table is spread over tasks and each task fetches its rows with a small, bounded
thread pool, so the cluster's total concurrency is ``partitions x threads``. Responses are
landed as received - status and raw body bytes - with the time of the fetch; parsing and
validation happen later, in the loads. A 429 or 5xx status, or a network error, is retried
with exponential backoff before the last answer is landed.

An event's matches can be a response of any length. It waits in a temporary file, and where the
caller asks for parts, a long JSON array leaves as several shorter ones, cut between its elements.

Any URL scheme ``urllib`` opens works, including ``file://`` for an API mirrored on a file
system.
"""

from __future__ import annotations

import json
import re
import shutil
import sys
import tempfile
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from http.client import HTTPException, IncompleteRead
from itertools import islice
from typing import IO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.flatten import flatten_events

RESPONSE_DDL = "fetched_at TIMESTAMP, status INT, body BINARY"
#: 599 stands for a network error.
RETRY_STATUSES = {429, 500, 502, 503, 504, 599}
#: Responses that a task holds at once.
HELD = 32
#: Bytes of a response above which it waits in a file, and after which a part of it ends.
PART = 1 << 20
SPACES = re.compile(r"[ \t\r\n]*")


def _body(resp) -> bytes | IO[bytes]:
    """All of a response; a long one as a temporary file."""
    held = tempfile.SpooledTemporaryFile(max_size=PART)
    shutil.copyfileobj(resp, held, PART)
    if getattr(resp, "length", None):
        raise IncompleteRead(b"", resp.length)
    long = held.tell() > PART
    held.seek(0)
    if long:
        return held
    with held:
        return held.read()


def _elements(body: IO[bytes]) -> Iterator[tuple[int, int]]:
    """Where each element of a JSON array begins and ends. A ValueError where ``body`` is anything else."""
    parse = json.JSONDecoder(strict=False).raw_decode
    skip = lambda at: SPACES.match(text, at).end()
    # In Latin-1 every byte is a character, so places in the text are places in the file.
    text, base, at, before = "", 0, 0, "["
    while before != "]":
        try:
            mark = skip(at)
            first = skip(mark + 1)
            end = parse(text, first)[1]
            after = skip(end)
            if text[mark] != before or text[after] not in ",]":
                raise ValueError("not a JSON array")
        except (ValueError, IndexError, RecursionError):
            # The element may go on behind what was read so far.
            more = body.read(max(PART, len(text) - at))
            if not more:
                raise ValueError("not a JSON array") from None
            text, base, at = text[at:] + more.decode("latin-1"), base + at, 0
            continue
        yield base + first, base + end
        at, before = after, text[after]
    if (text[at + 1:].encode("latin-1") + body.read()).strip(b" \t\r\n"):
        raise ValueError("more than a JSON array")


def parts_of(body: bytes | IO[bytes]) -> Iterator[bytes]:
    """A long JSON array as arrays of about ``PART`` bytes, whose elements are as received; any other
    body as it is."""
    if isinstance(body, bytes):
        yield body
        return
    with body:
        cuts: list[tuple[int, int]] = []
        try:
            for start, end in _elements(body):
                if cuts and end - cuts[-1][0] <= PART:
                    cuts[-1] = cuts[-1][0], end
                else:
                    cuts.append((start, end))
        except ValueError:
            body.seek(0)
            yield body.read()
            return
        for start, end in cuts:
            body.seek(start)
            yield b"[" + body.read(end - start) + b"]"


def whole(body: bytes | IO[bytes]) -> Iterator[bytes]:
    if isinstance(body, bytes):
        yield body
    else:
        with body:
            yield body.read()


def _get(url: str, headers: dict[str, str], timeout: float) -> tuple[int, bytes | IO[bytes]]:
    req = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return int(status), _body(resp)
    except urllib.error.HTTPError as e:
        return int(e.code), e.read() or b""
    except FileNotFoundError:
        return 404, b""
    except (urllib.error.URLError, TimeoutError, ConnectionError, HTTPException) as e:
        if isinstance(getattr(e, "reason", None), FileNotFoundError):
            return 404, b""
        return 599, str(e).encode("utf-8", errors="replace")


def fetch_one(url: str, headers: dict[str, str], timeout: float, retries: int,
              backoff: float) -> tuple[datetime, int, bytes | IO[bytes]]:
    status, body = 0, b""
    for attempt in range(retries + 1):
        status, body = _get(url, headers, timeout)
        if status not in RETRY_STATUSES or attempt == retries:
            break
        time.sleep(backoff * (2 ** attempt))
    return datetime.now(timezone.utc), status, body


def fetch(requests: DataFrame, base_url: str, headers: dict[str, str] | None = None,
          threads: int = 4, timeout: float = 30.0, retries: int = 3, backoff: float = 0.5,
          partitions: int | None = None, in_parts: bool = False) -> DataFrame:
    """Fetch ``base_url + path`` for every request row; returns the request columns plus
    ``response_id`` (stable hash of path and fetch time), ``fetched_at``, ``status``, ``body``
    and ``part``: with ``in_parts``, a long array is several rows, numbered from 0, whose ids differ.
    """
    headers = dict(headers or {})
    base = base_url.rstrip("/") + "/"
    req_cols = requests.columns
    request_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in requests.schema.fields)
    out_schema = f"{request_ddl}, {RESPONSE_DDL}, part INT"
    pieces = parts_of if in_parts else whole

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for batch in (b.slice(i, HELD) for b in batches for i in range(0, b.num_rows, HELD)):
                paths = batch.column("path").to_pylist()
                answers = list(pool.map(
                    lambda p: fetch_one(base + p.lstrip("/"), headers, timeout, retries, backoff),
                    paths))
                rows = ((i, at, status, piece, part) for i, (at, status, body) in enumerate(answers)
                        for part, piece in enumerate(pieces(body)))
                while some := list(islice(rows, HELD)):
                    request, *found = zip(*some)
                    cols = batch.select(req_cols).take(pa.array(request)).columns
                    kinds = pa.timestamp("us", tz="UTC"), pa.int32(), pa.binary(), pa.int32()
                    cols += [pa.array(x, kind) for x, kind in zip(found, kinds)]
                    yield pa.RecordBatch.from_arrays(cols, names=req_cols + ["fetched_at", "status", "body", "part"])

    # The task function uses this module's helpers; ship them with the function, so
    # executors need no installed copy of the library.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spread = requests.repartition(partitions) if partitions else requests
    landed = spread.mapInArrow(run, out_schema)
    return landed.withColumn("response_id", F.xxhash64("path", "fetched_at", F.nullif("part", F.lit(0))))


def season_requests(years: DataFrame) -> DataFrame:
    """Event-list requests, one per season in ``years`` (a ``year`` column)."""
    return years.select(F.lit("events").alias("endpoint"),
                        F.concat(F.lit("events/"), F.col("year").cast("string")).alias("path"),
                        F.col("year").cast("int").alias("year"),
                        F.lit(None).cast("string").alias("event_key"),
                        F.lit(None).cast("int").alias("page"))


def event_requests(event_feed: DataFrame) -> DataFrame:
    """Per-event match and award requests for every event the landed event lists name."""
    ev = (flatten_events(event_feed).where(F.col("key").isNotNull())
          .select("snapshot_id", "year", F.col("key").alias("event_key")).distinct())
    endpoints = F.explode(F.array(F.lit("matches"), F.lit("awards"))).alias("endpoint")
    return ev.select("snapshot_id", "year", "event_key", endpoints).select(
        "snapshot_id", "year", "event_key", "endpoint",
        F.concat(F.lit("event/"), F.col("event_key"), F.lit("/"), F.col("endpoint")).alias("path"))


def team_page_requests(pages: DataFrame) -> DataFrame:
    """Team-list requests, one per ``page`` of ``pages`` (a ``page`` column)."""
    return pages.select(F.lit("teams").alias("endpoint"),
                        F.concat(F.lit("teams/"), F.col("page").cast("string")).alias("path"),
                        F.lit(None).cast("int").alias("year"),
                        F.lit(None).cast("string").alias("event_key"),
                        F.col("page").cast("int").alias("page"))
