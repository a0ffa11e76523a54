"""Plain-Python versions of the landed-response rules, row by row, for checking the Spark
plans on small tables."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq

SURROGATE = re.compile("[\ud800-\udfff]")


def clean(v):
    if isinstance(v, str):
        return SURROGATE.sub("?", v)
    if isinstance(v, list):
        return [clean(x) for x in v]
    if isinstance(v, dict):
        return {k: clean(x) for k, x in v.items()}
    return v


def rows(sf, table):
    return pq.read_table(Path(sf) / f"{table}.parquet").to_pylist()


def parse(row):
    if row["status"] != 200:
        return None
    try:
        v = json.loads(row["body"].decode("utf-8", errors="replace"))
    except ValueError:
        return None
    return v if isinstance(v, list) else None


def chosen(sf, table, keys):
    best = {}
    for r in rows(sf, table):
        arr = parse(r)
        if arr is None:
            continue
        k = tuple(r[c] for c in keys)
        rank = (r["fetched_at"], r["response_id"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r, arr)
    return [(r, arr) for _, r, arr in best.values()]


def typed_int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31 else None


def typed_long(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def typed_str(v):
    if v is None:
        return None
    if isinstance(v, str):
        return clean(v)
    return json.dumps(v, separators=(",", ":"))


def get(obj, *path):
    for p in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(p)
    return obj


def flatten_events(sf):
    out = []
    for r, arr in chosen(sf, "event_feed", ["snapshot_id", "chunk"]):
        for e in arr:
            out.append((r["snapshot_id"], typed_str(get(e, "key")), typed_str(get(e, "name")),
                        typed_str(get(e, "event_code")), typed_int(get(e, "event_type")),
                        typed_str(get(e, "city")), typed_str(get(e, "state_prov")),
                        typed_str(get(e, "country")), typed_str(get(e, "start_date")),
                        typed_str(get(e, "end_date")), r["year"],
                        typed_str(get(e, "district", "display_name"))))
    return out


def _teams(v):
    return None if not isinstance(v, list) else [typed_str(x) for x in v]


def flatten_matches(sf):
    out = []
    for r, arr in chosen(sf, "match_feed", ["snapshot_id", "event_key"]):
        for e in arr:
            t = typed_long(get(e, "time"))
            out.append((r["snapshot_id"], typed_str(get(e, "key")), typed_str(get(e, "event_key")),
                        r["year"], typed_str(get(e, "comp_level")), typed_int(get(e, "match_number")),
                        _teams(get(e, "alliances", "red", "team_keys")),
                        _teams(get(e, "alliances", "blue", "team_keys")),
                        typed_int(get(e, "alliances", "red", "score")),
                        typed_int(get(e, "alliances", "blue", "score")),
                        t if t is not None and t >= 0 else None))
    return out


def extract_breakdowns(sf):
    out = []
    for r, arr in chosen(sf, "match_feed", ["snapshot_id", "event_key"]):
        for e in arr:
            sb = get(e, "score_breakdown")
            out.append((r["snapshot_id"], typed_str(get(e, "key")), r["year"],
                        clean(sb) if isinstance(sb, dict) and sb else None))
    return out


def explode_awards(sf):
    out = []
    for r, arr in chosen(sf, "award_feed", ["snapshot_id", "event_key"]):
        for a in arr:
            for rec in get(a, "recipient_list") or []:
                out.append((r["snapshot_id"], r["event_key"], r["year"], typed_int(get(a, "award_type")),
                            typed_str(get(a, "name")), typed_str(get(rec, "team_key")),
                            typed_str(get(rec, "awardee"))))
    return out


def flatten_teams(sf):
    out = []
    for r, arr in chosen(sf, "team_pages", ["crawl_id", "page"]):
        for e in arr:
            out.append((r["crawl_id"], r["page"], typed_str(get(e, "key")), typed_int(get(e, "team_number")),
                        typed_str(get(e, "nickname")), typed_str(get(e, "city")),
                        typed_str(get(e, "state_prov")), typed_str(get(e, "country")),
                        typed_long(get(e, "rookie_year"))))
    return out


REQUIRED = {
    "event_feed": [["key"], ["name"], ["event_code"], ["event_type"]],
    "match_feed": [["key"], ["event_key"], ["comp_level"], ["match_number"],
                   ["alliances", "red", "team_keys"], ["alliances", "red", "score"],
                   ["alliances", "blue", "team_keys"], ["alliances", "blue", "score"]],
    "award_feed": [["award_type"], ["name"]],
    "team_pages": [["key"], ["team_number"]],
}


def _present(e, path):
    for p in path:
        if not isinstance(e, dict) or p not in e:
            return False
        e = e[p]
    return True


def quarantine(sf):
    out = set()
    for table in REQUIRED:
        for r in rows(sf, table):
            if r["status"] != 200:
                reason = "status"
            else:
                arr = parse(r)
                if arr is None:
                    reason = "not_json_array"
                elif any(not all(_present(e, p) for p in REQUIRED[table]) for e in arr):
                    reason = "missing_field"
                else:
                    continue
            out.add((table, r["response_id"], r["status"], reason))
    return sorted(out)


def usable_requests(sf, table):
    return {(r["snapshot_id"], r["event_key"]) for r in rows(sf, table) if parse(r) is not None}


def snapshot_selection(sf):
    listed = {}
    for e in flatten_events(sf):
        if e[1] is not None:
            listed.setdefault(e[0], set()).add(e[1])
    chunk_ok, years = {}, {}
    for r in rows(sf, "event_feed"):
        years[r["snapshot_id"]] = r["year"]
        k = (r["snapshot_id"], r["chunk"])
        chunk_ok[k] = chunk_ok.get(k, False) or parse(r) is not None
    m, a = usable_requests(sf, "match_feed"), usable_requests(sf, "award_feed")
    complete = {}
    for s in years:
        ok = all(v for (s2, _), v in chunk_ok.items() if s2 == s)
        ok = ok and all((s, k) in m and (s, k) in a for k in listed.get(s, ()))
        complete[s] = ok
    out = []
    for y in set(years.values()):
        snaps = [s for s in years if years[s] == y]
        done = [s for s in snaps if complete[s]]
        out.append((y, len(snaps), len(done), max(done) if done else None))
    return out


def paged_scan(sf):
    pages = {}
    for r, arr in chosen(sf, "team_pages", ["crawl_id", "page"]):
        pages[(r["crawl_id"], r["page"])] = len(arr)
    out = []
    for crawl in {c for c, _ in pages}:
        p = 0
        while pages.get((crawl, p), 0) > 0:
            out.append((crawl, p, pages[(crawl, p)]))
            p += 1
    return out
