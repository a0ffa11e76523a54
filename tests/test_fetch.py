import json
from io import BytesIO
from scorebook.plans.feeds import fetch_plan
from scorebook.sources import fetch


def test_fetch_from_file_mirror(spark, tmp_path):
    (tmp_path / "teams").mkdir()
    (tmp_path / "teams" / "0").write_bytes(b'[{"key": "frc1"}]')
    reqs = fetch.team_page_requests(spark.range(2).selectExpr("cast(id as int) as page"))
    got = {r["page"]: (r["status"], bytes(r["body"])) for r in
           fetch.fetch(reqs, "file://" + str(tmp_path), partitions=2).collect()}
    assert got == {0: (200, b'[{"key": "frc1"}]'), 1: (404, b"")}


def test_retries_then_lands_last_answer(monkeypatch):
    answers = iter([(503, b"busy"), (429, b"slow down"), (200, b"[]")])
    monkeypatch.setattr(fetch, "_get", lambda url, headers, timeout: next(answers))
    _, status, body = fetch.fetch_one("http://example.invalid/x", {}, 1.0, retries=3, backoff=0.0)
    assert (status, body) == (200, b"[]")
    answers = iter([(500, b"e1"), (500, b"e2")])
    monkeypatch.setattr(fetch, "_get", lambda url, headers, timeout: next(answers))
    _, status, body = fetch.fetch_one("http://example.invalid/x", {}, 1.0, retries=1, backoff=0.0)
    assert (status, body) == (500, b"e2")


def test_long_array_leaves_in_parts_cut_between_elements(monkeypatch):
    monkeypatch.setattr(fetch, "PART", 16)
    body = b' [ {"a": "],[\xff"} ,12345678901234567890, "x\\"]" ,[1, [2]],null\n] '
    parts = list(fetch.parts_of(BytesIO(body)))
    assert parts == [b'[{"a": "],[\xff"}]', b"[12345678901234567890]", b'["x\\"]" ,[1, [2]]]', b"[null]"]
    for other in (b"<html>" * 9, b"[1, 2" * 9, b'[{"a": 1}] and more than that', b"[1,,2]" + b" " * 40):
        assert list(fetch.parts_of(BytesIO(other))) == [other]
