import random
from datetime import datetime, timedelta

from costweave.llm import revisits

SCHEMA = ("record_id long, kind string, url string, at timestamp, status int, headers array<struct<name string, value string>>, "
          "payload string, response_id string, outcome string")
START = datetime(2024, 1, 1)


def test_canonical_urls(spark):
    urls = {"HTTP://WWW.A.org:80": "a.org/", "https://u@a.org/B?z=1&utm_source=x&a=2#f": "a.org/B?a=2&z=1", "a.org/?": "a.org/", None: None}
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    assert [r[0] for r in df.select(revisits.canonical_url(df.u)).collect()] == list(urls.values())


def test_matches_are_the_latest_earlier_responses(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["response", "revisit", "revisit"]), rng.choice(["http://a.org/x", "http://a.org/x", "http://b.org"]),
             START + timedelta(minutes=rng.randrange(5000)), rng.choice([200, 200, 404]), None, f"p{i}", None, None) for i in range(300)]
    found = {r.record_id: r.response_id for r in revisits.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = {}
    for own in rows:
        if own[1] == "revisit":
            earlier = [(r[3], r[0]) for r in rows if r[1] == "response" and r[4] == 200 and r[2] == own[2] and r[3] < own[3]]
            expected[own[0]] = max(earlier)[1] if earlier else None
    assert found == expected


def test_validators_and_headers(spark):
    url, later = "http://a.org/", START + timedelta(days=3)
    stored = [("ETag", 'W/"1"'), ("Content-Length", "9"), ("Date", "old"), ("X", "kept")]
    rows = [(1, "response", url, START, 200, stored, "body", "c", None), (1, "response", url, START, 200, stored, "body", "c", None),
            (2, "revisit", url, later, 304, [("etag", '"1"'), ("content-length", "0"), ("date", "new")], None, None, None),
            (3, "revisit", url, later, 304, [("ETag", '"2"')], None, None, None), (4, "revisit", url, later, 304, None, None, None, None),
            (5, "revisit", url, START, 304, None, None, None, None), (6, "revisit", None, later, 304, None, None, None, None),
            (7, "revisit", url, None, 304, None, None, None, None), (None, None, None, None, None, None, None, None, None)]
    found = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: r.outcome for k, r in found.items()} == {2: "resolved", 3: "changed", 4: "unverified", 5: "missing", 6: "missing",
                                                         7: "missing"}
    assert {h.name: h.value for h in found[2].headers} == {"Content-Length": "9", "X": "kept", "etag": '"1"', "date": "new"}
    assert (found[2].payload, found[2].status, found[3].payload, found[4].payload) == ("body", 200, None, "body")
    assert revisits.resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
