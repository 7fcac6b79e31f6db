"""Url rules and archive revisits, against plain versions. All urls are made up."""

import datetime as dt
import random
import re
from urllib.parse import urlsplit

import pytest

from touchline.llm.revisits import resolve_revisits
from touchline.llm.url_rules import judge_urls

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
LABELS = "page_id long, quality int, toxic int, host string"


def plain_rule(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = []
    for rule, verdict in RULES:
        own_host, _, own_path = rule.partition("/")
        if f".{host}".endswith(f".{own_host}") and path.startswith(f"/{own_path}"):
            fits.append((len(rule), rule, verdict))
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_given_rules(spark):
    urls = [
        "https://A.Example.NET/en/1?x=//y", "http://example.net", "x://net/", "http://planet/", "https://b.example.com/de/", "https://example.com/deutsch",
        "http://w.org/fr/2#a", "https://w.org?fr/", "no scheme", None, "", "a://b://example.net/en/", "HTTP://ÄB.org/FR/", "http://x.net\n/en/", "://net/x",
    ]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)] + [(None, urls[0], None)] * 2, "page_id long, url string, verdict string")
    out = judge_urls(pages, spark.createDataFrame([], LABELS), RULES)
    rows = {r.page_id: r for r in out.collect()}
    assert out.count() == len(urls) + 2
    for i, url in enumerate(urls):
        host, path, rule, verdict = plain_rule(url)
        assert (rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) == (host, path, rule, verdict or "allow"), url
    assert judge_urls(pages.limit(0), spark.createDataFrame([], LABELS), RULES).count() == 0


def test_mined_rules_block_what_goes_with_bad_labels(spark):
    draw, pages, labels = random.Random(1), [], []
    for i in range(1500):
        host, word = draw.choice(["bets", "shop", "news", "wiki"]), draw.choice(["casino", "bonus", "garden", "music"])
        bad = draw.random() < (0.95 if (host, word) == ("shop", "bonus") or host == "bets" else 0.05)
        pages.append((i, f"https://{host}.example.com/{word}/{i}"))
        if i % 3:
            labels.append((i, int(not bad), draw.choice([None, 0]), None))
    labels.append((5000, 0, None, None))
    table = spark.createDataFrame(pages, "page_id long, url string")
    out = {r.page_id: r for r in judge_urls(table, spark.createDataFrame(labels, LABELS), []).collect()}
    for i, url in pages:
        assert out[i].verdict == ("block" if "//bets" in url or "//shop" in url and "/bonus/" in url else "allow")
    assert {r.mined_rule for r in out.values()} == {None, "host2=bets", "host2=shop path=bonus"}


ARCHIVE = "record_id long, type string, url string, date timestamp, headers string, digest string, response string"


def at(second):
    return dt.datetime(2024, 1, 1) + dt.timedelta(seconds=second)


def test_headers_are_merged_and_validators_checked(spark):
    stored = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nETag: \"a\"\r\nCache-Control: old,\r\n  folded\r\nServer: s\r\nContent-Length: 9"
    brought = "HTTP/1.1 304 Not Modified\r\netag: W/\"a\"\r\ncache-control: new\r\nContent-Length: 0\r\nX-New: 1"
    rows = [
        (1, "response", "http://a.example/x", at(0), stored, "d1", None),
        (2, "revisit", "HTTP://A.example:80/x#part", at(5), brought, None, None),
        (3, "revisit", "http://a.example/x", at(6), brought.replace('"a"', '"b"'), "d1", None),
        (4, "revisit", "http://a.example/x", at(-1), brought, None, None),
        (5, "revisit", "http://a.example/x", at(7), None, "d2", None),
        (6, "revisit", "http://a.example/x", at(8), None, None, None),
        (7, "revisit", None, None, None, None, None),
        (8, "response", "http://a.example/x", at(4), stored.replace("200 OK", "206 Partial"), None, None),
        (9, None, "http://a.example/x", at(4), stored, None, None),
    ]
    table = spark.createDataFrame(rows, ARCHIVE)
    out = {r.record_id: r for r in resolve_revisits(table).collect()}
    assert {i: (r.outcome, r.checked_by, r.response_id) for i, r in out.items()} == {
        2: ("resolved", "etag", 1), 3: ("changed", "etag", 1), 4: ("missing", None, None),
        5: ("changed", "digest", 1), 6: ("resolved", None, 1), 7: ("missing", None, None),
    }
    assert out[2].headers.split("\r\n") == [
        "HTTP/1.1 200 OK", "Content-Type: text/html", "Server: s", "Content-Length: 9", 'etag: W/"a"', "cache-control: new", "X-New: 1",
    ]
    assert out[3].headers is None and resolve_revisits(table.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_latest_response_equals_a_search(spark, seed):
    draw = random.Random(seed)
    rows = []
    for i in range(600):  # one url has most of the records, with many at one time
        url = draw.choice(["http://hot.example/"] * 5 + ["http://b.example/", "http://c.example/?q"])
        kind = "response" if draw.random() < (0.02, 0.3, 0.9)[seed] else "revisit"
        rows.append((i, kind, url, at(draw.randrange(90)), "HTTP/1.1 200 OK" if kind == "response" else None, None, None))
    table = spark.createDataFrame(rows, ARCHIVE).repartition(7)
    out = {r.record_id: r.response_id for r in resolve_revisits(table).collect()}
    for i, kind, url, date, *_ in rows:
        if kind == "revisit":
            before = [(r[3], r[0]) for r in rows if r[1] == "response" and urlsplit(r[2]) == urlsplit(url) and r[3] <= date]
            assert out[i] == (max(before)[1] if before else None)


