"""URL verdicts: rules, URL parts, and the character models against a plain computation."""

import collections
import math

import pytest

from barlytics.llm import url_filter

URLS = [
    ("http://a.Example.org/es/1?x", "a.example.org", "/es/1", "example.org/es/", "block"),
    ("https://example.org/en/12#t", "example.org", "/en/12", "example.org/en/1", "block"),
    ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://my-example.org/es/1", "my-example.org", "/es/1", "org/", "allow"),
    ("http://x.com/fr/a://b", "x.com", "/fr/a://b", "com/fr/", "allow"),
    ("http://x.com/de/9", "x.com", "/de/9", "com/de/", "block"),
    ("http://x.org", "x.org", "", None, None),
    ("http://x.net?a/b", "x.net", "", None, None),
    ("http:///p\nq#", "", "/p\nq", None, None),
    ("no scheme", "", "", None, "block"),
    ("", "", "", None, "block"),
    (None, "", "", None, "block"),
]


def frame(spark, urls):
    return spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")


def test_rules_and_parts(spark):
    rows = {r.page_id: r for r in url_filter.judge_urls(spark, frame(spark, [u[0] for u in URLS] + [URLS[0][0]])).collect()}
    assert len(rows) == len(URLS) + 1
    for i, (_, host, path, rule, verdict) in enumerate(URLS):
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert rows[i].verdict == verdict or verdict is None and rows[i].verdict in ("allow", "block")


def test_scores_equal_a_plain_model(spark):
    urls = ["http://a.org/abc", "http://b.org/abd", "http://a.com/de/x1", "http://c.com/de/x2", "http://q.net/abcx1"]
    order = url_filter.ORDER
    counts = {v: collections.Counter() for v in ("allow", "block")}
    for u, v in zip(urls, ["allow", "allow", "block", "block"]):
        s = "\x02" * order + u[7:] + "\x03"
        counts[v].update(s[i - k : i + 1] for i in range(order, len(s)) for k in range(order + 1))

    def chance(v, gram):
        below = chance(v, gram[1:]) if len(gram) > 1 else 1 / url_filter.ALPHABET
        follow = [n for g, n in counts[v].items() if len(g) == len(gram) and g[:-1] == gram[:-1]]
        return (counts[v][gram] + len(follow) * below) / (sum(follow) + len(follow)) if follow else below

    got = {r.page_id: r.score for r in url_filter.judge_urls(spark, frame(spark, urls)).collect()}
    for i, u in enumerate(urls):
        s = "\x02" * order + u[7:] + "\x03"
        want = [math.log(chance("allow", s[j - order : j + 1]) / chance("block", s[j - order : j + 1])) for j in range(order, len(s))]
        assert got[i] == pytest.approx(sum(want) / len(want))


def test_no_pages(spark):
    empty = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.judge_urls(spark, empty).collect() == []
