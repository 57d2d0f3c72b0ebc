"""Allow and block rules for addresses, against a plain loop over all rules."""

import random
import re

import pytest

from grantwise.llm import url_filter

RULES = [
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"), ("block", "com", "/de/"), ("block", "a.com", "/"), ("allow", "com", "/f/x"),
    ("allow", "net", "/"), ("block", "net", "/"), ("block", None, "/"), ("block", "Shop.Example", ""),
]
ODD = [
    None, "", "no scheme", "://", "http://", "http://org", "http://ORG/", "http://Example.ORG/ES/", "http://example.org/es/",
    "http://my-example.org/es/", "http://a.example.org/en/1837?x=/es/", "http://example.org?/es/", "http://x.com/de/#/fr/",
    "http://.com/de/", "http://com./de/", "http://com:80/de/", "a://b://com/de/", "http://a.com/f/x", "http://x.net/\n/",
    "https://sub.shop.example", "http://é.org/É", "http://org/" + "é/" * 50_000, "http://" + "a." * 20_000 + "org/",
]


def judged(url):
    """The verdict by trying every rule."""
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    fitting = []
    for action, rule_host, rule_path in RULES:
        name = (rule_host or "").lower()
        if rule_host and (host == name or host.endswith("." + name)) and path.startswith(rule_path):
            fitting.append((len(name + rule_path), len(name), name + rule_path, action))
    best = max(fitting, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


@pytest.mark.parametrize("broadcast", [url_filter.BROADCAST_RULES, 0])
def test_equals_trying_every_rule(spark, monkeypatch, broadcast):
    monkeypatch.setattr(url_filter, "BROADCAST_RULES", broadcast)
    draw = random.Random(3)
    urls = ODD + [
        f"http://{draw.choice(['', 'www.', 'm.'])}{draw.choice(['example', 'a', 'b'])}.{draw.choice(['org', 'com', 'net'])}"
        f"/{draw.choice(['en/1', 'en/2', 'es/', 'de/', 'fr/', 'f/x', ''])}{draw.choice(['', '?q', '#/de/'])}"
        for _ in range(400)
    ]
    rows = [(i if i % 50 else None, url, "x", "y") for i, url in enumerate(urls)] + [(1, urls[1], "x", "y")] * 30
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    rules = spark.createDataFrame(RULES * 2, "action string, host string, path string")
    got = [tuple(r) for r in url_filter.judge_urls(pages, rules).collect()]
    assert sorted(got, key=repr) == sorted(((r[0], *judged(r[1])) for r in rows), key=repr)


def test_without_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x?y"), (2, None)], "page_id long, url string")
    rules = spark.createDataFrame([], "action string, host string, path string")
    got = {tuple(r) for r in url_filter.judge_urls(pages, rules, otherwise="block").collect()}
    assert got == {(1, "a.org", "/x", None, "block"), (2, "", "", None, "block")}
    assert url_filter.judge_urls(pages.limit(0), rules).collect() == []
