"""Addresses, rules and the spread of trust over links, against plain versions."""

from __future__ import annotations

import re
from collections import defaultdict

from cabflow.llm.url_filter import RULES, host_links, judge_pages, spread

PAGES = "page_id long, url string, html string"


def plain_rule(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = []
    for verdict, rule in rules:
        domain, _, start = rule.partition("/")
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return host, path, max(fits)[1:] if fits else (None, None)


def test_rules_and_parts_of_addresses(spark):
    urls = [
        "http://Blog.Example.ORG/en/1?x", "https://example.org/en/2#top", "https://myexample.org/es/3", "http://a.com/fr/", "http://a.com/de/x://b",
        "http://com/de/", "http://x.net", "http://x.org", "http://x.org?/es/", "http://ÄB.org/\nx", "no scheme/fr/", "://", "", None,
        "http://a.example.org./es/", "x" * 100_000, "http://" + "a." * 50_000 + "com/fr/", "http://example.org/es/" + "p" * 100_000,
    ]
    got = {r.page_id: r for r in judge_pages(spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], PAGES), RULES).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path, (rule, verdict) = plain_rule(url, RULES)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == (verdict or got[i].verdict)


def test_company_decides_without_a_rule(spark):
    link = '<a class=x href="https://{}/p">'
    pages = [
        (1, "http://good.org/a", link.format("friend.net")),
        (2, "http://friend.net/b", "<A HREF = '//Second.net/'> <a href=/local> <a href=\"https://friend.net/self\">"),
        (3, "http://second.net/", None),
        (4, "http://farm.net/", link.format("bad.com") * 3),
        (5, "http://ring.net/", link.format("farm.net")),
        (6, "http://bad.com/", link.format("third.net")),
        (7, "http://third.net/", ""),
        (8, None, link.format("bad.com")),
        (9, "http://bad.com/", None),
        (9, "http://bad.com/", None),
    ]
    frame = spark.createDataFrame(pages, PAGES)
    links = {(r.src, r.dst): r.n_pages for r in host_links(frame).collect()}
    assert links == {("good.org", "friend.net"): 1, ("friend.net", "second.net"): 1, ("farm.net", "bad.com"): 1, ("ring.net", "farm.net"): 1, ("bad.com", "third.net"): 1}
    got = judge_pages(frame, [("allow", "org/"), ("block", "bad.com/")]).collect()
    assert sorted((r.page_id, r.verdict) for r in got) == [
        (1, "allow"), (2, "allow"), (3, "allow"), (4, "block"), (5, "block"), (6, "block"), (7, "allow"), (8, "allow"), (9, "block"), (9, "block"),
    ]
    assert judge_pages(frame.where("false"), RULES).count() == 0
    assert {r.verdict for r in judge_pages(frame, []).collect()} == {"allow"}


def test_scores_equal_power_iteration(spark):
    edges = [("a", "b", 0.5), ("a", "c", 0.5), ("b", "c", 1.0), ("c", "a", 0.25), ("c", "d", 0.75), ("e", "a", 1.0)]
    seeds = {"a": 3.0, "e": 1.0}
    got = spread(
        spark.createDataFrame([("k", h, m) for h, m in seeds.items()], "kind string, host string, mass double"),
        spark.createDataFrame([("k", *e) for e in edges] + [("other", "a", "z", 1.0)], "kind string, src string, dst string, share double"),
        damping=0.75, rest=1e-6,
    )
    rank = dict(seeds)
    for _ in range(200):
        new = defaultdict(float, {h: 0.25 * m for h, m in seeds.items()})
        for src, dst, share in edges:
            new[dst] += 0.75 * share * rank.get(src, 0.0)
        rank = new
    found = {r.host: r.score for r in got.collect()}
    assert found.keys() == rank.keys() and all(abs(found[h] - rank[h]) < 1e-4 for h in rank)
