"""URL parsing, rules and shrunken host shares."""

from __future__ import annotations

from admart.llm.host_reputation import Rule, host_reputation, judge_urls

RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]
NONE = "host string, bad boolean"


def judge(spark, urls, outcomes=()):
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    out = judge_urls(pages, spark.createDataFrame(list(outcomes), NONE), RULES).collect()
    return [(r.host, r.path, r.rule, r.verdict) for r in sorted(out, key=lambda r: r.page_id)]


def test_parsing_and_rules(spark):
    assert judge(spark, ["http://A.Example.NET/en/1?x#y", "http://example.net/de/1", "https://badexample.com/de/1",
                         "x://m.example.com/de/?q", "http://org/fr/", "http://a.net", None, "no scheme/de/", "a://b://c/d",
                         "http://é.ORG?/fr/", "line\nfeed://net/#"]) == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de/1", "net/", "block"),
        ("badexample.com", "/de/1", None, "allow"), ("m.example.com", "/de/", "example.com/de/", "block"),
        ("org", "/fr/", "org/fr/", "allow"), ("a.net", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("b:", "//c/d", None, "allow"), ("é.org", "", None, "allow"), ("net", "/", "net/", "block")]


def test_shares_shrink(spark):
    outcomes = [("bad.spam.com", True)] * 60 + [("new.spam.com", True)] + [("more.spam.com", True)] * 40 \
        + [("good.fine.com", False)] * 80 + [("odd.fine.com", True)] + [("x.fine.com", False)] * 60 + [(None, True), ("y.com", None)]
    share = {r.host: r.bad_share for r in host_reputation(spark.createDataFrame(outcomes, NONE)).collect()}
    assert set(share) == {h for h, bad in outcomes if h and bad is not None}
    assert share["bad.spam.com"] > 0.9 > 0.5 > share["good.fine.com"]
    assert share["new.spam.com"] > share["odd.fine.com"]  # one page each, but the domains differ
    verdicts = judge(spark, ["http://bad.spam.com/", "http://odd.fine.com/", "http://unknown.com/"], outcomes)
    assert [v[3] for v in verdicts] == ["block", "allow", "allow"]


def test_no_pages(spark):
    assert judge(spark, []) == []


def test_posterior_by_hand(spark):
    """Each level's share is (bad + share above * strength) / (pages + strength), worked out here in plain Python."""
    counts = {("a.x.com", "x.com", "com"): (40, 30), ("b.x.com", "x.com", "com"): (2, 0), ("c.y.com", "y.com", "com"): (50, 5),
              ("d.y.com", "y.com", "com"): (9, 2), ("e.z.org", "z.org", "org"): (30, 1), ("f.w.org", "w.org", "org"): (12, 0)}
    outcomes = [(host[0], k < bad) for host, (n, bad) in counts.items() for k in range(n)]

    def level(k):
        groups = {}
        for host, (n, bad) in counts.items():
            a, b = groups.get(host[k], (0, 0))
            groups[host[k]] = (a + n, b + bad)
        return groups

    def strength(groups, mean):
        several = [(n, bad) for n, bad in groups.values() if n > 1]
        if len(several) < 2:
            return 10.0
        n = sum(a for a, _ in several)
        spread = sum(a * (b / a - mean) ** 2 for a, b in several)
        between = (spread - (len(several) - 1) * mean * (1 - mean)) / (n - sum(a * a for a, _ in several) / n)
        return min(max(mean * (1 - mean) / between - 1, 1.0), 1000.0) if between > 0 else 1000.0

    pages, bad = (sum(c[k] for c in counts.values()) for k in (0, 1))
    mean = (bad + 1) / (pages + 2)
    got = {r.host: r for r in host_reputation(spark.createDataFrame(outcomes, NONE)).collect()}
    for host, (n, b) in counts.items():
        share = mean
        for k in (2, 1, 0):
            a, own = level(k)[host[k]]
            weight = strength(level(k), mean)
            share = (own + share * weight) / (a + weight)
        assert got[host[0]].pages == n and abs(got[host[0]].bad_share - share) < 1e-9
        deviation = (share * (1 - share) / (n + strength(level(0), mean) + 1)) ** 0.5
        assert abs(got[host[0]].bad_at_least - max(share - 1.64 * deviation, 0)) < 1e-9


def test_repeated_pages_get_the_same_verdict(spark):
    assert judge(spark, ["http://a.info/x"] * 3, [("a.info", True)] * 90) == [("a.info", "/x", None, "block")] * 3
