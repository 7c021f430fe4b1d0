"""URL rules, own and through aliases."""

from __future__ import annotations

import pytest

from tollgate.llm.url_rules import Rule, declared_links, judge_urls

RULES = [Rule("block", "net", ""), Rule("allow", "example.net", "en/"), Rule("block", "example.com", "de/"), Rule("allow", "org", "fr/")]


def plain(url):
    if not url or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
    host, slash, path = rest.partition("/")
    host, path = host.lower(), slash + path
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith("/" + r.path)]
    return host, path, max(fits, key=lambda r: len(r.name), default=None)


URLS = ["https://a.example.net/en/1", "http://EXAMPLE.net/de/1?x=/en/", "https://example.net", "http://net/", "https://a.com/#/de/",
        "https://b.example.com/de/", "http://myexample.com/de/1", "https://x.org/fr/2", "https://x.org/en/2", "no url", "", None,
        "x://y://z/a", "http://h?q=1", "http://alias.com/1", "http://alias.com/2", "http://alias.com/3", "http://alias.com/4"]


def test_own_rules(spark):
    pages = spark.createDataFrame([(i, u, 0) for i, u in enumerate(URLS)] + [(3, URLS[3], 0)], "page_id int, url string, node int")
    got = judge_urls(pages, spark.createDataFrame([], "url string, target string"), RULES).collect()
    assert len(got) == len(URLS) + 1
    for r in got:
        host, path, rule = plain(URLS[r.page_id])
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule and rule.name, rule.verdict if rule else "allow")


def test_aliases(spark):
    """Made-up links: page 14 leads to a blocked page, 15 to 14, 16 to a blocked and an allowed one."""
    blocked, allowed = URLS[5], URLS[7]
    links = [(URLS[14], blocked), (URLS[15], URLS[14]), ("http://alias.com/3", "http://outside.net/x"), (URLS[16], allowed), (None, URLS[17])]
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id int, url string")
    got = {r.page_id: (r.verdict, r.alias_rule) for r in judge_urls(pages, spark.createDataFrame(links, "a string, b string"), RULES).collect()}
    assert got[14] == got[15] == ("block", "example.com/de/")
    assert got[16] == ("allow", "org/fr/") and got[17] == ("allow", None) and got[5] == ("block", None)


@pytest.mark.parametrize("html, target", [
    ('<link rel="canonical" href="http://a/1">', "http://a/1"), ("<LINK href='http://a/2' rel='canonical'/>", "http://a/2"),
    ('<meta http-equiv="refresh" content="0; url=http://a/3">', "http://a/3"), ('<link rel="icon" href="x">', None), ("", None), (None, None)])
def test_declared_links(spark, html, target):
    got = declared_links(spark.createDataFrame([("u", html), (None, html)], "url string, html string")).collect()
    assert [tuple(r) for r in got] == ([("u", target)] if target else [])
