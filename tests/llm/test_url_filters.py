from __future__ import annotations

import random
import re

from dealscope.llm import url_filters

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
PAGES = "page_id long, url string, html string, rule string"


def parts(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.match(r"[^?#]*", rest[len(host) :])[0]


def rule_of(host: str, path: str) -> tuple[str | None, str | None]:
    fitting = [(h + p, a) for h, p, a in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fitting, key=lambda r: len(r[0]), default=(None, None))


def canonical(url: str) -> str:
    return f'<head><LINK href="{url}" rel="canonical"></head>'


def test_rules_and_hosts_equal_brute_force(spark):
    rng = random.Random(12)
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "badexample.com", "x.net", "net", "com", "org", "a..net", "", "ÄB.net"]
    paths = ["", "/", "/en/", "/en", "/en/a?b=/es/", "/es/x#y", "/ES/", "?q", "#f", "/fr/ \n x", "/a://b"]
    urls = [f"{rng.choice(['http', 'https', ''])}://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme", "//x.net/es/"]
    pages = spark.createDataFrame([(i, u, None, "own") for i, u in enumerate(urls)], PAGES)
    found = url_filters.url_verdicts(pages, spark.createDataFrame(RULES, "host string, path string, action string"), url_filters.page_links(pages)).collect()
    assert len(found) == len(urls)
    for r in found:
        host, path = parts(urls[r.page_id])
        rule, action = rule_of(host, path)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, action or "allow")


def test_verdicts_pass_along_aliases(spark):
    chain = [f"https://s{i}.org/p" for i in range(30)]
    rows = [(i, u, canonical(chain[i + 1]) if i < 29 else canonical("http://x.net/es/1"), "") for i, u in enumerate(chain)]
    rows += [
        (100, "http://x.net/es/1", None, ""),
        (101, "http://both.org/", canonical("http://y.net/es/2"), ""),
        (102, "http://y.net/es/2", '<meta http-equiv="refresh" content="0; url=http://good.com/">', ""),
        (103, "http://rel.net/x", canonical("/fr/1"), ""), (103, "http://rel.net/x", canonical("/fr/1"), ""),
        (104, None, canonical("http://x.net/es/1"), ""), (105, "http://alone.org/", None, ""),
    ]
    pages = spark.createDataFrame(rows, PAGES)
    verdicts = url_filters.url_verdicts(pages, spark.createDataFrame(RULES, "host string, path string, action string"), url_filters.page_links(pages))
    found = sorted((r.page_id, r.verdict) for r in verdicts.collect())
    blocked = {*range(30), 100, 102, 103}
    assert found == [(r[0], "block" if r[0] in blocked else "allow") for r in rows]


def test_links_are_decoded_and_resolved(spark):
    page = "http://a.org/b/c?d=1#e"
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    expected = {
        canonical("//x.net/es/"): "http://x.net/es/", canonical("/"): "http://a.org/", canonical("f"): "http://a.org/b/f",
        canonical("../g/./h?i=../j"): "http://a.org/g/h?i=../j", canonical("?k"): "http://a.org/b/c?k",
        canonical("http://x.net/?l=1&amp;m=2&#38;n=&#x2F;&amp;lt;"): "http://x.net/?l=1&m=2&n=/&lt;",
        refresh.format("http://x.net/?l=1&amp;m=2"): "http://x.net/?l=1&m=2", refresh.format("'o'"): "http://a.org/b/o",
        '<meta http-equiv="refresh" content="5">': None,
    }
    pages = spark.createDataFrame([(i, f"{page}{i}", html, "") for i, html in enumerate(expected)], PAGES)
    found = {r.source: r.target for r in url_filters.page_links(pages).collect()}
    assert found == {f"{page}{i}": target for i, target in enumerate(expected.values()) if target}


def test_empty_tables(spark):
    pages = spark.createDataFrame([], PAGES)
    rules = spark.createDataFrame([], "host string, path string, action string")
    assert url_filters.url_verdicts(pages, rules, url_filters.page_links(pages)).count() == 0
