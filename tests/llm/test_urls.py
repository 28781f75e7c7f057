import re

from cdcflow.llm import urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("a.example.org", "/e", "allow"), ("com", "/de/", "block"), (None, "/", "block")]
URLS = [None, "", "no scheme", "http://", "http://ORG/", "https://www.Example.org/es/x?y#z", "ftp://a.example.org/es/", "http://example.org/en/12", "http://example.org/en/2", "http://notexample.org/es/", "http://x.com/de/", "http://com/de/", "http://x.com?/de/", "http://x.com#a://org/", "http://org", "x://y://org/", "http://é.org/\n/1", "http://a..org/", "http://example.org/en/12"]


def expected(url):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits, default=(0, 0, None, "allow"))[2:])


def test_longest_rule_decides(spark):
    pages = spark.createDataFrame([(k, url, "old") for k, url in enumerate(URLS)], "page_id bigint, url string, rule string")
    judged = urls.judge(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"))
    rows = judged.orderBy("page_id").select("host", "path", "rule", "verdict").collect()
    assert [tuple(row) for row in rows] == [expected(url) for url in URLS]


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x")], "page_id bigint, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert [tuple(r)[2:] for r in urls.judge(pages, none, "block").collect()] == [("a.org", "/x", None, "block")]
    assert urls.judge(pages.limit(0), none).count() == 0
