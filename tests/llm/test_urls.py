"""Address rules and vocabulary on hand-worked cases (all addresses are made up)."""

from fairway.llm.urls import found_terms, judge_urls

CASES = [
    ("https://www.Example.org/es/5?x=/en/1", "www.example.org", "/es/5", "example.org/es/", "block"),
    ("http://example.org/en/12#top", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://casino.example.org/x", "casino.example.org", "/x", "org/", "allow"),
    ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
    ("http://a.com/de/cheap", "a.com", "/de/cheap", "com/de/", "block"),
    ("http://a.com/fr/casino", "a.com", "/fr/casino", "com/fr/", "allow"),
    ("http://a.com/en/casino", "a.com", "/en/casino", None, "block"),
    ("http://a.com/en/casinos", "a.com", "/en/casinos", None, "allow"),
    ("http://cheap-pills.net/", "cheap-pills.net", "/", None, "block"),
    ("http://cheap-cheap.net/", "cheap-cheap.net", "/", None, "allow"),
    ("http://a.org", "a.org", "", None, "allow"),
    ("http://a.org?next=http://b.com/de/", "a.org", "", None, "allow"),
    ("http://ÉA.com:80/De/\n/y", "Éa.com:80", "/De/\n/y", None, "allow"),
    ("a.org/en/1", "", "", None, "allow"),
    ("://", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_cases(spark):
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(CASES)], "page_id long, url string, host string")
    out = judge_urls(pages)
    assert out.columns == [*pages.columns, "judged"]
    got = {r.page_id: (r.url, r.judged.host, r.judged.path, r.judged.rule, r.judged.verdict) for r in out.collect()}
    assert got == dict(enumerate(CASES))
    assert judge_urls(pages.limit(0)).count() == 0


def test_terms_need_boundaries():
    strict, soft = ("win", "casino"), ("free", "free-win")
    assert found_terms("http://free-win.com/casino1", strict, soft) == ({"win"}, {"free", "free-win"})
    assert found_terms("winner freewin", strict, soft) == (set(), set())
    assert found_terms("x", (), ()) == (set(), set())
