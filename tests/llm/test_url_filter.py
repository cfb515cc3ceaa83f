import re

from cohortlens.llm.url_filter import BloomFilter, Rule, build_cascade, judge_urls

RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"),
         Rule("org", "/fr/", "allow")]


def plain_verdict(url, rules):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.key), default=None)
    return host, path, best and best.key, best.verdict if best else "allow"


def test_longest_rule_decides(spark, tiny):
    odd = [None, "", "no scheme", "http://", "http://net", "http://net/", "HTTP://A.NET/x?y#z", "http://Ünet/É",
           "https://example.net/en/1", "https://www.example.net/en", "http://notexample.com/de/", "x://y://z.org/fr/",
           "http://example.com/de/\nnew?line", "http://a..org/fr/?", "http://example.com?/de/", "http://a.net:80/"]
    urls = odd + [r.url for r in spark.read.parquet(f"{tiny}/pages.parquet").select("url").collect()]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for rules in (RULES, RULES[:1], []):
        found = judge_urls(pages, rules).orderBy("page_id").collect()
        assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [plain_verdict(u, rules) for u in urls]
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    keys = [f"key{i}" for i in range(20_000)]
    universe = spark.createDataFrame([(k,) for k in keys], "key string")
    cascade = build_cascade(keys[::9], universe)
    assert len(cascade.filters) > 2
    assert [k for k in keys if k in cascade] == keys[::9]
    assert not any(k in build_cascade([], universe) for k in keys[:100])


def test_filter_never_misses_a_member():
    filter_ = BloomFilter([f"in{i}" for i in range(5000)], 0.01, seed=1)
    assert all(f"in{i}" in filter_ for i in range(5000))
    assert sum(f"out{i}" in filter_ for i in range(50_000)) < 1000
