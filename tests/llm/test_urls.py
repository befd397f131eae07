"""URL rules and the weighted vocabulary."""

import re
from random import Random

from wayfarer.llm import urls


def judged(spark, given, **options):
    table = spark.createDataFrame([(n, u) for n, u in enumerate(given)], "page_id long, url string")
    rows = table.select("page_id", urls.url_verdict(table.url, **options).alias("v")).collect()
    return [r.v for r in sorted(rows, key=lambda r: r.page_id)]


def test_rules_fit_subdomains_and_the_longest_wins(spark):
    expected = {
        "http://a.example.net/en/1": ("example.net/en/", "allow"),
        "http://a.example.NET/EN/1": ("net/", "block"),
        "https://example.net": (None, "allow"),
        "https://my-example.net/en/": ("net/", "block"),
        "https://m.example.com/de/?q=/en/": ("example.com/de/", "block"),
        "https://m.example.com/d#e/": (None, "allow"),
        "x.org/fr/": (None, "allow"),
        "http://x.org/fr/casino": ("org/fr/", "allow"),
        "http://notorg/fr/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    assert [(v.rule, v.verdict) for v in judged(spark, list(expected))] == list(expected.values())


def test_hosts_and_paths_are_cut_out_whole(spark):
    given = ["HTTP://User@Ä.COM:80?x://y", "a://b#/c", "://", "a://b/c/D?e#f", "mailto:x", None, "a://B://c/" + "p" * 100_000]
    parts = [("user@Ä.com:80", ""), ("b", ""), ("", ""), ("b", "/c/D"), ("", ""), ("", ""), ("b:", "//c/" + "p" * 100_000)]
    assert [(v.host, v.path) for v in judged(spark, given)] == parts


def test_terms_count_only_between_boundaries(spark):
    given = ["http://casino-win.com/", "http://casinova.com/", "http://essex.com/freedom", "http://free-bets.com/", "http://free.com/free/free", "http://c%61sino24.com/", "http://a.com/?q=casino"]
    assert [v.verdict for v in judged(spark, given, rules=())] == ["block", "allow", "allow", "block", "allow", "block", "allow"]
    assert {v.verdict for v in judged(spark, given, rules=(), strict=(), soft=())} == {"allow"}


def test_terms_match_a_search_for_each(spark):
    draw = Random(5)
    words = ["ab", "abc", "b", "bca", "ca", "é"]
    given = ["http://" + "".join(draw.choice("abcé-1") for _ in range(12)) for _ in range(300)]
    found = judged(spark, given, rules=(), strict=words[:2], soft=words[1:])
    for url, verdict in zip(given, found):
        hits = {w for w in words if re.search(f"(?<![abcé]){w}(?![abcé])", url[7:])}
        assert (verdict.n_strict, verdict.n_soft) == (len(hits & set(words[:2])), len(hits - set(words[:2])))


def test_extra_columns_repeated_rows_and_an_empty_table(spark):
    pages = spark.createDataFrame([(1, "http://a.net/", "v"), (1, "http://a.net/", "v"), (None, None, None)], "page_id long, url string, verdict string")
    assert sorted((r.page_id or 0, r.verdict) for r in urls.judged_urls(pages).collect()) == [(0, "allow"), (1, "block"), (1, "block")]
    assert urls.judged_urls(pages.limit(0)).collect() == []
