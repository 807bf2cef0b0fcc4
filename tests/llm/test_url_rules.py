"""Mined url rules against a search through all combinations, and with many tokens that say nothing."""

import itertools
import random

from lapsekit.llm import url_rules


def all_rules(rows, min_support, min_confidence):
    """Every combination of tokens that blocks often and surely enough."""
    tokens = sorted({t for found, _ in rows for t in found})
    for size in range(1, len(tokens) + 1):
        for needed in itertools.combinations(tokens, size):
            fits = [blocked for found, blocked in rows if set(needed) <= set(found)]
            if sum(fits) >= max(1, min_support * len(rows)) and sum(fits) >= min_confidence * len(fits):
                yield set(needed)


def test_mined_rules_fit_the_same_urls_as_all_combinations(spark):
    draw = random.Random(4)
    rows = []
    for _ in range(600):
        found = sorted(t for t in "abcdefg" if draw.random() < 0.4)
        # Blocked are urls with c, and nearly all with both a and b.
        rows.append((found, "c" in found or {"a", "b"} <= set(found) and draw.random() < 0.97))
    rules = url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, blocked boolean"), 0.02, 0.9)
    every = [list(x) for n in range(8) for x in itertools.combinations("abcdefg", n)]
    matched = url_rules.match_rules(spark.createDataFrame([(x,) for x in every], "tokens array<string>"), rules)
    expected = list(all_rules(rows, 0.02, 0.9))
    assert {tuple(r.tokens) for r in matched.collect()} == {tuple(x) for x in every if any(rule <= set(x) for rule in expected)}
    assert {tuple(r.needed) for r in rules.collect()} == {("c",), ("a", "b")}


def test_optional_query_keys_do_not_multiply_the_rules(spark):
    draw = random.Random(5)
    urls = []
    for n in range(3000):
        keys = "&".join(f"k{i}=1" for i in range(20) if draw.random() < 0.5)
        section = draw.choice(["de/casino", "de/spiel", "fr/casino", "fr/news"])
        # Made-up urls: on .com the written rules block /de/ and allow /fr/; .net is judged by what they have in common.
        urls.append((n, f"https://shop{n % 7}.{draw.choice(['com', 'net'])}/{section}/{n}?{keys}"))
    found = url_rules.judge_urls(spark.createDataFrame(urls, "id long, url string"), "id", "url")
    assert {r.id: r.verdict for r in found.collect()} == {n: "block" if "/de/" in url else "allow" for n, url in urls}


def test_no_urls_and_no_labels(spark):
    empty = spark.createDataFrame([], "id long, url string")
    assert url_rules.judge_urls(empty, "id", "url").count() == 0
    # A column named like one of the operator's own does no harm.
    unknown = spark.createDataFrame([(1, "http://a.net/x", "t"), (2, None, None)], "id long, url string, tokens string")
    assert [r.verdict for r in url_rules.judge_urls(unknown, "id", "url").collect()] == ["allow", "allow"]
