"""Test site list matching and compare mined rules with brute-force enumeration. URLs are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from stockwright.llm.queries import LISTED_SITES
from stockwright.llm.url_filter import (
    apply_site_list,
    classify_urls,
    mine_block_rules,
    create_site_list,
    url_tokens,
)
from tests.llm.corpora import generate_text
from tests.tables import make_df, values


@pytest.fixture(scope="module")
def labelled(spread):
    rng, rows = random.Random(0), []
    for _ in range(600):
        host = rng.sample(["free", "win", "news", "shop", "lucky", "daily"], 2)
        path = rng.choice(["chips", "sport", "offers"])
        blocked = {"free", "win"} <= set(host) or "lucky" in host and path == "chips"
        url = f"http://{'-'.join(host)}.test/{path}/{rng.randrange(99)}"
        rows.append((url, blocked or rng.random() < 0.1))
    return make_df(
        spread, "url blocked", [*rows, (None, True), ("http://rare.test/", True)]
    )


@pytest.fixture(scope="module")
def rules(labelled):
    return mine_block_rules(labelled.union(labelled.withColumn("blocked", lit(None))))


def test_site_list_uses_longest_match(spark):
    long_host = "a." * 50_000 + "com"
    cases = {
        "http://a.com/": ("a.com", "/", "com/", "allow"),
        "http://a.com?/x": ("a.com", "", None, None),
        "http://telecom/x": ("telecom", "/x", None, None),
        "x://M.EXAMPLE.com/en/1#top": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "://É.net/fr/\n?to=http://a.com/": ("É.net", "/fr/\n", "net/fr/", "block"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, None),
        f"http://{long_host}/": (long_host, "/", "com/", "allow"),
        "http://both.org/": ("both.org", "/", "org/", "block"),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    sites = create_site_list(
        spark, [*LISTED_SITES, ("allow", "org", "/"), ("block", "org", "/")]
    )
    result_df = apply_site_list(make_df(spark, "url", zip([*cases, *cases])), sites)
    assert Counter(values(result_df)) == {
        (url, *expected): 2 for url, expected in cases.items()
    }


def test_mines_minimal_rules_meeting_support_and_confidence(labelled, rules):
    total_counts = Counter()
    blocked_counts = Counter()
    for tokens, blocked in labelled.select(url_tokens(col("url")), "blocked").collect():
        itemsets = [
            items for size in range(1, 5) for items in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * blocked)
    candidates = [
        items
        for items, n in blocked_counts.items()
        if n >= 5 and n / total_counts[items] >= 0.95
    ]
    minimal_rules = [
        items
        for items in candidates
        if not any(set(other) < set(items) for other in candidates)
    ]
    assert ("host:free", "host:win") in minimal_rules
    expected = [
        (
            list(rule),
            blocked_counts[rule] / 602,
            blocked_counts[rule] / total_counts[rule],
        )
        for rule in minimal_rules
    ]
    assert values(rules, "items", "support", "confidence") == sorted(expected)


def test_falls_back_to_mined_rules_for_unlisted_urls(spread, rules):
    cases = {
        "https://WIN.big.free.org/a": ("block", "host:free & host:win"),
        "https://win.free.com/a": ("allow", "host:free & host:win"),
        "https://free.org/win": ("allow", None),
        "https://news.net/es/": ("block", None),
        "": ("allow", None),
        None: ("allow", None),
    }
    classified_df = classify_urls(
        make_df(spread, "url", zip(cases)),
        create_site_list(spread, LISTED_SITES),
        rules,
    )
    assert {
        row.url: (row.verdict, row.mined_rule) for row in classified_df.collect()
    } == cases


def test_mining_avoids_combinatorial_explosion_on_frequent_long_url(spark):
    rows = [(f"http://a.test/{generate_text(1, 80)}", True)] * 9 + [
        ("http://a.test/", False)
    ] * 9
    rules = mine_block_rules(make_df(spark, "url blocked", rows))
    expected = [
        ([f"path:{word}"], 1.0) for word in sorted(set(generate_text(1, 80).split()))
    ]
    assert values(rules, "items", "confidence") == expected


def test_rule_ranked_below_ten_higher_confidence_tokens_still_blocks(spark):
    unlisted = [("http://b.test/promo", False)] * 20
    rows = [("http://a.test/a/b/c/d/e/f/g/h/i/j/promo", True)] * 1000
    rows += [("http://a.test/", False)] * 1000 + unlisted
    rules = mine_block_rules(make_df(spark, "url blocked", rows))
    sites = create_site_list(spark, LISTED_SITES)
    classified_df = classify_urls(make_df(spark, "url blocked", unlisted), sites, rules)
    assert (
        values(classified_df, "verdict", "mined_rule") == [("block", "path:promo")] * 20
    )


def test_rules_for_long_urls_match_brute_force(spark):
    rng = random.Random(1)
    rows = []
    total_counts = Counter()
    blocked_counts = Counter()
    for _ in range(200):
        path = "".join(
            part for part in ("ab", "cd", "e", "f", "g") if rng.random() < 0.7
        )
        blocked = set("ace") <= set(path) or rng.random() < 0.2
        path += "".join(
            letter for letter in "hijklm" if rng.random() < (0.9 if blocked else 0.4)
        )
        rows.append((f"http:///{'/'.join(path)}", blocked))
        itemsets = [
            items for size in range(len(path)) for items in combinations(path, size + 1)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * blocked)
    minimal_rules = []
    for items in sorted(blocked_counts, key=len):
        meets_thresholds = (
            blocked_counts[items] >= 5
            and blocked_counts[items] / total_counts[items] >= 0.95
        )
        if meets_thresholds and not any(
            set(rule) < set(items) for rule in minimal_rules
        ):
            minimal_rules.append(items)
    assert tuple("bde") in minimal_rules
    expected = [
        (
            [f"path:{letter}" for letter in rule],
            blocked_counts[rule] / 200,
            blocked_counts[rule] / total_counts[rule],
        )
        for rule in minimal_rules
    ]
    rules = mine_block_rules(make_df(spark, "url blocked", rows))
    assert values(rules, "items", "support", "confidence") == sorted(expected)


def test_finds_pair_of_low_confidence_tokens_among_many_query_parameters(spark):
    keys = ["key" + "x" * length for length in range(40)]
    queries = [
        "&".join(key for key in keys if key != omitted)
        for omitted in [*keys, *[None] * 20]
    ]
    rows = [
        (f"http://a.test/?{query}", label)
        for query in queries
        for label in (True, False)
    ]
    rows += [(f"http://free.test/win?{query}", True) for query in queries]
    for host_path in ("free.test/", "a.test/win"):
        rows += [
            (f"http://{host_path}?{query}", False) for query in [*queries, *[""] * 200]
        ]
    rules = mine_block_rules(make_df(spark, "url blocked", rows))
    assert values(rules, "items", "confidence") == [(["host:free", "path:win"], 1.0)]
