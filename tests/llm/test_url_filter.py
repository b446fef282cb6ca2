import random
from itertools import combinations

import pytest

from noteloom.llm.queries import URL_LISTING, url_verdicts
from noteloom.llm.url_filter import filter_urls, mine_rules
from tests.llm.support import (
    sort_rows,
    preserves_conflicting_columns,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

# All URLs in these tests are synthetic.
PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"


@pytest.fixture(scope="module")
def listing(spark):
    entries = [tuple(entry.values()) for entry in URL_LISTING]
    entries += [("allow", "tie.test", "/"), ("block", "tie.test", "/")]
    return table(spark, "verdict string, host string, path string", entries)


def test_longest_match_takes_precedence(spark, listing):
    long_host = "a." * 50_000 + "net"
    cases = [
        (
            "http://A.Example.COM/en/x?q#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("x://net/fr/://Ä\n", "net", "/fr/://Ä\n", "net/fr/", "block"),
        ("http://Ä.net:80/es/", "Ä.net:80", "/es/", None, "allow"),
        (f"http://{long_host}/es/", long_host, "/es/", "net/es/", "block"),
        *[("http://tie.test/", "tie.test", "/", "tie.test/", "block")] * 2,
        *[(url, "", "", None, "allow") for url in (None, "", "example.com/en/")],
    ]
    pages_df = with_conflicting_columns(
        table(spark, PAGES, [(None, case[0]) for case in cases])
    )
    rows = filter_urls(pages_df.withColumn("host", pages_df.url), listing).collect()
    assert sort_rows(
        (r.url, r.host, r.path, r.rule, r.verdict) for r in rows
    ) == sort_rows(cases)
    assert preserves_conflicting_columns(rows)


@pytest.mark.parametrize("basket_tokens", [10, 1])
def test_mined_rules_match_brute_force_and_block_unlisted_urls(
    spark, listing, basket_tokens
):
    rng, examples = random.Random(14), []
    for _ in range(600):
        site, path, query = map(rng.choice, (["spam", "shop", "news"], "abc", "xyz"))
        blocked = (site == "spam" or (site, path) == ("shop", "a")) != (
            rng.random() < 0.03
        )
        tokens = {f"host:{site}", "host:test", f"path:{path}", f"query:{query}"}
        examples.append((f"http://{site}.test/{path}?{query}", blocked, tokens))
    expected_rules = {}
    for size in range(1, 5):
        for rule in {
            c for _, _, tokens in examples for c in combinations(sorted(tokens), size)
        }:
            labels = [blocked for _, blocked, tokens in examples if tokens >= set(rule)]
            is_minimal = not any(
                set(existing_rule) < set(rule) for existing_rule in expected_rules
            )
            if is_minimal and sum(labels) >= 12 and sum(labels) / len(labels) >= 0.9:
                expected_rules[rule] = sum(labels), sum(labels) / len(labels)
    labelled = [example[:2] for example in examples] + [
        ("http://spam.test/", None)
    ] * 99
    labelled = with_conflicting_columns(table(spark, LABELLED, labelled))
    rules_df = mine_rules(labelled, min_support=0.02, basket_tokens=basket_tokens)
    assert {
        tuple(r.tokens): (r.support, r.confidence) for r in rules_df.collect()
    } == expected_rules

    urls = [
        "ftp://SHOP.example/q/a.html",
        "http://shop.test/b",
        "http://spam.com/",
        None,
    ]
    verdicts_df = filter_urls(table(spark, PAGES, enumerate(urls)), listing, rules_df)
    assert collect_sorted_tuples(verdicts_df, "page_id", "verdict", "mined_tokens") == [
        (0, "block", ["host:shop", "path:a"]),
        (1, "allow", None),
        (2, "allow", ["host:spam"]),
        (3, "allow", None),
    ]


def test_url_verdicts_blocks_unlisted_variants_and_allows_other_unlisted_urls(
    spark, tmp_path
):
    baseline_urls = [
        f"http://site{site}.example.{tld}/{lang}/{site}"
        for site in range(100, 130)
        for tld in ("com", "net", "org")
        for lang in ("en", "es", "de")
    ]
    variant_urls = ["http://new.example.com:8080/en/1", "http://new.example.net./es/2"]
    pages_df = table(spark, PAGES, enumerate(baseline_urls + variant_urls))
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    unlisted_rows = url_verdicts(spark, str(tmp_path)).filter("rule IS NULL").collect()
    assert len(unlisted_rows) == 150 + len(variant_urls)
    assert sorted(
        row.page_id - len(baseline_urls)
        for row in unlisted_rows
        if row.verdict == "block"
    ) == [0, 1]


def test_long_repeated_url_avoids_combinatorial_explosion(spark):
    url = "http://t0/" + "/".join(f"t{n}" for n in range(1, 60))
    rules_df = mine_rules(
        table(spark, LABELLED, [(url, True)] * 10 + [(None, True)] * 10)
    )
    assert [len(row.tokens) for row in rules_df.collect()] == [1] * 60


def test_mines_rule_across_long_and_short_urls(spark):
    filler = "/".join(f"t{n}" for n in range(40))
    labelled = [("http://a/z", True), (f"http://a/{filler}/z", True)] * 3
    labelled += [(f"http://a/{filler}", False), (f"http://b/{filler}/z", False)] * 9
    labelled += [("http://b/z", False)] * 30
    rules_df = mine_rules(table(spark, LABELLED, labelled))
    assert collect_sorted_tuples(rules_df, "tokens", "support", "confidence") == [
        (["host:a", "path:z"], 6, 1.0)
    ]


def test_empty_tables(spark, listing):
    rules_df = mine_rules(table(spark, LABELLED, []))
    assert (
        filter_urls(table(spark, PAGES, []), listing.limit(0), rules_df).collect() == []
    )
