"""Tests for broadcast-trie and join-based URL matching against a brute-force rule scan. All URLs are synthetic."""

import random

import pytest

from countrymart.llm import plain_sql, queries
from countrymart.llm.url_filter import apply_url_rules
from tests.llm.made_up import documents, in_order
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"
PARAMETRIZE_LOOKUP_STRATEGY = pytest.mark.parametrize(
    "most_trie_bytes", [1 << 20, -1], ids=["broadcast", "joined"]
)


def brute_force_rule_match(host, path, rules):
    matching_rules = [
        (len(domain + prefix), verdict, len(domain), domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, _, rule = max(matching_rules, default=(0, "block", 0, None))
    return rule, verdict


@PARAMETRIZE_LOOKUP_STRATEGY
def test_longest_matching_rule_takes_precedence(spark, most_trie_bytes):
    rng = random.Random(5)

    def generate_host_and_path(depth):
        path = "".join(rng.choices(["/", "x", "xy"], k=rng.randrange(depth)))
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3))), rng.choice(
            ["", f"/{path}", f"/{path}"]
        )

    rules = [
        (*generate_host_and_path(4), rng.choice(["allow", "block"])) for _ in range(80)
    ]
    urls = [generate_host_and_path(6) for _ in range(600)]
    pages_df = documents(
        spark,
        [(i, f"http://{host}{path}?q=/x") for i, (host, path) in enumerate(urls)],
        PAGES,
    )
    result_df = apply_url_rules(
        pages_df, documents(spark, rules, RULES), "block", most_trie_bytes
    )
    assert collect_sorted_rows(result_df) == [
        (i, *url, *brute_force_rule_match(*url, rules)) for i, url in enumerate(urls)
    ]


@PARAMETRIZE_LOOKUP_STRATEGY
def test_handles_edge_case_urls_and_rules(spark, most_trie_bytes):
    rules = [
        ("Shop.TEST", None, "block"),
        ("shop.test", "/en/1", "allow"),
        ("tie.test", "/", "allow"),
        ("tie.test", "/", "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("test", "/", None),
    ]
    long_path = "/" + "p" * 100_000
    cases = [
        (1, None, "", "", None, "allow"),
        (2, "", "", "", None, "allow"),
        (3, "shop.test/en/", "", "", None, "allow"),
        (4, "HTTPS://WWW.Shop.Test#/en/1", "www.shop.test", "", "shop.test", "block"),
        *[
            (
                5,
                "x://shop.test/en/19?a",
                "shop.test",
                "/en/19",
                "shop.test/en/1",
                "allow",
            )
        ]
        * 2,
        (6, "x://workshop.test/A\nb", "workshop.test", "/A\nb", None, "allow"),
        (
            7,
            "x://É.tie.test/r/y://shop.test",
            "É.tie.test",
            "/r/y://shop.test",
            "tie.test/",
            "block",
        ),
        (None, f"://tie.test{long_path}", "tie.test", long_path, "tie.test/", "block"),
    ]
    pages_df = documents(spark, [case[:2] for case in cases], PAGES)
    result_df = apply_url_rules(
        pages_df, documents(spark, rules, RULES), most_trie_bytes=most_trie_bytes
    )
    assert collect_sorted_rows(result_df) == in_order(
        (case[0], *case[2:]) for case in cases
    )


@PARAMETRIZE_LOOKUP_STRATEGY
def test_handles_empty_tables(spark, most_trie_bytes):
    pages_df = documents(spark, [(1, "x://a/b")], PAGES)
    rules_df = documents(spark, [("a", "/", "block")], RULES)
    assert (
        apply_url_rules(
            pages_df.limit(0), rules_df, most_trie_bytes=most_trie_bytes
        ).collect()
        == []
    )
    unmatched_df = apply_url_rules(
        pages_df, documents(spark, [], RULES), most_trie_bytes=most_trie_bytes
    )
    assert collect_sorted_rows(unmatched_df) == [(1, "a", "/b", None, "allow")]


def test_query_matches_reference_sql_without_shuffle(spark, medium_data):
    result_df = queries.filter_page_urls(spark, medium_data)
    expected_columns, expected_rows = run_sql(medium_data, plain_sql.FILTER_PAGE_URLS)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df.collect(), expected_rows)
    assert "Exchange" not in get_physical_plan(
        result_df
    ) and "html" not in get_physical_plan(result_df)
