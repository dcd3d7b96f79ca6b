"""URL filter tests. All URLs and rules are synthetic."""

from __future__ import annotations

import random
from fnmatch import fnmatchcase

from pyspark.sql import functions as F

from pricetide.llm import queries
from pricetide.llm.url_filter import index_rules, apply_url_rules
from tests.llm.corpus import run_sql_statement, with_colliding_columns
from tests.support import assert_tables_equal, create_df, collect_sorted_rows

RULES_SCHEMA = "verdict string, host string, path string"


def get_url_verdicts(spark, pages, rules, **options):
    pages = with_colliding_columns(
        create_df(spark, pages, "page_id bigint, url string")
    )
    verdicts = apply_url_rules(
        pages, with_colliding_columns(create_df(spark, rules, RULES_SCHEMA)), **options
    )
    return collect_sorted_rows(verdicts, "page_id", "rule", "verdict")


def test_verdicts_match_reference_sql(spark, sample_dir, sample_tables):
    expected = run_sql_statement("url_verdicts", pages=sample_tables["pages"])
    assert_tables_equal(queries.url_verdicts(spark, sample_dir).toArrow(), expected)


def test_indexed_rule_lookup_matches_brute_force(spark):
    rng = random.Random(1)

    def join_random_parts(parts, separator):
        return separator.join(rng.choices(parts, k=rng.randint(1, 3)))

    parts = ["a", "ab", "b", "a-b", "c1"]
    urls = [
        (
            join_random_parts(parts, "."),
            "/" + join_random_parts([*parts, "A", "x+y"], "/"),
        )
        for _ in range(400)
    ]
    patterns = [*parts, "*", "a*", "*b"]
    rules = [
        (
            rng.choice(["allow", "block"]),
            join_random_parts(patterns, "."),
            "/" + join_random_parts(paths, "/"),
        )
        for paths in [[*patterns, "x+y", ""]] * 150
    ]

    def find_longest_matching_rule(host, path):
        domains = [host.split(".", depth)[-1] for depth in range(3)]
        matches = [
            (len(rule_host + rule_path), verdict, rule_host + rule_path)
            for verdict, rule_host, rule_path in rules
            if any(fnmatchcase(domain, rule_host) for domain in domains)
            and fnmatchcase(path, rule_path + "*")
        ]
        return max(matches, default=(0, "allow", None))[:0:-1]

    pages = [(n, f"https://{host}{path}?q") for n, (host, path) in enumerate(urls)]
    assert get_url_verdicts(spark, pages, rules) == [
        (n, *find_longest_matching_rule(*url)) for n, url in enumerate(urls)
    ]


def test_rules_are_indexed_by_rarest_complete_token(spark):
    url_tokens = ["com"] * 5 + ["shop"] * 3 + ["cart"] * 2
    tokens_df = spark.range(1).select(F.explode(F.lit(url_tokens)).alias("token"))
    rules = [
        ("block", "shop.com", "/cart/"),
        ("block", "shop.com", "/cart"),
        ("block", "*", "/a*"),
    ]
    assert collect_sorted_rows(
        index_rules(create_df(spark, rules, RULES_SCHEMA), tokens_df), "rule", "token"
    ) == [
        ("*/a*", ""),
        ("shop.com/cart", "shop"),
        ("shop.com/cart/", "cart"),
    ]


def test_handles_ties_nulls_and_duplicates(spark):
    rules = [
        *[("allow", "a.org", "/"), ("block", "A.org", "/")] * 2,
        ("allow", "b.org", None),
        ("allow", None, "/open"),
        (None, "c.org", "/"),
    ]
    pages = [
        *[(1, "x://a.org/")] * 2,
        (None, "x://b.org"),
        (2, "x://c.org/"),
        (3, None),
    ]
    assert get_url_verdicts(
        spark, [*pages, (2, "x://c.org/opened")], rules, default="block"
    ) == [
        (None, "b.org", "allow"),
        (1, "a.org/", "block"),
        (2, None, "block"),
        (2, "*/open", "allow"),
        (3, None, "block"),
    ]


def test_handles_empty_input_and_very_long_url(spark):
    rules = [("block", "org", "/*/end")]
    assert get_url_verdicts(spark, [], rules) == []
    assert get_url_verdicts(spark, [(1, "x://a.org/")], []) == [(1, None, "allow")]
    assert (
        get_url_verdicts(spark, [(1, "x://a.org" + "/b" * 100_000 + "/end")], rules)[0][
            2
        ]
        == "block"
    )
