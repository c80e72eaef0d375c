"""Tests for URL rule matching against a brute-force reference. All hosts are synthetic."""

import random
import re

import pytest

from tallyworks.llm import queries
from tallyworks.llm.url_rules import apply_url_rules
from tallyworks.plans.definitions import load_sql_definition
from tallyworks.sources.literal import create_literal_df
from tests.llm.support import with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_tuples,
)


def run_url_rules(spark, pages, rules, **options):
    return apply_url_rules(
        with_conflicting_columns(
            create_literal_df(spark, pages, "page_id long, url string")
        ),
        with_conflicting_columns(
            create_literal_df(spark, rules, "host string, path string, verdict string")
        ),
        **options,
    )


def test_sample_results_match_sql_definition(spark, sample_dir):
    result = queries.page_verdicts(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_physical_plan(result)
    )
    definition = load_sql_definition("page_verdicts", [queries.SQL_FOLDER])
    assert_matches_sql(result.columns, result, definition, sample_dir)


def test_deeply_nested_rules_match_brute_force(large):
    rng = random.Random(13)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(
            rng.choices(["x", "y/", "\U0010ffff"], k=rng.randrange(4))
        )

    nested_prefixes = [("deep", "/" + "x" * size) for size in range(0, 260, 2)]
    rules = {
        rule: rng.choice(["allow", "block"])
        for rule in [*nested_prefixes, *[random_host_and_path() for _ in range(300)]]
    }
    urls = [random_host_and_path() for _ in range(1000)] + [("a.ab", "/xy/")] * 600
    urls += [("www.deep", "/" + "x" * size) for size in range(270)]

    def reference_match(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return (
            host,
            path,
            longest_match and "".join(longest_match),
            rules.get(longest_match, "allow"),
        )

    pages = [(i % 7, f"https://{host}{path}?q") for i, (host, path) in enumerate(urls)]
    verdicts_df = run_url_rules(
        large, pages, [(*rule, verdict) for rule, verdict in rules.items()]
    )
    assert_same_rows(
        verdicts_df, [(i % 7, *reference_match(*url)) for i, url in enumerate(urls)]
    )


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("EXAMPLE.com", "/en/", "allow"),
        ("example.com", "/en/", "block"),
        ("org", None, "allow"),
        (None, "/", "allow"),
        ("net", "/", None),
    ]
    long_path = "/en/" + "x" * 200_000
    expected = {
        None: ("", "", None, "block"),
        "example.com/en/": ("", "", None, "block"),
        "x://": ("", "", None, "block"),
        "HTTP://É.Example.COM/en/A#b/c": (
            "É.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", None, "block"),
        "http://a.org?next=http://b.net/": ("a.org", "", "org", "allow"),
        "http://a.net/\nb": ("a.net", "/\nb", None, "block"),
        f"://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
    }
    verdicts_df = run_url_rules(
        spark, [(None, url) for url in expected], rules, default="block"
    )
    assert_same_rows(verdicts_df.drop("page_id"), expected.values())


def test_handles_empty_rules_or_pages(spark):
    assert collect_tuples(run_url_rules(spark, [(1, "a://b/c")], [])) == [
        (1, "b", "/c", None, "allow")
    ]
    assert collect_tuples(run_url_rules(spark, [], queries.URL_RULES)) == []


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="not 'deny'"):
        run_url_rules(spark, [], [("com", "/", "deny")])
