"""All hosts and rules in these tests are synthetic."""

import random
from itertools import product

import pytest

from ratelake.llm.prefix_join import prefix_join
from ratelake.llm.url_filter import drop_blocked, apply_url_rules
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows, settings

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def test_prefix_join_matches_brute_force(spark):
    rng = random.Random(7)
    keys = ["".join(rng.choices("abé😀", k=rng.randint(0, 7))) for _ in range(3000)] + [
        "a" * 2000
    ]
    prefixes = [
        "".join(rng.choices("abé😀", k=rng.randint(0, 5))) for _ in range(300)
    ] + ["a" * 1000]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        join_inputs = make_df(spark, "key string", zip([*keys, None])), make_df(
            spark, "prefix string", zip(prefixes)
        )
        actual = collect_sorted_rows(prefix_join(*join_inputs))
    assert actual == sorted(
        (key, prefix)
        for key, prefix in product(set(keys), set(prefixes))
        if key.startswith(prefix)
    )


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        ("test", "/", "allow"),
        ("Site.test", "/es/", "block"),
        ("site.test", "/es/open", "allow"),
        ("test", "/es/a-long-path", "allow"),
        ("test", "/tie/x", "allow"),
        ("b.test", "/tie", "block"),
        ("both.test", "/", "allow"),
        ("both.test", "/", "block"),
        ("whole.invalid", None, "block"),
        (None, "/", "block"),
        ("test", "/es/", None),
    ]
    expected = {
        "https://WWW.Site.test/es/1?x=/y#z": (
            "www.site.test",
            "/es/1",
            "site.test/es/",
            "block",
        ),
        "http://site.test/es/opening": (
            "site.test",
            "/es/opening",
            "site.test/es/open",
            "allow",
        ),
        "http://site.test/es/a-long-path": (
            "site.test",
            "/es/a-long-path",
            "test/es/a-long-path",
            "allow",
        ),
        "http://site.test/ES/": ("site.test", "/ES/", "test/", "allow"),
        "http://mysite.test/es/": ("mysite.test", "/es/", "test/", "allow"),
        "http://site.test.invalid/es/": ("site.test.invalid", "/es/", None, "allow"),
        "http://b.test/tie/x": ("b.test", "/tie/x", "b.test/tie", "block"),
        "http://both.test/": ("both.test", "/", "both.test/", "block"),
        "http://site.test?to=http://both.test/": ("site.test", "", None, "allow"),
        "x://É.whole.invalid": ("É.whole.invalid", "", "whole.invalid", "block"),
        f"http://{'a.' * 20_000}test/\n": (
            f"{'a.' * 20_000}test",
            "/\n",
            "test/",
            "allow",
        ),
        "site.test/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = with_conflicting_columns(make_df(spark, PAGES, [*enumerate(expected)] * 2))
    actual = collect_sorted_rows(
        apply_url_rules(pages, make_df(spark, RULES, rules * 2)),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert (
        actual[::2]
        == actual[1::2]
        == [(n, *verdict) for n, verdict in enumerate(expected.values())]
    )


def test_allowlist_keeps_matching_pages_unchanged(spark):
    pages = with_conflicting_columns(
        make_df(
            spark, PAGES, [(1, "http://a.test/"), (None, "http://b.test/"), (3, None)]
        )
    )
    allowed_df = drop_blocked(
        pages, make_df(spark, RULES, [("b.test", "", "allow")]), default="block"
    )
    assert allowed_df.columns == pages.columns and collect_sorted_rows(
        allowed_df, "page_id", "verdict"
    ) == [(None, "mine")]


def test_empty_inputs_and_invalid_verdict(spark):
    pages = make_df(spark, PAGES, [(1, "http://a.test/")])
    assert (
        apply_url_rules(
            pages.limit(0), make_df(spark, RULES, [("test", "/", "block")])
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        apply_url_rules(pages, make_df(spark, RULES, [])), "rule", "verdict"
    ) == [(None, "allow")]
    with pytest.raises(Exception, match="must be allow or block, not deny"):
        apply_url_rules(pages, make_df(spark, RULES, [("test", "/", "deny")]))
