import random

import pytest

from evenkeel.llm.url_filter import apply_url_rules
from tests.llm.corpus import with_conflicting_columns
from tests.support.frames import frame, collect_sorted_rows

RULES_SCHEMA = "host string, path string, verdict string"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    rules = [
        ("COM", "/", "allow"),
        ("example.com", "/en/", "block"),
        ("www.example.com", "/en/", "allow"),
        ("com", "/en/a/very/long/path", "block"),
        ("org", None, "allow"),
        ("org", "", "block"),
        (None, "/", "block"),
    ]
    cases = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://A.Example.com/en/x?to=http://b#c": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "x://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "x://www.example.com/en/a/very/long/path": (
            "www.example.com",
            "/en/a/very/long/path",
            "com/en/a/very/long/path",
            "block",
        ),
        "x://É.org#/en/": ("É.org", "", "org", "block"),
        "x://" + "a." * 5000 + "org": ("a." * 5000 + "org", "", "org", "block"),
    }
    pages_df = with_conflicting_columns(
        frame(spark, "url string, host int", [(url, 0) for url in cases] * 2)
    )
    actual = collect_sorted_rows(
        apply_url_rules(pages_df, frame(spark, RULES_SCHEMA, rules)),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert len(actual) == 2 * len(cases)
    assert {url: tuple(rest) for url, *rest in actual} == cases


def test_nested_rules_across_many_ranges_match_brute_force(scattered):
    rng = random.Random(8)

    def random_host_and_path(max_labels, max_segments):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-", "é"], k=rng.randint(1, max_labels))
        )
        return host, "".join(
            rng.choices(
                ["/", "/x", "/xy", "/\U0010ffff"], k=rng.randint(0, max_segments)
            )
        )

    rules = [
        (*random_host_and_path(3, 3), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    url_parts = [
        (
            ("a.b", random_host_and_path(1, 7)[1])
            if i % 3 == 0
            else random_host_and_path(4, 5)
        )
        for i in range(3000)
    ]

    def match_longest_rule(host, path):
        matches = [
            (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        *_, verdict, rule = max(matches, default=("neither", None))
        return rule, verdict

    pages_df = frame(
        scattered,
        "page int, link string",
        enumerate(f"x://{h}{p}" for h, p in url_parts),
    )
    result_df = apply_url_rules(
        pages_df, frame(scattered, RULES_SCHEMA, rules), "link", default="neither"
    )
    assert collect_sorted_rows(result_df, "page", "rule", "verdict") == [
        (i, *match_longest_rule(*parts)) for i, parts in enumerate(url_parts)
    ]


def test_empty_rules_use_default_and_unknown_verdict_raises(spark):
    pages_df = frame(spark, "url string", [("x://a/",)])
    assert collect_sorted_rows(
        apply_url_rules(pages_df, frame(spark, RULES_SCHEMA, [])), "rule", "verdict"
    ) == [(None, "allow")]
    with pytest.raises(Exception, match="unknown verdict deny"):
        apply_url_rules(
            pages_df, frame(spark, RULES_SCHEMA, [("a", "/", "deny")])
        ).collect()
