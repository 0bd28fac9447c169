import random

import pytest

from gaugeline.llm.queries import URL_RULES
from gaugeline.llm.url_filter import filter_urls
from gaugeline.operators import lookup
from tests.llm.corpus import collect_sorted_by_id, table

PAGE_SCHEMA = {"page_id": "int64", "url": "string"}
RULE_SCHEMA = {"verdict": "string", "host": "string", "path": "string"}


def run_url_filter(spark, urls, rules, **options):
    result_df = filter_urls(
        table(spark, PAGE_SCHEMA, enumerate(urls)),
        table(spark, RULE_SCHEMA, rules),
        **options,
    )
    return [tuple(row[1:]) for row in collect_sorted_by_id(result_df)]


def test_parses_and_classifies_example_urls(spark):
    cases = {
        "http://A.Example.COM/en/x?y=/z": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
            None,
        ),
        "https://m.www.example.com/en/#top": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
            None,
        ),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow", None),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow", None),
        "x://net/es/?u=http://com/": ("net", "/es/", "net/es/", "block", None),
        "http://É.net/es": ("É.net", "/es", None, "allow", None),
        "http://a.org?/fr/": ("a.org", "", None, "allow", None),
        "http://a.com": ("a.com", "", None, "allow", "com/"),
        "http://me@a.net.:80//./fr/": (
            "me@a.net.:80",
            "//./fr/",
            None,
            "block",
            "net/fr/",
        ),
        "example.com/en/": ("", "", None, "allow", None),
        "": ("", "", None, "allow", None),
        None: ("", "", None, "allow", None),
    }
    assert run_url_filter(spark, cases, URL_RULES) == list(cases.values())


def test_rule_tie_breaking_and_edge_cases(spark):
    rules = [
        ("allow", "a.b", "/"),
        ("block", "b", "/xy"),
        ("allow", "C", None),
        ("block", "c", ""),
    ]
    rules += [("allow", None, "/"), (None, "d", "/")]
    actual = run_url_filter(
        spark, ["p://a.b/xy", "p://c", "p://d/"], rules, default="block"
    )
    assert [row[2:4] for row in actual] == [
        ("a.b/", "allow"),
        ("c", "block"),
        (None, "block"),
    ]
    assert run_url_filter(spark, ["p://a/b"], []) == [("a", "/b", None, "allow", None)]


@pytest.mark.parametrize("broadcast_rows", [lookup.BROADCAST_ROWS, 0])
def test_full_digest_resolves_hash_prefix_collisions(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(4)

    def generate_host_path(n_labels, n_path_parts):
        return ".".join(rng.choices("abcde", k=n_labels)), "/" + "".join(
            rng.choices(["x", "y", "z/"], k=n_path_parts)
        )

    rules = {
        generate_host_path(rng.randint(1, 3), rng.randint(1, 3)): rng.choice(
            ["allow", "block"]
        )
        for _ in range(400)
    }
    host_paths = [
        generate_host_path(rng.randint(1, 5), rng.randint(0, 5)) for _ in range(400)
    ] + [("a.b", "/" + "x" * 50_000)]

    def compute_expected_row(host, path):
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
            None,
        )

    urls = [f"https://{host}{path}" for host, path in host_paths]
    actual = run_url_filter(
        spark,
        urls,
        [(verdict, *rule) for rule, verdict in rules.items()],
        prefix_bytes=1,
    )
    assert actual == [compute_expected_row(*host_path) for host_path in host_paths]
