"""Filter URLs with host and path allow/block rules, using an equi-join on hash prefixes.

Each URL is expanded into lookup expressions, one per combination of host suffix and path prefix.
The join key is a prefix of each expression's SHA-256, and matches are verified against the full
digest. The cost per URL is therefore independent of the number of rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugeline.functions.sql import with_columns, literal, aggregate_by
from gaugeline.functions.values import ascii_lower
from gaugeline.llm.batches import passthrough_columns, pack_columns
from gaugeline.operators.lookup import join_lookup
from gaugeline.storage.scratch import Scratch

PREFIX_BYTES = 4
RULE_SCHEMA = "verdict string, host string, path string"

_RESULT_COLUMNS = ("host", "path", "rule", "verdict", "canonical_rule")


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    carry: Sequence[str] = ("page_id",),
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return the `host`, `path`, best-matching `rule`, `verdict` and `canonical_rule` for each `url`.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The path
    runs from there to `?` or `#`. Both are empty if the URL is null or has no `://`.

    `rules` follows `RULE_SCHEMA`. A rule matches its host and all subdomains if its path is a prefix
    of the URL path. The longest rule wins, with ties broken by the longer host, then by `block`. A rule
    without a path matches every path, and one without a host or verdict is ignored.

    If no rule matches the raw URL, its canonical form is tried: no userinfo, port or trailing dot in
    the host, no `/./` or repeated slashes in the path, and `/` for an empty path. Such a match is
    returned as `canonical_rule`. If neither form matches, the verdict is `default`.
    """
    scratch = Scratch(pages.sparkSession)
    unique_rules = scratch.store(
        _deduplicate_rules(rules),
        labels="collect_set(labels)",
        lengths="collect_set(path_length)",
    )
    rule_index = aggregate_by(
        with_columns(unique_rules.rows, prefix=f"substr(digest, 1, {prefix_bytes})"),
        ["prefix"],
        entries="collect_list(struct(digest, rule, verdict, path_length))",
    )
    expressions = _expand_url_expressions(
        _parse_urls(pages, passthrough_columns(carry, _RESULT_COLUMNS)),
        **unique_rules.measured,
    )
    hashed_df = with_columns(expressions, digest="unhex(sha2(expression, 256))")
    hashed_df = with_columns(hashed_df, prefix=f"substr(digest, 1, {prefix_bytes})")
    joined_df = join_lookup(hashed_df, scratch.store(rule_index), ["prefix"], "left")
    verified_df = with_columns(
        joined_df, hit="get(filter(entries, entry -> entry.digest = digest), 0)"
    )
    best_matches = aggregate_by(
        verified_df.where("hit IS NOT NULL OR is_first"),
        ["carried", "host", "path"],
        best="""max(struct(as_written, length(hit.rule), -hit.path_length, hit.rule AS rule, hit.verdict AS verdict))
            FILTER (WHERE hit IS NOT NULL)""",
        copies="count_if(is_first)",
    )
    return with_columns(best_matches, copy="explode(sequence(1, copies))").selectExpr(
        "carried.*",
        "host",
        "path",
        "IF(best.as_written, best.rule, NULL) AS rule",
        f"coalesce(best.verdict, {literal(default)}) AS verdict",
        "IF(best.as_written, NULL, best.rule) AS canonical_rule",
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.where("host != '' AND verdict IS NOT NULL").selectExpr(
        f"{ascii_lower('host')} AS host",
        "coalesce(path, '') AS path",
        "IF(verdict IN ('allow', 'block'), verdict, raise_error('Unknown verdict: ' || verdict)) AS verdict",
    )
    return aggregate_by(
        valid_rules, ["host", "path"], verdict="max(verdict)"
    ).selectExpr(
        "host || path AS rule",
        "verdict",
        "unhex(sha2(host || '?' || path, 256)) AS digest",
        "size(split(host, '[.]')) AS labels",
        "length(path) AS path_length",
    )


def _parse_urls(pages: DataFrame, carry: Sequence[str]) -> DataFrame:
    host, path = (
        f"regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {group})"
        for group in (1, 2)
    )
    return pages.selectExpr(
        pack_columns(carry), f"{ascii_lower(host)} AS host", f"{path} AS path"
    )


def _expand_url_expressions(
    urls: DataFrame, labels: Sequence[int], lengths: Sequence[int]
) -> DataFrame:
    """Explode URLs into lookup expressions for the rules' label counts and path lengths, at least one row per URL."""

    def filter_sizes(sizes: Sequence[int], max_size: str) -> str:
        return f"filter(CAST(array({', '.join(map(str, sorted(sizes)))}) AS array<int>), n -> n <= {max_size})"

    def build_expressions(host: str, path: str, is_raw: bool) -> str:
        lookup_key = (
            f"substring_index({host}, '.', -depth) || '?' || left({path}, chars)"
        )
        depths = filter_sizes(labels, f"size(split({host}, '[.]'))")
        path_lengths = filter_sizes(lengths, f"length({path})")
        key_struct = f"struct({lookup_key} AS text, {is_raw} AS as_written)"
        return f"flatten(transform({depths}, depth -> transform({path_lengths}, chars -> {key_struct})))"

    canonical_df = with_columns(
        urls,
        plain_host=r"regexp_replace(substring_index(host, '@', -1), '[.]?(:[0-9]*)?\\z', '')",
        plain_path="regexp_replace('/' || path, '/(?:[.]?/)++', '/')",
    )
    all_expressions = f"""concat({build_expressions("host", "path", True)},
        IF(plain_host = host AND plain_path = path, array(), {build_expressions("plain_host", "plain_path", False)}))"""
    return canonical_df.selectExpr(
        "carried",
        "host",
        "path",
        f"posexplode_outer({all_expressions}) AS (place, form)",
    ).selectExpr(
        "carried",
        "host",
        "path",
        "coalesce(place, 0) = 0 AS is_first",
        "form.text AS expression",
        "form.as_written",
    )
