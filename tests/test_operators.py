"""Tests for the generic operators' small- and large-input code paths against brute-force results."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.functions.sql import literal
from gaugeline.operators import lookup
from gaugeline.operators.graph import connected_components, find_roots
from gaugeline.operators.ranks import order_statistics
from gaugeline.operators.sample import sample_distinct_rows
from tests.builders import make_df
from tests.compare import collect_rows


@pytest.fixture
def nothing_fits_a_broadcast(monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", -1)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request):
    if request.param == "salted":
        request.getfixturevalue("nothing_fits_a_broadcast")


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text() | st.text("\\'\"${}%_u0041\n"), min_size=20, max_size=20))
def test_sql_literal_round_trips_any_string(spark, texts):
    texts = [*texts, "${env:HOME}", "\\u0041", "\\%"]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(
    spark, scratch, nothing_fits_a_broadcast, how
):
    df = spark.range(3000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id, 7)) AS key", "id"
    )
    lookup_df = spark.range(0, 4000, 2).selectExpr("id AS key", "-id AS fact")
    assert collect_rows(
        lookup.join_lookup(df, scratch.store(lookup_df), ["key"], how)
    ) == collect_rows(df.join(lookup_df, "key", how))


def test_salted_join_spreads_skewed_key_across_partitions(
    spark, scratch, nothing_fits_a_broadcast
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(8000, numPartitions=8).selectExpr("0L AS key")
    joined_df = lookup.join_lookup(
        skewed_df,
        scratch.store(spark.range(9).selectExpr("id AS key", "1 AS fact")),
        ["key"],
    )
    assert (
        max(
            Counter(collect_rows(joined_df.selectExpr("spark_partition_id()"))).values()
        )
        <= 3000
    )


@pytest.mark.parametrize("sortable_values", [25, 100_000])
def test_order_statistics_are_exact(spark, sortable_values):
    rng = random.Random(2)
    groups = {
        "single": [4.5],
        "constant": [0.1] * 60,
        "ties": [rng.choice([-0.0, 0.0, 1.0, 2.0]) for _ in range(301)],
        "outlier": [rng.gauss(50, 1) for _ in range(500)] + [1e9],
        "widest": [rng.uniform(-1, 1) * 1.7e308 for _ in range(100)],
        "narrowest": [0.0, 5e-324] * 30,
    }
    df = make_df(
        spark,
        [(name, value) for name in groups for value in groups[name]],
        "name string, x double",
    )
    ranks = {
        "least": "1",
        "middle": "(n + 1) div 2",
        "next": "n div 2 + 1",
        "greatest": "n",
    }

    stats_df = order_statistics(
        df, ["name"], "x", ranks, {"size": "count(1)"}, sortable_values
    )

    assert collect_rows(stats_df) == [
        (
            name,
            len(values),
            values[0],
            values[(len(values) - 1) // 2],
            values[len(values) // 2],
            values[-1],
        )
        for name in sorted(groups)
        for values in [sorted(groups[name])]
    ]


def test_find_roots_handles_deep_chain_and_wide_tree(spark, scratch, either_join):
    parents = (
        {node: node - 1 for node in range(1, 60)}
        | dict.fromkeys(range(101, 400), 100)
        | {500: 399}
    )

    def get_root_and_depth(node, depth=0):
        return (
            get_root_and_depth(parents[node], depth + 1)
            if node in parents
            else (node, depth)
        )

    roots = find_roots(
        make_df(spark, list(parents.items()), "node int, parent int"), scratch
    )
    assert set(collect_rows(roots.rows, "node", "root", "depth")) == {
        (node, *get_root_and_depth(node)) for node in parents
    }


def test_connected_components_handles_random_path_star_and_isolated_edges(
    spark, scratch, either_join
):
    rng = random.Random(4)
    path = rng.sample(range(20), 20)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 300),
        (301, 302),
        (302, 301),
    ]
    labels = {node: node for edge in edges for node in edge}
    for _ in labels:
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])

    components = connected_components(
        make_df(spark, edges, "a int, b int"), scratch
    ).collect()
    assert sorted(components) == sorted(
        (node, label) for node, label in labels.items() if node != label
    )


def test_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, 0, id) AS value")
    sample = collect_rows(sample_distinct_rows(df, 100, 30_000))
    assert len(set(sample)) == 100
    assert collect_rows(sample_distinct_rows(df.repartition(3), 100, 30_000)) == sample
    assert collect_rows(sample_distinct_rows(spark.range(3), 100, 3)) == [
        (0,),
        (1,),
        (2,),
    ]
