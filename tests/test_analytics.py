"""Test sketches and models against brute-force results or held-out rows, including large-input code paths."""

import csv
import io
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from gaugeline import AB, CD, STANDARD_FAMILIES
from gaugeline.analytics.code_recovery import fit_code_model
from gaugeline.analytics.header_mapping import suggest_mappings
from gaugeline.analytics.models import anomaly_scores, estimate_missing
from gaugeline.analytics.offsets import estimate_offsets
from gaugeline.analytics.sketches import frequent_labels
from gaugeline.analytics.units import version_history
from gaugeline.operators import lookup
from gaugeline.sources.snapshot import Snapshot
from tests.builders import T1, make_landing_archive, make_csv, make_df, load
from tests.compare import collect_rows

MEASURES = list(CD.measures)


def has_valid_code(pdf):
    return pdf.production_code.str.match(r"[A-Z]{2}[0-9]{3}\Z", na=False)


def test_frequent_labels_finds_borderline_label_in_long_tail(spark):
    label_expr = "CASE WHEN id % 500 = 0 THEN 'barely' WHEN id % 1001 = 1 THEN 'rare' ELSE string(id) END AS comment"
    assert collect_rows(
        frequent_labels(spark.range(100_000).selectExpr(label_expr))
    ) == [("barely", 200, False)]


def test_models_are_numerically_stable_with_extreme_outlier(spark):
    rng = np.random.default_rng(7)
    groups = {}
    for code, outlier in {"CD001": 999_999, "CD002": 9_999_999, "CD003": 1e9}.items():
        features = rng.normal(10, 0.5, (40, 3))
        groups[code] = np.vstack(
            [
                np.column_stack(
                    [features, features @ [1, 2, -1] + rng.normal(0, 0.1, 40)]
                ),
                [outlier] * 4,
            ]
        )
    collinear_points = groups["CD002"].copy()
    collinear_points[:, 2] = collinear_points[:, :2] @ [0.3, 0.7]
    incomplete_row = [10.0, 10.0, 10.0, None]
    all_groups = groups | {"CD009": collinear_points}
    rows = [
        (code, "U", *row)
        for code, points in all_groups.items()
        for row in [*points.tolist(), incomplete_row]
    ]
    df = make_df(spark, rows, CD.data_schema)
    scores = collect_rows(anomaly_scores(df, MEASURES), "production_code", "score")
    estimates = dict(
        collect_rows(
            estimate_missing(df, MEASURES[3], MEASURES[:3]),
            "production_code",
            "estimate",
        )
    )

    for code, points in groups.items():
        group_scores = [score for row_code, score in scores if row_code == code]
        q = np.linalg.qr(points - points.mean(axis=0)).Q
        assert group_scores == pytest.approx(
            sorted(40 * np.square(q).sum(axis=1)), rel=1e-4
        )
        assert sum(group_scores) == pytest.approx(160, rel=1e-6)
        q, r = np.linalg.qr(np.column_stack([np.ones(41), points[:, :3]]))
        assert estimates[code] == pytest.approx(
            np.linalg.solve(r, q.T @ points[:, 3]) @ [1, 10, 10, 10]
        )
    assert {
        estimates["CD009"],
        *(score for code, score in scores if code == "CD009"),
    } == {None}


def test_models_return_null_for_constant_or_collinear_measures(spark):
    rng = random.Random(6)
    measure_factories = {
        "CD001": lambda a, b, c: (a, b, 0.1, c),
        "CD002": lambda a, b, c: (a, b, 0.3 * a - b + 7, c),
        "CD003": lambda a, b, c: (a + 1e6, b * 1e-6, c, 2 * a + c),
    }
    data = [
        (code, "U", *factory(*(rng.random() for _ in "abc")))
        for code, factory in measure_factories.items()
        for _ in range(30)
    ]
    data += [
        (code, "U", *factory(0.5, 0.5, 0.5)[:3], None)
        for code, factory in measure_factories.items()
    ]
    data = make_df(spark, data, CD.data_schema).repartition(5)

    estimates = collect_rows(
        estimate_missing(data, MEASURES[3], MEASURES[:3]), "production_code", "estimate"
    )
    assert estimates == [
        ("CD001", None),
        ("CD002", None),
        ("CD003", pytest.approx(1.5)),
    ]
    assert set(collect_rows(anomaly_scores(data, MEASURES), "score")) == {(None,)}


@pytest.mark.parametrize(("code", "expected"), [("bad", None), ("CD001", "CD001")])
def test_code_model_handles_zero_or_one_training_row(spark, code, expected):
    df = make_df(spark, [(code, "U", 1.0, 2.0, 3.0, 4.0)], CD.data_schema)
    assert collect_rows(fit_code_model(df, MEASURES).predict(df), "predicted_code") == [
        (expected,)
    ]


def test_code_model_predictions_are_unchanged_above_broadcast_limit(
    spark, sample_snapshot, monkeypatch
):
    feed_df = Snapshot(spark, sample_snapshot).feed(CD).dropna(subset=MEASURES)
    model = fit_code_model(feed_df, MEASURES, choice_rows=50)
    broadcast_predictions = collect_rows(model.predict(feed_df))
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", model.centres.nbytes)
    assert collect_rows(model.predict(feed_df)) == broadcast_predictions


@pytest.mark.parametrize("few_operators", [0, 100])
def test_operator_without_shared_units_has_zero_offset(spark, few_operators):
    readings = [
        ("P1", "high", 11.0),
        ("P1", "low", 9.0),
        *(("P2", "alone", 1e12 / i) for i in range(1, 50)),
    ]
    staging_df = load(
        spark,
        AB,
        [
            ("AB001", parent_id, "1", operator, value, None)
            for parent_id, operator, value in readings
        ],
    )
    offsets_df = estimate_offsets(staging_df, iterations=2, few_operators=few_operators)
    assert collect_rows(offsets_df) == [
        ("alone", 49, 1, 0.0),
        ("high", 1, 1, 1.0),
        ("low", 1, 1, -1.0),
    ]


def test_chunked_version_history_matches_unchunked(spark):
    rng = random.Random(8)
    value_pools = {
        "steady": [1.0],
        "seldom": [1.0] * 12 + [None],
        "restless": [1.0, 2.0, None],
    }
    rows = [
        (
            "CD001",
            unit_id,
            *[rng.choice(pool)] * 4,
            T1 + timedelta(seconds=run),
            "a",
            1,
            "stg_CD001",
        )
        for unit_id, pool in value_pools.items()
        for run in rng.sample(range(150), 100)
    ]
    staging_df = make_df(spark, rows, CD.staging_schema)
    assert collect_rows(version_history(staging_df, window_runs=5)) == collect_rows(
        version_history(staging_df)
    )


def test_unmappable_files_are_reported_with_reason(spark, scratch):
    files = {
        "raw/good.csv": make_csv("CD001,U1,1,2,3,4"),
        "raw/semicolons.csv": b"Production Code;Unit ID\nCD001;U1\n",
        "raw/bare.csv": b"name\n",
    }
    suggestions_df = suggest_mappings(
        make_landing_archive(spark, files).read(scratch),
        STANDARD_FAMILIES,
        training_records=1,
    )
    assert collect_rows(suggestions_df, "source_file", "suggested_name", "reason") == [
        ("raw/bare.csv", None, "the file has no code of a registered family"),
        ("raw/semicolons.csv", None, "seems not to be separated by commas"),
    ]
