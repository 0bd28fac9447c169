"""Tests that per-task memory during compaction stays bounded as staging grows."""

import re

from gaugeline import CD, StagingArea
from gaugeline.plans.compact import compact_staging
from tests.builders import T1, T2, make_cd_load
from tests.compare import collect_rows


def test_compaction_repartitions_by_row_count_before_aggregating(
    spark, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr("gaugeline.session.TASK_ROWS", 2)
    staging = StagingArea(spark, tmp_path)
    num_units = spark.sparkContext.defaultParallelism + 3
    for timestamp in (T1, T2):
        staging.append(
            {
                CD: make_cd_load(
                    spark,
                    [(f"U{i}", None if i % 2 else 0.0) for i in range(num_units)],
                    timestamp,
                )
            }
        )
    compact_staging(staging, CD)
    plan = list(written_plans.values())[-1]
    assert re.search(
        rf", {num_units}\), REPARTITION_BY_NUM", plan.rpartition("Aggregate")[2]
    )
    assert "ENSURE_REQUIREMENTS" not in plan
    assert (
        collect_rows(staging.read(CD), "first_processing_ts", "processing_ts", "copies")
        == [(T1, T2, 2)] * num_units
    )
