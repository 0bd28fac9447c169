"""Exact statistics of the staged measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugeline.families import CODE, STAGED_ORDER
from gaugeline.functions.sql import with_columns, aggregate_by
from gaugeline.functions.values import row_mean
from gaugeline.operators.lookup import join_lookup
from gaugeline.operators.ranks import order_statistics
from gaugeline.operators.stack import FamilyDataFrames, union_families, unpivot_measures
from gaugeline.storage.scratch import Scratch


def describe_measures(staged_dfs: FamilyDataFrames) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact median per code and measure."""
    group_keys = ["family", CODE, "measure"]
    stats_df = order_statistics(
        union_families(
            staged_dfs, lambda family, df: unpivot_measures(df, [CODE], family.measures)
        ),
        group_keys,
        "reading",
        ranks={"low_middle": "(n + 1) div 2", "high_middle": "n div 2 + 1"},
        aggregates={
            "readings": "count(1)",
            "mean_value": "avg(reading)",
            "stddev_value": "IF(count(1) > 1 AND min(reading) = max(reading), 0, stddev_samp(reading))",
            "min_value": "min(reading)",
            "max_value": "max(reading)",
        },
    )
    return with_columns(
        stats_df, median_value="low_middle / 2 + high_middle / 2"
    ).select(
        *group_keys,
        "readings",
        "mean_value",
        "stddev_value",
        "min_value",
        "median_value",
        "max_value",
    )


def find_outliers(
    staged_df: DataFrame, measures: Sequence[str], iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return the readings more than `iqr_multiplier` interquartile ranges below Q1 or above Q3.

    Quartiles are computed exactly per code and measure. Exact duplicate rows count once.
    """
    scratch = Scratch(staged_df.sparkSession)
    group_keys = [CODE, "measure"]
    distinct_df = scratch.store(
        staged_df.select(*STAGED_ORDER, CODE, *measures).distinct()
    ).rows
    readings_df = unpivot_measures(distinct_df, [*STAGED_ORDER, CODE], measures)
    quartiles_df = order_statistics(
        readings_df,
        group_keys,
        "reading",
        {"q1": "(n + 3) div 4", "q3": "(3 * n + 3) div 4"},
    )
    bounds_df = quartiles_df.selectExpr(
        *group_keys,
        f"q1 - {iqr_multiplier}D * (q3 - q1) AS low_fence",
        f"q3 + {iqr_multiplier}D * (q3 - q1) AS high_fence",
    )
    joined_df = join_lookup(readings_df, scratch.store(bounds_df), group_keys)
    return joined_df.where("reading < low_fence OR reading > high_fence").select(
        "source_file",
        "processing_ts",
        "row_no",
        "measure",
        CODE,
        "reading",
        "low_fence",
        "high_fence",
    )


def daily_trend(
    staged_df: DataFrame, measures: Sequence[str], lookback_days: int = 7
) -> DataFrame:
    """Compare each code's daily mean reading with its mean over the previous `lookback_days` calendar days.

    The window runs over daily aggregates, so it holds one row per day regardless of a code's row count.
    """
    readings_df = with_columns(
        staged_df, load_day="to_date(processing_ts)", reading=row_mean(measures)
    )
    daily_df = aggregate_by(
        readings_df.where("reading IS NOT NULL"),
        [CODE, "load_day"],
        readings="count(1)",
        total="sum(reading)",
    )
    lookback_window = (
        f"OVER (PARTITION BY {CODE} ORDER BY unix_date(load_day) "
        f"RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING)"
    )
    return daily_df.selectExpr(
        CODE,
        "load_day",
        "readings",
        "total / readings AS mean_reading",
        f"coalesce(sum(readings) {lookback_window}, 0) AS prior_readings",
        f"sum(total) {lookback_window} / sum(readings) {lookback_window} AS prior_mean",
    )
