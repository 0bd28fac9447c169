"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gaugeline.functions.sql import with_columns, quoted_list


def sample_distinct_rows(
    df: DataFrame, sample_size: int, estimated_count: int
) -> DataFrame:
    """Sample up to `sample_size` distinct rows out of about `estimated_count`, independent of partitioning.

    Rows are selected deterministically by hash. A pre-filter keeps about twice the sample size, since
    a plain top-k would collect `sample_size` rows from every partition.
    """
    hashed_df = with_columns(
        df, _lot=f"xxhash64({quoted_list(df.columns)}) / pow(2, 64) + 0.5"
    )
    candidates = hashed_df.where(
        f"_lot < {2 * sample_size / max(estimated_count, 1)}D"
    ).distinct()
    return candidates.orderBy("_lot").limit(sample_size).drop("_lot")
