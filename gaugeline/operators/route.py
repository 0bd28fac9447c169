"""Route parsed files to staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gaugeline.families import CODE
from gaugeline.functions.sql import aggregate_by
from gaugeline.functions.values import is_complete, is_well_formed, staging_table_name
from gaugeline.operators.clean import data_columns


def route_files(df: DataFrame) -> DataFrame:
    """Return each file's `status`, `staging_table`, `rows_read` and `valid_code_rows`.

    The entire file is routed by the code of its first row that passes cleaning, even if it contains
    multiple codes. A file with no such row has no staging table.
    """
    has_valid_code = is_well_formed(CODE)
    is_valid_row = f"{has_valid_code} AND {is_complete(data_columns(df))}"
    return aggregate_by(
        df,
        ["source_file"],
        status=f"""CASE WHEN count_if({has_valid_code}) = 0 THEN 'no_valid_rows'
                        WHEN count_if({is_valid_row}) = 0 THEN 'empty_after_cleaning'
                        ELSE 'loaded' END""",
        staging_table=staging_table_name(
            f"min_by({CODE}, row_no) FILTER (WHERE {is_valid_row})"
        ),
        rows_read="count(1)",
        valid_code_rows=f"count_if({has_valid_code})",
    )
