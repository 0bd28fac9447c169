"""Data quality audits of parsed rows before cleaning: rows dropped per rule and per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.families import CODE, Family
from gaugeline.functions.sql import (
    with_columns,
    literal,
    literal_list,
    quoted,
    aggregate_by,
)
from gaugeline.functions.values import normalize_code, is_complete, is_well_formed
from gaugeline.operators.stack import FamilyDataFrames, union_families


def daily_quality(feeds: FamilyDataFrames) -> DataFrame:
    """Count the rows dropped by each cleaning rule, and the rows kept, per family and arrival day.

    A group of identical rows is attributed to the day of its first row. The remaining rows with a
    valid code are duplicates, so they are counted by subtraction, without ranking. Grouping sets
    aggregate each feed in one scan, both by identical rows and by delivery (a file's rows on one day).
    """

    def aggregate_feed(family: Family, df: DataFrame) -> DataFrame:
        delivery_keys = ["source_file", "day"]
        dedup_keys = ["source_file", *family.columns]
        agg_exprs = (
            "grouping(day) = 0 AS is_delivery",
            "min_by(to_date(arrived_at), row_no) AS arrival_day",
            "count(1) AS rows",
            "count_if(is_valid) AS valid_rows",
            "bool_and(is_complete) AS complete",
        )
        flagged_df = with_columns(
            df,
            day="to_date(arrived_at)",
            is_valid=is_well_formed(CODE),
            is_complete=is_complete(family.columns),
        )
        grouped = flagged_df.groupingSets(
            [delivery_keys, dedup_keys], *delivery_keys, *family.columns
        )
        return grouped.agg(*map(F.expr, agg_exprs)).drop(
            *delivery_keys, *family.columns
        )

    is_valid_group = "NOT is_delivery AND valid_rows > 0"
    return aggregate_by(
        union_families(feeds, aggregate_feed),
        ["family", "arrival_day"],
        files="count_if(is_delivery)",
        rows_read="sum(IF(is_delivery, rows, 0))",
        invalid_code_rows="sum(IF(is_delivery, rows - valid_rows, 0))",
        duplicate_rows=f"sum(IF(is_delivery, valid_rows, 0)) - count_if({is_valid_group})",
        incomplete_rows=f"count_if({is_valid_group} AND NOT complete)",
        kept_rows=f"count_if({is_valid_group} AND complete)",
    )


def column_profile(feeds: FamilyDataFrames) -> DataFrame:
    """Profile every data column. `sole_null_rows` counts rows dropped because only this column is null."""

    def unpivot_columns(family: Family, df: DataFrame) -> DataFrame:
        null_count_expr = " + ".join(
            f"int({quoted(column)} IS NULL)" for column in family.columns
        )
        stack_args = ", ".join(
            (
                f"{literal(column)}, string(NULL), {quoted(column)}"
                if column in family.measures
                else f"{literal(column)}, {quoted(column)}, double(NULL)"
            )
            for column in family.columns
        )
        return with_columns(df, nulls=null_count_expr).selectExpr(
            "nulls",
            f"stack({len(family.columns)}, {stack_args}) AS (column_name, text, number)",
        )

    group_keys = ["family", "column_name"]
    is_null = "text IS NULL AND number IS NULL"
    value_counts_df = aggregate_by(
        union_families(feeds, unpivot_columns),
        [*group_keys, "text", "number"],
        rows="count(1)",
        one_null_rows="count_if(nulls = 1)",
    )

    def build_placeholder_rows(family: Family, df: DataFrame) -> DataFrame:
        names_expr = f"explode(array({literal_list(family.columns)})) AS column_name"
        return df.sparkSession.range(1, numPartitions=1).selectExpr(
            names_expr, "0L AS rows", "0L AS one_null_rows"
        )

    # Add a zero-count null placeholder per column so that empty feeds still appear in the profile.
    return aggregate_by(
        value_counts_df.unionByName(
            union_families(feeds, build_placeholder_rows), allowMissingColumns=True
        ),
        group_keys,
        null_rows=f"sum(IF({is_null}, rows, 0))",
        sole_null_rows=f"sum(IF({is_null}, one_null_rows, 0))",
        distinct_values=f"count_if(NOT ({is_null}))",
        max_length="max(length(text))",
        min_value="min(number)",
        max_value="max(number)",
    )


def malformed_codes(feeds: FamilyDataFrames) -> DataFrame:
    """Summarize each malformed code, along with its normalized (trimmed and uppercased) form."""
    malformed_df = aggregate_by(
        union_families(feeds).where(
            f"{CODE} IS NOT NULL AND NOT {is_well_formed(CODE)}"
        ),
        ["family", CODE],
        feed_rows="count(1)",
        files="count(DISTINCT source_file)",
        first_seen="min(arrived_at)",
        last_seen="max(arrived_at)",
    )
    return with_columns(malformed_df, corrected_code=normalize_code(CODE))


def codes_per_file(feeds: FamilyDataFrames) -> DataFrame:
    """Check that each file contains exactly one well-formed code and is named after it."""
    codes_df = with_columns(
        union_families(feeds), code=f"IF({is_well_formed(CODE)}, {CODE}, NULL)"
    )
    files_df = aggregate_by(
        codes_df.select("family", "source_file", "code").distinct(),
        ["family", "source_file"],
        codes="count(code)",
        expected_name="IF(count(code) = 1, concat(min(code), '.csv'), NULL)",
    )
    return with_columns(
        files_df,
        verdict="""CASE WHEN codes = 0 THEN 'missing_code'
                        WHEN codes > 1 THEN 'multiple_codes'
                        WHEN substring_index(source_file, '/', -1) = expected_name THEN 'ok'
                        ELSE 'name_mismatch' END""",
    )
