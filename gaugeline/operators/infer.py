"""Infer column types from CSV text, following the pandas inference rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugeline.functions.sql import literal, aggregate_by
from gaugeline.functions.values import is_number

_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
_BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"


def infer_column_types(chunks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `column_no`, `column_name`, `missing_values` and `inferred_type` for the readable CSV chunks.

    All records are scanned. Integer columns with missing values are widened to double, and dates remain strings.
    """
    columns_df = chunks.where("fault IS NULL").selectExpr(
        *by,
        """inline(transform(header, (name, position) -> struct(
               position + 1 AS column_no,
               name AS column_name,
               size(records) AS record_count,
               array_compact(transform(records, record -> get(record, position))) AS fields)))""",
    )

    def all_fields_match(predicate: str) -> str:
        return f"bool_and(forall(fields, field -> {predicate}))"

    missing_count = "sum(record_count - size(fields))"
    all_integers = all_fields_match(
        f"field RLIKE {literal(_INTEGER_PATTERN)} AND try_cast(field AS BIGINT) IS NOT NULL"
    )
    return aggregate_by(
        columns_df,
        [*by, "column_no", "column_name"],
        missing_values=missing_count,
        inferred_type=f"""CASE
            WHEN sum(record_count) = 0 THEN 'string'
            WHEN {missing_count} = 0 AND {all_integers} THEN 'bigint'
            WHEN {all_fields_match(is_number("field"))} THEN 'double'
            WHEN {all_fields_match(f"field RLIKE {literal(_BOOLEAN_PATTERN)}")} THEN 'boolean'
            ELSE 'string' END""",
    )
