"""Suggest column mappings for files whose header is missing, reordered or otherwise invalid.

Header repair is positional and can assign values to the wrong column. This module matches on
content instead: a naive Bayes model learns each column's cell features from the accepted files,
and the columns of every other file are matched one-to-one to its family's schema.
Columns that are indistinguishable by content and name, such as repeated readings of one quantity,
keep their order and get a low confidence.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from gaugeline.families import Family, Registry
from gaugeline.functions.sql import with_columns, literal_list, aggregate_by
from gaugeline.functions.values import (
    normalize_code,
    is_number,
    is_well_formed,
    to_number,
)
from gaugeline.operators.lookup import join_lookup
from gaugeline.operators.sample import sample_distinct_rows
from gaugeline.operators.validate import family_lookup_expr, check_headers, header_of
from gaugeline.session import num_tasks_for_bytes
from gaugeline.sources.csv_files import CsvFiles

TRAINING_RECORDS = 20_000

# Smoothing probability for a feature never observed in a column.
_UNSEEN_PROBABILITY = 1e-4
# Bonuses added to the mean per-cell log-likelihood for a matching name, and for a matching
# position among the measure columns or among the text columns.
_NAME_BONUS = 4.0
_ORDER_BONUS = 0.7
# Minimum score required to map a column to one of the family's column names.
_MIN_SCORE = 8.0

# Features extracted from each cell. The first is a constant used to count cells.
_FEATURE_EXPRS = (
    "'cell'",
    "coalesce('code ' || left(code, 2), 'wording ' || regexp_replace(field, '[0-9]+', '9'))",
    r"""IF(number IS NULL, 'outline ' || regexp_replace(field, '[\\p{L}0-9]+', 'a'),
           'size ' || floor(3 * asinh(number)))""",
    """IF(number IS NULL, 'length ' || floor(3 * ln(length(field))),
          'decimals ' || length(substring_index(field, '.', -1)))""",
    "'size for ' || record_code || ' ' || floor(25 * asinh(number))",
)
_FILE_KEYS = ("source_file", "family", "header_is_data")
_COLUMN_KEYS = ("source_file", "header_is_data", "column_no", "found_name")


def suggest_mappings(
    files: CsvFiles, registry: Registry, training_records: int = TRAINING_RECORDS
) -> DataFrame:
    """Return one row per column of each readable file whose header is not accepted as is.

    The model is trained on a hash-based sample of at most `training_records` records from accepted
    files. The other files are scored in full.

    `family` is the most frequent registered family among the file's codes, across all columns.
    When `suggested_name` is null, `reason` explains why. `confidence`, from 0 to 1, is the softmax
    probability of the suggested name over the family's column names.
    `header_is_data` flags headerless files, detected by a code or a number in the first record.
    """
    counts_df = files.scratch.store(
        _count_features(_select_records(files, registry, training_records), registry)
    ).rows
    model = files.scratch.store(
        _fit_feature_weights(counts_df.where("source_file IS NULL"))
    )
    unmapped_df = _with_family(
        counts_df.where("source_file IS NOT NULL").drop("family"), registry
    )
    return _assign_column_names(
        _score_columns(
            join_lookup(unmapped_df, model, ["family", "trait"], "left"), registry
        )
    )


def _select_records(
    files: CsvFiles, registry: Registry, training_records: int
) -> DataFrame:
    """Return all records of the files to map, plus a sample of accepted records with a null `source_file`."""
    chunks_df = with_columns(
        check_headers(files, registry).where("fault IS NULL"),
        source_file="IF(verdict = 'accepted', NULL, source_file)",
        header_is_data=f"""verdict = 'missing_code_column'
                           AND exists(header, name -> {is_well_formed("name")} OR {is_number("name")})""",
    )
    counted_df = with_columns(
        chunks_df,
        accepted="nvl2(source_file, 0, size(records))",
        records="nvl2(source_file, records, NULL)",
    )
    unmapped = files.scratch.store(counted_df, accepted="coalesce(sum(accepted), 0)")
    record_expr = "explode_outer(IF(header_is_data AND rows_before = 0, array_append(records, header), records)) AS record"
    accepted_df = chunks_df.where("source_file IS NULL").selectExpr(
        *_FILE_KEYS, "header", record_expr
    )
    training_df = sample_distinct_rows(
        accepted_df, training_records, unmapped.measured["accepted"]
    )
    unmapped_df = unmapped.rows.where("source_file IS NOT NULL").selectExpr(
        *_FILE_KEYS, "header", record_expr
    )
    return unmapped_df.union(
        training_df.repartition(num_tasks_for_bytes(chunks_df.sparkSession))
    )


def _count_features(records_df: DataFrame, registry: Registry) -> DataFrame:
    """Count feature occurrences per column. Accepted files are pooled by family."""
    families_sql = literal_list(family.name for family in registry)
    parsed_df = with_columns(
        records_df,
        codes=f"""transform(transform(record, field -> {normalize_code("field")}),
                            code -> IF(left(code, 2) IN ({families_sql}), code, NULL))""",
        numbers=f"transform(record, field -> {to_number('field')})",
    )
    cells_df = with_columns(
        parsed_df, record_code="get(array_compact(codes), 0)"
    ).selectExpr(
        *_FILE_KEYS,
        "record_code",
        """inline(transform(header, (name, at) -> struct(
               at + 1 AS column_no,
               name AS found_name,
               coalesce(get(codes, at), get(record, at)) AS field,
               get(codes, at) AS code,
               get(numbers, at) AS number)))""",
    )
    features_df = cells_df.selectExpr(
        *_COLUMN_KEYS,
        "family",
        f"stack({len(_FEATURE_EXPRS)}, {', '.join(_FEATURE_EXPRS)}) AS trait",
    )
    return aggregate_by(
        features_df.where("trait IS NOT NULL"), features_df.columns, cells="count(1)"
    )


def _fit_feature_weights(counts_df: DataFrame) -> DataFrame:
    """Return a map of header position to log-likelihood weight for each family and feature."""
    join_keys = ["family", "column_no"]
    totals_df = counts_df.where("trait = 'cell'").selectExpr(
        *join_keys, "cells AS all_cells"
    )
    # Safe to broadcast: the totals have only one row per column of each registered family.
    frequencies_df = counts_df.where("trait != 'cell'").join(
        totals_df.hint("broadcast"), join_keys
    )
    return aggregate_by(
        frequencies_df,
        ["family", "trait"],
        evidence=f"map_from_entries(collect_list(struct(column_no, ln(1 + cells / all_cells / {_UNSEEN_PROBABILITY}))))",
    )


def _with_family(counts_df: DataFrame, registry: Registry) -> DataFrame:
    codes_df = counts_df.where(
        f"trait IN ({literal_list(f'code {family.name}' for family in registry)})"
    )
    families_df = aggregate_by(
        codes_df, ["source_file"], family="right(max(struct(cells, trait)).trait, 2)"
    )
    return counts_df.join(families_df, "source_file", "left")


def _score_columns(counts_df: DataFrame, registry: Registry) -> DataFrame:
    """Compute a `scores` array for each column, with one score per name in its `expected_header`."""
    max_columns = max(len(family.header) for family in registry)
    cell_count_expr = "sum(IF(trait = 'cell', cells, 0))"
    likelihoods_sql = ", ".join(
        f"sum(cells * coalesce(evidence[{i}], 0)) / {cell_count_expr}"
        for i in range(1, max_columns + 1)
    )
    columns_df = with_columns(
        aggregate_by(
            counts_df, [*_COLUMN_KEYS, "family"], fits=f"array({likelihoods_sql})"
        ),
        expected_header=family_lookup_expr(registry, header_of),
    )
    is_measure = family_lookup_expr(
        registry,
        lambda family: _array_expr(
            column in family.measures for column in family.columns
        ),
    )
    classified_df = with_columns(
        columns_df,
        is_measure=f"({is_measure})[array_position(fits, array_max(fits)) - 1]",
    )
    ranked_df = with_columns(
        classified_df,
        place="row_number() OVER (PARTITION BY source_file, is_measure ORDER BY column_no) - 1",
    )

    def build_positions_expr(family: Family) -> str:
        text_positions = map(family.columns.index, family.text_columns)
        return f"IF(is_measure, {_array_expr(sorted(family.measure_positions))}, {_array_expr(text_positions)})"

    actual_name, expected_name = (
        f"regexp_replace(lower({name}), '[^a-z0-9]', '')"
        for name in ("found_name", "name")
    )
    return with_columns(
        ranked_df,
        scores=f"""transform(expected_header, (name, at) -> fits[at]
                       + {_NAME_BONUS} / (1 + levenshtein({actual_name}, {expected_name}))
                       + IF(at = get({family_lookup_expr(registry, build_positions_expr)}, place), {_ORDER_BONUS}, 0))""",
    )


def _array_expr(values: Iterable[int]) -> str:
    return f"array({', '.join(map(str, values))})"


def _assign_column_names(columns_df: DataFrame) -> DataFrame:
    """Greedily match columns to names by descending score. Each file's group has one row per header column."""
    files_df = aggregate_by(
        columns_df,
        ["source_file", "family", "header_is_data", "expected_header"],
        columns="collect_list(struct(column_no, found_name, scores))",
    )
    candidates_df = with_columns(
        files_df,
        offers="""sort_array(flatten(transform(columns, c -> transform(
                      c.scores, (score, at) -> struct(score, c.column_no, at)))), false)""",
    )
    matched_df = with_columns(
        candidates_df,
        pairs=f"""aggregate(offers, slice(offers, 1, 0), (pairs, offer) -> IF(
                      offer.score < {_MIN_SCORE}
                          OR exists(pairs, pair -> pair.column_no = offer.column_no OR pair.at = offer.at),
                      pairs,
                      concat(pairs, array(offer))))""",
    )
    mappings_df = with_columns(
        matched_df.selectExpr(
            "source_file",
            "family",
            "header_is_data",
            "expected_header",
            "pairs",
            "inline(columns)",
        ),
        pair="get(filter(pairs, pair -> pair.column_no = column_no), 0)",
    )
    return mappings_df.selectExpr(
        "source_file",
        "column_no",
        "found_name",
        "header_is_data",
        "family",
        "expected_header[pair.at] AS suggested_name",
        "pair.at + 1 AS suggested_column_no",
        "1 / aggregate(scores, 0D, (total, score) -> total + exp(score - pair.score)) AS confidence",
        """CASE WHEN pair IS NOT NULL THEN NULL
                WHEN family IS NOT NULL THEN 'fits no free column of the family'
                WHEN found_name RLIKE '[;|\t]' THEN 'seems not to be separated by commas'
                ELSE 'the file has no code of a registered family' END AS reason""",
    )
