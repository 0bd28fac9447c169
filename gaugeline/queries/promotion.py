"""Queries that transform staged rows and run the promotion job."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeline.audits.production import merge_counts
from gaugeline.families import AB, CD, EF, STANDARD_FAMILIES, Family
from gaugeline.functions.sql import literal
from gaugeline.operators.clean import clean_rows
from gaugeline.operators.shape import (
    AB_SHAPE,
    CD_SHAPE,
    EF_SHAPE,
    STANDARD_SHAPES,
    Candidates,
    Transform,
)
from gaugeline.operators.stack import union_families
from gaugeline.operators.upsert import upsert
from gaugeline.plans.ingest import ingest_parsed
from gaugeline.plans.promote import (
    get_production_table,
    promote,
    promote_all,
    promote_by_month,
    promote_header_named_tables,
    promote_strictly,
    select_latest_candidates,
)
from gaugeline.plans.withdraw import withdraw
from gaugeline.queries import shared_sql as sql
from gaugeline.queries.rehearsal import RUN_TIMESTAMP, SimulatedFailure, Sandbox, stop
from gaugeline.session import run_concurrently
from gaugeline.sources.snapshot import Snapshot
from gaugeline.storage.database import DatabaseStaging, DatabaseTable

_ORIGIN = ("source_file", "processing_ts", "row_no")
_BAD_PERIOD = (datetime(2025, 1, 13), datetime(2025, 1, 27))


def _project_staged_rows(
    snapshot: Snapshot, families: list[Family], column: str
) -> DataFrame:
    return union_families(
        {family: snapshot.staged(family) for family in families},
        lambda family, df: STANDARD_SHAPES[family]
        .project(df)
        .selectExpr(*_ORIGIN, column),
    )


def _run_merge(sandbox: Sandbox, family: Family, transform: Transform) -> DataFrame:
    target = sandbox.production_copy(family)
    promote(sandbox.snapshot.staged(family), target, transform, RUN_TIMESTAMP)
    return target.read()


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the surrogate key used to merge each staged row into production."""
    return _project_staged_rows(Snapshot(spark, data_dir), [AB, CD, EF], "id")


SURROGATE_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{family}' AS family, source_file, processing_ts, row_no, {id_expr} AS id FROM {family.lower()}_staging"
    for family, id_expr in sql.ID_EXPRESSIONS.items()
)


def derived_unit_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each staged child measurement's unit id by concatenating its parent id and child position."""
    return _project_staged_rows(Snapshot(spark, data_dir), [AB, EF], "unit_id")


DERIVED_UNIT_ID_SQL = f"""
SELECT family, source_file, processing_ts, row_no, concat(parent_id, child_position) AS unit_id
FROM {sql.union_families_sql("staging")} WHERE family != 'CD'
"""


def row_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the three measures of every staged EF row."""
    return _project_staged_rows(Snapshot(spark, data_dir), [EF], "row_mean").drop(
        "family"
    )


ROW_MEAN_SQL = f"SELECT source_file, processing_ts, row_no, {sql.ROW_MEAN} AS row_mean FROM ef_staging"


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform EF staging history to production ids, column names and widths so the two can be joined."""
    projected_df = EF_SHAPE.project(Snapshot(spark, data_dir).staged(EF))
    return projected_df.selectExpr(*EF_SHAPE.identity, "comment", "row_mean", *_ORIGIN)


TYPED_PROJECTION_SQL = f"""
SELECT {sql.ID_EXPRESSIONS["EF"]} AS id, left(production_code, 5) AS production_code, left(parent_id, 25) AS parent_id,
       left(child_position, 5) AS child_position, concat(parent_id, child_position) AS unit_id,
       left(comment, 255) AS comment, {sql.ROW_MEAN} AS row_mean, source_file, processing_ts, row_no
FROM ef_staging
"""


def conditional_avg_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot readings into one column per label, averaged by child unit and load."""
    return EF_SHAPE.readings(Snapshot(spark, data_dir).staged(EF)).drop("row_no")


CONDITIONAL_AVG_PIVOT_SQL = f"SELECT * EXCLUDE (row_no) FROM {sql.ef_candidates_sql()}"


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of upserting the cleaned CD feed into production, without writing it."""
    snapshot = Snapshot(spark, data_dir)
    candidates = CD_SHAPE(clean_rows(snapshot.feed(CD), RUN_TIMESTAMP))
    return upsert(
        snapshot.production(CD),
        select_latest_candidates(candidates, RUN_TIMESTAMP, for_join=True),
        candidates.updates,
    )


KEYED_UPSERT_SQL = sql.cd_merge_sql(sql.cleaned_feed_sql("CD"))


def merge_cd_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged unit measurements into their production table."""
    return _run_merge(Sandbox(spark, data_dir), CD, CD_SHAPE)


MERGE_CD_UNITS_SQL = sql.cd_merge_sql()


def merge_ab_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged child measurements per operator into their production table."""
    return _run_merge(Sandbox(spark, data_dir), AB, AB_SHAPE)


MERGE_AB_OPERATORS_SQL = sql.ab_merge_sql()


def merge_ef_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the staged child measurements per label and upsert them into production."""
    return _run_merge(Sandbox(spark, data_dir), EF, EF_SHAPE)


MERGE_EF_PIVOT_SQL = sql.ef_merge_sql()


def clean_and_merge_ef(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a batch of parsed EF files, average the readings per label and merge them into production."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.production_copy(EF)
    promote(
        clean_rows(sandbox.snapshot.feed(EF), RUN_TIMESTAMP),
        target,
        EF_SHAPE,
        RUN_TIMESTAMP,
    )
    return target.read()


CLEAN_AND_MERGE_EF_SQL = sql.ef_merge_sql(sql.cleaned_feed_sql("EF"))


def promote_to_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the AB feed to staging, then promote the staging tables into the target table."""
    sandbox = Sandbox(spark, data_dir)
    staging_area = sandbox.staging_area()
    target = sandbox.production_copy(AB)
    ingest_parsed(sandbox.snapshot.feed(AB), AB, staging_area, RUN_TIMESTAMP)
    promote(staging_area.read(AB), target, AB_SHAPE, RUN_TIMESTAMP)
    return target.read()


PROMOTE_TO_PRODUCTION_SQL = sql.ab_merge_sql(sql.cleaned_feed_sql("AB"))


def promote_all_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote all staging tables in one run and return merge counts per production code."""
    sandbox = Sandbox(spark, data_dir)
    snapshot = sandbox.snapshot
    run_concurrently(spark, sandbox.production_copy, STANDARD_FAMILIES)
    tables = promote_all(
        sandbox.staging_area(*STANDARD_FAMILIES),
        sandbox.production,
        clock=RUN_TIMESTAMP,
    )

    def get_merge_counts(family: Family, staged_df: DataFrame) -> DataFrame:
        return merge_counts(
            STANDARD_SHAPES[family].project(staged_df),
            snapshot.production(family),
            tables[family].read(),
        )

    return union_families(snapshot.all_staged(), get_merge_counts)


PROMOTE_ALL_FAMILIES_SQL = " UNION ALL ".join(
    f"""SELECT '{family}' AS family, coalesce(t.production_code, w.production_code) AS production_code,
               count(*) FILTER (t.id IS NULL) AS inserted, count(*) FILTER (t.id = w.id) AS matched,
               count(*) FILTER (w.id IS NULL) AS kept, count(*) AS rows_after
        FROM {family.lower()}_production t FULL JOIN {sql.latest_per_id_sql(candidates)} w ON t.id = w.id
        GROUP BY ALL"""
    for family, candidates in (
        ("AB", sql.ab_candidates_sql()),
        ("CD", sql.cd_candidates_sql()),
        ("EF", sql.ef_candidates_sql()),
    )
)


def promote_custom_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote AB with a custom transform that adds measure B to the target schema."""

    def project_both_measures(staged_df: DataFrame) -> Candidates:
        projected_df = AB_SHAPE.project(staged_df, carry=["column_b_stage_a"])
        return Candidates(projected_df, updates=AB.measures)

    merged_df = _run_merge(Sandbox(spark, data_dir), AB, project_both_measures)
    return merged_df.selectExpr(*AB_SHAPE.identity, *AB.measures, "updated_at")


PROMOTE_CUSTOM_TRANSFORM_SQL = sql.merge_sql(
    f"(SELECT * EXCLUDE (updated_at), NULL::DOUBLE AS {sql.B}, updated_at FROM ab_production)",
    sql.ab_candidates_sql(measures=f"{sql.A}, {sql.B}"),
    [sql.A, sql.B],
)


def promote_in_batches_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote AB in monthly batches, resuming after a simulated failure between a merge and its checkpoint."""
    sandbox = Sandbox(spark, data_dir)
    staged_df = sandbox.snapshot.staged(AB)
    with suppress(SimulatedFailure):
        promote_by_month(
            staged_df,
            sandbox.production_copy(AB),
            AB_SHAPE,
            sandbox.progress,
            after_merge=stop,
        )
    target = get_production_table(spark, sandbox.production, AB)
    promote_by_month(staged_df, target, AB_SHAPE, sandbox.progress)
    return target.read()


PROMOTE_IN_BATCHES_WITH_RESTART_SQL = f"""
WITH inserted AS (
    SELECT * EXCLUDE (processing_ts, source_file, row_no),
           date_trunc('month', processing_ts) + INTERVAL 1 MONTH AS updated_at
    FROM {sql.ab_candidates_sql()} WHERE id NOT IN (SELECT id FROM ab_production)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at, {sql.LATEST_FIRST}) = 1)
SELECT t.* REPLACE (if(w.id IS NULL, t.{sql.A}, w.{sql.A}) AS {sql.A})
FROM (FROM ab_production UNION ALL BY NAME FROM inserted) t
LEFT JOIN {sql.latest_per_id_sql(sql.ab_candidates_sql())} w ON t.id = w.id
"""


def promote_strict_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject CD staging tables with duplicate ids, merge the rest and return the conflicts."""
    sandbox = Sandbox(spark, data_dir)
    conflicts_location = sandbox.scratch.location("conflicts")
    return promote_strictly(
        sandbox.snapshot.staged(CD),
        sandbox.production_copy(CD),
        CD_SHAPE,
        conflicts_location,
        RUN_TIMESTAMP,
    )


PROMOTE_STRICT_CONFLICTS_SQL = f"""
SELECT *, id IN (SELECT id FROM cd_production) AS is_stored
FROM (SELECT staging_table, {sql.ID_EXPRESSIONS["CD"]} AS id, count(*) AS staged_rows,
             count(DISTINCT (source_file, processing_ts)) AS loads,
             count(DISTINCT [{sql.A}, {sql.B}, {sql.C}, {sql.D}]) AS readings
      FROM cd_staging GROUP BY ALL HAVING count(*) > 1)
"""


def merge_in_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = "cd_production",
) -> DataFrame:
    """Upsert the staged unit measurements into a copy of their production table in a relational database."""
    sandbox = Sandbox(spark, data_dir)
    with sandbox.database(url) as database:
        target = DatabaseTable(database, table).create(sandbox.snapshot.production(CD))
        promote(sandbox.snapshot.staged(CD), target, CD_SHAPE, RUN_TIMESTAMP)
        return sandbox.scratch.store(target.read()).rows


MERGE_IN_DATABASE_SQL = MERGE_CD_UNITS_SQL


def promote_legacy_staging(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Promote a legacy loader's EF tables, which use CSV headers as column names, into `plant.unit_means`."""
    sandbox = Sandbox(spark, data_dir)
    family = next(
        family for family in sandbox.snapshot.registry() if family.name == EF.name
    )
    staged_df = sandbox.snapshot.staged(EF)
    with sandbox.database(url) as database:
        with database.transaction() as execute:
            execute('CREATE SCHEMA "plant"')
        DatabaseTable(database, "plant.unit_means").create(
            sandbox.snapshot.production(EF)
        )
        DatabaseStaging(database, header_names=True, suffixes=False).append(
            {family: staged_df}
        )
        table_names = [
            name for (name,) in staged_df.select("staging_table").distinct().collect()
        ]
        target = promote_header_named_tables(
            database, table_names, family, "plant.unit_means", RUN_TIMESTAMP, EF_SHAPE
        )
        return sandbox.scratch.store(target.read()).rows


# Legacy rows have no source file, so the truncated key columns replace it as the deduplication tiebreaker.
_WITHOUT_FILES = (
    "(SELECT * REPLACE (NULL AS source_file, NULL AS row_no) FROM ef_staging)"
)
PROMOTE_LEGACY_STAGING_SQL = sql.merge_sql(
    "ef_production",
    f"""(SELECT * REPLACE (rank() OVER (PARTITION BY id ORDER BY production_code, parent_id NULLS FIRST,
                                        child_position NULLS FIRST, unit_id) AS source_file)
         FROM {sql.ef_candidates_sql(_WITHOUT_FILES)})""",
    list(EF_SHAPE.values),
)


def withdraw_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote CD, roll back two weeks of January loads and report the action taken for each id."""
    sandbox = Sandbox(spark, data_dir)
    staging_area = sandbox.staging_area(CD)
    target = sandbox.production_copy(CD)
    staged_df = staging_area.read(CD)
    promote(staged_df, target, CD_SHAPE, RUN_TIMESTAMP)
    ids_df = target.read().select("id")
    bad_loads_df = staged_df.where(
        "processing_ts >= {} AND processing_ts < {}".format(*map(literal, _BAD_PERIOD))
    )
    report_df = withdraw(
        staging_area,
        CD,
        CD_SHAPE,
        target,
        sandbox.snapshot.production(CD),
        bad_loads_df,
    )
    actions_df = ids_df.join(report_df, "id", "left").fillna(
        {"action": "kept", "withdrawn_rows": 0}
    )
    return actions_df.join(target.read(), "id", "left")


_IS_WITHDRAWN = "(processing_ts >= '{}' AND processing_ts < '{}')".format(*_BAD_PERIOD)
_REMAINING = f"(FROM cd_staging WHERE NOT {_IS_WITHDRAWN})"
WITHDRAW_LOADS_SQL = f"""
SELECT id, CASE WHEN lost IS NOT TRUE THEN 'kept' WHEN source_file IS NOT NULL THEN 'replaced'
                WHEN id IN (SELECT id FROM cd_production) THEN 'restored' ELSE 'deleted' END AS action,
       coalesce(withdrawn, 0) AS withdrawn_rows, source_file, afterwards.* EXCLUDE (id)
FROM (SELECT id FROM ({sql.cd_merge_sql()}))
LEFT JOIN (SELECT id, {_IS_WITHDRAWN} AS lost FROM {sql.latest_per_id_sql(sql.cd_candidates_sql())}) USING (id)
LEFT JOIN (SELECT id, count(*) AS withdrawn FROM {sql.cd_candidates_sql()} WHERE {_IS_WITHDRAWN} GROUP BY id) USING (id)
LEFT JOIN (SELECT id, source_file FROM {sql.latest_per_id_sql(sql.cd_candidates_sql(_REMAINING))}) USING (id)
LEFT JOIN ({sql.cd_merge_sql(_REMAINING)}) afterwards USING (id)
"""


def rebuild_with_separated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild AB production from staging with a separator between key columns to avoid id collisions."""
    sandbox = Sandbox(spark, data_dir)
    target = get_production_table(spark, sandbox.production, AB)
    promote(
        sandbox.snapshot.staged(AB),
        target,
        replace(AB_SHAPE, separator="\x1f"),
        RUN_TIMESTAMP,
    )
    return target.read()


_SEPARATED_ID = "md5(concat(production_code, chr(31), parent_id, chr(31), child_position, chr(31), operator))"
REBUILD_WITH_SEPARATED_KEYS_SQL = f"""
SELECT * EXCLUDE (processing_ts, source_file, row_no), {sql.RUN_TIMESTAMP_SQL} AS updated_at
FROM {sql.latest_per_id_sql(sql.ab_candidates_sql(key=_SEPARATED_ID))}
"""
