"""Roll back bad loads that have already been promoted."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from gaugeline.families import STAGED_ORDER, Family
from gaugeline.functions.sql import with_columns, quoted_list, aggregate_by
from gaugeline.operators.lookup import join_lookup
from gaugeline.operators.shape import Shape
from gaugeline.operators.upsert import upsert
from gaugeline.plans.promote import select_latest_candidates
from gaugeline.storage.scratch import HIGH_COMPRESSION_CODEC, Scratch
from gaugeline.storage.staging import StagingArea
from gaugeline.storage.tables import Target

LOAD_KEY_COLUMNS = ("source_file", "processing_ts")


def withdraw(
    staging: StagingArea,
    family: Family,
    shape: Shape,
    target: Target,
    backup_df: DataFrame,
    loads_df: DataFrame,
) -> DataFrame:
    """Remove the given loads from staging and update `target` as if they had never been promoted.

    `loads_df` contains the `LOAD_KEY_COLUMNS`, and `backup_df` holds the target's rows from before
    staging was promoted. Only ids whose latest row is withdrawn are rewritten. The target is updated
    before staging, so an interrupted run can be retried and reruns are idempotent.

    Returns one row per staged id, with its `withdrawn_rows`, the `source_file` of its latest
    remaining row, and the `action`: `kept`, `replaced` by that row, `restored` from the backup,
    or `deleted`.
    """
    scratch = Scratch(staging.spark)
    withdrawn_loads = scratch.store(
        loads_df.selectExpr(*LOAD_KEY_COLUMNS, "true AS withdrawn").distinct(),
        since="string(min(processing_ts))",
    )
    flagged_df = join_lookup(
        staging.read(family), withdrawn_loads, LOAD_KEY_COLUMNS, "left"
    )
    order_columns = quoted_list(STAGED_ORDER)
    id_summary_df = aggregate_by(
        with_columns(flagged_df, id=shape.id),
        ["id"],
        withdrawn_rows="count(withdrawn)",
        loses_winner=f"max(struct({order_columns}, withdrawn)).withdrawn IS NOT NULL",
        source_file=f"max(IF(withdrawn, NULL, struct({order_columns}))).source_file",
    )
    actions_df = id_summary_df.join(
        backup_df.selectExpr("id", "true AS has_backup"), "id", "left"
    ).selectExpr(
        "id",
        """CASE WHEN NOT loses_winner THEN 'kept' WHEN source_file IS NOT NULL THEN 'replaced'
                WHEN has_backup THEN 'restored' ELSE 'deleted' END AS action""",
        "withdrawn_rows",
        "source_file",
    )
    report = scratch.store(
        actions_df, codec=HIGH_COMPRESSION_CODEC, withdrawn="sum(withdrawn_rows)"
    )
    if not report.measured["withdrawn"]:
        return report.rows

    changed_ids = replace(
        report, rows=report.rows.where("action != 'kept'").select("id")
    )
    # Pre-filter staging on short hashes, which are much cheaper than ids. The join on id then drops hash collisions.
    changed_hashes = replace(
        report, rows=changed_ids.rows.selectExpr("hash(id) AS _hash")
    )
    remaining_df = with_columns(
        flagged_df.where("withdrawn IS NULL"), _hash=f"hash({shape.id})"
    )
    replacements_df = select_latest_candidates(
        shape(join_lookup(remaining_df, changed_hashes, ["_hash"], "left_semi"))
    ).join(changed_ids.rows, "id", "left_semi")
    # Preserve each replaced id's original insert timestamp.
    replacements_df = replacements_df.drop("updated_at").join(
        target.read().select("id", "updated_at"), "id"
    )
    target.replace(
        changed_ids.rows,
        upsert(
            join_lookup(backup_df, changed_ids, ["id"], "left_semi"),
            replacements_df,
            shape.values,
        ),
    )
    since = datetime.fromisoformat(withdrawn_loads.measured["since"])
    staging.rewrite(
        family,
        lambda df: join_lookup(
            df, withdrawn_loads, LOAD_KEY_COLUMNS, "left_anti"
        ).select(df.columns),
        since,
    )
    return report.rows
