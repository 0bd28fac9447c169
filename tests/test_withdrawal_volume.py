"""Test that withdrawal handles collisions in the short hashes used to prefilter staging rows."""

from gaugeline import CD, CD_SHAPE, StagingArea, promote, withdraw
from gaugeline.plans.promote import get_production_table
from tests.builders import T1, T2, T3, make_df, make_cd_load
from tests.compare import collect_rows


def test_withdraw_preserves_unrelated_id_on_hash_collision(
    spark, tmp_path, written_plans
):
    hash_groups_sql = "SELECT string(min(id)), string(max(id)) FROM range(300000) GROUP BY hash(md5('CD001' || id))"
    withdrawn_unit, colliding_unit = spark.sql(
        f"{hash_groups_sql} HAVING count(1) > 1"
    ).first()
    staging = StagingArea(spark, tmp_path / "staging")
    target = get_production_table(spark, tmp_path, CD)
    withdrawn_df = make_cd_load(spark, [(withdrawn_unit, 9.0)], T2)
    staging.append(
        {
            CD: make_cd_load(
                spark, [(withdrawn_unit, 1.0), (colliding_unit, 2.0)], T1
            ).union(withdrawn_df)
        }
    )
    promote(staging.read(CD), target, CD_SHAPE, T3)
    written_plans.clear()
    withdraw(
        staging, CD, CD_SHAPE, target, make_df(spark, [], CD_SHAPE.schema), withdrawn_df
    )
    assert collect_rows(target.read(), "column_a_stage_a", "unit_id") == [
        (1.0, withdrawn_unit),
        (2.0, colliding_unit),
    ]
    (plan,) = (plan for path, plan in written_plans.items() if "/_write=" in path)
    assert "Exchange " not in plan.partition("Union")[0]
