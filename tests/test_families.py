import pytest

from gaugeline import AB, CD, EF, STANDARD_FAMILIES, STANDARD_SHAPES, Family
from gaugeline.families import registry_from_table
from gaugeline.settings import parse_settings
from gaugeline.sources.snapshot import Snapshot
from tests.builders import make_df


def test_snapshot_registry_matches_standard_families(spark, sample_snapshot):
    assert Snapshot(spark, sample_snapshot).registry() == STANDARD_FAMILIES


@pytest.mark.parametrize("family", STANDARD_FAMILIES, ids=lambda family: family.name)
def test_declared_schemas_match_stored_tables(spark, sample_snapshot, family):
    snapshot = Snapshot(spark, sample_snapshot)
    for layer, read in {
        "feed": snapshot.feed,
        "staging": snapshot.staged,
        "production": snapshot.production,
    }.items():
        stored_df = spark.read.parquet(
            f"{sample_snapshot}/{family.name.lower()}_{layer}.parquet"
        )
        assert read(family).dtypes == stored_df.dtypes


@pytest.mark.parametrize(
    "arguments",
    [
        ("xy", ["Production Code"]),
        ("XY", ["A"]),
        ("XY", ["Production Code", "Unit ID", "unit id"]),
        ("XY", ["Production Code", "Row No"]),
        ("XY", ["Production Code", "A"], ["B"]),
        ("XY", ["Production Code"], ["Production Code"]),
    ],
)
def test_family_rejects_invalid_definition(arguments):
    with pytest.raises(ValueError):
        Family(*arguments)


def test_registry_rejects_duplicate_family_names(spark):
    registry_df = make_df(
        spark,
        [("AB", AB.header), ("AB", CD.header)],
        "family string, expected_header array<string>",
    )
    with pytest.raises(ValueError, match="twice"):
        registry_from_table(registry_df)


def test_settings_extend_and_override_standard_families():
    assert parse_settings().shapes == STANDARD_SHAPES
    settings = parse_settings("""
        [CD]
        header = ["Production Code", "Unit ID"]

        [GH]
        header = ["Production Code", "Unit ID", "Phase", "Width"]
        measure_headers = ["Width"]

        [GH.production]
        key = { production_code = 5, unit_id = 10 }
        measures = ["width"]
        pivot = { label = "phase", columns = { Hot = "hot" } }
        """)
    *_, new_family = settings.registry
    assert [family.name for family in settings.registry] == ["AB", "CD", "EF", "GH"]
    assert list(settings.shapes) == [AB, EF, new_family]
    assert settings.shapes[new_family].values == ("hot",)
