import pytest

from gaugeline import CD, CD_SHAPE, DatabaseStaging, DatabaseTable, KeyedTable, promote
from gaugeline.cli import main
from tests.builders import make_csv, make_landing_folder, make_cd_load
from tests.compare import collect_rows

FAMILIES_TOML = """
[GH]
header = ["Production Code", "Unit ID", "Width"]
measure_headers = ["Width"]
production = { key = { production_code = 5, unit_id = 25 }, measures = ["width"] }
"""


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding `@name` to `tmp_path / name`."""

    def run_command(command, *extra_args):
        main(
            [
                *(
                    str(tmp_path / arg[1:]) if arg[0] == "@" else arg
                    for arg in command.split()
                ),
                *extra_args,
            ]
        )

    return run_command


def test_run_loads_custom_family_from_landing_to_production(spark, tmp_path, run):
    (tmp_path / "families.toml").write_text(FAMILIES_TOML)
    make_landing_folder(
        spark,
        tmp_path / "landing",
        {"raw/a.csv": b"Production Code,Unit ID,Width\nGH001,007,2.5\n"},
    )
    run(
        "run --landing @landing --staging @staging --production @production --families @families.toml"
    )
    table = KeyedTable(spark, tmp_path / "production/gh_production")
    assert collect_rows(table.read(), "unit_id", "width") == [("007", 2.5)]


def test_ingest_compact_and_promote_run_as_separate_commands(
    spark, tmp_path, database, run, capsys
):
    files = {
        "in/CD001.csv": make_csv("CD001,U1,1,2,3,4"),
        "in/notes.csv": make_csv("CD001,U2,1,2,3,4"),
    }
    make_landing_folder(spark, tmp_path / "landing", files)
    for expected in ("loaded", "no new files"):
        run(
            "ingest --landing @landing --prefix in/ --staging @staging --check-names --only-new"
        )
        assert expected in capsys.readouterr().out
        run("compact --staging @staging")
    run(f"promote --staging @staging --production {database.url} --table stg_CD001")
    assert collect_rows(database.read("cd_production"), "unit_id") == [("U1",)]


def test_promotes_header_named_staging_to_schema_qualified_table(spark, database, run):
    with database.transaction() as execute:
        execute('CREATE SCHEMA "plant"')
    target = DatabaseTable(database, "plant.units")
    promote(make_cd_load(spark, [("U1", 1.0)]), target, CD_SHAPE)
    DatabaseStaging(database, header_names=True).append(
        {CD: make_cd_load(spark, [("U1", 2.0), ("U2", 2.0)])}
    )
    run(
        f"promote --staging {database.url} --header-names --production {database.url} --target CD=plant.units"
    )
    assert collect_rows(target.read(), "unit_id", "column_a_stage_a") == [
        ("U1", 2.0),
        ("U2", 2.0),
    ]
    assert database.tables("plant") == ["units"]
    assert not {"plant.units", "cd_production"} & set(database.tables())


def test_run_from_inventory_then_withdraw_and_replay(spark, tmp_path, run, capsys):
    files = {
        "raw/a.csv": make_csv("CD001,U1,1,2,3,4"),
        "raw/b.csv": make_csv("x,U,1,2,3,4", "CD001,U2,1,2,3,4"),
    }
    make_landing_folder(spark, tmp_path / "landing", files).manifest().write.parquet(
        str(tmp_path / "inventory")
    )
    make_landing_folder(
        spark, tmp_path / "landing", {"raw/unlisted.csv": make_csv("CD001,U3,1,2,3,4")}
    )
    run(
        "run --landing @landing --inventory @inventory --staging @staging --production @production"
    )
    table = KeyedTable(spark, tmp_path / "production/cd_production")
    assert collect_rows(table.read(), "unit_id") == [("U1",)]

    table.read().limit(0).write.parquet(str(tmp_path / "backup"))
    run(
        "withdraw --staging @staging --production @production --family CD --loads @staging/CD --backup @backup"
    )
    assert table.read().count() == 0
    capsys.readouterr()
    run("replay --landing @landing --staging @staging")
    assert "loaded" in capsys.readouterr().out


def test_watch_promotes_new_files_incrementally(spark, tmp_path, run):
    for unit in ("U1", "U2"):
        make_landing_folder(
            spark,
            tmp_path / "landing",
            {f"raw/{unit}.csv": make_csv(f"CD001,{unit},1,2,3,4")},
        )
        run(
            "watch --landing @landing --staging @staging --production @production --progress @progress"
        )
    assert collect_rows(
        KeyedTable(spark, tmp_path / "production/cd_production").read(), "unit_id"
    ) == [("U1",), ("U2",)]


def test_query_writes_output_to_parquet(spark, tmp_path, sample_snapshot):
    main(
        [
            "query",
            "feed_column_profile",
            "--data",
            sample_snapshot,
            "--output",
            str(tmp_path / "profile"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 19


def test_command_errors_propagate(run):
    with pytest.raises(FileNotFoundError):
        run("ingest --landing @absent --staging @staging")
