import pytest
from pyspark.errors import PythonException

from gaugeline import LandingFolder
from gaugeline.audits.landing import check_file_names
from gaugeline.plans.scan import scan_files
from gaugeline.sources import object_tasks
from gaugeline.sources.csv_files import explode_records
from gaugeline.sources.object_tasks import TOO_LONG
from tests.builders import make_landing_archive, make_landing_folder, make_df
from tests.compare import collect_rows


def get_manifest_keys(landing):
    return {key for (key,) in collect_rows(landing.manifest(), "source_file")}


def test_manifest_lists_csv_files_recursively_including_special_names(spark, tmp_path):
    included = {
        "raw/a.csv",
        "raw/_b.csv",
        "raw/.c/d.csv",
        "raw/1/2/3/4/5/e.csv",
        "raw/12:30 ü+%41[x].csv",
    }
    excluded = {
        "raw/b.txt",
        "raw/c.CSV",
        "raw/d.csv.tmp",
        "raw/e.csv/_DONE",
        "raw_old/a.csv",
        "x/raw/a.csv",
    }
    assert (
        get_manifest_keys(
            make_landing_folder(
                spark, tmp_path / "a b%20", dict.fromkeys(included | excluded, b"")
            )
        )
        == included
    )


@pytest.mark.parametrize(
    ("prefix", "expected"),
    [
        ("", {"a.csv", "raw/AB1.csv", "raw/CD1.csv"}),
        ("raw/AB", {"raw/AB1.csv"}),
        ("none/", set()),
    ],
)
def test_manifest_filters_by_literal_prefix(spark, tmp_path, prefix, expected):
    files = dict.fromkeys(["a.csv", "raw/AB1.csv", "raw/CD1.csv"], b"x")
    assert (
        get_manifest_keys(make_landing_folder(spark, tmp_path, files, prefix=prefix))
        == expected
    )


def test_manifest_does_not_truncate_large_listings(spark, tmp_path):
    assert (
        len(
            get_manifest_keys(
                make_landing_folder(
                    spark, tmp_path, {f"raw/{i}.csv": b"" for i in range(2500)}
                )
            )
        )
        == 2500
    )


def test_manifest_raises_on_missing_landing_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LandingFolder(spark, tmp_path / "absent").manifest()


@pytest.mark.parametrize("piece_bytes", [4, 1000])
def test_reports_files_modified_or_deleted_after_listing(
    spark, tmp_path, scratch, piece_bytes
):
    files = dict.fromkeys(
        ["raw/gone.csv", "raw/grown.csv", "raw/same.csv"], b"a\n1\n2\n"
    )
    landing = make_landing_folder(spark, tmp_path, files, piece_bytes=piece_bytes)
    manifest_df = scratch.store(landing.manifest()).rows
    (tmp_path / "raw/gone.csv").unlink()
    (tmp_path / "raw/grown.csv").write_bytes(b"a\n1\n2\n3\n")

    chunks_df = landing.read(scratch, manifest_df).pieces().where("rows_before = 0")

    errors = dict(collect_rows(chunks_df, "source_file", "fault"))
    assert errors.pop("raw/gone.csv").startswith("cannot be fetched")
    assert errors == {
        "raw/grown.csv": "changed since it was listed",
        "raw/same.csv": None,
    }


def test_large_file_deleted_after_validation_retains_all_rows(spark, tmp_path, scratch):
    chunks_df = (
        make_landing_folder(
            spark, tmp_path, {"raw/a.csv": b"a\n1\n2\n3\n"}, piece_bytes=4
        )
        .read(scratch)
        .pieces()
    )
    (tmp_path / "raw/a.csv").unlink()
    assert collect_rows(explode_records(chunks_df), "row_no", "fields") == [
        (1, ["1"]),
        (2, ["2"]),
        (3, ["3"]),
    ]


def test_oversized_record_rejects_only_its_file(spark, tmp_path, scratch, monkeypatch):
    monkeypatch.setattr(object_tasks, "ROW_BYTES", 100)
    files = {
        "raw/line.csv": b"a\n" + b"x" * 500 + b"\n1\n",
        "raw/quoted.csv": b'a\n1\n"' + b"x\n" * 250 + b'"\n1\n',
        "raw/sound.csv": b"a\n" + (b"x" * 40 + b"\n") * 20,
    }
    scan = scan_files(
        make_landing_folder(spark, tmp_path, files, piece_bytes=16), scratch
    )
    assert collect_rows(scan.unreadable) == [
        ("raw/line.csv", TOO_LONG),
        ("raw/quoted.csv", TOO_LONG),
    ]
    assert collect_rows(scan.records, "source_file") == [("raw/sound.csv",)] * 20


def test_restore_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="not a plain relative path"):
        make_landing_archive(spark, {"../outside.csv": b"x"}).restore(
            tmp_path / "landing"
        )
    assert not (tmp_path / "outside.csv").exists()


def test_check_file_names_matches_directory_and_prefix_literally(spark):
    expected = {
        "d.r/AB001.csv": (True, True),
        "d.r/A+001.csv": (True, True),
        "dir/AB001.csv": (False, True),
        "d.r/x/AB001.csv": (False, True),
        "d.r/AA001.csv": (False, False),
        "d.r/AB01.csv": (False, False),
        "d.r/AB0001.csv": (False, False),
        "d.r/AB００１.csv": (False, False),
        "d.r/AB001.csv\n": (False, False),
    }
    manifest_df = make_df(
        spark, [(key, 1) for key in expected], "source_file string, size_bytes bigint"
    )
    results = check_file_names(manifest_df, "d.r", ["AB", "A+"]).collect()
    assert {
        row.source_file: (row.name_ok, row.base_name_ok) for row in results
    } == expected
