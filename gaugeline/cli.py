"""Command-line interface. A failed job causes a non-zero exit status; a rejected file doesn't."""

from __future__ import annotations

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gaugeline.audits.landing import filter_well_named_files
from gaugeline.plans.compact import compact_staging
from gaugeline.plans.end_to_end import ingest_and_promote
from gaugeline.plans.ingest import ingest, ingest_new_files, replay_rejected, run_totals
from gaugeline.plans.promote import get_production_table, promote_all, promote_new_rows
from gaugeline.plans.withdraw import withdraw
from gaugeline.queries import catalog
from gaugeline.session import get_session
from gaugeline.settings import Settings, parse_settings
from gaugeline.sources.landing import PREFIX, LandingFolder
from gaugeline.storage.database import Database, DatabaseStaging
from gaugeline.storage.paths import escape_glob
from gaugeline.storage.staging import Staging, StagingArea
from gaugeline.streaming.ingest import watch_landing

_CREDENTIAL_ENV_VARS = {
    "user": "GAUGELINE_DB_USER",
    "password": "GAUGELINE_DB_PASSWORD",
}
_OPTIONS = {
    "--landing": {
        "required": True,
        "help": "folder or bucket in which the files arrive",
    },
    "--prefix": {
        "default": PREFIX,
        "help": "what the keys of the files start with (default: %(default)s)",
    },
    "--inventory": {
        "help": "Parquet table of source_file, size_bytes and last_modified to use instead of listing"
    },
    "--staging": {"required": True, "help": "staging folder or JDBC URL"},
    "--header-names": {
        "action": "store_true",
        "help": "the database's staging tables have columns like 'Unit ID', and no file or row number",
    },
    "--target": {
        "action": "append",
        "default": [],
        "metavar": "FAMILY=NAME",
        "help": "a family's production table, such as CD=plant.units; may be repeated",
    },
    "--production": {"required": True, "help": "production folder or JDBC URL"},
    "--families": {"type": Path, "help": "TOML file that declares further families"},
    "--clock": {
        "type": datetime.fromisoformat,
        "help": "time to stamp on the rows, in UTC (default: now)",
    },
    "--only-new": {
        "action": "store_true",
        "help": "skip the files that earlier runs have handled",
    },
    "--retry": {
        "action": "append",
        "default": [],
        "help": "with --only-new, try files of this status again",
    },
    "--check-names": {
        "action": "store_true",
        "help": "skip files that aren't named like AB123.csv",
    },
    "--quarantine": {
        "action": "store_true",
        "help": "keep the dropped rows, with their reasons",
    },
    "--table": {
        "action": "append",
        "help": "promote only this staging table; may be repeated",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "help": "promote only rows staged from this time on",
    },
    "--progress": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "--every": {"help": "interval such as '1 minute' (default: catch up and end)"},
    "--settle": {
        "type": float,
        "default": 10,
        "help": "with --every, seconds that a file must rest (default: 10)",
    },
    "--family": {"required": True, "help": "the letters of the family, such as CD"},
    "--loads": {
        "required": True,
        "help": "Parquet table with the source_file and processing_ts of the bad loads",
    },
    "--backup": {
        "required": True,
        "help": "Parquet copy of the production table from before staging was promoted",
    },
    "--data": {"required": True, "help": "snapshot folder"},
    "--output": {
        "help": "new folder for the result as Parquet (default: show its first rows)"
    },
}


def _load_settings(options: Namespace) -> Settings:
    return parse_settings(
        options.families.read_text(encoding="utf-8") if options.families else ""
    )


def _open_landing(spark: SparkSession, options: Namespace) -> LandingFolder:
    inventory = (
        spark.read.parquet(escape_glob(options.inventory))
        if getattr(options, "inventory", None)
        else None
    )
    return LandingFolder(spark, options.landing, options.prefix, inventory=inventory)


def _target_names(options: Namespace) -> dict[str, str]:
    names = {
        family: name
        for family, _, name in (target.partition("=") for target in options.target)
    }
    if not all(names.values()) or names.keys() - {
        family.name for family in _load_settings(options).shapes
    }:
        raise SystemExit(
            "--target takes a known family and a table, such as CD=plant.units"
        )
    return names


def _show_report(report: DataFrame | None) -> None:
    if report is None:
        print("There are no new files.")
    else:
        run_totals(report).orderBy("status", "family").show(1000, truncate=False)


def _resolve_location(spark: SparkSession, uri: str) -> Database | str:
    if not uri.startswith("jdbc:"):
        return uri
    credentials = {
        name: os.environ[env_var]
        for name, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return Database(spark, uri, credentials)


def _open_staging(spark: SparkSession, options: Namespace) -> Staging:
    location = _resolve_location(spark, options.staging)
    if isinstance(location, Database):
        return DatabaseStaging(
            location,
            lineage=not options.header_names,
            header_names=options.header_names,
        )
    return StagingArea(spark, location)


def _open_staging_folder(spark: SparkSession, options: Namespace) -> StagingArea:
    if options.staging.startswith("jdbc:"):
        raise SystemExit("This command takes a staging folder, not a database.")
    return StagingArea(spark, options.staging)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Validate and clean the landed files, and append them to staging."""
    landing = _open_landing(spark, options)
    registry = _load_settings(options).registry
    manifest = (
        filter_well_named_files(landing.manifest(), registry)
        if options.check_names
        else None
    )
    job = partial(ingest_new_files, retry=options.retry) if options.only_new else ingest
    staging = _open_staging(spark, options)
    _show_report(
        job(
            landing,
            staging,
            registry,
            options.clock,
            manifest=manifest,
            quarantine=options.quarantine,
        )
    )


def _replay(spark: SparkSession, options: Namespace) -> None:
    """Stage the rejected files whose columns can be found by name."""
    landing = _open_landing(spark, options)
    staging = _open_staging(spark, options)
    _show_report(
        replay_rejected(
            landing, staging, _load_settings(options).registry, options.clock
        )
    )


def _promote(spark: SparkSession, options: Namespace) -> None:
    """Merge the staged rows into the production tables."""
    staging = _open_staging(spark, options)
    production = _resolve_location(spark, options.production)
    shapes = _load_settings(options).shapes
    names = _target_names(options)
    promote_all(
        staging,
        production,
        shapes,
        options.clock,
        tables=options.table,
        since=options.since,
        names=names,
    )


def _withdraw(spark: SparkSession, options: Namespace) -> None:
    """Take bad loads out of staging, and put production back to what it would be without them."""
    shapes = _load_settings(options).shapes
    family = next((family for family in shapes if family.name == options.family), None)
    if family is None:
        raise SystemExit(
            f"There is no family {options.family} with a production table."
        )
    target = get_production_table(
        spark,
        _resolve_location(spark, options.production),
        family,
        _target_names(options),
    )
    backup, loads = (
        spark.read.parquet(escape_glob(path))
        for path in (options.backup, options.loads)
    )
    report = withdraw(
        _open_staging_folder(spark, options),
        family,
        shapes[family],
        target,
        backup,
        loads,
    )
    report.groupBy("action").count().orderBy("action").show()


def _run(spark: SparkSession, options: Namespace) -> None:
    """Ingest the landed files and promote them."""
    settings = _load_settings(options)
    result = ingest_and_promote(
        _open_landing(spark, options),
        _open_staging(spark, options),
        _resolve_location(spark, options.production),
        settings.registry,
        settings.shapes,
        options.clock,
        names=_target_names(options),
    )
    _show_report(result.report)


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Ingest files as they land, each exactly once, and promote them if a production is given."""
    landing = _open_landing(spark, options)
    staging = _open_staging(spark, options)
    settings = _load_settings(options)
    names = _target_names(options)
    min_file_age = timedelta(seconds=options.settle if options.every else 0)

    def promote_batch() -> None:
        if options.production:
            production = _resolve_location(spark, options.production)
            promote_new_rows(
                staging,
                production,
                f"{options.progress}/promote",
                settings.shapes,
                names=names,
            )

    watch_landing(
        landing,
        staging,
        f"{options.progress}/ingest",
        settings.registry,
        options.every,
        promote_batch,
        min_file_age,
    ).awaitTermination()


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite a staging folder without the copies that reruns have left."""
    staging = _open_staging_folder(spark, options)
    settings = _load_settings(options)
    for family in settings.registry:
        shape = settings.shapes.get(family)
        compact_staging(
            staging, family, keep_weights=shape is None or shape.pivot is not None
        )
    staging.consolidate_logs()
    print("These folders are no longer used:", *staging.unused_paths(), sep="\n")


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a report, or rehearse a job, on a snapshot."""
    result = catalog()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        "gaugeline", description="From landed CSV measurements to production tables."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, job: Callable[[SparkSession, Namespace], None], *flags: str
    ) -> ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for flag in flags:
            command.add_argument(flag, **_OPTIONS[flag])
        return command

    staging_flags = ("--staging", "--header-names", "--families")
    ingest_flags = ("--landing", "--prefix", *staging_flags)
    production_flags = ("--production", "--target")
    add_command(
        "ingest",
        _ingest,
        *ingest_flags,
        "--inventory",
        "--clock",
        "--only-new",
        "--retry",
        "--check-names",
        "--quarantine",
    )
    add_command("replay", _replay, *ingest_flags, "--inventory", "--clock")
    add_command(
        "promote",
        _promote,
        *staging_flags,
        *production_flags,
        "--clock",
        "--table",
        "--since",
    )
    add_command(
        "withdraw",
        _withdraw,
        "--staging",
        "--families",
        *production_flags,
        "--family",
        "--loads",
        "--backup",
    )
    add_command("run", _run, *ingest_flags, "--inventory", *production_flags, "--clock")
    watch = add_command(
        "watch", _watch, *ingest_flags, "--target", "--progress", "--every", "--settle"
    )
    watch.add_argument("--production", help=_OPTIONS["--production"]["help"])
    add_command("compact", _compact, "--staging", "--families")
    query = add_command("query", _query, "--data", "--output")
    query.add_argument(
        "name", choices=sorted(catalog()), metavar="NAME", help="one of: %(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(argv)
    options.job(get_session(), options)
