"""An isolated copy of the pipeline's storage, for running jobs against a snapshot without modifying it."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext, suppress
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from gaugeline.families import Family
from gaugeline.plans.promote import get_production_table
from gaugeline.sources.landing import LandingFolder
from gaugeline.sources.snapshot import Snapshot
from gaugeline.storage.database import Database
from gaugeline.storage.scratch import Scratch
from gaugeline.storage.staging import StagingArea
from gaugeline.storage.tables import KeyedTable

RUN_TIMESTAMP = datetime(2025, 5, 1)


class SimulatedFailure(Exception):
    """Injected at a job's worst-case failure point to verify that it can be restarted."""


def stop(*_: object) -> None:
    raise SimulatedFailure


class Sandbox:
    """Storage locations in a new scratch directory, populated from the snapshot on demand."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.snapshot = Snapshot(spark, data_dir)
        self.scratch = Scratch(spark)
        self.landing = f"{self.scratch}/landing"
        self.staging = f"{self.scratch}/staging"
        self.production = f"{self.scratch}/production"
        self.progress = f"{self.scratch}/progress"

    def landing_folder(self) -> LandingFolder:
        """Restore the snapshot's landing objects as files."""
        return self.snapshot.landing().restore(self.landing)

    def staging_area(self, *seed_families: Family) -> StagingArea:
        """Open the staging area and append the snapshot's rows for `seed_families`."""
        staging = StagingArea(self.spark, self.staging)
        if seed_families:
            staging.append(
                {family: self.snapshot.staged(family) for family in seed_families}
            )
        return staging

    def production_copy(self, family: Family) -> KeyedTable:
        table = get_production_table(self.spark, self.production, family)
        return table.create(self.snapshot.production(family))

    def database(self, url: str | None) -> AbstractContextManager[Database]:
        """Connect to `url`, or to an `embedded_database` if no URL is given."""
        return (
            nullcontext(Database(self.spark, url))
            if url
            else embedded_database(self.spark)
        )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new in-memory Derby database and drop it on exit.

    The database is only visible to this process, so it works in local mode but not on a cluster.
    """
    java = spark._jvm.java
    java.lang.System.getProperties().putIfAbsent("derby.stream.error.file", os.devnull)
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")
