"""Commit log for atomic writes.

Overwriting Parquet in place loses rows if a job fails midway. Instead, each write goes to a new
directory and is then committed by adding a small numbered JSON file that lists the current
directories. A job that fails before committing has no effect on readers.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from gaugeline.storage.paths import Location, StoragePath


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the same location first. Nothing was changed, so the job can be retried."""


@dataclass(frozen=True)
class Commit:
    number: int
    state: dict[str, Any]


def new_write_id() -> str:
    """Generate a unique write ID. The letter prefix prevents Spark from inferring a numeric type."""
    return f"w{uuid.uuid4().hex}"


class CommitLog:
    """The numbered commit files for one location. Assumes a single writer at a time.

    Commit files must not be deleted while the location is in use.
    """

    def __init__(self, spark: SparkSession, location: Location) -> None:
        self._folder = StoragePath(spark, f"{location}/_commits")

    def latest(self) -> Commit:
        """Return the latest commit, or commit 0 with an empty state if the log is empty."""
        # Commit numbers are contiguous, so an exponential search finds the latest without listing the directory.
        upper_bound = 1
        while self._file(upper_bound).exists():
            upper_bound *= 2
        number = (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda n: not self._file(n).exists(),
            )
            - 1
        )
        return self.at(number)

    def at(self, number: int) -> Commit:
        return Commit(
            number, json.loads(self._file(number).read_text()) if number else {}
        )

    def commit(self, state: dict[str, Any], after: Commit) -> Commit:
        """Publish `state` as the commit following `after`."""
        number = after.number + 1
        temp_file = self._folder / f"{new_write_id()}.draft"
        temp_file.create_text(json.dumps(state))
        try:
            temp_file.move_to(self._file(number))
        except FileExistsError as error:
            raise ConcurrentWriteError(f"{error} was written by another job") from error
        return Commit(number, state)

    def _file(self, number: int) -> StoragePath:
        return self._folder / f"{number:012d}.json"
