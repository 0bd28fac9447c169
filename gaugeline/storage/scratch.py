"""Intermediate tables, stored in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gaugeline.session import is_local
from gaugeline.storage.paths import StoragePath, escape_glob

# Spark's default codec does not compress hexadecimal IDs, whereas zstd halves their size.
HIGH_COMPRESSION_CODEC = "zstd"


@dataclass(frozen=True)
class MaterializedRows:
    """A materialized DataFrame and the metrics collected while writing it."""

    rows: DataFrame
    count: int
    size_bytes: int
    measured: Mapping[str, Any]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that `spark.checkpoint.dir` names. Only a local session may do without."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach"
    )


class Scratch(StoragePath):
    """A uniquely named scratch directory under the checkpoint directory.

    When used as a context manager, the directory is deleted on exit, which suits jobs that write their
    output elsewhere. Functions that return a lazy DataFrame backed by scratch tables leave them in
    place, as `DataFrame.checkpoint` does.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(
            spark, f"{get_checkpoint_dir(spark)}/gaugeline-{uuid.uuid4().hex}"
        )

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.delete(self._path, True)

    def location(self, prefix: str) -> str:
        """Return a unique path inside this directory."""
        return f"{self}/{prefix}-{uuid.uuid4().hex[:12]}"

    def store(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        codec: str | None = None,
        **measures: str,
    ) -> MaterializedRows:
        """Write rows to Parquet and read them back, truncating their lineage and giving them a known size.

        `measures` are aggregate expressions observed during the write, avoiding a second pass.
        """
        location = self.location("table")
        observation = Observation()
        metric_exprs = {"row_count": "count(1)", **measures}
        metric_columns = (
            F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()
        )
        rows.observe(observation, *metric_columns).write.parquet(
            location, partitionBy=partition_by, compression=codec
        )
        metrics = observation.get
        return MaterializedRows(
            rows=self._spark.read.schema(rows.schema).parquet(escape_glob(location)),
            count=metrics.pop("row_count"),
            size_bytes=StoragePath(self._spark, location).size_bytes(),
            measured=metrics,
        )
