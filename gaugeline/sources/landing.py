"""Landing areas where upstream systems deliver CSV files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeline.functions.csv_text import RECORD_PATTERN
from gaugeline.functions.sql import with_columns, literal
from gaugeline.session import num_tasks_for_bytes
from gaugeline.sources import object_tasks
from gaugeline.sources.csv_files import CHUNK_COLUMNS, CsvFiles, decode
from gaugeline.storage.paths import Location, StoragePath
from gaugeline.storage.scratch import Scratch, MaterializedRows

PREFIX = "raw/"
SUFFIX = ".csv"
CHUNK_BYTES = 2 << 20

# The overhead of fetching one file is roughly the time it takes to parse this many bytes.
_REQUEST_COST_BYTES = 32 << 10
_LISTING_LEVELS = 3

_FILE_SCHEMA = "source_file string, size_bytes bigint, last_modified timestamp_ntz"
_RECORD_ENDS_TYPE = "struct<records bigint, first_end bigint, ends_quoted boolean>"

# Rows from `Landing.manifest`, optionally materialized by `store_manifest`. None means all files.
Manifest = DataFrame | MaterializedRows | None


class Landing(Protocol):
    """The interface that jobs use to access a landing area."""

    def manifest(self) -> DataFrame:
        """Return `source_file`, `size_bytes` and `last_modified` for each CSV file."""

    def read(self, scratch: Scratch, manifest: Manifest = None) -> CsvFiles:
        """Fetch the files in `manifest`, or all files by default."""


def store_manifest(manifest: DataFrame, scratch: Scratch) -> MaterializedRows:
    """Materialize a manifest with the size statistics `read` needs, so that `read` doesn't materialize it again."""
    return scratch.store(
        manifest,
        total_bytes="coalesce(sum(size_bytes), 0)",
        largest="coalesce(max(size_bytes), 0)",
    )


def csv_key_predicate(key: str, prefix: str = PREFIX) -> str:
    """Return a case-sensitive SQL predicate matching the object keys of CSV files to ingest."""
    return (
        f"(startswith({key}, {literal(prefix)}) AND endswith({key}, {literal(SUFFIX)}))"
    )


@dataclass(frozen=True)
class LandingFolder:
    """The files under a folder or bucket whose keys start with `prefix`, at any depth.

    `announced` optionally lists expected keys in a `source_file` column. Any that are missing from
    the folder are reported as unreadable.

    Each folder is listed by a single task. For flat folders with many millions of files, pass the
    bucket's `inventory`, with the same columns as `manifest`, to skip listing.
    """

    spark: SparkSession
    root: Location
    prefix: str = PREFIX
    announced: DataFrame | None = None
    piece_bytes: int = CHUNK_BYTES
    inventory: DataFrame | None = None

    def manifest(self) -> DataFrame:
        if not StoragePath(self.spark, self.root).exists():
            raise FileNotFoundError(f"There is no landing folder {self.root}")
        files_df = (
            self._list()
            if self.inventory is None
            else self.inventory.to(StructType.fromDDL(_FILE_SCHEMA))
        )
        if self.announced is not None:
            files_df = files_df.join(
                self.announced.select("source_file").distinct(), "source_file", "full"
            )
        return files_df.where(csv_key_predicate("source_file", self.prefix))

    def read(self, scratch: Scratch, manifest: Manifest = None) -> CsvFiles:
        files = self.manifest() if manifest is None else manifest
        files = (
            files
            if isinstance(files, MaterializedRows)
            else store_manifest(files, scratch)
        )
        num_tasks = num_tasks_for_bytes(
            self.spark,
            files.measured["total_bytes"] + files.count * _REQUEST_COST_BYTES,
        )
        is_large = f"coalesce(size_bytes, 0) > {self.piece_bytes}"
        small_files_df = with_columns(
            files.rows.where(f"NOT {is_large}"),
            rows_before="0L",
            header_end="0L",
            start="0L",
            stop="coalesce(size_bytes, 0)",
        )
        unsplit_df = self._fetch(small_files_df.repartition(num_tasks, "source_file"))
        if files.measured["largest"] <= self.piece_bytes:
            return CsvFiles(scratch, unsplit_df)

        splits_df = _split_at_record_boundaries(
            self._probe(files.rows.where(is_large), num_tasks)
        )
        is_too_long = f"header_end + stop - start > {object_tasks.ROW_BYTES}"
        validated_df = with_columns(
            splits_df,
            fault=f"coalesce(fault, IF({is_too_long}, {literal(object_tasks.TOO_LONG)}, NULL))",
        )
        ranges_df = scratch.store(validated_df).rows
        chunks_df = self._fetch(ranges_df.where("fault IS NULL").repartition(num_tasks))
        errors_df = ranges_df.where("fault IS NOT NULL").select(*CHUNK_COLUMNS, "fault")
        return CsvFiles(
            scratch,
            unsplit_df,
            chunks_df.unionByName(errors_df, allowMissingColumns=True),
        )

    def put(self, objects_df: DataFrame) -> None:
        """Write each row's `body` to the path given by `source_file`."""
        StoragePath(self.spark, self.root).make_folder()
        bodies_df = objects_df.select("source_file", "body")
        self._run(object_tasks.write_objects, bodies_df, "source_file string").count()

    def _list(self) -> DataFrame:
        """List files on the executors, repartitioning the subfolders at each of the top levels."""
        entries_df = self.spark.range(1, numPartitions=1).selectExpr(
            f"{literal(self.prefix.rpartition('/')[0])} AS source_file",
            "true AS is_folder",
        )
        for level in range(1, _LISTING_LEVELS + 1):
            if level > 1:
                entries_df = entries_df.repartition(
                    num_tasks_for_bytes(self.spark), "source_file"
                )
            listing_task = partial(
                object_tasks.list_folders, recursive=level == _LISTING_LEVELS
            )
            entries_df = self._run(
                listing_task, entries_df, f"{_FILE_SCHEMA}, is_folder boolean"
            )
        return entries_df.where("NOT is_folder").drop("is_folder")

    def _fetch(self, ranges_df: DataFrame) -> DataFrame:
        schema = f"{_FILE_SCHEMA}, rows_before bigint, content binary, fault string"
        return decode(self._run(object_tasks.fetch_pieces, ranges_df, schema))

    def _probe(self, files_df: DataFrame, num_tasks: int) -> DataFrame:
        offsets_df = with_columns(
            files_df,
            start=f"explode(sequence(0L, size_bytes - 1, {self.piece_bytes}L))",
        )
        blocks_df = with_columns(
            offsets_df, stop=f"least(start + {self.piece_bytes}, size_bytes)"
        )
        return self._run(
            partial(object_tasks.probe_blocks, record_pattern=RECORD_PATTERN),
            blocks_df.repartition(num_tasks),
            f"{_FILE_SCHEMA}, start bigint, if_plain {_RECORD_ENDS_TYPE}, if_quoted {_RECORD_ENDS_TYPE}, fault string",
        )

    def _run(self, task: Callable, df: DataFrame, schema: str) -> DataFrame:
        output_schema = StructType.fromDDL(schema)
        root = str(StoragePath(self.spark, self.root))
        return df.mapInArrow(
            partial(task, schema=to_arrow_schema(output_schema), root=root),
            output_schema,
        )


def _split_at_record_boundaries(blocks_df: DataFrame) -> DataFrame:
    """Convert probed blocks into byte ranges aligned to record boundaries.

    This is the two-pass method of Ge et al., "Speculative Distributed CSV Data Parsing for Big
    Data Analytics" (SIGMOD 2019). The window functions process one small metadata row per block,
    not the file contents.
    """
    file_window = "PARTITION BY source_file"
    preceding_window = (
        f"{file_window} ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    # A block either preserves the quote state, flips it, or resets it to a value independent of the
    # initial state. The state is therefore the parity of the flips counted from the last resetting block.
    flips_df = with_columns(
        blocks_df,
        flips=f"coalesce(sum(int(if_plain.ends_quoted)) OVER ({preceding_window}), 0)",
    )
    flips_at_reset = f"max(IF(if_plain.ends_quoted = if_quoted.ends_quoted, flips, 0)) OVER ({preceding_window})"
    resolved_df = with_columns(
        flips_df,
        ends=f"IF((flips - coalesce({flips_at_reset}, 0)) % 2 = 1, if_quoted, if_plain)",
    )
    offsets_df = with_columns(
        resolved_df,
        rows_before=f"coalesce(sum(ends.records) OVER ({preceding_window}), 0)",
        header_end=f"min(ends.first_end) OVER ({file_window})",
        fault=f"""CASE WHEN count(fault) OVER ({file_window}) > 0 THEN min(fault) OVER ({file_window})
                       WHEN max_by(ends.ends_quoted, start) OVER ({file_window}) THEN 'leaves a quote open'
                       WHEN sum(ends.records) OVER ({file_window}) = 0 THEN 'has no record' END""",
    )
    boundaries_df = offsets_df.where(
        "IF(fault IS NULL, ends.first_end IS NOT NULL, start = 0)"
    )
    return boundaries_df.selectExpr(
        *CHUNK_COLUMNS,
        "size_bytes",
        "fault",
        "header_end",
        "ends.first_end AS start",
        f"coalesce(lead(ends.first_end) OVER ({file_window} ORDER BY start), size_bytes) AS stop",
    )
