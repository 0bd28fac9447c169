"""Landing objects stored in a table rather than as files."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from gaugeline.functions.csv_text import extract_first_record, split_record_chunks
from gaugeline.functions.sql import with_columns, literal
from gaugeline.session import is_small, num_tasks_for_bytes
from gaugeline.sources.csv_files import CsvFiles, decode
from gaugeline.sources.landing import (
    CHUNK_BYTES,
    PREFIX,
    LandingFolder,
    Manifest,
    csv_key_predicate,
)
from gaugeline.storage.paths import Location
from gaugeline.storage.scratch import Scratch, MaterializedRows

_TYPICAL_RECORD_BYTES = 64


@dataclass(frozen=True)
class LandingArchive:
    """Landing objects stored as rows of `object_key`, `last_modified` and `body`.

    A null body means that the object could not be fetched.
    """

    objects: DataFrame
    prefix: str = PREFIX
    piece_bytes: int = CHUNK_BYTES

    def listed(self) -> DataFrame:
        """Return the manifest with each file's `body`."""
        return self.objects.where(
            csv_key_predicate("object_key", self.prefix)
        ).selectExpr(
            "object_key AS source_file",
            "CAST(length(body) AS BIGINT) AS size_bytes",
            "last_modified",
            "body",
        )

    def manifest(self) -> DataFrame:
        return self.listed().drop("body")

    def read(self, scratch: Scratch, manifest: Manifest = None) -> CsvFiles:
        files_df = self.listed()
        if manifest is not None:
            files_df = files_df.join(
                manifest.rows if isinstance(manifest, MaterializedRows) else manifest,
                "source_file",
                "left_semi",
            )
        files_df = with_columns(
            files_df,
            rows_before="0L",
            content="body",
            fault="IF(body IS NULL, 'cannot be fetched', NULL)",
        )
        is_large = f"coalesce(size_bytes, 0) > {self.piece_bytes}"
        unsplit_df = decode(self._spread(files_df.where(f"NOT {is_large}")))
        chunks = scratch.store(self._cut(decode(files_df.where(is_large))))
        if not chunks.count:
            return CsvFiles(scratch, unsplit_df)
        num_tasks = num_tasks_for_bytes(
            self.objects.sparkSession, chunks.count * self.piece_bytes
        )
        return CsvFiles(scratch, unsplit_df, chunks.rows.repartition(num_tasks))

    def modified(
        self, since: datetime | None = None, before: datetime | None = None
    ) -> LandingArchive:
        """Return the objects last modified in `[since, before)`. None leaves that side unbounded."""
        objects_df = self.objects
        if since:
            objects_df = objects_df.where(f"last_modified >= {literal(since)}")
        if before:
            objects_df = objects_df.where(f"last_modified < {literal(before)}")
        return replace(self, objects=objects_df)

    def restore(self, root: Location) -> LandingFolder:
        """Write all objects as files under `root`, for example to replay a delivery."""
        folder = self.restored_at(root)
        objects_df = self.objects.where("body IS NOT NULL").selectExpr(
            "object_key AS source_file", "body"
        )
        folder.put(self._spread(objects_df))
        return folder

    def restored_at(self, root: Location) -> LandingFolder:
        """Open a restored folder. Objects with a null body have no file, but still appear in its manifest."""
        missing_df = self.objects.where("body IS NULL").selectExpr(
            "object_key AS source_file"
        )
        return LandingFolder(
            self.objects.sparkSession, root, self.prefix, missing_df, self.piece_bytes
        )

    def _cut(self, decoded_df: DataFrame) -> DataFrame:
        """Split large files into chunks in the task that reads them, so that parsing can run in parallel."""
        records_per_chunk = max(2, self.piece_bytes // _TYPICAL_RECORD_BYTES)
        chunks_df = with_columns(
            decoded_df, header=extract_first_record("text")
        ).selectExpr(
            "source_file",
            "last_modified",
            "fault",
            "header",
            f"posexplode_outer({split_record_chunks('text', records_per_chunk)}) AS (position, run)",
        )
        return chunks_df.selectExpr(
            "source_file",
            "last_modified",
            f"IF(position > 0, position * {records_per_chunk}L - 1, 0) AS rows_before",
            "fault",
            "IF(position > 0, concat(header, run), coalesce(run, '')) AS text",
        )

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition only if the archive is too small for its scan to use all cores."""
        return (
            df.repartition(num_tasks_for_bytes(df.sparkSession), "source_file")
            if is_small(self.objects)
            else df
        )
