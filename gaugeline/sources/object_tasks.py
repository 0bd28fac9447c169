"""`mapInArrow` functions that list, fetch and write objects inside Spark tasks.

Spark's file sources hold every path on the driver, skip empty files and names that start with `_`
or `.`, and either fail or silently ignore files that can't be fetched. These functions keep the
file listing in a DataFrame and report failures in a column. Parsing is left to Spark.

This module imports nothing from the package and is pickled by value with the task, so executors
only need PyArrow.
"""

from __future__ import annotations

import codecs
import os
import re
import sys
import time
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

CHANGED = "changed since it was listed"
UNAVAILABLE = "is not available at the moment"
TOO_LONG = "has a record too long for a row"

# Maximum size of a Spark row, since the JVM indexes arrays with 32-bit integers.
ROW_BYTES = 2**31 - 16

_BATCH_ROWS = 10_000
_BATCH_BYTES = 16 << 20
_LOOK_AHEAD_BYTES = 64 << 10
_REMOTE_REQUESTS = 16
_RETRY_SECONDS = (0, 0.2, 1)


def list_folders(
    batches: Batches, schema: pa.Schema, root: str, recursive: bool
) -> Batches:
    """Expand each folder row into one row per entry. File rows pass through unchanged."""
    filesystem, base_path = _open(root)

    def list_entries(row: dict) -> Iterator[dict]:
        if not row["is_folder"]:
            yield row
            return
        folder = f"{base_path}/{row['source_file']}".rstrip("/")
        for entry in filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True, recursive=recursive)
        ):
            yield {
                "source_file": entry.path[len(base_path) + 1 :],
                "size_bytes": entry.size,
                "last_modified": entry.mtime,
                "is_folder": entry.type == fs.FileType.Directory,
            }

    entries = (
        entry
        for batch in batches
        for row in batch.to_pylist()
        for entry in list_entries(row)
    )
    return (
        pa.RecordBatch.from_pylist(rows, schema)
        for rows in batched(entries, _BATCH_ROWS)
    )


def fetch_pieces(batches: Batches, schema: pa.Schema, root: str) -> Batches:
    """Read each row's byte ranges `[0, header_end)` and `[start, stop)` into `content`."""

    def fetch_chunk(file: pa.NativeFile, row: dict) -> dict:
        ranges = ((0, row["header_end"]), (row["start"], row["stop"]))
        return {
            "content": b"".join(
                file.read_at(stop - start, start) for start, stop in ranges
            )
        }

    return _map_files(batches, schema, root, fetch_chunk)


def probe_blocks(
    batches: Batches, schema: pa.Schema, root: str, record_pattern: str
) -> Batches:
    """Find the record boundaries in the lines that begin between each row's `start` and `stop`.

    Whether those lines begin inside a quoted field depends on all preceding blocks, so a result is
    returned for both cases.
    """
    record_regex = re.compile(record_pattern.encode())

    def find_record_ends(text: bytes, offset: int) -> dict:
        # Append a sentinel line, which parses as a separate record unless there is an unclosed quote.
        *complete_spans, last_span = (
            match.span() for match in record_regex.finditer(text + b"\n.")
        )
        return {
            "records": len(complete_spans),
            "first_end": offset + complete_spans[0][1] if complete_spans else None,
            "ends_quoted": last_span[0] < len(text),
        }

    def probe_block(file: pa.NativeFile, row: dict) -> dict:
        start = _next_line_start(file, row["start"], row["stop"])
        limit = min(row["stop"] + ROW_BYTES, file.size())
        stop = (
            _next_line_start(file, row["stop"], limit) if start < row["stop"] else start
        )
        if stop == limit < file.size():
            return {"fault": TOO_LONG}
        text = file.read_at(stop - start, start)
        if start == 0 and text.startswith(codecs.BOM_UTF8):
            start = len(codecs.BOM_UTF8)
            text = text.removeprefix(codecs.BOM_UTF8)
        return {
            "if_plain": find_record_ends(text, start),
            "if_quoted": find_record_ends(b'"' + text, start - 1),
        }

    return _map_files(batches, schema, root, probe_block)


def write_objects(batches: Batches, schema: pa.Schema, root: str) -> Batches:
    """Write each row's `body` to its `source_file` path. Task retries are idempotent."""
    filesystem, base_path = _open(root)
    make_folder = lru_cache(filesystem.create_dir)
    for batch in batches:
        for row in batch.to_pylist():
            if {"", ".", ".."} & set(row["source_file"].split("/")):
                raise ValueError(f"{row['source_file']!r} is not a plain relative path")
            path = f"{base_path}/{row['source_file']}"
            make_folder(os.path.dirname(path))
            with filesystem.open_output_stream(path, compression=None) as file:
                file.write(row["body"])
        yield batch.select(schema.names).cast(schema)


def _open(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not percent-encoded, to a PyArrow file system and base path."""
    uri = re.sub(r"\As3[an]:", "s3:", quote(root, safe="/:@"))
    filesystem, base_path = fs.FileSystem.from_uri(uri)
    return filesystem, base_path.rstrip("/")


def _map_files(batches: Batches, schema: pa.Schema, root: str, read_fn) -> Batches:
    """Apply `read_fn` to each row's file and add the result to the row, or set `fault` on failure.

    Only a missing file is treated as a permanent failure. Other I/O errors, such as timeouts, are
    retried, and the file is marked `UNAVAILABLE` once retries are exhausted.
    """
    filesystem, base_path = _open(root)

    def read_with_retries(row: dict) -> dict:
        for delay in _RETRY_SECONDS:
            time.sleep(delay)
            try:
                with filesystem.open_input_file(
                    f"{base_path}/{row['source_file']}"
                ) as file:
                    return row | (
                        read_fn(file, row)
                        if file.size() == row["size_bytes"]
                        else {"fault": CHANGED}
                    )
            except (FileNotFoundError, NotADirectoryError) as error:
                return row | {"fault": f"cannot be fetched: {error}"}
            except OSError as error:
                last_error = f"{UNAVAILABLE}: {error}"
        return row | {"fault": last_error}

    with ThreadPoolExecutor(_REMOTE_REQUESTS) as pool:
        map_fn = map if isinstance(filesystem, fs.LocalFileSystem) else pool.map
        for rows in _rebatch_by_bytes(batches):
            yield pa.RecordBatch.from_pylist(
                list(map_fn(read_with_retries, rows)), schema
            )


def _rebatch_by_bytes(batches: Batches) -> Iterator[list[dict]]:
    for batch in batches:
        rows, batch_bytes = [], 0
        for row in batch.to_pylist():
            rows.append(row)
            batch_bytes += row["stop"] - row["start"]
            if batch_bytes >= _BATCH_BYTES:
                yield rows
                rows, batch_bytes = [], 0
        yield rows


def _next_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the offset of the first line starting at or after `offset`, or `limit` if none is found."""
    if offset == 0:
        return 0
    for position in range(offset - 1, limit, _LOOK_AHEAD_BYTES):
        if match := re.search(
            rb"[\r\n]", file.read_at(min(_LOOK_AHEAD_BYTES, limit - position), position)
        ):
            return position + match.end()
    return limit
