"""Partition a corpus into size-bounded shards using extendible hashing.

Each document has a 62-bit hash address, and a shard holds all addresses with a given prefix. A bucket
is split on its next bit only while it exceeds the size limit. Shard assignment therefore depends
only on the data, and when the corpus grows, only documents in overflowing shards are reassigned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from gaugeline.functions.sql import (
    with_columns,
    quoted,
    quoted_list,
    aggregate_by,
    union_all,
)
from gaugeline.llm.batches import DOC_ID, passthrough_columns, pack_columns
from gaugeline.operators.lookup import join_lookup
from gaugeline.session import num_tasks_for_bytes
from gaugeline.storage.paths import Location, escape_glob
from gaugeline.storage.scratch import Scratch, MaterializedRows

SHARD_BYTES = 64 << 20
ADDRESS_BITS = 62

# The low-order bits come from the text hash, so that rows sharing a hot key can still be split.
_TEXT_BITS = 20
_LEVEL_BITS = 6
_TEXT_BYTES_EXPR = "CAST(coalesce(octet_length(text), 0) AS bigint)"
_SHARD_COLUMNS = ("shard", "depth", "shard_bytes", "shard_docs", "oversized")


def address_expr(key_columns: Sequence[str] = DOC_ID) -> str:
    """Return the SQL expression for a row's hash address."""
    key_hash = f"shiftrightunsigned(xxhash64({quoted_list(key_columns)}), {64 - ADDRESS_BITS + _TEXT_BITS})"
    return f"(shiftleft({key_hash}, {_TEXT_BITS}) | shiftrightunsigned(xxhash64(text), {64 - _TEXT_BITS}))"


@dataclass(frozen=True)
class Directory:
    """Maps address prefixes to shards. `levels` holds one slot table per prefix length.

    The first level is deep enough for uniformly distributed data. A slot that overflows has no shard
    and is resolved at the next level, so one deep bucket doesn't double the whole directory.

    A shard ID is its prefix with a 1 bit prepended: shard `n` splits into `2n` and `2n + 1`.
    """

    key: Sequence[str]
    levels: dict[int, MaterializedRows]
    total_bytes: int

    def shards(self) -> DataFrame:
        """Return one row per shard: `shard`, `depth`, `shard_bytes`, `shard_docs` and `oversized`."""
        slots = union_all(level.rows for level in self.levels.values())
        return slots.where("bucket IS NOT NULL").select("bucket.*").distinct()

    def assign(self, docs: DataFrame, carry: Sequence[str] = DOC_ID) -> DataFrame:
        """Assign shards to the rows the directory was built from, adding `n_bytes` and the columns of `shards`."""
        passthrough = passthrough_columns(carry, ["n_bytes", *_SHARD_COLUMNS])
        df = docs.selectExpr(
            pack_columns(passthrough),
            f"{_TEXT_BYTES_EXPR} AS n_bytes",
            f"{address_expr(self.key)} AS address",
        )
        for depth, level in self.levels.items():
            slots = replace(
                level, rows=level.rows.selectExpr("slot", f"bucket AS bucket_{depth}")
            )
            df = join_lookup(
                with_columns(df, slot=_prefix_expr(depth)), slots, ["slot"], "left"
            )
        assigned_df = with_columns(
            df,
            bucket=f"coalesce({', '.join(f'bucket_{depth}' for depth in self.levels)})",
        )
        return assigned_df.select("carried.*", "n_bytes", "bucket.*")


def build_directory(
    docs: DataFrame,
    max_shard_bytes: int = SHARD_BYTES,
    key_columns: Sequence[str] = DOC_ID,
) -> Directory:
    """Build a shard directory by splitting buckets until none exceeds `max_shard_bytes` of UTF-8 `text`.

    Null text counts as zero bytes, null keys are hashed normally, and a bucket exactly at the limit is
    not split. Rows with the same key and text share an address and a shard. If such a group or a single
    document exceeds the limit, it gets a dedicated shard flagged `oversized`. Empty buckets produce
    no shards. Only per-slot aggregates are shuffled, and the directory is not collected to the driver.
    """
    if max_shard_bytes < 1:
        raise ValueError("A shard must hold at least one byte")
    scratch = Scratch(docs.sparkSession)
    sizes = scratch.store(
        docs.selectExpr(
            f"{address_expr(key_columns)} AS address", f"{_TEXT_BYTES_EXPR} AS size"
        ),
        total="sum(size)",
    )
    total_bytes = sizes.measured["total"] or 0
    pending_df, levels = sizes.rows, {}
    min_depth = 0
    max_depth = min((total_bytes // max_shard_bytes).bit_length() + 1, ADDRESS_BITS)
    while True:
        pending_df = with_columns(pending_df, slot=_prefix_expr(max_depth))
        slots = _split_buckets(pending_df, min_depth, max_depth, max_shard_bytes)
        levels[max_depth] = level = scratch.store(
            slots, open="count_if(bucket IS NULL)"
        )
        if not level.measured["open"]:
            return Directory(key_columns, levels, total_bytes)
        overflow_slots = replace(
            level, rows=level.rows.where("bucket IS NULL").select("slot")
        )
        pending_df = scratch.store(
            join_lookup(pending_df, overflow_slots, ["slot"], "left_semi")
        ).rows
        min_depth = max_depth + 1
        max_depth = min(max_depth + _LEVEL_BITS, ADDRESS_BITS)


def write_shards(
    docs: DataFrame,
    location: Location,
    max_shard_bytes: int = SHARD_BYTES,
    key_columns: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Write one Parquet file per shard to a new `location`, and return a DataFrame that reads them back.

    The output has all input columns plus those added by `Directory.assign`. The shard manifest is
    written last, to `_shards`, and serves as the completion marker.
    """
    spark = docs.sparkSession
    directory = build_directory(docs, max_shard_bytes, key_columns)
    df = directory.assign(docs, docs.columns)
    partitioned_df = df.repartition(
        4 * num_tasks_for_bytes(spark, directory.total_bytes), "shard"
    )
    partitioned_df.write.parquet(str(location), partitionBy="shard", compression="zstd")
    directory.shards().write.parquet(f"{location}/_shards")
    return (
        spark.read.schema(df.schema)
        .parquet(escape_glob(location))
        .selectExpr(*map(quoted, df.columns))
    )


def _prefix_expr(depth: int) -> str:
    return f"shiftright(address, {ADDRESS_BITS - depth})"


def _split_buckets(
    df: DataFrame, min_depth: int, max_depth: int, max_shard_bytes: int
) -> DataFrame:
    """Map each slot to its shortest prefix whose bucket is within the limit or unsplittable, or to null if none is."""
    slots = aggregate_by(
        df,
        ["slot"],
        size="sum(size)",
        docs="count(1)",
        low="min(address)",
        high="max(address)",
    )
    prefixes = with_columns(slots, depth=f"explode(sequence({min_depth}, {max_depth}))")
    prefixes = with_columns(
        prefixes, shard=f"shiftleft(1L, depth) | shiftright(slot, {max_depth} - depth)"
    )
    buckets = aggregate_by(
        prefixes,
        ["shard"],
        shard_bytes="sum(size)",
        shard_docs="sum(docs)",
        whole="min(low) = max(high)",
    )
    eligible_buckets = with_columns(
        buckets, oversized=f"shard_bytes > {max_shard_bytes}"
    ).where("whole OR NOT oversized")
    return aggregate_by(
        prefixes.join(eligible_buckets, "shard", "left"),
        ["slot"],
        bucket=f"min(struct({', '.join(_SHARD_COLUMNS)})) FILTER (WHERE shard_docs IS NOT NULL)",
    )
