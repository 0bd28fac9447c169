import random

from gaugeline.llm.sharding import (
    ADDRESS_BITS,
    address_expr,
    build_directory,
    write_shards,
)
from tests.compare import collect_rows
from tests.llm.corpus import ODD_TEXTS, make_documents


def reference_shards(rows, max_bytes, shard=1):
    """Yield (doc_id, shard, oversized) for each row, recursively splitting shards on the next address bit."""
    is_oversized = sum(size for _, _, size in rows) > max_bytes
    if not is_oversized or len({address for _, address, _ in rows}) == 1:
        yield from ((doc_id, shard, is_oversized) for doc_id, _, _ in rows)
        return
    for bit in (0, 1):
        child_rows = [
            row
            for row in rows
            if row[1] >> (ADDRESS_BITS - shard.bit_length()) & 1 == bit
        ]
        yield from reference_shards(child_rows, max_bytes, 2 * shard + bit)


def make_texts(count):
    rng = random.Random(5)
    return ["é" * rng.randrange(100) for _ in range(count)]


def test_shard_assignment_matches_reference(spark):
    docs_df = make_documents(spark, ODD_TEXTS + make_texts(600))
    address_rows = docs_df.selectExpr(
        "doc_id", address_expr(), "coalesce(octet_length(text), 0)"
    ).collect()
    assigned_df = build_directory(docs_df, 2000).assign(docs_df)
    assert sorted(collect_rows(assigned_df, "doc_id", "shard", "oversized")) == sorted(
        reference_shards(address_rows, 2000)
    )


def test_adding_docs_only_splits_existing_shards(spark):
    before_df, after_df = (
        make_documents(spark, make_texts(count)) for count in (300, 450)
    )
    old_shards, new_shards = (
        dict(collect_rows(build_directory(df, 5000).assign(df), "doc_id", "shard"))
        for df in (before_df, after_df)
    )
    assert len(set(new_shards.values())) > len(set(old_shards.values()))
    assert all(
        bin(new_shards[doc_id]).startswith(bin(shard))
        for doc_id, shard in old_shards.items()
    )


def test_hot_key_is_split_by_text_only_above_size_limit(spark):
    docs_df = make_documents(spark, [f"{i:010}" for i in range(60)], ids=[7] * 60)
    assert collect_rows(build_directory(docs_df, 600).shards()) == [
        (1, 0, 600, 60, False)
    ]
    shards = build_directory(docs_df, 400).shards().collect()
    assert sum(shard.shard_docs for shard in shards) == 60
    assert all(shard.shard_bytes <= 400 for shard in shards)


def test_written_shards_contain_each_row_once(spark, tmp_path):
    docs_df = make_documents(spark, [None, "", *make_texts(200)])
    written_df = write_shards(docs_df, tmp_path / "out[1]", 4000)
    assert collect_rows(written_df, *docs_df.columns) == collect_rows(docs_df)
    partition_dirs = list((tmp_path / "out[1]").glob("shard=*"))
    assert len(partition_dirs) > 4
    assert all(
        len(list(partition_dir.glob("*.parquet"))) == 1
        for partition_dir in partition_dirs
    )
    assert (tmp_path / "out[1]" / "_shards").is_dir()
    shard_sizes = written_df.groupBy("shard", "shard_bytes").sum("n_bytes").collect()
    assert all(
        actual_bytes == reported_bytes <= 4000
        for _, reported_bytes, actual_bytes in shard_sizes
    )
