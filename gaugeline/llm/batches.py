"""Apply vectorised functions to a column in slices small enough to fit in the CPU cache."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeline.functions.sql import quoted

DOC_ID = ("doc_id",)
SLICE_SIZE = 1 << 20


class ModelBroadcast:
    """Broadcasts a model of bounded size. Unlike a plain Spark broadcast, it also serialises the model's classes."""

    def __init__(self, spark: SparkSession, model: Any) -> None:
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    @cached_property
    def value(self) -> Any:
        """A task-local copy of the model."""
        return cloudpickle.loads(self._pickled.value)


def passthrough_columns(
    carry: Iterable[str], result_columns: Iterable[str]
) -> list[str]:
    """Return the columns in `carry` that are not replaced by a result column."""
    result_names = {name.lower() for name in result_columns}
    return [name for name in carry if name.lower() not in result_names]


def pack_columns(columns: Sequence[str]) -> str:
    """Return SQL that packs columns into a `carried` struct to avoid name collisions with intermediate columns."""
    return f"struct({', '.join(map(quoted, columns))}) AS carried"


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about `size` bytes or list items in the last column."""
    for batch in batches:
        column = batch.columns[-1]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(column.type)
            else pc.binary_length
        )
        slice_ids = (
            np.cumsum(length_fn(column).fill_null(0).to_numpy(), dtype=np.int64) // size
        )
        offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        yield from (
            batch.slice(start, end - start)
            for start, end in zip(offsets, offsets[1:])
            if end > start
        )


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], dict[str, pa.Array | np.ndarray | list]],
    result_ddl: str,
    carry: Sequence[str],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply `func` to slices of `column`, returning the passthrough columns and those declared in `result_ddl`."""
    result_schema = StructType.fromDDL(result_ddl)
    passthrough = passthrough_columns(carry, result_schema.names)
    input_df = df.selectExpr(
        *(f"{quoted(name)} AS _{i}" for i, name in enumerate([*passthrough, column]))
    )
    output_schema = StructType([*input_df.schema.fields[:-1], *result_schema.fields])
    arrow_schema = to_arrow_schema(result_schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_size):
            result = pa.RecordBatch.from_pydict(func(batch.columns[-1]), arrow_schema)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *result.columns], output_schema.names
            )

    return input_df.mapInArrow(map_batches, output_schema).toDF(
        *passthrough, *result_schema.names
    )
