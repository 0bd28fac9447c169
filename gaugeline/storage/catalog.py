"""Production tables in a Spark catalog."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.sql import quoted


@dataclass(frozen=True)
class CatalogTable:
    """A table keyed by `id`, in a format with native MERGE support, such as `delta` or `iceberg`.

    Prefer this to `KeyedTable` when the cluster supports such a format, since other tools can read it.
    """

    spark: SparkSession
    name: str
    table_format: str

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def create(self, rows: DataFrame) -> Self:
        rows.writeTo(self.name).using(self.table_format).create()
        return self

    def upsert(self, rows: DataFrame, update_columns: Sequence[str]) -> None:
        if not self.spark.catalog.tableExists(self.name):
            self.create(rows)
            return
        merge = rows.alias("incoming").mergeInto(
            self.name, F.expr(f"{self.name}.id = incoming.id")
        )
        if update_columns:
            merge = merge.whenMatched().update(
                {
                    column: F.expr(f"incoming.{column}")
                    for column in map(quoted, update_columns)
                }
            )
        merge.whenNotMatched().insertAll().merge()

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        changes_df = keys.select("id").join(
            rows.selectExpr("*", "true AS _stays"), "id", "left"
        )
        assignments = {
            column: F.expr(f"incoming.{column}") for column in map(quoted, rows.columns)
        }
        merge = changes_df.alias("incoming").mergeInto(
            self.name, F.expr(f"{self.name}.id = incoming.id")
        )
        merge = (
            merge.whenMatched(F.expr("incoming._stays"))
            .update(assignments)
            .whenMatched()
            .delete()
        )
        merge.whenNotMatched(F.expr("incoming._stays")).insert(assignments).merge()
