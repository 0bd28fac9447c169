"""Reader for a snapshot: a directory with a Parquet copy of each pipeline table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugeline.families import STANDARD_FAMILIES, Family, Registry, registry_from_table
from gaugeline.operators.shape import STANDARD_SHAPES
from gaugeline.sources.archive import LandingArchive
from gaugeline.storage.paths import Location


@dataclass(frozen=True)
class Snapshot:
    """Reads snapshot tables from `<folder>/<table>.parquet`.

    The tables are `landing_objects`, `schema_registry`, and for each family (lowercased),
    `<family>_feed`, `<family>_staging` and `<family>_production`.
    """

    spark: SparkSession
    folder: Location

    def landing(self) -> LandingArchive:
        schema = "object_key string, last_modified timestamp_ntz, body binary"
        return LandingArchive(self._table("landing_objects", schema))

    def registry(self) -> Registry:
        schema = "family string, expected_header array<string>"
        return registry_from_table(self._table("schema_registry", schema))

    def feed(self, family: Family) -> DataFrame:
        return self._table(f"{family.name.lower()}_feed", family.feed_schema)

    def staged(self, family: Family) -> DataFrame:
        return self._table(f"{family.name.lower()}_staging", family.staging_schema)

    def production(self, family: Family) -> DataFrame:
        return self._table(
            f"{family.name.lower()}_production", STANDARD_SHAPES[family].schema
        )

    def all_feeds(self) -> dict[Family, DataFrame]:
        return {family: self.feed(family) for family in STANDARD_FAMILIES}

    def all_staged(self) -> dict[Family, DataFrame]:
        return {family: self.staged(family) for family in STANDARD_FAMILIES}

    def all_production(self) -> dict[Family, DataFrame]:
        return {family: self.production(family) for family in STANDARD_FAMILIES}

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
