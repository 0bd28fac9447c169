"""Run the pipeline end to end."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from gaugeline.families import STANDARD_FAMILIES, Family, Registry
from gaugeline.operators.shape import STANDARD_SHAPES, Transform
from gaugeline.plans.ingest import ingest
from gaugeline.plans.promote import promote_all
from gaugeline.session import resolve_run_timestamp
from gaugeline.sources.landing import Landing
from gaugeline.storage.database import Database
from gaugeline.storage.paths import Location
from gaugeline.storage.staging import Staging
from gaugeline.storage.tables import Target


@dataclass(frozen=True)
class PipelineResult:
    report: DataFrame
    tables: Mapping[Family, Target]


def ingest_and_promote(
    landing: Landing,
    staging: Staging,
    production: Location | Database,
    registry: Registry = STANDARD_FAMILIES,
    transforms: Mapping[Family, Transform] = STANDARD_SHAPES,
    clock: datetime | None = None,
    *,
    manifest: DataFrame | None = None,
    names: Mapping[str, str] | None = None,
) -> PipelineResult:
    """Ingest the landed files and promote them from persisted staging, using one run timestamp.

    Rows staged by earlier runs are not read. A rerun stages the files again but leaves production
    unchanged. See `ingest` for `manifest` and `promote_all` for `names`.
    """
    clock = resolve_run_timestamp(clock)
    report_df = ingest(landing, staging, registry, clock, manifest=manifest)
    return PipelineResult(
        report_df,
        promote_all(staging, production, transforms, clock, since=clock, names=names),
    )
