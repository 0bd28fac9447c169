"""Gaugeline turns landed CSV files of measurements into clean, keyed production tables."""

from gaugeline.families import AB, CD, EF, STANDARD_FAMILIES, Family
from gaugeline.operators.clean import clean_rows
from gaugeline.operators.shape import (
    AB_SHAPE,
    CD_SHAPE,
    EF_SHAPE,
    STANDARD_SHAPES,
    Candidates,
    Pivot,
    Shape,
)
from gaugeline.plans.end_to_end import ingest_and_promote
from gaugeline.plans.promote import (
    promote,
    promote_all,
    promote_by_month,
    promote_header_named_tables,
    promote_new_rows,
    promote_strictly,
)
from gaugeline.plans.withdraw import withdraw
from gaugeline.session import get_session
from gaugeline.sources.archive import LandingArchive
from gaugeline.sources.landing import LandingFolder
from gaugeline.storage.catalog import CatalogTable
from gaugeline.storage.database import Database, DatabaseStaging, DatabaseTable
from gaugeline.storage.staging import OUTCOMES, QUARANTINE, StagingArea
from gaugeline.storage.tables import KeyedTable

__all__ = [
    "AB",
    "AB_SHAPE",
    "CD",
    "CD_SHAPE",
    "EF",
    "EF_SHAPE",
    "OUTCOMES",
    "QUARANTINE",
    "STANDARD_FAMILIES",
    "STANDARD_SHAPES",
    "Candidates",
    "CatalogTable",
    "Database",
    "DatabaseStaging",
    "DatabaseTable",
    "Family",
    "KeyedTable",
    "LandingArchive",
    "LandingFolder",
    "Pivot",
    "Shape",
    "StagingArea",
    "clean_rows",
    "get_session",
    "ingest_and_promote",
    "promote",
    "promote_all",
    "promote_by_month",
    "promote_header_named_tables",
    "promote_new_rows",
    "promote_strictly",
    "withdraw",
]
