"""TOML configuration for additional families and how they are promoted.

    [GH]
    header = ["Production Code", "Unit ID", "Operator", "Width", "Depth"]
    measure_headers = ["Width", "Depth"]

    [GH.production]
    key = { production_code = 5, unit_id = 25, operator = 255 }
    measures = ["width", "depth"]

A family's keys are passed as arguments to `Family`, and the keys under `production` to
`Shape`. A family without `production` is staged but not promoted.
"""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass

from gaugeline.families import STANDARD_FAMILIES, Family, Registry
from gaugeline.operators.shape import STANDARD_SHAPES, Pivot, Shape


@dataclass(frozen=True)
class Settings:
    registry: Registry
    shapes: Mapping[Family, Shape]


def parse_settings(toml_text: str = "") -> Settings:
    """Return settings for the standard families, extended or overridden by those in `toml_text`."""
    families = {family.name: family for family in STANDARD_FAMILIES}
    shapes = {family.name: shape for family, shape in STANDARD_SHAPES.items()}
    for name, family_config in tomllib.loads(toml_text).items():
        production_config = family_config.pop("production", None)
        families[name] = Family(name, **family_config)
        shapes.pop(name, None)
        if production_config:
            pivot_config = production_config.pop("pivot", None)
            shapes[name] = Shape(
                **production_config,
                pivot=Pivot(**pivot_config) if pivot_config else None,
            )
    return Settings(
        tuple(families.values()),
        {families[name]: shape for name, shape in shapes.items()},
    )
