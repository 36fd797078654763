"""Normalisation of region and product names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import REGIONS

# Fast path: most rows match exactly and skip the case conversion or regex that follows.
_IS_STANDARD_REGION = "region IN ({})".format(
    ", ".join(f"'{name}'" for name in REGIONS)
)
_KNOWN_REGION_PATTERN = (
    rf"\A\p{{IsWhite_Space}}*(?i:{'|'.join(REGIONS)})\p{{IsWhite_Space}}*\z"
)


def normalise_region() -> Column:
    """Trim spaces from ``region`` and convert it to title case."""
    return F.expr(f"if({_IS_STANDARD_REGION}, region, initcap(trim(region)))")


def is_known_region() -> Column:
    """Check whether ``region`` is a sales region, ignoring case and surrounding whitespace."""
    return F.expr(
        f"region IS NOT NULL AND ({_IS_STANDARD_REGION} OR region RLIKE r'{_KNOWN_REGION_PATTERN}')"
    )


def normalise_name(name: Column | str) -> Column:
    """Trim spaces from a name and lowercase it for comparison."""
    return F.lower(F.trim(name))
