"""Validation of typed rows entering bronze, shared by batch loads, streams and audits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Per-column SQL predicates that never evaluate to null. A sale without a store id is still valid.
# NaN is checked explicitly although Spark sorts it above infinity: Parquet statistics may omit it,
# so a range filter for invalid prices would skip row groups where NaN is the only invalid value.
_VALIDATION_RULES = {
    "order_id": "order_id IS NOT NULL",
    "order_date": "order_date IS NOT NULL",
    "region": "region IS NOT NULL",
    "product": "product IS NOT NULL",
    "quantity": "quantity IS NOT NULL AND quantity > 0",
    "unit_price": """unit_price IS NOT NULL AND NOT isnan(unit_price)
        AND unit_price > 0 AND unit_price < double('Infinity')""",
}


def is_valid() -> Column:
    """Check whether a row is valid for bronze. Never null; allows Parquet predicate pushdown."""
    return F.expr(" AND ".join(_VALIDATION_RULES.values()))


def has_usable_price() -> Column:
    """Check whether ``unit_price`` is finite and positive."""
    return F.expr(_VALIDATION_RULES["unit_price"])


def failed_columns() -> Column:
    """Return the names of the columns that fail validation, in schema order."""
    return matching_condition_names(
        {name: f"NOT ({rule})" for name, rule in _VALIDATION_RULES.items()}
    )


def matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return an array of the names whose SQL condition is true, in the given order."""
    exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return F.expr(f"array_compact(array({exprs}))")
