"""Projection of expensive columns that should be evaluated only once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_costly_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new ``columns``, each evaluated once however often it is referenced downstream.

    Predicate pushdown moves a filter below a projection by inlining the column's expression at
    every reference. A filter on a generator's output can't be pushed down, so the columns are
    produced by a single-row generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))
