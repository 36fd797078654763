"""Array expressions that run in near-linear time in the array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running_totals(numbers: Column) -> Column:
    """Compute inclusive prefix sums of an int array, doubling the offset on each pass."""

    def add_shifted(sums: Column, power: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            sums, lambda total, i: total + F.zeroifnull(F.get(sums, i - offset))
        )

    def scan(values: Column) -> Column:
        max_power = F.log2(F.size(values) + 1).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_power), values, add_shifted)

    return let(numbers.cast("array<int>"), scan)


def merged_spans(spans: Column) -> Column:
    """Sort spans (``start``, exclusive ``end``) and merge overlapping or adjacent ones."""

    def merge(bounds: Column) -> Column:
        starts, ends = bounds[0], bounds[1]
        # With starts and ends sorted separately, a start greater than the previous end marks a gap.
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        )

    return let(F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"])), merge)
