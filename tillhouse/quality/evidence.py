"""Sample order ids and invalid values to help diagnose failed data-quality checks.

Input records must include the flag columns from :mod:`tillhouse.quality.rules`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.validity import matching_condition_names
from tillhouse.operators.selection import top_n_per_key
from tillhouse.quality import rules

SAMPLE_SIZE = 3


def sample_ids(
    flagged_df: DataFrame, group_by: Sequence[str] = (), order_by: str = "row_no"
) -> DataFrame:
    """Return the first order ids that fail the quantity, price and duplicate checks, per group."""
    violations = _explode_violations(
        flagged_df, [rules.INVALID_QUANTITY, rules.INVALID_UNIT_PRICE]
    )
    duplicates = (
        flagged_df.groupBy("order_id", *group_by)
        .agg(F.min(order_by).alias(order_by), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .select(
            *group_by,
            "order_id",
            order_by,
            F.lit(rules.DUPLICATE_ORDER_ID.name).alias("check_name"),
        )
    )
    candidates = violations.select(*duplicates.columns).union(duplicates)
    samples = top_n_per_key(
        candidates, [*group_by, "check_name"], [order_by], SAMPLE_SIZE
    )
    return samples.select(*group_by, "check_name", "position", "order_id")


def offending_values(flagged_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count the records for each distinct invalid region and unknown product."""
    is_region = F.col("check_name") == rules.INVALID_REGION.name
    value = F.when(is_region, F.col("region")).otherwise(F.col("product"))
    return (
        _explode_violations(flagged_df, [rules.INVALID_REGION, rules.UNKNOWN_PRODUCT])
        .groupBy(*group_by, "check_name", value.alias("found_value"))
        .agg(F.count("*").alias("row_count"))
    )


def _explode_violations(
    flagged_df: DataFrame, checks: Sequence[rules.Check]
) -> DataFrame:
    """Return one row per record and failed check in ``checks``."""
    failed_checks = matching_condition_names(
        {check.name: check.flag for check in checks}
    )
    failed_records = flagged_df.filter(F.greatest(*(check.flag for check in checks)))
    return failed_records.withColumn("check_name", F.explode(failed_checks))
