"""Aggregate check failures and report them as issues, a summary and a result table.

These reports build on :func:`aggregate_quality_counts`, which needs a single scan and a single
shuffle by order ID.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import format_year_month, utc_date
from tillhouse.functions.money import percent
from tillhouse.functions.validity import matching_condition_names
from tillhouse.quality import rules
from tillhouse.schemas import ORDER_FIELDS

CLEAN_STATUS = "CLEAN - No issues detected"
PASSED, WARNING = "✅", "⚠️"

# Counts in the published summary, as (summary key, result table label, check).
_PUBLISHED_COUNTS = (
    ("null_values", "Null Values", rules.NULL_VALUES),
    ("invalid_quantity", "Invalid Quantity", rules.INVALID_QUANTITY),
    ("invalid_price", "Invalid Price", rules.INVALID_UNIT_PRICE),
    ("invalid_region", "Invalid Region", rules.INVALID_REGION),
    ("duplicate_order_ids", "Duplicate OrderIDs", rules.DUPLICATE_ORDER_ID),
    ("invalid_dates", "Invalid Dates", rules.INVALID_DATE),
    ("unknown_products", "Unknown Products", rules.UNKNOWN_PRODUCT),
)


def aggregate_quality_counts(
    flagged: DataFrame, group_by: Sequence[str] = (), order_by: str = "row_no"
) -> DataFrame:
    """Compute ``total_records``, ``valid_records``, ``null_FIELD`` and flag counts per group.

    ``flagged`` is the output of ``flag_values``. Duplicates are detected within each group, and the
    record with the lowest ``order_by`` value is treated as the original. The optimizer prunes
    counts that aren't selected, so they add no cost.
    """
    per_id_aggs, total_aggs = quality_count_aggregates(flagged, order_by)
    return (
        flagged.groupBy("order_id", *group_by)
        .agg(*per_id_aggs)
        .groupBy(*group_by)
        .agg(*total_aggs)
    )


def quality_count_aggregates(
    flagged: DataFrame, order_by: str
) -> tuple[list[Column], list[Column]]:
    """Return the per-order-ID and total aggregates used by :func:`aggregate_quality_counts`."""
    flags = [
        check.flag for check in rules.RECORD_CHECKS if check.flag in flagged.columns
    ]
    count_exprs = {
        "total_records": "count(*)",
        **{f"null_{name}": f"count_if({name} IS NULL)" for name in ORDER_FIELDS},
        **{flag: f"count_if({flag})" for flag in flags},
    }
    sum_exprs = {name: name for name in count_exprs}
    sum_exprs[rules.DUPLICATE_ORDER_ID.flag] = "if(total_records > 1, total_records, 0)"
    per_id_aggs = [F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()]
    total_aggs = [
        F.expr(f"zeroifnull(sum({expr})) AS {name}") for name, expr in sum_exprs.items()
    ]
    return (
        [F.min_by("is_sound", order_by).alias("first_is_sound"), *per_id_aggs],
        [F.count_if("first_is_sound").alias("valid_records"), *total_aggs],
    )


def quality_score() -> Column:
    """Return the percentage of valid records to two decimals, or null if there are no records."""
    return percent(F.col("valid_records"), F.col("total_records"))


def with_check_results(counts: DataFrame) -> DataFrame:
    """Add the score and check results. ``counts`` must include an ``absent_columns`` array."""
    failure_conditions = {
        check.name: f"{check.flag} > 0" for check in sorted(rules.CHECKS)
    }
    metrics = {
        "invalid_records": F.col("total_records") - F.col("valid_records"),
        "quality_score": quality_score(),
        rules.NULL_VALUES.flag: F.expr(
            " + ".join(f"null_{name}" for name in ORDER_FIELDS)
        ),
        rules.MISSING_COLUMNS.flag: F.size("absent_columns"),
    }
    return (
        counts.withColumns(metrics)
        .withColumn("failed_checks", matching_condition_names(failure_conditions))
        .withColumn("checks_failed", F.size("failed_checks"))
        .withColumn("checks_passed", len(rules.CHECKS) - F.col("checks_failed"))
    )


def assess_quality(records: DataFrame, products: DataFrame) -> DataFrame:
    """Run all nine checks on a delivery and return one row. Missing columns are treated as null."""
    with_all_fields, missing_fields = rules.add_missing_fields(records)
    counts = aggregate_quality_counts(rules.flag_fields(with_all_fields, products))
    return with_check_results(
        counts.withColumn("absent_columns", F.lit(missing_fields).cast("array<string>"))
    )


def issue_list() -> Column:
    """Return an assessment's failures as an array of (check, column, count, severity) structs."""

    def build_issue_sql(check: rules.Check, column_sql: str, count_col: str) -> str:
        return f"""if({count_col} > 0, struct(
            '{check.name}' AS check_name, {column_sql} AS column_name,
            bigint({count_col}) AS issue_count, '{check.severity}' AS severity), NULL)"""

    schema_check = rules.MISSING_COLUMNS
    issues = (
        build_issue_sql(
            schema_check, "array_join(absent_columns, ',')", schema_check.flag
        ),
        *(
            build_issue_sql(rules.NULL_VALUES, f"'{name}'", f"null_{name}")
            for name in ORDER_FIELDS
        ),
        *(
            build_issue_sql(check, f"'{check.column}'", check.flag)
            for check in rules.RECORD_CHECKS
        ),
    )
    return F.expr(f"array_compact(array({', '.join(issues)}))")


def flatten_assessment(assessment: DataFrame) -> DataFrame:
    """Flatten an assessment into the published summary format."""
    failure_status = F.concat(
        F.lit("ISSUES FOUND - "), F.array_join("failed_checks", ", ")
    )
    return assessment.select(
        "total_records",
        "valid_records",
        "invalid_records",
        F.concat(F.col("quality_score").cast("string"), F.lit("%")).alias(
            "data_quality_score"
        ),
        *(F.col(check.flag).alias(key) for key, _, check in _PUBLISHED_COUNTS),
        "checks_passed",
        "checks_failed",
        F.when(F.col("checks_failed") == 0, CLEAN_STATUS)
        .otherwise(failure_status)
        .alias("status"),
    )


def publish_summary(
    records: DataFrame,
    products: DataFrame,
    folder: str,
    dataset: str,
    run_time: datetime,
) -> DataFrame:
    """Write a delivery's ``quality_summary`` under ``folder`` as one JSON record and return it."""
    summary = flatten_assessment(assess_quality(records, products)).select(
        F.lit(dataset).alias("dataset"), "*"
    )
    return write_json(summary, f"{folder}/quality_summary", run_time)


def write_json(summaries: DataFrame, folder: str, run_time: datetime) -> DataFrame:
    """Prepend ``run_timestamp``, overwrite ``folder`` with JSON Lines and read the result back."""
    timestamped = summaries.select(
        F.lit(run_time.isoformat()).alias("run_timestamp"), "*"
    )
    timestamped.write.json(folder, mode="overwrite", ignoreNullFields=False)
    return summaries.sparkSession.read.schema(timestamped.schema).json(folder)


def build_result_table(assessment: DataFrame) -> DataFrame:
    """Unpivot an assessment into eleven labelled rows, each with a pass or warning status."""
    row_specs = [
        ("Total Records", "total_records", "true"),
        ("Valid Records", "valid_records", "invalid_records = 0"),
        ("Invalid Records", "invalid_records", "invalid_records = 0"),
        ("Quality Score", "data_quality_score", "true"),
        *((label, key, f"{key} = 0") for key, label, _ in _PUBLISHED_COUNTS),
    ]
    stack_args = ", ".join(
        f"{position}, '{label}', string({key}), if({pass_condition}, '{PASSED}', '{WARNING}')"
        for position, (label, key, pass_condition) in enumerate(row_specs, start=1)
    )
    columns = "position, check_name, result, status"
    return flatten_assessment(assessment).selectExpr(
        f"stack({len(row_specs)}, {stack_args}) AS ({columns})"
    )


def build_store_scorecard(records: DataFrame, products: DataFrame) -> DataFrame:
    """Return the quality score and most frequently failed check per store and ingestion month."""
    flags = sorted(check.flag for check in rules.RECORD_CHECKS)
    monthly_counts = (
        rules.flag_records(records, products)
        .groupBy(
            "store_id", format_year_month(utc_date("ingested_at")).alias("ingest_month")
        )
        .agg(
            F.count("*").alias("total_records"),
            F.count_if("is_valid").alias("valid_records"),
            *(F.count_if(flag).alias(flag) for flag in flags),
        )
    )
    max_failures = F.greatest(*flags)
    worst_check = F.coalesce(
        *(F.when(F.col(flag) == max_failures, flag) for flag in flags)
    )
    result_cols = {
        "quality_score": quality_score(),
        "worst_check": F.when(max_failures > 0, worst_check),
        "worst_check_rows": max_failures,
    }
    return monthly_counts.withColumns(result_cols).drop(*flags)
