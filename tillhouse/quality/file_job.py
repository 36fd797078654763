"""Data quality job that runs all nine checks on raw CSV files and writes a JSON summary per file."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.selection import top_n_per_key
from tillhouse.quality import evidence, rules, structure, summary
from tillhouse.schemas import MONTH_PARTITIONS
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources.landing import FULL_SCOPE, Landing, Scope, overwrite_scope
from tillhouse.sources.table import Table

FILE_SCORES_SCHEMA = {
    "file_path": "string",
    "total_records": "bigint",
    "valid_records": "bigint",
    "invalid_records": "bigint",
    "quality_score": "double",
    "checks_passed": "int",
    "checks_failed": "int",
    "failed_checks": "array<string>",
}
VALUES_FOLDER = "offending_values"

_MONTH_PARTITION_SCHEMA = dict.fromkeys(MONTH_PARTITIONS, "string")
_ISSUE_TYPE = """struct<check: string, column: string, count: bigint, severity: string,
    sample_ids: array<string>, values_found: struct<count: bigint, location: string>>"""
_SUMMARIES_SCHEMA = {
    "run_timestamp": "string",
    **FILE_SCORES_SCHEMA,
    "issues": f"array<{_ISSUE_TYPE}>",
    **_MONTH_PARTITION_SCHEMA,
}
_VALUES_SCHEMA = {
    "file_path": "string",
    "check_name": "string",
    "found_value": "string",
    "row_count": "bigint",
    **_MONTH_PARTITION_SCHEMA,
}
_ISSUE_KEYS = ["file_path", "check_name"]
_SAMPLE_ID_CHECKS = (rules.INVALID_QUANTITY, rules.INVALID_UNIT_PRICE)
_VALUE_LIST_CHECKS = (rules.INVALID_REGION, rules.UNKNOWN_PRODUCT)


def check_files(
    spark: SparkSession,
    raw_folder: str,
    output_folder: str,
    run_time: datetime,
    products: DataFrame | None = None,
    listing: DataFrame | None = None,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Validate each file in ``scope`` using its own header and return all stored summaries.

    Writes two JSON tables under ``output_folder``, both partitioned by year and month.
    ``summaries`` has one record per file with its score and issues. ``offending_values`` lists
    every invalid region and product value; the matching issue records their count and location.

    Only files in ``scope`` are read and only their records are overwritten, so a scope with no
    files is a no-op. ``products`` defaults to the standard product list.
    """
    summaries_table = Table(
        spark, f"{output_folder}/summaries", _SUMMARIES_SCHEMA, MONTH_PARTITIONS, "json"
    )
    values_table = Table(
        spark,
        f"{output_folder}/{VALUES_FOLDER}",
        _VALUES_SCHEMA,
        MONTH_PARTITIONS,
        "json",
    )
    landing = Landing(spark, raw_folder, listing)
    scope_exists = scope == FULL_SCOPE or landing.holds(scope)
    headers = checkpoint(landing.headers(scope)) if scope_exists else None
    if headers is None or (scope != FULL_SCOPE and headers.isEmpty()):
        return summaries_table.read().drop(*MONTH_PARTITIONS)

    records = structure.parse_records_by_header(headers, landing.data_lines(scope))
    allowed_products = rules.standard_products(spark) if products is None else products
    findings = checkpoint(
        _aggregate_findings(rules.flag_fields(records, allowed_products))
    )
    offending_values = findings.filter(
        _matches_any_check(*_VALUE_LIST_CHECKS)
    ).withColumn("row_count", F.col("total_records"))
    summaries = _build_summaries(headers, findings).withColumn(
        "run_timestamp", F.lit(run_time.isoformat())
    )
    run_concurrently(
        spark,
        lambda: overwrite_scope(values_table, offending_values, "file_path", scope),
        lambda: overwrite_scope(summaries_table, summaries, "file_path", scope),
    )
    return summaries_table.read().drop(*MONTH_PARTITIONS)


def _aggregate_findings(flagged: DataFrame) -> DataFrame:
    """Aggregate the summary counts by file, check and ``found_value`` in a single pass.

    Each record is exploded into one row for the duplicate check, keyed by order ID, plus one row
    per failed check that reports sample IDs or values. In the duplicate check, unique IDs are then
    collapsed into one row per file with a null ``first_line``.
    """

    def build_entry_sql(
        check: rules.Check, value_sql: str, line_sql: str = "bigint(NULL)"
    ) -> str:
        return f"struct('{check.name}' AS check_name, {value_sql} AS found_value, {line_sql} AS own_line)"

    entries = (
        build_entry_sql(rules.DUPLICATE_ORDER_ID, "order_id"),
        *(
            f"if({check.flag}, {build_entry_sql(check, 'order_id', 'line_no')}, NULL)"
            for check in _SAMPLE_ID_CHECKS
        ),
        *(
            f"if({check.flag}, {build_entry_sql(check, check.column)}, NULL)"
            for check in _VALUE_LIST_CHECKS
        ),
    )
    per_value_aggs, total_aggs = summary.quality_count_aggregates(flagged, "line_no")
    is_violation = ~_matches_any_check(rules.DUPLICATE_ORDER_ID) | (
        F.col("total_records") > 1
    )
    evidence_cols = (
        F.when(is_violation, F.col(name)).alias(name)
        for name in ("found_value", "first_line")
    )
    return (
        flagged.selectExpr("*", f"inline(array({', '.join(entries)}))")
        .filter("check_name IS NOT NULL")
        .groupBy(*_ISSUE_KEYS, "found_value", "own_line")
        .agg(F.min("line_no").alias("first_line"), *per_value_aggs)
        .groupBy(*_ISSUE_KEYS, *evidence_cols)
        .agg(*total_aggs)
    )


def _build_summaries(headers: DataFrame, findings: DataFrame) -> DataFrame:
    count_cols = findings.drop(*_ISSUE_KEYS, "found_value", "first_line").columns
    file_counts = (
        findings.filter(_matches_any_check(rules.DUPLICATE_ORDER_ID))
        .groupBy("file_path")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    file_metrics = (
        structure.absent_columns(headers)
        .join(file_counts, "file_path", "left")
        .fillna(0)
    )
    issues = F.transform(
        summary.issue_list(),
        lambda issue: F.struct(
            *(
                issue[name]
                for name in ("check_name", "column_name", "issue_count", "severity")
            ),
            *(
                F.col("evidence")[issue.check_name][name]
                for name in ("sample_ids", "values_found")
            ),
        ),
    )
    check_results = summary.with_check_results(file_metrics).join(
        _build_evidence(findings), "file_path", "left"
    )
    return check_results.select(*FILE_SCORES_SCHEMA, issues.alias("issues"))


def _build_evidence(findings: DataFrame) -> DataFrame:
    """Map each file's checks to their first failing IDs or the location of their invalid values."""
    sample_candidates = findings.filter(
        ~_matches_any_check(*_VALUE_LIST_CHECKS) & F.isnotnull("first_line")
    )
    ordered_ids = F.sort_array(F.collect_list(F.struct("position", "found_value")))[
        "found_value"
    ]
    samples = (
        top_n_per_key(
            sample_candidates, _ISSUE_KEYS, ["first_line"], evidence.SAMPLE_SIZE
        )
        .groupBy(*_ISSUE_KEYS)
        .agg(ordered_ids.alias("sample_ids"))
    )
    partition_path = F.regexp_extract(
        "file_path", r"\Asales(/year=[0-9]+/month=[0-9]+)/", 1
    )
    count_and_location = F.struct(
        F.count("*"), F.concat(F.lit(VALUES_FOLDER), partition_path)
    )
    offending_values = findings.filter(_matches_any_check(*_VALUE_LIST_CHECKS))
    value_refs = offending_values.groupBy(*_ISSUE_KEYS).agg(
        count_and_location.alias("values_found")
    )
    map_entries = F.collect_list(
        F.struct("check_name", F.struct("sample_ids", "values_found"))
    )
    return (
        samples.unionByName(value_refs, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(F.map_from_entries(map_entries).alias("evidence"))
    )


def _matches_any_check(*checks: rules.Check) -> Column:
    return F.col("check_name").isin([check.name for check in checks])
