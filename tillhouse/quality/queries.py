"""Data quality queries that run against a directory of export tables."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.quality import (
    dialects,
    evidence,
    file_job,
    profile,
    rules,
    structure,
    summary,
)
from tillhouse.quality.discovery import RuleStore
from tillhouse.quality.gate import QualityGate
from tillhouse.session import checkpoint, create_scratch_folder
from tillhouse.sources.archive import Archive, restore_landing
from tillhouse.sources.exports import read_export_without_schema, read_export
from tillhouse.sources.landing import FULL_SCOPE, Scope
from tillhouse.sources.replay import split_deliveries_in_half

FIRST_RUN_AT = datetime(2025, 6, 1, 2, tzinfo=UTC)
# On the first run, this month partition only contains files that landed before the cutoff.
GROWING_MONTH = Scope("2025", "02")
COMPLETE_UNTIL = datetime(2025, 2, 15, tzinfo=UTC)
RECHECKED_FILE = Scope("2025", "01", "orders.csv")


def dq_record_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality flags and validity of each raw record.

    All records with a duplicate order ID are flagged, but the duplicate check only invalidates
    those after the first occurrence.
    """
    return rules.flag_records(*_read_records_and_products(spark, data_dir)).select(
        "row_no",
        "invalid_quantity",
        "invalid_unit_price",
        "invalid_date",
        "invalid_region",
        "unknown_product",
        "duplicate_order_id",
        "non_positive_revenue",
        "is_valid",
    )


def dq_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count for each field.

    Only empty fields count as null. Strings such as ``NA`` are left to the other checks.
    """
    return profile.count_nulls(read_export(spark, data_dir, "order_text"))


def dq_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed check with its column, failing record count and severity.

    A record is counted under every check it fails. The result is empty for clean data.
    """
    assessment = summary.assess_quality(*_read_records_and_products(spark, data_dir))
    return assessment.select(F.inline(summary.issue_list()))


def dq_issue_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three failing order IDs for the quantity, price and duplicate checks.

    Samples are taken in delivery order and provide a starting point for debugging the source.
    """
    return evidence.sample_ids(
        rules.flag_values(read_export(spark, data_dir, "order_text"))
    )


def dq_issue_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid region and product value with its frequency.

    Values are not normalized, so a frequent one suggests a single root cause or a new product.
    """
    return evidence.offending_values(
        rules.flag_fields(*_read_records_and_products(spark, data_dir))
    )


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all records, publish the flat summary as JSON and return its metrics.

    The score is the percentage of valid records. The flat format is intended for dashboards and
    alerts, which need one metric per check.
    """
    published = summary.publish_summary(
        read_export_without_schema(spark, data_dir, "order_text"),
        read_export(spark, data_dir, "product_list"),
        create_scratch_folder(spark),
        dataset="order_text",
        run_time=datetime.now(UTC),
    )
    return published.drop("run_timestamp", "dataset")


def dq_result_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality results as eleven rows, each with a pass or warning status.

    This is a human-readable view of the metrics in the JSON summary.
    """
    return summary.build_result_table(
        summary.assess_quality(*_read_records_and_products(spark, data_dir))
    )


def dq_store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's monthly quality score and most frequently failed check.

    Failures are concentrated in a few stores, so this shows which stores and issues to follow up.
    """
    return summary.build_store_scorecard(*_read_records_and_products(spark, data_dir))


def dq_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release files that score at least 90, quarantine the rest and return the decisions.

    Whole files are quarantined because a high failure rate makes the remaining records suspect.
    """
    gate = QualityGate(spark, create_scratch_folder(spark))
    gate.run(read_export(spark, data_dir, "order_text"))
    return gate.report()


def dq_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw files whose header is missing expected columns.

    Ingestion reads fields by position, so every row in such a file is misread or rejected.
    """
    return structure.missing_column_issues(Archive.read(spark, data_dir).headers())


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine checks on every raw CSV file and return each file's score.

    Each file is parsed using its own header, and duplicate IDs are detected within each file. The
    stored JSON summaries also list each file's issues, with sample IDs and invalid values.
    """
    landing = restore_landing(spark, data_dir)
    summaries = file_job.check_files(
        spark,
        landing.root.path,
        create_scratch_folder(spark),
        datetime.now(UTC),
        read_export(spark, data_dir, "product_list"),
        landing.listing,
    )
    return summaries.select(*file_job.FILE_SCORES_SCHEMA)


def quality_scoped_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all files, then a month with new files, then a single file, and return all summaries.

    The runs are one day apart and share an output folder. Each run reads only the files in its
    scope and overwrites only their summaries, so ``run_timestamp`` is a file's last check time.
    """
    archive = Archive.read(spark, data_dir)
    root = create_scratch_folder(spark)
    products = read_export(spark, data_dir, "product_list")

    def run_checks(day_offset: int, scope: Scope) -> DataFrame:
        run_time = FIRST_RUN_AT + timedelta(days=day_offset)
        return file_job.check_files(
            spark,
            f"{root}/raw",
            f"{root}/quality",
            run_time,
            products,
            archive.files,
            scope,
        )

    is_late_arriving = GROWING_MONTH.covers("file_path") & (
        F.col("landed_at") >= F.lit(COMPLETE_UNTIL)
    )
    archive.restore(f"{root}/raw", ~is_late_arriving)
    run_checks(0, FULL_SCOPE)
    archive.restore(f"{root}/raw", is_late_arriving)
    run_checks(1, GROWING_MONTH)
    return run_checks(2, RECHECKED_FILE).select(
        "file_path",
        F.col("run_timestamp").cast("timestamp"),
        "total_records",
        "valid_records",
        "invalid_records",
        "quality_score",
        "failed_checks",
    )


def csv_malformed_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every CSV line that doesn't match the declared schema.

    Ingestion converts unparseable values to null. This preserves the raw line and failure reason.
    """
    return structure.capture_malformed(
        restore_landing(spark, data_dir), create_scratch_folder(spark)
    )


def csv_read_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw files' records as strings, matching fields by header name.

    Unlike positional ingestion, this handles reordered, extra and missing columns.
    """
    archive = Archive.read(spark, data_dir)
    return structure.parse_records_by_header(archive.headers(), archive.data_lines())


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each raw file from all of its values.

    A numeric or date column that is inferred as text indicates a faulty export.
    """
    archive = Archive.read(spark, data_dir)
    return structure.infer_column_types(archive.headers(), archive.data_lines())


def csv_dialect_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each raw file's delimiter, column positions and day/month order.

    The result shows which sources deviate from the agreed format, and how.
    """
    archive = Archive.read(spark, data_dir)
    return dialects.detect_dialects(archive.headers(), archive.data_lines())


def rejected_line_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rejected CSV lines that are valid orders when parsed with their file's dialect.

    Each row lists the repairs applied, so they can be reviewed before loading.
    """
    archive = Archive.read(spark, data_dir)
    file_dialects = checkpoint(
        dialects.detect_dialects(archive.headers(), archive.data_lines())
    )
    return dialects.recover(file_dialects, archive.data_lines())


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw field's null count, distinct count, min/max length and mode.

    Useful for exploring a new source: a placeholder shows up as an ID column's most frequent value.
    """
    return profile.profile_columns(read_export(spark, data_dir, "order_text"))


def quality_rule_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn rules from the earlier half of the deliveries and apply them to the later half.

    Returns one row per later delivery and learned rule. ``alert`` is set when the violation rate is
    far above the historical baseline, which catches drift that the static checks don't cover.
    """
    historical_records, new_records = split_deliveries_in_half(
        read_export(spark, data_dir, "order_text")
    )
    rule_store = RuleStore(spark, create_scratch_folder(spark))
    rule_store.learn(historical_records)
    return rule_store.apply(new_records)


def _read_records_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_export(spark, data_dir, "order_text"), read_export(
        spark, data_dir, "product_list"
    )
