"""Schemas and readers for the export tables, each stored as ``NAME.parquet`` in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import FEED_SCHEMA, ORDER_FIELDS, Schema, to_ddl

EXPORT_SCHEMAS: dict[str, Schema] = {
    # Typed order rows, before validation.
    "order_feed": FEED_SCHEMA,
    # Order rows with the order fields as raw strings, numbered in delivery order.
    "order_text": {
        "row_no": "bigint",
        **FEED_SCHEMA,
        **dict.fromkeys(ORDER_FIELDS, "string"),
    },
    # The landing folder's file listing, and the file contents with one row per line.
    "raw_files": {"file_id": "bigint", "file_path": "string", "landed_at": "timestamp"},
    "raw_lines": {"file_id": "bigint", "line_no": "bigint", "line_text": "string"},
    # Log of single-file load requests.
    "load_runs": {
        "run_id": "bigint",
        "started_at": "timestamp",
        "p_year": "string",
        "p_month": "string",
        "p_source_file": "string",
    },
    # Valid product names.
    "product_list": {"product": "string", "family": "string"},
    # Store master data from head office, with the first and last official trading days.
    "store_list": {
        "store_id": "bigint",
        "home_region": "string",
        "opened_on": "date",
        "closed_on": "date",
    },
}


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an export table with its declared schema."""
    return spark.read.schema(to_ddl(EXPORT_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_export_without_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an export table with an inferred schema, so missing columns aren't filled with nulls."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
