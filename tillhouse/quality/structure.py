"""Structural checks for raw CSV files: header validation, type inference and malformed lines.

``headers`` has the columns ``file_path`` and ``header``. ``lines`` has one row per data line, with
``file_path``, ``line_no`` and ``line_text``. Both can be read from a landing folder or an archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import split_csv_line, parse_header, parse
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.projection import with_costly_columns
from tillhouse.quality.rules import MISSING_COLUMNS
from tillhouse.schemas import HEADER_NAMES, ORDER_SCHEMA
from tillhouse.sources.landing import Landing
from tillhouse.sources.table import Table

MALFORMED_LINES_SCHEMA = {
    "source_file": "string",
    "corrupt_record": "string",
    "reason": "string",
    "order_id": "bigint",
}

# Inferred types from narrowest to widest, mapped to the Spark SQL type their values must parse as.
_INFERRED_TYPES = {"integer": "bigint", "decimal": "double", "date": "date"}


def parse_records_by_header(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Extract the seven order fields as strings, using the positions in each file's header."""
    header_names = parse_header(F.col("header"))
    positions = headers.select(
        "file_path",
        *(
            F.array_position(header_names, header_name).cast("int").alias(name)
            for name, header_name in HEADER_NAMES.items()
        ),
    )
    joined = Lookup(positions, "file_path").join(lines)
    tokenized = joined.withColumn("fields", split_csv_line(F.col("line_text")))
    return tokenized.select(
        "file_path",
        "line_no",
        *(
            F.nullif(F.get("fields", F.col(name) - 1), F.lit("")).alias(name)
            for name in HEADER_NAMES
        ),
    )


def absent_columns(headers: DataFrame) -> DataFrame:
    """Return the expected header names missing from each file (all of them for an empty file)."""
    expected = F.lit(list(HEADER_NAMES.values()))
    missing = F.coalesce(
        F.array_except(expected, parse_header(F.col("header"))), expected
    )
    return headers.select("file_path", missing.alias("absent_columns"))


def missing_column_issues(headers: DataFrame) -> DataFrame:
    """Return one issue for each file that is missing expected columns."""
    return (
        absent_columns(headers)
        .withColumnRenamed("absent_columns", "missing_columns")
        .withColumn("issue_count", F.size("missing_columns"))
        .withColumn("severity", F.lit(MISSING_COLUMNS.severity))
        .filter(F.col("issue_count") > 0)
    )


def infer_column_types(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per file and column."""
    value = F.col("value")
    column_stats = (
        lines.select(
            "file_path",
            F.posexplode(split_csv_line(F.col("line_text"))).alias("at", "value"),
        )
        .filter(value != "")
        .groupBy("file_path", "at")
        .agg(
            F.count("*").alias("value_count"),
            *(
                F.every(parse(value, data_type).isNotNull()).alias(name)
                for name, data_type in _INFERRED_TYPES.items()
            ),
        )
    )
    inferred_type = F.coalesce(
        F.when(F.isnull("value_count"), "empty"),
        *(F.when(F.col(name), name) for name in _INFERRED_TYPES),
        F.lit("text"),
    )
    header_names = F.posexplode(parse_header(F.col("header"))).alias(
        "at", "column_name"
    )
    columns = headers.select("file_path", header_names).join(
        column_stats, ["file_path", "at"], "left"
    )
    return columns.select(
        "file_path",
        (F.col("at") + 1).alias("position"),
        "column_name",
        F.coalesce("value_count", F.lit(0)).alias("value_count"),
        inferred_type.alias("inferred_type"),
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that don't match the declared schema, each with a failure reason.

    The CSV reader's corrupt-record column isn't sufficient: it parses values leniently, gives no
    reason, and misses lines with too few or too many fields once column pruning applies.
    """
    raw_values = {
        name: F.get("fields", index) for index, name in enumerate(ORDER_SCHEMA)
    }
    parse_failures = [
        (raw_values[name] != "") & parse(raw_values[name], data_type).isNull()
        for name, data_type in ORDER_SCHEMA.items()
    ]
    reason = (
        F.when(F.size("fields") < len(ORDER_SCHEMA), "TOO_FEW_FIELDS")
        .when(F.size("fields") > len(ORDER_SCHEMA), "TOO_MANY_FIELDS")
        .when(F.greatest(*parse_failures), "BAD_VALUE")
    )
    tokenized = with_costly_columns(lines, fields=split_csv_line(F.col("line_text")))
    return tokenized.select(
        F.col("file_path").alias("source_file"),
        F.col("line_text").alias("corrupt_record"),
        reason.alias("reason"),
        parse(raw_values["order_id"], ORDER_SCHEMA["order_id"]).alias("order_id"),
    ).filter(F.isnotnull("reason"))


def capture_malformed(landing: Landing, folder: str) -> DataFrame:
    """Write the ``malformed_lines`` of all landing files under ``folder`` and return them."""
    table = Table(landing.spark, f"{folder}/malformed_lines", MALFORMED_LINES_SCHEMA)
    return table.overwrite(malformed_lines(landing.data_lines())).read()
