"""Detect the CSV dialect of each raw file and recover orders rejected for their formatting.

Ingestion reads columns by position and expects commas and ISO dates, so a file with semicolons,
reordered columns or day-first dates is quarantined in full. This module reparses each file with
its detected dialect. Rows with ambiguous values remain rejected.

See :mod:`tillhouse.quality.structure` for the ``headers`` and ``lines`` DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import (
    split_csv_line,
    parse_header,
    parse,
    parse_fields,
)
from tillhouse.functions.validity import is_valid, matching_condition_names
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.projection import with_costly_columns
from tillhouse.schemas import HEADER_NAMES, ORDER_SCHEMA, ORDER_FIELDS
from tillhouse.session import checkpoint

# In priority order: if separators match equally many expected columns, the first is used.
SEPARATORS = (",", ";", "\t", "|")
# Alternative header names used by exports, in lower case and without punctuation.
HEADER_ALIASES = {"quantity": ("qty",), "unit_price": ("price",)}

# A (pattern, replacement) pair per field for unambiguous formatting errors. A comma before three
# digits could be a thousands or a decimal separator, so such numbers are never repaired.
_REPAIRS = {
    "order_id": (r"\AORD-([0-9]+)\z", "$1"),
    "store_id": (r"\AS([0-9]+)\z", "$1"),
    "quantity": (r"\A([0-9]+) pcs\z", "$1"),
    "unit_price": (r"\A\$?([0-9]+)[.,]([0-9]{1,2})\z", "$1.$2"),
}
_SLASH_DATE_PATTERN = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
_DATE_ORDERS = {"DAY_FIRST": "$3-$2-$1", "MONTH_FIRST": "$3-$1-$2"}


def detect_dialects(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Detect the dialect of each file that has a header.

    ``separator`` is the one that matches the most expected header columns. ``positions`` holds
    each order field's 1-based index, or 0 if it is missing. ``slashed_dates`` counts the
    slash-separated dates. ``date_order`` is ``DAY_FIRST`` or ``MONTH_FIRST`` if all dates valid in
    only one order agree on it, ``MIXED`` if they conflict, and null if there are none.
    """
    layouts = checkpoint(_detect_header_layouts(headers))
    lines_with_slash = Lookup(layouts, "file_path").join(
        lines.filter(F.col("line_text").contains("/"))
    )
    date_text = F.trim(_get_field(_split_by_detected_separator(), "order_date"))
    valid_day_first, valid_month_first = (
        _parse_slash_date(F.col("day"), order).isNotNull() for order in _DATE_ORDERS
    )
    has_day_first = F.some(valid_day_first & ~valid_month_first)
    has_month_first = F.some(valid_month_first & ~valid_day_first)
    date_order = (
        F.when(has_day_first & has_month_first, "MIXED")
        .when(has_day_first, "DAY_FIRST")
        .when(has_month_first, "MONTH_FIRST")
    )
    date_stats = (
        with_costly_columns(lines_with_slash, day=date_text)
        .filter(F.col("day").rlike(_SLASH_DATE_PATTERN))
        .groupBy("file_path")
        .agg(F.count("*").alias("slashed_dates"), date_order.alias("date_order"))
    )
    return layouts.join(date_stats, "file_path", "left").fillna({"slashed_dates": 0})


def recover(dialects: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the rejected lines that parse as valid orders with their file's dialect.

    ``repairs`` lists the fixes applied: ``layout`` for a non-standard separator or column order,
    plus the name of each repaired field. Slash-separated dates use the file's date order; if that
    is unknown or mixed, only unambiguous dates are parsed.
    """
    positional_columns = parse_fields(F.col("fields"), ORDER_SCHEMA)
    split_lines = with_costly_columns(lines, fields=split_csv_line(F.col("line_text")))
    rejected = (
        with_costly_columns(split_lines, **positional_columns)
        .filter(~is_valid())
        .select(*lines.columns)
    )

    fields = F.col("fields")
    raw_values = F.struct(
        *(_get_field(fields, name).alias(name) for name in ORDER_SCHEMA)
    )
    repaired_values = F.struct(
        *(_repair_field(name).alias(name) for name in ORDER_SCHEMA)
    )
    reparsed = (
        with_costly_columns(
            Lookup(dialects, "file_path").join(rejected),
            fields=_split_by_detected_separator(),
        )
        .withColumn("written", raw_values)
        .transform(with_costly_columns, meant=repaired_values)
    )
    typed_columns = {
        name: parse(F.col("meant")[name], data_type)
        for name, data_type in ORDER_SCHEMA.items()
    }
    repair_conditions = {
        "layout": f"separator != ',' OR positions != sequence(1, {len(ORDER_SCHEMA)})",
        **{name: f"written.{name} != meant.{name}" for name in ORDER_SCHEMA},
    }
    recovered = with_costly_columns(reparsed, **typed_columns).filter(is_valid())
    return recovered.select(
        "file_path",
        "line_no",
        *ORDER_SCHEMA,
        matching_condition_names(repair_conditions).alias("repairs"),
    )


def _detect_header_layouts(headers: DataFrame) -> DataFrame:
    """Try every separator on each header and keep the layout with the fewest missing columns."""

    def normalise_header(name: Column) -> Column:
        return F.regexp_replace(F.lower(name), "[^a-z0-9]", "")

    def find_position(name: str) -> Column:
        aliases = (HEADER_NAMES[name].lower(), *HEADER_ALIASES.get(name, ()))
        positions = (
            F.nullifzero(F.array_position("names", alias)) for alias in aliases
        )
        return F.coalesce(*positions, F.lit(0)).cast("int")

    parsed_headers = F.array(
        *(parse_header(F.col("header"), separator) for separator in SEPARATORS)
    )
    missing_count = F.size(F.filter("positions", lambda position: position == 0))
    best_layout = F.min(F.struct(missing_count, "choice", "positions"))
    return (
        headers.filter(F.isnotnull("header"))
        .select("file_path", F.posexplode(parsed_headers).alias("choice", "names"))
        .withColumn("names", F.transform("names", normalise_header))
        .withColumn("positions", F.array(*map(find_position, ORDER_FIELDS)))
        .groupBy("file_path")
        .agg(
            F.lit(list(SEPARATORS))[best_layout["choice"]].alias("separator"),
            best_layout["positions"].alias("positions"),
        )
    )


def _split_by_detected_separator() -> Column:
    line = F.col("line_text")
    separator = F.col("separator")
    return F.coalesce(
        *(F.when(separator == sep, split_csv_line(line, sep)) for sep in SEPARATORS)
    )


def _get_field(fields: Column, name: str) -> Column:
    return F.nullif(
        F.get(fields, F.col("positions")[ORDER_FIELDS.index(name)] - 1), F.lit("")
    )


def _parse_slash_date(date_text: Column, date_order: str) -> Column:
    """Convert a slash-separated date in ``date_order`` to an ISO string, or null if invalid."""
    reordered = F.regexp_replace(
        date_text, _SLASH_DATE_PATTERN, _DATE_ORDERS[date_order]
    )
    return parse(reordered, "date").cast("string")


def _repair_field(name: str) -> Column:
    raw_value = F.col("written")[name]
    if name in _REPAIRS:
        return F.regexp_replace(F.trim(raw_value), *_REPAIRS[name])
    if name == "order_date":
        date_text = F.trim(raw_value)
        parsed_dates = {
            order: _parse_slash_date(date_text, order) for order in _DATE_ORDERS
        }
        dialect_dates = (
            F.when(F.col("date_order") == order, parsed)
            for order, parsed in parsed_dates.items()
        )
        earliest = F.least(*parsed_dates.values())
        latest = F.greatest(*parsed_dates.values())
        return F.coalesce(
            *dialect_dates, F.when(earliest == latest, earliest), date_text
        )
    return raw_value
