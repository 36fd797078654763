"""CSV line splitting and strict field parsing.

Spark's casts are lenient: they accept ``" 7"``, ``"1e3"`` and ``"2025-1"``. Such values indicate a
faulty export, so each field's format is validated first and malformed values become null.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A(?:[+-]?[0-9]+(?:\.[0-9]+)?|NaN)\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _DECIMAL_PATTERN,
    "date": _DATE_PATTERN,
}

# Matches a separator, then either a complete quoted field or everything up to the next separator.
_CSV_FIELD_TEMPLATE = r'{0}("[^"]*+(?:""[^"]*+)*+"(?={0}|\z)|[^{0}]*+)'


def parse(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed."""
    if data_type == "string":
        return text
    return F.when(text.rlike(_PATTERNS_BY_TYPE[data_type]), text.try_cast(data_type))


def split_csv_line(line: Column, separator: str = ",") -> Column:
    """Split a CSV line into a variable-length array of unquoted fields."""
    pattern = re.escape(separator)
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(separator), line), F.lit(_CSV_FIELD_TEMPLATE.format(pattern))
    )
    unquoted = F.transform(raw_fields, _unquote)
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, pattern))


def parse_fields(fields: Column, schema: Mapping[str, str]) -> dict[str, Column]:
    """Parse fields into schema columns by position. Missing, empty or malformed ones are null."""
    return {
        name: parse(F.nullif(F.get(fields, index), F.lit("")), data_type)
        for index, (name, data_type) in enumerate(schema.items())
    }


def parse_header(header: Column, separator: str = ",") -> Column:
    """Split a header line into column names, stripping any leading byte order mark."""
    return split_csv_line(F.regexp_replace(header, r"\A\uFEFF", ""), separator)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)
