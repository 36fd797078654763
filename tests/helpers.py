"""Helpers for building small test inputs and comparing results."""

import io
import math
import os
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillhouse.schemas import FEED_SCHEMA, HEADER_NAMES
from tillhouse.session import create_local_df
from tillhouse.sources.exports import EXPORT_SCHEMAS
from tillhouse.statements import build_statement

HEADER = ",".join(HEADER_NAMES.values())

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
# Absolute tolerances for columns computed in floating point. Money and percentages must be exact.
_TOLERANCES = {
    **dict.fromkeys(("volume_effect", "price_effect"), 1.5e-6),
    **dict.fromkeys(("elasticity", "intercept", "r_squared"), 1.5e-6),
    **dict.fromkeys(("top_store_share", "top_decile_share", "hhi", "gini"), 1e-12),
    **dict.fromkeys(("drift", "median_price"), 1e-12),
}


def utc_timestamp(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def feed_row(order_id, day="2025-01-10", arrived="2025-01-11 02:00", **changes):
    """Build a feed row from valid defaults, overridden by ``changes``."""
    row = {
        "order_id": order_id,
        "order_date": day and date.fromisoformat(day),
        "region": "North",
        "store_id": 1,
        "product": "Laptop",
        "quantity": 1,
        "unit_price": 10.0,
        "source_file": "orders.csv",
        "ingested_at": utc_timestamp(arrived),
    }
    return tuple({**row, **changes}.values())


def make_feed_df(spark, *rows):
    return create_local_df(spark, rows, FEED_SCHEMA)


def make_raw_row(row_no, arrived="2025-01-11 02:00", **changes):
    """Build a raw order row from valid defaults, overridden by ``changes``."""
    row = {
        "row_no": row_no,
        "order_id": str(row_no),
        "order_date": "2025-01-10",
        "region": "North",
        "store_id": "1",
        "product": "Laptop",
        "quantity": "1",
        "unit_price": "10.00",
        "source_file": "orders.csv",
        "ingested_at": utc_timestamp(arrived),
    }
    return tuple({**row, **changes}.values())


def make_raw_orders_df(spark, *rows):
    return create_local_df(spark, rows, EXPORT_SCHEMAS["order_text"])


def make_products_df(spark, *names):
    return create_local_df(
        spark, [(name, name) for name in names], EXPORT_SCHEMAS["product_list"]
    )


def write_exports(folder, **tables):
    """Write every export table to ``folder`` as Parquet; omitted tables are written empty."""
    for name, schema in EXPORT_SCHEMAS.items():
        rows = tables.get(name, [])
        columns = {
            column: pa.array([row[i] for row in rows], _ARROW_TYPES[data_type])
            for i, (column, data_type) in enumerate(schema.items())
        }
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def csv_line(order_id, day="2025-01-10", quantity=1, price="10.00"):
    return f"{order_id},{day},North,1,Laptop,{quantity},{price}"


def write_landing_file(
    root, month, name, *lines, arrived="2025-03-01 02:00", header=HEADER
):
    """Write a CSV file to a 2025 month partition and return its path relative to ``root``."""
    file = root / f"sales/year=2025/month={month:02d}" / name
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("".join(f"{line}\n" for line in (header, *lines)), encoding="utf-8")
    os.utime(file, (utc_timestamp(arrived).timestamp(),) * 2)
    return str(file.relative_to(root))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(owner, method):
    """Patch ``method`` on ``owner`` to simulate a crash, and assert that the block triggers it."""

    def raise_crash(*_, **__):
        raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(owner, method, raise_crash)
        yield


def with_failing_task(df):
    """Return ``df`` with an extra partition whose task raises an error."""
    return df.union(
        df.repartition(1).filter("raise_error('on purpose ' || rand()) IS NULL")
    )


def get_physical_plan(df):
    """Return a DataFrame's formatted physical plan, including per-operator details."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def list_parquet_files(folder):
    """Return the relative paths of all Parquet part files under ``folder``."""
    assert Path(folder).is_dir()
    return {
        str(file.relative_to(folder)) for file in Path(folder).rglob("part-*.parquet")
    }


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def collect_column_arrays(df):
    """Collect a DataFrame as one NumPy array per column, in sorted row order."""
    return [np.array(column) for column in zip(*collect_sorted_rows(df), strict=True)]


def run_reference_sql(name, data_dir):
    """Run the named reference SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in EXPORT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(build_statement(name)).to_arrow_table()


def assert_matches_reference_sql(df, name, data_dir):
    """Assert that ``df`` matches the reference SQL result in column names, types and rows."""
    actual = df.toArrow()
    expected = run_reference_sql(name, data_dir)
    assert actual.column_names == expected.column_names
    assert [t.id for t in actual.schema.types] == [t.id for t in expected.schema.types]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual.column_names, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _values_match(column, got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        if column in _TOLERANCES:
            return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=_TOLERANCES[column])
        return got == wanted or (math.isnan(got) and math.isnan(wanted))
    return got == wanted


def _sorted_rows(table):
    def sort_key(value):
        if value is None:
            return (2, 0)
        return (1, 0) if isinstance(value, float) and math.isnan(value) else (0, value)

    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [sort_key(value) for value in row])
