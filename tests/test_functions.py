"""Check column expressions against Python's decimal and csv modules. Malformed inputs are synthetic."""

import csv
import io
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import utc_timestamp
from tillhouse.functions import money
from tillhouse.functions.dates import format_year_month, utc_date
from tillhouse.functions.parsing import split_csv_line, parse_header, parse
from tillhouse.functions.text import is_known_region, normalise_region
from tillhouse.session import create_local_df


def evaluate_expression(spark, schema, rows, expression):
    return [
        row[0]
        for row in create_local_df(spark, rows, schema).select(expression).collect()
    ]


def round_to_cents(value):
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_revenue_rounds_decimal_product_half_up(spark):
    rng = random.Random(1)
    sales = [
        (1, 1.005),
        (1, 2.675),
        (3, 0.835),
        (1, 0.0049999),
        (2**31 - 1, 99999.995),
        (1, 1e-9),
    ]
    sales += [
        (rng.randint(1, 2000), round(rng.uniform(0.5, 3000), rng.choice([2, 3, 4, 7])))
        for _ in range(5000)
    ]
    actual = evaluate_expression(
        spark, {"quantity": "int", "unit_price": "double"}, sales, money.revenue()
    )
    assert actual == [
        round_to_cents(quantity * Decimal(repr(price))) for quantity, price in sales
    ]


@pytest.mark.parametrize("tasks", [1, 7])
def test_total_revenue_is_exact_regardless_of_partitioning(spark, tasks):
    amounts = [1e12, *[0.01, 0.1, 19.99] * 500]
    df = create_local_df(
        spark, [(amount,) for amount in amounts], {"revenue": "double"}
    )
    total = df.repartition(tasks).agg(money.total_revenue()).first()[0]
    assert total == float(sum(Decimal(repr(amount)) for amount in amounts))


def test_price_sum_is_exact_for_mixed_decimal_scales(spark):
    prices = [0.1, 1.005, 19.9999, 0.123456789, 1e-9, 2.5e14] * 100
    rows = [(price,) for price in prices]
    total = sum(Decimal(repr(price)) for price in prices)
    assert evaluate_expression(
        spark, {"unit_price": "double"}, rows, money.price_sum()
    ) == [total]


def test_percent_rounds_half_away_from_zero_without_double_rounding(spark):
    pairs = [(1, 800), (-1, 800), (2, 3), (1_249_999_999, 10**12), (0, 5), (5, 0)]
    percent_expr = money.percent(F.col("part"), F.col("whole"))
    actual = evaluate_expression(
        spark, {"part": "bigint", "whole": "bigint"}, pairs, percent_expr
    )
    assert actual == [0.13, -0.13, 66.67, 0.12, 0.0, None]


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfitting"),
    [
        (
            "int",
            {"+7": 7, "-007": -7},
            [" 7", "7\n", "2.0", "1e3", "٣", "2147483648", ""],
        ),
        (
            "double",
            {"10": 10.0, "-2.50": -2.5},
            ["5.", ".5", "1e3", "1.5d", "Infinity", "9,99"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-1-5", "0000-01-01"],
        ),
    ],
)
def test_parse_is_stricter_than_cast(spark, data_type, fitting, unfitting):
    rows = [(text,) for text in (*fitting, *unfitting)]
    actual = evaluate_expression(
        spark, {"text": "string"}, rows, parse(F.col("text"), data_type)
    )
    assert actual == [*fitting.values(), *[None] * len(unfitting)]


@pytest.mark.parametrize("separator", [",", ";", "\t", "|"])
def test_split_csv_line_round_trips_csv_writer_output(spark, separator):
    rng, alphabet = random.Random(2), 'a ,;|\t"é\\'
    records = [
        [
            "".join(rng.choices(alphabet, k=rng.randrange(5)))
            for _ in range(rng.randint(2, 9))
        ]
        for _ in range(500)
    ]
    records.append(['"' * 20_000, "x" * 20_000])
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows(records)
    lines = [(line,) for line in buffer.getvalue().splitlines()]
    assert (
        evaluate_expression(
            spark, {"l": "string"}, lines, split_csv_line(F.col("l"), separator)
        )
        == records
    )


def test_parse_header_strips_byte_order_mark(spark):
    actual = evaluate_expression(
        spark, {"h": "string"}, [('\ufeff"A",B',)], parse_header(F.col("h"))
    )
    assert actual == [["A", "B"]]


def test_region_normalisation_and_validation_use_different_rules(spark):
    expected = {
        " sOUTH  ": ("South", True),
        "West\t": ("West\t", True),
        "east\xa0": ("East\xa0", True),
        "NORTH-WEST": ("North-west", False),
        "o'ker  isles": ("O'ker  Isles", False),
        "   ": ("", False),
        None: (None, False),
    }
    region_struct = F.struct(normalise_region(), is_known_region())
    actual = evaluate_expression(
        spark, {"region": "string"}, [(text,) for text in expected], region_struct
    )
    assert actual == list(expected.values())


def test_utc_months_ignore_session_time_zone(spark):
    timestamps = [
        "2025-01-31 23:59:59.999999",
        "2025-02-01 00:00",
        "1969-12-31 23:59:59.5",
    ]
    rows = [(utc_timestamp(timestamp),) for timestamp in timestamps]
    actual = evaluate_expression(
        spark, {"moment": "timestamp"}, rows, format_year_month(utc_date("moment"))
    )
    assert actual == ["2025-01", "2025-02", "1969-12"]
