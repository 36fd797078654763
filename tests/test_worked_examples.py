"""Tests for queries on small synthetic inputs with hand-computed expected results.

Each boundary condition is covered by one row exactly on the boundary and another just beside it.
"""

import math
from datetime import date, timedelta

import pytest

from tests.helpers import (
    HEADER,
    csv_line,
    feed_row,
    utc_timestamp,
    collect_sorted_rows,
    make_raw_row,
    write_exports,
)
from tillhouse.catalog import all_queries

JANUARY_PARTITION = "sales/year=2025/month=01"
LANDED_AT = utc_timestamp("2025-01-20 02:00")


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        tables = {"product_list": [("Laptop", "Computers")], **tables}
        return collect_sorted_rows(
            all_queries()[name](spark, write_exports(tmp_path, **tables))
        )

    return run_query


def make_sale_row(unit_price=10.0, order_date="2025-01-10", **overrides):
    return feed_row(None, order_date, unit_price=float(unit_price), **overrides)


def assign_order_ids(*sales):
    return [(order_id, *row[1:]) for order_id, row in enumerate(sales, start=1)]


def raw(**lines_by_file):
    return {
        "raw_files": [
            (file_id, f"{JANUARY_PARTITION}/{name}.csv", LANDED_AT)
            for file_id, name in enumerate(lines_by_file)
        ],
        "raw_lines": [
            (file_id, line_no, line)
            for file_id, lines in enumerate(lines_by_file.values())
            for line_no, line in enumerate(lines, start=1)
        ],
    }


def day(iso_date, offset_days=0):
    return date.fromisoformat(iso_date) + timedelta(offset_days)


def test_cube_counts_distinct_stores_in_each_subtotal(run):
    feed = assign_order_ids(
        make_sale_row(1),
        make_sale_row(2, product="TV"),
        make_sale_row(4, product="TV", store_id=None),
    )
    metrics = {"Laptop": (1.0, 1, 1, 1), "TV": (6.0, 2, 2, 1), None: (7.0, 3, 3, 1)}
    assert run("revenue_cube", order_feed=feed) == [
        (month, region, product, *metrics[product])
        for month in ("2025-01", None)
        for region in ("North", None)
        for product in metrics
    ]


def test_top_product_reports_previous_rank_outside_top_five(run):
    tied_sales = [make_sale_row(5, product=name) for name in "ABCDEF"]
    feed = assign_order_ids(
        *tied_sales,
        make_sale_row(9, "2025-02-01", product="F"),
        make_sale_row(9, "2025-04-01", product="F"),
    )
    assert [
        row[1:] for row in run("top_products_by_region_month", order_feed=feed)
    ] == [
        *(
            ("2025-01", rank, name, 5.0, None)
            for rank, name in enumerate("ABCDE", start=1)
        ),
        ("2025-02", 1, "F", 9.0, 6),
        ("2025-04", 1, "F", 9.0, None),
    ]


def test_abc_class_boundaries_are_80_and_95_percent(run):
    prices = {1: (80, 15, 5), 2: (79.99, 15, 5.01)}
    sales = (
        make_sale_row(price, store_id=store_id, product=f"P{price}")
        for store_id in prices
        for price in prices[store_id]
    )
    actual = run("store_product_abc", order_feed=assign_order_ids(*sales))
    actual.sort(key=lambda row: (row[0], -row[2]))
    assert [row[3] for row in actual] == [80.0, 95.0, 100.0, 79.99, 94.99, 100.0]
    assert "".join(row[4] for row in actual) == "ABCAAB"


def test_top_decile_store_count_rounds_up(run):
    uniform_sales = [make_sale_row(5, region="East", store_id=n) for n in range(10)]
    skewed_sales = [
        make_sale_row(50, store_id=10),
        *(make_sale_row(5, store_id=n) for n in range(10)),
    ]
    feed = assign_order_ids(
        *uniform_sales, *skewed_sales, make_sale_row(99, store_id=None)
    )
    assert run("store_revenue_concentration", order_feed=feed) == [
        pytest.approx(("East", 10, 0.1, 0.1, 0.1, 0.0)),
        pytest.approx(("North", 11, 0.5, 0.55, 0.275, 4.5 / 11)),
    ]


def test_home_region_takes_precedence_over_fuzzy_match(run):
    home_region_sales = [
        make_sale_row(1, region=region)
        for region in ("South", "Web", "Test", "Rest", "Coast")
    ]
    regions = ("North", "West", "Nort", "Souht", "Web", "Wast")
    mixed_region_sales = [
        make_sale_row(100, region=region, store_id=2) for region in regions
    ]
    threshold_sales = [
        make_sale_row(1, region=region, store_id=3)
        for region in ("West", "?", *["East"] * 9)
    ]
    actual = run(
        "conformed_region_kpi",
        order_feed=assign_order_ids(
            *home_region_sales, *mixed_region_sales, *threshold_sales
        ),
    )
    assert [(row[0], row[1], row[-1]) for row in actual] == [
        ("East", 10.0, 1),
        ("North", 200.0, 1),
        ("South", 105.0, 5),
        ("Unassigned", 200.0, 2),
        ("West", 101.0, 0),
    ]


def test_growth_compares_calendar_months_and_resets_year_to_date(run):
    feed = assign_order_ids(
        make_sale_row(100, "2024-01-31"),
        make_sale_row(800, "2024-12-31"),
        make_sale_row(799, "2025-01-01"),
    )
    assert run("region_monthly_growth", order_feed=feed) == [
        ("North", "2024-01", 100.0, 100.0, None, None),
        ("North", "2024-12", 800.0, 900.0, None, None),
        ("North", "2025-01", 799.0, 799.0, -0.13, 699.0),
    ]


def test_rolling_windows_span_exactly_7_and_28_days(run):
    later_sales = (
        make_sale_row(2**n, f"2025-01-{day_of_month:02d}")
        for n, day_of_month in enumerate((7, 8, 28, 29), start=1)
    )
    feed = assign_order_ids(make_sale_row(1, "2025-01-01", product="TV"), *later_sales)
    actual = [row[3:] for row in run("store_rolling_revenue", order_feed=feed)]
    assert actual == [(1, 1, 1), (3, 3, 2), (6, 7, 2), (8, 15, 2), (24, 30, 1)]


def test_product_mix_drift_is_total_variation_distance(run):
    products_by_date = {"2025-01-10": "AAAB", "2025-02-10": "AC", "2025-04-10": "A"}
    feed = assign_order_ids(
        *(
            make_sale_row(1, order_date, product=name)
            for order_date in products_by_date
            for name in products_by_date[order_date]
        )
    )
    assert run("product_mix_drift", order_feed=feed) == [(1, "2025-02", 2, 4, 0.5)]


def test_price_volume_bridge_decomposes_change_into_four_effects(run):
    previous_sales = make_sale_row(10, quantity=2), make_sale_row(7, product="Old")
    current_sales = make_sale_row(12, "2025-02-01", quantity=3), make_sale_row(
        5, "2025-02-01", product="New"
    )
    actual = run(
        "price_volume_bridge",
        order_feed=assign_order_ids(*previous_sales, *current_sales),
    )
    assert actual == [("North", "2025-02", 14.0, 10.0, 6.0, 5.0, -7.0)]


def test_price_at_exactly_five_times_median_is_not_outlier(run):
    prices = {"A": (1.99, 2, 10, 50, 50.01), "Too few": (1, 1, 1, 100)}
    feed = assign_order_ids(
        *(
            make_sale_row(price, product=name)
            for name in prices
            for price in prices[name]
        )
    )
    assert run("price_outlier_orders", order_feed=feed) == [
        (1, "A", 1.99, 10.0, 1.99, "LOW"),
        (5, "A", 50.01, 10.0, 50.01, "HIGH"),
    ]


def test_elasticity_requires_thirty_orders_and_two_distinct_prices(run):
    def make_unit_elastic_sales(product):
        return [
            make_sale_row(price, quantity=4 // price, product=product)
            for price in (1, 2, 4) * 10
        ]

    feed = assign_order_ids(
        *make_unit_elastic_sales("A"),
        *make_unit_elastic_sales("Too few")[1:],
        *[make_sale_row(product="One price")] * 30,
    )
    assert run("price_elasticity", order_feed=feed) == [
        ("A", 30, -1.0, round(math.log(4), 6), 1.0)
    ]


def test_resent_file_detection_requires_same_data_lines_in_same_order(run):
    tables = raw(
        a=["h", "x", "y"], b=["other", "x", " ", "y"], c=["h", "y", "x"], d=["h"]
    )
    expected = [(0, 2, 0, False), (1, 2, 0, True), (2, 2, 2, False)]
    assert run("resent_file_detection", **tables) == expected


def test_load_request_at_exact_landing_time_loads_file(run):
    before_landing = LANDED_AT - timedelta(microseconds=1)
    after_landing = LANDED_AT + timedelta(1)
    requests = [
        (before_landing, "a.csv"),
        (LANDED_AT, "b.csv"),
        (LANDED_AT, None),
        (after_landing, None),
        (after_landing, "A.csv"),
    ]
    load_runs = [
        (n, requested_at, None, None, name)
        for n, (requested_at, name) in enumerate(requests)
    ]
    assert run(
        "unloaded_file_audit",
        load_runs=load_runs,
        **raw(a=[], b=["h", "x", ""], orders=[]),
    ) == [
        (0, 0, 0, 1, None, "NEVER_LOADED"),
        (1, 1, 1, 0, LANDED_AT, "LOADED_ONCE"),
        (2, 0, 2, 0, LANDED_AT, "RELOADED"),
    ]


def test_volume_exactly_at_tolerance_factor_is_ok(run):
    volumes = [6] * 28 + [9, 10, 0, 4, 3]
    arrivals = (
        str(day("2025-01-01", n))
        for n, row_count in enumerate(volumes)
        for _ in range(row_count)
    )
    actual = run(
        "delivery_volume_audit",
        order_feed=[feed_row(1, arrived=arrival) for arrival in arrivals],
    )
    assert [row[-2:] for row in actual[27:]] == [
        (None, "OK"),
        *((6.0, status) for status in ("OK", "HIGH", "MISSING", "OK", "LOW")),
    ]


def test_valid_row_at_rejection_time_counts_as_already_loaded(run):
    rejected_at = "2025-01-11 23:59"
    recovered_at = "2025-01-12 00:00"
    rejected_rows = [
        feed_row(order_id, arrived=rejected_at, quantity=0)
        for order_id in (1, 2, 3, 3, None)
    ]
    feed = [
        *rejected_rows,
        feed_row(1, arrived=rejected_at),
        feed_row(2, arrived=recovered_at),
    ]
    assert run("quarantine_recovery", order_feed=feed) == [
        (
            1,
            1,
            utc_timestamp(rejected_at),
            utc_timestamp(rejected_at),
            "ALREADY_LOADED",
            None,
        ),
        (2, 1, utc_timestamp(rejected_at), utc_timestamp(recovered_at), "RECOVERED", 1),
        (3, 2, utc_timestamp(rejected_at), None, "LOST", None),
    ]


def test_duplicates_conflict_on_null_store_but_not_on_region_case(run):
    feed = [
        feed_row(1),
        feed_row(1, region=" NORTH"),
        feed_row(3),
        feed_row(3, quantity=0),
    ]
    feed += [feed_row(2), feed_row(2), feed_row(2, store_id=None, quantity=3)]
    assert run("duplicate_conflicts", order_feed=feed) == [
        (1, 2, 1, [], 10.0, 10.0),
        (2, 3, 2, ["store_id", "quantity"], 10.0, 30.0),
    ]


def test_validation_rule_sets_disagree_above_1000_units(run):
    feed = [
        feed_row(1, quantity=1000),
        feed_row(2, quantity=1001),
        feed_row(3, product=None),
    ]
    feed += [
        feed_row(4, unit_price=0.0),
        feed_row(4, arrived="2025-01-12"),
        feed_row(None),
    ]
    assert run("validity_rule_gap", order_feed=feed) == [
        (2, True, False, 1),
        (3, False, True, 1),
        (4, True, False, 2),
        (None, False, True, 1),
    ]


def test_lag_percentiles_use_nearest_rank(run):
    feed = assign_order_ids(
        *(make_sale_row(arrived=str(day("2025-01-10", lag))) for lag in range(-1, 20))
    )
    assert run("late_arrival_profile", order_feed=feed) == [(1, 21, 1, 18, 9, 18, 19)]


def test_order_arriving_exactly_at_close_restates_month(run):
    feed = assign_order_ids(
        make_sale_row(80, arrived="2025-02-01 23:59:59.999999"),
        make_sale_row(2, arrived="2025-02-02"),
    )
    expected = ("2025-01", "North", 1, 80.0, 2, 82.0, 2.5, utc_timestamp("2025-02-02"))
    assert run("month_close_restatement", order_feed=feed) == [expected]


def test_home_region_ties_break_alphabetically(run):
    feed = assign_order_ids(
        make_sale_row(5, region="West"),
        make_sale_row(1, region="East"),
        make_sale_row(store_id=2),
    )
    assert run("store_region_mismatch", order_feed=feed) == [
        (1, "West", "East", 1, 5.0, 0.5)
    ]


def test_inactivity_period_requires_seven_days_without_sales(run):
    feed = assign_order_ids(
        *(
            make_sale_row(1, f"2025-{month_day}")
            for month_day in ("04-08", "04-15", "04-23", "05-01")
        )
    )
    assert run("store_silent_spells", order_feed=feed) == [
        (1, day("2025-04-16"), day("2025-04-22"), 7, False),
        (1, day("2025-04-24"), day("2025-04-30"), 7, True),
    ]


def test_order_spike_requires_four_times_baseline_and_four_extra_orders(run):
    sales = []
    for store_id, (baseline_count, current_count) in enumerate(
        [(1, 4), (1, 5), (2, 7), (2, 8)]
    ):
        for weeks_ago, order_count in [
            (0, current_count),
            *((n, baseline_count) for n in range(4, 9)),
        ]:
            sales += [
                make_sale_row(
                    1, str(day("2025-03-01", -7 * weeks_ago)), store_id=store_id
                )
            ] * order_count
    actual = run("store_day_anomalies", order_feed=assign_order_ids(*sales))
    assert actual == [(1, day("2025-03-01"), 5, 1.0), (3, day("2025-03-01"), 8, 2.0)]


def test_reverting_to_earlier_values_creates_new_version(run):
    units_by_day = [(1, 1), (2, 1), (3, 5), (3, 2), (4, 0), (5, 1)]
    feed = [
        feed_row(1, arrived=f"2025-02-0{n}", quantity=units)
        for n, units in units_by_day
    ]
    feb_1, feb_3, feb_5 = (utc_timestamp(f"2025-02-0{n}") for n in (1, 3, 5))
    assert [
        (row[5], *row[7:]) for row in run("order_version_history", order_feed=feed)
    ] == [
        (1, 1, feb_1, feb_3, False),
        (1, 3, feb_5, None, True),
        (2, 2, feb_3, feb_5, False),
    ]


def test_store_opening_and_closing_dates_are_inclusive(run):
    dates = day("2025-01-10"), day("2025-01-12")
    stores = [(1, "North", *dates), (2, None, *dates), (3, "East", None, None)]
    boundary_sales = [
        make_sale_row(1, order_date) for order_date in ("2025-01-10", "2025-01-12")
    ]
    adjacent_sales = [
        make_sale_row(n, f"2025-01-{n:02d}", store_id=2) for n in (9, 11, 13)
    ]
    feed = assign_order_ids(
        *boundary_sales,
        *adjacent_sales,
        make_sale_row(4, store_id=4),
        make_sale_row(5, store_id=None),
    )
    assert run("store_list_audit", order_feed=feed, store_list=stores) == [
        (1, "OK", 2, 0, 0, 0.0),
        (2, "OUTSIDE_DATES", 3, 1, 1, 22.0),
        (3, "NO_ORDERS", 0, 0, 0, 0.0),
        (4, "UNLISTED", 1, 0, 0, 4.0),
        (None, "NO_STORE_ID", 1, 0, 0, 5.0),
    ]


def test_record_flags_are_set_just_beyond_thresholds(run):
    cases = [
        ({"quantity": " 1000 ", "unit_price": "0.01", "region": "wEST\t"}, "valid"),
        ({"quantity": "1001"}, "quantity"),
        ({"unit_price": "0.00"}, "price revenue"),
        ({"quantity": "-1", "unit_price": "-1"}, "quantity price"),
        ({"quantity": None}, ""),
        ({"order_date": "2025-02-29", "region": None}, "date region"),
        ({"product": "laptop", "order_id": None}, "product duplicate valid"),
        ({"order_id": None}, "duplicate"),
    ]
    flag_names = "quantity price date region product duplicate revenue valid".split()
    records = [make_raw_row(n, **overrides) for n, (overrides, _) in enumerate(cases)]
    actual = [
        dict(zip(flag_names, row[1:]))
        for row in run("dq_record_flags", order_text=records)
    ]
    assert [" ".join(filter(row.get, row)) for row in actual] == [
        flags for _, flags in cases
    ]


def test_scorecard_reports_first_issue_when_counts_tie(run):
    records = [
        make_raw_row(1),
        make_raw_row(2, region="?"),
        make_raw_row(3, order_date="?"),
    ]
    records += [
        make_raw_row(4, "2025-02-01 00:00"),
        make_raw_row(5, store_id=None, product="?"),
    ]
    assert run("dq_store_scorecard", order_text=records) == [
        ("1", "2025-01", 3, 1, 33.33, "invalid_date", 1),
        ("1", "2025-02", 1, 1, 100.0, None, 0),
        (None, "2025-01", 1, 1, 100.0, "unknown_product", 1),
    ]


def test_result_table_reports_all_eleven_metrics(run):
    records = [
        make_raw_row(1),
        make_raw_row(2, order_id="1"),
        make_raw_row(3, region=None, store_id=None),
    ]
    assert run(
        "dq_result_table", order_text=[*records, make_raw_row(4, product="?")]
    ) == [
        (1, "Total Records", "4", "✅"),
        (2, "Valid Records", "2", "⚠️"),
        (3, "Invalid Records", "2", "⚠️"),
        (4, "Quality Score", "50.0%", "✅"),
        (5, "Null Values", "2", "⚠️"),
        (6, "Invalid Quantity", "0", "✅"),
        (7, "Invalid Price", "0", "✅"),
        (8, "Invalid Region", "1", "⚠️"),
        (9, "Duplicate OrderIDs", "2", "⚠️"),
        (10, "Invalid Dates", "0", "✅"),
        (11, "Unknown Products", "1", "⚠️"),
    ]


def test_header_names_must_match_exactly_but_may_be_quoted_or_reordered(run):
    reordered_header = '\ufeff"UnitPrice",Extra,' + HEADER.removesuffix(",UnitPrice")
    tables = raw(
        a=[reordered_header], b=[HEADER.replace("Region", "region") + " "], c=[]
    )
    assert run("dq_missing_columns", **tables) == [
        (f"{JANUARY_PARTITION}/b.csv", ["Region", "UnitPrice"], 2, "CRITICAL"),
        (f"{JANUARY_PARTITION}/c.csv", HEADER.split(","), 7, "CRITICAL"),
    ]


def test_column_profile_counts_characters_and_breaks_ties_by_code_point(run):
    records = [
        make_raw_row(n, product=product, store_id=None)
        for n, product in enumerate(["tv", "TV", "🎧", None])
    ]
    profiles = {
        row[0]: row[1:] for row in run("feed_column_profile", order_text=records)
    }
    assert len(profiles) == 7
    assert profiles["product"] == (1, 3, 1, 2, "TV", 1)
    assert profiles["store_id"] == (4, 0, None, None, None, None)


def test_single_value_can_determine_inferred_column_type(run):
    lines = ["a,b,c,d,e", f"{2**63 - 1},{2**63},2024-02-29,1,", '-1,1,,1 ,""']
    assert [row[1:] for row in run("csv_type_inference", **raw(a=lines))] == [
        (1, "a", 2, "integer"),
        (2, "b", 2, "decimal"),
        (3, "c", 1, "date"),
        (4, "d", 2, "text"),
        (5, "e", 0, "empty"),
    ]


def test_malformed_lines_are_captured_verbatim(run):
    malformed_rows = [
        ("\t", "TOO_FEW_FIELDS", None),
        (csv_line(1) + ",", "TOO_MANY_FIELDS", 1),
        (csv_line(2, quantity=2**31), "BAD_VALUE", 2),
        (csv_line(3) + "\r", "BAD_VALUE", 3),
    ]
    well_formed_lines = [csv_line(4, quantity=-(2**31), price="NaN"), ",,,,,,", "  "]
    actual = run(
        "csv_malformed_capture",
        **raw(a=["", *well_formed_lines, *(row[0] for row in malformed_rows)]),
    )
    assert [row[1:] for row in actual] == malformed_rows


def test_duplicate_header_name_uses_first_column(run):
    lines = [
        "Product,OrderID,Product,region,Quantity",
        '"a,""b""", 7,other,West',
        "",
        '"",NA',
    ]
    assert [row[1:] for row in run("csv_read_by_header", **raw(a=lines))] == [
        (2, " 7", None, None, None, 'a,"b"', None, None),
        (4, "NA", None, None, None, None, None, None),
    ]
