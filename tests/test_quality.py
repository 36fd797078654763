"""Tests for data quality job outputs. Invalid records and malformed lines are synthetic."""

import json
import random
from datetime import date

from tests.helpers import (
    HEADER,
    csv_line,
    utc_timestamp,
    write_landing_file,
    make_products_df,
    make_raw_orders_df,
    collect_sorted_rows,
    make_raw_row,
    write_exports,
)
from tillhouse.quality import dialects, file_job, rules, summary
from tillhouse.quality.discovery import RuleStore
from tillhouse.quality.gate import QualityGate
from tillhouse.quality.queries import dq_summary, quality_rule_discovery
from tillhouse.sources.landing import Landing, Scope

RUN_TIME = utc_timestamp("2025-02-01 02:00")


def read_json_records(directory):
    contents = (
        path.read_text(encoding="utf-8") for path in directory.rglob("part-*.json")
    )
    return [json.loads(line) for content in contents for line in content.splitlines()]


def test_clean_dataset_summary_is_published_as_one_flat_record(spark, tmp_path):
    product_names = rules.STANDARD_PRODUCTS
    raw_df = make_raw_orders_df(
        spark, *(make_raw_row(n, product=product_names[n % 10]) for n in range(40))
    )
    summary.publish_summary(
        raw_df, rules.standard_products(spark), str(tmp_path), "a", RUN_TIME
    )

    (summary_record,) = read_json_records(tmp_path / "quality_summary")
    assert {key: value for key, value in summary_record.items() if value != 0} == {
        "run_timestamp": "2025-02-01T02:00:00+00:00",
        "dataset": "a",
        "total_records": 40,
        "valid_records": 40,
        "data_quality_score": "100.0%",
        "checks_passed": 9,
        "status": "CLEAN - No issues detected",
    }


def test_missing_column_is_reported_and_other_checks_still_run(spark):
    raw_df = make_raw_orders_df(
        spark, make_raw_row(1), make_raw_row(2, region="Moon")
    ).drop("quantity")
    assessment_df = summary.assess_quality(raw_df, make_products_df(spark, "Laptop"))
    assert assessment_df.select(summary.issue_list()).first()[0] == [
        ("MISSING_COLUMNS", "quantity", 1, "CRITICAL"),
        ("NULL_VALUES", "quantity", 2, "HIGH"),
        ("INVALID_REGION", "region", 1, "MEDIUM"),
    ]


def test_summary_detects_column_missing_from_source_table(spark, tmp_path):
    make_raw_orders_df(spark, make_raw_row(1)).drop("store_id").write.parquet(
        f"{tmp_path}/order_text.parquet"
    )
    make_products_df(spark, "Laptop").write.parquet(f"{tmp_path}/product_list.parquet")
    status = dq_summary(spark, str(tmp_path)).first().status
    assert status == "ISSUES FOUND - MISSING_COLUMNS, NULL_VALUES"


def test_file_summary_lists_issues_with_sample_ids_and_offending_values(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    output_dir = tmp_path / "quality"
    invalid_quantity_lines = [
        csv_line(order_id, quantity=1001) for order_id in (9, 3, 8, 2)
    ]
    faulty_file = write_landing_file(
        raw_dir,
        1,
        "faulty.csv",
        *invalid_quantity_lines,
        "8,2025-01-10,Moon,1,Laptop,1,5",
    )
    unknown_product_lines = [
        f"{n},2025-01-10,East,1,Gadget {n},1,5" for n in range(150)
    ]
    unknown_product_file = write_landing_file(
        raw_dir, 1, "foreign.csv", *unknown_product_lines
    )
    file_job.check_files(
        spark,
        str(raw_dir),
        str(output_dir),
        RUN_TIME,
        make_products_df(spark, "Laptop"),
    )

    summaries = {
        record["file_path"]: record
        for record in read_json_records(output_dir / "summaries")
    }
    assert summaries[faulty_file]["run_timestamp"] == RUN_TIME.isoformat()
    location = "offending_values/year=2025/month=01"
    assert [tuple(issue.values()) for issue in summaries[faulty_file]["issues"]] == [
        ("INVALID_QUANTITY", "quantity", 4, "HIGH", ["9", "3", "8"], None),
        (
            "INVALID_REGION",
            "region",
            1,
            "MEDIUM",
            None,
            {"count": 1, "location": location},
        ),
        ("DUPLICATE_ORDER_ID", "order_id", 2, "HIGH", ["8"], None),
    ]
    (issue,) = summaries[unknown_product_file]["issues"]
    assert issue["values_found"] == {"count": 150, "location": location}
    values = [
        (record["file_path"], record["found_value"])
        for record in read_json_records(output_dir / location)
    ]
    unknown_products = [(unknown_product_file, f"Gadget {n}") for n in range(150)]
    assert sorted(values) == sorted([(faulty_file, "Moon"), *unknown_products])


def test_scoped_run_overwrites_results_only_for_files_in_scope(spark, tmp_path):
    def run_checks(scope):
        file_job.check_files(
            spark, str(raw_dir), str(output_dir), RUN_TIME, scope=scope
        )
        summaries, values = (
            read_json_records(output_dir / name)
            for name in ("summaries", "offending_values")
        )
        return len(summaries), sorted(record["found_value"] for record in values)

    def write_files(version):
        for name in ("a.csv", "b.csv"):
            write_landing_file(
                raw_dir, 1, name, f"1,2025-01-10,{version} {name},1,Laptop,1,5"
            )

    raw_dir = tmp_path / "raw"
    output_dir = tmp_path / "quality"
    write_files("old")
    run_checks(Scope("2025", "01"))
    write_files("new")
    assert run_checks(Scope("2025", "03")) == (2, ["old a.csv", "old b.csv"])
    assert run_checks(Scope("2025", "01", "a.csv")) == (2, ["new a.csv", "old b.csv"])


def test_quality_gate_routes_whole_files_without_modifying_rows(spark, tmp_path):
    def make_file_rows(file_name, row_numbers):
        first_row_no, *other_row_numbers = row_numbers
        valid_rows = (
            make_raw_row(row_no, source_file=file_name) for row_no in other_row_numbers
        )
        return [
            make_raw_row(first_row_no, source_file=file_name, quantity="two"),
            *valid_rows,
        ]

    at_threshold = make_file_rows("a.csv", range(10))
    below_threshold = make_file_rows("b.csv", range(10, 19))
    gate = QualityGate(spark, str(tmp_path))
    gate.run(make_raw_orders_df(spark, *at_threshold, *below_threshold))
    assert collect_sorted_rows(gate.released.read()) == at_threshold
    assert collect_sorted_rows(gate.held.read()) == below_threshold


def test_recovery_parses_each_dialect_and_skips_ambiguous_rows(spark, tmp_path):
    lines_by_header = {
        "order id;Qty;Unit_Price;Product;Region;Order Date": [
            '1;2;9,50;"Cable; red";East;13/01/2025',
            "2;1;5;TV;East;02/01/2025",
        ],
        HEADER.replace(",", "|"): [
            "3|01/13/2025|East|S7|TV|1|5",
            "4|02/01/2025|East|7|TV|1|5",
        ],
        HEADER: [
            csv_line("ORD-5", quantity="3 pcs", price="$1.25"),
            csv_line(6),
            csv_line(7, day="02/01/2025"),
            csv_line(8, price='"1,200"'),
        ],
    }
    for file_index, (header, lines) in enumerate(lines_by_header.items()):
        write_landing_file(tmp_path, 1, f"{file_index}.csv", *lines, header=header)
    landing = Landing(spark, tmp_path)
    dialects_df = dialects.detect_dialects(landing.headers(), landing.data_lines())
    assert [row[1:] for row in collect_sorted_rows(dialects_df)] == [
        (";", [1, 6, 5, 0, 4, 2, 3], 2, "DAY_FIRST"),
        ("|", [1, 2, 3, 4, 5, 6, 7], 2, "MONTH_FIRST"),
        (",", [1, 2, 3, 4, 5, 6, 7], 1, None),
    ]
    recovered_df = dialects.recover(dialects_df, landing.data_lines())
    assert collect_sorted_rows(recovered_df.drop("file_path", "line_no", "region")) == [
        (
            1,
            date(2025, 1, 13),
            None,
            "Cable; red",
            2,
            9.5,
            ["layout", "order_date", "unit_price"],
        ),
        (2, date(2025, 1, 2), None, "TV", 1, 5.0, ["layout", "order_date"]),
        (3, date(2025, 1, 13), 7, "TV", 1, 5.0, ["layout", "order_date", "store_id"]),
        (4, date(2025, 2, 1), 7, "TV", 1, 5.0, ["layout", "order_date"]),
        (
            5,
            date(2025, 1, 10),
            1,
            "Laptop",
            3,
            1.25,
            ["order_id", "quantity", "unit_price"],
        ),
    ]


def test_recovery_keeps_only_unambiguous_dates_when_formats_are_mixed(spark, tmp_path):
    date_strings = [
        "13/01/2025",
        "14/01/2025",
        "01/15/2025",
        "02/02/2025",
        "01/02/2025",
    ]
    write_landing_file(
        tmp_path, 1, "a.csv", *(csv_line(n, day) for n, day in enumerate(date_strings))
    )
    landing = Landing(spark, tmp_path)
    dialects_df = dialects.detect_dialects(landing.headers(), landing.data_lines())
    assert collect_sorted_rows(dialects_df, "date_order") == [("MIXED",)]
    recovered_rows = collect_sorted_rows(
        dialects.recover(dialects_df, landing.data_lines()), "order_id", "order_date"
    )
    assert [f"{day:%m-%d}" for _, day in recovered_rows] == [
        "01-13",
        "01-14",
        "01-15",
        "02-02",
    ]


def test_rule_discovery_splits_same_day_files_into_training_and_holdout(
    spark, tmp_path
):
    records = [
        make_raw_row(
            100 * hour + n, f"2025-01-11 {hour:02d}:00", source_file=f"{hour:02d}.csv"
        )
        for hour in range(20)
        for n in range(30)
    ]
    result_df = quality_rule_discovery(
        spark, write_exports(tmp_path, order_text=records)
    )
    assert collect_sorted_rows(result_df.select("source_file").distinct()) == [
        (f"{n}.csv",) for n in range(10, 20)
    ]


def test_learned_rules_detect_injected_anomalies_without_false_positives(
    spark, tmp_path
):
    rng = random.Random(8)

    def generate_file_rows(file_name, row_count, **overrides):
        for row_no in range(row_count):
            store_id = rng.randrange(8)
            defaults = {
                "store_id": str(store_id),
                "region": ["North", "South"][store_id % 2],
                "product": rng.choice(["Laptop", "Camera", "TV"]),
                "quantity": str(rng.randint(1, 5)),
            }
            yield make_raw_row(
                row_no, source_file=file_name, **{**defaults, **overrides}
            )

    scenarios = {
        "as usual": {},
        "no store": {"store_id": None},
        "day first": {"order_date": "10/01/2025"},
        "new product": {"product": "Sofa"},
        "in grams": {"quantity": "500"},
        "stale": {"order_date": "2024-01-10"},
        "wrong region": {"store_id": "1", "region": "North"},
    }
    rule_store = RuleStore(spark, str(tmp_path))
    rule_store.learn(make_raw_orders_df(spark, *generate_file_rows("past", 1000)))
    new_rows = (
        row
        for name, overrides in scenarios.items()
        for row in generate_file_rows(name, 40, **overrides)
    )
    alerts_df = rule_store.apply(make_raw_orders_df(spark, *new_rows)).where("alert")
    assert collect_sorted_rows(
        alerts_df, "source_file", "kind", "column_name", "given_column"
    ) == [
        ("day first", "FORMAT", "order_date", None),
        ("in grams", "RANGE", "quantity", None),
        ("new product", "VALUES", "product", None),
        ("no store", "REQUIRED", "store_id", None),
        ("stale", "RANGE", "order_date", "ingested_at"),
        ("wrong region", "DEPENDENCY", "region", "store_id"),
    ]


def test_learned_rules_generalize_to_later_files(spark, larger_dir):
    result_pdf = quality_rule_discovery(spark, larger_dir).toPandas()
    assert set(result_pdf.kind) == {
        "REQUIRED",
        "FORMAT",
        "VALUES",
        "RANGE",
        "DEPENDENCY",
    }
    assert result_pdf.violations.sum() < 0.03 * result_pdf.checked_records.sum()
    assert result_pdf.alert.mean() < 0.02
