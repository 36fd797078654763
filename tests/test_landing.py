"""Tests for reading the landing zone and restoring archives into it. Malformed lines are synthetic."""

from datetime import date, datetime

import pytest

from tests.helpers import (
    HEADER,
    csv_line,
    utc_timestamp,
    write_landing_file,
    collect_sorted_rows,
)
from tillhouse.plans.raw_copy import ingest_month_folder
from tillhouse.session import create_local_df
from tillhouse.sources import archive, text_source
from tillhouse.sources.archive import Archive
from tillhouse.sources.exports import EXPORT_SCHEMAS
from tillhouse.sources.landing import Landing, Scope

JANUARY_PARTITION = "sales/year=2025/month=01"


def make_archive(spark, lines_by_path):
    files = [
        (file_id, path, utc_timestamp("2025-02-01"))
        for file_id, path in enumerate(lines_by_path)
    ]
    lines = [
        (file_id, line_no, line)
        for file_id, file_lines in enumerate(lines_by_path.values())
        for line_no, line in enumerate(file_lines, start=1)
    ]
    return Archive(
        create_local_df(spark, files, EXPORT_SCHEMAS["raw_files"]),
        create_local_df(spark, lines[::-1], EXPORT_SCHEMAS["raw_lines"]),
    )


def test_fields_are_parsed_by_position_and_invalid_values_become_null(spark, tmp_path):
    lines = [
        '1,2025-01-05, NA,,"27"", red",2,9.5,extra',
        "",
        "   ",
        "x,2025-13-05,West",
        HEADER,
    ]
    write_landing_file(tmp_path, 1, "a.csv", *lines, header="any,header")
    assert collect_sorted_rows(
        Landing(spark, tmp_path).read().drop("source_file", "ingested_at")
    ) == [
        (1, date(2025, 1, 5), " NA", None, '27", red', 2, 9.5),
        (None, None, "Region", None, "Product", None, None),
        (None, None, "West", None, None, None, None),
    ]


def test_source_paths_with_special_characters_are_relative(spark, tmp_path):
    root = tmp_path / "größe [1] 50%+{a}"
    path = write_landing_file(
        root, 1, "a b+c%41 é*.csv", csv_line(1), arrived="2025-01-11 02:00"
    )
    actual = collect_sorted_rows(
        Landing(spark, root).read(), "source_file", "ingested_at"
    )
    assert actual == [(path, utc_timestamp("2025-01-11 02:00"))]


def test_scope_limits_read_to_partition_or_file(spark, tmp_path):
    for order_id, (month, name) in enumerate(
        [(1, "a.csv"), (1, "b.csv"), (2, "a.csv")]
    ):
        write_landing_file(tmp_path, month, name, csv_line(order_id))
    landing = Landing(spark, tmp_path)
    assert landing.months() == [Scope("2025", "01"), Scope("2025", "02")]
    assert collect_sorted_rows(landing.read(Scope("2025", "01")), "order_id") == [
        (0,),
        (1,),
    ]
    assert collect_sorted_rows(
        landing.read(Scope("2025", "01", "b.csv")), "order_id"
    ) == [(1,)]
    with pytest.raises(FileNotFoundError):
        landing.read(Scope("2025", "1"))


def test_reads_hidden_files_and_names_with_colons(spark, tmp_path):
    paths = sorted(
        write_landing_file(tmp_path, 1, name, csv_line(1))
        for name in ("_b.csv", ".c.csv", "a:b.csv")
    )
    landing = Landing(spark, tmp_path)
    assert collect_sorted_rows(landing.read(), "source_file", "order_id") == [
        (path, 1) for path in paths
    ]
    assert collect_sorted_rows(landing.headers()) == [(path, HEADER) for path in paths]


@pytest.mark.parametrize("block_bytes", [1, 7, 1 << 20])
def test_splits_lines_only_on_line_feed_for_any_block_size(
    spark, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(text_source, "BLOCK_BYTES", block_bytes)
    file = tmp_path / write_landing_file(tmp_path, 1, "a.csv")
    file.write_bytes("\nLap\rtop\r\n\t\n\n \r\né\0\r\r\nx\nno line end".encode())
    lines = Landing(spark, tmp_path).data_lines().orderBy("line_no").collect()
    assert [row.line_text for row in lines] == [
        "Lap\rtop",
        "\t",
        "é\0\r",
        "x",
        "no line end",
    ]


def test_drops_any_number_of_extra_fields(spark, tmp_path):
    write_landing_file(
        tmp_path, 1, "a.csv", csv_line(1) + "," * 21_000, csv_line(2) + "\r"
    )
    assert collect_sorted_rows(
        Landing(spark, tmp_path).read(), "order_id", "unit_price"
    ) == [(1, 10), (2, 10)]


def test_month_ingest_copies_exports_and_reports_skipped_files(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    for name in ("_a.csv", "a.csv.tmp", "old/b.csv"):
        write_landing_file(raw_dir, 1, name, csv_line(1), csv_line(2, quantity=0))
    write_landing_file(raw_dir, 2, "other_month.csv", csv_line(3))
    for _ in range(2):
        report_df = ingest_month_folder(
            spark, str(raw_dir), str(tmp_path / "copy"), "2025", "01"
        )
    assert collect_sorted_rows(report_df) == [
        (f"{JANUARY_PARTITION}/_a.csv", "COPIED", 2, 1),
        (f"{JANUARY_PARTITION}/a.csv.tmp", "SKIPPED", 0, 0),
        (f"{JANUARY_PARTITION}/old/b.csv", "SKIPPED", 0, 0),
    ]


def test_reads_only_requested_files_from_large_file_list(spark, tmp_path):
    for n in (0, 1, 20_000):
        write_landing_file(tmp_path, 1, f"{n}.csv", csv_line(n))
    requested_df = spark.range(1, 20_001).selectExpr(
        f"'{JANUARY_PARTITION}/' || id || '.csv' AS source_file"
    )
    assert collect_sorted_rows(
        Landing(spark, tmp_path).read_files(requested_df), "order_id"
    ) == [(1,), (20_000,)]


def test_scope_defaults_to_utc_month_of_run_time():
    run_time = datetime.fromisoformat("2024-12-31T20:00-08:00")
    assert Scope.at(run_time) == Scope("2025", "01")
    assert Scope.at(run_time, 2023, 7, "a.csv") == Scope("2023", "07", "a.csv")
    with pytest.raises(ValueError, match="both year and month"):
        Scope("2025")


def test_archive_restore_preserves_every_line(spark, tmp_path):
    lines_by_path = {
        f"{JANUARY_PARTITION}/full.csv": [
            "\ufeff" + HEADER,
            csv_line(1),
            "",
            '2,"é ""x"""',
            csv_line(1),
        ],
        f"{JANUARY_PARTITION}/header.csv": [HEADER],
        f"{JANUARY_PARTITION}/empty.csv": [],
    }
    make_archive(spark, lines_by_path).restore(str(tmp_path))
    for path, lines in lines_by_path.items():
        assert (tmp_path / path).read_text(encoding="utf-8").splitlines() == lines
    headers = dict(zip(lines_by_path, [HEADER, HEADER, None], strict=True))
    assert dict(Landing(spark, tmp_path).headers().collect()) == headers


def test_large_export_is_written_in_parts_and_read_as_one_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive, "LINES_PER_PART", 10)
    path = f"{JANUARY_PARTITION}/big.txt"
    lines = [csv_line(order_id) for order_id in range(120)]
    landing = make_archive(spark, {path: [HEADER, *lines]}).restore(str(tmp_path))
    parts = [
        part.read_text().splitlines()
        for part in (tmp_path / JANUARY_PARTITION).iterdir()
    ]
    assert (len(parts), max(map(len, parts)), sum(map(len, parts))) == (13, 10, 121)
    assert collect_sorted_rows(landing.headers()) == [(path, HEADER)]
    assert collect_sorted_rows(landing.read(), "source_file", "order_id") == [
        (path, n) for n in range(120)
    ]
    assert [
        row.line_text for row in landing.data_lines().orderBy("line_no").collect()
    ] == lines


def test_archive_restore_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="leaves the target folder"):
        make_archive(spark, {"../outside.csv": [HEADER]}).restore(str(tmp_path / "raw"))
    assert not (tmp_path / "outside.csv").exists()
