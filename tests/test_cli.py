"""End-to-end CLI tests, from raw files to printed reports."""

import pytest

from tests.helpers import (
    csv_line,
    list_parquet_files,
    write_landing_file,
    collect_sorted_rows,
)
from tillhouse import cli


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that expands ``@name`` to ``tmp_path/name`` and returns stdout without spaces."""
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    write_landing_file(
        tmp_path / "raw", 1, "a.csv", csv_line(1, quantity=3), csv_line(2, quantity=0)
    )

    def run_command(command):
        cli.main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_clean_publish_report_and_withdraw(run):
    run("clean --raw @raw --bronze @bronze --silver @silver")
    assert "|region_kpi|1|30.0|1|" in run("publish --silver @silver --gold @gold")
    assert "|North|30.0|1|3|100.0|" in run("report --gold @gold")
    layer_args = "--bronze @bronze --silver @silver --gold @gold"
    assert "|1|REMOVED|" in run(f"withdraw {layer_args} sales/year=2025/month=01/a.csv")


def test_load_and_copy_zero_pad_month(spark, run, tmp_path):
    run("load --raw @raw --lake @lake --year 2025 --month 1")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/lake/gold/region_kpi"), "region"
    ) == [("North",)]
    run("copy --raw @raw --output @copy --year 2025 --month 01 --file a.csv")
    assert spark.read.parquet(f"{tmp_path}/copy/sales/year=2025/month=01").count() == 2


def test_check_uses_standard_range_by_default(run):
    output = run("check --raw @raw --output @quality")
    assert "a.csv|2|1|1|50.0|7|2|[INVALID_QUANTITY,NON_POSITIVE_REVENUE]|" in output


def test_check_accepts_single_file(run, tmp_path):
    write_landing_file(tmp_path / "raw", 1, "b.csv", csv_line(3))
    output = run(
        "check --raw @raw --output @quality --year 2025 --month 1 --file b.csv"
    )
    assert "b.csv|1|1|0|100.0|" in output and "a.csv" not in output


def test_ingest_and_compact(run, tmp_path):
    run("ingest --raw @raw --bronze @bronze --state @state")
    write_landing_file(tmp_path / "raw", 1, "b.csv", csv_line(3))
    run("ingest --raw @raw --bronze @bronze --state @state")
    assert len(list_parquet_files(tmp_path / "bronze/sales")) == 2
    run("compact --bronze @bronze")
    assert len(list_parquet_files(tmp_path / "bronze/sales")) == 1


def test_query_writes_full_result_and_rejects_unknown_names(
    spark, run, sample_dir, tmp_path
):
    run(f"query dq_null_counts --data {sample_dir} --output @result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 7
    with pytest.raises(SystemExit):
        run(f"query no_such_query --data {sample_dir}")


def test_help_describes_queries_without_starting_spark(capsys):
    for argv in (["query", "--help"], ["query", "store_product_abc", "--help"]):
        with pytest.raises(SystemExit, match="0"):
            cli.main(argv)
        assert "Each store's products as class A, B or C." in capsys.readouterr().out
