"""Tests for partial table writes, schema changes, compaction and crash recovery."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    list_parquet_files,
    with_failing_task,
    collect_sorted_rows,
    run_reference_sql,
    stopped_at,
)
from tests.task_log import logged_tasks
from tillhouse.plans import compaction
from tillhouse.plans.queries import bronze_compaction
from tillhouse.session import create_local_df
from tillhouse.sources.folder import WorkFolder
from tillhouse.sources.table import SchemaMismatchError, Table

SCHEMA = {"id": "bigint", "note": "string", "month": "string"}
ROWS = [(1, "a", "01"), (2, "b", "01"), (3, "c", "02"), (4, "d", None)]


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA)


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that opens a fresh Table instance, simulating a process restart."""
    return lambda schema=SCHEMA: Table(spark, tmp_path / "table", schema, ["month"])


@pytest.fixture
def table(reopen, rows):
    return reopen().overwrite(rows(*ROWS))


def test_unwritten_table_reads_as_empty(reopen):
    assert reopen().read().dtypes == list(SCHEMA.items())
    assert reopen().read().isEmpty()


def test_partition_values_preserve_leading_zeros(table):
    assert collect_sorted_rows(table.read()) == ROWS


def test_partial_write_rejects_schema_mismatch(table, reopen, rows):
    files_before = list_parquet_files(table.path)
    evolved_table = reopen({"price": "double", **SCHEMA})
    evolved_df = rows((9, "z", "02")).withColumn("price", F.lit(1.0))
    for write in (evolved_table.append, evolved_table.overwrite_partitions):
        with pytest.raises(SchemaMismatchError):
            write(evolved_df)
    assert list_parquet_files(table.path) == files_before
    assert collect_sorted_rows(evolved_table.overwrite(evolved_df).read()) == [
        (1.0, 9, "z", "02")
    ]


def test_upsert_moves_rows_between_partitions_without_rewriting_others(table, rows):
    january_files = list_parquet_files(f"{table.path}/month=01")
    table.upsert(rows((3, "moved", "03"), (4, "dated", "03")), "id")
    assert collect_sorted_rows(table.read()) == [
        *ROWS[:2],
        (3, "moved", "03"),
        (4, "dated", "03"),
    ]
    assert list_parquet_files(f"{table.path}/month=01") == january_files


def test_upsert_preserves_files_in_insert_only_partition(table, rows):
    january_files = list_parquet_files(f"{table.path}/month=01")
    table.upsert(rows((3, "changed", "02"), (5, "new", "01")), "id")
    assert collect_sorted_rows(table.read()) == [
        *ROWS[:2],
        (3, "changed", "02"),
        ROWS[3],
        (5, "new", "01"),
    ]
    assert list_parquet_files(f"{table.path}/month=01") > january_files


def test_partition_value_cannot_cause_path_traversal(reopen, rows, tmp_path):
    table = reopen().overwrite(rows((1, "a", "x/../../50%")))
    assert table.partition_values() == ["x/../../50%"]
    table.upsert(rows(ROWS[0]), "id")
    assert collect_sorted_rows(table.read()) == [ROWS[0]]
    assert [entry.name for entry in tmp_path.iterdir()] == ["table"]


def test_append_does_not_commit_orphaned_task_output(table, rows):
    orphaned_task_dir = f"{table.path}/_temporary/0/task_202501010000_0001_m_000000"
    rows((5, "e", "01")).drop("month").write.parquet(f"{orphaned_task_dir}/month=01")
    table.append(rows((5, "e", "01")))
    assert collect_sorted_rows(table.read()) == [*ROWS, (5, "e", "01")]


def test_failed_overwrite_leaves_data_files_unchanged(spark, table, rows, tmp_path):
    files_before = list_parquet_files(tmp_path)
    with pytest.raises(Exception, match="on purpose"):
        table.overwrite(with_failing_task(rows((5, "e", "01"))), rebalance=False)
    assert {
        file for file in list_parquet_files(tmp_path) if "_temporary" not in file
    } == files_before
    assert collect_sorted_rows(spark.read.parquet(table.path), "id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert collect_sorted_rows(table.overwrite(rows((5, "e", "01"))).read()) == [
        (5, "e", "01")
    ]


def test_overwrite_survives_crash_after_old_files_are_deleted(
    spark, table, reopen, rows
):
    with stopped_at(Table, "_scan"):
        table.overwrite(rows((5, "e", "01")))
    rows().write.mode("overwrite").parquet(table.path)
    assert collect_sorted_rows(reopen().read()) == [(5, "e", "01")]
    for row in ROWS[:2]:
        reopen().append(rows(row))
    assert collect_sorted_rows(spark.read.parquet(table.path), "id") == [
        (1,),
        (2,),
        (5,),
    ]


def test_overwrite_uses_zstd_only_for_staged_files(table, rows):
    def get_codecs():
        return {file.split(".")[-2] for file in table.read().inputFiles()}

    assert get_codecs() == {"snappy"}
    with stopped_at(Table, "_scan"):
        table.overwrite(rows((5, "e", "01")))
    assert get_codecs() == {"zstd"}
    table.recover()
    assert get_codecs() == {"snappy"}
    assert collect_sorted_rows(table.read()) == [(5, "e", "01")]


def test_rewrite_reads_staged_data_once_and_clears_emptied_partitions(
    spark, table, rows
):
    new_rows = [(5, "e", "01"), (5, "e", "01"), (None, None, "03")]
    with logged_tasks(spark) as tasks:
        table.rewrite([("01",), ("03",), ("04",), (None,)], rows(*new_rows))
    assert collect_sorted_rows(table.read()) == [ROWS[2], *new_rows]
    assert sum(task.rows_read for task in tasks) == len(new_rows)


def test_crash_during_staging_leaves_table_unchanged(table, reopen, rows):
    with stopped_at(WorkFolder, "write_note"):
        table.replace_where(F.col("id") == 1, rows((5, "e", "01")))
    assert collect_sorted_rows(reopen().read()) == ROWS


@pytest.mark.parametrize("step", [(Table, "_publish"), (WorkFolder, "discard")])
def test_staged_rewrite_survives_crash_and_is_published_once(
    spark, table, reopen, rows, step
):
    with stopped_at(*step):
        table.replace_where(F.col("id") == 1, rows((5, "e", "01")))
    assert collect_sorted_rows(reopen().read()) == [*ROWS[1:], (5, "e", "01")]

    reopen().append(rows((6, "f", "01")))
    reopen().append(rows((7, "g", "01")))
    assert collect_sorted_rows(spark.read.parquet(table.path), "id") == [
        (n,) for n in range(2, 8)
    ]


def test_recover_restores_partition_lost_mid_commit(spark, table, reopen, rows):
    with stopped_at(Table, "_publish"):
        table.replace_where(F.col("id") == 1, rows())
    rows().drop("month").write.mode("overwrite").parquet(f"{table.path}/month=01")
    reopen().recover()
    assert collect_sorted_rows(spark.read.parquet(table.path), "id") == [
        (2,),
        (3,),
        (4,),
    ]


def test_compaction_rewrites_only_fragmented_partitions(table, rows):
    table.append(rows(ROWS[0]))
    february_files = list_parquet_files(f"{table.path}/month=02")
    assert compaction.compact(table) == [("01",)]
    assert len(list_parquet_files(f"{table.path}/month=01")) == 1
    assert list_parquet_files(f"{table.path}/month=02") == february_files
    assert collect_sorted_rows(table.read()) == [ROWS[0], *ROWS]
    assert compaction.compact(table) == []


def test_compaction_splits_large_partition_of_identical_rows_evenly(reopen, rows):
    table = reopen()
    for _ in range(4):
        table.append(rows(*[ROWS[0]] * 500))
    partition_bytes = compaction.file_statistics(table).first().bytes
    compaction.compact(table, target_bytes=partition_bytes * 3 // 4)
    rows_per_file = [
        row["count"]
        for row in table.read().groupBy("_metadata.file_name").count().collect()
    ]
    assert rows_per_file == pytest.approx([1000, 1000], rel=0.2)
    assert sum(rows_per_file) == 2000


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(table, reopen, rows):
    table.append(rows(ROWS[0]))
    with stopped_at(Table, "_publish"):
        compaction.compact(table)
    assert collect_sorted_rows(reopen().read()) == [ROWS[0], *ROWS]
    compaction.compact(reopen())
    assert collect_sorted_rows(reopen().read()) == [ROWS[0], *ROWS]
    assert len(list_parquet_files(f"{table.path}/month=01")) == 1


def test_bronze_compaction_preserves_valid_rows_in_one_file_per_month(
    spark, awkward_dir
):
    valid_pdf = run_reference_sql("valid_feed", awkward_dir).to_pandas()
    month_groups = valid_pdf.groupby(
        valid_pdf.order_date.map(lambda day: f"{day:%Y-%m}")
    )
    assert collect_sorted_rows(bronze_compaction(spark, awkward_dir)) == [
        (
            *month.split("-"),
            len(month_pdf),
            month_pdf.order_id.nunique(),
            month_pdf.quantity.sum(),
            month_pdf.ingested_at.dt.strftime("%Y-%m").nunique(),
            1,
        )
        for month, month_pdf in month_groups
    ]
