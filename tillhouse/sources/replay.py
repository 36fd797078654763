"""Split a backlog into batches for replay in ingestion order."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import format_year_month, utc_date, utc_midnight
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.running import ranked
from tillhouse.session import (
    SPLIT_BYTES,
    checkpoint,
    create_scratch_folder,
    unsorted_writes,
)
from tillhouse.sources.folder import Folder


def monthly_batches(df: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield a ``yyyy-MM`` label and the rows for each UTC month of ``ingested_at``, oldest first.

    The input is staged once, partitioned by month, so a batch doesn't scan or recompute the others.
    """
    staging_dir = (
        Folder(df.sparkSession, create_scratch_folder(df.sparkSession)) / "batches"
    )
    labelled_df = df.withColumn("batch", format_year_month(utc_date("ingested_at")))
    with unsorted_writes(df.sparkSession):
        writer = labelled_df.write.partitionBy("batch").option(
            "parquet.block.size", SPLIT_BYTES
        )
        writer.parquet(staging_dir.path, compression="zstd")
    reader = df.sparkSession.read.schema(df.schema)
    for name in staging_dir.names():
        if name.startswith("batch="):
            yield name.removeprefix("batch="), reader.parquet(
                f"{staging_dir.path}/{name}"
            )


def split_by_ingest_date(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` batches, dividing UTC ingest dates evenly, oldest first.

    Only dates with rows count, so an outlier timestamp can't skew all other rows into one batch.
    """
    ingest_days = df.select(F.unix_date(utc_date("ingested_at"))).distinct()
    days = sorted(day for (day,) in ingest_days.collect()) or [0]
    boundary_days = [
        *(days[len(days) * i // num_batches] for i in range(num_batches)),
        days[-1] + 1,
    ]
    bounds = [utc_midnight(F.date_from_unix_date(F.lit(day))) for day in boundary_days]
    ingested_at = F.col("ingested_at")
    return [
        df.filter((ingested_at >= a) & (ingested_at < b))
        for a, b in itertools.pairwise(bounds)
    ]


def split_deliveries_in_half(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the records from the earlier half of its source files and the rest.

    Files are ordered by ingestion time, with ties broken by ``row_no``.
    """
    deliveries = df.groupBy("source_file").agg(
        F.min("ingested_at").alias("arrival"), F.min("row_no").alias("first_row")
    )
    ranked_df = ranked(
        checkpoint(deliveries), [], ["arrival", "first_row", "source_file"]
    )
    first_half = ranked_df.filter("2 * rank <= rank_total + 1").select("source_file")
    first_half_lookup = Lookup(checkpoint(first_half), "source_file")
    return first_half_lookup.join(df, "semi"), first_half_lookup.join(df, "anti")
