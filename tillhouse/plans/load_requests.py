"""Replay of logged single-file load requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import format_month, utc_date, format_year
from tillhouse.functions.validity import is_valid
from tillhouse.operators.lookup import Lookup
from tillhouse.plans.bronze import Bronze
from tillhouse.session import checkpoint
from tillhouse.sources.landing import Landing
from tillhouse.sources.table import Table

DEFAULT_FILE_NAME = "orders.csv"

OUTCOMES_SCHEMA = {
    "run_id": "bigint",
    "raw_path": "string",
    "status": "string",
    "rows_read": "bigint",
    "rows_valid": "bigint",
}


def requested_path() -> Column:
    """Build a request's file path. Parameters are used verbatim; nulls fall back to defaults."""
    run_date = utc_date("started_at")
    return F.format_string(
        "sales/year=%s/month=%s/%s",
        F.coalesce("p_year", format_year(run_date)),
        F.coalesce("p_month", format_month(run_date)),
        F.coalesce("p_source_file", F.lit(DEFAULT_FILE_NAME)),
    )


def resolve_requests(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """Add ``file_path``, and ``found``: whether the file had landed when the request started."""
    arrival_times = listing.groupBy("file_path").agg(
        F.min("landed_at").alias("landed_at")
    )
    with_paths = requests.withColumn("file_path", requested_path())
    is_found = F.coalesce(F.col("landed_at") <= F.col("started_at"), F.lit(False))
    return (
        Lookup(arrival_times, "file_path")
        .join(with_paths, "left")
        .withColumn("found", is_found)
    )


def replay_requests(
    requests: DataFrame, landing: Landing, bronze: Bronze, folder: str
) -> DataFrame:
    """Load the requested files into bronze; write ``load_outcomes`` to ``folder`` and return it.

    One scan serves all requests, and a file requested several times is loaded once. A missing
    file fails only the requests for that file. ``landing`` must have a file listing.
    """
    resolved = resolve_requests(requests, landing.listing).withColumnRenamed(
        "file_path", "source_file"
    )
    runs = checkpoint(resolved.select("run_id", "source_file", "found"))
    feed = checkpoint(landing.read_files(runs.filter("found")))
    bronze.replace_files(feed)
    counts = checkpoint(
        feed.groupBy("source_file").agg(
            F.count("*").alias("rows_read"), F.count_if(is_valid()).alias("rows_valid")
        )
    )

    is_found = F.col("found")
    outcomes = (
        Lookup(counts, "source_file")
        .join(runs, "left")
        .select(
            "run_id",
            F.col("source_file").alias("raw_path"),
            F.when(is_found, "LOADED").otherwise("FILE_NOT_FOUND").alias("status"),
            F.when(is_found, F.coalesce("rows_read", F.lit(0))).alias("rows_read"),
            F.when(is_found, F.coalesce("rows_valid", F.lit(0))).alias("rows_valid"),
        )
    )
    return (
        Table(landing.spark, f"{folder}/load_outcomes", OUTCOMES_SCHEMA)
        .overwrite(outcomes)
        .read()
    )
