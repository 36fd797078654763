"""The command line: one subcommand for each job that a team would schedule."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.catalog import all_queries
from tillhouse.plans import compaction, withdrawal
from tillhouse.plans.bronze import Bronze
from tillhouse.plans.daily_load import Lakehouse
from tillhouse.plans.gold import Gold, publish_gold
from tillhouse.plans.mart import SalesMart
from tillhouse.plans.raw_copy import ingest_month_folder
from tillhouse.plans.reports import run_reports
from tillhouse.plans.silver import Silver, rebuild_from_raw
from tillhouse.quality import file_job
from tillhouse.session import build_session, create_local_df
from tillhouse.sources.landing import FULL_SCOPE, Landing, Scope
from tillhouse.streaming.ingest import FileIngest

log = logging.getLogger(__name__)

Options = argparse.Namespace

_FOLDERS = {
    "raw": "landing folder, with CSV files under sales/year=YYYY/month=MM",
    "lake": "folder that holds all layers and the record of loads",
    "bronze": "bronze folder",
    "silver": "silver folder",
    "gold": "gold folder",
    "state": "folder for the stream's checkpoint",
    "output": "folder to write to",
    "stores": "Parquet table of the listed stores",
    "products": "Parquet table of the accepted products",
    "data": "folder of export tables",
}


def load(spark: SparkSession, options: Options) -> None:
    """Load a month folder, or one file, through every layer; resume it if it was stopped."""
    lake = Lakehouse(spark, options.lake)
    landing = Landing(spark, options.raw)
    lake.load(landing, options.year, options.month, options.file)


def copy(spark: SparkSession, options: Options) -> None:
    """Copy a month folder's exports, or one, into typed Parquet; print what became of each file."""
    scope = Scope.at(datetime.now(UTC), options.year, options.month, options.file)
    files = ingest_month_folder(spark, options.raw, options.output, **vars(scope))
    _show(files.orderBy(F.desc("status"), "found_path"), options)


def clean(spark: SparkSession, options: Options) -> None:
    """Rebuild bronze, quarantine, silver and its summaries from all raw files."""
    rebuild_from_raw(spark, options.raw, options.bronze, options.silver)


def publish(spark: SparkSession, options: Options) -> None:
    """Publish the three gold tables from silver and print their control totals."""
    _show(publish_gold(spark, options.silver, options.gold), options)


def report(spark: SparkSession, options: Options) -> None:
    """Declare the gold tables in the catalog and print the six reports."""
    for name, rows in run_reports(Gold(spark, options.gold), options.database).items():
        print(name)
        _show(rows, options)


def check(spark: SparkSession, options: Options) -> None:
    """Check all raw files, or a given month folder or file, and print the worst scores."""
    products = None
    if options.products:
        products = spark.read.parquet(options.products).select("product").distinct()
    now = datetime.now(UTC)
    named = (options.year, options.month, options.file)
    scope = Scope.at(now, *named) if any(named) else FULL_SCOPE
    stored = file_job.check_files(
        spark, options.raw, options.output, now, products, scope=scope
    )
    scores = stored.filter(scope.covers("file_path"))
    worst_first = [F.asc_nulls_last("quality_score"), "file_path"]
    _show(scores.select(*file_job.FILE_SCORES_SCHEMA).orderBy(*worst_first), options)


def ingest(spark: SparkSession, options: Options) -> None:
    """Stream the files that have landed since the last run into bronze, then stop."""
    FileIngest(
        Landing(spark, options.raw), Bronze(spark, options.bronze), options.state
    ).run()


def withdraw(spark: SparkSession, options: Options) -> None:
    """Back deliveries out of bronze, silver and gold, and print the orders that changed."""
    files = create_local_df(
        spark, [(path,) for path in options.files], {"source_file": "string"}
    )
    _show(
        withdrawal.withdraw(spark, options.bronze, options.silver, options.gold, files),
        options,
    )


def mart(spark: SparkSession, options: Options) -> None:
    """Add silver's new orders to the sales mart, with any new stores and products."""
    lists = (spark.read.parquet(path) for path in (options.stores, options.products))
    SalesMart(spark, options.output).load(
        Silver(spark, options.silver).sales.read(), *lists
    )


def compact(spark: SparkSession, options: Options) -> None:
    """Merge the small files in bronze's month folders."""
    months = compaction.compact(Bronze(spark, options.bronze).sales)
    log.info("Compacted %d months", len(months))


def query(spark: SparkSession, options: Options) -> None:
    """Run a named query on a folder of export tables, and print or store its result."""
    result = all_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result, options)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. Its result names the one to run in ``command``."""
    parser = argparse.ArgumentParser(
        "tillhouse", description="A retail sales lakehouse on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="most rows to print of a result"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable[..., None], *folders: str) -> argparse.ArgumentParser:
        own = commands.add_parser(command.__name__, help=command.__doc__)
        own.set_defaults(command=command)
        for folder in folders:
            own.add_argument(f"--{folder}", required=True, help=_FOLDERS[folder])
        return own

    checking = add(check, "raw", "output")
    checking.add_argument(
        "--products", help=f"{_FOLDERS['products']}; default: the standard range"
    )
    for scoped in (add(load, "raw", "lake"), add(copy, "raw", "output"), checking):
        scoped.add_argument("--year", type=int, help="default: the current UTC year")
        scoped.add_argument("--month", type=int, help="default: the current UTC month")
        scoped.add_argument("--file", help="default: every file in the month folder")
    add(clean, "raw", "bronze", "silver")
    add(publish, "silver", "gold")
    add(report, "gold").add_argument(
        "--database", default="default", help="an existing database"
    )
    add(withdraw, "bronze", "silver", "gold").add_argument(
        "files",
        nargs="+",
        metavar="FILE",
        help="a delivery's path within the landing folder",
    )
    add(mart, "silver", "stores", "products", "output")
    add(ingest, "raw", "bronze", "state")
    add(compact, "bronze")
    _add_queries(add(query))
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one subcommand."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in options.conf)
    options.command(build_session(options.master, settings), options)


def _add_queries(parser: argparse.ArgumentParser) -> None:
    """Give each named query a subcommand, with its docstring as the help text."""
    names = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, function in all_queries().items():
        text = inspect.getdoc(function)
        own = names.add_parser(
            name, help=text.splitlines()[0].replace("%", "%%"), description=text
        )
        own.add_argument("--data", required=True, help=_FOLDERS["data"])
        own.add_argument(
            "--output", help="new folder in which to store the whole result"
        )


def _show(rows: DataFrame, options: Options) -> None:
    rows.show(options.rows, truncate=False)
