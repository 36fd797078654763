"""The landing folder: raw CSV exports under ``sales/year=YYYY/month=MM``.

An export is a UTF-8 file with a header line. Batch loads, streams and quality checks all read
exports through the same line reader, :mod:`tillhouse.sources.text_source`.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.parsing import split_csv_line, is_blank, parse_fields
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.projection import with_costly_columns
from tillhouse.schemas import FEED_SCHEMA, ORDER_SCHEMA, to_ddl
from tillhouse.session import checkpoint
from tillhouse.sources import text_source
from tillhouse.sources.folder import Folder
from tillhouse.sources.table import FILE_LISTING_SCHEMA, Table

log = logging.getLogger(__name__)

_EXPORT_PATH_PATTERN = r"\Asales/year=[^/]+/month=[^/]+/[^/]*\.csv\z"
# Paths that Spark's file stream source ignores.
_HIDDEN_PATH_PATTERN = r"(?:\A|/)[_.]|\._COPYING_(?:/|\z)"


@dataclass(frozen=True)
class Scope:
    """The exports a job processes: all files, one month partition, or a single file in it."""

    year: str | None = None
    month: str | None = None
    file_name: str | None = None

    def __post_init__(self) -> None:
        if bool(self.year) != bool(self.month) or (self.file_name and not self.year):
            raise ValueError(
                "Give both year and month, and a file name only together with them"
            )

    @classmethod
    def at(
        cls,
        run_time: datetime,
        year: int | str | None = None,
        month: int | str | None = None,
        file_name: str | None = None,
    ) -> Scope:
        """Create a scope, defaulting to the UTC year and month of ``run_time``.

        Integers are zero-padded; strings are used as is.
        """
        run_time_utc = run_time.astimezone(UTC)
        year = run_time_utc.year if year is None else year
        month = run_time_utc.month if month is None else month
        year = f"{year:04d}" if isinstance(year, int) else year
        month = f"{month:02d}" if isinstance(month, int) else month
        return cls(year, month, file_name)

    @property
    def path(self) -> str:
        """The folder or file path, relative to the landing folder."""
        if not self.year:
            return ""
        return f"sales/year={self.year}/month={self.month}/{self.file_name or ''}"

    def covers(self, column: str) -> Column:
        """Return a predicate that is true when the file path in ``column`` is in this scope."""
        if not self.year:
            return F.lit(True)
        return (
            F.col(column) == self.path
            if self.file_name
            else F.col(column).startswith(self.path)
        )

    def selects(self, column: str) -> Column:
        """Like :meth:`covers`, but also prunes partitions from :func:`extract_path_partitions`."""
        if not self.year:
            return F.lit(True)
        return (
            (F.col("year") == self.year)
            & (F.col("month") == self.month)
            & self.covers(column)
        )


FULL_SCOPE = Scope()


def extract_path_partitions(column: str) -> dict[str, Column]:
    """Extract ``year`` and ``month`` from the file path in ``column``, or null where absent."""
    return {
        key: F.nullif(F.regexp_extract(column, f"(?:^|/){key}=([^/]*)/", 1), F.lit(""))
        for key in ("year", "month")
    }


def overwrite_scope(table: Table, df: DataFrame, column: str, scope: Scope) -> None:
    """Overwrite the rows in ``scope``, deriving partitions from the file path in ``column``."""
    partitioned_df = df.withColumns(extract_path_partitions(column))
    if scope == FULL_SCOPE:
        table.overwrite(partitioned_df)
    else:
        table.replace_where(scope.selects(column), partitioned_df)


class Landing:
    """Reads the exports under ``root``.

    If given, ``listing`` provides the ``file_path`` and ``landed_at`` of each export; listed files
    are skipped until they arrive. Otherwise, every ``.csv`` file directly in a month partition is
    an export, and its modification time is used as ``landed_at``.
    """

    def __init__(
        self, spark: SparkSession, root: str, listing: DataFrame | None = None
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.listing = listing

    def read(self, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Parse each data line by position into a typed feed row. Malformed fields become null."""
        return _parse_feed_lines(self._data_lines(self.files(scope)))

    def read_files(self, files: DataFrame) -> DataFrame:
        """Read the feed rows of each distinct export in the ``source_file`` column of ``files``.

        No other file is opened.
        """
        paths = files.select(F.col("source_file").alias("file_path")).distinct()
        return _parse_feed_lines(self._data_lines(self._exports_among(paths)))

    def stream(self, state_folder: str, max_files_per_batch: int = 10_000) -> DataFrame:
        """Read the feed rows as a stream. Use the same ``state_folder`` across restarts.

        Exports are picked up as they land, so any continuation parts must arrive first.
        Hidden exports (names starting with ``_`` or ``.``) are discovered on each stream start.
        """
        is_hidden = F.col("file_path").rlike(_HIDDEN_PATH_PATTERN)
        hidden_log = Table(
            self.spark, f"{state_folder}/hidden_exports", {"file_path": "string"}
        )
        hidden_df = (
            self.entries().selectExpr("found_path AS file_path").filter(is_hidden)
        )
        hidden_log.append(hidden_df.join(hidden_log.read(), "file_path", "anti"))

        reader = self.spark.readStream.format("binaryFile").schema(
            to_ddl(FILE_LISTING_SCHEMA)
        )
        # Moved files keep their modification time, so raise maxFileAge to include late arrivals.
        visible_df = (
            reader.options(maxFileAge="36500d", maxFilesPerTrigger=max_files_per_batch)
            .load(_escape_glob(self.root.path), recursiveFileLookup=True)
            .select(self._relative(F.col("_metadata.file_path")).alias("file_path"))
            .filter(~is_hidden)
        )
        return _parse_feed_lines(
            self._data_lines(self._exports_among(visible_df.union(hidden_log.stream())))
        )

    def data_lines(self, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Return each data line's ``file_path``, ``line_text`` and in-file sort key ``line_no``."""
        return self._data_lines(self.files(scope)).drop("landed_at")

    def headers(self, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Return each export's ``file_path`` and ``header`` line (null for empty files)."""
        return text_source.read_headers(self.files(scope), self.root.qualified)

    def files(self, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Return each export's ``file_path`` and any listed ``landed_at``. Log non-export files."""
        if not self.holds(scope):
            raise FileNotFoundError(
                f"Nothing has landed at {self.root.path}/{scope.path}"
            )
        if self.listing is not None:
            return self.listing.filter(scope.covers("file_path")).select(
                "file_path", "landed_at"
            )
        entries = checkpoint(self.entries(scope))
        ignored_df = entries.filter("NOT is_export")
        count, example = ignored_df.agg(F.count("*"), F.min("found_path")).first()
        if count:
            log.warning(
                "%d files are not exports and are not read, such as %s", count, example
            )
        return self._exports_among(entries.selectExpr("found_path AS file_path"))

    def entries(self, scope: Scope = FULL_SCOPE) -> DataFrame:
        """List every file in ``scope`` as ``found_path``, with ``is_export`` indicating whether
        the path is that of an export or one of its parts."""
        months = self.months() if scope == FULL_SCOPE else []
        folders = [Scope(s.year, s.month).path.rstrip("/") for s in (scope, *months)]
        files = text_source.list_files(self.spark, self.root.qualified, folders)
        with_base_path = files.withColumn(
            "whole", text_source.base_file_path(F.col("found_path"))
        )
        return with_base_path.filter(scope.covers("whole")).select(
            "found_path", F.col("whole").rlike(_EXPORT_PATH_PATTERN).alias("is_export")
        )

    def months(self) -> list[Scope]:
        """Return a scope for each month partition, oldest first."""
        sales = self.root / "sales"
        return [
            Scope(year.removeprefix("year="), month.removeprefix("month="))
            for year in sales.names()
            for month in (sales / year).names()
            if year.startswith("year=") and month.startswith("month=")
        ]

    def holds(self, scope: Scope) -> bool:
        """Return whether the scope's folder or file exists."""
        return (self.root / scope.path).exists()

    def _exports_among(self, paths: DataFrame) -> DataFrame:
        if self.listing is not None:
            return Lookup(
                self.listing.select("file_path", "landed_at"), "file_path"
            ).join(paths)
        exports = paths.filter(F.col("file_path").rlike(_EXPORT_PATH_PATTERN))
        return exports.withColumn("landed_at", F.lit(None).cast("timestamp"))

    def _data_lines(self, files: DataFrame) -> DataFrame:
        lines = text_source.later_lines(files, self.root.qualified)
        return lines.filter(~is_blank(F.col("line_text")))

    def _relative(self, uri: Column) -> Column:
        """Convert a file URI to a path relative to the landing folder."""
        prefix = self.root.uri_stem
        path = F.substr(uri, F.instr(uri, prefix) + len(prefix))
        return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _parse_feed_lines(lines: DataFrame) -> DataFrame:
    split_df = with_costly_columns(lines, fields=split_csv_line(F.col("line_text")))
    typed_df = with_costly_columns(
        split_df, **parse_fields(F.col("fields"), ORDER_SCHEMA)
    )
    metadata_renames = {"file_path": "source_file", "landed_at": "ingested_at"}
    return typed_df.withColumnsRenamed(metadata_renames).select(*FEED_SCHEMA)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
