"""A landing folder archived as two tables: a file listing and the lines of those files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.parsing import is_blank
from tillhouse.operators.lookup import Lookup
from tillhouse.session import checkpoint, create_scratch_folder
from tillhouse.sources.exports import read_export
from tillhouse.sources.folder import Folder
from tillhouse.sources.landing import Landing
from tillhouse.sources.text_sink import write_text_files
from tillhouse.sources.text_source import part_path

LINES_PER_PART = 250_000


class Archive:
    """Raw exports as ``files`` (file_id, file_path, landed_at) and ``lines`` (file_id, line_no,
    line_text). Lines of unlisted files are ignored.
    """

    def __init__(self, files: DataFrame, lines: DataFrame) -> None:
        self.files = files
        self.lines = lines

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Archive:
        """Load the archive tables from ``data_dir``."""
        return cls(
            *(read_export(spark, data_dir, name) for name in ("raw_files", "raw_lines"))
        )

    def headers(self) -> DataFrame:
        """Return the file listing with each first line as ``header`` (null for empty files)."""
        return self._first_lines.table.drop("header_no")

    def data_lines(self) -> DataFrame:
        """Return all non-header, non-blank lines with their file ID and path."""
        is_data = (F.col("line_no") > F.col("header_no")) & ~is_blank(
            F.col("line_text")
        )
        data_df = self._first_lines.join(self.lines).filter(is_data)
        return data_df.select("file_id", "file_path", "line_no", "line_text")

    def restore(self, root: str, condition: Column | None = None) -> Landing:
        """Restore the files under ``root``, optionally filtering the listing by ``condition``.

        Lines round-trip exactly: a trailing carriage return is doubled, as the reader strips one.
        """
        archive = (
            self
            if condition is None
            else Archive(self.files.filter(condition), self.lines)
        )
        landing = Landing(self.files.sparkSession, root, self.files)
        line_ending = F.when(F.col("line_text").endswith("\r"), "\r\n").otherwise("\n")
        archive.write(landing.root, line_ending)
        return landing

    def write(self, root: Folder, line_ending: Column) -> None:
        """Write each file as one part per range of ``LINES_PER_PART`` line numbers.

        This spreads large files across tasks. An empty file is written as a single empty part.
        """
        lines = self.lines.withColumn("range", F.expr(f"line_no DIV {LINES_PER_PART}"))
        ranges = self.files.join(
            lines.select("file_id", "range").distinct(), "file_id", "left"
        )
        part_number = (
            F.row_number().over(Window.partitionBy("file_id").orderBy("range")) - 1
        )
        path = part_path(F.col("file_path"), part_number).alias("path")
        parts = checkpoint(ranges.select("file_id", "range", path))
        lines_with_path = Lookup(parts, "file_id", "range").join(lines)
        text = F.concat("line_text", line_ending).alias("text")
        chunks = lines_with_path.select(
            "path", F.col("line_no").alias("position"), text
        )
        root.create()
        empty_files = parts.filter("range IS NULL").selectExpr("path", "0", "''")
        write_text_files(chunks.union(empty_files), root.qualified)

    @cached_property
    def _first_lines(self) -> Lookup:
        headers = self.lines.groupBy("file_id").agg(
            F.min("line_no").alias("header_no"),
            F.min_by("line_text", "line_no").alias("header"),
            F.count("*").alias("line_count"),
        )
        files_with_headers = self.files.join(headers, "file_id", "left").fillna(
            {"line_count": 0}
        )
        return Lookup(checkpoint(files_with_headers), "file_id")


def restore_landing(spark: SparkSession, data_dir: str) -> Landing:
    """Restore the archive in ``data_dir`` as CSV files in a new scratch folder."""
    return Archive.read(spark, data_dir).restore(create_scratch_folder(spark))
