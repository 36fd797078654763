"""File-based tables with a declared schema, supporting append, overwrite and upsert."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property, reduce
from random import SystemRandom
from typing import Self
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.lookup import KeySet, BloomFilteredLookup
from tillhouse.schemas import Schema, to_ddl
from tillhouse.session import SPLIT_BYTES, create_empty_df, unsorted_writes
from tillhouse.sources.folder import Folder, WorkFolder

# The partition column values that identify one partition, such as ("2025", "01").
Partition = tuple[str | None, ...]
Transform = Callable[[DataFrame], DataFrame]

# Schema of Spark's ``binaryFile`` data source.
FILE_LISTING_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}

# The row group size sets both the smallest scan split and the maximum buffer per open file.
_WRITE_OPTIONS = {
    "parquet": {"compression": "snappy", "parquet.block.size": SPLIT_BYTES},
    "json": {"ignoreNullFields": False},
}
# Staged data has no external readers, so it can use stronger compression.
_STAGE_OPTIONS = {
    "parquet": {**_WRITE_OPTIONS["parquet"], "compression": "zstd"},
    "json": {},
}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Characters that Spark percent-encodes in partition folder names.
_UNSAFE_PATH_CHARS = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_ATTEMPT_ID_SETTING = "mapreduce.job.application.attempt.id"


def partition_label(partition: Partition) -> str:
    """Format a partition's values as a single string, such as ``2025/01``."""
    return "/".join(value or _NULL_PARTITION for value in partition)


def _partition_folder_name(column: str, value: str | None) -> str:
    escaped = _UNSAFE_PATH_CHARS.sub(
        lambda match: quote(match[0], safe=""), value or ""
    )
    return f"{column}={escaped or _NULL_PARTITION}"


class SchemaMismatchError(ValueError):
    """Raised when a partial write would leave a table's files with mixed schemas."""


class Table:
    """A folder of Snappy Parquet or JSON Lines files, optionally partitioned by string columns.

    Compatible with any reader of the format. Concurrent writers are not supported. Writes that
    replace existing rows are staged first, so a failure during staging changes nothing. If a write
    is interrupted later, :meth:`read` returns the staged rows and the next write publishes them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.file_format = file_format
        # JSON Lines files store no schema for a partial write to conflict with.
        self._schema_is_confirmed = file_format == "json"

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows (none if never written). Partition values keep their leading zeros."""
        for staging_dir in self._unfinished_replacements():
            return self._scan(f"{staging_dir.path}/rows")
        if not self.folder.exists():
            return create_empty_df(self.spark, self.schema)
        rows = self._scan(self.path)
        for _, partitions, staged_df in self._unfinished_rewrites():
            rows = rows.filter(~self.within(partitions)).unionByName(staged_df)
        return rows

    def stream(self, max_bytes_per_batch: int = 64 * 1024**3) -> DataFrame:
        """Read an append-only table as a stream."""
        reader = self.spark.readStream.schema(to_ddl(self.schema))
        return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(
            self.path
        )

    def stored_schema(self) -> Schema | None:
        """Return the schema inferred from the data files, or None if there are no files."""
        if not self.folder.exists():
            return None
        try:
            dtypes = self.spark.read.parquet(self.path).dtypes
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return None
            raise
        return {
            name: "string" if name in self.partition_by else dtype
            for name, dtype in dtypes
        }

    def describe(self) -> DataFrame:
        """Return the name, data type and non-null count of each stored column."""
        stored_schema = self.stored_schema() or self.schema
        column_stats = (
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(dtype).alias("data_type"),
                F.count(name).alias("non_null_count"),
            )
            for name, dtype in stored_schema.items()
        )
        rows = Table(self.spark, self.path, stored_schema, self.partition_by).read()
        return rows.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    def files(self) -> DataFrame:
        """List the ``path``, ``length`` and partition of each data file without reading it."""
        file_schema = {
            **FILE_LISTING_SCHEMA,
            **dict.fromkeys(self.partition_by, "string"),
        }
        if not self.partition_values():
            return create_empty_df(self.spark, file_schema)
        return (
            self.spark.read.format("binaryFile")
            .schema(to_ddl(file_schema))
            .load(self.path)
        )

    def partition_values(self) -> list[str]:
        """Return the sorted values of the first partition column, parsed from folder names."""
        prefix = f"{self.partition_by[0]}="
        names = self.folder.names()
        return [
            unquote(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        ]

    def partition_labels(self) -> Column:
        """Return an expression that computes each row's :func:`partition_label`."""
        values = (
            f"coalesce({name}, '{_NULL_PARTITION}')" for name in self.partition_by
        )
        return F.expr(" || '/' || ".join(values))

    def within(self, partitions: Iterable[Partition]) -> Column:
        """Return a partition filter that prunes a scan to ``partitions``."""
        return self.partition_labels().isin([partition_label(p) for p in partitions])

    def partitions_of(self, *dfs: DataFrame) -> set[Partition]:
        """Collect the distinct partitions in ``dfs``. Date partitioning keeps the result small."""
        partitions_df = reduce(
            DataFrame.union, (df.select(*self.partition_by) for df in dfs)
        )
        return {tuple(row) for row in partitions_df.distinct().collect()}

    def overwrite(
        self,
        rows: DataFrame,
        on_null_partition: Callable[[DataFrame], object] | None = None,
        rebalance: bool = True,
    ) -> Self:
        """Overwrite the entire table, including its schema.

        If ``on_null_partition`` is given, rows whose first partition value is null are passed to
        it instead of being stored, so one pass over ``rows`` can populate two tables. If
        ``rebalance`` is false, the rows are written without a shuffle.
        """
        self._finish_replacement()
        output_df = self._balanced(rows) if rebalance else self._conformed(rows)
        # The first write's staged files become the table itself; later ones are only copied from.
        staging_options = (
            _STAGE_OPTIONS[self.file_format] if self.folder.exists() else {}
        )
        with self._staging(*self._replacement_place) as staging_dir:
            self._save(
                output_df, "static", f"{staging_dir.path}/rows", **staging_options
            )
            if on_null_partition:
                on_null_partition(self._take_unplaced(staging_dir))
        if self.folder.exists():
            staging_dir.write_note(
                "ready", schema=self.schema, partition_by=self.partition_by
            )
            self._finish_replacement()
        else:
            staging_dir.hand_over("rows", self.folder)
        staging_dir.discard()
        self._schema_is_confirmed = True
        return self

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._prepare_partial_write()
        self._save(self._balanced(rows), "dynamic", self.path, mode="overwrite")

    def overwrite_partition(self, partition: Partition, rows: DataFrame) -> None:
        """Overwrite one partition. All rows share that partition, so no shuffle is needed."""
        self._prepare_partial_write()
        partition_cols = dict(
            zip(self.partition_by, map(F.lit, partition), strict=True)
        )
        output_df = self._conformed(rows.withColumns(partition_cols))
        self._save(output_df, "dynamic", self.path, mode="overwrite")

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as new files.

        A job commits all completed task output under its attempt ID, which defaults to 0.
        A random ID prevents it from also committing output left behind by a killed job.
        """
        self._prepare_partial_write()
        attempt_options = {_ATTEMPT_ID_SETTING: SystemRandom().randrange(1, 2**31)}
        self._save(
            self._balanced(rows), "static", self.path, mode="append", **attempt_options
        )

    def replace_where(self, condition: Column, rows: DataFrame) -> None:
        """Replace the existing rows that match ``condition`` with ``rows``."""
        is_retained = ~F.coalesce(condition, F.lit(False))
        affected_partitions = self.partitions_of(self.read().filter(condition))
        self._replace(affected_partitions, rows, lambda df: df.filter(is_retained))

    def replace_rows(self, stale_df: DataFrame, rows: DataFrame, key: str) -> None:
        """Replace the existing rows in ``stale_df``, identified by ``key``, with ``rows``.

        A stale row is deleted in the same step that writes its replacement, even across partitions.
        Only the key and partition columns of ``stale_df`` are read, but they are read repeatedly.
        """
        lookup = BloomFilteredLookup(stale_df.select(key).distinct(), key)
        if lookup.is_empty:
            self.append(rows)
            return
        self._replace(
            self.partitions_of(stale_df, lookup.matching(rows)), rows, lookup.without
        )

    def upsert(self, rows: DataFrame, key: str) -> None:
        """Insert ``rows``, replacing all existing rows with a matching ``key``."""
        self.replace_rows(KeySet(rows, key).pick(self.read()), rows, key)

    def rewrite(
        self,
        partitions: Sequence[Partition],
        rows: DataFrame,
        layout: Transform | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, which may be read from this table.

        Spark commits an overwrite by deleting a partition and then moving the new one in, so
        staging prevents data loss if the job dies in between. The rows are not shuffled unless
        ``layout`` repartitions the staged data to control the output files.
        """
        self._prepare_partial_write()
        with self._staging(f"{self.path}/_staged", "work-") as staging_dir:
            writer = self._conformed(rows).write.options(
                **_STAGE_OPTIONS[self.file_format]
            )
            writer.save(f"{staging_dir.path}/rows", self.file_format)
        staging_dir.write_note("ready", partitions=list(partitions))
        self._publish(
            partitions,
            self._scan(f"{staging_dir.path}/rows"),
            layout or self._conformed,
        )
        staging_dir.discard()

    def recover(self) -> None:
        """Complete any write interrupted after staging. Runs before every partial write."""
        self._finish_replacement()
        for staging_dir, partitions, staged_df in self._unfinished_rewrites():
            self._publish(partitions, staged_df, self._balanced)
            staging_dir.write_note("published")

    def _replace(
        self, partitions: set[Partition], rows: DataFrame, drop_stale: Transform
    ) -> None:
        """Rewrite ``partitions``, and append the rows that belong to any other partition."""
        is_affected = self.within(partitions)
        self.append(rows.filter(~is_affected))
        if partitions:
            retained_df = drop_stale(self.read().filter(is_affected))
            self.rewrite(
                list(partitions),
                retained_df.unionByName(self._balanced(rows.filter(is_affected))),
            )

    def _publish(
        self, partitions: Sequence[Partition], rows: DataFrame, layout: Transform
    ) -> None:
        """Overwrite the ``partitions`` present in ``rows``, and truncate the remaining ones.

        Every write generates new file names, so an unchanged listing marks a partition to truncate.
        """
        subdirs = {
            "/".join(map(_partition_folder_name, self.partition_by, p))
            for p in partitions
        }
        files_before = {subdir: (self.folder / subdir).names() for subdir in subdirs}
        self._save(layout(rows), "dynamic", self.path, mode="overwrite")
        empty_df = rows.drop(*self.partition_by).limit(0)
        for subdir, files in files_before.items():
            if (self.folder / subdir).names() == files:
                empty_df.write.save(
                    f"{self.path}/{subdir}", self.file_format, mode="overwrite"
                )

    @contextmanager
    def _staging(self, parent: str, prefix: str) -> Iterator[WorkFolder]:
        staging_dir = WorkFolder(self.spark, parent, prefix)
        try:
            yield staging_dir
        except Exception:
            staging_dir.discard()
            raise

    @cached_property
    def _replacement_place(self) -> tuple[str, str]:
        """Staging parent and name prefix, outside the table folder that an overwrite deletes."""
        parent, _, name = self.folder.qualified.rpartition("/")
        return parent, f"_replacing-{hashlib.sha256(name.encode()).hexdigest()[:16]}-"

    def _unfinished_replacements(self) -> list[Folder]:
        parent, prefix = self._replacement_place
        return _find_unpublished_stages(Folder(self.spark, parent), prefix)

    def _finish_replacement(self) -> None:
        for staging_dir in self._unfinished_replacements():
            metadata = staging_dir.read_note("ready")
            new_table = Table(
                self.spark, self.path, **metadata, file_format=self.file_format
            )
            staged_df = new_table._scan(f"{staging_dir.path}/rows")
            new_table._save(staged_df, "static", self.path, mode="overwrite")
            staging_dir.write_note("published")

    def _take_unplaced(self, staging_dir: WorkFolder) -> DataFrame:
        name = _partition_folder_name(self.partition_by[0], None)
        target = staging_dir / "unplaced"
        if not (staging_dir / "rows" / name).exists():
            return create_empty_df(self.spark, self.schema)
        target.create()
        staging_dir.hand_over(f"rows/{name}", target / name)
        return self._scan(target.path)

    def _prepare_partial_write(self) -> None:
        self.recover()
        stored_schema = (
            self.schema if self._schema_is_confirmed else self.stored_schema()
        )
        if stored_schema not in (None, self.schema):
            raise SchemaMismatchError(
                f"{self.path} holds ({to_ddl(stored_schema)}), not ({to_ddl(self.schema)}); "
                "only a full overwrite can change the schema"
            )
        self._schema_is_confirmed = True

    def _unfinished_rewrites(
        self,
    ) -> Iterator[tuple[Folder, list[Partition], DataFrame]]:
        for staging_dir in _find_unpublished_stages(self.folder / "_staged", "work-"):
            partitions = [
                tuple(p) for p in staging_dir.read_note("ready")["partitions"]
            ]
            yield staging_dir, partitions, self._scan(f"{staging_dir.path}/rows")

    def _scan(self, path: str) -> DataFrame:
        rows = self.spark.read.load(path, self.file_format, to_ddl(self.schema))
        return rows.selectExpr(*self.schema)

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in self.schema.items())
        )

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Cast and rebalance to avoid small files while splitting large partitions across tasks."""
        rows = self._conformed(rows)
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def _save(
        self, rows: DataFrame, overwrite_mode: str, path: str, **options: str | int
    ) -> None:
        with unsorted_writes(rows.sparkSession):
            self._writer(rows, overwrite_mode).save(path, **options)

    def _writer(self, rows: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        writer = rows.write.format(self.file_format).partitionBy(*self.partition_by)
        options = _WRITE_OPTIONS[self.file_format]
        return writer.options(partitionOverwriteMode=overwrite_mode, **options)


def _find_unpublished_stages(parent: Folder, prefix: str) -> list[Folder]:
    """Return the staging folders that are ready but not yet published. There is at most one."""
    staging_dirs = (parent / name for name in parent.names(f"{prefix}*"))
    return [
        d for d in staging_dirs if d.has_note("ready") and not d.has_note("published")
    ]
