"""List and read text files on the executors, regardless of file name or line content.

Spark's built-in readers silently skip files whose names start with ``_`` or ``.``, fail on names
containing a colon, and either drop whitespace-only lines or can't identify the header. They also
require a list of paths on the driver. This reader takes a DataFrame of paths and reads them all.

LF is the only line terminator, and a single CR before it is stripped. A file may have continuation
parts, named by :func:`part_path`, which are read as additional lines of the same file.
"""

from __future__ import annotations

import io
import itertools
import re
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import Any
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType, SubTreeFileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.session import checkpoint, create_local_df

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Read in blocks so that large files are split across tasks and never fully loaded into memory.
BLOCK_BYTES = 8 * 1024 * 1024
TASK_BYTES = 128 * 1024 * 1024

_PART_SUFFIX = ".continued-"
_ROWS_PER_BATCH = 10_000


def part_path(path: Column, part: Column) -> Column:
    """Return the path of a file part: ``PATH`` for part 0, ``PATH.continued-n`` for part n."""
    return F.when(
        part > 0, F.concat(path, F.lit(_PART_SUFFIX), part.cast("string"))
    ).otherwise(path)


def base_file_path(path: Column) -> Column:
    """Strip the continuation suffix, if any, from a part's path."""
    return F.regexp_replace(path, re.escape(_PART_SUFFIX) + r"[1-9][0-9]*\z", "")


def open_filesystem(root_uri: str) -> FileSystem:
    """Open a PyArrow file system rooted at a Hadoop-style URI, for use inside a task."""
    fs, root = FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", root_uri), safe="/:@")
    )
    return SubTreeFileSystem(root, fs)


def list_files(spark: SparkSession, root_uri: str, folders: Sequence[str]) -> DataFrame:
    """List ``folders`` recursively and in parallel, returning each file's ``found_path``."""
    folders_df = _repartition_for_tasks(
        create_local_df(spark, [(folder,) for folder in folders], {"folder": "string"})
    )
    return _flat_map_rows(
        folders_df, root_uri, partial(_walk_folder, set(folders)), "found_path string"
    )


def read_headers(files: DataFrame, root_uri: str) -> DataFrame:
    """Read the first line of each existing ``file_path`` as ``header`` (null for empty files)."""
    paths = _repartition_for_tasks(files.select("file_path"))
    return _flat_map_rows(
        paths, root_uri, _read_header, "file_path string, header string"
    )


def later_lines(files: DataFrame, root_uri: str) -> DataFrame:
    """Read the non-header lines of existing files as ``line_text``; ``files`` may be a stream.

    ``line_no`` increases monotonically within each ``file_path``. A null ``landed_at`` defaults
    to the file's modification time.
    """
    file_ddl = "file_path string, landed_at timestamp"
    blocks = _flat_map_rows(
        _repartition_for_tasks(files.select("file_path", "landed_at")),
        root_uri,
        partial(_plan_blocks, BLOCK_BYTES),
        f"{file_ddl}, part string, start bigint, size bigint, base bigint",
    )
    num_tasks = 0
    if not blocks.isStreaming:
        blocks = checkpoint(blocks)
        num_tasks = (blocks.agg(F.sum("size")).collect()[0][0] or 0) // TASK_BYTES
    line_ddl = f"{file_ddl}, line_no bigint, line_text string"
    return _flat_map_rows(
        _repartition_for_tasks(blocks, num_tasks), root_uri, _read_block_lines, line_ddl
    )


def _repartition_for_tasks(rows: DataFrame, num_tasks: int = 0) -> DataFrame:
    return rows.repartition(
        max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism)
    )


def _flat_map_rows(
    rows: DataFrame,
    root_uri: str,
    func: Callable[..., Iterable[Sequence[Any]]],
    output_ddl: str,
) -> DataFrame:
    """Call ``func(fs, **row)`` for each row on the executors; it must yield batches of columns."""
    schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = open_filesystem(root_uri)
        buffer = []
        row_count = 0
        for row in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            for columns in func(fs, **row):
                buffer.append(pa.record_batch(list(columns), schema))
                row_count += len(buffer[-1])
                if row_count >= _ROWS_PER_BATCH or buffer[-1].nbytes > BLOCK_BYTES // 8:
                    yield pa.concat_batches(buffer)
                    buffer, row_count = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return rows.mapInArrow(map_partition, output_ddl)


def _walk_folder(
    listed_apart: set[str], files: FileSystem, folder: str
) -> Iterator[Sequence[Any]]:
    entries = files.get_file_info(FileSelector(folder, allow_not_found=True))
    yield ([entry.path for entry in entries if entry.is_file],)
    for entry in entries:
        if entry.type == FileType.Directory and entry.path not in listed_apart:
            yield from _walk_folder(listed_apart, files, entry.path)


def _read_header(files: FileSystem, file_path: str) -> Iterator[Sequence[Any]]:
    if files.get_file_info(file_path).is_file:
        with io.BufferedReader(files.open_input_file(file_path)) as stream:
            line = _decode_text(stream.readline())
        yield [file_path], [
            line.removesuffix("\n").removeprefix("\ufeff") if line else None
        ]


def _plan_blocks(
    block_bytes: int, files: FileSystem, file_path: str, landed_at: Any
) -> Iterator[Sequence[Any]]:
    base = 0
    for part_number in itertools.count():
        part = f"{file_path}{_PART_SUFFIX}{part_number}" if part_number else file_path
        file_info = files.get_file_info(part)
        if not file_info.is_file:
            return
        landed_at = landed_at or file_info.mtime
        for start in range(0, file_info.size, block_bytes):
            size = min(block_bytes, file_info.size - start)
            yield [file_path], [landed_at], [part], [start], [size], [base]
            base += size


def _read_block_lines(
    files: FileSystem,
    file_path: str,
    landed_at: Any,
    part: str,
    start: int,
    size: int,
    base: int,
) -> Iterator[Sequence[Any]]:
    """Read the lines that start within a block, continuing past its end to finish the last one."""
    with io.BufferedReader(files.open_input_file(part)) as stream:
        if start or part == file_path:
            stream.seek(max(0, start - 1))
            stream.readline()
        if stream.tell() >= start + size:
            return
        text = _decode_text(
            stream.read(start + size - 1 - stream.tell()) + stream.readline()
        )
    lines = pc.split_pattern(pa.array([text.removesuffix("\n")]), "\n").flatten()
    metadata_cols = (pa.repeat(value, len(lines)) for value in (file_path, landed_at))
    yield *metadata_cols, base + np.arange(len(lines)), lines


def _decode_text(content: bytes) -> str:
    return content.replace(b"\r\n", b"\n").decode(errors="replace")
