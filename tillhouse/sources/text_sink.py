"""Write text files with exact file names, which Spark's built-in writers don't support."""

from __future__ import annotations

import itertools
import posixpath
import sys
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tillhouse.sources.text_source import open_filesystem

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_text_files(chunks: DataFrame, root_uri: str) -> None:
    """Write one file per ``path`` under ``root_uri``, concatenating ``text`` in ``position`` order.

    Executors stream the sorted chunks to disk, so no file has to fit in memory.
    """
    sorted_df = chunks.repartition("path").sortWithinPartitions("path", "position")
    file_counts = sorted_df.select("path", "text").mapInArrow(
        partial(_write_files_atomically, root_uri), "files bigint"
    )
    file_counts.write.format("noop").mode("overwrite").save()


def _write_files_atomically(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file to a hidden temp path and rename it, so failed or retried tasks are safe."""
    fs = open_filesystem(root_uri)
    file_count = 0
    for path, chunks in itertools.groupby(
        _iter_file_chunks(batches), key=lambda chunk: chunk[0]
    ):
        if path.startswith("/") or ".." in path.split("/"):
            raise ValueError(f"Path leaves the target folder: {path}")
        folder = posixpath.dirname(path)
        temp_path = posixpath.join(folder, f".draft-{uuid.uuid4().hex}")
        if folder:
            fs.create_dir(folder)
        with fs.open_output_stream(temp_path, compression=None) as stream:
            for _, content in chunks:
                stream.write(content)
        fs.move(temp_path, path)
        file_count += 1
    yield pa.RecordBatch.from_pydict({"files": [file_count]})


def _iter_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["path"])
        bounds = itertools.pairwise([0, *runs.run_ends.to_pylist()])
        for path, (start, end) in zip(runs.values.to_pylist(), bounds, strict=True):
            yield path, "".join(batch["text"][start:end].to_pylist()).encode()
