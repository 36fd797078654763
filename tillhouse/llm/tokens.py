"""Document tokenization into pieces that fit within a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.encoder import Encoder
from tillhouse.llm.frames import text_bytes
from tillhouse.llm.texts import iter_chunk_slices

TOKENIZER_FILE = "byte_bpe_50k.json"

_ENCODE_BATCH_BYTES = 4 << 20
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_into_pieces(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of ``capacity`` tokens.

    Only a document's first piece can be shorter. Returns ``doc_id``, ``piece`` (0-based), ``start``
    (token offset in the document), ``length`` and ``ids`` (little-endian uint32). An empty or null
    text produces only ``end_id``, and duplicate rows produce duplicate pieces.

    The tokenizer is a ``tokenizers`` library file that only needs to exist on the driver.
    It defaults to ``TOKENIZER_FILE`` in the directory set by the TOKENIZER_DIR environment variable.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenize = partial(
        _tokenize_batches,
        definition=path.read_text("utf-8"),
        capacity=capacity,
        end_id=end_id,
    )
    texts_df = docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
    return texts_df.mapInArrow(tokenize, from_arrow_schema(_PIECE_SCHEMA))


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], definition: str, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], _ENCODE_BATCH_BYTES):
            texts = [
                text.decode(errors="replace")
                for text in batch["text"][chunk].to_pylist()
            ]
            rows = []
            for doc_id, text_token_ids in zip(
                batch["doc_id"][chunk].to_pylist(), encoder.encode(texts)
            ):
                token_ids = np.append(text_token_ids, end_id).astype("<u4")
                for piece_index, stop in enumerate(
                    reversed(range(len(token_ids), 0, -capacity))
                ):
                    start = max(0, stop - capacity)
                    rows.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            stop - start,
                            token_ids[start:stop].tobytes(),
                        )
                    )
            yield pa.record_batch(list(zip(*rows, strict=True)), _PIECE_SCHEMA)
