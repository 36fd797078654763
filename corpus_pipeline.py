"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage. The four filter stages return retained
rows unchanged, with all columns; see each operator's documentation for how it handles nulls,
duplicate rows and empty tables. Each stage's output is materialized as Parquet in shared storage,
so losing an executor only requires recomputing part of the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.packing import pack_pieces
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.queries import (
    SEQUENCE_TOKENS,
    checksummed_pieces,
    quality_model,
    read_table,
)
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier fitted on the labelled data in ``sf_dir``."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with an item of the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, sequence id and sequence offset."""
    return pack_pieces(checksummed_pieces(docs), SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("simhash_near_dedup", dedup_near),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
