"""Named queries that run the corpus operators over full tables in a data directory.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``NAME.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    decontamination,
    pii,
    quality,
    sharding,
    simhash,
    toxicity,
    url_filter,
)
from tillhouse.llm.exact_dedup import find_duplicate_groups, sha256
from tillhouse.llm.frames import text_bytes, text_or_empty
from tillhouse.llm.learning import is_held_out, get_training_labels
from tillhouse.llm.packing import pack_pieces
from tillhouse.llm.substring_dedup import remove_duplicate_substrings
from tillhouse.llm.tokens import tokenize_into_pieces
from tillhouse.session import materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
# Crawl policy rules as (verdict, host, path prefix).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# PII types that are counted for every document.
REPORTED_PII_TYPES = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl policy's allow/block verdict and the matching rule for each page."""
    rules_df = url_filter.make_rule_table(spark, URL_RULES)
    verdicts_df = url_filter.apply_url_rules(
        read_table(spark, data_dir, "pages"), rules_df
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier passage, and hash the rest."""
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]+", " ")
    )
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha256(normalized_text).alias("kept_sha256")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its duplicates, after normalizing whitespace."""
    groups_df = find_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the held-out fold.

    The labels provide confirmed toxic examples and the class prior, but no negative examples.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = materialize(
        get_training_labels(read_table(spark, data_dir, "labels"), "toxic")
    )
    model = toxicity.fit_toxicity_to_labels(docs.filter(~is_held_out()), labels)
    return _with_predictions(docs, model.score(), toxicity.MAX_SCORE)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.remove_contaminated_spans(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.col("n_removed").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_removed") > 0).alias("contaminated"),
        "longest_match",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by type, and all spans as ``kind:start:end``."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*pii_types))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return pii.find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("bigint").alias(f"n_{name}")
            for name in REPORTED_PII_TYPES
        ),
        sha256(format_spans(filter_spans(*REPORTED_PII_TYPES))).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    records_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes()).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assigned_df = sharding.assign_shards(records_df, SHARDS)
    return assigned_df.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", SHARDS + 1)
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, and its checksum."""
    pieces_df = checksummed_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces_df.drop("ids"), SEQUENCE_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    model = quality_model(spark, data_dir)
    return _with_predictions(
        read_table(spark, data_dir, "documents"), model.score(), quality.MIN_SCORE
    )


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces and add an ``ids_crc32`` checksum to each."""
    pieces_df = tokenize_into_pieces(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit a quality model on the data directory's documents and training labels."""
    labels = get_training_labels(read_table(spark, data_dir, "labels"), "quality")
    return quality.fit_quality(read_table(spark, data_dir, "documents"), labels)


def _with_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
