"""Edit-distance matching implemented with equi-joins, with no false negatives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Lookup


def fuzzy_join_names(
    texts: DataFrame, names: DataFrame, max_distance: int
) -> DataFrame:
    """Join rows whose ``text`` and ``name`` are within ``max_distance`` edits; add ``distance``.

    Each name is split into ``max_distance + 1`` segments, so at least one appears unchanged in a
    matching text, shifted by at most the number of segments before it (Li et al., "Pass-Join",
    VLDB 2012). Only candidate pairs that share such a segment are compared.
    """
    num_segments = max_distance + 1
    segment_indices = F.explode(F.sequence(F.lit(0), F.lit(max_distance)))
    segment_index = F.col("piece_no")
    length = F.col("name_length")

    def extract_segment(column: str, shift: Column) -> Column:
        start = F.floor(segment_index * length / num_segments)
        end = F.floor((segment_index + 1) * length / num_segments)
        return F.substring(
            column, (start + shift + 1).cast("int"), (end - start).cast("int")
        )

    index = (
        names.withColumn("name_length", F.length("name"))
        .withColumn("piece_no", segment_indices)
        .withColumn("piece", extract_segment("name", F.lit(0)))
    )
    candidate_lengths = F.sequence(
        F.length("text") - max_distance, F.length("text") + max_distance
    )
    shift = F.col("shift")
    probes = (
        texts.withColumn("name_length", F.explode(candidate_lengths))
        .withColumn("piece_no", segment_indices)
        .withColumn("shift", F.explode(F.sequence(-segment_index, segment_index)))
        .filter(
            F.abs(F.length("text") - length - shift) <= max_distance - segment_index
        )
        .withColumn("piece", extract_segment("text", shift))
    )
    return (
        Lookup(index, "name_length", "piece_no", "piece")
        .join(probes)
        .select(*texts.columns, *names.columns)
        .withColumn("distance", F.levenshtein("text", "name", max_distance))
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def find_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges (``source``, ``target``) that connect distinct texts one edit apart.

    ``texts`` has a ``node`` id and a ``text``. Two texts are one edit apart if and only if they
    share a prefix and suffix around a gap of at most one character. Texts sharing a gap are linked
    to their minimum node id rather than pairwise, which gives the same connected components. Each
    such group has at most one text per character of the alphabet.
    """
    min_node = F.min("node").over(Window.partitionBy("low", "high"))
    edges = _hash_gaps(texts).select(
        F.col("node").alias("source"), min_node.alias("target")
    )
    return edges.filter(F.col("source") != F.col("target")).distinct()


def _hash_gaps(texts: DataFrame) -> DataFrame:
    """Compute a 128-bit hash (``low``, ``high``) of the prefix and suffix around each gap.

    Prefix characters are hashed with their offset from the start of the text, and suffix
    characters with their offset from the end. Advancing the gap then swaps one character's hash
    at a time, so the cost is linear rather than quadratic in the text length.
    """
    # Each text explodes to one row per character, so even a small input needs full parallelism.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chars_with_sentinel = F.split(F.concat("text", F.lit("$")), "")
    chars = texts.repartition(num_partitions, "node").select(
        "node",
        F.length("text").alias("end"),
        F.posexplode(chars_with_sentinel).alias("at", "letter"),
    )
    text_window = Window.partitionBy("node").orderBy("at")
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_window = text_window.rowsBetween(Window.unboundedPreceding, -1)

    insertion_hashes, substitution_hashes = [], []
    for half in ("low", "high"):
        prefix_hash = F.xxhash64(F.lit(half), "letter", "at")
        suffix_hash = F.xxhash64(F.lit(half), "letter", F.col("at") - F.col("end") - 1)
        prefix_delta = F.zeroifnull(
            F.bit_xor(prefix_hash.bitwiseXOR(suffix_hash)).over(prefix_window)
        )
        gap_hash = F.bit_xor(suffix_hash).over(full_window).bitwiseXOR(prefix_delta)
        insertion_hashes.append(gap_hash.alias(half))
        substitution_hashes.append(gap_hash.bitwiseXOR(suffix_hash).alias(half))
    gaps = chars.withColumn(
        "gaps", F.array(F.struct(*insertion_hashes), F.struct(*substitution_hashes))
    )
    return gaps.select("node", F.inline("gaps"))
