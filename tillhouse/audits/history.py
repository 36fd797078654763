"""Order version history, with a validity interval for each version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import normalise_region
from tillhouse.functions.validity import is_valid
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.selection import min_row_per_key
from tillhouse.plans.silver import NULLABLE_FIELDS
from tillhouse.schemas import VALUE_FIELDS
from tillhouse.session import checkpoint

LONG_HISTORY_ROWS = 50_000

_BLOCK_SECONDS = 60


def build_version_history(
    feed: DataFrame, long_history_rows: int = LONG_HISTORY_ROWS
) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD2) with one row per order version.

    A typical order fits in one small window partition, but a placeholder id may have billions of
    rows. To handle this skew, orders with more than ``long_history_rows`` rows are versioned in
    one-minute blocks that are then merged.
    """
    valid_rows = feed.filter(is_valid())
    snapshots = (
        min_row_per_key(
            valid_rows, ["order_id", "ingested_at"], VALUE_FIELDS, NULLABLE_FIELDS
        )
        .withColumn("region", normalise_region())
        .withColumn("state", F.struct(*VALUE_FIELDS))
        .select("order_id", F.col("ingested_at").alias("valid_from"), "state")
    )
    skewed_counts = (
        valid_rows.groupBy("order_id")
        .count()
        .filter(F.col("count") > long_history_rows)
    )
    skewed_ids = Lookup(checkpoint(skewed_counts.select("order_id")), "order_id")

    versions = _build_versions_by_key(skewed_ids.join(snapshots, "anti"), "order_id")
    if not skewed_ids.is_empty:
        versions = versions.unionByName(
            _build_versions_in_blocks(skewed_ids.join(snapshots, "semi"))
        )
    history = versions.select(
        "order_id", "state.*", "version_no", "valid_from", "valid_to"
    )
    return history.withColumn("is_current", F.isnull("valid_to"))


def _build_versions_by_key(snapshots: DataFrame, *keys: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("valid_from")
    with_previous_state = snapshots.withColumn("before", F.lag("state").over(window))
    changes = with_previous_state.filter(~F.equal_null("state", "before")).drop(
        "before"
    )
    return changes.withColumns(
        {
            "version_no": F.row_number().over(window),
            "valid_to": F.lead("valid_from").over(window),
        }
    )


def _build_versions_in_blocks(snapshots: DataFrame) -> DataFrame:
    block_id = F.floor(F.unix_seconds("valid_from") / _BLOCK_SECONDS)
    keys = ["order_id", "block"]
    block_versions = checkpoint(
        _build_versions_by_key(snapshots.withColumn("block", block_id), *keys)
    )
    version_no = F.col("version_no")
    block_summaries = block_versions.groupBy(*keys).agg(
        F.min_by("state", version_no).alias("opening"),
        F.max_by("state", version_no).alias("closing"),
        F.max(version_no).alias("versions"),
        F.min("valid_from").alias("first_start"),
        F.min("valid_to").alias("second_start"),
    )

    # A block's first version is not a change if the previous block ended with the same state.
    asc_window = Window.partitionBy("order_id").orderBy("block")
    is_continuation = F.equal_null("opening", F.lag("closing").over(asc_window))
    new_version_count = F.col("versions") - F.col("continues").cast("int")
    first_change_at = F.when(F.col("continues"), F.col("second_start")).otherwise(
        F.col("first_start")
    )
    desc_window = Window.partitionBy("order_id").orderBy(F.desc("block"))
    later_blocks_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    block_boundaries = block_summaries.withColumn("continues", is_continuation).select(
        *keys,
        "continues",
        (F.sum(new_version_count).over(asc_window) - F.col("versions")).alias("offset"),
        F.min(first_change_at).over(later_blocks_window).alias("next_change"),
    )
    return (
        block_versions.join(block_boundaries, keys)
        .filter((version_no > 1) | ~F.col("continues"))
        .select(
            *snapshots.columns,
            (version_no + F.col("offset")).cast("int").alias("version_no"),
            F.coalesce("valid_to", "next_change").alias("valid_to"),
        )
    )
