"""Roll back previously loaded deliveries from the bronze, silver and gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.validity import is_valid
from tillhouse.operators.lookup import KeySet, Lookup
from tillhouse.plans.bronze import Bronze
from tillhouse.plans.gold import Gold
from tillhouse.plans.silver import (
    Silver,
    apply_changes,
    from_bronze_full_shuffle,
    select_side,
    join_versions,
)
from tillhouse.schemas import FEED_SCHEMA
from tillhouse.session import checkpoint, create_empty_df, materialize, run_concurrently
from tillhouse.sources.table import Table

MAX_INVALID_PERCENT = 10

_VERSION_COLUMNS = {
    "source": "ingestion_source",
    "order_date": "order_date",
    "revenue": "revenue",
}
CHANGED_ORDERS_SCHEMA = {
    "order_id": "bigint",
    "outcome": "string",
    "old_source": "string",
    "old_order_date": "date",
    "old_revenue": "double",
    "new_source": "string",
    "new_order_date": "date",
    "new_revenue": "double",
}


def find_faulty_deliveries(
    feed: DataFrame, max_invalid_percent: int = MAX_INVALID_PERCENT
) -> DataFrame:
    """Return each ``source_file`` whose share of invalid rows exceeds ``max_invalid_percent``."""
    is_faulty = 100 * F.count_if(~is_valid()) > max_invalid_percent * F.count("*")
    file_status = feed.groupBy("source_file").agg(is_faulty.alias("is_faulty"))
    return file_status.filter("is_faulty").select("source_file")


def withdraw(
    spark: SparkSession,
    bronze_folder: str,
    silver_folder: str,
    gold_folder: str,
    deliveries: DataFrame,
) -> DataFrame:
    """Roll back each ``source_file`` in ``deliveries`` from all layers, as if never loaded.

    A silver order sourced from one of these files is ``REPLACED`` by its earliest row in any other
    file, or ``REMOVED`` if there is none. Only affected month partitions are written. Changes are
    appended to the ``withdrawn_orders`` audit table in the silver folder. Returns the changes for
    these deliveries, with the new values read back from silver.

    The operation is idempotent, and rerunning it completes an interrupted withdrawal.
    Raw files are not deleted, so reloading their month would ingest them again.
    """
    bronze = Bronze(spark, bronze_folder)
    silver = Silver(spark, silver_folder)
    audit_table = Table(
        spark, f"{silver_folder}/withdrawn_orders", CHANGED_ORDERS_SCHEMA
    )
    files = checkpoint(deliveries.select("source_file").distinct())
    withdrawn_sources = Lookup(files.toDF("ingestion_source"), "ingestion_source")

    affected_orders = materialize(withdrawn_sources.join(silver.sales.read(), "semi"))
    remaining_rows = withdrawn_sources.join(
        KeySet(affected_orders, "order_id").pick(bronze.sales.read()), "anti"
    )
    changes = materialize(
        join_versions(
            from_bronze_full_shuffle(remaining_rows), affected_orders, "right"
        )
    )
    # Write the audit records first, because the old values are lost once silver is updated.
    audit_records = _classify_changes(
        _select_version_columns(affected_orders, "old"), select_side(changes, "new")
    )
    audit_table.append(
        audit_records.join(audit_table.read(), ["order_id", "old_source"], "anti")
    )
    run_concurrently(
        spark,
        lambda: bronze.replace_files(create_empty_df(spark, FEED_SCHEMA), files),
        lambda: apply_changes(silver.sales, changes),
    )
    rollups = silver.summarise()
    Gold(spark, gold_folder).publish_totals(rollups)
    audit_log = audit_table.read().withColumn("ingestion_source", F.col("old_source"))
    old_values = withdrawn_sources.join(audit_log, "semi").select(
        "order_id", *(f"old_{name}" for name in _VERSION_COLUMNS)
    )
    return _classify_changes(
        old_values, KeySet(old_values, "order_id").pick(silver.sales.read())
    )


def _select_version_columns(orders: DataFrame, prefix: str) -> DataFrame:
    return orders.selectExpr(
        "order_id",
        *(
            f"{column} AS {prefix}_{alias}"
            for alias, column in _VERSION_COLUMNS.items()
        ),
    )


def _classify_changes(old_values: DataFrame, new_orders: DataFrame) -> DataFrame:
    joined = old_values.join(
        _select_version_columns(new_orders, "new"), "order_id", "left"
    )
    outcome = F.when(F.isnull("new_source"), "REMOVED").otherwise("REPLACED")
    return joined.withColumn("outcome", outcome).select(*CHANGED_ORDERS_SCHEMA)
