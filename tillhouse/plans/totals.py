"""Sales aggregates that merge without loss of precision, so several tables can share them.

Every summary and gold table is derived from totals at the same or a finer grain.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.schemas import MONTH_PARTITIONS, ORDER_SCHEMA, Schema
from tillhouse.session import small_splits, run_concurrently
from tillhouse.sources.folder import Folder
from tillhouse.sources.table import Table

# This grain is fine enough to derive both summaries and all three gold tables.
GRAIN = ("store_id", "region", "product")
PRODUCT_GRAIN = ("region", "product")
STORE_GRAIN = ("store_id", "region")
MEASURES_SCHEMA = {
    "orders": "bigint",
    "units": "bigint",
    "cents": "decimal(38,0)",
    "excess": "double",
    "price_sum": "decimal(38,14)",
    "price_excess": "double",
    "max_order_value": "double",
    "min_order_value": "double",
}

# The aggregate function used to merge each measure.
_MERGE_FUNCTIONS = dict.fromkeys(MEASURES_SCHEMA, "sum") | {
    "max_order_value": "max",
    "min_order_value": "min",
}


def aggregate_totals(orders: DataFrame, *keys: str) -> DataFrame:
    """Aggregate orders by ``keys``. Spark prunes any measures not selected downstream."""
    return orders.groupBy(*keys).agg(
        F.count("*").alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum(money.to_exact_cents("revenue")).alias("cents"),
        F.sum(money.excess("revenue")).alias("excess"),
        money.price_sum().alias("price_sum"),
        money.price_excess().alias("price_excess"),
        F.max("revenue").alias("max_order_value"),
        F.min("revenue").alias("min_order_value"),
    )


def merge_totals(totals: DataFrame, *keys: str, **extra_aggs: Column) -> DataFrame:
    """Re-aggregate the measures present in ``totals`` by ``keys``, adding any ``extra_aggs``."""
    measures = [name for name in totals.columns if name in _MERGE_FUNCTIONS]
    return totals.groupBy(*keys).agg(
        *(F.expr(f"{_MERGE_FUNCTIONS[name]}({name}) AS {name}") for name in measures),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def total_revenue() -> Column:
    """Return the ``total_revenue`` output column for aggregated totals."""
    return (money.from_cents(F.col("cents")) + F.col("excess")).alias("total_revenue")


def sales_metrics(units_alias: str = "total_units_sold") -> list[Column]:
    """Return the output columns for revenue, orders, units and mean order value."""
    order_count = F.col("orders")
    mean = (
        money.mean_amount(F.col("cents"), order_count) + F.col("excess") / order_count
    )
    return [
        total_revenue(),
        order_count.alias("total_orders"),
        F.col("units").alias(units_alias),
        mean.alias("avg_order_value"),
    ]


def mean_unit_price() -> Column:
    """Return the unweighted mean unit price for aggregated totals."""
    order_count = F.col("orders")
    mean = (
        money.mean_price(F.col("price_sum"), order_count)
        + F.col("price_excess") / order_count
    )
    return mean.alias("avg_unit_price")


def sort_by_revenue(df: DataFrame, *keys: str) -> DataFrame:
    """Sort by ``total_revenue`` descending, breaking ties by ``keys``."""
    return df.orderBy(F.desc("total_revenue"), *map(F.asc_nulls_last, keys))


class Rollups(NamedTuple):
    """Order aggregates that feed the summaries and gold tables. Each may have extra grouping keys.

    Totals at :data:`GRAIN` would have nearly as many rows as the orders, and wider ones. Only a
    store's product range needs that grain, so ``assortment`` holds distinct keys without measures.
    """

    by_product: DataFrame
    by_store: DataFrame
    assortment: DataFrame


def build_rollups(orders: DataFrame, *keys: str) -> Rollups:
    """Build the order rollups, additionally grouped by ``keys``."""
    return Rollups(
        aggregate_totals(orders, *keys, *PRODUCT_GRAIN),
        aggregate_totals(orders, *keys, *STORE_GRAIN),
        orders.select(*keys, *GRAIN).distinct(),
    )


class MonthlyTotals:
    """Incrementally maintained monthly :class:`Rollups` of an orders table.

    Each update records a hash of every month's file names in a metadata file. Writes always create
    new file names, so a month is rescanned if and only if it was written to since the last update.
    """

    def __init__(self, orders: Table, folder: str) -> None:
        def build_table(name: str, keys: tuple[str, ...], measures: Schema) -> Table:
            key_schema = {key: ORDER_SCHEMA[key] for key in keys} | dict.fromkeys(
                MONTH_PARTITIONS, "string"
            )
            return Table(
                orders.spark,
                f"{folder}/{name}",
                measures | key_schema,
                MONTH_PARTITIONS,
            )

        self._orders = orders
        self._tables = (
            build_table("by_product", PRODUCT_GRAIN, MEASURES_SCHEMA),
            build_table("by_store", STORE_GRAIN, MEASURES_SCHEMA),
            build_table("assortment", GRAIN, {}),
        )
        self._updates = Folder(orders.spark, f"{folder}/rollup_updates")

    def current(self) -> Rollups:
        """Recompute the rollups of changed months and return the rollups of all months."""
        self._orders.recover()
        digest = F.bit_xor(F.xxhash64(F.substring_index("path", "/", -1)))
        current_digests = set(
            self._orders.files().groupBy(*MONTH_PARTITIONS).agg(digest).collect()
        )
        update_count = len(self._updates.names("[0-9]*"))
        recorded_months = (
            self._updates.read_note(str(update_count))["months"] if update_count else []
        )
        previous_digests = set(map(tuple, recorded_months))
        if current_digests != previous_digests:
            changed_months = list(
                {month[:-1] for month in current_digests ^ previous_digests}
            )
            orders = self._orders.read().filter(self._orders.within(changed_months))

            def write_rollup(table: Table, totals: DataFrame) -> None:
                if current_digests & previous_digests:
                    table.rewrite(changed_months, totals)
                else:
                    table.overwrite(totals, rebalance=False)

            table_rollups = zip(
                self._tables, build_rollups(orders, *MONTH_PARTITIONS), strict=True
            )
            with small_splits(self._orders.spark):
                run_concurrently(
                    self._orders.spark,
                    *(partial(write_rollup, *pair) for pair in table_rollups),
                )
            self._updates.write_note(
                str(update_count + 1), months=sorted(current_digests)
            )
        return Rollups(*(table.read() for table in self._tables))
