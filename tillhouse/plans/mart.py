"""Sales mart: one fact per order, and store and product dimensions with stable surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import order_month_partitions
from tillhouse.operators.lookup import KeySet, Lookup
from tillhouse.operators.running import ranked
from tillhouse.schemas import MONTH_PARTITIONS, Schema
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources.exports import EXPORT_SCHEMAS
from tillhouse.sources.table import Table

FACTS_SCHEMA = {
    "order_id": "bigint",
    "order_date": "date",
    "region": "string",
    "store_key": "bigint",
    "product_key": "bigint",
    "quantity": "int",
    "revenue": "double",
    "year": "string",
    "month": "string",
}


class ReferentialIntegrityError(RuntimeError):
    """A fact's foreign key matches no dimension member, or more than one."""


class Dimension:
    """A dimension table in which each member has a permanent surrogate key, ``NAME_key``.

    The first column of ``source_schema`` is the natural key, for which null is a valid value. The
    other columns and the ``NAME_listed`` flag reflect the latest master data (SCD Type 1).
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, source_schema: Schema
    ) -> None:
        self.key = f"{name}_key"
        self._flag = f"{name}_listed"
        self.identity, *self._attributes = source_schema
        schema = {self.key: "bigint", **source_schema, self._flag: "boolean"}
        self.table = Table(spark, f"{folder}/{name}_dimension", schema)

    def update(self, master_data: DataFrame, orders: DataFrame) -> None:
        """Refresh attributes from ``master_data`` and insert new members from it or ``orders``."""
        # Wrap the natural key in a struct to make the joins null-safe.
        natural_key = F.struct(self.identity).alias("member")
        existing = self.table.read().select(natural_key, self.key)
        incoming = (
            master_data.select(natural_key).union(orders.select(natural_key)).distinct()
        )
        max_key = existing.agg(F.max(self.key)).collect()[0][0] or 0
        new_members = ranked(
            checkpoint(incoming.join(existing, "member", "anti")), [], ["member"]
        )
        members = existing.union(new_members.select("member", F.col("rank") + max_key))
        attributes = master_data.select(
            natural_key, *self._attributes, F.lit(True).alias(self._flag)
        )
        joined = members.join(attributes, "member", "left").fillna({self._flag: False})
        self.table.overwrite(joined.select("member.*", "*"))

    def with_keys(self, orders: DataFrame) -> DataFrame:
        """Add the surrogate key to each order, or null if no member matches."""
        natural_key = F.struct(self.identity).alias("member")
        key_lookup = Lookup(self.table.read().select(natural_key, self.key), "member")
        return key_lookup.join(orders.select("*", natural_key), "left").drop("member")

    def with_members(self, facts: DataFrame) -> DataFrame:
        """Join the dimension's columns to ``facts`` on the surrogate key."""
        return Lookup(self.table.read(), self.key).join(facts)

    def verify(self, facts: DataFrame) -> None:
        """Raise :class:`ReferentialIntegrityError` unless each fact matches exactly one member."""
        unique_keys = self.table.read().groupBy(self.key).count().filter("count = 1")
        invalid_count = (
            facts.select(self.key)
            .distinct()
            .join(unique_keys, self.key, "anti")
            .count()
        )
        if invalid_count:
            raise ReferentialIntegrityError(
                f"{invalid_count} values of {self.key} don't match exactly one member"
            )


class SalesMart:
    """A star schema of ``facts``, partitioned by order month, with ``stores`` and ``products``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.facts = Table(
            spark, f"{folder}/sales_facts", FACTS_SCHEMA, MONTH_PARTITIONS
        )
        self.stores = Dimension(spark, folder, "store", EXPORT_SCHEMAS["store_list"])
        self.products = Dimension(
            spark, folder, "product", EXPORT_SCHEMAS["product_list"]
        )

    def load(
        self, orders: DataFrame, store_list: DataFrame, product_list: DataFrame
    ) -> None:
        """Update the dimensions, then append facts for the silver orders not yet loaded.

        A store or product missing from the lists becomes an inferred member, so late master data
        never blocks a sale. Rerunning a batch, e.g. after a failure, adds only the missing rows.
        """
        existing_facts = self.facts.read().filter(KeySet(orders, "order_id").may_hold())
        new_orders = checkpoint(orders.join(existing_facts, "order_id", "anti"))
        run_concurrently(
            self.spark,
            lambda: self.stores.update(store_list, new_orders),
            lambda: self.products.update(product_list, new_orders),
        )
        facts = self.products.with_keys(self.stores.with_keys(new_orders))
        self._verify(facts)
        self.facts.append(facts.withColumns(order_month_partitions()))

    def read(self) -> DataFrame:
        """Join the facts to both dimensions, raising if a join would drop or duplicate a fact."""
        facts = self.facts.read()
        self._verify(facts)
        return self.products.with_members(self.stores.with_members(facts))

    def _verify(self, facts: DataFrame) -> None:
        run_concurrently(
            self.spark,
            lambda: self.stores.verify(facts),
            lambda: self.products.verify(facts),
        )
