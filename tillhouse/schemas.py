"""Field names and declared schemas of the order tables."""

from __future__ import annotations

# Order fields in file order, mapped to their CSV header names.
HEADER_NAMES = {
    "order_id": "OrderID",
    "order_date": "OrderDate",
    "region": "Region",
    "store_id": "StoreID",
    "product": "Product",
    "quantity": "Quantity",
    "unit_price": "UnitPrice",
}
ORDER_FIELDS = tuple(HEADER_NAMES)
VALUE_FIELDS = ORDER_FIELDS[1:]

# Canonical sales region names.
REGIONS = ("North", "South", "East", "West")

MONTH_PARTITIONS = ("year", "month")

# A schema maps column names, in table order, to Spark SQL types.
Schema = dict[str, str]

ORDER_SCHEMA: Schema = {
    "order_id": "bigint",
    "order_date": "date",
    "region": "string",
    "store_id": "bigint",
    "product": "string",
    "quantity": "int",
    "unit_price": "double",
}
FEED_SCHEMA: Schema = {
    **ORDER_SCHEMA,
    "source_file": "string",
    "ingested_at": "timestamp",
}
BRONZE_SCHEMA: Schema = {
    **ORDER_SCHEMA,
    "ingestion_timestamp": "timestamp",
    "ingestion_source": "string",
    "year": "string",
    "month": "string",
    "record_status": "string",
}
SILVER_SCHEMA: Schema = {**BRONZE_SCHEMA, "revenue": "double"}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
