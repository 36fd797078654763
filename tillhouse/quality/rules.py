"""The nine data quality checks and their record-level flags.

Validity here differs from bronze validation: these rules also enforce known regions and a maximum
quantity, but allow a missing product or order ID.

Throughout this module, ``products`` is a lookup table with one row per allowed product name.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse
from tillhouse.functions.text import is_known_region
from tillhouse.operators.lookup import Lookup
from tillhouse.schemas import ORDER_FIELDS
from tillhouse.session import checkpoint, create_local_df

MAX_QUANTITY = 1000
# Default allowed products, used when no product table is provided.
STANDARD_PRODUCTS = (
    "Laptop",
    "Smartphone",
    "Tablet",
    "Camera",
    "Headphones",
    "Smartwatch",
    "Printer",
    "Drone",
    "Monitor",
    "Gaming Console",
)


class Check(NamedTuple):
    """A data quality check with its target column and severity."""

    name: str
    column: str | None
    severity: str

    @property
    def flag(self) -> str:
        """Name of the column that flags or counts the records failing this check."""
        return self.name.lower()


NULL_VALUES = Check("NULL_VALUES", None, "HIGH")
INVALID_QUANTITY = Check("INVALID_QUANTITY", "quantity", "HIGH")
INVALID_UNIT_PRICE = Check("INVALID_UNIT_PRICE", "unit_price", "HIGH")
INVALID_REGION = Check("INVALID_REGION", "region", "MEDIUM")
DUPLICATE_ORDER_ID = Check("DUPLICATE_ORDER_ID", "order_id", "HIGH")
INVALID_DATE = Check("INVALID_DATE", "order_date", "HIGH")
UNKNOWN_PRODUCT = Check("UNKNOWN_PRODUCT", "product", "MEDIUM")
MISSING_COLUMNS = Check("MISSING_COLUMNS", None, "CRITICAL")
NON_POSITIVE_REVENUE = Check("NON_POSITIVE_REVENUE", "revenue", "HIGH")

RECORD_CHECKS = (
    INVALID_QUANTITY,
    INVALID_UNIT_PRICE,
    INVALID_REGION,
    DUPLICATE_ORDER_ID,
    INVALID_DATE,
    UNKNOWN_PRODUCT,
    NON_POSITIVE_REVENUE,
)
CHECKS = (NULL_VALUES, MISSING_COLUMNS, *RECORD_CHECKS)


def standard_products(spark: SparkSession) -> DataFrame:
    """Return ``STANDARD_PRODUCTS`` as a product lookup table."""
    return create_local_df(
        spark, [(name,) for name in STANDARD_PRODUCTS], {"product": "string"}
    )


def add_missing_fields(records: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add missing order fields as null columns and return the result with the added names."""
    missing_fields = [name for name in ORDER_FIELDS if name not in records.columns]
    return (
        records.withColumns(
            {name: F.lit(None).cast("string") for name in missing_fields}
        ),
        missing_fields,
    )


def flag_values(records: DataFrame) -> DataFrame:
    """Add the flags that depend only on a record's own values.

    ``is_sound`` is true when quantity, price, date and region are all valid. Null numbers are
    reported by the null check; non-null numbers must parse and be in range.
    """
    parsed_cols = {
        "_quantity": parse(F.trim("quantity"), "int"),
        "_price": F.nanvl(parse(F.trim("unit_price"), "double"), F.lit(None)),
    }
    quantity = F.col("_quantity")
    price = F.col("_price")
    false_lit = F.lit(False)
    is_valid_quantity = F.coalesce(quantity.between(1, MAX_QUANTITY), false_lit)
    is_valid_price = F.coalesce(price > 0, false_lit)
    flags = {
        INVALID_QUANTITY.flag: F.isnotnull("quantity") & ~is_valid_quantity,
        INVALID_UNIT_PRICE.flag: F.isnotnull("unit_price") & ~is_valid_price,
        INVALID_DATE.flag: parse(F.trim("order_date"), "date").isNull(),
        INVALID_REGION.flag: ~is_known_region(),
        NON_POSITIVE_REVENUE.flag: F.coalesce(
            F.signum(quantity) * F.signum(price) <= 0, false_lit
        ),
    }
    has_valid_values = (
        is_valid_quantity
        & is_valid_price
        & ~F.col(INVALID_DATE.flag)
        & ~F.col(INVALID_REGION.flag)
    )
    flagged = (
        records.withColumns(parsed_cols)
        .withColumns(flags)
        .withColumn("is_sound", has_valid_values)
    )
    return flagged.drop(*parsed_cols)


def flag_fields(records: DataFrame, products: DataFrame) -> DataFrame:
    """Add the value flags and flag products that have no exact match in ``products``."""
    product_lookup = Lookup(
        products.selectExpr("product", "true AS _listed"), "product"
    )
    joined = product_lookup.join(flag_values(records), "left")
    return joined.withColumn(UNKNOWN_PRODUCT.flag, F.isnull("_listed")).drop("_listed")


def flag_records(records: DataFrame, products: DataFrame) -> DataFrame:
    """Add all record-level flags and ``is_valid``.

    A record is valid if ``is_sound`` is true and it is the first occurrence of its order ID.
    Duplicate IDs are found with a single aggregation, and only those IDs are joined back.
    """
    # Wrap the ID in a struct to make the join null-safe.
    join_key = F.struct("order_id").alias("_id")
    duplicate_ids = (
        records.groupBy(join_key)
        .agg(F.count("*").alias("copies"), F.min("row_no").alias("_first_row_no"))
        .filter("copies > 1")
        .drop("copies")
    )
    is_first = F.coalesce("_first_row_no", "row_no") == F.col("row_no")
    result_cols = {
        DUPLICATE_ORDER_ID.flag: F.isnotnull("_first_row_no"),
        "is_valid": F.col("is_sound") & is_first,
    }
    flagged = flag_fields(records, products).select("*", join_key)
    joined = Lookup(checkpoint(duplicate_ids), "_id").join(flagged, "left")
    return joined.withColumns(result_cols).drop(*duplicate_ids.columns)
