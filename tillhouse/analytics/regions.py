"""Region KPIs conformed to the four canonical sales regions.

Gold retains every region value received, so misspellings and blanks appear as separate regions and
the canonical regions' revenue is understated. This module maps those orders to canonical regions.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import is_known_region
from tillhouse.operators.lookup import Lookup
from tillhouse.plans.gold import region_kpi
from tillhouse.plans.totals import aggregate_totals
from tillhouse.schemas import REGIONS
from tillhouse.session import checkpoint

UNASSIGNED = "Unassigned"
# Minimum share of a store's known-region orders that a region needs to be its home region.
HOME_REGION_MIN_PERCENT = 90


def conformed_region_kpi(orders: DataFrame) -> DataFrame:
    """Compute the gold region KPIs, counting remapped orders in ``reassigned_orders``.

    An order with an unknown region is assigned to its store's home region. If the store has none
    (e.g. it sells in all regions), it falls back to the unique region within one typo of the
    value, and then to ``Unassigned``.
    """
    known_region = F.when(
        is_known_region(), F.initcap(F.regexp_extract("region", "[A-Za-z]+", 0))
    )
    totals = checkpoint(
        aggregate_totals(orders, "store_id", "region").withColumn("named", known_region)
    )
    home_regions = (
        totals.dropna(subset=["store_id", "named"])
        .groupBy("store_id", "named")
        .agg(F.sum("orders").alias("orders"))
        .groupBy("store_id")
        .agg(
            F.max_by("named", "orders").alias("home"),
            (100 * F.max("orders") >= HOME_REGION_MIN_PERCENT * F.sum("orders")).alias(
                "is_local"
            ),
        )
    )
    enriched_totals = Lookup(home_regions.filter("is_local"), "store_id").join(
        totals, "left"
    )
    resolved_region = F.coalesce(
        "named", "home", _correct_region_typo(), F.lit(UNASSIGNED)
    )
    conformed_totals = enriched_totals.withColumns(
        {"booked": F.col("region"), "region": resolved_region}
    )
    reassigned_count = F.when(
        F.col("booked") != F.col("region"), F.col("orders")
    ).otherwise(0)
    return region_kpi(conformed_totals, reassigned_orders=F.sum(reassigned_count))


def _correct_region_typo() -> Column:
    """Return the unique region within one insertion, deletion, substitution or transposition."""
    region_lower = F.lower("region")

    def is_within_one_edit(name: str) -> Column:
        transpositions = [
            name.replace(left + right, right + left) for left, right in pairwise(name)
        ]
        return (F.levenshtein(region_lower, F.lit(name), 1) >= 0) | region_lower.isin(
            transpositions
        )

    candidates = [F.when(is_within_one_edit(name.lower()), name) for name in REGIONS]
    return F.when(F.least(*candidates) == F.greatest(*candidates), F.least(*candidates))
