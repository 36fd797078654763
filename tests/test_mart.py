"""Tests for the sales mart: stable surrogate keys, repeatable loads and referential integrity."""

import pandas as pd
import pytest

from tests.helpers import (
    make_feed_df,
    feed_row,
    make_products_df,
    collect_sorted_rows,
    run_reference_sql,
)
from tillhouse.plans import silver
from tillhouse.plans.mart import ReferentialIntegrityError, SalesMart
from tillhouse.plans.queries import sales_mart_load
from tillhouse.session import create_local_df
from tillhouse.sources.exports import EXPORT_SCHEMAS


def test_one_fact_per_order_and_one_surrogate_key_per_dimension_member(
    spark, awkward_dir
):
    def to_sorted_records(pdf):
        sorted_pdf = pdf.sort_values("order_id", ignore_index=True).astype(object)
        return sorted_pdf.where(sorted_pdf.notna(), None).to_dict("records")

    def read_reference_list(dimension):
        members_pdf = pd.read_parquet(f"{awkward_dir}/{dimension}_list.parquet")
        return members_pdf.assign(**{f"{dimension}_listed": True})

    facts_pdf = sales_mart_load(spark, awkward_dir).toArrow().to_pandas()
    expected_pdf = run_reference_sql("silver_orders", awkward_dir).to_pandas()
    for dimension, natural_key in (("store", "store_id"), ("product", "product")):
        expected_pdf = expected_pdf.merge(read_reference_list(dimension), how="left")
        expected_pdf[f"{dimension}_listed"] = expected_pdf[
            f"{dimension}_listed"
        ].notna()
        key_pairs = facts_pdf[[f"{dimension}_key", natural_key]].drop_duplicates()
        assert (
            key_pairs[natural_key].is_unique and key_pairs[f"{dimension}_key"].is_unique
        )
    actual_pdf = facts_pdf.drop(columns=["store_key", "product_key"])
    assert to_sorted_records(actual_pdf) == to_sorted_records(
        expected_pdf[actual_pdf.columns]
    )


def test_surrogate_keys_are_stable_across_loads_and_integrity_violation_raises(
    spark, tmp_path
):
    def load_mart(store_ids, *store_rows):
        orders_df = silver.orders(
            make_feed_df(spark, *(feed_row(n or 0, store_id=n) for n in store_ids))
        )
        mart.load(
            orders_df,
            create_local_df(spark, store_rows, EXPORT_SCHEMAS["store_list"]),
            make_products_df(spark),
        )
        return collect_sorted_rows(
            mart.stores.table.read(), "store_key", "store_id", "home_region"
        )

    mart = SalesMart(spark, str(tmp_path))
    dimension_rows = load_mart([7, None], (9, "East", None, None))
    assert dimension_rows == [(1, None, None), (2, 7, None), (3, 9, "East")]
    dimension_rows = load_mart([7, None, 5], (7, "West", None, None))
    assert dimension_rows == [
        (1, None, None),
        (2, 7, "West"),
        (3, 9, None),
        (4, 5, None),
    ]
    assert collect_sorted_rows(mart.read(), "order_id", "store_key") == [
        (0, 1),
        (5, 4),
        (7, 2),
    ]

    mart.stores.table.append(mart.stores.table.read().where("store_id = 5"))
    with pytest.raises(ReferentialIntegrityError, match="store_key"):
        mart.read()
