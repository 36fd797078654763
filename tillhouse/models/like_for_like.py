"""A like-for-like monthly revenue index, adjusted for store openings and closures.

Revenue is modelled as a per-store level times a per-month index. The fit reproduces every store
total and monthly total, using only the months in which each store was active.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.dates import format_year_month, month_start
from tillhouse.operators.components import connected_components
from tillhouse.session import checkpoint

TOLERANCE = 1e-11
MAX_ITERATIONS = 2000


def revenue_index(orders: DataFrame) -> DataFrame:
    """Compute the store count, total revenue and revenue index for each month.

    The index is normalised to a mean of 1 within each set of months connected by shared stores.
    Given the indexes, a store's level follows from its total, so only one index per calendar month
    needs to be solved for. Each solver step is one Spark pass over the stores.
    """
    store_months = checkpoint(
        orders.filter(F.isnotnull("store_id"))
        .groupBy("store_id", F.unix_date(month_start("order_date")).alias("node"))
        .agg(money.revenue_cents().alias("cents"))
        .filter(F.col("cents") > 0)
    )
    months = store_months.groupBy("node").agg(
        F.count("*").alias("store_count"), F.sum("cents").alias("cents")
    )
    # Stores with the same active months can be aggregated into a single cohort.
    cohorts = checkpoint(
        store_months.groupBy("store_id")
        .agg(
            F.sort_array(F.collect_list("node")).alias("months"),
            F.sum("cents").alias("cents"),
        )
        .groupBy("months")
        .agg(F.sum("cents").cast("double").alias("cents"))
    )

    totals = {month.node: float(month.cents) for month in sorted(months.collect())}
    fitted = _solve_indexes(
        partial(_compute_implied_totals, cohorts, list(totals)),
        np.array([*totals.values()]),
    )

    edges = cohorts.select(
        F.col("months")[0].alias("source"), F.explode("months").alias("target")
    )
    index = _build_month_map(list(totals), fitted)[F.col("node")]
    return connected_components(months, edges.distinct()).select(
        format_year_month(F.date_from_unix_date("node")).alias("order_month"),
        "store_count",
        money.from_cents(F.col("cents")).alias("total_revenue"),
        (index / F.avg(index).over(Window.partitionBy("component"))).alias(
            "revenue_index"
        ),
    )


def _build_month_map(months: list[int], values: np.ndarray) -> Column:
    return F.map_from_arrays(F.lit(np.array(months, dtype=np.int32)), F.lit(values))


def _compute_implied_totals(
    cohorts: DataFrame, months: list[int], indexes: np.ndarray
) -> np.ndarray:
    """Allocate each cohort's revenue in proportion to ``indexes`` and return the monthly totals."""
    index_map = _build_month_map(months, indexes)
    level = F.col("cents") / F.aggregate(
        "months", F.lit(0.0), lambda acc, m: acc + index_map[m]
    )
    cohort_months = cohorts.withColumn("level", level).select(
        F.explode("months").alias("month"), "level"
    )
    level_sums = dict(cohort_months.groupBy("month").sum("level").collect())
    return indexes * np.array([level_sums[month] for month in months])


def _solve_indexes(
    implied_totals_fn: Callable[[np.ndarray], np.ndarray], totals: np.ndarray
) -> np.ndarray:
    """Solve for the indexes whose implied totals match the observed ``totals``.

    The residual is the gradient of a convex function of the log indexes, which BFGS minimises.
    Iterative proportional fitting would need thousands of passes when few stores link two months.
    """
    if not totals.size:
        return totals
    log_indexes = np.log(totals / implied_totals_fn(np.ones_like(totals)))
    gradient = implied_totals_fn(np.exp(log_indexes)) - totals
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(MAX_ITERATIONS):
        step = _compute_bfgs_step(gradient, totals, history)
        relative_error = np.abs(gradient / totals).max()
        step_norm = np.abs(step).max()
        if (
            max(relative_error, step_norm) < TOLERANCE
            or relative_error < TOLERANCE / 100
        ):
            return np.exp(log_indexes)

        step /= max(1, step_norm / 2)
        while True:
            next_gradient = implied_totals_fn(np.exp(log_indexes + step)) - totals
            overshoots = next_gradient @ step > -0.9 * (gradient @ step)
            if not overshoots or np.abs(step).max() < TOLERANCE:
                break
            step /= 2

        gradient_delta = next_gradient - gradient
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta))
        log_indexes = log_indexes + step
        gradient = next_gradient
    raise ArithmeticError(
        f"The revenue index did not converge in {MAX_ITERATIONS} steps"
    )


def _compute_bfgs_step(
    gradient: np.ndarray,
    totals: np.ndarray,
    history: list[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Compute the BFGS step from past steps and gradient deltas, without forming the Hessian.

    This is the two-loop recursion of Nocedal, "Updating quasi-Newton matrices with limited
    storage", 1980.
    """
    direction, weights = -gradient, []
    for step, gradient_delta in reversed(history):
        weights.append(step @ direction / (step @ gradient_delta))
        direction -= weights[-1] * gradient_delta
    direction /= totals
    for (step, gradient_delta), weight in zip(history, reversed(weights), strict=True):
        direction += (
            weight - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
