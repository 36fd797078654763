"""Day-of-week baselines for time series of daily counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_weekday_median(
    daily_counts: DataFrame,
    keys: Sequence[str],
    date_col: str,
    count_col: str,
    weeks: int,
) -> DataFrame:
    """Add ``usual``: a key's median ``count_col`` on the same weekday of the preceding ``weeks``.

    ``daily_counts`` has at most one row per key and date, which bounds the window size. Missing
    dates count as 0.
    """
    weekday_window = Window.partitionBy(*keys, F.weekday(date_col)).orderBy(
        F.unix_date(date_col)
    )
    prior_counts = F.collect_list(count_col).over(
        weekday_window.rangeBetween(-7 * weeks, -7)
    )
    middle_values = [
        F.zeroifnull(F.get("busiest_first", i)) for i in ((weeks - 1) // 2, weeks // 2)
    ]
    with_history = daily_counts.withColumn(
        "busiest_first", F.sort_array(prior_counts, asc=False)
    )
    return with_history.select(
        *daily_counts.columns, (sum(middle_values) / 2).alias("usual")
    )
