"""Daily load volume checks against a same-weekday baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.operators.weekly import with_weekday_median
from tillhouse.session import checkpoint


def compute_daily_volumes(
    feed: DataFrame, lookback_weeks: int = 4, factor: float = 1.5
) -> DataFrame:
    """Return load volumes per UTC day from the first load to the last, including days with no load.

    ``usual_rows`` is the median for the same weekday over the preceding ``lookback_weeks``; it is
    null until the feed has that much history. ``status`` is ``MISSING`` for zero rows, ``LOW`` or
    ``HIGH`` when more than ``factor`` times below or above that baseline, and otherwise ``OK``.
    """
    load_counts = checkpoint(
        feed.groupBy(utc_date("ingested_at").alias("load_date")).agg(
            F.count_distinct("source_file").alias("file_count"),
            F.count("*").alias("row_count"),
        )
    )
    date_range = load_counts.agg(
        F.sequence(F.min("load_date"), F.max("load_date")).alias("days")
    )
    date_spine = date_range.select(F.posexplode("days").alias("days_run", "load_date"))
    daily_counts = date_spine.join(load_counts, "load_date", "left").fillna(0)

    row_count = F.col("row_count")
    baseline = F.when(F.col("days_run") >= 7 * lookback_weeks, F.col("usual"))
    status = (
        F.when(row_count == 0, "MISSING")
        .when(row_count * factor < baseline, "LOW")
        .when(row_count > baseline * factor, "HIGH")
        .otherwise("OK")
    )
    return with_weekday_median(
        daily_counts, [], "load_date", "row_count", lookback_weeks
    ).select(*load_counts.columns, baseline.alias("usual_rows"), status.alias("status"))
