"""Query windows that cover date ranges, for re-fetching or backfilling provider feeds.

Windows are generated with ``sequence`` and ``explode`` inside each input
row, so any number of ranges expand in parallel without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_DAYS = 30


def day_windows(ranges: DataFrame, start: str = "start", end: str = "end", days: int = WINDOW_DAYS) -> DataFrame:
    """Consecutive inclusive windows of ``days`` days from ``start`` to ``end``; the last one is clipped.

    Adds ``window_start`` and ``window_end`` (dates) to every input row,
    one output row per window. A range whose end precedes its start, or
    with a NULL bound, gives no window.
    """
    s, e = F.col(start).cast("date"), F.col(end).cast("date")
    starts = F.when(s <= e, F.sequence(s, e, F.make_dt_interval(F.lit(days))))
    out = ranges.withColumn("window_start", F.explode(starts))
    return out.withColumn("window_end", F.least(F.date_add("window_start", days - 1), e))


def month_windows(ranges: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    """Calendar-month windows intersected with each range, including a partial first and last month."""
    s, e = F.col(start).cast("date"), F.col(end).cast("date")
    months = F.when(s <= e, F.sequence(F.trunc(s, "month"), F.trunc(e, "month"), F.expr("INTERVAL 1 MONTH")))
    out = ranges.withColumn("_month", F.explode(months))
    return out.select(*ranges.columns, F.greatest("_month", s).alias("window_start"),
                      F.least(F.last_day("_month"), e).alias("window_end"))
