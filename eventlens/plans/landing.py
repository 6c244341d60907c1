"""Landing the raw feed tables under safe column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import periods
from eventlens.plans.events import EVENT_COLUMNS_SQL, event_table
from eventlens.session import output_path, scope_of
from eventlens.sources import landing
from eventlens.sources.tables import FEED_TABLES, read_table


def sanitize_column_names(spark: SparkSession, root: str) -> DataFrame:
    """Land every feed table as ``landed/<lower-case stem>`` with cleaned column names.

    Each landing replaces the earlier copy of that table. Returns one row
    per (table, column position) with the original and the cleaned name.
    """
    tables = {name: read_table(spark, root, name) for name in FEED_TABLES}
    landing.land_tables(tables, output_path(spark, "landed", scope_of(root)))
    return landing.column_report(spark, {landing.table_name_for(n): df for n, df in tables.items()})


# Reference SQL (DuckDB) of the column report over the landed feed tables. It states the cleaning rule;
# the suffixing of repeated names is checked separately, as none of the feeds repeats a cleaned name.
COLUMN_NAMES_SQL = f"""
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name AS original,
  coalesce(nullif(lower(trim(regexp_replace(column_name, '[^0-9A-Za-z_]+', '_', 'g'), '_')), ''), 'column')
    AS clean_name
FROM information_schema.columns
WHERE table_name IN ({", ".join(f"'{t}'" for t in FEED_TABLES)})
"""


def backfill_windows(spark: SparkSession, root: str) -> DataFrame:
    """The 30-day query windows that re-fetch each source's reported span, per source and region.

    The span runs from the first to the last event day of that source and
    region in the event table; windows are consecutive and the last one is
    clipped to the span's end.
    """
    spans = event_table(spark, root).groupBy("source", "region").agg(
        F.min("event_date").alias("start"), F.max("event_date").alias("end"))
    out = periods.day_windows(spans, days=periods.WINDOW_DAYS)
    return out.select("source", "region", "window_start", "window_end")


BACKFILL_WINDOWS_SQL = f"""
SELECT source, region, CAST(ws AS DATE) AS window_start,
  least(CAST(ws + INTERVAL {periods.WINDOW_DAYS - 1} DAY AS DATE), "end") AS window_end
FROM (SELECT source, region, min(event_date) AS start, max(event_date) AS "end" FROM ({EVENT_COLUMNS_SQL}) GROUP BY 1, 2),
  LATERAL (SELECT unnest(generate_series(CAST(start AS TIMESTAMP), CAST("end" AS TIMESTAMP),
                                         INTERVAL {periods.WINDOW_DAYS} DAY)) AS ws)
"""
