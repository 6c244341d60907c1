"""Access to landed feed tables: one Parquet table per feed under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw provider feeds, as landed before any conforming.
FEED_TABLES = [
    "acled_events", "gdelt_events", "gdeltcloud_events", "gdeltcloud_daily", "strike_log",
    "airspace_updates", "live_feed_items", "incident_reports", "map_strikes", "map_targets",
    "casualty_days", "rss_items",
]

# The feeds that the event table, and with it every model, is built from.
EVENT_FEEDS = ["acled_events", "strike_log", "gdeltcloud_events"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))
