"""Jobs that watch the feeds: their faults, corrections and overlaps, the days to fetch again, and what may come."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.dates import acled_date, iso_date, tracker_date
from eventlens.functions.numbers import is_number
from eventlens.operators import forecast, periods, reports
from eventlens.plans import duck
from eventlens.plans.daily import daily_panel
from eventlens.plans.events import event_table, with_events
from eventlens.session import cut_lineage, output_path, scope_of
from eventlens.sources.sinks import export_jsonl, read_stored, store_table
from eventlens.sources.tables import read_table, table_path
from eventlens.streaming.current import follow_reports, read_current

FORECAST_START = "2026-05-01"


def feed_rules() -> dict[str, dict[str, Column]]:
    """What counts as a fault in each raw feed: rows that get no date, count as no deaths, or have no position."""
    placed = F.col("geo.latitude"), F.col("geo.longitude")
    return {
        "acled_events": {
            "undated": acled_date("event_date").isNull(), "no_fatalities": ~is_number("fatalities"),
            "unplaced": reports.missing(F.col("latitude")) | reports.missing(F.col("longitude"))},
        "strike_log": {
            "undated": tracker_date("Timestamp").isNull(), "no_fatalities": ~is_number("Casualties"),
            "unplaced": reports.missing(F.col("Latitude")) | reports.missing(F.col("Longitude"))},
        "gdeltcloud_events": {
            "undated": iso_date("event_date").isNull(), "no_fatalities": reports.missing(F.col("fatalities")),
            "unplaced": reports.missing(placed[0]) | reports.missing(placed[1])},
    }


def audit_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Faults of each raw event feed by kind, with the rows that can't be dated stored in the table ``quarantine``.

    Undated rows never reach the event table. In quarantine each keeps its
    feed and all its fields, so that it can be repaired and landed again.
    """
    found, aside = None, None
    for feed, rules in feed_rules().items():
        raw = read_table(spark, root, feed)
        problems, undated = reports.feed_problems(raw, feed, rules), reports.quarantined(raw, feed, rules["undated"])
        found = problems if found is None else found.unionByName(problems)
        aside = undated if aside is None else aside.unionByName(undated)
    store_table(aside, "quarantine", partition_by=["feed"], scope=root)
    return found


def current_reports(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every conflict report, after taking in the landed reports as a stream.

    Each run follows the feed from its start into a new folder, so that
    replaced input gives new results. A standing deployment calls
    ``follow_reports`` with folders that it keeps.
    """
    run = output_path(spark, "streams", scope_of(root), f"current_reports-{uuid.uuid4().hex}")
    # A stream takes a plain path for a folder; as a pattern it may also be a single file.
    source = table_path(root, "acled_events").removesuffix("t") + "[t]"
    follow_reports(spark, source, f"{run}/states", f"{run}/checkpoint").awaitTermination()
    return read_current(spark, f"{run}/states")


def corroborate_reports(spark: SparkSession, root: str) -> DataFrame:
    """Days and cells with attacks, the sources that report them and the range of their death tolls."""
    return reports.corroborate(event_table(spark, root))


def forecast_alert_level(spark: SparkSession, root: str) -> DataFrame:
    """Forecast alert levels from May 2026 on, also written as JSON records for the dashboard."""
    forecasts = forecast.forecast_levels(cut_lineage(daily_panel(spark, root)), FORECAST_START)
    store_table(forecasts, "alert_forecast", scope=root)
    stored = read_stored(spark, "alert_forecast", scope=root)
    export_jsonl(stored.select(F.col("event_date").alias("date"), "region", "predicted_level", "confidence"),
                 "alert_forecast", scope=root)
    return stored


def query_windows(spark: SparkSession, root: str) -> DataFrame:
    """The calendar-month query windows that re-fetch each source's reported span, per source and region.

    Raises an error if the 30-day windows of ``backfill_windows`` would not cover the same days.
    """
    spans = cut_lineage(event_table(spark, root).groupBy("source", "region").agg(
        F.min("event_date").alias("start"), F.max("event_date").alias("end")))
    days = (F.datediff("window_end", "window_start") + 1).cast("int")
    months = periods.month_windows(spans).withColumn("days", days)

    def covered(windows: DataFrame, name: str) -> DataFrame:
        return windows.groupBy("source", "region").agg(F.struct(
            F.min("window_start"), F.max("window_end"), F.sum(days)).alias(name))

    both = covered(months, "by_month").join(covered(periods.day_windows(spans), "by_days"), ["source", "region"], "full")
    if both.filter(~F.col("by_month").eqNullSafe(F.col("by_days"))).head(1):
        raise ValueError("monthly and 30-day windows cover different days")
    return months.select("source", "region", "window_start", "window_end", "days")


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _faults_sql(feed: str, undated: str, no_fatalities: str, latitude: str, longitude: str) -> str:
    absent = " OR ".join(f"{c} IS NULL OR isnan({c})" for c in (latitude, longitude))
    counts = {"undated": f"count_if({undated} IS NULL)", "no_fatalities": f"count_if({no_fatalities})",
              "unplaced": f"count_if({absent})",
              "repeated": f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {feed}))"}
    return " UNION ALL ".join(
        f"SELECT '{feed}' AS feed, '{name}' AS problem, CAST({count} AS BIGINT) AS affected, "
        f"CASE WHEN count(*) > 0 THEN ({count}) / count(*) ELSE 0.0 END AS share FROM {feed}" for name, count in counts.items())


def _no_number(col: str) -> str:
    return f"NOT coalesce(regexp_matches(trim({col}), '{duck.DECIMAL_RE}'), false)"


AUDIT_FEEDS_SQL = " UNION ALL ".join([
    _faults_sql("acled_events", duck.acled_date("event_date"), _no_number("fatalities"), "latitude", "longitude"),
    _faults_sql("strike_log", duck.tracker_date('"Timestamp"'), _no_number("Casualties"), "Latitude", "Longitude"),
    _faults_sql("gdeltcloud_events", duck.iso_date("event_date"), "fatalities IS NULL OR isnan(fatalities)",
                "geo.latitude", "geo.longitude")])

CURRENT_REPORTS_SQL = f"""
SELECT event_id_cnty, first(edited ORDER BY coalesce(edited, -1) DESC, deaths DESC) AS last_edit,
  first(deaths ORDER BY coalesce(edited, -1) DESC, deaths DESC) AS fatalities,
  min(deaths) AS lowest_fatalities, max(deaths) AS highest_fatalities, count(*) AS received
FROM (SELECT event_id_cnty, {duck.number('fatalities')} AS deaths,
        CASE WHEN regexp_full_match(trim("timestamp"), '[0-9]+') THEN TRY_CAST(trim("timestamp") AS BIGINT) END AS edited
      FROM acled_events) GROUP BY event_id_cnty
"""

CORROBORATE_REPORTS_SQL = with_events("""
SELECT event_date, lat_bin, lon_bin, list(source ORDER BY source) AS sources, CAST(sum(reports) AS BIGINT) AS reports,
  min(toll) AS lowest_toll, max(toll) AS highest_toll, count(*) >= 2 AS corroborated
FROM (SELECT event_date, lat_bin, lon_bin, source, count(*) AS reports, sum(deaths) AS toll
      FROM (SELECT event_date, round_even(latitude * 10, 0) / 10 AS lat_bin, round_even(longitude * 10, 0) / 10 AS lon_bin,
              source, event_id, max(fatalities) AS deaths
            FROM event_table WHERE attack_like_event = 1 AND NOT isnan(latitude) AND NOT isnan(longitude)
            GROUP BY ALL)
      GROUP BY ALL)
GROUP BY event_date, lat_bin, lon_bin
""")

QUERY_WINDOWS_SQL = with_events("""
SELECT source, region, min(day) AS window_start, max(day) AS window_end, CAST(count(*) AS INTEGER) AS days
FROM (SELECT source, region, CAST(unnest(generate_series(CAST(min(event_date) AS TIMESTAMP),
        CAST(max(event_date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM event_table GROUP BY source, region)
GROUP BY source, region, date_trunc('month', day)
""")
