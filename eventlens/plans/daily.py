"""Jobs that reduce each feed to daily totals and merge them into the day x region panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import rules
from eventlens.operators import conform, daily, grid
from eventlens.plans import duck
from eventlens.plans.events import CONFORMED_ACLED_SQL, conformed_acled_sql
from eventlens.sources.rss import ingest_rss
from eventlens.sources.sinks import export_csv, export_jsonl, read_stored, store_table
from eventlens.sources.tables import read_table

PERIOD_START = "2025-12-01"
PERIOD_END = "2026-05-31"


def rss_articles(spark: SparkSession, root: str) -> DataFrame:
    return ingest_rss(read_table(spark, root, "rss_items"), PERIOD_START, PERIOD_END)


def media_grid(spark: SparkSession, root: str) -> DataFrame:
    return grid.gdelt_grid(read_table(spark, root, "gdelt_events"), PERIOD_START, PERIOD_END)


def daily_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    def t(name: str) -> DataFrame:
        return read_table(spark, root, name)

    return {
        "acled": daily.acled_daily(conform.conform_acled(t("acled_events"))),
        "gdelt": daily.gdelt_daily(media_grid(spark, root)),
        "gdeltcloud_summary": daily.gdeltcloud_summary_daily(t("gdeltcloud_daily")),
        "gdeltcloud_events": daily.gdeltcloud_events_daily(t("gdeltcloud_events")),
        "strikes": daily.strikes_daily(t("strike_log")),
        "airspace": daily.airspace_daily(t("airspace_updates")),
        "live_feed": daily.live_feed_daily(t("live_feed_items")),
        "incidents": daily.incidents_daily(t("incident_reports")),
        "casualties": daily.casualties_daily(t("casualty_days")),
    }


def daily_panel(spark: SparkSession, root: str) -> DataFrame:
    """The panel as a lazy plan."""
    return daily.build_daily_panel(daily_sources(spark, root), daily.rss_daily(rss_articles(spark, root)))


# ---------------------------------------------------------------- queries

def ingest_rss_items(spark: SparkSession, root: str) -> DataFrame:
    """Dated, urgency-scored articles of the period, also written as JSON lines per feed."""
    articles = rss_articles(spark, root)
    store_table(articles, "rss_articles", scope=root)
    stored = read_stored(spark, "rss_articles", scope=root)
    export_jsonl(stored, "rss_articles", partition_by=["feed"], scope=root)
    return stored.select("link", "feed", "ts", "event_date", "title", "summary", "urgency_hits")


def acled_daily(spark: SparkSession, root: str) -> DataFrame:
    """ACLED fatalities and distinct events per day and region."""
    return daily.acled_daily(conform.conform_acled(read_table(spark, root, "acled_events")))


def gdelt_grid(spark: SparkSession, root: str) -> DataFrame:
    """Media-coded events of the period by day, country, admin1 code and 0.1-degree cell."""
    return media_grid(spark, root)


def gdelt_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily media volume and tone per region, from the media grid."""
    return daily.gdelt_daily(media_grid(spark, root)).select(
        "event_date", "region", "gdelt_event_count", "gdelt_mentions", "gdelt_sources", "gdelt_articles",
        "avg_tone", "material_conflict_events", "high_conflict_events")


def gdeltcloud_summary_daily(spark: SparkSession, root: str) -> DataFrame:
    """The provider's daily summary measures per day and region."""
    return daily.gdeltcloud_summary_daily(read_table(spark, root, "gdeltcloud_daily"))


def gdeltcloud_events_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily provider event counts with lethal and civilian-targeting events per region."""
    return daily.gdeltcloud_events_daily(read_table(spark, root, "gdeltcloud_events"))


def strikes_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily strike count and casualties from the strike tracker."""
    return daily.strikes_daily(read_table(spark, root, "strike_log"))


def airspace_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily airspace updates and the restrictive ones per country region."""
    return daily.airspace_daily(read_table(spark, root, "airspace_updates"))


def live_feed_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily item counts of the ground and diplomacy live feeds."""
    return daily.live_feed_daily(read_table(spark, root, "live_feed_items"))


def incidents_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily tracker incidents with severe, military and verified counts (latest copy of each id)."""
    return daily.incidents_daily(read_table(spark, root, "incident_reports"))


def rss_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily article count and mean urgency per news feed."""
    return daily.rss_daily(rss_articles(spark, root))


def casualties_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily deaths from cumulative casualty tallies (differences clipped at 0)."""
    return daily.casualties_daily(read_table(spark, root, "casualty_days"))


def build_daily_panel(spark: SparkSession, root: str) -> DataFrame:
    """Build the panel, store it sorted by date and region, export it as CSV, and read it back."""
    panel = daily_panel(spark, root).orderBy("event_date", "region")
    store_table(panel, "daily_panel", scope=root)
    stored = read_stored(spark, "daily_panel", scope=root)
    export_csv(stored, "daily_panel", sort_by=["event_date", "region"], scope=root)
    return stored


def acled_grid(spark: SparkSession, root: str) -> DataFrame:
    """ACLED fatalities and distinct events per day, admin1 and 0.1-degree cell."""
    conformed = conform.conform_acled(read_table(spark, root, "acled_events"), extra=["admin1"])
    return grid.acled_grid(conformed)


def join_media_grid(spark: SparkSession, root: str) -> DataFrame:
    """ACLED grid cells with the media measures of the same day and cell attached."""
    return grid.join_media_grid(acled_grid(spark, root), media_grid(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RSS_TEXT = "lower(concat(coalesce(title, ''), ' ', coalesce(summary, '')))"
_URGENCY = " + ".join(f"CAST(contains({_RSS_TEXT}, '{t}') AS INTEGER)" for t in rules.URGENCY_TERMS)

RSS_ARTICLES_SQL = f"""
SELECT link, feed, ts, CAST(ts AS DATE) AS event_date, title, summary, CAST({_URGENCY} AS INTEGER) AS urgency_hits
FROM (SELECT *, COALESCE({duck.news_ts('published')}, {duck.news_ts('updated')}) AS ts FROM rss_items)
WHERE ts IS NOT NULL AND CAST(ts AS DATE) BETWEEN DATE '{PERIOD_START}' AND DATE '{PERIOD_END}'
"""

INGEST_RSS_ITEMS_SQL = RSS_ARTICLES_SQL

ACLED_DAILY_SQL = f"""
SELECT event_date, region, SUM(fatalities) AS total_fatalities, COUNT(DISTINCT event_id) AS event_count
FROM ({CONFORMED_ACLED_SQL}) GROUP BY 1, 2
"""

_GRID_CELL = "CAST(round(CAST({c} AS DECIMAL(18, 6)), 1) AS DOUBLE)"

GDELT_GRID_SQL = f"""
SELECT CAST(strptime(CAST(SQLDATE AS VARCHAR), '%Y%m%d') AS DATE) AS event_date,
  ActionGeo_CountryCode AS country_code, ActionGeo_ADM1Code AS admin1_code,
  {_GRID_CELL.format(c='ActionGeo_Lat')} AS lat_bin, {_GRID_CELL.format(c='ActionGeo_Long')} AS lon_bin,
  COUNT(*) AS gdelt_event_count, CAST(SUM(NumMentions) AS BIGINT) AS gdelt_mentions,
  CAST(SUM(NumSources) AS BIGINT) AS gdelt_sources, CAST(SUM(NumArticles) AS BIGINT) AS gdelt_articles,
  AVG(AvgTone) AS avg_tone, AVG(GoldsteinScale) AS avg_goldstein,
  COUNT(*) FILTER (WHERE QuadClass = 4) AS material_conflict_events,
  COUNT(*) FILTER (WHERE EventRootCode IN ('18', '19', '20')) AS high_conflict_events
FROM gdelt_events
WHERE _PARTITIONTIME >= TIMESTAMPTZ '{PERIOD_START} 00:00:00+00'
  AND _PARTITIONTIME < TIMESTAMPTZ '{PERIOD_END} 00:00:00+00' + INTERVAL 1 DAY
GROUP BY 1, 2, 3, 4, 5
"""

GDELT_DAILY_SQL = f"""
SELECT event_date, CASE WHEN country_code = 'IR' THEN 'iran' WHEN country_code = 'IS' THEN 'israel' ELSE 'global' END AS region,
  CAST(SUM(gdelt_event_count) AS BIGINT) AS gdelt_event_count, CAST(SUM(gdelt_mentions) AS BIGINT) AS gdelt_mentions,
  CAST(SUM(gdelt_sources) AS BIGINT) AS gdelt_sources, CAST(SUM(gdelt_articles) AS BIGINT) AS gdelt_articles,
  AVG(coalesce(avg_tone, 0)) AS avg_tone,
  CAST(SUM(material_conflict_events) AS BIGINT) AS material_conflict_events,
  CAST(SUM(high_conflict_events) AS BIGINT) AS high_conflict_events
FROM ({GDELT_GRID_SQL}) GROUP BY 1, 2
"""

_Z = "coalesce(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, 0.0)"

GDELTCLOUD_SUMMARY_DAILY_SQL = f"""
SELECT event_date, region,
  {", ".join(f"SUM({c}) AS gdeltcloud_{c}" for c in daily.SUMMARY_SUMS)},
  {", ".join(f"AVG({c}) AS gdeltcloud_{c}" for c in daily.SUMMARY_MEANS)},
  MAX(country_count) AS gdeltcloud_country_count
FROM (SELECT {duck.iso_date('key')} AS event_date, coalesce(lower(query_country), 'iran') AS region,
        {", ".join(_Z.format(c=c) + f" AS {c}" for c in daily.SUMMARY_SUMS + daily.SUMMARY_MEANS + ['country_count'])}
      FROM gdeltcloud_daily) WHERE event_date IS NOT NULL GROUP BY 1, 2
"""

GDELTCLOUD_EVENTS_DAILY_SQL = f"""
SELECT event_date, region, COUNT(DISTINCT id) AS gdeltcloud_events,
  CAST(coalesce(SUM(CAST(has_fatalities AS BIGINT)), 0) AS BIGINT) AS gdeltcloud_fatal_events,
  CAST(coalesce(SUM(CAST(civilian_targeting AS BIGINT)), 0) AS BIGINT) AS gdeltcloud_civilian_events,
  CAST(coalesce(SUM(article_count), 0) AS BIGINT) AS gdeltcloud_articles
FROM (SELECT {duck.iso_date('event_date')} AS event_date, coalesce(lower(query_country), 'iran') AS region, id,
        has_fatalities, civilian_targeting, metrics.article_count AS article_count FROM gdeltcloud_events)
WHERE event_date IS NOT NULL GROUP BY 1, 2
"""

STRIKES_DAILY_SQL = f"""
SELECT event_date, 'iran' AS region, COUNT(DISTINCT Event_ID) AS strike_events, SUM(c) AS strike_casualties,
  SUM(c) / COUNT(*) AS strike_mortality_rate
FROM (SELECT {duck.tracker_date('Timestamp')} AS event_date, Event_ID, {duck.number('Casualties')} AS c FROM strike_log)
WHERE event_date IS NOT NULL GROUP BY 1
"""

_ISO_OR_SPACE = "CAST(COALESCE({z}, try_strptime(trim({c}), '%Y-%m-%d %H:%M:%S')) AS DATE)"

AIRSPACE_DAILY_SQL = f"""
SELECT event_date, region, COUNT(*) AS airspace_updates, COUNT(*) FILTER (WHERE r) AS airspace_restrictions
FROM (SELECT {_ISO_OR_SPACE.format(z=duck.zoned('Timestamp'), c='Timestamp')} AS event_date,
        coalesce(lower(Country), 'global') AS region,
        coalesce({duck.any_term('lower(Status)', rules.RESTRICTION_TERMS)}, false) AS r FROM airspace_updates)
WHERE event_date IS NOT NULL GROUP BY 1, 2
"""

LIVE_FEED_DAILY_SQL = f"""
SELECT event_date, 'iran' AS region, COUNT(*) FILTER (WHERE feed = 'ground') AS ground_event_count,
  COUNT(*) FILTER (WHERE feed = 'diplomacy') AS diplomacy_event_count
FROM (SELECT {_ISO_OR_SPACE.format(z=duck.zoned('timestamp'), c='timestamp')} AS event_date, feed FROM live_feed_items)
WHERE event_date IS NOT NULL GROUP BY 1
"""

INCIDENTS_DAILY_SQL = f"""
SELECT event_date, 'global' AS region, COUNT(DISTINCT id) AS incident_events,
  COUNT(*) FILTER (WHERE lower(severity) IN ('high', 'critical')) AS incident_high_severity,
  COUNT(*) FILTER (WHERE {duck.any_term('lower(type)', ['military', 'strike', 'attack'])}) AS incident_military,
  COUNT(*) FILTER (WHERE verified) AS incident_verified
FROM (SELECT CAST({duck.zoned('timestamp')} AS DATE) AS event_date, * FROM incident_reports)
WHERE event_date IS NOT NULL GROUP BY 1
"""

RSS_DAILY_SQL = f"""
SELECT feed, event_date, 'global' AS region, COUNT(*) AS rss_article_count, AVG(urgency_hits) AS rss_urgency_score
FROM ({RSS_ARTICLES_SQL}) GROUP BY 1, 2
"""

_TOTAL = " + ".join(f"coalesce(CAST({c} AS DOUBLE), 0.0)" for c in [
    "casualties.us.kia", "casualties.israel.kia", "casualties.israel.civilians",
    "casualties.iran.killed", "casualties.lebanon.killed"])

CASUALTIES_DAILY_SQL = f"""
SELECT event_date, 'global' AS region,
  CASE WHEN prev IS NULL THEN total ELSE greatest(total - prev, 0.0) END AS conflict_deaths, escalation
FROM (SELECT event_date, total, escalation, lag(total) OVER (ORDER BY event_date) AS prev
      FROM (SELECT {duck.iso_date('day')} AS event_date, {_TOTAL} AS total, CAST(escalation AS DOUBLE) AS escalation
            FROM casualty_days) WHERE event_date IS NOT NULL)
"""

_PANEL_SOURCES = {
    "acled": ACLED_DAILY_SQL, "gdelt": GDELT_DAILY_SQL, "gdeltcloud_summary": GDELTCLOUD_SUMMARY_DAILY_SQL,
    "gdeltcloud_events": GDELTCLOUD_EVENTS_DAILY_SQL, "strikes": STRIKES_DAILY_SQL, "airspace": AIRSPACE_DAILY_SQL,
    "live_feed": LIVE_FEED_DAILY_SQL, "incidents": INCIDENTS_DAILY_SQL, "casualties": CASUALTIES_DAILY_SQL,
}
_MEASURES = [m for m, _ in daily.PANEL_MEASURES]
_KEYS_UNION = " UNION ".join(f"SELECT event_date, region FROM ({sql})" for sql in _PANEL_SOURCES.values())
_JOINS = "\n".join(f"LEFT JOIN ({sql}) s_{name} USING (event_date, region)" for name, sql in _PANEL_SOURCES.items())
_MEASURE_SELECT = ", ".join(f"coalesce(CAST(s_{src}.{m} AS DOUBLE), 0.0) AS {m}" for m, src in daily.PANEL_MEASURES)

BUILD_DAILY_PANEL_SQL = f"""
SELECT *, CAST(CASE WHEN target_total_fatalities <= 0 THEN 0 WHEN target_total_fatalities <= 10 THEN 1 ELSE 2 END AS INTEGER)
  AS target_alert_level
FROM (SELECT *, CASE WHEN total_fatalities = 0 THEN target_gdeltcloud_fatalities ELSE total_fatalities END AS target_total_fatalities
FROM (SELECT k.event_date, k.region, {_MEASURE_SELECT},
  coalesce(CAST(r.rss_article_count AS DOUBLE), 0.0) AS rss_article_count, coalesce(r.rss_urgency_score, 0.0) AS rss_urgency_score,
  coalesce(CAST(s_gdeltcloud_summary.gdeltcloud_fatalities AS DOUBLE), 0.0) AS target_gdeltcloud_fatalities
FROM (SELECT DISTINCT * FROM ({_KEYS_UNION}) WHERE event_date IS NOT NULL) k
{_JOINS.replace("USING (event_date, region)", "ON k.event_date = s_X.event_date AND k.region = s_X.region")}
LEFT JOIN (SELECT event_date, SUM(rss_article_count) AS rss_article_count, SUM(rss_urgency_score) AS rss_urgency_score
           FROM ({RSS_DAILY_SQL}) GROUP BY 1) r ON k.event_date = r.event_date))
"""
for _name in _PANEL_SOURCES:
    BUILD_DAILY_PANEL_SQL = BUILD_DAILY_PANEL_SQL.replace(
        f"s_{_name} ON k.event_date = s_X.event_date AND k.region = s_X.region",
        f"s_{_name} ON k.event_date = s_{_name}.event_date AND k.region = s_{_name}.region", 1)

ACLED_GRID_SQL = f"""
SELECT event_date, admin1, round_even(latitude * 10, 0) / 10 AS lat_bin, round_even(longitude * 10, 0) / 10 AS lon_bin,
  SUM(fatalities) AS fatalities, COUNT(DISTINCT event_id) AS events
FROM ({conformed_acled_sql(", admin1")}) GROUP BY 1, 2, 3, 4
"""

JOIN_MEDIA_GRID_SQL = f"""
SELECT a.event_date, a.admin1, a.lat_bin, a.lon_bin, a.fatalities, a.events, g.admin1_code AS gdelt_admin1_code,
  coalesce(g.gdelt_event_count, 0) AS gdelt_event_count, CAST(coalesce(g.gdelt_mentions, 0) AS BIGINT) AS gdelt_mentions,
  CAST(coalesce(g.gdelt_articles, 0) AS BIGINT) AS gdelt_articles, coalesce(g.avg_tone, 0.0) AS avg_tone,
  coalesce(g.material_conflict_events, 0) AS material_conflict_events
FROM ({ACLED_GRID_SQL}) a LEFT JOIN ({GDELT_GRID_SQL}) g
  ON a.event_date IS NOT DISTINCT FROM g.event_date AND a.lat_bin IS NOT DISTINCT FROM g.lat_bin
 AND a.lon_bin IS NOT DISTINCT FROM g.lon_bin
"""
