"""Jobs that point analysts to what stands out in the events, the news about them and the daily panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import unknown_if_blank
from eventlens.operators import signals
from eventlens.operators.daily import PANEL_MEASURES
from eventlens.operators.history import HISTORY_COLUMNS, daily_history
from eventlens.plans import duck
from eventlens.plans.daily import BUILD_DAILY_PANEL_SQL, RSS_ARTICLES_SQL, daily_panel, rss_articles
from eventlens.plans.events import event_table, with_events
from eventlens.plans.features import TRAILING_HISTORY_SQL, classification_split
from eventlens.plans.feed import DROP_WINDOW_ROWS
from eventlens.session import cut_lineage

SIGNALS = [*[name for name, _ in PANEL_MEASURES], "rss_article_count", "rss_urgency_score"]
CATEGORIES = ["source", "country", "region", "event_type", "sub_event_type", "weapon_type", "target_type", "civilian_targeting"]
NUMBERS = ["latitude", "longitude", *HISTORY_COLUMNS]


def attack_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Map cells whose surroundings hold more attacks in a month than chance would explain."""
    return signals.attack_hotspots(event_table(spark, root))


def match_news_to_attacks(spark: SparkSession, root: str) -> DataFrame:
    """For each day and place with attacks, how many articles and feeds reported them, and when the first did."""
    return signals.match_news(event_table(spark, root), rss_articles(spark, root))


def leading_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each daily signal, and of its sudden drops, with a region's deaths one and two days later."""
    return signals.leading_indicators(cut_lineage(daily_panel(spark, root)), SIGNALS, DROP_WINDOW_ROWS)


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the events to be scored differ from those that the fatality classifier is trained on."""
    events = event_table(spark, root)
    # One row for each region and day; a region may be absent.
    history = daily_history(events).withColumnRenamed("region", "_region").withColumnRenamed("event_date", "_date")
    rows = classification_split(events).join(
        history, F.col("region").eqNullSafe(F.col("_region")) & (F.col("event_date") == F.col("_date")), "left")
    categorical = {c: unknown_if_blank(c) for c in CATEGORIES} | {
        "has_fatalities": F.coalesce(F.col("fatalities") > 0, F.lit(False)).cast("string")}
    numeric = {c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in NUMBERS}
    kept = rows.select("split", *[value.alias(name) for name, value in (categorical | numeric).items()])
    return signals.feature_drift(cut_lineage(kept), {c: F.col(c) for c in categorical}, {c: F.col(c) for c in numeric})


# ---------------------------------------------------------------- reference SQL (DuckDB)

ATTACK_HOTSPOTS_SQL = with_events("""
, cells AS (SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, CAST(round_even(latitude * 10, 0) AS INTEGER) AS y,
    CAST(round_even(longitude * 10, 0) AS INTEGER) AS x, count(DISTINCT (source, event_id)) AS attacks
  FROM event_table WHERE attack_like_event = 1 AND latitude BETWEEN 12 AND 42 AND longitude BETWEEN 12 AND 76 GROUP BY ALL),
months AS (SELECT month, count(*) AS n, avg(attacks) AS m, stddev_pop(attacks) AS s FROM cells GROUP BY month),
near AS (SELECT a.month, a.y, a.x, a.attacks, count(*) AS k, sum(b.attacks) AS t FROM cells a JOIN cells b
  ON a.month = b.month AND b.y BETWEEN a.y - 1 AND a.y + 1 AND b.x BETWEEN a.x - 1 AND a.x + 1 GROUP BY ALL),
scored AS (SELECT *, CASE WHEN k < n AND s > 0 THEN round((t - k * m) / (s * sqrt((n * k - k * k) / (n - 1))), 6) END AS z
  FROM near JOIN months USING (month))
SELECT month, y / 10 AS lat_bin, x / 10 AS lon_bin, attacks, z, coalesce(z >= 1.96, false) AS hotspot FROM scored
""")


def _compared(col: str) -> str:
    return f"trim(regexp_replace(lower({col}), '[{duck.WS_CLASS}]+', ' ', 'g'))"


# The plain search comes first, as a pattern for each pair is slow.
_NAMED = " OR ".join(
    f"CASE WHEN contains({text}, place) THEN regexp_matches(' ' || {text} || ' ', "
    f"'[^\\p{{L}}\\p{{Nd}}]' || regexp_escape(place) || '[^\\p{{L}}\\p{{Nd}}]') ELSE false END" for text in ("title", "summary"))

MATCH_NEWS_TO_ATTACKS_SQL = with_events(f"""
, places AS MATERIALIZED (SELECT event_date, {_compared('location')} AS place, count(DISTINCT (source, event_id)) AS attacks,
    coalesce(bool_or(fatalities > 0), false) AS lethal FROM event_table WHERE attack_like_event = 1 GROUP BY ALL
  HAVING place <> ''),
news AS MATERIALIZED (SELECT link, feed, ts, event_date AS day, {_compared('title')} AS title, {_compared('summary')} AS summary
  FROM ({RSS_ARTICLES_SQL}) WHERE urgency_hits > 0)
SELECT event_date, place, attacks, lethal, count(DISTINCT link) AS articles, count(DISTINCT feed) AS feeds,
  min(ts) AS first_reported
FROM places LEFT JOIN news ON day BETWEEN event_date AND event_date + 2 AND ({_NAMED}) GROUP BY ALL
""")

_PAIRED = "CASE WHEN count(b.deaths) >= 2 AND max(a.{0}) - min(a.{0}) >= 1e-9 AND max(b.deaths) - min(b.deaths) >= 1e-9 " \
          "THEN round(corr(a.{0}, b.deaths), 6) END"

LEADING_INDICATORS_SQL = f"""
WITH panel AS MATERIALIZED ({BUILD_DAILY_PANEL_SQL}),
long AS ({" UNION ALL ".join(
    f"SELECT region, event_date, '{s}' AS signal, coalesce(CAST({s} AS DOUBLE), 0) AS v, "
    f"coalesce(CAST(target_total_fatalities AS DOUBLE), 0) AS deaths FROM panel" for s in SIGNALS)}),
meant AS (SELECT *, avg(v) OVER (PARTITION BY region, signal ORDER BY event_date ROWS 6 PRECEDING) AS mean7 FROM long),
dropped AS (SELECT *, CASE WHEN mean7 > 0 THEN (v - mean7) / mean7 ELSE 0 END AS fall FROM meant)
SELECT a.region, a.signal, CAST(lead_days AS INTEGER) AS lead_days, count(b.deaths) AS pairs,
  {_PAIRED.format('v')} AS correlation, {_PAIRED.format('fall')} AS drop_correlation
FROM (SELECT *, unnest([1, 2]) AS lead_days FROM dropped) a LEFT JOIN dropped b
  ON b.region IS NOT DISTINCT FROM a.region AND b.signal = a.signal AND b.event_date = a.event_date + CAST(lead_days AS INTEGER)
GROUP BY a.region, a.signal, lead_days
"""

_LEVELS = " UNION ALL ".join([
    *[f"SELECT '{c}' AS feature, new, coalesce(nullif(trim({c}), ''), 'unknown') AS v FROM rows" for c in CATEGORIES],
    "SELECT 'has_fatalities', new, CAST(coalesce(fatalities > 0, false) AS VARCHAR) FROM rows"])
_VALUES = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, new, CASE WHEN {c} IS NULL OR isnan({c}) THEN 0 ELSE CAST({c} AS DOUBLE) END AS v FROM rows"
    for c in NUMBERS)

FEATURE_DRIFT_SQL = with_events(f"""
, history AS ({TRAILING_HISTORY_SQL}),
rows AS MATERIALIZED (SELECT e.*, h.* EXCLUDE (region, event_date), e.event_date >= DATE '2026-05-01' AS new
  FROM event_table e LEFT JOIN history h ON h.region IS NOT DISTINCT FROM e.region AND h.event_date = e.event_date
  WHERE attack_like_event = 1 AND year(e.event_date) = 2026),
sizes AS (SELECT nullif(count_if(NOT new), 0) AS old_rows, nullif(count_if(new), 0) AS new_rows FROM rows),
levels AS (SELECT feature, v, count_if(NOT new) AS a, count_if(new) AS b FROM ({_LEVELS}) GROUP BY feature, v),
steps AS (SELECT feature, sum(count_if(NOT new)) OVER w AS a, sum(count_if(new)) OVER w AS b
  FROM ({_VALUES}) GROUP BY feature, v WINDOW w AS (PARTITION BY feature ORDER BY v))
SELECT feature, sum(abs(a / old_rows - b / new_rows)) / 2 AS shift,
  CAST(coalesce(sum(b) FILTER (WHERE a = 0), 0) / any_value(new_rows) AS DOUBLE) + 0 * any_value(old_rows) AS unseen_share
FROM levels, sizes GROUP BY feature
UNION ALL SELECT feature, max(abs(a / old_rows - b / new_rows)), NULL FROM steps, sizes GROUP BY feature
""")
