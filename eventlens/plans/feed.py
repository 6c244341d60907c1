"""Jobs that publish the ranked event feed, its indicators, and the feed's text helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions import rules
from eventlens.functions.jsonish import distinct_names, first_source_url, keywords_from_tags
from eventlens.functions.numbers import first_digits
from eventlens.operators import feed, features
from eventlens.operators.places import add_place, known_places
from eventlens.plans import duck
from eventlens.plans.daily import BUILD_DAILY_PANEL_SQL, daily_panel
from eventlens.plans.events import event_table, with_events
from eventlens.sources.sinks import export_json_array, export_map_page, read_stored, store_table
from eventlens.sources.tables import read_table

DROP_WINDOW_ROWS = 7
DROP_ANOMALY = -0.3
DEFAULT_CONFIDENCE = 0.6
# Threat levels: above the first bound CRITICAL, above the second CAUTION, else NOMINAL.
THREAT_CRITICAL, THREAT_CAUTION = 0.86, 0.72


def details(spark: SparkSession, root: str) -> DataFrame:
    return feed.incident_details(read_table(spark, root, "incident_reports"))


def places(spark: SparkSession, root: str) -> DataFrame:
    """Known places of the region, from the located reports of the two event feeds that name theirs."""
    columns = ["location", "country", "latitude", "longitude"]
    return known_places(read_table(spark, root, "acled_events").select(*columns)
                        .unionByName(read_table(spark, root, "gdeltcloud_events")
                                     .select(*[F.col(f"geo.{c}").alias(c) for c in columns])))


def feed_records(spark: SparkSession, root: str) -> DataFrame:
    """All feed records of the four sources, in feed source order."""
    d, known = details(spark, root), places(spark, root)
    return feed.union_feed([
        feed.map_strike_records(read_table(spark, root, "map_strikes"), d, known),
        feed.map_target_records(read_table(spark, root, "map_targets"), d, known),
        feed.strike_log_records(read_table(spark, root, "strike_log"), known),
        feed.provider_records(read_table(spark, root, "gdeltcloud_events"), known),
    ])


def top_feed(spark: SparkSession, root: str) -> DataFrame:
    return feed.top_records(feed_records(spark, root))


# ---------------------------------------------------------------- queries

def enrich_from_details(spark: SparkSession, root: str) -> DataFrame:
    """Each map record with its linked incident's summary, verified flag, sources and tags."""
    d = details(spark, root)
    maps = (read_table(spark, root, "map_strikes").select(F.lit("strikes").alias("map"), "id", "sourceeventid")
            .unionByName(read_table(spark, root, "map_targets")
                         .select(F.lit("targets").alias("map"), "id", "sourceeventid")))
    joined = feed.with_details(maps, d)
    return joined.select("map", F.col("id").alias("map_id"), "sourceeventid", "matched", "detail_summary",
                         "verified", "sources", "tags")


def feed_map_strikes(spark: SparkSession, root: str) -> DataFrame:
    """In-period map strikes as feed records placed at their target."""
    return feed.map_strike_records(read_table(spark, root, "map_strikes"), details(spark, root),
                                   places(spark, root)).select(*feed.FEED_COLUMNS)


def feed_map_targets(spark: SparkSession, root: str) -> DataFrame:
    """Struck, destroyed or damaged map targets as feed records."""
    return feed.map_target_records(read_table(spark, root, "map_targets"), details(spark, root),
                                   places(spark, root)).select(*feed.FEED_COLUMNS)


def feed_strike_log(spark: SparkSession, root: str) -> DataFrame:
    """Strike-tracker rows as feed records with fatalities, confidence, severity, place, country and actors."""
    return feed.strike_log_records(read_table(spark, root, "strike_log"), places(spark, root)).select(
        *feed.FEED_COLUMNS, *feed.NESTED_COLUMNS)


def feed_gdeltcloud(spark: SparkSession, root: str) -> DataFrame:
    """Provider-coded events of the period as feed records."""
    return feed.provider_records(read_table(spark, root, "gdeltcloud_events"), places(spark, root)).select(
        *feed.FEED_COLUMNS)


def export_event_feed(spark: SparkSession, root: str) -> DataFrame:
    """Rank the feed, store the top records, write them as one JSON array and a map page, and read them back."""
    top = top_feed(spark, root)
    store_table(top, "event_feed", scope=root)
    stored = read_stored(spark, "event_feed", scope=root)
    export_json_array(stored.select("rank", *feed.FEED_COLUMNS, *feed.NESTED_COLUMNS), "event_feed.json",
                      "rank", feed.FEED_SIZE, scope=root)
    export_map_page(stored, "event_feed_map.html", "rank", feed.FEED_SIZE, scope=root)
    return stored.select("rank", "id", "date", "severity", "fatalities", "confidence", "source")


def grade_severity(spark: SparkSession, root: str) -> DataFrame:
    """Feed severity grade for each distinct (fatalities, confidence) pair."""
    ev = read_table(spark, root, "gdeltcloud_events")
    pairs = ev.select(feed.provider_fatalities(F.col("fatalities")).alias("fatalities"),
                      feed.provider_confidence(F.col("metrics.confidence"), F.col("has_fatalities"))
                      .alias("confidence")).distinct()
    return pairs.withColumn("severity", feed.grade_severity(F.col("fatalities"), F.col("confidence")))


def feed_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline indicators of the published feed."""
    return feed.feed_indicators(top_feed(spark, root))


def drop_index(spark: SparkSession, root: str) -> DataFrame:
    """Per region, in date order: the day's media mentions against the mean of its last 7 rows."""
    panel = daily_panel(spark, root).select("region", "event_date",
                                            F.coalesce(F.col("gdelt_mentions").cast("double"), F.lit(0.0))
                                            .alias("value"))
    # The panel holds one row per (region, day), so each region's window covers its days only.
    w = Window.partitionBy("region").orderBy("event_date").rowsBetween(-(DROP_WINDOW_ROWS - 1), 0)
    out = panel.withColumn("mean7", F.avg("value").over(w))
    idx = F.when(F.col("mean7") > 0, (F.col("value") - F.col("mean7")) / F.col("mean7")).otherwise(F.lit(0.0))
    return out.withColumn("drop_index", idx).withColumn("anomaly", F.col("drop_index") < DROP_ANOMALY)


def latest_threat_level(spark: SparkSession, root: str) -> DataFrame:
    """Threat level per region from the latest model confidence."""
    ev = features.add_severity_scores(event_table(spark, root))
    days = ev.groupBy("region", "event_date").agg(
        F.avg(F.col("military_severity_score") / 12.0).alias("confidence"))
    latest = days.groupBy("region").agg(F.max_by(F.struct("event_date", "confidence"), "event_date").alias("_l"))
    conf = F.coalesce(F.col("_l.confidence"), F.lit(DEFAULT_CONFIDENCE))
    level = (F.when(conf > THREAT_CRITICAL, F.lit("CRITICAL")).when(conf > THREAT_CAUTION, F.lit("CAUTION"))
             .otherwise(F.lit("NOMINAL")))
    return latest.select("region", F.col("_l.event_date").alias("event_date"), conf.alias("confidence"),
                         level.alias("level"))


def extract_casualties(spark: SparkSession, root: str) -> DataFrame:
    """Casualty count of each distinct casualty text, as its first run of digits."""
    log = read_table(spark, root, "strike_log")
    return (log.groupBy(F.col("Casualties").alias("casualties_text")).agg(F.count(F.lit(1)).alias("n_rows"))
            .select("casualties_text", first_digits(F.col("casualties_text")).alias("casualties"), "n_rows"))


def score_verification(spark: SparkSession, root: str) -> DataFrame:
    """Confidence score of strike reports from their verification wording."""
    pairs = read_table(spark, root, "strike_log").select(
        F.col("Verification_Status").alias("verification_status"), F.col("Verified_By").alias("verified_by")).distinct()
    return pairs.withColumn("confidence", feed.verification_confidence(F.col("verification_status"),
                                                                       F.col("verified_by")))


def tag_event_kind(spark: SparkSession, root: str) -> DataFrame:
    """Feed event type from type, category and label words."""
    triples = read_table(spark, root, "map_strikes").select("type", "category", "label").distinct()
    return triples.withColumn("kind", feed.event_kind(F.col("type"), F.col("category"), F.col("label")))


def placed_strikes(spark: SparkSession, root: str) -> DataFrame:
    log = read_table(spark, root, "strike_log")
    rows = log.select(F.col("Event_ID").alias("id"), "Latitude", "Longitude",
                      F.concat_ws(" ", "Target_Description", "Escalation_Context").alias("text"))
    return add_place(rows, places(spark, root), "Latitude", "Longitude", "text")


def infer_country(spark: SparkSession, root: str) -> DataFrame:
    """Country of each strike report: that of the known place it names or lies nearest to, else 'Unknown'."""
    return placed_strikes(spark, root).select(
        "id", "Latitude", "Longitude", "text", F.coalesce("known_country", F.lit(feed.NO_PLACE)).alias("country"))


def infer_location(spark: SparkSession, root: str) -> DataFrame:
    """Place of each strike report: the known place it names or lies nearest to, else 'Unknown'."""
    return placed_strikes(spark, root).select(
        "id", "Latitude", "Longitude", "text", F.coalesce("known_place", F.lit(feed.NO_PLACE)).alias("location"))


def extract_actors(spark: SparkSession, root: str) -> DataFrame:
    """Up to three distinct actor names per provider event."""
    ev = read_table(spark, root, "gdeltcloud_events")
    return ev.select("id", distinct_names(F.transform(F.col("actors"), lambda a: a["name"])).alias("actors_list"))


def build_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Feed keywords from incident tags."""
    tags = read_table(spark, root, "incident_reports").select("tags").distinct()
    return tags.withColumn("keywords", keywords_from_tags(F.col("tags")))


def extract_source_url(spark: SparkSession, root: str) -> DataFrame:
    """First web link among each incident's listed sources."""
    src = read_table(spark, root, "incident_reports").select("sources").filter(F.col("sources").isNotNull()).distinct()
    return src.withColumn("source_url", first_source_url(F.col("sources")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _kind_sql(*cols: str) -> str:
    text = "lower(concat_ws(' ', " + ", ".join(cols) + "))"
    return duck.first_match(text, rules.EVENT_KIND_RULES, default="GROUND")


_VERIFY_TEXT = "lower(concat_ws(' ', coalesce(Verification_Status, ''), coalesce(Verified_By, '')))"
_VERIFY = ("CAST(CASE " + " ".join(f"WHEN {duck.any_term(_VERIFY_TEXT, terms)} THEN {score}"
                                   for score, terms in rules.VERIFICATION_RULES)
           + f" ELSE {rules.VERIFICATION_DEFAULT} END AS DOUBLE)")

EXTRACT_CASUALTIES_SQL = f"""
SELECT Casualties AS casualties_text, {duck.first_digits('Casualties')} AS casualties, count(*) AS n_rows
FROM strike_log GROUP BY Casualties"""

SCORE_VERIFICATION_SQL = f"""
SELECT Verification_Status AS verification_status, Verified_By AS verified_by, {_VERIFY} AS confidence
FROM (SELECT DISTINCT Verification_Status, Verified_By FROM strike_log)"""

TAG_EVENT_KIND_SQL = f"""
SELECT type, category, label, {_kind_sql('type', 'category', 'label')} AS kind
FROM (SELECT DISTINCT type, category, label FROM map_strikes)"""

_PROVIDER_FAT = "CAST(round_even(coalesce(CASE WHEN isnan(fatalities) THEN NULL ELSE fatalities END, 0.0), 0) AS BIGINT)"
_PROVIDER_CONF_RAW = "greatest(least(coalesce(metrics.confidence, 0.0) / 100.0, 1.0), 0.0)"
_PROVIDER_CONF = (f"CASE WHEN {_PROVIDER_CONF_RAW} = 0 THEN CASE WHEN coalesce(has_fatalities, false) THEN 0.62 "
                  f"ELSE 0.45 END ELSE {_PROVIDER_CONF_RAW} END")


def _grade_sql(f: str, c: str) -> str:
    return (f"CASE WHEN {f} >= 25 OR {c} >= 0.9 THEN 'CRITICAL' WHEN {f} >= 5 OR {c} >= 0.75 THEN 'HIGH' "
            f"WHEN {f} > 0 OR {c} >= 0.55 THEN 'MEDIUM' ELSE 'LOW' END")


GRADE_SEVERITY_SQL = f"""
SELECT fatalities, confidence, {_grade_sql('fatalities', 'confidence')} AS severity FROM (
  SELECT DISTINCT {_PROVIDER_FAT} AS fatalities, {_PROVIDER_CONF} AS confidence FROM gdeltcloud_events)"""

_IN_BOX = "{lat} IS NOT NULL AND {lon} IS NOT NULL AND {lat} BETWEEN 12 AND 42 AND {lon} BETWEEN 12 AND 76"

# The columns of the provider's feed records that follow from its own fields alone.
PROVIDER_RECORDS_SQL = f"""
SELECT id, event_date AS date, '00:00Z' AS time, {_kind_sql('subcategory', 'category', 'summary')} AS type,
  {_grade_sql('f', 'c')} AS severity, round_even(geo.latitude, 5) AS lat, round_even(geo.longitude, 5) AS lon,
  f AS fatalities, CAST(0 AS BIGINT) AS injured, round_even(c, 3) AS confidence, 'GDELT' AS source
FROM (SELECT *, {_PROVIDER_FAT} AS f, {_PROVIDER_CONF} AS c FROM gdeltcloud_events
      WHERE event_date BETWEEN '2026-01-01' AND '2026-12-31'
        AND {_IN_BOX.format(lat='geo.latitude', lon='geo.longitude')})"""

_DETAILS = """
details AS (SELECT id AS detail_id, d.detail_summary, d.verified, d.sources, d.tags FROM (
  SELECT id, arg_max({'detail_summary': coalesce(nullif(summary, ''), fullcontent),
                      'verified': coalesce(verified, false), 'sources': sources, 'tags': tags}, file_row_number) AS d
  FROM read_parquet('{root}/incident_reports.parquet', file_row_number = true)
  WHERE timestamp BETWEEN '2026-01-01' AND '2026-12-31' GROUP BY id))"""


def enrich_from_details_sql(root: str) -> str:
    return "WITH " + _DETAILS.replace("{root}", root) + """
SELECT m.map, m.id AS map_id, m.sourceeventid, d.detail_id IS NOT NULL AS matched, d.detail_summary,
  coalesce(d.verified, false) AS verified, d.sources, d.tags
FROM (SELECT 'strikes' AS map, id, sourceeventid FROM map_strikes
      UNION ALL SELECT 'targets', id, sourceeventid FROM map_targets) m
LEFT JOIN details d ON m.sourceeventid = d.detail_id"""


DROP_INDEX_SQL_TEMPLATE = """
SELECT region, event_date, value, mean7,
  CASE WHEN mean7 > 0 THEN (value - mean7) / mean7 ELSE 0.0 END AS drop_index,
  CASE WHEN mean7 > 0 THEN (value - mean7) / mean7 ELSE 0.0 END < -0.3 AS anomaly
FROM (SELECT region, event_date, value, avg(value) OVER (PARTITION BY region ORDER BY event_date
        ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean7
      FROM (SELECT region, event_date, coalesce(CAST(gdelt_mentions AS DOUBLE), 0.0) AS value FROM ({panel})))"""

DROP_INDEX_SQL = DROP_INDEX_SQL_TEMPLATE.replace("{panel}", BUILD_DAILY_PANEL_SQL)

LATEST_THREAT_LEVEL_SQL = with_events("""
, days AS (SELECT region, event_date,
    avg({features_case_w} * {features_case_t} / 12.0) AS confidence FROM event_table GROUP BY region, event_date),
latest AS (SELECT region, arg_max(event_date, event_date) AS event_date, arg_max(confidence, event_date) AS confidence
           FROM days GROUP BY region)
SELECT region, event_date, coalesce(confidence, 0.6) AS confidence,
  CASE WHEN coalesce(confidence, 0.6) > 0.86 THEN 'CRITICAL' WHEN coalesce(confidence, 0.6) > 0.72 THEN 'CAUTION'
       ELSE 'NOMINAL' END AS level FROM latest""".replace(
    "{features_case_w}", "CAST(CASE weapon_type " + " ".join(
        f"WHEN '{k}' THEN {v}" for k, v in features.WEAPON_LETHALITY.items()) + " ELSE 0.0 END AS DOUBLE)").replace(
    "{features_case_t}", "CAST(CASE target_type " + " ".join(
        f"WHEN '{k}' THEN {v}" for k, v in features.TARGET_LETHALITY.items()) + " ELSE 0.0 END AS DOUBLE)"))

EXTRACT_ACTORS_SQL = """
SELECT id, list_slice(list_filter(names, lambda x, i: list_position(names, x) = i), 1, 3) AS actors_list FROM (
  SELECT id, list_filter(coalesce(list_transform(actors, lambda a: a.name), []), lambda n: n IS NOT NULL AND n <> '')
    AS names FROM gdeltcloud_events)"""

BUILD_KEYWORDS_SQL = """
SELECT tags, list_slice(list_filter(words, lambda x, i: list_position(words, x) = i), 1, 5) AS keywords FROM (
  SELECT tags, list_transform(list_filter(
           coalesce(CASE WHEN json_valid(tags) AND left(trim(tags), 1) = '[' THEN from_json(tags, '["VARCHAR"]') END, []),
           lambda x: x IS NOT NULL AND x <> ''), lambda x: lower(replace(x, '_', ' '))) AS words
  FROM (SELECT DISTINCT tags FROM incident_reports))"""
