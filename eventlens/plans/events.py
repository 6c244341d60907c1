"""Jobs that conform the raw feeds into the event table and inspect its inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import rules
from eventlens.functions.dates import acled_date
from eventlens.functions.geo import in_map_box
from eventlens.functions.numbers import coerce_number
from eventlens.functions.text import clean_text as clean_text_expr
from eventlens.operators import conform
from eventlens.plans import duck
from eventlens.sources.sinks import read_stored, store_table
from eventlens.sources.tables import read_table


def acled_conformed(spark: SparkSession, root: str) -> DataFrame:
    return conform.conform_acled(read_table(spark, root, "acled_events"))


def strike_log_conformed(spark: SparkSession, root: str) -> DataFrame:
    return conform.conform_strike_log(read_table(spark, root, "strike_log"))


def gdeltcloud_conformed(spark: SparkSession, root: str) -> DataFrame:
    return conform.conform_gdeltcloud(read_table(spark, root, "gdeltcloud_events"))


def event_table(spark: SparkSession, root: str) -> DataFrame:
    """The event table as a lazy plan over the landed feeds."""
    return conform.build_event_table([
        acled_conformed(spark, root), strike_log_conformed(spark, root), gdeltcloud_conformed(spark, root)])


# ---------------------------------------------------------------- queries

def parse_event_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct ACLED date text with its UTC day (NULL when unparsable) and row count."""
    raw = read_table(spark, root, "acled_events").filter(F.col("event_date").isNotNull())
    return (raw.groupBy(F.col("event_date").alias("event_date_text"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select("event_date_text", acled_date("event_date_text").alias("event_day"), "n_rows"))


def coerce_fatalities(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct fatality text (NULL included) with its numeric reading and row count."""
    raw = read_table(spark, root, "acled_events")
    return (raw.groupBy(F.col("fatalities").alias("fatalities_text"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select("fatalities_text", coerce_number("fatalities_text").alias("value"), "n_rows"))


def tag_feed_region(spark: SparkSession, root: str) -> DataFrame:
    """Region of each feed file, from its name."""
    names = (read_table(spark, root, "acled_events").select(F.col("source_file").alias("file_name"))
             .unionByName(read_table(spark, root, "rss_items").select(F.col("feed").alias("file_name")))
             .filter(F.col("file_name").isNotNull()).distinct())
    stem = conform.file_stem(F.col("file_name"))
    return names.select("file_name", stem.alias("stem"), conform.region_from_stem(stem).alias("region"))


def conform_acled_events(spark: SparkSession, root: str) -> DataFrame:
    """ACLED-style reports mapped onto the common event schema, with parsed dates, coerced fatalities and targets."""
    return acled_conformed(spark, root)


def conform_strike_log(spark: SparkSession, root: str) -> DataFrame:
    """Strike-tracker rows mapped onto the common event schema; every row is an attack-like event in Iran."""
    return strike_log_conformed(spark, root)


def conform_gdeltcloud_events(spark: SparkSession, root: str) -> DataFrame:
    """Provider-coded events mapped onto the common event schema."""
    return gdeltcloud_conformed(spark, root)


def build_event_table(spark: SparkSession, root: str) -> DataFrame:
    """Build the event table, store it partitioned by month (replacing the old one), and read it back."""
    events = event_table(spark, root).withColumn("event_month", F.trunc("event_date", "month"))
    store_table(events, "event_table", partition_by=["event_month"], sort_by=["event_date", "source", "event_id"], scope=root)
    return read_stored(spark, "event_table", scope=root).select(*conform.EVENT_COLUMNS)


def tag_weapon_type(spark: SparkSession, root: str) -> DataFrame:
    """Weapon type of each distinct event text, by the first matching ordered keyword rule."""
    texts = event_table(spark, root).select("text").distinct()
    return texts.select("text", conform.tag_weapon_type(F.col("text")).alias("weapon_type"))


def tag_target_type(spark: SparkSession, root: str) -> DataFrame:
    """Target type of each distinct event text, by the first matching ordered keyword rule."""
    texts = event_table(spark, root).select("text").distinct()
    return texts.select("text", conform.tag_target_type(F.col("text")).alias("target_type"))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct event text normalised for text models (lower case, links and symbols removed)."""
    texts = event_table(spark, root).select("text").distinct()
    return texts.select("text", clean_text_expr(F.col("text")).alias("text_clean"))


def filter_bbox(spark: SparkSession, root: str) -> DataFrame:
    """Events whose coordinates lie inside the regional map box."""
    ev = event_table(spark, root)
    return (ev.filter(in_map_box(F.col("latitude"), F.col("longitude")))
            .select("event_id", "source", "latitude", "longitude"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ACLED_ATTACK = (
    "event_type IN (" + ", ".join(f"'{t}'" for t in conform.ATTACK_EVENT_TYPES) + ") OR sub_event_type IN ("
    + ", ".join(f"'{t}'" for t in conform.ATTACK_SUB_EVENT_TYPES) + ")")

_TARGETS = ("*, ln(1 + greatest(fatalities, 0)) AS target_msi, "
            "CAST(CASE WHEN fatalities > 0 THEN 1 ELSE 0 END AS INTEGER) AS has_fatalities")

_CONFORMED_SELECT = ("event_id, event_date, source, country, region, location, latitude, longitude, actor1, actor2, "
                     "event_type, sub_event_type, civilian_targeting, attack_like_event, fatalities, target_msi, "
                     "has_fatalities, confidence, source_url, text")

def conformed_acled_sql(extra: str = "") -> str:
    """Reference SQL of the conformed ACLED rows; ``extra`` adds raw columns such as ', admin1'."""
    return f"""
SELECT {_CONFORMED_SELECT}{extra} FROM (SELECT {_TARGETS} FROM (
  SELECT event_id_cnty AS event_id, {duck.acled_date('event_date')} AS event_date, 'acled' AS source,
    coalesce(country, '') AS country, {duck.region_from_stem(duck.stem('source_file'))} AS region,
    coalesce(location, '') AS location, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
    coalesce(actor1, '') AS actor1, coalesce(actor2, '') AS actor2, coalesce(event_type, '') AS event_type,
    coalesce(sub_event_type, '') AS sub_event_type, coalesce(civilian_targeting, '') AS civilian_targeting,
    CAST(CASE WHEN {_ACLED_ATTACK} THEN 1 ELSE 0 END AS INTEGER) AS attack_like_event,
    {duck.number('fatalities')} AS fatalities, source_scale AS confidence, source AS source_url,
    concat_ws(' ', coalesce(event_type, ''), coalesce(sub_event_type, ''), coalesce(notes, '')) AS text{extra}
  FROM acled_events) WHERE event_date IS NOT NULL)
"""


CONFORMED_ACLED_SQL = conformed_acled_sql()

_STRIKE_TEXT = "concat_ws(' ', coalesce(Strike_Type, ''), coalesce(Target_Description, ''), coalesce(Escalation_Context, ''))"

CONFORMED_STRIKE_LOG_SQL = f"""
SELECT {_CONFORMED_SELECT} FROM (SELECT {_TARGETS} FROM (
  SELECT Event_ID AS event_id, {duck.tracker_date('Timestamp')} AS event_date, 'iranwarlive' AS source,
    'Iran' AS country, 'iran' AS region, '' AS location, CAST(Latitude AS DOUBLE) AS latitude,
    CAST(Longitude AS DOUBLE) AS longitude, '' AS actor1, '' AS actor2, Strike_Type AS event_type,
    '' AS sub_event_type,
    CASE WHEN {duck.any_term('lower(' + _STRIKE_TEXT + ')', rules.CIVILIAN_TERMS)} THEN '1' ELSE '0' END AS civilian_targeting,
    CAST(1 AS INTEGER) AS attack_like_event, {duck.number('Casualties')} AS fatalities,
    coalesce(Verification_Status, '') AS confidence, Source_URL AS source_url, {_STRIKE_TEXT} AS text
  FROM strike_log) WHERE event_date IS NOT NULL)
"""

_NAMES = "list_transform(actors, lambda x: x.name)"

CONFORMED_GDELTCLOUD_SQL = f"""
SELECT {_CONFORMED_SELECT} FROM (SELECT {_TARGETS} FROM (
  SELECT id AS event_id, {duck.iso_date('event_date')} AS event_date, 'gdeltcloud' AS source,
    geo.country AS country, coalesce(lower(query_country), 'global') AS region, geo.location AS location,
    CAST(geo.latitude AS DOUBLE) AS latitude, CAST(geo.longitude AS DOUBLE) AS longitude,
    coalesce(to_json(actors)::VARCHAR, '') AS actor1, '' AS actor2, category AS event_type,
    subcategory AS sub_event_type,
    CASE WHEN civilian_targeting THEN 'True' WHEN NOT civilian_targeting THEN 'False' ELSE '' END AS civilian_targeting,
    CAST(1 AS INTEGER) AS attack_like_event, coalesce(CASE WHEN isnan(fatalities) THEN NULL ELSE fatalities END, 0.0) AS fatalities,
    CAST(metrics.confidence AS VARCHAR) AS confidence, coalesce(url, primary_story_url) AS source_url,
    concat_ws(' ', coalesce(title, ''), coalesce(summary, ''),
              coalesce(array_to_string(list_filter({_NAMES}, lambda x: x IS NOT NULL), ' '), '')) AS text
  FROM gdeltcloud_events) WHERE event_date IS NOT NULL)
"""

_LOWER_TEXT = "lower(coalesce(text, ''))"

EVENT_TABLE_SQL = f"""
SELECT *, {duck.first_match(_LOWER_TEXT, rules.WEAPON_RULES)} AS weapon_type,
  {duck.first_match(_LOWER_TEXT, rules.TARGET_RULES)} AS target_type
FROM ({CONFORMED_ACLED_SQL} UNION ALL {CONFORMED_STRIKE_LOG_SQL} UNION ALL {CONFORMED_GDELTCLOUD_SQL})
"""


def with_events(sql: str) -> str:
    """Prefix a statement over ``event_table`` with the event table's definition."""
    return f"WITH event_table AS ({EVENT_TABLE_SQL})\n{sql}"


PARSE_EVENT_DATES_SQL = f"""
SELECT event_date AS event_date_text, {duck.acled_date('event_date')} AS event_day, COUNT(*) AS n_rows
FROM acled_events WHERE event_date IS NOT NULL GROUP BY event_date
"""

COERCE_FATALITIES_SQL = f"""
SELECT fatalities AS fatalities_text, {duck.number('fatalities')} AS value, COUNT(*) AS n_rows
FROM acled_events GROUP BY fatalities
"""

TAG_FEED_REGION_SQL = f"""
SELECT file_name, {duck.stem('file_name')} AS stem, {duck.region_from_stem(duck.stem('file_name'))} AS region
FROM (SELECT DISTINCT file_name FROM (SELECT source_file AS file_name FROM acled_events
      UNION ALL SELECT feed FROM rss_items) WHERE file_name IS NOT NULL)
"""

EVENT_COLUMNS_SQL = with_events("SELECT * FROM event_table")

TAG_WEAPON_TYPE_SQL = with_events(
    f"SELECT text, {duck.first_match(_LOWER_TEXT, rules.WEAPON_RULES)} AS weapon_type FROM (SELECT DISTINCT text FROM event_table)")

TAG_TARGET_TYPE_SQL = with_events(
    f"SELECT text, {duck.first_match(_LOWER_TEXT, rules.TARGET_RULES)} AS target_type FROM (SELECT DISTINCT text FROM event_table)")

CLEAN_TEXT_SQL = with_events(
    f"SELECT text, {duck.clean_text('text')} AS text_clean FROM (SELECT DISTINCT text FROM event_table)")

FILTER_BBOX_SQL = with_events("""
SELECT event_id, source, latitude, longitude FROM event_table
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN 12 AND 42 AND longitude BETWEEN 12 AND 76
""")
