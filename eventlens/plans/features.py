"""Jobs that derive per-event model features and the modelling table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import rules
from eventlens.operators import conform, features, history, keys
from eventlens.operators.embed import EMBEDDING_COLUMNS
from eventlens.plans import duck
from eventlens.plans.events import event_table, with_events
from eventlens.sources.sinks import read_stored, store_table

HISTORICAL_END = "2025-12-31"
CLASSIFICATION_YEAR = ("2026-01-01", "2027-01-01")
CLASSIFICATION_CUTOFF = "2026-05-01"
REGRESSION_CUTOFF = "2026-01-01"

# Columns of the per-event modelling table, in order.
MODEL_TABLE_COLUMNS = [
    "row_key", "event_id", "event_date", "source", "country", "region", "location", "latitude", "longitude",
    "actor1", "actor2", "actor_pair", "event_type", "sub_event_type", "weapon_type", "target_type",
    "civilian_targeting", "attack_like_event", "fatalities", "target_msi", "has_fatalities",
    "fatality_positive", "confidence", "source_url", "text", "text_clean", "year", "month", "day_of_week",
    *history.HISTORY_COLUMNS, "days_since_last_attack", "attacker_category", *features.ACTOR_FLAG_COLUMNS,
    *features.SEVERITY_COLUMNS, "split_recommended",
]

# Identity and target columns that lead every model view.
VIEW_ID_COLUMNS = ["row_key", "event_id", "event_date", "target_msi", "fatalities", "split_recommended"]

# Structured features of the first model view.
STRUCTURED_FEATURES = [
    "source", "country", "region", "latitude", "longitude", "actor1", "actor2", "actor_pair", "event_type",
    "sub_event_type", "weapon_type", "target_type", "civilian_targeting", "attack_like_event", "year", "month",
    "day_of_week", *history.HISTORY_COLUMNS, "days_since_last_attack", "attacker_category",
    *features.ACTOR_FLAG_COLUMNS,
]
SCORE_FEATURES = STRUCTURED_FEATURES + features.SEVERITY_COLUMNS
MODEL_VIEWS = {
    "structured": STRUCTURED_FEATURES,
    "scores": SCORE_FEATURES,
    "text": SCORE_FEATURES + ["text_clean"],
}


def keyed_events(spark: SparkSession, root: str) -> DataFrame:
    """Event table rows with a deterministic ``row_key``."""
    return keys.with_row_key(event_table(spark, root)).drop("copy_number")


def event_features(spark: SparkSession, root: str) -> DataFrame:
    """The modelling rows without what other events tell about them."""
    rows = features.prepare_event_rows(keyed_events(spark, root))
    rows = features.add_actor_features(rows)
    rows = features.add_severity_scores(rows)
    return features.add_calendar(rows)


def with_history(rows: DataFrame) -> DataFrame:
    """``rows`` of ``event_features`` with their region's trailing history and the recommended split."""
    return history.add_history(rows).withColumn("split_recommended", F.when(
        F.col("event_date") <= F.lit(HISTORICAL_END).cast("date"), F.lit("train_historical"))
        .otherwise(F.lit("test_2026")))


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    """The per-event modelling rows as a lazy plan, with missing coordinates still NULL for the fits to impute."""
    return with_history(event_features(spark, root)).select(*MODEL_TABLE_COLUMNS)


def model_table(spark: SparkSession, root: str) -> DataFrame:
    """The published modelling table as a lazy plan, with missing coordinates as 0."""
    return model_rows(spark, root).na.fill(0.0, ["latitude", "longitude"])


def attack_rows(table: DataFrame) -> DataFrame:
    return table.filter(F.col("attack_like_event") == 1)


def model_view(table: DataFrame, view: str) -> DataFrame:
    """Attack-like rows with the identity columns and one view's features."""
    return attack_rows(table).select(*VIEW_ID_COLUMNS, *MODEL_VIEWS[view])


def classification_split(df: DataFrame) -> DataFrame:
    """Attack-like rows of 2026 with ``split`` train (before May) or test."""
    start, end = CLASSIFICATION_YEAR
    year = df.filter((F.col("attack_like_event") == 1) & (F.col("event_date") >= F.lit(start).cast("date"))
                     & (F.col("event_date") < F.lit(end).cast("date")))
    return year.withColumn("split", F.when(F.col("event_date") < F.lit(CLASSIFICATION_CUTOFF).cast("date"),
                                           F.lit("train")).otherwise(F.lit("test")))


def regression_split(df: DataFrame) -> DataFrame:
    """Attack-like rows with ``split`` train (before 2026) or test."""
    rows = df.filter(F.col("attack_like_event") == 1)
    return rows.withColumn("split", F.when(F.col("event_date") < F.lit(REGRESSION_CUTOFF).cast("date"),
                                           F.lit("train")).otherwise(F.lit("test")))


# ---------------------------------------------------------------- queries

def tag_attacker_category(spark: SparkSession, root: str) -> DataFrame:
    """Likely attacker category (state, proxy or militia) from actor and event text."""
    ev = event_table(spark, root)
    return ev.select("event_id", "source",
                     features.attacker_category(features.attacker_text(ev)).alias("attacker_category"))


def actor_features(spark: SparkSession, root: str) -> DataFrame:
    """Actor pair text and attacker-mention flags per event."""
    ev = features.add_actor_features(event_table(spark, root))
    return ev.select("event_id", "source", "actor_pair", *features.ACTOR_FLAG_COLUMNS)


def severity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Weapon flags and lookup severity scores per event."""
    pairs = event_table(spark, root).select("weapon_type", "target_type").distinct()
    return features.add_severity_scores(pairs).select("weapon_type", "target_type", *features.SEVERITY_COLUMNS)


def trailing_history(spark: SparkSession, root: str) -> DataFrame:
    """Attacks and fatalities in the 7 and 30 days before each event's day, per region."""
    return history.daily_history(event_table(spark, root))


def days_since_last_attack(spark: SparkSession, root: str) -> DataFrame:
    """Days since the previous attack-like row of the same region (0 within a day, 999 if none)."""
    rows = history.add_history(keyed_events(spark, root))
    return rows.select("region", "event_date", "event_id", "source", "days_since_last_attack")


def build_model_features(spark: SparkSession, root: str) -> DataFrame:
    """Build the modelling table, store it partitioned by year, and read it back."""
    store_table(model_table(spark, root), "model_features", partition_by=["year"], sort_by=["event_date", "row_key"], scope=root)
    return read_stored(spark, "model_features", scope=root).select(*MODEL_TABLE_COLUMNS)


def stored_model_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored modelling table, built first when it is not there yet."""
    try:
        return read_stored(spark, "model_features", scope=root).select(*MODEL_TABLE_COLUMNS)
    except Exception:
        return build_model_features(spark, root)


def model_views(spark: SparkSession, root: str) -> DataFrame:
    """Store the structured, scores and text views; return the text view (the widest)."""
    table = build_model_features(spark, root)
    for view in MODEL_VIEWS:
        store_table(model_view(table, view), f"model_view_{view}", scope=root)
    return read_stored(spark, "model_view_text", scope=root)


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """The features of each profile in the text view with its text embeddings, and the role of each.

    Only the schema decides, so the embeddings are not computed: their
    columns stand empty.
    """
    view = model_view(model_table(spark, root), "text").drop("row_key")
    table = view.withColumns({c: F.lit(None).cast("double") for c in EMBEDDING_COLUMNS})
    rows = [(p, name, role) for p in features.FEATURE_PROFILES for name, role in features.profile_features(table, p)]
    return spark.createDataFrame(rows, "profile string, feature string, role string")


def split_temporal(spark: SparkSession, root: str) -> DataFrame:
    """Rows and positives per task and split of the time-based train/test cut."""
    ev = event_table(spark, root).withColumn("_pos", (F.col("fatalities") > 0).cast("int"))
    cls = classification_split(ev).withColumn("task", F.lit("classification"))
    reg = regression_split(ev).withColumn("task", F.lit("regression"))
    both = cls.unionByName(reg)
    return both.groupBy("task", "split").agg(F.count(F.lit(1)).alias("rows"),
                                              F.sum("_pos").cast("bigint").alias("positives"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_COMBINED = duck.lower_join("actor1", "actor2", "text", "event_type", "sub_event_type")

TAG_ATTACKER_CATEGORY_SQL = with_events(
    f"SELECT event_id, source, {duck.first_match(_COMBINED, rules.ATTACKER_RULES)} AS attacker_category FROM event_table")


def _flag_sql(terms, words) -> str:
    cond = duck.any_term("c", terms)
    if words:
        alt = "|".join(w.replace(".", "\\.") for w in words)
        cond = f"({cond} OR regexp_matches(c, '\\b({alt})\\b'))"
    return f"CAST({cond} AS INTEGER)"


_PAIR = ("substr(lower(coalesce(actor1, 'unknown')), 1, 80) || ' -> ' || "
         "substr(lower(coalesce(actor2, 'unknown')), 1, 80)")

ACTOR_FEATURES_SQL = with_events(f"""
SELECT event_id, source, {_PAIR} AS actor_pair,
  {', '.join(f'{_flag_sql(t, w)} AS {n}' for n, t, w in features.ATTACKER_FLAGS)}
FROM (SELECT *, {_COMBINED} AS c FROM event_table)""")


def _case(col: str, table: dict[str, float]) -> str:
    arms = " ".join(f"WHEN '{k}' THEN {v}" for k, v in table.items())
    return f"CAST(CASE {col} {arms} ELSE 0.0 END AS DOUBLE)"


SEVERITY_SCORES_SQL = with_events(f"""
SELECT weapon_type, target_type,
  {', '.join(f"CAST(weapon_type = '{v}' AS INTEGER) AS {n}" for n, v in features.WEAPON_FLAGS)},
  {_case('weapon_type', features.WEAPON_LETHALITY)} AS weapon_lethality_score,
  {_case('target_type', features.TARGET_LETHALITY)} AS target_lethality_score,
  {_case('weapon_type', features.WEAPON_LETHALITY)} * {_case('target_type', features.TARGET_LETHALITY)}
    AS military_severity_score
FROM (SELECT DISTINCT weapon_type, target_type FROM event_table)""")

TRAILING_HISTORY_SQL = with_events("""
, days AS (SELECT region, event_date, count(*) FILTER (WHERE attack_like_event = 1) AS attacks,
                  sum(coalesce(fatalities, 0.0)) AS fat FROM event_table GROUP BY region, event_date)
SELECT d.region, d.event_date,
  CAST(coalesce(sum(p.attacks) FILTER (WHERE p.event_date >= d.event_date - 7), 0) AS BIGINT) AS past_attacks_7d,
  CAST(coalesce(sum(p.attacks), 0) AS BIGINT) AS past_attacks_30d,
  coalesce(sum(p.fat) FILTER (WHERE p.event_date >= d.event_date - 7), 0.0) AS past_fatalities_7d,
  coalesce(sum(p.fat), 0.0) AS past_fatalities_30d
FROM days d LEFT JOIN days p
  ON p.region = d.region AND p.event_date >= d.event_date - 30 AND p.event_date <= d.event_date - 1
GROUP BY d.region, d.event_date""")

_KEYED_EVENTS = keys.row_key_sql("event_table", conform.EVENT_COLUMNS,
                                 ["latitude", "longitude", "fatalities", "target_msi"])

DAYS_SINCE_LAST_ATTACK_SQL = with_events(f"""
SELECT region, event_date, event_id, source,
  CAST(coalesce(date_diff('day', last_attack, event_date), 999) AS INTEGER) AS days_since_last_attack
FROM (SELECT *, max(CASE WHEN attack_like_event = 1 THEN event_date END) OVER (
        PARTITION BY region ORDER BY event_date, event_id, row_key
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_attack
      FROM ({_KEYED_EVENTS}))""")

SPLIT_TEMPORAL_SQL = with_events("""
SELECT task, split, count(*) AS rows, CAST(sum(CAST(fatalities > 0 AS INTEGER)) AS BIGINT) AS positives FROM (
  SELECT 'classification' AS task, CASE WHEN event_date < DATE '2026-05-01' THEN 'train' ELSE 'test' END AS split,
         fatalities FROM event_table
  WHERE attack_like_event = 1 AND event_date >= DATE '2026-01-01' AND event_date < DATE '2027-01-01'
  UNION ALL
  SELECT 'regression', CASE WHEN event_date < DATE '2026-01-01' THEN 'train' ELSE 'test' END, fatalities
  FROM event_table WHERE attack_like_event = 1)
GROUP BY task, split""")
