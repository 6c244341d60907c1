"""Conform unlike provider feeds onto one event schema (one row per reported event).

Each provider gets a small mapping onto the same 20 columns; the event table
is their UNION ALL by name plus weapon and target tags. Nothing is
de-duplicated: an event reported by two providers, or repeated by one,
counts each time. Every step is a narrow projection, so the whole event
table is built in one scan stage per feed with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions import rules
from eventlens.functions.dates import acled_date, iso_date, tracker_date
from eventlens.functions.numbers import coerce_number, zero_if_null
from eventlens.functions.text import blank_if_null, join_parts

CONFORMED_COLUMNS = [
    "event_id", "event_date", "source", "country", "region", "location", "latitude", "longitude",
    "actor1", "actor2", "event_type", "sub_event_type", "civilian_targeting", "attack_like_event",
    "fatalities", "target_msi", "has_fatalities", "confidence", "source_url", "text",
]
EVENT_COLUMNS = CONFORMED_COLUMNS + ["weapon_type", "target_type"]

# ACLED event types and sub-types that count as attack-like (exact case).
ATTACK_EVENT_TYPES = ["Battles", "Explosions/Remote violence", "Violence against civilians"]
ATTACK_SUB_EVENT_TYPES = [
    "Air/drone strike", "Shelling/artillery/missile attack", "Chemical weapon",
    "Remote explosive/landmine/IED", "Armed clash", "Attack",
]


def file_stem(name: Column) -> Column:
    """Lower-case file name without folders and without its last extension."""
    base = F.substring_index(name, "/", -1)
    return F.lower(F.regexp_replace(base, r"\.[^.]*$", ""))


def region_from_stem(stem: Column) -> Column:
    """iran, israel or global from a feed file's stem."""
    return (F.when(stem.contains("iran") | stem.endswith("_ir_daily"), F.lit("iran"))
            .when(stem.contains("israel") | stem.endswith("_is_daily"), F.lit("israel"))
            .otherwise(F.lit("global")))


def add_targets(df: DataFrame) -> DataFrame:
    """Fatality targets: log severity and the lethal flag."""
    return df.withColumns({
        "target_msi": F.log1p(F.greatest(F.col("fatalities"), F.lit(0.0))),
        "has_fatalities": (F.col("fatalities") > 0).cast("int"),
    })


def _finish(df: DataFrame, extra=()) -> DataFrame:
    return add_targets(df).select(*CONFORMED_COLUMNS, *extra)


def conform_acled(raw: DataFrame, extra: list[str] | tuple = ()) -> DataFrame:
    """ACLED-style reports onto the event schema; undated rows are dropped.

    ``extra`` names raw columns carried through unchanged (such as admin1).
    """
    text = join_parts("event_type", "sub_event_type", "notes")
    attack = (F.col("event_type").isin(ATTACK_EVENT_TYPES)
              | F.col("sub_event_type").isin(ATTACK_SUB_EVENT_TYPES))
    df = raw.select(
        F.col("event_id_cnty").alias("event_id"),
        acled_date("event_date").alias("event_date"),
        F.lit("acled").alias("source"),
        blank_if_null("country").alias("country"),
        region_from_stem(file_stem(F.col("source_file"))).alias("region"),
        blank_if_null("location").alias("location"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        blank_if_null("actor1").alias("actor1"),
        blank_if_null("actor2").alias("actor2"),
        blank_if_null("event_type").alias("event_type"),
        blank_if_null("sub_event_type").alias("sub_event_type"),
        blank_if_null("civilian_targeting").alias("civilian_targeting"),
        F.coalesce(attack, F.lit(False)).cast("int").alias("attack_like_event"),
        coerce_number("fatalities").alias("fatalities"),
        F.col("source_scale").alias("confidence"),
        F.col("source").alias("source_url"),
        text.alias("text"),
        *extra,
    ).filter(F.col("event_date").isNotNull())
    return _finish(df, extra)


def conform_strike_log(raw: DataFrame) -> DataFrame:
    """Strike-tracker rows: all attack-like events in Iran."""
    text = join_parts("Strike_Type", "Target_Description", "Escalation_Context")
    df = raw.select(
        F.col("Event_ID").alias("event_id"),
        tracker_date("Timestamp").alias("event_date"),
        F.lit("iranwarlive").alias("source"),
        F.lit("Iran").alias("country"),
        F.lit("iran").alias("region"),
        F.lit("").alias("location"),
        F.col("Latitude").cast("double").alias("latitude"),
        F.col("Longitude").cast("double").alias("longitude"),
        F.lit("").alias("actor1"),
        F.lit("").alias("actor2"),
        F.col("Strike_Type").alias("event_type"),
        F.lit("").alias("sub_event_type"),
        F.when(rules.any_term(F.lower(text), rules.CIVILIAN_TERMS), F.lit("1"))
         .otherwise(F.lit("0")).alias("civilian_targeting"),
        F.lit(1).alias("attack_like_event"),
        coerce_number("Casualties").alias("fatalities"),
        blank_if_null("Verification_Status").alias("confidence"),
        F.col("Source_URL").alias("source_url"),
        text.alias("text"),
    ).filter(F.col("event_date").isNotNull())
    return _finish(df)


def conform_gdeltcloud(raw: DataFrame) -> DataFrame:
    """Provider-coded events; region is the lower-case query country, else global."""
    names = F.col("actors.name")
    text = join_parts("title", "summary", F.array_join(names, " "))
    civ = F.col("civilian_targeting")
    df = raw.select(
        F.col("id").alias("event_id"),
        iso_date("event_date").alias("event_date"),
        F.lit("gdeltcloud").alias("source"),
        F.col("geo.country").alias("country"),
        F.coalesce(F.lower("query_country"), F.lit("global")).alias("region"),
        F.col("geo.location").alias("location"),
        F.col("geo.latitude").cast("double").alias("latitude"),
        F.col("geo.longitude").cast("double").alias("longitude"),
        F.coalesce(F.to_json("actors"), F.lit("")).alias("actor1"),
        F.lit("").alias("actor2"),
        F.col("category").alias("event_type"),
        F.col("subcategory").alias("sub_event_type"),
        F.when(civ, F.lit("True")).when(~civ, F.lit("False")).otherwise(F.lit("")).alias("civilian_targeting"),
        F.lit(1).alias("attack_like_event"),
        zero_if_null("fatalities").alias("fatalities"),
        F.col("metrics.confidence").cast("string").alias("confidence"),
        F.coalesce(F.col("url"), F.col("primary_story_url")).alias("source_url"),
        text.alias("text"),
    ).filter(F.col("event_date").isNotNull())
    return _finish(df)


def tag_weapon_type(text: Column) -> Column:
    return rules.first_match(F.lower(F.coalesce(text, F.lit(""))), rules.WEAPON_RULES)


def tag_target_type(text: Column) -> Column:
    return rules.first_match(F.lower(F.coalesce(text, F.lit(""))), rules.TARGET_RULES)


def build_event_table(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by name of conformed feeds, with weapon and target tags."""
    out = None
    for frame in frames:
        out = frame if out is None else out.unionByName(frame)
    # A column of its own, so that the text is put in lower case once and not for every term.
    out = out.withColumn("_lower", F.lower(F.coalesce("text", F.lit(""))))
    return out.withColumns({
        "weapon_type": rules.first_match(F.col("_lower"), rules.WEAPON_RULES),
        "target_type": rules.first_match(F.col("_lower"), rules.TARGET_RULES),
    }).select(*EVENT_COLUMNS)
