"""Daily totals per (event_date, region) for each feed, and the merged daily panel.

Every source is reduced to at most one row per day and region by a
``groupBy`` whose partial aggregation runs before the shuffle, so a region
that holds most rows costs no more than any other. The panel then stacks
those small daily tables and folds them with one more ``groupBy`` instead
of a chain of full outer joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import rules
from eventlens.functions.dates import ISO_ZONED, SPACE_UTC, iso_date, parse_date, tracker_date
from eventlens.functions.numbers import coerce_number, zero_if_null
from eventlens.operators.joins import join_bounded

KEYS = ["event_date", "region"]

# Panel measures: name and the daily table that supplies it.
PANEL_MEASURES = [
    ("total_fatalities", "acled"), ("event_count", "acled"),
    ("gdelt_mentions", "gdelt"), ("gdelt_articles", "gdelt"), ("avg_tone", "gdelt"),
    ("material_conflict_events", "gdelt"), ("high_conflict_events", "gdelt"),
    ("gdeltcloud_fatalities", "gdeltcloud_summary"), ("gdeltcloud_events", "gdeltcloud_events"),
    ("strike_events", "strikes"), ("strike_casualties", "strikes"),
    ("airspace_restrictions", "airspace"),
    ("ground_event_count", "live_feed"), ("diplomacy_event_count", "live_feed"),
    ("incident_events", "incidents"), ("conflict_deaths", "casualties"),
]


def acled_daily(conformed: DataFrame) -> DataFrame:
    """Fatalities (repeats included) and distinct events per day and region."""
    return conformed.groupBy(*KEYS).agg(
        F.sum("fatalities").alias("total_fatalities"),
        F.count_distinct("event_id").alias("event_count"))


def gdelt_daily(grid: DataFrame) -> DataFrame:
    """Media volume and tone per day and region; tone is an unweighted mean of cell means."""
    region = (F.when(F.col("country_code") == "IR", F.lit("iran"))
              .when(F.col("country_code") == "IS", F.lit("israel")).otherwise(F.lit("global")))
    sums = ["gdelt_event_count", "gdelt_mentions", "gdelt_sources", "gdelt_articles",
            "material_conflict_events", "high_conflict_events"]
    return (grid.withColumn("region", region).groupBy(*KEYS).agg(
        *[F.sum(c).alias(c) for c in sums[:4]],
        F.avg(F.coalesce(F.col("avg_tone"), F.lit(0.0))).alias("avg_tone"),
        *[F.sum(c).alias(c) for c in sums[4:]]))


SUMMARY_SUMS = ["event_count", "conflict_event_count", "fatality_event_count", "fatalities", "article_count"]
SUMMARY_MEANS = ["fatality_event_rate", "avg_goldstein_severity", "avg_goldstein_scale", "avg_confidence"]


def gdeltcloud_summary_daily(raw: DataFrame) -> DataFrame:
    """Provider daily summaries: sums, means (zeros included) and the largest country count."""
    df = raw.select(
        iso_date("key").alias("event_date"),
        F.coalesce(F.lower("query_country"), F.lit("iran")).alias("region"),
        *[zero_if_null(c).alias(c) for c in SUMMARY_SUMS + SUMMARY_MEANS + ["country_count"]],
    ).filter(F.col("event_date").isNotNull())
    return df.groupBy(*KEYS).agg(
        *[F.sum(c).alias(f"gdeltcloud_{c}") for c in SUMMARY_SUMS],
        *[F.avg(c).alias(f"gdeltcloud_{c}") for c in SUMMARY_MEANS],
        F.max("country_count").alias("gdeltcloud_country_count"))


def gdeltcloud_events_daily(raw: DataFrame) -> DataFrame:
    df = raw.select(
        iso_date("event_date").alias("event_date"),
        F.coalesce(F.lower("query_country"), F.lit("iran")).alias("region"),
        "id", "has_fatalities", "civilian_targeting",
        F.col("metrics.article_count").alias("article_count"),
    ).filter(F.col("event_date").isNotNull())
    return df.groupBy(*KEYS).agg(
        F.count_distinct("id").alias("gdeltcloud_events"),
        F.coalesce(F.sum(F.col("has_fatalities").cast("bigint")), F.lit(0)).cast("bigint").alias("gdeltcloud_fatal_events"),
        F.coalesce(F.sum(F.col("civilian_targeting").cast("bigint")), F.lit(0)).cast("bigint").alias("gdeltcloud_civilian_events"),
        F.coalesce(F.sum("article_count"), F.lit(0)).cast("bigint").alias("gdeltcloud_articles"))


def strikes_daily(raw: DataFrame) -> DataFrame:
    df = raw.select(tracker_date("Timestamp").alias("event_date"), F.lit("iran").alias("region"),
                    "Event_ID", coerce_number("Casualties").alias("casualties")
                    ).filter(F.col("event_date").isNotNull())
    return (df.groupBy(*KEYS).agg(
        F.count_distinct("Event_ID").alias("strike_events"),
        F.sum("casualties").alias("strike_casualties"),
        F.count(F.lit(1)).alias("_rows"))
        .withColumn("strike_mortality_rate", F.col("strike_casualties") / F.col("_rows")).drop("_rows"))


def airspace_daily(raw: DataFrame) -> DataFrame:
    status = F.lower(F.col("Status"))
    df = raw.select(parse_date("Timestamp", [ISO_ZONED, SPACE_UTC]).alias("event_date"),
                    F.coalesce(F.lower("Country"), F.lit("global")).alias("region"),
                    F.coalesce(rules.any_term(status, rules.RESTRICTION_TERMS), F.lit(False)).alias("restrictive")
                    ).filter(F.col("event_date").isNotNull())
    return df.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("airspace_updates"),
                                 F.count_if("restrictive").alias("airspace_restrictions"))


def live_feed_daily(raw: DataFrame) -> DataFrame:
    df = raw.select(parse_date("timestamp", [ISO_ZONED, SPACE_UTC]).alias("event_date"),
                    F.lit("iran").alias("region"), "feed").filter(F.col("event_date").isNotNull())
    return df.groupBy(*KEYS).agg(F.count_if(F.col("feed") == "ground").alias("ground_event_count"),
                                 F.count_if(F.col("feed") == "diplomacy").alias("diplomacy_event_count"))


def incidents_daily(raw: DataFrame) -> DataFrame:
    df = raw.select(parse_date("timestamp", [ISO_ZONED]).alias("event_date"), F.lit("global").alias("region"),
                    "id", F.lower("severity").alias("sev"), F.lower("type").alias("kind"), "verified"
                    ).filter(F.col("event_date").isNotNull())
    return df.groupBy(*KEYS).agg(
        F.count_distinct("id").alias("incident_events"),
        F.count_if(F.col("sev").isin("high", "critical")).alias("incident_high_severity"),
        F.count_if(rules.any_term(F.col("kind"), ["military", "strike", "attack"])).alias("incident_military"),
        F.count_if(F.col("verified")).alias("incident_verified"))


def casualties_daily(raw: DataFrame) -> DataFrame:
    """Daily deaths from cumulative tallies: the rise over the previous present day, never negative.

    The input holds one row per calendar day, so the ordered window below
    runs over a table whose size is bounded by the number of days.
    """
    counters = ["casualties.us.kia", "casualties.israel.kia", "casualties.israel.civilians",
                "casualties.iran.killed", "casualties.lebanon.killed"]
    total = reduce(lambda a, b: a + b, [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in counters])
    df = raw.select(iso_date("day").alias("event_date"), total.alias("total"),
                    F.col("escalation").cast("double").alias("escalation")).filter(F.col("event_date").isNotNull())
    prev = F.lag("total", 1).over(Window.orderBy("event_date"))
    return df.select("event_date", F.lit("global").alias("region"),
                     F.when(prev.isNull(), F.col("total")).otherwise(F.greatest(F.col("total") - prev, F.lit(0.0)))
                     .alias("conflict_deaths"), "escalation")


def rss_daily(articles: DataFrame) -> DataFrame:
    return articles.groupBy("feed", "event_date").agg(
        F.count(F.lit(1)).alias("rss_article_count"),
        F.avg("urgency_hits").alias("rss_urgency_score")).withColumn("region", F.lit("global")).select(
        "feed", "event_date", "region", "rss_article_count", "rss_urgency_score")


def alert_level(total: F.Column) -> F.Column:
    """0 at or below 0 fatalities, 1 up to 10, 2 above 10."""
    return F.when(total <= 0, 0).when(total <= 10, 1).otherwise(2).cast("int")


def build_daily_panel(sources: dict[str, DataFrame], rss: DataFrame | None) -> DataFrame:
    """One row per (event_date, region) found in any source, every measure present, zero-filled.

    ``sources`` maps a source name of ``PANEL_MEASURES`` to its daily table;
    absent sources contribute zeros. News totals are summed over feeds per
    date and attached to every region of that date.
    """
    names = [m for m, _ in PANEL_MEASURES]
    stacked = None
    for source, df in sources.items():
        if df is None:
            continue
        own = {m for m, s in PANEL_MEASURES if s == source}
        part = df.select(F.col("event_date"), F.col("region"),
                         *[(F.col(m).cast("double") if m in own else F.lit(None).cast("double")).alias(m)
                           for m in names])
        stacked = part if stacked is None else stacked.unionByName(part)
    panel = (stacked.filter(F.col("event_date").isNotNull())
             .groupBy(*KEYS).agg(*[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in names]))
    if rss is not None:
        per_day = rss.groupBy("event_date").agg(
            F.sum("rss_article_count").cast("double").alias("rss_article_count"),
            F.sum("rss_urgency_score").alias("rss_urgency_score"))
        panel = join_bounded(panel, per_day, "event_date", "left")
    else:
        panel = panel.withColumns({"rss_article_count": F.lit(None).cast("double"),
                                   "rss_urgency_score": F.lit(None).cast("double")})
    panel = panel.withColumns({
        "rss_article_count": F.coalesce("rss_article_count", F.lit(0.0)),
        "rss_urgency_score": F.coalesce("rss_urgency_score", F.lit(0.0)),
        "target_gdeltcloud_fatalities": F.col("gdeltcloud_fatalities"),
    })
    target = F.when(F.col("total_fatalities") == 0, F.col("target_gdeltcloud_fatalities")).otherwise(
        F.col("total_fatalities"))
    panel = panel.withColumn("target_total_fatalities", target)
    panel = panel.withColumn("target_alert_level", alert_level(F.col("target_total_fatalities")))
    return panel.select(*KEYS, *names, "rss_article_count", "rss_urgency_score", "target_gdeltcloud_fatalities",
                        "target_total_fatalities", "target_alert_level")
