"""Space-time grids: day x 0.1-degree cell aggregates of events and media, and their join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID_KEYS = ["event_date", "lat_bin", "lon_bin"]


def cell_half_even(col: F.Column) -> F.Column:
    """0.1-degree cell with halves to even on the tenths (0.25 -> 0.2, 35.75 -> 35.8)."""
    return F.rint(col * 10.0) / 10.0


def gdelt_grid(raw: DataFrame, start: str, end: str) -> DataFrame:
    """Coded media events by day, country, admin1 and cell, for rows loaded in [start, end + 1 day).

    The load-time filter is a plain timestamp range, so it reaches the
    Parquet scan and prunes row groups; the grouping is pre-aggregated on
    each task before the shuffle, which keeps a dominant admin1 code cheap.
    """
    lo = F.to_timestamp(F.lit(start))
    hi = F.to_timestamp(F.date_add(F.lit(end).cast("date"), 1))
    df = raw.filter((F.col("_PARTITIONTIME") >= lo) & (F.col("_PARTITIONTIME") < hi))
    keyed = df.select(
        F.to_date(F.col("SQLDATE").cast("string"), "yyyyMMdd").alias("event_date"),
        F.col("ActionGeo_CountryCode").alias("country_code"),
        F.col("ActionGeo_ADM1Code").alias("admin1_code"),
        F.round(F.col("ActionGeo_Lat"), 1).alias("lat_bin"),
        F.round(F.col("ActionGeo_Long"), 1).alias("lon_bin"),
        "NumMentions", "NumSources", "NumArticles", "AvgTone", "GoldsteinScale", "QuadClass", "EventRootCode")
    return keyed.groupBy("event_date", "country_code", "admin1_code", "lat_bin", "lon_bin").agg(
        F.count(F.lit(1)).alias("gdelt_event_count"),
        F.sum("NumMentions").alias("gdelt_mentions"),
        F.sum("NumSources").alias("gdelt_sources"),
        F.sum("NumArticles").alias("gdelt_articles"),
        F.avg("AvgTone").alias("avg_tone"),
        F.avg("GoldsteinScale").alias("avg_goldstein"),
        F.count_if(F.col("QuadClass") == 4).alias("material_conflict_events"),
        F.count_if(F.col("EventRootCode").isin("18", "19", "20")).alias("high_conflict_events"))


def acled_grid(conformed_with_admin1: DataFrame) -> DataFrame:
    """Fatalities and distinct events by day, admin1 and cell; NULL keys form their own groups."""
    df = conformed_with_admin1.withColumns({
        "lat_bin": cell_half_even(F.col("latitude")),
        "lon_bin": cell_half_even(F.col("longitude")),
    })
    return df.groupBy("event_date", "admin1", "lat_bin", "lon_bin").agg(
        F.sum("fatalities").alias("fatalities"),
        F.count_distinct("event_id").alias("events"))


def ucdp_grid(raw: DataFrame) -> DataFrame:
    """Best fatality estimates and distinct ids by start date and cell of a UCDP-style table.

    Unreadable estimates count as 0; NULL days and cells form their own groups.
    """
    df = raw.select(
        F.col("date_start").try_cast("date").alias("event_date"),
        cell_half_even(F.col("latitude").try_cast("double")).alias("lat_bin"),
        cell_half_even(F.col("longitude").try_cast("double")).alias("lon_bin"),
        F.coalesce(F.col("best").try_cast("double"), F.lit(0.0)).alias("best"), "id")
    return df.groupBy(*GRID_KEYS).agg(F.sum("best").alias("ucdp_best"),
                                      F.count_distinct("id").alias("ucdp_events"))


def join_media_grid(events: DataFrame, media: DataFrame) -> DataFrame:
    """Left join of event cells with media cells of the same day and cell; NULL keys match.

    admin1 is not a key, so one event cell can meet several media cells.
    Both sides are already reduced to one row per cell, and the join
    shuffles them by (day, cell), which spreads evenly.
    """
    right = media.select(
        F.col("event_date").alias("_d"), F.col("lat_bin").alias("_la"), F.col("lon_bin").alias("_lo"),
        F.col("admin1_code").alias("gdelt_admin1_code"), "gdelt_event_count", "gdelt_mentions",
        "gdelt_articles", "avg_tone", "material_conflict_events")
    cond = (events["event_date"].eqNullSafe(right["_d"]) & events["lat_bin"].eqNullSafe(right["_la"])
            & events["lon_bin"].eqNullSafe(right["_lo"]))
    out = events.join(right, cond, "left")
    zero = {c: F.coalesce(F.col(c), F.lit(0).cast(t)) for c, t in
            [("gdelt_event_count", "bigint"), ("gdelt_mentions", "bigint"), ("gdelt_articles", "bigint"),
             ("avg_tone", "double"), ("material_conflict_events", "bigint")]}
    return out.withColumns(zero).select(
        "event_date", "admin1", "lat_bin", "lon_bin", "fatalities", "events", "gdelt_admin1_code",
        "gdelt_event_count", "gdelt_mentions", "gdelt_articles", "avg_tone", "material_conflict_events")


def gdelt_timeline(responses: DataFrame) -> DataFrame:
    """Daily timeline points per country from timeline responses.

    ``responses`` has ``country_code`` and ``timeline``, an array of
    ``struct<date, value, tone>``; the day is the first 8 characters of
    ``date``. The summed value stands in for mentions, articles and event
    count; conflict counts are not in a timeline and are 0.
    """
    points = responses.select("country_code", F.inline("timeline"))
    day = F.to_date(F.substring("date", 1, 8), "yyyyMMdd")
    daily = points.groupBy(day.alias("event_date"), "country_code").agg(
        F.sum(F.coalesce(F.col("value").cast("double"), F.lit(0.0))).alias("value"),
        F.avg(F.coalesce(F.col("tone").cast("double"), F.lit(0.0))).alias("avg_tone"))
    return daily.select(
        "event_date", "country_code",
        F.col("value").alias("gdelt_event_count"), F.col("value").alias("gdelt_mentions"),
        F.col("value").alias("gdelt_articles"), "avg_tone",
        F.lit(0).cast("bigint").alias("material_conflict_events"),
        F.lit(0).cast("bigint").alias("high_conflict_events"))
