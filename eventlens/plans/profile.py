"""Profiles of the event table: snapshot, lethality by source and month, split balance, top types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators import profile
from eventlens.plans.events import event_table, with_events

HISTORICAL_END = "2025-12-31"
# The year the classifiers study (half-open).
YEAR_START, YEAR_END = "2026-01-01", "2027-01-01"


def attack_events(spark: SparkSession, root: str) -> DataFrame:
    return event_table(spark, root).filter(F.col("attack_like_event") == 1)


def dataset_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Required-column check, size, lethal rows and date span of the event table."""
    return profile.dataset_snapshot(event_table(spark, root))


def lethality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lethality of attack-like events by source and month."""
    ev = attack_events(spark, root).withColumn("month", F.trunc("event_date", "month"))
    return profile.lethality_summary(ev, ["source", "month"])


def lethality_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Lethality of attack-like events in 2026 against that of all other years."""
    this_year = (F.col("event_date") >= F.lit(YEAR_START).cast("date")) & (F.col("event_date") < F.lit(YEAR_END).cast("date"))
    ev = attack_events(spark, root).select(
        F.when(this_year, F.lit("2026")).otherwise(F.lit("2024-2025")).alias("period"),
        F.greatest(F.coalesce("fatalities", F.lit(0.0)), F.lit(0.0)).alias("fatalities"))
    summary = profile.lethality_summary(ev, ["period"])
    return summary.select("period", "rows", (F.col("rows") - F.col("lethal")).alias("zeros"), "lethal", "lethal_rate",
                          F.col("total_fatalities").alias("fatalities"))


def lethality_by_weapon(spark: SparkSession, root: str) -> DataFrame:
    """Among attack-like events of 2026, how many were lethal, by weapon type, most lethal share first.

    Rows, lethal rows, lethal share, total and largest fatalities per
    weapon type, ranked by lethal share, then rows, then weapon type.
    """
    ev = attack_events(spark, root).filter(
        (F.col("event_date") >= F.lit(YEAR_START).cast("date")) & (F.col("event_date") < F.lit(YEAR_END).cast("date")))
    summary = profile.lethality_summary(ev, ["weapon_type"])
    # One row per weapon type: the ranking runs over a handful of rows.
    order = Window.orderBy(F.col("lethal_rate").desc(), F.col("rows").desc(), F.col("weapon_type"))
    return summary.select(F.row_number().over(order).cast("int").alias("rank"), "weapon_type", "rows", "lethal",
                          "lethal_rate", "total_fatalities", "max_fatalities")


def recommended_split(date_col: str = "event_date"):
    return (F.when(F.col(date_col) <= F.lit(HISTORICAL_END).cast("date"), F.lit("train_historical"))
            .otherwise(F.lit("test_2026")))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows, positives and positive rate per recommended split of the attack-like events."""
    ev = attack_events(spark, root).withColumn("split", recommended_split())
    return profile.class_balance(ev, "split")


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent event types among attack-like events, with their lethality."""
    return profile.top_categories(attack_events(spark, root), "event_type", 12)


# ---------------------------------------------------------------- reference SQL (DuckDB)

DATASET_SNAPSHOT_SQL = with_events("""
SELECT CAST([] AS VARCHAR[]) AS missing_columns, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE has_fatalities = 1) AS positives,
  CASE WHEN COUNT(*) > 0 THEN (COUNT(*) FILTER (WHERE has_fatalities = 1)) / COUNT(*) ELSE 0.0 END AS positive_rate,
  MIN(event_date) AS first_date, MAX(event_date) AS last_date
FROM event_table
""")

LETHALITY_SUMMARY_SQL = with_events("""
SELECT source, CAST(date_trunc('month', event_date) AS DATE) AS month, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE fatalities > 0) AS lethal,
  (COUNT(*) FILTER (WHERE fatalities > 0)) / COUNT(*) AS lethal_rate,
  SUM(fatalities) AS total_fatalities, MAX(fatalities) AS max_fatalities
FROM event_table WHERE attack_like_event = 1 GROUP BY 1, 2
""")

CLASS_BALANCE_SQL = with_events(f"""
SELECT split, rows, positives, rows - positives AS negatives, positives / rows AS positive_rate,
  rows / SUM(rows) OVER () AS share
FROM (SELECT CASE WHEN event_date <= DATE '{HISTORICAL_END}' THEN 'train_historical' ELSE 'test_2026' END AS split,
        COUNT(*) AS rows, COUNT(*) FILTER (WHERE fatalities > 0) AS positives
      FROM event_table WHERE attack_like_event = 1 GROUP BY 1)
""")

TOP_CATEGORIES_SQL = with_events("""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rows DESC, category) AS INTEGER) AS rank, category, rows, lethal,
  lethal / rows AS lethal_rate
FROM (SELECT coalesce(NULLIF(event_type, ''), 'unknown') AS category, COUNT(*) AS rows,
        COUNT(*) FILTER (WHERE fatalities > 0) AS lethal
      FROM event_table WHERE attack_like_event = 1 GROUP BY 1)
QUALIFY rank <= 12
""")

LETHALITY_BY_WEAPON_SQL = with_events(f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY lethal_rate DESC, rows DESC, weapon_type) AS INTEGER) AS rank, *
FROM (SELECT weapon_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE fatalities > 0) AS lethal,
        (COUNT(*) FILTER (WHERE fatalities > 0)) / COUNT(*) AS lethal_rate,
        SUM(fatalities) AS total_fatalities, MAX(fatalities) AS max_fatalities
      FROM event_table
      WHERE attack_like_event = 1 AND event_date >= DATE '{YEAR_START}' AND event_date < DATE '{YEAR_END}'
      GROUP BY 1)
""")

LETHALITY_BY_PERIOD_SQL = with_events(f"""
SELECT CASE WHEN event_date >= DATE '{YEAR_START}' AND event_date < DATE '{YEAR_END}' THEN '2026' ELSE '2024-2025' END
    AS period, COUNT(*) AS rows, COUNT(*) - COUNT(*) FILTER (WHERE fatalities > 0) AS zeros,
  COUNT(*) FILTER (WHERE fatalities > 0) AS lethal, (COUNT(*) FILTER (WHERE fatalities > 0)) / COUNT(*) AS lethal_rate,
  SUM(greatest(coalesce(fatalities, 0.0), 0.0)) AS fatalities
FROM event_table WHERE attack_like_event = 1 GROUP BY 1
""")
