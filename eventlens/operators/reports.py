"""Checks on reported events: what is wrong with a raw feed, and which attacks several sources report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.grid import GRID_KEYS, cell_half_even


def missing(col: Column) -> Column:
    """Whether a number is NULL or NaN."""
    return col.isNull() | F.isnan(col.cast("double"))


def feed_problems(raw: DataFrame, feed: str, rules: dict[str, Column]) -> DataFrame:
    """``feed, problem, affected, share``: how many rows of a raw feed each rule holds for, and how many are repeats.

    Equal rows are collapsed first, on each task before the shuffle, so
    that every rule is tried once per distinct row and a row that comes
    millions of times is no heavier than others. Of n equal rows n - 1 are
    ``repeated``; NULL equals NULL. An empty feed has no problems.
    """
    flags = {name: F.coalesce(rule, F.lit(False)) for name, rule in rules.items()}
    distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    judged = distinct.select("_copies", *[flag.alias(f"_{name}") for name, flag in flags.items()])
    totals = judged.agg(F.sum("_copies").alias("_rows"), F.sum(F.col("_copies") - 1).alias("repeated"),
                        *[F.sum(F.when(F.col(f"_{name}"), F.col("_copies"))).alias(name) for name in rules])
    problems = F.array(*[F.struct(F.lit(name).alias("problem"), F.coalesce(F.col(name), F.lit(0)).alias("affected"))
                         for name in [*rules, "repeated"]])
    return (totals.select("_rows", F.inline(problems))
            .select(F.lit(feed).alias("feed"), "problem", "affected",
                    F.when(F.col("_rows") > 0, F.col("affected") / F.col("_rows")).otherwise(0.0).alias("share")))


def quarantined(raw: DataFrame, feed: str, rule: Column) -> DataFrame:
    """The rows that a rule sets aside, each with its feed and all its fields as one JSON record.

    Feeds name and type their columns differently; as records their rows fit one table.
    """
    return raw.filter(rule).select(F.lit(feed).alias("feed"), F.to_json(
        F.struct(*raw.columns), {"ignoreNullFields": "false"}).alias("record"))


def corroborate(events: DataFrame) -> DataFrame:
    """Attacks by day and 0.1-degree cell, with the sources that report them and how far their death tolls differ.

    Within a source an event counts once per day and cell, with its highest
    fatalities; a source's toll is the sum over its events. Adding up the
    tolls of several sources would count the dead twice, so the lowest and
    the highest toll are given instead. Events without a position are left
    out. Each step aggregates on the tasks first, so a cell or an event
    with very many rows is spread over all of them.
    """
    placed = (events.filter((F.col("attack_like_event") == 1) & ~missing(F.col("latitude")) & ~missing(F.col("longitude")))
              .select("event_date", cell_half_even(F.col("latitude")).alias("lat_bin"),
                      cell_half_even(F.col("longitude")).alias("lon_bin"), "source", "event_id", "fatalities"))
    once = placed.groupBy(*GRID_KEYS, "source", "event_id").agg(F.max("fatalities").alias("fatalities"))
    tolls = once.groupBy(*GRID_KEYS, "source").agg(F.count(F.lit(1)).alias("reports"), F.sum("fatalities").alias("toll"))
    return tolls.groupBy(*GRID_KEYS).agg(
        F.sort_array(F.collect_list("source")).alias("sources"), F.sum("reports").alias("reports"),
        F.min("toll").alias("lowest_toll"), F.max("toll").alias("highest_toll"),
        (F.count(F.lit(1)) >= 2).alias("corroborated"))
