"""Profiles of an event or modelling table: snapshot, lethality, class balance, top categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REQUIRED_COLUMNS = ["event_id", "event_date", "fatalities", "has_fatalities", "text"]


def missing_columns(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> list[str]:
    return [c for c in required if c not in df.columns]


def dataset_snapshot(df: DataFrame, required: list[str] = REQUIRED_COLUMNS, fail: bool = True) -> DataFrame:
    """One row: missing required columns, rows, positives, positive rate and date span."""
    missing = missing_columns(df, required)
    if missing and fail:
        raise ValueError(f"table lacks required columns: {missing}")
    pos = F.col("has_fatalities") == 1 if "has_fatalities" in df.columns else F.lit(False)
    date = F.col("event_date") if "event_date" in df.columns else F.lit(None).cast("date")
    out = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pos).alias("positives"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
    )
    return out.select(
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
        "rows", "positives",
        F.when(F.col("rows") > 0, F.col("positives") / F.col("rows")).otherwise(F.lit(0.0)).alias("positive_rate"),
        "first_date", "last_date")


def lethality_summary(df: DataFrame, by: list[str]) -> DataFrame:
    """Rows, lethal rows, lethal rate, total and maximum fatalities per group."""
    return (df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("fatalities") > 0).alias("lethal"),
        F.sum("fatalities").alias("total_fatalities"),
        F.max("fatalities").alias("max_fatalities"))
        .select(*by, "rows", "lethal", (F.col("lethal") / F.col("rows")).alias("lethal_rate"),
                "total_fatalities", "max_fatalities"))


def class_balance(df: DataFrame, split_col: str = "split") -> DataFrame:
    """Rows, positives, negatives, positive rate and share of all rows per split."""
    counts = df.groupBy(split_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("fatalities") > 0).alias("positives"))
    # One row per split value: the total is a sum over a handful of rows.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(
        F.col(split_col).alias("split"), "rows", "positives",
        (F.col("rows") - F.col("positives")).alias("negatives"),
        (F.col("positives") / F.col("rows")).alias("positive_rate"),
        (F.col("rows") / total).alias("share"))


def top_categories(df: DataFrame, col: str = "event_type", k: int = 12) -> DataFrame:
    """The ``k`` most frequent categories with rows, lethal rows and lethal rate.

    The top-k is a partial sort per partition merged on one task
    (TakeOrderedAndProject), so only ``k`` rows per partition move.
    """
    cat = F.coalesce(F.nullif(F.col(col), F.lit("")), F.lit("unknown"))
    counts = (df.groupBy(cat.alias("category")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("fatalities") > 0).alias("lethal")))
    top = counts.orderBy(F.desc("rows"), F.asc("category")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("category")))
    return top.select(rank.cast("int").alias("rank"), "category", "rows", "lethal",
                      (F.col("lethal") / F.col("rows")).alias("lethal_rate"))
