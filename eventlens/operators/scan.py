"""Exact running sums and ranks over a global order, without one task per group.

A window partitioned by a group key puts the whole group into one task,
and the groups here (a model, a class) can hold most of the rows. Instead
the rows are range-partitioned on (group, order), so a large group is
spread over many tasks; each task computes running sums of its own slice,
and the slice totals of earlier tasks are added back as offsets. The offset
table has one row per (task, group) and is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.joins import join_bounded
from eventlens.session import cut_lineage_packed


def _partitions(df: DataFrame, parts: int | None) -> int:
    if parts:
        return parts
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_sums(df: DataFrame, keys: list[str], order: list[Column], values: list[str],
                 prefix: str = "cum_", parts: int | None = None) -> DataFrame:
    """Adds ``prefix + v``: the sum of ``v`` over rows of the same ``keys`` up to and including this row.

    ``order`` must make rows unique within ``keys`` (aggregate ties first);
    otherwise tied rows get sums in an unspecified order among themselves.
    """
    # Range bounds come from sampling, so two evaluations of the same repartitioning can cut slices
    # differently. The sliced rows are materialised once and both the local sums and the slice totals
    # read that one copy.
    ranged = cut_lineage_packed(df.repartitionByRange(_partitions(df, parts), *[F.col(k) for k in keys], *order)
                                .withColumn("_slice", F.spark_partition_id()))
    local_w = (Window.partitionBy("_slice", *keys).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumns({f"_local_{v}": F.sum(v).over(local_w) for v in values})
    totals = ranged.groupBy("_slice", *keys).agg(*[F.sum(v).alias(f"_total_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_slice", *keys, *[
        F.coalesce(F.sum(f"_total_{v}").over(before), F.lit(0)).alias(f"_offset_{v}") for v in values])
    joined = join_bounded(local, offsets, ["_slice", *keys], "inner")
    out = joined.withColumns({f"{prefix}{v}": F.col(f"_local_{v}") + F.col(f"_offset_{v}") for v in values})
    return out.drop("_slice", *[f"_local_{v}" for v in values], *[f"_offset_{v}" for v in values])


def rank_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "rank",
                parts: int | None = None) -> DataFrame:
    """Adds ``name``: 1-based position of each row within ``keys`` in ``order`` (order must be unique)."""
    ones = df.withColumn("_one", F.lit(1).cast("bigint"))
    ranked = running_sums(ones, keys, order, ["_one"], prefix="_rank", parts=parts)
    return ranked.withColumnRenamed("_rank_one", name).drop("_one")


def exact_quantiles(df: DataFrame, col: str, probs: list[float], keys: list[str] | None = None) -> DataFrame:
    """Quantiles of ``col`` by linear interpolation between order statistics, per ``keys``.

    Returns one row per (keys, prob) with ``value``. Values are reduced to
    distinct values with counts and ranked with running sums; the order
    statistic at 0-based position p is then the smallest distinct value
    whose last position is at least p, which one grouped aggregation finds
    for every probability at once.
    """
    keys = keys or []
    counted = (df.filter(F.col(col).isNotNull()).groupBy(*keys, col)
               .agg(F.count(F.lit(1)).alias("_n")))
    cum = running_sums(counted, keys, [F.col(col)], ["_n"], prefix="_cum")
    sizes = counted.groupBy(*keys).agg(F.sum("_n").alias("_size"))
    if keys:
        cum = join_bounded(cum, sizes, keys, "inner")
    else:
        # Without keys the size table is exactly one row.
        one = F.lit(1)
        cum = cum.withColumn("_one", one).join(F.broadcast(sizes.withColumn("_one", one)), "_one").drop("_one")
    last = F.col("_cum_n") - 1
    aggs = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_size") - 1)
        aggs += [F.min(F.when(last >= F.floor(pos), F.col(col))).alias(f"_lo{i}"),
                 F.min(F.when(last >= F.ceil(pos), F.col(col))).alias(f"_hi{i}"),
                 F.first(pos - F.floor(pos)).alias(f"_frac{i}")]
    picked = cum.groupBy(*keys).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(p)).alias("prob"),
                              (F.col(f"_lo{i}") + F.col(f"_frac{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}")))
                              .alias("value")) for i, p in enumerate(probs)])
    return picked.select(*keys, F.inline(rows))
