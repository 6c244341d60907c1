"""Trailing attack history per region, computed on daily totals and joined back to rows.

A region can hold most of the rows, so no window here is partitioned by
region over raw rows. Rows are first reduced to one row per
(region, event_date) — with partial aggregation before the shuffle — and
the windows run over that table, whose size is regions x days and does not
grow with the number of reports. The result is joined back to the rows.

``days_since_last_attack`` orders rows within a region by event date,
then event id, then row key (which only breaks ties among equal ids). A
row gets 0 when an attack-like row of the same day comes before it in
that order; otherwise it gets the days since the latest earlier day with
an attack-like row, or 999 when there is none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.joins import join_bounded

NO_ATTACK_DAYS = 999
HISTORY_DAYS = (7, 30)
HISTORY_COLUMNS = [f"past_attacks_{n}d" for n in HISTORY_DAYS] + [f"past_fatalities_{n}d" for n in HISTORY_DAYS]


def _order_key() -> F.Column:
    return F.struct(F.col("event_id"), F.col("row_key"))


def daily_history(rows: DataFrame, by: str = "region", days=HISTORY_DAYS,
                  with_first_attack: bool = False) -> DataFrame:
    """One row per (by, event_date) with trailing attack counts and fatality sums.

    For N in ``days``: ``past_attacks_Nd`` counts attack-like rows and
    ``past_fatalities_Nd`` sums fatalities of all rows dated in
    [event_date - N, event_date - 1]; the day itself is never included.
    With ``with_first_attack`` the table also carries the day's first
    attack-like (event_id, row_key) and the latest earlier attack day.
    """
    aggs = [
        F.count_if(F.col("attack_like_event") == 1).alias("_attacks"),
        F.sum(F.coalesce(F.col("fatalities").cast("double"), F.lit(0.0))).alias("_fatalities"),
    ]
    if with_first_attack:
        aggs.append(F.min(F.when(F.col("attack_like_event") == 1, _order_key())).alias("first_attack"))
    day = rows.groupBy(by, "event_date").agg(*aggs).withColumn("_day", F.unix_date("event_date"))
    cols = {}
    for n in days:
        w = Window.partitionBy(by).orderBy("_day").rangeBetween(-n, -1)
        cols[f"past_attacks_{n}d"] = F.coalesce(F.sum("_attacks").over(w), F.lit(0)).cast("bigint")
        cols[f"past_fatalities_{n}d"] = F.coalesce(F.sum("_fatalities").over(w), F.lit(0.0))
    if with_first_attack:
        earlier = Window.partitionBy(by).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
        cols["prev_attack_day"] = F.max(F.when(F.col("_attacks") > 0, F.col("event_date"))).over(earlier)
    out = day.withColumns(cols)
    keep = [by, "event_date"] + [f"past_attacks_{n}d" for n in days] + [f"past_fatalities_{n}d" for n in days]
    if with_first_attack:
        keep += ["first_attack", "prev_attack_day"]
    return out.select(*keep)


def add_history(rows: DataFrame, by: str = "region") -> DataFrame:
    """Rows (with ``row_key``) plus trailing history and ``days_since_last_attack``.

    The daily table is broadcast when its measured size allows; otherwise
    the join shuffles on (by, event_date), where adaptive execution splits
    skewed days.
    """
    day = daily_history(rows, by, with_first_attack=True)
    joined = join_bounded(rows, day, [by, "event_date"], "left")
    since = (F.when(_order_key() > F.col("first_attack"), F.lit(0))
             .when(F.col("prev_attack_day").isNotNull(), F.datediff("event_date", "prev_attack_day"))
             .otherwise(F.lit(NO_ATTACK_DAYS)))
    return joined.withColumn("days_since_last_attack", since.cast("int")).drop("first_attack", "prev_attack_day")
