"""Forecast a region's daily alert level from the days before it.

Every feature of a day is built from earlier days only: sums over trailing
calendar windows, which skip over absent days, of the region itself and of
all regions together. A region that appears for the first time still has
the latter. The panel has one row per day and region, so its windows stay
small whatever the size of the feeds behind it.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Measures of the panel that may announce deaths, and the trailing days over which they are summed.
SIGNALS = ["target_total_fatalities", "event_count", "gdelt_mentions", "material_conflict_events", "strike_events",
           "airspace_restrictions", "incident_events", "rss_urgency_score"]
TRAILING_DAYS = [1, 3, 7, 28]
LEVELS = 3
# Strength of the L2 penalty: the training panel has few days.
PENALTY = 0.02


def _trailing(window, name: str, days: int) -> Column:
    return F.coalesce(F.sum(name).over(window.orderBy("_day").rangeBetween(-days, -1)), F.lit(0.0))


def earlier_days(panel: DataFrame, signals: list[str] = SIGNALS, days: list[int] = TRAILING_DAYS) -> tuple[DataFrame, list[str]]:
    """The panel with features from earlier days, and their names.

    Signals are summed over the ``days`` before each day, on a log scale.
    The mean alert level over the same days says how grave they were.
    """
    values = [*signals, "_level", "_present"]
    base = panel.withColumns({"_day": F.unix_date("event_date"), "_level": F.col("target_alert_level").cast("double"),
                              "_present": F.lit(1.0)} | {
        s: F.greatest(F.coalesce(F.nanvl(F.col(s).cast("double"), F.lit(0.0)), F.lit(0.0)), F.lit(0.0)) for s in signals})
    # One row per calendar day, so that a single window over all of them stays small.
    whole = base.groupBy("_day").agg(*[F.sum(v).alias(v) for v in values])
    sides = {"region": (base, Window.partitionBy("region")), "all": (whole, Window.partitionBy())}
    names, built = [], {}
    for side, (rows, window) in sides.items():
        columns = {}
        for n in days:
            columns |= {f"{side}_{s}_{n}": F.log1p(_trailing(window, s, n)) for s in signals}
            columns[f"{side}_level_{n}"] = _trailing(window, "_level", n) / F.greatest(
                _trailing(window, "_present", n), F.lit(1.0))
        names += columns
        kept = ["event_date", "region", "target_alert_level"] if side == "region" else []
        built[side] = rows.select("_day", *kept, *[column.alias(name) for name, column in columns.items()])
    return built["region"].join(built["all"], "_day").drop("_day"), names


def forecast_levels(panel: DataFrame, start: str) -> DataFrame:
    """``event_date, region, actual_level, predicted_level, confidence`` for every panel row from ``start`` on.

    The model is fitted on all rows before ``start``. Only levels that occur
    there can be predicted. If they hold a single level, that is the
    forecast, with confidence 1; without any rows there is none (NULL).
    """
    rows, names = earlier_days(panel)
    rows = rows.persist()
    first = F.lit(start).cast("date")
    past, coming = rows.filter(F.col("event_date") < first), rows.filter(F.col("event_date") >= first)
    levels = [level for level in range(LEVELS) if past.filter(F.col("target_alert_level") == level).head(1)]
    if len(levels) < 2:
        known = F.lit(levels[0] if levels else None).cast("int")
        return coming.select("event_date", "region", F.col("target_alert_level").alias("actual_level"),
                             known.alias("predicted_level"), F.when(known.isNotNull(), 1.0).alias("confidence"))
    # Classes are numbered by the levels that occur, so that others have no probability at all.
    place = F.array_position(F.array(*map(F.lit, levels)), F.col("target_alert_level")) - 1
    assembler = VectorAssembler(inputCols=names, outputCol="_raw")
    train = assembler.transform(past).withColumn("_class", place.cast("double"))
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True).fit(train)
    model = LogisticRegression(featuresCol="_features", labelCol="_class", family="multinomial", regParam=PENALTY,
                               standardization=False, probabilityCol="_probability").fit(scaler.transform(train))
    scored = model.transform(scaler.transform(assembler.transform(coming))).withColumn(
        "_chances", vector_to_array("_probability"))
    confidence = F.array_max("_chances")
    best = F.element_at(F.array(*map(F.lit, levels)), F.array_position("_chances", confidence).cast("int"))
    return scored.select("event_date", "region", F.col("target_alert_level").alias("actual_level"),
                         best.cast("int").alias("predicted_level"), confidence.alias("confidence"))
