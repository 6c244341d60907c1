"""What stands out: clustered attacks, unreported ones, daily signals that run ahead, and features that have moved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.geo import in_map_box
from eventlens.operators.scan import running_sums
from eventlens.session import cut_lineage

# One-sided normal quantile from which a cell counts as a hotspot.
HOTSPOT_Z = 1.96
# An article may report an attack of its own day or of so many days before.
REPORTED_WITHIN_DAYS = 2
LEAD_DAYS = (1, 2)
# A series that varies by less than this has no correlation.
LEAST_SPREAD = 1e-9
# One character that belongs to a word in any script.
WORD_CHARACTER = r"[\p{L}\p{Nd}]"


def attack_hotspots(events: DataFrame) -> DataFrame:
    """Getis-Ord Gi* of every 0.1-degree cell with attacks, month by month.

    Each cell hands its count to itself and its eight neighbours, so
    neighbourhoods come from one aggregation without a join of cells. ``z``
    is NULL where a month has too few cells or no variation to judge by.
    """
    cells = (events.filter((F.col("attack_like_event") == 1) & in_map_box(F.col("latitude"), F.col("longitude")))
             .select(F.trunc("event_date", "month").alias("month"), F.rint(F.col("latitude") * 10).cast("int").alias("row"),
                     F.rint(F.col("longitude") * 10).cast("int").alias("column"), "source", "event_id").distinct()
             .groupBy("month", "row", "column").agg(F.count(F.lit(1)).alias("attacks")))
    count = F.col("attacks").cast("double")
    months = cells.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"), F.avg(count).alias("mean"), F.stddev_pop(count).alias("deviation"),
        (F.min("attacks") == F.max("attacks")).alias("level"))
    steps = F.array(*[F.struct(F.lit(i).alias("up"), F.lit(j).alias("right")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    around = (cells.select("month", "row", "column", "attacks", F.inline(steps))
              .groupBy("month", (F.col("row") + F.col("up")).alias("row"), (F.col("column") + F.col("right")).alias("column"))
              .agg(F.max(F.when((F.col("up") == 0) & (F.col("right") == 0), F.col("attacks"))).alias("attacks"),
                   F.count(F.lit(1)).alias("k"), F.sum("attacks").alias("t"))
              .filter("attacks is not null"))
    n, k = F.col("n").cast("double"), F.col("k").cast("double")
    z = F.when((F.col("k") < F.col("n")) & ~F.col("level"), F.round(
        (F.col("t") - k * F.col("mean")) / (F.col("deviation") * F.sqrt((n * k - k * k) / (n - 1))), 6))
    return (around.join(months, "month").withColumn("z", z)
            .select("month", (F.col("row") / 10).alias("lat_bin"), (F.col("column") / 10).alias("lon_bin"), "attacks", "z",
                    F.coalesce(F.col("z") >= HOTSPOT_Z, F.lit(False)).alias("hotspot")))


def compared_form(col: Column | str) -> Column:
    """Text in lower case, trimmed, with each run of white space as one space."""
    return F.trim(F.regexp_replace(F.lower(col), r"(?U)\s+", " "))


def match_news(events: DataFrame, articles: DataFrame) -> DataFrame:
    """Attacks by day and place, with the urgent ``articles`` that name the place on that day or soon after.

    A place named in a text has all of its words there as whole words. So
    articles and places meet on the day and the longest word of the place,
    which is the rarest as a rule, and only then is the whole name looked
    for. Places without news stay, with no articles and no first report.
    """
    places = (events.filter("attack_like_event = 1").withColumn("place", compared_form("location")).filter("place != ''")
              .groupBy("event_date", "place", "source", "event_id").agg(F.max(F.col("fatalities") > 0).alias("lethal"))
              .groupBy("event_date", "place").agg(F.count(F.lit(1)).alias("attacks"),
                                                   F.coalesce(F.max("lethal"), F.lit(False)).alias("lethal")))

    def words(text: str) -> Column:
        return F.regexp_extract_all(text, F.lit(f"({WORD_CHARACTER}+)"), F.lit(1))

    longest = F.array_max(F.transform(words("place"), lambda w: F.struct(F.length(w).alias("length"), w.alias("word"))))
    sought = places.select(
        "event_date", "place", F.coalesce(longest["word"], F.lit("")).alias("word"),
        F.explode(F.sequence("event_date", F.date_add("event_date", REPORTED_WITHIN_DAYS))).alias("day"))
    # A place of signs alone has no word; it is looked for in all texts of its days.
    texts = cut_lineage(
        articles.filter("urgency_hits > 0")
        .select("link", "feed", "ts", F.col("event_date").alias("day"), F.explode(F.array("title", "summary")).alias("text"))
        .withColumn("text", compared_form("text")).filter("text is not null").distinct()).withColumn("hash", F.xxhash64("text"))
    # Words meet places by the hash of their text, so that texts aren't copied for each word.
    named = (texts.select("day", "hash", F.explode(F.array_distinct(F.concat(words("text"), F.array(F.lit(""))))).alias("word"))
             .join(sought, ["day", "word"]).select("event_date", "place", "day", "hash").distinct())
    name = F.regexp_replace("place", r"([^\p{L}\p{N}\s])", r"\\$1")
    whole = F.concat(F.lit(f"(?<!{WORD_CHARACTER})"), name, F.lit(f"(?!{WORD_CHARACTER})"))
    reported = (named.join(texts, ["day", "hash"]).filter(F.contains("text", "place") & F.regexp("text", whole))
                .groupBy("event_date", "place").agg(F.count_distinct("link").alias("articles"),
                                                     F.count_distinct("feed").alias("feeds"), F.min("ts").alias("first_reported")))
    return (places.join(reported, ["event_date", "place"], "left")
            .select("event_date", "place", "attacks", "lethal", F.coalesce("articles", F.lit(0)).alias("articles"),
                    F.coalesce("feeds", F.lit(0)).alias("feeds"), "first_reported"))


def relative_drop(value: Column, mean: Column) -> Column:
    """How far a value lies from its recent mean, as a share of that; 0 where the mean isn't positive."""
    return F.when(mean > 0, (value - mean) / mean).otherwise(F.lit(0.0))


def _correlation(a: str, b: str) -> Column:
    """Pearson correlation of two columns, or NULL where it means nothing."""
    judged = F.count(b) >= 2
    for name in (a, b):
        # NaN is greater than any number.
        judged = judged & (F.max(F.abs(name)) < float("inf")) & (F.max(name) - F.min(name) >= LEAST_SPREAD)
    # Spark's own correlation fails on a constant series, also where the result isn't used.
    found = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return F.when(judged, F.round(F.greatest(F.least(found, F.lit(1.0)), F.lit(-1.0)), 6))


def leading_indicators(panel: DataFrame, signals: list[str], mean_rows: int) -> DataFrame:
    """How each signal, and its drop against its last ``mean_rows`` rows, goes with the deaths one and two days later.

    The panel holds a row for each day and region. A day whose later day is
    absent makes no pair. Windows therefore span a region's days, however
    many reports lie behind them.
    """
    def number(name: str) -> Column:
        return F.coalesce(F.col(name).cast("double"), F.lit(0.0))

    region = Window.partitionBy("region").orderBy("_day")
    recent = region.rowsBetween(-(mean_rows - 1), 0)
    base = panel.select("region", F.unix_date("event_date").alias("_day"), number("target_total_fatalities").alias("_deaths"),
                        *[number(s).alias(s) for s in signals])
    later = F.array(*[F.struct(F.lit(n).alias("lead_days"), F.max("_deaths").over(region.rangeBetween(n, n)).alias("deaths"))
                      for n in LEAD_DAYS])
    measured = F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).alias("value"),
                                  relative_drop(F.col(s), F.avg(s).over(recent)).alias("drop")) for s in signals])
    pairs = (base.select("region", later.alias("later"), measured.alias("measured"))
             .select("region", "measured", F.inline("later")).select("region", "lead_days", "deaths", F.inline("measured")))
    # Days without a later one keep their region in the result, with no pairs.
    paired = F.col("deaths").isNotNull()
    kept = pairs.select("region", "signal", "lead_days", *[F.when(paired, F.col(c)).alias(c) for c in ("value", "drop", "deaths")])
    return kept.groupBy("region", "signal", "lead_days").agg(
        F.count("deaths").alias("pairs"), _correlation("value", "deaths").alias("correlation"),
        _correlation("drop", "deaths").alias("drop_correlation"))


def feature_drift(rows: DataFrame, categorical: dict[str, Column], numeric: dict[str, Column]) -> DataFrame:
    """How far the ``test`` rows of ``rows`` have moved from the ``train`` rows (column ``split``), feature by feature.

    ``shift`` is the total variation distance of a categorical feature and
    the Kolmogorov-Smirnov distance of a numeric one. Rows are first reduced
    to the counts of distinct values; running sums over these are dealt by
    ranges, so that a feature with very many values needs no single task.
    """
    def counted(features: dict[str, Column]) -> DataFrame:
        values = F.array(*[F.struct(F.lit(name).alias("feature"), value.alias("value")) for name, value in features.items()])
        return rows.select("split", F.inline(values)).groupBy("feature", "value").agg(
            *[F.count_if(F.col("split") == split).alias(split) for split in ("train", "test")])

    levels, numbers = counted(categorical), counted(numeric)
    sizes = rows.agg(*[F.count_if(F.col("split") == split).cast("double").alias(f"all_{split}") for split in ("train", "test")])
    size = sizes.first()
    train, test = (F.lit(max(n, 1.0)) for n in (size["all_train"], size["all_test"]))
    moved = levels.groupBy("feature").agg(
        (F.sum(F.abs(F.col("train") / train - F.col("test") / test)) / 2).alias("shift"),
        (F.sum(F.when(F.col("train") == 0, F.col("test")).otherwise(0)) / test).alias("unseen_share"))
    steps = running_sums(numbers, ["feature"], [F.col("value")], ["train", "test"])
    apart = steps.groupBy("feature").agg(
        F.max(F.abs(F.col("cum_train") / train - F.col("cum_test") / test)).alias("shift"),
        F.lit(None).cast("double").alias("unseen_share"))
    every = sizes.select(F.explode(F.array(*map(F.lit, [*categorical, *numeric]))).alias("feature"))
    known = F.lit(size["all_train"] > 0 and size["all_test"] > 0)
    return every.join(moved.unionByName(apart), "feature", "left").select(
        "feature", *[F.when(known, F.col(c)).alias(c) for c in ("shift", "unseen_share")])
