"""Preprocessing fitted on training rows: median imputation, z-scores and one-hot levels.

Numeric statistics become the literals of one ``SQLTransformer``. The levels
of the categorical features stay a table: rows find the position of their
level by a join, and the positions become one sparse vector. Only the levels
that are columns of the fitted model, and so have a coefficient each, are
brought to the driver; rare levels never are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators import scan
from eventlens.session import cut_lineage, cut_lineage_packed

MIN_FREQUENCY = 5
INFREQUENT = "infrequent_sklearn"
# A level table of at most this many rows is shipped to every task; a larger one is joined by shuffle.
BROADCAST_LEVELS = 100_000

# Numeric and categorical features of the structured view.
NUMERIC_FEATURES = [
    "latitude", "longitude", "attack_like_event", "year", "month", "day_of_week",
    "past_attacks_7d", "past_attacks_30d", "past_fatalities_7d", "past_fatalities_30d", "days_since_last_attack",
    "attacker_is_israel", "attacker_is_iran", "attacker_is_hezbollah", "attacker_is_houthi", "attacker_is_us",
]
CATEGORICAL_FEATURES = [
    "source", "country", "region", "event_type", "sub_event_type", "weapon_type", "target_type",
    "civilian_targeting", "attacker_category",
]
SEVERITY_FEATURES = [
    "is_drone", "is_missile", "is_airstrike", "is_artillery", "is_explosive_ied", "is_chemical",
    "is_interception", "weapon_lethality_score", "target_lethality_score", "military_severity_score",
]


def category_value(col: str) -> F.Column:
    """Trimmed text; NULL or empty as 'unknown'."""
    c = F.trim(F.col(_ident(col)).cast("string"))
    return F.coalesce(F.nullif(c, F.lit("")), F.lit("unknown"))


def numeric_stats(train: DataFrame, cols: list[str]) -> DataFrame:
    """Per feature: exact median of non-NULL values, then mean and population deviation after imputation."""
    long = train.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(_ident(c)).cast("double").alias("value")) for c in cols])))
    medians = scan.exact_quantiles(long, "value", [0.5], keys=["feature"]).select(
        "feature", F.col("value").alias("median"))
    # A feature with no values at all imputes 0.
    all_feats = long.select("feature").distinct()
    medians = all_feats.join(medians, "feature", "left").withColumn("median", F.coalesce("median", F.lit(0.0)))
    filled = long.join(F.broadcast(medians), "feature").withColumn("v", F.coalesce("value", "median"))
    moments = filled.groupBy("feature").agg(F.first("median").alias("median"), F.avg("v").alias("mean"),
                                            F.stddev_pop("v").alias("std"))
    return moments.withColumn("scale", F.when(F.col("std") > 0, F.col("std")).otherwise(F.lit(1.0)))


def level_table(train: DataFrame, cols: list[str], min_frequency: int = MIN_FREQUENCY) -> DataFrame:
    """Per (feature, level) seen in training: count, kept, encoded column name and the mode flag."""
    long = train.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), category_value(c).alias("level")) for c in cols])))
    # Read several times below.
    counts = cut_lineage(long.groupBy("feature", "level").agg(F.count(F.lit(1)).alias("count")))
    # Level tables hold one row per distinct training level, so these joins are small.
    top = counts.groupBy("feature").agg(F.max("count").alias("_top"))
    with_top = counts.join(top, "feature")
    first_top = (with_top.filter(F.col("count") == F.col("_top")).groupBy("feature")
                 .agg(F.min("level").alias("_mode")))
    out = with_top.join(first_top, "feature")
    kept = F.col("count") >= min_frequency
    column = F.when(kept, F.concat(F.lit("cat__"), F.col("feature"), F.lit("_"), F.col("level"))) \
        .otherwise(F.concat(F.lit("cat__"), F.col("feature"), F.lit("_" + INFREQUENT)))
    return out.select("feature", "level", "count", kept.alias("kept"), column.alias("column"),
                      (F.col("level") == F.col("_mode")).alias("is_mode"))


@dataclass
class Encoding:
    """Fitted preprocessing: ``transform`` adds the ``features`` vector, ``columns`` names its entries in order.

    ``levels`` has one row per training level: slot (number of its feature),
    feature, level, position within the feature's entries and is_mode.
    """
    numbers: SQLTransformer
    levels: DataFrame
    vectors: PipelineModel
    columns: list[str]

    @cached_property
    def slots(self) -> list:
        return feature_slots(self.levels)

    @cached_property
    def small(self) -> bool:
        return self.levels.count() <= BROADCAST_LEVELS

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with ``features``; a level not seen in training encodes as all zeros."""
        rows = self.numbers.transform(df)
        for c in self.slots:
            own = self.levels.filter(F.col("slot") == c.slot).select(
                F.col("level").alias("_level"), F.col("position").cast("double").alias("_position"))
            text = F.coalesce(F.nullif(F.trim(F.col(_ident(c.feature)).cast("string")), F.lit("")), F.lit(c.mode))
            rows = rows.join(F.broadcast(own) if self.small else own, text == F.col("_level"), "left")
            rows = rows.withColumn(f"_cat_{c.slot}", F.coalesce("_position", F.lit(float(c.size)))) \
                .drop("_level", "_position")
        return self.vectors.transform(rows).select(*[F.col(_ident(c)) for c in df.columns], "features")

    def save(self, path: str) -> None:
        self.numbers.write().overwrite().save(f"{path}/numbers")
        self.vectors.write().overwrite().save(f"{path}/vectors")
        self.levels.write.mode("overwrite").parquet(f"{path}/levels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Encoding:
        """A saved encoding, ready to transform; the names of its columns are not kept."""
        levels = spark.read.parquet(f"{path}/levels")
        return cls(SQLTransformer.load(f"{path}/numbers"), levels, PipelineModel.load(f"{path}/vectors"), [])


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def feature_slots(levels: DataFrame) -> list:
    """Per categorical feature, in order: slot, feature, most frequent level and number of vector entries."""
    return levels.groupBy("slot", "feature").agg(
        F.max(F.when(F.col("is_mode"), F.col("level"))).alias("mode"),
        (F.max("position") + 1).alias("size")).orderBy("slot").collect()


def numbered_levels(train: DataFrame, categorical: list[str], min_frequency: int) -> tuple[DataFrame, list[str]]:
    """The level table with each level's position, and the names of all positions in order.

    Kept levels are numbered in text order; the rare levels of a feature
    share the position after them.
    """
    table = cut_lineage(level_table(train, categorical, min_frequency))
    slot = F.array_position(F.array(*[F.lit(c) for c in categorical]), F.col("feature")).cast("int") - 1
    table = table.withColumn("slot", slot)
    # One row per column of the fitted model.
    kept = table.filter("kept").withColumn("position", F.row_number().over(
        Window.partitionBy("slot").orderBy("level")) - 1)
    names = [(r.slot, r.position, r.column) for r in kept.select("slot", "position", "column").collect()]
    after = [sum(1 for n in names if n[0] == i) for i in range(len(categorical))]
    rare = table.filter(~F.col("kept")).withColumn("position", F.array(*[F.lit(n) for n in after])[F.col("slot")])
    names += [(r.slot, after[r.slot], r.column) for r in rare.select("slot", "column").distinct().collect()]
    levels = kept.unionByName(rare).select("slot", "feature", "level", "position", "is_mode")
    return cut_lineage(levels), [column for _, _, column in sorted(names)]


def fit_encoding(train: DataFrame, numeric: list[str], categorical: list[str], scale: bool = True,
                 min_frequency: int = MIN_FREQUENCY, like: Encoding | None = None) -> Encoding:
    """Fit imputation, optional z-scores and one-hot levels on ``train``, which has at least one row.

    ``like`` is an encoding fitted on the same rows and features, whose levels are taken over.
    """
    stats = {r.feature: r for r in numeric_stats(train, numeric).collect()}
    exprs = []
    for i, c in enumerate(numeric):
        s = stats[c]
        x = f"coalesce(CAST({_ident(c)} AS DOUBLE), {float(s.median)!r})"
        exprs.append(f"(({x}) - {float(s.mean)!r}) / {float(s.scale)!r} AS _num_{i}" if scale else f"{x} AS _num_{i}")
    numbers = SQLTransformer(statement=f"SELECT {', '.join(['*', *exprs])} FROM __THIS__")
    if like:
        return Encoding(numbers, like.levels, like.vectors, like.columns)
    levels, names = numbered_levels(train, categorical, min_frequency)
    slots = feature_slots(levels)
    cats, hots = [f"_cat_{c.slot}" for c in slots], [f"_hot_{c.slot}" for c in slots]
    # The largest position of each feature tells the encoder its size; the size itself then encodes as zeros.
    largest = train.sparkSession.createDataFrame([[float(c.size - 1) for c in slots]], cats)
    one_hot = OneHotEncoder(inputCols=cats, outputCols=hots, handleInvalid="keep", dropLast=True).fit(largest)
    assembler = VectorAssembler(inputCols=[f"_num_{i}" for i in range(len(numeric))] + hots, outputCol="features",
                                handleInvalid="keep")
    return Encoding(numbers, levels, PipelineModel([one_hot, assembler]), [f"num__{c}" for c in numeric] + names)


def encoded_matrix(encoding: Encoding, df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows of ``df`` with the encoded features as one ``x`` array, materialised as searches read them repeatedly.

    Of the other columns only ``columns`` are kept, if given.
    """
    rows = encoding.transform(df).withColumn("x", vector_to_array("features")).drop("features")
    return cut_lineage_packed(rows.select(*columns, "x") if columns else rows)
