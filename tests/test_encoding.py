"""One-hot levels with awkward names, rare and unseen levels, and a saved encoding."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.operators import preprocess

# Made-up level names that differ by case only or hold quotes, dots and backticks.
LEVELS = ["Iran", "IRAN", "U.S. base", "a`b", "it's", 'say "x"', "back\\slash", "a.b`c'"]


def _rows(spark):
    rows = [(f"{i}-{j}", level, float(j), (i + j) % 2) for i, level in enumerate(LEVELS) for j in range(6)]
    rows += [("r1", "rare one", 1.0, 0), ("r2", "rare two", None, 1)]
    return spark.createDataFrame(rows, "row_key string, place string, `size.m` double, label int")


def test_many_rare_levels_share_one_column(spark):
    many = spark.range(100_000).select(F.col("id").cast("string").alias("place"), F.lit(1.0).alias("size"))
    train = many.union(spark.createDataFrame([("common", 1.0)] * 5, "place string, size double"))
    enc = preprocess.fit_encoding(train, ["size"], ["place"])
    assert enc.columns == ["num__size", "cat__place_common", "cat__place_infrequent_sklearn"]
    sums = preprocess.encoded_matrix(enc, train).agg(F.sum(F.col("x")[1]), F.sum(F.col("x")[2])).first()
    assert tuple(sums) == (5.0, 100_000.0)
