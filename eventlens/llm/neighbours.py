"""Approximate nearest neighbours by a permutation index.

Every vector is described by the order in which it sees a fixed set of
pivot vectors, nearest first. Vectors close to each other see the pivots in
nearly the same order. What all vectors have in common says nothing about
that, so the order is taken after their mean is subtracted. The nearest pivots of each vector are posted in an
inverted file per pivot; a query reads only the files of its own nearest
pivots, ranks what it finds by Spearman's footrule (the sum of differences
in rank), and compares the best of them exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.storage import settle

PIVOTS = 512
PREFIX = 96
# Share of the indexed vectors compared exactly for each query, and the least number of them in a block.
RERANK_SHARE = 0.2
RERANK_LEAST = 400
# Pivots more alike than this cosine would see a dense cluster alike; only the first of them is kept.
PIVOT_LIKENESS = 0.8
INDEX_BLOCK = 8192
QUERY_BLOCK = 1024


def spread_pivots(drawn: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` of the drawn vectors that aren't nearly parallel to an earlier one."""
    unit = drawn / np.linalg.norm(drawn, axis=1, keepdims=True)
    kept: list[int] = []
    for i, row in enumerate(unit):
        if len(kept) < count and (not kept or (unit[kept] @ row).max() < PIVOT_LIKENESS):
            kept.append(i)
    return drawn[kept]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Numbers of each vector's nearest pivots by inner product, nearest first."""
    nearness = vectors @ pivots.T
    prefix = min(prefix, len(pivots))
    top = np.argpartition(-nearness, prefix - 1, axis=1)[:, :prefix]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(nearness, top, axis=1), axis=1, kind="stable"), axis=1)


def search_block(index: np.ndarray, queries: np.ndarray, pivots: np.ndarray, mean: np.ndarray, k: int, prefix: int = PREFIX,
                 share: float = RERANK_SHARE, least: int = RERANK_LEAST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, index number and exact score of each query's ``k`` best vectors of this block.

    The pivots have the mean subtracted already. Queries keep it: the inner product with a centred vector differs from
    the wanted one by a constant for each query, so the order stays.
    """
    seen = nearest_pivots(index - mean, pivots, prefix)
    prefix = seen.shape[1]
    # Inverted files: the vectors that have a pivot among their nearest, and how much that rank is worth.
    order = np.argsort(seen, axis=None, kind="stable")
    owners, worth = order // prefix, (prefix - order % prefix).astype(np.float32)
    ends = np.searchsorted(seen.ravel()[order], np.arange(len(pivots) + 1))
    kept = min(len(index), max(least, int(share * len(index)), k))
    out = []
    for number, (query, near) in enumerate(zip(queries, nearest_pivots(queries, pivots, prefix))):
        # With absent pivots ranked last, the footrule distance falls by twice the lesser worth of each shared pivot.
        rows = np.concatenate([owners[ends[p]:ends[p + 1]] for p in near])
        shared = np.concatenate([np.minimum(worth[ends[p]:ends[p + 1]], prefix - i) for i, p in enumerate(near)])
        agreement = np.bincount(rows, shared, len(index))
        found = np.argpartition(-agreement, kept - 1)[:kept]
        scores = index[found] @ query
        best = np.argpartition(-scores, min(k, kept) - 1)[:k]
        exact = (index[found[best]] * query).sum(axis=1)
        out.append((np.full(len(best), number), found[best], exact))
    return tuple(np.concatenate(x) for x in zip(*out))


def permutation_search(vectors: DataFrame, queries: DataFrame, k: int = 20, pivots: int = PIVOTS,
                       prefix: int = PREFIX, share: float = RERANK_SHARE) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``; a row is never its own
    neighbour. Scores are exact and in double precision, ranks start at 1,
    and ties go to the smaller vec_id. Rows whose vector is null, zero, or
    holds null or non-finite components take no part, nor do rows without an
    id or of another length than most. Equal vectors are indexed once, with
    the ``k + 1`` smallest ids, since no more of them can be returned.

    Pivots are drawn from the vectors with the smallest hashes; every vector is indexed.
    Vectors and queries meet in blocks of bounded size.
    """
    clean = F.expr("embedding is not null and vec_id is not null and exists(embedding, x -> x != 0) and "
                   "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    wanted = [F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")]
    usable = vectors.select(*wanted).filter(clean)
    width = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    spark = vectors.sparkSession
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.filter(F.size("embedding") == width["n"])
    asked = queries.select(*wanted).filter(clean).filter(F.size("embedding") == width["n"])
    # The limit on the rank is applied before the shuffle too, so a vector with very many copies costs little.
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = settle(usable.withColumn("copy", copy).filter(F.col("copy") <= k + 1)
                      .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    drawn = distinct.orderBy(F.xxhash64("embedding"), "embedding").limit(2 * pivots).select("embedding").collect()
    sample = np.array([r[0] for r in drawn])
    # A single distinct vector is its own mean and can't be told from it.
    mean = sample.mean(axis=0) if len(sample) > 1 else np.zeros(width["n"])
    centred = sample - mean
    chosen = spread_pivots(centred[np.abs(centred).max(axis=1) > 0], pivots)
    index_blocks = distinct.count() // INDEX_BLOCK + 1
    asked = settle(asked)
    query_blocks = asked.count() // QUERY_BLOCK + 1
    left = distinct.select("embedding", "ids", F.pmod(F.xxhash64("embedding"), F.lit(index_blocks)).alias("part"),
                           F.explode(F.expr(f"sequence(0L, {query_blocks - 1}L)")).alias("block"))
    right = asked.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).alias("block"),
                         F.explode(F.expr(f"sequence(0L, {index_blocks - 1}L)")).alias("part"))

    def meet(stored: pd.DataFrame, wanting: pd.DataFrame) -> pd.DataFrame:
        if stored.empty or wanting.empty:
            return pd.DataFrame({"query_id": [], "ids": [], "score": []})
        rows, found, scores = search_block(np.stack(stored["embedding"]), np.stack(wanting["embedding"]), chosen, mean, k + 1,
                                           prefix, share)
        return pd.DataFrame({"query_id": wanting["vec_id"].to_numpy()[rows], "ids": stored["ids"].to_numpy()[found],
                             "score": scores})

    near = (left.groupBy("part", "block").cogroup(right.groupBy("part", "block"))
            .applyInPandas(meet, "query_id long, ids array<long>, score double")
            .select("query_id", F.explode("ids").alias("vec_id"), "score").filter("vec_id != query_id"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
