"""Documents whose sets of word shingles overlap, by a join on adaptive multi-match prefixes.

All shingles are ordered from rare to frequent. If two sets are similar
enough, the rare end of one must share shingles with that of the other: at
least one within the shortest prefixes that the threshold allows, at least
``k`` if both prefixes are ``k - 1`` longer. Each document picks its own
``k``: longer prefixes cost more postings and save comparisons, so
documents made of frequent shingles take long ones. A pair is compared
only if it shares as many prefix shingles as its sizes and both ``k`` demand.

Equal sets are one node. Groups of near copies never turn into all their
pairs: documents are first compared with one hub for each shingle, and only
those that this leaves in different components meet each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from eventlens.llm.components import connected_components
from eventlens.llm.simhash import hash_slices
from eventlens.llm.storage import columns_named, store

SHINGLE_WORDS = 5
PERCENT = 80
# Counters that estimate how frequent a shingle is.
BUCKETS = 1 << 17
# Longest prefixes ask for so many shared shingles.
MOST_MATCHES = 24
# What it costs to compare one shingle of a candidate, where reading a posting costs 1.
COMPARE_COST = 0.1
WORDS_AT_ONCE = 1 << 16
MULTIPLIER, MIXER = np.uint64(11400714785074694791), np.uint64(14029467366897019727)


def shingle_sets(texts: list[str | None], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes.

    Letters A to Z are lower-cased and words split at ASCII white space. A
    text with fewer words than a shingle is one shingle, one without words has none.
    """
    sets: list[np.ndarray] = [np.zeros(0, dtype=np.uint64)] * len(texts)
    held, owners, counts = [], [], []

    def hash_all() -> None:
        data = b" ".join(held)
        ends = np.append(np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 32), len(data))
        words = np.append(hash_slices(data, np.append(0, ends[:-1] + 1), ends), np.zeros(size, dtype=np.uint64))
        length = np.array(counts)
        shingles = length - np.minimum(size, length) + 1
        stops = np.cumsum(shingles)
        first = np.arange(stops[-1]) + np.repeat(np.cumsum(length) - length - (stops - shingles), shingles)
        own = np.repeat(np.minimum(size, length), shingles)
        found = np.zeros(len(first), dtype=np.uint64)
        for k in range(size):
            found = found * MULTIPLIER + np.where(k < own, words[first + k], np.uint64(k))
        found = (found ^ (found >> np.uint64(32))) * MIXER
        for owner, start, stop in zip(owners, stops - shingles, stops):
            sets[owner] = np.unique(found[start:stop])
        held.clear(), owners.clear(), counts.clear()

    waiting = 0
    for row, text in enumerate(texts):
        own = (text or "").encode("utf-8", "replace").lower().split()
        if own:
            held.append(b" ".join(own)), owners.append(row), counts.append(len(own))
            waiting += len(own)
            if waiting >= WORDS_AT_ONCE:
                hash_all()
                waiting = 0
    if held:
        hash_all()
    return sets


def needed(size: int, percent: int) -> int:
    """Shingles that a set of this size must share with any set that is similar enough."""
    return -(-size * percent // 100)


def prefix_matches(frequencies: np.ndarray, shortest: int, size: int) -> int:
    """How many shared shingles to ask for, by the estimated cost of the prefix that it takes.

    ``frequencies`` are those of a set's shingles from rare to frequent. Of
    the others that hold a prefix shingle at most one in k can hold k of them.
    """
    matches = np.arange(1, min(MOST_MATCHES, size - shortest + 1) + 1)
    met = np.cumsum(frequencies[:shortest + len(matches) - 1] - 1)[shortest - 1:]
    return int(matches[np.argmin(matches + met + met / matches * size * COMPARE_COST)])


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(BUCKETS)).astype(np.int64)


def _shingle_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How many documents hold the shingles of each bucket, over all documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_bucket(np.concatenate(shingle_sets(batch["text"].tolist(), size))), minlength=BUCKETS)
        buckets = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": buckets, "documents": total[buckets]})

    counts = np.zeros(BUCKETS, dtype=np.int64)
    summed = texts.select("text").mapInPandas(count, "bucket long, documents long").groupBy("bucket").agg(
        F.sum("documents").alias("documents")).toPandas()
    counts[summed["bucket"].to_numpy(dtype=np.int64)] = summed["documents"].to_numpy(dtype=np.int64)
    return counts


def _postings(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``shingle, node, n, pos, matches`` for every shingle in the prefix of a document's set of ``n`` shingles."""
    counts = _shingle_counts(texts, size)
    # What other shingles put into a bucket on average is taken off.
    usual = counts.mean()
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = shared.value
        for batch in batches:
            parts = []
            for own in shingle_sets(batch["text"].tolist(), size):
                if not len(own):
                    continue
                seen = counts[_bucket(own)]
                order = np.lexsort((own, seen))
                shortest = len(own) - needed(len(own), percent) + 1
                matches = prefix_matches(np.maximum(seen[order] - usual, 1), shortest, len(own))
                prefix = own[order[:shortest + matches - 1]].view(np.int64)
                parts.append((prefix, np.full(len(prefix), node_of(own)), np.full(len(prefix), len(own)),
                              np.arange(len(prefix)), np.full(len(prefix), matches)))
            if parts:
                yield pd.DataFrame(dict(zip(["shingle", "node", "n", "pos", "matches"], map(np.concatenate, zip(*parts)))))

    return texts.select("text").mapInPandas(post, "shingle long, node long, n int, pos int, matches int")


def node_of(own: np.ndarray) -> int:
    """One number for a whole set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(own.tobytes())).view(np.int64))


def set_mark(text: Column, size: int) -> Column:
    """``node, n``: the number of a text's set, null if it is empty, and its size."""
    @pandas_udf("node long, n long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = shingle_sets(texts.tolist(), size)
            yield pd.DataFrame({"node": pd.array([node_of(own) if len(own) else None for own in sets], dtype="Int64"),
                                "n": [len(own) for own in sets]})
    return of(text)


def similar(a: Column, b: Column, size: int, percent: int) -> Column:
    """Whether the shingle sets of two texts share ``percent`` of their union."""
    @pandas_udf("boolean")
    def of(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for one, other in zip(shingle_sets(left.tolist(), size), shingle_sets(right.tolist(), size)):
            both = len(np.intersect1d(one, other, assume_unique=True))
            found.append(100 * both >= percent * (len(one) + len(other) - both))
        return pd.Series(found, dtype=bool)
    return of(a, b)


def _may_link(percent: int) -> Column:
    """Whether documents ``a`` and ``b`` that share a shingle can be similar, by their sizes and its place in both."""
    size = F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent
    most = (F.least("a.pos", "b.pos") + 1 + F.least(F.col("a.n") - F.col("a.pos"), F.col("b.n") - F.col("b.pos")) - 1)
    return size & (most * (100 + percent) >= (F.col("a.n") + F.col("b.n")) * percent)


def _wanted(percent: int) -> Column:
    """How many prefix shingles documents ``a`` and ``b`` must share, at least the smaller ``matches`` of the two.

    Of two prefixes one ends first in the order of shingles. What both
    documents share beyond that end lies outside this prefix, so the rest
    of what they must share has to lie in both.
    """
    both = F.ceil((F.col("a.n") + F.col("b.n")) * percent / (100 + percent))
    outside = [F.ceil(F.col(f"{side}.n") * percent / 100) - F.col(f"{side}.matches") for side in "ab"]
    return both - F.greatest(*outside)


def similar_documents(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Two documents link if their sets of distinct ``size``-word shingles
    share at least ``percent`` of their union; ``component_id`` is the
    smallest doc_id that links lead to, the document's own included. Texts
    that are null or have no words link with nothing. A null doc_id stays
    null and never names a component. Rows that repeat come back as often
    as they came. Other columns are ignored. Shingles and sets are told
    apart by 64-bit hashes.
    """
    texts = columns_named(docs, {"doc_id": "long", "text": "string"})
    marks = store(texts.select("doc_id", F.xxhash64("text").alias("text_hash"), set_mark(F.col("text"), size).alias("set"))
                  .select("doc_id", "text_hash", "set.*"), "marks")
    posted = store(_postings(texts, size, percent), "postings")
    several = posted.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low != high")
    met = store(posted.join(several.select("shingle"), "shingle").groupBy("shingle", "node", "n", "pos", "matches")
                .agg(F.count(F.lit(1)).alias("copies")), "met")

    nodes = marks.filter("node is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("of"), F.min("doc_id").alias("first_id"))

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = store(pairs, "pairs")
        used = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
        picked = nodes.join(used, "node").select("node", "of.*")
        found = (texts.withColumn("text_hash", F.xxhash64("text")).alias("t").join(
            picked.alias("p"), F.col("t.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.col("t.text_hash") == F.col("p.text_hash")))
            .groupBy("node").agg(F.first("text").alias("text")))
        return store(pairs.join(found.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
                     .join(found.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
                     .filter(similar(F.col("text_a"), F.col("text_b"), size, percent)).select("a", "b"), "links")

    # The set with the most copies, often the text that the others derive from, is the hub of a shingle.
    hubs = met.groupBy("shingle").agg(F.max(F.struct("copies", "node", "n", "pos")).alias("hub")).select("shingle", "hub.*")
    near = (met.alias("a").join(hubs.alias("b"), "shingle").filter((F.col("a.node") != F.col("b.node")) & _may_link(percent))
            .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct())
    links = verified(near)

    placed = (met.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node")))
    split = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    apart = store(placed.join(split.select("shingle"), "shingle"), "apart")
    rest = (apart.alias("a").join(apart.alias("b"), (F.col("a.shingle") == F.col("b.shingle"))
                                  & (F.col("a.node") < F.col("b.node")) & (F.col("a.component") != F.col("b.component"))
                                  & _may_link(percent))
            .groupBy(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
            .agg(F.count(F.lit(1)).alias("shared"), F.first(_wanted(percent)).alias("wanted"))
            .filter("shared >= wanted").select("a", "b"))
    groups = connected_components(links.unionByName(verified(rest.join(near, ["a", "b"], "left_anti"))))

    rooted = nodes.join(groups, "node", "left").select("node", "first_id", F.coalesce("component", "node").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (marks.join(rooted.join(names, "root").select("node", "component_id"), "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))
