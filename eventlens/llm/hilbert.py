"""Shards cut from a Hilbert curve through several metadata columns.

Each column is quantised into equally filled cells, and the curve visits
all combinations of cells so that neighbours on it are close in every
column. Runs of the curve make files that hold a narrow range of each
column, so a filter on any of them skips most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from eventlens.llm.storage import settle

CELL_BITS = 5


def curve_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of integer points (rows of ``cells``, each value below ``2**bits``).

    Works from the highest bit down: the cube is halved along every axis, and
    the orientation of the sub-cube that holds a point is undone by exchanging
    or inverting lower bits. The Gray code of the result is the position.
    """
    x = cells.astype(np.int64).copy()
    dims = x.shape[1]
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for axis in range(dims):
            inverted = (x[:, axis] & high) > 0
            swap = np.where(inverted, 0, (x[:, 0] ^ x[:, axis]) & low)
            x[:, 0] ^= np.where(inverted, low, swap)
            x[:, axis] ^= swap
    for axis in range(1, dims):
        x[:, axis] ^= x[:, axis - 1]
    turn = np.zeros(len(x), dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[:, -1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn[:, None]
    place = np.zeros(len(x), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(dims):
            place = (place << 1) | ((x[:, axis] >> level) & 1)
    return place


def _ordered_number(df: DataFrame, name: str) -> Column:
    """A number that sorts as the column does; of texts, the first seven bytes. Null sorts first."""
    if isinstance(df.schema[name].dataType, StringType):
        head = F.rpad(F.hex(F.substring(F.encode(df[name], "UTF-8"), 1, 7)), 14, "0")
        return F.coalesce(F.conv(head, 16, 10).cast("double"), F.lit(-1.0))
    return F.coalesce(df[name].cast("double"), F.lit(-1.0))


def hilbert_shards(docs: DataFrame, by: list[str], shards: int, bits: int = CELL_BITS) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``, the columns ``by``) with its shard and its slot in it.

    Returns ``doc_id, size, text_crc32, curve, shard, slot``. ``size`` is the
    text's UTF-8 bytes plus 8; a null text has none. Shards are consecutive
    runs of the curve whose row counts differ by at most one, numbered from
    0; slots count from 0 without gaps. Rows at the same point are ordered
    by text checksum and id, so copies of a text lie together. Rows that
    repeat each get a slot. An empty table gives no rows.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    narrow = settle(docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        *[_ordered_number(docs, name).alias(f"by{i}") for i, name in enumerate(by)]))
    cuts = [(i + 1) / 2**bits for i in range(2**bits - 1)]
    found = narrow.agg(F.count(F.lit(1)).alias("rows"), *[
        F.percentile_approx(f"by{i}", cuts).alias(f"by{i}") for i in range(len(by))]).first()
    edges = [np.array(found[f"by{i}"] or []) for i in range(len(by))]

    @pandas_udf("long")
    def curve(values: pd.DataFrame) -> pd.Series:
        cells = [np.searchsorted(edge, values[f"by{i}"].to_numpy(), side="left") for i, edge in enumerate(edges)]
        return pd.Series(curve_index(np.stack(cells, axis=1), bits))

    order = ["curve", "text_crc32", "doc_id"]
    laid = settle(narrow.select("doc_id", "size", "text_crc32", curve(F.struct(*[f"by{i}" for i in range(len(by))]))
                                .alias("curve")).repartitionByRange(*order).sortWithinPartitions(*order))
    # The id holds the partition in its upper bits and the row's place in the partition in the lower 33.
    placed = laid.withColumn("_id", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_id", 33))
    sizes = sorted((r["_part"], r["count"]) for r in placed.groupBy("_part").count().collect())
    before, total = [], 0
    for part, count in sizes:
        before.append((part, total))
        total += count
    offsets = docs.sparkSession.createDataFrame(before, "_part long, _before long")
    place = F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    # Shard s starts at the first place p with p * shards >= s * total.
    start = F.floor((F.col("shard").cast("long") * total + (shards - 1)) / F.lit(shards))
    return (placed.join(F.broadcast(offsets), "_part").withColumn("_place", place)
            .withColumn("shard", F.expr(f"int(_place * {shards} div {max(total, 1)})"))
            .withColumn("slot", (F.col("_place") - start).cast("long"))
            .select("doc_id", "size", "text_crc32", "curve", "shard", "slot"))


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Write ``docs`` under ``path``, a folder for each shard with its rows in slot order. ``doc_id`` must be unique."""
    (docs.join(placed.select("doc_id", "shard", "slot"), "doc_id").repartition("shard")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
