"""Packing of documents into training sequences of several permitted lengths.

Best fit over bins of variable capacity: pieces are placed longest first,
each into the open bin that it fills best. If none has room, a bin of the
permitted length with the least cost for each token it is expected to carry
is opened. In the end every bin shrinks to the shortest permitted length
that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.storage import columns_named, settle

CAPACITIES = (512, 1024, 2048, 4096, 8192)
# Pieces packed by one task, about: enough for full bins, few enough for a worker's memory.
PIECES_A_TASK = 50_000
# Cost of a sequence beside its tokens, in tokens, and the length at which attention doubles a token's cost.
SEQUENCE_COST = 64
ATTENTION_LENGTH = 16_384
# Share of a new bin's free room that later pieces are expected to fill.
EXPECTED_FILL = 0.95

PACKED = ("doc_id long, piece int, start long, length int, bin_id long, bin_offset int, capacity int, bin_length int")


def cost(capacity: int) -> float:
    """Cost of training on a sequence of this length."""
    return capacity * (1 + capacity / ATTENTION_LENGTH) + SEQUENCE_COST


def pack(lengths: list[int], capacities: tuple[int, ...] = CAPACITIES) -> tuple[list[int], list[int], list[int]]:
    """Bin and offset of each piece, and the filled length of each bin. Lengths come longest first."""
    left = sum(lengths)
    rooms: list[int] = []  # distinct free lengths of open bins, ascending
    open_bins: dict[int, list[int]] = {}
    bins, offsets, sizes, filled = [], [], [], []
    for length in lengths:
        left -= length
        at = bisect_left(rooms, length)
        if at < len(rooms):
            room = rooms[at]
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                del open_bins[room], rooms[at]
        else:
            room = min((c for c in capacities if c >= length), key=lambda c: (
                cost(c) / (length + min(EXPECTED_FILL * (c - length), left)), c))
            chosen = len(sizes)
            sizes.append(room), filled.append(0)
        bins.append(chosen), offsets.append(filled[chosen])
        filled[chosen] += length
        room = sizes[chosen] - filled[chosen]
        if room:
            if room not in open_bins:
                insort(rooms, room)
            open_bins.setdefault(room, []).append(chosen)
    return bins, offsets, filled


def pack_documents(docs: DataFrame, capacities: tuple[int, ...] = CAPACITIES,
                   pieces_a_task: int = PIECES_A_TASK) -> DataFrame:
    """Pack every row of ``docs`` (``doc_id``, ``length`` in tokens) into bins of the permitted lengths.

    Returns a row for each piece: ``start`` and ``length`` say which tokens
    of the document it holds, ``bin_id`` and ``bin_offset`` where they go,
    ``capacity`` the bin's permitted length and ``bin_length`` its filled
    part. Documents longer than the largest bin are cut into pieces of that
    length and a rest. A null, zero or negative length gives one row with
    length 0 and no bin. Rows that repeat are packed as often as they come.
    Pieces are dealt to tasks by hash and packed there, so the bins of one
    task never wait for another's and each task holds a bounded number.
    """
    capacities = tuple(sorted(capacities))
    largest = capacities[-1]
    sized = columns_named(docs, {"doc_id": "long", "length": "long"}).withColumn(
        "length", F.greatest(F.coalesce("length", F.lit(0)), F.lit(0)))
    pieces = settle(sized.select("doc_id", "length", F.explode(F.expr(
        f"sequence(0L, greatest(length - 1, 0L) div {largest})")).alias("piece"))
        .select("doc_id", F.col("piece").cast("int").alias("piece"), (F.col("piece") * largest).alias("start"),
                F.least(F.col("length") - F.col("piece") * largest, F.lit(largest)).cast("int").alias("length")))
    tasks = pieces.count() // pieces_a_task + 1

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches) or [pd.DataFrame(columns=["doc_id", "piece", "start", "length"])])
        bins, offsets, filled = pack(rows["length"].tolist(), capacities)
        first = TaskContext.get().partitionId() << 33
        fitting = [next(c for c in capacities if c >= n) for n in filled]
        yield rows.assign(bin_id=[first + b for b in bins], bin_offset=offsets, capacity=[fitting[b] for b in bins],
                          bin_length=[filled[b] for b in bins])

    packed = (pieces.filter("length > 0").repartition(tasks, F.xxhash64("doc_id", "piece"))
              .sortWithinPartitions(F.desc("length"), "doc_id", "piece").mapInPandas(fill, PACKED))
    return packed.unionByName(pieces.filter("length = 0"), allowMissingColumns=True)
