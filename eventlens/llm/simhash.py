"""Near-duplicate documents by SimHash, with pivot distance tables to discard pairs.

Every text gets a 64-bit fingerprint of its word shingles. Equal
fingerprints are collapsed first. Two fingerprints that differ in few bits
agree wholly in some of a handful of bit blocks, so each fingerprint is
filed under every such choice of blocks, and only fingerprints filed
together meet. Of each fingerprint the Hamming distances to a number of
fixed reference fingerprints are known in advance; by the triangle
inequality a pair whose distances to any reference differ by more than the
allowed bits cannot be close, and is discarded without being compared.
Survivors are verified bit by bit, and the links joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from eventlens.llm.components import connected_components
from eventlens.llm.storage import columns_named, settle

SHINGLE_WORDS = 3
MAX_BITS = 3
BLOCKS = 5
REFERENCES = 16
# Words hashed at once, so that very long texts and large batches need no more memory than small ones.
WORDS_AT_ONCE = 1 << 15

# Multipliers of the 64-bit XXH hash.
XXH_PRIMES = [np.uint64(p) for p in (11400714785074694791, 14029467366897019727, 1609587929392839161,
                                     9650029242287828579, 2870177450012600261)]


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def hash_slices(data: bytes, begins: np.ndarray, ends: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of many slices of ``data`` at once; slices of one length are hashed together."""
    p1, p2, p3, p4, p5 = XXH_PRIMES
    padded = data + bytes(8)
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=1)
    fours = np.ndarray(len(data) + 1, dtype="<u4", buffer=padded, strides=1)
    ones = np.frombuffer(padded, dtype=np.uint8)
    sizes, out = ends - begins, np.empty(len(begins), dtype=np.uint64)
    order = np.argsort(np.minimum(sizes, 32).astype(np.uint8), kind="stable")
    cuts = np.searchsorted(np.minimum(sizes, 32)[order], np.arange(34))
    for size in range(32):
        rows = order[cuts[size]:cuts[size + 1]]
        if not len(rows):
            continue
        at = begins[rows]
        h = np.full(len(rows), (seed + int(p5) + size) & (2**64 - 1), dtype=np.uint64)
        for _ in range(size // 8):
            h = _rotate(h ^ (_rotate(eights[at] * p2, 31) * p1), 27) * p1 + p4
            at = at + 8
        if size % 8 >= 4:
            h = _rotate(h ^ (fours[at].astype(np.uint64) * p1), 23) * p2 + p3
            at = at + 4
        for _ in range(size % 4):
            h = _rotate(h ^ (ones[at].astype(np.uint64) * p5), 11) * p1
            at = at + 1
        h = (h ^ (h >> np.uint64(33))) * p2
        h = (h ^ (h >> np.uint64(29))) * p3
        out[rows] = h ^ (h >> np.uint64(32))
    for row in order[cuts[32]:].tolist():
        out[row] = xxhash.xxh64_intdigest(data[begins[row]:ends[row]], seed)
    return out


def fingerprints_of(texts: list[str | None], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text as a signed 64-bit number; 0 for a text without words."""
    ones, shingles = np.zeros((len(texts), 64), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
    held, owners, counts = [], [], []

    def add_up() -> None:
        data = b" ".join(held)
        ends = np.append(np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 32), len(data))
        begins = np.append(0, ends[:-1] + 1)
        words = np.array(counts)
        last = np.cumsum(words)
        spans = np.minimum(shingle_words, words)
        per_text = words - spans + 1
        stops = np.cumsum(per_text)
        # The n-th shingle of a text starts at its n-th word.
        first = np.arange(stops[-1]) + np.repeat(last - words - (stops - per_text), per_text)
        hashes = hash_slices(data, begins[first], ends[first + np.repeat(spans, per_text) - 1])
        # Bits are counted as bytes, eight to a number, over at most 255 shingles at a time so that no byte overflows.
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").view(np.uint64)
        columns = np.ascontiguousarray(bits.T)
        runs = -(-per_text // 255)
        within = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
        sums = np.add.reduceat(columns, np.repeat(stops - per_text, runs) + 255 * within, axis=1)
        np.add.at(ones, np.repeat(owners, runs), np.ascontiguousarray(sums.T).view(np.uint8))
        np.add.at(shingles, owners, per_text)
        held.clear(), owners.clear(), counts.clear()

    waiting = 0
    for row, text in enumerate(texts):
        words = (text or "").encode("utf-8", "replace").lower().split()
        step = WORDS_AT_ONCE
        # Pieces of a long text overlap, so that no shingle is lost or counted twice.
        for start in range(0, max(len(words) - shingle_words + 1, min(len(words), 1)), step):
            piece = words[start:start + step + shingle_words - 1]
            held.append(b" ".join(piece)), owners.append(row), counts.append(len(piece))
            waiting += len(piece)
            if waiting >= WORDS_AT_ONCE:
                add_up()
                waiting = 0
    if held:
        add_up()
    return np.packbits(ones * 2 > shingles[:, None], axis=1, bitorder="little").view("<i8")[:, 0]


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column: a bit is 1 if it is set in over half the shingles' XXH64 hashes.

    Letters A to Z are lower-cased, words are split at ASCII white space,
    and repeated shingles count each time. A text with fewer words than a
    shingle is one shingle; one without words, or null, has fingerprint 0.
    """
    @pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(fingerprints_of(texts.tolist(), shingle_words), dtype="int64")

    return of(text)


def _reference(i: int) -> int:
    """The i-th reference fingerprint, as a signed number."""
    value = xxhash.xxh64_intdigest(f"reference {i}")
    return value - (1 << 64) if value >> 63 else value


def _masks(max_bits: int, blocks: int) -> list[int]:
    """One mask for each choice of blocks that must agree when at most ``max_bits`` bits differ."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS,
                references: int = REFERENCES) -> DataFrame:
    """Pairs ``a < b`` of the distinct fingerprints in ``prints`` (column ``fingerprint``) within ``max_bits``.

    More ``blocks`` make longer, more selective keys and more copies of each
    fingerprint: 5 suit up to some hundred million distinct ones, 6 or 7 suit more.
    """
    if blocks <= max_bits:
        raise ValueError("blocks must exceed max_bits")
    masks = _masks(max_bits, blocks)
    mark = F.col("fingerprint")
    # Eight distances of at most 64 fit one long.
    tables = []
    for first in range(0, references, 8):
        packed = F.lit(0).cast("long")
        for i in range(first, min(first + 8, references)):
            packed = packed.bitwiseOR(
                F.shiftleft(F.bit_count(mark.bitwiseXOR(F.lit(_reference(i)))).cast("long"), 8 * (i - first)))
        tables.append(packed.alias(f"distances{first // 8}"))
    filed = (prints.select(mark, *tables)
             .select("*", F.posexplode(F.array(*[mark.bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "part")))
    a, b = filed.alias("a"), filed.alias("b")
    differ = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    near = F.col("a.fingerprint") < F.col("b.fingerprint")
    for i in range(references):
        of = [F.shiftright(F.col(f"{side}.distances{i // 8}"), 8 * (i % 8)).bitwiseAND(F.lit(127)) for side in "ab"]
        near = near & (F.abs(of[0] - of[1]) <= max_bits)
    # A pair that agrees in several choices is reported under the first of them only.
    first_choice = F.coalesce(*[F.when(differ.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)])
    return (a.join(b, (F.col("a.choice") == F.col("b.choice")) & (F.col("a.part") == F.col("b.part")) & near
                   & (F.bit_count(differ) <= max_bits) & (first_choice == F.col("a.choice")))
            .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    blocks: int = BLOCKS) -> DataFrame:
    """``doc_id, fingerprint (16 hex digits), component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest doc_id that links of at most
    ``max_bits`` differing bits lead to, the document's own included.
    Null texts count as empty. Rows that repeat come back as often as they
    came; a null doc_id stays null and never names a component. Extra
    columns are ignored.
    """
    marked = settle(columns_named(docs, {"doc_id": "long", "text": "string"})
                    .select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_pairs(prints, max_bits, blocks))
    rooted = (prints.join(groups, prints["fingerprint"] == groups["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return (marked.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
