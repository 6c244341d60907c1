"""How the tokens of two tokenizers correspond, text by text and over a whole corpus.

Both tokenizers cut the same bytes. A dictionary leads from the byte offset
at which a token ends to its place in the text; looking up the offsets of
the other tokenizer in it gives the common ones, which cut both id lists
into groups that cover the same bytes.
Every token of a group is linked with every token of the other side. How
many documents hold a pair of ids linked then tells usual partners from
chance ones, as needed to carry embeddings or distillation targets from one
vocabulary to another.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.storage import columns_named, store

# How the byte-level tokenizer splits a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Id pairs looked up without a shuffle, at most.
COMMON_PAIRS = 1 << 19
# A group with more links than this is first reduced to its distinct ids.
LARGE_GROUP = 1 << 12
PIECE_BITS = 32

LINKS = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
         "pairs array<long>, times array<long>")


def _byte_of_sign() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for: visible Latin-1 signs stand for themselves."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class TokenizerPair:
    """A byte-level BPE vocabulary (A, a JSON file) and a SentencePiece model (B), with the bytes of every id."""

    def __init__(self, byte_vocabulary: bytes, piece_model: bytes) -> None:
        entries, byte_of = json.loads(byte_vocabulary), _byte_of_sign()
        special = {token["content"] for token in entries["added_tokens"]}
        ranks = {bytes(byte_of[sign] for sign in token): i for token, i in entries["model"]["vocab"].items()
                 if token not in special}
        self.a = tiktoken.Encoding("a", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self.lengths_a = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, i in ranks.items():
            self.lengths_a[i] = len(token)
        self.lengths_b = np.array([*map(len, self.bytes_b)])
        # How an id stands in the text of the groups: as the last of its side in a group, or before another.
        names_a, names_b = range(len(self.lengths_a)), range(len(self.bytes_b))
        self.shown = [f"{i}{sign}" for names, signs in ((names_a, "|,"), (names_b, ";,")) for sign in signs for i in names]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids by A and by B of a space and the text; none if either doesn't give its bytes back."""
        if text:
            whole, b = b" " + text.encode(), self.b.encode(text)
            a = self.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
            # A's tokens are consecutive bytes of the text, so their lengths tell whether all of it is covered.
            if self.lengths_a[a].sum() == len(whole) and b"".join(map(self.bytes_b.__getitem__, b)) == whole:
                return a, np.array(b)
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def cuts(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each group in order, the number of A tokens and of B tokens up to its end."""
        place_b = dict(zip(np.cumsum(self.lengths_b[b]).tolist(), range(1, len(b) + 1)))
        # A's ends are looked up in order, so the common ones come out sorted; 0 stands for an end that B lacks.
        met = np.fromiter(map(place_b.get, np.cumsum(self.lengths_a[a]).tolist(), repeat(0)), dtype=np.int64, count=len(a))
        cuts_a = np.flatnonzero(met)
        return cuts_a + 1, met[cuts_a]

    def group_text(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> str:
        """The groups as ``a1,a2|b1;a3|b2,b3``."""
        # An A token stands behind the B tokens of earlier groups, a B token behind the A tokens up to its own group.
        sizes_a, sizes_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
        at_a = np.arange(len(a)) + np.repeat(cuts_b - sizes_b, sizes_a)
        at_b = np.arange(len(b)) + np.repeat(cuts_a, sizes_b)
        size_a, size_b = len(self.lengths_a), len(self.lengths_b)
        code_a, code_b = a + size_a, b + 2 * size_a + size_b
        code_a[cuts_a - 1] -= size_a
        code_b[cuts_b - 1] -= size_b
        codes = np.empty(len(a) + len(b), dtype=np.int64)
        codes[at_a], codes[at_b] = code_a, code_b
        return "".join(map(self.shown.__getitem__, codes.tolist()))[:-1]


@cache
def tokenizer_pair(byte_vocabulary: bytes, piece_model: bytes) -> TokenizerPair:
    return TokenizerPair(byte_vocabulary, piece_model)


def linked_pairs(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct linked id pairs, A's id in the upper bits, and how often each is linked."""
    from_a, from_b = np.append(0, cuts_a[:-1]), np.append(0, cuts_b[:-1])
    wide = cuts_b - from_b
    links = (cuts_a - from_a) * wide
    large = np.flatnonzero(links > LARGE_GROUP)
    small = np.where(links > LARGE_GROUP, 0, links)
    group = np.repeat(np.arange(len(small)), small)
    within = np.arange(len(group)) - np.repeat(np.cumsum(small) - small, small)
    pairs = (a[from_a[group] + within // wide[group]] << PIECE_BITS) | b[from_b[group] + within % wide[group]]
    found, times = np.unique(pairs, return_counts=True)
    if not len(large):
        return found, times
    parts, counts = [found], [times]
    for g in large:
        ids_a, times_a = np.unique(a[from_a[g]:cuts_a[g]], return_counts=True)
        ids_b, times_b = np.unique(b[from_b[g]:cuts_b[g]], return_counts=True)
        parts.append(((ids_a[:, None] << PIECE_BITS) | ids_b).ravel())
        counts.append((times_a[:, None] * times_b).ravel())
    found, at = np.unique(np.concatenate(parts), return_inverse=True)
    times = np.zeros(len(found), dtype=np.int64)
    np.add.at(times, at, np.concatenate(counts))
    return found, times


def token_links(docs: DataFrame, byte_vocabulary: bytes, piece_model: bytes) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``) its tokens by both tokenizers, their groups and links.

    Returns ``row`` (a number of its own for each row), ``doc_id, n_a, n_b,
    n_groups, n_links, groups_sha256, pairs, times``. A text that is null or
    empty, or that a tokenizer changes, has no tokens: zeros and an empty
    ``groups_sha256``. Other columns are ignored.
    """
    files = docs.sparkSession.sparkContext.broadcast((byte_vocabulary, piece_model))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizers = tokenizer_pair(*files.value)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                a, b = tokenizers.encode(text)
                if not len(a):
                    rows.append((0, 0, 0, 0, "", [], []))
                    continue
                cuts = tokenizers.cuts(a, b)
                pairs, times = linked_pairs(a, b, *cuts)
                digest = hashlib.sha256(tokenizers.group_text(a, b, *cuts).encode()).hexdigest()
                rows.append((len(a), len(b), len(cuts[0]), int(times.sum()), digest, pairs, times))
            found = pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])
            yield pd.concat([batch[["row", "doc_id"]].reset_index(drop=True), found], axis=1)

    return (columns_named(docs, {"doc_id": "long", "text": "string"})
            .withColumn("row", F.monotonically_increasing_id()).mapInPandas(align, LINKS))


def align_corpus(docs: DataFrame, byte_vocabulary: bytes, piece_model: bytes,
                 common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """``token_links`` without its arrays, weighed by how many documents of the corpus hold each id pair linked.

    ``n_best`` counts the links whose pair is held by as many documents as
    any pair of the same A id; ``count_sum`` adds up the documents over all
    links. Pairs that many documents hold are looked up in a table of at
    most ``common_pairs`` rows that every task gets; all others are joined,
    and none of them is frequent enough to fill a task.
    """
    links = store(token_links(docs, byte_vocabulary, piece_model), "links")
    held = store(links.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("held"))
                 .withColumn("a", F.shiftright("pair", PIECE_BITS).cast("int")), "pairs")
    # One row for each id of A's vocabulary at most.
    highest = F.broadcast(held.groupBy("a").agg(F.max("held").alias("highest")))
    weighed = store(held.join(highest, "a").select("pair", "held", (F.col("held") == F.col("highest")).alias("best")), "pairs")
    total = held.agg(F.sum("held")).first()[0] or 0
    frequent = F.col("held") * common_pairs >= total
    common, rare = F.broadcast(weighed.filter(frequent)), weighed.filter(~frequent)
    each = links.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))

    def summed(part: DataFrame) -> DataFrame:
        return part.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                       F.sum(F.col("times") * F.col("held")).alias("count_sum"))

    sums = (summed(each.join(common, "pair")).unionByName(summed(each.join(common, "pair", "left_anti").join(rare, "pair")))
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return links.drop("pairs", "times").join(sums, "row", "left").na.fill(0, ["n_best", "count_sum"]).drop("row")
