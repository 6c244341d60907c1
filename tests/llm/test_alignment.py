"""Token alignment against a plain reading of both token lists, over made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from eventlens.llm.alignment import align_corpus, linked_pairs, tokenizer_pair

SIGNS = [*"ab \n\t\r'sé中😀1.,<|>\x00  A", "<|endoftext|>", "</s>", "'ll", "hello", " the"]


@pytest.fixture(scope="module")
def files() -> tuple[bytes, bytes]:
    folder = os.environ["TOKENIZER_DIR"]
    return tuple(open(os.path.join(folder, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def token_bytes(files: tuple[bytes, bytes]):
    """Tokens of a text by each tokenizer, as lists of ids and of bytes, worked out from the tokenizers' own output."""
    a, b = Tokenizer.from_str(files[0].decode()), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    byte_of = {chr(i if i in visible else next(others)): i for i in range(256)}

    def piece(name: str) -> bytes:
        return bytes([int(name[3:5], 16)]) if len(name) == 6 and name.startswith("<0x") else name.replace("▁", " ").encode()

    def split(text: str):
        one, two = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        return (one, [bytes(byte_of[c] for c in a.id_to_token(i)) for i in one], two, [piece(b.id_to_piece(i)) for i in two])
    return split


def plain_groups(text: str | None, split) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    a, bytes_a, b, bytes_b = split(text)
    if not b"".join(bytes_a) == b"".join(bytes_b) == b" " + text.encode():
        return []
    groups, i, j = [], 0, 0
    while i < len(a):
        begin, other, left, right = i, j, len(bytes_a[i]), len(bytes_b[j])
        i, j = i + 1, j + 1
        while left != right:
            if left < right:
                left, i = left + len(bytes_a[i]), i + 1
            else:
                right, j = right + len(bytes_b[j]), j + 1
        groups.append((a[begin:i], b[other:j]))
    return groups


def test_corpus_equals_a_plain_reading(spark, files):
    draw = random.Random(4)
    texts = ["".join(draw.choice(SIGNS) for _ in range(draw.randint(1, 40))) for _ in range(150)]
    texts += [None, "", "▁x", "the same text", "the same text", "word " * 20_000, " " * 5_000]
    rows = [(i, text, "other") for i, text in enumerate(texts)] + [(3, texts[3], None), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string")

    split = token_bytes(files)
    groups = [(row[0], plain_groups(row[1], split)) for row in rows]
    links = [Counter((a, b) for left, right in found for a in left for b in right) for _, found in groups]
    held = Counter(pair for found in links for pair in found)
    highest = defaultdict(int)
    for (a, _), count in held.items():
        highest[a] = max(highest[a], count)
    want = sorted(((-1 if i is None else i), sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found),
                   sum(own.values()), sum(n for pair, n in own.items() if held[pair] == highest[pair[0]]),
                   sum(n * held[pair] for pair, n in own.items()),
                   hashlib.sha256(";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found).encode())
                   .hexdigest() if found else "") for (i, found), own in zip(groups, links))
    assert sum(1 for row in want if row[1]) > 60
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    # With few places in the shared table most pairs are joined, with many none is.
    for common in (1, 40, 1 << 19):
        got = align_corpus(docs, *files, common_pairs=common).collect()
        assert sorted((-1 if r["doc_id"] is None else r["doc_id"], *[r[c] for c in columns]) for r in got) == want


def test_empty_table(spark, files):
    assert align_corpus(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0


def test_large_groups_are_counted_whole():
    draw = np.random.default_rng(2)
    a, b = draw.integers(0, 50, 900), draw.integers(0, 40, 700)
    cuts_a, cuts_b = np.array([3, 4, 604, 900]), np.array([1, 5, 505, 700])
    found, times = linked_pairs(a, b, cuts_a, cuts_b)
    want = Counter((int(x) << 32) | int(y) for i, k, j, m in zip([0, *cuts_a], cuts_a, [0, *cuts_b], cuts_b)
                   for x in a[i:k] for y in b[j:m])
    assert dict(zip(found.tolist(), times.tolist())) == want
