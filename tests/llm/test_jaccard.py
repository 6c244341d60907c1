"""The Jaccard join against all pairs, over made-up texts."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from eventlens.llm.jaccard import needed, prefix_matches, similar_documents


def plain_groups(rows: list[tuple], size: int = 5, percent: int = 80) -> list[tuple]:
    sets = []
    for row in rows:
        own = (row[1] or "").encode().lower().split()
        sets.append({tuple(own[i:i + size]) for i in range(max(len(own) - size + 1, min(len(own), 1)))})
    root = list(range(len(rows)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
            root[find(i)] = find(j)
    least = {}
    for i, row in enumerate(rows):
        if row[0] is not None:
            least[find(i)] = min(least.get(find(i), row[0]), row[0])
    return [(row[0], len(own), least.get(find(i)) if own else row[0]) for i, (row, own) in enumerate(zip(rows, sets))]


def order(rows) -> list[tuple]:
    return sorted((tuple(row) for row in rows), key=str)


def made_up_texts(seed: int) -> list[str | None]:
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    line = " ".join(word() for _ in range(14))
    texts: list[str | None] = [None, "", " \n\t ", "one two", "ONE two", "one two three four five", "É one two three four"]
    for length in (8, 12, 30, 60, 150):
        base = [word() for _ in range(length)]
        for _ in range(16):
            copy = list(base)
            for _ in range(draw.randint(0, max(1, length // 25))):
                copy[draw.randrange(length)] = word()
            texts.append(" ".join(copy[draw.randint(0, 2):]))
    # Short texts that consist mostly of one very common line.
    texts += [" ".join([line, *[word() for _ in range(draw.randint(0, 4))]]) for _ in range(40)]
    texts += [" ".join(word() for _ in range(draw.randint(1, 40))) for _ in range(40)]
    return texts + texts[20:30] + [" ".join(word() for _ in range(70_000))] * 2


def test_equals_all_pairs(spark):
    rows = [(i * 7 % 1000, text, "x") for i, text in enumerate(made_up_texts(1))]
    rows += [rows[30], rows[30], (None, rows[40][1], None), (None, "nothing like the others at all", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    want = plain_groups(rows)
    assert len({row[2] for row in want}) < len(rows) - 60
    assert order(similar_documents(docs).collect()) == order(want)


def test_other_thresholds(spark):
    rows = list(enumerate(made_up_texts(2)[:150]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert order(similar_documents(docs, size=2, percent=55).collect()) == order(plain_groups(rows, 2, 55))


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_frequent_shingles_ask_for_more_matches():
    shortest = 100 - needed(100, 80) + 1
    assert prefix_matches(np.ones(100), shortest, 100) == 1
    assert prefix_matches(np.full(100, 5000.0), shortest, 100) > 3
