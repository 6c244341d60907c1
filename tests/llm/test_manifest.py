"""The Merkle manifest against a plain tree, over made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from eventlens.llm.manifest import folded, leaf_hash, manifest, siblings

FIELDS = ["doc_id", "lang", "text"]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return sha256("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))


def plain_tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root and, for each leaf, its siblings level by level."""
    nodes, proofs = [(leaf, [i]) for i, leaf in enumerate(leaves)], [""] * len(leaves)
    while len(nodes) > 1:
        parents = []
        for start in range(0, len(nodes), 8):
            run = nodes[start:start + 8]
            for place, (_, below) in enumerate(run):
                for i in below:
                    proofs[i] += "".join(node for other, (node, _) in enumerate(run) if other != place)
            parents.append((sha256("".join(node for node, _ in run)), [i for _, below in run for i in below]))
        nodes = parents
    return nodes[0][0], proofs


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    trees: dict = {}
    for row in rows:
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, plain_leaf(row), row))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = {lang: plain_tree([leaf[2] for leaf in sorted(trees[lang])]) for lang in order}
    root, upper = plain_tree([built[lang][0] for lang in order])
    return [(leaf[3][0], leaf[2], built[lang][0], root, sha256(proof + above)) for lang, above in zip(order, upper)
            for leaf, proof in zip(sorted(trees[lang]), built[lang][1])]


def order(rows) -> list[tuple]:
    return sorted((tuple(row) for row in rows), key=str)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1, "": 2, "é": 8}, {"en": 4700, "fr": 513, "de": 64}])
def test_equals_a_plain_tree(spark, sizes):
    rows = [(i * 7919 % 100_003, lang, f"Text {i} é" if i % 5 else None) for lang, size in sizes.items() for i in range(size)]
    if len(rows) > 10:
        rows += [rows[3], rows[3], (None, "en", "no id"), (None, None, None), (5, "en", "long " * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("tree", F.lit("other"))
    lowered = leaf_hash(docs.doc_id, docs.lang, F.lower(docs.text))
    found = manifest(docs, FIELDS, "lang", "doc_id", {"lowered": lowered}).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("steps")), 256).alias("proof"),
        folded(F.col("leaf"), F.col("steps")).alias("again"), folded(F.col("lowered"), F.col("steps")).alias("changed"),
        (F.col("lowered") == F.col("leaf")).alias("same")).collect()
    assert order(row[:5] for row in found) == order(plain_manifest(rows))
    assert all(row["again"] == row["root"] and (row["changed"] == row["root"]) == row["same"] for row in found)
    assert not all(row["same"] for row in found) or len(rows) == 1


def test_empty_table(spark):
    assert manifest(spark.createDataFrame([], "doc_id long, lang string, text string"), FIELDS, "lang", "doc_id").count() == 0
