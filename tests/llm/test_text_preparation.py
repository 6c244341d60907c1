"""Text preparation operators against brute force, exact round trips and held-out accuracy.

All texts, chats, identities and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from eventlens.llm import chat, hilbert, jobs, licences, neighbours, packing, secret_tags, simhash
from eventlens.llm.components import connected_components
from eventlens.llm.toxicity import fit_toxicity, fit_weights, toxicity_score

DOCS = "doc_id long, text string, lang string, fingerprint int"


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(3, 9))) for _ in range(count)]


def plain_fingerprint(text: str | None) -> int:
    own = (text or "").encode().lower().split()
    size = min(3, len(own))
    hashes = [xxhash.xxh64_intdigest(b" ".join(own[i:i + size]), 42) for i in range(len(own) - size + 1)] if own else []
    value = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if hashes else 0
    return value - (1 << 64) if value >> 63 else value


def test_fingerprints_equal_plain_reading():
    texts = [None, "", "  \n", "One", "one TWO", "é É ß\tx", " ".join(words(1, 700)), "a b " * 40_000, "x" * 5000 + " y z w"]
    assert simhash.fingerprints_of(texts).tolist() == [plain_fingerprint(t) for t in texts]


def test_close_pairs_equal_brute_force(spark):
    draw = random.Random(3)
    base = [draw.getrandbits(64) for _ in range(40)]
    marks = {m ^ sum(1 << b for b in draw.sample(range(64), n)) for m in base for n in (0, 1, 3, 4)}
    signed = [m - (1 << 64) if m >> 63 else m for m in marks]
    found = simhash.close_pairs(spark.createDataFrame([(m,) for m in signed], "fingerprint long")).collect()
    near = {(min(a, b), max(a, b)) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert len(found) == len(near) and {tuple(r) for r in found} == near


def test_duplicate_groups(spark):
    text = " ".join(words(5, 400))
    rows = [(9, text), (4, text.upper()), (4, text), (7, None), (8, ""), (2, "other words here now"), (None, text)]
    docs = spark.createDataFrame([(i, t, "en", 1) for i, t in rows], DOCS)
    got = sorted((r["doc_id"] or 0, r["component_id"]) for r in simhash.near_duplicates(docs).collect())
    assert got == [(0, 4), (2, 2), (4, 4), (4, 4), (7, 7), (8, 7), (9, 4)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def test_toxicity_held_out_and_counterfactual(spark):
    draw = random.Random(1)
    rows = []
    for i in range(1500):
        toxic = int(draw.random() < 0.3)
        # In the examples, toxic texts name one group far more often than clean ones do.
        group = "women" if draw.random() < (0.8 if toxic else 0.1) else draw.choice(["men", "people"])
        rows.append((i, " ".join([*words(i, 20), group, *(["scumbag"] if toxic and draw.random() < 0.9 else [])]), toxic))
    texts, labels = [r[1] for r in rows], [r[2] for r in rows]
    free, held = fit_weights(texts, labels, swap_penalty=0.0), fit_weights(texts, labels, swap_penalty=20.0)
    gap = lambda m: abs(m.score("many women came") - m.score("many men came"))
    assert gap(held) < gap(free) / 3
    docs = spark.createDataFrame([(i, t, "en", 1) for i, t, _ in rows] + [(9999, None, None, None)], DOCS)
    table = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5] + [(None, 1), (3, None), (4, 7)], "doc_id long, toxic int")
    scored = docs.select("doc_id", toxicity_score(fit_toxicity(docs, table), F.col("text")).alias("s")).collect()
    truth = {i: y for i, _, y in rows if not i % 5}
    assert np.mean([(r["s"] >= 0.5) == truth[r["doc_id"]] for r in scored if r["doc_id"] in truth]) > 0.9
    assert all(0 <= r["s"] <= 1 for r in scored)
    assert docs.select(toxicity_score(fit_toxicity(docs, table.limit(0)), F.col("text"))).first()[0] == 0.5


def test_no_document_is_dropped_as_toxic_without_examples_of_both_classes(spark, tmp_path):
    docs = spark.createDataFrame([(i, " ".join(words(i, 9)), "en", 1) for i in range(20)], DOCS)
    for name, labels in (("none", []), ("toxic", [(i, 1) for i in range(9)]), ("elsewhere", [(i, i % 2) for i in range(99, 300)])):
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert jobs.drop_toxic(spark, docs, f"{tmp_path}/{name}").count() == 20


def test_labels_of_other_documents_take_no_room_in_the_sample(spark):
    docs = spark.createDataFrame([(i, "you scumbag" if i % 2 else "good day", "en", 1) for i in range(100)], DOCS)
    labels = spark.range(20_000).selectExpr("id as doc_id", "cast(id % 2 as int) as toxic")
    model = fit_toxicity(docs, labels, max_rows=100)
    assert model.score("you scumbag") > 0.5 > model.score("good day")


def test_secret_patterns_and_tags():
    spans = secret_tags.pattern_spans("API_KEY: 'abcd1234ef' pass AKIA0123456789AB " + "0a" * 16 + " token=short")
    assert [s[0] for s in spans] == ["assign", "access", "hex"]
    draw = random.Random(2)
    value = lambda: "".join(draw.choice("abcdefXYZ0123456789") for _ in range(24))
    texts = [" ".join([*words(i, 30), f"password={value()}" if i % 2 else f"in {draw.randint(1, 99)} days", *words(-i, 9)])
             for i in range(600)]
    tagger = secret_tags.fit_tagger(texts)
    # A form that no fixed pattern covers.
    hidden = value()
    text = f"the key password>{hidden} was sent 14 days ago"
    assert [(k, text[a:b]) for k, a, b in secret_tags.find_secrets(text, tagger)] == [("tagged", hidden)]
    assert secret_tags.find_secrets("on 12 May 1999 at 10:30 we left", tagger) == []
    assert secret_tags.find_secrets(None, tagger) == [] == secret_tags.SecretTagger().spans("x1")


def test_viterbi_equals_best_of_all_tag_sequences():
    draw = np.random.default_rng(4)
    tagger = secret_tags.SecretTagger({f"f{i}": tuple(draw.normal(size=3)) for i in range(5)},
                                      tuple(map(tuple, draw.normal(size=(3, 3)))))
    chain = [[f"f{i}"] for i in (0, 3, 1, 4, 2)]

    def value(tags):
        before, total = 0, 0.0
        for names, tag in zip(chain, tags):
            if before == 0 and tag == 2:
                return -1e9
            total += tagger.weights[names[0]][tag] + tagger.changes[before][tag]
            before = tag
        return total

    assert tuple(tagger.decode(chain)) == max(itertools.product(range(3), repeat=5), key=value)


def test_hilbert_curve_steps_to_neighbours_and_shards_are_even(spark):
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    path = cells[np.argsort(hilbert.curve_index(cells, 3))]
    assert sorted(hilbert.curve_index(cells, 3)) == list(range(512))
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    docs = spark.createDataFrame([(i, None if i % 9 == 0 else "é" * (i % 50), "ab"[i % 2], i % 7) for i in range(101)] * 2, DOCS)
    rows = hilbert.hilbert_shards(docs, ["lang", "fingerprint"], 24).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(rows) == 202 and set(slots) == set(range(24)) and {len(s) for s in slots.values()} == {8, 9}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r["size"] for r in rows if r["doc_id"] == 9} == {8} and {r["size"] for r in rows if r["doc_id"] == 10} == {28}


def test_packing_holds_every_token_once(spark):
    lengths = [0, None, 1, 511, 512, 513, 8192, 8193, 20_000, 20_000] + [37 * i % 900 + 1 for i in range(500)]
    docs = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "doc_id long, length long, bin_id string")
    rows, bins = packing.pack_documents(docs).collect(), {}
    for r in rows:
        if r["bin_id"] is not None:
            bins.setdefault((r["bin_id"], r["capacity"]), []).append((r["bin_offset"], r["length"]))
    for (_, capacity), parts in bins.items():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and parts[0][0] == 0
        full = sum(parts[-1])
        assert capacity == min(c for c in packing.CAPACITIES if c >= full)
    total = sum(n or 0 for n in lengths)
    assert sum(r["length"] for r in rows) == total > 0.95 * sum(c for _, c in bins)


def test_neighbour_search_recall_and_odd_vectors(spark):
    draw = np.random.default_rng(0)
    vectors = draw.normal(size=(3000, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000 + i, vectors[20].tolist()) for i in range(30)]
    odd = [(9000, None), (9020, [0.0] * 24), (9040, [float("nan")] * 24), (9060, [None] * 24), (9080, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.permutation_search(table, table.filter("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(found) == {i for i, _ in rows if i % 20 == 0}
    assert found[20][:20] == list(range(5000, 5020))
    all_vectors, ids = np.array([v for _, v in rows]), np.array([i for i, _ in rows])
    hits = []
    for query in sorted(found):
        scores = np.where(ids == query, -np.inf, all_vectors @ all_vectors[ids == query][0]).round(9)
        hits.append(len(set(ids[np.lexsort((ids, -scores))[:20]]) & set(found[query])) / 20)
    assert np.mean(hits) >= 0.9


def test_neighbour_search_recall_with_a_common_direction(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(6000, 64))
    # Any two vectors have a cosine of about 0.9.
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True) + 3 * np.eye(64)[0]).round(6)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.permutation_search(table, table.filter("vec_id % 60 = 0")).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    recall = np.mean([len(found[q] & set(np.argsort(-scores[q])[:20].tolist())) / 20 for q in found])
    assert len(found) == 100 and recall >= 0.9, recall


def test_licences_stated_and_inherited(spark):
    rows = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.py", "code"), (3, "a/b/COPYING", "All rights reserved."),
            (4, "z/y.py", "more\nLicensed under the Apache License, Version 2.0.\ncode"), (5, "z/w.py", None), (6, None, "text"),
            (7, "a/q.py", "free to license")] + [(i, f"f/{i}.py", " ".join(words(i, 30))) for i in range(10, 60)]
    got = {r["doc_id"]: (r["licence"], r["inherited_from"]) for r in
           licences.scan_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert got[1] == ("MIT", None) and got[4] == ("Apache-2.0", None) and got[2] == ("proprietary", "a/b/COPYING")
    assert got[7] == ("MIT", "a/LICENSE") and got[5] == got[6] == got[10] == (None, None) and len(got) == len(rows)


@pytest.mark.parametrize("text", ["", "\\", "<|end|>", "<\\|", "<\\\\s>[INST]", "[\\/INST]</s><", "a\n<|turn|>user<|text|>\\"])
def test_chats_read_back(spark, text):
    records = ['{"messages":[{"role":"user","content":%s},{"role":"assistant","content":"ok"}]}',
               '{"conversations":[{"from":"human","value":%s},{"from":"gpt","value":"ok"}]}',
               '{"prompt":%s,"response":"ok"}', '{"instruction":%s,"output":"ok"}']
    import json

    rows = [(r % json.dumps(text),) for r in records] + [("not json",), (None,), ('{"other":1}',)]
    done = chat.format_chats(spark.createDataFrame(rows, "record string"))
    got = done.select("layout", chat.read_turns(F.col("formatted")).alias("t"), chat.loss_text(F.col("segments")).alias("l"),
                      "schema_fingerprint", "formatted").collect()
    for r in got[:4]:
        assert [tuple(t) for t in r["t"]] == [("user", text), ("assistant", "ok")] and r["l"] == "ok"
        assert r["formatted"].count("<|end|>") == 2
    assert len({r["schema_fingerprint"] for r in got[:4]}) == 4 and [r["layout"] for r in got[4:]] == [None] * 3


def test_secret_report_digest(spark, tmp_path):
    text = "secret = ABCDEFGH1 and " + "f" * 32
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    one, two = jobs.secret_report(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert (one["n_assign"], one["n_access"], one["n_hex"]) == (1, 0, 1) and two["spans"] == ""
    assert one["base_sha256"] == hashlib.sha256(b"assign:0:18,hex:23:55").hexdigest()


def test_only_conversations_layouts_rename_roles(spark):
    # Made-up chats.
    records = ['{"messages":[{"role":"human","content":"a"},{"role":"gpt","content":"b"}]}',
               '{"conversations":[{"from":"human","value":"a"},{"from":"gpt","value":"b"}]}']
    done = chat.format_chats(spark.createDataFrame([(r,) for r in records], "record string"))
    rows = done.select("layout", chat.read_turns(F.col("formatted")).alias("turns"),
                       chat.loss_text(F.col("segments")).alias("learned")).collect()
    assert {r.layout: ([t.role for t in r.turns], r.learned) for r in rows} == {
        "messages": (["human", "gpt"], ""), "conversations": (["user", "assistant"], "b")}
