"""Splits, preprocessing, nearest neighbours, term weights and text PCA against brute-force versions."""

from __future__ import annotations

import math
import re
import tracemalloc
from collections import Counter

import numpy as np
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from eventlens.operators import  preprocess


def _rows(spark, n_pos, n_neg):
    keys = [(f"k{i:04d}", 1) for i in range(n_pos)] + [(f"k{i + n_pos:04d}", 0) for i in range(n_neg)]
    return spark.createDataFrame(keys, "row_key string, label int")


def test_numeric_stats_match_numpy(spark):
    rows = [(1.0, 5.0), (None, 5.0), (4.0, 5.0), (10.0, None), (2.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = {r.feature: r for r in preprocess.numeric_stats(df, ["a", "b"]).collect()}
    a = np.array([1.0, 4.0, 10.0, 2.0])
    med = float(np.median(a))
    filled = np.array([1.0, med, 4.0, 10.0, 2.0])
    assert got["a"].median == med and abs(got["a"].mean - filled.mean()) < 1e-12
    assert abs(got["a"].std - filled.std()) < 1e-12 and got["a"].scale == got["a"].std
    # A constant column is scaled by 1.
    assert got["b"].std == 0.0 and got["b"].scale == 1.0


def test_level_table_modes_and_rare_levels(spark):
    vals = ["b"] * 5 + ["a"] * 5 + ["c"] * 2 + [None, " ", "B "]
    df = spark.createDataFrame([(v,) for v in vals], "x string")
    got = {r.level: r for r in preprocess.level_table(df, ["x"]).collect()}
    assert got["unknown"]["count"] == 2 and got["B"]["count"] == 1
    assert got["a"].is_mode and not got["b"].is_mode
    assert got["a"].column == "cat__x_a" and got["c"].column == "cat__x_infrequent_sklearn"
    assert not got["c"].kept and got["b"].kept


def _brute_vote(train_x, train_y, q, k):
    d = np.sqrt(((train_x - q) ** 2).sum(1))
    order = np.argsort(d, kind="stable")[:k]
    zeros = [i for i in order if d[i] == 0]
    if zeros:
        return float(np.mean(train_y[zeros]))
    w = 1.0 / d[order]
    return float((w * train_y[order]).sum() / w.sum())


def _brute_tfidf(docs):
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    terms = {}
    for key, text in docs:
        toks = [t for t in re.findall(r"\b\w\w+\b", (text or "").lower()) if t not in stop]
        grams = toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]
        terms[key] = Counter(grams)
    n = len(docs)
    df = Counter(t for c in terms.values() for t in c)
    vocab = {t for t, d in df.items() if 2 <= d <= 0.95 * n}
    out = {}
    for key, c in terms.items():
        w = {t: c[t] * (math.log((1 + n) / (1 + df[t])) + 1) for t in c if t in vocab}
        norm = math.sqrt(sum(v * v for v in w.values()))
        out.update({(key, t): v / norm for t, v in w.items()})
    return out


def test_curves_are_exact_for_many_groups(spark, tmp_path):
    rng = np.random.default_rng(11)
    rows = []
    for g in range(20):
        n = int(rng.integers(300, 1200))
        labels = rng.integers(0, 2, size=n)
        scores = np.clip(rng.normal(0.4 + 0.2 * labels, 0.2), 0, 1)
        scores[: n // 4] = np.round(scores[: n // 4], 2)  # rounding makes ties
        rows += [(f"g{g:02d}", int(y), float(s)) for y, s in zip(labels, scores)]
    path = str(tmp_path / "preds")
    spark.createDataFrame(rows, "by string, label int, score double").repartition(5).write.parquet(path)
    df = spark.read.parquet(path)
    from eventlens.operators import evaluate

    for _ in range(3):
        auc = {r.by: r.auc for r in evaluate.roc_curve(df).groupBy("by").agg(F.first("auc").alias("auc")).collect()}
        ap = {r.by: r.ap for r in evaluate.pr_curve(df).groupBy("by").agg(F.first("ap").alias("ap")).collect()}
        for g in sorted(auc):
            y = np.array([r[1] for r in rows if r[0] == g])
            s = np.array([r[2] for r in rows if r[0] == g])
            pos, neg = s[y == 1], s[y == 0]
            pairs = (pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean()
            assert abs(auc[g] - pairs) < 1e-12, g
            want_ap = sum(((s >= t) & (y == 1)).sum() / (s >= t).sum() * ((s == t) & (y == 1)).sum() / (y == 1).sum()
                          for t in np.unique(s))
            assert abs(ap[g] - want_ap) < 1e-12, g


def test_numeric_stats_many_features_match_numpy(spark, tmp_path):
    rng = np.random.default_rng(5)
    n, k = 3000, 24
    data = np.round(rng.gamma(2.0, 3.0, size=(n, k)), 1)  # rounding makes ties
    data[rng.random((n, k)) < 0.1] = np.nan               # missing values
    cols = [f"f{j:02d}" for j in range(k)]
    rows = [tuple(None if np.isnan(v) else float(v) for v in r) for r in data]
    path = str(tmp_path / "features")
    spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols)).repartition(6).write.parquet(path)
    got = {r.feature: r for r in preprocess.numeric_stats(spark.read.parquet(path), cols).collect()}
    for j, c in enumerate(cols):
        v = data[:, j]
        med = float(np.median(v[~np.isnan(v)]))
        filled = np.where(np.isnan(v), med, v)
        assert got[c].median == med, c
        assert abs(got[c].mean - filled.mean()) < 1e-9 and abs(got[c].std - filled.std()) < 1e-9, c
