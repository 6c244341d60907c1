"""Fitted jobs over the smallest landed tables: closed forms and the laws their results must obey."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.operators import preprocess
from eventlens.plans import models


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _matrix(enc, df, cols):
    rows = preprocess.encoded_matrix(enc, df).select("row_key", "x", *cols).orderBy("row_key").collect()
    return rows, np.array([r.x for r in rows], dtype=float)


def test_numeric_statistics_use_known_coordinates_only(spark, root):
    from eventlens.plans.profile import attack_events

    known = [r.latitude for r in attack_events(spark, root).filter(
        "event_date >= '2026-01-01' AND event_date < '2026-05-01'").select("latitude").collect()]
    median = np.median([v for v in known if v is not None])
    filled = np.array([median if v is None else v for v in known])
    got = next(r for r in models.prepare_numeric(spark, root).collect() if r.feature == "latitude")
    assert None in known and np.allclose([got.median, got.mean, got.std], [median, filled.mean(), filled.std()])


def test_ridge_matches_closed_form(spark, root):
    rows = models.regression_rows(spark, root)
    model, enc, pred = models.fit_regression(rows, "ridge", *models.REGRESSION_SETS["structured"])
    train_rows, x = _matrix(enc, rows.filter("split = 'train'"), ["target_msi"])
    y = np.array([r.target_msi for r in train_rows])
    xm, ym = x.mean(0), y.mean()
    xc, yc = x - xm, y - ym
    beta = np.linalg.solve(xc.T @ xc + models.RIDGE_ALPHA * np.eye(x.shape[1]), xc.T @ yc)
    test_rows, xt = _matrix(enc, rows.filter("split = 'test'"), [])
    want = np.maximum(xt @ beta + (ym - xm @ beta), 0.0)
    got = {r.row_key: r.prediction for r in pred.collect()}
    assert np.allclose([got[r.row_key] for r in test_rows], want, atol=1e-6)


def test_saved_classifier_scores_its_test_rows_exactly(spark, root):
    saved = {r.row_key: r.fatality_probability for r in models.train_fatality_classifier(spark, root).collect()}
    scored = models.score_events(spark, root)
    again = {r.row_key: r.fatality_probability for r in scored.filter(F.col("row_key").isin(list(saved))).collect()}
    assert saved and again == saved
    assert scored.filter((F.col("fatality_probability") < 0) | (F.col("fatality_probability") > 1)).count() == 0


def test_forest_predictions_stay_within_training_targets(spark, root):
    rows = models.regression_rows(spark, root)
    top = rows.filter("split = 'train'").agg(F.max("target_msi")).first()[0]
    pred = models.random_forest_regression(spark, root)
    lo, hi = pred.agg(F.min("prediction"), F.max("prediction")).first()
    assert 0.0 <= lo and hi <= top + 1e-12


def test_gaussian_nb_matches_numpy(spark, root):
    rows = models.classification_rows(spark, root)
    train = rows.filter("split = 'train'")
    enc = preprocess.fit_encoding(train, models.CORE_NUMERIC, models.CORE_CATEGORICAL, scale=True)
    train_rows, x = _matrix(enc, train, ["label"])
    y = np.array([r.label for r in train_rows])
    eps = 1e-9 * x.var(0).max()
    test_rows, xt = _matrix(enc, rows.filter("split = 'test'"), [])
    logp = []
    for c in (0, 1):
        xc = x[y == c]
        mu, var = xc.mean(0), xc.var(0) + eps
        ll = -0.5 * (np.log(2 * np.pi * var) + (xt - mu) ** 2 / var).sum(1)
        logp.append(np.log(len(xc) / len(x)) + ll)
    want = 1.0 / (1.0 + np.exp(logp[0] - logp[1]))
    got = {r.row_key: r.probability for r in models.gaussian_nb(spark, root).collect()}
    assert np.allclose([got[r.row_key] for r in test_rows], want, atol=1e-6)


def test_algorithms_share_encoded_rows_and_forests_grow_the_same_trees(spark, root, monkeypatch):
    monkeypatch.setattr(models, "FOREST_TREES", 3)
    enc, train, test = models.encode_regression(models.regression_rows(spark, root), *models.REGRESSION_SETS["structured"])
    plain = models._regressor("random_forest", train).setCacheNodeIds(False).fit(train)
    forest, pred = models.fit_encoded_regression(train, test, "random_forest")
    assert forest.toDebugString.split("\n", 1)[1] == plain.toDebugString.split("\n", 1)[1]
    _, ridge = models.fit_encoded_regression(train, test, "ridge")
    assert pred.count() == ridge.count() == test.count() > 0
