"""Feature histograms, threshold look-up and feature profiles against plain Python."""

from __future__ import annotations

import os

import numpy as np
import pytest

from eventlens.operators import evaluate
from eventlens.plans import features


def test_feature_histograms_match_numpy(spark):
    rows = [(i % 2, float(i * i % 17), 3.0 if i % 2 else None) for i in range(80)] + [(1, None, 3.0)]
    got = evaluate.feature_histograms(spark.createDataFrame(rows, "label int, a double, b double"), "label",
                                      ["a", "b"]).orderBy("feature", "label", "bin").collect()
    assert len(got) == 75  # b has no values in class 0
    for label in (0, 1):
        cells = [r for r in got if r.feature == "a" and r.label == label]
        values = [r[1] for r in rows if r[0] == label and r[1] is not None]
        density, edges = np.histogram(values, bins=25, density=True)
        assert np.allclose([r.density for r in cells], density) and np.allclose([r.bin_start for r in cells], edges[:-1])
    constant = [r for r in got if r.feature == "b"]
    assert [r.bin for r in constant if r["count"]] == [12] and constant[0].bin_start == 2.5


@pytest.mark.parametrize("chosen,expected", [(0.0, 0.05), (0.505, 0.5), (0.507, 0.51), (1.0, 0.95)])
def test_nearest_threshold(spark, chosen, expected):
    sweep = spark.createDataFrame([("a", i / 100, 0.1, 0.2, float(i)) for i in range(5, 96)],
                                  "by string, threshold double, precision double, recall double, f1 double")
    row = evaluate.nearest_threshold(sweep, chosen).first()
    assert (row.chosen, row.threshold, row.f1) == (chosen, expected, round(expected * 100))


def test_feature_profiles(spark, data_dir):
    rows = features.select_features(spark, os.path.join(data_dir, "sf0.001")).collect()
    full = {r.feature: r.role for r in rows if r.profile == "full"}
    core = {r.feature: r.role for r in rows if r.profile == "core_interpretable"}
    assert (len(full), len(core), sum(v == "categorical" for v in full.values())) == (58, 37, 12)
    assert set(full) - set(core) == {"actor_pair", *[f"emb_pca_{i}" for i in range(1, 21)]}
    assert not {"fatalities", "target_msi", "text_clean"} & set(full)
