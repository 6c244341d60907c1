"""Jobs that use their input several times derive it once."""

from __future__ import annotations

import datetime as dt
from eventlens.plans import evaluate, features, models


def _counted(spark, df):
    """``df`` with an accumulator of the rows that have been derived."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    return df.mapInPandas(count, df.schema), seen


def test_best_models_score_events_once(spark, monkeypatch):
    rows = [(by, i % 2, i / 10) for by in ("a", "b") for i in range(10)]
    scores, seen = _counted(spark, spark.createDataFrame(rows, "by string, label int, score double"))
    monkeypatch.setattr(evaluate, "rule_scores", lambda *_: scores)
    found = evaluate.best_models(spark, "").collect()
    assert {r.model for r in found} == {"a", "b"} and seen.value == len(rows)


def test_modelling_rows_derive_events_once(spark, monkeypatch):
    # Made-up attacks, one a day.
    rows = [(str(i), str(i), dt.date(2026, 3, 1 + i), "log", "x", "iran", "Drone strike", 1.0, 1) for i in range(9)]
    events = spark.createDataFrame(rows, "row_key string, event_id string, event_date date, source string, country string, "
                                         "region string, text string, fatalities double, attack_like_event int")
    absent = {c: "string" for c in ("location", "actor1", "actor2", "event_type", "sub_event_type", "weapon_type",
                                    "target_type", "civilian_targeting", "confidence", "source_url")}
    absent |= {"latitude": "double", "longitude": "double", "target_msi": "double", "has_fatalities": "int"}
    events, seen = _counted(spark, events.selectExpr("*", *[f"cast(null as {kind}) {c}" for c, kind in absent.items()]))
    monkeypatch.setattr(features, "keyed_events", lambda *_: events)
    found = {r.event_id: r for r in models.modelling_rows(spark, "").collect()}
    assert found["8"].past_attacks_7d == 7 and found["8"].days_since_last_attack == 1
    assert seen.value == len(rows)
