"""Feed faults, the report stream and the alert forecast, over made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from eventlens.operators.forecast import forecast_levels
from eventlens.operators.periods import month_windows
from eventlens.operators.reports import corroborate
from eventlens.plans import monitor
from eventlens.session import output_path, scope_of
from eventlens.sources.sinks import read_stored
from eventlens.streaming.current import follow_reports, read_current

REPORTS = "event_id_cnty string, timestamp string, fatalities string"
START = dt.date(2026, 5, 1)


def plain_current(rows: list[tuple]) -> set[tuple]:
    found = {}
    for name, edited, deaths in rows:
        text = (edited or "").strip()
        time = int(text) if text.isascii() and text.isdigit() else None
        try:
            count = float(deaths)
        except (TypeError, ValueError):
            count = 0.0
        found.setdefault(name, []).append((-1 if time is None else time, count))
    return {(name, None if max(own)[0] < 0 else max(own)[0], max(own)[1], min(c for _, c in own), max(c for _, c in own),
             len(own)) for name, own in found.items()}


def run_stream(spark, folder, most_files=None) -> set[tuple]:
    follow_reports(spark, str(folder / "in"), str(folder / "out"), str(folder / "checkpoint"), most_files).awaitTermination()
    return {tuple(row) for row in read_current(spark, str(folder / "out")).collect()}


def test_reports_in_any_order_and_over_restarts(spark, tmp_path):
    draw = random.Random(3)
    rows = [(f"IRN{draw.randint(1, 12)}", draw.choice([" 100 ", "200", "300", "300", None, "soon", "4e2"]),
             draw.choice(["1", " 4 ", "3.0", "12 killed", "", None])) for _ in range(90)]
    rows += [rows[0]] * 3 + [("irn1", None, None), ("IRN1 ", "5", "2")]
    for name in ("one way", "other way"):
        folder = tmp_path / name
        draw.shuffle(rows)
        for start in range(0, len(rows), 20):
            spark.createDataFrame(rows[start:start + 20], REPORTS).coalesce(1).write.mode("append").parquet(str(folder / "in"))
            # Some runs find one new file, others several; each goes on from the checkpoint.
            if start in (0, 60):
                assert run_stream(spark, folder, 1) == plain_current(rows[:start + 20])
        assert run_stream(spark, folder) == plain_current(rows)
        assert run_stream(spark, folder) == plain_current(rows)


def test_no_reports_yet(spark, tmp_path):
    spark.createDataFrame([], REPORTS).write.parquet(str(tmp_path / "in"))
    assert run_stream(spark, tmp_path) == set()


def test_undated_rows_are_set_aside_with_their_feed(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    problems = {(row["feed"], row["problem"]): row["affected"] for row in monitor.audit_feeds(spark, root).collect()}
    assert len(problems) == 12
    aside = read_stored(spark, "quarantine", scope=root)
    stored = {row["feed"]: row["count"] for row in aside.groupBy("feed").count().collect()}
    assert stored == {feed: n for (feed, problem), n in problems.items() if problem == "undated" and n}
    texts = aside.filter("feed = 'acled_events'").select(F.get_json_object("record", "$.event_date").alias("text"))
    assert texts.filter("text is null").count() == 0


def test_repeated_reports_do_not_corroborate(spark):
    day, rows = dt.date(2026, 1, 2), []
    for source, event, deaths in [("a", "1", 2.0), ("a", "1", 5.0), ("a", "1", 5.0), ("a", "2", 1.0), ("b", "1", 0.0)]:
        rows.append((day, source, event, 30.04, 40.0, deaths, 1))
    rows += [(day, "c", "9", float("nan"), 40.0, 3.0, 1), (day, "c", "9", None, 40.0, 3.0, 1), (day, "c", "9", 30.0, 40.0, 3.0, 0)]
    schema = ("event_date date, source string, event_id string, latitude double, longitude double, fatalities double, "
              "attack_like_event int")
    found = [tuple(row) for row in corroborate(spark.createDataFrame(rows, schema)).collect()]
    assert found == [(day, 30.0, 40.0, ["a", "b"], 3, 0.0, 6.0, True)]
    alone = corroborate(spark.createDataFrame(rows[:4], schema)).first()
    assert (alone["lowest_toll"], alone["highest_toll"], alone["corroborated"]) == (6.0, 6.0, False)


def test_month_windows_clip_both_ends(spark):
    ranges = spark.createDataFrame([(dt.date(2026, 1, 20), dt.date(2026, 3, 5)), (START, START)], "start date, end date")
    found = sorted((str(row["window_start"]), str(row["window_end"])) for row in month_windows(ranges).collect())
    assert found == [("2026-01-20", "2026-01-31"), ("2026-02-01", "2026-02-28"), ("2026-03-01", "2026-03-05"),
                     ("2026-05-01", "2026-05-01")]


def made_up_panel(spark, changed: dt.date | None = None, levels=(0, 2)):
    """Two regions, one with deaths every other week and gaps in between, and a third that appears late."""
    rows = []
    for n in range(150):
        day = dt.date(2026, 1, 1) + dt.timedelta(days=n)
        grave = n // 7 % 2
        for region in ("east", "west"):
            if n % 11 == 5 and region == "west":
                continue
            level = levels[1] if grave and region == "east" else levels[0]
            rows.append((day, region, 20.0 * level, level))
    rows.append((dt.date(2026, 5, 20), "north", 0.0, 0))
    signals = ["event_count", "gdelt_mentions", "material_conflict_events", "strike_events", "airspace_restrictions",
               "incident_events", "rss_urgency_score"]
    panel = spark.createDataFrame(rows, "event_date date, region string, target_total_fatalities double, target_alert_level int")
    panel = panel.withColumns({s: F.col("target_total_fatalities") / (i + 2) for i, s in enumerate(signals)})
    if changed:
        for name in ("target_total_fatalities", *signals):
            panel = panel.withColumn(name, F.when(F.col("event_date") == changed, 900.0).otherwise(F.col(name)))
        panel = panel.withColumn("target_alert_level", F.when(F.col("event_date") == changed, 1).otherwise(
            F.col("target_alert_level")))
    return panel


def forecasts(panel) -> dict:
    return {(row["event_date"], row["region"]): (row["predicted_level"], round(row["confidence"], 9))
            for row in forecast_levels(panel, "2026-05-01").collect()}


def test_forecasts_use_earlier_days_only(spark):
    day = dt.date(2026, 5, 10)
    before, after = forecasts(made_up_panel(spark)), forecasts(made_up_panel(spark, changed=day))
    assert before.keys() == after.keys() and (dt.date(2026, 5, 20), "north") in before
    assert all(before[key] == after[key] for key in before if key[0] <= day)
    assert any(before[key] != after[key] for key in before if key[0] > day)
    assert {level for level, _ in [*before.values(), *after.values()]} == {0, 2}
    assert all(1 / 3 <= confidence <= 1 for _, confidence in before.values())


def test_forecasts_find_grave_weeks(spark):
    panel = made_up_panel(spark)
    found = [row for row in forecast_levels(panel, "2026-05-01").collect() if row["region"] != "north"]
    right = sum(row["actual_level"] == row["predicted_level"] for row in found)
    assert right / len(found) > 0.8


def test_a_single_known_level_is_certain(spark):
    assert set(forecasts(made_up_panel(spark, levels=(1, 1))).values()) == {(1, 1.0)}


def test_forecasts_are_published(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = monitor.forecast_alert_level(spark, root)
    stored = spark.read.json(output_path(spark, "exports", scope_of(root), "alert_forecast"))
    assert sorted(stored.columns) == ["confidence", "date", "predicted_level", "region"]
    assert stored.count() == rows.count() > 30
    assert rows.filter("predicted_level is null or predicted_level not between 0 and 2 or confidence < 0.333").count() == 0
    assert rows.groupBy("event_date", "region").count().filter("count > 1").count() == 0
