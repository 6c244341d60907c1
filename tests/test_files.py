"""Feed file readers (written fixtures read back) and query windows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from eventlens.operators import periods
from eventlens.sources import files

SCHEMA = StructType([StructField("event_id_cnty", StringType()), StructField("fatalities", DoubleType()),
                     StructField("notes", StringType())])


def test_csv_feed_binds_by_name_across_headers(spark, tmp_path):
    # Made-up report rows for the test; the second file orders its columns differently.
    (tmp_path / "acled_iran.csv").write_text('event_id_cnty,fatalities,notes\nIRN1,3,"two\nlines"\nIRN2,x,\n')
    (tmp_path / "acled_israel.csv").write_text("notes,event_id_cnty\nquiet,ISR1\n")
    (tmp_path / "acled_empty.csv").write_text("")
    df = files.read_csv_feed(spark, str(tmp_path / "*.csv"), SCHEMA)
    assert df.columns == ["event_id_cnty", "fatalities", "notes", "source_file"]
    rows = sorted((r.event_id_cnty, r.fatalities, r.notes, r.source_file) for r in df.collect())
    assert rows == [("IRN1", 3.0, "two\nlines", "acled_iran.csv"), ("IRN2", None, None, "acled_iran.csv"),
                    ("ISR1", None, "quiet", "acled_israel.csv")]


def test_csv_feed_missing_path_is_empty(spark, tmp_path):
    df = files.read_csv_feed(spark, str(tmp_path / "absent_*.csv"), SCHEMA)
    assert df.count() == 0 and df.columns == ["event_id_cnty", "fatalities", "notes", "source_file"]


def test_jsonl_feed(spark, tmp_path):
    path = tmp_path / "rss_world.jsonl"
    path.write_text('{"event_id_cnty": "A", "fatalities": 1}\n\n{"event_id_cnty": "B"}\n')
    rows = sorted((r.event_id_cnty, r.fatalities) for r in files.read_jsonl_feed(spark, str(path), SCHEMA).collect())
    assert rows == [("A", 1.0), ("B", None)]
    bad = tmp_path / "bad.jsonl"
    bad.write_text('{"event_id_cnty": "A"}\n{broken\n')
    with pytest.raises(Exception):
        files.read_jsonl_feed(spark, str(bad), SCHEMA).collect()
    assert files.read_jsonl_feed(spark, str(tmp_path / "none_*.jsonl"), SCHEMA).count() == 0


def test_json_feed_items_and_scalars(spark, tmp_path):
    doc = {"last_updated": "2026-03-01T10:00:00Z", "source": "ground",
           "items": [{"timestamp": "2026-03-01T09:00:00Z", "geo": {"lat": 1.5}}, {"timestamp": "x"}]}
    (tmp_path / "ground_feed.json").write_text(json.dumps(doc, indent=2))
    df = files.read_json_feed(spark, str(tmp_path / "ground_feed.json"))
    assert set(df.columns) == {"geo.lat", "timestamp", "feed_last_updated", "feed_source", "item_count"}
    rows = sorted((r["timestamp"], r["geo.lat"], r["feed_source"], r["item_count"]) for r in df.collect())
    assert rows == [("2026-03-01T09:00:00Z", 1.5, "ground", 2), ("x", None, "ground", 2)]


def test_json_feed_empty_items_keeps_one_row(spark, tmp_path):
    (tmp_path / "quiet_feed.json").write_text(json.dumps({"last_updated": "2026-03-02", "items": []}))
    rows = files.read_json_feed(spark, str(tmp_path / "quiet_feed.json")).collect()
    assert len(rows) == 1 and rows[0]["feed_last_updated"] == "2026-03-02" and rows[0]["item_count"] == 0


def test_json_feed_bare_list_is_flattened(spark, tmp_path):
    (tmp_path / "days.json").write_text(json.dumps([{"day": "2026-03-01", "casualties": {"iran": {"killed": 3}}},
                                                    {"day": "2026-03-02"}]))
    df = files.read_json_feed(spark, str(tmp_path / "days.json"))
    assert sorted(df.columns) == ["casualties.iran.killed", "day"]
    assert sorted((r["day"], r["casualties.iran.killed"]) for r in df.collect()) == [
        ("2026-03-01", 3), ("2026-03-02", None)]


def _d(s):
    return dt.date.fromisoformat(s)


def test_day_windows_cover_range(spark):
    df = spark.createDataFrame([("a", "2026-01-01", "2026-03-05"), ("b", "2026-02-01", "2026-02-01"),
                                ("c", "2026-02-02", "2026-02-01"), ("d", None, "2026-02-01")],
                               "k string, start string, end string")
    got = sorted((r.k, r.window_start, r.window_end) for r in periods.day_windows(df, days=30).collect())
    assert got == [("a", _d("2026-01-01"), _d("2026-01-30")), ("a", _d("2026-01-31"), _d("2026-03-01")),
                   ("a", _d("2026-03-02"), _d("2026-03-05")), ("b", _d("2026-02-01"), _d("2026-02-01"))]


def test_month_windows_include_partial_months(spark):
    df = spark.createDataFrame([("a", "2026-01-15", "2026-03-05")], "k string, start string, end string")
    got = sorted((r.window_start, r.window_end) for r in periods.month_windows(df).collect())
    assert got == [(_d("2026-01-15"), _d("2026-01-31")), (_d("2026-02-01"), _d("2026-02-28")),
                   (_d("2026-03-01"), _d("2026-03-05"))]


def test_windows_across_a_year_and_of_one_day(spark):
    df = spark.createDataFrame([("a", "2025-12-30", "2026-01-02")], "k string, start string, end string")
    months = sorted((r.window_start, r.window_end) for r in periods.month_windows(df).collect())
    assert months == [(_d("2025-12-30"), _d("2025-12-31")), (_d("2026-01-01"), _d("2026-01-02"))]
    days = sorted(r.window_start for r in periods.day_windows(df, days=1).collect())
    assert days == [_d("2025-12-30"), _d("2025-12-31"), _d("2026-01-01"), _d("2026-01-02")]


def test_stored_results_know_their_input(spark, tmp_path):
    from eventlens.sources.sinks import is_current, remember_input
    from eventlens.sources.tables import EVENT_FEEDS, table_path

    root = str(tmp_path)
    for name in EVENT_FEEDS:
        spark.range(3).write.parquet(table_path(root, name))
    assert not is_current(spark, "some_result", root)
    remember_input(spark, "some_result", root)
    assert is_current(spark, "some_result", root)
    spark.range(4).write.mode("overwrite").parquet(table_path(root, EVENT_FEEDS[1]))
    assert not is_current(spark, "some_result", root)
