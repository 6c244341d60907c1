"""Landing, API page unpacking, map payload splitting, catalog unions and the extra grids."""

from __future__ import annotations

import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.operators import grid
from eventlens.sources import api, catalog, landing


# ---------------------------------------------------------------- column names

def test_clean_names_examples():
    assert landing.clean_names(["Geo.Lat", "geo lat", "%%"]) == ["geo_lat", "geo_lat_2", "column"]
    assert landing.clean_names(["a", "a", "a_2"]) == ["a", "a_2", "a_2_2"]
    assert landing.clean_names(["_PARTITIONTIME", "ActionGeo_Lat", "from"]) == [
        "partitiontime", "actiongeo_lat", "from"]


def _brute_clean(names):
    out = []
    for n in names:
        base = re.sub(r"[^0-9A-Za-z_]+", "_", n).strip("_").lower() or "column"
        cand, k = base, 1
        while cand in out:
            k += 1
            cand = f"{base}_{k}"
        out.append(cand)
    return out


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="aA_ .%-2", max_size=5), max_size=8))
def test_clean_names_are_unique_and_safe(names):
    got = landing.clean_names(names)
    assert got == _brute_clean(names)
    assert len(set(got)) == len(got)
    assert all(re.fullmatch(r"[a-z0-9_]+", n) for n in got)


def test_sanitize_and_land(spark, tmp_path):
    df = spark.createDataFrame([(1, 2, 3)], "`Geo.Lat` int, `geo lat` int, `%%` int")
    assert landing.sanitize_columns(df).columns == ["geo_lat", "geo_lat_2", "column"]
    paths = landing.land_tables({"Feed_Iran.csv": df}, str(tmp_path))
    assert list(paths) == ["feed_iran"]
    # Landing again replaces the earlier copy instead of appending to it.
    landing.land_tables({"Feed_Iran.csv": df}, str(tmp_path))
    back = spark.read.parquet(paths["feed_iran"])
    assert back.columns == ["geo_lat", "geo_lat_2", "column"] and back.count() == 1


# ---------------------------------------------------------------- API pages

RECORD = "id string, n double, tags array<string>"


def _pages(spark, bodies):
    return spark.createDataFrame([("ir", "2026-01-01", "2026-01-30", b) for b in bodies],
                                 "query_country string, window_start string, window_end string, body string")


def test_unpack_pages_tags_records(spark):
    from pyspark.sql.types import _parse_datatype_string

    bodies = [json.dumps({"success": True, "data": [{"id": "a", "n": 1.5, "tags": ["x"]}, {"id": "b"}]}),
              json.dumps({"success": True, "data": []}),
              json.dumps({"success": True})]
    out = api.unpack_pages(_pages(spark, bodies), _parse_datatype_string(RECORD),
                           tags=["query_country", "window_start", "window_end"])
    rows = sorted(out.collect())
    assert out.columns == ["id", "n", "tags", "query_country", "window_start", "window_end"]
    assert [(r.id, r.n, r.tags, r.query_country) for r in rows] == [("a", 1.5, ["x"], "ir"), ("b", None, None, "ir")]


def test_unpack_pages_fails_on_unsuccessful_page(spark):
    from pyspark.sql.types import _parse_datatype_string

    bodies = [json.dumps({"success": True, "data": [{"id": "a"}]}),
              json.dumps({"success": False, "error": "quota exceeded"})]
    out = api.unpack_pages(_pages(spark, bodies), _parse_datatype_string(RECORD))
    with pytest.raises(Exception, match="quota exceeded"):
        out.select("id").collect()


def test_unpack_pages_flag_required(spark):
    from pyspark.sql.types import _parse_datatype_string

    bodies = [json.dumps({"data": [{"id": "a"}]})]
    schema = _parse_datatype_string(RECORD)
    assert api.unpack_pages(_pages(spark, bodies), schema).count() == 1
    with pytest.raises(Exception, match="provider page failed"):
        api.unpack_pages(_pages(spark, bodies), schema, ok_field="ok", ok_required=True).count()


# ---------------------------------------------------------------- map payloads

def test_split_map_payload(spark):
    payload = {
        "strikes": [{"id": "s1", "actor": "A", "from": [35.1, 33.2], "to": [51.4, 35.7], "severity": "high"},
                    {"id": "s2", "actor": "B"}],
        "missiles": [{"id": "m1", "type": "missile"}],
        "targets": [{"id": "t1", "status": "STRUCK", "position": [51.0, 35.0], "name": "Depot"}],
        "heatPoints": [{"lat": 35.0, "lon": 51.0, "weight": 2.0}],
        "actorMeta": {"a1": {"name": "Actor one", "side": "blue"}, "a2": {"name": "Actor two"}},
    }
    df = spark.createDataFrame([("p1", json.dumps(payload))], "payload_id string, body string")
    tables = api.split_map_payload(df)
    counts = {name: t.count() for name, t in tables.items()}
    assert counts == {"map_strikes": 2, "map_missiles": 1, "map_targets": 1, "map_assets": 0,
                      "map_threatzones": 0, "map_heatpoints": 1, "map_actor_meta": 2}
    s1 = tables["map_strikes"].filter("id = 's1'").first()
    assert s1["from"] == [35.1, 33.2] and s1["to"] == [51.4, 35.7] and s1["payload_id"] == "p1"
    meta = {r.actor_id: (r["name"], r.side) for r in tables["map_actor_meta"].collect()}
    assert meta == {"a1": ("Actor one", "blue"), "a2": ("Actor two", None)}


# ---------------------------------------------------------------- catalog unions

def test_union_tables_like(spark):
    spark.createDataFrame([("1", 2.0)], "id string, x double").createOrReplaceTempView("ev_alpha_2026")
    spark.createDataFrame([("2", "k")], "id string, y string").createOrReplaceTempView("ev_beta_2026")
    spark.createDataFrame([("3",)], "id string").createOrReplaceTempView("ev_beta_2025")
    out = catalog.union_tables_like(spark, "ev_*_2026")
    rows = sorted((r.id, r.x, r.y, r.source) for r in out.collect())
    assert rows == [("1", 2.0, None, "ev_alpha_2026"), ("2", None, "k", "ev_beta_2026")]
    with pytest.raises(ValueError):
        catalog.union_tables_like(spark, "nothing_*")


# ---------------------------------------------------------------- extra grids

def test_ucdp_grid_against_brute_force(spark):
    rows = [("1", "2026-03-01", 35.25, 51.35, "3"), ("1", "2026-03-01", 35.21, 51.34, "2"),
            ("2", "2026-03-01 00:00:00", 35.2, 51.3, "bad"), ("3", None, None, None, None),
            ("4", "2026-03-02", 35.35, 51.45, "1.5")]
    df = spark.createDataFrame(rows, "id string, date_start string, latitude double, longitude double, best string")
    got = {(r.event_date.isoformat() if r.event_date else None, r.lat_bin, r.lon_bin): (r.ucdp_best, r.ucdp_events)
           for r in grid.ucdp_grid(df).collect()}
    # Cells round halves to even on the tenths: 35.25 -> 35.2, 51.35 -> 51.4.
    assert got == {("2026-03-01", 35.2, 51.3): (2.0, 2), ("2026-03-01", 35.2, 51.4): (3.0, 1),
                   (None, None, None): (0.0, 1), ("2026-03-02", 35.4, 51.4): (1.5, 1)}


def test_gdelt_timeline_sums_points(spark):
    rows = [("IR", [("20260301T000000Z", 4, -2.0), ("20260301T120000Z", 6, -4.0), ("20260302T000000Z", 1, None)]),
            ("IS", [("20260301T000000Z", 2, 1.0)])]
    df = spark.createDataFrame(rows, "country_code string, timeline array<struct<date:string, value:long, tone:double>>")
    got = {(r.event_date.isoformat(), r.country_code): (r.gdelt_mentions, r.avg_tone, r.material_conflict_events)
           for r in grid.gdelt_timeline(df).collect()}
    assert got == {("2026-03-01", "IR"): (10.0, -3.0, 0), ("2026-03-02", "IR"): (1.0, 0.0, 0),
                   ("2026-03-01", "IS"): (2.0, 1.0, 0)}
    assert grid.gdelt_timeline(df).filter(F.col("gdelt_articles") != F.col("gdelt_event_count")).count() == 0


def test_landing_job_replaces_earlier_copies(spark, data_dir):
    import os

    from eventlens.plans import landing as landing_jobs
    from eventlens.session import output_path, scope_of
    from eventlens.sources.tables import read_table

    root = os.path.join(data_dir, "sf0.001")
    report = landing_jobs.sanitize_column_names(spark, root)
    landing_jobs.sanitize_column_names(spark, root)
    dest = output_path(spark, "landed", scope_of(root))
    for name in ["gdelt_events", "strike_log", "map_strikes"]:
        landed = spark.read.parquet(f"{dest}/{name}")
        assert landed.count() == read_table(spark, root, name).count()
        want = [r.clean_name for r in report.filter(F.col("table_name") == name).orderBy("position").collect()]
        assert landed.columns == want
    assert "partitiontime" in spark.read.parquet(f"{dest}/gdelt_events").columns


def test_unpack_pages_without_a_success_flag(spark):
    from pyspark.sql.types import _parse_datatype_string

    bodies = [json.dumps({"Result": [{"id": "u1", "n": 3.0}], "TotalPages": 2}), json.dumps({"Result": []})]
    out = api.unpack_pages(_pages(spark, bodies), _parse_datatype_string(RECORD), rows_field="Result", ok_field=None)
    assert [(r.id, r.n) for r in out.collect()] == [("u1", 3.0)]
