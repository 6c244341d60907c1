"""Known places, and the feed records that take their place and country from them."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from eventlens.operators.places import add_place, known_places
from eventlens.plans import feed

REPORTS = "location string, country string, latitude double, longitude double"
POINTS = "id int, lat double, lon double, text string"

# Places and texts made up for these tests.
PLACES = [("Alva", "Northland", 33.5, 35.5), ("Brin", "Northland", 33.9, 35.9), ("Cole", "Southland", 31.2, 36.4),
          ("Dorn", None, 20.1, 50.1)]


def test_nearest_known_place_matches_brute_force(spark):
    known = known_places(spark.createDataFrame(PLACES, REPORTS))
    points = [(i, 31.0 + (i * 37 % 60) / 20, 34.6 + (i * 53 % 60) / 20, "") for i in range(60)]
    got = {r.id: r.known_place for r in add_place(spark.createDataFrame(points, POINTS), known, "lat", "lon", "text")
           .collect()}
    assert len(got) == len(points)
    for i, lat, lon, _ in points:
        near = [(math.hypot(y - lat, (x - lon) * math.cos(math.radians(lat))), name) for name, _, y, x in PLACES
                if abs(y - lat) <= 1 and abs(x - lon) <= 1]
        assert got[i] == (min(near)[1] if near else None)


def test_named_place_wins_and_odd_rows_stay(spark):
    reports = PLACES + [("Alva", "Northland", 33.5, 35.5), ("Alwa", "Northland", 33.5, 35.5), ("", "Northland", 33.0, 35.0),
                        (None, None, 33.0, 35.0), ("Nowhere", "Far", None, None), ("Outside", "Far", 80.0, 10.0)]
    known = known_places(spark.createDataFrame(reports, REPORTS))
    points = [(1, 33.5, 35.5, None), (2, 33.5, 35.5, "depot in BRIN"), (3, None, None, "Brin"), (4, 41.0, 13.0, "Brin"),
              (5, 20.0, 50.0, ""), (5, 20.0, 50.0, ""), (6, float("nan"), 35.5, "Alva")]
    rows = add_place(spark.createDataFrame(points, POINTS), known, "lat", "lon", "text").collect()
    assert sorted((r.id, r.known_place, r.known_country) for r in rows if r.known_country) == [
        (1, "Alva", "Northland"), (2, "Brin", "Northland")]
    assert sorted((r.id, r.known_place) for r in rows if not r.known_country) == [
        (3, None), (4, None), (5, "Dorn"), (5, "Dorn"), (6, None)]


def test_no_known_places(spark):
    known = known_places(spark.createDataFrame([], REPORTS))
    row = add_place(spark.createDataFrame([(1, 33.5, 35.5, "Alva")], POINTS), known, "lat", "lon", "text").first()
    assert (row.known_place, row.known_country) == (None, None)


def test_feed_records_are_complete(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = os.path.join(data_dir, folder)
        if not os.path.isdir(root):
            continue
        records = feed.feed_records(spark, root)
        needed = ["title", "location", "country", "summary", "type", "severity", "metadata", "actors"]
        bad = records.filter(~F.col("severity").isin("LOW", "MEDIUM", "HIGH", "CRITICAL") | (F.size("actors") > 3)
                             | (F.size("metadata.keywords") > 5) | (F.length("summary") > 423)
                             | F.greatest(*[F.col(c).isNull() for c in needed]))
        assert records.count() > 0 and bad.count() == 0


def test_strike_reports_find_their_country(spark, data_dir):
    rows = feed.infer_country(spark, os.path.join(data_dir, "sf0.001"))
    placed = rows.filter(F.col("Latitude").isNotNull() & ~F.isnan("Latitude"))
    assert placed.filter(F.col("country") != "Unknown").count() > 0.5 * placed.count()
