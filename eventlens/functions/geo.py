"""Coordinates and the regional map box."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regional map box: inclusive latitude and longitude bounds.
MAP_BOX = {"lat_min": 12.0, "lat_max": 42.0, "lon_min": 12.0, "lon_max": 76.0}


def in_map_box(lat: Column, lon: Column) -> Column:
    return (lat.isNotNull() & lon.isNotNull()
            & lat.between(MAP_BOX["lat_min"], MAP_BOX["lat_max"])
            & lon.between(MAP_BOX["lon_min"], MAP_BOX["lon_max"]))


def parse_position(col: Column | str) -> tuple[Column, Column]:
    """'[lon, lat]' text to (lon, lat) doubles; empty or unreadable text gives (0, 0)."""
    c = F.col(col) if isinstance(col, str) else col
    arr = F.from_json(c, "array<double>")
    lon = F.coalesce(F.try_element_at(arr, F.lit(1)), F.lit(0.0))
    lat = F.coalesce(F.try_element_at(arr, F.lit(2)), F.lit(0.0))
    return lon, lat
