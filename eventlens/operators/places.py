"""Place and country of a point, learnt from where earlier reports located theirs.

Reports that name a place are reduced to one known place per quarter-degree
cell of the map box. Each degree tile then lists the known places in and
around it, so that a point finds its nearest one in a single equi-join. The
map box bounds both tables whatever the number of reports: about 2,000 tiles
of at most 144 places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.geo import in_map_box

# Known places per degree along each axis, and the longest place name kept.
CELLS_PER_DEGREE = 4
NAME_WIDTH = 120


def known_places(reports: DataFrame) -> DataFrame:
    """The most reported place of each cell, listed per tile.

    ``reports`` has ``location``, ``country``, ``latitude`` and ``longitude``;
    rows without a place name or outside the map box teach nothing. Ties go
    to the later name in text order.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    named = reports.select(lat, lon, F.substring(F.trim("location"), 1, NAME_WIDTH).alias("place"),
                           F.nullif(F.substring(F.trim("country"), 1, NAME_WIDTH), F.lit("")).alias("country"))
    named = named.filter(in_map_box(lat, lon) & (F.col("place") != ""))
    counted = named.groupBy(F.floor(lat * CELLS_PER_DEGREE).alias("_y"), F.floor(lon * CELLS_PER_DEGREE).alias("_x"),
                            "place", "country").agg(F.count(F.lit(1)).alias("_n"), F.avg(lat).alias("lat"),
                                                    F.avg(lon).alias("lon"))
    best = counted.groupBy("_y", "_x").agg(
        F.max_by(F.struct("lat", "lon", "place", "country"), F.struct("_n", "place", "country")).alias("known"))
    around = F.sequence(F.lit(-1), F.lit(1))
    tiles = (best.withColumn("_dy", F.explode(around)).withColumn("_dx", F.explode(around))
             .groupBy((F.floor("known.lat") + F.col("_dy")).alias("tile_y"),
                      (F.floor("known.lon") + F.col("_dx")).alias("tile_x")))
    return tiles.agg(F.collect_list("known").alias("known_nearby"))


def add_place(rows: DataFrame, places: DataFrame, lat: str, lon: str, text: str) -> DataFrame:
    """``rows`` with ``known_place`` and ``known_country``, NULL when no known place lies within a degree.

    A place that ``text`` names wins over a nearer one that it doesn't name.
    """
    here_lat, here_lon, words = F.col(lat), F.col(lon), F.lower(F.coalesce(F.col(text), F.lit("")))
    joined = rows.join(F.broadcast(places), (F.floor(here_lat) == F.col("tile_y"))
                       & (F.floor(here_lon) == F.col("tile_x")), "left")
    within = F.filter("known_nearby", lambda p: (F.abs(p["lat"] - here_lat) <= 1) & (F.abs(p["lon"] - here_lon) <= 1))
    ranked = F.transform(within, lambda p: F.struct(
        (F.instr(words, F.lower(p["place"])) == 0).alias("unnamed"),
        F.hypot(p["lat"] - here_lat, (p["lon"] - here_lon) * F.cos(F.radians(here_lat))).alias("distance"),
        p["place"].alias("place"), p["country"].alias("country")))
    return (joined.withColumn("_nearest", F.array_min(ranked))
            .withColumns({"known_place": F.col("_nearest.place"), "known_country": F.col("_nearest.country")})
            .drop("tile_y", "tile_x", "known_nearby", "_nearest"))
