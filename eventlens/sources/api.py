"""Landed provider API responses turned into record tables.

Responses are stored as they came, one JSON document per row, next to the
request that produced them (country, query window, page number). Parsing
is a ``from_json`` projection and records come out with ``inline``, so a
table of many pages is unpacked in parallel, one task per file split, with
no shuffle. A page the provider marked as failed stops the job with the
provider's message instead of silently yielding fewer records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DataType, DoubleType, MapType, StringType, StructField,
                               StructType)

from eventlens.sources.files import flat_columns


def unpack_pages(pages: DataFrame, record_schema: StructType, body_col: str = "body", rows_field: str = "data",
                 ok_field: str | None = "success", ok_required: bool = False,
                 tags: list[str] | None = None) -> DataFrame:
    """One row per record of every page, with the page's ``tags`` columns copied onto its records.

    ``body_col`` holds the JSON text of a page whose ``rows_field`` is a
    list of records. When ``ok_field`` is given, a page whose flag is false
    raises an error carrying the page's ``error``, ``message`` or
    ``messages`` text; with ``ok_required`` a page without the flag fails
    too. Pages with an empty or absent list contribute no rows.
    """
    fields = [StructField(rows_field, ArrayType(record_schema))]
    if ok_field:
        fields.append(StructField(ok_field, BooleanType()))
    fields += [StructField(n, StringType()) for n in ("error", "message", "messages")]
    tags = list(tags or [])
    parsed = pages.select(*tags, F.from_json(F.col(body_col), StructType(fields)).alias("_page"))
    if ok_field:
        ok = F.col(f"_page.{ok_field}")
        failed = (~F.coalesce(ok, F.lit(not ok_required))) | F.col("_page").isNull()
        reason = F.coalesce(F.col("_page.error"), F.col("_page.message"), F.col("_page.messages"),
                            F.lit("unknown error"))
        # A filter, unlike a projected column, cannot be pruned away, so every page is checked.
        parsed = parsed.filter(F.when(failed, F.raise_error(F.concat(F.lit("provider page failed: "), reason)))
                               .otherwise(F.lit(True)))
    records = parsed.select(*tags, F.explode(F.col(f"_page.{rows_field}")).alias("_r"))
    record_cols = [F.col(f"_r.`{f.name}`").alias(f.name) for f in record_schema.fields if f.name not in tags]
    return records.select(*record_cols, *tags)


# ---------------------------------------------------------------- map payloads

_POINT = ArrayType(DoubleType())


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


# Element schemas of the map payload's lists and of its actor metadata.
MAP_SCHEMAS: dict[str, DataType] = {
    "strikes": StructType(_strings("id", "sourceEventId", "actor", "priority", "category", "type", "timestamp",
                                   "status") + [StructField("from", _POINT), StructField("to", _POINT)]
                          + _strings("label", "severity")),
    "missiles": StructType(_strings("id", "sourceEventId", "actor", "priority", "category", "type", "timestamp",
                                    "status") + [StructField("from", _POINT), StructField("to", _POINT)]
                           + _strings("label", "severity")),
    "targets": StructType(_strings("id", "sourceEventId", "actor", "priority", "category", "type", "timestamp",
                                   "status") + [StructField("position", _POINT)] + _strings("name", "description")),
    "assets": StructType(_strings("id", "name", "type", "actor", "status") + [StructField("position", _POINT)]),
    "threatZones": StructType(_strings("id", "name", "level") + [StructField("center", _POINT),
                                                                  StructField("radiusKm", DoubleType())]),
    "heatPoints": StructType([StructField("lat", DoubleType()), StructField("lon", DoubleType()),
                              StructField("weight", DoubleType())]),
    "actorMeta": MapType(StringType(), StructType(_strings("name", "side", "color", "country"))),
}

# Output table per payload list, named as the stored tables of the feed.
MAP_TABLES = {"strikes": "map_strikes", "missiles": "map_missiles", "targets": "map_targets",
              "assets": "map_assets", "threatZones": "map_threatzones", "heatPoints": "map_heatpoints",
              "actorMeta": "map_actor_meta"}


def split_map_payload(payloads: DataFrame, body_col: str = "body", key_col: str = "payload_id",
                      schemas: dict[str, DataType] | None = None) -> dict[str, DataFrame]:
    """Split map payload documents into one table per list plus an actor table.

    Each payload is a JSON object with lists ``strikes``, ``missiles``,
    ``targets``, ``assets``, ``threatZones`` and ``heatPoints`` and an
    ``actorMeta`` object keyed by actor id. Every list becomes a table of
    its elements (tagged with ``key_col``); ``actorMeta`` becomes rows keyed
    by ``actor_id``. An absent list yields no rows.
    """
    schemas = dict(MAP_SCHEMAS if schemas is None else schemas)
    payload = StructType([StructField(name, t if isinstance(t, MapType) else ArrayType(t))
                          for name, t in schemas.items()])
    parsed = payloads.select(key_col, F.from_json(F.col(body_col), payload).alias("_p"))
    out = {}
    for name, element in schemas.items():
        if isinstance(element, MapType):
            rows = parsed.select(key_col, F.explode(F.col(f"_p.`{name}`")).alias("actor_id", "_e"))
            inner = flat_columns("_e", element.valueType)
            out[MAP_TABLES.get(name, name)] = rows.select(key_col, "actor_id", *[c.alias(n) for c, n in inner])
        else:
            rows = parsed.select(key_col, F.explode(F.col(f"_p.`{name}`")).alias("_e"))
            inner = flat_columns("_e", element)
            out[MAP_TABLES.get(name, name)] = rows.select(key_col, *[c.alias(n) for c, n in inner])
    return out
