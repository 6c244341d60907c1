"""Readers of raw feed files as providers deliver them: CSV with headers, JSON lines, JSON documents.

Every reader takes a path or glob and returns one DataFrame for all the
files it matches; a path that matches nothing gives an empty table of the
declared schema instead of an error, so a feed that has not arrived yet
does not stop a rebuild. Readers never bring rows to the driver: files are
split across tasks by Spark's file sources.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

SOURCE_FILE = StructField("source_file", StringType())


def _empty(spark: SparkSession, schema: StructType | None) -> DataFrame:
    return spark.createDataFrame([], schema or StructType([]))


def _project(df: DataFrame, schema: StructType | None) -> DataFrame:
    """Columns of ``schema`` taken by name, cast without failing (unreadable values are NULL); absent ones NULL."""
    if schema is None:
        return df
    present = set(df.columns)
    return df.select(*[
        (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType))
        .alias(f.name) for f in schema.fields])


def file_headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The header line of every CSV file under ``path``, grouped: header text -> file paths.

    Only the first line of each file is read back, one row per file.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"),
                                         F.col("_metadata.file_block_start").alias("start"))
    first = (lines.filter(F.col("start") == 0).withColumn("_pos", F.monotonically_increasing_id())
             .groupBy("file").agg(F.min_by("value", "_pos").alias("header")))
    groups: dict[str, list[str]] = {}
    for r in first.collect():
        groups.setdefault(r.header, []).append(r.file)
    return groups


def read_csv_feed(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """All CSV files under ``path`` with header rows, bound by column name, plus ``source_file``.

    ``source_file`` is the name of the file each row came from, unless the
    files already carry a column of that name.

    CSV binds columns by position, so files are grouped by their header line
    and each group is read on its own; the groups are stacked by name.
    Fields may hold quoted line breaks. With ``schema`` the result has
    exactly its columns (absent ones NULL, unreadable values NULL).
    A path without files, or with empty files only, gives an empty table.
    """
    try:
        groups = file_headers(spark, path)
    except AnalysisException:
        groups = {}
    frames = []
    for files in groups.values():
        df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
              .option("inferSchema", False).csv(files))
        if "source_file" not in df.columns:
            df = df.withColumn("source_file", F.col("_metadata.file_name"))
        frames.append(df)
    with_file = None
    if schema is not None:
        extra = [] if "source_file" in schema.fieldNames() else [SOURCE_FILE]
        with_file = StructType(schema.fields + extra)
    if not frames:
        return _empty(spark, with_file or StructType([SOURCE_FILE]))
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return _project(out, with_file)


def read_jsonl_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON lines under ``path``: one object per line, blank lines skipped, a malformed line raises."""
    try:
        return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    except AnalysisException:
        return _empty(spark, schema)


def read_json_feed(spark: SparkSession, path: str, items: str = "items") -> DataFrame:
    """JSON documents under ``path`` (one per file), flattened to rows.

    A document with an ``items`` list gives one row per item, its nested
    objects spread into ``a.b`` columns, with the document's top-level
    scalars copied as ``feed_<key>`` and the list length as ``item_count``;
    an empty list still gives one row with the scalars and ``item_count`` 0.
    A bare object gives one row and a bare list one row per element.
    """
    try:
        docs = spark.read.option("multiLine", True).json(path)
    except AnalysisException:
        return _empty(spark, None)
    if items not in docs.columns or not isinstance(docs.schema[items].dataType, ArrayType):
        return flatten_records(docs)
    scalars = [f.name for f in docs.schema.fields
               if f.name != items and not isinstance(f.dataType, (StructType, ArrayType))]
    rows = docs.select(F.explode_outer(items).alias("_item"), F.size(items).alias("item_count"),
                       *[F.col(f"`{s}`").alias(f"feed_{s}") for s in scalars])
    element = docs.schema[items].dataType.elementType
    if isinstance(element, StructType):
        inner = [c.alias(n) for c, n in flat_columns("_item", element)]
    else:
        inner = [F.col("_item").alias("value")]
    return rows.select(*inner, *[F.col(f"`feed_{s}`") for s in scalars], "item_count")


def flat_columns(prefix: str, dtype: StructType, sep: str = ".") -> list[tuple[Column, str]]:
    """(column, name) pairs of a struct's leaves under ``prefix``, nested names joined by ``sep``."""
    cols = []
    for f in dtype.fields:
        path = f"{prefix}.`{f.name}`" if prefix else f"`{f.name}`"
        if isinstance(f.dataType, StructType):
            cols += [(c, f"{f.name}{sep}{n}") for c, n in flat_columns(path, f.dataType, sep)]
        else:
            cols.append((F.col(path), f.name))
    return cols


def flatten_records(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested objects spread into ``a.b.c`` columns by one projection; arrays stay whole."""
    return df.select(*[c.alias(n) for c, n in flat_columns("", df.schema, sep)])
