"""Overwriting sinks: stored tables, CSV with header, JSON lines and one nested JSON array."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import output_path, scope_of
from eventlens.sources.tables import EVENT_FEEDS
from eventlens.sources.tables import table_path as landed_path


def table_path(spark, name: str, scope: str | None = None) -> str:
    """Folder of the stored table ``name``; ``scope`` (an input folder) keeps results of different inputs apart."""
    return output_path(spark, "tables", *([scope_of(scope)] if scope else []), name)


def store_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None, scope: str | None = None) -> str:
    """Write ``df`` as the stored table ``name``, replacing the previous copy.

    ``sort_by`` orders rows inside each written file (no global sort, so no
    single-task bottleneck); ``partition_by`` lays files out by column value
    so later filters prune whole folders.
    """
    path = table_path(df.sparkSession, name, scope)
    out = df
    if sort_by:
        # Partition columns come first, else the writer sorts by them alone.
        out = out.sortWithinPartitions(*(partition_by or []), *sort_by)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_stored(spark, name: str, scope: str | None = None) -> DataFrame:
    return spark.read.parquet(table_path(spark, name, scope))


def input_stamp(spark, root: str) -> int:
    """A number that changes with the names, sizes or times of the event feeds' files; their contents aren't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [landed_path(root, name) for name in EVENT_FEEDS])
    return int(files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")) % 2**62).first()[0])


def remember_input(spark, name: str, root: str) -> None:
    """Note beside the stored result ``name`` which input files it comes from."""
    store_table(spark.createDataFrame([(input_stamp(spark, root),)], "stamp long"), f"{name}_input", scope=root)


def is_current(spark, name: str, root: str) -> bool:
    """Whether the result ``name`` was stored from the input files as they are now."""
    try:
        noted = read_stored(spark, f"{name}_input", scope=root).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return noted["stamp"] == input_stamp(spark, root)


def export_path(spark, name: str, scope: str | None = None) -> str:
    """Where the export ``name`` lies; ``scope`` (an input folder) keeps exports of different inputs apart."""
    return output_path(spark, "exports", *([scope_of(scope)] if scope else []), name)


def export_csv(df: DataFrame, name: str, sort_by: list[str] | None = None, scope: str | None = None) -> str:
    """CSV files with a header row, replacing the previous export."""
    path = export_path(df.sparkSession, name, scope)
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("overwrite").option("header", True).csv(path)
    return path


def export_jsonl(df: DataFrame, name: str, partition_by: list[str] | None = None, scope: str | None = None) -> str:
    """JSON lines, one folder per value of ``partition_by`` when given."""
    path = export_path(df.sparkSession, name, scope)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)
    return path


def export_json_array(df: DataFrame, name: str, order_col: str, max_rows: int, scope: str | None = None) -> str:
    """One JSON array document of a bounded, ranked frame.

    Only for results whose size is fixed by a limit (such as a top-k feed):
    the rows are folded into one sorted array by a single aggregate and
    written as one text file.
    """
    if max_rows <= 0:
        raise ValueError("max_rows must be positive")
    bounded = df.orderBy(order_col).limit(max_rows)
    doc = bounded.agg(
        F.to_json(F.transform(F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("_o"),
                                                                      F.struct(*df.columns).alias("_r")))),
                              lambda x: x["_r"])).alias("value"))
    path = export_path(df.sparkSession, name, scope)
    doc.coalesce(1).write.mode("overwrite").text(path)
    return path


def export_map_page(df: DataFrame, name: str, order_col: str, max_rows: int, scope: str | None = None) -> str:
    """A self-contained HTML page that plots the bounded, ranked records as points."""
    if max_rows <= 0:
        raise ValueError("max_rows must be positive")
    bounded = df.orderBy(order_col).limit(max_rows).select(
        order_col, "id", "lat", "lon", "severity", "title")
    records = F.to_json(F.transform(F.array_sort(F.collect_list(F.struct(*bounded.columns))),
                                    lambda x: F.struct(x["id"], x["lat"], x["lon"], x["severity"], x["title"])))
    head = (
        "<!doctype html><html><head><meta charset='utf-8'><title>Event map</title></head><body>"
        "<svg id='map' width='960' height='480' style='background:#0b1d2a'></svg><script>"
        "const records = ")
    tail = (
        ";const svg=document.getElementById('map');"
        "const colour={CRITICAL:'#e4572e',HIGH:'#f3a712',MEDIUM:'#a8c686',LOW:'#669bbc'};"
        "for(const r of records){const c=document.createElementNS('http://www.w3.org/2000/svg','circle');"
        "c.setAttribute('cx',((r.lon-12)/64*960).toFixed(1));"
        "c.setAttribute('cy',((42-r.lat)/30*480).toFixed(1));"
        "c.setAttribute('r','5');c.setAttribute('fill',colour[r.severity]||'#ccc');"
        "const t=document.createElementNS('http://www.w3.org/2000/svg','title');"
        "t.textContent=r.title||r.id;c.appendChild(t);svg.appendChild(c);}"
        "</script></body></html>")
    page = bounded.agg(F.concat(F.lit(head), records, F.lit(tail)).alias("value"))
    path = export_path(df.sparkSession, name, scope)
    page.coalesce(1).write.mode("overwrite").text(path)
    return path
