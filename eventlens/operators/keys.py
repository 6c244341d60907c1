"""Deterministic row keys for tables whose ids may repeat or be empty.

A row key is ``source|event_id|content digest|copy number``. The digest is
the MD5 of every column, so two rows share a digest only when they are
exact copies; copies are then told apart by a copy number 0..n-1. Because
exact copies are interchangeable, the multiset of (row, key) pairs is the
same on every run and on every engine that numbers copies the same way.

Copies are numbered without ever gathering a group into one task: the
table is collapsed to one row per distinct content with a copy count
(partial aggregation runs before the shuffle, so a group of a billion
copies costs one row per map task), and the copies are regenerated with
``explode``. A content group larger than ``piece_rows`` is first cut into
pieces that are spread over tasks before they are expanded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Copies expanded by a single task at most.
PIECE_ROWS = 1_000_000

# Separator between columns and marker of a NULL value in the digested text.
FIELD_SEP = "\x1f"
NULL_MARK = "\x01"


def _as_text(df: DataFrame, name: str) -> Column:
    col = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        # Fixed-point text prints the same in every engine (no exponent forms).
        col = col.cast("decimal(38,10)")
    return F.coalesce(col.cast("string"), F.lit(NULL_MARK))


def content_digest(df: DataFrame, cols: list[str] | None = None) -> Column:
    """MD5 hex digest of the listed columns (all by default), NULLs marked."""
    cols = cols or df.columns
    return F.md5(F.concat_ws(FIELD_SEP, *[_as_text(df, c) for c in cols]))


def with_row_key(df: DataFrame, source: str = "source", ident: str = "event_id",
                 piece_rows: int = PIECE_ROWS) -> DataFrame:
    """``df`` with a unique ``row_key`` column and a ``copy_number`` column.

    Output rows are the input rows (same multiset); only the order and
    partitioning change.
    """
    cols = df.columns
    grouped = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
               .withColumn("_digest", content_digest(df, cols)))
    small = grouped.filter(F.col("_copies") <= piece_rows).withColumn(
        "copy_number", F.explode(F.sequence(F.lit(0), F.col("_copies").cast("int") - 1)))
    big = (grouped.filter(F.col("_copies") > piece_rows)
           .withColumn("_piece", F.explode(F.sequence(
               F.lit(0), ((F.col("_copies") - 1) / piece_rows).cast("int"))))
           .repartition("_digest", "_piece")
           .withColumn("copy_number", F.explode(F.sequence(
               (F.col("_piece") * piece_rows).cast("int"),
               (F.least(F.col("_copies"), (F.col("_piece") + 1) * piece_rows) - 1).cast("int"))))
           .drop("_piece"))
    numbered = small.unionByName(big)
    key = F.concat_ws("|", F.coalesce(F.col(source), F.lit("")), F.coalesce(F.col(ident), F.lit("")),
                      F.col("_digest"), F.col("copy_number").cast("string"))
    return numbered.select(*cols, key.alias("row_key"), "copy_number")


def row_key_sql(table: str, cols: list[str], double_cols: list[str],
                source: str = "source", ident: str = "event_id") -> str:
    """DuckDB statement adding the same ``row_key`` to ``table``."""
    sep = "chr(31)"
    parts = []
    for c in cols:
        expr = f"CAST(CAST({c} AS DECIMAL(38, 10)) AS VARCHAR)" if c in double_cols else f"CAST({c} AS VARCHAR)"
        parts.append(f"coalesce({expr}, chr(1))")
    digest = f"md5(concat_ws({sep}, {', '.join(parts)}))"
    return f"""
SELECT *, concat_ws('|', coalesce({source}, ''), coalesce({ident}, ''), _digest, CAST(copy_number AS VARCHAR)) AS row_key
FROM (SELECT *, row_number() OVER (PARTITION BY _digest) - 1 AS copy_number
      FROM (SELECT *, {digest} AS _digest FROM {table}))"""
