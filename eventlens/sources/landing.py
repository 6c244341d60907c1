"""Landing raw feeds as stored tables with safe, unique lower-case column names.

Feeds arrive with provider column names (dots, spaces, mixed case, leading
underscores). Each landed table keeps its rows as they are and renames its
top-level columns once, so every later job can address columns without
quoting. Renaming is a projection (``toDF``), so landing a table is one
parallel read and write with no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_UNSAFE = re.compile(r"[^0-9A-Za-z_]+")


def clean_name(name: str) -> str:
    """Runs of characters outside [0-9A-Za-z_] become one underscore; outer underscores go; lower case.

    An empty result becomes ``column``.
    """
    safe = _UNSAFE.sub("_", str(name)).strip("_").lower()
    return safe or "column"


def clean_names(names: list[str]) -> list[str]:
    """Clean every name and keep them unique.

    The first holder of a name keeps it; a later holder takes the smallest
    suffix ``_2``, ``_3``, ... that no earlier name of the table uses, so
    ``a``, ``a``, ``a_2`` give ``a``, ``a_2``, ``a_2_2``.
    """
    used: set[str] = set()
    out = []
    for name in names:
        base = clean_name(name)
        candidate, n = base, 1
        while candidate in used:
            n += 1
            candidate = f"{base}_{n}"
        used.add(candidate)
        out.append(candidate)
    return out


def sanitize_columns(df: DataFrame) -> DataFrame:
    """``df`` with its top-level columns renamed by :func:`clean_names`."""
    return df.toDF(*clean_names(df.columns))


def column_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, position, original, clean_name) for the top-level columns of each table.

    Built from schemas only: one row per column, never per data row.
    """
    rows = []
    for table_name, df in tables.items():
        for pos, (orig, clean) in enumerate(zip(df.columns, clean_names(df.columns)), start=1):
            rows.append((table_name, pos, orig, clean))
    return spark.createDataFrame(rows, "table_name string, position int, original string, clean_name string")


def table_name_for(file_name: str) -> str:
    """The lower-case stem of a landed file name: ``ACLED_Iran.csv`` gives ``acled_iran``."""
    base = file_name.rstrip("/").rsplit("/", 1)[-1]
    stem = base.rsplit(".", 1)[0] if "." in base else base
    return stem.lower()


def land_tables(tables: dict[str, DataFrame], dest: str) -> dict[str, str]:
    """Write each table, with sanitized column names, to ``dest/<name>``, replacing any earlier copy."""
    paths = {}
    for name, df in tables.items():
        path = f"{dest.rstrip('/')}/{table_name_for(name)}"
        sanitize_columns(df).write.mode("overwrite").parquet(path)
        paths[table_name_for(name)] = path
    return paths
