"""Tables found by name in the session catalog."""

from __future__ import annotations

import fnmatch
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def tables_like(spark: SparkSession, pattern: str, database: str | None = None) -> list[str]:
    """Names of catalog tables and views matching a shell-style ``pattern`` (``*`` any run), sorted."""
    names = {t.name for t in spark.catalog.listTables(dbName=database) if fnmatch.fnmatchcase(t.name, pattern)}
    return sorted(names)


def union_tables_like(spark: SparkSession, pattern: str, database: str | None = None,
                      source_col: str = "source") -> DataFrame:
    """Stack every table whose name matches ``pattern``, by column name, tagging rows with their table name.

    Columns absent from some tables are NULL there. The union adds no
    shuffle: each table keeps its own scan, and filters on the result reach
    every scan. Raises ``ValueError`` when no table matches.
    """
    names = tables_like(spark, pattern, database)
    if not names:
        raise ValueError(f"no table matches {pattern!r}")
    qualified = [f"{database}.{n}" if database else n for n in names]
    frames = [spark.table(q).withColumn(source_col, F.lit(n)) for q, n in zip(qualified, names)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
