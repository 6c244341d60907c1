"""Session settings and shared storage locations.

Every job runs with the session time zone pinned to UTC (all dates in the
data model are UTC calendar days) and with adaptive query execution on, so
that shuffle partition counts, broadcast decisions and skewed joins are
re-planned from measured sizes at run time.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.eventlens.output.dir"

BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "eventlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def output_root(spark: SparkSession) -> str:
    """Folder that holds stored tables and exports.

    Taken from ``spark.eventlens.output.dir``; when unset, the session's
    warehouse folder is used, which on a cluster names shared storage.
    """
    value = spark.conf.get(OUTPUT_CONF, None)
    if not value:
        value = spark.conf.get("spark.sql.warehouse.dir")
    if value.startswith("file:"):
        value = value[len("file:"):]
    return value.rstrip("/")


def scope_of(root: str) -> str:
    """A short, stable folder name for results computed from the input folder ``root``."""
    return "in-" + hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        sc.setCheckpointDir(value)
        return sc.getCheckpointDir()
    return None


def cut_lineage(df, spark: SparkSession | None = None):
    """Materialize ``df`` reliably so later stages do not recompute its lineage.

    Uses a reliable checkpoint in the cluster's checkpoint folder, which
    survives the loss of an executor. Without a checkpoint folder the frame
    is persisted instead, which keeps results correct and only costs a
    recomputation if an executor is lost.
    """
    spark = spark or df.sparkSession
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    return df.persist()


def cut_lineage_packed(df, spark: SparkSession | None = None):
    """Like ``cut_lineage``, for very many rows or long arrays that are mostly zeros.

    They are kept as Parquet beside the checkpoints, where they take a small
    part of the room. How rows are dealt over partitions isn't kept.
    """
    spark = spark or df.sparkSession
    folder = checkpoint_dir(spark)
    if not folder:
        return df.persist()
    path = f"{folder}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_local_dir(path: str) -> None:
    if is_local_path(path):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
