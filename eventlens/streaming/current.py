"""Keep the current version of every report while repeats and late corrections stream in.

A report is issued again when it is edited, in any order. The stream holds
one small state for each report id, the version edited last and the
extremes of all versions, and updates it with every micro-batch. Each
batch writes the states that it changed into a folder of its own. A batch
that is run again after a failure replaces its folder, and the checkpoint
remembers which files were read, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventlens.functions.numbers import coerce_number
from eventlens.functions.text import strip_space

CURRENT_COLUMNS = ["event_id_cnty", "last_edit", "fatalities", "lowest_fatalities", "highest_fatalities", "received"]
REPORT_SCHEMA = StructType([StructField(name, StringType()) for name in ("event_id_cnty", "timestamp", "fatalities")])


def edit_time(col: str) -> F.Column:
    """Epoch seconds of an edit; NULL unless the trimmed text is all digits."""
    text = strip_space(col)
    return F.when(text.rlike("^[0-9]+$"), text.try_cast(LongType()))


def current_versions(reports: DataFrame) -> DataFrame:
    """One row per ``event_id_cnty``: its version edited last, the extremes of all versions and how many rows came.

    Of versions edited at the same time the one with the most fatalities
    counts; a version without an edit time is older than any other. Works
    on a stream as on a table.
    """
    read = reports.select("event_id_cnty", edit_time("timestamp").alias("last_edit"),
                          coerce_number("fatalities").alias("fatalities"))
    return (read.groupBy("event_id_cnty").agg(
        F.max(F.struct("last_edit", "fatalities")).alias("current"), F.min("fatalities").alias("lowest_fatalities"),
        F.max("fatalities").alias("highest_fatalities"), F.count(F.lit(1)).alias("received"))
        .select("event_id_cnty", "current.last_edit", "current.fatalities", "lowest_fatalities", "highest_fatalities",
                "received"))


def follow_reports(spark: SparkSession, source: str, dest: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Take in the Parquet files of reports under ``source`` that are new since the last run, then stop.

    ``dest`` and ``checkpoint`` belong together and must be shared storage
    on a cluster. Read the result with ``read_current``.
    """
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    # With this, the result can be read before any report has come.
    current_versions(spark.createDataFrame([], REPORT_SCHEMA)).write.mode("overwrite").parquet(f"{dest}/batch=-1")
    stream = spark.readStream.schema(REPORT_SCHEMA).options(**options).parquet(source)

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{dest}/batch={batch}")

    return (current_versions(stream).writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_current(spark: SparkSession, dest: str) -> DataFrame:
    """The current version of every report taken in so far: for each id the state that the latest batch wrote."""
    states = spark.read.parquet(dest)
    latest = F.max_by(F.struct(*CURRENT_COLUMNS), "batch").alias("state")
    return states.groupBy("event_id_cnty").agg(latest).select("state.*")
