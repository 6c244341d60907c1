"""Land newly arrived feed files into a stored table, once each, with Structured Streaming.

Providers drop files into a folder over time. Instead of re-reading the
whole folder on every rebuild, a file-source stream with an available-now
trigger picks up only the files not landed before, appends their rows
(with sanitized column names and the file name) to the stored Parquet
table, and stops. Progress lives in the checkpoint folder, so a run that
loses an executor, or the whole job, resumes without landing a file twice.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventlens.sources.landing import clean_names

READER_OPTIONS = {
    "csv": {"header": "true", "multiLine": "true", "escape": '"'},
    "json": {"mode": "FAILFAST"},
}


def land_new_files(spark: SparkSession, source_dir: str, fmt: str, schema: StructType, dest: str,
                   checkpoint: str, options: dict[str, str] | None = None,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start a stream that appends the rows of not-yet-landed files under ``source_dir`` to ``dest``.

    ``fmt`` is ``csv`` or ``json`` (JSON lines); ``schema`` declares the
    file columns. The stream processes what is there now and stops; call
    ``awaitTermination()`` on the returned query. ``checkpoint`` must be
    shared storage on a cluster.
    """
    opts = dict(READER_OPTIONS.get(fmt, {}))
    opts.update(options or {})
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    stream = spark.readStream.format(fmt).schema(schema).options(**opts).load(source_dir)
    renamed = stream.toDF(*clean_names(stream.columns))
    rows = renamed.withColumn("source_file", F.col("_metadata.file_name"))
    return (rows.writeStream.format("parquet").option("path", dest).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())
