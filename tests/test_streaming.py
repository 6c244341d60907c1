"""Incremental landing lands each arrived file once."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

from eventlens.streaming.landing import land_new_files

SCHEMA = StructType([StructField("Event_ID", StringType()), StructField("Casualties", StringType())])


def _run(spark, src, dest, ckpt):
    q = land_new_files(spark, str(src), "csv", SCHEMA, str(dest), str(ckpt))
    q.awaitTermination(120)
    return spark.read.parquet(str(dest))


def test_new_files_land_once(spark, tmp_path):
    src, dest, ckpt = tmp_path / "in", tmp_path / "out", tmp_path / "ckpt"
    src.mkdir()
    # Made-up tracker rows for the test.
    (src / "strikes_a.csv").write_text('Event_ID,Casualties\nE1,"3 killed"\nE2,\n')
    first = _run(spark, src, dest, ckpt)
    assert first.columns == ["event_id", "casualties", "source_file"]
    assert sorted(r.event_id for r in first.collect()) == ["E1", "E2"]
    (src / "strikes_b.csv").write_text("Event_ID,Casualties\nE3,none\n")
    again = _run(spark, src, dest, ckpt)
    rows = sorted((r.event_id, r.source_file) for r in again.collect())
    assert rows == [("E1", "strikes_a.csv"), ("E2", "strikes_a.csv"), ("E3", "strikes_b.csv")]
