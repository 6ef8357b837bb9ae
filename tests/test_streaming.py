"""The streaming upsert converges on the same table as the daily batch loads."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from emberline.plans import jobs
from emberline.plans.loads import incremental_load, initial_load
from emberline.sinks import committed_snapshots, latest_snapshot
from emberline.sources.snapshot import snapshot_text_scan
from emberline.streaming.upsert import stream_upsert


def _table(spark, root):
    return sorted(map(repr, latest_snapshot(spark, root).collect()))


def _start(spark, tables, root):
    initial_load(snapshot_text_scan(spark, jobs.table_path(tables, jobs.SNAPSHOT)), root)


def test_stream_equals_daily_loads_wherever_it_is_cut(spark, small_tables, scratch):
    feed = jobs.changes(spark, small_tables)
    run_dates = [r[0] for r in feed.select("run_date").distinct().orderBy("run_date").limit(4).collect()]
    feed = feed.where(F.col("run_date").isin(run_dates))
    batch_root, stream_root = os.path.join(scratch, "batch"), os.path.join(scratch, "stream")
    _start(spark, small_tables, batch_root)
    _start(spark, small_tables, stream_root)
    for run_date in run_dates:
        incremental_load(spark, feed, batch_root, run_date)

    landing, checkpoint = os.path.join(scratch, "landing"), os.path.join(scratch, "checkpoint")
    for part in range(3):  # each part holds rows of every run
        feed.where(F.col("change_id") % 3 == part).write.mode("append").parquet(landing)
        stream_upsert(spark, landing, stream_root, checkpoint).awaitTermination()
    assert _table(spark, stream_root) == _table(spark, batch_root)

    # A restart has nothing left to do; a replay from the start changes nothing.
    published = committed_snapshots(spark, stream_root)
    stream_upsert(spark, landing, stream_root, checkpoint).awaitTermination()
    assert committed_snapshots(spark, stream_root) == published
    stream_upsert(spark, landing, stream_root, os.path.join(scratch, "replay")).awaitTermination()
    assert _table(spark, stream_root) == _table(spark, batch_root)


def test_stream_stops_before_writing_an_unknown_column(spark, small_tables, scratch):
    root, landing = os.path.join(scratch, "facts"), os.path.join(scratch, "landing")
    _start(spark, small_tables, root)
    record = '{"id": "1", "data_as_of": "2030-01-01T00:00:00.000", "no_such_column": "x"}'
    jobs.changes(spark, small_tables).limit(1).withColumn("record", F.lit(record)).write.parquet(landing)
    with pytest.raises(StreamingQueryException):
        stream_upsert(spark, landing, root, os.path.join(scratch, "checkpoint")).awaitTermination()
    assert committed_snapshots(spark, root) == [1]
