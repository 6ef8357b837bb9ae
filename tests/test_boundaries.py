"""Boundaries: the cutoff text, the inclusive lookback bound and the pages-read count."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from emberline.functions.dates import cutoff_text, lookback_cutoff
from emberline.operators.merge import lookback_filter
from emberline.operators.quality import extract_summary, pages_read
from emberline.plans.loads import ntz
from emberline.sources.changes import batch_for_run


def test_cutoff_text(spark):
    row = spark.range(1).select(cutoff_text(lookback_cutoff(ntz("2024-01-30 00:00:00"))).alias("t"),
                                cutoff_text(lookback_cutoff(ntz("2024-03-01 13:45:10.250"))).alias("u")).first()
    assert row.t == "2024-01-28T00:00:00.000000"
    assert row.u == "2024-02-28T13:45:10.250000"


def test_lookback_bounds(spark):
    stamps = [dt.datetime(2024, 1, 28), dt.datetime(2024, 1, 27, 23, 59, 59, 999999),
              dt.datetime(2024, 2, 5), None]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(stamps)], "k int, data_as_of timestamp_ntz")
    kept = sorted(r.k for r in lookback_filter(df, "data_as_of", ntz("2024-01-30 00:00:00")).collect())
    assert kept == [0, 2]


def test_batch_for_run_reads_only_its_run(spark):
    run = dt.datetime(2024, 1, 30)
    # Made-up feed rows: one in the window, one a microsecond early, one of another run.
    rows = [(0, run, json.dumps({"id": "a", "data_as_of": "2024-01-28T00:00:00.000"})),
            (1, run, json.dumps({"id": "b", "data_as_of": "2024-01-27T23:59:59.999999"})),
            (2, dt.datetime(2024, 1, 31), json.dumps({"id": "c", "data_as_of": "2024-01-30T00:00:00.000"}))]
    feed = spark.createDataFrame(rows, "change_id long, run_date timestamp_ntz, record string")
    assert [r.id for r in batch_for_run(feed, ntz(run), extra=["id"]).collect()] == ["a"]


def test_pages_read(spark):
    counts = spark.createDataFrame([(0,), (999,), (1000,), (1001,)], "n long")
    assert [r.p for r in counts.select(pages_read(F.col("n")).alias("p")).collect()] == [1, 1, 2, 2]


def test_extract_summary_of_empty_batch(spark):
    empty = spark.createDataFrame([], "incident_number string")
    row = extract_summary(empty, lookback_cutoff(ntz("2024-01-30 00:00:00"))).first()
    assert (row.total_records, row.unique_incidents, row.extract_date, row.batch_count) == (
        0, 0, "2024-01-28T00:00:00.000000", 1)


def test_missed_runs_gap_lengths(spark):
    from emberline.operators.feed import missed_runs
    landed = [dt.datetime(2024, 1, d) for d in (1, 2, 4, 8, 8, 9)]
    feed = spark.createDataFrame([(i, d) for i, d in enumerate(landed)], "change_id long, run_date timestamp_ntz")
    got = {r.missing_date.day: r.gap_days for r in missed_runs(feed).collect()}
    assert got == {3: 1, 5: 3, 6: 3, 7: 3}
