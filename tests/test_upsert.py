"""Daily loads: patch and replace upserts, audits, replays and rejected batches."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from emberline.plans.loads import BatchRejected, apply_batch, catch_up_audits, initial_load, replay_all_runs
from emberline.sinks import committed_snapshots, latest_snapshot
from emberline.sources.changes import with_change_time

RUN = dt.datetime(2024, 1, 30)


def publish_target(spark, root):
    # Made-up fact rows for the test.
    rows = [("1", "B01", "SF", "0101"), ("2", "B02", "SF", "0202"), ("3", "B03", "SF", "0303")]
    raw = spark.createDataFrame(rows, "ID string, Battalion string, City string, Box string")
    initial_load(raw, root)


def feed(spark, records, run_date=RUN):
    rows = [(i, run_date, run_date + dt.timedelta(hours=1), 0, i, json.dumps(r))
            for i, r in enumerate(records)]
    df = spark.createDataFrame(
        rows, "change_id long, run_date timestamp_ntz, fetched_at timestamp_ntz, page_offset long, "
              "position int, record string")
    return with_change_time(df, extra=["id"])


GOLDEN = [{"id": "2", "battalion": "B20", "city": "Presidio"},
          {"id": "4", "battalion": "B04", "city": "SF"},
          {"id": "2", "battalion": "B21"}]


def cells(spark, root):
    return {r.id: (r.battalion, r.city, r.box)
            for r in latest_snapshot(spark, root).select("id", "battalion", "city", "box").collect()}


@pytest.fixture(params=["1g", "-1"])
def each_join(request, spark):
    """Run a test with joins that Spark may broadcast, and with shuffled ones only."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(setting, request.param)
    yield
    spark.conf.unset(setting)


def test_patch_golden(spark, scratch, each_join):
    root = f"{scratch}/facts"
    publish_target(spark, root)
    audit = apply_batch(latest_snapshot(spark, root), feed(spark, GOLDEN), root, "patch")
    assert cells(spark, root) == {"1": ("B01", "SF", "0101"), "2": ("B21", None, "0202"),
                                  "3": ("B03", "SF", "0303"), "4": ("B04", "SF", None)}
    assert audit == {"records_processed": 3, "pre_count": 3, "post_count": 4, "net_change": 1,
                     "inserted": 1, "updated": 2, "keys_updated": 1}


def test_replace_golden(spark, scratch, each_join):
    root = f"{scratch}/facts"
    publish_target(spark, root)
    apply_batch(latest_snapshot(spark, root), feed(spark, GOLDEN), root, "replace")
    assert cells(spark, root) == {"1": ("B01", "SF", "0101"), "2": ("B21", None, None),
                                  "3": ("B03", "SF", "0303"), "4": ("B04", "SF", None)}


def test_replay_and_empty_batch_change_nothing(spark, scratch):
    root = f"{scratch}/facts"
    publish_target(spark, root)
    apply_batch(latest_snapshot(spark, root), feed(spark, GOLDEN), root)
    once = cells(spark, root)
    apply_batch(latest_snapshot(spark, root), feed(spark, GOLDEN), root)
    assert cells(spark, root) == once
    before = committed_snapshots(spark, root)
    audit = apply_batch(latest_snapshot(spark, root), feed(spark, GOLDEN).limit(0), root)
    assert audit == {"records_processed": 0, "pre_count": 4, "post_count": 4, "net_change": 0,
                     "inserted": 0, "updated": 0, "keys_updated": 0}
    assert committed_snapshots(spark, root) == before


@pytest.mark.parametrize("records", [
    [{"id": "5", "battalion": "B05"}, {"battalion": "B06"}],
    [{"id": "5", "battalion": "B05"}, {"id": None, "battalion": "B06"}],
    [{"id": "5", "battalion": "B05", "not_a_column": "x"}],
])
def test_rejected_batches_publish_nothing(spark, scratch, records):
    root = f"{scratch}/facts"
    publish_target(spark, root)
    before = committed_snapshots(spark, root)
    with pytest.raises(BatchRejected):
        apply_batch(latest_snapshot(spark, root), feed(spark, records), root)
    assert committed_snapshots(spark, root) == before


def test_last_arrival_wins_even_when_older(spark, scratch):
    root = f"{scratch}/facts"
    publish_target(spark, root)
    newer = {"id": "1", "battalion": "NEW", "data_as_of": "2024-01-29T10:00:00.000"}
    older = {"id": "1", "battalion": "OLD", "data_as_of": "2024-01-29T09:00:00.000"}
    apply_batch(latest_snapshot(spark, root), feed(spark, [newer, older]), root)
    assert cells(spark, root)["1"][0] == "OLD"


def test_duplicate_key_export_is_rejected(spark, scratch):
    from emberline.operators.quality import KeyViolation
    raw = spark.createDataFrame([("1", "B01"), ("1", "B02")], "ID string, Battalion string")
    with pytest.raises(KeyViolation):
        initial_load(raw, f"{scratch}/facts")
    assert committed_snapshots(spark, f"{scratch}/facts") == []


def test_catch_up_audits_equal_sequential_replay(spark, scratch):
    # Made-up feed of three runs, with repeats, late rows and new ids.
    def rec(i, asof, **kw):
        return {"id": str(i), "data_as_of": asof, **kw}
    runs = {
        dt.datetime(2024, 1, 1): [rec(1, "2024-01-01T01:00:00.000", battalion="X"),
                                  rec(9, "2024-01-01T02:00:00.000"),
                                  rec(8, "2023-12-20T00:00:00.000")],
        dt.datetime(2024, 1, 2): [rec(9, "2024-01-01T03:00:00.000", city="Y"), rec(7, "2024-01-02T00:00:00.000"),
                                  rec(7, "2024-01-02T01:00:00.000")],
        dt.datetime(2024, 1, 3): [rec(2, "2024-01-02T00:00:00.000"), rec(6, "2024-01-03T00:00:00.000")],
    }
    rows, cid = [], 0
    for run_date, recs in runs.items():
        for pos, r in enumerate(recs):
            rows.append((cid, run_date, run_date + dt.timedelta(days=1), 0, pos, json.dumps(r)))
            cid += 1
    changes = spark.createDataFrame(rows, "change_id long, run_date timestamp_ntz, fetched_at timestamp_ntz, "
                                          "page_offset long, position int, record string")
    root = f"{scratch}/facts"
    publish_target(spark, root)
    target = latest_snapshot(spark, root)
    analytic = {r.run_date: r.asDict() for r in catch_up_audits(target.select("id"), changes).collect()}
    from emberline.plans.loads import catch_up_table
    one_pass = sorted(map(tuple, catch_up_table(target, changes).collect()), key=repr)
    sequential = {r.run_date: r.asDict() for r in replay_all_runs(spark, changes, root).collect()}
    assert analytic == sequential
    assert one_pass == sorted(map(tuple, latest_snapshot(spark, root).collect()), key=repr)
    assert [sequential[d]["post_count"] for d in sorted(sequential)] == [4, 5, 6]


def test_upsert_rewrites_only_touched_years(spark, scratch):
    from emberline.sinks import snapshot_manifest
    root = f"{scratch}/facts"
    # Made-up fact rows in three years.
    raw = spark.createDataFrame([("1", "2003/04/04 12:00:00 AM", "B01"), ("2", "2015/01/02 12:00:00 AM", "B02"),
                                 ("3", "2026/04/20 12:00:00 AM", "B03")],
                                "ID string, `Incident Date` string, Battalion string")
    initial_load(raw, root)
    before = snapshot_manifest(spark, root)["parts"]
    assert set(before) == {"2003", "2015", "2026"}
    assert snapshot_manifest(spark, root)["properties"] == {"buckets": 1}
    # One correction in 2026, one id moving from 2015 to 2026, one new 2026 id.
    batch = [{"id": "3", "battalion": "B33", "incident_date": "2026-04-20T00:00:00.000"},
             {"id": "2", "battalion": "B02", "incident_date": "2026-04-21T00:00:00.000"},
             {"id": "4", "incident_date": "2026-04-22T00:00:00.000", "battalion": "B04"}]
    audit = apply_batch(latest_snapshot(spark, root), feed(spark, batch), root)
    after = snapshot_manifest(spark, root)["parts"]
    assert after["2003"] == before["2003"]
    assert "2015" not in after and after["2026"] != before["2026"]
    rows = {r.id: (r.battalion, r.incident_date.year) for r in latest_snapshot(spark, root).collect()}
    assert rows == {"1": ("B01", 2003), "2": ("B02", 2026), "3": ("B33", 2026), "4": ("B04", 2026)}
    assert (audit["pre_count"], audit["post_count"], audit["keys_updated"]) == (3, 4, 2)


def test_dry_run_audit_equals_applied_audit(spark, scratch):
    from emberline.operators.quality import upsert_audit
    root = f"{scratch}/facts"
    publish_target(spark, root)
    target = latest_snapshot(spark, root)
    dry = upsert_audit(target.select("id"), feed(spark, GOLDEN)).first().asDict()
    applied = apply_batch(target, feed(spark, GOLDEN), root)
    assert dry == applied


def test_large_tables_rewrite_one_bucket_of_an_old_year(spark, scratch):
    from emberline.sinks import snapshot_manifest
    root = f"{scratch}/facts"
    # Made-up export of 400 incidents over two years.
    rows = [(str(i), f"{2003 + i % 2}/04/04 12:00:00 AM", "B01") for i in range(400)]
    raw = spark.createDataFrame(rows, "ID string, `Incident Date` string, Battalion string")
    initial_load(raw, root, buckets=4)
    before = snapshot_manifest(spark, root)
    assert before["properties"] == {"buckets": 4}
    assert len(before["parts"]) == 8
    audit = apply_batch(latest_snapshot(spark, root), feed(spark, [{"id": "10", "battalion": "B10"}]), root)
    after = snapshot_manifest(spark, root)
    changed = sorted(k for k in after["parts"] if after["parts"][k] != before["parts"][k])
    assert len(changed) == 1 and changed[0].startswith("2003-")
    assert latest_snapshot(spark, root).where("id = '10'").first().battalion == "B10"
    assert (audit["pre_count"], audit["post_count"], audit["keys_updated"]) == (400, 400, 1)


def test_catch_up_table_equals_sequential_replay(spark, small_tables, scratch):
    from pyspark.sql import functions as F

    from emberline.plans import jobs
    from emberline.plans.loads import catch_up_table
    from emberline.sources.snapshot import snapshot_text_scan
    feed = jobs.changes(spark, small_tables)
    first_runs = [r[0] for r in feed.select("run_date").distinct().orderBy("run_date").limit(6).collect()]
    some = feed.where(F.col("run_date").isin(first_runs))
    root = f"{scratch}/facts"
    initial_load(snapshot_text_scan(spark, jobs.table_path(small_tables, jobs.SNAPSHOT)), root)
    target = latest_snapshot(spark, root)
    one_pass = catch_up_table(target, some).collect()
    replay_all_runs(spark, some, root)
    sequential = latest_snapshot(spark, root).collect()
    assert sorted(map(tuple, one_pass), key=repr) == sorted(map(tuple, sequential), key=repr)
