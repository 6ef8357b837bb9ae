"""Clustered layout and lookups, named tables, and the run history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from emberline.plans import jobs
from emberline.plans.history import run_history
from emberline.plans.marts import MARTS, build_marts
from emberline.plans.loads import initial_load
from emberline.sinks import clustered_layout, indexed_lookup, latest_snapshot
from emberline.sources.snapshot import snapshot_text_scan


def test_clustered_layout_prunes_years(spark, small_tables, scratch):
    facts = jobs.facts(spark, small_tables)
    path = clustered_layout(facts, f"{scratch}/layout", "incident_date", "incident_number")
    laid = spark.read.parquet(path)
    some = facts.where(F.col("incident_date").isNotNull()).orderBy("id").first()
    day = some.incident_date.date()
    found = indexed_lookup(laid, number=some.incident_number, start=day, end=day)
    assert [r.id for r in found.collect()] == [some.id]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(incident_year" in plan
    assert laid.count() == facts.count()


def test_build_marts_records_every_step(spark, small_tables, scratch):
    root = f"{scratch}/facts"
    initial_load(snapshot_text_scan(spark, jobs.table_path(small_tables, jobs.SNAPSHOT)), root)
    history = f"{scratch}/history"
    built = build_marts(spark, latest_snapshot(spark, root), jobs.calendar(spark), f"{scratch}/marts",
                        history_path=history)
    assert set(built.marts) == set(MARTS)
    stored = spark.read.parquet(history).collect()
    steps = {r.step: r.status for r in stored}
    assert steps["test.incidents.unique_stg_incidents_id"] == "pass"
    assert steps["test.incidents.not_null_stg_incidents_id"] == "pass"
    assert all(steps[f"model.incidents.{m}"] == "success" for m in MARTS)
    # Stored in the published order: newest date first, NULL dates first.
    first = spark.table("agg_count_by_time").first()
    newest = built.marts["agg_count_by_time"].agg(F.max("incident_date")).first()[0]
    assert first.incident_date is None or first.incident_date == newest


def test_run_history_is_idempotent(spark, small_tables, scratch):
    results = jobs.results(spark, small_tables)
    path = f"{scratch}/run_history"
    once = run_history(results, path).count()
    twice = run_history(results.unionByName(results), path).count()
    assert once == twice == results.select("command_invocation_id", "node_id").distinct().count()


def test_step_runtime_change_crosses_buckets(spark):
    # Made-up results of one step across three months, with a skipped run and a tie.
    rows = [
        ("r1", "m", "model", "success", dt.datetime(2025, 1, 31, 23), 1.0, "prod"),
        ("r2", "m", "model", "skipped", dt.datetime(2025, 2, 1, 1), 0.0, "prod"),
        ("r3", "m", "model", "success", dt.datetime(2025, 3, 2, 0), 4.0, "prod"),
        ("r4", "m", "model", "success", dt.datetime(2025, 3, 2, 0), 6.0, "prod"),
        ("r5", "m", "model", "success", dt.datetime(2025, 3, 1, 0), 2.0, "dev_a"),
    ]
    df = spark.createDataFrame(rows, "command_invocation_id string, node_id string, resource_type string, "
                                     "status string, run_started_at timestamp_ntz, execution_time double, "
                                     "target_name string")
    from emberline.operators.runs import step_runtime_change
    got = {r.run_id: (r.previous_seconds, r.delta_seconds) for r in step_runtime_change(df).collect()}
    assert got == {"r1": (None, None), "r3": (1.0, 3.0), "r4": (4.0, 2.0), "r5": (None, None)}


def test_create_table_is_idempotent_and_typed(spark, scratch):
    from emberline.schema import fact_schema
    from emberline.sinks import create_table
    for _ in range(2):
        create_table(spark, "fire_incidents", fact_schema(), f"{scratch}/fire_incidents",
                     database="incidents_test", database_location=f"{scratch}/incidents_test.db")
    t = spark.table("incidents_test.fire_incidents")
    assert t.count() == 0 and t.schema == fact_schema()


def test_source_scan_and_page_union(spark, small_tables):
    from emberline.sources.changes import union_pages
    from emberline.sources.tables import source_table_scan
    feed = source_table_scan(spark, small_tables, "incident_changes")
    a = feed.select("change_id", "record")
    b = feed.select("change_id", "run_date")
    both = union_pages(a, b)
    assert both.count() == 2 * feed.count()
    assert set(both.columns) == {"change_id", "record", "run_date"}


def test_runs_with_empty_batches_keep_their_row(spark):
    import json

    from emberline.operators.feed import extract_summary_by_run, feed_key_quality
    from emberline.sources.changes import landed_batches
    # Made-up feed: the second run holds only a row older than its lookback.
    rows = [(0, dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3), 0, 0,
             json.dumps({"id": "1", "incident_number": "11", "data_as_of": "2024-01-01T00:00:00.000"})),
            (1, dt.datetime(2024, 1, 9), dt.datetime(2024, 1, 10), 0, 0,
             json.dumps({"id": "2", "incident_number": "22", "data_as_of": "2024-01-01T00:00:00.000"}))]
    feed = spark.createDataFrame(rows, "change_id long, run_date timestamp_ntz, fetched_at timestamp_ntz, "
                                       "page_offset long, position int, record string")
    summary = {r.run_date.day: (r.total_records, r.unique_incidents, r.batch_count) for r in
               extract_summary_by_run(landed_batches(feed, extra=["incident_number"]), runs=feed).collect()}
    assert summary == {2: (1, 1, 1), 9: (0, 0, 1)}
    quality = {r.run_date.day: tuple(r)[1:] for r in
               feed_key_quality(landed_batches(feed, extra=["id"]), runs=feed).collect()}
    assert quality == {2: (1, 0, 1, 0, 1), 9: (0, 0, 0, 0, 0)}


def test_refresh_after_load_equals_full_rebuild(spark, small_tables, scratch):
    from emberline.plans.loads import incremental_load
    from emberline.plans.marts import refresh_marts
    root = f"{scratch}/facts"
    initial_load(snapshot_text_scan(spark, jobs.table_path(small_tables, jobs.SNAPSHOT)), root)
    cal = jobs.calendar(spark)
    first = build_marts(spark, latest_snapshot(spark, root), cal, f"{scratch}/marts1")
    previous = first.marts["agg_count_by_time"]
    feed = jobs.changes(spark, small_tables)
    # Two loads lie between the mart builds.
    for run in feed.select("run_date").distinct().orderBy("run_date").limit(2).collect():
        incremental_load(spark, feed, root, run.run_date)
    refreshed = refresh_marts(spark, root, previous, cal, f"{scratch}/marts2", since=1).union()
    full = build_marts(spark, latest_snapshot(spark, root), cal, f"{scratch}/marts3").union()
    assert sorted(map(tuple, refreshed.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)


def test_a_failed_rebuild_keeps_the_previous_table(spark, scratch):
    import pytest
    from pyspark.sql import functions as F

    from emberline.sinks import materialize_table
    name, path = "kept_after_failure", f"{scratch}/kept"
    materialize_table(spark.range(3), name, path)
    failing = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stop"):
        materialize_table(failing, name, path)
    assert spark.table(name).count() == 3
    assert materialize_table(spark.range(7), name, path).count() == 7
    spark.sql(f"DROP TABLE {name}")


def test_lookup_job_finds_what_a_full_search_finds(spark, small_tables):
    rows = jobs.looked_up_incidents(spark, small_tables).collect()
    everything = jobs.facts(spark, small_tables).select("id", "incident_number", "incident_date").collect()
    start, end = dt.datetime(2023, 7, 1), dt.datetime(2024, 7, 1)
    dates = {r.id for r in everything if r.incident_date and start <= r.incident_date < end}
    assert {r.id for r in rows if r.lookup == "dates"} == dates
    counts: dict = {}
    for r in everything:
        counts[r.incident_number] = counts.get(r.incident_number, 0) + 1
    number = max((n, k) for k, n in counts.items() if k is not None)[1]
    assert {r.id for r in rows if r.lookup == "number"} == {r.id for r in everything if r.incident_number == number}
