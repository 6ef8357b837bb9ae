"""Loads find their records through the id table, without shuffling the ids of all facts."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from emberline.plans import jobs
from emberline.plans.id_table import add_places, id_table, id_table_name, places_of
from emberline.plans.loads import incremental_load, initial_load, replay_all_runs
from emberline.sinks import latest_snapshot
from emberline.sources.snapshot import snapshot_text_scan


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_skip_the_shuffle_and_most_buckets(spark, small_tables, scratch):
    root = f"{scratch}/facts"
    initial_load(snapshot_text_scan(spark, jobs.table_path(small_tables, jobs.SNAPSHOT)), root)
    facts = latest_snapshot(spark, root)
    assert id_table(spark, root, buckets=16).count() == facts.count()
    few = facts.select("id").limit(2).checkpoint()
    assert places_of(spark, root, few).count() == 2
    setting = "spark.sql.sources.bucketing.autoBucketedScan.enabled"  # else the plan doesn't show the buckets read
    spark.conf.set(setting, "false")
    assert re.search(r"SelectedBucketsCount: [12] out of 16", plan_of(places_of(spark, root, few)))
    spark.conf.unset(setting)

    table, many = spark.table(id_table_name(root)), spark.range(5_000_000).select(F.col("id").cast("string"))
    plan = plan_of(table.join(many.hint("merge"), "id"))
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan, plan

    spark.sql(f"DROP TABLE {id_table_name(root)}")  # as in a session that doesn't know the table yet
    add = facts.select("id").limit(1).selectExpr("id", "'elsewhere' AS place").checkpoint()
    assert id_table(spark, root).count() == facts.count()
    add_places(spark, root, add)
    assert places_of(spark, root, add).count() == 2


def test_places_cover_every_record_after_loads(spark, small_tables, scratch):
    root = f"{scratch}/facts"
    initial_load(snapshot_text_scan(spark, jobs.table_path(small_tables, jobs.SNAPSHOT)), root, buckets=2)
    feed = jobs.changes(spark, small_tables)
    runs = [r[0] for r in feed.select("run_date").distinct().orderBy("run_date").limit(2).collect()]
    audits = replay_all_runs(spark, feed.where(F.col("run_date").isin(runs)), root).orderBy("run_date").collect()
    place = F.regexp_extract(F.input_file_name(), "__part=([^/]+)/", 1).alias("place")
    facts = latest_snapshot(spark, root).select("id", place).checkpoint()
    assert facts.count() == audits[-1].post_count
    assert facts.join(spark.table(id_table_name(root)), ["id", "place"], "left_anti").count() == 0


def test_loads_find_the_rows_of_a_refreshed_table(spark, small_tables, scratch):
    root = f"{scratch}/facts"
    export = snapshot_text_scan(spark, jobs.table_path(small_tables, jobs.SNAPSHOT))
    feed = jobs.changes(spark, small_tables)
    run = feed.select("run_date").orderBy("run_date").first()[0]
    initial_load(export.where("id LIKE '%1'"), root)
    incremental_load(spark, feed, root, run)
    initial_load(export, root)
    audit = incremental_load(spark, feed, root, run).first()
    facts = latest_snapshot(spark, root)
    assert facts.count() == facts.select("id").distinct().count() == audit.post_count
