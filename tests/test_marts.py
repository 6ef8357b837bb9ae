"""Daily count marts: golden rows, laws, published order and the physical plan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from emberline.operators.marts import (
    count_by_holiday,
    count_by_time,
    count_by_weekend,
    mart_order,
)
from emberline.plans import jobs
from emberline.plans.calendar import calendar_table

FACT_DDL = "id string, incident_date timestamp_ntz, battalion string, neighborhood_district string, supervisor_district string"


def _ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def golden_facts(spark):
    # Made-up incidents for the test: NULL date, NULL dimensions, a date past the calendar.
    rows = [
        ("a1", "2021-07-04 23:59:59", "B01", "Mission", "9"),
        ("a2", "2021-07-04 00:00:00", "B01", "Mission", "9"),
        ("a3", "2021-07-05 08:00:00", "B01", "Mission", "9"),
        ("a4", "2021-07-06 08:00:00", "B02", None, None),
        ("a5", "2021-07-06 09:00:00", "B02", "Marina", "2"),
        ("a6", "2021-07-06 10:00:00", "B02", "Marina", "10"),
        ("a7", "2021-07-10 12:00:00", "B03", "Sunset", "4"),
        ("a8", None, "B03", "Sunset", "4"),
        ("a9", "2028-01-01 12:00:00", "B03", "Sunset", "4"),
    ]
    return spark.createDataFrame([(i, _ts(t), b, n, s) for i, t, b, n, s in rows], FACT_DDL)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_all_days_mart_in_published_order(spark):
    ordered = mart_order(count_by_time(golden_facts(spark)), position="position").orderBy("position")
    d = dt.date
    assert _rows(ordered) == [
        (None, "B03", "Sunset", "4", 1, 1),
        (d(2028, 1, 1), "B03", "Sunset", "4", 1, 2),
        (d(2021, 7, 10), "B03", "Sunset", "4", 1, 3),
        (d(2021, 7, 6), "B02", "Marina", "10", 1, 4),
        (d(2021, 7, 6), "B02", "Marina", "2", 1, 5),
        (d(2021, 7, 6), "B02", None, None, 1, 6),
        (d(2021, 7, 5), "B01", "Mission", "9", 1, 7),
        (d(2021, 7, 4), "B01", "Mission", "9", 2, 8),
    ]


def test_holiday_and_weekend_marts(spark):
    facts, cal = golden_facts(spark), calendar_table(spark).checkpoint()
    holidays = sorted((r.incident_date, r.incident_count) for r in count_by_holiday(facts, cal).collect())
    weekends = sorted((r.incident_date, r.incident_count) for r in count_by_weekend(facts, cal).collect())
    assert holidays == [(dt.date(2021, 7, 4), 2), (dt.date(2021, 7, 5), 1)]
    assert weekends == [(dt.date(2021, 7, 4), 2), (dt.date(2021, 7, 10), 1)]


def test_null_id_is_not_counted_but_groups_stay(spark):
    facts = spark.createDataFrame([(None, _ts("2021-01-02 00:00:00"), "B01", "X", "1"),
                                   ("k", _ts("2021-01-02 00:00:00"), "B01", "X", "1")], FACT_DDL)
    assert [r.incident_count for r in count_by_time(facts).collect()] == [1]


def test_mart_laws_on_landed_tables(spark, medium_tables):
    facts = jobs.facts(spark, medium_tables)
    cal = jobs.calendar(spark)
    all_days = count_by_time(facts)
    assert all_days.agg(F.sum("incident_count")).first()[0] == facts.where(F.col("id").isNotNull()).count()
    keys = ["incident_date", "battalion", "neighborhood_district", "supervisor_district"]
    for mart in (count_by_holiday(facts, cal), count_by_weekend(facts, cal)):
        joined = mart.alias("m").join(all_days.alias("a"), [mart[k].eqNullSafe(all_days[k]) for k in keys], "left")
        assert joined.where(F.col("a.incident_count").isNull() |
                            (F.col("a.incident_count") != F.col("m.incident_count"))).count() == 0


def test_mart_plan_reads_five_columns_and_broadcasts(spark, medium_tables):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = jobs.holiday_counts(spark, medium_tables)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line and "incident_snapshot" in line]
    assert scan, plan
    schema = scan[0].split("ReadSchema: ")[1]
    assert schema.count(":") == 5, schema
