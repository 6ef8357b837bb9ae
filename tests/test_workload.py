"""Open incidents against plain Python, and forecasts against a plain mean."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import functions as F

from emberline.operators.workload import forecast_incidents, peak_open_incidents
from emberline.plans import jobs

SCHEMA = "battalion string, alarm_dttm timestamp_ntz, close_dttm timestamp_ntz"


def plain_peaks(rows):
    spans = defaultdict(list)
    for battalion, alarm, close in rows:
        if alarm and close and close > alarm:
            spans[battalion].append((alarm, close))
    found = {}
    for battalion, own in spans.items():
        for alarm in sorted({a for a, _ in own}):
            key = battalion, alarm.date()
            count = sum(a <= alarm < c for a, c in own)
            if key not in found or count > found[key][1]:
                found[key] = sum(a.date() == alarm.date() for a, _ in own), count, alarm
    return found


def peaks(table):
    rows = peak_open_incidents(table).collect()
    found = {(r.battalion, r.day): (r.alarms, r.peak_open, r.peak_at) for r in rows}
    assert len(found) == len(rows)
    return found


def test_peaks_across_midnight_ties_and_odd_rows(spark):
    def at(text):
        return text and dt.datetime.fromisoformat(f"2026-03-{text}:00")

    rows = [("A", "01 10:00", "04 09:00"), ("A", "01 11:00", "01 12:00"), ("A", "01 12:00", "01 13:00"), ("A", "03 08:00", "03 09:00"),
            ("A", "03 08:00", "03 09:00"), ("A", "04 09:00", "04 10:00"), (None, "01 10:00", "02 10:00"), (None, "02 10:00", "02 11:00"),
            ("B", "01 10:00", None), ("B", None, "01 10:00"), ("B", "01 10:00", "01 10:00"), ("B", "02 10:00", "01 10:00")]
    rows = [(b, at(a), at(c)) for b, a, c in rows]
    got = peaks(spark.createDataFrame(rows, SCHEMA))
    assert got == plain_peaks(rows)
    assert got["A", dt.date(2026, 3, 3)] == (2, 3, at("03 08:00")) and got["A", dt.date(2026, 3, 4)][1] == 1
    assert peaks(spark.createDataFrame([], SCHEMA)) == {}


def test_peaks_of_the_export_match_plain_python(spark, small_tables):
    facts = jobs.facts(spark, small_tables).select("battalion", "alarm_dttm", "close_dttm")
    assert peaks(facts) == plain_peaks([tuple(r) for r in facts.collect()])


def test_forecast_is_as_good_as_a_plain_mean(spark, data_dir):
    for scale in ("sf0.001", "sf0.01", "sf0.1"):
        tables = os.path.join(data_dir, scale)
        rows = jobs.expected_incidents(spark, tables).collect()
        counts = defaultdict(int)
        for r in jobs.facts(spark, tables).where("incident_date >= '2025-04-01'").selectExpr("battalion", "CAST(incident_date AS date) AS day").collect():
            counts[r.battalion, r.day] += 1
        test = dt.date(2026, 4, 3)
        active = {b for b, day in counts if test - dt.timedelta(365) <= day < test}
        assert {(r.battalion, r.day) for r in rows} == {(b, test + dt.timedelta(i)) for b in active for i in range(56)}
        assert len(rows) == 56 * len(active) and all(r.expected >= 0 for r in rows)
        own = plain = 0
        for r in rows:
            assert r.actual == (counts[r.battalion, r.day] if r.day <= jobs.EXPORTED_UNTIL else None)
            if r.actual is not None:
                weeks = [r.day - dt.timedelta(7 * k) for k in range(1, 13)]
                weeks = [day for day in weeks if test - dt.timedelta(56) <= day < test]
                assert len(weeks) == 8
                own += (r.expected - r.actual) ** 2
                plain += (sum(counts[r.battalion, day] for day in weeks) / 8 - r.actual) ** 2
        assert own <= 1.02 * plain, (scale, own, plain)


def test_forecast_of_test_days_ignores_later_facts(spark):
    def forecast(days):
        rows = [(b, dt.datetime(2026, 4, 3) + dt.timedelta(d)) for b in ("A", None) for d in days]
        table = spark.createDataFrame(rows, "battalion string, incident_date timestamp_ntz")
        return {(r.battalion, r.day): r.expected for r in forecast_incidents(table, dt.date(2026, 4, 30)).where(F.col("actual").isNotNull()).collect()}

    assert forecast([-365, -20, -3, -1]) == forecast([-365, -20, -3, -1, 0, 0, 5, 27, 28])
    assert set(forecast([-365]).values()) == {0.0} and forecast([-366, 3]) == {}
