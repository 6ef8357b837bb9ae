"""Reports on feed structure, live feed quality, slower steps and stored summaries, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import defaultdict
from statistics import median

import pytest

from emberline.operators.runs import slower_steps
from emberline.plans import jobs
from emberline.streaming.feed_quality import hourly_quality, watch_feed


def ordered(df):
    return sorted(map(tuple, df.collect()), key=repr)


def plain_structure(rows, known):
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array"}
    found = defaultdict(set)

    def walk(value, path, place):
        for key, inner in value.items() if isinstance(value, dict) else ((None, v) for v in value):
            if inner is not None:
                name = f"{path}[]" if key is None else f"{path}.{key}" if path else key
                found[name, kinds[type(inner)]].add(place)
                if isinstance(inner, (dict, list)):
                    walk(inner, name, place)

    for row in rows:
        walk(json.loads(row.record), "", (row.run_date, row.change_id))
    runs = {row.run_date for row in rows}
    result = []
    for (path, kind), places in found.items():
        last = max(run for run, _ in places)
        gone = min((run for run in runs if run > last), default=None)
        result.append((path, kind, len(places), min(run for run, _ in places), last, gone, path.split(".")[0].split("[")[0] in known))
    return sorted(result, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_structure_matches_plain_python(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    rows = jobs.changes(spark, tables).collect()
    assert ordered(jobs.feed_structure(spark, tables)) == plain_structure(rows, set(jobs.FACT_COLUMNS))


def plain_quality(rows):
    hours = defaultdict(list)
    for row in rows:
        record = json.loads(row.record, parse_int=str, parse_float=str)
        try:
            time = dt.datetime.fromisoformat(record.get("data_as_of") or "")
        except ValueError:
            time = None
        hours[row.fetched_at.replace(minute=0, second=0, microsecond=0)].append((record.get("id"), time, row.run_date))
    result, newest, seen = [], {}, set()
    for hour, found in sorted(hours.items()):
        times = defaultdict(list)
        for key, time, _ in found:
            if key is not None:
                times[key] += [time] if time else []
        new = {key for key in times if key not in seen}
        corrected = {key for key in times.keys() - new if times[key] and max(times[key]) > newest.get(key, dt.datetime.min)}
        result.append((hour, len(found), sum(key is None for key, *_ in found),
                       sum(time is not None and time < run - dt.timedelta(days=2) for _, time, run in found),
                       len(new), len(corrected), len(times) - len(new) - len(corrected)))
        seen |= times.keys()
        for key, some in times.items():
            if some:
                newest[key] = max([*some, newest.get(key, dt.datetime.min)])
    return result


def test_live_quality_is_the_same_however_the_stream_is_cut(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "odd")
    feed = jobs.changes(spark, tables)
    want = sorted(plain_quality(feed.collect()), key=repr)
    assert ordered(jobs.watched_feed(spark, tables)) == want
    for part in range(2):  # a restart in between; each part holds rows of every hour
        feed.where(feed.change_id % 2 == part).write.mode("append").parquet(f"{scratch}/landing")
        watch_feed(spark, f"{scratch}/landing", f"{scratch}/summaries", f"{scratch}/checkpoint").awaitTermination()
    assert ordered(hourly_quality(spark.read.parquet(f"{scratch}/summaries"))) == want


def plain_slower(runs):
    series = defaultdict(list)
    for step, target, run, started, seconds in runs:
        series[step, target].append((started, run, seconds))
    result = []
    for (step, target), rows in series.items():
        rows.sort()
        times = [r[2] for r in rows]
        ratios = {i: median(times[i:i + 20]) / median(times[i - 20:i]) for i in range(20, len(times) - 19) if median(times[i - 20:i])}
        for i, ratio in ratios.items():
            if ratio >= 1.5 and not any(r > ratio or (r == ratio and j < i) for j, r in ratios.items() if j != i and abs(i - j) < 20):
                result.append((step, target, rows[i][1], round(ratio, 9)))
    return sorted(result)


@pytest.mark.parametrize("part_size", [2000, 70])
def test_slower_steps_match_a_plain_search(spark, part_size):
    rng = random.Random(6)
    start, runs = dt.datetime(2026, 1, 1), []
    for step, jumps in (("steady", ()), ("one jump", (90,)), ("jumps", (40, 75, 200)), ("short", ())):
        for i in range(30 if step == "short" else 300):
            seconds = 10 * 2 ** sum(i >= jump for jump in jumps) * rng.choice([1, 1, 1.25, 0.75, 1, 9 if i % 10 == 0 else 1])
            runs.append((step, "prod", f"{step}-{i:03}", start + dt.timedelta(hours=7 * i), float(seconds)))
    table = spark.createDataFrame([(*r, "success", "x") for r in runs + runs[:50]],
                                  "node_id string, target_name string, command_invocation_id string, run_started_at timestamp_ntz, "
                                  "execution_time double, status string, resource_type string")
    got = slower_steps(table, part_size=part_size).collect()
    assert sorted((r.step, r.target, r.run_id, round(r.ratio, 9)) for r in got) == plain_slower(runs)
    assert {r.step for r in got} == {"one jump", "jumps"}
    assert slower_steps(table.limit(0)).count() == 0


def test_rolling_totals_are_close_to_exact_counts(spark, small_tables):
    rows = [r for r in jobs.facts(spark, small_tables).select("incident_date", "battalion", "incident_number", "address").collect() if r[0]]
    got = {(r.month, r.battalion): r for r in jobs.rolling_totals(spark, small_tables).collect()}
    months = defaultdict(list)
    for r in rows:
        months[r.battalion].append((r.incident_date.year * 12 + r.incident_date.month - 1, r.incident_number, r.address))
    assert set(got) == {(dt.date(m // 12, m % 12 + 1, 1), b) for b, found in months.items() for m, _, _ in found}
    for (month, battalion), r in got.items():
        place = month.year * 12 + month.month - 1
        year = [x for x in months[battalion] if place - 12 < x[0] <= place]
        exact = [{x[1] for x in year if x[0] == place}, {x[1] for x in year}, {x[2] for x in year}]
        for estimate, values in zip((r.month_incidents, r.year_incidents, r.year_addresses), exact):
            assert abs(estimate - len(values - {None})) <= 0.05 * len(values)


def test_calendar_is_stored_and_counts_incidents(spark, small_tables):
    rows = {r.date: r for r in jobs.stored_calendar(spark, small_tables).collect()}
    assert len(rows) == 10_227 and rows[dt.date(2027, 12, 31)].is_holiday
    facts = [r[0].date() for r in jobs.facts(spark, small_tables).select("incident_date").collect() if r[0]]
    assert sum(r.incidents for r in rows.values()) == sum(day in rows for day in facts)
