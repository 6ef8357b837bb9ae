"""Version histories and missed records of the change feed, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pytest

from emberline.operators.versions import correction_history, missed_records
from emberline.plans import jobs

SCHEMA = "change_id long, run_date timestamp_ntz, fetched_at timestamp_ntz, page_offset long, position int, record string"


def decoded(rows):
    """Rows with a usable id and time, as (row, id, time, fields)."""
    for row in rows:
        fields = json.loads(row.record, parse_int=str, parse_float=str)
        try:
            yield row, fields["id"], dt.datetime.fromisoformat(fields["data_as_of"]), fields
        except (KeyError, TypeError, ValueError):
            pass


def plain_history(rows):
    versions = defaultdict(dict)
    for row, key, time, fields in sorted(decoded(rows), key=lambda x: (x[0].fetched_at, x[0].page_offset, x[0].position, x[0].change_id)):
        if key is not None:
            versions[key][time] = fields
    result = []
    for key, found in versions.items():
        times = sorted(found)
        for i, time in enumerate(times):
            old, new = found[times[i - 1]], found[time]
            changed = sorted(k for k in old.keys() | new.keys() if old.get(k) != new.get(k) and k not in ("data_as_of", "data_loaded_at"))
            result.append((key, i + 1, time, times[i + 1] if i + 1 < len(times) else None, changed if i else []))
    return sorted(result, key=lambda r: r[:2])


def plain_missed(rows):
    fetched, seen, known = {}, defaultdict(set), defaultdict(set)
    for row in rows:
        fetched[row.run_date] = min(row.fetched_at, fetched.get(row.run_date, row.fetched_at))
    for row, key, time, _ in decoded(rows):
        if key is not None:
            seen[row.run_date, key].add(time)
            known[key].add(time)
    result = []
    for run, until in fetched.items():
        for key, times in known.items():
            due = max((t for t in times if run - dt.timedelta(days=2) <= t <= until), default=None)
            if due and not any(t >= due for t in seen[run, key]):
                made_up = min((r for r in fetched if r > run and any(t >= due for t in seen[r, key])), default=None)
                result.append((run, key, due, made_up))
    return sorted(result, key=lambda r: r[:2])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_feed_matches_plain_python(spark, data_dir, folder):
    feed = jobs.changes(spark, os.path.join(data_dir, folder))
    rows = feed.collect()
    assert sorted(map(tuple, correction_history(feed).collect()), key=lambda r: r[:2]) == plain_history(rows)
    assert sorted(map(tuple, missed_records(feed).collect()), key=lambda r: r[:2]) == plain_missed(rows)


def feed_of(spark, records):
    """Made-up feed rows: (day of the run, hour of the fetch, record)."""
    rows = [(i, dt.datetime(2026, 5, day), dt.datetime(2026, 5, day) + dt.timedelta(hours=24 + hour), 0, i,
             record if isinstance(record, str) else json.dumps(record)) for i, (day, hour, record) in enumerate(records)]
    return spark.createDataFrame(rows, SCHEMA)


def test_only_real_corrections_count(spark):
    def version(day, **fields):
        return {"id": "1", "data_as_of": f"2026-05-{day:02}T08:00:00.000", **fields}

    records = [
        (5, 1, version(4, a="x", n=1.50, point={"type": "Point", "at": [1.5, 2]}, none=None)),
        (5, 2, {"point": {"at": [1.5, 2], "type": "Point"}, "n": "1.5", **version(5, a="x", data_loaded_at="now")}),
        (6, 1, version(5, a="older copy of the version")),
        (6, 2, {"point": {"at": [1.5, 2], "type": "Point"}, "n": "1.5", **version(5, a="x")}),
        (7, 1, version(6, a="x ", é=True)),
        (7, 2, {"id": None, "data_as_of": "2026-05-06T08:00:00.000"}), (7, 3, {"id": "2", "data_as_of": "soon"}), (7, 4, "{}"),
    ]
    got = correction_history(feed_of(spark, records)).orderBy("version").collect()
    assert [r.changed_columns for r in got] == [[], [], ["a", "n", "point", "é"]]
    assert [r.valid_to for r in got] == [got[1].valid_from, got[2].valid_from, None]
    twice = feed_of(spark, records + records)
    assert sorted(map(repr, correction_history(twice).collect())) == sorted(map(repr, got))
    assert correction_history(twice.limit(0)).count() == missed_records(twice.limit(0)).count() == 0
