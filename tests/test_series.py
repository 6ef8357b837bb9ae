"""Series of fires against a plain search of all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

from emberline.operators.series import fire_series
from emberline.plans import jobs

SCHEMA = "id string, incident_number string, primary_situation string, alarm_dttm timestamp_ntz, point string"


def arc(a, b):
    """Great-circle distance in metres."""
    (lon1, lat1), (lon2, lat2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def plain_series(rows):
    fires = []
    for key, number, situation, alarm, point in rows:
        place = re.fullmatch(r"POINT \((\S+) (\S+)\)", point or "")
        if alarm and place and re.match("1[0-9]{2}", situation or ""):
            fires.append((alarm, key, number, (float(place[1]), float(place[2]))))
    fires.sort()
    label = list(range(len(fires)))
    for i, (alarm, _, _, place) in enumerate(fires):
        for j in range(i - 1, -1, -1):
            if alarm - fires[j][0] > dt.timedelta(7):
                break
            if arc(place, fires[j][3]) <= 500 and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    found = {}
    for name in set(label):
        members = [f for f, x in zip(fires, label) if x == name]
        if len({f[2] for f in members}) > 1:
            for f in members:
                found[f[1]] = min(m[1] for m in members), len(members), members[0][0], members[-1][0]
    return found


def series(table):
    return {r.id: (r.series, r.fires, r.first_alarm, r.last_alarm) for r in fire_series(table).collect()}


def test_series_of_made_up_fires(spark):
    rng = random.Random(3)
    start = dt.datetime(1999, 12, 1)
    rows = []
    # Dense enough for long series; the other places lie at the date line and near a pole.
    for lon, lat, wide in ((-122.4, 37.7, 0.08), (179.999, 10.0, 0.02), (20.0, 89.9, 8.0)):
        for _ in range(350):
            x = (lon + rng.uniform(0, wide) + 180) % 360 - 180
            place = f"POINT ({x:.6f} {lat + rng.uniform(0, 0.06):.6f})"
            rows.append((str(rng.randrange(10**9)), str(rng.randrange(10**6)), "111 - Building fire", start + dt.timedelta(minutes=rng.randrange(80_000)), place))
    alarm = dt.datetime(2026, 1, 1)
    rows += [("a1", "a", "100 fire", alarm, "POINT (1 1)"), ("a2", "a", "100 fire", alarm, "POINT (1 1)"),  # one incident only
             ("b1", "b", "150", alarm, "POINT (2 2)"), ("b2", "c", "150", alarm + dt.timedelta(7), "POINT (2 2)"),
             ("b3", "d", "150", alarm + dt.timedelta(14, 1), "POINT (2 2)"), ("b4", "e", "743 alarm", alarm, "POINT (2 2)"),
             ("b5", "f", None, alarm, "POINT (2 2)"), ("b6", "g", "150", None, "POINT (2 2)"), ("b7", "h", "150", alarm, None),
             ("b8", "i", "150", alarm, "POINT (x 2)"), ("b9", "j", "1 fire", alarm, "POINT (2 2)")]
    want = plain_series([r for r in rows if r[4] != "POINT (x 2)"])
    assert max(size for _, size, _, _ in want.values()) > 5 and "b2" in want and not {"a1", "b3", "b4"} & want.keys()
    assert series(spark.createDataFrame(rows, SCHEMA)) == want
    assert series(spark.createDataFrame([], SCHEMA)) == {}


def test_series_of_the_export(spark, medium_tables):
    facts = jobs.facts(spark, medium_tables).select("id", "incident_number", "primary_situation", "alarm_dttm", "point")
    assert series(facts) == plain_series([tuple(r) for r in facts.collect()])
