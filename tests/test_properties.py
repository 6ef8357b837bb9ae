"""Property checks: wall-clock parsing against Python's own parser, and upsert plans."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.functions.parsing import parse_wall_clock
from emberline.operators.merge import upsert_patch

moments = st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2099, 12, 31)).map(
    lambda d: d.replace(microsecond=0))


def _python_parse(text: str):
    for fmt in ("%Y/%m/%d %I:%M:%S %p", "%Y-%m-%dT%H:%M:%S.%f"):
        try:
            return dt.datetime.strptime(text.strip(), fmt)
        except ValueError:
            pass
    return None


@settings(max_examples=40, deadline=None)
@given(st.lists(moments, min_size=1, max_size=30), st.lists(st.text(max_size=24), max_size=10))
def test_parser_matches_python(spark, stamps, junk):
    texts = []
    for d in stamps:
        texts.append(d.strftime("%Y/%m/%d %I:%M:%S %p"))
        texts.append(d.strftime("%Y-%m-%dT%H:%M:%S.") + f"{d.microsecond // 1000:03d}")
    texts.extend(junk)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_wall_clock("t").alias("ts")).collect()]
    assert got == [_python_parse(t) for t in texts]


def test_broadcast_upsert_never_shuffles_fact_rows(spark):
    facts = spark.range(1000).selectExpr("CAST(id AS STRING) AS id", "'B01' AS battalion")
    # Rows whose size Spark knows, so that it can choose the broadcast by itself.
    winners = spark.sql("SELECT * FROM VALUES ('5', 'B09'), ('2000', 'B02') AS t(id, battalion)")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = upsert_patch(facts, winners, "id", ["battalion"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines = plan.splitlines()
    join = next(i for i, line in enumerate(lines) if "BroadcastHashJoin" in line and "LeftOuter" in line)
    scan = next(i for i, line in enumerate(lines) if i > join and "Range" in line)
    # The streamed (fact) side is printed first under the join: no exchange on the way down.
    assert not any("Exchange" in line for line in lines[join + 1:scan]), plan
    merged = {r.id: r.battalion for r in upsert_patch(facts, winners, "id", ["battalion"]).collect()}
    assert len(merged) == 1001 and merged["5"] == "B09" and merged["2000"] == "B02" and merged["7"] == "B01"


def test_global_position_matches_a_python_sort(spark):
    import random

    from emberline.operators.marts import mart_order
    rng = random.Random(7)
    # Made-up distinct groups, with NULL dates and NULL dimensions, spread over partitions.
    groups = set()
    while len(groups) < 3000:
        day = None if rng.random() < 0.05 else dt.date(2000, 1, 1) + dt.timedelta(days=rng.randrange(9000))
        dims = tuple(None if rng.random() < 0.1 else f"{rng.choice('AaBb')}{rng.randrange(12)}" for _ in range(3))
        groups.add((day, *dims))
    rows = [(*g, 1) for g in groups]
    df = spark.createDataFrame(rows, "incident_date date, battalion string, neighborhood_district string, "
                                     "supervisor_district string, incident_count long").repartition(13)
    got = {tuple(r)[:4]: r.position for r in mart_order(df, position="position").collect()}

    def key(g):
        day, *dims = g
        date_key = (0, 0) if day is None else (1, -day.toordinal())
        return (date_key, *[(1, "") if d is None else (0, d) for d in dims])

    expected = {g: i + 1 for i, g in enumerate(sorted(groups, key=key))}
    assert got == expected


def test_last_write_wins_matches_python(spark):
    import random

    from emberline.operators.merge import last_write_wins
    rng = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    # Made-up arrivals with repeated ids, NULL ids and ties on fetch time and page.
    rows = [(rng.choice([None, *[str(i) for i in range(40)]]), base + dt.timedelta(hours=rng.randrange(3)),
             rng.randrange(3) * 1000, rng.randrange(5), n) for n in range(600)]
    df = spark.createDataFrame(rows, "id string, fetched_at timestamp_ntz, page_offset long, position int, change_id long")
    order = ("fetched_at", "page_offset", "position", "change_id")
    got = {r.id: r.change_id for r in last_write_wins(df, "id", order, values=["change_id"]).collect()}
    expected = {}
    for r in rows:
        if r[0] is not None and (r[0] not in expected or r[1:] > expected[r[0]][1:]):
            expected[r[0]] = r
    assert got == {k: v[4] for k, v in expected.items()}


def test_global_position_over_many_partitions(spark, scratch):
    from pyspark.sql import functions as F

    from emberline.operators.marts import global_position
    # A wide column makes the sort span several partitions.
    rows = spark.range(400_000).select(F.pmod(F.xxhash64("id"), F.lit(10**12)).alias("v"), F.sha2(F.col("id").cast("string"), 512).alias("wide"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    for on in ("true", "false"):
        spark.conf.set(coalesce, on)
        try:
            path = f"{scratch}/{on}"
            global_position(rows, [F.col("v")], "position").write.parquet(path)
        finally:
            spark.conf.unset(coalesce)
        got = spark.read.parquet(path).select("v", "position").toPandas().sort_values("position")
        assert got.position.tolist() == list(range(1, 400_001))
        assert got.v.is_monotonic_increasing


def test_cutoff_text_is_the_same_in_every_time_zone(spark):
    from pyspark.sql import functions as F

    from emberline.functions.dates import cutoff_text
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        # Clocks skip this hour in Los Angeles.
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        times = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:00' AS a, TIMESTAMP_NTZ'2024-03-10 02:30:00.25' AS b")
        assert tuple(times.select(cutoff_text(F.col("a")), cutoff_text(F.col("b"))).first()) == (
            "2024-03-10T02:30:00.000000", "2024-03-10T02:30:00.250000")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_response_times_and_daily_rates_of_known_rows(spark, scratch):
    from emberline.plans import jobs
    from emberline.schema import FACT_COLUMNS
    # Made-up incidents: alarm and arrival on a Monday holiday, the Tuesday after, and a Saturday.
    days = [("2024/01/01", "12:00:00", "12:01:40"), ("2024/01/02", "12:00:00", "12:03:20"), ("2024/01/06", "12:00:00", "11:00:00")]
    rows = [{**dict.fromkeys(FACT_COLUMNS), "id": str(n), "battalion": "B01", "incident_date": f"{day} 12:00:00 AM",
             "alarm_dttm": f"{day} {a} PM", "arrival_dttm": f"{day} {b} PM"} for n, (day, a, b) in enumerate(days)]
    rows[2]["arrival_dttm"] = "2024/01/06 11:00:00 AM"
    schema = ", ".join(f"`{c}` string" for c in FACT_COLUMNS)
    spark.createDataFrame([tuple(r[c] for c in FACT_COLUMNS) for r in rows], schema).write.parquet(f"{scratch}/incident_snapshot.parquet")
    assert [tuple(r) for r in jobs.response_times(spark, scratch).collect()] == [(dt.date(2024, 1, 1), "B01", 2, 150.0, 190.0)]
    rates = {r.day_type: (r.days, r.incidents, r.per_day) for r in jobs.daily_rates(spark, scratch).collect()}
    assert rates == {"holiday": (1, 1, 1.0), "weekend": (1, 1, 1.0), "workday": (4, 1, 0.25)}
