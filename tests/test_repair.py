"""The repair of outdated facts, against plain Python."""

from __future__ import annotations

import datetime as dt
import json

from emberline.functions.parsing import apply_schema
from emberline.plans import jobs
from emberline.plans.loads import catch_up_load, fact_partition
from emberline.plans.repair import repair_fact_table
from emberline.schema import FACT_COLUMNS, fact_types
from emberline.sinks import committed_snapshots, latest_snapshot, replace_table
from emberline.sources.changes import FEED_TIME_FORMATS


def by_id(table):
    return {row.id: row.asDict() for row in table.collect()}


def plain_repair(spark, facts, export, feed):
    """The repaired table and the report, from rows in memory."""
    newest, sent = {}, set()
    for row in feed:
        fields = json.loads(row.record, parse_int=str, parse_float=str)
        sent |= fields.keys()
        try:
            order = (dt.datetime.fromisoformat(fields["data_as_of"]), row.fetched_at, row.page_offset, row.position, row.change_id)
        except (KeyError, TypeError, ValueError):
            continue
        if fields["id"] not in newest or order > newest[fields["id"]][0]:
            newest[fields["id"]] = order, fields
    text = [tuple(json.dumps(v) if isinstance(v := f.get(c), dict) else v for c in FACT_COLUMNS) for _, f in newest.values()]
    schema = ", ".join(f"`{c}` string" for c in FACT_COLUMNS)
    typed = by_id(apply_schema(spark.createDataFrame(text, schema), fact_types(), FEED_TIME_FORMATS))
    repaired, report = dict(facts), {}
    for key in {*newest, *export}:
        sides = [export[key]["data_as_of"]] if key in export else []
        times = [t for t in [*sides, *([newest[key][0][0]] if key in newest else [])] if t]
        old = facts.get(key, dict.fromkeys(FACT_COLUMNS))
        if not times or (old["data_as_of"] and old["data_as_of"] >= max(times)):
            continue
        if key in newest and newest[key][0][0] == max(times):
            new = {**old, **{c: typed[key][c] for c in sent}}
        else:
            new = export[key]
        repaired[key] = new
        report[key] = (old["data_as_of"], max(times), sorted(c for c in FACT_COLUMNS if old[c] != new[c]))
    return repaired, report


def compared(rows):
    """Without the point, whose JSON text may be spaced differently."""
    return {key: {c: v for c, v in row.items() if c != "point"} for key, row in rows.items()}


def test_repair_matches_plain_python(spark, small_tables, scratch):
    fact_root = jobs._published_facts(spark, small_tables, scratch)
    export, feed = latest_snapshot(spark, fact_root), jobs.changes(spark, small_tables)
    # Damaged for the test: only the first weeks are loaded, then every tenth fact is lost.
    catch_up_load(spark, feed.where("run_date < '2026-05-20'"), fact_root)
    replace_table(latest_snapshot(spark, fact_root).where("incident_number % 10 != 7"), fact_root, fact_partition(1))
    before = by_id(latest_snapshot(spark, fact_root))
    repaired, want = plain_repair(spark, before, by_id(export), feed.collect())
    report = repair_fact_table(spark, feed, export, fact_root)
    got = {r.id: (r.old_as_of, r.new_as_of, [c for c in r.corrected_columns if c != "point"]) for r in report.collect()}
    assert len(got) > 20 and got == {k: (a, b, [c for c in columns if c != "point"]) for k, (a, b, columns) in want.items()}
    after = latest_snapshot(spark, fact_root)
    assert after.columns == list(FACT_COLUMNS) and after.count() == len(repaired)
    assert compared(by_id(after)) == compared(repaired)
    published = committed_snapshots(spark, fact_root)
    assert repair_fact_table(spark, feed, export, fact_root).count() == 0
    assert committed_snapshots(spark, fact_root) == published
