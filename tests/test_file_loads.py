"""Loading the CSV export and the JSON pages, with hand-written expectations."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from emberline.operators import marts
from emberline.operators.quality import KeyViolation, filled_columns
from emberline.plans import jobs
from emberline.plans.loads import load_export, load_pages
from emberline.schema import FACT_COLUMNS
from emberline.sources.changes import record_fields, with_fields


def test_csv_export_keeps_text_and_binds_by_header(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    with open(path, "w", newline="") as f:
        f.write('ID,Incident Date,Address,Incident Number,Estimated Property Loss\n'
                '01,2024/03/10 02:30:00 AM,"  1 ""Elm"" St,\nrear\\ ",007,2.5E3\n'
                '2,bad,None,n/a,"1,200"\n')
    got = load_export(spark, path, os.path.join(scratch, "facts"))
    assert set(got.columns) == set(FACT_COLUMNS)
    first, second = got.select("id", "incident_date", "address", "incident_number", "estimated_property_loss",
                               filled_columns(FACT_COLUMNS)).orderBy("id").collect()
    assert first[:4] == ("01", dt.datetime(2024, 3, 10, 2, 30), '  1 "Elm" St,\nrear\\ ', "007")
    assert float(first[4]) == 2500
    assert first[5] == ["address", "estimated_property_loss", "id", "incident_date", "incident_number"]
    assert second == ("2", None, None, None, None, ["id"])


def test_csv_export_with_a_repeated_id_publishes_nothing(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    with open(path, "w") as f:
        f.write("ID,Address\n1,a\n1,b\n")
    with pytest.raises(KeyViolation):
        load_export(spark, path, os.path.join(scratch, "facts"))
    assert not os.path.exists(os.path.join(scratch, "facts"))


def test_pages_keep_repeats_order_and_text(spark, scratch):
    pages = {"day=a": '[{"id": "1", "address": " None "}, {"address": null, "id": 20.50}]',
             "day=b": '[{"id": "1", "estimated_property_loss": "x", "close_dttm": "2024-03-10T02:30:00.000"}]',
             "day=c": "[]"}
    for folder, text in pages.items():
        os.makedirs(os.path.join(scratch, "pages", folder))
        with open(os.path.join(scratch, "pages", folder, "page.json"), "w") as f:
            f.write(text)
    got = load_pages(spark, os.path.join(scratch, "pages"), os.path.join(scratch, "out"), ["day"])
    assert set(got.columns) == {"day", "item", *FACT_COLUMNS}
    assert sorted(got.select("day", "item", "id", "address", "close_dttm", "estimated_property_loss").collect()) == [
        ("a", 0, "1", " None ", None, None), ("a", 1, "20.50", None, None, None),
        ("b", 0, "1", None, dt.datetime(2024, 3, 10, 2, 30), None)]


def test_marts_after_loads_equal_a_full_count(spark, small_tables):
    facts = jobs.caught_up_facts(spark, small_tables).checkpoint()
    got = jobs.marts_after_loads(spark, small_tables)
    for name, want in (("agg_count_by_time", marts.count_by_time(facts)),
                       ("agg_count_by_holiday", marts.count_by_holiday(facts, jobs.calendar(spark))),
                       ("agg_count_by_weekend", marts.count_by_weekend(facts, jobs.calendar(spark)))):
        rows = got.where(got.mart == name).drop("mart")
        assert sorted(map(repr, rows.collect())) == sorted(map(repr, want.collect()))


def test_bare_numbers_keep_their_text(spark):
    # Made-up records: numbers in strings, in nested values and with odd spacing.
    records = {'{"a": 12345678.50, "b":-0.10 , "c" : 1E+2}': ("12345678.50", "-0.10", "1E+2"),
               '{"a": "x: 20.50, \\"y\\": 3.0", "b": {"n": 1.5, "t": "}: 2.0"}, "c": 20.50}':
                   ('x: 20.50, "y": 3.0', '{"n":1.5,"t":"}: 2.0"}', "20.50"),
               '{"a": [1.5, [2]], "b": true, "c": 007}': ("[1.5,[2]]", "true", "007"),
               '{"a": null, "c": "' + "7" * 100_000 + '", "b": 3}': (None, "3", "7" * 100_000)}
    table = spark.createDataFrame([(r,) for r in records], "record string")
    got = table.select("record", record_fields(table.record, ["a", "b", "c"]).alias("f")).select("record", "f.*").collect()
    assert {r.record: tuple(r)[1:] for r in got} == records
    assert {r.record: tuple(r)[1:] for r in with_fields(table, ["a", "b", "c"]).collect()} == records
