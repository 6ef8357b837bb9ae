"""Sources: the CSV export, landed JSON pages and the paged API reader."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from emberline.sources.changes import json_change_scan, record_fields, record_keys
from emberline.sources.paged import paged_source
from emberline.sources.snapshot import csv_snapshot_scan, typed_incidents


def test_csv_quoted_newlines_and_quotes(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    # A made-up export row whose address holds a newline and doubled quotes.
    with open(path, "w", encoding="utf-8") as f:
        f.write('Battalion,ID,Address\n')
        f.write('B01,x1,"12 ""Main"" St\nUnit 4"\n')
        f.write('NA,x2,Peña Way\n')
    raw = csv_snapshot_scan(spark, path)
    rows = raw.orderBy("ID").collect()
    assert len(rows) == 2
    assert rows[0]["Address"] == '12 "Main" St\nUnit 4'
    typed = typed_incidents(raw).orderBy("id").collect()
    assert typed[1].battalion is None and typed[1].address == "Peña Way"


def test_csv_headers_in_any_order(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Incident Date,ID,Battalion\n2003/04/04 12:00:00 AM,x1,B02\n")
    r = typed_incidents(csv_snapshot_scan(spark, path)).first()
    assert (r.id, r.battalion, str(r.incident_date)) == ("x1", "B02", "2003-04-04 00:00:00")


def test_json_pages_keep_key_presence(spark, scratch):
    pages = [[{"id": "1", "city": None, "point": {"type": "Point", "coordinates": [1.5, 2]}},
              {"id": 2, "battalion": "B02"}],
             []]
    for n, page in enumerate(pages):
        with open(os.path.join(scratch, f"page-{n}.json"), "w") as f:
            json.dump(page, f)
    df = json_change_scan(spark, scratch)
    rows = df.select("position", record_keys(F.col("record")).alias("keys"),
                     record_fields(F.col("record"), ["id", "city", "point"]).alias("f")).orderBy("position").collect()
    assert [sorted(r["keys"]) for r in rows] == [["city", "id", "point"], ["battalion", "id"]]
    assert rows[0]["f"]["city"] is None and rows[1]["f"]["id"] == "2"
    assert json.loads(rows[0]["f"]["point"]) == {"type": "Point", "coordinates": [1.5, 2]}


def test_paged_source_reads_every_record_once(spark):
    records = [(i, f"r{i}") for i in range(2500)]

    def fetch(offset, limit):
        return records[offset:offset + limit]

    df = paged_source(spark, fetch, total=len(records), page_size=1000,
                      fields_ddl="change_id bigint, record string")
    rows = df.collect()
    assert sorted(r.change_id for r in rows) == list(range(2500))
    assert {r.pages_read for r in rows} == {3}
    r = [x for x in rows if x.change_id == 1999][0]
    assert (r.page_offset, r.position) == (1000, 999)


def test_paged_source_reads_final_empty_page(spark):
    records = [(i, "x") for i in range(1000)]

    def fetch(offset, limit):
        return records[offset:offset + limit]

    df = paged_source(spark, fetch, total=1000, page_size=1000, fields_ddl="change_id bigint, record string")
    assert df.count() == 1000 and df.first().pages_read == 2


def test_paged_source_reads_what_was_added_after_the_count(spark):
    records = [(i, f"r{i}") for i in range(2500)]

    def fetch(offset, limit):
        return records[offset:offset + limit]

    rows = paged_source(spark, fetch, 1000, 100, "n long, record string", name="grown_api").collect()
    assert sorted(r.n for r in rows) == list(range(2500))
    assert {r.pages_read for r in rows} == {26}
