"""A merge shuffles only rows that it may change."""

from __future__ import annotations

import pytest

from emberline.operators.merge import split_by_ids


@pytest.mark.parametrize("wanted", [0, 1, 5_000])
def test_split_finds_all_matches_and_few_others(spark, wanted):
    # Made-up ids; some of those looked for aren't in the table.
    table = spark.range(20_000).selectExpr("CAST(id AS string) AS id", "id AS n")
    ids = spark.range(wanted).selectExpr("CAST(id * 7 AS string) AS id")
    changed, unchanged = split_by_ids(table, ids, "id")
    assert changed.columns == unchanged.columns == ["id", "n"]
    assert unchanged.join(ids, "id", "left_semi").isEmpty()
    hits = table.join(ids, "id", "left_semi").count()
    found = {row.n for row in changed.collect()}
    assert hits <= len(found) <= hits + 2_000
    assert found.isdisjoint(rest := {row.n for row in unchanged.collect()}) and len(found | rest) == 20_000
