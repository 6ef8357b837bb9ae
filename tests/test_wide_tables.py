"""Wide tables are published by code that the JVM compiles."""

from __future__ import annotations

import pytest
from pyarrow import parquet
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from emberline.operators.quality import filled_columns
from emberline.plans import jobs
from emberline.plans.loads import initial_load
from emberline.schema import FACT_COLUMNS
from emberline.sinks import (
    METHOD_LIMIT,
    OPEN_FILES,
    compiled_methods,
    latest_snapshot,
    publish_snapshot,
    replace_table,
)


def test_snapshots_are_written_under_the_compilers_limit(spark, scratch):
    before = spark.conf.get(METHOD_LIMIT)
    limit = F.udf(lambda _: TaskContext.get().getLocalProperty(METHOD_LIMIT))
    replace_table(spark.range(3).select("id", limit("id").alias("seen")), f"{scratch}/table")
    assert [row.seen for row in latest_snapshot(spark, f"{scratch}/table").collect()] == ["8000"] * 3
    assert spark.conf.get(METHOD_LIMIT) == before


def test_the_sessions_limit_survives_a_failure(spark):
    before = spark.conf.get(METHOD_LIMIT)
    with pytest.raises(ValueError), compiled_methods(spark):
        raise ValueError
    assert spark.conf.get(METHOD_LIMIT) == before


@pytest.mark.parametrize("job", [jobs.streamed_facts, jobs.refreshed_marts])
def test_loads_and_merges_are_written_under_the_compilers_limit(spark, small_tables, monkeypatch, job):
    limits, write = [], DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        if "/facts/parts/" in path:
            limits.append(spark.conf.get(METHOD_LIMIT))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    job(spark, small_tables)
    assert len(limits) >= 2 and set(limits) == {"8000"}


def test_filled_columns_are_listed_by_compiled_code(spark):
    rows = spark.range(3).selectExpr("nullif(id, 0) AS b", "nullif(id % 2, 0) AS a").select("b", filled_columns(["b", "a"]))
    assert [row.filled_columns for row in rows.orderBy("b").collect()] == [[], ["a", "b"], ["b"]]
    # Spark marks the steps that it compiles as a whole with a star.
    assert rows._jdf.queryExecution().executedPlan().toString().startswith("*(1) Project")


def test_unchanged_rows_are_written_as_they_lie(spark, scratch):
    root, part = f"{scratch}/table", F.col("id") % 2
    before = spark.conf.get(OPEN_FILES)
    replace_table(spark.range(2), root, part)
    unchanged = spark.createDataFrame([(n,) for n in (7, 2, 5, 4, 9)], "id long").coalesce(1)
    publish_snapshot(spark.range(1), root, part, ["0", "1"], cluster_by=["id"], unchanged=unchanged)
    stored = latest_snapshot(spark, root).groupBy(F.input_file_name()).agg(F.collect_list("id").alias("ids")).collect()
    assert sorted(row.ids for row in stored) == [[0], [2, 4], [7, 5, 9]]
    assert spark.conf.get(OPEN_FILES) == before


def test_unique_columns_of_the_fact_table_have_no_dictionary(spark, scratch):
    values = {**dict.fromkeys(FACT_COLUMNS, "'some text'"), "id": "CAST(id AS string)", "incident_date": "'2024/01/02 12:00:00 AM'"}
    initial_load(spark.range(100).selectExpr(*[f"{value} AS {column}" for column, value in values.items()]), f"{scratch}/facts")
    (file,) = latest_snapshot(spark, f"{scratch}/facts").inputFiles()
    group = parquet.ParquetFile(file.removeprefix("file://")).metadata.row_group(0)
    plain = {c.path_in_schema for c in map(group.column, range(group.num_columns)) if not c.has_dictionary_page}
    assert {"id", "incident_number", "call_number", "point"} <= plain and "battalion" not in plain
