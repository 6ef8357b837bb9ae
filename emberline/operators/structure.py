"""The structure of the change feed: which fields its records have, of which types, and since when."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.schema import FACT_COLUMNS
from emberline.sources.changes import RECORD, RUN_DATE

_TYPE = """CASE regexp_extract(schema_of_variant(value), '^[A-Z]+', 0)
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
    ELSE 'number' END"""


def feed_structure_history(changes: DataFrame, known: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """One row per field and type: how many records have it, the first and last run with it, the run
    since which it is gone (NULL if the last run has it) and whether the load knows its top-level key.

    Nested fields have paths such as ``point.coordinates[]``. JSON null counts as absent. Records are
    opened level by level, down to the deepest value; only nested values are carried on, and counts
    are combined in every task.
    """
    spark = changes.sparkSession
    values = changes.select(RUN_DATE, "change_id", F.lit("").alias("path"), F.lit(None).cast("string").alias("top"),
                            F.try_parse_json(RECORD).alias("value")).where("value IS NOT NULL")
    levels = []
    while True:
        fields = spark.sql(f"""
            SELECT {RUN_DATE}, change_id, coalesce(top, e.key) AS top, e.value AS value,
                   CASE WHEN e.key IS NULL THEN path || '[]' WHEN path = '' THEN e.key ELSE path || '.' || e.key END AS path
            FROM {{values}} AS v, LATERAL variant_explode(v.value) AS e WHERE NOT is_variant_null(e.value)""", values=values)
        fields = fields.withColumn("type", F.expr(_TYPE))
        # Only the items of arrays can give a record the same path twice.
        once = fields.where("NOT contains(path, '[]')").select(RUN_DATE, "top", "path", "type")
        items = fields.where("contains(path, '[]')").select(RUN_DATE, "top", "path", "type", "change_id").distinct()
        levels.append(once.unionByName(items.drop("change_id")).groupBy(RUN_DATE, "top", "path", "type").agg(F.count(F.lit(1)).alias("n")))
        values = fields.where("type IN ('object', 'array')").select(RUN_DATE, "change_id", "path", "top", "value").checkpoint()
        if values.isEmpty():
            break
    # One row per run: the run after each, for what is gone by then.
    runs = changes.select(RUN_DATE).distinct().select(
        F.col(RUN_DATE).alias("last_run"), F.lead(RUN_DATE).over(Window.orderBy(RUN_DATE)).alias("gone_since"))
    return (reduce(DataFrame.unionByName, levels).groupBy("top", "path", "type")
            .agg(F.sum("n").alias("records"), F.min(RUN_DATE).alias("first_run"), F.max(RUN_DATE).alias("last_run"))
            .join(runs, "last_run")
            .select("path", "type", "records", "first_run", "last_run", "gone_since", F.col("top").isin(*known).alias("known")))
