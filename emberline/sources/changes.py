"""The JSON change feed: landed pages of records, decoded into typed columns.

A landed feed row carries one JSON record plus its arrival metadata (``run_date``,
``fetched_at``, ``page_offset``, ``position``, ``change_id``). Records are sparse: a key
may be absent, or present with JSON ``null``, and the difference matters to the patch
upsert, so key presence is read separately from the values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.functions.dates import lookback_cutoff
from emberline.functions.parsing import parse_wall_clock

RECORD = "record"
RUN_DATE = "run_date"
# Arrival order of the feed: a later (fetched_at, page_offset, position, change_id) arrived later.
ARRIVAL_ORDER: tuple[str, ...] = ("fetched_at", "page_offset", "position", "change_id")
# Change records carry ISO wall-clock times.
FEED_TIME_FORMATS: tuple[str, ...] = ("iso",)

_STRING = r'"(?:[^"\\]|\\.)*+"'
_OBJECT = rf'\{{(?:[^{{}}"]|{_STRING}|\{{(?:[^{{}}"]|{_STRING})*+\}})*+\}}'
_ARRAY = rf'\[(?:[^\[\]"]|{_STRING}|\[(?:[^\[\]"]|{_STRING})*+\])*+\]'
# A number that is the value of a record's key, after all that comes before it: strings, nested values and signs.
_BARE_NUMBER = rf'\G((?:[^"0-9:-]++|{_STRING}|:\s*+(?:{_OBJECT}|{_ARRAY})|:)*+)(-?[0-9][0-9.eE+-]*+)'


def change_feed_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read the landed change feed table."""
    return spark.read.parquet(path)


def numbers_as_text(value: Column) -> Column:
    """JSON records whose bare numbers are put in quotes, so that they are read as they were
    sent (20.50 would become 20.5). Numbers within nested objects and arrays stay as they are."""
    return F.when(value.rlike(r'"\s*:\s*-?[0-9]'), F.regexp_replace(value, _BARE_NUMBER, '$1"$2"')).otherwise(value)


def json_pages(spark: SparkSession, path: str, page_columns: Sequence[str] = ()) -> DataFrame:
    """Landed JSON pages, one row per file: ``page`` (the file), its text as ``value``, and
    ``page_columns``, text taken from the names of the pages' folders (``column=value``)."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("value", *page_columns)])
    return spark.read.schema(schema).text(path, wholetext=True).select(
        F.input_file_name().alias("page"), *page_columns, "value")


def json_change_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read landed JSON pages (each file one JSON array of records, as the API returns a
    page) into one row per record: ``record`` (its JSON text), ``page`` (the file) and
    ``position`` within the page. Columns of the records stay in the JSON text; decode
    them with :func:`record_fields` and :func:`record_keys`."""
    return json_pages(spark, path).select(
        "page",
        F.posexplode(F.from_json(numbers_as_text(F.col("value")), T.ArrayType(T.StringType()))).alias("position", RECORD),
    )


def record_fields(record: Column, names: Sequence[str]) -> Column:
    """Parse only ``names`` out of a JSON record, each as text (nested objects as JSON text,
    bare numbers as their text). Absent keys and JSON null both give NULL."""
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    return F.from_json(numbers_as_text(record), schema)


def record_keys(record: Column) -> Column:
    """The keys present in a JSON record, including keys whose value is JSON null."""
    return F.json_object_keys(record)


def with_fields(df: DataFrame, names: Sequence[str], record: str = RECORD,
                prefix: str = "") -> DataFrame:
    """Add the text of the named record keys as columns (absent or JSON null: NULL).

    The record is parsed once per row by a ``json_tuple`` generator. Besides being a
    single parse, the generator is a barrier for predicate pushdown: filters on the fields
    run on the parsed values instead of being rewritten into repeated parses.
    """
    return df.select("*", F.json_tuple(numbers_as_text(F.col(record)), *names).alias(*[prefix + n for n in names]))


def feed_time(column: str) -> Column:
    """A feed timestamp (ISO text, in the named column) as ``timestamp_ntz``; unparseable
    text gives NULL."""
    return parse_wall_clock(column, FEED_TIME_FORMATS)


def with_change_time(df: DataFrame, extra: Sequence[str] = (), record: str = RECORD) -> DataFrame:
    """Decode ``data_as_of`` (typed) and the text of ``extra`` keys from each record."""
    names = ["data_as_of", *[n for n in extra if n != "data_as_of"]]
    out = with_fields(df, names, record, prefix="__raw_")
    out = out.withColumn("data_as_of", feed_time("__raw_data_as_of"))
    renames = {f"__raw_{n}": n for n in extra if n != "data_as_of"}
    return out.withColumnsRenamed(renames).drop("__raw_data_as_of")


def landed_batches(changes: DataFrame, days: int = 2, extra: Sequence[str] = ()) -> DataFrame:
    """Every landed run's batch: the rows whose ``data_as_of`` is at or after the run's
    cutoff (``run_date`` minus ``days``), repeats kept. NULL or unparseable times drop out."""
    decoded = with_change_time(changes, extra)
    return decoded.where(F.col("data_as_of") >= lookback_cutoff(F.col(RUN_DATE), days))


def batch_for_run(changes: DataFrame, logical_date, days: int = 2,
                  extra: Sequence[str] = ()) -> DataFrame:
    """The batch of one logical date: rows landed for it, within its lookback window.

    ``logical_date`` is a ``datetime`` or a timestamp ``Column`` (for example a scalar
    subquery); the ``run_date`` equality reaches the Parquet scan as a pushed filter.
    """
    ld = logical_date if isinstance(logical_date, Column) else F.lit(logical_date).cast("timestamp_ntz")
    landed = changes.where(F.col(RUN_DATE) == ld)
    decoded = with_change_time(landed, extra)
    return decoded.where(F.col("data_as_of") >= lookback_cutoff(ld, days))


def union_pages(*pages: DataFrame) -> DataFrame:
    """Concatenate pages, keeping repeats and aligning columns by name (a column missing
    from a page is NULL there)."""
    if not pages:
        raise ValueError("no pages")
    out = pages[0]
    for page in pages[1:]:
        out = out.unionByName(page, allowMissingColumns=True)
    return out
