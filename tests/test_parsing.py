"""Typing exported text: null tokens, numbers, wall-clock times, headers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from emberline.functions.parsing import (
    PANDAS_NULL_TOKENS,
    apply_schema,
    null_tokens,
    parse_wall_clock,
    rename_columns,
)
from emberline.schema import FACT_COLUMNS, HEADER_TO_COLUMN, fact_types
from emberline.sources.snapshot import typed_incidents


def test_every_null_token_becomes_null(spark):
    rows = [(t,) for t in PANDAS_NULL_TOKENS] + [(" NA",), ("Peña",), ("0",)]
    out = null_tokens(spark.createDataFrame(rows, "v string")).collect()
    assert [r.v for r in out[:len(PANDAS_NULL_TOKENS)]] == [None] * len(PANDAS_NULL_TOKENS)
    assert [r.v for r in out[len(PANDAS_NULL_TOKENS):]] == [" NA", "Peña", "0"]


def test_numbers_and_identifiers(spark):
    df = spark.createDataFrame([("0012", "1.5E3"), ("0012", "1,200"), ("7", "x"), ("8", " 12 ")],
                               "zipcode string, suppression_units string")
    out = apply_schema(df, {"zipcode": T.StringType(), "suppression_units": T.DecimalType(38, 9)}).collect()
    assert out[0].zipcode == "0012"
    assert [r.suppression_units for r in out] == [Decimal("1500"), None, None, Decimal("12")]


def test_wall_clock_formats_are_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 02:30 on 2024-03-10 does not exist in that zone; the wall clock must survive.
        df = spark.createDataFrame([("2024/03/10 02:30:00 AM",), ("2024-03-10T02:30:00.000",),
                                    ("2024/03/10 12:05:09 AM",), ("2024/03/10 12:05:09 PM",),
                                    ("2024/03/10 11:59:59 PM",), ("2024/02/30 01:00:00 AM",),
                                    ("2024/03/10 13:00:00 PM",), ("yesterday",), (None,)], "t string")
        got = [r.ts for r in df.select(parse_wall_clock("t").alias("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 2, 30),
                   dt.datetime(2024, 3, 10, 0, 5, 9), dt.datetime(2024, 3, 10, 12, 5, 9),
                   dt.datetime(2024, 3, 10, 23, 59, 59), None, None, None, None]


def test_headers_bind_by_name(spark):
    df = spark.createDataFrame([("B01", "x1", "extra")], "Battalion string, ID string, Unmapped string")
    out = rename_columns(df, HEADER_TO_COLUMN)
    assert out.columns == ["battalion", "id", "Unmapped"]


def test_typed_incidents_has_declared_schema(spark):
    df = spark.createDataFrame([("NA", "2003/04/04 12:00:00 AM", "n1", "2.5E3")],
                               "Battalion string, `Incident Date` string, ID string, `Suppression Units` string")
    typed = typed_incidents(df)
    assert tuple(typed.columns) == FACT_COLUMNS
    types = fact_types()
    assert all(typed.schema[c].dataType == types[c] for c in FACT_COLUMNS)
    r = typed.first()
    assert r.battalion is None and r.id == "n1" and r.suppression_units == Decimal("2500")
    assert r.incident_date == dt.datetime(2003, 4, 4, 0, 0) and r.address is None
