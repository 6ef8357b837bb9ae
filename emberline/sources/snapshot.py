"""Reading the bulk export and giving it the fact table's types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from emberline.functions.parsing import (
    DEFAULT_FORMATS,
    PANDAS_NULL_TOKENS,
    apply_schema,
    null_tokens,
    rename_columns,
)
from emberline.schema import HEADER_TO_COLUMN, fact_types


def csv_snapshot_scan(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV export with every field as text; columns bind by header name.

    Quoted fields may hold newlines and doubled quotes, which needs ``multiLine``. A
    multi-line CSV file cannot be split, so exports landed as many files parallelize by
    file; pass ``multi_line=False`` for exports known to hold no embedded newlines, which
    lets Spark split large files.
    """
    return (
        spark.read.options(header=True, escape='"', quote='"', multiLine=multi_line,
                           mode="PERMISSIVE", enforceSchema=False)
        .csv(path)
    )


def snapshot_text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed export stored as Parquet text columns (already parsed by header)."""
    return spark.read.parquet(path)


def typed_incidents(raw: DataFrame,
                    types: dict[str, T.DataType] | None = None,
                    tokens: Sequence[str] = PANDAS_NULL_TOKENS,
                    formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Rename export headers, read null tokens as NULL and apply the declared types.

    This is the initial load's transform, without publishing; it is one narrow projection,
    so Catalyst prunes it to the columns a query uses and it runs in the scan's stage.
    """
    renamed = rename_columns(raw, HEADER_TO_COLUMN)
    return apply_schema(null_tokens(renamed, tokens), types or fact_types(), formats)
