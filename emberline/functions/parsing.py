"""Column expressions that turn exported text into typed values.

Everything here is a built-in Spark expression, so it stays inside whole-stage codegen and
runs on executors. Values that fail to parse become NULL rather than failing the job; the
failures are counted separately (see ``operators.quality.cast_failure_report``).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The default missing-value markers of the pandas CSV reader that the export was loaded
# with: a cell holding exactly one of these strings is missing.
PANDAS_NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Shapes of the wall-clock formats the export and the feed use (SQL LIKE patterns; the
# fields are fixed-width and zero-padded, as Spark's own ``yyyy/MM/dd`` parsing expects).
_US_12H_SHAPE = "____/__/__ __:__:__ _M"
_ISO_SHAPES = ("____-__-__T__:__%", "____-__-__ __:__%")

# The expressions below are built as SQL text and handed to Spark once per column: building
# them from Column objects costs one JVM round trip per node (and per literal), which for a
# 66-column export is thousands of calls on the driver before any data is read.


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by header; unmapped columns pass through, absent ones are ignored."""
    have = set(df.columns)
    present = {old: new for old, new in mapping.items() if old in have and old != new}
    return df.withColumnsRenamed(present) if present else df


def null_token_sql(expr: str, tokens: Sequence[str] = PANDAS_NULL_TOKENS) -> str:
    """SQL reading ``expr`` as NULL when it equals one of ``tokens``."""
    listed = ", ".join(_sql_string(t) for t in tokens)
    return f"CASE WHEN {expr} IN ({listed}) THEN NULL ELSE {expr} END"


def null_tokens(df: DataFrame, tokens: Sequence[str] = PANDAS_NULL_TOKENS,
                columns: Iterable[str] | None = None) -> DataFrame:
    """Read every cell that equals one of ``tokens`` as NULL, in one projection."""
    fields = df.schema.fields
    targets = {f.name for f in fields} if columns is None else set(columns)
    return df.selectExpr(*[
        f"{null_token_sql(quote(f.name), tokens)} AS {quote(f.name)}"
        if f.name in targets and isinstance(f.dataType, T.StringType) else quote(f.name)
        for f in fields
    ])


def _us_12h_sql(t: str) -> str:
    """``yyyy/MM/dd hh:mm:ss AM|PM`` as a zone-free timestamp, NULL if invalid. Fields are
    cut by position (no regex, no arrays), which keeps generated code small."""
    def field(pos: int, length: int) -> str:
        return f"try_cast(substring({t}, {pos}, {length}) AS INT)"

    hour, half = field(12, 2), f"upper(substring({t}, 21, 2))"
    hour24 = (f"CASE WHEN {hour} BETWEEN 1 AND 12 AND {half} IN ('AM', 'PM') "
              f"THEN {hour} % 12 + CASE WHEN {half} = 'PM' THEN 12 ELSE 0 END END")
    return (f"CASE WHEN {t} LIKE '{_US_12H_SHAPE}' THEN try_make_timestamp_ntz("
            f"{field(1, 4)}, {field(6, 2)}, {field(9, 2)}, {hour24}, {field(15, 2)}, "
            f"try_cast(substring({t}, 18, 2) AS DECIMAL(16,6))) END")


def _iso_sql(t: str) -> str:
    """``yyyy-MM-ddTHH:mm:ss[.fff]`` (or with a space) as a zone-free timestamp."""
    shaped = " OR ".join(f"{t} LIKE '{shape}'" for shape in _ISO_SHAPES)
    return f"CASE WHEN {shaped} THEN try_cast({t} AS TIMESTAMP_NTZ) END"


WALL_CLOCK_FORMATS = {"us_12h": _us_12h_sql, "iso": _iso_sql}
DEFAULT_FORMATS: tuple[str, ...] = ("us_12h", "iso")


def wall_clock_sql(expr: str, formats: Sequence[str] = DEFAULT_FORMATS) -> str:
    """SQL parsing the text ``expr`` to ``timestamp_ntz`` without any zone conversion.

    The first format whose shape matches and whose fields form a valid time wins. Nothing
    passes through a session zone, so a wall-clock time inside a daylight-saving gap (02:30
    on the spring-forward day) keeps its face value.
    """
    t = f"trim({expr})"
    parts = [WALL_CLOCK_FORMATS[name](t) for name in formats]
    return parts[0] if len(parts) == 1 else f"coalesce({', '.join(parts)})"


def parse_wall_clock(column: str, formats: Sequence[str] = DEFAULT_FORMATS) -> Column:
    """:func:`wall_clock_sql` for the column named ``column``."""
    return F.expr(wall_clock_sql(quote(column), formats))


def number_sql(expr: str, number_type: T.DataType) -> str:
    """SQL parsing numeric text (``12``, ``2.5E3``); ``1,200`` and ``x`` give NULL."""
    return f"try_cast({expr} AS {number_type.simpleString()})"


def parse_number(column: str, number_type: T.DataType) -> Column:
    return F.expr(number_sql(quote(column), number_type))


def typed_sql(expr: str, data_type: T.DataType, formats: Sequence[str] = DEFAULT_FORMATS) -> str:
    """SQL casting the text ``expr`` to its declared type, NULL where it does not parse."""
    if isinstance(data_type, T.StringType):
        return expr
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return f"CAST({wall_clock_sql(expr, formats)} AS {data_type.simpleString()})"
    return number_sql(expr, data_type)


def typed_value(column: str, data_type: T.DataType,
                formats: Sequence[str] = DEFAULT_FORMATS) -> Column:
    """The column named ``column`` cast to ``data_type`` (see :func:`typed_sql`)."""
    return F.expr(typed_sql(quote(column), data_type, formats))


def apply_schema(df: DataFrame, types: dict[str, T.DataType],
                 formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Give each declared column its type; declared columns missing from ``df`` become typed
    NULLs. Undeclared columns follow, unchanged."""
    present = df.columns
    have = set(present)
    declared = [
        f"{typed_sql(quote(c), t, formats)} AS {quote(c)}" if c in have
        else f"CAST(NULL AS {t.simpleString()}) AS {quote(c)}"
        for c, t in types.items()
    ]
    extra = [quote(c) for c in present if c not in types]
    return df.selectExpr(*declared, *extra)
