"""Calendar functions: date parts and names, weekday flags, the lookback cutoff.

All of them are column expressions over a ``date`` (or a timestamp without zone) and are
evaluated JVM-side, so they can be applied to the fact table directly or used to build
the calendar dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Text form of the lookback cutoff sent to the source API: ISO with microseconds, no zone.


def incident_day(ts: Column) -> Column:
    """The calendar date of a wall-clock timestamp (no zone conversion; NULL stays NULL)."""
    return ts.cast("date")


def date_parts(d: Column) -> dict[str, Column]:
    """Day of month, month, year and quarter of a date."""
    return {
        "day": F.dayofmonth(d),
        "month": F.month(d),
        "year": F.year(d),
        "quarter": F.quarter(d),
    }


def date_names(d: Column) -> dict[str, Column]:
    """English month abbreviation (Sep), full month name (September) and weekday name."""
    return {
        "month_name": F.date_format(d, "MMM"),
        "month_full_name": F.date_format(d, "MMMM"),
        "weekday_name": F.date_format(d, "EEEE"),
    }


def semester(d: Column) -> Column:
    """1 for January to June, 2 for July to December."""
    return F.when(F.month(d) <= 6, F.lit(1)).otherwise(F.lit(2))


def weekday(d: Column) -> Column:
    """Weekday number with Monday = 0 and Sunday = 6."""
    return F.weekday(d)


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday."""
    return F.weekday(d) >= 5


def weekday_flags(d: Column) -> dict[str, Column]:
    return {"weekday": weekday(d), "is_weekend": is_weekend(d)}


def lookback_cutoff(logical_ts: Column, days: int = 2) -> Column:
    """``days`` before the logical date, time of day kept."""
    return logical_ts - F.make_dt_interval(F.lit(days))


def cutoff_text(ts: Column) -> Column:
    """The cutoff as the source API expects it: ``2024-01-28T00:00:00.000000``.

    Built from the zone-free value's own text, so an hour that the session's time zone skips
    is printed as it is.
    """
    text = ts.cast("timestamp_ntz").cast("string")
    seconds = F.translate(F.substring(text, 1, 19), " ", "T")
    return F.concat(seconds, F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; empty when start > end."""
    start_d = dt.date.fromisoformat(str(start))
    end_d = dt.date.fromisoformat(str(end))
    days = max((end_d - start_d).days + 1, 0)
    return spark.range(days).select(
        F.date_add(F.lit(start_d), F.col("id").cast("int")).alias("date"))
