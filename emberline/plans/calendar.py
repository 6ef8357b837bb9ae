"""The calendar dimension: one row per day with parts, names and holiday/weekend flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.dates import date_names, date_parts, date_spine, semester, weekday_flags
from emberline.functions.holidays import holiday_flag, us_holidays

DEFAULT_START = "2000-01-01"
DEFAULT_END = "2027-12-31"

CALENDAR_COLUMNS = (
    "date", "day", "month", "month_name", "month_full_name", "year", "quarter", "semester",
    "weekday", "weekday_name", "is_holiday", "is_weekend",
)


def calendar_table(spark: SparkSession, start: str = DEFAULT_START,
                   end: str = DEFAULT_END) -> DataFrame:
    """Build the 12-column calendar for ``start`` to ``end`` (inclusive).

    Holidays are the US federal holidays of the years the range touches. The result is
    bounded by the range (366 rows a year), which is what lets marts broadcast it.
    """
    d = F.col("date")
    spine = date_spine(spark, start, end)
    start_year = dt.date.fromisoformat(str(start)).year
    end_year = max(dt.date.fromisoformat(str(end)).year, start_year)
    flagged = holiday_flag(spine, "date", us_holidays(spark, start_year, end_year))
    parts, names, flags = date_parts(d), date_names(d), weekday_flags(d)
    return flagged.select(
        d.alias("date"),
        parts["day"].alias("day"),
        parts["month"].alias("month"),
        names["month_name"].alias("month_name"),
        names["month_full_name"].alias("month_full_name"),
        parts["year"].alias("year"),
        parts["quarter"].alias("quarter"),
        semester(d).alias("semester"),
        flags["weekday"].alias("weekday"),
        names["weekday_name"].alias("weekday_name"),
        F.col("is_holiday"),
        flags["is_weekend"].alias("is_weekend"),
    )
