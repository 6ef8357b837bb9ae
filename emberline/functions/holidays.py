"""US federal holidays as Spark column rules, and the holiday flag.

The holiday set is generated from a date spine and filtered by the federal rules below,
so it is a small table bounded by the year range (at most 366 rows per year) and safe to
broadcast. Rules, valid from 1986:

* fixed dates: January 1, June 19 (from 2021), July 4, November 11, December 25;
* Mondays: third of January, third of February, last of May, first of September,
  second of October; and the fourth Thursday of November;
* a fixed date on a Saturday also makes the Friday before a holiday, one on a Sunday the
  Monday after. Both the actual and the observed day are holidays, and the observed day
  may fall in the previous year (January 1 on a Saturday gives December 31).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.dates import date_spine

JUNETEENTH_FIRST_YEAR = 2021


def _fixed_date(m: Column, day: Column, y: Column) -> Column:
    return (
        ((m == 1) & (day == 1))
        | ((m == 6) & (day == 19) & (y >= JUNETEENTH_FIRST_YEAR))
        | ((m == 7) & (day == 4))
        | ((m == 11) & (day == 11))
        | ((m == 12) & (day == 25))
    )


def _floating_date(m: Column, day: Column, wd: Column) -> Column:
    monday, thursday = wd == 0, wd == 3
    return (
        ((m == 1) & monday & day.between(15, 21))
        | ((m == 2) & monday & day.between(15, 21))
        | ((m == 5) & monday & (day >= 25))
        | ((m == 9) & monday & (day <= 7))
        | ((m == 10) & monday & day.between(8, 14))
        | ((m == 11) & thursday & day.between(22, 28))
    )


_PARTS = ("__m", "__d", "__y", "__wd", "__nm", "__nd", "__ny", "__pm", "__pd", "__py")


def _with_rule_parts(df: DataFrame, date_col: str) -> DataFrame:
    """Month, day, year and weekday of the date and of its neighbours, as columns, so the
    rules below compare plain integers (small generated code, each part computed once)."""
    d = F.col(date_col)
    nxt, prv = F.date_add(d, 1), F.date_sub(d, 1)
    return df.withColumns({
        "__m": F.month(d), "__d": F.dayofmonth(d), "__y": F.year(d), "__wd": F.weekday(d),
        "__nm": F.month(nxt), "__nd": F.dayofmonth(nxt), "__ny": F.year(nxt),
        "__pm": F.month(prv), "__pd": F.dayofmonth(prv), "__py": F.year(prv),
    })


def _holiday_rule() -> Column:
    c = F.col
    observed = (((c("__wd") == 4) & _fixed_date(c("__nm"), c("__nd"), c("__ny")))
                | ((c("__wd") == 0) & _fixed_date(c("__pm"), c("__pd"), c("__py"))))
    return (_fixed_date(c("__m"), c("__d"), c("__y"))
            | _floating_date(c("__m"), c("__d"), c("__wd")) | observed)


def flag_us_holidays(df: DataFrame, date_col: str, name: str = "is_holiday") -> DataFrame:
    """Add ``name``: whether ``date_col`` is a US federal holiday or an observed one, by
    rule (NULL dates give false)."""
    parted = _with_rule_parts(df, date_col)
    return parted.withColumn(name, F.coalesce(_holiday_rule(), F.lit(False))).drop(*_PARTS)


def us_holidays(spark: SparkSession, start_year: int, end_year: int) -> DataFrame:
    """The US holiday dates of the inclusive year range, one ``date`` per row."""
    spine = date_spine(spark, f"{start_year:04d}-01-01", f"{end_year:04d}-12-31")
    return flag_us_holidays(spine, "date", "__h").where(F.col("__h")).select("date")


def holiday_flag(df: DataFrame, date_col: Column | str, holidays: DataFrame,
                 name: str = "is_holiday") -> DataFrame:
    """Add ``name``: whether the row's date is in ``holidays`` (never NULL).

    ``holidays`` is any table with a ``date`` column; it is deduplicated and broadcast, so
    it must be a bounded holiday list, not a fact-sized table.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    marks = holidays.select(F.col("date").alias("__holiday")).distinct()
    return (
        df.join(F.broadcast(marks), d == F.col("__holiday"), "left")
        .withColumn(name, F.col("__holiday").isNotNull())
        .drop("__holiday")
    )
