"""The calendar dimension and the US holiday rules."""

from __future__ import annotations

import calendar as pycal
import datetime as dt

from pyspark.sql import functions as F

from emberline.functions.holidays import us_holidays
from emberline.plans.calendar import CALENDAR_COLUMNS, calendar_table


def _nth_weekday(year: int, month: int, weekday: int, n: int) -> dt.date:
    days = [d for d in pycal.Calendar().itermonthdates(year, month)
            if d.month == month and d.weekday() == weekday]
    return days[n] if n >= 0 else days[n]


def brute_force_holidays(start_year: int, end_year: int) -> set[dt.date]:
    """Holidays computed date by date with Python's calendar, independently of Spark."""
    out: set[dt.date] = set()
    for year in range(start_year, end_year + 2):
        fixed = [dt.date(year, 1, 1), dt.date(year, 7, 4), dt.date(year, 11, 11), dt.date(year, 12, 25)]
        if year >= 2021:
            fixed.append(dt.date(year, 6, 19))
        for d in fixed:
            out.add(d)
            if d.weekday() == 5:
                out.add(d - dt.timedelta(days=1))
            elif d.weekday() == 6:
                out.add(d + dt.timedelta(days=1))
        out.update({
            _nth_weekday(year, 1, 0, 2), _nth_weekday(year, 2, 0, 2), _nth_weekday(year, 5, 0, -1),
            _nth_weekday(year, 9, 0, 0), _nth_weekday(year, 10, 0, 1), _nth_weekday(year, 11, 3, 3),
        })
    return {d for d in out if start_year <= d.year <= end_year}


def test_default_calendar_totals(spark):
    cal = calendar_table(spark)
    assert tuple(cal.columns) == CALENDAR_COLUMNS
    row = cal.agg(F.count("*").alias("days"), F.count_if("is_weekend").alias("weekend"),
                  F.count_if("is_holiday").alias("holidays"),
                  F.count_if(F.col("is_holiday") & F.col("is_weekend")).alias("both")).first()
    assert (row.days, row.weekend, row.holidays, row.both) == (10227, 2922, 322, 35)
    assert cal.where(F.col("date").isNull() | F.col("day").isNull() | F.col("weekday_name").isNull()).count() == 0


def test_holidays_match_brute_force(spark):
    got = {r.date for r in us_holidays(spark, 2000, 2027).collect()}
    assert got == brute_force_holidays(2000, 2027)


def test_2021_holidays_and_edges(spark):
    cal = {r.date: r for r in calendar_table(spark).collect()}
    in_2021 = sorted(d for d, r in cal.items() if r.is_holiday and d.year == 2021)
    expected = ["01-01", "01-18", "02-15", "05-31", "06-18", "06-19", "07-04", "07-05", "09-06",
                "10-11", "11-11", "11-25", "12-24", "12-25", "12-31"]
    assert [d.strftime("%m-%d") for d in in_2021] == expected
    assert not cal[dt.date(2020, 6, 19)].is_holiday
    assert cal[dt.date(2027, 12, 31)].is_holiday
    first = cal[dt.date(2000, 1, 1)]
    assert first.is_holiday and first.is_weekend


def test_calendar_parts_and_names(spark):
    r = calendar_table(spark, "2024-09-04", "2024-09-04").first()
    assert (r.day, r.month, r.year, r.quarter, r.semester, r.weekday) == (4, 9, 2024, 3, 2, 2)
    assert (r.month_name, r.month_full_name, r.weekday_name) == ("Sep", "September", "Wednesday")
    assert not r.is_weekend and not r.is_holiday


def test_reversed_range_is_empty(spark):
    assert calendar_table(spark, "2024-01-02", "2024-01-01").count() == 0
