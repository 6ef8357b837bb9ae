"""How busy the battalions are: incidents open at once, and how many to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: A battalion's weekdays are weighed as if so many incidents of all battalions were added to its own.
SHARED_INCIDENTS = 200
#: Days before a forecast that set its level, and those that set the shares of the weekdays.
LEVEL_DAYS, WEEKDAY_DAYS = 56, 364


def peak_open_incidents(facts: DataFrame) -> DataFrame:
    """The most records that each battalion had open at the moment of an alarm, per day with an alarm.

    A record is open from its alarm until just before its close; records without both, or closed no
    later than they began, don't count. NULL is a battalion of its own. Returns battalion, day, alarms,
    peak_open and peak_at, the first moment with that many.

    Each day is counted from zero, in a task of its own. What earlier days left open is the same for the
    whole day, so it is added to the day's peak afterwards.
    """
    moments = (facts.where("close_dttm > alarm_dttm")
               .selectExpr("battalion", """inline(array(
                   named_struct('at', alarm_dttm, 'alarms', 1L, 'change', 1L),
                   named_struct('at', close_dttm, 'alarms', 0L, 'change', -1L)))""")
               .groupBy("battalion", "at").agg(F.sum("alarms").alias("alarms"), F.sum("change").alias("change"))
               .withColumn("day", F.col("at").cast("date")))
    since_midnight = F.sum("change").over(Window.partitionBy("battalion", "day").orderBy("at"))
    days = (moments.withColumn("open", since_midnight).groupBy("battalion", "day")
            .agg(F.sum("alarms").alias("alarms"), F.sum("change").alias("change"),
                 F.expr("min(struct(-open AS fewest, at)) FILTER (WHERE alarms > 0)").alias("peak")))
    earlier = Window.partitionBy("battalion").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    left_open = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    return (days.withColumn("left_open", left_open).where("alarms > 0")
            .selectExpr("battalion", "day", "alarms", "left_open - peak.fewest AS peak_open", "peak.at AS peak_at"))


def forecast_incidents(facts: DataFrame, last_day: dt.date, days: int = 28) -> DataFrame:
    """Expected incidents a day for the `days` days after `last_day`, and for as many up to it as a test.

    Returns battalion, day, expected and actual (NULL after `last_day`), for every battalion with a fact
    in the 365 days before the test; NULL is a battalion of its own. The test days are forecast from earlier
    facts only. A forecast is the battalion's mean of the last eight weeks, spread over the week by a year's
    share of each weekday. Shares of battalions with few incidents lean towards those of all battalions.
    """
    test, future = last_day - dt.timedelta(days - 1), last_day + dt.timedelta(1)
    daily = (facts.selectExpr("battalion", "CAST(incident_date AS date) AS day")
             .where(F.col("day").between(test - dt.timedelta(365), last_day))
             .groupBy("battalion", "day").agg(F.count("*").alias("actual")))

    def total(length: int, weekday: str = "true") -> str:
        return f"coalesce(sum(actual) FILTER (WHERE day < start AND day >= start - {length} AND {weekday}), 0)"

    week = range(7)
    known = (daily.withColumn("start", F.explode(F.array(F.lit(test), F.lit(future))))
             .groupBy("battalion", "start")
             .agg(F.min("day").alias("first_day"), F.expr(total(LEVEL_DAYS)).alias("recent"), F.expr(total(WEEKDAY_DAYS)).alias("year"),
                  *[F.expr(total(WEEKDAY_DAYS, f"weekday(day) = {d}")).alias(f"weekday_{d}") for d in week])
             .where(F.col("first_day") < F.lit(test)))
    everyone = Window.partitionBy("start")
    shares = []
    for d in week:
        common = F.coalesce(F.try_divide(F.sum(f"weekday_{d}").over(everyone), F.sum("year").over(everyone)), F.lit(1 / 7))
        shares.append((F.col(f"weekday_{d}") + SHARED_INCIDENTS * common) / (F.col("year") + SHARED_INCIDENTS))
    expected = (known.withColumn("shares", F.array(*shares))
                .select("battalion", "recent", "shares", F.explode(F.expr(f"sequence(start, start + {days - 1})")).alias("day"))
                .selectExpr("battalion", "day", f"recent / {LEVEL_DAYS // 7} * get(shares, weekday(day)) AS expected"))
    seen = daily.withColumnsRenamed({"battalion": "of", "day": "on"})
    return (expected.join(seen, F.col("battalion").eqNullSafe(F.col("of")) & (F.col("day") == F.col("on")), "left")
            .select("battalion", "day", "expected",
                    F.when(F.col("day") <= F.lit(last_day), F.coalesce("actual", F.lit(0))).alias("actual")))
