"""Daily count marts: staging, projection, calendar join, counts and the published order.

The marts count fact rows per incident day and area. The calendar is a small dimension
(one row per day of a bounded range), so joins against it are broadcast hash joins and the
only shuffle is the count's, which Spark pre-aggregates map-side; a hot battalion or
neighborhood therefore costs one partial count per task, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.dates import incident_day
from emberline.schema import AREA_DIMENSIONS, DATE_COLUMN, KEY

COUNT_COLUMN = "incident_count"


def raw_incidents(facts: DataFrame) -> DataFrame:
    """The staging model: every row and column of the fact table, unchanged."""
    return facts.select("*")


def mart_projection(facts: DataFrame, key: str = KEY, date_col: str = DATE_COLUMN,
                    dims: Sequence[str] = AREA_DIMENSIONS) -> DataFrame:
    """Keep the key, the area dimensions and the incident timestamp."""
    return facts.select(key, *dims, date_col)


def calendar_flag_filter(calendar: DataFrame, flag: str) -> DataFrame:
    """Calendar dates where ``flag`` (``is_holiday`` or ``is_weekend``) is true."""
    return calendar.where(F.col(flag)).select("date", flag)


def calendar_join(facts: DataFrame, calendar: DataFrame, date_col: str = DATE_COLUMN,
                  how: str = "inner", day_col: str = "incident_day") -> DataFrame:
    """Join each fact row to the calendar row of its incident day.

    NULL dates and dates outside the calendar drop out of an inner join. The calendar is
    one row per day of a bounded range, so it is broadcast and the fact side never shuffles.
    """
    cal = calendar.withColumnRenamed("date", "__cal_date")
    joined = (facts.withColumn(day_col, incident_day(F.col(date_col)))
              .join(F.broadcast(cal), F.col(day_col) == F.col("__cal_date"), how))
    return joined.drop("__cal_date")


def count_by_day(facts: DataFrame, key: str = KEY, date_col: str = DATE_COLUMN,
                 dims: Sequence[str] = AREA_DIMENSIONS) -> DataFrame:
    """Count non-NULL keys per incident day and dimensions; NULL is a group value."""
    return (facts.groupBy(incident_day(F.col(date_col)).alias(date_col), *dims)
            .agg(F.count(F.col(key)).alias(COUNT_COLUMN)))


def count_by_time(facts: DataFrame, key: str = KEY, date_col: str = DATE_COLUMN,
                  dims: Sequence[str] = AREA_DIMENSIONS) -> DataFrame:
    """The all-days mart: every fact row counts, NULL and out-of-calendar dates included."""
    return count_by_day(mart_projection(facts, key, date_col, dims), key, date_col, dims)


def distinct_incidents_by_time(facts: DataFrame, number_col: str = "incident_number",
                               date_col: str = DATE_COLUMN,
                               dims: Sequence[str] = AREA_DIMENSIONS) -> DataFrame:
    """Distinct incident numbers per incident day and dimensions: an incident with several
    exposures (records sharing its number) counts once. Spark plans the distinct count as
    partial aggregates on (group, number), so a hot group is still combined map-side."""
    return (facts.groupBy(incident_day(F.col(date_col)).alias(date_col), *dims)
            .agg(F.count_distinct(F.col(number_col)).alias("unique_incidents")))


def count_on_flag(facts: DataFrame, calendar: DataFrame, flag: str, key: str = KEY,
                  date_col: str = DATE_COLUMN, dims: Sequence[str] = AREA_DIMENSIONS) -> DataFrame:
    """The all-days mart restricted to calendar dates where ``flag`` holds.

    The marts use no calendar column and calendar dates are unique, so the restriction is
    a broadcast left-semi join: it never multiplies fact rows.
    """
    days = calendar_flag_filter(calendar, flag).select(F.col("date").alias("__flag_date"))
    projected = mart_projection(facts, key, date_col, dims)
    kept = projected.join(F.broadcast(days),
                          incident_day(F.col(date_col)) == F.col("__flag_date"), "left_semi")
    return count_by_day(kept, key, date_col, dims)


def count_by_holiday(facts: DataFrame, calendar: DataFrame, key: str = KEY,
                     date_col: str = DATE_COLUMN, dims: Sequence[str] = AREA_DIMENSIONS) -> DataFrame:
    """Counts on the calendar's holidays only; same five columns, no holiday name."""
    return count_on_flag(facts, calendar, "is_holiday", key, date_col, dims)


def count_by_weekend(facts: DataFrame, calendar: DataFrame, key: str = KEY,
                     date_col: str = DATE_COLUMN, dims: Sequence[str] = AREA_DIMENSIONS) -> DataFrame:
    """Counts on Saturdays and Sundays only; a weekend holiday is also in the holiday mart."""
    return count_on_flag(facts, calendar, "is_weekend", key, date_col, dims)


def mart_order_columns(date_col: str = DATE_COLUMN,
                       dims: Sequence[str] = AREA_DIMENSIONS) -> list[Column]:
    """Newest date first with NULL dates first, then each dimension ascending, NULL last."""
    return [F.col(date_col).desc_nulls_first(), *[F.col(d).asc_nulls_last() for d in dims]]


def mart_order(mart: DataFrame, date_col: str = DATE_COLUMN,
               dims: Sequence[str] = AREA_DIMENSIONS, position: str | None = None) -> DataFrame:
    """Order a mart as published; with ``position`` also number the rows from 1."""
    order = mart_order_columns(date_col, dims)
    if position is None:
        return mart.orderBy(*order)
    return global_position(mart, order, position)


def global_position(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add a 1-based position in ``order`` without moving all rows into one partition.

    The rows are range-partitioned and sorted once. ``monotonically_increasing_id`` then
    encodes (partition, row within partition); the partition sizes (one row per
    partition) give each partition's offset by a running sum, broadcast back to the rows.
    The tagged rows are checkpointed: sizes and rows must come from one and the same sort,
    since a second one may cut the data into other partitions.
    """
    tagged = df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("__part", F.shiftright(F.col("__mid"), 33)).checkpoint()
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        F.coalesce(F.sum("__n").over(
            Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("__offset"))
    local_rank = F.col("__mid") - F.shiftleft(F.col("__part"), 33) + 1
    return (tagged.join(F.broadcast(offsets), "__part")
            .withColumn(name, (F.col("__offset") + local_rank).cast("long"))
            .drop("__part", "__mid", "__offset"))
