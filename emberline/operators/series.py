"""Series of fires that were close in place and time."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.components import connected_components
from emberline.sinks import stored

EARTH_RADIUS = 6_371_000.0


def _fires(facts: DataFrame) -> DataFrame:
    """Facts about fires (situation codes 100 to 199) with an alarm and a point, as coordinates in metres
    from the centre of the earth. Unlike degrees, these have the same scale everywhere."""
    point = r"^POINT \(([-+0-9.eE]+) ([-+0-9.eE]+)\)$"
    placed = (facts.where(F.col("primary_situation").rlike("^1[0-9][0-9]") & F.col("alarm_dttm").isNotNull())
              .withColumn("lon", F.radians(F.regexp_extract("point", point, 1).try_cast("double")))
              .withColumn("lat", F.radians(F.regexp_extract("point", point, 2).try_cast("double")))
              .where("lon IS NOT NULL AND lat IS NOT NULL"))
    return placed.selectExpr(
        "id", "incident_number", "alarm_dttm AS alarm", f"{EARTH_RADIUS} * cos(lat) * cos(lon) AS x",
        f"{EARTH_RADIUS} * cos(lat) * sin(lon) AS y", f"{EARTH_RADIUS} * sin(lat) AS z")


def fire_series(facts: DataFrame, metres: float = 500, days: int = 7) -> DataFrame:
    """Fires linked directly or through others, at most `metres` and `days` from one to the next.

    Returns id, series (its smallest id), fires (rows of the series), first_alarm and last_alarm, for
    series with at least two different incidents.

    Each fire lies in one cell of space and time and looks for earlier ones in the cells within its reach,
    a handful, so only fires of one neighborhood and fortnight meet.
    """
    fires = stored(_fires(facts), "fires")
    side = 2 * metres
    period = f"CAST(floor(datediff(alarm, DATE'2000-01-01') / {days}) AS long)"
    cells = fires.selectExpr("id AS other", "alarm AS before", "x AS ox", "y AS oy", "z AS oz", f"{period} AS period",
                             *[f"CAST(floor({c} / {side}) AS long) AS cell_{c}" for c in "xyz"])
    looking = fires.selectExpr("*", f"explode(array({period} - 1, {period})) AS period")
    for c in "xyz":
        reach = f"sequence(CAST(floor(({c} - {metres}) / {side}) AS long), CAST(floor(({c} + {metres}) / {side}) AS long))"
        looking = looking.selectExpr("*", f"explode({reach}) AS cell_{c}")
    chord = 2 * EARTH_RADIUS * math.sin(metres / (2 * EARTH_RADIUS))  # the straight line below an arc of that length
    links = looking.join(cells, ["period", "cell_x", "cell_y", "cell_z"]).where(
        f"id != other AND before BETWEEN alarm - INTERVAL {days} DAYS AND alarm "
        f"AND (x - ox) * (x - ox) + (y - oy) * (y - oy) + (z - oz) * (z - oz) <= {chord * chord}")
    members = fires.join(connected_components(links.selectExpr("id AS a", "other AS b")).withColumnRenamed("node", "id"), "id")
    series = (members.groupBy("component")
              .agg(F.count("*").alias("fires"), F.min("alarm").alias("first_alarm"), F.max("alarm").alias("last_alarm"),
                   F.min("incident_number").alias("low"), F.max("incident_number").alias("high"))
              .where("low != high"))
    return members.join(series, "component").selectExpr("id", "component AS series", "fires", "first_alarm", "last_alarm")
