"""Distinct counts of any period from stored daily summaries.

A summary is a sketch of the different values of one day and battalion. Sketches can be merged, so any
range of days is answered from them without reading the facts again, and a value that returns on
several days counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketch size as a power of two: a standard error of about half a percent. Small sets are counted exactly.
PRECISION = 15


def daily_summaries(facts: DataFrame) -> DataFrame:
    """Sketches of the incident numbers and addresses of each day and battalion. NULL is a battalion of
    its own, and isn't counted as a value; facts without a date drop out."""
    dated = facts.selectExpr("CAST(incident_date AS date) AS day", "battalion", "incident_number", "address").where("day IS NOT NULL")
    return dated.groupBy("day", "battalion").agg(
        F.hll_sketch_agg("incident_number", PRECISION).alias("incidents"), F.hll_sketch_agg("address", PRECISION).alias("addresses"))


def rolling_year_totals(summaries: DataFrame) -> DataFrame:
    """Per month and battalion with a fact: different incidents of the month, and different incidents
    and addresses of the twelve months that end with it.

    Days are merged to months first, so a year is merged from twelve sketches.
    """
    months = summaries.groupBy(F.trunc("day", "MM").alias("month"), "battalion").agg(
        F.hll_union_agg("incidents").alias("incidents"), F.hll_union_agg("addresses").alias("addresses"))
    years = (months.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(11))))
             .withColumn("own", F.when(F.col("later") == 0, F.col("incidents")))
             .groupBy(F.expr("add_months(month, later)").alias("month"), "battalion")
             .agg(F.first("own", ignorenulls=True).alias("own"), F.hll_union_agg("incidents").alias("incidents"),
                  F.hll_union_agg("addresses").alias("addresses")))
    return years.where("own IS NOT NULL").selectExpr(
        "month", "battalion", "CAST(hll_sketch_estimate(own) AS double) AS month_incidents",
        "CAST(hll_sketch_estimate(incidents) AS double) AS year_incidents",
        "CAST(hll_sketch_estimate(addresses) AS double) AS year_addresses")
