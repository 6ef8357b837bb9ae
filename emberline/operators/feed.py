"""Monitoring the change feed run by run.

Every report here groups by ``run_date`` (and sometimes id). A run is one group, and at
scale one run is large, so every per-run figure is an aggregate that Spark combines
map-side (counts, sums, min/max, HyperLogLog sketches, two-level distinct counts); no
report sorts or collects a run's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.dates import cutoff_text, lookback_cutoff
from emberline.operators.merge import arrival_key
from emberline.operators.quality import pages_read
from emberline.sources.changes import ARRIVAL_ORDER, RUN_DATE, record_keys, with_change_time

NUMBER = "incident_number"


def run_cutoffs(changes: DataFrame, days: int = 2) -> DataFrame:
    """Per landed run: the lookback cutoff (time of day kept) and its text form."""
    runs = changes.select(RUN_DATE).distinct()
    cutoff = lookback_cutoff(F.col(RUN_DATE), days)
    return runs.select(RUN_DATE, cutoff.alias("cutoff"), cutoff_text(cutoff).alias("cutoff_text"))


def _every_run(runs: DataFrame | None, per_run: DataFrame, zero: list[str]) -> DataFrame:
    """``per_run`` with a row for every landed run; a run whose batch is empty gets 0."""
    if runs is None:
        return per_run
    return runs.select(RUN_DATE).distinct().join(per_run, RUN_DATE, "left").fillna(0, zero)


def extract_summary_by_run(batches: DataFrame, days: int = 2, page_size: int = 1000,
                           runs: DataFrame | None = None) -> DataFrame:
    """Per run: records, distinct incident numbers, cutoff text and pages read.

    ``batches`` are the landed batches with ``incident_number`` decoded; with ``runs``
    (the landed feed, or its run dates) a run whose batch is empty still gets its row. The
    distinct count is two-level (run, number) then run, planned as partial aggregates.
    """
    per_run = batches.groupBy(RUN_DATE).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct(F.col(NUMBER)).alias("unique_incidents"))
    per_run = _every_run(runs, per_run, ["total_records", "unique_incidents"])
    return per_run.select(
        RUN_DATE,
        F.col("total_records").cast("long"),
        F.col("unique_incidents").cast("long"),
        cutoff_text(lookback_cutoff(F.col(RUN_DATE), days)).alias("extract_date"),
        pages_read(F.col("total_records"), page_size).alias("batch_count"),
    )


def approx_distinct_by_run(batches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per run: a HyperLogLog++ estimate of distinct incident numbers.

    Each task keeps a fixed-size sketch per run and only sketches are shuffled, so the
    cost does not grow with the number of distinct values. ``rsd`` 0.01 keeps estimates
    well within a few percent of the exact count.
    """
    return batches.groupBy(RUN_DATE).agg(
        F.approx_count_distinct(F.col(NUMBER), rsd).cast("double").alias("approx_unique_incidents"))


def batch_columns_present(batches: DataFrame) -> DataFrame:
    """Per run: records and the sorted, distinct record keys present in its batch.

    Keys are deduplicated per (run, key) before they are gathered, so each run's list
    is bounded by the number of distinct keys (the schema width), not by its records.
    """
    records = batches.groupBy(RUN_DATE).agg(F.count(F.lit(1)).alias("records"))
    keys = (batches.select(RUN_DATE, F.explode(record_keys(F.col("record"))).alias("k"))
            .groupBy(RUN_DATE, "k").agg(F.lit(1).alias("__one"))
            .groupBy(RUN_DATE).agg(F.array_sort(F.collect_list("k")).alias("present_keys")))
    return (records.join(keys, RUN_DATE, "left")
            .select(RUN_DATE, F.col("records").cast("long"),
                    F.coalesce(F.col("present_keys"), F.array().cast("array<string>")).alias("present_keys"))
            .withColumn("n_columns", F.size("present_keys").cast("int")))


def feed_key_quality(batches: DataFrame, key: str = "id", runs: DataFrame | None = None) -> DataFrame:
    """Per run: records, records without an id, distinct ids, ids arriving more than once
    and the most rows any id has (0 without ids). With ``runs``, a run whose batch is
    empty gets a row of zeros."""
    per_id = batches.groupBy(RUN_DATE, key).agg(F.count(F.lit(1)).alias("__n"))
    per_run = per_id.groupBy(RUN_DATE).agg(
        F.sum("__n").cast("long").alias("records"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("__n"))), F.lit(0)).cast("long").alias("missing_ids"),
        F.count(F.col(key)).cast("long").alias("distinct_ids"),
        F.count_if(F.col(key).isNotNull() & (F.col("__n") > 1)).cast("long").alias("repeated_ids"),
        F.coalesce(F.max(F.when(F.col(key).isNotNull(), F.col("__n"))), F.lit(0)).cast("long").alias("max_repeats"),
    )
    return _every_run(runs, per_run, ["records", "missing_ids", "distinct_ids", "repeated_ids", "max_repeats"])


def stale_overwrites(batches: DataFrame, key: str = "id") -> DataFrame:
    """Ids whose last-arriving record in a run is older (by ``data_as_of``) than another
    record of the same id in that run: the arrival-order upsert keeps a stale version."""
    per_id = batches.where(F.col(key).isNotNull()).groupBy(RUN_DATE, key).agg(
        F.max_by(F.col("data_as_of"), arrival_key(ARRIVAL_ORDER)).alias("winner_data_as_of"),
        F.max("data_as_of").alias("newest_data_as_of"),
        F.count(F.lit(1)).alias("__n"))
    return (per_id.where((F.col("__n") > 1) & (F.col("winner_data_as_of") < F.col("newest_data_as_of")))
            .select(RUN_DATE, key, "winner_data_as_of", "newest_data_as_of"))


def late_rows_by_run(changes: DataFrame, days: int = 2) -> DataFrame:
    """Per run: all rows, rows older than the cutoff (dropped by the lookback), rows
    without a usable ``data_as_of``, and the earliest late time."""
    decoded = with_change_time(changes)
    late = F.col("data_as_of") < lookback_cutoff(F.col(RUN_DATE), days)
    return decoded.groupBy(RUN_DATE).agg(
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        F.count_if(late).cast("long").alias("late_rows"),
        F.count_if(F.col("data_as_of").isNull()).cast("long").alias("null_as_of"),
        F.min(F.when(late, F.col("data_as_of"))).alias("earliest_late"),
    )


def missed_runs(changes: DataFrame) -> DataFrame:
    """Dates between the first and last run without a landed run, with the length of the
    gap each belongs to.

    The work is on the distinct run dates (one row per day of the feed's life), which is
    tiny next to the feed; the gap length comes from the nearest landed runs before and
    after each missing date.
    """
    days = changes.select(F.col(RUN_DATE).cast("date").alias("d")).distinct()
    bounds = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    missing = spine.join(days, spine["missing_date"] == days["d"], "left_anti")
    landed = days.select(F.col("d").alias("missing_date"), F.lit(True).alias("__landed"))
    everything = missing.withColumn("__landed", F.lit(False)).unionByName(landed)
    ordered = Window.orderBy("missing_date")
    prev_run = F.max(F.when(F.col("__landed"), F.col("missing_date"))).over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    next_run = F.min(F.when(F.col("__landed"), F.col("missing_date"))).over(
        ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    gaps = everything.select("missing_date", "__landed", prev_run.alias("__prev"), next_run.alias("__next"))
    return (gaps.where(~F.col("__landed"))
            .select("missing_date",
                    (F.datediff("__next", "__prev") - 1).cast("int").alias("gap_days")))
