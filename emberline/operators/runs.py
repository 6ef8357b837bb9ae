"""Run history of the transformation runs: one row per run and step, and trends over it.

Uploaded results may repeat (the same run and step uploaded twice); they are reduced to
one row per (run, step) by a deterministic aggregate, which Spark combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUN_KEY = ("command_invocation_id", "node_id")

HISTORY_COLUMNS = ("run_id", "step", "step_type", "status", "started_at", "seconds", "rows",
                   "target", "run_started_at")


def unique_results(results: DataFrame) -> DataFrame:
    """One row per (invocation, node): repeated uploads collapse to one row.

    Copies are identical, so any copy would do; the greatest row (as a struct) is taken so
    that the choice is deterministic even if two uploads ever differ.
    """
    others = [c for c in results.columns if c not in RUN_KEY]
    best = F.max(F.struct(*[F.col(c) for c in others])).alias("__r")
    return (results.groupBy(*RUN_KEY).agg(best)
            .select(*RUN_KEY, *[F.col("__r").getField(c).alias(c) for c in others]))


def history_rows(results: DataFrame) -> DataFrame:
    """Run results in the run-history shape: rows affected for models, failing rows for
    tests."""
    r = unique_results(results)
    rows = F.when(F.col("resource_type") == "test", F.col("failures")).otherwise(F.col("rows_affected"))
    return r.select(
        F.col("command_invocation_id").alias("run_id"),
        F.col("node_id").alias("step"),
        F.col("resource_type").alias("step_type"),
        F.col("status"),
        F.col("started_at"),
        F.col("execution_time").cast("double").alias("seconds"),
        rows.cast("long").alias("rows"),
        F.col("target_name").alias("target"),
        F.col("run_started_at"),
    )


def step_runtime_summary(results: DataFrame) -> DataFrame:
    """Per step: runs, failures (error or fail), skips and mean runtime of non-skipped runs."""
    r = unique_results(results)
    skipped = F.col("status") == "skipped"
    return r.groupBy(F.col("node_id").alias("step")).agg(
        F.max("resource_type").alias("step_type"),
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.count_if(F.col("status").isin("error", "fail")).cast("long").alias("failures"),
        F.count_if(skipped).cast("long").alias("skipped"),
        F.avg(F.when(~skipped, F.col("execution_time"))).alias("mean_seconds"),
    )


def step_runtime_change(results: DataFrame, bucket: str = "month") -> DataFrame:
    """Each non-skipped step run beside the previous run of the same step and target.

    "Previous" is by (``run_started_at``, run id). A step and target can hold a large
    share of all runs, so the series is cut into time buckets: the previous run inside a
    bucket comes from a window over that bucket only, and the first run of a bucket takes
    the last run of the nearest earlier bucket, found from a small one-row-per-bucket
    table. No task ever holds a whole series.
    """
    r = unique_results(results).where(F.col("status") != "skipped").select(
        F.col("command_invocation_id").alias("run_id"),
        F.col("node_id").alias("step"),
        F.col("target_name").alias("target"),
        "run_started_at",
        F.col("execution_time").cast("double").alias("seconds"),
        F.date_trunc(bucket, "run_started_at").alias("__bucket"),
    )
    series = ("step", "target")
    order = [F.col("run_started_at"), F.col("run_id")]
    in_bucket = Window.partitionBy(*series, "__bucket").orderBy(*order)
    ranked = (r.withColumn("__prev", F.lag("seconds").over(in_bucket))
              .withColumn("__first", F.row_number().over(in_bucket) == 1))
    last_of_bucket = r.groupBy(*series, "__bucket").agg(
        F.max_by("seconds", F.struct(*order)).alias("__last"))
    carried = last_of_bucket.select(
        *series, "__bucket",
        F.lag("__last").over(Window.partitionBy(*series).orderBy("__bucket")).alias("__carry"))
    joined = ranked.join(carried, [*series, "__bucket"], "left")
    previous = F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__prev"))
    return joined.select(
        "run_id", "step", "target", "run_started_at", "seconds",
        previous.alias("previous_seconds"),
        (F.col("seconds") - previous).alias("delta_seconds"),
    )


def slower_steps(results: DataFrame, span: int = 20, ratio: float = 1.5, part_size: int = 2000) -> DataFrame:
    """The runs from which on a step was lastingly slower.

    The median runtime of a run and the ``span - 1`` after it is set against that of the ``span``
    before it; medians ignore single slow runs. A run is reported if the quotient reaches ``ratio`` and
    no run fewer than ``span`` places away has a greater one (or an equal one earlier). Skipped runs
    don't count.

    Series of a step and target are numbered through and cut into parts of ``part_size`` runs,
    each with the neighbours that its medians and comparisons need, so that no task holds a whole series.
    """
    r = unique_results(results).where("status != 'skipped'").selectExpr(
        "node_id AS step", "target_name AS target", "command_invocation_id AS run_id", "run_started_at",
        "CAST(execution_time AS double) AS seconds", "date_trunc('month', run_started_at) AS __month")
    sizes = r.groupBy("step", "target", "__month").agg(F.count(F.lit(1)).alias("__n"))
    sizes = sizes.selectExpr("step", "target", "__month",
                             "sum(__n) OVER (PARTITION BY step, target ORDER BY __month) - __n AS __earlier")
    near = 3 * span
    placed = (r.withColumn("__row", F.expr("row_number() OVER (PARTITION BY step, target, __month ORDER BY run_started_at, run_id)"))
              .join(sizes, ["step", "target", "__month"])
              .withColumn("__place", F.expr("__earlier + __row - 1"))
              .withColumn("__own", F.expr(f"__place DIV {part_size}"))
              .withColumn("__part", F.explode(F.expr(
                  f"array_distinct(array(__own, (__place + {near}) DIV {part_size}, greatest(__place - {near}, 0) DIV {part_size}))"))))
    series = Window.partitionBy("step", "target", "__part").orderBy("__place")

    def median(first: int, last: int):
        frame = series.rowsBetween(first, last)
        return F.when(F.count(F.lit(1)).over(frame) == span, F.percentile("seconds", 0.5).over(frame))

    timed = (placed.withColumn("seconds_before", median(-span, -1)).withColumn("seconds_after", median(0, span - 1))
             .withColumn("ratio", F.expr("seconds_after / nullif(seconds_before, 0)")))
    strongest = F.max(F.when(F.col("ratio").isNotNull(), F.struct("ratio", -F.col("__place")))).over(
        series.rowsBetween(1 - span, span - 1))
    return (timed.withColumn("__best", -strongest["col2"])
            .where((F.col("__part") == F.col("__own")) & (F.col("ratio") >= ratio) & (F.col("__best") == F.col("__place")))
            .select("step", "target", "run_id", "run_started_at", "seconds_before", "seconds_after", "ratio"))


def test_failure_history(results: DataFrame) -> DataFrame:
    """Per data test and day: runs, failed and errored runs, and failing rows."""
    r = unique_results(results).where(F.col("resource_type") == "test")
    failed = F.col("status") == "fail"
    return r.groupBy(F.col("node_id").alias("step"), F.to_date("run_started_at").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.count_if(failed).cast("long").alias("failed_runs"),
        F.count_if(F.col("status") == "error").cast("long").alias("error_runs"),
        F.coalesce(F.sum(F.when(failed, F.col("failures"))), F.lit(0)).cast("long").alias("failing_rows"),
    )
