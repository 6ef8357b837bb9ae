"""Watching the quality of the change feed while it arrives.

The stream keeps what it needs to know between micro-batches as small stored summaries: per hour of
fetching and id, how many records came and how recent they were. Whether an id is new, corrected or
repeated follows from the summaries of all hours, so neither the way the stream is cut nor rows that
arrive out of order matter. A replayed micro-batch replaces its own summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberline.functions.dates import lookback_cutoff
from emberline.schema import KEY
from emberline.sources.changes import RUN_DATE, with_change_time
from emberline.streaming.upsert import landed_rows

HOUR = "hour"


def _summaries(rows: DataFrame, days: int) -> DataFrame:
    late = F.col("data_as_of") < lookback_cutoff(F.col(RUN_DATE), days)
    return (with_change_time(rows, extra=[KEY])
            .groupBy(F.date_trunc("hour", "fetched_at").cast("timestamp_ntz").alias(HOUR), KEY)
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late"), F.max("data_as_of").alias("newest")))


def watch_feed(spark: SparkSession, landing: str, summaries: str, checkpoint: str, days: int = 2,
               available_now: bool = True) -> StreamingQuery:
    """Follow the feed that lands at ``landing`` and store its summaries under ``summaries``.

    With ``available_now`` the stream processes what has landed and stops; restarted with the same
    ``checkpoint`` it goes on where it stopped."""

    def store(batch: DataFrame, batch_id: int) -> None:
        _summaries(batch, days).write.mode("overwrite").parquet(f"{summaries}/batch={batch_id}")

    writer = landed_rows(spark, landing).writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_quality(summaries: DataFrame) -> DataFrame:
    """Per hour in which rows were fetched: records, missing ids, records older than their run's
    window, and how many of the hour's ids are new, corrected (more recent than ever before) or repeated."""
    per_id = summaries.groupBy(HOUR, KEY).agg(F.sum("records").alias("records"), F.sum("late").alias("late"), F.max("newest").alias("newest"))
    earlier = Window.partitionBy(KEY).orderBy(HOUR).rowsBetween(Window.unboundedPreceding, -1)
    # Rows without an id have no history, and all of them would meet in one task.
    known = per_id.where(F.col(KEY).isNotNull()).select(
        "*", (F.count(F.lit(1)).over(earlier) == 0).alias("is_new"), F.max("newest").over(earlier).alias("before"))
    missing = per_id.where(F.col(KEY).isNull())
    corrected = F.col("newest").isNotNull() & (F.col("before").isNull() | (F.col("newest") > F.col("before")))
    return known.unionByName(missing, allowMissingColumns=True).groupBy(HOUR).agg(
        F.sum("records").alias("records"),
        F.coalesce(F.sum(F.when(F.col(KEY).isNull(), F.col("records"))), F.lit(0)).alias("missing_ids"),
        F.sum("late").alias("late_records"),
        F.count_if("is_new").alias("new_ids"),
        F.count_if(~F.col("is_new") & corrected).alias("corrected_ids"),
        F.count_if(~F.col("is_new") & ~corrected).alias("repeated_ids"))
