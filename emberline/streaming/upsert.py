"""Keeping the fact table current as change records land, with Structured Streaming.

A patch upsert depends on which columns a whole run carries, but a stream may cut the feed
anywhere. So a micro-batch only says from which run on there is news: the landed rows of that run
and of all later ones are then applied again, in order, as one merge. Whatever part of a run was
applied before is overwritten by the whole run, so cuts, restarts and replays all end in the table
that daily loads would give. The stream does not deduplicate (with or without a watermark): that
would keep the first record and drop later corrections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from emberline.plans.loads import catch_up_load
from emberline.sources.changes import RUN_DATE, change_feed_scan

LANDED_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("run_date", T.TimestampNTZType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("record", T.StringType()),
])


def landed_rows(spark: SparkSession, landing: str) -> DataFrame:
    """Stream the landed feed: a Parquet file, or a folder of them that grows."""
    path = landing.rstrip("/")
    # Only a pattern may name a single file; this one matches just the path itself.
    return spark.readStream.schema(LANDED_SCHEMA).parquet(f"{path[:-1]}[{path[-1]}]")


def stream_upsert(spark: SparkSession, landing: str, fact_root: str, checkpoint: str,
                  mode: str = "patch", days: int = 2, available_now: bool = True) -> StreamingQuery:
    """Start a stream that applies the change feed landing at ``landing`` to the fact table at
    ``fact_root``. With ``available_now`` it processes what has landed and stops; restarted with
    the same ``checkpoint`` it resumes after the last committed micro-batch. A record without an
    id or with an unknown column stops the stream before anything of its batch is written."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        first = batch.agg(F.min(RUN_DATE)).first()[0]
        if first is not None:
            news = change_feed_scan(spark, landing).where(F.col(RUN_DATE) >= F.lit(first).cast("timestamp_ntz"))
            catch_up_load(spark, news, fact_root, days, mode)

    writer = (landed_rows(spark, landing).select(RUN_DATE).writeStream
              .foreachBatch(apply).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
