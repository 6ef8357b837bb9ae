"""Where the fact table keeps each record: a table of ids and partitions, bucketed by id.

A load looks its ids up here, so it neither reads nor shuffles the ids of the whole fact table. The table
only grows: it is extended before a merge publishes, and an id that moved keeps its old place too. So
it may name a partition too many, which is then rewritten unchanged, but never one too few. It is made
from the fact table when the first merge needs it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.schema import KEY
from emberline.sinks import latest_snapshot, subfolders

PLACE = "place"
ROWS_PER_BUCKET = 1_000_000
# Batches up to this size are looked up by value, which skips the buckets without any of their ids.
FEW_IDS = 1_000


def id_table_name(fact_root: str) -> str:
    return "emberline_ids_" + hashlib.sha256(fact_root.rstrip("/").encode()).hexdigest()[:16]


def id_table(spark: SparkSession, fact_root: str, buckets: int | None = None) -> DataFrame:
    """The id table of the fact table at ``fact_root``. ``buckets`` counts when it is made; by
    default there is one for each million rows."""
    name = id_table_name(fact_root)
    # A stored row's partition is the directory it is read from, so only ids are read here.
    place = F.regexp_extract(F.input_file_name(), "__part=([^/]+)/", 1)
    stored = latest_snapshot(spark, fact_root).select(KEY, place.alias(PLACE))
    if not spark.catalog.tableExists(name):
        made = [folder for folder in subfolders(spark, fact_root) if folder.startswith("ids-")]
        buckets = int(made[0].removeprefix("ids-")) if made else buckets or stored.count() // ROWS_PER_BUCKET + 1
        spark.sql(f"CREATE TABLE {name} ({KEY} STRING, {PLACE} STRING) USING parquet "
                  f"CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {buckets} BUCKETS LOCATION '{fact_root.rstrip('/')}/ids-{buckets}'")
    if spark.table(name).isEmpty():
        stored.hint("rebalance", KEY).write.insertInto(name)
    return spark.table(name)


def places_of(spark: SparkSession, fact_root: str, ids: DataFrame) -> DataFrame:
    """id and place of the stored records among ``ids``."""
    table = id_table(spark, fact_root)
    few = [row[0] for row in ids.select(KEY).limit(FEW_IDS + 1).collect()]
    if len(few) <= FEW_IDS:
        table = table.where(F.col(KEY).isin(few))
    return table.join(ids.select(KEY), KEY, "left_semi")


def add_places(spark: SparkSession, fact_root: str, places: DataFrame) -> None:
    """Note where records are about to be stored; ``places`` has id and place."""
    places.select(KEY, PLACE).hint("rebalance", KEY).write.insertInto(id_table_name(fact_root))
