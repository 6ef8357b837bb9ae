"""Change application: the lookback filter, last-write-wins and the two upsert modes.

The fact table is large and a day's batch is small, so the upserts never shuffle the
fact table when the batch's winners fit a broadcast: untouched rows stream through a
broadcast hash join on the executors that read them, and only the batch side moves.
Above the broadcast bound the same merge runs as a shuffled outer join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.dates import lookback_cutoff
from emberline.functions.parsing import quote

BITMAP = 32_768  # bits that bitmap_construct_agg puts into one value


def lookback_filter(df: DataFrame, column: str, logical_date: Column, days: int = 2) -> DataFrame:
    """Keep rows with ``column`` at or after ``logical_date`` minus ``days`` (time of day
    kept): inclusive, no upper bound, NULL dropped. Against Parquet the bound becomes a
    pushed filter when ``logical_date`` is a literal."""
    return df.where(F.col(column) >= lookback_cutoff(logical_date, days))


def arrival_key(order: Sequence[str]) -> Column:
    """A struct that sorts in arrival order, field by field."""
    return F.struct(*[F.col(c) for c in order])


def last_write_wins(batch: DataFrame, key: str, order: Sequence[str],
                    values: Sequence[str] | None = None) -> DataFrame:
    """One row per non-NULL ``key``: the values of the row that arrived last by ``order``.

    This is an aggregation (``max_by`` on the arrival struct), not a window: Spark keeps a
    running winner per key in each task and shuffles one partial winner per key and task,
    so a key that arrives many times never gathers all its rows in one place.
    """
    values = [c for c in (values or batch.columns) if c != key]
    ordered = arrival_key(order)
    payload = F.struct(*[F.col(c) for c in values])
    winners = (batch.where(F.col(key).isNotNull())
               .groupBy(key)
               .agg(F.max_by(payload, ordered).alias("__w")))
    return winners.select(key, *[F.col("__w").getField(c).alias(c) for c in values])


def split_by_ids(target: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``target`` in two parts: rows whose key may be among ``ids``, and rows whose key surely isn't.

    The ids are noted in a bitmap by a hash of each, two bytes an id, so that a merge needs to shuffle only
    the first part: all rows that match and about one in sixteen of the others.
    """
    ids = ids.select(key)
    slots = BITMAP * (ids.count() * 16 // BITMAP + 1)
    slot = f"pmod(xxhash64({quote(key)}), {slots}L)"
    bitmaps = (ids.selectExpr(f"{slot} AS __slot").groupBy(F.expr(f"__slot div {BITMAP}").alias("__bitmap"))
               .agg(F.expr(f"bitmap_construct_agg(__slot % {BITMAP})").alias("__bits")))
    noted = (target.withColumn("__slot", F.expr(slot)).withColumn("__bitmap", F.expr(f"__slot div {BITMAP}"))
             .join(F.broadcast(bitmaps), "__bitmap", "left"))
    byte = f"CAST(conv(hex(substring(__bits, CAST(__slot % {BITMAP} div 8 AS int) + 1, 1)), 16, 10) AS int)"
    found = f"coalesce(getbit({byte}, CAST(__slot % 8 AS int)) = 1, false)"
    return noted.where(found).select(*target.columns), noted.where(f"NOT {found}").select(*target.columns)


def upsert(target: DataFrame, winners: DataFrame, key: str, replace: Sequence[str]) -> DataFrame:
    """Merge ``winners`` (one typed row per key, target's columns) into ``target``.

    Matching rows take the batch's value in every ``replace`` column and keep the others;
    new keys are inserted with the batch's values; nothing is deleted. The per-column
    choices are written as SQL text, one expression per column. A left join keeps the
    target's rows and an anti join adds the new keys, so Spark can broadcast the batch in
    both whenever its statistics show that it is small.
    """
    columns = target.columns
    replaced = set(replace)
    t = target.withColumn("__in_target", F.lit(True)).alias("t")
    b = winners.select(*columns).withColumn("__in_batch", F.lit(True)).alias("b")

    def pick(c: str) -> str:
        q = quote(c)
        if c == key:
            return f"coalesce(t.{q}, b.{q}) AS {q}"
        if c in replaced:
            return f"CASE WHEN b.__in_batch THEN b.{q} ELSE t.{q} END AS {q}"
        return f"CASE WHEN t.__in_target THEN t.{q} ELSE b.{q} END AS {q}"

    on = F.col(f"t.{key}") == F.col(f"b.{key}")
    kept = t.join(b, on, "left").selectExpr(*[pick(c) for c in columns])
    hits = target.select(key).join(winners.select(key), key, "left_semi")
    return kept.unionByName(winners.join(hits, key, "left_anti").select(*columns))


def upsert_patch(target: DataFrame, winners: DataFrame, key: str, present: Sequence[str]) -> DataFrame:
    """Patch mode: an existing key takes the winner's value in each column present in the
    batch (NULL when the winner lacks it) and keeps its other columns."""
    return upsert(target, winners, key, [c for c in present if c != key])


def upsert_replace(target: DataFrame, winners: DataFrame, key: str) -> DataFrame:
    """Replace mode: an existing key's row becomes the winner's row whole."""
    return upsert(target, winners, key, [c for c in target.columns if c != key])
