"""Load pipelines: the initial full load, the daily incremental upsert and a catch-up.

Each load publishes one new snapshot of the fact table (see :mod:`emberline.sinks`): a
failed check raises before anything is written, and a failed write leaves the previous
snapshot as the table. The fact table is partitioned by incident year and a daily load
rewrites only the years its batch touches. Only counts, per-column presence flags, the
touched years and the audit row reach the driver; rows stay on the executors.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.functions.parsing import apply_schema, quote, typed_sql
from emberline.operators.merge import last_write_wins, split_by_ids, upsert_patch, upsert_replace
from emberline.operators.quality import AUDIT_SCHEMA, audit_row, enforce_primary_key
from emberline.plans.id_table import PLACE, add_places, id_table, places_of
from emberline.plans.row_changes import matched_groups, store_changes
from emberline.schema import FACT_COLUMNS, KEY, fact_types
from emberline.sinks import committed_snapshots, latest_snapshot, publish_snapshot, replace_table, snapshot_manifest, stored
from emberline.sources.changes import (
    ARRIVAL_ORDER,
    FEED_TIME_FORMATS,
    RECORD,
    RUN_DATE,
    batch_for_run,
    json_pages,
    landed_batches,
    numbers_as_text,
    record_fields,
    record_keys,
)
from emberline.sources.snapshot import csv_snapshot_scan, typed_incidents


class BatchRejected(ValueError):
    """A change batch cannot be applied: a record lacks the key or carries a key that is
    not a fact column. Nothing is written."""


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal from a date, datetime or ISO text, without zone math."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def fact_partition(buckets: int = 1) -> Column:
    """How the fact table is partitioned: by incident year and, for large tables, by a hash
    bucket of the id within the year. Daily changes concern mostly recent incidents; a
    late correction to an old incident rewrites one bucket of its year, not the year."""
    year = F.coalesce(F.year(F.col("incident_date")).cast("string"), F.lit("none"))
    if buckets <= 1:
        return year
    bucket = F.lpad(F.pmod(F.xxhash64(F.col(KEY)), F.lit(buckets)).cast("string"), 3, "0")
    return F.concat_ws("-", year, bucket)


# Write options of the fact table. No bloom filter: rows are clustered by incident date,
# and incident numbers grow with time, so row-group min/max statistics already skip most
# of the table for a number lookup; `sinks.clustered_layout` adds a filter for lookups.
# Columns whose values hardly repeat get no dictionary: it would be filled first and then given up.
FACT_WRITE_OPTIONS: dict[str, str] = {
    f"parquet.enable.dictionary#{column}": "false"
    for column in (KEY, "incident_number", "call_number", "point", "alarm_dttm", "arrival_dttm", "close_dttm")
}


def initial_load(raw: DataFrame, fact_root: str,
                 types: dict[str, T.DataType] | None = None, buckets: int = 1) -> int:
    """Type the full export, check the key and publish it as the fact table's next snapshot.

    ``raw`` is the export as text (CSV scan or landed Parquet). The key check runs before
    the write, so a duplicate or NULL ``id`` publishes nothing. Each year directory holds
    few files, ordered by incident date and id. ``buckets`` cuts every year into so many parts
    by a hash of the id; it is stored with the table and holds for all later loads. One is right
    up to some million rows a year; beyond, about one per million rows keeps what a late
    correction rewrites small. Returns the snapshot number.
    """
    typed = typed_incidents(raw, types)
    enforce_primary_key(typed, KEY)
    if committed_snapshots(typed.sparkSession, fact_root):  # a refresh; later loads must find the new rows too
        id_table(typed.sparkSession, fact_root)
        add_places(typed.sparkSession, fact_root, typed.select(KEY, fact_partition(buckets).alias(PLACE)))
    return replace_table(typed, fact_root, fact_partition(buckets), FACT_WRITE_OPTIONS,
                         cluster_by=("incident_date", KEY), properties={"buckets": buckets})


@dataclass
class BatchStats:
    records: int
    missing_ids: int
    present: list[str]
    unknown_records: int
    unknown_example: str | None


def _with_keys(batch: DataFrame) -> DataFrame:
    return batch.withColumn("__keys", record_keys(F.col(RECORD)))


def _key_sets(batch: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """How many records have each set of keys (``__keys``), and how many of them lack an id. There are few
    such sets, so what is asked about keys is asked once per set and not once per record."""
    return batch.groupBy(*by, record_keys(F.col(RECORD)).alias("__keys")).agg(
        F.count(F.lit(1)).alias("__n"), F.count_if(F.col(key).isNull()).alias("__missing"))


def batch_stats(batch: DataFrame, known: Sequence[str] = FACT_COLUMNS, key: str = KEY) -> BatchStats:
    """Records, records without the key, the known keys present and the
    records carrying unknown keys, in one aggregation.

    Every output is a fixed-size aggregate (one flag per known column), so the job is a
    single map-side-combined pass and what reaches the driver does not grow with the batch.
    """
    known = list(known)
    keyed = _key_sets(batch, key)
    known_sql = "array(" + ", ".join(f"'{k}'" for k in known) + ")"
    aggs = [
        F.expr("coalesce(sum(__n), 0)").alias("n"),
        F.expr("coalesce(sum(__missing), 0)").alias("missing"),
        F.expr(f"coalesce(sum(IF(size(array_except(__keys, {known_sql})) > 0, __n, 0)), 0)").alias("unknown"),
        F.expr(f"min(get(array_except(__keys, {known_sql}), 0))").alias("unknown_example"),
        *[F.expr(f"max(array_contains(__keys, '{k}'))").alias(f"k{n}") for n, k in enumerate(known)],
    ]
    row = keyed.agg(*aggs).first()
    return BatchStats(
        records=int(row["n"]), missing_ids=int(row["missing"]),
        present=[k for n, k in enumerate(known) if row[f"k{n}"]],
        unknown_records=int(row["unknown"]), unknown_example=row["unknown_example"],
    )


def typed_winners(batch: DataFrame, types: dict[str, T.DataType], key: str = KEY,
                  order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """The last-arriving record per key, decoded and typed like the fact table.

    Only the winning record's JSON text is carried through the aggregation; it is decoded
    once per key afterwards. JSON values are kept as sent (no null tokens), times are ISO.
    """
    winners = last_write_wins(batch.select(key, RECORD, *order), key, order, values=[RECORD])
    fields = list(types)
    decoded = winners.select(record_fields(F.col(RECORD), fields).alias("__f"))
    text = decoded.selectExpr(*[f"__f.{quote(c)} AS {quote(c)}" for c in fields])
    return apply_schema(text, types, FEED_TIME_FORMATS)


def touched_partitions(spark: SparkSession, fact_root: str, rows: DataFrame, buckets: int) -> set[str]:
    """The partitions of the fact table that merging ``rows`` (id and new incident date) can
    change: where the rows go, and where the stored rows that they match are now, as a
    correction may move a row to another year. Their number is bounded by years x buckets.
    New places are noted in the id table."""
    now = places_of(spark, fact_root, rows).checkpoint()
    new = rows.select(KEY, fact_partition(buckets).alias(PLACE)).join(now, [KEY, PLACE], "left_anti").checkpoint()
    add_places(spark, fact_root, new)
    return {r[PLACE] for r in now.select(PLACE).union(new.select(PLACE)).distinct().collect()}


def apply_batch(target: DataFrame, batch: DataFrame, fact_root: str, mode: str = "patch",
                types: dict[str, T.DataType] | None = None, key: str = KEY) -> dict[str, int]:
    """Validate ``batch``, merge its winners into the fact table and publish the result.

    ``target`` is the current snapshot of the table at ``fact_root``. ``mode`` is ``patch``
    (existing rows take the batch's present columns) or ``replace`` (existing rows become the
    winning record whole). Returns the load audit.
    """
    types = types or fact_types()
    stats = batch_stats(batch, known=list(types), key=key)
    if stats.missing_ids:
        raise BatchRejected(f"{stats.missing_ids} record(s) lack {key!r}")
    if stats.unknown_records:
        raise BatchRejected(f"{stats.unknown_records} record(s) carry keys that are not fact columns, "
                            f"such as {stats.unknown_example!r}")
    pre_count = target.count()
    if stats.records == 0:
        return audit_row(0, pre_count, pre_count, 0)

    if mode not in ("patch", "replace"):
        raise ValueError(f"unknown upsert mode {mode!r}")
    spark = target.sparkSession
    # Materialized once: the merge reads the winners twice and must see the same rows.
    winners = stored(typed_winners(batch, types, key), "winners")
    n_winners = winners.count()

    buckets = int(snapshot_manifest(spark, fact_root).get("properties", {}).get("buckets", 1))
    touched = touched_partitions(spark, fact_root, winners, buckets)
    current, unchanged = split_by_ids(latest_snapshot(spark, fact_root, parts=touched), winners, key)

    def merged(rows: DataFrame) -> DataFrame:
        if mode == "patch":
            return upsert_patch(rows, winners, key, stats.present)
        return upsert_replace(rows, winners, key)

    before = matched_groups(current, winners)
    number = publish_snapshot(merged(current), fact_root, fact_partition(buckets), touched, FACT_WRITE_OPTIONS,
                              cluster_by=("incident_date", KEY), unchanged=unchanged)
    store_changes(before, merged(before), fact_root, number)
    # Upserts never delete and keys are unique, so every winner that matched no row was inserted.
    keys_updated = before.count()
    return audit_row(stats.records, pre_count, pre_count + n_winners - keys_updated, keys_updated)


def incremental_load(spark: SparkSession, changes: DataFrame, fact_root: str, logical_date,
                     days: int = 2, mode: str = "patch",
                     types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Apply the extract of ``logical_date`` to the fact table at ``fact_root``.

    The batch is the feed rows landed for that run whose ``data_as_of`` is at or after
    ``logical_date - days``. Per id the last arrival wins; the merged table is published
    as one new snapshot; the audit comes back as a one-row DataFrame.
    """
    target = latest_snapshot(spark, fact_root)
    batch = batch_for_run(changes, ntz(logical_date), days, extra=[KEY])
    audit = apply_batch(target, batch, fact_root, mode, types)
    return spark.createDataFrame([audit], AUDIT_SCHEMA)


def load_export(spark: SparkSession, path: str, fact_root: str, buckets: int = 1) -> DataFrame:
    """Load the headed CSV export at ``path`` as the fact table (see :func:`initial_load`) and
    return the table as stored."""
    initial_load(csv_snapshot_scan(spark, path), fact_root, buckets=buckets)
    return latest_snapshot(spark, fact_root)


def load_pages(spark: SparkSession, path: str, out: str, page_columns: Sequence[str] = (),
               types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Load landed JSON pages into one typed table at ``out`` and return it as stored.

    One row per record, repeats kept: the page's ``page_columns`` (see :func:`json_pages`),
    ``item`` (its place in the page, from 0) and the fact columns, matched by key. Text stays as
    sent, a bare number as its text; a key that is absent or JSON null, and a number or time that can't be read, give
    NULL.
    """
    types = types or fact_types()
    records = T.ArrayType(T.StructType([T.StructField(c, T.StringType()) for c in types]))
    text = (json_pages(spark, path, page_columns)
            .select(*page_columns, F.posexplode(F.from_json(numbers_as_text(F.col("value")), records)).alias("item", "__f"))
            .select(*page_columns, "item", "__f.*"))
    apply_schema(text, types, FEED_TIME_FORMATS).write.parquet(out)
    return spark.read.parquet(out)


def replay_all_runs(spark: SparkSession, changes: DataFrame, fact_root: str, days: int = 2,
                    mode: str = "patch") -> DataFrame:
    """Catch up: apply every landed run in ascending ``run_date`` order, one snapshot per
    run, and return each load's audit. Each step is a distributed load; the loop only
    walks the (few) run dates."""
    run_dates = [r[0] for r in changes.select(RUN_DATE).distinct().orderBy(RUN_DATE).collect()]
    rows = []
    for run_date in run_dates:
        audit = incremental_load(spark, changes, fact_root, run_date, days, mode).first().asDict()
        rows.append({RUN_DATE: run_date, **audit})
    schema = T.StructType([T.StructField(RUN_DATE, T.TimestampNTZType(), False), *AUDIT_SCHEMA.fields])
    return spark.createDataFrame(rows, schema)


def catch_up_audits(target: DataFrame, changes: DataFrame, days: int = 2,
                    known: Sequence[str] = FACT_COLUMNS, key: str = KEY) -> DataFrame:
    """The audits a full catch-up would report, computed in one distributed pass.

    Upserts never delete, so after run ``r`` the table holds the target's ids plus every
    batch id first seen at or before ``r``. Each run's counts therefore follow from the
    first run of each id: ``keys_updated`` counts a run's ids that were in the target or
    seen earlier; ``post_count`` is the target count plus the new ids so far. This gives
    the same rows as :func:`replay_all_runs` without rewriting the table once per run.
    Raises :class:`BatchRejected` if any run's batch would be rejected.
    """
    known_list = list(known)
    known_sql = "array(" + ", ".join(f"'{k}'" for k in known_list) + ")"
    # Decode every record once into a narrow (run, id, unknown-keys flag) table; all the
    # counts below read this instead of parsing the feed's JSON again.
    batches = (_with_keys(landed_batches(changes, days, extra=[key]))
               .select(RUN_DATE, key, F.expr(f"size(array_except(__keys, {known_sql})) > 0").alias("__unknown"))
               .checkpoint())
    bad = batches.agg(
        F.count_if(F.col(key).isNull()).alias("missing"),
        F.count_if("__unknown").alias("unknown"),
    ).first()
    if bad["missing"] or bad["unknown"]:
        raise BatchRejected(f"catch-up rejected: {bad['missing']} record(s) without {key!r}, "
                            f"{bad['unknown']} record(s) with unknown keys")

    runs = changes.select(RUN_DATE).distinct()
    records = batches.groupBy(RUN_DATE).agg(F.count(F.lit(1)).alias("records_processed"))
    pairs = batches.select(RUN_DATE, key).distinct()
    in_target = pairs.select(key).distinct().join(target.select(key), key, "left_semi") \
        .withColumn("__in_target", F.lit(True))
    first_seen = pairs.groupBy(key).agg(F.min(RUN_DATE).alias("__first"))
    # One row per distinct batch id; read twice below, so materialized once.
    ids = first_seen.join(in_target, key, "left").withColumn(
        "__in_target", F.coalesce(F.col("__in_target"), F.lit(False))).checkpoint()
    # A run's id was already in the table if it is a target id or was seen in an earlier run.
    updated = (pairs.join(ids, key)
               .groupBy(RUN_DATE)
               .agg(F.count_if(F.col("__in_target") | (F.col("__first") < F.col(RUN_DATE)))
                    .alias("keys_updated")))
    new_ids = (ids.where(~F.col("__in_target"))
               .groupBy(F.col("__first").alias(RUN_DATE))
               .agg(F.count(F.lit(1)).alias("__new")))
    pre = target.count()
    # One row per run date: a bounded, tiny table, so a global running sum is cheap.
    running = F.sum("__new").over(
        Window.orderBy(RUN_DATE).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_run = (runs.join(records, RUN_DATE, "left").join(updated, RUN_DATE, "left")
               .join(new_ids, RUN_DATE, "left")
               .fillna(0, ["records_processed", "keys_updated", "__new"])
               .withColumn("post_count", F.lit(pre) + running))
    out = per_run.select(
        F.col(RUN_DATE),
        F.col("records_processed").cast("long"),
        (F.col("post_count") - F.col("__new")).cast("long").alias("pre_count"),
        F.col("post_count").cast("long"),
        F.col("__new").cast("long").alias("net_change"),
        F.col("__new").cast("long").alias("inserted"),
        (F.col("records_processed") - F.col("__new")).cast("long").alias("updated"),
        F.col("keys_updated").cast("long"),
    )
    return out


def catch_up_patches(changes: DataFrame, days: int = 2, mode: str = "patch",
                     types: dict[str, T.DataType] | None = None, key: str = KEY,
                     order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """What all landed runs, applied in ascending order, change in the table: one row per id.

    Every column but the key is a struct whose ``v`` is the text that the last run to set the
    column gave it, or NULL if no run set it. A run sets, for each of its ids, the columns that
    any record of the run carries (all columns in ``replace`` mode), to the values of the id's
    last-arriving record. Of the runs that set the same columns only an id's last one counts, so
    one record per id and set of columns is kept and decoded; mostly all runs set the same. Raises
    :class:`BatchRejected` if any run would be rejected.
    """
    if mode not in ("patch", "replace"):
        raise ValueError(f"unknown upsert mode {mode!r}")
    types = types or fact_types()
    columns = [c for c in types if c != key]
    known_sql = "array(" + ", ".join(f"'{k}'" for k in types) + ")"
    batches = landed_batches(changes, days, extra=[key])
    sent = ", ".join("true" if mode == "replace" else f"coalesce(max(array_contains(__keys, '{c}')), false)" for c in columns)
    # One row per run date, whatever the size of the runs.
    runs = _key_sets(batches, key, [RUN_DATE]).groupBy(RUN_DATE).agg(
        F.sum("__missing").alias("__missing"),
        F.expr(f"sum(IF(size(array_except(__keys, {known_sql})) > 0, __n, 0))").alias("__unknown"),
        F.expr(f"array({sent})").alias("__sent"),
    ).checkpoint()
    bad = runs.agg(F.sum("__missing").alias("missing"), F.sum("__unknown").alias("unknown"),
                   F.count_distinct("__sent").alias("sets")).first()
    if bad["missing"] or bad["unknown"]:
        raise BatchRejected(f"catch-up rejected: {bad['missing']} record(s) without {key!r}, "
                            f"{bad['unknown']} record(s) with unknown keys")
    winners = (batches.join(F.broadcast(runs.select(RUN_DATE, "__sent")), RUN_DATE)
               .groupBy(key, "__sent")
               .agg(F.max_by(F.struct(RUN_DATE, RECORD), arrival_struct([RUN_DATE, *order])).alias("__w"))
               .select(key, "__sent", f"__w.{RUN_DATE}", record_fields(F.col(f"__w.{RECORD}"), columns).alias("__f")))
    cells = [f"named_struct('v', __f.{quote(c)})" for c in columns]
    if bad["sets"] <= 1:
        return winners.select(key, *[F.expr(f"IF(__sent[{n}], {cell}, NULL)").alias(c)
                                     for n, (c, cell) in enumerate(zip(columns, cells))])
    return winners.groupBy(key).agg(*[F.expr(f"max_by({cell}, {RUN_DATE}) FILTER (WHERE __sent[{n}])").alias(c)
                                      for n, (c, cell) in enumerate(zip(columns, cells))])


def apply_patches(target: DataFrame, patches: DataFrame,
                  types: dict[str, T.DataType] | None = None, key: str = KEY) -> DataFrame:
    """``target`` with the cells that :func:`catch_up_patches` found set; new ids are added."""
    types = types or fact_types()

    def pick(c: str) -> str:
        q = quote(c)
        if c == key:
            return f"coalesce(t.{q}, p.{q}) AS {q}"
        fresh = typed_sql(f"p.{q}.v", types[c], FEED_TIME_FORMATS)
        return f"CASE WHEN p.{q} IS NOT NULL THEN {fresh} ELSE t.{q} END AS {q}"

    on = F.col(f"t.{key}") == F.col(f"p.{key}")
    return target.alias("t").join(patches.alias("p"), on, "full_outer").selectExpr(*map(pick, target.columns))


def catch_up_table(target: DataFrame, changes: DataFrame, days: int = 2,
                   types: dict[str, T.DataType] | None = None, key: str = KEY,
                   order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """The fact table after patch-applying every landed run in order, computed in one pass."""
    return apply_patches(target, catch_up_patches(changes, days, "patch", types, key, order), types, key)


def catch_up_load(spark: SparkSession, changes: DataFrame, fact_root: str, days: int = 2,
                  mode: str = "patch", types: dict[str, T.DataType] | None = None, key: str = KEY) -> int | None:
    """Apply all runs in ``changes`` to the fact table at ``fact_root`` as one new snapshot.

    The table ends up as after one daily load per run, in ascending order, but only the
    partitions that the runs touch are rewritten, and only once. Applying the same runs again
    changes nothing. Returns the snapshot number, or None if no run changes anything.
    """
    types = types or fact_types()
    # Materialized: the partitions to rewrite and their new rows both come from it.
    patches = stored(catch_up_patches(changes, days, mode, types, key), "patches")
    buckets = int(snapshot_manifest(spark, fact_root).get("properties", {}).get("buckets", 1))
    when = typed_sql("incident_date.v", types["incident_date"], FEED_TIME_FORMATS)
    touched = touched_partitions(spark, fact_root, patches.selectExpr(quote(key), f"{when} AS incident_date"),
                                 buckets)
    if not touched:
        return None
    current, unchanged = split_by_ids(latest_snapshot(spark, fact_root, parts=touched), patches, key)
    before = matched_groups(current, patches)
    number = publish_snapshot(apply_patches(current, patches, types, key), fact_root, fact_partition(buckets), touched,
                              FACT_WRITE_OPTIONS, cluster_by=("incident_date", KEY), unchanged=unchanged)
    store_changes(before, apply_patches(before, patches, types, key), fact_root, number)
    return number


def arrival_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])
