"""Repair of the fact table: facts that lost a newer version of their record get it back.

Daily loads keep the record that arrived last, but pages have no stable order, so an older copy
can arrive after a newer one, and a record whose update came late is dropped by the lookback. The
time that each version carries (``data_as_of``) tells which one is right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.functions.parsing import apply_schema, quote
from emberline.operators.merge import last_write_wins, split_by_ids, upsert_replace
from emberline.plans.loads import FACT_WRITE_OPTIONS, batch_stats, fact_partition, touched_partitions
from emberline.plans.row_changes import matched_groups, store_changes
from emberline.schema import KEY, fact_types
from emberline.sinks import latest_snapshot, publish_snapshot, snapshot_manifest, stored
from emberline.sources.changes import ARRIVAL_ORDER, FEED_TIME_FORMATS, RECORD, record_fields, with_change_time

AS_OF = "data_as_of"


def outdated_facts(facts: DataFrame, export: DataFrame, newest: DataFrame, key: str = KEY) -> DataFrame:
    """The keys whose fact is missing or older than the newest version known.

    ``newest`` has the newest feed record of each key. Returns key, ``old_as_of``, ``new_as_of`` and
    ``from_feed`` (whether the newest version is a feed record; it wins over an export row of the
    same time). Only keys and times of the two tables are compared.
    """
    known = (newest.select(key, F.col(AS_OF).alias("feed_as_of"))
             .join(export.select(key, F.col(AS_OF).alias("export_as_of")), key, "full_outer"))
    return (known.join(facts.select(key, F.col(AS_OF).alias("old_as_of")), key, "left")
            .withColumn("new_as_of", F.greatest("feed_as_of", "export_as_of"))
            .where("new_as_of IS NOT NULL AND (old_as_of IS NULL OR old_as_of < new_as_of)")
            .selectExpr(quote(key), "old_as_of", "new_as_of", "feed_as_of <=> new_as_of AS from_feed"))


def repair_fact_table(spark: SparkSession, changes: DataFrame, export: DataFrame, fact_root: str,
                      types: dict[str, T.DataType] | None = None, key: str = KEY) -> DataFrame:
    """Correct the outdated facts of the table at ``fact_root`` and publish it as a new snapshot.

    ``export`` is the table as first loaded, ``changes`` the whole feed. A fact becomes its export
    row if that is newest. Otherwise the columns that the feed sends take the newest record's
    values (NULL where it has none) and the others stay. All other facts stay as they are. Returns
    a row for each corrected fact: key, ``old_as_of``, ``new_as_of`` and ``corrected_columns``, the
    sorted names of the columns whose value changed; a missing fact counts as all NULL. A second
    repair finds nothing and publishes nothing.
    """
    types = types or fact_types()
    facts = latest_snapshot(spark, fact_root)
    decoded = with_change_time(changes, [key])
    sent = set(batch_stats(decoded, list(types), key).present)
    order = [AS_OF, *ARRIVAL_ORDER]
    newest = last_write_wins(decoded.where(F.col(AS_OF).isNotNull()).select(key, RECORD, *order), key, order, [RECORD, AS_OF])
    newest = stored(newest, "newest-records")
    # Materialized: the repair reads these keys four times, and the table changes below.
    wrong = outdated_facts(facts, export, newest, key).checkpoint()

    records = newest.join(wrong.where("from_feed"), key, "left_semi").select(record_fields(F.col(RECORD), list(types)).alias("__f"))
    records = apply_schema(records.select("__f.*"), types, FEED_TIME_FORMATS)
    old = split_by_ids(facts, wrong, key)[0].join(wrong, key, "left_semi")
    from_export = wrong.where("NOT from_feed")
    exported = split_by_ids(export, from_export, key)[0].join(from_export, key, "left_semi")
    joined = wrong.alias("w")
    for name, rows in (("o", old), ("f", records), ("e", exported)):
        joined = joined.join(rows.alias(name), F.col(f"w.{key}") == F.col(f"{name}.{key}"), "left")

    def corrected(column: str) -> str:
        c = quote(column)
        return f"w.{c}" if column == key else f"CASE WHEN NOT w.from_feed THEN e.{c} ELSE {'f' if column in sent else 'o'}.{c} END"

    changed = ", ".join(f"IF(o.{quote(c)} <=> {corrected(c)}, NULL, '{c}')" for c in sorted(types))
    repaired = joined.selectExpr(
        *[f"{corrected(c)} AS {quote(c)}" for c in facts.columns],
        "w.old_as_of AS __old", "w.new_as_of AS __new", f"array_compact(array({changed})) AS __changed",
    ).checkpoint()
    report = repaired.selectExpr(quote(key), "__old AS old_as_of", "__new AS new_as_of", "__changed AS corrected_columns")
    if repaired.isEmpty():
        return report

    rows = repaired.select(*facts.columns)
    buckets = int(snapshot_manifest(spark, fact_root).get("properties", {}).get("buckets", 1))
    touched = touched_partitions(spark, fact_root, rows, buckets)
    current, unchanged = split_by_ids(latest_snapshot(spark, fact_root, parts=touched), rows, key)
    before = matched_groups(current, rows)
    number = publish_snapshot(upsert_replace(current, rows, key), fact_root, fact_partition(buckets), touched,
                              FACT_WRITE_OPTIONS, cluster_by=("incident_date", key), unchanged=unchanged)
    store_changes(before, upsert_replace(before, rows, key), fact_root, number)
    return report
