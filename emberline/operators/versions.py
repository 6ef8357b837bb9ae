"""What the change feed tells about the history of each record: its versions, what each of them
corrected, and which runs should have fetched one and didn't.

A version is one ``data_as_of`` of an id. The feed repeats most versions in several runs and has
no stable order, so all results here depend on which versions exist, not on how often or when
they arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.dates import lookback_cutoff
from emberline.operators.merge import arrival_key
from emberline.schema import KEY
from emberline.sources.changes import ARRIVAL_ORDER, RECORD, RUN_DATE, numbers_as_text, with_change_time

# When a version was made and loaded is no correction of the incident.
NOT_COMPARED = ("data_as_of", "data_loaded_at")


def dated_records(changes: DataFrame, key: str = KEY) -> DataFrame:
    """Feed rows with their id and ``data_as_of``; those without either drop out."""
    return with_change_time(changes, extra=[key]).where(F.col(key).isNotNull() & F.col("data_as_of").isNotNull())


def record_versions(changes: DataFrame, key: str = KEY) -> DataFrame:
    """Each version of each id, with the record that arrived last for it."""
    return dated_records(changes, key).groupBy(key, "data_as_of").agg(
        F.max_by(RECORD, arrival_key(ARRIVAL_ORDER)).alias(RECORD))


def comparable_fields(record: Column) -> Column:
    """A record's fields as text by key. Nested values are written in one way, whatever the
    order of their keys."""
    text = numbers_as_text(record)
    return F.from_json(F.coalesce(F.to_json(F.try_parse_json(text)), text), "map<string,string>")


def correction_history(changes: DataFrame, key: str = KEY) -> DataFrame:
    """One row per id and version: its number, the period in which it was the latest
    (``valid_to`` is NULL for the last) and the fields that differ from the version before.

    An absent field equals JSON null. Rows of a version are combined in every task before
    the shuffle, so an id that is sent over and over costs no more than its versions.
    """
    by_time = Window.partitionBy(key).orderBy("data_as_of")
    skipped = ", ".join(f"'{name}'" for name in NOT_COMPARED)
    differing = (f"map_filter(map_zip_with(fields, before, (k, new, old) -> NOT (new <=> old)), "
                 f"(k, differs) -> differs AND k NOT IN ({skipped}))")
    return (record_versions(changes, key)
            .withColumn("fields", comparable_fields(F.col(RECORD)))
            .select(key, F.row_number().over(by_time).alias("version"), F.col("data_as_of").alias("valid_from"),
                    F.lead("data_as_of").over(by_time).alias("valid_to"), "fields",
                    F.lag("fields").over(by_time).alias("before"))
            .selectExpr(key, "version", "valid_from", "valid_to",
                        f"coalesce(array_sort(map_keys({differing})), array()) AS changed_columns"))


def missed_records(changes: DataFrame, days: int = 2, key: str = KEY) -> DataFrame:
    """Records that a run should have fetched, but didn't: per run and id the latest version
    that was due, and the next run that brought it or a later one (NULL if none did).

    A version is due in every run whose window (``days`` before its date to its first fetch)
    holds it. Windows are cut into calendar days, so that a version meets only the few runs
    around its own day rather than all of them.
    """
    # Most rows repeat a version; only the distinct ones are kept, and read four times.
    seen = dated_records(changes, key).groupBy(RUN_DATE, key, "data_as_of").agg(F.lit(1).alias("__one")).checkpoint()
    newest = seen.groupBy(RUN_DATE, key).agg(F.max("data_as_of").alias("__newest"))
    windows = (changes.groupBy(RUN_DATE).agg(F.min("fetched_at").alias("__until"))
               .withColumn("__since", lookback_cutoff(F.col(RUN_DATE), days))
               .where("__since <= __until")
               .withColumn("__day", F.explode(F.sequence(F.to_date("__since"), F.to_date("__until")))))
    due = (seen.select(key, "data_as_of").distinct()
           .withColumn("__day", F.to_date("data_as_of"))
           .join(windows, "__day")
           .where(F.col("data_as_of").between(F.col("__since"), F.col("__until")))
           .groupBy(RUN_DATE, key).agg(F.max("data_as_of").alias("data_as_of")))
    missed = (due.join(newest, [RUN_DATE, key], "left")
              .where("__newest IS NULL OR __newest < data_as_of")
              .select(RUN_DATE, key, "data_as_of"))
    later = newest.select(key, F.col(RUN_DATE).alias("__run"), "__newest")
    made_up = F.when((F.col("__run") > F.col(RUN_DATE)) & (F.col("__newest") >= F.col("data_as_of")), F.col("__run"))
    return missed.join(later, key).groupBy(RUN_DATE, key, "data_as_of").agg(F.min(made_up).alias("recovered_on"))
