"""Ready-to-run jobs over a folder of landed tables.

Each job takes a Spark session and the folder holding the landed tables
(``incident_snapshot.parquet``, ``incident_changes.parquet``, ``run_results.parquet``)
and returns a DataFrame. Read-only reports are lazy plans over the landed files; jobs
that publish (loads, marts, history) write their tables to a fresh folder under the
session's shared checkpoint folder and return what they stored.

Jobs for one daily extract take ``logical_date``; by default it is the first landed run,
the load that follows the initial export.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.dates import (
    date_names,
    date_parts,
    incident_day,
    lookback_cutoff,
    semester,
    weekday_flags,
)
from emberline.functions.holidays import holiday_flag, us_holidays
from emberline.functions.parsing import null_tokens, rename_columns
from emberline.operators import feed, marts, quality, runs, series, structure, summaries, versions, workload
from emberline.operators.merge import last_write_wins
from emberline.plans.calendar import DEFAULT_END, DEFAULT_START, calendar_table
from emberline.plans.history import run_history
from emberline.plans.loads import (
    catch_up_audits,
    catch_up_load,
    catch_up_table,
    incremental_load,
    initial_load,
    ntz,
)
from emberline.plans.marts import build_marts, refresh_marts
from emberline.plans.repair import repair_fact_table
from emberline.schema import FACT_COLUMNS, HEADER_TO_COLUMN, KEY, fact_types
from emberline.sinks import (
    clustered_layout,
    committed_snapshots,
    create_table,
    indexed_lookup,
    latest_snapshot,
    materialize_table,
    shared_folder,
)
from emberline.sources.changes import (
    ARRIVAL_ORDER,
    RUN_DATE,
    batch_for_run,
    change_feed_scan,
    landed_batches,
    record_keys,
    with_change_time,
)
from emberline.sources.snapshot import snapshot_text_scan, typed_incidents
from emberline.sources.tables import source_table_scan
from emberline.streaming.feed_quality import hourly_quality, watch_feed
from emberline.streaming.upsert import stream_upsert

SNAPSHOT = "incident_snapshot"
CHANGES = "incident_changes"
RUN_RESULTS = "run_results"
#: The last whole day in the export.
EXPORTED_UNTIL = dt.date(2026, 4, 30)


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def facts(spark: SparkSession, tables: str) -> DataFrame:
    """The fact table as the initial load types it, as a lazy plan over the export."""
    return typed_incidents(snapshot_text_scan(spark, table_path(tables, SNAPSHOT)))


def changes(spark: SparkSession, tables: str) -> DataFrame:
    """The landed change feed."""
    return change_feed_scan(spark, table_path(tables, CHANGES))


def results(spark: SparkSession, tables: str) -> DataFrame:
    """The uploaded results of the transformation runs."""
    return spark.read.parquet(table_path(tables, RUN_RESULTS))


_CALENDARS: dict[str, DataFrame] = {}


def calendar(spark: SparkSession) -> DataFrame:
    """The default calendar, materialized once per application (a reliable checkpoint in
    the shared folder) and reused by every job of the session.

    Materializing cuts its lineage: left lazy, Catalyst would copy the whole holiday rule
    through the join onto the fact scan as an inferred filter.
    """
    app = spark.sparkContext.applicationId
    if app not in _CALENDARS:
        _CALENDARS[app] = calendar_table(spark, DEFAULT_START, DEFAULT_END).checkpoint()
    return _CALENDARS[app]


def first_run_date(feed_rows: DataFrame) -> dt.datetime:
    """The earliest landed run date (one scalar aggregate)."""
    value = feed_rows.agg(F.min(RUN_DATE)).first()[0]
    if value is None:
        raise ValueError("the change feed holds no run")
    return value


def _logical_date(changes_df: DataFrame, logical_date):
    return logical_date if logical_date is not None else first_run_date(changes_df)


# Calendar functions applied to the fact table ------------------------------------------

def _dated_facts(spark: SparkSession, tables: str) -> DataFrame:
    f = facts(spark, tables).select(KEY, "incident_date")
    return f.where(F.col("incident_date").isNotNull()).withColumn("__d", incident_day(F.col("incident_date")))


def incident_date_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Day, month, year and quarter of each dated incident."""
    p = date_parts(F.col("__d"))
    return _dated_facts(spark, tables).select(KEY, *[p[k].alias(k) for k in ("day", "month", "year", "quarter")])


def incident_date_names(spark: SparkSession, tables: str) -> DataFrame:
    """English month and weekday names of each dated incident."""
    n = date_names(F.col("__d"))
    return _dated_facts(spark, tables).select(
        KEY, *[n[k].alias(k) for k in ("month_name", "month_full_name", "weekday_name")])


def incident_semesters(spark: SparkSession, tables: str) -> DataFrame:
    """Half-year of each dated incident."""
    return _dated_facts(spark, tables).select(KEY, semester(F.col("__d")).alias("semester"))


def incident_weekday_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Weekday (Monday 0) and weekend flag of each dated incident."""
    w = weekday_flags(F.col("__d"))
    return _dated_facts(spark, tables).select(KEY, w["weekday"].alias("weekday"),
                                              w["is_weekend"].alias("is_weekend"))


def incident_holiday_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each incident's date is a US holiday of the calendar years (never NULL)."""
    f = facts(spark, tables).select(KEY, incident_day(F.col("incident_date")).alias("__d"))
    start, end = int(DEFAULT_START[:4]), int(DEFAULT_END[:4])
    return holiday_flag(f, "__d", us_holidays(spark, start, end)).select(KEY, "is_holiday")


def incident_days(spark: SparkSession, tables: str) -> DataFrame:
    """Each incident's wall-clock date."""
    return facts(spark, tables).select(KEY, incident_day(F.col("incident_date")).alias("incident_day"))


def incident_calendar_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Fact rows joined to the calendar by incident day, with a few calendar attributes."""
    joined = marts.calendar_join(facts(spark, tables).select(KEY, "incident_date"), calendar(spark))
    return joined.select(KEY, "incident_day", "is_holiday", "is_weekend", "weekday", "year", "month")


# Marts -------------------------------------------------------------------------------

def mart_input_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The columns the marts read, for every fact row."""
    return marts.mart_projection(facts(spark, tables))


def daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Fact rows per day, battalion, neighborhood and supervisor district."""
    return marts.count_by_time(facts(spark, tables))


def holiday_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Daily counts on holidays of the calendar only."""
    return marts.count_by_holiday(facts(spark, tables), calendar(spark))


def weekend_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Daily counts on Saturdays and Sundays only."""
    return marts.count_by_weekend(facts(spark, tables), calendar(spark))


def daily_distinct_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct incident numbers per day, battalion, neighborhood and supervisor district."""
    return marts.distinct_incidents_by_time(facts(spark, tables))


def ordered_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Daily counts with their 1-based position in the published order."""
    return marts.mart_order(daily_counts(spark, tables), position="position")


def stored_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Daily counts stored as a named full-refresh table, read back."""
    folder = shared_folder(spark, "daily-counts")
    return materialize_table(daily_counts(spark, tables), f"{_database(spark, folder)}.agg_count_by_time",
                             f"{folder}/agg_count_by_time", order_by=marts.mart_order_columns())


def response_times(spark: SparkSession, tables: str) -> DataFrame:
    """Median and 90th percentile of the time from alarm to arrival, per month and battalion.

    Times are plain differences of wall-clock times. Records without both times, or with an
    arrival before the alarm, don't count.
    """
    timed = facts(spark, tables).select("battalion", "alarm_dttm", "arrival_dttm").where("arrival_dttm >= alarm_dttm")
    took = "(arrival_dttm - alarm_dttm)"
    seconds = " + ".join(f"extract({unit} FROM {took}) * {size}"
                         for unit, size in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1)))
    return (timed.selectExpr("trunc(CAST(alarm_dttm AS date), 'MM') AS month", "battalion",
                             f"CAST({seconds} AS double) AS seconds")
            .groupBy("month", "battalion")
            .agg(F.count(F.lit(1)).alias("responses"), F.expr("percentile(seconds, array(0.5, 0.9))").alias("p"))
            .selectExpr("month", "battalion", "responses", "p[0] AS median_seconds", "p[1] AS p90_seconds"))


def daily_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Incidents a day of each battalion on holidays, weekends and workdays.

    The period reaches from the first to the last calendar date with an incident, and its quiet
    days count too. A weekend holiday counts as both.
    """
    kinds = {"holiday": "is_holiday", "weekend": "is_weekend", "workday": "NOT (is_holiday OR is_weekend)"}
    days = calendar(spark).select("date", "is_holiday", "is_weekend")
    # At most one row per calendar date and battalion is joined with the calendar.
    counts = (facts(spark, tables).selectExpr("CAST(incident_date AS date) AS date", "battalion")
              .groupBy("date", "battalion").count().join(days, "date"))
    first, last = counts.agg(F.min("date"), F.max("date")).first()
    period = days.where(F.col("date").between(first, last))
    sizes = period.agg(*[F.count_if(F.expr(on)).alias(kind) for kind, on in kinds.items()]).first()
    sums = counts.groupBy("battalion").agg(
        *[F.coalesce(F.sum(F.expr(f"if({on}, count, 0L)")), F.lit(0)).alias(kind) for kind, on in kinds.items()])
    rows = ", ".join(f"struct('{kind}' AS day_type, {sizes[kind]}L AS days, {kind} AS incidents)" for kind in kinds)
    return (sums.selectExpr("battalion", f"inline(array({rows}))")
            .withColumn("per_day", F.expr("CAST(incidents AS double) / nullif(days, 0)")))


def rolling_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Different incidents and addresses of each battalion in every month and rolling year,
    from stored daily summaries."""
    folder = shared_folder(spark, "daily-summaries")
    summaries.daily_summaries(facts(spark, tables)).write.parquet(folder)
    return summaries.rolling_year_totals(spark.read.parquet(folder))


def looked_up_incidents(spark: SparkSession, tables: str, start: str = "2023-07-01",
                        end: str = "2024-06-30") -> DataFrame:
    """Look up the incident with the most records, and all incidents of a period, in a fact
    table that is stored for such lookups."""
    folder = clustered_layout(facts(spark, tables), shared_folder(spark, "incident-lookups"),
                              "incident_date", "incident_number")
    stored = spark.read.parquet(folder)
    counts = stored.where("incident_number IS NOT NULL").groupBy("incident_number").count()
    number = counts.agg(F.max(F.struct("count", "incident_number")).alias("m")).first()["m"]
    columns = ["id", "incident_number", "incident_date", "address"]
    by_date = indexed_lookup(stored, start=start, end=end).select(F.lit("dates").alias("lookup"), *columns)
    if number is None:
        return by_date
    by_number = indexed_lookup(stored, number=number["incident_number"])
    return by_number.select(F.lit("number").alias("lookup"), *columns).union(by_date)


def _published_facts(spark: SparkSession, tables: str, folder: str) -> str:
    root = f"{folder}/facts"
    initial_load(snapshot_text_scan(spark, table_path(tables, SNAPSHOT)), root)
    return root


def _database(spark: SparkSession, folder: str) -> str:
    """A catalog database for the tables that a job publishes under ``folder``."""
    name = "emberline_" + folder.rsplit("/", 1)[-1].replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{folder}/database'")
    return name


def published_marts(spark: SparkSession, tables: str) -> DataFrame:
    """Initial load, then the staging view, key tests and the three marts, all published."""
    folder = shared_folder(spark, "marts")
    fact_root = _published_facts(spark, tables, folder)
    built = build_marts(spark, latest_snapshot(spark, fact_root), calendar(spark),
                        f"{folder}/marts", history_path=f"{folder}/run_history", database=_database(spark, folder))
    return built.union()


def refreshed_marts(spark: SparkSession, tables: str, logical_date=None) -> DataFrame:
    """Initial load, one day's incremental load, then the three marts from the result."""
    folder = shared_folder(spark, "daily-refresh")
    fact_root = _published_facts(spark, tables, folder)
    feed_rows = changes(spark, tables)
    incremental_load(spark, feed_rows, fact_root, _logical_date(feed_rows, logical_date))
    built = build_marts(spark, latest_snapshot(spark, fact_root), calendar(spark),
                        f"{folder}/marts", history_path=f"{folder}/run_history", database=_database(spark, folder))
    return built.union()


def marts_after_loads(spark: SparkSession, tables: str) -> DataFrame:
    """Initial load and marts, then every landed run, then the marts brought up to date by
    the rows that the loads changed."""
    folder = shared_folder(spark, "marts-after-loads")
    fact_root = _published_facts(spark, tables, folder)
    before = committed_snapshots(spark, fact_root)[-1]
    database = _database(spark, folder)
    built = build_marts(spark, latest_snapshot(spark, fact_root), calendar(spark), f"{folder}/marts", database=database)
    catch_up_load(spark, changes(spark, tables), fact_root)
    return refresh_marts(spark, fact_root, built.marts["agg_count_by_time"], calendar(spark),
                         f"{folder}/marts", since=before, database=database).union()


def repaired_facts(spark: SparkSession, tables: str) -> DataFrame:
    """Initial load, then every landed run, then the repair of the facts that lost a newer version
    on the way: what was corrected."""
    fact_root = _published_facts(spark, tables, shared_folder(spark, "repair"))
    export = latest_snapshot(spark, fact_root)
    catch_up_load(spark, changes(spark, tables), fact_root)
    return repair_fact_table(spark, changes(spark, tables), export, fact_root)


# Loads -------------------------------------------------------------------------------

def daily_load_audit(spark: SparkSession, tables: str, logical_date=None, mode: str = "patch") -> DataFrame:
    """Initial load, then one day's incremental load; returns its audit."""
    folder = shared_folder(spark, "incremental-load")
    fact_root = _published_facts(spark, tables, folder)
    feed_rows = changes(spark, tables)
    return incremental_load(spark, feed_rows, fact_root, _logical_date(feed_rows, logical_date), mode=mode)


def daily_load_replace_audit(spark: SparkSession, tables: str, logical_date=None) -> DataFrame:
    """As :func:`daily_load_audit`, replacing matched rows whole."""
    return daily_load_audit(spark, tables, logical_date, mode="replace")


def patch_upsert_audit(spark: SparkSession, tables: str, logical_date=None) -> DataFrame:
    """What one day's patch upsert into the initial table would insert and update; writes nothing."""
    batch, _ = _day_batch(spark, tables, logical_date, extra=[KEY])
    return quality.upsert_audit(facts(spark, tables).select(KEY), batch)


def catch_up_load_audits(spark: SparkSession, tables: str) -> DataFrame:
    """The audit of every daily load of a full catch-up over the landed runs."""
    return catch_up_audits(facts(spark, tables).select(KEY), changes(spark, tables))


def fact_row_count(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of the fact table."""
    return quality.row_count(facts(spark, tables).select(KEY))


# One day's extract ------------------------------------------------------------------

def _day_batch(spark: SparkSession, tables: str, logical_date, extra=()) -> tuple[DataFrame, object]:
    feed_rows = changes(spark, tables)
    ld = _logical_date(feed_rows, logical_date)
    return batch_for_run(feed_rows, ntz(ld), extra=extra), ld


def extract_distinct_incidents(spark: SparkSession, tables: str, logical_date=None) -> DataFrame:
    """Distinct incident numbers in one day's extract."""
    batch, ld = _day_batch(spark, tables, logical_date, extra=["incident_number"])
    return batch.agg(quality.distinct_incidents(batch).cast("long").alias("unique_incidents")).select(
        ntz(ld).cast("date").alias("logical_date"), "unique_incidents")


def extract_profile(spark: SparkSession, tables: str, logical_date=None) -> DataFrame:
    """Records, keys present and missing ids of one day's extract."""
    batch, _ = _day_batch(spark, tables, logical_date, extra=[KEY])
    return quality.batch_profile(batch.withColumn("__keys", record_keys(F.col("record"))))


def extract_summary_for_day(spark: SparkSession, tables: str, logical_date=None) -> DataFrame:
    """Records, distinct incidents, cutoff text and pages read of one day's extract."""
    batch, ld = _day_batch(spark, tables, logical_date, extra=["incident_number"])
    return quality.extract_summary(batch, lookback_cutoff(ntz(ld)))


def extract_winners(spark: SparkSession, tables: str, logical_date=None) -> DataFrame:
    """The last-arriving record per id in one day's extract."""
    batch, _ = _day_batch(spark, tables, logical_date, extra=[KEY])
    return last_write_wins(batch.select(KEY, "change_id", "data_as_of", *[c for c in ARRIVAL_ORDER if c != "change_id"]),
                           KEY, ARRIVAL_ORDER, values=["change_id", "data_as_of"])


def feed_rows_in_lookback(spark: SparkSession, tables: str, logical_date=None) -> DataFrame:
    """Feed rows of all runs at or after one logical date's cutoff."""
    feed_rows = changes(spark, tables)
    ld = _logical_date(feed_rows, logical_date)
    decoded = with_change_time(feed_rows, extra=[KEY])
    return decoded.where(F.col("data_as_of") >= lookback_cutoff(ntz(ld))).select(
        "change_id", RUN_DATE, KEY, "data_as_of")


# Every landed run ---------------------------------------------------------------------

def run_lookback_cutoffs(spark: SparkSession, tables: str) -> DataFrame:
    """Each landed run's lookback cutoff and its text form."""
    return feed.run_cutoffs(changes(spark, tables))


def run_extract_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Records, distinct incidents, cutoff text and pages read of every landed run."""
    feed_rows = changes(spark, tables)
    return feed.extract_summary_by_run(landed_batches(feed_rows, extra=["incident_number"]), runs=feed_rows)


def run_distinct_estimates(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct incident numbers of every landed run's batch (HyperLogLog)."""
    return feed.approx_distinct_by_run(landed_batches(changes(spark, tables), extra=["incident_number"]))


def run_batch_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The record keys present in every landed run's batch."""
    return feed.batch_columns_present(landed_batches(changes(spark, tables)))


def run_key_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Missing and repeated ids of every landed run's batch."""
    feed_rows = changes(spark, tables)
    return feed.feed_key_quality(landed_batches(feed_rows, extra=[KEY]), runs=feed_rows)


def run_stale_overwrites(spark: SparkSession, tables: str) -> DataFrame:
    """Ids whose last arrival in a run is older than another record of that run."""
    return feed.stale_overwrites(landed_batches(changes(spark, tables), extra=[KEY]))


def run_late_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of every run that the lookback drops, and rows without a usable time."""
    return feed.late_rows_by_run(changes(spark, tables))


def missing_run_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Dates without a landed run between the first and last run, with their gap length."""
    return feed.missed_runs(changes(spark, tables))


def incident_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of each incident record, when it was valid and what it corrected."""
    return versions.correction_history(changes(spark, tables))


def missed_incident_records(spark: SparkSession, tables: str) -> DataFrame:
    """Records that a run should have fetched but missed, and the run that made up for it."""
    return versions.missed_records(changes(spark, tables))


def feed_structure(spark: SparkSession, tables: str) -> DataFrame:
    """When each field of the change feed appeared, vanished or changed its type."""
    return structure.feed_structure_history(changes(spark, tables))


def watched_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every hour's fetch, from the change feed read as a stream."""
    folder = shared_folder(spark, "feed-quality")
    watch_feed(spark, table_path(tables, CHANGES), f"{folder}/summaries", f"{folder}/checkpoint").awaitTermination()
    return hourly_quality(spark.read.parquet(f"{folder}/summaries"))


def repeated_feed_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Ids that occur in more than one feed row, over all runs."""
    decoded = with_change_time(changes(spark, tables), extra=[KEY])
    return quality.check_unique(decoded, KEY)


# Workload ------------------------------------------------------------------------------

def busiest_moments(spark: SparkSession, tables: str) -> DataFrame:
    """The most incidents that each battalion had open at once, per day."""
    return workload.peak_open_incidents(facts(spark, tables))


def expected_incidents(spark: SparkSession, tables: str, last_day: dt.date = EXPORTED_UNTIL) -> DataFrame:
    """Each battalion's incidents a day, expected for four weeks and tested on the four before."""
    return workload.forecast_incidents(facts(spark, tables), last_day)


def fires_in_series(spark: SparkSession, tables: str) -> DataFrame:
    """Fires that were close in place and time, with the series that they belong to."""
    return series.fire_series(facts(spark, tables))


# Quality of the export -----------------------------------------------------------------

def facts_missing_battalion(spark: SparkSession, tables: str) -> DataFrame:
    """Fact rows whose battalion is NULL (after null tokens)."""
    return quality.check_not_null(facts(spark, tables), "battalion", keep=[KEY])


def snapshot_cast_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Per typed column: values present in the export and values that fail to cast."""
    raw = rename_columns(snapshot_text_scan(spark, table_path(tables, SNAPSHOT)), HEADER_TO_COLUMN)
    return quality.cast_failure_report(null_tokens(raw), fact_types())


# Run history ---------------------------------------------------------------------------

def stored_run_history(spark: SparkSession, tables: str) -> DataFrame:
    """The uploaded results appended to a fresh run history, read back."""
    folder = shared_folder(spark, "run-history")
    return run_history(results(spark, tables), f"{folder}/run_history")


def step_runtimes(spark: SparkSession, tables: str) -> DataFrame:
    """Runs, failures, skips and mean runtime per step."""
    return runs.step_runtime_summary(results(spark, tables))


def step_runtime_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Each step run beside the previous run of the same step and target."""
    return runs.step_runtime_change(results(spark, tables))


def lastingly_slower_steps(spark: SparkSession, tables: str) -> DataFrame:
    """Runs from which on a transformation step was lastingly slower."""
    return runs.slower_steps(results(spark, tables))


def data_test_history(spark: SparkSession, tables: str) -> DataFrame:
    """Daily runs, failures, errors and failing rows of each data test."""
    return runs.test_failure_history(results(spark, tables))


def initial_fact_table(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the typed fact table from the export (key checked first) and read it back."""
    folder = shared_folder(spark, "initial-load")
    return latest_snapshot(spark, _published_facts(spark, tables, folder))


def caught_up_facts(spark: SparkSession, tables: str) -> DataFrame:
    """The fact table after applying every landed run in order (patch upserts), computed
    in one pass over the export and the feed."""
    return catch_up_table(facts(spark, tables), changes(spark, tables))


def stored_calendar(spark: SparkSession, tables: str) -> DataFrame:
    """The calendar, stored as a table of its own and read back, with the incidents of each day."""
    folder = shared_folder(spark, "calendar")
    database = _database(spark, folder)
    create_table(spark, "calendar", calendar(spark).schema, f"{folder}/calendar", database)
    calendar(spark).write.insertInto(f"{database}.calendar", overwrite=True)
    counts = facts(spark, tables).groupBy(incident_day(F.col("incident_date")).alias("date")).agg(
        F.count(KEY).alias("incidents"))
    return source_table_scan(spark, database, "calendar").join(counts, "date", "left").fillna(0, ["incidents"])


def streamed_facts(spark: SparkSession, tables: str) -> DataFrame:
    """The fact table after the initial load and the change feed, read as a stream: a few
    columns, and the names of all filled ones."""
    folder = shared_folder(spark, "stream-upsert")
    fact_root = _published_facts(spark, tables, folder)
    stream_upsert(spark, table_path(tables, CHANGES), fact_root, f"{folder}/checkpoint").awaitTermination()
    return latest_snapshot(spark, fact_root).select(
        KEY, "incident_number", "address", "incident_date", "close_dttm", "battalion", "neighborhood_district",
        "supervisor_district", "mutual_aid", F.col("estimated_property_loss").cast("double"), "data_as_of",
        quality.filled_columns(FACT_COLUMNS))
