"""Every job over the landed sf0.01 tables agrees with its reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import pytest

from emberline.plans import jobs
from emberline.plans import reference_sql as sql
from tests.conftest import duck_rows

PAIRS = [
    (jobs.incident_date_parts, sql.INCIDENT_DATE_PARTS_SQL),
    (jobs.incident_date_names, sql.INCIDENT_DATE_NAMES_SQL),
    (jobs.incident_semesters, sql.INCIDENT_SEMESTERS_SQL),
    (jobs.incident_weekday_flags, sql.INCIDENT_WEEKDAY_FLAGS_SQL),
    (jobs.incident_holiday_flags, sql.INCIDENT_HOLIDAY_FLAGS_SQL),
    (jobs.incident_days, sql.INCIDENT_DAYS_SQL),
    (jobs.incident_calendar_rows, sql.INCIDENT_CALENDAR_ROWS_SQL),
    (jobs.mart_input_rows, sql.MART_INPUT_ROWS_SQL),
    (jobs.daily_counts, sql.DAILY_COUNTS_SQL),
    (jobs.holiday_counts, sql.HOLIDAY_COUNTS_SQL),
    (jobs.weekend_counts, sql.WEEKEND_COUNTS_SQL),
    (jobs.ordered_daily_counts, sql.ORDERED_DAILY_COUNTS_SQL),
    (jobs.daily_distinct_incidents, sql.DAILY_DISTINCT_INCIDENTS_SQL),
    (jobs.stored_daily_counts, sql.DAILY_COUNTS_SQL),
    (jobs.published_marts, sql.PUBLISHED_MARTS_SQL),
    (jobs.refreshed_marts, sql.REFRESHED_MARTS_SQL),
    (jobs.daily_load_audit, sql.DAILY_LOAD_AUDIT_SQL),
    (jobs.daily_load_replace_audit, sql.DAILY_LOAD_AUDIT_SQL),
    (jobs.catch_up_load_audits, sql.CATCH_UP_LOAD_AUDITS_SQL),
    (jobs.fact_row_count, sql.FACT_ROW_COUNT_SQL),
    (jobs.initial_fact_table, sql.INITIAL_FACT_TABLE_SQL),
    (jobs.extract_distinct_incidents, sql.EXTRACT_DISTINCT_INCIDENTS_SQL),
    (jobs.extract_profile, sql.EXTRACT_PROFILE_SQL),
    (jobs.extract_summary_for_day, sql.EXTRACT_SUMMARY_FOR_DAY_SQL),
    (jobs.extract_winners, sql.EXTRACT_WINNERS_SQL),
    (jobs.feed_rows_in_lookback, sql.FEED_ROWS_IN_LOOKBACK_SQL),
    (jobs.run_lookback_cutoffs, sql.RUN_LOOKBACK_CUTOFFS_SQL),
    (jobs.run_extract_summaries, sql.RUN_EXTRACT_SUMMARIES_SQL),
    (jobs.run_batch_columns, sql.RUN_BATCH_COLUMNS_SQL),
    (jobs.run_key_quality, sql.RUN_KEY_QUALITY_SQL),
    (jobs.run_stale_overwrites, sql.RUN_STALE_OVERWRITES_SQL),
    (jobs.run_late_rows, sql.RUN_LATE_ROWS_SQL),
    (jobs.missing_run_dates, sql.MISSING_RUN_DATES_SQL),
    (jobs.repeated_feed_ids, sql.REPEATED_FEED_IDS_SQL),
    (jobs.facts_missing_battalion, sql.FACTS_MISSING_BATTALION_SQL),
    (jobs.snapshot_cast_failures, sql.SNAPSHOT_CAST_FAILURES_SQL),
    (jobs.stored_run_history, sql.STORED_RUN_HISTORY_SQL),
    (jobs.step_runtimes, sql.STEP_RUNTIMES_SQL),
    (jobs.step_runtime_trend, sql.STEP_RUNTIME_TREND_SQL),
    (jobs.data_test_history, sql.DATA_TEST_HISTORY_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.mark.parametrize("job,reference", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_reference_sql(spark, medium_tables, job, reference):
    df = job(spark, medium_tables)
    columns, expected = duck_rows(medium_tables, reference)
    assert df.columns == list(columns)
    assert _bag(df.collect()) == _bag(expected)


ODD_PAIRS = [
    (jobs.daily_counts, sql.DAILY_COUNTS_SQL),
    (jobs.holiday_counts, sql.HOLIDAY_COUNTS_SQL),
    (jobs.snapshot_cast_failures, sql.SNAPSHOT_CAST_FAILURES_SQL),
    (jobs.facts_missing_battalion, sql.FACTS_MISSING_BATTALION_SQL),
    (jobs.run_key_quality, sql.RUN_KEY_QUALITY_SQL),
    (jobs.run_batch_columns, sql.RUN_BATCH_COLUMNS_SQL),
    (jobs.catch_up_load_audits, sql.CATCH_UP_LOAD_AUDITS_SQL),
    (jobs.stored_run_history, sql.STORED_RUN_HISTORY_SQL),
    (jobs.step_runtime_trend, sql.STEP_RUNTIME_TREND_SQL),
]


@pytest.mark.parametrize("job,reference", ODD_PAIRS, ids=[p[0].__name__ for p in ODD_PAIRS])
def test_job_matches_reference_sql_on_odd_tables(spark, data_dir, job, reference):
    """The same agreement on a small copy of the tables with NULLs, repeated rows and
    repeated keys."""
    import os
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the scale folders")
    df = job(spark, odd)
    columns, expected = duck_rows(odd, reference)
    assert df.columns == list(columns)
    assert _bag(df.collect()) == _bag(expected)


def test_distinct_estimates_within_five_percent(spark, medium_tables):
    exact = {r.run_date: r.unique_incidents for r in jobs.run_extract_summaries(spark, medium_tables).collect()}
    for r in jobs.run_distinct_estimates(spark, medium_tables).collect():
        assert abs(r.approx_unique_incidents - exact[r.run_date]) <= 0.05 * exact[r.run_date]
