"""Reference SQL (DuckDB) for the jobs in :mod:`emberline.plans.jobs`.

Each constant states in plain SQL what one job returns, over the landed tables registered
as views under their own names (``incident_snapshot``, ``incident_changes``,
``run_results``). The tests run both and compare; the SQL is written independently of the
Spark plans (windows where Spark uses aggregates, generated series where Spark uses a
spine, row-by-row patching where Spark merges), so agreement is evidence of both.
"""

from __future__ import annotations

from emberline.functions.parsing import PANDAS_NULL_TOKENS
from emberline.schema import COLUMN_TAGS, FACT_COLUMNS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in PANDAS_NULL_TOKENS)


def _untoken(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def _iso_ts(text: str) -> str:
    t = f"trim({text})"
    return (f"CASE WHEN {t} LIKE '____-__-__T__:__%' OR {t} LIKE '____-__-__ __:__%' "
            f"THEN try_cast({t} AS TIMESTAMP) END")


def _export_ts(text: str) -> str:
    t = f"trim({text})"
    return (f"coalesce(CASE WHEN {t} LIKE '____/__/__ __:__:__ _M' "
            f"THEN try_strptime({t}, '%Y/%m/%d %I:%M:%S %p') END, {_iso_ts(text)})")


def _typed(col: str, source: str) -> str:
    tag = COLUMN_TAGS[col]
    if tag == "number":
        return f"try_cast({source} AS DECIMAL(38,9))"
    if tag == "calendar_date":
        return _export_ts(source)
    return source


# The export with null tokens read as NULL, typed as the fact table.
FACTS_CTE = "facts AS (SELECT " + ", ".join(
    f"{_typed(c, _untoken(c))} AS {c}" for c in FACT_COLUMNS) + " FROM incident_snapshot)"

# Holiday rules over a date expression: fixed dates, floating Mondays/Thursday, observed days.
def _fixed(d: str) -> str:
    m, day, y = f"month({d})", f"day({d})", f"year({d})"
    return (f"(({m}=1 AND {day}=1) OR ({m}=6 AND {day}=19 AND {y}>=2021) OR ({m}=7 AND {day}=4)"
            f" OR ({m}=11 AND {day}=11) OR ({m}=12 AND {day}=25))")


def _holiday(d: str) -> str:
    m, day, wd = f"month({d})", f"day({d})", f"(isodow({d}) - 1)"
    floating = (f"(({m}=1 AND {wd}=0 AND {day} BETWEEN 15 AND 21)"
                f" OR ({m}=2 AND {wd}=0 AND {day} BETWEEN 15 AND 21)"
                f" OR ({m}=5 AND {wd}=0 AND {day} >= 25)"
                f" OR ({m}=9 AND {wd}=0 AND {day} <= 7)"
                f" OR ({m}=10 AND {wd}=0 AND {day} BETWEEN 8 AND 14)"
                f" OR ({m}=11 AND {wd}=3 AND {day} BETWEEN 22 AND 28))")
    observed = (f"(({wd}=4 AND {_fixed(f'CAST({d} + INTERVAL 1 DAY AS DATE)')})"
                f" OR ({wd}=0 AND {_fixed(f'CAST({d} - INTERVAL 1 DAY AS DATE)')}))")
    return f"({_fixed(d)} OR {floating} OR {observed})"


CALENDAR_CTE = (
    "calendar AS (SELECT d AS date, CAST(day(d) AS INT) AS day, CAST(month(d) AS INT) AS month, "
    "strftime(d, '%b') AS month_name, strftime(d, '%B') AS month_full_name, "
    "CAST(year(d) AS INT) AS year, CAST(quarter(d) AS INT) AS quarter, "
    "CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS semester, CAST(isodow(d) - 1 AS INT) AS weekday, "
    "strftime(d, '%A') AS weekday_name, " + _holiday("d") + " AS is_holiday, "
    "isodow(d) >= 6 AS is_weekend FROM (SELECT CAST(g AS DATE) AS d FROM "
    "generate_series(DATE '2000-01-01', DATE '2027-12-31', INTERVAL 1 DAY) t(g)))"
)

# The change feed with the fields the reports use, and every run's lookback batch.
FEED_CTE = (
    "feed AS (SELECT change_id, run_date, fetched_at, page_offset, position, record, "
    "json_extract_string(record, '$.id') AS id, "
    "json_extract_string(record, '$.incident_number') AS incident_number, "
    + _iso_ts("json_extract_string(record, '$.data_as_of')") + " AS data_as_of FROM incident_changes), "
    "batches AS (SELECT * FROM feed WHERE data_as_of >= run_date - INTERVAL 2 DAY), "
    "runs AS (SELECT DISTINCT run_date FROM incident_changes), "
    "first_run AS (SELECT min(run_date) AS L FROM incident_changes), "
    "day_batch AS (SELECT b.* FROM batches b, first_run WHERE b.run_date = first_run.L)"
)

RESULTS_CTE = "results AS (SELECT DISTINCT * FROM run_results)"

_DIMS = "battalion, neighborhood_district, supervisor_district"


def _counts(source: str) -> str:
    return (f"SELECT CAST(incident_date AS DATE) AS incident_date, {_DIMS}, "
            f"CAST(count(id) AS BIGINT) AS incident_count FROM {source} "
            f"GROUP BY CAST(incident_date AS DATE), {_DIMS}")


def _flag_counts(flag: str, facts: str = "facts") -> str:
    return _counts(f"(SELECT f.* FROM {facts} f JOIN calendar c ON CAST(f.incident_date AS DATE) = c.date "
                   f"WHERE c.{flag})")


DAILY_COUNTS_SQL = f"WITH {FACTS_CTE} {_counts('facts')}"
HOLIDAY_COUNTS_SQL = f"WITH {FACTS_CTE}, {CALENDAR_CTE} {_flag_counts('is_holiday')}"
WEEKEND_COUNTS_SQL = f"WITH {FACTS_CTE}, {CALENDAR_CTE} {_flag_counts('is_weekend')}"

DAILY_DISTINCT_INCIDENTS_SQL = (
    f"WITH {FACTS_CTE} SELECT CAST(incident_date AS DATE) AS incident_date, {_DIMS}, "
    "CAST(count(DISTINCT incident_number) AS BIGINT) AS unique_incidents FROM facts "
    f"GROUP BY CAST(incident_date AS DATE), {_DIMS}")

ORDERED_DAILY_COUNTS_SQL = (
    f"WITH {FACTS_CTE}, m AS ({_counts('facts')}) SELECT *, CAST(row_number() OVER ("
    "ORDER BY incident_date DESC NULLS FIRST, battalion ASC NULLS LAST, "
    "neighborhood_district ASC NULLS LAST, supervisor_district ASC NULLS LAST) AS BIGINT) AS position FROM m")


def _all_marts(facts: str) -> str:
    return (f"SELECT 'agg_count_by_time' AS mart, * FROM ({_counts(facts)}) "
            f"UNION ALL SELECT 'agg_count_by_holiday', * FROM ({_flag_counts('is_holiday', facts)}) "
            f"UNION ALL SELECT 'agg_count_by_weekend', * FROM ({_flag_counts('is_weekend', facts)})")


PUBLISHED_MARTS_SQL = f"WITH {FACTS_CTE}, {CALENDAR_CTE} {_all_marts('facts')}"

_DATED = "(SELECT id, CAST(incident_date AS DATE) AS d FROM facts WHERE incident_date IS NOT NULL)"
INCIDENT_DATE_PARTS_SQL = (f"WITH {FACTS_CTE} SELECT id, CAST(day(d) AS INT) AS day, CAST(month(d) AS INT) AS month, "
                           f"CAST(year(d) AS INT) AS year, CAST(quarter(d) AS INT) AS quarter FROM {_DATED}")
INCIDENT_DATE_NAMES_SQL = (f"WITH {FACTS_CTE} SELECT id, strftime(d, '%b') AS month_name, "
                           f"strftime(d, '%B') AS month_full_name, strftime(d, '%A') AS weekday_name FROM {_DATED}")
INCIDENT_SEMESTERS_SQL = f"WITH {FACTS_CTE} SELECT id, CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS semester FROM {_DATED}"
INCIDENT_WEEKDAY_FLAGS_SQL = (f"WITH {FACTS_CTE} SELECT id, CAST(isodow(d) - 1 AS INT) AS weekday, "
                              f"isodow(d) >= 6 AS is_weekend FROM {_DATED}")
INCIDENT_HOLIDAY_FLAGS_SQL = (f"WITH {FACTS_CTE}, {CALENDAR_CTE} SELECT f.id, coalesce(c.is_holiday, false) AS is_holiday "
                              "FROM facts f LEFT JOIN calendar c ON CAST(f.incident_date AS DATE) = c.date")
INCIDENT_DAYS_SQL = f"WITH {FACTS_CTE} SELECT id, CAST(incident_date AS DATE) AS incident_day FROM facts"
INCIDENT_CALENDAR_ROWS_SQL = (
    f"WITH {FACTS_CTE}, {CALENDAR_CTE} SELECT f.id, c.date AS incident_day, c.is_holiday, c.is_weekend, "
    "c.weekday, c.year, c.month FROM facts f JOIN calendar c ON CAST(f.incident_date AS DATE) = c.date")
MART_INPUT_ROWS_SQL = f"WITH {FACTS_CTE} SELECT id, {_DIMS}, incident_date FROM facts"
FACT_ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM incident_snapshot"
FACTS_MISSING_BATTALION_SQL = f"WITH {FACTS_CTE} SELECT id, battalion FROM facts WHERE battalion IS NULL"
INITIAL_FACT_TABLE_SQL = f"WITH {FACTS_CTE} SELECT * FROM facts"

SNAPSHOT_CAST_FAILURES_SQL = "WITH t AS (SELECT " + ", ".join(
    f"{_untoken(c)} AS {c}" for c in FACT_COLUMNS if COLUMN_TAGS[c] in ("number", "calendar_date")
) + " FROM incident_snapshot) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"'{'decimal(38,9)' if COLUMN_TAGS[c] == 'number' else 'timestamp_ntz'}' AS declared_type, "
    f"CAST(count({c}) AS BIGINT) AS present, "
    f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {_typed(c, c)} IS NULL) AS BIGINT) AS failed FROM t"
    for c in FACT_COLUMNS if COLUMN_TAGS[c] in ("number", "calendar_date"))

# Feed reports ----------------------------------------------------------------------------

RUN_LOOKBACK_CUTOFFS_SQL = (
    "SELECT run_date, run_date - INTERVAL 2 DAY AS cutoff, "
    "strftime(run_date - INTERVAL 2 DAY, '%Y-%m-%dT%H:%M:%S.%f') AS cutoff_text "
    "FROM (SELECT DISTINCT run_date FROM incident_changes)")

RUN_EXTRACT_SUMMARIES_SQL = (
    f"WITH {FEED_CTE} SELECT r.run_date, CAST(count(b.change_id) AS BIGINT) AS total_records, "
    "CAST(count(DISTINCT b.incident_number) AS BIGINT) AS unique_incidents, "
    "strftime(r.run_date - INTERVAL 2 DAY, '%Y-%m-%dT%H:%M:%S.%f') AS extract_date, "
    "CAST(count(b.change_id) // 1000 + 1 AS BIGINT) AS batch_count "
    "FROM runs r LEFT JOIN batches b ON b.run_date = r.run_date GROUP BY r.run_date")

RUN_BATCH_COLUMNS_SQL = (
    f"WITH {FEED_CTE}, k AS (SELECT DISTINCT run_date, unnest(json_keys(record)) AS k FROM batches), "
    "ks AS (SELECT run_date, list_sort(list(k)) AS present_keys FROM k GROUP BY run_date), "
    "n AS (SELECT run_date, CAST(count(*) AS BIGINT) AS records FROM batches GROUP BY run_date) "
    "SELECT n.run_date, n.records, ks.present_keys, CAST(len(ks.present_keys) AS INT) AS n_columns "
    "FROM n JOIN ks USING (run_date)")

RUN_KEY_QUALITY_SQL = (
    f"WITH {FEED_CTE}, per_id AS (SELECT run_date, id, count(*) AS n FROM batches GROUP BY run_date, id) "
    "SELECT r.run_date, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS records, "
    "CAST(coalesce(sum(p.n) FILTER (WHERE p.id IS NULL), 0) AS BIGINT) AS missing_ids, "
    "CAST(count(p.id) AS BIGINT) AS distinct_ids, "
    "CAST(count(*) FILTER (WHERE p.id IS NOT NULL AND p.n > 1) AS BIGINT) AS repeated_ids, "
    "CAST(coalesce(max(p.n) FILTER (WHERE p.id IS NOT NULL), 0) AS BIGINT) AS max_repeats "
    "FROM runs r LEFT JOIN per_id p ON p.run_date = r.run_date GROUP BY r.run_date")

_ARRIVAL_DESC = "fetched_at DESC, page_offset DESC, position DESC, change_id DESC"

RUN_STALE_OVERWRITES_SQL = (
    f"WITH {FEED_CTE}, ranked AS (SELECT run_date, id, data_as_of, "
    f"row_number() OVER (PARTITION BY run_date, id ORDER BY {_ARRIVAL_DESC}) AS rn, "
    "max(data_as_of) OVER (PARTITION BY run_date, id) AS newest FROM batches WHERE id IS NOT NULL) "
    "SELECT run_date, id, data_as_of AS winner_data_as_of, newest AS newest_data_as_of "
    "FROM ranked WHERE rn = 1 AND data_as_of < newest")

RUN_LATE_ROWS_SQL = (
    f"WITH {FEED_CTE} SELECT run_date, CAST(count(*) AS BIGINT) AS total_rows, "
    "CAST(count(*) FILTER (WHERE data_as_of < run_date - INTERVAL 2 DAY) AS BIGINT) AS late_rows, "
    "CAST(count(*) FILTER (WHERE data_as_of IS NULL) AS BIGINT) AS null_as_of, "
    "min(data_as_of) FILTER (WHERE data_as_of < run_date - INTERVAL 2 DAY) AS earliest_late "
    "FROM feed GROUP BY run_date")

MISSING_RUN_DATES_SQL = (
    "WITH d AS (SELECT DISTINCT CAST(run_date AS DATE) AS d FROM incident_changes), "
    "span AS (SELECT CAST(g AS DATE) AS day FROM generate_series((SELECT min(d) FROM d), (SELECT max(d) FROM d), "
    "INTERVAL 1 DAY) t(g)), miss AS (SELECT day FROM span WHERE day NOT IN (SELECT d FROM d)) "
    "SELECT day AS missing_date, CAST((SELECT min(d) FROM d WHERE d > day) - (SELECT max(d) FROM d WHERE d < day) - 1 AS INT) "
    "AS gap_days FROM miss")

REPEATED_FEED_IDS_SQL = (
    f"WITH {FEED_CTE} SELECT id, CAST(count(*) AS BIGINT) AS n FROM feed WHERE id IS NOT NULL "
    "GROUP BY id HAVING count(*) > 1")

FEED_ROWS_IN_LOOKBACK_SQL = (
    f"WITH {FEED_CTE} SELECT change_id, run_date, id, data_as_of FROM feed, first_run "
    "WHERE data_as_of >= first_run.L - INTERVAL 2 DAY")

# One day's extract (the first landed run) ---------------------------------------------------

EXTRACT_DISTINCT_INCIDENTS_SQL = (
    f"WITH {FEED_CTE} SELECT CAST((SELECT L FROM first_run) AS DATE) AS logical_date, "
    "CAST(count(DISTINCT incident_number) AS BIGINT) AS unique_incidents FROM day_batch")

EXTRACT_SUMMARY_FOR_DAY_SQL = (
    f"WITH {FEED_CTE} SELECT CAST(count(*) AS BIGINT) AS total_records, "
    "CAST(count(DISTINCT incident_number) AS BIGINT) AS unique_incidents, "
    "strftime((SELECT L FROM first_run) - INTERVAL 2 DAY, '%Y-%m-%dT%H:%M:%S.%f') AS extract_date, "
    "CAST(count(*) // 1000 + 1 AS BIGINT) AS batch_count FROM day_batch")

EXTRACT_PROFILE_SQL = (
    f"WITH {FEED_CTE}, k AS (SELECT DISTINCT unnest(json_keys(record)) AS k FROM day_batch) "
    "SELECT CAST((SELECT count(*) FROM day_batch) AS BIGINT) AS records, "
    "CAST((SELECT count(*) FROM k) AS BIGINT) AS n_columns, "
    "(SELECT count(*) FROM k WHERE k = 'id') > 0 AS id_present, "
    "CASE WHEN (SELECT count(*) FROM k WHERE k = 'id') > 0 "
    "THEN CAST((SELECT count(*) FROM day_batch WHERE id IS NULL) AS BIGINT) END AS missing_ids")

EXTRACT_WINNERS_SQL = (
    f"WITH {FEED_CTE} SELECT id, change_id, data_as_of FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY id ORDER BY {_ARRIVAL_DESC}) AS rn FROM day_batch WHERE id IS NOT NULL) WHERE rn = 1")

PAGED_EXTRACT_SQL = (
    f"WITH {FEED_CTE}, r AS (SELECT change_id, record, row_number() OVER (ORDER BY change_id) AS rn, "
    "count(*) OVER () AS n FROM day_batch) "
    "SELECT change_id, record, CAST((rn - 1) // 1000 * 1000 AS BIGINT) AS page_offset, "
    "CAST((rn - 1) % 1000 AS INT) AS position, "
    "CAST((SELECT count(*) FROM day_batch) // 1000 + 1 AS BIGINT) AS pages_read FROM r")

_AUDIT = (
    "SELECT CAST(p.n AS BIGINT) AS records_processed, CAST(t.n AS BIGINT) AS pre_count, "
    "CAST(t.n + w.n - h.n AS BIGINT) AS post_count, CAST(w.n - h.n AS BIGINT) AS net_change, "
    "CAST(w.n - h.n AS BIGINT) AS inserted, CAST(p.n - (w.n - h.n) AS BIGINT) AS updated, "
    "CAST(h.n AS BIGINT) AS keys_updated FROM "
    "(SELECT count(*) AS n FROM day_batch) p, (SELECT count(*) AS n FROM incident_snapshot) t, "
    "(SELECT count(DISTINCT id) AS n FROM day_batch) w, "
    "(SELECT count(DISTINCT id) AS n FROM day_batch WHERE id IN (SELECT id FROM incident_snapshot)) h")
DAILY_LOAD_AUDIT_SQL = f"WITH {FEED_CTE} {_AUDIT}"

CATCH_UP_LOAD_AUDITS_SQL = (
    f"WITH {FEED_CTE}, pairs AS (SELECT DISTINCT run_date, id FROM batches), "
    "first_seen AS (SELECT id, min(run_date) AS first_run, "
    "bool_or(id IN (SELECT id FROM incident_snapshot)) AS in_target FROM pairs GROUP BY id), "
    "per_run AS (SELECT r.run_date, "
    "(SELECT count(*) FROM batches b WHERE b.run_date = r.run_date) AS processed, "
    "(SELECT count(*) FROM pairs p JOIN first_seen f USING (id) WHERE p.run_date = r.run_date "
    " AND (f.in_target OR f.first_run < r.run_date)) AS keys_updated, "
    "(SELECT count(*) FROM first_seen f WHERE NOT f.in_target AND f.first_run < r.run_date) AS new_before, "
    "(SELECT count(*) FROM first_seen f WHERE NOT f.in_target AND f.first_run = r.run_date) AS new_now "
    "FROM runs r), t AS (SELECT count(*) AS n FROM incident_snapshot) "
    "SELECT run_date, CAST(processed AS BIGINT) AS records_processed, CAST(t.n + new_before AS BIGINT) AS pre_count, "
    "CAST(t.n + new_before + new_now AS BIGINT) AS post_count, CAST(new_now AS BIGINT) AS net_change, "
    "CAST(new_now AS BIGINT) AS inserted, CAST(processed - new_now AS BIGINT) AS updated, "
    "CAST(keys_updated AS BIGINT) AS keys_updated FROM per_run, t")

# The marts after one day's patch upsert: winners replace present columns row by row.
_PATCHED_FACTS = (
    "w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY " + _ARRIVAL_DESC +
    ") AS rn FROM day_batch) WHERE rn = 1), "
    "present AS (SELECT DISTINCT unnest(json_keys(record)) AS k FROM day_batch), "
    "patched AS (SELECT coalesce(f.id, w.id) AS id, "
    + ", ".join(
        f"CASE WHEN w.id IS NOT NULL AND '{c}' IN (SELECT k FROM present) THEN "
        + (_iso_ts(f"json_extract_string(w.record, '$.{c}')") if c == "incident_date"
           else f"json_extract_string(w.record, '$.{c}')")
        + f" ELSE f.{c} END AS {c}"
        for c in ("incident_date", "battalion", "neighborhood_district", "supervisor_district"))
    + " FROM facts f FULL OUTER JOIN w ON f.id = w.id)"
)
REFRESHED_MARTS_SQL = f"WITH {FACTS_CTE}, {CALENDAR_CTE}, {FEED_CTE}, {_PATCHED_FACTS} {_all_marts('patched')}"

# Run history ------------------------------------------------------------------------------

STORED_RUN_HISTORY_SQL = (
    f"WITH {RESULTS_CTE} SELECT command_invocation_id AS run_id, node_id AS step, resource_type AS step_type, "
    "status, started_at, CAST(execution_time AS DOUBLE) AS seconds, "
    "CAST(CASE WHEN resource_type = 'test' THEN failures ELSE rows_affected END AS BIGINT) AS rows, "
    "target_name AS target, run_started_at FROM results")

STEP_RUNTIMES_SQL = (
    f"WITH {RESULTS_CTE} SELECT node_id AS step, max(resource_type) AS step_type, "
    "CAST(count(*) AS BIGINT) AS runs, "
    "CAST(count(*) FILTER (WHERE status IN ('error', 'fail')) AS BIGINT) AS failures, "
    "CAST(count(*) FILTER (WHERE status = 'skipped') AS BIGINT) AS skipped, "
    "avg(execution_time) FILTER (WHERE status <> 'skipped') AS mean_seconds FROM results GROUP BY node_id")

STEP_RUNTIME_TREND_SQL = (
    f"WITH {RESULTS_CTE}, r AS (SELECT command_invocation_id AS run_id, node_id AS step, target_name AS target, "
    "run_started_at, CAST(execution_time AS DOUBLE) AS seconds FROM results WHERE status <> 'skipped') "
    "SELECT *, lag(seconds) OVER w AS previous_seconds, seconds - lag(seconds) OVER w AS delta_seconds "
    "FROM r WINDOW w AS (PARTITION BY step, target ORDER BY run_started_at, run_id)")

DATA_TEST_HISTORY_SQL = (
    f"WITH {RESULTS_CTE} SELECT node_id AS step, CAST(run_started_at AS DATE) AS day, "
    "CAST(count(*) AS BIGINT) AS runs, CAST(count(*) FILTER (WHERE status = 'fail') AS BIGINT) AS failed_runs, "
    "CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS error_runs, "
    "CAST(coalesce(sum(failures) FILTER (WHERE status = 'fail'), 0) AS BIGINT) AS failing_rows "
    "FROM results WHERE resource_type = 'test' GROUP BY node_id, CAST(run_started_at AS DATE)")
