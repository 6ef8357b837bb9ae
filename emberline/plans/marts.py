"""Building the daily count marts from the fact table, and the daily end-to-end refresh."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.marts import (
    calendar_flag_filter,
    count_by_time,
    mart_order_columns,
    raw_incidents,
)
from emberline.operators.quality import KeyViolation, check_not_null, check_unique
from emberline.plans.history import RunRecorder
from emberline.schema import KEY
from emberline.plans.row_changes import changes_of, updated_counts
from emberline.sinks import (
    committed_snapshots,
    latest_snapshot,
    materialize_table,
    materialize_view,
)

STAGING = "stg_incidents"
MARTS = ("agg_count_by_time", "agg_count_by_holiday", "agg_count_by_weekend")


@dataclass
class MartBuild:
    """The published marts (as stored) and the run's recorded results."""
    marts: dict[str, DataFrame]
    recorder: RunRecorder

    def union(self) -> DataFrame:
        """All marts in one DataFrame with a leading ``mart`` column."""
        parts = [df.select(F.lit(name).alias("mart"), "*") for name, df in self.marts.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def build_marts(spark: SparkSession, facts: DataFrame, calendar: DataFrame, out: str,
                history_path: str | None = None, project: str = "incidents",
                target: str = "prod", time_mart: DataFrame | None = None,
                changed_ids: DataFrame | None = None, database: str | None = None) -> MartBuild:
    """Publish the staging view, test its key, then rebuild the three marts in full.

    The key tests run before any mart; if one fails the marts are recorded as skipped and
    :class:`KeyViolation` is raised, leaving the previous marts in place. Each mart is
    stored in the published order (date descending, dimensions ascending) as a named
    table under ``out``. Every model and test result goes to the run history.
    ``time_mart``, when given, is the all-days mart already counted (see
    :func:`refresh_marts`) and is stored instead of counting the staging view again; then only
    ``changed_ids`` can repeat and are tested. ``database`` names the catalog database of the
    tables and the view (the session's current one by default); builds that must not replace each
    other's tables take one each.
    """
    prefix = f"{database}." if database else ""
    rec = RunRecorder(spark, target=target)
    views: dict[str, DataFrame] = {}

    def stage():
        views[STAGING] = materialize_view(raw_incidents(facts), f"{database}_{STAGING}" if database else STAGING)
        return "success", -1

    rec.timed(f"model.{project}.{STAGING}", "model", stage)
    staging = views[STAGING]
    tested = staging if changed_ids is None else staging.select(KEY).join(changed_ids.select(KEY), KEY, "left_semi")
    tests = {
        f"test.{project}.unique_{STAGING}_{KEY}": lambda: check_unique(tested, KEY).count(),
        f"test.{project}.not_null_{STAGING}_{KEY}": lambda: check_not_null(staging, KEY).count(),
    }
    failed = []
    for name, failing_rows in tests.items():
        status, _ = rec.timed(name, "test", lambda f=failing_rows: _test_result(f()))
        if status != "pass":
            failed.append(name)
    marts: dict[str, DataFrame] = {}

    def on_flag(flag: str):
        # A holiday or weekend row equals the all-days row of its group, so these marts are
        # the stored all-days mart restricted to flagged calendar dates: the fact table is
        # scanned once for all three marts.
        days = calendar_flag_filter(calendar, flag).select(F.col("date").alias("__flag_date"))
        return lambda: (marts["agg_count_by_time"]
                        .join(F.broadcast(days), F.col("incident_date") == F.col("__flag_date"), "left_semi"))

    models = {
        "agg_count_by_time": (lambda: count_by_time(staging)) if time_mart is None else (lambda: time_mart),
        "agg_count_by_holiday": on_flag("is_holiday"),
        "agg_count_by_weekend": on_flag("is_weekend"),
    }
    if failed:
        for name in models:
            rec.skip(f"model.{project}.{name}", "model")
        if history_path:
            rec.flush(history_path)
        raise KeyViolation(f"staging key tests failed: {failed}")

    for name, build in models.items():
        def publish(name=name, build=build):
            stored = materialize_table(build(), prefix + name, f"{out.rstrip('/')}/{name}",
                                       order_by=mart_order_columns())
            marts[name] = stored
            return "success", stored.count()
        rec.timed(f"model.{project}.{name}", "model", publish)
    if history_path:
        rec.flush(history_path)
    return MartBuild(marts, rec)


def refresh_marts(spark: SparkSession, fact_root: str, previous_time_mart: DataFrame | None,
                  calendar: DataFrame, out: str, history_path: str | None = None,
                  project: str = "incidents", target: str = "prod",
                  since: int | None = None, database: str | None = None) -> MartBuild:
    """Bring the marts up to date after loads, from the rows that the loads changed.

    ``since`` is the snapshot that the previous marts were built from, and ``previous_time_mart``
    the stored all-days mart. Each changed row leaves its old group and joins its new one, so no
    fact row is counted again. Without a previous mart, or after a full refresh of the fact
    table, this is :func:`build_marts` over the whole table. Either way each mart is written whole.
    """
    facts = latest_snapshot(spark, fact_root)
    later = [n for n in committed_snapshots(spark, fact_root) if since is not None and n > since]
    changes = changes_of(spark, fact_root, later) if later else None
    if previous_time_mart is None or since is None or (later and changes is None):
        return build_marts(spark, facts, calendar, out, history_path, project, target, database=database)
    # Materialized: the new mart replaces the table it is computed from.
    time_mart = (updated_counts(previous_time_mart, changes) if later else previous_time_mart).checkpoint()
    changed_ids = (changes if later else facts.limit(0)).select(KEY).distinct()
    return build_marts(spark, facts, calendar, out, history_path, project, target, time_mart, changed_ids, database)


def _test_result(failing_rows: int) -> tuple[str, int]:
    return ("pass" if failing_rows == 0 else "fail"), failing_rows
