"""The append-only run history: one row per run and step, idempotent appends."""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from emberline.operators.runs import history_rows
from emberline.sinks import append_new

HISTORY_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("step", T.StringType(), False),
    T.StructField("step_type", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("started_at", T.TimestampNTZType(), True),
    T.StructField("seconds", T.DoubleType(), True),
    T.StructField("rows", T.LongType(), True),
    T.StructField("target", T.StringType(), True),
    T.StructField("run_started_at", T.TimestampNTZType(), True),
])
HISTORY_KEY = ("run_id", "step")


def append_history(history: DataFrame, path: str) -> int:
    """Append history rows to the table at ``path``; a (run, step) already stored is
    skipped, so re-uploading the same results adds nothing. Returns rows appended."""
    return append_new(history.select(*HISTORY_SCHEMA.fieldNames()), path, HISTORY_KEY)


def run_history(results: DataFrame, path: str) -> DataFrame:
    """Store uploaded run results (repeats collapsed) in the history at ``path`` and
    return the whole history."""
    append_history(history_rows(results), path)
    return results.sparkSession.read.schema(HISTORY_SCHEMA).parquet(path)


@dataclass
class RunRecorder:
    """Collects the result of each model and test of one pipeline run, with timings, and
    appends them to the run history when the run ends."""

    spark: SparkSession
    target: str = "prod"
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    run_started_at: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.UTC).replace(tzinfo=None))
    rows: list[tuple] = field(default_factory=list)

    def record(self, step: str, step_type: str, status: str, started_at: dt.datetime,
               seconds: float, rows: int | None) -> None:
        self.rows.append((self.run_id, step, step_type, status, started_at, float(seconds), rows,
                          self.target, self.run_started_at))

    def timed(self, step: str, step_type: str, action):
        """Run ``action`` (returning ``(status, rows)``), recording its result and time."""
        started = dt.datetime.now(dt.UTC).replace(tzinfo=None)
        t0 = time.monotonic()
        try:
            status, rows = action()
        except Exception:
            self.record(step, step_type, "error", started, time.monotonic() - t0, None)
            raise
        self.record(step, step_type, status, started, time.monotonic() - t0, rows)
        return status, rows

    def skip(self, step: str, step_type: str) -> None:
        self.record(step, step_type, "skipped", None, 0.0, None)

    def as_dataframe(self) -> DataFrame:
        return self.spark.createDataFrame(self.rows, HISTORY_SCHEMA)

    def flush(self, path: str) -> int:
        if not self.rows:
            return 0
        return append_history(self.as_dataframe(), path)
