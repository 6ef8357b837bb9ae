"""Key checks and load accounting: uniqueness, NULLs, counts, batch profiles, audits.

Every check is one aggregation that Spark pre-aggregates map-side; only the one-row
results reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.functions.dates import cutoff_text
from emberline.functions.parsing import DEFAULT_FORMATS, quote, typed_sql


class KeyViolation(ValueError):
    """A table breaks its declared key: duplicate or NULL key values, or NULL in a
    column declared NOT NULL."""


def check_unique(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """Each non-NULL value of ``column`` that occurs more than once, with its count.
    An empty result means the test passes."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def check_not_null(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """The rows where ``column`` is NULL (with ``keep`` columns); empty means it passes."""
    return df.where(F.col(column).isNull()).select(*keep, column)


def filled_columns(columns: Sequence[str]) -> Column:
    """The names of those of ``columns`` that aren't NULL in a row, sorted by code point."""
    # Joining constant arrays is compiled code; dropping NULLs from one array of names would be interpreted for every cell.
    names = ", ".join(f"IF({quote(c)} IS NULL, CAST(array() AS ARRAY<STRING>), array('{c}'))" for c in sorted(columns))
    return F.expr(f"concat({names})").alias("filled_columns")


def key_violations(df: DataFrame, key: str, not_null: Sequence[str] = ()) -> dict[str, int]:
    """Count duplicate keys, NULL keys and NULLs in ``not_null`` columns in one pass."""
    per_key = (df.groupBy(key)
               .agg(F.count(F.lit(1)).alias("__n"),
                    *[F.count_if(F.col(c).isNull()).alias(f"__null_{c}") for c in not_null]))
    row = per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("__n") > 1), F.col("__n") - 1)),
                   F.lit(0)).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("__n"))), F.lit(0)).alias("null_keys"),
        *[F.coalesce(F.sum(f"__null_{c}"), F.lit(0)).alias(f"null_{c}") for c in not_null],
    ).first()
    return {k: int(v) for k, v in row.asDict().items()}


def enforce_primary_key(df: DataFrame, key: str, not_null: Sequence[str] = ()) -> None:
    """Raise :class:`KeyViolation` unless ``key`` is unique and non-NULL (and the
    ``not_null`` columns hold no NULL). Run it before publishing: Parquet tables do not
    enforce keys themselves."""
    found = key_violations(df, key, not_null)
    bad = {k: v for k, v in found.items() if v}
    if bad:
        raise KeyViolation(f"key {key!r} violated: {bad}")


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """The number of rows, whatever their NULLs, as a one-row DataFrame."""
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_incidents(batch: DataFrame, column: str = "incident_number") -> Column:
    """Exact distinct non-NULL values of ``column`` (as an aggregate expression)."""
    return F.count_distinct(F.col(column))


def batch_profile(batch: DataFrame, keys_col: str = "__keys", key: str = "id") -> DataFrame:
    """Profile a change batch: records, keys present, whether the key is present and how
    many records lack it (NULL when no record has the key at all).

    ``batch`` carries each record's keys in ``keys_col`` and the key's value in ``key``.
    The distinct keys are bounded by the schema width, so the set fits in one row.
    """
    keys = (batch.select(F.explode(F.col(keys_col)).alias("__k"))
            .groupBy("__k").agg(F.lit(1).alias("__one")))
    key_stats = keys.agg(F.count(F.lit(1)).alias("n_columns"),
                         F.max(F.col("__k") == F.lit(key)).alias("id_present"))
    rows = batch.agg(F.count(F.lit(1)).alias("records"),
                     F.count_if(F.col(key).isNull()).alias("missing"))
    # Two one-row aggregates merged by a union and a final aggregate (no join needed).
    both = rows.unionByName(key_stats, allowMissingColumns=True).agg(
        F.max("records").alias("records"), F.max("missing").alias("missing"),
        F.max("n_columns").alias("n_columns"), F.max("id_present").alias("id_present"))
    present = F.coalesce(F.col("id_present"), F.lit(False))
    return both.select(
        F.col("records").cast("long").alias("records"),
        F.coalesce(F.col("n_columns"), F.lit(0)).cast("long").alias("n_columns"),
        present.alias("id_present"),
        F.when(present, F.col("missing").cast("long")).alias("missing_ids"),
    )


def pages_read(total: Column, page_size: int = 1000) -> Column:
    """Pages a limit/offset reader fetches for ``total`` records, counting the final short
    or empty page: ``floor(total / page_size) + 1``."""
    return (F.floor(total / F.lit(page_size)) + 1).cast("long")


def extract_summary(batch: DataFrame, cutoff: Column, page_size: int = 1000,
                    number_col: str = "incident_number") -> DataFrame:
    """Records fetched, distinct incident numbers, the cutoff text and pages read."""
    return batch.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct(F.col(number_col)).alias("unique_incidents"),
    ).select(
        F.col("total_records").cast("long"),
        F.col("unique_incidents").cast("long"),
        cutoff_text(cutoff).alias("extract_date"),
        pages_read(F.col("total_records"), page_size).alias("batch_count"),
    )


AUDIT_SCHEMA = T.StructType([
    T.StructField(n, T.LongType(), False) for n in (
        "records_processed", "pre_count", "post_count", "net_change",
        "inserted", "updated", "keys_updated")
])


def audit_row(records_processed: int, pre_count: int, post_count: int,
              keys_updated: int) -> dict[str, int]:
    """The load audit. ``inserted`` is the net change and ``updated`` what remains of the
    processed records, so repeated ids count as updates; ``keys_updated`` is exact."""
    net = post_count - pre_count
    return {
        "records_processed": records_processed, "pre_count": pre_count,
        "post_count": post_count, "net_change": net, "inserted": net,
        "updated": records_processed - net, "keys_updated": keys_updated,
    }


def upsert_audit(target: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """The audit an upsert of ``batch`` into ``target`` reports, computed without writing.

    A key-only full outer join of the target's keys with the batch's distinct keys gives,
    in one aggregation, the rows before and after and the batch keys already present.
    ``inserted`` is the net change and ``updated`` the processed records minus it, so a
    repeated id counts as an update; ``keys_updated`` is exact.
    """
    processed = batch.agg(F.count(F.lit(1)).alias("records_processed"))
    keys = (target.select(F.col(key).alias("__k"), F.lit(True).alias("__t"))
            .join(batch.where(F.col(key).isNotNull()).select(F.col(key).alias("__k"))
                  .distinct().withColumn("__b", F.lit(True)), "__k", "full_outer"))
    counts = keys.agg(
        F.count_if(F.col("__t").isNotNull()).alias("pre_count"),
        F.count(F.lit(1)).alias("post_count"),
        F.count_if(F.col("__t").isNotNull() & F.col("__b").isNotNull()).alias("keys_updated"))
    both = processed.unionByName(counts, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ("records_processed", "pre_count", "post_count", "keys_updated")])
    net = F.col("post_count") - F.col("pre_count")
    return both.select(
        F.col("records_processed").cast("long"), F.col("pre_count").cast("long"),
        F.col("post_count").cast("long"), net.cast("long").alias("net_change"),
        net.cast("long").alias("inserted"), (F.col("records_processed") - net).cast("long").alias("updated"),
        F.col("keys_updated").cast("long"))


def cast_failure_report(text: DataFrame, types: dict[str, T.DataType],
                        formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Per typed column: cells present before typing and, of those, cells NULL after.

    ``text`` holds the columns as text with null tokens already read as NULL. Typing is a
    projection of the same rows, so both counts come from one scan and one aggregation;
    the per-column results are then unpivoted into one row per column.
    """
    have = set(text.columns)
    cols = [c for c, t in types.items() if not isinstance(t, T.StringType) and c in have]
    aggs = []
    for n, c in enumerate(cols):
        q = quote(c)
        aggs.append(F.expr(f"count({q})").alias(f"p{n}"))
        aggs.append(F.expr(f"count_if({q} IS NOT NULL AND {typed_sql(q, types[c], formats)} IS NULL)")
                    .alias(f"f{n}"))
    rows = ", ".join(
        f"named_struct('column_name', '{c}', 'declared_type', '{types[c].simpleString()}', "
        f"'present', CAST(p{n} AS BIGINT), 'failed', CAST(f{n} AS BIGINT))"
        for n, c in enumerate(cols))
    return text.agg(*aggs).selectExpr(f"inline(array({rows}))")
