"""Publishing tables: snapshots, named full-refresh tables, views and the clustered layout.

Published data lives in shared storage. A table that is rebuilt from itself (the fact
table after an upsert) is published as numbered snapshots. A snapshot is a small manifest
naming, per partition key (the fact table uses the incident year), the directory holding
that partition's rows. An upsert writes new directories only for the partitions its batch
touches and carries the others over by reference, so a daily load rewrites the recent
years, not the table. The manifest is created last, in one step: readers see the previous
snapshot or the new one, and a failed write publishes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAPSHOTS = "_snapshots"
PARTS = "parts"
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's tables under the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``), which every executor can reach."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return f"{base.rstrip('/')}/emberline/{name}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows once to shared storage and read them back.

    What is built on the result starts from these files, so it neither recomputes the rows nor
    loses them with an executor.
    """
    spark = rows.sparkSession
    folder = shared_folder(spark, name)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Give session settings other values for a while."""
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Run queries over wide tables in code that the JVM compiles.

    Spark puts the work on all columns of a row into one method. The JVM never compiles a method of more than
    8,000 bytes, which some ten typed columns exceed, and interprets it for every row. With this
    limit Spark splits such work by column instead. The session's own setting comes back afterwards.
    """
    with settings(spark, {METHOD_LIMIT: "8000"}):
        yield


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _read_text(spark: SparkSession, path: str) -> str:
    fs, hpath, jvm = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file in one step: it is written under another name and renamed, so no
    reader sees half of it. Fails if it exists, so two writers cannot both commit the same
    snapshot number."""
    fs, hpath, jvm = _fs(spark, path)
    draft = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.draft")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    gateway = spark.sparkContext._gateway
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        hpath.toUri() if hpath.toUri().getScheme() else fs.getUri(), fs.getConf())
    context.rename(draft, hpath, gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``."""
    fs, hpath, _ = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def committed_snapshots(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the committed snapshots of the table at ``root``, ascending."""
    fs, hdir, _ = _fs(spark, f"{root.rstrip('/')}/{SNAPSHOTS}")
    if not fs.exists(hdir):
        return []
    return sorted(int(st.getPath().getName()[:-len(".json")]) for st in fs.listStatus(hdir)
                  if st.getPath().getName().endswith(".json"))


def snapshot_manifest(spark: SparkSession, root: str, number: int | None = None) -> dict:
    """The manifest of a snapshot (the newest by default): its schema, per partition key
    the directory that holds that partition's rows, and ``replaced``: the partition keys
    this snapshot rewrote relative to the previous one (None after a full refresh)."""
    numbers = committed_snapshots(spark, root)
    if not numbers:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    number = numbers[-1] if number is None else number
    return json.loads(_read_text(spark, f"{root.rstrip('/')}/{SNAPSHOTS}/{number:06d}.json"))


def latest_snapshot(spark: SparkSession, root: str, parts: Iterable[str] | None = None) -> DataFrame:
    """Read the newest committed snapshot of a table, or only the named partitions of it.

    Naming partitions prunes whole directories before any file is opened.
    """
    manifest = snapshot_manifest(spark, root)
    schema = T.StructType.fromJson(manifest["schema"])
    wanted = None if parts is None else set(parts)
    dirs = [f"{root.rstrip('/')}/{d}" for k, d in sorted(manifest["parts"].items())
            if wanted is None or k in wanted]
    if not dirs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*dirs)


def publish_snapshot(df: DataFrame, root: str, partition: Column,
                     replace: Iterable[str] | None = None,
                     options: dict[str, str] | None = None,
                     cluster_by: Sequence[str] = (),
                     properties: dict | None = None, unchanged: DataFrame | None = None) -> int:
    """Publish ``df`` as the next snapshot of the table at ``root``; returns its number.

    Rows are written grouped by the ``partition`` expression, one new directory per
    partition key. With ``replace`` = None the snapshot is ``df`` alone (a full refresh);
    otherwise ``df`` holds the complete new rows of the ``replace`` partition keys and every
    other partition is carried over from the previous snapshot unchanged, without being
    read or copied. The snapshot becomes visible when its manifest (one small file) is
    created, so readers see the previous snapshot or the new one, never a mix, and a
    failed write publishes nothing. ``df`` may read the current snapshot.

    ``properties`` are stored in the manifest (a full refresh sets them; later snapshots
    carry them over unless given). Rows are gathered by partition, and a large partition is
    split over several tasks, so each task writes few directories and every row is computed
    once. ``cluster_by`` sorts each task's rows, which orders the files for min/max skipping.
    ``unchanged`` are more rows for the snapshot, read from the previous one; they lie together by
    partition and in order already, and are written as they come, neither gathered nor sorted again.
    """
    spark = df.sparkSession
    root = root.rstrip("/")
    numbers = committed_snapshots(spark, root)
    previous = snapshot_manifest(spark, root) if numbers else {"parts": {}}
    token = uuid.uuid4().hex
    out = df.withColumn("__part", partition.cast("string"))
    out = out.hint("rebalance", "__part").sortWithinPartitions("__part", *cluster_by)
    chosen = {}
    if unchanged is not None:
        out = out.unionByName(unchanged.withColumn("__part", partition.cast("string")))
        # Spark would sort all rows by partition, unless a task may keep the files of several partitions open.
        chosen[OPEN_FILES] = "32"
    with compiled_methods(spark), settings(spark, chosen):
        (out.write.mode("error").options(**(options or {}))
         .partitionBy("__part").parquet(f"{root}/{PARTS}/{token}"))
    fs, hdir, _ = _fs(spark, f"{root}/{PARTS}/{token}")
    written = {}
    for st in fs.listStatus(hdir):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("__part="):
            written[unquote(name[len("__part="):])] = f"{PARTS}/{token}/{name}"
    dropped = None if replace is None else set(replace)
    kept = {} if dropped is None else {k: d for k, d in previous["parts"].items() if k not in dropped}
    carried = previous.get("properties", {}) if dropped is not None else {}
    manifest = {"schema": json.loads(df.schema.json()), "parts": {**kept, **written},
                "replaced": None if dropped is None else sorted(dropped | set(written)),
                "properties": {**carried, **(properties or {})}}
    number = (numbers[-1] + 1) if numbers else 1
    _create_text(spark, f"{root}/{SNAPSHOTS}/{number:06d}.json", json.dumps(manifest, sort_keys=True))
    return number


def replace_table(df: DataFrame, root: str, partition: Column | None = None,
                  options: dict[str, str] | None = None, cluster_by: Sequence[str] = (),
                  properties: dict | None = None) -> int:
    """Full refresh: publish ``df`` as the next snapshot, replacing every partition."""
    return publish_snapshot(df, root, F.lit(None) if partition is None else partition,
                            None, options, cluster_by, properties)


def create_table(spark: SparkSession, name: str, schema: T.StructType, path: str,
                 database: str | None = None, database_location: str | None = None) -> None:
    """Idempotently create the namespace and an empty typed Parquet table at ``path``.

    ``database_location`` places a new namespace in shared storage rather than the
    session's default warehouse folder."""
    if database:
        where = f" LOCATION '{database_location}'" if database_location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
        name = f"`{database}`.`{name}`"
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a view (the staging layer); returns the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_table(df: DataFrame, name: str, path: str, order_by: Sequence[Column] = ()) -> DataFrame:
    """Rebuild a model in full as a named table at ``path``, replacing the previous one
    whole, and return the table as stored. ``order_by`` stores the rows in that order.

    Each version has a folder of its own under ``path``, and the name moves to it once it is
    complete, so a failed write leaves the previous version in place."""
    spark = df.sparkSession
    version = f"{path.rstrip('/')}/{uuid.uuid4().hex}"
    (df.orderBy(*order_by) if order_by else df).write.parquet(version)
    if spark.catalog.tableExists(name) and spark.table(name).schema == spark.read.parquet(version).schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=version, source="parquet")
    return spark.table(name)


def clustered_layout(df: DataFrame, path: str, date_col: str, lookup_col: str,
                     year_col: str = "incident_year") -> str:
    """Write a lookup-friendly layout: one directory per year of ``date_col``, rows sorted
    by the date inside each file, and a Parquet bloom filter on ``lookup_col``.

    Date-range filters then prune whole years and row groups, and an equality lookup on
    ``lookup_col`` skips row groups whose bloom filter rules the value out. A large year is
    written by several tasks.
    """
    laid = df.withColumn(year_col, F.year(F.col(date_col)))
    (laid.hint("rebalance", year_col).sortWithinPartitions(year_col, date_col)
     .write.mode("error")
     .option(f"parquet.bloom.filter.enabled#{lookup_col}", "true")
     .option("parquet.bloom.filter.adaptive.enabled", "true")
     .option("parquet.bloom.filter.candidates.number", "8")
     .partitionBy(year_col).parquet(path))
    return path


def indexed_lookup(df: DataFrame, number: str | None = None, start=None, end=None,
                   number_col: str = "incident_number", date_col: str = "incident_date",
                   year_col: str = "incident_year") -> DataFrame:
    """Look up rows by incident number and/or a date range over :func:`clustered_layout`.

    The date range also becomes a predicate on the year directory, so whole years are
    pruned before any file is opened. ``start`` and ``end`` are inclusive dates.
    """
    out = df
    if number is not None:
        out = out.where(F.col(number_col) == F.lit(number))
    if start is not None:
        s = F.lit(str(start)).cast("date")
        out = out.where((F.col(date_col) >= s.cast("timestamp_ntz")) &
                        (F.col(year_col) >= F.year(s)))
    if end is not None:
        e = F.lit(str(end)).cast("date")
        out = out.where((F.col(date_col) < F.date_add(e, 1).cast("timestamp_ntz")) &
                        (F.col(year_col) <= F.year(e)))
    return out


def append_new(df: DataFrame, path: str, key: Sequence[str]) -> int:
    """Append the rows of ``df`` whose ``key`` is not yet in the table at ``path``.

    Appending the same rows twice adds nothing. Returns the number of rows appended.
    """
    spark = df.sparkSession
    fs, hpath, _ = _fs(spark, path)
    fresh = df
    if fs.exists(hpath):
        existing = spark.read.schema(df.schema).parquet(path).select(*key)
        fresh = df.join(existing, list(key), "left_anti")
    fresh = fresh.checkpoint()
    n = fresh.count()
    if n:
        fresh.write.mode("append").parquet(path)
    return n
