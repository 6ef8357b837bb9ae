"""Named source tables and a relational warehouse connection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def source_table_scan(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a source table: ``source`` is a catalog database (``database.table``) or a
    folder of landed tables (``<folder>/<table>.parquet``)."""
    if "/" in source or ":" in source:
        return spark.read.parquet(f"{source.rstrip('/')}/{table}.parquet")
    return spark.table(f"`{source}`.`{table}`")


def jdbc_table_io(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                  partition_column: str | None = None, lower_bound: int | None = None,
                  upper_bound: int | None = None, num_partitions: int = 8,
                  batch_size: int = 1000) -> DataFrame:
    """Replace a warehouse table with ``df`` over JDBC and read it back.

    The write batches ``batch_size`` rows per statement from every task. The read is split
    into ``num_partitions`` ranges of ``partition_column`` when it is given, so the
    warehouse is read in parallel rather than through one connection.
    """
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode="overwrite", properties=props)
    reader = df.sparkSession.read
    if partition_column is None:
        return reader.jdbc(url, table, properties=props)
    return reader.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                       upperBound=upper_bound, numPartitions=num_partitions, properties=props)
