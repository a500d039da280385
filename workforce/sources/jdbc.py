"""JDBC databases: the staging, cleaned and warehouse zones of a deployment
that keeps them in a relational database.

Connection details are always the caller's; nothing is hard-coded. Reads are
split into parallel range scans when a numeric partition column is named,
instead of one task pulling a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
    push_down_predicate: bool = True,
) -> DataFrame:
    """Read a whole table. With ``partition_column`` and bounds, the scan is
    split into ``num_partitions`` range queries; rows outside the bounds or
    with a NULL key are still read (by the first and last ranges)."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size))
              .option("pushDownPredicate", str(push_down_predicate).lower()))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned JDBC read needs bounds and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str,
    properties: dict[str, str] | None = None,
    *,
    batch_size: int = 10_000,
    num_connections: int | None = None,
) -> None:
    """Write rows to a table: ``overwrite`` replaces schema and rows, ``append``
    adds rows, creating the table when needed. ``num_connections`` caps the
    writers so a large cluster does not exhaust the database's connections."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported JDBC write mode {mode!r}")
    if num_connections:
        df = df.coalesce(num_connections)
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table) \
        .option("batchsize", str(batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
