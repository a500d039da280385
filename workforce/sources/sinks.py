"""Writing zone tables.

``write_table`` replaces or appends a Parquet table. A job must never
overwrite the table it is reading from: Spark clears the target before the
scan has run, which silently empties it, so such a write is refused.

``stage_delivery_once`` makes a daily delivery idempotent: it records which
deliveries were staged, so a retried or repeated run adds no rows, while a
new delivery with identical rows is still added. Each delivery is written to
its own folder of the staged table and recorded only after the write has
committed, so a failed run leaves no partial rows behind.
"""

from __future__ import annotations

import hashlib
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from workforce.sources.tables import read_existing


class SameTableError(ValueError):
    """The target of an overwrite is one of the job's sources."""


def qualified(spark: SparkSession, path: str) -> str:
    """The full form of a path, by which two spellings of it can be compared."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path.rstrip("/") or "/")
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    *,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> None:
    """Replace (``overwrite``) or add to (``append``) the table at ``path``."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported write mode {mode!r}")
    if mode == "overwrite":
        target = qualified(df.sparkSession, path)
        for source in df.inputFiles():
            source = qualified(df.sparkSession, unquote(source))
            if source == target or source.startswith(target + "/"):
                raise SameTableError(f"refusing to overwrite {path}: the job reads from it")
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


class VersionedTable:
    """A table that is replaced as a whole or not at all.

    Every replacement is written to a new folder under ``path``. Only when it
    is complete does the log beside it name it as the current one, so readers
    always find a whole table and a failed run leaves the last one in place.
    Earlier versions stay until their owner removes them. A plain Parquet
    folder at ``path`` is read as it is until it is replaced.
    """

    LOG = StructType([StructField("number", LongType()), StructField("folder", StringType())])

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.log = f"{self.path}/_versions"

    def _latest(self) -> tuple[int, str] | None:
        log = read_existing(self.spark, self.log, self.LOG)
        latest = log and log.orderBy(F.desc("number"), F.desc("folder")).first()
        return latest and (latest["number"], latest["folder"])

    def folder(self) -> str:
        latest = self._latest()
        return f"{self.path}/{latest[1]}" if latest else self.path

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.folder())

    def append(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.folder())

    def replace(self, rows: DataFrame) -> None:
        latest = self._latest()
        folder = f"version-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}")
        (self.spark.createDataFrame([((latest[0] if latest else 0) + 1, folder)], self.LOG)
         .coalesce(1).write.mode("append").parquet(self.log))


class DeliveryLog:
    """The record of staged deliveries, kept as a Parquet table beside the
    staged table: one row per delivery with the folder holding its rows.
    Lookups filter the log on the executors; it is never collected."""

    def __init__(self, spark: SparkSession, table_path: str):
        self.spark = spark
        self.path = f"{table_path.rstrip('/')}/_deliveries"

    def table(self) -> DataFrame | None:
        return read_existing(self.spark, self.path)

    def has(self, delivery: str) -> bool:
        log = self.table()
        return log is not None and log.where(F.col("delivery") == delivery).limit(1).count() > 0

    def record(self, delivery: str, folder: str) -> None:
        (self.spark.createDataFrame([(delivery, folder)], "delivery string, folder string")
         .withColumn("staged_at", F.current_timestamp())
         .write.mode("append").parquet(self.path))


def files_id(source: DataFrame) -> str | None:
    """A digest of the files that a DataFrame reads, by path, size and time of
    change; None if it reads none."""
    spark, found = source.sparkSession, []
    for name in sorted(source.inputFiles()):
        path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(name))
        status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
        found.append(f"{name} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(found).encode()).hexdigest()[:32] if found else None


def delivery_id(source: DataFrame, name: str | None = None) -> str:
    """A delivery's identity: the given name, else its files. A file replaced
    under the same name is another delivery."""
    found = name or files_id(source)
    if not found:
        raise ValueError("a delivery that isn't read from files needs a name")
    return found


def _folder_key(delivery: str) -> str:
    # A letter first, so the folder value is always read back as text.
    return "d" + hashlib.sha1(delivery.encode()).hexdigest()[:16]


def stage_delivery_once(
    spark: SparkSession,
    source: DataFrame,
    table_path: str,
    delivery: str | None = None,
) -> bool:
    """Append ``source`` to the staged table unless this delivery was staged
    before. Returns whether rows were added."""
    delivery = delivery_id(source, delivery)
    log = DeliveryLog(spark, table_path)
    if log.has(delivery):
        return False
    key = _folder_key(delivery)
    # Overwrite makes a rerun after a failure replace any partial output of
    # the failed attempt; the log entry is written only after the commit.
    source.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/delivery={key}")
    log.record(delivery, key)
    return True


def read_staged_deliveries(spark: SparkSession, table_path: str, schema) -> DataFrame:
    """The staged table built by :func:`stage_delivery_once`: the rows of every
    recorded delivery. Folders of failed, unrecorded attempts are ignored."""
    log = DeliveryLog(spark, table_path).table()
    if log is None:
        return spark.createDataFrame([], schema)
    root = table_path.rstrip("/")
    staged = spark.read.option("basePath", root).parquet(f"{root}/delivery=*")
    done = log.select(F.col("folder").alias("delivery"))
    return staged.join(done, "delivery", "left_semi").select(*schema.fieldNames())
