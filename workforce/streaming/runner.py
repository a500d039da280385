"""Starting and finishing streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "parquet",
                pattern: str | None = None, max_files_per_trigger: int | None = None,
                **options: str) -> DataFrame:
    """Files arriving in ``folder`` (optionally only names matching
    ``pattern``), read with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(folder)


def replace_result(path: str):
    """A foreachBatch writer that replaces a result table with each trigger's
    complete output: replaying a trigger after a failure writes the same table."""
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def start(df: DataFrame, checkpoint: str, *, path: str | None = None, mode: str = "append",
          fmt: str = "parquet", foreach_batch=None, available_now: bool = True,
          processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt).option("path", path)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def finish(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to process their input and stop."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
