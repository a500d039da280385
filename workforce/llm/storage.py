"""Intermediate tables in the folder that a session shares with its executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from workforce.session import fresh_folder


def written(table: DataFrame) -> DataFrame:
    """Write a table under the session's shared folder and read it back: what
    follows starts from files, whatever executors are lost meanwhile."""
    path = fresh_folder(table.sparkSession, "table")
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def possibly_among(table: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows of ``table`` whose ``key`` is among those of ``wanted``, and a
    few more: what a join with few of the rows can do without isn't shuffled.

    Each key sets one of 2 ** 26 bits, so the bitmap that is sent to all tasks
    has 8 MB at most. The more keys are wanted, the more other rows stay."""
    place = F.pmod(F.xxhash64(key), F.lit(1 << 26)) + 1
    bucket, position = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bits = wanted.groupBy(bucket.alias("__bucket")).agg(F.bitmap_construct_agg(position).alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", F.shiftright(position, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.call_function("bit_get", byte, (position % 8).cast("int")) == 1
    return table.join(F.broadcast(bits), bucket == F.col("__bucket")).where(held).select(*table.columns)
