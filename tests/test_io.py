"""Delimited files, table sinks, idempotent deliveries and JDBC."""

from __future__ import annotations

import os
import threading

import pytest
from pyspark.sql.types import StructType
from workforce.sources.sinks import SameTableError, read_staged_deliveries, stage_delivery_once, write_table


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_overwrite_of_a_source_is_refused(spark, scratch):
    target = f"{scratch}/t"
    spark.range(5).write.parquet(target)
    with pytest.raises(SameTableError):
        write_table(spark.read.parquet(target).where("id > 1"), target, "overwrite")
    assert spark.read.parquet(target).count() == 5


def test_new_rows_under_an_old_file_name_are_staged(spark, scratch):
    table, file = f"{scratch}/staged", f"{scratch}/daily.csv"
    for text, total in (("a\n1\n", 1), ("a\n1\n", 1), ("a\n1\n2\n", 3)):
        if not os.path.exists(file) or open(file).read() != text:
            _write(file, text)
        day = spark.read.option("header", "true").csv(file)
        stage_delivery_once(spark, day, table)
        assert read_staged_deliveries(spark, table, day.schema).count() == total
    with pytest.raises(ValueError):
        stage_delivery_once(spark, spark.createDataFrame([("1",)], "a string"), table)


def test_repeated_delivery_adds_nothing(spark, scratch):
    delivery = spark.createDataFrame([(1, 2.0), (1, 2.0), (2, float("nan"))], "a int, b double")
    table = f"{scratch}/staged"
    assert stage_delivery_once(spark, delivery, table, "day-1")
    assert not stage_delivery_once(spark, delivery, table, "day-1")
    staged = read_staged_deliveries(spark, table, delivery.schema)
    assert staged.count() == 3
    assert stage_delivery_once(spark, delivery, table, "day-2")
    assert read_staged_deliveries(spark, table, delivery.schema).count() == 6


def test_jdbc_partitioned_read_keeps_out_of_range_and_null_keys(spark):
    try:
        spark._jvm.java.lang.Class.forName("org.apache.derby.jdbc.EmbeddedDriver")
    except Exception:
        pytest.skip("no embedded JDBC driver on the class path")
    from workforce.sources.jdbc import read_jdbc, write_jdbc
    url = "jdbc:derby:memory:wfparts;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = [(i, float(i)) for i in range(-5, 120)] + [(None, 1.0)]
    write_jdbc(spark.createDataFrame(rows, "k int, v double"), url, "PARTS", "overwrite", props)
    df = read_jdbc(spark, url, "PARTS", props, partition_column="k", lower_bound=0, upper_bound=100,
                   num_partitions=4)
    assert df.rdd.getNumPartitions() == 4
    assert df.count() == len(rows)
    assert df.where("k IS NULL").count() == 1
