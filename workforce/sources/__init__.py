"""Readers and writers: Parquet tables, delimited files in any Hadoop file
system or object store, JDBC databases, and the staging sinks of the ETL."""
from workforce.sources.jdbc import read_jdbc, write_jdbc
from workforce.sources.sinks import (
    DeliveryLog,
    SameTableError,
    read_staged_deliveries,
    stage_delivery_once,
    write_table,
)
from workforce.sources.tables import read_table, table_path

__all__ = [
    "DeliveryLog",
    "SameTableError",
    "read_jdbc",
    "read_staged_deliveries",
    "read_table",
    "stage_delivery_once",
    "table_path",
    "write_jdbc",
    "write_table",
]
