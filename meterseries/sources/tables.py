"""Declared schemas of the metering tables and their readers.

Every table is read with an explicit schema, never by inference, so a
changed file layout fails loudly instead of silently retyping a column.
Parquet scans keep predicate pushdown and column pruning: callers filter and
select on the returned DataFrame and Catalyst pushes both into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("last_update", T.TimestampType()),
    T.StructField("timestamp_str", T.StringType()),
])

DAY_VALUES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("last_update", T.TimestampType()),
])

ROOMS = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("room_id", "room_name", "floor_id", "floor_name",
                 "build_id", "build_name", "project_id", "project_name")
])

FLOW_DOCS = T.StructType([
    T.StructField("context_id", T.StringType()),
    T.StructField("lock", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("doc", T.StringType()),
])

NODE_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("context_id", T.StringType()),
    T.StructField("node_id", T.StringType()),
    T.StructField("node_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("start_at", T.StringType()),
    T.StructField("end_at", T.StringType()),
    T.StructField("reported_at", T.TimestampType()),
])

SAVED_SERIES = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "readings": READINGS,
    "day_values": DAY_VALUES,
    "rooms": ROOMS,
    "flow_docs": FLOW_DOCS,
    "node_runs": NODE_RUNS,
    "saved_series": SAVED_SERIES,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a warehouse folder: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one metering table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def scan_readings(spark: SparkSession, root: str) -> DataFrame:
    """The raw meter feed, every column unchanged."""
    return read_table(spark, root, "readings")


def read_day_values(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "day_values")


def read_rooms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rooms")


def read_flow_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flow_docs")


def read_node_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "node_runs")


def read_saved_series(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "saved_series")
