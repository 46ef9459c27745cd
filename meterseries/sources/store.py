"""The result store: stored series, one table per name, shaped like ``saved_series``.

A store is a Parquet dataset ``(table_name, pos, value)`` with the value as
JVM-style text.  Tables are spread over a fixed number of folders by a hash of
their name and lie together in the files, so listing the store does not slow
down with the number of results, and reading one skips the others.  Many results are stored in one distributed write, and a stored result can
be read back as an operand of later steps.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterseries.functions.values import format_value
from meterseries.workspace import new_location

STORE_DBNAME = "result_store"
STORE_FOLDERS = 64


def new_table_name(prefix: str = "") -> str:
    """A fresh, UUID-style result table name."""
    return f"{prefix}{uuid.uuid4()}"


def store_series(series: DataFrame, store_root: str, table_column: str = "table_name") -> None:
    """Append series ``table_name, pos, value`` to the store.

    Double values are stored as the JVM's own cast prints them (text that
    reads back as the same double); text is stored as is.
    """
    value = F.col("value")
    if not isinstance(series.schema["value"].dataType, T.StringType):
        value = format_value("value", exact=False)
    (series.select(F.col(table_column).alias("table_name"), F.col("pos").cast("long"), value.alias("value"))
     .withColumn("folder", F.pmod(F.xxhash64("table_name"), F.lit(STORE_FOLDERS)))
     .hint("rebalance", "folder").sortWithinPartitions("folder", "table_name", "pos")
     .write.mode("append").partitionBy("folder").parquet(store_root))


def read_store(spark: SparkSession, store_root: str) -> DataFrame:
    """All stored series: ``table_name, pos, value``."""
    return spark.read.schema("pos long, value string, table_name string").parquet(store_root) \
        .select("table_name", "pos", "value")


def materialize(series: DataFrame, store_root: str, table_name: str | None = None) -> DataFrame:
    """Store one series ``pos, value`` as its own new table; return its one-row descriptor.

    The descriptor is ``table_name, dbname, total, max_pos``, computed from
    what was written, so later steps can use the stored table as an operand.
    """
    name = table_name or new_table_name()
    store_series(series.select(F.lit(name).alias("table_name"), "pos", "value"), store_root)
    stored = read_store(series.sparkSession, store_root).where(F.col("table_name") == name)
    return stored.agg(F.count(F.lit(1)).alias("total"), F.max("pos").alias("max_pos")).select(
        F.lit(name).alias("table_name"), F.lit(STORE_DBNAME).alias("dbname"), "total", "max_pos")


def write_version(df: DataFrame, table: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version folder of the table at ``table``; returns the folder.

    Versions are named by write time, so the newest sorts last.  Nothing
    already under ``table`` is touched.
    """
    path = f"{table}/version={time.time_ns():020d}{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def _versions(spark: SparkSession, table: str, fmt: str) -> DataFrame | None:
    try:
        return spark.read.format(fmt).load(table).select("version").distinct()
    except AnalysisException:
        return None


def read_latest_version(spark: SparkSession, table: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The newest version of a versioned table (see :func:`write_version`)."""
    versions = _versions(spark, table, fmt)
    newest = versions.agg(F.max("version")).first()[0] if versions is not None else None
    if newest is None:
        raise FileNotFoundError(f"no version of {table}")
    return spark.read.schema(schema).format(fmt).load(f"{table}/version={newest}")


def sink_table(df: DataFrame, table: str, mode: str = "errorifexists", fmt: str = "parquet") -> DataFrame:
    """Write a result to a catalog table and read back what was written.

    ``table`` is a name such as ``results.plant_sum``.  By default the write
    fails if the table already exists.  ``mode="overwrite"`` replaces it: the
    rows go to a new folder, and once they are complete the table points
    there, so readers see the old rows or the new ones and never a mixture.
    The old folder stays, for queries that still read it.
    """
    if mode not in ("errorifexists", "overwrite"):
        raise ValueError(f"mode must be 'errorifexists' or 'overwrite', not {mode!r}")
    spark = df.sparkSession
    exists = spark.catalog.tableExists(table)
    if exists and mode == "errorifexists":
        raise FileExistsError(f"table {table} already exists")
    if exists and [(f.name, f.dataType) for f in spark.table(table).schema] != [(f.name, f.dataType) for f in df.schema]:
        raise ValueError(f"table {table} has other columns")
    path = new_location(spark, "tables")
    df.write.format(fmt).save(path)
    if exists:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path, fmt, df.schema)
    return spark.table(table)
