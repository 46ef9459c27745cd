"""Land the meter feed as a clean table, and merge later batches into it.

A landed table is a Parquet dataset with two parts:

* ``kind=clean``: one row per reading id whose current value is good, with
  the parsed ``value`` and the original ``value_text`` (kept so that later
  merges can apply the same tie-breaks);
* ``kind=quarantine``: the current rows of ids whose value is bad;

both partitioned by local day and written in one pass.

A merge picks the current row per id again among the landed rows and a new
batch.  The rule is a maximum under a fixed order, so the result does not
depend on how the feed was cut into batches, and applying the same batch twice
changes nothing.  Only the days that the batch touches are written: a landed
table is a chain of steps, each with its own days, and a day is read from the
newest step that has it.  No file is ever changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterseries.functions.clock import local_day_number
from meterseries.operators.current import CURRENT_READINGS_SQL, current_readings_all
from meterseries.sources.tables import READINGS, scan_readings
from meterseries.workspace import checkpoint_root, new_location

RAW_COLUMNS = [f.name for f in READINGS.fields]

# Reference SQL (DuckDB dialect): the clean table equals the current good rows, whatever the batches.
CLEAN_FEED_SQL = "WITH " + CURRENT_READINGS_SQL + " SELECT * FROM cur_good"
CLEAN_COLUMNS = ["id", "entity_id", "value", "timestamp", "last_update"]


# Columns of the landed files; ``step``, ``kind`` and ``local_day`` are their folders.
LANDED_DDL = ("id long, entity_id string, value double, value_text string, timestamp long, last_update timestamp, "
              "timestamp_str string, step string, kind string, local_day date")
DAYS_DDL = "local_day date, step string"


def _local_day() -> Column:
    return F.date_from_unix_date(local_day_number("timestamp").cast("int")).alias("local_day")


def write_rows(current_all: DataFrame, table: str, step: int = 0) -> str:
    """Write current rows (from :func:`current_readings_all`) as a new step of the table; returns the step's name.

    Nobody reads them until :func:`add_step` is called.  A rebalance before
    the write lets adaptive execution split a large day over several tasks
    and merge small days, so files stay near the advisory size whatever the
    skew.
    """
    name = f"{step:06d}-{uuid.uuid4().hex[:8]}"
    d = current_all.select(
        "id", "entity_id", F.col("value_num").alias("value"), F.col("value").alias("value_text"),
        "timestamp", "last_update", "timestamp_str",
        F.when(F.col("good"), F.lit("clean")).otherwise(F.lit("quarantine")).alias("kind"), _local_day())
    (d.hint("rebalance", "kind", "local_day")
     .write.mode("errorifexists").partitionBy("kind", "local_day").parquet(f"{table}/rows/step={name}"))
    return name


def add_step(days: DataFrame, table: str, name: str) -> None:
    """Make a written step part of the table: from now on, ``days`` are read from it."""
    days.select("local_day", F.lit(name).alias("step")).write.mode("append").parquet(f"{table}/days")


def days_of(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(DAYS_DDL).parquet(f"{table}/days")


def landed(spark: SparkSession, table: str) -> DataFrame:
    """The landed rows, each day from the newest step that has it."""
    newest = days_of(spark, table).groupBy(F.col("local_day").alias("_day")).agg(F.max("step").alias("_step"))
    rows = spark.read.schema(LANDED_DDL).parquet(f"{table}/rows")
    return rows.join(newest, (rows["step"] == newest["_step"]) & rows["local_day"].eqNullSafe(newest["_day"]), "left_semi")


def read_clean(spark: SparkSession, table: str) -> DataFrame:
    """The clean rows: ``id, entity_id, value (double), timestamp, last_update``."""
    return landed(spark, table).where(F.col("kind") == "clean").select(*CLEAN_COLUMNS)


def raw_rows(rows: DataFrame) -> DataFrame:
    """Landed rows in the raw feed's shape (text values)."""
    return rows.select("id", "entity_id", F.col("value_text").alias("value"), "timestamp", "last_update", "timestamp_str")


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Current rows whose value is bad, in the raw feed's shape."""
    return raw_rows(landed(spark, table).where(F.col("kind") == "quarantine"))


def ingest(readings: DataFrame, table: str) -> DataFrame:
    """Land a feed: current row per id, good values clean, bad ones quarantined; returns the clean rows."""
    feed = readings.select(*RAW_COLUMNS)
    add_step(feed.select(_local_day()).distinct(), table, write_rows(current_readings_all(feed), table))
    return read_clean(readings.sparkSession, table)


def write_merged(spark: SparkSession, table: str, batch: DataFrame) -> tuple[str, DataFrame, DataFrame]:
    """Write the days that ``batch`` touches as a new step, without making it part of the table yet.

    Those are the days of the batch's rows, and the days that held an earlier
    row of the same ids.  They are as few as the calendar allows, so they
    become a filter on the day folders.  Returns the step's name, its days,
    and the rows that the table had for them.
    """
    checkpoint_root(spark)
    batch = batch.select(*RAW_COLUMNS)
    before = landed(spark, table)
    ids = batch.select(F.col("id").alias("_id"))
    replaced = before.join(ids, before["id"].eqNullSafe(ids["_id"]), "left_semi").select("local_day")
    days = batch.select(_local_day()).union(replaced).distinct().checkpoint()
    touched = [row.local_day for row in days.collect()]
    among = F.col("local_day").isin([day for day in touched if day is not None])
    old = before.where(among | F.col("local_day").isNull() if None in touched else among)
    last = days_of(spark, table).agg(F.max("step")).first()[0]
    name = write_rows(current_readings_all(raw_rows(old).unionByName(batch)), table, int(last.split("-")[0]) + 1 if last else 1)
    return name, days, old


def merge(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` by id into a landed table, writing only the days it touches; returns the clean rows."""
    name, days, _ = write_merged(spark, table, batch)
    add_step(days, table, name)
    return read_clean(spark, table)


def clean_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the whole readings table; return the clean table."""
    return ingest(scan_readings(spark, root), out or new_location(spark, "readings_ingest"))


# Default cutoff between the landed table and the new batch: 2025-04-01 00:00 UTC, in epoch ms.
MERGE_CUTOFF_MS = 1743465600000


def merged_feed(spark: SparkSession, root: str, cutoff_ms: int = MERGE_CUTOFF_MS,
                out: str | None = None) -> DataFrame:
    """Land rows stored before ``cutoff_ms`` (or never stamped), then merge the later rows in.

    The result equals landing the whole feed at once.
    """
    out = out or new_location(spark, "readings_merge")
    readings = scan_readings(spark, root)
    before = F.col("last_update").isNull() | (F.unix_millis("last_update") < F.lit(cutoff_ms))
    ingest(readings.where(before), out)
    return merge(spark, out, readings.where(~before))
