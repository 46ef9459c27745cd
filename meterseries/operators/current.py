"""Resolve re-delivered and corrected rows to one *current* row per key.

The feed re-sends rows (exact repeats) and corrections (same id, another
value, later ``last_update``).  The current row of a key is the one with the
latest ``last_update`` (NULL counts earliest), with fixed tie-breaks so the
choice never depends on arrival order.

The selection is ``row_number() = 1`` over a window partitioned by the key.
Spark plans it with a partial ``WindowGroupLimit`` before the shuffle, so
each task keeps only its best row per key and repeats never cross the
network.  Keys (reading ids, entity-days) are near-unique, so no key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterseries.functions.values import is_good, parse_value

def reading_order() -> tuple[Column, ...]:
    """Tie-breaks for readings: latest last_update, then largest value text, timestamp, entity_id."""
    return (F.col("last_update").desc_nulls_last(), F.col("value").desc_nulls_last(),
            F.col("timestamp").desc_nulls_last(), F.col("entity_id").desc_nulls_last())


def day_order() -> tuple[Column, ...]:
    """Tie-breaks for daily rows: latest last_update, then largest id."""
    return F.col("last_update").desc_nulls_last(), F.col("id").desc_nulls_last()


def latest_per_key(df: DataFrame, keys: list[str], order: tuple[Column, ...]) -> DataFrame:
    """Keep one row per ``keys``: the first under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_readings_all(readings: DataFrame) -> DataFrame:
    """One current row per reading id, good or bad, with ``good`` and parsed ``value_num``."""
    cur = latest_per_key(readings, ["id"], reading_order())
    return cur.withColumn("good", is_good("value")).withColumn("value_num", parse_value("value"))


def current_readings(readings: DataFrame) -> DataFrame:
    """Current readings with a good value: ``id, entity_id, value (double), timestamp, last_update``.

    Ids whose current row is bad are dropped (they belong in quarantine).
    """
    cur = current_readings_all(readings).where("good")
    return cur.select("id", "entity_id", F.col("value_num").alias("value"), "timestamp", "last_update")


def current_day_values_all(day_values: DataFrame) -> DataFrame:
    """One current row per (entity_id, timestamp), good or bad, with ``good`` and ``value_num``."""
    cur = latest_per_key(day_values, ["entity_id", "timestamp"], day_order())
    return cur.withColumn("good", is_good("value")).withColumn("value_num", parse_value("value"))


def current_day_values(day_values: DataFrame) -> DataFrame:
    """Current daily rows with a good value: ``entity_id, timestamp, id, value (double), last_update``."""
    cur = current_day_values_all(day_values).where("good")
    return cur.select("entity_id", "timestamp", "id", F.col("value_num").alias("value"), "last_update")


# Reference SQL (DuckDB dialect) for the same rules, used to check the DataFrame plans.
GOOD_SQL = r"regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')"

# Current readings with a good value, as CTE ``cur_good(id, entity_id, value, timestamp, last_update)``.
CURRENT_READINGS_SQL = r"""
cur_all AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_update DESC NULLS LAST,
             value DESC NULLS LAST, "timestamp" DESC NULLS LAST, entity_id DESC NULLS LAST) AS rn
    FROM readings) WHERE rn = 1
), cur_good AS (
  SELECT id, entity_id, CAST(trim(value) AS DOUBLE) AS value, "timestamp", last_update
  FROM cur_all WHERE """ + GOOD_SQL + r"""
)"""

# Current daily rows, all and good only, as CTEs ``day_all`` (with ``value_num``) and ``day_good``.
CURRENT_DAY_VALUES_SQL = r"""
day_all AS (
  SELECT *, CASE WHEN """ + GOOD_SQL + r""" THEN CAST(trim(value) AS DOUBLE) END AS value_num FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id, "timestamp"
             ORDER BY last_update DESC NULLS LAST, id DESC NULLS LAST) AS rn
    FROM day_values) WHERE rn = 1
), day_good AS (
  SELECT entity_id, "timestamp", id, value_num AS value, last_update FROM day_all WHERE value_num IS NOT NULL
)"""
