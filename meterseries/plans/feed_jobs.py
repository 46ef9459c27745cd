"""Jobs over the raw meter feed: rollups, coverage, quality and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterseries.functions.clock import local_month
from meterseries.operators import quality, rollups, stats
from meterseries.operators.asof import join_latest
from meterseries.operators.current import (CURRENT_DAY_VALUES_SQL, CURRENT_READINGS_SQL, GOOD_SQL,
                                          current_day_values_all, current_readings)
from meterseries.sources.tables import read_day_values, read_rooms, read_saved_series, scan_readings
from meterseries.workspace import new_location


# Reference SQL (DuckDB dialect) for the jobs below, used to check the DataFrame plans.
_WITH_CURRENT = "WITH " + CURRENT_READINGS_SQL
_LOCAL_DAY = '("timestamp" - ("timestamp" + 28800000) % 86400000)'

DAILY_FROM_FEED_SQL = _WITH_CURRENT + f"""
SELECT min(id) AS id, entity_id, {_LOCAL_DAY} AS "timestamp", sum(value) AS value, count(*) AS n_readings
FROM cur_good GROUP BY entity_id, {_LOCAL_DAY}"""

HOURLY_ENERGY_SQL = _WITH_CURRENT + """
SELECT entity_id, "timestamp" // 3600000 * 3600000 AS hour_start, sum(value) AS value, count(*) AS n,
       min(value) AS min_value, max(value) AS max_value
FROM cur_good GROUP BY ALL"""

MONTHLY_ENERGY_SQL = _WITH_CURRENT + """
SELECT entity_id, strftime(epoch_ms("timestamp" + 28800000), '%Y-%m') AS month, sum(value) AS value, count(*) AS n
FROM cur_good GROUP BY ALL"""

LOAD_PROFILE_SQL = _WITH_CURRENT + """
SELECT entity_id, CAST((("timestamp" + 28800000) // 3600000) % 24 AS INTEGER) AS hour_of_day,
       count(*) AS n, avg(value) AS mean_value
FROM cur_good GROUP BY ALL"""

COVERAGE_SQL = _WITH_CURRENT + """
, per AS (
  SELECT entity_id, count(*) AS n, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
         count(DISTINCT ("timestamp" + 28800000) // 86400000) AS n_days
  FROM cur_good GROUP BY entity_id
)
SELECT r.room_id, coalesce(p.n, 0) AS n, p.first_ts, p.last_ts, coalesce(p.n_days, 0) AS n_days
FROM rooms r LEFT JOIN per p ON p.entity_id = r.room_id"""

RECONCILE_SQL = _WITH_CURRENT + ", " + CURRENT_DAY_VALUES_SQL + f"""
, feed AS (SELECT entity_id, {_LOCAL_DAY} AS "timestamp", sum(value) AS feed_value FROM cur_good GROUP BY ALL)
SELECT coalesce(f.entity_id, d.entity_id) AS entity_id, coalesce(f."timestamp", d."timestamp") AS "timestamp",
       f.feed_value, d.value_num AS day_value, d.value_num - f.feed_value AS diff
FROM feed f FULL JOIN day_all d ON f.entity_id = d.entity_id AND d."timestamp" = f."timestamp"
"""

QUARANTINE_SQL = f"""
SELECT id, entity_id, value, "timestamp",
       CASE WHEN value IS NULL THEN 'null' WHEN trim(value) = '' THEN 'empty' ELSE 'not_a_number' END AS reason
FROM readings WHERE value IS NULL OR NOT {GOOD_SQL}"""

VALUE_PARSE_TABLE_SQL = f"""
SELECT value, count(*) AS n, CASE WHEN {GOOD_SQL} THEN CAST(trim(value) AS DOUBLE) END AS parsed
FROM readings GROUP BY value"""

UNKNOWN_METERS_SQL = """
SELECT entity_id, count(*) AS n_rows, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM readings WHERE entity_id NOT IN (SELECT room_id FROM rooms) GROUP BY entity_id"""

ID_SUGGESTIONS_SQL = """
WITH un AS (
  SELECT entity_id, count(*) AS n_rows FROM readings
  WHERE entity_id NOT IN (SELECT room_id FROM rooms) GROUP BY entity_id
)
SELECT u.entity_id,
       coalesce((SELECT min(room_id) FROM rooms WHERE room_id = trim(u.entity_id)),
                CASE WHEN regexp_full_match(trim(u.entity_id), '[0-9]+') THEN
                  (SELECT min(room_id) FROM rooms WHERE regexp_full_match(room_id, '[0-9]+')
                     AND TRY_CAST(room_id AS HUGEINT) = TRY_CAST(trim(u.entity_id) AS HUGEINT)) END) AS candidate_room_id,
       u.n_rows
FROM un u"""

LATENESS_SQL = """
WITH d AS (SELECT entity_id, epoch_ms(last_update) - "timestamp" AS delay FROM readings)
SELECT entity_id, count(*) AS n_rows, count(*) FILTER (WHERE delay > 3600000) AS n_late,
       max(delay) AS max_delay_ms, count(*) FILTER (WHERE delay > 3600000) / count(*) AS share_late
FROM d GROUP BY entity_id"""

REPEATED_IDS_SQL = """
SELECT id, count(*) AS n_rows,
       count(DISTINCT {'e': entity_id, 'v': value, 't': "timestamp", 'l': last_update, 's': timestamp_str}) AS n_distinct,
       min(last_update) AS first_update, max(last_update) AS last_update,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1 AS value_changed
FROM readings GROUP BY id HAVING count(*) > 1"""

STORED_TABLES_SUMMARY_SQL = f"""
SELECT table_name, count(*) AS n_rows, max(pos) AS max_pos,
       CASE WHEN max(pos) >= 1 THEN max(pos) - count(DISTINCT pos) FILTER (WHERE pos >= 1) ELSE 0 END AS missing_pos,
       count(*) FILTER (WHERE value IS NULL OR NOT {GOOD_SQL}) AS n_bad,
       sum(CAST(trim(value) AS DOUBLE)) FILTER (WHERE {GOOD_SQL}) AS total
FROM saved_series GROUP BY table_name"""

BESIDE_INTAKE_SQL = _WITH_CURRENT + """
, intake AS (
  SELECT "timestamp", max(id) AS id, max_by(value, id) AS value FROM cur_good WHERE entity_id = '0001' GROUP BY "timestamp"
)
SELECT r.id, r.entity_id, r."timestamp", r.value, CASE WHEN near THEN i.id END AS intake_id,
       CASE WHEN near THEN i.value END AS intake_value, CASE WHEN near THEN r."timestamp" - i."timestamp" END AS age_ms
FROM (SELECT * FROM cur_good WHERE entity_id <> '0001') r ASOF LEFT JOIN intake i ON r."timestamp" >= i."timestamp",
     LATERAL (SELECT r."timestamp" - i."timestamp" <= 900000 AS near)"""

HEAVY_HITTERS_SQL = """
WITH c AS (SELECT entity_id, count(*) AS n FROM readings GROUP BY entity_id), t AS (SELECT sum(n) AS total FROM c)
SELECT entity_id, CAST(n AS DOUBLE) AS n_approx, n / total AS share FROM c, t WHERE n >= 0.01 * total"""

ANOMALIES_SQL = _WITH_CURRENT + """
, med AS (SELECT entity_id, median(value) AS med FROM cur_good GROUP BY entity_id)
, dev AS (SELECT g.*, m.med, abs(g.value - m.med) AS ad FROM cur_good g JOIN med m USING (entity_id))
, mad AS (SELECT entity_id, median(ad) AS mad FROM dev GROUP BY entity_id)
SELECT id, entity_id, "timestamp", value, (value - med) / mad AS score
FROM dev JOIN mad USING (entity_id) WHERE mad > 0 AND ad > 10 * mad"""


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_readings(scan_readings(spark, root))


def daily_from_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Roll current readings up to one row per meter and local day, stored partitioned by month.

    Returns the stored daily table: ``id, entity_id, timestamp, value, n_readings``.
    """
    out = out or new_location(spark, "daily_rollup")
    daily = rollups.daily_rollup(_current(spark, root)).withColumn("month", local_month("timestamp"))
    daily.hint("rebalance", "month").write.mode("errorifexists").partitionBy("month").parquet(out)
    return spark.read.parquet(out).select("id", "entity_id", "timestamp", "value", "n_readings")


def hourly_energy(spark: SparkSession, root: str) -> DataFrame:
    """Hourly energy per meter from current readings."""
    return rollups.hourly_rollup(_current(spark, root))


def monthly_energy(spark: SparkSession, root: str) -> DataFrame:
    """Monthly energy per meter by local calendar month."""
    return rollups.monthly_rollup(_current(spark, root))


def load_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean reading per meter and local hour of day."""
    return rollups.hourly_load_profile(_current(spark, root))


def coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per room: current readings, first and last time, local days with data."""
    return rollups.room_coverage(_current(spark, root), read_rooms(spark, root))


def reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Feed-rebuilt daily totals against delivered daily values."""
    return rollups.reconcile_daily(_current(spark, root), current_day_values_all(read_day_values(spark, root)))


def quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Readings whose value is not a number, stored in their own table and returned with the reason."""
    out = out or new_location(spark, "quarantine")
    quality.quarantine_bad_values(scan_readings(spark, root)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def value_parse_table(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct value text with its count and parsed double."""
    return quality.parse_values(scan_readings(spark, root))


def unknown_meters(spark: SparkSession, root: str) -> DataFrame:
    """Meters reporting readings that are no room in the hierarchy."""
    return quality.orphan_readings(scan_readings(spark, root), read_rooms(spark, root))


def id_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """The room each unmatched meter id probably means."""
    return quality.padded_id_variants(scan_readings(spark, root), read_rooms(spark, root))


def lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per meter: readings stored more than an hour after they were taken."""
    return quality.late_readings(scan_readings(spark, root))


def repeated_ids(spark: SparkSession, root: str) -> DataFrame:
    """Reading ids delivered more than once, and whether their value changed."""
    return quality.duplicate_versions(scan_readings(spark, root))


def jvm_texts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stored doubles with their JVM-style text."""
    return quality.format_values(read_saved_series(spark, root))


def stored_tables_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size, position gaps, bad values and total of each stored result table."""
    return quality.saved_series_summary(read_saved_series(spark, root))


def distinct_meters_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct meters reporting each local day."""
    return stats.approx_distinct_per_day(scan_readings(spark, root))


def value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of current readings per meter."""
    return stats.approx_quantiles(_current(spark, root))


def heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Meters producing at least 1% of the feed."""
    return stats.heavy_meters(scan_readings(spark, root))


def anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Current readings far from their meter's median, in median absolute deviations."""
    return stats.robust_anomalies(_current(spark, root))


#: The meter of the main intake, and how old its reading may be when it is put beside another meter's.
INTAKE = "0001"
INTAKE_AGE_MS = 15 * 60_000


def readings_beside_intake(spark: SparkSession, root: str) -> DataFrame:
    """Every current reading of the other meters with the main intake's reading at that moment.

    ``id, entity_id, timestamp, value, intake_id, intake_value, age_ms``; the
    last three are NULL if the intake reported nothing in the 15 minutes before.
    """
    readings = scan_readings(spark, root)
    current = current_readings(readings).select("id", "entity_id", "timestamp", "value")
    intake = current.where(F.col("entity_id") == INTAKE).drop("entity_id")
    paired = join_latest(current.where(F.col("entity_id") != INTAKE), intake, INTAKE_AGE_MS, order=["id"], sizes=readings)
    return paired.select("id", "entity_id", "timestamp", "value", F.col("latest.id").alias("intake_id"),
                         F.col("latest.value").alias("intake_value"),
                         (F.col("timestamp") - F.col("latest.timestamp")).alias("age_ms"))
