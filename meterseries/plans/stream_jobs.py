"""Streaming jobs over the warehouse tables, each run until its source is drained.

Each job streams a table from the warehouse folder into a new location
under the session's checkpoint folder, with the query checkpoint beside
its output, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterseries.functions.values import is_good, parse_value
from meterseries.operators.current import CURRENT_READINGS_SQL
from meterseries.operators.runs import failed_runs_hourly
from meterseries.sources.store import write_version
from meterseries.sources.tables import table_path
from meterseries.streaming import feeds, warnings
from meterseries.workspace import new_location

CLEAN = ["id", "entity_id", "value", "timestamp", "last_update"]

# Reference SQL (DuckDB dialect) for the final tables the streams converge to.
UPSERTED_FEED_SQL = "WITH " + CURRENT_READINGS_SQL + " SELECT * FROM cur_good"

STREAMED_HOURLY_SQL = "WITH " + CURRENT_READINGS_SQL + """
SELECT entity_id, "timestamp" // 3600000 * 3600000 AS hour_start, sum(value) AS value, count(*) AS n
FROM cur_good GROUP BY ALL"""

STREAMED_LAST_VALUES_SQL = "WITH " + CURRENT_READINGS_SQL + """
SELECT entity_id, id, "timestamp", value FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY "timestamp" DESC, id DESC) AS rn FROM cur_good)
WHERE rn = 1"""

DEDUPLICATED_FEED_SQL = "SELECT DISTINCT * FROM readings"

_RUNS = "WITH s AS (SELECT * REPLACE (upper(trim(status)) AS status) FROM node_runs)"

RUN_STATUSES_SQL = _RUNS + """
SELECT run_id, context_id, node_id, node_type, status, start_at, end_at FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY status IN ('SUCCESS', 'FAILED') DESC,
                               reported_at DESC NULLS LAST, (status = 'FAILED') DESC) AS rn FROM s)
WHERE rn = 1"""

OVERDUE_RUNS_SQL = _RUNS + """
, per_run AS (
  SELECT context_id, node_id, run_id, min(reported_at) + INTERVAL 1 HOUR AS due_at,
         min(reported_at) FILTER (WHERE status IN ('SUCCESS', 'FAILED')) AS ended_at
  FROM s GROUP BY ALL
)
SELECT * FROM per_run
WHERE (ended_at IS NULL OR ended_at > due_at) AND due_at < (SELECT max(reported_at) FROM node_runs)"""

FAILURES_PER_HOUR_SQL = _RUNS + """
, last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY reported_at DESC NULLS LAST) AS rn
    FROM s WHERE status = 'FAILED') WHERE rn = 1
)
SELECT node_type, date_trunc('hour', strptime(end_at, '%Y-%m-%d %H:%M:%S')) AS hour_start,
       count(DISTINCT run_id) AS n_failed
FROM last GROUP BY ALL"""


def _current(spark: SparkSession, root: str, out: str) -> DataFrame:
    return feeds.stream_current_readings(spark, table_path(root, "readings"), f"{out}/changelog", f"{out}/checkpoint")


def upserted_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the feed into the clean table by id.

    Bad current values go to a new version of ``<out>/quarantine`` in each run,
    so a stopped job can be started again with the same ``out``.
    """
    out = out or new_location(spark, "readings_stream_upsert")
    cur = _current(spark, root, out)
    write_version(cur.where(~is_good("value")), f"{out}/quarantine")
    return cur.where(is_good("value")).withColumn("value", parse_value("value")).select(*CLEAN)


def streamed_hourly(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hourly energy per meter from the streamed, corrected feed."""
    cur = _current(spark, root, out or new_location(spark, "readings_stream_hourly"))
    good = cur.where(is_good("value")).withColumn("value", parse_value("value"))
    return feeds.hourly_from_current(good)


def streamed_last_values(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each meter's latest current reading, kept up to date from the stream."""
    cur = _current(spark, root, out or new_location(spark, "readings_stream_last_value"))
    good = cur.where(is_good("value")).withColumn("value", parse_value("value"))
    return feeds.last_value_per_meter(good)


def deduplicated_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each distinct feed row written once by a deduplicating stream."""
    out = out or new_location(spark, "readings_stream_dedupe")
    return feeds.stream_dedupe(spark, table_path(root, "readings"), f"{out}/rows", f"{out}/checkpoint")


def run_statuses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current status of every node run, upserted from the streamed log."""
    out = out or new_location(spark, "run_status_latest")
    chosen = feeds.stream_run_status(spark, table_path(root, "node_runs"), f"{out}/changelog", f"{out}/checkpoint")
    return chosen.select("run_id", "context_id", "node_id", "node_type", F.upper(F.trim("status")).alias("status"),
                         "start_at", "end_at")


def failures_per_hour(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Failed runs per node type and hour of their end, from the streamed log."""
    out = out or new_location(spark, "run_failures_hourly")
    failed = feeds.stream_failed_runs(spark, table_path(root, "node_runs"), f"{out}/changelog", f"{out}/checkpoint")
    return failed_runs_hourly(failed)


#: Time after its first report in which a run should end.
RUN_TIME_MS = 3_600_000


def overdue_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Warnings about runs that report no end within an hour, raised from the streamed log."""
    out = out or new_location(spark, "overdue_run_warnings")
    return warnings.stream_overdue_runs(spark, table_path(root, "node_runs"), f"{out}/warnings", f"{out}/checkpoint", RUN_TIME_MS)
