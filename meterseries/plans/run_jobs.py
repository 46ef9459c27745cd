"""Jobs over the node-run status log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterseries.operators import runs
from meterseries.sources.tables import read_node_runs


# Reference SQL (DuckDB dialect) for the jobs below, used to check the DataFrame plans.
_NORMALISED = "WITH s AS (SELECT * REPLACE (upper(trim(status)) AS status) FROM node_runs)"

DURATIONS_BY_TYPE_SQL = _NORMALISED + """
, fin AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY reported_at DESC NULLS LAST,
                                 (status = 'FAILED') DESC) AS rn
    FROM s WHERE status IN ('SUCCESS', 'FAILED')) WHERE rn = 1
), d AS (
  SELECT *, date_diff('second', strptime(start_at, '%Y-%m-%d %H:%M:%S'), strptime(end_at, '%Y-%m-%d %H:%M:%S')) AS dur
  FROM fin
)
SELECT node_type, count(*) AS n_runs, count(*) FILTER (WHERE status = 'FAILED') AS n_failed,
       avg(dur) AS mean_s, max(dur) AS max_s
FROM d GROUP BY node_type"""

UNFINISHED_RUNS_SQL = _NORMALISED + """
, per AS (
  SELECT run_id, max(CASE WHEN status IN ('SUCCESS', 'FAILED') THEN 1 ELSE 0 END) AS fin,
         min(strptime(start_at, '%Y-%m-%d %H:%M:%S')) AS start_ts,
         arg_max({'c': context_id, 'n': node_id, 't': node_type}, reported_at) AS last
  FROM s GROUP BY run_id
), as_of_time AS (SELECT CAST(timezone('UTC', max(reported_at)) AS TIMESTAMP) + INTERVAL 8 HOUR AS a FROM node_runs)
SELECT run_id, last.c AS context_id, last.n AS node_id, last.t AS node_type,
       strftime(start_ts, '%Y-%m-%d %H:%M:%S') AS start_at
FROM per, as_of_time WHERE fin = 0 AND start_ts < a - INTERVAL 1 HOUR"""

RETRIES_SQL = _NORMALISED + """
, fin AS (
  SELECT context_id, node_id, run_id, status, start_at FROM (
    SELECT *, row_number() OVER (PARTITION BY context_id, node_id, run_id
                                 ORDER BY reported_at DESC NULLS LAST, (status = 'FAILED') DESC, start_at) AS rn
    FROM s WHERE status IN ('SUCCESS', 'FAILED')) WHERE rn = 1
), ok AS (
  SELECT context_id, node_id, run_id, start_at FROM (
    SELECT *, row_number() OVER (PARTITION BY context_id, node_id ORDER BY start_at, run_id) AS rn
    FROM fin WHERE status = 'SUCCESS') WHERE rn = 1
)
SELECT f.context_id, f.node_id, any_value(ok.run_id) AS success_run_id,
       count(*) FILTER (WHERE f.status = 'FAILED' AND (ok.run_id IS NULL OR f.start_at < ok.start_at)) AS n_failed_before
FROM fin f LEFT JOIN ok ON f.context_id = ok.context_id AND f.node_id = ok.node_id
GROUP BY f.context_id, f.node_id"""


def durations_by_type(spark: SparkSession, root: str) -> DataFrame:
    """How long finished runs take and how often they fail, per node type."""
    return runs.job_durations(read_node_runs(spark, root))


def unfinished_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs that started more than an hour before the log's last report and never finished."""
    return runs.stuck_runs(read_node_runs(spark, root))


def retries(spark: SparkSession, root: str) -> DataFrame:
    """How many runs of each node failed before one succeeded."""
    return runs.retry_history(read_node_runs(spark, root))
