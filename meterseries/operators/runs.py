"""The node-run status log: durations, failures, stuck runs.

Statuses are compared after trimming spaces and upper-casing.  A run is
*finished* once it has a SUCCESS or FAILED report; its outcome is the
finished report with the latest ``reported_at`` (ties go to FAILED).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterseries.functions.clock import HOUR_MS, instant_to_local_wall, parse_wall
from meterseries.operators.current import latest_per_key

FINISHED = ("SUCCESS", "FAILED")


def status(c: Column | str = "status") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def with_status(runs: DataFrame) -> DataFrame:
    return runs.withColumn("status", status("status"))


def report_order() -> tuple[Column, ...]:
    """Order of a run's reports, best first: finished before running, latest, FAILED on ties."""
    finished = F.col("status").isin(*FINISHED)
    return (finished.desc(), F.col("reported_at").desc_nulls_last(), (F.col("status") == "FAILED").desc())


def latest_status(runs: DataFrame) -> DataFrame:
    """One row per run: the finished report with the latest ``reported_at`` (ties FAILED), else the latest RUNNING one."""
    w = Window.partitionBy("run_id").orderBy(*report_order())
    best = with_status(runs).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return best.select("run_id", "context_id", "node_id", "node_type", "status", "start_at", "end_at")


def job_durations(runs: DataFrame) -> DataFrame:
    """Per node type of finished runs: ``n_runs, n_failed, mean_s, max_s``."""
    fin = with_status(runs).where(F.col("status").isin(*FINISHED))
    w = Window.partitionBy("run_id").orderBy(F.col("reported_at").desc_nulls_last(),
                                             (F.col("status") == "FAILED").desc())
    outcome = fin.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    dur = F.timestamp_diff("SECOND", parse_wall("start_at"), parse_wall("end_at"))
    return (outcome.withColumn("_d", dur).groupBy("node_type")
            .agg(F.count(F.lit(1)).alias("n_runs"), F.count(F.when(F.col("status") == "FAILED", 1)).alias("n_failed"),
                 F.avg("_d").alias("mean_s"), F.max("_d").alias("max_s")))


def stuck_runs(runs: DataFrame, min_age_ms: int = HOUR_MS) -> DataFrame:
    """Runs with no finished report that started more than ``min_age_ms`` before the log's last report.

    The as-of time is the largest ``reported_at`` as UTC+8 wall time, a
    one-row aggregate joined back by broadcast.
    """
    s = with_status(runs)
    per_run = s.groupBy("run_id").agg(
        F.max(F.col("status").isin(*FINISHED).cast("int")).alias("_fin"),
        F.min(parse_wall("start_at")).alias("_start"),
        F.max_by(F.struct("context_id", "node_id", "node_type"), "reported_at").alias("_last"))
    as_of = runs.agg(F.max("reported_at").alias("_a")).select(
        instant_to_local_wall("_a").alias("_asof"), F.lit(1).alias("_k"))
    cand = per_run.where(F.col("_fin") == 0).withColumn("_k", F.lit(1)).join(F.broadcast(as_of), "_k")
    old = F.col("_start") < F.col("_asof") - F.make_dt_interval(secs=F.lit(min_age_ms // 1000))
    return cand.where(old).select(
        "run_id", F.col("_last.context_id").alias("context_id"), F.col("_last.node_id").alias("node_id"),
        F.col("_last.node_type").alias("node_type"),
        F.date_format("_start", "yyyy-MM-dd HH:mm:ss").alias("start_at"))


def failed_runs_hourly(runs: DataFrame) -> DataFrame:
    """Distinct failed runs per node type and wall-clock hour of their latest FAILED report's end."""
    failed = with_status(runs).where(F.col("status") == "FAILED")
    w = Window.partitionBy("run_id").orderBy(F.col("reported_at").desc_nulls_last())
    last = failed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    hour = F.date_trunc("HOUR", parse_wall("end_at"))
    return (last.withColumn("hour_start", hour.cast("timestamp_ntz")).groupBy("node_type", "hour_start")
            .agg(F.count(F.lit(1)).alias("n_failed")))  # one row per run


def retry_history(runs: DataFrame) -> DataFrame:
    """Failed runs of each node before its first success: ``context_id, node_id, success_run_id, n_failed_before``.

    A node that never succeeded has no ``success_run_id``, and all its failed
    runs count.  Nodes without a finished run give no row.  Wall times are
    compared as text, which sorts by time.
    """
    node = ["context_id", "node_id"]
    finished = with_status(runs).where(F.col("status").isin(*FINISHED))
    outcome = latest_per_key(finished, [*node, "run_id"], (
        F.col("reported_at").desc_nulls_last(), (F.col("status") == "FAILED").desc(), F.col("start_at").asc()))
    first = outcome.groupBy(*node).agg(
        F.min(F.when(F.col("status") == "SUCCESS", F.struct("start_at", "run_id"))).alias("_first"))
    before = (F.col("status") == "FAILED") & (F.col("_first").isNull() | (F.col("start_at") < F.col("_first.start_at")))
    return (outcome.join(first, node).groupBy(*node)
            .agg(F.max("_first.run_id").alias("success_run_id"), F.count(F.when(before, 1)).alias("n_failed_before")))
