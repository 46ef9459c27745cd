"""Warnings about node runs that report no end in time, raised while the run log streams in.

Every run has a keyed state with a timer.  The timer goes off by the log's own
clock, once a report arrives that is later than the run's due time, so a slow
or stopped job doesn't miss or move a warning.  A late end updates the
warning, and so does a report that arrives out of order.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from meterseries.operators.current import latest_per_key
from meterseries.operators.runs import FINISHED, status
from meterseries.sources.tables import NODE_RUNS
from meterseries.streaming.feeds import file_stream, run_to_end
from meterseries.workspace import path_kind

RUN = ["context_id", "node_id", "run_id"]
#: How far reports may be out of order in the log and still count.
DISORDER_DAYS = 366

CHANGES = "context_id string, node_id string, run_id string, due_at timestamp, ended_at timestamp, overdue boolean, change int"
STATE = "first long, ended long, told_due long, told_ended long, change int"


def _instant(micros: int | None) -> datetime | None:
    return None if micros is None else datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)


def _watch(within_ms: int):
    """Follow one run: ``first`` and ``ended`` are its earliest report and earliest end, in microseconds."""
    def follow(key: tuple, reports: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first, ended, told_due, told_ended, change = state.get if state.exists else (None, None, None, None, 0)
        for part in reports:
            if part["at"].isna().all():  # the timer went off, without new reports
                continue
            first = min(x for x in (first, int(part["at"].min())) if x is not None)
            ends = part["at"][part["ends"]]
            if len(ends):
                ended = min(x for x in (ended, int(ends.min())) if x is not None)
        due = first + within_ms * 1000
        clock, due_ms = state.getCurrentWatermarkMs(), due // 1000
        in_time = ended is not None and ended <= due
        overdue = not in_time and clock > due_ms
        now = (due, ended) if overdue else (None, None)
        if now != (told_due, told_ended):
            change += 1
            yield pd.DataFrame([(*key, _instant(due), _instant(ended), overdue, change)], columns=[f.split()[0] for f in CHANGES.split(", ")])
        state.update((first, ended, *now, change))
        if not in_time and not overdue:
            state.setTimeoutTimestamp(due_ms)
    return follow


def stream_overdue_runs(spark: SparkSession, source: str, table: str, checkpoint: str, within_ms: int,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Raise a warning for each run that reports no end within ``within_ms`` of its first report.

    Each micro-batch appends its new and changed warnings to ``table``, so
    they can be acted on at once.  Returns the warnings as they stand when the
    source is drained: ``context_id, node_id, run_id, due_at, ended_at``.
    Times are compared in milliseconds.
    """
    at = F.col("reported_at")
    # Spark drops rows that lag behind the watermark.  This clock runs ahead of the log by as much as the
    # watermark lags behind the clock, so timers keep to the log's time and reports in disorder still count.
    reports = (file_stream(spark, source, NODE_RUNS, max_files_per_trigger).where(at.isNotNull())
               .select(*RUN, F.unix_micros(at).alias("at"), status("status").isin(*FINISHED).alias("ends"),
                       (at + F.make_interval(days=F.lit(DISORDER_DAYS))).alias("clock"))
               .withWatermark("clock", f"{DISORDER_DAYS} days"))
    # Ship this module's helpers to executors by value, so they need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    changes = reports.groupBy(*RUN).applyInPandasWithState(_watch(within_ms), CHANGES, STATE, "update",
                                                           GroupStateTimeout.EventTimeTimeout)

    def append(batch: DataFrame, batch_id: int) -> None:
        path = f"{table}/batch_id={batch_id}"
        if path_kind(batch.sparkSession, f"{path}/_SUCCESS") is None:  # else a restart repeats a batch that is written
            batch.write.mode("append").parquet(path)

    run_to_end(changes.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    return current_warnings(spark, table)


def current_warnings(spark: SparkSession, table: str) -> DataFrame:
    """The warnings that stand: ``context_id, node_id, run_id, due_at, ended_at``."""
    changes = spark.read.schema(CHANGES).parquet(table)
    return latest_per_key(changes, RUN, (F.col("change").desc(),)).where("overdue").select(*RUN, "due_at", "ended_at")
