"""Structured Streaming jobs over the meter feed and the node-run log.

Sources are file streams read with the tables' declared schemas, in stored
(arrival) order.  Every query keeps a checkpoint, so a stopped job resumes
where it left off.

*Upserts* (current reading per id, current status per run) use a changelog
sink: each micro-batch first reduces its rows to the best row per key, then
``foreachBatch`` appends them to the changelog folder ``batch_id=<n>``.  The
current table is the best row per key over the whole changelog, picked by
the same order-independent rule that the batch jobs use.  That rule is a
maximum, so a replayed batch (after a failure between the write and the
commit) only adds copies of rows already there and changes nothing.  So the
result does not depend on how the stream was cut into micro-batches, and
rows that arrive days late still replace older versions.  After every
``SNAPSHOT_EVERY`` batches, the current table is written as a snapshot, and
only the snapshot and the batches after it are read from then on.

A changelog that is one whole batch is the current table already.

*Deduplication* compares each micro-batch with the rows written before, so a
repeat is dropped however late it comes, and no state is kept beside the
output.  Repeats have equal timestamps, so only rows from the batch's span of
time are read again.  A replayed batch writes only what is still missing.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterseries.functions.clock import hour_start
from meterseries.operators.current import latest_per_key, reading_order
from meterseries.operators.runs import report_order, with_status
from meterseries.sources.tables import NODE_RUNS, READINGS
from meterseries.workspace import matching_paths, path_kind

#: Batches of a changelog between two snapshots of its current rows.
SNAPSHOT_EVERY = 20


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over a Parquet table: a folder of files, or one file.

    A single file is streamed from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_kind(spark, path) == "file":
        folder, name = posixpath.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to drain its source, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def changelog_stream(stream: DataFrame, keys: Sequence[str], order: Sequence[Column], table: str,
                     checkpoint: str, prepare: Callable[[DataFrame], DataFrame] | None = None,
                     trigger_once: bool = True) -> bool:
    """Upsert a stream into the changelog at ``table`` by ``keys``; run until the source is drained.

    True if the changelog is just the first batch, written once, so that its rows are the current ones.
    """
    new, written = path_kind(stream.sparkSession, table) is None, []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        best = latest_per_key(rows, list(keys), tuple(order))
        best.write.mode("append").parquet(f"{table}/batch_id={batch_id}")
        written.append(batch_id)
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            current = current_from_changelog(batch.sparkSession, table, keys, order, best.schema, before=batch_id)
            # A replayed batch appends the same rows again, which changes nothing.
            current.write.mode("append").parquet(f"{table}-snapshots/upto={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    run_to_end(writer.start())
    return new and written == [0]


def current_from_changelog(spark: SparkSession, table: str, keys: Sequence[str], order: Sequence[Column],
                           schema: T.StructType, before: int | None = None, one_batch: bool = False) -> DataFrame:
    """The best row per key over every batch of a changelog.

    Starts from the newest complete snapshot (that of a batch number below
    ``before``, if given) and reads only the batches after it.  With
    ``one_batch`` (see :func:`changelog_stream`), the rows are read as they are.
    """
    if one_batch:
        return spark.read.schema(schema).parquet(f"{table}/batch_id=0")
    complete = [int(posixpath.dirname(path).rpartition("=")[2])
                for path in matching_paths(spark, f"{table}-snapshots/upto=*/_SUCCESS")]
    newest = max((n for n in complete if before is None or n < before), default=None)
    rows = spark.read.schema(schema).parquet(table)
    if newest is not None:
        snapshot = spark.read.schema(schema).parquet(f"{table}-snapshots/upto={newest}")
        rows = rows.where(F.col("batch_id") > newest).select(*schema.names).unionByName(snapshot.select(*schema.names))
    return latest_per_key(rows.select(*schema.names), list(keys), tuple(order))


# --- the meter feed ---------------------------------------------------------------------


def stream_current_readings(spark: SparkSession, source: str, table: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed into a changelog of current rows per reading id; return the current rows.

    The returned rows are the raw six columns of each id's current row, good
    or bad; callers parse and filter.
    """
    stream = file_stream(spark, source, READINGS, max_files_per_trigger)
    one_batch = changelog_stream(stream, ["id"], reading_order(), table, checkpoint)
    return current_from_changelog(spark, table, ["id"], reading_order(), READINGS, one_batch=one_batch)


def stream_dedupe(spark: SparkSession, source: str, out: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Write each distinct feed row once to ``out``; returns the written rows.

    Rows equal in all six columns (NULLs equal) are repeats.
    """
    if path_kind(spark, f"{out}/_spark_metadata"):
        raise ValueError(f"{out} was written by Spark's file sink, whose log hides other files; use a new folder and checkpoint")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(READINGS.names)
        if path_kind(spark, out):
            first, last = batch.agg(F.min("timestamp"), F.max("timestamp")).first()
            at = F.col("timestamp")
            old = batch.sparkSession.read.schema(READINGS).parquet(out).where(at.between(first, last) | at.isNull())
            rows = (batch.withColumn("_old", F.lit(False)).unionByName(old.withColumn("_old", F.lit(True)))
                    .groupBy(*READINGS.names).agg(F.max("_old").alias("_old")).where(~F.col("_old")).drop("_old"))
        rows.write.mode("append").parquet(out)

    stream = file_stream(spark, source, READINGS, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    return spark.read.schema(READINGS).parquet(out)


def hourly_from_current(current: DataFrame) -> DataFrame:
    """Hourly energy per meter from parsed current readings: ``entity_id, hour_start, value, n``."""
    return (current.withColumn("hour_start", hour_start("timestamp")).groupBy("entity_id", "hour_start")
            .agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("n")))


def last_value_per_meter(current: DataFrame) -> DataFrame:
    """Each meter's current reading with the largest timestamp (ties to the largest id)."""
    best = latest_per_key(current, ["entity_id"], (F.col("timestamp").desc(), F.col("id").desc()))
    return best.select("entity_id", "id", "timestamp", "value")


# --- the node-run log -------------------------------------------------------------------


def stream_run_status(spark: SparkSession, source: str, table: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert run reports by run_id; return each run's chosen report (status normalised)."""
    stream = file_stream(spark, source, NODE_RUNS, max_files_per_trigger)
    one_batch = changelog_stream(stream, ["run_id"], report_order(), table, checkpoint, prepare=with_status)
    return current_from_changelog(spark, table, ["run_id"], report_order(), NODE_RUNS, one_batch=one_batch)


def _latest_report() -> tuple[Column, ...]:
    return (F.col("reported_at").desc_nulls_last(),)


def stream_failed_runs(spark: SparkSession, source: str, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each failed run's latest FAILED report from the log stream; return them."""
    stream = file_stream(spark, source, NODE_RUNS, max_files_per_trigger)
    one_batch = changelog_stream(stream, ["run_id"], _latest_report(), table, checkpoint,
                                 prepare=lambda b: with_status(b).where(F.col("status") == "FAILED"))
    return current_from_changelog(spark, table, ["run_id"], _latest_report(), NODE_RUNS, one_batch=one_batch)
