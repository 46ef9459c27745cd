"""Streams: results equal the batch rules, after restarts and however the feed is cut."""

from __future__ import annotations

import os
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from frames import diff_frames
from meterseries.functions.values import is_good, parse_value
from meterseries.operators.current import current_readings_all
from meterseries.operators.runs import latest_status
from meterseries.plans import stream_jobs
from meterseries.streaming import feeds
from meterseries.sources.tables import READINGS, read_node_runs, scan_readings


def split_table(src: str, out_dir: str, parts: int) -> list[str]:
    """Cut a Parquet table into ``parts`` files in stored order; returns their paths."""
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def clean(df):
    return df.where(is_good("value")).select("id", "entity_id", parse_value("value").alias("value"), "timestamp",
                                             "last_update")


def test_upsert_resumes_after_stop(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    staging = os.path.join(scratch, "staging")
    source = os.path.join(scratch, "source")
    os.makedirs(staging)
    os.makedirs(source)
    parts = split_table(os.path.join(root, "readings.parquet"), staging, 4)
    table, ck = os.path.join(scratch, "changelog"), os.path.join(scratch, "ck")
    for p in parts[:2]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    feeds.stream_current_readings(spark, source, table, ck, max_files_per_trigger=1)
    for p in parts[2:]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    cur = feeds.stream_current_readings(spark, source, table, ck, max_files_per_trigger=1)
    again = feeds.stream_current_readings(spark, source, table, ck, max_files_per_trigger=1)
    expected = clean(current_readings_all(scan_readings(spark, root)).select(*[f.name for f in READINGS.fields]))
    assert diff_frames(clean(cur).toPandas(), expected.toPandas()) is None
    assert diff_frames(clean(again).toPandas(), expected.toPandas()) is None
    batches = {r.batch_id for r in spark.read.parquet(table).select("batch_id").distinct().collect()}
    assert len(batches) == 4


def test_snapshots_replace_the_batches_before_them(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(feeds, "SNAPSHOT_EVERY", 2)
    root = os.path.join(data_dir, "odd")
    source, table, ck = (os.path.join(scratch, n) for n in ("source", "changelog", "ck"))
    os.makedirs(source)
    split_table(os.path.join(root, "readings.parquet"), source, 5)
    cur = feeds.stream_current_readings(spark, source, table, ck, max_files_per_trigger=1)
    expected = clean(current_readings_all(scan_readings(spark, root)).select(*[f.name for f in READINGS.fields]))
    assert diff_frames(clean(cur).toPandas(), expected.toPandas()) is None
    assert "upto=3" in {os.path.basename(os.path.dirname(f)) for f in cur.inputFiles()}
    plan = cur._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*batch_id#\d+ > 3\)", plan)


def test_replayed_batch_is_not_counted_twice(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    table, ck = os.path.join(scratch, "changelog"), os.path.join(scratch, "ck")
    feeds.stream_current_readings(spark, os.path.join(root, "readings.parquet"), table, ck)
    # Drop the commit of the last batch, as a crash after writing would: the batch runs again.
    commits = sorted(os.listdir(os.path.join(ck, "commits")), key=lambda n: (len(n), n))
    last = [c for c in commits if c.isdigit()][-1]
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(ck, "commits", name)):
            os.rename(os.path.join(ck, "commits", name), os.path.join(scratch, f"commit-{name}"))
    cur = feeds.stream_current_readings(spark, os.path.join(root, "readings.parquet"), table, ck)
    assert cur.count() == cur.select("id").distinct().count()
    expected = clean(current_readings_all(scan_readings(spark, root)).select(*[f.name for f in READINGS.fields]))
    assert diff_frames(clean(cur).toPandas(), expected.toPandas()) is None


def test_dedupe_keeps_each_distinct_row_once(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    staging, source = os.path.join(scratch, "staging"), os.path.join(scratch, "source")
    os.makedirs(staging)
    os.makedirs(source)
    for p in split_table(os.path.join(root, "readings.parquet"), staging, 3):
        os.rename(p, os.path.join(source, os.path.basename(p)))
    out = feeds.stream_dedupe(spark, source, os.path.join(scratch, "out"), os.path.join(scratch, "ck"),
                              max_files_per_trigger=1)
    expected = scan_readings(spark, root).distinct()
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0


def test_dedupe_needs_no_state_beside_its_output(spark, scratch):
    """Late repeats with missing values, and a batch that is replayed after half of it was written; all rows are made up."""
    at = datetime(2025, 7, 1, tzinfo=timezone.utc)
    rows = [(1, "a", None, 5, at, None), (1, "a", None, 5, None, None), (2, None, "1", None, at, "x"), (3, "b", "2", 900, at, "x")]
    source, out, ck = f"{scratch}/source", f"{scratch}/out", f"{scratch}/ck"

    def arrive(new: list[tuple]) -> list[str]:
        spark.createDataFrame(new, READINGS).coalesce(1).write.mode("append").parquet(source)
        return sorted(repr(tuple(r)) for r in feeds.stream_dedupe(spark, source, out, ck).collect())

    def wanted(*kept: tuple) -> list[str]:
        return sorted(repr(tuple(r)) for r in spark.createDataFrame(list(kept), READINGS).collect())

    assert arrive(rows[:3] + rows[:1]) == wanted(*rows[:3])
    assert arrive(rows) == wanted(*rows)
    assert not os.path.exists(f"{ck}/state")
    late = [(4, "c", "3", 7, at, "x"), (5, "c", "4", 8, at, "x")]
    spark.createDataFrame(late[:1], READINGS).write.mode("append").parquet(out)
    assert arrive(late) == wanted(*rows, *late)


def test_one_batch_is_the_current_table(spark, scratch):
    """Its rows are the best per id already, so reading them needs no shuffle; further batches are resolved."""
    at = datetime(2025, 7, 1, tzinfo=timezone.utc)
    first = [(1, "a", "1", 5, None, None), (1, "a", "2", 5, at, None), (2, "a", "7", 6, at, None), (2, "a", "7", 6, at, None)]
    for rows, values, shuffled in ((first, {1: "2", 2: "7"}, False), ([(2, "a", "8", 6, at, None)], {1: "2", 2: "8"}, True)):
        spark.createDataFrame(rows, READINGS).write.mode("append").parquet(f"{scratch}/source")
        cur = feeds.stream_current_readings(spark, f"{scratch}/source", f"{scratch}/log", f"{scratch}/ck")
        assert sorted((r.id, r.value) for r in cur.collect()) == sorted(values.items())
        assert ("Exchange" in cur._jdf.queryExecution().executedPlan().toString()) == shuffled


def test_run_status_upsert_equals_batch_rule(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    staging, source = os.path.join(scratch, "staging"), os.path.join(scratch, "source")
    os.makedirs(staging)
    os.makedirs(source)
    for p in split_table(os.path.join(root, "node_runs.parquet"), staging, 3):
        os.rename(p, os.path.join(source, os.path.basename(p)))
    chosen = feeds.stream_run_status(spark, source, os.path.join(scratch, "log"), os.path.join(scratch, "ck"),
                                     max_files_per_trigger=1)
    got = chosen.select("run_id", "context_id", "node_id", "node_type", F.upper(F.trim("status")).alias("status"),
                        "start_at", "end_at")
    expected = latest_status(read_node_runs(spark, root))
    assert diff_frames(got.toPandas(), expected.toPandas()) is None


def test_upserted_feed_can_be_started_again(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    first = sorted(map(repr, stream_jobs.upserted_feed(spark, root, scratch).collect()))
    assert sorted(map(repr, stream_jobs.upserted_feed(spark, root, scratch).collect())) == first


def test_folder_table_given_as_uri_and_late_repeats(spark, data_dir, scratch):
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", "readings.parquet")).limit(200)
    table = f"file://{scratch}/feed.parquet"
    rows.coalesce(1).write.parquet(table)
    out = feeds.stream_dedupe(spark, table, f"{scratch}/out", f"{scratch}/state")
    n = rows.distinct().count()
    assert out.count() == n
    rows.coalesce(1).write.mode("append").parquet(table)  # the same rows arrive again in a later run
    assert feeds.stream_dedupe(spark, table, f"{scratch}/out", f"{scratch}/state").count() == n


def test_overdue_runs_warn_while_the_log_streams_in(spark, scratch):
    """Reports made up for the test arrive in three files, and the job starts anew for each."""
    from datetime import datetime, timezone

    from meterseries.sources.tables import NODE_RUNS
    from meterseries.streaming.warnings import stream_overdue_runs

    def report(run: str, status: str, minute: int, second: int = 0) -> tuple:
        at = datetime(2025, 7, 1, 8 + minute // 60, minute % 60, second, tzinfo=timezone.utc)
        return run, "c", "n", "operator/add", status, None, "2025-07-01 16:00:00", None, at

    def warned() -> dict:
        found = stream_overdue_runs(spark, f"{scratch}/log", f"{scratch}/out", f"{scratch}/ck", 3_600_000)
        return {r.run_id: (r.due_at.timestamp() % 86400 // 60 - 480, r.ended_at and r.ended_at.timestamp() % 86400 // 60 - 480)
                for r in found.collect()}

    def arrive(rows: list[tuple]) -> None:
        spark.createDataFrame(rows, NODE_RUNS).coalesce(1).write.mode("append").parquet(f"{scratch}/log")

    arrive([report("quick", "RUNNING", 0), report("quick", "success ", 5), report("slow", "RUNNING", 0), report("just", "RUNNING", 1),
            report("just", "Failed", 61), report("open", "RUNNING", 50)])
    assert warned() == {"slow": (60, None)}
    arrive([report("slow", "SUCCESS", 90), report("quick", "RUNNING", 0), report("moved", "FAILED", 100)])
    assert warned() == {"slow": (60, 90)}
    # A repeat changes nothing; an end that comes late in the log, but was in time, takes its warning back.
    arrive([report("other", "RUNNING", 150), report("slow", "SUCCESS", 90)])
    assert warned() == {"slow": (60, 90), "open": (110, None)}
    arrive([report("open", "SUCCESS", 70)])
    assert warned() == {"slow": (60, 90)}
    changes = spark.read.parquet(f"{scratch}/out").where("run_id = 'slow'").count()
    assert changes == 2 and warned() == {"slow": (60, 90)}


def test_overdue_runs_in_several_batches(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    staging, source = os.path.join(scratch, "staging"), os.path.join(scratch, "source")
    os.makedirs(staging)
    os.makedirs(source)
    for p in split_table(os.path.join(root, "node_runs.parquet"), staging, 3):
        os.rename(p, os.path.join(source, os.path.basename(p)))
    from meterseries.streaming.warnings import stream_overdue_runs

    got = stream_overdue_runs(spark, source, f"{scratch}/out", f"{scratch}/ck", 3_600_000, max_files_per_trigger=1)
    assert diff_frames(got.toPandas(), stream_jobs.overdue_runs(spark, root).toPandas()) is None
