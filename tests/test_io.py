"""Database and file sinks, the result store and the landing of the feed."""

from __future__ import annotations

import os
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterseries.plans import ingest
from meterseries.sources.jdbc import scan_jdbc, sink_jdbc
from meterseries.sources.store import materialize, read_store, sink_table
from meterseries.sources.tables import read_saved_series, scan_readings


def test_jdbc_round_trip_in_process(spark):
    # Derby runs inside this JVM: an in-memory database that only this process sees.
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"
    rows = spark.createDataFrame([(1, 1.5), (2, None), (3, -2.0)], "pos long, value double")
    sink_jdbc(rows, url, "RESULT_T", driver="org.apache.derby.jdbc.EmbeddedDriver")
    with pytest.raises(Exception):
        sink_jdbc(rows, url, "RESULT_T", driver="org.apache.derby.jdbc.EmbeddedDriver")
    sink_jdbc(rows.where("pos > 1"), url, "RESULT_T", mode="overwrite", driver="org.apache.derby.jdbc.EmbeddedDriver")
    back = scan_jdbc(spark, url, "RESULT_T", partition_column="pos", lower_bound=1, upper_bound=4, num_partitions=2,
                     driver="org.apache.derby.jdbc.EmbeddedDriver")
    back = back.toDF(*[c.lower() for c in back.columns])
    assert back.rdd.getNumPartitions() == 2
    assert sorted((r.pos, r.value) for r in back.collect()) == [(2, None), (3, -2.0)]
    plan = back.where(F.col("pos") == 3)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo" in plan


def test_materialize_and_sink(spark, data_dir, scratch):
    saved = read_saved_series(spark, os.path.join(data_dir, "sf0.01"))
    name = saved.groupBy("table_name").count().orderBy(F.desc("count"), "table_name").first().table_name
    series = saved.where(F.col("table_name") == name).select("pos", "value")
    desc = materialize(series, f"{scratch}/store").first()
    assert desc.table_name != name and desc.dbname == "result_store"
    assert desc.total == series.count() and desc.max_pos == series.agg(F.max("pos")).first()[0]
    back = read_store(spark, f"{scratch}/store").where(F.col("table_name") == desc.table_name).select("pos", "value")
    assert back.exceptAll(series).count() == 0 and series.exceptAll(back).count() == 0
    table = f"sink_{uuid.uuid4().hex}"
    out = sink_table(series, table)
    assert out.count() == series.count()
    with pytest.raises(FileExistsError):
        sink_table(series, table)
    with pytest.raises(ValueError):
        sink_table(series.drop("pos"), table, mode="overwrite")
    assert sink_table(series.limit(3), table, mode="overwrite").count() == 3
    assert spark.table(table).columns == ["pos", "value"] and spark.table(table).count() == 3


def test_merge_converges_and_is_idempotent(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    whole = ingest.ingest(scan_readings(spark, root), f"{scratch}/whole")
    for cutoff in (1738000000000, 1745000000000):
        merged = ingest.merged_feed(spark, root, cutoff_ms=cutoff, out=f"{scratch}/m{cutoff}")
        assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0
        late = scan_readings(spark, root).where(F.unix_millis("last_update") >= cutoff)
        again = ingest.merge(spark, f"{scratch}/m{cutoff}", late)
        assert again.exceptAll(whole).count() == 0 and whole.exceptAll(again).count() == 0
    quarantine = ingest.read_quarantine(spark, f"{scratch}/whole")
    assert quarantine.join(whole, "id", "left_semi").count() == 0


def test_merge_writes_only_the_days_it_touches(spark, scratch):
    day = 86_400_000
    columns = "id long, entity_id string, value string, timestamp long, last_update timestamp, timestamp_str string"
    at = [datetime(2025, 1, n) for n in range(1, 5)]
    feed = [(n, "m", str(n), n * day, at[0], None) for n in range(5)]
    ingest.ingest(spark.createDataFrame(feed, columns), f"{scratch}/t")
    # Reading 1 moves from day 1 to day 3, which leaves day 1 empty.
    moved = spark.createDataFrame([(1, "m", "10", 3 * day, at[1], None)], columns)
    rows = {(r.id, r.value, r.timestamp) for r in ingest.merge(spark, f"{scratch}/t", moved).collect()}
    assert rows == {(0, 0.0, 0), (1, 10.0, 3 * day), (2, 2.0, 2 * day), (3, 3.0, 3 * day), (4, 4.0, 4 * day)}
    newest = max(os.listdir(f"{scratch}/t/rows"))
    assert [d for d in os.listdir(f"{scratch}/t/rows/{newest}/kind=clean") if "=" in d] == ["local_day=1970-01-04"]


def test_landed_table_is_partitioned_by_local_day(spark, data_dir, scratch):
    ingest.ingest(scan_readings(spark, os.path.join(data_dir, "sf0.001")), f"{scratch}/l")
    step, = [d for d in os.listdir(f"{scratch}/l/rows") if d.startswith("step=")]
    days = [d for d in os.listdir(f"{scratch}/l/rows/{step}/kind=clean") if d.startswith("local_day=")]
    assert len(days) > 100


def test_stored_totals_follow_the_feed(spark, data_dir, scratch):
    from meterseries.operators.current import current_readings
    from meterseries.operators.rollups import daily_rollup, hourly_rollup
    from meterseries.plans import totals

    root = os.path.join(data_dir, "odd")
    readings = scan_readings(spark, root)
    changed = totals.totals_after_batch(spark, root, 1745000000000, scratch)
    current = current_readings(readings)
    expected = {("hour", r.entity_id, r.hour_start): (pytest.approx(r.value), r.n) for r in hourly_rollup(current).collect()}
    expected |= {("day", r.entity_id, r.timestamp): (pytest.approx(r.value), r.n_readings) for r in daily_rollup(current).collect()}
    assert {tuple(r[:3]): (r.value, r.n) for r in totals.read_totals(spark, scratch).collect()} == expected
    assert 0 < changed.count() < len(expected)
    late = readings.where(F.unix_millis("last_update") >= 1745000000000)
    assert totals.refresh_totals(spark, scratch, late).count() == 0


def test_latest_earlier_rows_in_small_stretches(spark):
    """Hot stretches, ties and keys, with rows made up for the test, against a plain search."""
    import random

    from meterseries.operators.asof import join_latest

    rng = random.Random(6)
    left = [(i, rng.choice("ab"), rng.choice([0, rng.randint(0, 300)])) for i in range(300)]
    right = [(i, rng.choice("ab"), rng.randint(0, 300)) for i in range(60)]
    schema = "id long, k string, timestamp long"
    for by in ([], ["k"]):
        found = join_latest(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), 20, ["id"], by=by, stretch=7, large=5)
        got = {r.id: r.latest and (r.latest.timestamp, r.latest.id) for r in found.collect()}
        plain = {i: max(((t, j) for j, o, t in right if at - 20 <= t <= at and (not by or o == k)), default=None) for i, k, at in left}
        assert got == plain and found.count() == len(left)
