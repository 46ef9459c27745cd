"""Shared and refreshed results against running every node of every flow by itself."""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import functions as F

from meterseries.functions.values import format_value
from meterseries.operators.flows import latest_flows
from meterseries.plans import nodes, result_jobs
from meterseries.sources.store import read_store
from meterseries.sources.tables import read_day_values, read_flow_docs, read_saved_series, scan_readings


def test_each_distinct_result_is_stored_once(spark, data_dir, scratch):
    """Every flow is there twice, under two contexts."""
    root = os.path.join(data_dir, "odd")
    tables = {"readings": scan_readings(spark, root), "day_values": read_day_values(spark, root)}
    latest = latest_flows(read_flow_docs(spark, root))
    twice = latest.unionByName(latest.withColumn("context_id", F.concat(F.lit("x"), "context_id")))
    shared = nodes.run_shared(twice, tables, scratch).collect()
    alone = defaultdict(dict)
    for r in result_jobs.results_from_sources(spark, root).collect():
        alone[r.context_id, r.node_id][r.pos] = r.value
    stored = defaultdict(dict)
    for r in read_store(spark, f"{scratch}/store").withColumn("value", F.col("value").cast("double")).collect():
        assert r.pos not in stored[r.table_name]
        stored[r.table_name][r.pos] = r.value
    groups = defaultdict(list)
    for r in shared:
        groups[r.result].append((r.context_id, r.node_id))
        assert stored.get(r.result, {}) == alone.get((r.context_id.removeprefix("x"), r.node_id), {})
        assert r.total == len(stored.get(r.result, {}))
    assert all((r.result_context, r.result_node) == min(groups[r.result]) and r.n_nodes == len(groups[r.result]) for r in shared)
    assert len(shared) == len({(r.context_id, r.node_id) for r in shared}) >= 2 * len(groups) > 0


def test_refreshed_store(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    latest = latest_flows(read_flow_docs(spark, root))
    tables = {"readings": scan_readings(spark, root), "day_values": read_day_values(spark, root)}
    saved = read_saved_series(spark, root)
    new = nodes.refresh_store(latest, tables, saved, f"{scratch}/a")
    fresh = {r.table_name for r in new.where("refreshed").select("table_name").distinct().collect()}
    assert fresh
    kept = new.where("not refreshed").select("table_name", "pos", "value")
    expected = saved.where(~F.col("table_name").isin(list(fresh))).select("table_name", "pos", "value")
    missing = {r.table_name for r in expected.exceptAll(kept).select("table_name").distinct().collect()}
    stale = {(r.context_id, r.node_id) for r in result_jobs.outdated_results(spark, root).where("stale").collect()}
    named = defaultdict(list)
    for flow in latest.select("context_id", "flow.body.operator").collect():
        for node_id, node in (flow.operator or {}).items():
            tables_of = [o.database.params.table for o in node.outputs or [] if o.database.params.where is None]
            if (flow.context_id, node_id) in stale and tables_of:
                named[tables_of[0]].append((flow.context_id, node_id))
    assert fresh | missing <= set(named) and kept.exceptAll(expected).count() == 0
    series = result_jobs.results_from_sources(spark, root).withColumn("value", format_value("value"))
    alone = defaultdict(set)
    for r in series.collect():
        alone[r.context_id, r.node_id].add((r.pos, r.value))
    got = defaultdict(set)
    for r in new.where("refreshed").collect():
        got[r.table_name].add((r.pos, r.value))
    assert all(got.get(table, set()) == alone.get(min(owners), set()) for table, owners in named.items())
    again = nodes.refresh_store(latest, tables, new.drop("refreshed"), f"{scratch}/b")
    assert again.exceptAll(new).count() == 0 and new.exceptAll(again).count() == 0
