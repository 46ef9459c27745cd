"""Running flow nodes, checked against a plain-Python walk over the same documents and tables."""

from __future__ import annotations

import json
import math
import os
import uuid
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterseries.plans import flow_jobs, nodes, result_jobs
from meterseries.sources.store import read_store
from meterseries.sources.tables import read_flow_docs, read_saved_series

GOOD = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")


def parse(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if GOOD.match(t) else None


def number(v):
    try:
        return int(v)
    except (TypeError, ValueError):
        return None


def latest_docs(root):
    docs = pd.read_parquet(os.path.join(root, "flow_docs.parquet"))
    best = {}
    for cid, lock, text in zip(docs.context_id, docs["lock"], docs.doc):
        try:
            j = json.loads(text)
        except ValueError:
            continue
        if not isinstance(j, dict) or not isinstance(j.get("context"), dict):
            continue
        if cid not in best or lock > best[cid][0]:
            best[cid] = (lock, j["context"])
    return {cid: ctx for cid, (_, ctx) in best.items()}


def brute_force_results(root):
    tables = {name: pd.read_parquet(os.path.join(root, f"{name}.parquet")) for name in ("readings", "day_values")}
    saved = pd.read_parquet(os.path.join(root, "saved_series.parquet"))
    out = {}
    for cid, ctx in latest_docs(root).items():
        body = ctx.get("body") or {}
        maps = [body.get(k) or {} for k in ("source", "operator", "sink")]
        for nid, node in (body.get("operator") or {}).items():
            op = {"operator/add": "add", "operator/minus": "minus"}.get(node.get("type"))
            if op is None:
                continue
            operands = []
            for p in node.get("pre") or []:
                pred = next((m[p] for m in maps if p in m), None)
                for o in (pred or {}).get("outputs") or []:
                    params = o["database"]["params"]
                    where = params.get("where")
                    if where is not None:
                        t = tables.get(params.get("table"))
                        if t is None:
                            operands.append([])
                            continue
                        s, e = number(where.get("start")), number(where.get("end"))
                        sl = t[(t.entity_id == where.get("entity_id")) & (t.timestamp >= s) & (t.timestamp < e)]
                        sl = sl.assign(_null=sl.value.isna()).sort_values(["timestamp", "id", "_null", "value"],
                                                                         ascending=[True, True, False, True])
                        operands.append([parse(v) for v in sl.value])
                    else:
                        st = saved[saved.table_name == params.get("table")].sort_values("pos")
                        operands.append([parse(v) for v in st.value])
            if not operands:
                continue
            n = min(len(o) for o in operands)
            for i in range(n):
                vals = [o[i] for o in operands]
                if any(v is None for v in vals):
                    acc = None
                else:
                    acc = vals[0]
                    for v in vals[1:]:
                        acc = acc + v if op == "add" else acc - v
                out[(cid, nid, i + 1)] = acc
    return out


def close(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return a is None and b is None
    return abs(a - b) <= 1e-9 * max(1.0, abs(a))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_nodes_match_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    expected = brute_force_results(root)
    got = {(r.context_id, r.node_id, r.pos): r.value for r in flow_jobs.all_node_results(spark, root).collect()}
    assert set(got) == set(expected)
    assert all(close(got[k], expected[k]) for k in expected)


def test_single_nodes_match_the_all_nodes_job(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    expected = brute_force_results(root)
    docs = read_flow_docs(spark, root)
    for node_type, job in (("operator/add", flow_jobs.first_add_node), ("operator/minus", flow_jobs.first_minus_node)):
        chosen = flow_jobs.first_node(flow_jobs.FL.latest_flows(docs), "operator", node_type)
        got = {r.pos: r.value for r in job(spark, root).collect()}
        want = {k[2]: v for k, v in expected.items() if k[:2] == chosen}
        assert got.keys() == want.keys()
        assert all(close(got[p], want[p]) for p in want)


def test_write_back_stores_results_and_documents(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    tags = nodes.write_back(read_flow_docs(spark, root), flow_jobs._tables(spark, root), read_saved_series(spark, root),
                            f"{scratch}/store", f"{scratch}/docs", "test-run")
    updates = tags.collect()
    results = flow_jobs.all_node_results(spark, root)
    counts = {(r.context_id, r.node_id): r["count"] for r in results.groupBy("context_id", "node_id").count().collect()}
    for u in updates:
        assert u.total == counts.get((u.context_id, u.node_id), 0)
    assert len({u.table_name for u in updates}) == len(updates)
    existing = {r.table_name for r in read_saved_series(spark, root).select("table_name").distinct().collect()}
    assert not existing & {u.table_name for u in updates}
    stored = read_store(spark, f"{scratch}/store")
    joined = (stored.join(tags, "table_name").select("context_id", "node_id", "pos", F.col("value").cast("double"))
              .exceptAll(results.select("context_id", "node_id", "pos", "value")))
    assert joined.count() == 0
    tables = {(u.context_id, u.node_id): u for u in updates}
    before = {r.context_id: json.loads(r.doc) for r in flow_jobs.FL.latest_flows(read_flow_docs(spark, root)).select("context_id", "doc").collect()}
    written = {r.context_id: json.loads(r.doc) for r in spark.read.json(f"{scratch}/docs").collect()}
    assert written.keys() == before.keys()
    for context_id, doc in before.items():
        for kind, members in doc["context"]["body"].items():
            for node_id, node in members.items():
                update = tables.get((context_id, node_id)) if kind == "operator" else None
                if update:
                    old = (node.get("outputs") or [{}])[0].get("chart") or {}
                    node["outputs"] = [{"chart": {"title": old.get("title"), "tag_id": old.get("tag_id"),
                                                  "fetch_strategy": {"type": "fetch_more", "total": update.total}},
                                        "database": {"type": "mysql", "params": {"dbname": "result_store", "table": update.table_name}}}]
                for output in node.get("outputs") or []:
                    for secret in ("ip", "user", "passwd"):
                        output["database"]["params"].pop(secret, None)
        assert written[context_id] == doc  # nothing else has changed, types included


def test_by_day_node_is_ordered_and_exclusive(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = flow_jobs.first_by_day_node(spark, root).collect()
    assert rows
    keys = [(r.out_index, r.timestamp, r.id) for r in rows]
    assert keys == sorted(keys)


def test_sink_replaces_its_target(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    table = f"sink_{uuid.uuid4().hex}"
    first = flow_jobs.first_sink(spark, root, table).count()
    again = flow_jobs.first_sink(spark, root, table, f"{scratch}/t_flow").count()
    assert first == again > 0
    assert spark.table(table).columns == ["pos", "value"] and spark.table(table).count() == first
    doc = json.loads(spark.read.text(f"{scratch}/t_flow").first().value)
    assert "passwd" not in json.dumps(doc) and '"ip"' not in json.dumps(doc)
    before = next({"context": ctx} for ctx in latest_docs(root).values()
                  if ctx["header"]["flow_id"] == doc["context"]["header"]["flow_id"])
    body = before["context"]["body"]
    for kind in body.values():
        for output in [o for node in kind.values() for o in node.get("outputs") or []]:
            for secret in ("ip", "user", "passwd"):
                output["database"]["params"].pop(secret, None)
    expected = []
    for sink_id, sink in body["sink"].items():
        edited = json.loads(json.dumps(before))
        source = next((kind[sink["pre"][0]] for kind in body.values() if sink["pre"][0] in kind), {})
        edited["context"]["body"]["sink"][sink_id]["outputs"] = (source.get("outputs") or [])[:1]
        expected.append(edited)
    assert doc in expected  # a sink names its source's table, and nothing else has changed


def test_a_sink_republishes_its_source(spark):
    def output(table):  # made-up credentials
        return {"chart": {"title": "t", "debug": True}, "database": {"type": "mysql", "params": {"passwd": "x", "table": table}}}

    doc = {"context": {"lock": 3, "body": {"operator": {"a": {"outputs": [output("r1"), output("r2")]}},
                                           "sink": {"s": {"pre": ["a"], "outputs": [output("old")]}, "t": {"pre": ["a"]}}}}}
    row = spark.createDataFrame([(json.dumps(doc),)], "doc string").select(
        flow_jobs.FL.edited_document(F.col("doc"), F.lit(None).cast(flow_jobs.FL.UPDATES_DDL), sink="s")).first()
    sinks = json.loads(row[0])["context"]["body"]["sink"]
    assert sinks == {"s": {"pre": ["a"], "outputs": [{"chart": {"title": "t", "debug": True}, "database": {
        "type": "mysql", "params": {"table": "r1"}}}]}, "t": {"pre": ["a"]}}


def test_a_single_node_reads_only_its_slices(spark, data_dir, capsys):
    root = os.path.join(data_dir, "sf0.01")
    flow_jobs.first_add_node(spark, root).explain("formatted")
    scans = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line and "timestamp" in line]
    assert scans and all("entity_id" in line and "LessThan(timestamp" in line for line in scans)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_view_mismatch_matches_a_plain_walk(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    expected = set()
    for cid, ctx in latest_docs(root).items():
        body = ctx.get("body") or {}
        maps = [body.get(k) or {} for k in ("source", "operator", "sink")]
        view = (ctx.get("header") or {}).get("view") or []
        ids = set().union(*[set(m) for m in maps]) | {v.get("id") for v in view}
        for i in ids:
            pre = set(next((m[i].get("pre") or [] for m in maps if i in m), []))
            up = set()
            for v in view:
                if v.get("id") == i:
                    up |= set(v.get("upstream") or [])
            if pre != up:
                expected.add((cid, i, tuple(sorted(pre - up)), tuple(sorted(up - pre))))
    got = {(r.context_id, r.node_id, tuple(r.only_pre), tuple(r.only_view))
           for r in flow_jobs.view_differences(spark, root).collect()}
    assert got == expected


def whole_flow_results(root):
    """Every node's series by plain recursion from the meter tables."""
    tables = {name: pd.read_parquet(os.path.join(root, f"{name}.parquet")) for name in ("readings", "day_values")}
    out = {}
    for cid, ctx in latest_docs(root).items():
        body = ctx.get("body") or {}
        kind_of = {nid: kind for kind in ("sink", "operator", "source") for nid in body.get(kind) or {}}
        known = {}

        def run(nid, path):
            """The node's list of series; None if a cycle lies behind it."""
            if nid in path:
                return None
            if nid not in known:
                node = body[kind_of[nid]][nid]
                before = [run(p, path | {nid}) for p in node.get("pre") or [] if p in kind_of]
                type_ = node.get("type") if kind_of[nid] == "operator" else kind_of[nid]
                operands = [series for b in before for series in b or []]
                if any(b is None for b in before):
                    known[nid] = None
                elif type_ == "filter/by_day":
                    known[nid] = [cut(o["database"]["params"]) for o in node.get("outputs") or []
                                  if o["database"]["params"].get("where") is not None]
                elif type_ == "sink":
                    known[nid] = operands[:1]
                elif type_ in ("operator/add", "operator/minus"):
                    known[nid] = [[fold(values, type_) for values in zip(*operands)]]
                else:
                    known[nid] = []
            return known[nid]

        def cut(params):
            where, t = params["where"], tables[params["table"]]
            rows = t[(t.entity_id == where["entity_id"]) & (t.timestamp >= number(where["start"])) &
                     (t.timestamp < number(where["end"]))]
            rows = rows.assign(_null=rows.value.isna()).sort_values(["timestamp", "id", "_null", "value"],
                                                                    ascending=[True, True, False, True])
            return [parse(v) for v in rows.value]

        def fold(values, type_):
            if any(v is None for v in values):
                return None
            total = values[0]
            for v in values[1:]:
                total = total + v if type_ == "operator/add" else total - v
            return total

        for nid, kind in kind_of.items():
            if kind == "sink" or (body[kind][nid].get("type") in ("operator/add", "operator/minus")):
                for series in run(nid, frozenset()) or []:
                    out.update({(cid, nid, i + 1): v for i, v in enumerate(series)})
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flows_run_from_their_sources(spark, data_dir, scratch, folder):
    root = os.path.join(data_dir, folder)
    expected = whole_flow_results(root)
    got = {(r.context_id, r.node_id, r.pos): r.value
           for r in result_jobs.results_from_sources(spark, root, f"{scratch}/run").collect()}
    assert got and set(got) == set(expected)
    assert all(close(got[k], expected[k]) for k in expected)
    sinks = {(cid, nid) for cid, ctx in latest_docs(root).items() for nid in (ctx.get("body") or {}).get("sink") or {}}
    stored = {(*r.table_name.split("/"), r.pos) for r in read_store(spark, f"{scratch}/run/sinks").collect()}
    assert stored == {k for k in got if k[:2] in sinks}
